"""Build an inventor table from the examination records of the applications matched by two searches.

``sets`` maps the two search set names to their queries. Reports read the inventor table from ``out_dir`` if it was
saved there for the same sets, and compute it otherwise.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from patentloom.functions.columns import any_of, holds
from patentloom.functions.criteria import Query, build_predicate
from patentloom.functions.identifiers import normalize_application_id
from patentloom.functions.names import full_name
from patentloom.functions.records import record_fields
from patentloom.functions.word_forms import ALL_FORMS
from patentloom.operators.documents import APPLICATIONS
from patentloom.operators.joins import flag_matching
from patentloom.operators.ordering import number_rows
from patentloom.operators.records import (
    FEATURE_SOURCES,
    INVENTOR_SOURCES,
    explode_inventors,
    records_of,
    with_features,
)
from patentloom.plans.examination.records import CASE_FEATURES
from patentloom.plans.inventors.enrichment import HOME_COUNTRY
from patentloom.plans.search.documents import document_fields
from patentloom.session import checkpoint
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

SearchSets = Mapping[str, Query]

SEARCH_SETS = {
    "pharmaceutical": {"_text_any": {"abstract": "pharmaceutical"}},
    "mechanical": {"_in_class": {"cpc": "F01?"}},
}
_INVENTOR_DETAIL_COLUMNS = (
    "guid",
    "search_set",
    "first_name",
    "last_name",
    "full_name",
    "country",
    "state_code",
    "publication_date",
    *CASE_FEATURES,
)


def study_folder(
    spark: SparkSession, sets: SearchSets, out_dir: str | None, overwrite: bool = False
) -> OutputFolder:
    """Return the output folder for this pair of search sets."""
    if len(sets) != 2:
        raise ValueError(f"exactly two sets are needed, not {list(sets)}")
    return OutputFolder(spark, out_dir, overwrite).for_request(
        "search_sets", sets=list(sets.items())
    )


def _find_documents(tables: Tables, sets: SearchSets) -> DataFrame:
    """Find the published applications in either set in a single scan, adding an ``in_<name>`` flag per set."""
    documents = tables["publications"].filter(col("source_db") == APPLICATIONS)
    fields = document_fields(documents)
    flags = {
        f"in_{name}": holds(build_predicate(query, fields, ALL_FORMS))
        for name, query in sets.items()
    }
    matched = documents.filter(any_of(flags.values())).withColumns(flags)
    return checkpoint(
        matched.select(
            "guid",
            normalize_application_id("application_number").alias("appl_id"),
            *flags,
        ).distinct()
    )


def materialize_documents(
    tables: Tables, sets: SearchSets, output: OutputFolder
) -> DataFrame:
    """Read the documents of both sets from their per-set exports, creating the exports if needed."""
    export_filters = {f"{name}_documents": col(f"in_{name}") for name in sets}
    return output.keep_apart(
        export_filters, lambda: _find_documents(tables, sets), "csv.gz"
    ).distinct()


def _extract_set_inventors(
    records: DataFrame, documents: DataFrame, sets: SearchSets
) -> DataFrame:
    """Extract the named inventors of published applications. Documents matching both searches go to the first set."""
    first_set, second_set = sets
    features = with_features(
        records.select("appl_id", *record_fields(*FEATURE_SOURCES, *INVENTOR_SOURCES))
    )
    inventors = explode_inventors(features).filter(
        "guid != '' AND first_name != '' AND last_name IS NOT NULL"
    )
    derived_columns = {
        "search_set": when(col("in_first"), first_set).otherwise(second_set),
        "full_name": full_name("first_name", "middle_name", "last_name"),
        "country": expr(
            f"if(coalesce(country, '') = '' AND state_code != '', '{HOME_COUNTRY}', country)"
        ),
    }
    flagged = flag_matching(
        inventors, documents.filter(f"`in_{first_set}`"), "guid", "in_first"
    )
    return flagged.withColumns(derived_columns).select(
        "appl_id", "inventor_no", *_INVENTOR_DETAIL_COLUMNS
    )


def with_row_ids(inventors: DataFrame) -> DataFrame:
    """Add a sequential ``row_id`` of the form ``i1``, ordered by ``appl_id`` and ``inventor_no``."""
    numbered = number_rows(checkpoint(inventors), ["appl_id", "inventor_no"], "row_no")
    detail_columns = inventors.drop("appl_id", "inventor_no").columns
    return numbered.selectExpr(
        "appl_id",
        "inventor_no",
        "concat('i', string(row_no)) AS row_id",
        *detail_columns,
    )


def get_search_set_inventors(
    tables: Tables, sets: SearchSets = SEARCH_SETS, out_dir: str | None = None
) -> DataFrame:
    """Return the inventor table without row IDs, reading the saved table if it exists and computing it otherwise."""
    saved_table = study_folder(tables.spark, sets, out_dir).table("inventors")
    if saved_table.exists():
        return saved_table.read().drop("row_id")
    documents = _find_documents(tables, sets)
    return _extract_set_inventors(
        records_of(tables["exam_records"], documents), documents, sets
    )


def search_set_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run the two searches over published applications, and save each set as compressed CSV."""
    return materialize_documents(
        Tables(spark, data_dir), sets, study_folder(spark, sets, out_dir, overwrite)
    )


def search_set_inventor_table(
    spark: SparkSession,
    data_dir: str,
    *,
    sets: SearchSets = SEARCH_SETS,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build the inventor table for both sets, including application features, and save it as compressed CSV.

    The intermediate search results and records are also saved, so an interrupted run can resume from them.
    """
    tables = Tables(spark, data_dir)
    output = study_folder(spark, sets, out_dir, overwrite)
    documents = materialize_documents(tables, sets, output)
    records = output.keep(
        "records", lambda: records_of(tables["exam_records"], documents)
    )
    return output.keep(
        "inventors",
        lambda: with_row_ids(_extract_set_inventors(records, documents, sets)),
        "csv.gz",
    )
