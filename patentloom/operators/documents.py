"""Full-text document operators: flattening, family deduplication, inventor parsing and lookup by ID."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    split,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from patentloom.functions.identifiers import document_number, prefixed_number
from patentloom.functions.text import spell_out_markers
from patentloom.operators.joins import fetch_by_keys, semi_join
from patentloom.session import checkpoint

APPLICATIONS = "US-PGPUB"
GRANTS = "USPAT"
SCANS = "USOCR"
FOREIGN = "FPRS"
# Source databases for a family's representative document, in priority order.
PREFERRED_SOURCES = (GRANTS, APPLICATIONS, FOREIGN)
MISSING_VALUE = "N/A"
ID_KINDS = ("application", "patent", "document", "publication", "grant")


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Convert all columns to strings: join arrays, expand markers in HTML columns and replace nulls with ``N/A``."""

    def flatten_field(field: StructField) -> Column:
        is_array = isinstance(field.dataType, ArrayType)
        text_sql = (
            f"array_join(`{field.name}`, '; ')"
            if is_array
            else f"string(`{field.name}`)"
        )
        filled = expr(f"coalesce({text_sql}, '{MISSING_VALUE}')")
        return (
            spell_out_markers(filled) if field.name.endswith("_html") else filled
        ).alias(field.name)

    return documents.select(*map(flatten_field, documents.schema))


def deduplicate_families(
    documents: DataFrame, sources: Sequence[str] = PREFERRED_SOURCES
) -> DataFrame:
    """Keep one document per family and add the family size as ``family_count``. Input documents must be distinct.

    Prefer English, then the earliest entry in ``sources``, the latest date and the smallest guid. A document without
    a ``family_id`` is its own family. A single aggregation, with a map-side combine, computes both results.
    """
    sort_key = struct(
        expr("NOT language_code <=> 'EN'"),
        -array_position(lit(list(sources)[::-1]), col("source_db")),
        isnull("date_published"),
        -unix_date("date_published"),
        "guid",
    )
    families = documents.groupBy("family_id", expr("if(family_id IS NULL, guid, NULL)"))
    deduplicated = families.agg(
        min_by(struct(*documents.columns), sort_key).alias("best"),
        count("*").alias("n"),
    )
    return deduplicated.selectExpr("best.*", "n AS family_count")


def explode_document_inventors(documents: DataFrame) -> DataFrame:
    """Explode the parallel inventor lists to one row per document and inventor, parsing ``Last, First Middle``."""
    inventor_columns = (
        "inventors_name",
        "inventor_country",
        "inventor_state",
        "inventor_city",
    )
    return (
        documents.filter("inventors_name != ''")
        .select("guid", "application_number", *inventor_columns)
        .distinct()
        .selectExpr(
            "guid",
            "application_number",
            *[f"split({name}, '; ') AS {name}" for name in inventor_columns],
        )
        .selectExpr("*", "posexplode(inventors_name) AS (index, entry)")
        .withColumn("parts", split("entry", r",?\s+"))
        .selectExpr(
            "guid",
            "index + 1 AS inventor_no",
            "application_number",
            "get(parts, 1) AS first_name",
            "if(size(parts) > 2, array_join(slice(parts, 3, size(parts)), ' '), NULL) AS middle_name",
            "get(parts, 0) AS last_name",
            "get(inventor_country, index) AS country",
            "get(inventor_state, index) AS state_code",
            "get(inventor_city, index) AS city",
        )
    )


def find_documents_by_ids(
    documents: DataFrame,
    ids: Mapping[str, DataFrame],
    grants: bool = False,
    series: str = "US",
) -> DataFrame:
    """Look up documents by ID, returning each with the ``id_kind`` and ``request_id`` that matched it.

    ``ids`` maps each ID kind to a single-column DataFrame, so ID lists can be arbitrarily large:

    ===========  ==================================  ==========================================
    application  application numbers                 applications, or grants if ``grants``
    patent       patent numbers                      grants
    document     guids                               applications, or grants if ``grants``
    publication  guids                               applications
    grant        guids                               grants
    ===========  ==================================  ==========================================

    Numbers are compared without punctuation and with the ``series`` prefix. All IDs are resolved to guids first,
    so the document text is read and shuffled only once.
    """
    if not ids or any(kind not in ID_KINDS for kind in ids):
        raise ValueError(f"id kinds must be among {ID_KINDS}, not {list(ids)}")

    def normalise_id(kind: str, value: Column) -> Column:
        return (
            prefixed_number(value, series)
            if kind in ("application", "patent")
            else value
        )

    def build_join_key(kind: str) -> Column:
        search_grants = kind in ("patent", "grant") or (
            grants and kind != "publication"
        )
        raw_id = {
            "application": col("application_number"),
            "patent": document_number("guid"),
        }.get(kind, col("guid"))
        key = when(
            col("source_db") == (GRANTS if search_grants else APPLICATIONS),
            normalise_id(kind, raw_id),
        )
        return struct(lit(kind).alias("id_kind"), key.alias("request_id"))

    def build_requests(kind: str) -> DataFrame:
        raw_id = col(ids[kind].columns[0]).cast("string")
        return ids[kind].select(
            lit(kind).alias("id_kind"), normalise_id(kind, raw_id).alias("request_id")
        )

    document_keys = documents.select(
        "guid", inline(array(*map(build_join_key, ids)))
    ).filter("request_id IS NOT NULL")
    requests = reduce(DataFrame.union, map(build_requests, ids))
    matches = checkpoint(
        semi_join(document_keys, requests, ["id_kind", "request_id"]).distinct()
    )
    return (
        fetch_by_keys(documents, matches, "guid")
        .join(matches, "guid")
        .select("id_kind", "request_id", *documents.columns)
    )
