"""A word index of the current examination records, maintained by upserting the latest snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from patentloom.functions.columns import Names, as_column, as_list
from patentloom.functions.criteria import (
    Query,
    Sort,
    get_query_fields,
    build_sort_order,
)
from patentloom.functions.predicates import Terms
from patentloom.operators.joins import semi_join
from patentloom.operators.ordering import first_per_key, page
from patentloom.operators.ranking import ranked_matches
from patentloom.operators.word_index import WordIndex
from patentloom.plans.search.documents import index_version
from patentloom.plans.search.examination import (
    RECORD_TEXT_FIELDS,
    record_question,
    record_search_fields,
)
from patentloom.session import checkpoint_to_parquet
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

# Record fields that are tokenized and indexed. The remaining fields are stored alongside them for filtering.
RECORD_WORD_FIELDS = (
    *RECORD_TEXT_FIELDS,
    "application_number",
    "publication_number",
    "art_unit",
    "status",
    "category",
    "business",
    "classification",
)


def open_record_index(output: OutputFolder) -> WordIndex:
    """Open the record index in an output folder. The application number is used as the ``guid``."""
    return WordIndex(
        output.spark,
        f"{output.path}/record_index",
        RECORD_WORD_FIELDS,
        shown=RECORD_WORD_FIELDS,
    )


def index_snapshots(index: WordIndex, records: DataFrame) -> None:
    """Upsert the latest snapshot of each application into the index, ignoring late-arriving older snapshots.

    Updates are detected from the key columns alone, so the nested records are read only if there are any.
    """
    updates = records.groupBy("appl_id").agg(F.max("fetched_at").alias("fetched_at"))
    if index.segments:
        indexed = index.documents().selectExpr("appl_id", "fetched_at AS indexed_at")
        updates = updates.join(indexed, "appl_id", "left").filter(
            "indexed_at IS NULL OR fetched_at > indexed_at"
        )
        if (updates := checkpoint_to_parquet(updates)).isEmpty():
            return
        records = semi_join(records, updates, ["appl_id", "fetched_at"])
    fields = [
        as_column(column).alias(name) for name, column in record_search_fields().items()
    ]
    flattened = records.select(col("appl_id").alias("guid"), "fetched_at", *fields)
    index.revise(
        checkpoint_to_parquet(first_per_key(flattened, "guid", [desc("fetched_at")]))
    )


def indexed_record_search(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Terms | None = None,
    filters: Query | None = None,
    min_match: float | None = None,
    text_fields: Names = RECORD_TEXT_FIELDS,
    sort: Sort | None = None,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Search a saved word index of the current examination records by filters and a minimum fraction of matched terms.

    Returns the same rows as ``exam_record_search``, but reads only the postings for the terms. ``text_fields`` may be any
    of ``RECORD_WORD_FIELDS``. Results are sorted by ``appl_id`` by default; sorting by BM25 ``score`` also adds it to
    the output. The index is stored in ``out_dir`` and is first updated with any newer snapshots in ``data_dir``.
    """
    terms, filters, min_match = record_question(terms, filters, min_match)
    text_fields, sort = as_list(text_fields), sort or {}
    get_query_fields(dict.fromkeys(text_fields), RECORD_WORD_FIELDS)
    output = OutputFolder(spark, out_dir, overwrite)
    tables = Tables(spark, data_dir)
    index = open_record_index(output)
    if not index.segments or tables.find("exam_records") is not None:
        index_snapshots(index, tables["exam_records"])
    query = {
        "_and": [
            filters or {},
            {"_text_share": {"text": [terms, min_match]}} if terms else {},
        ]
    }

    def search() -> DataFrame:
        fields = {
            **{name: name for name in record_search_fields()},
            "text": text_fields,
        }
        matches = ranked_matches(index, {"query": query}, fields).withColumn(
            "score", F.round("score", 9)
        )
        results = page(
            matches, build_sort_order(sort, matches.columns, "appl_id"), start, limit
        )
        output_columns = [
            "filing_date",
            "invention_title",
            "n_matched AS matched_terms",
            *{"score"} & set(sort),
        ]
        return results.selectExpr("appl_id", "result_no", *output_columns)

    request = dict(
        query=query,
        text_fields=text_fields,
        sort=list(sort.items()),
        start=start,
        limit=limit,
    )
    return output.for_request(
        "indexed_record_search", **request, index=index_version(index)
    ).keep("records", search)
