"""Ingest downloaded pages and bundles into one table per file kind."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, upper

from patentloom.functions.columns import Names, as_list, first_element, list_size
from patentloom.functions.records import record_field, record_fields
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import first_per_key, number_rows
from patentloom.sources import html_pages, json_pages
from patentloom.sources.files import FILE_IDENTITY
from patentloom.sources.json_records import read_exam_bundles
from patentloom.sources.json_scan import RANGE_BYTES
from patentloom.sources.requests import save_parsed, save_requests
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables, read_table

CITATION_ENTITIES = ("patent_citations", "application_citations")
_ENTRY_ORDER = ["page_no", *FILE_IDENTITY, "entry_no"]


def exam_bundle_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    range_bytes: int = RANGE_BYTES,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse bundles of examination records, repairing truncated ones, and save the records by request.

    Reads the landed bundles, or the files and archives in ``folder``, which may be of any size and are read in splits
    of ``range_bytes``. Each run adds the bundles with a new name or new content. The full nested records are saved
    as compressed JSON. Returns each record's IDs, art unit, status and event count.
    """
    if folder is None:
        steps = (
            Tables(spark, data_dir).landed("exam_bundle"),
            json_pages.open_exam_bundles,
            json_pages.bundled_records,
        )
    else:
        files, extract_records = read_exam_bundles(
            spark, folder, range_bytes=range_bytes
        )
        steps = files, lambda df: df, extract_records
    records = save_requests(
        *steps, OutputFolder(spark, out_dir, overwrite), "bundled_records", "json.gz"
    )
    return records.select(
        "file_name",
        "record_no",
        "request_key",
        "repaired",
        *record_fields(
            "application_number", "publication_number", "art_unit", "status"
        ),
        list_size(record_field("history")).alias("n_events"),
    )


def _assemble_actions(listed: DataFrame) -> DataFrame:
    """Deduplicate actions per request and flag whether their count reaches the reported total (``num_found``)."""
    requests = listed.groupBy("request_key").agg(
        expr("max(num_found) AS num_found"),
        expr(
            "coalesce(count(DISTINCT action_id) >= max(num_found), false) AS request_complete"
        ),
    )
    actions = listed.filter("action_id IS NOT NULL").drop("num_found")
    return lookup_join(
        first_per_key(actions, ["request_key", "action_id"], _ENTRY_ORDER),
        requests,
        "request_key",
    )


def office_action_page_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Deduplicate office actions across overlapping pages and save them by request with a completeness flag.

    All actions are saved. ``start`` and ``limit`` only slice the rows returned for each request, in page order.
    """
    actions = save_requests(
        Tables(spark, data_dir).landed("action_page"),
        json_pages.open_action_pages,
        json_pages.paged_actions,
        OutputFolder(spark, out_dir, overwrite),
        "paged_actions",
        "json.gz",
        _assemble_actions,
    )
    if start or limit is not None:
        actions = number_rows(actions, _ENTRY_ORDER, "position", "request_key").filter(
            col("position") > start
        )
        if limit is not None:
            actions = actions.filter(col("position") <= start + limit)
    return actions.select(
        "request_key",
        "action_id",
        "submitted_at",
        first_element("application_numbers").alias("application_number"),
        first_element("examiner_numbers").alias("examiner_number"),
        first_element("body_text").alias("body_text"),
        "request_complete",
    )


def search_result_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Flatten pages of document search results, save them as compressed CSV, and return the saved table."""
    return save_requests(
        Tables(spark, data_dir).landed("search_page"),
        json_pages.open_search_pages,
        json_pages.search_hits,
        OutputFolder(spark, out_dir, overwrite),
        "search_hits",
        "csv.gz",
    ).drop("fingerprint")


def entity_page_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    entities: Names = CITATION_ENTITIES,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse paginated responses for the given entities (citations by default) into one typed table.

    The schema is the union of the declared fields of all ``entities``. Pages for any other entity are quarantined.
    """
    entities = as_list(entities)
    return save_requests(
        Tables(spark, data_dir).landed("entity_page"),
        partial(json_pages.open_entity_pages, entities=entities),
        partial(json_pages.entity_rows, entities=entities),
        OutputFolder(spark, out_dir, overwrite).for_request(
            "entity_pages", entities=entities
        ),
        "entities",
        "json",
    )


def fulltext_hit_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse HTML hit lists into sequence number, document number and title, and save them as CSV by request."""
    return save_requests(
        Tables(spark, data_dir).landed("hit_page"),
        html_pages.open_hit_pages,
        html_pages.fulltext_hits,
        OutputFolder(spark, out_dir, overwrite),
        "fulltext_hits",
        "csv",
    ).drop(*FILE_IDENTITY)


def class_schedule_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    codes: Names | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse US class schedules into one row per subclass, optionally filtered to the classes in ``codes``.

    Each class is saved as one JSON record and is not parsed again. A class without a valid page does not fail the
    run: it is written to ``class_schedules_quarantine`` and retried on the next run.
    """
    pages = (
        read_table(spark, data_dir, "class_catalog")
        .filter("scheme = 'uspc'")
        .select("class_id", "schedule_html")
    )
    class_filter = lit(True)
    if codes is not None:
        codes = sorted({str(code).upper() for code in as_list(codes)})
        class_filter = upper("class_id").isin(codes)
        requested_codes = spark.createDataFrame(
            [(code,) for code in codes], "code string"
        )
        requested_pages = requested_codes.join(
            pages, col("code") == upper("class_id"), "left"
        )
        pages = requested_pages.select(
            coalesce("class_id", "code").alias("class_id"), "schedule_html"
        )
    target_table = OutputFolder(spark, out_dir).table("class_schedules", "json")
    schedules = save_parsed(
        pages, "class_id", html_pages.open_class_schedules, target_table, overwrite
    )
    entries = schedules.filter(class_filter).selectExpr(
        "*", "posexplode(subclasses) AS (index, entry)"
    )
    return entries.selectExpr(
        "class_id",
        "index + 1 AS row_no",
        "class_title",
        "entry.subclass",
        "entry.description",
    )
