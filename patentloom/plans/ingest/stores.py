"""Ingest documents and examination records into incremental tables, deduplicated by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from patentloom.functions.columns import Names, as_list, list_size
from patentloom.functions.identifiers import (
    normalize_application_id,
    document_id,
    is_document_id,
    repair_document_id,
    slashed_application_number,
)
from patentloom.functions.records import RECORD_PATHS, record_field, record_fields
from patentloom.operators.documents import flatten_documents
from patentloom.operators.joins import anti_join, fetch_by_keys, lookup_join
from patentloom.operators.ordering import first_per_key
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.buckets import KeyBuckets
from patentloom.sources.json_records import JsonFiles
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables, read_table

# Document columns returned by the landing jobs. The stored tables keep the full schema.
LANDED_COLUMNS = (
    "guid",
    "source_db",
    "application_number",
    "invention_title",
    "assignee_names",
    "abstract_html",
    "claims_html",
    "description_html",
)


def land_documents(
    ids: DataFrame, publications: DataFrame, output: OutputFolder
) -> DataFrame:
    """Append the documents listed in the single-column DataFrame ``ids`` to ``documents`` and return the full table.

    IDs that are still malformed after repair are appended to ``rejected_ids``. IDs with no matching document stay in
    ``missing_ids`` until the document is ingested. Only documents not already stored are cleaned and written.
    """
    store = output.table("documents", "json.gz")
    rejected_table = output.table("rejected_ids")
    missing_table = output.table("missing_ids")
    is_valid = is_document_id("guid")
    requested_ids = (
        ids.toDF("requested_id")
        .dropna()
        .distinct()
        .withColumn("guid", repair_document_id("requested_id"))
    )
    requested_ids = checkpoint(store.unseen(requested_ids, "guid"))
    valid_ids = requested_ids.filter(is_valid)

    def write_id_reports() -> None:
        rejected_table.append(
            rejected_table.unseen(
                requested_ids.filter(~is_valid).select("requested_id"), "requested_id"
            )
        )
        matched_ids = fetch_by_keys(publications.select("guid"), valid_ids, "guid")
        missing_table.append(
            missing_table.unseen(
                anti_join(valid_ids, matched_ids, "guid"), "requested_id"
            )
        )

    had_missing_table = missing_table.exists()
    run_concurrently(
        output.spark,
        write_id_reports,
        lambda: store.append(
            flatten_documents(fetch_by_keys(publications, valid_ids, "guid"))
        ),
    )
    if had_missing_table:
        missing_table.replace(store.unseen(missing_table.read(), "guid"))
    return store.read()


def document_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    ids: DataFrame | Names | None = None,
    out_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and ingest the documents in ``ids`` (default: all referenced by examination records)."""
    tables = Tables(spark, data_dir)
    if ids is None:
        ids = tables["exam_records"].select(record_field("publication_number"))
    elif not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(guid,) for guid in as_list(ids)], "guid string")
    return land_documents(
        ids, tables["publications"], OutputFolder(spark, out_dir)
    ).select(*LANDED_COLUMNS)


def exam_record_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store the first examination record received for each normalised document ID. Existing rows are never updated.

    Records without a publication number have no key and are logged in ``records_without_document`` instead.
    """
    output = OutputFolder(spark, out_dir)
    records = read_table(spark, data_dir, "exam_records")
    store = output.table("records_by_document")
    publication_number = record_field("publication_number")
    new_records = store.unseen(
        records.filter(publication_number != "").withColumn(
            "guid", document_id(publication_number)
        ),
        "guid",
    )
    normalized_fields = {
        "publication_number": col("guid"),
        "application_number": slashed_application_number(
            record_field("application_number")
        ),
    }
    metadata = col("case_metadata")
    for name, value in normalized_fields.items():
        metadata = metadata.withField(
            RECORD_PATHS[name].removeprefix("case_metadata."), value
        )
    earliest_records = first_per_key(
        new_records, "guid", ["fetched_at", "appl_id"]
    ).withColumn("case_metadata", metadata)
    rejects = (
        records.filter(publication_number.isNull() | (publication_number == ""))
        .select("appl_id", "fetched_at")
        .distinct()
    )
    rejected_table = output.table("records_without_document")
    new_rejects = rejected_table.unseen(rejects, rejects.columns)
    run_concurrently(
        spark,
        lambda: rejected_table.append(new_rejects),
        lambda: store.append(earliest_records),
    )
    application_number, status = record_fields("application_number", "status")
    n_events = list_size(record_field("history")).alias("n_events")
    return store.read().select(
        "guid", "appl_id", application_number, "fetched_at", status, n_events
    )


def load_snapshots(
    bundles: JsonFiles, seed_records: DataFrame | None, output: OutputFolder
) -> None:
    """Upsert the records in ``bundles`` into the saved ``exam_records`` table, initialised from ``seed_records``.

    Each record is a snapshot as of its file's landing time. Duplicates for an application and timestamp are resolved
    regardless of load order: a seed record takes precedence, then the last record of the file whose name sorts last.
    Unreadable files (with ``record_no`` 0) and records without an application number are logged in
    ``exam_records_quarantine``.
    """
    store = output.table("exam_records", partition_by="record_bucket")
    key_columns = ["appl_id", "fetched_at"]
    buckets = KeyBuckets(store, "appl_id")
    files = bundles.files
    records = bundles.records_of(files).select(
        normalize_application_id(record_field("application_number")).alias("appl_id"),
        col("landed_at").alias("fetched_at"),
        "case_metadata",
        "history_bag",
        expr(
            "named_struct('is_original', false, 'file_name', file_name, 'record_no', record_no) AS origin"
        ),
    )
    unreadable_files = files.filter("problem IS NOT NULL").selectExpr(
        "file_name", "0 AS record_no", "problem"
    )
    records_without_id = records.filter("coalesce(appl_id, '') = ''")
    rejects = unreadable_files.union(
        records_without_id.selectExpr(
            "origin.file_name", "origin.record_no", "'no application number'"
        )
    )
    output.table("exam_records_quarantine").rewrite(files.select("file_name"), rejects)

    records = records.filter("appl_id != ''")
    if output.overwrite or not store.exists():
        if seed_records is not None:
            origin = expr(
                "named_struct('is_original', true, 'file_name', '', 'record_no', 0)"
            )
            records = records.unionByName(seed_records.withColumn("origin", origin))
        store.replace(
            buckets.arranged(first_per_key(records, key_columns, [desc("origin")]))
        )
        return
    existing_origins = store.read().select(*key_columns, col("origin").alias("rival"))
    incoming_records = lookup_join(
        first_per_key(records, key_columns, [desc("origin")]),
        existing_origins,
        key_columns,
    )
    upserts = checkpoint(incoming_records.filter("rival IS NULL OR origin > rival"))
    updates = upserts.filter("rival IS NOT NULL").drop("rival")
    buckets.rewrite(updates.select(*key_columns), updates)
    store.append(buckets.arranged(upserts.filter("rival IS NULL").drop("rival")))
