"""Structured Streaming jobs that merge incoming rows into saved tables.

Each job processes all new files and returns the updated table; rerun it with the same ``out_dir`` to resume from its
checkpoint. If ``every`` is set to a trigger interval (such as ``"10 minutes"``), the job keeps running instead.

Rows can arrive years late and must still be included, so no watermark could ever evict state. State is therefore
stored in the saved tables, not on the executors. Each table commits the batch ID atomically with that batch's rows,
so a batch that is replayed after a restart is applied exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from patentloom.functions.identifiers import is_document_id
from patentloom.functions.letters import first_application_id, examiner_id
from patentloom.functions.records import record_fields
from patentloom.operators.class_matrix import class_matrix
from patentloom.operators.documents import flatten_documents
from patentloom.operators.records import latest_snapshots, with_timing
from patentloom.plans.examination.records import TIMING_FEATURES
from patentloom.plans.ingest.stores import LANDED_COLUMNS
from patentloom.session import checkpoint
from patentloom.sources.store import OutputFolder, SavedTable
from patentloom.sources.tables import Tables


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int | None], None],
    sink: SavedTable,
    every: str | None = None,
) -> DataFrame:
    """Run ``process_batch`` on each micro-batch, and return the contents of ``sink`` once the query terminates.

    The streaming checkpoint is stored in the directory of ``sink``, since neither is usable without the other.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{sink.path}/_progress"
    ).trigger(**trigger)
    writer.foreachBatch(process_batch).start().awaitTermination()
    if not sink.exists():
        process_batch(sink.spark.createDataFrame([], stream.schema), None)
    return sink.read()


def stream_document_landing(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally ingest cleaned documents, deduplicated by guid. Rows with malformed guids are quarantined."""
    output = OutputFolder(spark, out_dir)
    store = output.table("streamed_documents")
    quarantine = output.table("streamed_documents_quarantine")

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        is_valid = is_document_id("guid")
        rejected = quarantine.unseen(
            batch.filter(~is_valid).dropDuplicates(["guid"]), "guid"
        )
        accepted = store.unseen(batch.filter(is_valid).dropDuplicates(["guid"]), "guid")
        quarantine.append(rejected, batch_id)
        store.append(flatten_documents(accepted), batch_id)

    stream = Tables(spark, data_dir).stream("publications", files_per_batch)
    return run_stream(stream, process_batch, store, every).select(*LANDED_COLUMNS)


def stream_exam_timing_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each application's status and timing. A snapshot applies only if it is newer than the stored one."""
    merge_exprs = {
        name: f"max_by({name}, fetched_at)"
        for name in ("fetched_at", "status", *TIMING_FEATURES)
    }
    timing_table = OutputFolder(spark, out_dir).table(
        "current_timing", merge=merge_exprs
    )

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        timing_table.append(
            with_timing(latest_snapshots(batch)).select("appl_id", *merge_exprs),
            batch_id,
        )

    records = Tables(spark, data_dir).stream("exam_records", files_per_batch)
    snapshots = records.select(
        "appl_id", "fetched_at", *record_fields("status", "history")
    )
    return run_stream(snapshots, process_batch, timing_table, every)


def stream_examiner_caseload(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain exact distinct counts of actions and applications per examiner and year.

    Each action yields two facts for its examiner and year: its action ID and its application ID. A ledger table tracks
    the facts already counted, so only new ones increment the counts. The counts are committed before the ledger; in
    the reverse order, a failure between the commits would make a replayed batch appear to be already counted.
    """
    output = OutputFolder(spark, out_dir)
    merge_exprs = {
        "n_actions": "sum(n_actions)",
        "n_applications": "sum(n_applications)",
        "last_submitted_at": "max(last_submitted_at)",
    }
    caseloads = output.table("caseloads", merge=merge_exprs)
    ledger = output.table("caseloads_ledger")
    fact_key = ["examiner_id", "action_year", "is_action", "fact_id"]

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        facts = batch.selectExpr(
            "*",
            "stack(2, true, string(action_id), false, appl_id) AS (is_action, fact_id)",
        )
        facts = (
            facts.filter("fact_id IS NOT NULL")
            .groupBy(*fact_key)
            .agg(F.max("submitted_at").alias("last_submitted_at"))
        )
        new_facts = checkpoint(ledger.unseen(facts, fact_key))
        increments = new_facts.selectExpr(
            "*",
            "bigint(is_action) AS n_actions",
            "bigint(NOT is_action) AS n_applications",
        )
        caseloads.append(
            increments.select("examiner_id", "action_year", *merge_exprs), batch_id
        )
        ledger.append(new_facts.select(*fact_key), batch_id)

    actions = Tables(spark, data_dir).stream("office_actions", files_per_batch)
    actions = actions.select(
        "action_id",
        "submitted_at",
        examiner_id().alias("examiner_id"),
        year("submitted_at").alias("action_year"),
        first_application_id().alias("appl_id"),
    )
    return run_stream(
        actions.filter("examiner_id IS NOT NULL AND submitted_at IS NOT NULL"),
        process_batch,
        caseloads,
        every,
    )


def stream_class_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the patent-by-class matrices, adding each incoming assignment to its cell exactly once."""
    merge_exprs = {"cell_value": "sum(cell_value)"}
    matrices = OutputFolder(spark, out_dir).table(
        "streamed_class_matrices", partition_by="scheme", merge=merge_exprs
    )

    def process_batch(batch: DataFrame, batch_id: int | None) -> None:
        matrices.append(class_matrix(batch, "class_id", within="scheme"), batch_id)

    assignments = Tables(spark, data_dir).stream("patent_classes", files_per_batch)
    return run_stream(assignments.drop("subclass_id"), process_batch, matrices, every)
