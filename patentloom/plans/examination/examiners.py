"""Examiner names, rejections and turnaround times derived from office actions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from patentloom.functions.letters import MAIL_DOMAIN
from patentloom.functions.records import record_field
from patentloom.functions.timelines import first_listed_date
from patentloom.operators.actions import (
    aggregate_examiners,
    extract_examiner_names,
    linked_actions,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import latest_snapshots, records_of
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables, read_table

# Event codes for a case being forwarded to its examiner, and for the examiner's rejections and allowances.
FORWARDED_PATTERN = r"^FWDX$"
ACTION_PATTERN = r"^(CTNF|CTFR|EX\.R|N/=\.)"


def office_action_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten office actions into one row per rejection, with its ground, claims and citations."""
    actions = read_table(spark, data_dir, "office_actions").filter(
        "size(rejections) > 0"
    )
    context_cols = (
        "get(application_numbers, 0) AS application_number",
        "sections.art_unit",
        "sections.document_code",
    )
    return (
        actions.selectExpr("action_id", *context_cols, "rejections")
        .dropDuplicates(["action_id"])
        .selectExpr("*", "posexplode(rejections) AS (index, rejection)")
        .selectExpr(
            "action_id",
            "index + 1 AS rejection_no",
            "application_number",
            "art_unit",
            "document_code",
            "rejection.ground",
            "rejection.claim_numbers",
            "rejection.cited.guid AS cited_guid",
            "rejection.cited.paragraph AS cited_paragraph",
        )
    )


def examiner_name_in_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the examiner's name from the contact sentence of every office action."""
    return extract_examiner_names(read_table(spark, data_dir, "office_actions")).drop(
        "signed_name"
    )


def examiner_name_signed(
    spark: SparkSession, data_dir: str, *, mail_domain: str = MAIL_DOMAIN
) -> DataFrame:
    """Extract the examiner's name from the signature block of every office action."""
    return extract_examiner_names(
        read_table(spark, data_dir, "office_actions"), mail_domain
    ).drop("intext")


def examiner_directory(
    spark: SparkSession, data_dir: str, *, mail_domain: str = MAIL_DOMAIN
) -> DataFrame:
    """Return one row per examiner, with their most complete name variants and office action count."""
    return aggregate_examiners(
        extract_examiner_names(
            read_table(spark, data_dir, "office_actions"), mail_domain
        )
    )


def examiner_examination_times(
    spark: SparkSession,
    data_dir: str,
    *,
    examiner: str | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compute the days from the first listed forwarding to the first listed action, per examiner and application.

    Histories usually list the newest event first, so this is the latest turnaround time. It is negative while a case
    awaits another action. If ``examiner`` is given, filter to that examiner and save their actions and records as JSON.
    """
    tables = Tables(spark, data_dir)
    actions = linked_actions(tables["office_actions"])
    records = tables["exam_records"]
    if examiner is not None:
        examiner = str(examiner).strip()
        output = OutputFolder(spark, out_dir, overwrite).for_request(
            "examiner", examiner=examiner
        )
        examiner_actions = actions.filter(
            col("examiner_id") == examiner
        ).dropDuplicates(["action_id"])
        actions = output.keep("actions", lambda: examiner_actions, "json.gz")
        records = output.keep(
            "records", lambda: records_of(tables["exam_records"], actions), "json.gz"
        )
    dates = latest_snapshots(
        records,
        first_listed_date(record_field("history"), FORWARDED_PATTERN).alias(
            "forwarded_date"
        ),
        first_listed_date(record_field("history"), ACTION_PATTERN).alias("action_date"),
    )
    durations = (
        dates.drop("fetched_at")
        .dropna()
        .withColumn("days", datediff("action_date", "forwarded_date"))
    )
    return lookup_join(
        actions.select("examiner_id", "appl_id").distinct(),
        durations,
        "appl_id",
        "inner",
    )
