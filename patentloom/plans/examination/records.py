"""Examination timing, features and inventors, derived from the latest record of each application."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    percentile_approx,
    substring,
    substring_index,
    trim,
)

from patentloom.functions.columns import first_element, list_size
from patentloom.functions.identifiers import normalize_application_id
from patentloom.functions.text import empty_to_null
from patentloom.functions.timelines import DEFAULT_SPANS, Span
from patentloom.operators.documents import GRANTS, explode_document_inventors
from patentloom.operators.events import pair_events
from patentloom.operators.joins import lookup_join
from patentloom.operators.records import (
    FEATURE_SOURCES,
    INVENTOR_SOURCES,
    event_spans,
    explode_inventors,
    get_latest_fields,
    timing_measures_if_acted_on,
    with_features,
    with_timing,
)
from patentloom.operators.summaries import correlation_matrix
from patentloom.plans.ingest.stores import load_snapshots
from patentloom.session import checkpoint
from patentloom.sources.json_pages import bundled_records, open_exam_bundles
from patentloom.sources.json_records import JsonFiles, read_exam_bundles
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables, read_table

TIMING_FEATURES = (
    "classification_days",
    "first_action_days",
    "n_actions",
    "any_accept",
)
CASE_FEATURES = (
    "status",
    "category",
    "business",
    "first_inventor",
    "classification",
    *TIMING_FEATURES,
)
PERSON_COLUMNS = (
    "first_name",
    "middle_name",
    "last_name",
    "country",
    "state_code",
    "city",
)
USAGE_SPANS = {
    "Signup to Response": Span(
        start="^signup$", end="^(purchase|view)$", stop="^error$"
    ),
    "Visit to Purchase": Span(
        start="^(click|view)$", end="^purchase$", stop="^signup$"
    ),
}


def _read_latest_fields(
    spark: SparkSession, data_dir: str, *field_names: str
) -> DataFrame:
    return get_latest_fields(
        read_table(spark, data_dir, "exam_records"), *field_names
    ).drop("fetched_at")


def event_span_timing(
    spark: SparkSession, data_dir: str, *, spans: Mapping[str, Span] = DEFAULT_SPANS
) -> DataFrame:
    """Pair the start and end events in each prosecution history and compute each span's duration in days.

    ``spans`` maps span names to regex patterns for the event codes that start, end and cancel the span.
    """
    return event_spans(_read_latest_fields(spark, data_dir, "history"), spans)


def application_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each examination: each phase's first duration, the examiner action count and an acceptance flag."""
    return with_timing(_read_latest_fields(spark, data_dir, "history"))


def event_table_timing(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | DataFrame = "events",
    record: str | None = "user_id",
    date: str = "ts",
    code: str = "event_type",
    order: Sequence[str] | None = None,
    spans: Mapping[str, Span] | None = None,
) -> DataFrame:
    """Compute span durations from a flat, unordered event table with a date and an event code per row.

    ``table`` is a DataFrame or the name of a table in the data folder, and ``order`` lists the tie-breaker columns
    for events with the same date. For the ``events`` usage log, ``order`` defaults to ``event_id`` and ``spans`` to
    ``USAGE_SPANS``. For any other table, ``spans`` defaults to the examination phases.
    """
    is_usage_log = isinstance(table, str) and table == "events"
    events = read_table(spark, data_dir, table) if isinstance(table, str) else table
    order = (["event_id"] if is_usage_log else []) if order is None else order
    return pair_events(
        events,
        record,
        date,
        code,
        spans or (USAGE_SPANS if is_usage_log else DEFAULT_SPANS),
        order,
    )


def exam_bundles_to_timing(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Load examination bundles into the saved ``exam_records`` table and return each application's latest timing.

    Reads the landed ``exam_bundle`` files, or the files in ``folder``, which may be of any size and use their
    modification time as the fetch time. Other examination analyses also read the refreshed table when ``out_dir``
    is their first data folder.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)
    if folder is None:
        parsed_bundles = checkpoint(open_exam_bundles(tables.landed("exam_bundle")))
        bundles = JsonFiles(
            parsed_bundles,
            lambda selected_files: bundled_records(selected_files, "landed_at"),
        )
    else:
        bundles = read_exam_bundles(spark, folder, "landed_at")
    load_snapshots(bundles, tables.find("exam_records"), output)
    snapshots = read_table(spark, output.path, "exam_records")
    snapshot_counts = snapshots.groupBy("appl_id").agg(count("*").alias("n_snapshots"))
    latest_records = snapshot_counts.join(
        get_latest_fields(snapshots, "status", "history"), "appl_id"
    )
    return with_timing(latest_records.withColumn("n_events", list_size("history")))


def grant_processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grant's days from filing to publication, along with the means for its CPC group and US class."""
    cpc_group = substring(trim(substring_index("cpc_inventive", ";", 1)), 1, 4)
    grants = read_table(spark, data_dir, "publications").filter(
        col("source_db") == GRANTS
    )
    grants = grants.select(
        "guid",
        "filing_date",
        "date_published",
        datediff("date_published", "filing_date").alias("processing_days"),
        empty_to_null(cpc_group).alias("cpc_group"),
        normalize_application_id("application_number").alias("appl_id"),
    ).distinct()
    main_class = first_element("classifications")["nationalClass"].alias(
        "uspc_mainclass"
    )
    classes = _read_latest_fields(spark, data_dir, "classifications").select(
        "appl_id", main_class
    )
    result = grants = checkpoint(
        lookup_join(grants, classes, "appl_id").drop("appl_id")
    )
    for group_key in ("cpc_group", "uspc_mainclass"):
        means = grants.groupBy(group_key).agg(
            avg("processing_days").alias(f"{group_key}_mean_days")
        )
        result = lookup_join(result, means, group_key).select(
            *result.drop(group_key).columns, *means.columns
        )
    return result


def timing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the timing measures for applications with an examiner action."""
    return correlation_matrix(
        application_timing_summary(spark, data_dir),
        timing_measures_if_acted_on(),
        "measure",
    )


def approx_span_quartiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate duration quartiles per art unit and span, within a rank error of 1 / ``accuracy``."""
    pairs = event_spans(
        _read_latest_fields(spark, data_dir, "art_unit", "history").filter(
            "art_unit IS NOT NULL"
        )
    )
    summary = pairs.groupBy("art_unit", "span").agg(
        count("*").alias("n_pairs"),
        F.min("days").alias("min_days"),
        percentile_approx("days", [0.25, 0.5, 0.75], accuracy).alias("quartiles"),
        F.max("days").alias("max_days"),
    )
    quartiles = [
        f"quartiles[{index}] AS {name}_days"
        for index, name in enumerate(("q1", "median", "q3"))
    ]
    return summary.selectExpr(
        "art_unit", "span", "n_pairs", "min_days", *quartiles, "max_days"
    )


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each application's nested record into one row of features for analysis."""
    features = with_features(_read_latest_fields(spark, data_dir, *FEATURE_SOURCES))
    return features.select("appl_id", "publication_date", "art_unit", *CASE_FEATURES)


def inventors_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract inventor names and addresses from examination records."""
    inventors = explode_inventors(
        _read_latest_fields(spark, data_dir, *INVENTOR_SOURCES)
    )
    return inventors.select(
        "appl_id", "inventor_no", "guid", "application_number", *PERSON_COLUMNS
    )


def inventors_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract inventors from published documents, in the same format as ``inventors_from_records``."""
    return explode_document_inventors(read_table(spark, data_dir, "publications"))
