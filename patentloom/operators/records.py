"""Extract the latest snapshots, timing measures, features and inventors from examination records.

Only selecting the latest snapshot requires a shuffle. All other transformations are row-level.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, desc, explode, expr, inline, lit, posexplode

from patentloom.functions.columns import ColumnLike
from patentloom.functions.identifiers import document_id, slashed_application_number
from patentloom.functions.parsing import iso_day
from patentloom.functions.records import (
    format_classifications,
    contact_person,
    inventor_contacts,
    record_fields,
)
from patentloom.functions.timelines import (
    ACTION,
    ASSIGNMENT,
    CLASSIFICATION,
    DEFAULT_SPANS,
    Span,
    span_pairs,
)
from patentloom.operators.joins import fetch_by_keys
from patentloom.operators.ordering import first_per_key

# Non-final and final rejection codes. Any other action counts as an acceptance.
REJECTION_CODES = ("CTNF", "CTFR")
TIMING_MEASURES = (
    "classification_days",
    "assignment_days",
    "first_action_days",
    "mean_action_days",
    "n_actions",
)

FEATURE_SOURCES = (
    "publication_date",
    "art_unit",
    "status",
    "category",
    "business",
    "first_inventor",
    "classifications",
    "history",
)
INVENTOR_SOURCES = ("publication_number", "application_number", "parties")


def latest_snapshots(records: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return the latest snapshot per application. Pass ``columns`` to prune the rest from the scan and shuffle."""
    snapshots = (
        records.select("appl_id", "fetched_at", *columns) if columns else records
    )
    return first_per_key(snapshots, "appl_id", [desc("fetched_at")])


def get_latest_fields(records: DataFrame, *field_names: str) -> DataFrame:
    """Return the given fields from each application's latest record."""
    return latest_snapshots(records, *record_fields(*field_names))


def records_of(records: DataFrame, applications: DataFrame) -> DataFrame:
    """Return the latest record for each ``appl_id`` in ``applications``."""
    return fetch_by_keys(records, applications, "appl_id", latest_snapshots)


def event_spans(
    histories: DataFrame, spans: Mapping[str, Span] = DEFAULT_SPANS
) -> DataFrame:
    """Explode ``history`` into one row per ``span`` and event pair, keeping the other columns."""
    other_cols = histories.drop("history").columns
    per_span = histories.select(
        *other_cols, explode(span_pairs("history", spans)).alias("span", "pairs")
    )
    return per_span.select(*other_cols, "span", inline("pairs"))


def with_timing(histories: DataFrame) -> DataFrame:
    """Replace the ``history`` column with ``TIMING_MEASURES`` and ``any_accept``."""
    actions_sql = f"_pairs['{ACTION}']"
    return (
        histories.withColumn("_pairs", span_pairs("history"))
        .selectExpr(
            "*",
            f"get(_pairs['{CLASSIFICATION}'], 0).days AS classification_days",
            f"get(_pairs['{ASSIGNMENT}'], 0).days AS assignment_days",
            f"get({actions_sql}, 0).days AS first_action_days",
            f"try_divide(aggregate({actions_sql}.days, 0L, (a, b) -> a + b), size({actions_sql})) AS mean_action_days",
            f"coalesce(array_size({actions_sql}), 0) AS n_actions",
            f"coalesce(exists({actions_sql}.end_event, code -> code NOT IN {REJECTION_CODES}), false) AS any_accept",
        )
        .drop("history", "_pairs")
    )


def timing_measures_if_acted_on() -> dict[str, Column]:
    """Return expressions for ``TIMING_MEASURES`` that are null for applications with no examiner action.

    Spark would push an equivalent filter below the timing projection, computing each history's event pairs twice.
    """
    return {
        name: expr(f"if(first_action_days IS NULL, NULL, {name})")
        for name in TIMING_MEASURES
    }


def with_features(fields_df: DataFrame) -> DataFrame:
    """Derive flat features for analysis, including timing measures, from the ``FEATURE_SOURCES`` columns."""
    features = {
        "publication_date": iso_day("publication_date"),
        "first_inventor": coalesce("first_inventor", lit("false")),
        "classification": format_classifications("classifications"),
    }
    return with_timing(fields_df.withColumns(features).drop("classifications"))


def explode_inventors(fields_df: DataFrame) -> DataFrame:
    """Explode the ``INVENTOR_SOURCES`` columns into one row per inventor, keeping the other columns."""
    with_ids = fields_df.withColumns(
        {
            "guid": coalesce(document_id("publication_number"), lit("")),
            "application_number": slashed_application_number(
                "application_number", allow_prefix=True
            ),
        }
    )
    other_cols = with_ids.drop("parties", "publication_number").columns
    return (
        with_ids.select(
            *other_cols,
            posexplode(inventor_contacts("parties")).alias("index", "contact"),
        )
        .withColumn("person", contact_person("contact"))
        .selectExpr(
            *other_cols,
            "index + 1 AS inventor_no",
            "person.firstName AS first_name",
            "person.middleName AS middle_name",
            "person.lastName AS last_name",
            "contact.countryCode AS country",
            "contact.geographicRegionName.value AS state_code",
            "contact.cityName AS city",
        )
    )
