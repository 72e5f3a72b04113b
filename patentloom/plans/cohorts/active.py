"""The active cohort: full patent histories of inventors who were granted a patent after a cut-off date.

Reports read the cohort from ``out_dir`` if it has been saved there for the same cut-off, and otherwise derive only
the columns they need.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from patentloom.operators.joins import lookup_join
from patentloom.operators.sexing import SEX_LEVELS
from patentloom.operators.shares import level_counts
from patentloom.operators.summaries import five_number_summary, unpivot_measures
from patentloom.plans.cohorts.fields import field_membership
from patentloom.plans.inventors.enrichment import (
    ENRICHED_COLUMNS,
    TEAM_COLUMNS,
    enrich_links,
)
from patentloom.session import checkpoint
from patentloom.sources.store import OutputFolder, SavedTable
from patentloom.sources.tables import Tables

ACTIVE_AFTER = "2020-12-31"
CAREER_COLUMNS = ("n_patents", "first_date", "last_date")
COHORT_COLUMNS = (*ENRICHED_COLUMNS, *CAREER_COLUMNS, "field_group")
# Countries with more cohort rows than this threshold are considered large.
LARGE_COUNTRY_ROWS = 100_000


def recent_links(tables: Tables, active_after: str = ACTIVE_AFTER) -> DataFrame:
    """Return the ``patent_inventors`` rows for patents granted after the cut-off date."""
    recent_patents = (
        tables["patents"].filter(col("patent_date") > active_after).select("patent_id")
    )
    return lookup_join(
        tables["patent_inventors"], recent_patents, "patent_id", "left_semi"
    )


def _derive_cohort(
    tables: Tables, active_after: str, columns: Sequence[str]
) -> DataFrame:
    if set(columns) & set(CAREER_COLUMNS):
        by_inventor = lookup_join(
            tables["patent_inventors"], tables["patents"], "patent_id"
        ).groupBy("inventor_id")
        active = by_inventor.agg(
            count("*").alias("n_patents"),
            F.min("patent_date").alias("first_date"),
            F.max("patent_date").alias("last_date"),
        ).filter(col("last_date") > active_after)
    else:
        active = recent_links(tables, active_after).select("inventor_id").distinct()
    return enrich_links(
        tables,
        columns,
        active,
        [field_membership(tables)] if "field_group" in columns else [],
    )


def _cohort_table(
    spark: SparkSession, out_dir: str | None, active_after: str
) -> SavedTable:
    return (
        OutputFolder(spark, out_dir)
        .for_request("active_cohort", active_after=active_after)
        .table("rows")
    )


def active_cohort(
    tables: Tables,
    columns: Sequence[str],
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the requested ``COHORT_COLUMNS`` from the saved table if it exists, or derive them from the input tables."""
    saved = _cohort_table(tables.spark, out_dir, active_after)
    return (
        saved.read().select(*columns)
        if saved.exists()
        else _derive_cohort(tables, active_after, columns)
    )


def active_inventor_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build and save the enriched patent histories of all active inventors, with per-inventor career statistics.

    Team sizes count active inventors only. The saved table has all ``COHORT_COLUMNS``.
    """
    cohort = _cohort_table(spark, out_dir, active_after).read_or_build(
        lambda: _derive_cohort(Tables(spark, data_dir), active_after, COHORT_COLUMNS),
        overwrite,
    )
    return cohort.drop(
        "patent_type",
        "kind_code",
        "num_claims",
        "withdrawn",
        "assignee_type",
        "flag_sex",
    )


def cohort_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute exact quartiles and means of the cohort's team sizes, country counts, patent counts and career dates.

    Dates are expressed as days since the Unix epoch. Patent counts are deduplicated per inventor; the other measures
    are computed over all rows.
    """
    columns = ["inventor_id", *TEAM_COLUMNS, *CAREER_COLUMNS]
    cohort = checkpoint(
        active_cohort(Tables(spark, data_dir), columns, active_after, out_dir)
    )
    epoch_days = {name: unix_date(name) for name in ("first_date", "last_date")}
    per_row = unpivot_measures(
        cohort, {**{name: name for name in TEAM_COLUMNS}, **epoch_days}
    )
    per_inventor = unpivot_measures(
        cohort.select("inventor_id", "n_patents").distinct(), {"n_patents": "n_patents"}
    )
    return five_number_summary(per_row.union(per_inventor))


def cohort_country_proportions(
    spark: SparkSession,
    data_dir: str,
    *,
    large_above: int = LARGE_COUNTRY_ROWS,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the female share of cohort rows per country, using sex inferred from given names."""
    cohort = active_cohort(
        Tables(spark, data_dir), ["country", "name_sex"], active_after, out_dir
    )
    counts = cohort.groupBy("country").agg(
        *level_counts("name_sex", SEX_LEVELS), count("*").alias("n_rows")
    )
    return counts.filter("female + male > 0").selectExpr(
        "*",
        "female / (female + male) AS proportion_female",
        f"n_rows > {int(large_above)} AS is_large",
    )
