"""Concentration of the active cohort's female and male inventors by organization and CPC class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from patentloom.functions.names import short_name
from patentloom.functions.statistics import comparable
from patentloom.operators.class_matrix import class_memberships, sum_over_classes
from patentloom.operators.joins import semi_join
from patentloom.operators.ordering import rank_extremes
from patentloom.operators.sexing import SEX_LEVELS
from patentloom.operators.shares import (
    compare_shares,
    compare_cumulative_shares,
    level_counts,
    with_percentages,
)
from patentloom.plans.cohorts.active import (
    ACTIVE_AFTER,
    LARGE_COUNTRY_ROWS,
    active_cohort,
)
from patentloom.session import checkpoint
from patentloom.sources.tables import Tables

_CURVE_COLUMNS = (
    "item_rank AS class_rank",
    "female_cum_pct",
    "male_cum_pct",
    "difference",
)


def _count_team_members(
    tables: Tables, group_cols: list[str], active_after: str, out_dir: str | None
) -> DataFrame:
    """Count total, female and male cohort rows per patent and ``group_cols``."""
    cohort = active_cohort(
        tables, ["patent_id", *group_cols, "sex"], active_after, out_dir
    ).dropna(subset=group_cols)
    return cohort.groupBy("patent_id", *group_cols).agg(
        count("*").alias("n_rows"), *level_counts("sex", SEX_LEVELS)
    )


def _class_shares(tables: Tables, teams: DataFrame, group_col: str) -> DataFrame:
    memberships = class_memberships(tables["patent_classes"], "cpc")
    counts = sum_over_classes(
        teams.filter("female + male > 0"), memberships, list(SEX_LEVELS), group_col
    ).drop("scheme")
    return with_percentages(counts, list(SEX_LEVELS), group_col, if_empty=0)


def _aggregate_by_organization(teams: DataFrame) -> DataFrame:
    return teams.groupBy("assignee_id").agg(
        expr("min(organization) AS organization"),
        expr("count_if(female > 0) AS any_female"),
        expr("count_if(female = 0) AS no_female"),
    )


def mark_extreme_organizations(contrasts: DataFrame, n: int) -> DataFrame:
    """Rank organizations by ``difference`` in ``org_rank``, and flag the top and bottom ``n`` as ``is_extreme``."""
    ranked = rank_extremes(
        contrasts, [comparable("difference").desc(), "assignee_id"], n, "org_rank"
    )
    return ranked.withColumn("is_extreme", expr("is_top OR is_bottom")).drop(
        "is_top", "is_bottom"
    )


def country_class_shares(
    spark: SparkSession,
    data_dir: str,
    *,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute the distribution of each country's female and male cohort rows across CPC classes."""
    tables = Tables(spark, data_dir)
    return _class_shares(
        tables,
        _count_team_members(tables, ["country"], active_after, out_dir),
        "country",
    )


def country_class_cumulative(
    spark: SparkSession,
    data_dir: str,
    *,
    n_countries: int = 9,
    n_classes: int = 20,
    large_above: int = LARGE_COUNTRY_ROWS,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute cumulative shares by sex over the classes most common among women, for each of the top countries.

    Includes the ``n_countries`` with the most cohort rows, plus any other with more than ``large_above`` rows.
    """
    tables = Tables(spark, data_dir)
    teams = checkpoint(_count_team_members(tables, ["country"], active_after, out_dir))
    row_counts = teams.groupBy("country").agg(F.sum("n_rows").alias("n_rows"))
    top_countries = row_counts.orderBy(desc("n_rows"), "country").limit(n_countries)
    countries = (
        top_countries.union(row_counts.filter(col("n_rows") > large_above))
        .select("country")
        .distinct()
    )
    curves = compare_cumulative_shares(
        _class_shares(tables, teams, "country"),
        countries,
        "class_id",
        *SEX_LEVELS,
        n_classes,
    )
    return curves.selectExpr("country", "class_id", *_CURVE_COLUMNS)


def organization_sex_contrast(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 20,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank organizations by the difference between their shares of cohort patents with and without a female inventor."""
    teams = _count_team_members(
        Tables(spark, data_dir), ["assignee_id", "organization"], active_after, out_dir
    )
    return mark_extreme_organizations(
        compare_shares(
            _aggregate_by_organization(teams), "any_female", "no_female", if_empty=0
        ),
        n,
    )


def organization_class_cumulative(
    spark: SparkSession,
    data_dir: str,
    *,
    n_organizations: int = 9,
    n_classes: int = 20,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute cumulative shares by sex over the classes most common among women, for the largest organizations."""
    tables = Tables(spark, data_dir)
    teams = checkpoint(
        _count_team_members(
            tables, ["assignee_id", "organization"], active_after, out_dir
        )
    )
    orgs_by_size = _aggregate_by_organization(teams).orderBy(
        expr("any_female + no_female").desc(), "assignee_id"
    )
    top_orgs = orgs_by_size.limit(n_organizations).select(
        "assignee_id", short_name("organization").alias("short_name")
    )
    shares = _class_shares(
        tables, semi_join(teams, top_orgs, "assignee_id"), "assignee_id"
    )
    curves = compare_cumulative_shares(
        shares, top_orgs, "class_id", *SEX_LEVELS, n_classes
    )
    return curves.selectExpr("assignee_id", "class_id", "short_name", *_CURVE_COLUMNS)
