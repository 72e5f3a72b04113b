"""Destination organizations of female and male inventors who relocate and change employer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_distinct, desc_nulls_last, expr

from patentloom.functions.statistics import comparable, pearson
from patentloom.operators.ordering import number_rows
from patentloom.operators.sexing import SEX_LEVELS
from patentloom.operators.shares import contingency_table, compare_shares, level_counts
from patentloom.operators.summaries import unpivot_columns
from patentloom.plans.cohorts.active import ACTIVE_AFTER, active_cohort
from patentloom.plans.cohorts.concentration import mark_extreme_organizations
from patentloom.plans.mobility.moves import county_moves
from patentloom.session import checkpoint
from patentloom.sources.tables import Tables


def _get_organization_moves(
    tables: Tables, active_after: str, out_dir: str | None
) -> DataFrame:
    """Return moves between two different known organizations, with the destination as ``assignee_id``."""
    moves = county_moves(tables, active_after, out_dir).filter(
        "from_assignee != to_assignee"
    )
    return moves.selectExpr(
        "to_assignee AS assignee_id",
        "inventor_id",
        "sex",
        "year(move_date) AS move_year",
    )


def organization_attractiveness(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 20,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each organization's share of female and of male inbound moves from other organizations."""
    tables = Tables(spark, data_dir)
    moves_by_destination = _get_organization_moves(
        tables, active_after, out_dir
    ).groupBy("assignee_id")
    counts = moves_by_destination.agg(
        *level_counts("sex", SEX_LEVELS),
        count_distinct("inventor_id").alias("n_inventors"),
    )
    name_variants = active_cohort(
        tables, ["assignee_id", "organization"], active_after, out_dir
    )
    canonical_names = name_variants.groupBy("assignee_id").agg(
        F.min("organization").alias("organization")
    )
    shares = compare_shares(
        canonical_names.join(counts, "assignee_id"), *SEX_LEVELS, if_empty=0
    )
    return mark_extreme_organizations(shares, n).drop("org_rank")


def _trend_since(year: int) -> Column:
    return pearson(
        "difference",
        expr(f"if(move_year < {int(year)}, NULL, pow(move_year - {int(year)} + 1, 3))"),
    )


def organization_attraction_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 2011,
    recent_from: int = 2018,
    last_year: int = 2021,
    active_after: str = ACTIVE_AFTER,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute each organization's trend in the difference between its female and male shares of inbound moves.

    The trend is the correlation of the yearly differences with the cubed, 1-based year index, which emphasises recent
    years. Only organizations whose difference is nonzero in every year (``is_steady``) are ranked by trend strength.
    """
    inbound_moves = _get_organization_moves(
        Tables(spark, data_dir), active_after, out_dir
    )
    inbound_moves = inbound_moves.filter(
        col("move_year").between(first_year, last_year)
    )
    counts = contingency_table(
        inbound_moves, ["assignee_id", "move_year"], "sex", SEX_LEVELS
    )
    start_years = {"overall": first_year, "recent": recent_from}
    trends = checkpoint(
        compare_shares(counts, *SEX_LEVELS, within="move_year", if_empty=0)
        .groupBy("assignee_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(move_year, difference))) AS by_year"
            )
        )
        .selectExpr(
            "*", f"explode(sequence({int(first_year)}, {int(last_year)})) AS move_year"
        )
        .selectExpr(
            "assignee_id", "move_year", "coalesce(by_year[move_year], 0) AS difference"
        )
        .groupBy("assignee_id")
        .agg(
            bool_and(comparable("difference") != 0).alias("is_steady"),
            *[
                _trend_since(year).alias(f"{name}_trend")
                for name, year in start_years.items()
            ],
        )
    )
    strengths = {name: comparable(F.abs(f"{name}_trend")) for name in start_years}
    steady_trends = unpivot_columns(
        trends.filter("is_steady"), strengths, "period", "strength", keep="assignee_id"
    )
    ranks = (
        number_rows(
            steady_trends,
            [desc_nulls_last("strength"), "assignee_id"],
            "position",
            within="period",
        )
        .groupBy("assignee_id")
        .agg(
            *[
                expr(f"int(max(if(period = '{name}', position, NULL))) AS {name}_rank")
                for name in start_years
            ]
        )
    )
    return trends.join(ranks, "assignee_id", "left")
