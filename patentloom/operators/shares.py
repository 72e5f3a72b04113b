"""Contingency tables, percentages of totals, and comparisons between two groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, when

from patentloom.functions.columns import Names, as_list
from patentloom.functions.statistics import comparable, percent
from patentloom.operators.grids import fill_grid
from patentloom.operators.joins import flag_matching, lookup_join
from patentloom.operators.ordering import top_rows
from patentloom.session import checkpoint


def level_counts(column: str, levels: Mapping[str, object]) -> list[Column]:
    """Build a count aggregate for each level of ``column``. ``levels`` maps output column names to values."""
    return [
        count_if(col(column) == value).alias(name) for name, value in levels.items()
    ]


def contingency_table(
    df: DataFrame, keys: Names, column: str, levels: Mapping[str, object]
) -> DataFrame:
    """Build a crosstab with one row per key and one count column per level. Other values of ``column`` are ignored."""
    return df.groupBy(*as_list(keys)).agg(*level_counts(column, levels))


def with_totals(
    counts: DataFrame, totals: Mapping[str, str], within: Names = ()
) -> DataFrame:
    """Add grand totals, or totals ``within`` groups, to every row. ``totals`` maps new names to the columns to sum.

    Totals are aggregated separately and joined back, since a window would move each group to a single task. The
    checkpoint avoids computing ``counts`` twice.
    """
    counts = checkpoint(counts)
    group_cols = as_list(within)
    sums = [F.sum(column).alias(name) for name, column in totals.items()]
    if group_cols:
        return lookup_join(
            counts, counts.groupBy(*group_cols).agg(*sums), group_cols, match_nulls=True
        )
    with_sums = counts.withColumn("_sums", counts.agg(struct(*sums)).scalar())
    return with_sums.select("*", "_sums.*").drop("_sums")


def with_percentages(
    counts: DataFrame,
    measures: Sequence[str],
    within: Names = (),
    if_empty: float | None = None,
) -> DataFrame:
    """Add ``<measure>_pct``: each measure as a percentage of its sum, or ``if_empty`` where that sum is zero."""
    totals = {f"_all_{measure}": measure for measure in measures}
    percentages = {
        f"{measure}_pct": percent(measure, total, if_empty)
        for total, measure in totals.items()
    }
    return with_totals(counts, totals, within).withColumns(percentages).drop(*totals)


def compare_shares(
    counts: DataFrame,
    first: str,
    second: str,
    within: Names = (),
    if_empty: float | None = None,
) -> DataFrame:
    """Add the percentages of two count columns, and their ``difference`` in percentage points."""
    shares = with_percentages(counts, [first, second], within, if_empty)
    return shares.withColumn("difference", expr(f"`{first}_pct` - `{second}_pct`"))


def compare_cumulative_shares(
    shares: DataFrame, groups: DataFrame, item_col: str, first: str, second: str, n: int
) -> DataFrame:
    """Compare the cumulative percentages of two populations over the top ``n`` items, for each group.

    ``shares`` has both ``_pct`` columns per group and item, and the first column of ``groups`` is the group key.
    Items are ranked by their mean percentage of ``first`` over ``groups``. The result has one row per group and top
    item, with ``item_rank``, both ``_cum_pct`` columns and their ``difference``.
    """
    group_col = groups.columns[0]
    shares = checkpoint(shares)
    groups = checkpoint(groups)
    weighted_pct = when(
        col("_chosen"), col(f"{first}_pct") / max(groups.count(), 1)
    ).otherwise(0.0)
    means = (
        flag_matching(shares, groups, group_col, "_chosen")
        .groupBy(item_col)
        .agg(F.sum(weighted_pct).alias("_mean"))
    )
    top_items = top_rows(
        means, [comparable("_mean").desc(), item_col], n, "item_rank"
    ).drop("_mean")
    grid = fill_grid(shares, groups, top_items, [f"{first}_pct", f"{second}_pct"])
    window = Window.partitionBy(group_col).orderBy("item_rank")
    cumulative = grid.withColumns(
        {
            f"{name}_cum_pct": F.sum(f"{name}_pct").over(window)
            for name in (first, second)
        }
    )
    return cumulative.withColumn(
        "difference", expr(f"`{first}_cum_pct` - `{second}_cum_pct`")
    )
