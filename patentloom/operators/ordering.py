"""Top-N selection, row numbering and pagination without moving a whole table or group to a single task.

``order_by`` is a list of column names or sort expressions. It must leave no ties, so end it with a unique key.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, xxhash64
from pyspark.sql.types import LongType

from patentloom.functions.columns import ColumnLike, Names, as_list, array_literal
from patentloom.operators.joins import lookup_join
from patentloom.session import checkpoint

Order = Sequence[ColumnLike]


def top_n_per_key(
    df: DataFrame, key: Names, order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies window group limits (of up to 1,000) both before and after the shuffle, so a hot key shuffles
    only ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(key)).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {int(n)}")


def first_per_key(df: DataFrame, key: Names, order_by: Order) -> DataFrame:
    """Return the first row per key, prefiltering each input partition before the shuffle."""
    return top_n_per_key(df, key, order_by, 1, "_first").drop("_first")


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort into partitions of similar size, adding each row's partition id (``_block``) and position in it (``_at``).

    Range boundaries are sampled and vary between runs. The checkpoint freezes them, so partition sizes counted by
    one job remain valid in the next and after an executor is lost.
    """
    position_sql = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33) + 1 AS _at"
    return checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _block", position_sql
        )
    )


def _partition_offsets(sorted_df: DataFrame, size_agg: Column) -> tuple[Column, int]:
    """Return the cumulative size of preceding partitions and the grand total. Collects one number per partition."""
    sizes = dict(sorted_df.groupBy("_block").agg(size_agg).collect())
    offsets = [
        0,
        *accumulate(
            sizes.get(partition_id) or 0
            for partition_id in range(max(sizes, default=0) + 1)
        ),
    ]
    return get(array_literal(offsets, LongType()), "_block"), offsets[-1]


def number_rows(
    df: DataFrame,
    order_by: Order,
    name: str,
    within: Names = (),
    total: str | None = None,
) -> DataFrame:
    """Number the rows from 1 without gaps, over the whole table or ``within`` groups of any size.

    If given, ``total`` names an additional column holding the row count of the table or group.
    """
    group_cols = as_list(within)
    sorted_df = _sort_into_partitions(df, [*group_cols, *order_by])
    offset, n_rows = _partition_offsets(sorted_df, count("*"))
    numbered = sorted_df.withColumn(name, offset + col("_at")).drop("_block", "_at")
    if group_cols:
        group_ranges = numbered.groupBy(*group_cols).agg(
            F.min(name).alias("_start"), count("*").alias("_total")
        )
        numbered = lookup_join(numbered, group_ranges, group_cols, match_nulls=True)
        numbered = numbered.withColumn(name, expr(f"`{name}` - _start + 1")).drop(
            "_start"
        )
    else:
        numbered = numbered.withColumn("_total", expr(f"{n_rows}L"))
    return (
        numbered.drop("_total")
        if total is None
        else numbered.withColumnRenamed("_total", total)
    )


def with_cumulative_sum(
    df: DataFrame, order_by: Order, count_col: str, name: str
) -> DataFrame:
    """Add the running total of the integer column ``count_col``, including the current row."""
    sorted_df = _sort_into_partitions(df, order_by)
    offset, _ = _partition_offsets(sorted_df, F.sum(count_col))
    window = (
        Window.partitionBy("_block")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sorted_df.withColumn(name, offset + F.sum(count_col).over(window)).drop(
        "_block", "_at"
    )


def page(
    df: DataFrame,
    order_by: Order,
    start: int = 0,
    limit: int | None = None,
    name: str = "result_no",
) -> DataFrame:
    """Skip ``start`` rows and return the next ``limit``, or all the rest. ``name`` holds the global row number."""
    if start < 0 or (limit is not None and limit < 0):
        raise ValueError("start and limit must not be negative")
    if limit is None:
        return number_rows(df, order_by, name).filter(f"`{name}` > {int(start)}")
    end = int(start + limit)
    # orderBy + limit avoids a full sort but runs through a single task, so use it only for small limits.
    candidates = df.orderBy(*order_by).limit(end) if end <= 10_000 else df
    return number_rows(candidates, order_by, name).filter(
        f"`{name}` BETWEEN {int(start) + 1} AND {end}"
    )


def top_rows(df: DataFrame, order_by: Order, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows of the table, numbered from 1 in ``rank_col``."""
    return page(df, order_by, limit=n, name=rank_col).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def rank_extremes(
    df: DataFrame, order_by: Order, n: int, rank_col: str, within: Names = ()
) -> DataFrame:
    """Rank all rows in ``rank_col``, flagging the first ``n`` as ``is_top`` and the last ``n`` as ``is_bottom``."""
    ranked = number_rows(df, order_by, rank_col, within, total="_ranked")
    flags = (
        f"`{rank_col}` <= {int(n)} AS is_top",
        f"`{rank_col}` > _ranked - {int(n)} AS is_bottom",
    )
    return ranked.selectExpr("*", *flags).drop("_ranked")


def assign_batches(
    df: DataFrame, order_by: Order, batch_size: int, name: str, within: Names = ()
) -> DataFrame:
    """Number the rows in ``name`` and split them into the fewest consecutive batches of at most ``batch_size``.

    ``fixed_batch`` fills all batches but the last. ``balanced_batch`` keeps their sizes within one row of each other.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one row")
    n_batches = f"((_n + {int(batch_size)} - 1) div {int(batch_size)})"
    return (
        number_rows(df, order_by, name, within, total="_n")
        .selectExpr(
            "*",
            f"`{name}` - 1 AS _i",
            f"_n div {n_batches} AS _small",
            f"_n % {n_batches} AS _n_large",
        )
        .selectExpr(
            "*",
            f"int(_i div {int(batch_size)} + 1) AS fixed_batch",
            "int(greatest(_i div (_small + 1), (_i - _n_large) div _small) + 1) AS balanced_batch",
        )
        .drop("_n", "_i", "_small", "_n_large")
    )


def random_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` distinct rows uniformly. The result depends only on the seed and the row contents."""
    return df.distinct().orderBy(xxhash64(lit(seed), *df.columns), *df.columns).limit(n)
