"""Choose and derive partition columns for writing a dataset."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from patentloom.functions.columns import as_list

# Roughly enough partitions for effective partition pruning without producing small files.
TARGET_PARTITIONS = 20

Partitioning = (
    str | Sequence[str] | Mapping[str, str | Column | Callable[[DataFrame], Column]]
)


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return ``column_no``, ``column_name`` and the exact ``distinct_values`` per column, counting null as a value.

    All columns share one scan and one shuffle. Long values are hashed with SHA-256 before the shuffle.
    """
    columns = df.columns
    casts_sql = ", ".join(f"string(`{name}`)" for name in columns)
    unpivoted = df.selectExpr(f"posexplode(array({casts_sql})) AS (column_no, cell)")
    distinct_df = unpivoted.selectExpr(
        "column_no", "if(octet_length(cell) < 64, cell, sha2(cell, 256))"
    ).distinct()
    zero_counts = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    grouped = (
        distinct_df.selectExpr("column_no", "1 AS n")
        .union(zero_counts)
        .groupBy("column_no")
    )
    return grouped.agg(F.sum("n").alias("distinct_values")).withColumn(
        "column_name", get(lit(columns), "column_no")
    )


def choose_partition_column(df: DataFrame, target: int = TARGET_PARTITIONS) -> str:
    """Return the column whose cardinality is closest to ``target``, preferring the leftmost on ties.

    Approximate counts, which do not shuffle the values, first rule out columns that miss the target by far more than
    the estimation error, such as ids and titles. Only the remaining candidates are counted exactly.
    """
    estimates = df.selectExpr(
        *[f"approx_count_distinct(`{name}`) AS `{name}`" for name in df.columns]
    ).first()
    max_cardinality = 2 * (
        target + min(abs(estimate - target) for estimate in estimates)
    )
    candidates = [
        name
        for name, estimate in estimates.asDict().items()
        if estimate <= max_cardinality
    ]
    counts = distinct_counts(df.select(*candidates)).collect()
    return min(
        counts, key=lambda row: (abs(row.distinct_values - target), row.column_no)
    ).column_name


def derive_partitions(
    df: DataFrame, partition_by: Partitioning
) -> tuple[DataFrame, list[str]]:
    """Prepare ``df`` for a partitioned write and return it with the partition column names.

    ``partition_by`` names existing columns, or maps new names to a SQL expression, a column, or a function of ``df``.
    Rebalancing compacts each partition into few files, but spreads a very large partition over many tasks.
    """
    if isinstance(partition_by, Mapping):
        for name, expr in partition_by.items():
            if isinstance(expr, str):
                expr = F.expr(expr)
            df = df.withColumn(name, expr if isinstance(expr, Column) else expr(df))
        partition_by = list(partition_by)
    partition_cols = as_list(partition_by)
    return (
        df.hint("rebalance", *partition_cols) if partition_cols else df
    ), partition_cols
