"""Lookup, semi and anti joins that let Spark split skewed partitions at run time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    expr,
    get,
    getbit,
    isnotnull,
    lit,
    substr,
)
from pyspark.sql.types import ArrayType, NumericType, StructField

from patentloom.functions.columns import Names, all_of, as_list
from patentloom.session import checkpoint_to_parquet

# Maximum estimated size, in bytes, of a table that may be broadcast; 0 disables these broadcasts.
BROADCAST_LIMIT_SETTING = "spark.patentloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 << 20
# Per-row hash table overhead, in bytes.
_ROW_OVERHEAD = 64
# Bits per Spark aggregate bitmap, and the number of bitmaps in a 64 MB Bloom filter.
_BLOCK_BITS = 32768
_MAX_FILTER_BLOCKS = 16384


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        return "8"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return f"8 + 8 * coalesce(array_size(`{field.name}`), 0)"
    return f"8 + coalesce(octet_length(string(`{field.name}`)), 0)"


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the memory ``df`` needs as the build side of a hash join. Triggers one scan."""
    row_size_sql = " + ".join([f"{_ROW_OVERHEAD}L", *map(_field_size_sql, df.schema)])
    return df.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def can_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` fits the session's broadcast limit. Estimates ``size_bytes`` if it is not given."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        limit > 0
        and (estimate_size_bytes(df) if size_bytes is None else size_bytes) <= limit
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. The size check scans it, so it should be cheap to recompute.

    Adaptive query execution (AQE) would make the same choice, but only after needlessly shuffling the large side.
    """
    return broadcast(df) if can_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Names,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be heavily skewed, to ``lookup_df``, which has few rows per key.

    AQE broadcasts ``lookup_df`` if it is small, and otherwise splits the skewed partitions. Splitting requires
    both sides to come directly from a shuffle, which is not the case for a table just grouped by the join key.
    Null-safe equality forces a separate shuffle for that table. For the same reason, join lookup tables that
    share a key to each other first, then do a single lookup.
    """
    key_aliases = {key: f"_sought_{key}" for key in as_list(on)}
    key_filter = (
        "true"
        if match_nulls
        else " AND ".join(f"`{key}` IS NOT NULL" for key in key_aliases)
    )
    lookup_df = lookup_df.filter(key_filter).withColumnsRenamed(key_aliases)
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if how != "inner":
        return df.join(lookup_df, condition, how).drop(*key_aliases.values())
    # In an inner join Spark may broadcast df instead of lookup_df, which leaves a hot key to a single task.
    return (
        df.filter(key_filter)
        .join(lookup_df, condition, "left")
        .filter(condition)
        .drop(*key_aliases.values())
    )


def semi_join(df: DataFrame, keys_df: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``."""
    return lookup_join(df, keys_df.select(*as_list(on)).distinct(), on, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Names) -> DataFrame:
    """Return the rows whose key does not occur in ``keys_df``, including those with a null key."""
    return lookup_join(df, keys_df.select(*as_list(on)).distinct(), on, "left_anti")


def flag_matching(
    df: DataFrame, keys_df: DataFrame, on: Names, flag_col: str
) -> DataFrame:
    """Add a Boolean column ``flag_col`` indicating whether each row's key occurs in ``keys_df``."""
    flagged_keys = (
        keys_df.select(*as_list(on)).distinct().withColumn(flag_col, lit(True))
    )
    return lookup_join(df, flagged_keys, on).withColumn(flag_col, isnotnull(flag_col))


def bloom_might_contain(key: str, keys_df: DataFrame, n_keys: int) -> Column:
    """Test whether the column ``key`` is among the ``n_keys`` values in ``keys_df``, with rare false positives.

    Uses a blocked Bloom filter built on the executors, with 64 bits per key up to a fixed maximum size.
    """
    n_blocks = min(n_keys * 64 // _BLOCK_BITS + 1, _MAX_FILTER_BLOCKS)
    block_sql = f"int(pmod(xxhash64(`{key}`), {n_blocks}))"
    bit_exprs = [
        f"int(pmod(xxhash64({seed}, `{key}`), {_BLOCK_BITS}))" for seed in range(4)
    ]
    set_bits = keys_df.selectExpr(
        f"{block_sql} AS block", f"explode(array({', '.join(bit_exprs)})) AS bit"
    )
    set_bits = set_bits.union(
        keys_df.sparkSession.range(0, n_blocks, numPartitions=1).selectExpr(
            "int(id)", "0"
        )
    )
    blocks = set_bits.groupBy("block").agg(expr("bitmap_construct_agg(bit) AS bitmap"))
    bitmap = get(
        blocks.selectExpr(
            "sort_array(collect_list(struct(block, bitmap))).bitmap"
        ).scalar(),
        expr(block_sql),
    )

    def is_bit_set(bit_expr: str) -> Column:
        byte = conv(
            F.hex(substr(bitmap, expr(f"{bit_expr} div 8 + 1"), lit(1))), 16, 10
        ).cast("int")
        return getbit(byte, expr(f"{bit_expr} % 8")) == 1

    return all_of(map(is_bit_set, bit_exprs))


def fetch_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Fetch one wide row, such as a whole document, per key in ``keys_df``, shuffling very few unmatched rows.

    ``deduplicate`` keeps one row per key and defaults to ``dropDuplicates``. A small key set is broadcast and applied
    during the scan. For a large one, a Bloom filter prefilters the scan and the exact join runs after ``deduplicate``,
    which has already removed the skew and whose shuffle the join reuses.
    """
    keys_df = keys_df.select(col(key).cast(df.schema[key].dataType))
    deduplicate = deduplicate or (lambda candidates: candidates.dropDuplicates([key]))
    if can_broadcast(keys_df) or can_broadcast(
        keys_df := checkpoint_to_parquet(keys_df.distinct())
    ):
        return deduplicate(df.join(broadcast(keys_df), key, "left_semi"))
    return deduplicate(
        df.filter(bloom_might_contain(key, keys_df, keys_df.count()))
    ).join(keys_df, key, "left_semi")
