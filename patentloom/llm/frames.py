"""DataFrame helpers shared by the operators."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    sequence,
    sha2,
    shiftrightunsigned,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from patentloom.functions.columns import ColumnLike, as_column, let
from patentloom.operators.ordering import Order, top_n_per_key
from patentloom.session import checkpoint_to_parquet

# Text spans with zero-based offsets and an exclusive end.
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Maximum size of a table that is rewritten for parallelism, and minimum input size per task.
MAX_SPREAD_BYTES = 128 << 20
_TASK_BYTES = 1 << 20
_BATCH_ROWS = 4096


def ensure_parallelism(table: DataFrame) -> DataFrame:
    """Repartition a small file-backed table so that multiple cores can read it in parallel.

    A small file usually has a single row group, so one task would do all of its text processing. A table with very
    few such files is rewritten with up to one file per core. Any other table is returned unchanged.
    """
    size_bytes = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = min(
        table.sparkSession.sparkContext.defaultParallelism, size_bytes // _TASK_BYTES
    )
    if size_bytes > MAX_SPREAD_BYTES or n_tasks < 2 * max(len(table.inputFiles()), 1):
        return table
    return checkpoint_to_parquet(table.repartition(n_tasks))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def as_long_id(rows: DataFrame, name: str) -> Column:
    """Cast an id column to long, failing fast with ``TypeError`` if it is not an integral type."""
    if not isinstance(data_type := rows.select(name).schema[0].dataType, IntegralType):
        raise TypeError(
            f"{name} must be a whole number, not {data_type.simpleString()}; number_rows can give one"
        )
    return F.col(name).cast("long")


def serialize_other_columns(rows: DataFrame, *excluded: str) -> Column:
    """Serialize all columns except ``excluded`` to JSON, as a tiebreaker that does not depend on row order."""
    other_cols = [
        rows[index].alias(f"_{index}")
        for index, name in enumerate(rows.columns)
        if name not in excluded
    ]
    return to_json(F.struct(*other_cols)) if other_cols else lit(None).cast("string")


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    tmp_col = unique_column_name(rows, "_fields")
    rows = rows.withColumn(tmp_col, struct)
    return rows.withColumns(
        {name: rows[tmp_col][name] for name in rows.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def deduplicate_by_key(rows: DataFrame, key: str, order: Order) -> DataFrame:
    """Keep the first row per key, avoiding column name collisions. Hot keys are reduced before the shuffle."""
    rank_col = unique_column_name(rows, "_rank")
    return top_n_per_key(rows, key, order, 1, rank_col).drop(rank_col)


def uniform_hash(*key: ColumnLike) -> Column:
    """Hash the key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*key), 11) / float(1 << 53)


def bounded_sample(
    rows: DataFrame, key: str, size: int, n_rows: int | None = None
) -> DataFrame:
    """Sample the ``size`` rows with the lowest key hashes, pre-filtering so that few rows reach the final task.

    The filter needs the row count, so this triggers a count unless ``n_rows`` is given.
    """
    fraction = (1.2 * size + 100) / max(rows.count() if n_rows is None else n_rows, 1)
    return (
        rows.where(uniform_hash(key) < fraction)
        .orderBy(uniform_hash(key), *rows.columns)
        .limit(size)
    )


def replace_spans(text: ColumnLike, spans: ColumnLike, replacement: str) -> Column:
    """Replace each span of ``text`` with ``replacement``. ``spans`` must be sorted, disjoint code point ranges."""
    text, spans = as_column(text), as_column(spans)

    def extract_gap(utf32: Column, ranges: Column, index: Column) -> Column:
        start = coalesce(get(ranges, index - 1)["end"], lit(0)) * 4
        end = coalesce(get(ranges, index)["start"] * 4, length(utf32))
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return decode(
            concat(
                lit("\ufeff".encode("utf-32-be")), substr(utf32, start + 1, end - start)
            ),
            "UTF-32",
        )

    def rebuild_text(utf32: Column, ranges: Column) -> Column:
        parts = transform(
            sequence(lit(0), F.size(ranges)),
            lambda index: extract_gap(utf32, ranges, index),
        )
        return array_join(parts, replacement)

    # UTF-32 is fixed-width, so each part can be sliced without scanning the text before it.
    replaced = let(
        encode(text, "UTF-32"),
        lambda utf32: let(spans, lambda ranges: rebuild_text(utf32, ranges)),
    )
    return when(F.size(spans) > 0, replaced).otherwise(text)


def map_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [pa.array(*col) for col in zip(zip(*chunk), arrow_schema.types)],
                schema=arrow_schema,
            )

    return rows.mapInArrow(map_partition, schema)


def hash_sorted_lists(chunks: DataFrame, key: Sequence[str], values: str) -> DataFrame:
    """Compute the ``sha256`` of each key's comma-joined ``values``, an ascending list of numbers split into chunks.

    Single-chunk lists are hashed without repartitioning. SHA-256 is sequential, so the chunks of a longer list are
    streamed through it in order and are never all in memory at once.
    """
    text = array_join(F.col(values).cast("array<string>"), ",")
    chunks = chunks.select(*key, get(values, 0).alias("first"), text.alias("text"))
    split_keys = checkpoint_to_parquet(
        chunks.groupBy(*key).count().where("count > 1").drop("count")
    )
    digest = sha2("text", 256).alias("sha256")
    if split_keys.isEmpty():
        return chunks.select(*key, digest)

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for group_key, group in groupby(rows, lambda row: row[:-1]):
            hasher = hashlib.sha256(next(group)[-1].encode())
            for row in group:
                hasher.update(f",{row[-1]}".encode())
            yield *group_key, hasher.hexdigest()

    single_chunk = chunks.join(split_keys, list(key), "left_anti").select(*key, digest)
    multi_chunk = (
        chunks.join(split_keys, list(key), "left_semi")
        .repartition(*key)
        .sortWithinPartitions(*key, "first")
    )
    return single_chunk.union(
        map_rows(multi_chunk.drop("first"), hash_partition, single_chunk.schema.toDDL())
    )
