"""Find hashed features that occur more than once in a corpus, shuffling only a few bytes per feature.

Documents are partitioned into *shards* and features into the same number of *buckets*. Each shard pre-aggregates its
counts and sends one *message* of packed arrays to each bucket, so even a feature found in every document is sent at
most once per shard. Each bucket sums the partial counts and responds with the repeated features.

Features are identified by their bucket plus 32 hash bits. Colliding features are counted together, so a count may be
overestimated, but a repeated feature is never missed.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from patentloom.llm.buffers import (
    buffers_to_binary_column,
    column_to_buffers,
    run_offsets,
    stable_argsort,
)
from patentloom.llm.frames import as_long_id
from patentloom.session import checkpoint_to_parquet

SHARD_BYTES = 8 << 20
# Maximum number of shards or buckets that one task processes sequentially.
SHARDS_PER_TASK = 8
# Per-row overhead added to the text size when sizing shards.
_ROW_BYTES = 64
_MESSAGE_SCHEMA = "shard int, bucket int, features binary, counts binary"


def shard_documents(
    docs: DataFrame,
    shard_bytes: int,
    thin: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, int]:
    """Shard the documents, returning a DataFrame of ``shard``, ``doc_id`` and ``text``, and the number of shards.

    Rows are sharded by id, or by text if the id is null. If the duplicates of any key would fill a shard, all rows are
    distributed individually to avoid skew. In that case ``thin`` runs first, to do any work that needs equal ids
    to be co-located.
    """
    docs = docs.select(as_long_id(docs, "doc_id"), "text")
    shard_key = when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
    key_sizes = docs.groupBy(shard_key).agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("longest")
    )
    total_bytes, max_dup_bytes = key_sizes.selectExpr(
        "coalesce(sum(bytes), 0)", "coalesce(max(bytes - longest), 0)"
    ).first()
    if max_dup_bytes > shard_bytes:
        # Checkpoint the generated ids so that a retried task assigns its rows to the same shards.
        docs = checkpoint_to_parquet(
            (thin(docs) if thin else docs).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        shard_key = xxhash64("number")
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    shards = docs.select(
        pmod(shard_key, lit(n_shards)).cast("int").alias("shard"), "doc_id", "text"
    )
    return repartition_by_shard(shards, "shard", n_shards), n_shards


def repartition_by_shard(df: DataFrame, id_col: str, n_shards: int) -> DataFrame:
    """Assign shards or buckets to partitions round-robin, ignoring the session's shuffle partition setting."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        max(math.ceil(n_shards / SHARDS_PER_TASK), min(n_shards, 8 * n_cores)), id_col
    )


def cogroup_shards(
    shards: DataFrame,
    n_shards: int,
    messages: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each shard with its messages and apply ``func``. The shards are shuffled only once per query."""
    grouped_shards = shards.toDF(*shards.columns).groupBy("shard")
    messages = repartition_by_shard(messages, "shard", n_shards)
    return grouped_shards.cogroup(messages.groupBy("shard")).applyInArrow(
        lambda left, right: func(left, right), schema
    )


def hashes_to_slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to slots, with the bucket id in the high 32 bits and the low 32 bits unchanged."""
    high_mask = ~np.uint64(0xFFFFFFFF)
    return (
        ((hashes >> np.uint64(32)) * np.uint64(n_buckets) & high_mask)
        | (hashes & ~high_mask)
    ).view(np.int64)


def build_messages(
    shard, bucket, offsets: np.ndarray, **arrays: np.ndarray
) -> pa.Table:
    """Build one row per range in ``offsets``, holding its shard, its bucket and that slice of each array."""
    keys = {"shard": shard, "bucket": bucket}
    keys = {
        name: pa.array(np.broadcast_to(value, len(offsets) - 1), pa.int32())
        for name, value in keys.items()
    }
    return pa.table(
        keys
        | {
            name: buffers_to_binary_column(values, offsets)
            for name, values in arrays.items()
        }
    )


def count_features(
    shards: DataFrame, n_shards: int, extract_features: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Count the 64-bit hashes from ``extract_features`` across shards. Read the result with :func:`get_log_counts`."""

    def count_in_shard(shard: pa.Table) -> pa.Table:
        slots = np.sort(hashes_to_slots(extract_features(shard), n_shards))
        runs = run_offsets(slots)
        slots = slots[runs[:-1]]
        counts = np.minimum(np.diff(runs), 0xFFFF).astype(np.uint16)
        offsets = run_offsets(slots >> 32)
        shard_id = shard["shard"][0].as_py()
        buckets = slots[offsets[:-1]] >> 32
        return build_messages(
            shard_id, buckets, offsets, features=slots.astype(np.uint32), counts=counts
        )

    partial_counts = shards.groupBy("shard").applyInArrow(
        count_in_shard, _MESSAGE_SCHEMA
    )
    return (
        repartition_by_shard(partial_counts, "bucket", n_shards)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _MESSAGE_SCHEMA)
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    features, offsets = column_to_buffers(bucket["features"], np.uint32)
    counts, _ = column_to_buffers(bucket["counts"], np.uint16)
    order = stable_argsort(features)
    runs = run_offsets(features[order])
    totals = np.empty(len(features), np.int64)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], runs[:-1], dtype=np.int64), np.diff(runs)
    )
    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated, offsets)
    log_counts = np.ceil(np.log2(totals[repeated])).astype(np.uint8)
    responses = build_messages(
        bucket["shard"],
        bucket["bucket"],
        offsets,
        features=features[repeated],
        counts=log_counts,
    )
    return responses.filter(np.diff(offsets) > 0)


def get_log_counts(
    hashes: np.ndarray, responses: pa.Table, n_shards: int
) -> np.ndarray:
    """Return the corpus-wide ``ceil(log2(count))`` for each of a shard's features; 0 means the feature is unique."""
    features, offsets = column_to_buffers(responses["features"], np.uint32)
    log_counts, _ = column_to_buffers(responses["counts"])
    repeated_slots = (
        np.repeat(
            responses["bucket"].to_numpy().astype(np.int64) << 32, np.diff(offsets)
        )
        | features
    )
    indices = pc.index_in(
        pa.array(hashes_to_slots(hashes, n_shards)), pa.array(repeated_slots)
    ).fill_null(len(repeated_slots))
    return np.append(log_counts, np.uint8(0))[indices.to_numpy()]
