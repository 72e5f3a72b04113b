"""Mix data sources to target weights using systematic sampling.

A document's expected copy count is its source's target size divided by the source's actual size. The cumulative sum
of these counts within a source, shifted by a single random offset, assigns each document an interval. The document
is sampled once for each integer in its interval.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from patentloom.functions.columns import array_literal
from patentloom.llm.frames import (
    deduplicate_by_key,
    serialize_other_columns,
    unique_column_name,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import number_rows, with_cumulative_sum
from patentloom.session import checkpoint_to_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fixed-point scale for expected copy counts. Integer sums are deterministic regardless of summation order.
_PARTS = 1 << 22
_COPIES_PER_RUN = 1 << 14

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row of ``docs`` to include in the mix.

    A budget of ``total_share`` times the total word count is split across sources by ``weights``: either a mapping from
    source to weight (default 0), or a list cycled over the sources in code point order, nulls last. Each target is
    capped at ``max_epochs`` times the source's size; the excess is redistributed by weight to sources below their cap.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and a ``content``
    hash. ``copies`` is the expected count rounded down or up. Sorting documents by size keeps each source's deviation
    from its target within the size of its longest document. Sampling is deterministic given the rows and ``seed``.

    Null is treated as a separate source, null text has zero words, and sources with no words are not sampled.
    Duplicate rows are counted separately, and empty input gives an empty plan. Words are counted without truncating or
    shuffling the text. Columns other than ``doc_id``, ``source`` and ``text`` are only used as tiebreakers.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total_share, max_epochs) < 0:
        raise ValueError(
            "weights are needed, and weights, total_share and max_epochs must not be negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            "doc_id",
            "source",
            word_count.alias("size"),
            _row_hash(docs).alias("content"),
        )
    )
    sources = checkpoint_to_parquet(
        _assign_weights(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
    )
    sources = sources.select(
        "source",
        "source_size",
        _target_word_count(sources, total_share, max_epochs).alias("target"),
    )

    expected_copies = coalesce(
        F.round(try_divide("target", "source_size") * _PARTS), lit(0)
    ).cast("long")
    intervals = lookup_join(doc_sizes, sources, "source", match_nulls=True).withColumn(
        "expected", expected_copies
    )
    order_by = ["source", "size", xxhash64(lit(seed), "doc_id"), "doc_id", "content"]
    intervals = with_cumulative_sum(intervals, order_by, "expected", "end")
    source_offsets = intervals.groupBy("source").agg(
        expr("min(end - expected) AS origin")
    )
    source_offsets = source_offsets.withColumn(
        "offset", pmod(xxhash64(lit(seed), "source"), lit(_PARTS))
    )
    end_sql = "(end - origin + offset)"
    copies = expr(
        f"int({end_sql} div {_PARTS} - ({end_sql} - expected) div {_PARTS}) AS copies"
    )
    plan = lookup_join(intervals, source_offsets, "source", match_nulls=True)
    return plan.select(
        "doc_id", "source", "size", "source_size", "target", copies, "content"
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each row of ``docs`` according to :func:`plan_mix`, numbering the copies from 1 in ``copy_no``.

    Any existing ``copy_no`` column is replaced. Copy counts of identical rows are summed, and large counts are split
    into chunks to spread the write across tasks. The result is independent of input row order.
    """
    key_col, copies_col, start_col = (
        unique_column_name(docs, name) for name in ("_key", "_copies", "_first")
    )
    plan = plan_mix(docs, weights, **options).filter("copies > 0")
    copy_counts = checkpoint_to_parquet(
        plan.groupBy(struct("doc_id", "content").alias(key_col)).agg(
            F.sum("copies").alias(copies_col)
        )
    )
    unique_docs = deduplicate_by_key(
        docs.withColumn(key_col, struct("doc_id", _row_hash(docs).alias("content"))),
        key_col,
        ["doc_id"],
    )
    chunks = unique_docs.join(copy_counts, key_col).withColumn(
        start_col, explode(sequence(lit(1), copies_col, lit(_COPIES_PER_RUN)))
    )
    if not copy_counts.filter(col(copies_col) > _COPIES_PER_RUN).isEmpty():
        chunks = chunks.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            key_col,
            start_col,
        )
    copy_numbers = sequence(
        start_col, least(col(start_col) + _COPIES_PER_RUN - 1, copies_col)
    )
    return chunks.withColumn("copy_no", explode(copy_numbers)).drop(
        key_col, copies_col, start_col
    )


def _row_hash(docs: DataFrame) -> Column:
    return xxhash64(
        isnull("source"),
        "source",
        "text",
        serialize_other_columns(docs, "doc_id", "source", "text"),
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weights = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            source_weights, "source string, weight double"
        )
        return lookup_join(sources, source_weights, "source", match_nulls=True).fillna(
            {"weight": 0.0}
        )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    ranked = number_rows(sources, [asc_nulls_last("source")], "rank")
    return ranked.withColumn(
        "weight", get(array_literal(weights, DoubleType()), weight_index)
    )


def _target_word_count(
    sources: DataFrame, total_share: float, max_epochs: float
) -> Column:
    """Compute per-source word targets by water-filling, redistributing the excess of capped sources by weight."""
    cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        n_capped, remaining_words, remaining_weight = sources.select(
            count_if(is_capped),
            F.sum("source_size") * float(total_share)
            - F.sum(is_capped.cast("long") * col("source_size")) * max_epochs,
            F.sum(when(~is_capped, col("weight").cast("decimal(30, 12)"))).cast(
                "double"
            ),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            return least(cap, col("weight") * words_per_weight)
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped
