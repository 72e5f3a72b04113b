"""Distributed prefix trie over conversations, used to find shared prefixes and the savings from deduplicating them.

Each conversation is encoded as a *path* of turns. Sampled paths (*splitters*) range-partition the paths into shards.
Conversations that share a prefix are contiguous in sort order, so a node can span shards only if it lies on a
splitter's path. Those nodes form the *skeleton* trie, which is broadcast. In a single sweep, each shard computes final
counts for all other nodes and partial counts for skeleton nodes, which are then aggregated across shards.

The sort key includes the conversation ID, so even identical conversations can be spread across shards to avoid skew.

Very long conversations are split into *bands* of turns. Each band after the first is a separate path whose first step
(the *stem*) is a digest of all preceding turns. The subtree under each stem is then attached to that prefix's node.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    isnotnull,
    lit,
    lpad,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from patentloom.llm.frames import uniform_hash, map_rows, as_long_id
from patentloom.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    lookup_join,
)
from patentloom.operators.ordering import number_rows
from patentloom.session import releasing_shuffles, checkpoint_to_parquet

# Each turn is identified by the SHA-256 of its role and text, truncated to this many bytes.
_DIGEST_BYTES = 16
# Splitter paths are truncated to fit this total size. Truncation can skew the shards but does not affect the result.
MAX_SPLITTER_BYTES = 32 << 20
_SAMPLES_PER_SHARD = 64
_IDS_PER_ROW = 1 << 16

_PATH_EXPRS = (
    "unhex(array_join(transform(steps.step, step -> hex(step)), '')) AS path",
    "steps.size AS sizes",
)
# Contributions of later bands to the subtrees containing a path. Only each stem's minimum conv_id carries them.
_SUBTREE_COLUMNS = ("leaves_below", "saved_below")
_SUM_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved")
_SWEEP_SCHEMA = f"""
    conv_id bigint, depth bigint, node_no int, parent_conv_id bigint, parent_no int, size bigint, band bigint,
    {", ".join(f"{name} bigint" for name in _SUM_COLUMNS)}, conv_ids array<bigint>"""


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by the minimum ``conv_id`` sharing the prefix and the prefix length, ``depth``.

    ``nodes`` contains ``parent_conv_id`` (null for the root), the ``size`` of the last turn, the number of
    conversations that share the prefix (``n_convs``) and that end at it (``n_ends``), the child and subtree leaf
    counts, and ``saved``: the sum of ``size * (n_convs - 1)`` over the subtree.

    ``ends`` lists the conversations that end at each node as ascending ``conv_ids``. Long lists are split across
    multiple rows with non-overlapping ID ranges.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: str | None = None,
    shard_bytes: int = 64 << 20,
    band_turns: int = 1 << 14,
) -> PrefixTrie:
    """Build a prefix trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ignoring other columns.

    Turns are ordered by ``turn`` (nulls first), role and text. Duplicate rows count as separate turns, and a null role
    or text is treated as empty. ``conv_id`` must be an integer; rows where it is null are dropped.
    ``conversations`` may supply additional IDs; those without turns end at the root. With no conversations, the trie
    is empty. A turn's size is its text length in code points, or the column named by ``size``, such as a token count.

    Texts are hashed to fixed-size digests, and both texts and conversations may be of any length. Each row holds at
    most ``band_turns`` turns of 24 bytes, and each task processes ``shard_bytes`` of them. Neither affects the result.
    """
    if band_turns < 1 or shard_bytes < 1:
        raise ValueError("band_turns and shard_bytes must be at least 1")
    steps = _hash_turns(turns, conversations, size)
    with releasing_shuffles(turns.sparkSession):
        turn_counts = steps.groupBy("conv_id").agg(count("role").alias("n_turns"))
        long_conv_ids = checkpoint_to_parquet(
            turn_counts.filter(col("n_turns") >= band_turns).select("conv_id")
        )
        if long_conv_ids.isEmpty():
            trie = _build_trie_from_paths(_build_full_paths(steps), shard_bytes)
        else:
            full_paths = _build_full_paths(anti_join(steps, long_conv_ids, "conv_id"))
            trie = _build_banded_trie(
                full_paths,
                _build_band_paths(
                    semi_join(steps, long_conv_ids, "conv_id"), band_turns
                ),
                band_turns,
                shard_bytes,
            )
    return PrefixTrie(*(df.drop("band") for df in trie))


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root) to the trie built from ``turns``.

    The result is the corpus with shared prefixes deduplicated. To reconstruct a conversation, follow the parent links
    from the node where it ends.
    """
    numbered_turns = number_rows(
        _normalize_turns(turns), ["turn", "role", "text"], "depth", within="conv_id"
    )
    return nodes.drop("role", "text").join(
        numbered_turns.drop("turn"), ["conv_id", "depth"], "left"
    )


def _normalize_turns(turns: DataFrame, *extra_cols: Column) -> DataFrame:
    text_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    return turns.select(as_long_id(turns, "conv_id"), "turn", *text_cols, *extra_cols)


def _hash_turns(
    turns: DataFrame, conversations: DataFrame | None, size: str | None
) -> DataFrame:
    """Add each turn's ``size`` and digest (``step``), plus a placeholder row for each ID in ``conversations``."""
    steps = _normalize_turns(
        turns, coalesce(size or F.length("text"), lit(0)).cast("long").alias("size")
    )
    digest_expr = f"substr(unhex(sha2(concat(length(role), ':', role, text), 256)), 1, {_DIGEST_BYTES})"
    steps = steps.withColumn("step", F.expr(digest_expr))
    if conversations is not None:
        conv_ids = conversations.select(as_long_id(conversations, "conv_id"))
        steps = steps.unionByName(conv_ids, allowMissingColumns=True)
    return steps.filter("conv_id IS NOT NULL")


def _build_full_paths(steps: DataFrame) -> DataFrame:
    """Return each conversation's ``path`` (its concatenated turn digests) and turn ``sizes``."""

    def aggregate_paths(steps: DataFrame, *order_cols: str) -> DataFrame:
        sorted_steps = sort_array(
            collect_list(when(isnotnull("step"), struct(*order_cols, "step", "size")))
        )
        tie_condition = "at > 0 AND one.turn <=> get(steps, at - 1).turn AND one.step != get(steps, at - 1).step"
        grouped = steps.groupBy("conv_id").agg(sorted_steps.alias("steps"))
        has_tie = f"size(filter(steps, (one, at) -> {tie_condition})) > 0 AS has_tie"
        return checkpoint_to_parquet(
            grouped.selectExpr("conv_id", *_PATH_EXPRS, has_tie)
        )

    # Shuffle the text only for conversations that need it as a tiebreaker.
    paths = aggregate_paths(steps, "turn")
    if not (tied_paths := paths.filter("has_tie")).isEmpty():
        paths = paths.filter("NOT has_tie").union(
            aggregate_paths(
                semi_join(steps, tied_paths, "conv_id"), "turn", "role", "text"
            )
        )
    return paths.drop("has_tie").withColumns(
        dict.fromkeys(("band", *_SUBTREE_COLUMNS), lit(0).cast("long"))
    )


def _build_band_paths(steps: DataFrame, band_turns: int) -> DataFrame:
    """Split long conversations into one path per ``band``. A full band always has a successor, even if just a stem."""
    key_cols = ["conv_id", "band"]
    band_length = int(band_turns)
    numbered = number_rows(
        steps.filter("step IS NOT NULL"),
        ["turn", "role", "text"],
        "depth",
        within="conv_id",
    )
    banded = numbered.withColumn(
        "band",
        F.expr(
            f"explode(sequence((depth - 1) div {band_length}, depth div {band_length}))"
        ),
    )
    band_step = when(
        col("depth") > col("band") * band_length, struct("depth", "step", "size")
    )
    grouped = banded.groupBy(*key_cols).agg(
        sort_array(collect_list(band_step)).alias("steps")
    )
    bands = checkpoint_to_parquet(grouped.selectExpr(*key_cols, *_PATH_EXPRS))

    # A stem is the XOR of the preceding bands' digests. Spark's bit_xor handles only eight bytes at a time.
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    digests = bands.selectExpr(
        *key_cols, "sha2(concat(binary(concat(band, ':')), path), 256) AS digest"
    )
    xor_exprs = (
        F.expr(f"bit_xor(bigint(conv(substr(digest, {2 * offset + 1}, 16), 16, -10)))")
        for offset in range(0, _DIGEST_BYTES, 8)
    )
    stem = unhex(
        concat(
            *[lpad(F.hex(expr.over(preceding_window)), 16, "0") for expr in xor_exprs]
        )
    )
    band_paths = bands.join(
        digests.select(*key_cols, stem.alias("stem")), key_cols
    ).selectExpr(
        *key_cols,
        "if(band = 0, path, concat(stem, path)) AS path",
        "if(band = 0, sizes, array_prepend(sizes, 0L)) AS sizes",
        *[f"0L AS {name}" for name in _SUBTREE_COLUMNS],
    )
    return checkpoint_to_parquet(band_paths)


def _build_banded_trie(
    full_paths: DataFrame, band_paths: DataFrame, band_turns: int, shard_bytes: int
) -> PrefixTrie:
    """Build one trie from full and banded paths. Later bands are swept twice, first to compute each stem's totals."""
    key_cols = ["conv_id", "band"]
    band_length = int(band_turns)
    stems = checkpoint_to_parquet(
        _build_trie_from_paths(band_paths.filter("band > 0"), shard_bytes).nodes.filter(
            "depth = 1"
        )
    )
    later_bands_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("band"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Subtract one leaf per stem, since its node is already counted as a leaf in the preceding band.
    total_cols = (
        coalesce(F.expr(expr).over(later_bands_window), lit(0))
        for expr in ("sum(n_leaves - 1)", "sum(saved)")
    )
    subtree_totals = (
        band_paths.select(*key_cols)
        .join(stems, key_cols, "left")
        .withColumns(dict(zip(_SUBTREE_COLUMNS, total_cols)))
    )
    band_paths = band_paths.drop(*_SUBTREE_COLUMNS).join(
        checkpoint_to_parquet(subtree_totals.select(*key_cols, *_SUBTREE_COLUMNS)),
        key_cols,
    )

    head_trie = _build_trie_from_paths(
        full_paths.unionByName(band_paths.filter("band = 0")), shard_bytes
    )
    tail_trie = _build_trie_from_paths(band_paths.filter("band > 0"), shard_bytes)
    absolute_depth = F.expr(f"band * {band_length} + depth - 1")
    nodes = head_trie.nodes.union(
        tail_trie.nodes.filter("depth > 1").withColumn("depth", absolute_depth)
    )
    stem_counts = stems.select(
        "conv_id",
        absolute_depth.alias("depth"),
        struct("n_ends", "n_children").alias("stem"),
    )
    count_overrides = {
        name: coalesce(f"stem.{name}", name) for name in ("n_ends", "n_children")
    }
    nodes = (
        lookup_join(nodes, broadcast_if_small(stem_counts), ["conv_id", "depth"])
        .withColumns(count_overrides)
        .drop("stem")
    )
    tail_ends = tail_trie.ends.filter(f"depth <= {band_length}").withColumn(
        "depth", absolute_depth
    )
    return PrefixTrie(
        nodes, head_trie.ends.filter(f"depth < {band_length}").union(tail_ends)
    )


def _build_trie_from_paths(paths: DataFrame, shard_bytes: int) -> PrefixTrie:
    """Sweep each shard of paths and aggregate the skeleton's partial counts. Both outputs include a ``band`` column."""
    shard_nodes = checkpoint_to_parquet(
        _sweep_shards(paths, _build_skeleton(_sample_splitters(paths, shard_bytes)))
    )
    min_aggs = [
        F.min(name).alias(name)
        for name in ("conv_id", "depth", "parent_conv_id", "parent_no", "size", "band")
    ]
    partial_counts = shard_nodes.filter("node_no IS NOT NULL").groupBy("node_no")
    skeleton_nodes = checkpoint_to_parquet(
        partial_counts.agg(
            *min_aggs, *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
    )
    conv_id_lookup = broadcast_if_small(
        skeleton_nodes.select("node_no", col("conv_id").alias("name"))
    )

    nodes = (
        shard_nodes.filter("node_no IS NULL AND n_convs > 0")
        .drop("conv_ids")
        .unionByName(skeleton_nodes)
    )
    nodes = lookup_join(
        nodes, conv_id_lookup.withColumnRenamed("node_no", "parent_no"), "parent_no"
    )
    ends = lookup_join(
        shard_nodes.filter("conv_ids IS NOT NULL"), conv_id_lookup, "node_no"
    )
    parent_expr = "coalesce(name, parent_conv_id) AS parent_conv_id"
    return PrefixTrie(
        nodes.selectExpr(
            "conv_id", "depth", parent_expr, "size", *_SUM_COLUMNS, "band"
        ),
        ends.selectExpr(
            "coalesce(name, conv_id) AS conv_id", "depth", "conv_ids", "band"
        ),
    )


def _sample_splitters(paths: DataFrame, shard_bytes: int) -> list[tuple[bytes, int]]:
    """Sample ``(path, conv_id)`` boundaries for roughly equal-sized shards. Only these are collected to the driver."""
    row_bytes = F.length("path") + 8 * F.size("sizes") + 64
    total_bytes = paths.select(F.sum(row_bytes)).first()[0] or 1
    n_shards = max(
        math.ceil(total_bytes / shard_bytes),
        paths.sparkSession.sparkContext.defaultParallelism,
    )
    max_path_bytes = MAX_SPLITTER_BYTES // n_shards // _DIGEST_BYTES * _DIGEST_BYTES
    sample = paths.filter(
        uniform_hash("conv_id", "band")
        < row_bytes * (n_shards * _SAMPLES_PER_SHARD / total_bytes)
    )
    sample = sample.select(
        substring("path", 1, max_path_bytes).alias("path"), "conv_id"
    )
    ranked = number_rows(sample, ["path", "conv_id"], "rank", total="n")
    splitters = ranked.filter(
        f"rank > 1 AND (rank - 1) * {n_shards} div n > (rank - 2) * {n_shards} div n"
    )
    return sorted((bytes(row.path), row.conv_id) for row in splitters.collect())


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return (8 * length - diff_bits.bit_length()) // (8 * _DIGEST_BYTES)


class _Skeleton(NamedTuple):
    """Trie of the splitter paths, stored as each node's parent and each path's terminal node. The root is node 0."""

    splitters: list[tuple[bytes, int]]
    parents: list[int]
    tips: list[int]

    def shard_of(self, path: bytes, conv_id: int) -> int:
        """Return the shard index for a path. Each splitter is the inclusive lower bound of its shard."""
        return bisect_right(self.splitters, (path, conv_id))

    def branch(self, index: int) -> tuple[bytes, list[int]]:
        """Return a splitter's path and its nodes, root first. Both are empty if ``index`` is out of range."""
        if not 0 <= index < len(self.splitters):
            return b"", []
        nodes = [self.tips[index]]
        while nodes[-1]:
            nodes.append(self.parents[nodes[-1]])
        return self.splitters[index][0], nodes[::-1]


def _build_skeleton(splitters: list[tuple[bytes, int]]) -> _Skeleton:
    parents = [0]
    terminal_nodes = []
    prev_path = b""
    stack = [0]
    for path, _ in splitters:
        del stack[_common_prefix_length(prev_path, path) + 1 :]
        while len(stack) <= len(path) // _DIGEST_BYTES:
            parents.append(stack[-1])
            stack.append(len(parents) - 1)
        prev_path = path
        terminal_nodes.append(stack[-1])
    return _Skeleton(splitters, parents, terminal_nodes)


def _sweep_shards(paths: DataFrame, skeleton: _Skeleton) -> DataFrame:
    # Broadcasts do not include class definitions, so use plain lists that executors can load without this package.
    skeleton_bc = paths.sparkSession.sparkContext.broadcast(tuple(skeleton))

    @arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        return pa.array(
            map(
                _Skeleton(*skeleton_bc.value).shard_of,
                path.to_pylist(),
                conv_id.to_pylist(),
            ),
            pa.int32(),
        )

    def sweep_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield from _ShardSweeper(_Skeleton(*skeleton_bc.value), shard).run(
                row[1:] for row in shard_rows
            )

    sharded = paths.select(
        assign_shard("path", "conv_id").alias("shard"),
        "path",
        "conv_id",
        "sizes",
        "band",
        *_SUBTREE_COLUMNS,
    )
    sharded = sharded.repartitionById(len(skeleton.splitters) + 1, "shard")
    return map_rows(
        sharded.sortWithinPartitions("shard", "path", "conv_id"),
        sweep_partition,
        _SWEEP_SCHEMA,
    )


@dataclass(slots=True)
class _Node:
    """Per-shard state of a trie node. ``goes_on`` is true if the node also has conversations in a later shard."""

    conv_id: int
    node_no: int | None
    size: int
    band: int
    goes_on: bool
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    children: list = field(default_factory=list)


class _ShardSweeper:
    """Single-pass scan of a shard's sorted paths, with a stack of the current path's nodes and their pending children.

    Conversations are counted in their own shard. A node itself is counted (as a child, as a leaf and as the retained
    copy of its turn) only in the last shard it spans, so every count can simply be summed across shards.
    """

    def __init__(self, skeleton: _Skeleton, shard: int):
        self.lower = skeleton.branch(shard - 1)
        self.upper = skeleton.branch(shard)
        self.open: list[_Node] = []

    def run(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        prev_path = b""
        for path, conv_id, sizes, band, leaves_below, saved_below in rows:
            yield from self._close_below(_common_prefix_length(prev_path, path))
            self._descend(path, conv_id, [0, *sizes], band)
            prev_path, terminal_node = path, self.open[-1]
            terminal_node.n_convs += 1
            terminal_node.n_ends += 1
            terminal_node.n_leaves += leaves_below
            terminal_node.saved += saved_below
            terminal_node.ends.append(conv_id)
        yield from self._close_below(-1)

    def _descend(self, path: bytes, conv_id: int, sizes: list[int], band: int) -> None:
        lower, upper = (
            nodes[: _common_prefix_length(bound, path) + 1]
            for bound, nodes in (self.lower, self.upper)
        )
        skeleton_nodes = max(lower, upper, key=len)
        for depth in range(len(self.open), len(sizes)):
            node_no = skeleton_nodes[depth] if depth < len(skeleton_nodes) else None
            self.open.append(
                _Node(conv_id, node_no, sizes[depth], band, goes_on=depth < len(upper))
            )

    def _close_below(self, depth: int) -> Iterator[tuple]:
        """Finalize nodes deeper than ``depth``, buffering children until their parent's minimum conv_id is known."""
        while len(self.open) > depth + 1:
            node = self.open.pop()
            is_last_shard = not node.goes_on
            node.n_leaves += is_last_shard and node.n_ends == node.n_convs
            node.saved += (node.n_convs - is_last_shard) * node.size
            while node.children:
                yield from _node_to_rows(
                    node.children.pop(), len(self.open) + 1, node.conv_id, node.node_no
                )
            if not self.open:
                yield from _node_to_rows(node, 0, None, None)
                continue
            parent = self.open[-1]
            parent.conv_id = min(parent.conv_id, node.conv_id)
            parent.n_convs += node.n_convs
            parent.n_children += is_last_shard
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
            if parent.node_no is None:
                parent.children.append(node)
            else:
                yield from _node_to_rows(node, len(self.open), None, parent.node_no)


def _node_to_rows(
    node: _Node, depth: int, parent_conv_id: int | None, parent_no: int | None
) -> Iterator[tuple]:
    """Yield a node's row, plus overflow rows with zero counts if ``node.ends`` does not fit in one row."""
    counts = [getattr(node, name) for name in _SUM_COLUMNS]
    for start in range(0, max(len(node.ends), 1), _IDS_PER_ROW):
        conv_ids = node.ends[start : start + _IDS_PER_ROW] or None
        yield node.conv_id, depth, node.node_no, parent_conv_id, parent_no, node.size, node.band, *counts, conv_ids
        counts = [0] * len(counts)
