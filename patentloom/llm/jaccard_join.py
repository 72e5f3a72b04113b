"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning (based on Rong et al., 2017).

All n-grams in the corpus are globally ordered, rarest first, and that order is range-partitioned into *fragments*. Each
document is stored as one segment per fragment. The overlap of two documents is computed per fragment, and the
partial overlaps are summed per pair.

Prefix filtering limits candidates to pairs that share an n-gram in their *prefixes*, the rarest n-grams of each set.
To prune further, the documents containing an n-gram are first compared with a single *hub* document. Later rounds use
more hubs and only compare pairs that could still merge two components, until no such pairs remain. A cluster of near
duplicates therefore costs about one comparison per member, and the components match those of the full similarity graph.

Before a pair's segments are shuffled, a bitmap filter puts an upper bound on its overlap. Each set is hashed into
fine-grained buckets, with one bit per bucket holding the parity of its n-gram count. Each bit that differs between two
sets implies at least one n-gram in their symmetric difference.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    asc_nulls_last,
    col,
    expr,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    transform,
)

from patentloom.llm.buffers import (
    column_to_buffers,
    normalize_bytes,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    run_start_mask,
)
from patentloom.llm.census import (
    SHARD_BYTES,
    count_features,
    shard_documents,
    cogroup_shards,
    get_log_counts,
)
from patentloom.llm.components import assign_components, connected_components
from patentloom.llm.frames import (
    uniform_hash,
    deduplicate_by_key,
    serialize_other_columns,
)
from patentloom.operators.joins import anti_join, lookup_join
from patentloom.session import releasing_shuffles, checkpoint_to_parquet

WHITESPACE = b" \t\n\v\f\r"

# A token is an n-gram's global sort key: its log document frequency, followed by this many hash bits.
_HASH_BITS = 58
# Each log-frequency bucket is split into 2 ** _FRAGMENT_BITS fragments.
_FRAGMENT_BITS = 1
_HUB_GROWTH = 64

_SETS_SCHEMA = """doc_id bigint, size bigint, digest binary, centrality double, prefix array<bigint>, tokens array<bigint>,
    parities array<bigint>"""


class JaccardJoin(NamedTuple):
    """Join result: ``groups`` (doc_id, n_shingles, component_id) and ``links`` (low_id, high_id, jaccard)."""

    groups: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    all_links: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> JaccardJoin:
    """Cluster documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and ASCII letters are lowercased. Each document becomes a set of shingles, which
    are compared by 58-bit hash. A text shorter than ``shingle_words`` is a single shingle; null or blank text has no
    shingles and no links. ``component_id`` is the smallest document id in the component.

    In ``links``, documents with identical sets are represented by the smallest id, and the duplicates link only to it.
    By default, representatives get enough links to connect each component. With ``all_links``, every link between them
    is returned and ``groups`` gains an ``n_links`` column; the cost is then quadratic in the largest cluster's size.

    Rows are deduplicated by id, keeping the text that sorts first. Each row with a null id yields one row with a null
    component. Ids must be integers, other columns are ignored, and empty input gives empty output. Each task holds
    about ``shard_bytes`` of text at a time, or more if a single text is longer. Shard size does not affect the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    with releasing_shuffles(docs.sparkSession):
        sets = checkpoint_to_parquet(
            _build_ordered_sets(docs, min_similarity, shingle_words, shard_bytes)
        )
        joinable = sets.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        duplicates = checkpoint_to_parquet(_copies(joinable))
        entries = _build_prefix_index(joinable, duplicates, min_similarity)
        links, components = (_find_all_links if all_links else _find_spanning_links)(
            entries, joinable, min_similarity
        )
    groups = assign_components(
        sets.selectExpr("doc_id", "size AS n_shingles"),
        duplicates,
        "doc_id",
        "component_id",
    )
    if all_links:
        groups = lookup_join(
            groups, _count_links(links, duplicates), "component_id"
        ).fillna({"n_links": 0})
    groups = assign_components(groups, components, "component_id", "component_id")
    return JaccardJoin(
        groups, links.union(duplicates.selectExpr("component", "node", "1D"))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, plus all rows with a null id.

    Ties between rows with the same id are broken by text, then by the remaining columns.
    """
    representative_ids = (
        jaccard_join(docs, **options)
        .groups.filter("doc_id = component_id")
        .select("doc_id")
    )
    return docs.filter("doc_id IS NULL").unionByName(
        _deduplicate_by_id(docs).join(representative_ids, "doc_id", "left_semi")
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    order_by = [asc_nulls_last("text"), serialize_other_columns(docs, "doc_id", "text")]
    return deduplicate_by_key(docs.filter("doc_id IS NOT NULL"), "doc_id", order_by)


def _deduplicate_keeping_null_ids(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NULL").unionByName(_deduplicate_by_id(docs))


def _sort_within_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def _build_shingle_sets(
    shard: pa.Table, shingle_words: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return a shard's document ids, each document's distinct shingle hashes, and the offsets into those hashes."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    shard = shard.filter(
        run_start_mask(shard["doc_id"].fill_null(0).to_numpy())
        | shard["doc_id"].is_null().to_numpy()
    )
    data, text_offsets = column_to_buffers(shard["text"])
    words = split_words(normalize_bytes(data, WHITESPACE), text_offsets)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]

    n_words = np.diff(words.offsets)
    padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    n_shingles = np.maximum(n_words + padding - shingle_words + 1, 0)
    n_windows = max(len(hashes) - shingle_words + 1, 0)
    hashes = combine_hashes(
        hashes[shift : shift + n_windows] for shift in range(shingle_words)
    )
    hashes, offsets = hashes[
        concat_ranges(lengths_to_offsets(n_words + padding)[:-1], n_shingles)
    ], lengths_to_offsets(n_shingles)

    _sort_within_rows(hashes, offsets)
    is_distinct = run_start_mask(hashes)
    is_distinct[offsets[:-1][n_shingles > 0]] = True
    return (
        shard["doc_id"],
        hashes[is_distinct],
        lengths_to_offsets(is_distinct)[offsets],
    )


def _build_ordered_sets(
    docs: DataFrame, least: Fraction, shingle_words: int, shard_bytes: int
) -> DataFrame:
    """Compute each document's set size and sorted shared tokens, omitting the tokens if too few are shared to match.

    ``centrality`` is a set's mean log document frequency. It is highest for the original in a near-duplicate cluster.
    """
    shards, n_shards = shard_documents(
        docs, shard_bytes, thin=_deduplicate_keeping_null_ids
    )

    def build_shard_sets(shard: pa.Table, feature_counts: pa.Table) -> pa.Table:
        ids, hashes, offsets = _build_shingle_sets(shard, shingle_words)
        log_counts = get_log_counts(hashes, feature_counts, n_shards)
        sizes = np.diff(offsets)
        n_shared = np.diff(lengths_to_offsets(log_counts > 0)[offsets])
        min_overlap = -(-sizes * least.numerator // least.denominator)
        n_prefix = np.where(sizes > 0, np.maximum(n_shared - min_overlap + 1, 0), 0)
        token_mask = (log_counts > 0) & np.repeat(n_prefix > 0, sizes)
        tokens = (log_counts[token_mask].astype(np.int64) - 32) << _HASH_BITS
        tokens |= (hashes[token_mask] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        token_offsets = lengths_to_offsets(n_shared * (n_prefix > 0))
        _sort_within_rows(tokens, token_offsets)
        digests = [
            hashlib.blake2b(hashes[start:end], digest_size=16).digest() if n else None
            for start, end, n in zip(offsets, offsets[1:], n_prefix)
        ]
        return pa.table(
            {
                "doc_id": ids,
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "centrality": np.diff(lengths_to_offsets(log_counts)[offsets])
                / np.maximum(sizes, 1),
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_prefix),
                    tokens[concat_ranges(token_offsets[:-1], n_prefix)],
                ),
                "tokens": pa.ListArray.from_arrays(token_offsets, tokens),
                "parities": _parity_bitmaps(
                    hashes[np.repeat(n_prefix > 0, sizes)], sizes * (n_prefix > 0)
                ),
            }
        )

    feature_counts = count_features(
        shards, n_shards, lambda shard: _build_shingle_sets(shard, shingle_words)[1]
    )
    return cogroup_shards(
        shards, n_shards, feature_counts, build_shard_sets, _SETS_SCHEMA
    )


def _parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build each set's parity bitmap as 64-bit words. The bit count is a power of two and at least the set size."""
    n_words = np.where(
        sizes > 0, 1 << np.ceil(np.log2(np.maximum(sizes / 64, 1))).astype(np.int64), 0
    )
    offsets = lengths_to_offsets(n_words)
    buckets = np.repeat(64 * offsets[:-1], sizes) + (
        hashes.view(np.int64) & np.repeat(64 * n_words - 1, sizes)
    )
    bits = np.packbits(np.bincount(buckets, minlength=64 * offsets[-1]) & 1)
    return pa.ListArray.from_arrays(offsets, bits.view(np.int64))


def _copies(sets: DataFrame) -> DataFrame:
    """Map each duplicate document (``node``) to the smallest id with an identical set (``component``)."""
    representatives = sets.groupBy("digest").agg(F.min("doc_id").alias("component"))
    members = lookup_join(
        sets.selectExpr("doc_id AS node", "digest"), representatives, "digest"
    )
    return members.drop("digest").filter("node > component")


def _build_prefix_index(
    sets: DataFrame, duplicates: DataFrame, least: Fraction
) -> DataFrame:
    """Build an inverted index: one row per distinct set and prefix ``token``. Each set starts as its own ``component``."""
    prefixes = sets.selectExpr("doc_id", "size", "centrality", "prefix")
    prefixes = anti_join(prefixes, duplicates.selectExpr("node AS doc_id"), "doc_id")
    entries = prefixes.selectExpr("*", "array_size(prefix) AS n_prefix").selectExpr(
        "* EXCEPT (prefix)", "posexplode(prefix) AS (place, token)"
    )
    # ``rest`` counts the tokens from this position onward: an upper bound on the overlap if no earlier token is shared.
    min_overlap_sql = (
        f"(size * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    remaining_sql = f"n_prefix - place - 1 + {min_overlap_sql} AS rest"
    return entries.selectExpr(
        "token", "doc_id", "size", "centrality", remaining_sql, "doc_id AS component"
    )


def _find_spanning_links(
    entries: DataFrame, sets: DataFrame, least: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return enough links between distinct sets to span each connected component, along with the components."""
    links = (
        sets.sparkSession.range(0)
        .selectExpr("id AS low_id", "id AS high_id", "1D AS jaccard")
        .limit(0)
    )
    components = links.selectExpr("high_id AS node", "low_id AS component")
    n_hubs = 1
    seen_pairs = links.select("low_id", "high_id")
    while (
        entries := checkpoint_to_parquet(_get_active_entries(entries, least, n_hubs))
    ).count():
        pairs = _filter_by_parity(_generate_hub_pairs(entries, least), sets, least)
        pairs = checkpoint_to_parquet(
            pairs.join(seen_pairs, seen_pairs.columns, "left_anti")
        )
        new_links = checkpoint_to_parquet(_verify_pairs(pairs, sets, least))
        seen_pairs = seen_pairs.union(pairs.select(*seen_pairs.columns))
        entries = entries.filter("NOT is_hub AND NOT is_finished").drop(
            "is_hub", "is_finished"
        )
        if new_links.count():
            links = links.union(new_links)
            components = connected_components(
                components.union(new_links.select("high_id", "low_id"))
            )
            entries = assign_components(entries, components, "doc_id", "component")
        n_hubs *= _HUB_GROWTH
    return links, components


def _find_all_links(
    entries: DataFrame, sets: DataFrame, least: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct sets, along with their connected components."""
    pairs = _filter_by_parity(
        _generate_hub_pairs(entries.withColumn("is_hub", lit(True)), least), sets, least
    )
    links = checkpoint_to_parquet(_verify_pairs(pairs, sets, least))
    return links, connected_components(links.select("high_id", "low_id"))


def _count_links(links: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Compute each representative's degree, counting exact duplicates. Its own duplicates have the same degree."""
    duplicate_counts = duplicates.groupBy(col("component").alias("other")).count()
    directed_links = links.selectExpr(
        "stack(2, low_id, high_id, high_id, low_id) AS (component_id, other)"
    )
    counts = (
        lookup_join(directed_links, duplicate_counts, "other")
        .selectExpr("component_id", "1 + coalesce(count, 0) AS n")
        .union(duplicate_counts)
    )
    return counts.groupBy("component_id").agg(F.sum("n").alias("n_links"))


def _meets_threshold(overlap: Column, total_size: Column, least: Fraction) -> Column:
    """Check whether two sets with this overlap and combined size have a Jaccard similarity of ``least`` or more."""
    return (
        overlap * (least.numerator + least.denominator) >= total_size * least.numerator
    )


def _get_active_entries(entries: DataFrame, least: Fraction, n_hubs: int) -> DataFrame:
    """Return the prefix entries that could still merge two components, flagging about ``n_hubs`` hubs per token.

    Hubs are sampled from the entries outside the token's largest component, since every cross-component pair includes
    one. A token ``is_finished`` once all of those entries have been used as hubs.
    """
    component_stats = entries.groupBy("token", "component").agg(
        expr("count(*) AS n"),
        expr("min(size) AS smallest"),
        expr("max(centrality) AS best"),
    )
    token_stats = component_stats.groupBy("token").agg(
        expr("max_by(component, struct(n, -best, component)) AS largest"),
        expr("min_by(component, struct(n, -best, component)) AS leader"),
        expr("sum(n) - max(n) AS n_outsiders"),
        expr("min(smallest) AS smallest"),
    )
    is_sampled = (col("component") != col("largest")) & (
        uniform_hash("doc_id") * col("n_outsiders") < n_hubs
    )
    is_hub = col("doc_id") == col("leader") if n_hubs == 1 else is_sampled
    return (
        lookup_join(entries, token_stats.filter("n_outsiders > 0"), "token", "inner")
        .filter(_meets_threshold(col("rest"), col("size") + col("smallest"), least))
        .select(
            *entries.columns,
            is_hub.alias("is_hub"),
            (col("n_outsiders") <= n_hubs).alias("is_finished"),
        )
    )


def _generate_hub_pairs(entries: DataFrame, least: Fraction) -> DataFrame:
    """Join hubs to entries of other components on token, keeping the candidate pairs that pass the positional filter."""
    hubs = entries.filter("is_hub").selectExpr(
        "token",
        "doc_id AS hub_id",
        "size AS hub_size",
        "rest AS hub_rest",
        "component AS hub_component",
    )
    return (
        lookup_join(entries, hubs, "token", "inner")
        .filter("component != hub_component")
        .filter(
            _meets_threshold(
                F.least("rest", "hub_rest"), col("size") + col("hub_size"), least
            )
        )
        .select(
            F.least("doc_id", "hub_id"),
            greatest("doc_id", "hub_id"),
            col("size") + col("hub_size"),
        )
        .toDF("low_id", "high_id", "sizes")
        .distinct()
    )


def _filter_by_parity(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Prune pairs by the Hamming distance of their parity bitmaps, XOR-folding the longer to the shorter's length."""
    parities = sets.select("doc_id", "parities")
    n_words_sql = "least(size(low), size(high))"
    low_sql, high_sql = (
        f"aggregate(sequence(word, size({side}) - 1, {n_words_sql}), 0L, (bits, at) -> bits ^ {side}[at])"
        for side in ("low", "high")
    )
    hamming_distance = expr(
        f"aggregate(sequence(0, {n_words_sql} - 1), 0L, (n, word) -> n + bit_count({low_sql} ^ {high_sql}))"
    )
    joined = lookup_join(
        lookup_join(pairs, parities.toDF("high_id", "high"), "high_id"),
        parities.toDF("low_id", "low"),
        "low_id",
    )
    return joined.filter(
        _meets_threshold(col("sizes") - hamming_distance, 2 * col("sizes"), least)
    ).select(*pairs.columns)


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """Vertically partition the sets into one row per document and fragment, holding the tokens in that fragment."""

    def get_fragment(token: Column) -> Column:
        return shiftright(token, _HASH_BITS - _FRAGMENT_BITS)

    def build_segment(fragment: Column) -> Column:
        tokens = F.filter("tokens", lambda token: get_fragment(token) == fragment)
        return struct(fragment.alias("fragment"), tokens.alias("segment"))

    return sets.select(
        "doc_id",
        inline(
            transform(array_distinct(transform("tokens", get_fragment)), build_segment)
        ),
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold."""
    segments = _split_into_segments(sets)
    joined = lookup_join(
        pairs, segments.toDF("high_id", "fragment", "high"), "high_id", "inner"
    )
    joined = lookup_join(
        joined,
        segments.toDF("low_id", "fragment", "low"),
        ["low_id", "fragment"],
        "inner",
    )
    return (
        joined.groupBy("low_id", "high_id", "sizes")
        .agg(F.sum(array_size(array_intersect("low", "high"))).alias("overlap"))
        .filter(_meets_threshold(col("overlap"), col("sizes"), least))
        .selectExpr("low_id", "high_id", "overlap / (sizes - overlap) AS jaccard")
    )
