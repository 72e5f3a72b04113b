"""Near-duplicate detection on embeddings: spherical k-means cells, and blocked cosine similarity within each cell.

Clustering is hierarchical, and the depth of the tree grows with the data. Only the first-level centroids are
broadcast; deeper ones are fitted per cell on the executors and stay in a DataFrame.

Identical vectors are deduplicated before comparison. Centroids that meet the similarity threshold are merged, so a
large group of near-duplicates stays in one cell. The vectors within half the threshold angle of a centroid form a
*core*: every pair is guaranteed to match, so their links are counted without comparing them. A cell that is too large
for one task is split into blocks, and each pair of blocks is a *tile*. A tile outputs link counts and a spanning
forest, never the matching pairs.

Labels are hashed into buckets (*pools*), each with its own cells, so that rare labels share tiles instead of creating
a tiny tile per vector. Cells are processed in one batch per probe, so that each shuffle holds only about one copy of
the vectors.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lpad,
    pmod,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from patentloom.llm.buffers import concat_ranges
from patentloom.llm.components import assign_components, connected_components
from patentloom.llm.frames import (
    bounded_sample,
    uniform_hash,
    as_long_id,
    with_struct_fields,
)
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.session import releasing_shuffles, checkpoint_to_parquet

# Maximum number of vector-centroid similarities held in memory at once.
_MAX_PRODUCT_ELEMENTS = 1 << 22
# Sampled vectors per centroid: the minimum, and the target if the sample size limit allows.
_MIN_SAMPLE_PER_CELL, _SAMPLE_PER_CELL = 8, 64
_KMEANS_ITERATIONS = 10
# Safety margin subtracted from the core radius, well above the float32 rounding error of a distance.
_CORE_MARGIN = 1e-4
# Average pool size, as a fraction of the vector count of the most frequent label.
_POOL_FRACTION = 1 / 8

_CELL_KEYS = ("pool", "width", "cell")
_MATCH_SCHEMA = "key binary, node long, n_links long, root long"


def dedup_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    cell_rows: int = 256,
    probes: int = 3,
    block_rows: int = 1024,
    sample_values: int = 1 << 23,
    fanout: int = 1024,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``threshold``, and flag one id to keep per group.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is its own id). Similarities are computed in
    double precision, so there are no false positives; a link is missed only if the two vectors share none of their
    ``probes`` nearest cells.

    Only vectors with the same dimension and the same value in the ``within`` column are compared. A row has no links
    if its id or that value is null, or if its vector is null, zero, or has a null or non-finite element. Duplicate
    rows link like any others, and rows that share an id share a component. Other columns are ignored. Ids must be
    integers, and empty input gives an empty result.

    There is about one cell per ``cell_rows`` vectors of the largest group. Each k-means run produces at most
    ``fanout`` cells, from a sample capped at about ``sample_values`` vector elements; if more cells are needed, they
    are split recursively. Each task compares two blocks of about ``block_rows`` vectors, regardless of cell size.
    """
    if (
        not -1 <= threshold <= 1
        or min(cell_rows, probes, block_rows, sample_values) < 1
        or fanout < 2
    ):
        raise ValueError(
            "threshold must be from -1 to 1, all sizes positive, and fanout at least 2"
        )
    label = col(within) if within else lit(0)
    is_valid = (
        col("vec_id").isNotNull()
        & label.isNotNull()
        & _is_valid_vector(col("embedding"))
    )
    derived_cols = (
        xxhash64(label).alias("label"),
        size("embedding").alias("width"),
        is_valid.alias("usable"),
    )
    rows = vectors.select(as_long_id(vectors, "vec_id"), "embedding", *derived_cols)
    valid_rows = rows.filter("usable").withColumn(
        "key", _content_key("label", "embedding")
    )

    with releasing_shuffles(vectors.sparkSession):
        points = _cluster_points(
            valid_rows, threshold, cell_rows, probes, sample_values, fanout
        )
        matches = _compare_within_cells(points, threshold, block_rows, probes).union(
            _count_core_links(points)
        )
        neighbor_counts = matches.groupBy("key").agg(F.sum("n_links").alias("n_near"))
        link_counts = points.select("key", "node", "n").join(
            neighbor_counts, "key", "left"
        )
        link_counts = link_counts.selectExpr(
            "key", "node", "n - 1 + coalesce(n_near, 0) AS n_links"
        )
        members = checkpoint_to_parquet(
            lookup_join(valid_rows.select("vec_id", "key"), link_counts, "key").drop(
                "key"
            )
        )
        components = connected_components(
            matches.select("node", "root").union(members.select("vec_id", "node"))
        )
    invalid_rows = rows.filter("usable IS NOT TRUE").selectExpr(
        "vec_id", "0L AS n_links"
    )
    result = assign_components(
        members.drop("node").union(invalid_rows), components, "vec_id", "component_id"
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def spherical_kmeans(
    unit_vectors: np.ndarray, n_cells: int, merge_threshold: float = math.inf
) -> np.ndarray:
    """Fit up to ``n_cells`` unit centroids to ``unit_vectors``, which must be in random order.

    A centroid is dropped if its cosine similarity to an earlier one is at least ``merge_threshold``. An empty cell
    keeps its previous centroid.
    """
    centroids = unit_vectors[:n_cells]
    for _ in range(_KMEANS_ITERATIONS):
        centroids = centroids[
            ~np.tril(centroids @ centroids.T >= merge_threshold, -1).any(axis=1)
        ]
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _nearest_centroids(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity, so checking the maximum also catches it.
    max_abs = greatest(F.abs(array_max(vector)), F.abs(array_min(vector)))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (size(array_compact(vector)) == size(vector))
    )


def _content_key(*columns: str) -> Column:
    """Hash the columns into a 128-bit join key, so that joins do not have to shuffle the vectors."""
    return unhex(
        concat(
            *[lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)]
        )
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, scaling each row by a power of two so that squaring cannot overflow.

    Vectors shorter than ``width`` are zero-padded; longer ones wrap around and are summed.
    """
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (lengths == width).all():
        matrix = values.reshape(-1, width)
    else:
        matrix = np.zeros((len(vectors), width))
        np.add.at(
            matrix,
            (
                np.repeat(np.arange(len(vectors)), lengths),
                concat_ranges(0 * lengths, lengths) % width,
            ),
            values,
        )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width).astype(np.float32)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


def _nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, n: int
) -> np.ndarray:
    """Return the indices of the ``n`` most similar centroids for each unit vector."""
    nearest = np.empty((len(unit_vectors), n), np.int32)
    step = max(_MAX_PRODUCT_ELEMENTS // len(centroids), 1)
    for start in range(0, len(unit_vectors), step):
        similarities = unit_vectors[start : start + step] @ centroids.T
        for rank in range(n):
            nearest[start : start + step, rank] = best = similarities.argmax(axis=1)
            similarities[np.arange(len(best)), best] = -np.inf
    return nearest


class _TreeConfig(NamedTuple):
    """Settings shared by all tree levels. ``load`` is the target number of points per cell, counting all probes."""

    width: int
    threshold: float
    probes: int
    load: int
    sample_rows: int
    fanout: int

    def fit(self, sample: pa.Table, n_cells: int) -> np.ndarray:
        return spherical_kmeans(
            _to_unit_vectors(sample.sort_by("key")["embedding"], self.width),
            n_cells,
            self.threshold,
        )

    def probe(
        self, vectors: pa.Array | pa.ChunkedArray, centroids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroids, closest first, and its cosine distances to them."""
        unit_vectors = _to_unit_vectors(vectors, self.width)
        cells = _nearest_centroids(
            unit_vectors, centroids, min(self.probes, len(centroids))
        )
        return cells, 1 - np.column_stack(
            [np.einsum("ij,ij->i", unit_vectors, centroids[cell]) for cell in cells.T]
        )


def _cluster_points(
    rows: DataFrame,
    threshold: float,
    cell_rows: int,
    probes: int,
    sample_values: int,
    fanout: int,
) -> DataFrame:
    """Deduplicate identical vectors into points and assign the points to cells.

    Each point represents ``n`` rows and is identified by ``node``, their smallest id. It has a ``pool``, its nearest
    leaf ``cells`` (the same number for every point) and a nullable ``core``.
    """
    points = rows.groupBy("key", "label", "width", "embedding").agg(
        expr("min(vec_id) node"), expr("count(*) n")
    )
    group_sizes = rows.groupBy("label", "width").agg(count_distinct("key").alias("n"))
    width_stats = group_sizes.groupBy("width").agg(
        F.max("n").alias("most"), F.sum("n").alias("n")
    )
    largest_group, total = width_stats.select(
        F.max(struct("most", "width", "n")), F.sum("n")
    ).first()
    if largest_group is None:
        return points.withColumns(
            {"pool": lit(0), "cells": array(lit(0)), "core": lit(0)}
        )
    n_rows, width, n_same_width = largest_group
    points = points.withColumn(
        "pool", pmod("label", lit(math.ceil(total / n_rows / _POOL_FRACTION)))
    )
    n_cells = math.ceil(n_rows / cell_rows)
    sample_rows = max(sample_values // width, 2)
    fanout = max(min(fanout, sample_rows // _MIN_SAMPLE_PER_CELL), 2)
    config = _TreeConfig(
        width, threshold, probes, probes * cell_rows, sample_rows, fanout
    )

    max_leaves = min(n_cells, fanout)
    same_width_rows = (
        rows.filter(col("width") == width)
        .select("key", "embedding")
        .dropDuplicates(["key"])
    )
    sample = bounded_sample(
        same_width_rows,
        "key",
        min(sample_rows, _SAMPLE_PER_CELL * max_leaves),
        n_same_width,
    )
    centroids = config.fit(sample.toArrow(), max_leaves)
    config = config._replace(probes=min(probes, len(centroids)))
    points = checkpoint_to_parquet(_assign_first_level(points, config, centroids))
    while max_leaves < n_cells:
        points = checkpoint_to_parquet(_assign_next_level(points, config))
        max_leaves = max_leaves * fanout
    radius = 1 - math.sqrt((1 + threshold) / 2) - _CORE_MARGIN
    cores = F.filter("cells", lambda _, index: get("distances", index) < radius)
    return points.withColumn(
        "core", when(col("width") == width, array_min(cores))
    ).drop("distances")


def _assign_first_level(
    points: DataFrame, config: _TreeConfig, centroids: np.ndarray
) -> DataFrame:
    """Add each point's nearest first-level ``cells`` and its ``distances`` to their centroids."""
    centroids_bc = points.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("cells array<int>, distances array<float>")
    def find_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            offsets = np.arange(len(vectors) + 1) * config.probes
            fields = [
                pa.ListArray.from_arrays(offsets, arr.ravel())
                for arr in config.probe(vectors, centroids_bc.value)
            ]
            yield pa.StructArray.from_arrays(fields, ["cells", "distances"])

    return with_struct_fields(points, find_cells("embedding"))


def _apply_in_batches(
    rows: DataFrame,
    key: Sequence[str],
    n_waves: int,
    func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``func`` to ``n_waves`` hash buckets of ``key`` in turn, checkpointing each to free its shuffle files."""
    bucket = pmod(xxhash64(*key), lit(n_waves))
    return reduce(
        DataFrame.union,
        [checkpoint_to_parquet(func(rows.filter(bucket == i))) for i in range(n_waves)],
    )


def _assign_next_level(points: DataFrame, config: _TreeConfig) -> DataFrame:
    """Split each cell in proportion to its size, and reassign each point to the nearest children of its cells."""
    assignments = points.withColumn("cell", explode("cells"))
    assignments = assignments.select(
        "key", "embedding", xxhash64(*_CELL_KEYS).alias("parent")
    )
    n_children = least(ceil(col("count") / config.load), lit(config.fanout))
    n_sampled = least(n_children * _SAMPLE_PER_CELL, lit(config.sample_rows))
    parents = assignments.groupBy("parent").count()
    parents = parents.select(
        "parent",
        n_children.alias("n_children"),
        ceil(col("count") / n_sampled).alias("n"),
    )
    # Hash each cell into ``n`` sample-sized blocks, one per task. Block 0 is also the training sample.
    assignments = lookup_join(
        assignments, broadcast_if_small(checkpoint_to_parquet(parents)), "parent"
    )
    assignments = assignments.withColumn(
        "block", floor(uniform_hash("key", "parent") * col("n"))
    )

    def fit(sample: pa.Table) -> pa.Table:
        centroids = config.fit(sample, sample["n_children"][0].as_py())
        return sample.select(["parent", "n"])[:1].append_column(
            "centroids", pa.array([centroids.tobytes()])
        )

    def find_nearest_children(block: pa.Table, fitted: pa.Table) -> pa.Table:
        # A cell with an empty sample is not split.
        packed = (
            fitted["centroids"][0].as_py() if len(fitted) else bytes(4 * config.width)
        )
        children, distances = config.probe(
            block["embedding"],
            np.frombuffer(packed, np.float32).reshape(-1, config.width),
        )
        repeated_keys = block.select(["key", "parent"]).take(
            np.repeat(np.arange(len(block)), children.shape[1])
        )
        return repeated_keys.append_column("child", [children.ravel()]).append_column(
            "distance", [distances.ravel()]
        )

    def split_cells(batch: DataFrame) -> DataFrame:
        fitted = (
            batch.filter("block = 0")
            .groupBy("parent")
            .applyInArrow(fit, "parent long, n long, centroids binary")
        )
        fitted = checkpoint_to_parquet(fitted).selectExpr(
            "parent", "explode(sequence(0, n - 1)) AS block", "centroids"
        )
        blocks = batch.groupBy("parent", "block").cogroup(
            fitted.groupBy("parent", "block")
        )
        return blocks.applyInArrow(
            find_nearest_children, "key binary, parent long, child int, distance float"
        )

    candidates = _apply_in_batches(assignments, ["parent"], config.probes, split_cells)
    ranked = sort_array(
        collect_list(struct("distance", xxhash64("parent", "child").alias("cell")))
    )
    nearest = candidates.groupBy("key").agg(
        F.slice(ranked, 1, config.probes).alias("best")
    )
    nearest = nearest.selectExpr(
        "key", "best.cell AS cells", "best.distance AS distances"
    )
    return points.drop("cells", "distances").join(nearest, "key")


def _count_core_links(points: DataFrame) -> DataFrame:
    """For each point in a core, return the number of core rows it links to and the core's ``root``."""
    members = points.filter("core IS NOT NULL")
    cores = members.groupBy("label", "core").agg(
        F.sum("n").alias("total"), F.min("node").alias("root")
    )
    return lookup_join(members, cores, ["label", "core"]).selectExpr(
        "key", "node", "total - n AS n_links", "root"
    )


def _tiles(points: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per point and tile, where a tile is keyed by its cell and the block pair ``low``, ``high``.

    If a cell's largest core has at least ``block_rows`` points, it gets dedicated *inner* blocks. These are paired
    only with the *outer* blocks, which hold the remaining points.
    """
    assignments = points.withColumn("cell", explode("cells"))
    largest_core = F.max(
        when(isnotnull("core") & (col("count") >= block_rows), struct("count", "core"))
    )
    largest_core_size = coalesce(largest_core["count"], lit(0))
    block_counts = (
        assignments.groupBy(*_CELL_KEYS, "core")
        .count()
        .groupBy(*_CELL_KEYS)
        .agg(
            largest_core["core"].alias("main"),
            ceil(largest_core_size / block_rows).alias("n_inner"),
            ceil((F.sum("count") - largest_core_size) / block_rows).alias("n_outer"),
        )
    )
    oversized_cells = broadcast_if_small(
        checkpoint_to_parquet(block_counts.filter("n_inner > 0 OR n_outer > 1"))
    )
    block_expr = "if(core = main, n_outer + pmod(xxhash64(key), n_inner), pmod(xxhash64(key), n_outer)) AS block"
    return (
        lookup_join(assignments, oversized_cells, _CELL_KEYS)
        .fillna({"n_inner": 0, "n_outer": 1})
        .filter("n_outer > 0")
        .selectExpr(
            "*",
            block_expr,
            "explode(sequence(0, n_outer + if(core = main, 0, n_inner) - 1)) AS other",
        )
        .selectExpr(
            *assignments.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high"
        )
    )


def _compare_within_cells(
    points: DataFrame, threshold: float, block_rows: int, n_waves: int
) -> DataFrame:
    """Return the linked points of each tile, with the number of rows they link to and their component's ``root``."""

    def compare_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*_CELL_KEYS, "low", "high").applyInArrow(
            lambda tile: _compare_tile(tile, threshold), _MATCH_SCHEMA
        )

    return _apply_in_batches(
        _tiles(points, block_rows), _CELL_KEYS, n_waves, compare_batch
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    width, cell, low, high = (
        tile[name][0].as_py() for name in ("width", "cell", "low", "high")
    )
    matrix = _to_scaled_matrix(tile["embedding"], width)
    norms = np.linalg.norm(matrix, axis=1)
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    is_match = (
        matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    labels = tile["label"].to_numpy()
    is_match &= labels[left, None] == labels[right]
    pairs = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    left, right = left[pairs[0]], right[pairs[1]]

    # Count each pair only once: in its shared core if it has one, otherwise in its lowest-numbered shared cell.
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    cores = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    counted_elsewhere = (cores[left] >= 0) & (cores[left] == cores[right])
    right_cells = cells[right]
    for left_cell in cells[left].T:
        counted_elsewhere |= (left_cell < cell) & (
            right_cells == left_cell[:, None]
        ).any(axis=1)
    left = left[~counted_elsewhere]
    right = right[~counted_elsewhere]

    n_rows = tile["n"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, n_rows[right])
    np.add.at(n_links, right, n_rows[left])
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = nodes[
        _find_roots(len(nodes), node_indices[left], node_indices[right])[node_indices]
    ]
    return pa.table(
        {"key": tile["key"], "node": tile["node"], "n_links": n_links, "root": roots}
    ).filter(n_links > 0)


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
