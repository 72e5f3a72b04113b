"""Tests for embedding-based near-duplicate detection."""

import math
from unittest import mock

import numpy as np
import pytest

from patentloom.llm import embedding_dedup as module
from patentloom.llm.embedding_dedup import dedup_embeddings, spherical_kmeans
from tests.llm import brute_force
from tests.llm.corpus import documents, sample_rows, with_conflicting_columns
from tests.support import collect_sorted

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (vectors @ vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    component_ids = brute_force.components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, n_links, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n_links in zip(ids.tolist(), adjacency.sum(axis=1))
    )


def make_vector_clusters(sizes: list[int], n_dims: int, noise: float) -> list[tuple]:
    """Generate vector clusters around random unit vectors, assigning each vector one of two labels."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(len(sizes), n_dims))
    vectors = np.repeat(
        centroids / np.linalg.norm(centroids, axis=1, keepdims=True), sizes, axis=0
    )
    vectors += rng.normal(size=vectors.shape) * noise / math.sqrt(n_dims)
    return list(
        zip(
            rng.permutation(len(vectors)).tolist(),
            vectors.tolist(),
            (rng.random(len(vectors)) < 0.1).astype(int).tolist(),
        )
    )


def test_kmeans_centroids_converge_to_cluster_directions():
    points = np.array([[1, 0.1], [0.1, 1], [1, -0.1], [-0.1, 1]]) / math.sqrt(1.01)
    np.testing.assert_allclose(spherical_kmeans(points, 2), np.eye(2), atol=1e-12)


def test_kmeans_merges_centroids_within_dense_cluster():
    vectors = np.array(
        [vector for _, vector, _ in make_vector_clusters([2000], 64, 0.1)]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert [
        len(spherical_kmeans(vectors, 30, merge_threshold))
        for merge_threshold in (math.inf, 0.98)
    ] == [30, 1]


def test_links_in_split_cells_are_counted_once_and_match_brute_force(cluster):
    rows = make_vector_clusters([150, *[3] * 40, *[1] * 60], 16, 0.14)
    rows += [(1000 + i, *rows[i % 3][1:]) for i in range(160)]
    vectors_df = with_conflicting_columns(
        documents(cluster, rows, SCHEMA), "key n node cell kept"
    )
    assert collect_sorted(
        dedup_embeddings(
            vectors_df, within="label", cell_rows=60, probes=4, block_rows=40
        )
    ) == brute_force_dedup(rows)


def test_recall_near_threshold_is_high_with_many_cells(spark):
    rows = make_vector_clusters([2] * 2500, 64, 0.135)
    actual = collect_sorted(
        dedup_embeddings(documents(spark, rows, SCHEMA), within="label", cell_rows=16),
        "vec_id",
        "n_links",
    )
    actual, expected = (
        np.array([row[1] for row in result])
        for result in (actual, brute_force_dedup(rows))
    )
    assert (
        expected.sum() > 2000
        and (actual <= expected).all()
        and actual.sum() >= 0.98 * expected.sum()
    )


@pytest.mark.parametrize("fanout", [32, 8], ids=["two levels", "three levels"])
def test_hierarchical_clustering_keeps_cells_small(cluster, fanout):
    rows = make_vector_clusters([2] * 2500, 64, 0.135)
    with mock.patch.object(
        module, "_compare_within_cells", wraps=module._compare_within_cells
    ) as compare_spy:
        groups_df = dedup_embeddings(
            documents(cluster, rows, SCHEMA),
            within="label",
            cell_rows=16,
            fanout=fanout,
        )
    actual, expected = (
        np.array([row[1] for row in result])
        for result in (collect_sorted(groups_df), brute_force_dedup(rows))
    )
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    cell_sizes_df = (
        compare_spy.call_args.args[0]
        .selectExpr("label", "explode(cells) AS cell")
        .groupBy("label", "cell")
        .count()
    )
    assert cell_sizes_df.selectExpr(
        "sum(count)", "sum(count * count) / sum(count) < 2 * 3 * 16"
    ).first() == (3 * 5000, True)


@pytest.mark.parametrize(
    ("noise", "fanout", "tiles_per_row"),
    [(0.05, 1024, 5), (0.05, 8, 5), (0.1, 1024, 10)],
    ids=["all in the core", "on the second level", "half in the core"],
)
def test_finds_all_links_with_skewed_cluster_sizes(spark, noise, fanout, tiles_per_row):
    rows = make_vector_clusters([1500, *[1] * 3000], 64, noise)
    with mock.patch.object(module, "_tiles", wraps=module._tiles) as tiles_spy:
        options = {"cell_rows": 64, "block_rows": 256, "fanout": fanout}
        groups_df = dedup_embeddings(
            documents(spark, rows, SCHEMA), within="label", **options
        )
    assert collect_sorted(groups_df) == brute_force_dedup(rows)
    assert module._tiles(*tiles_spy.call_args.args).count() < tiles_per_row * len(rows)


def test_rare_labels_share_tiles_without_cross_label_links(spark):
    rows = make_vector_clusters([300, *[6] * 450], 64, 0.05)
    rows = [
        (vec_id, vector, i // 2 if i % 6 > 1 else -1)
        for i, (vec_id, vector, _) in enumerate(rows)
    ]
    with mock.patch.object(module, "_tiles", wraps=module._tiles) as tiles_spy:
        groups_df = dedup_embeddings(
            documents(spark, rows, SCHEMA), within="label", cell_rows=128
        )
    assert collect_sorted(groups_df) == brute_force_dedup(rows)
    assert (
        module._tiles(*tiles_spy.call_args.args)
        .select(*module._CELL_KEYS, "low", "high")
        .distinct()
        .count()
        < len(rows) / 10
    )


@pytest.mark.parametrize(
    "options", [{}, {"cell_rows": 1, "fanout": 4}], ids=["one level", "two levels"]
)
def test_invalid_vectors_never_match_and_extreme_magnitudes_match_normally(
    spark, options
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    unmatched_rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    unmatched_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 0),
        (23, [-1.0, -1.0], 0),
        (24, [1.0, 1.0], 1),
    ]
    duplicate_rows = [
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
        (32, [1.0, 1.0], 0),
        (32, [1.0, 1.0], 0),
    ]
    vectors_df = documents(
        spark, [*unmatched_rows, *duplicate_rows, (None, [1.0, 1.0], 0)], SCHEMA
    )
    assert collect_sorted(dedup_embeddings(vectors_df, within="label", **options)) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows],
        *[
            (30, 3, 30, True),
            (31, 3, 30, False),
            (32, 3, 30, False),
            (32, 3, 30, False),
        ],
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert dedup_embeddings(documents(spark, [], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        dedup_embeddings(documents(spark, [], SCHEMA), threshold=98)
