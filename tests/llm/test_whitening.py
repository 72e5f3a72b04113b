import numpy as np
import pytest

from patentloom.llm import spectra
from patentloom.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    whiten,
)
from tests.llm.corpus import sample_rows, with_conflicting_columns
from tests.support import collect_sorted

RNG = np.random.default_rng(0)
POINT_CLOUDS = {
    "plain": RNG.normal(size=(90, 12)),
    "graded": RNG.normal(size=(60, 16)) * np.logspace(0, -12, 16),
    "low rank": RNG.normal(size=(50, 2)) @ RNG.normal(size=(2, 10)),
    "equal eigenvalues": np.vstack([np.eye(8), -np.eye(8)] * 2),
    "one outlier": np.vstack(
        [
            RNG.normal(size=(20, 6)),
            RNG.normal(size=(1, 6)) * 1e9,
            RNG.normal(size=(20, 6)),
        ]
    ),
    "tiny": RNG.normal(size=(30, 5)) * 1e-100,
    "one dimension": RNG.normal(size=(20, 1)),
}


def make_embeddings_df(spark, vectors, element_type="double"):
    rows = [
        (vec_id, v.tolist() if isinstance(v, np.ndarray) else v)
        for vec_id, v in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")


def dense_whitening(
    points: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the whitened points and explained variance ratios from the full covariance matrix."""
    centred = points - points[0]
    centred = centred - centred.mean(axis=0)
    eigvals, eigvecs = np.linalg.eigh(centred.T @ centred / len(points))
    top_eigvals = eigvals[::-1][:n_components]
    eigvecs = eigvecs[:, ::-1][:, :n_components]
    eigvecs = eigvecs * np.sign(
        eigvecs[np.abs(eigvecs).argmax(axis=0), range(len(top_eigvals))]
    )
    return centred @ eigvecs / np.sqrt(top_eigvals), top_eigvals / eigvals.sum()


@pytest.mark.parametrize("block", [1, 7, 1000])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_incremental_updates_and_merges_decompose_scatter_matrix(cloud, block):
    points, partial_spectra = POINT_CLOUDS[cloud], []
    for partition in np.array_split(points, 2):
        partial_spectra.append(spectra.empty_spectrum(points.shape[1]))
        for start in range(0, len(partition), block):
            partial_spectra[-1] = spectra.with_points(
                partial_spectra[-1], partition[start : start + block]
            )
    n, mean, eigvals, eigvecs = spectra.combined(*partial_spectra)
    scatter = (points - points.mean(axis=0)).T @ (points - points.mean(axis=0))
    assert (
        n == len(points)
        and np.abs(mean - points.mean(axis=0)).max() < 1e-14 * np.abs(points).max()
    )
    assert np.all(np.diff(eigvals) >= 0)
    assert (
        np.abs(eigvecs * eigvals @ eigvecs.T - scatter).max()
        < 1e-13 * np.abs(scatter).max()
    )
    assert np.abs(eigvecs.T @ eigvecs - np.eye(len(mean))).max() < 1e-13


def test_secular_roots_interlace_and_retain_precision_near_poles():
    poles = np.array([0.0, 0.25, 0.25 + 1e-12, 1.0])
    weights = np.array([1e-28, 0.3, 0.2, 1e-20])
    distances = spectra.secular_distances(poles, weights)
    assert np.all(distances.diagonal() < 0) and np.all(distances.diagonal(1) > 0)
    terms = weights / distances
    assert np.all(np.abs(1 + terms.sum(axis=1)) < 1e-14 * np.abs(terms).sum(axis=1))


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    valid = [[0.0, 0.0, 5.0], [2.0, 0.0, 5.0], [0.0, 1.0, 5.0], [2.0, 1.0, 5.0]]
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [float("nan"), 0.0, 0.0],
        [0.0, float("-inf"), 0.0],
        [1.0, 2.0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, valid + invalid), "whitened vector width count"
    )
    model = fit_whitening(embeddings_df)
    assert (model.n, model.variances.tolist(), model.explained.tolist()) == (
        4,
        [1.0, 0.25],
        [0.8, 0.2],
    )
    whitened_df = whiten(embeddings_df, model)
    assert whitened_df.columns == embeddings_df.columns
    expected = [[-1, -1], [1, -1], [-1, 1], [1, 1]] + [None] * len(invalid)
    assert collect_sorted(whitened_df, "vec_id", "whitened") == list(
        enumerate(expected)
    )


def test_saved_model_round_trips_and_overwrites_previous_model(spark, out_dir):
    for points in ([], POINT_CLOUDS["plain"] + 1e6):
        model = fit_whitening(make_embeddings_df(spark, points), 5)
        save_whitening(spark, model, out_dir)
        assert all(map(np.array_equal, load_whitening(spark, out_dir), model))
    unseen_df = make_embeddings_df(spark, POINT_CLOUDS["plain"][:3] + 1e6 + 1)
    assert collect_sorted(
        whiten(unseen_df, load_whitening(spark, out_dir))
    ) == collect_sorted(whiten(unseen_df, model))


def test_decomposes_small_integer_data_with_ties_and_duplicates():
    rng = np.random.default_rng(1)
    for _ in range(150):
        points = rng.integers(
            0, rng.integers(1, 4), (rng.integers(3, 20), rng.integers(1, 9))
        ).astype(float)
        empty = spectra.empty_spectrum(points.shape[1])
        partial_spectra = [
            spectra.with_points(empty, partition)
            for partition in np.array_split(points, 3)
        ]
        *_, eigvals, eigvecs = spectra.combined(
            partial_spectra[0], spectra.combined(*partial_spectra[1:])
        )
        centred = points - points.mean(axis=0)
        assert np.abs(eigvecs * eigvals @ eigvecs.T - centred.T @ centred).max() < 1e-11
        assert np.abs(eigvecs.T @ eigvecs - np.eye(len(eigvals))).max() < 1e-12
