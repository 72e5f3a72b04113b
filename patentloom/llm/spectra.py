"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

Adding ``v v'`` to a decomposed matrix gives, in the old eigenbasis, a diagonal matrix plus ``z z'``. Its eigenvalues
are the roots of the *secular equation* ``1 + sum(z[j]**2 / (d[j] - x)) = 0``, one above each old eigenvalue ``d[j]``
(Bunch, Nielsen and Sorensen, 1978). The eigenvectors follow from the roots in closed form (Gu and Eisenstat, 1994).
"""

from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 8 * np.finfo(np.float64).eps
# Interpolation converges in about six iterations. This limit is enough even if every step falls back to bisection.
_MAX_ITERATIONS = 200


class Spectrum(NamedTuple):
    """The mean of ``n`` points, with the ascending eigenvalues and column eigenvectors of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def empty_spectrum(n_dims: int) -> Spectrum:
    """Return the spectrum of an empty point set."""
    return Spectrum(0, np.zeros(n_dims), np.zeros(n_dims), np.eye(n_dims))


def with_points(spectrum: Spectrum, points: np.ndarray) -> Spectrum:
    """Add a batch of points by centering them on the batch mean and applying one rank-one update per row.

    If there are more points than dimensions, a QR decomposition first reduces them to one row per dimension, which
    preserves the scatter matrix.
    """
    mean = points.mean(axis=0)
    rows = points - mean
    if len(rows) > len(mean):
        rows = np.linalg.qr(rows, mode="r")
    return _merge_scatter(spectrum, len(points), mean, rows)


def combined(left: Spectrum, right: Spectrum) -> Spectrum:
    """Merge two spectra by applying each eigenpair of ``right`` to ``left`` as a rank-one update."""
    return _merge_scatter(
        left, right.n, right.mean, (right.vectors * np.sqrt(right.values)).T[::-1]
    )


def _merge_scatter(
    spectrum: Spectrum, n: int, mean: np.ndarray, rows: np.ndarray
) -> Spectrum:
    """Add ``n`` points with scatter matrix ``rows.T @ rows``. A final update corrects for the difference in means."""
    total = spectrum.n + n
    mean_delta = mean - spectrum.mean
    values = spectrum.values
    vectors = spectrum.vectors
    for row in (*rows, mean_delta * np.sqrt(spectrum.n * n / total)):
        values, vectors = rank_one_update(values, vectors, row)
    return Spectrum(total, spectrum.mean + mean_delta * (n / total), values, vectors)


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and their eigenvectors after adding ``outer(row, row)`` to the matrix."""
    scale = max(values[-1], row @ row)
    if scale == 0:
        return values, vectors
    poles = values / scale
    vectors, z = _deflate(poles, vectors, row @ vectors / np.sqrt(scale))
    if not (active := np.flatnonzero(z)).size:
        return values, vectors
    distances = secular_distances(poles[active], z[active] ** 2)
    values = values.copy()
    values[active] -= distances.diagonal() * scale
    vectors[:, active] = vectors[:, active] @ _secular_eigenvectors(
        poles[active], z[active], distances
    )
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _deflate(
    poles: np.ndarray, vectors: np.ndarray, z: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an eigenbasis and ``z`` in that basis, with a zero for each eigenpair unaffected by the update.

    These are the eigenpairs with negligible weight, and all but one in each cluster of equal eigenvalues. Any basis of
    a cluster's eigenspace is valid, so a Householder reflection concentrates its weight in a single vector.
    """
    vectors = vectors.copy()
    z = np.where(np.abs(z) * np.linalg.norm(z) > _ROUNDING_TOLERANCE, z, 0)
    boundaries = np.flatnonzero(
        np.diff(poles, prepend=-np.inf, append=np.inf) > _ROUNDING_TOLERANCE
    )
    for i in np.flatnonzero(np.diff(boundaries) > 1):
        cluster = slice(boundaries[i], boundaries[i + 1])
        if signed_norm := np.copysign(np.linalg.norm(z[cluster]), z[cluster][-1]):
            reflector = z[cluster].copy()
            reflector[-1] += signed_norm
            vectors[:, cluster] -= np.outer(
                vectors[:, cluster] @ reflector, 2 * reflector / (reflector @ reflector)
            )
            z[cluster] = 0
            z[cluster.stop - 1] = -signed_norm
    return vectors, z


def secular_distances(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve the secular equation for strictly increasing poles. Entry (i, j) of the result is pole j minus root i.

    Each root is stored as an offset from the nearer of its two poles, so tiny distances keep full precision. Each
    iteration solves a two-pole approximation that matches the equation's value and derivative.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 2 * weights.sum())
    gaps = poles - poles[:, None]
    use_upper_pole = 1 + (weights / (gaps - widths[:, None] / 2)).sum(axis=1) < 0
    use_upper_pole[-1] = False
    gaps = gaps[indices + use_upper_pole]
    lower_pole = gaps.diagonal()
    upper_pole = lower_pole + widths
    low = lower_pole
    high = upper_pole
    offsets = lower_pole + widths / 2
    lower_weights = weights * (indices <= indices[:, None])
    split_weights = np.stack([lower_weights, weights - lower_weights])

    for _ in range(_MAX_ITERATIONS):
        distances = gaps - offsets[:, None]
        terms = split_weights / distances
        (lower_sum, upper_sum), (lower_slope, upper_slope) = terms.sum(axis=2), (
            terms / distances
        ).sum(axis=2)
        residual = 1 + lower_sum + upper_sum
        unconverged = np.abs(residual) > _ROUNDING_TOLERANCE * (
            1 - lower_sum + upper_sum
        )
        if not unconverged.any():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        lower_delta = lower_pole - offsets
        upper_delta = upper_pole - offsets
        constant = residual - lower_delta * lower_slope - upper_delta * upper_slope
        guess = _solve_two_pole_root(
            constant,
            lower_delta**2 * lower_slope,
            lower_pole,
            upper_delta**2 * upper_slope,
            upper_pole,
        )
        offsets = np.where(
            unconverged,
            np.where((low < guess) & (guess < high), guess, (low + high) / 2),
            offsets,
        )
    return distances


def _solve_two_pole_root(
    constant, lower_weight, lower_pole, upper_weight, upper_pole
) -> np.ndarray:
    """Find the root of ``constant + sum(weight / (pole - x))`` between two poles, one of which is zero."""
    linear_coeff = constant * (lower_pole + upper_pole) + lower_weight + upper_weight
    intercept = lower_weight * upper_pole + upper_weight * lower_pole
    sqrt_discriminant = np.sqrt(np.abs(linear_coeff**2 - 4 * constant * intercept))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            linear_coeff > 0,
            2 * intercept / (linear_coeff + sqrt_discriminant),
            (linear_coeff - sqrt_discriminant) / (2 * constant),
        )


def _secular_eigenvectors(
    poles: np.ndarray, z: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Return the eigenvectors in the old basis. Refitting ``z`` to the computed roots keeps them orthogonal."""
    gaps = poles - poles[:, None]
    np.fill_diagonal(gaps, -1)
    rows = np.copysign(np.sqrt((distances / gaps).prod(axis=0)), z) / distances
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).T
