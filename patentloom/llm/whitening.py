"""Embedding whitening: centre the vectors and scale their principal components to unit variance.

Each partition computes the spectrum of its vectors using rank-one updates (see ``spectra``). The spectra are merged
in a tree reduction, also using rank-one updates. A second pass refines the leading eigenvectors with Rayleigh-Ritz:
it computes the covariance within their span, which removes the rounding errors accumulated by the updates.

Vectors are never shuffled. Each task holds one block of vectors and a few square matrices of the same dimension.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    forall,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    zip_with,
)
from pyspark.sql.types import LongType

from patentloom.functions.columns import array_literal
from patentloom.llm.spectra import Spectrum, combined, empty_spectrum, with_points
from patentloom.operators.kernels import to_arrow_lists, to_matrix
from patentloom.session import checkpoint_to_parquet
from patentloom.sources.store import SavedTable

# Extra eigenvectors to include in the refinement, in case the eigenvalues near the cutoff are almost equal.
_GUARD_VECTORS = 8
# Variances below this fraction of the largest variance are rounding noise and are treated as zero.
_MIN_VARIANCE = 1e-13
_SPECTRUM_SCHEMA = "part bigint, n bigint, mean array<double>, values array<double>, vectors array<double>"
_FIT_SCHEMA = """n bigint, mean array<double>, mean_rest array<double>, components array<double>, variances array<double>,
    total_variance double"""


class Whitening(NamedTuple):
    """A whitening model fitted to ``n`` vectors. The columns of ``components`` are unit covariance eigenvectors.

    The centre is stored as ``mean + mean_rest`` to preserve precision for vectors far from the origin. ``variances``
    holds the eigenvalues in descending order, with divisor ``n``. ``total_variance`` is the trace of the covariance.
    """

    n: int
    mean: np.ndarray
    mean_rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def covers(self, vector_column: str = "embedding") -> Column:
        """Check whether a vector is valid for this model: finite and of the fitted dimension."""
        return (
            is_finite(vector_column)
            & (size(vector_column) == len(self.mean))
            & lit(self.n > 0)
        )


def is_finite(vector_column: str) -> Column:
    """Check that a vector is non-null and contains no null, infinite or NaN elements."""
    return coalesce(
        forall(vector_column, lambda x: F.abs(x.cast("double")) < float("inf")),
        lit(False),
    )


def fit_whitening(
    df: DataFrame,
    n_components: int = 32,
    vector_column: str = "embedding",
    block_rows: int = 8192,
    fan_in: int = 8,
) -> Whitening:
    """Compute the mean and leading principal components of all valid vectors, including duplicates.

    A vector is valid if it passes :func:`is_finite` and has the most common dimension among such vectors (the largest
    on a tie). Zero-variance directions cannot be whitened, so fewer than ``n_components`` may be returned: none if the
    table is empty or all vectors are identical. Repeated eigenvalues get an arbitrary basis of their eigenspace. Each
    component's largest-magnitude element is positive.

    A block of ``block_rows`` vectors takes at most dim + 1 updates, each costing about O(dim^3). Spectra are merged
    ``fan_in`` at a time. Both parameters affect the result only through rounding.
    """
    if n_components < 1 or block_rows < 1 or fan_in < 2:
        raise ValueError(
            "n_components and block_rows must be at least 1, and fan_in at least 2"
        )
    vectors = df.filter(is_finite(vector_column) & (size(vector_column) > 0)).select(
        col(vector_column).alias("vector")
    )
    mode = (
        vectors.groupBy(size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), desc("width"))
        .first()
    )
    if mode is None:
        return Whitening(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    vectors = vectors.filter(size("vector") == mode.width)
    spectrum = _tree_reduce_spectra(
        _compute_partition_spectra(vectors, mode.width, block_rows), fan_in
    )
    return _refine_components(vectors, spectrum, n_components)


def whiten(
    df: DataFrame,
    model: Whitening,
    vector_column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add or replace the ``output`` column with each row's whitened vector, or null if the vector is invalid."""
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.mean, model.mean_rest, model.components / np.sqrt(model.variances))
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        mean, mean_residual, projection = broadcast_params.value
        return to_arrow_lists(
            (to_matrix(vectors, len(mean)) - mean - mean_residual) @ projection
        )

    if model.n == 0:
        return df.withColumn(output, lit(None).cast("array<double>"))
    return df.withColumn(
        output,
        when(
            model.covers(vector_column),
            project(when(model.covers(vector_column), col(vector_column))),
        ),
    )


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    """Save a model to a directory so that new vectors, such as queries, can be projected into the same space.

    Any existing model at ``path`` is replaced atomically.
    """
    arrays = [
        array.ravel().tolist()
        for array in (model.mean, model.mean_rest, model.components, model.variances)
    ]
    SavedTable(spark, path).replace(
        spark.createDataFrame(
            [(model.n, *arrays, model.total_variance)], _FIT_SCHEMA
        ).coalesce(1)
    )


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load the model last saved to ``path`` by :func:`save_whitening`, with no loss of precision."""
    n, *arrays, total_variance = SavedTable(spark, path).read().first()
    mean, mean_residual, components, variances = map(np.array, arrays)
    return Whitening(
        n,
        mean,
        mean_residual,
        components.reshape(len(mean), len(variances)),
        variances,
        total_variance,
    )


def identity_error(
    whitened: DataFrame, dim: int, vector_column: str = "whitened"
) -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, ignoring null vectors."""
    vectors = whitened.select(col(vector_column).alias("vector"))
    if (
        dim == 0
        or not (moments := _compute_moments(vectors, np.zeros(dim), np.eye(dim))).n
    ):
        return 0.0
    return float(
        np.abs(
            moments.products - np.outer(moments.mean, moments.mean) - np.eye(dim)
        ).max()
    )


def exact_deviation(df: DataFrame, vector_column: str = "embedding") -> Column:
    """Return each quantised vector's squared distance from the mean of ``df``, scaled by the squared row count.

    The result is an exact integer. It is null if the vector's dimension does not match or the value overflows 64 bits.
    """
    by_position = df.select(posexplode(vector_column).alias("place", "entry")).groupBy(
        "place"
    )
    totals = sorted(
        by_position.agg(count("*"), try_sum(col("entry").cast("long"))).collect()
    )
    n = totals[0][1] if totals else 0
    sums = array_literal([total for *_, total in totals], LongType())
    offsets = zip_with(
        vector_column,
        sums,
        lambda x, total: try_subtract(try_multiply(x, _long_literal(n)), total),
    )
    return aggregate(
        offsets,
        _long_literal(0),
        lambda acc, offset: try_add(acc, try_multiply(offset, offset)),
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], dim: int, block_rows: int = 8192
) -> Iterator[np.ndarray]:
    for batch in batches:
        vectors = batch["vector"].drop_null()
        for start in range(0, len(vectors), block_rows):
            yield to_matrix(vectors.slice(start, block_rows), dim)


def _spectrum_to_batch(partition_id: int, spectrum: Spectrum) -> pa.RecordBatch:
    arrays = {
        name: to_arrow_lists(getattr(spectrum, name).reshape(1, -1))
        for name in ("mean", "values", "vectors")
    }
    return pa.record_batch({"part": [partition_id], "n": [spectrum.n], **arrays})


def _combine_rows(table: pa.Table) -> Spectrum:
    """Merge spectra in partition order so that task retries produce identical results."""

    def read_spectrum(index: int) -> Spectrum:
        mean, values, vectors = (
            table[name][index].values.to_numpy()
            for name in ("mean", "values", "vectors")
        )
        return Spectrum(
            table["n"][index].as_py(), mean, values, vectors.reshape(len(mean), -1)
        )

    return reduce(combined, map(read_spectrum, np.argsort(table["part"].to_numpy())))


def _compute_partition_spectra(
    vectors: DataFrame, dim: int, block_rows: int
) -> DataFrame:
    def decompose_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        spectrum = reduce(
            with_points, _iter_blocks(batches, dim, block_rows), empty_spectrum(dim)
        )
        if spectrum.n:
            yield _spectrum_to_batch(TaskContext.get().partitionId(), spectrum)

    return vectors.mapInArrow(decompose_partition, _SPECTRUM_SCHEMA)


def _tree_reduce_spectra(spectra: DataFrame, fan_in: int) -> Spectrum:
    """Merge spectra in a tree reduction. No task, nor the driver, receives more than ``fan_in`` spectra."""

    def merge_group(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(_spectrum_to_batch(key[0].as_py(), _combine_rows(table)))

    spectra = checkpoint_to_parquet(spectra)
    max_partition_id = spectra.select(F.max("part")).first()[0]
    while max_partition_id := max_partition_id // fan_in:
        parents = spectra.withColumn(
            "parent", expr(f"part div {int(fan_in)}")
        ).repartition(max_partition_id + 1, "parent")
        spectra = parents.groupBy("parent").applyInArrow(merge_group, _SPECTRUM_SCHEMA)
    return _combine_rows(spectra.toArrow())


class _Moments(NamedTuple):
    """Moments of ``n`` vectors about an origin: mean, mean squared norm and second-moment matrix in a given basis."""

    n: int
    mean: np.ndarray
    squared_length: float
    products: np.ndarray


def _compute_moments(
    vectors: DataFrame, origin: np.ndarray, basis: np.ndarray
) -> _Moments:
    dim, rank = basis.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + dim + rank**2)
        for block in _iter_blocks(batches, dim):
            centred = block - origin
            projected = centred @ basis
            sums += np.hstack(
                [
                    len(block),
                    np.square(centred).sum(),
                    centred.sum(axis=0),
                    *(projected.T @ projected),
                ]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "sum": sums})

    totals_df = (
        vectors.mapInArrow(sum_partition, "place bigint, sum double")
        .groupBy("place")
        .agg(F.sum("sum").alias("sum"))
    )
    totals = totals_df.toArrow()
    sums = np.zeros(2 + dim + rank**2)
    sums[totals["place"].to_numpy()] = totals["sum"].to_numpy()
    means = sums / max(sums[0], 1)
    return _Moments(
        int(sums[0]), means[2 : 2 + dim], means[1], means[2 + dim :].reshape(rank, rank)
    )


def _refine_components(
    vectors: DataFrame, spectrum: Spectrum, n_components: int
) -> Whitening:
    """Apply Rayleigh-Ritz: compute the eigenpairs of the covariance projected onto the leading eigenvectors' span."""
    basis, _ = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : n_components + _GUARD_VECTORS]
    )
    n, mean_residual, mean_squared_norm, second_moments = _compute_moments(
        vectors, spectrum.mean, basis
    )
    variances, rotation = np.linalg.eigh(
        second_moments - np.outer(mean_residual @ basis, mean_residual @ basis)
    )
    top_indices = np.flatnonzero(
        variances > _MIN_VARIANCE * second_moments.diagonal().max()
    )[::-1][:n_components]
    components = basis @ rotation[:, top_indices]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    )
    total_variance = float(mean_squared_norm - mean_residual @ mean_residual)
    return Whitening(
        n,
        spectrum.mean,
        mean_residual,
        components,
        variances[top_indices],
        total_variance,
    )
