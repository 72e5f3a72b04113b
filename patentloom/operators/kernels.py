"""NumPy kernels that executors run on batches of document vectors."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to matrix rows. A null list becomes a row of zeros."""
    matrix = np.zeros((len(lists), width))
    matrix[lists.is_valid().to_numpy(zero_copy_only=False)] = (
        lists.flatten().to_numpy().reshape(-1, width)
    )
    return matrix


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def to_dense_batch(
    term_nos: np.ndarray | pa.Array, matrix: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch with a ``term_no`` and a ``vector`` for each matrix row."""
    return pa.record_batch({"term_no": term_nos, "vector": to_arrow_lists(matrix)})


def _sparse_matmul(
    row_indices: np.ndarray,
    n_rows: int,
    weights: np.ndarray,
    matrix: np.ndarray,
    col_indices: np.ndarray,
):
    """Multiply a sparse COO matrix, given by ``row_indices``, ``col_indices`` and ``weights``, by ``matrix``."""
    columns = np.ascontiguousarray(matrix.T, dtype=np.float64)
    return np.column_stack(
        [
            np.bincount(row_indices, weights * column.take(col_indices), n_rows)
            for column in columns
        ]
    )


class DocumentBatch(NamedTuple):
    """Model inputs for a batch of documents."""

    products: np.ndarray
    squared_lengths: np.ndarray
    fingerprints: np.ndarray


class SparseBatch:
    """A sparse matrix representation of an Arrow batch of document vectors."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.rows = batch["term_nos"].value_parent_indices().to_numpy().astype(np.intp)
        self.weights = batch["weights"].flatten().to_numpy()
        terms = batch["term_nos"].flatten().dictionary_encode()
        self.term_nos = terms.dictionary.to_numpy()
        self.columns = terms.indices.to_numpy().astype(np.intp)

    def times(self, head: np.ndarray) -> DocumentBatch:
        """Multiply by a matrix's leading rows, ``head``, and add the precomputed ``products`` for its other rows."""
        n_docs = self.batch.num_rows
        in_head = self.term_nos < len(head)
        term_vectors = np.zeros((len(self.term_nos), head.shape[1]))
        term_vectors[in_head] = head[self.term_nos[in_head]]
        products = _sparse_matmul(
            self.rows, n_docs, self.weights, term_vectors, self.columns
        )
        products += to_matrix(self.batch["products"], head.shape[1])
        return DocumentBatch(
            products,
            np.bincount(self.rows, self.weights**2, n_docs),
            self.batch["fingerprint"].to_numpy(),
        )

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply this batch's transpose by ``matrix``, returning one row per term in ``term_nos``."""
        return _sparse_matmul(
            self.columns, len(self.term_nos), self.weights, matrix, self.rows
        )


def nonnegative_least_squares(
    gram: np.ndarray, products: np.ndarray, passes: int = 12
) -> np.ndarray:
    """For each row x, find the w >= 0 that minimises |x - Bw|, given ``gram`` = B'B and ``products`` = x'B.

    Uses cyclic coordinate descent, vectorised across rows.
    """
    solution = np.zeros(products.shape[::-1])
    for _ in range(passes):
        for j in np.flatnonzero(np.diag(gram) > 0):
            residual = products[:, j] - np.einsum("i,ij->j", gram[j], solution)
            solution[j] = np.maximum(solution[j] + residual / gram[j, j], 0)
    return solution.T


def nearest(
    offsets: np.ndarray,
    pinned: dict[int, int],
    products: np.ndarray,
    fingerprints: np.ndarray,
) -> np.ndarray:
    """Return the index of each document's nearest centroid. ``offsets`` holds the centroids' squared norms.

    ``pinned`` maps document fingerprints to centroid indices that override the assignment.
    """
    assignments = np.argmin(np.round(offsets - 2 * products, 9), axis=1)
    for fingerprint, centroid in pinned.items():
        assignments[fingerprints == fingerprint] = centroid
    return assignments
