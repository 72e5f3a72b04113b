"""Repeated multiplication of a sparse document-term matrix by a narrow dense matrix, used by all topic models.

The sparse matrix is checkpointed once, with one row per document, and each pass multiplies it partition by
partition. Terms are indexed by descending document frequency. The dense rows of the most frequent terms (the head)
are broadcast, up to a fixed size limit. Any remaining rows (the tail) stay in a DataFrame and are joined. Tail terms
are rare, so that join is small and has no hot keys.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, get, lit, xxhash64

from patentloom.operators.joins import lookup_join
from patentloom.operators.kernels import (
    DocumentBatch,
    SparseBatch,
    to_dense_batch,
    to_arrow_lists,
    to_matrix,
)
from patentloom.operators.ordering import number_rows
from patentloom.operators.terms import dot_products, vocabulary, with_tf_idf
from patentloom.session import checkpoint, checkpoint_to_parquet

# Maximum number of values in the broadcast head of a dense matrix: 128 MB of doubles.
MAX_BROADCAST_VALUES = 16_000_000
_TERMS_PER_UPDATE = 50_000
_DENSE_ROWS_SCHEMA = "term_no bigint, vector array<double>"


def _vector_sum_sql(width: int, weight: str = "1") -> str:
    return f"array({', '.join(f'sum({weight} * vector[{index}])' for index in range(width))}) AS vector"


@dataclass(frozen=True)
class TermMatrix:
    """A dense matrix with one row per term, split into an in-memory ``head`` and an optional ``tail`` DataFrame."""

    head: np.ndarray
    tail: DataFrame | None = None

    @property
    def width(self) -> int:
        return self.head.shape[1]

    def map(
        self, func: Callable[..., np.ndarray], other: "TermMatrix | None" = None
    ) -> "TermMatrix":
        """Apply ``func(term_nos, rows)``, or ``func(term_nos, rows, other_rows)``, to batches of rows."""
        operands = [self] if other is None else [self, other]
        head = func(np.arange(len(self.head)), *[matrix.head for matrix in operands])
        if self.tail is None:
            return TermMatrix(head)
        widths = [matrix.width for matrix in operands]

        def map_partition(batches):
            for batch in batches:
                term_nos, *vector_columns = batch.columns
                result = func(
                    term_nos.to_numpy(), *map(to_matrix, vector_columns, widths)
                )
                yield to_dense_batch(term_nos, result)

        tail_rows = (
            self.tail
            if other is None
            else self.tail.join(other.tail.toDF("term_no", "other"), "term_no")
        )
        return TermMatrix(
            head,
            checkpoint_to_parquet(
                tail_rows.mapInArrow(map_partition, _DENSE_ROWS_SCHEMA)
            ),
        )

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix: the dot products of all pairs of columns."""
        gram = self.head.T @ self.head
        if self.tail is not None:
            entries = self.tail.selectExpr(
                "posexplode(vector) AS (index, entry)", "vector"
            )
            for index, products in (
                entries.groupBy("index")
                .agg(expr(_vector_sum_sql(self.width, "entry")))
                .collect()
            ):
                gram[index] += products
        return gram

    def leader(self, column_index: int) -> tuple[int, np.ndarray]:
        """Return the index and row of the term with the largest value in a column. Ties go to the lowest index."""
        term_no = int(np.argmax(self.head[:, column_index]))
        if self.tail is not None:
            tail_max = self.tail.orderBy(
                get("vector", column_index).desc(), "term_no"
            ).first()
            if tail_max.vector[column_index] > self.head[term_no, column_index]:
                return tail_max.term_no, np.array(tail_max.vector)
        return term_no, self.head[term_no]


class DocumentVectors:
    """TF-IDF vectors of the documents that have terms, for multiplying by matrices of up to ``max_width`` columns."""

    def __init__(
        self,
        counts: DataFrame,
        key: str,
        n_documents: int,
        max_width: int,
        broadcast_values: int = MAX_BROADCAST_VALUES,
    ):
        self.key = key
        self.n_documents = n_documents
        self.spark = counts.sparkSession
        indexed_terms = number_rows(
            vocabulary(counts), [desc("doc_count"), "term"], "term_no"
        )
        self.terms = indexed_terms.withColumn("term_no", expr("term_no - 1"))
        self.n_terms = self.terms.count()
        self.n_head = min(self.n_terms, max(broadcast_values // max_width, 1))
        cells = expr("sort_array(collect_list(struct(term_no, tf_idf))) AS cells")
        documents = with_tf_idf(counts, self.terms, n_documents).groupBy(key).agg(cells)
        self.rows = checkpoint(
            documents.selectExpr(
                f"`{key}`",
                "cells.term_no AS term_nos",
                "cells.tf_idf AS weights",
                "xxhash64(cells) AS fingerprint",
            )
        )
        has_tail = self.n_head < self.n_terms
        self._tail_cells = (
            checkpoint_to_parquet(self._cells().filter(f"term_no >= {self.n_head}"))
            if has_tail
            else None
        )

    def draw(self, n: int, seed: int) -> list[int]:
        """Sample up to ``n`` distinct vector fingerprints. The sample depends only on the seed and the content."""
        fingerprints = self.rows.select("fingerprint").distinct()
        return [
            row[0]
            for row in fingerprints.orderBy(xxhash64(lit(seed), "fingerprint"))
            .limit(n)
            .collect()
        ]

    def sweep(
        self,
        matrix: TermMatrix | None,
        func: Callable[[DocumentBatch], tuple[np.ndarray, np.ndarray]],
        width: int,
        update: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> tuple[TermMatrix, np.ndarray]:
        """Compute X'W and aggregate statistics in one pass over the document matrix X.

        ``func`` receives a batch's products with ``matrix`` and returns two matrices of ``width`` columns: W, with one
        row per document, and any number of rows of statistics. Returns X'W and the statistics summed over all batches.
        Each partition emits one row per head term it contains, plus the statistics under negative ``term_no`` values.

        If ``update`` is given, the executors then replace the rows of X'W with ``update(stats, rows)``.
        """
        documents, head_broadcast = self._prepare(matrix)
        n_head = self.n_head

        def multiply_partition(batches):
            head_sums = np.zeros((n_head, width))
            seen = np.zeros(n_head, bool)
            partition_stats = []
            for batch in map(SparseBatch, batches):
                weights, stats = func(batch.times(head_broadcast.value))
                partition_stats = [sum(partition_stats) + stats]
                sums = batch.transposed_times(weights)
                in_head = batch.term_nos < n_head
                head_sums[batch.term_nos[in_head]] += sums[in_head]
                seen[batch.term_nos[in_head]] = True
                yield to_dense_batch(batch.term_nos[~in_head], sums[~in_head])
            for stats in partition_stats:
                yield to_dense_batch(np.arange(-len(stats), 0), stats)
                yield to_dense_batch(np.flatnonzero(seen), head_sums[seen])

        sums = (
            documents.mapInArrow(multiply_partition, _DENSE_ROWS_SCHEMA)
            .groupBy("term_no")
            .agg(expr(_vector_sum_sql(width)))
        )
        try:
            return self._split(
                sums if update is None else self._updated(sums, width, update), width
            )
        finally:
            head_broadcast.destroy()

    def moments(self) -> TermMatrix:
        """Return a two-column matrix with the sum and the sum of squares of each term's weights."""
        sums = (
            self._cells()
            .groupBy("term_no")
            .agg(expr("array(sum(weight), sum(weight * weight)) AS vector"))
        )
        return self._split(sums, 2)[0]

    def project(
        self, matrix: TermMatrix, func: Callable[[DocumentBatch], np.ndarray]
    ) -> DataFrame:
        """Multiply the documents by ``matrix``, apply ``func``, and return each document's key and ``vector``."""
        documents, head_broadcast = self._prepare(matrix)
        key = self.key

        def project_partition(batches):
            for batch in batches:
                yield pa.record_batch(
                    {
                        key: batch[key],
                        "vector": to_arrow_lists(
                            func(SparseBatch(batch).times(head_broadcast.value))
                        ),
                    }
                )

        key_type = self.rows.schema[key].dataType.simpleString()
        return documents.mapInArrow(
            project_partition, f"`{key}` {key_type}, vector array<double>"
        )

    def by_term(self, matrix: TermMatrix) -> DataFrame:
        """Convert the matrix to a DataFrame of ``term`` and ``vector``."""
        head = pa.table(
            {"term_no": np.arange(self.n_head), "vector": to_arrow_lists(matrix.head)}
        )
        dense_rows = self.spark.createDataFrame(head, _DENSE_ROWS_SCHEMA)
        dense_rows = (
            dense_rows if matrix.tail is None else dense_rows.union(matrix.tail)
        )
        return lookup_join(self.terms, dense_rows, "term_no", "inner").select(
            "term", "vector"
        )

    def _updated(self, sums: DataFrame, width: int, update: Callable) -> DataFrame:
        """Apply ``update`` to blocks of terms, replicating the statistics rows to every block."""
        n_blocks = self.n_terms // _TERMS_PER_UPDATE + 1

        def update_partition(batches):
            stats = {}
            for batch in batches:
                term_nos = batch["term_no"].to_numpy()
                values = to_matrix(batch["vector"], width)
                is_term = term_nos >= 0
                stats.update(zip(term_nos[~is_term], values[~is_term]))
                if is_term.any():
                    values[is_term] = update(
                        np.array(list(stats.values())), values[is_term]
                    )
                output_mask = is_term | (batch["block"].to_numpy() == 0)
                yield to_dense_batch(term_nos[output_mask], values[output_mask])

        block_sql = f"explode(if(term_no < 0, sequence(0L, {n_blocks - 1}L), array(term_no % {n_blocks})))"
        partitioned = (
            sums.withColumn("block", expr(block_sql))
            .repartition("block")
            .sortWithinPartitions("term_no")
        )
        return partitioned.mapInArrow(update_partition, _DENSE_ROWS_SCHEMA)

    def _cells(self) -> DataFrame:
        return self.rows.selectExpr(
            f"`{self.key}`",
            "inline(arrays_zip(term_nos, weights)) AS (term_no, weight)",
        )

    def _split(
        self, dense_rows: DataFrame, width: int
    ) -> tuple[TermMatrix, np.ndarray]:
        """Split dense rows into a term matrix and statistics (negative ``term_no``), without collecting the tail."""
        tail = None
        if self._tail_cells is not None:
            dense_rows = checkpoint_to_parquet(dense_rows)
            dense_rows, tail = dense_rows.filter(
                f"term_no < {self.n_head}"
            ), dense_rows.filter(f"term_no >= {self.n_head}")
        values = to_matrix(
            dense_rows.toArrow().sort_by("term_no")["vector"].combine_chunks(), width
        )
        return TermMatrix(values[-self.n_head :], tail), values[: -self.n_head]

    def _prepare(self, matrix: TermMatrix | None):
        """Return the documents with their ``products`` with the tail of ``matrix``, and a broadcast of its head."""
        matrix = matrix or TermMatrix(np.zeros((0, 1)))
        if matrix.tail is None:
            documents = self.rows.withColumn(
                "products", expr("CAST(NULL AS array<double>)")
            )
        else:
            products = dot_products(
                self._tail_cells,
                matrix.tail,
                "term_no",
                "weight",
                [self.key],
                matrix.width,
            )
            documents = self.rows.join(products, self.key, "left")
        return documents, self.spark.sparkContext.broadcast(matrix.head)
