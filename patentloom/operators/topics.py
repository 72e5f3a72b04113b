"""Topic models fitted on the full corpus: k-means, non-negative matrix factorisation and anchor-term correlation.

Random choices depend only on the seed and the document content, so results are reproducible regardless of input
partitioning or task retries.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, posexplode
from pyspark.sql.types import StructType

from patentloom.functions.columns import array_literal
from patentloom.functions.statistics import comparable, pearson
from patentloom.operators.joins import broadcast_if_small
from patentloom.operators.kernels import (
    DocumentBatch,
    nearest,
    nonnegative_least_squares,
)
from patentloom.operators.ordering import top_n_per_key
from patentloom.operators.terms import dot_products
from patentloom.operators.vectors import DocumentVectors, TermMatrix
from patentloom.session import checkpoint

# The models normally converge within a few dozen passes. Fitting raises an error if it has not converged by this limit.
MAX_PASSES = 1000


def explode_topics(vectors: DataFrame, value_column: str) -> DataFrame:
    """Explode the ``vector`` array into rows of ``topic`` (1-based) and ``value_column``."""
    entries = vectors.selectExpr(
        "*", f"posexplode(vector) AS (topic, `{value_column}`)"
    ).drop("vector")
    return entries.withColumn("topic", expr("topic + 1"))


@dataclass(frozen=True)
class Topics:
    """A fitted topic model. ``terms`` has one ``vector`` array per term, and ``documents`` has one per document."""

    n_topics: int
    terms: DataFrame
    documents: DataFrame | None = None

    @classmethod
    def from_loadings(cls, loadings: DataFrame) -> "Topics":
        """Rebuild a model from the output of :meth:`loadings`, without document vectors."""
        vector = expr(
            "sort_array(collect_list(struct(topic, loading))).loading AS vector"
        )
        return cls(
            loadings.agg(F.max("topic")).first()[0] or 0,
            loadings.groupBy("term").agg(vector),
        )

    def loadings(self) -> DataFrame:
        """Return the ``loading`` of each ``term`` on each ``topic``."""
        return explode_topics(self.terms, "loading")

    def similarity(self, other: "Topics") -> DataFrame:
        """Compute the Pearson ``correlation`` between the loadings of each ``topic`` and each ``other_topic``."""
        joined = self.terms.join(other.terms.toDF("term", "other"), "term")
        loading_pairs = explode_topics(joined, "x").selectExpr(
            "topic", "x", "posexplode(other) AS (index, y)"
        )
        return loading_pairs.groupBy("topic", expr("index + 1 AS other_topic")).agg(
            pearson("x", "y").alias("correlation")
        )


def score_documents(
    counts: DataFrame, documents: DataFrame, key: str, models: Mapping[str, Topics]
) -> DataFrame:
    """Compute each document's ``score`` per ``model`` and ``topic`` as the dot product of term counts and loadings.

    The models' loading vectors are concatenated so that all models are scored in one pass over the counts.
    """
    topics = [
        {"model": name, "topic": topic_no}
        for name, model in models.items()
        for topic_no in range(1, model.n_topics + 1)
    ]
    model_loadings = (model.terms.toDF("term", name) for name, model in models.items())
    loadings = reduce(lambda left, right: left.join(right, "term"), model_loadings)
    loadings = broadcast_if_small(
        checkpoint(loadings.select("term", concat(*models).alias("vector")))
    )
    products = dot_products(counts, loadings, "term", "term_count", [key], len(topics))
    exploded_topics = posexplode(
        array_literal(topics, StructType.fromDDL("model string, topic int"))
    ).alias("index", "slot")
    scored = documents.join(products, key, "left").select("*", exploded_topics)
    return scored.selectExpr(
        *documents.columns, "slot.*", "coalesce(get(products, index), 0) AS score"
    )


def top_terms(
    loadings: DataFrame, n: int = 10, group_keys: tuple[str, ...] = ("topic",)
) -> DataFrame:
    """Return the top ``n`` terms by loading for each topic, ranked in ``term_rank``."""
    return top_n_per_key(
        loadings, group_keys, [comparable("loading").desc(), "term"], n, "term_rank"
    )


def _empty_topics(vectors: DocumentVectors) -> Topics:
    empty_vector = "CAST(array() AS array<double>) AS vector"
    return Topics(
        0,
        vectors.terms.selectExpr("term", empty_vector),
        vectors.rows.selectExpr(f"`{vectors.key}`", empty_vector),
    )


def _normalize_columns(matrix: TermMatrix) -> TermMatrix:
    norms = np.sqrt(np.diag(matrix.gram()))
    return matrix.map(lambda _, rows: rows / np.where(norms > 0, norms, 1))


def _initialize_clusters(
    vectors: DocumentVectors, seed_fingerprints: list[int]
) -> tuple[TermMatrix, Callable]:
    """Initialise centroids from seed documents and return the ``[centroids | means]`` matrix and assignment function.

    The initial assignment uses cosine similarity, because by Euclidean distance sparse documents would all be
    nearest to the seed with the smallest norm.
    """
    k = len(seed_fingerprints)

    def compute_means(
        matrix: TermMatrix | None, get_membership: Callable[[DocumentBatch], np.ndarray]
    ) -> TermMatrix:
        def assign_and_count(batch: DocumentBatch):
            membership = get_membership(batch)
            return membership, membership.sum(axis=0, keepdims=True)

        sums, (sizes,) = vectors.sweep(matrix, assign_and_count, k)
        return sums.map(lambda _, rows: rows / sizes)

    centroids = _normalize_columns(
        compute_means(
            None, lambda batch: batch.fingerprints[:, None] == seed_fingerprints
        )
    )
    assign = partial(nearest, np.zeros(k), dict(zip(seed_fingerprints, range(k))))
    means = compute_means(
        centroids, lambda batch: np.eye(k)[assign(batch.products, batch.fingerprints)]
    )
    return centroids.map(lambda _, left, right: np.hstack([left, right]), means), assign


def fit_kmeans(
    vectors: DocumentVectors,
    k: int,
    seed: int,
    max_passes: int = MAX_PASSES,
    tolerance: float = 0.02,
) -> Topics:
    """Fit k-means with Lloyd's algorithm until at most a ``tolerance`` fraction of documents has a nearer centroid.

    The loadings are the cluster means. Each document vector holds its topic and its squared distance from that
    mean. No cluster is empty, and there are fewer than ``k`` only if there are fewer distinct documents.

    Assignments are never stored. The state matrix holds the centroids used for assignment next to the resulting
    means, so a single pass can recompute the assignment, check convergence and compute the next assignment.
    """
    seed_fingerprints = vectors.draw(k, seed)
    k = len(seed_fingerprints)
    if k == 0:
        return _empty_topics(vectors)
    state, assign = _initialize_clusters(vectors, seed_fingerprints)
    identity = np.eye(k)
    pinned_seeds = {}
    for _ in range(max_passes):
        squared_norms = np.diag(state.gram())[k:]
        reassign = partial(nearest, squared_norms, pinned_seeds)

        def update_assignments(batch: DocumentBatch):
            centroid_products, mean_products = np.hsplit(batch.products, 2)
            distances = squared_norms - 2 * mean_products
            old_membership = identity[assign(centroid_products, batch.fingerprints)]
            is_misassigned = (distances * old_membership).sum(axis=1) > distances.min(
                axis=1
            ) + 1e-9
            new_membership = identity[reassign(mean_products, batch.fingerprints)]
            return new_membership, np.vstack(
                [new_membership.sum(axis=0), old_membership[is_misassigned].sum(axis=0)]
            )

        sums, (sizes, misassigned_counts) = vectors.sweep(state, update_assignments, k)
        if misassigned_counts.sum() <= tolerance * sizes.sum():
            break
        if sizes.all():
            state = state.map(
                lambda _, old, new: np.hstack([old[:, k:], new / sizes]), sums
            )
            assign = reassign
            pinned_seeds = {}
        else:
            # Pin each empty cluster's seed document to that cluster and repeat the pass.
            pinned_seeds = {
                **pinned_seeds,
                **{
                    seed_fingerprints[cluster]: cluster
                    for cluster in np.flatnonzero(sizes == 0)
                },
            }
    else:
        raise RuntimeError(
            f"k-means has not settled after {max_passes} passes; allow more by max_passes"
        )

    squared_norms = np.diag(state.gram())[k:]

    def predict(batch: DocumentBatch) -> np.ndarray:
        centroid_products, mean_products = np.hsplit(batch.products, 2)
        topic = assign(centroid_products, batch.fingerprints)
        squared_distance = batch.squared_lengths + (
            (squared_norms - 2 * mean_products) * identity[topic]
        ).sum(axis=1)
        return np.column_stack([topic + 1, np.maximum(squared_distance, 0)])

    return Topics(
        k,
        vectors.by_term(state.map(lambda _, rows: rows[:, k:])),
        vectors.project(state, predict),
    )


def fit_nmf(
    vectors: DocumentVectors,
    k: int,
    seed: int,
    max_passes: int = MAX_PASSES,
    tolerance: float = 0.01,
) -> Topics:
    """Fit a non-negative matrix factorisation by alternating least squares, treating absent terms as observed zeros.

    Stops when a pass improves the explained sum of squares by at most a ``tolerance`` fraction. Each topic's
    loadings have unit L2 norm, and each document vector holds its topic weights.
    """
    if vectors.n_terms == 0:
        return _empty_topics(vectors)
    multipliers = np.random.default_rng(seed).random(k)

    def with_gram(weights: np.ndarray):
        return weights, weights.T @ weights

    def initialize_weights(batch: DocumentBatch):
        # The large exponent gives each document one or two dominant topics, which separates the topics from the start.
        return with_gram((np.outer(batch.fingerprints % 2**31, multipliers) % 1) ** 16)

    def solve_weights(batch: DocumentBatch) -> np.ndarray:
        return nonnegative_least_squares(loading_gram, batch.products)

    loadings, _ = vectors.sweep(None, initialize_weights, k)
    loading_gram = loadings.gram()
    explained = 0.0
    for _ in range(max_passes):
        loadings, weight_gram = vectors.sweep(
            loadings,
            lambda batch: with_gram(solve_weights(batch)),
            k,
            update=nonnegative_least_squares,
        )
        loading_gram = loadings.gram()
        previous_explained = explained
        explained = (loading_gram * weight_gram).sum()
        if explained - previous_explained <= tolerance * explained:
            break
    else:
        raise RuntimeError(
            f"the factorisation has not settled after {max_passes} passes; allow more by max_passes"
        )

    loadings = _normalize_columns(loadings)
    loading_gram = loadings.gram()
    return Topics(
        k, vectors.by_term(loadings), vectors.project(loadings, solve_weights)
    )


def fit_anchor_topics(
    vectors: DocumentVectors, k: int, correlation_threshold: float = 0.1
) -> Topics:
    """Fit topics that each consist of an anchor term and the terms correlated with it.

    A term's loading is its correlation with the anchor across all documents, so the anchor's own loading is 1. The
    next anchor is the term with the most unexplained variance, preferring terms whose loadings on all earlier
    topics are below ``correlation_threshold``. The algorithm is deterministic and takes one pass per topic.
    """
    if vectors.n_terms == 0:
        return _empty_topics(vectors)
    n = vectors.n_documents
    # The state matrix holds these three statistics per term, followed by one column of loadings per topic.
    sum_index, norm_index, priority_index, n_stats = range(4)

    def compute_term_stats(_, moments: np.ndarray) -> np.ndarray:
        sum_squared_deviations = np.maximum(moments[:, 1] - moments[:, 0] ** 2 / n, 0)
        # Cast to float32 so that terms with equal variance tie exactly, regardless of summation order.
        return np.column_stack(
            [
                moments[:, 0],
                np.sqrt(sum_squared_deviations),
                sum_squared_deviations.astype(np.float32),
            ]
        )

    state = vectors.moments().map(compute_term_stats)
    for _ in range(k):
        anchor, anchor_stats = state.leader(priority_index)
        if anchor_stats[priority_index] <= 0:
            break
        anchor_indicator = state.map(
            lambda term_nos, _: (term_nos == anchor)[:, None] * 1.0
        )
        products, _ = vectors.sweep(
            anchor_indicator, lambda batch: (batch.products, np.zeros((0, 1))), 1
        )

        def add_topic(
            term_nos: np.ndarray, rows: np.ndarray, anchor_products: np.ndarray
        ) -> np.ndarray:
            denominator = np.where(
                rows[:, norm_index] > 0,
                rows[:, norm_index] * anchor_stats[norm_index],
                np.inf,
            )
            loading = np.clip(
                (
                    anchor_products[:, 0]
                    - rows[:, sum_index] * anchor_stats[sum_index] / n
                )
                / denominator,
                -1,
                1,
            )
            extended = np.column_stack([rows, loading])
            extended[:, priority_index] *= np.round(1 - loading**2, 9) * np.where(
                loading >= correlation_threshold, 1e-6, 1
            )
            return extended

        state = state.map(add_topic, products)
    return Topics(
        state.width - n_stats,
        vectors.by_term(state.map(lambda _, rows: rows[:, n_stats:])),
    )
