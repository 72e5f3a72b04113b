"""Linear text classifiers that store their weights in DataFrames to scale to large vocabularies and label sets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, transform

from patentloom.functions.statistics import comparable
from patentloom.operators.grids import cross_join_axis
from patentloom.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    lookup_join,
)
from patentloom.operators.ordering import number_rows, top_n_per_key
from patentloom.operators.terms import MIN_DOCUMENTS
from patentloom.session import checkpoint

# Number of labels scored per block, roughly what a single code-generated aggregation handles efficiently.
LABELS_PER_BLOCK = 48
# Reserved block ID for the term factors, which are shared by all labels.
_SHARED_BLOCK = -1


@dataclass(frozen=True)
class LinearModel:
    """Scores a document for a label as ``bias`` plus the dot product of its term counts and their loadings.

    Every (term, label) pair has a loading, but few pairs co-occur. Each loading is therefore split into
    ``term_factor * label_factor``, which applies to all pairs, and a sparse ``extra`` for the observed pairs.

    ``terms`` has ``term`` and ``term_factor``; ``labels`` has ``label``, ``n_documents``, ``label_factor`` and
    ``bias``; ``cells`` has ``term``, ``label`` and ``extra``.
    """

    terms: DataFrame
    labels: DataFrame
    cells: DataFrame

    def loadings(self, labels: DataFrame) -> DataFrame:
        """Compute the ``loading`` of every term for each row of ``labels``."""
        grid = cross_join_axis(self.terms, labels).join(
            self.cells, ["term", "label"], "left"
        )
        return grid.withColumn(
            "loading", expr("term_factor * label_factor + coalesce(extra, 0)")
        )

    def scores(
        self,
        term_counts: DataFrame,
        documents: DataFrame,
        block_size: int = LABELS_PER_BLOCK,
    ) -> DataFrame:
        """Return one row of ``scores`` per key in ``documents`` and block of sorted ``labels``.

        The component shared by all labels is summed once per document. Otherwise, terms join only to their own cells.
        """
        if not 1 <= block_size < 64:
            raise ValueError("a block has from 1 to 63 labels")
        (key,) = documents.columns
        slots = number_rows(self.labels, ["label"], "rank")
        slots = slots.selectExpr(
            "*",
            f"(rank - 1) div {block_size} AS block",
            f"int((rank - 1) % {block_size}) AS bit",
        )
        # Pack the cells into one row per term and block: a bitmask of the labels present and an array of their values.
        label_positions = broadcast_if_small(slots.select("label", "block", "bit"))
        cells = lookup_join(checkpoint(self.cells), label_positions, "label", "inner")
        packed = cells.groupBy("term", "block").agg(
            expr("bit_or(shiftleft(1L, bit)) AS mask"),
            expr("sort_array(collect_list(struct(bit, extra))).extra AS extras"),
        )
        factors = self.terms.selectExpr(
            "term", f"{_SHARED_BLOCK}L", "1L", "array(double(term_factor))"
        )
        packed = broadcast_if_small(checkpoint(packed.union(factors)))
        sums_sql = ", ".join(
            f"sum(if(mask & {1 << bit}L = 0, 0D, term_count * get(extras, bit_count(mask & {(1 << bit) - 1}L))))"
            for bit in range(min(max(slots.count(), 1), block_size))
        )
        products = lookup_join(term_counts, packed, "term", "inner").groupBy(
            key, "block"
        )
        products = checkpoint(products.agg(expr(f"array({sums_sql}) AS products")))
        shared = products.filter(f"block = {_SHARED_BLOCK}").selectExpr(
            f"`{key}`", "products[0] AS shared"
        )
        sorted_slots = expr(
            "sort_array(collect_list(struct(bit, label, label_factor, bias))) AS slots"
        )
        blocks = slots.groupBy("block").agg(sorted_slots)
        joined = cross_join_axis(documents.join(shared, key, "left"), blocks).join(
            products, [key, "block"], "left"
        )
        score_sql = "slot.bias + slot.label_factor * coalesce(shared, 0) + coalesce(get(products, slot.bit), 0)"
        return joined.selectExpr(
            f"`{key}`",
            "slots.label AS labels",
            f"transform(slots, slot -> {score_sql}) AS scores",
        )

    def predict(
        self,
        term_counts: DataFrame,
        documents: DataFrame,
        block_size: int = LABELS_PER_BLOCK,
    ) -> DataFrame:
        """Return the top-scoring label (``predicted``) per key in ``documents``, breaking ties by smallest label."""
        best_label_sql = "element_at(labels, int(array_position(scores, array_max(scores)))) AS label"
        return (
            self.scores(term_counts, documents, block_size)
            .withColumn("scores", transform("scores", comparable))
            .selectExpr(
                *documents.columns, "array_max(scores) AS score", best_label_sql
            )
            .groupBy(*documents.columns)
            .agg(expr("min_by(label, struct(-score, label)) AS predicted"))
        )


def _count_documents_per_label(ground_truth: DataFrame) -> tuple[DataFrame, int]:
    label_counts = checkpoint(
        ground_truth.groupBy("label").agg(count("*").alias("n_documents"))
    )
    return label_counts, label_counts.agg(F.sum("n_documents")).first()[0] or 0


def fit_correlations(
    term_counts: DataFrame,
    ground_truth: DataFrame,
    key: str,
    min_documents: int = MIN_DOCUMENTS,
) -> LinearModel:
    """Fit a model whose loadings are the Pearson correlations between term counts and label membership.

    Correlations are computed over the documents in ``ground_truth``, which has ``key`` and ``label`` columns.
    Zero-variance terms are dropped, and a label shared by all documents has zero loadings.
    """
    label_counts, n = _count_documents_per_label(ground_truth)
    sums = checkpoint(
        term_counts.join(ground_truth, key, "left")
        .groupBy("term", "label")
        .agg(
            expr("count(*) AS n"),
            expr("sum(double(term_count)) AS x"),
            expr("sum(pow(term_count, 2)) AS xx"),
        )
    )
    labelled_sums = [
        expr(f"sum({name}) FILTER (WHERE label IS NOT NULL) AS {name}")
        for name in ("x", "xx")
    ]
    terms = (
        sums.groupBy("term")
        .agg(F.sum("n").alias("n"), *labelled_sums)
        .withColumn("term_spread", expr(f"sqrt({n} * xx - x * x)"))
        .filter(f"n >= {int(min_documents)} AND term_spread > 0")
        .selectExpr("term", "term_spread", "x / term_spread AS term_factor")
    )
    labels = label_counts.selectExpr(
        "*",
        f"coalesce(try_divide(1, sqrt(double(n_documents) * ({n} - n_documents))), 0) AS scale",
    ).selectExpr("*", "-n_documents * scale AS label_factor", "0D AS bias")
    cells = lookup_join(
        lookup_join(sums, terms, "term", "inner"), labels, "label", "inner"
    )
    return LinearModel(
        terms.drop("term_spread"),
        labels.drop("scale"),
        cells.selectExpr("term", "label", f"{n} * x * scale / term_spread AS extra"),
    )


def most_correlated_terms(model: LinearModel, n: int) -> DataFrame:
    """Return the top ``n`` terms by ``loading`` per label of a :func:`fit_correlations` model, with ``term_rank``.

    A term that never occurs with a label correlates negatively with it. These pairs are generated only for labels
    with fewer than ``n`` positive loadings, and usually there are no such labels.
    """
    labels = model.labels.filter("label_factor != 0")

    def select_top_terms(loadings: DataFrame) -> DataFrame:
        loadings = loadings.select("label", "term", "loading", "n_documents")
        return top_n_per_key(
            loadings, "label", [comparable("loading").desc(), "term"], n, "term_rank"
        )

    observed = lookup_join(
        lookup_join(model.cells, model.terms, "term", "inner"), labels, "label", "inner"
    )
    observed = observed.withColumn(
        "loading", expr("term_factor * label_factor + extra")
    )
    top_positive = checkpoint(
        select_top_terms(observed.filter(comparable("loading") > 0))
    )
    complete_labels = top_positive.filter(f"term_rank = {int(n)}")
    incomplete_labels = anti_join(labels, complete_labels, "label")
    if incomplete_labels.isEmpty():
        return top_positive
    return semi_join(top_positive, complete_labels, "label").unionByName(
        select_top_terms(model.loadings(incomplete_labels))
    )


def fit_naive_bayes(
    term_counts: DataFrame, ground_truth: DataFrame, key: str, smoothing: float = 0.1
) -> LinearModel:
    """Fit multinomial naive Bayes on the documents in ``ground_truth``. Scores are unnormalised log-probabilities.

    ``smoothing`` is added to every (term, label) count. Terms not seen in training are ignored.
    """
    label_counts, n = _count_documents_per_label(ground_truth)
    labelled = lookup_join(
        term_counts, broadcast_if_small(ground_truth.select(key, "label")), key, "inner"
    )
    sums = checkpoint(
        labelled.groupBy("term", "label").agg(F.sum("term_count").alias("x"))
    )
    terms = sums.select("term").distinct()
    label_totals = label_counts.join(
        sums.groupBy("label").agg(F.sum("x").alias("length")), "label", "left"
    )
    unseen_log_prob = f"ln({smoothing}D / (coalesce(length, 0) + {smoothing * max(terms.count(), 1)}D))"
    return LinearModel(
        terms.withColumn("term_factor", lit(1.0)),
        label_totals.selectExpr(
            "label",
            "n_documents",
            f"{unseen_log_prob} AS label_factor",
            f"ln(n_documents / {n}) AS bias",
        ),
        sums.selectExpr("term", "label", f"log1p(x / {smoothing}D) AS extra"),
    )
