"""Sparse document-term matrices and measures of association between terms and labels or outcomes.

A matrix has one row per document and ``term`` that occurs in it, with its ``term_count``. Absent terms are implicit
zeros and count in every statistic here. They are never materialised: sums over the stored cells and the document
count are sufficient. Those sums are partially aggregated before the shuffle, so frequent terms do not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    var_pop,
)

from patentloom.functions.columns import ColumnLike
from patentloom.functions.statistics import has_variance
from patentloom.functions.text import strip_tags
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.session import checkpoint

# Default stop words: English function words, which carry no information about a document's subject.
FUNCTION_WORDS = tuple(
    "a an and are as at by each for from in is it of on or that the to which with".split()
)
# Minimum document frequency for a term to be included in the vocabulary.
MIN_DOCUMENTS = 2


def count_terms(
    documents: DataFrame,
    key: str,
    html: ColumnLike,
    stop_words: Sequence[str] = FUNCTION_WORDS,
) -> DataFrame:
    """Build the document-term matrix of ``documents``, which must already be deduplicated.

    Terms are lowercased runs of letters. HTML tags are treated as whitespace, and stop words are removed.
    """
    tokens = regexp_extract_all(strip_tags(html), lit(r"\p{L}+"), 0)
    terms = documents.select(key, explode(tokens).alias("term")).withColumn(
        "term", lower("term")
    )
    filtered_terms = terms.filter(~col("term").isin(list(stop_words)))
    return filtered_terms.groupBy(key, "term").agg(expr("int(count(*)) AS term_count"))


def vocabulary(
    counts: DataFrame, *aggregates: Column, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the terms found in at least ``min_documents`` documents, with ``doc_count`` and any ``aggregates``."""
    terms = counts.groupBy("term").agg(count("*").alias("doc_count"), *aggregates)
    return terms.filter(f"doc_count >= {int(min_documents)}")


def with_tf_idf(counts: DataFrame, terms: DataFrame, n_documents: int) -> DataFrame:
    """Filter to the checkpointed vocabulary ``terms`` and add ``tf_idf``: ``term_count * ln(N / doc_count)``."""
    cells = lookup_join(counts, broadcast_if_small(terms), "term", "inner")
    return cells.withColumn(
        "tf_idf", expr(f"term_count * ln({int(n_documents)}D / doc_count)")
    )


def label_similarity(
    counts: DataFrame, positive_keys: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Compute the cosine ``similarity`` between each term's counts and a binary document label.

    ``positive_keys`` must have a single column holding the distinct keys of the documents labelled 1.
    """
    positive_keys = checkpoint(positive_keys)
    labelled = counts.join(
        positive_keys.withColumn("label", lit(1.0)), positive_keys.columns, "left"
    )
    sums = expr("sum(term_count * coalesce(label, 0)) AS xy"), expr(
        "sum(pow(term_count, 2)) AS xx"
    )
    terms = vocabulary(labelled, *sums, min_documents=min_documents)
    return terms.selectExpr(
        "term", f"try_divide(xy, sqrt(xx * {positive_keys.count()})) AS similarity"
    )


def outcome_correlations(
    counts: DataFrame, outcomes: DataFrame, key: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Compute the Pearson ``correlation`` of each ``term`` with each ``measure``, omitting undefined results.

    ``outcomes`` has one row per document, including documents without terms. Every column except ``key`` is a
    measure. Each correlation is computed over the documents where that measure is non-null.
    """
    measures = outcomes.drop(key).columns
    outcomes = checkpoint(outcomes)
    moments = outcomes.select(
        *[struct(count(m), avg(m), var_pop(m), has_variance(m)) for m in measures]
    ).first()
    sums = []
    correlations = ["named_struct('measure', '', 'correlation', double(NULL))"]
    for index, (measure, (n, mean, variance, is_defined)) in enumerate(
        zip(measures, moments)
    ):
        if is_defined:
            x = f"if(`{measure}` IS NULL, 0D, term_count)"
            sums += [f"sum({x}) AS x{index}", f"sum(pow({x}, 2)) AS xx{index}"]
            sums.append(f"sum(term_count * (`{measure}` - {mean!r}D)) AS xy{index}")
            denominator = f"sqrt(xx{index} - x{index} * (x{index} / {n})) * {math.sqrt(variance * n)!r}D"
            correlation = f"try_divide(xy{index}, {denominator})"
            correlations.append(
                f"named_struct('measure', '{measure}', 'correlation', {correlation})"
            )
    terms = vocabulary(
        counts.join(outcomes, key, "left"),
        *map(expr, sums),
        min_documents=min_documents,
    )
    return terms.selectExpr("term", f"inline(array({', '.join(correlations)}))").filter(
        "correlation IS NOT NULL"
    )


def dot_products(
    cells: DataFrame,
    vectors: DataFrame,
    join_key: str,
    weight_column: str,
    group_keys: Sequence[str],
    width: int,
) -> DataFrame:
    """Multiply a sparse matrix by a dense matrix whose rows are ``vector`` arrays of length ``width``.

    Returns one ``products`` array per combination of ``group_keys``. Storing vectors as arrays means each cell joins
    to one row per vector rather than one row per vector element.
    """
    sums = ", ".join(
        f"sum(`{weight_column}` * get(vector, {index}))" for index in range(width)
    )
    products = expr(f"CAST(array({sums}) AS array<double>) AS products")
    return (
        lookup_join(cells, vectors, join_key, "inner")
        .groupBy(*group_keys)
        .agg(products)
    )
