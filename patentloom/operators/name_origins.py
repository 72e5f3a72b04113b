"""Estimate people's origin from their names, for comparisons between groups.

Names that are frequent in the training examples rely on their observed label counts. Rare or unseen names fall back
on a naive Bayes model of character n-grams. The likelihood ratios of the first and last name are then multiplied.
"""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    get,
    lit,
    lower,
    struct,
    transform,
    trim,
    zeroifnull,
    zip_with,
)

from patentloom.functions.columns import let
from patentloom.functions.names import letter_groups
from patentloom.operators.classifiers import fit_naive_bayes
from patentloom.operators.joins import lookup_join
from patentloom.session import checkpoint

# Pseudocount for the spelling model: its prediction weighs as much as this many labelled examples of the name.
SPELLING_WEIGHT = 3.0
# Corrects for overlapping trigrams, which would otherwise count each letter this many times.
_OVERLAP = 3


def _name(part: str) -> Column:
    return struct(lit(part).alias("part"), lower(trim(f"{part}_name")).alias("text"))


def _select_names(people: DataFrame, *columns: str) -> DataFrame:
    names = explode(array(_name("first"), _name("last"))).alias("name")
    return people.select(names, *columns).filter("name.text != ''")


def _count_char_ngrams(names: DataFrame, count_sql: str = "1") -> DataFrame:
    """Build a document-term matrix from the character n-grams of each name."""
    ngrams = names.withColumn("letters", explode(letter_groups("name.text")))
    return ngrams.selectExpr(
        "*", "concat(name.part, ':', letters) AS term", f"{count_sql} AS term_count"
    )


def _normalize_weights(weights: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return let(weights, normalize)


def _spelling_log_likelihoods(
    names: DataFrame, name_counts: DataFrame, n_origins: int
) -> DataFrame:
    """Return the log-likelihood of each name's spelling under every origin, in ``scores``."""
    # Each distinct name counts as one training example, split across origins in proportion to its label counts.
    examples = name_counts.selectExpr(
        "name", "n", "posexplode(tally) AS (label, count)"
    )
    examples = examples.withColumn("example", struct("name", "label"))
    ngram_counts = _count_char_ngrams(
        examples.filter("count > 0").drop("label"), "count / n"
    )
    model = fit_naive_bayes(ngram_counts, examples, "example", smoothing=1.0)
    model = replace(model, labels=model.labels.withColumn("bias", lit(0.0)))
    return model.scores(_count_char_ngrams(names), names, block_size=n_origins)


def _likelihood_ratios(
    names: DataFrame, examples: DataFrame, labels: Sequence[str], prior: Column
) -> DataFrame:
    """Return the factor by which each name updates the odds of every origin."""
    label_counts = array(*[count_if(col("label") == label) for label in labels])
    name_counts = checkpoint(
        _select_names(examples, "label")
        .groupBy("name")
        .agg(label_counts.alias("tally"), F.count("*").alias("n"))
    )
    spelling_odds = zip_with(
        "scores",
        prior,
        lambda score, count: count * exp((score - array_max("scores")) / _OVERLAP),
    )

    def compute_ratio(spelling_prob: Column, index: Column) -> Column:
        return (
            zeroifnull(get("tally", index)) + SPELLING_WEIGHT * spelling_prob + 1e-9
        ) / get(prior, index)

    scored = _spelling_log_likelihoods(names, name_counts, len(labels)).join(
        name_counts, "name", "left"
    )
    return checkpoint(
        scored.select(
            "name", transform(_normalize_weights(spelling_odds), compute_ratio)
        )
    )


def score_name_origins(
    people: DataFrame, examples: DataFrame, origins: Sequence[str]
) -> DataFrame:
    """Add ``prob_<origin>`` columns to ``people``, based on ``first_name`` and ``last_name``.

    ``examples`` has one row per person, with both name columns and ``origin``. The probabilities sum to 1 and are
    uniform if there are no examples. People without a name get the class priors from the examples.
    """
    examples = examples.filter(col("origin").isin(list(origins))).withColumnRenamed(
        "origin", "label"
    )
    label_counts = dict(sorted(examples.groupBy("label").count().collect()))
    prob_cols = {origin: "prob_" + re.sub(r"\W+", "_", origin) for origin in origins}
    if not label_counts:
        return people.withColumns(
            {column: lit(1 / len(prob_cols)) for column in prob_cols.values()}
        )

    scored = checkpoint(people)
    odds = lit([float(count) for count in label_counts.values()])
    ratios = _likelihood_ratios(
        _select_names(scored).distinct(), examples, list(label_counts), odds
    )
    for part in ("first", "last"):
        scored = lookup_join(
            scored.withColumn("_name", _name(part)),
            ratios.toDF("_name", f"_{part}"),
            "_name",
        )
        odds = coalesce(
            zip_with(odds, f"_{part}", lambda prior, ratio: prior * ratio), odds
        )
    scored = scored.withColumn("_shares", _normalize_weights(odds))
    posteriors = {
        label: get("_shares", index) for index, label in enumerate(label_counts)
    }
    probabilities = [
        posteriors.get(origin, lit(0.0)).alias(name)
        for origin, name in prob_cols.items()
    ]
    return scored.select(*people.columns, *probabilities)
