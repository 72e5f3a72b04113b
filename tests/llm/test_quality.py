"""Tests for the quality classifier and the underlying rule ensemble."""

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from patentloom.llm import rule_ensemble
from patentloom.llm.quality import fit_quality_model, quality_score, text_statistics
from patentloom.llm.rule_ensemble import fit_rule_ensemble
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import evaluate

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_for_short_empty_and_null_text(spark):
    text_stats, empty_stats, null_stats = evaluate(
        spark, text_statistics("x"), ["Éa b b!\n\n#1 c.\n#1 c.\nx\n", "", None]
    )
    assert text_stats.asDict() == pytest.approx(
        {
            "n_words": 8,
            "mean_word_length": 14 / 8,
            "word_variety": 6 / 8,
            "repeated_word_share": 0,
            "capitals_per_word": 1 / 8,
            "digits_per_word": 2 / 8,
            "stops_per_word": 2 / 8,
            "exclamations_per_word": 1 / 8,
            "symbols_per_word": 2 / 8,
            "words_per_line": 2,
            "repeated_line_share": 1 / 4,
            "ended_line_share": 3 / 4,
        }
    )
    assert set(empty_stats) == set(null_stats) == {0}


def test_sparse_ensemble_recovers_known_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(1)
    features = dict(zip("abcde", rng.random((5, 3000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5)
    model = fit_rule_ensemble(
        features, (true_labels ^ (rng.random(3000) < 0.05)).astype(int)
    )
    top_rule = next(iter(model.rules))
    assert [
        (name, above, round(threshold, 1)) for name, above, threshold in top_rule
    ] == [("a", True, 0.6), ("b", False, 0.5)]
    assert len(model.rules) <= 15 and " if a > 0." in str(model)

    rule_masks = [
        np.all([condition.holds(features) for condition in rule], axis=0)
        for rule in model.rules
    ]
    expected = 1 / (
        1 + np.exp(-model.intercept - np.array(list(model.rules.values())) @ rule_masks)
    )
    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    np.testing.assert_allclose(
        [
            row[0]
            for row in features_df.select(model.probability(struct("*"))).collect()
        ],
        expected,
    )
    assert ((expected > 0.5) == true_labels).mean() > 0.99


def test_training_ignores_invalid_labels_and_model_scores_all_texts(spark, cluster):
    rng = random.Random(2)
    docs = [
        (doc_id, prose(rng, 80) if doc_id % 4 else "spam " * rng.randint(20, 200))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    model = fit_quality_model(
        documents(spark, docs), documents(spark, labels, LABELS_SCHEMA), sample_rows=150
    )
    dirty_docs_df = with_conflicting_columns(
        documents(cluster, [*docs[::-1], *docs[:50], (None, "x"), (300, None)]),
        "quality statistics",
    )
    dirty_labels_df = documents(
        cluster,
        [*labels * 2, (None, 1), (300, None), (300, 7), (999, 0)],
        LABELS_SCHEMA,
    )
    assert (
        fit_quality_model(
            dirty_docs_df,
            with_conflicting_columns(dirty_labels_df, "text"),
            sample_rows=150,
        )
        == model
    )

    long_texts = [prose(rng, 100_000), prose(rng, 2000) + " spam" * 100_000]
    prose_score, spam_score, null_score, empty_score, *other_scores = evaluate(
        spark, quality_score("x", model), [*long_texts, *EDGE_CASE_TEXTS]
    )
    assert (
        prose_score > 0.7 > spam_score
        and null_score == empty_score
        and all(0 <= score <= 1 for score in [empty_score, *other_scores])
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 3 / 4), ([(1, 1)], 4 / 5), ([(1, 0)], 3 / 5)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    model = fit_quality_model(
        documents(spark, [(1, "a")] if labels else []),
        documents(spark, labels, LABELS_SCHEMA),
    )
    assert evaluate(spark, quality_score("x", model), ["a", None]) == pytest.approx(
        [score, score]
    )


def test_best_split_minimizes_squared_error():
    rng = np.random.default_rng(5)
    features = {name: rng.integers(0, 12, 144).astype(float) for name in "abc"}
    sorted_indices = {name: np.argsort(values) for name, values in features.items()}
    for _ in range(20):
        residuals, row_mask = rng.normal(size=144), rng.random(144) < 0.7

        def compute_split_error(name: str, threshold: float) -> float:
            branches = [
                residuals[row_mask & ((features[name] > threshold) == above)]
                for above in (True, False)
            ]
            return (
                sum(len(branch) * branch.var() for branch in branches)
                if min(map(len, branches)) >= 3
                else np.inf
            )

        split = rule_ensemble._find_best_split(
            features, sorted_indices, residuals, row_mask
        )
        min_error = min(
            compute_split_error(name, threshold)
            for name in features
            for threshold in range(12)
        )
        assert compute_split_error(split.statistic, split.threshold) == pytest.approx(
            min_error
        )


def test_lasso_matches_reference_proximal_gradient_descent():
    rng = np.random.default_rng(6)
    design_matrix = np.column_stack([np.ones(200), rng.random((200, 8)) < 0.4])
    labels = (
        rng.random(200)
        < 1 / (1 + np.exp(1 - 2 * design_matrix[:, 1] + 2 * design_matrix[:, 2]))
    ).astype(float)
    l1_penalties = np.array([0.0] + [4.0] * 8)
    expected = np.zeros(9)
    for _ in range(20_000):
        expected -= (
            0.005
            * (1 / (1 + np.exp(-design_matrix @ expected)) - labels)
            @ design_matrix
        )
        expected = np.sign(expected) * np.maximum(
            np.abs(expected) - 0.005 * l1_penalties, 0
        )
    actual = rule_ensemble._lasso_logistic(
        design_matrix, np.ones(200), labels, l1_penalties, np.zeros(9)
    )
    assert (
        np.allclose(actual, expected, atol=0.02)
        and list(actual != 0) == list(expected != 0)
        and 0 in expected
    )
