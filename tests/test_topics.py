"""Tests that compare the topic models with dense linear algebra on the same document-term matrix."""

import random
from datetime import date, datetime
from itertools import product
from typing import NamedTuple
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from patentloom import Tables
from patentloom.operators import topics as models
from patentloom.operators.vectors import DocumentVectors
from patentloom.plans import text
from patentloom.plans.text.terms import count_abstract_terms
from patentloom.session import run_concurrently
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    find_saved_table,
    write_tables,
)


class Corpus(NamedTuple):
    """Dense term-count and TF-IDF matrices for documents with terms, plus the GUIDs of all documents."""

    data_dir: str
    counts: pd.DataFrame
    weights: pd.DataFrame
    guids: list[str]


def to_dense_matrix(table, index, columns: str, values: str) -> pd.DataFrame:
    return (
        table.to_pandas().pivot(index=index, columns=columns, values=values).fillna(0.0)
    )


def load(data_dir: str) -> Corpus:
    term_matrix = run_reference_sql(data_dir, "abstract_term_matrix")
    guids = sorted(run_reference_sql(data_dir, "corpus_documents")["guid"].to_pylist())
    return Corpus(
        data_dir,
        to_dense_matrix(term_matrix, "guid", "term", "term_count"),
        to_dense_matrix(term_matrix, "guid", "term", "tf_idf"),
        guids,
    )


def make_corpus(data_dir, abstracts: list[str | None]) -> Corpus:
    documents = [
        {
            "guid": f"d{n:03d}",
            "source_db": "US-PGPUB",
            "application_number": str(n),
            "date_published": date(2000 + n // 12, 1, 1) if n % 50 else None,
            "abstract_html": abstract,
        }
        for n, abstract in enumerate(abstracts)
    ]
    case_metadata = [
        {"groupArtUnitNumber": {"value": "alone" if n == 1 else str(n % 3)}}
        for n in range(len(abstracts) - 2)
    ]
    records = [
        {"appl_id": str(n), "fetched_at": datetime(2022, 1, 1), "case_metadata": m}
        for n, m in enumerate(case_metadata)
    ]
    return load(
        write_tables(
            data_dir, publications=documents + documents[:9], exam_records=records
        )
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> Corpus:
    """Build a corpus with 12 time-ordered topics, one heavily duplicated abstract and some abstracts without terms."""
    rng = random.Random(7)
    topic_terms = [
        [prefix + "".join(suffix) for suffix in product("xyz", repeat=2)]
        for prefix in "bcdefghijklm"
    ]
    vocabulary = [term for terms in topic_terms for term in terms]
    abstracts = [
        " ".join(rng.choices(topic_terms[n // 15], k=12) + rng.choices(vocabulary, k=3))
        for n in range(180)
    ]
    return make_corpus(
        tmp_path_factory.mktemp("planted"),
        [None, "", "the <bxx> unique", *abstracts, *["bxx cyy"] * 90],
    )


@pytest.fixture(scope="module")
def fitted(spark, planted, tmp_path_factory) -> dict:
    """Run all topic jobs on the synthetic corpus and return their results and the saved loadings the reports use."""
    models_dir = tmp_path_factory.mktemp("models")
    training_jobs = {
        "kmeans": text.kmeans_topics,
        "nmf": text.nmf_topics,
        "simple": text.simple_term_topics,
    }
    report_jobs = {
        "scores": text.topic_document_scores,
        "alike": text.topic_set_similarity,
        "trends": text.topic_trends_by_art_unit,
    }

    def make_task(name: str, job):
        return lambda: (
            name,
            job(spark, planted.data_dir, out_dir=models_dir).toArrow(),
        )

    results = dict(
        run_concurrently(spark, *[make_task(*item) for item in training_jobs.items()])
    )
    with mock.patch.object(
        text.topics,
        "DocumentVectors",
        side_effect=AssertionError("a saved model was fitted again"),
    ):
        results |= run_concurrently(
            spark, *[make_task(*item) for item in report_jobs.items()]
        )
    for name in training_jobs:
        assert (
            find_saved_table(spark, models_dir / f"{name}_topics", "top_terms")
            .read()
            .count()
            == 100
        )
        loadings = (
            find_saved_table(spark, models_dir / f"{name}_topics", "loadings")
            .read()
            .toArrow()
        )
        results[f"{name}_loadings"] = to_dense_matrix(
            loadings, "term", "topic", "loading"
        )
    return results


def check_clusters(result, corpus: Corpus, k: int) -> pd.DataFrame:
    """Assert that the result has converged to k clusters, and return their centroids."""
    assignments = result.to_pandas().set_index("guid").sort_index()
    assert list(assignments.index) == list(corpus.weights.index)
    assert set(assignments.topic) == set(range(1, k + 1))
    centroids = corpus.weights.groupby(assignments.topic).mean()
    distances = np.column_stack(
        [
            ((corpus.weights.values - centroid) ** 2).sum(axis=1)
            for centroid in centroids.values
        ]
    )
    assigned_distances = distances[np.arange(len(assignments)), assignments.topic - 1]
    np.testing.assert_allclose(
        assignments.squared_distance, assigned_distances, atol=1e-8
    )
    assert (assigned_distances <= distances.min(axis=1) + 1e-8).mean() >= 0.98
    assert (
        k == 1
        or assigned_distances.sum()
        < 0.97 * ((corpus.weights - corpus.weights.mean()).values ** 2).sum()
    )
    return centroids


def check_factors(result, corpus: Corpus) -> pd.DataFrame:
    """Assert that the factors fit nearly as well as a rank-10 truncated SVD, and return the term factor matrix."""
    factors = to_dense_matrix(result, ["side", "item"], "topic", "weight")
    x = corpus.weights.values
    assert result.num_rows == 10 * sum(x.shape)
    assert np.isfinite(factors.values).all() and factors.values.min() >= 0
    explained_sum_squares = (x**2).sum() - (
        (x - factors.loc["document"].values @ factors.loc["term"].values.T) ** 2
    ).sum()
    assert (
        explained_sum_squares
        >= 0.85 * (np.linalg.svd(x, compute_uv=False)[:10] ** 2).sum()
    )
    return factors.loc["term"]


def test_kmeans_saves_converged_centroids(fitted, planted):
    np.testing.assert_allclose(
        fitted["kmeans_loadings"],
        check_clusters(fitted["kmeans"], planted, 10).T,
        atol=1e-9,
    )


def test_nmf_saves_term_factors_of_accurate_factorisation(fitted, planted):
    np.testing.assert_allclose(
        fitted["nmf_loadings"], check_factors(fitted["nmf"], planted)
    )


def test_kmeans_and_nmf_fit_sample_data(spark, data_dirs):
    corpus = load(data_dirs["sample"])
    check_clusters(text.kmeans_topics(spark, corpus.data_dir).toArrow(), corpus, 10)
    check_factors(text.nmf_topics(spark, corpus.data_dir).toArrow(), corpus)


@pytest.mark.parametrize(
    ("abstracts", "n_distinct"),
    [
        (["x"] * 3, 1),
        (["x y", "x y", "x z z", "x z z", "x"], 3),
        (["y", *("x " * n for n in [*range(1, 11), 500])], 10),
    ],
    ids=["all zero", "few", "on one line"],
)
def test_degenerate_corpora(spark, tmp_path, abstracts, n_distinct):
    corpus = make_corpus(tmp_path, abstracts)
    check_clusters(
        text.kmeans_topics(spark, corpus.data_dir).toArrow(), corpus, n_distinct
    )
    check_factors(text.nmf_topics(spark, corpus.data_dir).toArrow(), corpus)


def test_simple_loadings_are_correlations_with_anchor_terms_from_distinct_topics(
    fitted, planted
):
    anchors = (
        fitted["simple"].to_pandas().query("term_rank == 1").sort_values("topic").term
    )
    assert len({anchor[0] for anchor in anchors}) == 10
    correlations = planted.weights.reindex(planted.guids, fill_value=0.0).corr()
    np.testing.assert_allclose(
        fitted["simple_loadings"], correlations[anchors], atol=1e-9
    )


def test_scores_are_counts_times_loadings(fitted, planted):
    scores = to_dense_matrix(fitted["scores"], ["model", "guid"], "topic", "score")
    assert fitted["scores"].num_rows == 20 * len(planted.guids)
    for model in ("kmeans", "nmf"):
        expected = (
            planted.counts.reindex(planted.guids, fill_value=0.0)
            @ fitted[f"{model}_loadings"]
        )
        np.testing.assert_allclose(scores.loc[model], expected, atol=1e-8)


def test_similarity_is_correlation_of_loadings(fitted):
    expected = np.corrcoef(fitted["kmeans_loadings"].T, fitted["nmf_loadings"].T)[
        :10, 10:
    ]
    for column, values in [
        ("correlation", expected),
        ("shown", np.where(abs(expected) < 0.1, 0, expected)),
    ]:
        np.testing.assert_allclose(
            to_dense_matrix(fitted["alike"], "kmeans_topic", "nmf_topic", column),
            values,
            atol=1e-9,
        )


def test_trends_are_correlations_of_scores_with_years(fitted, planted):
    documents = (
        run_reference_sql(planted.data_dir, "art_unit_documents").to_pandas().dropna()
    )
    documents["year"] = [day.year for day in documents.date_published]
    groups = (
        fitted["scores"]
        .to_pandas()
        .merge(documents)
        .groupby(["art_unit", "model", "topic"])
    )
    expected_trend = groups[["score", "year"]].corr().xs("score", level=3).year
    actual = (
        fitted["trends"]
        .to_pandas()
        .set_index(["art_unit", "model", "topic"])
        .sort_index()
    )
    np.testing.assert_allclose(actual.trend, expected_trend, atol=1e-9)
    assert actual.trend["alone"].isna().all() and list(actual.n_documents) == list(
        groups.size()
    )
    art_units = actual.index.get_level_values("art_unit")
    assert list(actual.is_focal_unit) == list(
        art_units == expected_trend.abs().groupby("art_unit").mean().idxmax()
    )
    assert list(actual.is_focal_topic) == list(
        expected_trend.abs().groupby(["model", "topic"]).transform("max") > 0.4
    )
    assert actual.is_focal_topic.nunique() == 2


@pytest.mark.parametrize("method", ["kmeans", "nmf", "simple"])
def test_model_is_independent_of_partitioning_and_broadcast_threshold(
    spark, cluster, planted, method
):
    def fit(session, **options) -> models.Topics:
        counts_df = count_abstract_terms(Tables(session, planted.data_dir))
        return text.topics.METHODS[method](
            DocumentVectors(counts_df, "guid", len(planted.guids), 10, **options), 3, 0
        )

    baseline = fit(spark)
    partitioned = fit(cluster, broadcast_values=50)
    assert_tables_equal(partitioned.loadings(), baseline.loadings())
    if baseline.documents is not None:
        assert_tables_equal(
            models.explode_topics(partitioned.documents, "value"),
            models.explode_topics(baseline.documents, "value"),
        )


@pytest.mark.parametrize("fit", [models.fit_kmeans, models.fit_nmf])
def test_fit_raises_when_model_does_not_converge(spark, planted, fit):
    vectors = DocumentVectors(
        count_abstract_terms(Tables(spark, planted.data_dir)),
        "guid",
        len(planted.guids),
        10,
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit(vectors, 3, 0, max_passes=1, tolerance=-1)
