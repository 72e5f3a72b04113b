"""Tests for jobs that return estimates, samples or predictions. All names are synthetic."""

import random
from pathlib import Path
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import lower, trim

from patentloom.operators.classifiers import (
    fit_correlations,
    fit_naive_bayes,
    most_correlated_terms,
)
from patentloom.operators.name_origins import score_name_origins
from patentloom.plans import entities, examination, search_sets, text
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted,
    sample_dir,
    read_sample_table,
    write_tables,
)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_class_counts_are_within_tolerance_and_dates_are_exact(
    spark, data_dirs, data
):
    sort_keys = [("scheme", "ascending"), ("class_id", "ascending")]
    approx_columns = ["num_inventors", "num_assignees"]
    actual = (
        entities.approx_class_entity_counts(spark, data_dirs[data])
        .toArrow()
        .sort_by(sort_keys)
    )
    exact = run_reference_sql(data_dirs[data], "exact_class_entity_counts").sort_by(
        sort_keys
    )
    assert_tables_equal(
        actual.drop_columns(approx_columns), exact.drop_columns(approx_columns)
    )
    for column in approx_columns:
        np.testing.assert_allclose(actual[column], exact[column], rtol=0.04)


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_approx_span_quartiles_are_within_rank_tolerance(spark, data_dirs, data):
    groups = run_reference_sql(data_dirs[data], "art_unit_span_days").to_pylist()
    days_by_group = {
        (group["art_unit"], group["span"]): group["sorted_days"] for group in groups
    }
    actual = collect_sorted(examination.approx_span_quartiles(spark, data_dirs[data]))
    assert [row[:2] for row in actual] == sorted(days_by_group)
    for unit, span, n, min_days, *quartiles, max_days in actual:
        days = days_by_group[unit, span]
        assert (n, min_days, max_days) == (
            len(days),
            days[0],
            days[-1],
        ) and quartiles == sorted(quartiles)
        for p, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert any(
                value == quartile and abs(rank - p * n) <= 1
                for rank, value in enumerate(days, 1)
            )


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_name_sample_contains_only_unscored_names(spark, data_dirs, data):
    candidates = run_reference_sql(data_dirs[data], "unscored_names")
    assert_tables_equal(
        search_sets.unscored_name_sample(spark, data_dirs[data]), candidates
    )
    sampled = {
        name
        for (name,) in search_sets.unscored_name_sample(
            spark, data_dirs[data], n=10
        ).collect()
    }
    assert len(sampled) == 10 and sampled < set(candidates["name_query"].to_pylist())


def test_art_unit_classifier_beats_baseline_without_label_leakage(
    spark, data_dirs, tmp_path
):
    documents = (
        run_reference_sql(data_dirs["sample"], "art_unit_documents")
        .to_pandas()
        .dropna()
    )
    is_holdout = documents.date_published >= date(2019, 1, 1)
    predictions = (
        text.art_unit_classifier(spark, data_dirs["sample"])
        .toPandas()
        .sort_values("guid")
    )
    assert list(predictions.guid) == sorted(documents.guid[is_holdout])
    baseline = (
        predictions.art_unit == documents.art_unit[~is_holdout].mode()[0]
    ).mean()
    assert (predictions.art_unit == predictions.predicted_unit).mean() > baseline + 0.5

    publications, records = (
        read_sample_table(name, "sf0.01").to_pylist()
        for name in ("publications", "exam_records")
    )
    for document in publications:
        if document["guid"] in set(predictions.guid):
            document["application_number"] = "hidden"
    records.append(
        {
            **records[0],
            "appl_id": "hidden",
            "case_metadata": {"groupArtUnitNumber": {"value": "0"}},
        }
    )
    masked_df = text.art_unit_classifier(
        spark, write_tables(tmp_path, publications=publications, exam_records=records)
    )
    assert collect_sorted(masked_df, "guid", "predicted_unit") == list(
        zip(predictions.guid, predictions.predicted_unit)
    )


@pytest.fixture(scope="module")
def labelled(cluster):
    """Return random dense and sparse term counts with labels, including an empty document and a singleton class."""
    rng = np.random.default_rng(8)
    x = rng.poisson(0.6, (60, 14))
    labels = np.append(rng.integers(0, 4, 59), 4)
    x[0] = 0
    rows = [
        (int(doc), f"t{term:02d}", int(x[doc, term]))
        for doc, term in zip(*np.nonzero(x))
    ]
    counts_df = cluster.createDataFrame(rows, "doc int, term string, term_count int")
    return (
        x,
        labels,
        counts_df,
        cluster.createDataFrame(enumerate(labels.tolist()), "doc int, label int"),
    )


def compute_scores(model, counts_df, labels_df) -> np.ndarray:
    blocks_df = model.scores(counts_df, labels_df.select("doc"), block_size=2)
    scores = collect_sorted(
        blocks_df.selectExpr("doc", "inline(arrays_zip(labels, scores))")
    )
    return np.reshape([score for *_, score in scores], (60, 5))


def test_blockwise_correlation_model_matches_dense_reference(labelled):
    x, labels, counts_df, labels_df = labelled
    model = fit_correlations(counts_df, labels_df, "doc")
    loadings = np.corrcoef(x.T, np.eye(5)[labels].T)[:14, 14:]
    np.testing.assert_allclose(
        compute_scores(model, counts_df, labels_df), x @ loadings, atol=1e-9
    )
    assert collect_sorted(model.predict(counts_df, labels_df.select("doc"), 2)) == list(
        enumerate((x @ loadings).argmax(axis=1))
    )
    top_terms = collect_sorted(
        most_correlated_terms(model, 7), "label", "term_rank", "loading"
    )
    assert min(loading for *_, loading in top_terms) < 0
    np.testing.assert_allclose(
        [loading for *_, loading in top_terms],
        -np.sort(-loadings.T)[:, :7].ravel(),
        atol=1e-9,
    )


def test_naive_bayes_matches_dense_reference(labelled):
    x, labels, counts_df, labels_df = labelled
    smoothed = x.T @ np.eye(5)[labels] + 0.1
    expected = x @ np.log(smoothed / smoothed.sum(axis=0)) + np.log(
        np.bincount(labels) / 60
    )
    np.testing.assert_allclose(
        compute_scores(
            fit_naive_bayes(counts_df, labels_df, "doc"), counts_df, labels_df
        ),
        expected,
    )


def test_name_origins_are_learned_from_spelling(spark):
    rng = random.Random(9)
    suffixes = {"north": ["sen", "lund"], "south": ["etti", "ini"]}

    def random_name() -> str:
        return "".join(
            rng.choice("bdklmrt") + rng.choice("aeiou") for _ in range(2)
        ).title()

    people = [
        (random_name(), random_name() + rng.choice(suffixes[origin]), origin)
        for origin in rng.choices(list(suffixes), k=500)
    ]
    schema = "first_name string, last_name string, origin string"
    holdout_df = spark.createDataFrame(
        [*people[:100], (None, "", "north"), ("Ж", None, "north")], schema
    )
    scored = score_name_origins(
        holdout_df, spark.createDataFrame(people[100:], schema), [*suffixes, "west"]
    ).toPandas()
    assert len(scored) == 102 and (scored.prob_west == 0).all()
    np.testing.assert_allclose(scored.prob_north + scored.prob_south, 1)
    assert ((scored.prob_north > 0.5) == (scored.origin == "north")).mean() > 0.95


def test_every_search_set_inventor_has_origin_probabilities(spark, data_dirs):
    scored = search_sets.inventor_ethnicity_scores(
        spark, data_dirs["awkward"]
    ).toArrow()
    id_columns = scored.column_names[:5]
    inventors = run_reference_sql(data_dirs["awkward"], "search_set_inventor_table")
    assert_tables_equal(scored.select(id_columns), inventors.select(id_columns))
    np.testing.assert_allclose(
        scored.drop_columns(id_columns).to_pandas().sum(axis=1), 1
    )


@pytest.mark.parametrize(("withheld", "bound"), [(False, 0.6), (True, 0.8)])
def test_ethnicity_scores_approximate_observed_shares_per_surname(
    spark, out_dir, withheld, bound
):
    data_dir = sample_dir("sf0.1")
    labels = ["asian", "black", "hispanic", "white"]
    people = (
        read_sample_table("labelled_names", "sf0.1")
        .to_pandas()
        .drop_duplicates()
        .query("ethnicity in @labels")
    )
    surnames = people.last_name.fillna("").str.strip().str.lower()
    counts = people.groupby(surnames).ethnicity.value_counts().unstack(fill_value=0)
    shares = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 20]
    train_df = spark.read.parquet(f"{data_dir}/labelled_names.parquet").distinct()
    if withheld:
        train_df = train_df.where(~lower(trim("last_name")).isin(list(shares.index)))
    scored = search_sets.inventor_ethnicity_scores(
        spark, data_dir, examples=train_df, out_dir=out_dir
    ).toPandas()
    scored = scored.set_index(
        scored.last_name.fillna("").str.strip().str.lower()
    ).filter(like="prob_")
    scored = scored[scored.index.isin(shares.index)]
    expected = shares.loc[scored.index].to_numpy()
    priors = (counts.sum() / len(people)).to_numpy()
    assert (
        np.abs(scored.to_numpy() - expected).mean()
        <= bound * np.abs(priors - expected).mean()
    )
    assert len(list(Path(out_dir).rglob("*_ethnicities/_commits"))) == 2


def test_origin_probabilities_are_uniform_without_labelled_examples(spark):
    people_df = spark.createDataFrame(
        [("Ann", "Lee", "other")], "first_name string, last_name string, origin string"
    )
    assert (
        score_name_origins(people_df, people_df, ["a", "b", "c", "d"]).first()[3:]
        == (0.25,) * 4
    )
