"""Three topic models for abstracts, with topic scores per document and trends by art unit and year.

Topics are deterministic for a given ``n_topics``, ``seed`` and input, so results are consistent across jobs. Reports
reuse the loadings saved in ``out_dir``, and fit and save only the missing models.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when, year

from patentloom.functions.columns import Names, as_list
from patentloom.functions.statistics import comparable, pearson
from patentloom.operators.joins import flag_matching
from patentloom.operators.topics import (
    MAX_PASSES,
    Topics,
    explode_topics,
    fit_anchor_topics,
    fit_kmeans,
    fit_nmf,
    score_documents,
    top_terms,
)
from patentloom.operators.vectors import DocumentVectors
from patentloom.plans.text.terms import (
    count_abstract_terms,
    corpus_documents,
    checkpoint_corpus_counts,
    documents_with_art_unit,
)
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

N_TOPICS = 10
METHODS = {
    "kmeans": fit_kmeans,
    "nmf": fit_nmf,
    "simple": lambda vectors, k, *_: fit_anchor_topics(vectors, k),
}
COMPARED_MODELS = ("kmeans", "nmf")


def _model_folder(
    output: OutputFolder, model: str, n_topics: int, seed: int
) -> OutputFolder:
    if model not in METHODS:
        raise ValueError(f"unknown model {model!r}; known models are {list(METHODS)}")
    return output.for_request(
        f"{model}_topics", n_topics=n_topics, seed=0 if model == "simple" else seed
    )


def _fit_models(
    tables: Tables,
    models: Names,
    n_topics: int,
    seed: int,
    output: OutputFolder,
    max_passes: int = MAX_PASSES,
) -> tuple[DataFrame, dict[str, Topics]]:
    """Fit the models concurrently and save their ``loadings`` and ``top_terms``. Return the term counts and models."""
    counts, n_documents = checkpoint_corpus_counts(tables)
    vectors = DocumentVectors(counts, "guid", n_documents, max_width=2 * n_topics + 3)

    def fit_and_save(model: str) -> tuple[str, Topics]:
        topics = METHODS[model](vectors, n_topics, seed, max_passes)
        folder = _model_folder(output, model, n_topics, seed)
        loadings = topics.loadings()
        run_concurrently(
            tables.spark,
            lambda: folder.table("loadings").replace(loadings),
            lambda: folder.table("top_terms").replace(top_terms(loadings)),
        )
        return model, topics

    return counts, dict(
        run_concurrently(
            tables.spark, *[partial(fit_and_save, model) for model in as_list(models)]
        )
    )


def _load_or_fit_models(
    tables: Tables, models: Names, n_topics: int, seed: int, output: OutputFolder
) -> tuple[DataFrame | None, dict[str, Topics]]:
    """Load saved models and fit the rest with :func:`_fit_models`. The term counts are ``None`` if none needed fitting."""
    loading_tables = {
        model: _model_folder(output, model, n_topics, seed).table("loadings")
        for model in as_list(models)
    }
    models_to_fit = [
        model
        for model, table in loading_tables.items()
        if output.overwrite or not table.exists()
    ]
    counts, fitted = (
        _fit_models(tables, models_to_fit, n_topics, seed, output)
        if models_to_fit
        else (None, {})
    )
    return counts, {
        model: fitted.get(model) or Topics.from_loadings(table.read())
        for model, table in loading_tables.items()
    }


def kmeans_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = N_TOPICS,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
    out_dir: str | None = None,
) -> DataFrame:
    """Cluster the abstracts' TF-IDF vectors with k-means and save the centroids as term loadings."""
    _, fitted = _fit_models(
        Tables(spark, data_dir),
        "kmeans",
        n_topics,
        seed,
        OutputFolder(spark, out_dir),
        max_passes,
    )
    documents = fitted["kmeans"].documents
    return documents.selectExpr(
        "guid", "int(get(vector, 0)) AS topic", "get(vector, 1) AS squared_distance"
    )


def nmf_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = N_TOPICS,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
    out_dir: str | None = None,
) -> DataFrame:
    """Factorise the TF-IDF matrix into non-negative document and term weights (NMF), and save the term weights."""
    _, fitted = _fit_models(
        Tables(spark, data_dir),
        "nmf",
        n_topics,
        seed,
        OutputFolder(spark, out_dir),
        max_passes,
    )
    documents = fitted["nmf"].documents.selectExpr(
        "'document' AS side", "guid AS item", "vector"
    )
    return explode_topics(
        documents.union(fitted["nmf"].terms.selectExpr("'term'", "term", "vector")),
        "weight",
    )


def simple_term_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    n_topics: int = N_TOPICS,
    n_terms: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit simple topics, each consisting of an anchor term and its correlated terms, and return their top terms.

    The anchor term has a loading of 1. The loadings of all terms are saved.
    """
    _, fitted = _fit_models(
        Tables(spark, data_dir), "simple", n_topics, 0, OutputFolder(spark, out_dir)
    )
    return top_terms(fitted["simple"].loadings(), n_terms).select(
        "topic", "term", "term_rank", "loading"
    )


def _compute_topic_scores(
    tables: Tables,
    documents: DataFrame,
    models: Names,
    n_topics: int,
    seed: int,
    output: OutputFolder,
) -> DataFrame:
    counts, fitted = _load_or_fit_models(tables, models, n_topics, seed, output)
    return score_documents(
        count_abstract_terms(tables) if counts is None else counts,
        documents,
        "guid",
        fitted,
    )


def topic_document_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Names = COMPARED_MODELS,
    n_topics: int = N_TOPICS,
    seed: int = 0,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Score every abstract on every topic as the dot product of its term counts and the topic's loadings."""
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)
    return _compute_topic_scores(
        tables, corpus_documents(tables).select("guid"), models, n_topics, seed, output
    )


def topic_set_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Names = COMPARED_MODELS,
    shown_from: float = 0.1,
    n_topics: int = N_TOPICS,
    seed: int = 0,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Correlate the topic loadings of two models. ``shown`` is zero where the absolute correlation is below ``shown_from``."""
    if len(as_list(models)) != 2 or models[0] == models[1]:
        raise ValueError(f"exactly two different models are needed, not {models!r}")
    output = OutputFolder(spark, out_dir, overwrite)
    first_model, second_model = _load_or_fit_models(
        Tables(spark, data_dir), models, n_topics, seed, output
    )[1].values()
    thresholded_correlation = when(F.abs("correlation") < shown_from, 0.0).otherwise(
        col("correlation")
    )
    similarity = first_model.similarity(second_model).toDF(
        *[f"{model}_topic" for model in models], "correlation"
    )
    return similarity.withColumn("shown", thresholded_correlation)


def topic_trends_by_art_unit(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Names = COMPARED_MODELS,
    focal_above: float = 0.4,
    n_topics: int = N_TOPICS,
    seed: int = 0,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Correlate topic scores with publication year per art unit, and flag the unit and topics with the strongest trends."""
    tables = Tables(spark, data_dir)
    documents = checkpoint(
        documents_with_art_unit(tables).filter("date_published IS NOT NULL")
    )
    trends = checkpoint(
        _compute_topic_scores(
            tables,
            documents,
            models,
            n_topics,
            seed,
            OutputFolder(spark, out_dir, overwrite),
        )
        .groupBy("art_unit", "model", "topic")
        .agg(
            count("*").alias("n_documents"),
            pearson("score", year("date_published")).alias("trend"),
        )
    )
    unit_trends = (
        trends.filter("trend IS NOT NULL")
        .groupBy("art_unit")
        .agg(comparable(avg(F.abs("trend"))).alias("change"))
    )
    flagged = flag_matching(
        trends,
        unit_trends.orderBy(desc("change"), "art_unit").limit(1),
        "art_unit",
        "is_focal_unit",
    )
    return flag_matching(
        flagged,
        trends.filter(F.abs("trend") > focal_above),
        ["model", "topic"],
        "is_focal_topic",
    )
