"""Term statistics for abstracts, and term associations with the seed set, examination times and art units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from patentloom.functions.criteria import Query
from patentloom.functions.identifiers import normalize_application_id
from patentloom.functions.statistics import comparable
from patentloom.operators.classifiers import (
    fit_correlations,
    fit_naive_bayes,
    most_correlated_terms,
)
from patentloom.operators.documents import APPLICATIONS
from patentloom.operators.joins import semi_join, lookup_join
from patentloom.operators.ordering import top_n_per_key, top_rows
from patentloom.operators.records import (
    TIMING_MEASURES,
    get_latest_fields,
    timing_measures_if_acted_on,
    with_timing,
)
from patentloom.operators.shares import with_totals
from patentloom.operators.terms import (
    count_terms,
    label_similarity,
    outcome_correlations,
    vocabulary,
    with_tf_idf,
)
from patentloom.plans.search.documents import SEED_QUERY, find_seed_documents
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.tables import Tables


def _published_applications(tables: Tables, *columns: str) -> DataFrame:
    """Return the published applications, deduplicated by ``guid``.

    Deduplicating on ``guid`` alone leaves the rows partitioned by it, so counting terms needs no extra shuffle.
    """
    applications = tables["publications"].filter(f"source_db = '{APPLICATIONS}'")
    return applications.select("guid", *columns).dropDuplicates(["guid"])


def corpus_documents(tables: Tables) -> DataFrame:
    """Return the corpus for all text analyses: the distinct published applications, with or without an abstract."""
    documents = _published_applications(tables, "application_number", "date_published")
    return documents.withColumn(
        "appl_id", normalize_application_id("application_number")
    )


def count_abstract_terms(tables: Tables) -> DataFrame:
    """Count the terms in each abstract of the corpus, without filtering out rare terms."""
    return count_terms(
        _published_applications(tables, "abstract_html"), "guid", "abstract_html"
    )


def checkpoint_corpus_counts(tables: Tables) -> tuple[DataFrame, int]:
    """Return the term counts, checkpointed for reuse, and the number of documents."""
    documents = _published_applications(tables)
    return run_concurrently(
        tables.spark, lambda: checkpoint(count_abstract_terms(tables)), documents.count
    )


def documents_with_art_unit(tables: Tables) -> DataFrame:
    """Return the corpus documents whose latest examination record has a non-null ``art_unit``."""
    art_units = get_latest_fields(tables["exam_records"], "art_unit").filter(
        "art_unit IS NOT NULL"
    )
    return lookup_join(corpus_documents(tables), art_units, "appl_id", "inner").select(
        "guid", "date_published", "art_unit"
    )


def abstract_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the abstracts' document-term matrix with counts and TF-IDF, excluding stop words and singleton terms."""
    counts, n_documents = checkpoint_corpus_counts(Tables(spark, data_dir))
    return with_tf_idf(counts, checkpoint(vocabulary(counts)), n_documents)


def seed_term_similarity(
    spark: SparkSession, data_dir: str, *, n: int = 45, query: Query = SEED_QUERY
) -> DataFrame:
    """Find the terms that best identify the seed set's applications, as candidates for query expansion."""
    tables = Tables(spark, data_dir)
    seeds = semi_join(
        corpus_documents(tables),
        find_seed_documents(tables["publications"], query),
        "application_number",
    )
    terms = label_similarity(count_abstract_terms(tables), seeds.select("guid")).filter(
        comparable("similarity") > 0
    )
    top_terms = top_rows(
        terms, [comparable("similarity").desc(), "term"], n, "term_rank"
    )
    return top_terms.select("term", "term_rank", "similarity")


def term_timing_association(
    spark: SparkSession, data_dir: str, *, n: int = 45
) -> DataFrame:
    """Find the terms that correlate most with each timing measure, among applications that have been acted on."""
    tables = Tables(spark, data_dir)
    timing = with_timing(
        get_latest_fields(tables["exam_records"], "history")
    ).withColumns(timing_measures_if_acted_on())
    outcomes = lookup_join(corpus_documents(tables), timing, "appl_id", "inner").select(
        "guid", *TIMING_MEASURES
    )
    correlations = outcome_correlations(count_abstract_terms(tables), outcomes, "guid")
    top_terms = top_n_per_key(
        correlations,
        "measure",
        [comparable("correlation").desc(), "term"],
        n,
        "term_rank",
    )
    return top_terms.select("measure", "term", "term_rank", "correlation")


def _art_unit_labels(tables: Tables) -> DataFrame:
    return checkpoint(
        documents_with_art_unit(tables).withColumnRenamed("art_unit", "label")
    )


def _labels_and_counts(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return run_concurrently(
        tables.spark,
        lambda: _art_unit_labels(tables),
        lambda: checkpoint(count_abstract_terms(tables)),
    )


def art_unit_top_terms(spark: SparkSession, data_dir: str, *, n: int = 10) -> DataFrame:
    """Return the ``n`` terms most correlated with membership of each art unit."""
    tables = Tables(spark, data_dir)
    terms = most_correlated_terms(
        fit_correlations(
            count_abstract_terms(tables), _art_unit_labels(tables), "guid"
        ),
        n,
    )
    return terms.selectExpr(
        "label AS art_unit", "term", "term_rank", "loading", "n_documents"
    )


def art_unit_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of in-sample art unit predictions, showing which units the terms cannot distinguish."""
    labels, counts = _labels_and_counts(Tables(spark, data_dir))
    predictions = fit_correlations(counts, labels, "guid").predict(
        counts, labels.select("guid")
    )
    outcomes = labels.join(predictions, "guid").selectExpr(
        "label AS art_unit", "predicted AS predicted_unit"
    )
    confusion_matrix = outcomes.groupBy("art_unit", "predicted_unit").agg(
        count("*").alias("n_documents")
    )
    totals = with_totals(confusion_matrix, {"total": "n_documents"}, "art_unit")
    return totals.selectExpr(*confusion_matrix.columns, "n_documents / total AS share")


def art_unit_classifier(
    spark: SparkSession, data_dir: str, *, new_from: str = "2019-01-01"
) -> DataFrame:
    """Predict art units for documents published on or after ``new_from``, using naive Bayes trained on earlier abstracts."""
    labels, counts = _labels_and_counts(Tables(spark, data_dir))
    is_test = col("date_published") >= new_from
    model = fit_naive_bayes(counts, labels.filter(~is_test), "guid")
    test_set = labels.filter(is_test)
    predictions = model.predict(
        counts.join(test_set, "guid", "left_semi"), test_set.select("guid")
    )
    return test_set.join(predictions, "guid", "left").selectExpr(
        "guid", "label AS art_unit", "predicted AS predicted_unit"
    )
