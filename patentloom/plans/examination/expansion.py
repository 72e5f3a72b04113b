"""Seed set expansion. Examiners specialize, so their other applications are likely to cover related subjects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnotnull

from patentloom.functions.criteria import Query
from patentloom.functions.identifiers import normalize_application_id, document_id
from patentloom.functions.records import record_field
from patentloom.operators.actions import filter_actions_by_keys, linked_actions
from patentloom.operators.joins import fetch_by_keys, flag_matching, lookup_join
from patentloom.operators.links import bfs_distances
from patentloom.operators.records import records_of
from patentloom.plans.cohorts.active import ACTIVE_AFTER, recent_links
from patentloom.plans.ingest.stores import land_documents
from patentloom.plans.search.documents import (
    SEED_QUERY,
    materialize_seed_documents,
    find_seed_documents,
)
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables


def _select_application_ids(documents: DataFrame) -> DataFrame:
    return documents.select(
        normalize_application_id("application_number").alias("appl_id")
    )


def seed_examiner_expansion(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = SEED_QUERY,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Expand a seed set to all applications handled by its examiners, and fetch their actions, records and documents.

    Each stage is saved, so an interrupted run resumes after the last completed stage. Documents are written to the
    output folder's document store, which is shared across seed sets.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)
    stages = output.for_request("seed_expansion", query=query)
    seeds = _select_application_ids(
        materialize_seed_documents(tables["publications"], query, output)
    )
    seed_actions = stages.keep(
        "seed_actions",
        lambda: filter_actions_by_keys(tables["office_actions"], seeds, "appl_id"),
    )
    actions = stages.keep(
        "examiner_actions",
        lambda: filter_actions_by_keys(
            tables["office_actions"], seed_actions, "examiner_id"
        ),
    )
    records = stages.keep(
        "records", lambda: records_of(tables["exam_records"], actions)
    )
    guids = records.select(
        "appl_id",
        "fetched_at",
        document_id(record_field("publication_number")).alias("guid"),
    )
    land_documents(guids.select("guid"), tables["publications"], output)

    applications = actions.groupBy("appl_id").agg(
        count_distinct("examiner_id").alias("n_examiners"),
        count("*").alias("n_actions"),
    )
    applications = applications.join(guids, "appl_id", "left").withColumn(
        "has_record", isnotnull("fetched_at")
    )
    titles = fetch_by_keys(
        tables["publications"].select("guid", "invention_title"), guids, "guid"
    )
    return lookup_join(
        flag_matching(applications, seeds, "appl_id", "is_seed"), titles, "guid"
    ).select(
        "appl_id",
        "is_seed",
        "n_examiners",
        "n_actions",
        "has_record",
        "guid",
        "invention_title",
    )


def seed_expansion_closure(
    spark: SparkSession, data_dir: str, *, query: Query = SEED_QUERY
) -> DataFrame:
    """Return all applications reachable from the seed set through shared examiners, with their distance in hops."""
    tables = Tables(spark, data_dir)
    seeds = _select_application_ids(find_seed_documents(tables["publications"], query))
    return bfs_distances(
        seeds, linked_actions(tables["office_actions"]), "appl_id", "examiner_id"
    )


def coinventor_expansion_closure(
    spark: SparkSession, data_dir: str, *, active_after: str = ACTIVE_AFTER
) -> DataFrame:
    """Return all inventors reachable from the active inventors through shared patents, with their distance in hops."""
    tables = Tables(spark, data_dir)
    return bfs_distances(
        recent_links(tables, active_after),
        tables["patent_inventors"],
        "inventor_id",
        "patent_id",
    )
