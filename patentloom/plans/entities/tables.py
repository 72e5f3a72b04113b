"""Entity tables: one row per inventor, assignee, class or patent, with searchable counts and dates."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc, expr, isnull, year

from patentloom.functions.criteria import (
    Query,
    build_prefilter,
    get_query_fields,
    build_predicate,
)
from patentloom.operators.class_matrix import class_memberships
from patentloom.operators.joins import broadcast_if_small, semi_join, lookup_join
from patentloom.operators.links import count_partners, deduplicate_links
from patentloom.operators.ordering import first_per_key
from patentloom.plans.ingest.pages import CITATION_ENTITIES
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.json_pages import entity_rows, open_entity_pages
from patentloom.sources.tables import Tables

# HyperLogLog sketches of 2^13 registers have a standard error of about 1.2%.
SKETCH_BITS = 13
_PERIOD_FIELDS = ("first_seen_date", "last_seen_date", "years_active")

INVENTOR_FIELDS = (
    "name_first",
    "name_last",
    "num_patents",
    "num_assignees",
    *_PERIOD_FIELDS,
    "last_city",
    "last_country",
)
ASSIGNEE_FIELDS = ("organization", "num_patents", "num_inventors", *_PERIOD_FIELDS)
CLASS_FIELDS = (
    "title",
    "num_patents",
    "num_inventors",
    "num_assignees",
    *_PERIOD_FIELDS,
)
# SQL expressions over ``patent_classes`` for the class ID at each hierarchy level.
CLASS_LEVELS = {
    "cpc_subsection": "if(scheme = 'cpc', left(class_id, 3), NULL)",
    "cpc_group": "if(scheme = 'cpc', class_id, NULL)",
    "cpc_subgroup": "if(scheme = 'cpc', subclass_id, NULL)",
    "uspc_mainclass": "if(scheme = 'uspc', class_id, NULL)",
    "uspc_subclass": "if(scheme = 'uspc', subclass_id, NULL)",
    # An NBER subcategory has two digits, of which the first is its category.
    "nber_category": "if(scheme = 'nber', left(class_id, 1), NULL)",
    "nber_subcategory": "if(scheme = 'nber', class_id, NULL)",
}


def _get_entity_links(tables: Tables, entity: str) -> DataFrame:
    """Return the distinct patent-inventor or patent-assignee pairs."""
    return (
        tables[f"patent_{entity}s"]
        .filter(f"{entity}_id IS NOT NULL")
        .select("patent_id", f"{entity}_id")
        .distinct()
    )


def _with_patent_date(df: DataFrame, tables: Tables) -> DataFrame:
    return lookup_join(
        df, tables["patents"].select("patent_id", "patent_date"), "patent_id"
    )


def _aggregate_patent_history(tables: Tables, links: DataFrame, key: str) -> DataFrame:
    return (
        _with_patent_date(links, tables)
        .groupBy(key)
        .agg(
            expr("count(*) AS num_patents"),
            expr("min(patent_date) AS first_seen_date"),
            expr("max(patent_date) AS last_seen_date"),
            expr("int(count(DISTINCT year(patent_date))) AS years_active"),
        )
    )


def _summarize_activity(
    tables: Tables,
    links: DataFrame,
    partners: Sequence[str],
    only: DataFrame | None,
    query: Query | None,
) -> DataFrame:
    """Compute patent counts, active periods and partner counts per entity in ``links``, limited to ``only`` if given.

    Counting partners is expensive, so it is skipped for entities whose patent history already fails ``query``.
    """
    (key,) = links.drop("patent_id").columns
    links = checkpoint(links if only is None else semi_join(links, only, key))
    history = _aggregate_patent_history(tables, links, key)
    if query:
        history = checkpoint(history)
        candidate_keys = broadcast_if_small(
            history.filter(build_prefilter(query, history.columns)).select(key)
        )
        links = checkpoint(lookup_join(links, candidate_keys, key, "left_semi"))

    def compute_partner_counts(partner: str) -> DataFrame:
        partner_links = (
            tables[f"patent_{partner}s"].select("patent_id", f"{partner}_id").dropna()
        )
        if only is not None or query:
            partner_links = semi_join(partner_links, links, "patent_id")
        return count_partners(
            links, checkpoint(partner_links.distinct()), "patent_id", f"num_{partner}s"
        )

    counts = run_concurrently(
        tables.spark,
        *[partial(compute_partner_counts, partner) for partner in partners],
    )
    return reduce(lambda acc, df: acc.join(df, key, "left"), counts, history)


def _prefilter_candidates(
    df: DataFrame, only: DataFrame | None, query: Query, fields: Sequence[str]
) -> DataFrame | None:
    """Prefilter ``df`` (an ID followed by non-aggregated fields), or return ``None`` if no filter applies."""
    key = df.columns[0]
    if not get_query_fields(query, [key, *fields]) & set(df.columns) and only is None:
        return None
    df = df.filter(build_prefilter(query, df.columns))
    return checkpoint(df if only is None else semi_join(df, only, key))


def _filter_entities(entities: DataFrame, query: Query | None) -> DataFrame:
    return entities.fillna(0).filter(
        build_predicate(query or {}, {name: name for name in entities.columns})
    )


def inventor_entities(
    tables: Tables, query: Query | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Return inventors with ``INVENTOR_FIELDS``, optionally filtered by ``query`` and the IDs in ``only``."""
    inventors = tables["inventors"].select("inventor_id", "name_first", "name_last")
    links = tables["patent_inventors"]
    if (
        candidates := _prefilter_candidates(
            inventors, only, query or {}, INVENTOR_FIELDS
        )
    ) is not None:
        inventors = candidates
        links = semi_join(links, candidates, "inventor_id")
    locations = tables["locations"].selectExpr(
        "location_id", "city AS last_city", "country AS last_country"
    )
    dated = _with_patent_date(links, tables).filter("patent_date IS NOT NULL")
    newest_first = [desc("patent_date"), desc("patent_id"), "location_id"]
    latest_locations = first_per_key(
        lookup_join(dated, locations, "location_id", "inner"),
        "inventor_id",
        newest_first,
    )
    activity = _summarize_activity(
        tables, _get_entity_links(tables, "inventor"), ["assignee"], candidates, query
    )
    entities = inventors.join(activity, "inventor_id", "left").join(
        latest_locations, "inventor_id", "left"
    )
    return _filter_entities(entities.select("inventor_id", *INVENTOR_FIELDS), query)


def assignee_entities(
    tables: Tables, query: Query | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Return assignees with ``ASSIGNEE_FIELDS``, optionally filtered by ``query`` and the IDs in ``only``."""
    links = tables["patent_assignees"].filter("assignee_id IS NOT NULL")
    links = links if only is None else semi_join(links, only, "assignee_id")
    name_counts = links.groupBy("assignee_id", "organization").agg(
        count_distinct("patent_id").alias("uses")
    )
    names = first_per_key(
        name_counts,
        "assignee_id",
        [isnull("organization"), desc("uses"), "organization"],
    ).drop("uses")
    candidates = _prefilter_candidates(names, only, query or {}, ASSIGNEE_FIELDS)
    activity = _summarize_activity(
        tables, _get_entity_links(tables, "assignee"), ["inventor"], candidates, query
    )
    entities = activity.join(
        names if candidates is None else candidates, "assignee_id", "left"
    )
    return _filter_entities(entities.select("assignee_id", *ASSIGNEE_FIELDS), query)


def class_links(tables: Tables, levels: Sequence[str]) -> DataFrame:
    """Return distinct patent-class pairs, where ``class`` is a struct of the level (``entity``) and ``entity_id``."""
    if unknown := sorted(set(levels) - set(CLASS_LEVELS)):
        raise ValueError(
            f"unknown levels {unknown}; known levels are {list(CLASS_LEVELS)}"
        )
    classes = ", ".join(
        f"named_struct('entity', '{level}', 'entity_id', {CLASS_LEVELS[level]})"
        for level in levels
    )
    links = tables["patent_classes"].selectExpr(
        "patent_id", f"explode(array({classes})) AS class"
    )
    return deduplicate_links(links.filter("class.entity_id IS NOT NULL"))


def class_entities(
    tables: Tables,
    levels: Sequence[str],
    query: Query | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the classes at ``levels`` with ``CLASS_FIELDS``, optionally filtered by ``query`` and ``only``."""
    titles = tables["class_catalog"].selectExpr(
        """named_struct(
            'entity', CASE scheme WHEN 'cpc' THEN 'cpc_group' WHEN 'uspc' THEN 'uspc_mainclass'
                WHEN 'nber' THEN if(length(class_id) = 1, 'nber_category', 'nber_subcategory') END,
            'entity_id', class_id) AS class""",
        "title",
    )
    links = class_links(tables, levels)
    classes = (
        links.select("class")
        .distinct()
        .join(titles, "class", "left")
        .select("class", "class.*", "title")
    )
    candidates = _prefilter_candidates(
        classes, only, query or {}, ["entity", "entity_id", *CLASS_FIELDS]
    )
    entities = _summarize_activity(
        tables, links, ["inventor", "assignee"], candidates, query
    ).join(titles, "class", "left")
    return _filter_entities(entities.select("class", "class.*", *CLASS_FIELDS), query)


def _class_counts(tables: Tables) -> DataFrame:
    """Compute per-class counts, pre-aggregating inventors and assignees into HLL sketches to avoid join fan-out."""

    def build_sketches(entity: str) -> DataFrame:
        by_patent = (
            tables[f"patent_{entity}s"]
            .filter(f"{entity}_id IS NOT NULL")
            .groupBy("patent_id")
        )
        return by_patent.agg(
            expr(f"hll_sketch_agg(xxhash64({entity}_id), {SKETCH_BITS}) AS {entity}s")
        )

    per_patent = (
        tables["patents"]
        .select("patent_id", "patent_date")
        .join(build_sketches("inventor"), "patent_id", "full")
        .join(build_sketches("assignee"), "patent_id", "full")
    )
    memberships = lookup_join(
        class_memberships(tables["patent_classes"]), per_patent, "patent_id"
    )
    return memberships.groupBy("scheme", "class_id").agg(
        expr("count(*) AS num_patents"),
        expr("hll_sketch_estimate(hll_union_agg(inventors, true)) AS num_inventors"),
        expr("hll_sketch_estimate(hll_union_agg(assignees, true)) AS num_assignees"),
        expr("min(patent_date) AS first_seen_date"),
        expr("max(patent_date) AS last_seen_date"),
    )


def read_citations(tables: Tables) -> DataFrame:
    """Read citations from the landed entity pages, deduplicated across requests."""
    pages = checkpoint(
        open_entity_pages(tables.landed("entity_page"), CITATION_ENTITIES)
    )
    citations = entity_rows(pages.filter("problem IS NULL"), CITATION_ENTITIES)
    return citations.drop("request_key").distinct()


def inventor_entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each inventor: patent and assignee counts, active period and last known location."""
    return inventor_entities(Tables(spark, data_dir)).drop("name_first", "name_last")


def assignee_entity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each assignee: the name used on the most patents, patent and inventor counts, and active period."""
    return assignee_entities(Tables(spark, data_dir))


def approx_class_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each class: patent count, active period, and approximate distinct inventor and assignee counts."""
    return _class_counts(Tables(spark, data_dir))


def entity_yearly_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patents per grant year for each inventor and assignee, omitting years without a grant."""
    tables = Tables(spark, data_dir)
    inventors, assignees = (
        _get_entity_links(tables, entity).selectExpr(
            f"'{entity}' AS entity", f"{entity}_id AS entity_id", "patent_id"
        )
        for entity in ("inventor", "assignee")
    )
    dated = _with_patent_date(inventors.union(assignees), tables).filter(
        "patent_date IS NOT NULL"
    )
    by_entity_year = dated.groupBy(
        "entity", "entity_id", year("patent_date").alias("grant_year")
    )
    return by_entity_year.agg(count("*").alias("num_patents"))


def patent_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cited patents, cited applications and citing patents for each patent in the landed citations."""
    stack_expr = """stack(3,
        patent_number, 'patent', cited_patent_number,
        patent_number, 'application', cited_application_number,
        cited_patent_number, 'citing', patent_number) AS (patent_id, role, other)"""
    edges = (
        read_citations(Tables(spark, data_dir))
        .selectExpr(stack_expr)
        .dropna()
        .distinct()
    )
    return edges.groupBy("patent_id").agg(
        expr("count_if(role = 'patent') AS num_patents_cited"),
        expr("count_if(role = 'application') AS num_applications_cited"),
        expr("count_if(role != 'citing') AS num_documents_cited"),
        expr("count_if(role = 'citing') AS num_times_cited"),
    )
