"""Searches over patent-related entities: inventors, assignees, classes and citations.

``query`` filters on an entity's own fields. ``on_patents`` is a query that at least one of its patents must match, and
``matched_patents`` counts those that do. No implicit filters are added: a job's default queries apply only when no
search criteria are given, and ``query={}`` matches everything. Results are saved as JSON, keyed by request.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit

from patentloom.functions.columns import Names, as_list
from patentloom.functions.criteria import (
    Criterion,
    Query,
    Sort,
    combine_criteria,
    build_prefilter,
    iter_criteria,
    get_query_fields,
    build_sort_order,
)
from patentloom.operators.joins import flag_matching, semi_join
from patentloom.operators.ordering import number_rows, page
from patentloom.plans.entities.tables import (
    ASSIGNEE_FIELDS,
    CLASS_FIELDS,
    CLASS_LEVELS,
    INVENTOR_FIELDS,
    assignee_entities,
    read_citations,
    class_entities,
    class_links,
    inventor_entities,
)
from patentloom.plans.ingest.pages import CITATION_ENTITIES
from patentloom.plans.search.entities import PATENT_QUERIES, find_patents
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

MOST_PROLIFIC_FIRST = {"num_patents": "desc"}
ASSIGNEE_QUERIES = {
    "universities": {
        "query": {
            "_text_any": {"organization": "university"},
            "_gte": {"num_patents": 2},
        }
    },
    "meteorology": {
        "on_patents": {"_gte": {"patent_date": "2002-01-08"}, "cpc_group_id": "G01W"}
    },
}
RECENT_CLASSES_QUERY = {"_gt": {"last_seen_date": "2020-12-31"}}
CITATION_QUERIES = {
    "patents_cited": {"entity": "patent_citations", "query": {"cpc_group_id": "G06F"}},
    "applications_cited": {
        "entity": "application_citations",
        "query": {"cpc_group_id": "G06F"},
    },
    "cited_by": {"entity": "patent_citations", "query": {"cited_cpc_group_id": "G06F"}},
}
CITATION_FIELDS = (
    "patent_number",
    "citation_sequence",
    "cited_number",
    "citation_kind",
    "citation_category",
    "citation_date",
)
# Classification fields for the citing and cited patents, grouped by join key.
_CITATION_CLASS_FIELDS = {
    join_key: {
        f"{prefix}{level}_id": definition for level, definition in CLASS_LEVELS.items()
    }
    for join_key, prefix in (("patent_number", ""), ("cited_patent_number", "cited_"))
}


class _ResultOptions(NamedTuple):
    """Output columns, sort order and pagination for a search result."""

    fields: Sequence[str]
    sort: Sort
    start: int
    limit: int | None

    def check(self, known_fields: Sequence[str]) -> None:
        get_query_fields(dict.fromkeys([*self.fields, *self.sort]), known_fields)
        if self.start < 0 or (self.limit or 0) < 0:
            raise ValueError("start and limit must not be negative")

    def request(self) -> dict:
        return {**self._asdict(), "sort": list(self.sort.items())}


def _materialize_query_results(
    output: OutputFolder,
    entity_name: str,
    queries: Mapping[str, Mapping],
    search_fn: Callable[..., DataFrame],
    options: _ResultOptions,
    key: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Materialize and union the results of ``queries``, which maps each name to keyword arguments for ``search_fn``."""

    def run_query(query_name: str, query_kwargs: Mapping) -> DataFrame:
        def search() -> DataFrame:
            matches = search_fn(**query_kwargs)
            results = page(
                matches,
                build_sort_order(options.sort, matches.columns, [*key, *ties]),
                options.start,
                options.limit,
            )
            return results.select(*dict.fromkeys([*key, "result_no", *options.fields]))

        saved_results = output.for_request(
            f"{entity_name}_search", **query_kwargs, **options.request()
        ).keep(f"{entity_name}s", search, "json")
        return saved_results.select(lit(query_name).alias("query_name"), "*")

    query_results = run_concurrently(
        output.spark, *[partial(run_query, *item) for item in queries.items()]
    )
    return reduce(DataFrame.union, query_results)


def _find_entities_by_patents(
    tables: Tables,
    entities: Callable[..., DataFrame],
    links: Callable[[], DataFrame],
    key: str,
    query: Query | None = None,
    on_patents: Query | None = None,
) -> DataFrame:
    """Return matching entities with ``matched_patents``. Entities with no matching patent are never aggregated."""
    if on_patents is None:
        return checkpoint(
            entities(query).withColumn("matched_patents", col("num_patents"))
        )
    matched = semi_join(links(), find_patents(tables, on_patents), "patent_id").groupBy(
        key
    )
    matched = checkpoint(
        matched.agg(count_distinct("patent_id").alias("matched_patents"))
    )
    return checkpoint(entities(query, matched).join(matched, key))


def inventor_entity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query | None = None,
    on_patents: Query | None = None,
    fields: Sequence[str] = INVENTOR_FIELDS,
    sort: Sort = MOST_PROLIFIC_FIRST,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Find inventors by career fields or patents, most prolific first. Defaults to motorcycle and scooter patents."""
    if query is None and on_patents is None:
        on_patents = PATENT_QUERIES["any"]
    tables = Tables(spark, data_dir)
    options = _ResultOptions(fields, sort, start, limit)
    options.check(["inventor_id", *INVENTOR_FIELDS, "matched_patents"])
    entities = partial(inventor_entities, tables)
    search_fn = partial(
        _find_entities_by_patents,
        tables,
        entities,
        lambda: tables["patent_inventors"],
        "inventor_id",
    )
    queries = {"query": {"query": query, "on_patents": on_patents}}
    results = _materialize_query_results(
        OutputFolder(spark, out_dir, overwrite),
        "inventor",
        queries,
        search_fn,
        options,
        ["inventor_id"],
    )
    return results.select(*dict.fromkeys(["inventor_id", *fields, "result_no"]))


def assignee_entity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query | None = None,
    on_patents: Query | None = None,
    fields: Sequence[str] = (
        ASSIGNEE_FIELDS[0],
        "matched_patents",
        *ASSIGNEE_FIELDS[1:],
    ),
    sort: Sort = MOST_PROLIFIC_FIRST,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Find assignees by their own fields or their patents. Defaults to universities and meteorology patent holders."""
    use_defaults = query is None and on_patents is None
    queries = (
        ASSIGNEE_QUERIES
        if use_defaults
        else {"query": {"query": query, "on_patents": on_patents}}
    )
    tables = Tables(spark, data_dir)
    options = _ResultOptions(fields, sort, start, limit)
    options.check(["assignee_id", *ASSIGNEE_FIELDS, "matched_patents"])
    entities = partial(assignee_entities, tables)
    search_fn = partial(
        _find_entities_by_patents,
        tables,
        entities,
        lambda: tables["patent_assignees"],
        "assignee_id",
    )
    return _materialize_query_results(
        OutputFolder(spark, out_dir, overwrite),
        "assignee",
        queries,
        search_fn,
        options,
        ["assignee_id"],
    )


def class_entity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    levels: Names | None = None,
    query: Query | None = None,
    on_patents: Query | None = None,
    fields: Sequence[str] = CLASS_FIELDS,
    sort: Sort = MOST_PROLIFIC_FIRST,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Find classes at each level of the CPC and US hierarchies, with exact counts. Defaults to classes still in use.

    Results are numbered and paginated per level. ``levels`` also accepts ``nber_category`` and
    ``nber_subcategory``.
    """
    if levels is None and query is None and on_patents is None:
        query = RECENT_CLASSES_QUERY
    levels = sorted(
        set(
            as_list(
                levels
                or [level for level in CLASS_LEVELS if not level.startswith("nber")]
            )
        )
    )
    tables = Tables(spark, data_dir)
    options = _ResultOptions(fields, sort, start, limit)
    options.check(["entity", "entity_id", *CLASS_FIELDS, "matched_patents"])

    def search() -> DataFrame:
        entities, links = (
            partial(build, tables, levels) for build in (class_entities, class_links)
        )
        matches = _find_entities_by_patents(
            tables, entities, links, "class", query, on_patents
        )
        results = number_rows(
            matches,
            build_sort_order(sort, matches.columns, "entity_id"),
            "result_no",
            within="entity",
        )
        results = results.filter(col("result_no") > start)
        results = (
            results
            if limit is None
            else results.filter(col("result_no") <= start + limit)
        )
        return results.select(
            *dict.fromkeys(["entity", "entity_id", "result_no", *fields])
        )

    request = dict(
        levels=levels, query=query, on_patents=on_patents, **options.request()
    )
    output = OutputFolder(spark, out_dir, overwrite).for_request(
        "class_search", **request
    )
    return output.keep("classes", search, "json")


def find_citations(
    tables: Tables, citations: DataFrame, entity: str, query: Query
) -> DataFrame:
    """Filter ``citations`` to rows of the given entity type that match the query.

    A query can use the citation's own fields, the citing patent's classes, such as ``cpc_group_id``, and the cited
    patent's classes, such as ``cited_cpc_group_id``. A class criterion is met if any class of that patent matches.
    """
    cited_column = (
        "cited_patent_number"
        if entity == "patent_citations"
        else "cited_application_number"
    )
    citations = citations.filter(col("entity") == entity).withColumn(
        "cited_number", col(cited_column)
    )
    citation_fields = {name: name for name in citations.columns}
    get_query_fields(
        query,
        [
            *citation_fields,
            *(name for names in _CITATION_CLASS_FIELDS.values() for name in names),
        ],
    )
    citations, criteria = citations.filter(
        build_prefilter(query, citation_fields)
    ), list(iter_criteria(query))
    for index, criterion in enumerate(criteria):
        join_key = next(
            (
                key
                for key, names in _CITATION_CLASS_FIELDS.items()
                if criterion.fields() & set(names)
            ),
            None,
        )
        if join_key is None:
            citations = citations.withColumn(
                f"_met_{index}", criterion.test(citation_fields)
            )
        else:
            citations = flag_matching(
                citations,
                _find_patents_by_class(tables, criterion, join_key),
                join_key,
                f"_met_{index}",
            )
    return citations.filter(
        combine_criteria(
            query, lambda criterion: col(f"_met_{criteria.index(criterion)}")
        )
    ).select(*citation_fields)


def _find_patents_by_class(
    tables: Tables, criterion: Criterion, join_key: str
) -> DataFrame:
    class_fields = {
        name: expr(definition)
        for name, definition in _CITATION_CLASS_FIELDS[join_key].items()
    }
    return (
        tables["patent_classes"]
        .filter(criterion.test(class_fields))
        .select(col("patent_id").alias(join_key))
    )


def citation_search(
    spark: SparkSession,
    data_dir: str,
    *,
    entity: str | None = None,
    query: Query | None = None,
    fields: Sequence[str] = CITATION_FIELDS,
    sort: Sort | None = None,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """List citations from the landed entity pages. Defaults to citations made or received by computing patents.

    ``entity`` is ``patent_citations`` (the default) or ``application_citations``. See :func:`find_citations` for the
    queryable fields.
    """
    if entity not in (None, *CITATION_ENTITIES):
        raise ValueError(
            f"unknown entity {entity!r}; known entities are {list(CITATION_ENTITIES)}"
        )
    requested_queries = {
        "query": {"entity": entity or CITATION_ENTITIES[0], "query": query or {}}
    }
    queries = (
        CITATION_QUERIES if entity is None and query is None else requested_queries
    )
    tables = Tables(spark, data_dir)
    options = _ResultOptions(fields, sort or {}, start, limit)
    options.check([*CITATION_FIELDS, "cited_patent_number", "cited_application_number"])
    load_citations = cache(lambda: checkpoint(read_citations(tables)))
    lock = Lock()

    def search(entity: str, query: Query) -> DataFrame:
        with lock:
            citations = load_citations()
        return find_citations(tables, citations, entity, query)

    return _materialize_query_results(
        OutputFolder(spark, out_dir, overwrite),
        "citation",
        queries,
        search,
        options,
        ties=CITATION_FIELDS,
    )
