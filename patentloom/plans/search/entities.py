"""Structured queries over patents.

A patent matches a criterion on a related field, such as ``inventor_country``, if any of its rows in that relation
matches; ``_same`` requires a single row to meet several conditions. Relations are read only for patents that pass a
prefilter on the ``patents`` columns.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    when,
)

from patentloom.functions.columns import any_of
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
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.operators.ordering import page
from patentloom.plans.entities.tables import CLASS_LEVELS
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

# A patent's related fields, grouped by source table and defined as SQL expressions over that table.
_INVENTOR_LOCATION_FIELDS = {
    "inventor_city": "city",
    "inventor_state": "state_code",
    "inventor_country": "country",
}
_INVENTOR_NAME_FIELDS = {
    "inventor_first_name": "name_first",
    "inventor_last_name": "name_last",
}
RELATED_FIELDS = {
    "patent_inventors": {
        "inventor_id": "inventor_id",
        **_INVENTOR_LOCATION_FIELDS,
        **_INVENTOR_NAME_FIELDS,
    },
    "patent_assignees": {
        "assignee_id": "assignee_id",
        "assignee_type": "assignee_type",
        "assignee_organization": "organization",
    },
    "patent_classes": {
        "wipo_field_id": "if(scheme = 'wipo', class_id, NULL)",
        **{f"{level}_id": definition for level, definition in CLASS_LEVELS.items()},
    },
}
_RELATED_FIELD_NAMES = {
    name: name for names in RELATED_FIELDS.values() for name in names
}
# Maps each available array column to (the related field it collects, whether it collects only matching values).
_LIST_FIELDS = {
    f"{prefix}{name}s": (name, bool(prefix))
    for name in _RELATED_FIELD_NAMES
    for prefix in ("", "matched_")
}

PATENT_FIELDS = ("patent_date", "patent_title", "inventor_ids", "matched_inventor_ids")
OLDEST_FIRST = {"patent_date": "asc"}
_RECENT_DOMESTIC_QUERY = {
    "_gte": {"patent_date": "2002-01-08"},
    "inventor_country": "US",
}
PATENT_QUERIES = {
    "any": {
        **_RECENT_DOMESTIC_QUERY,
        "_text_any": {"patent_abstract": "motorcycle scooter"},
    },
    "all": {
        **_RECENT_DOMESTIC_QUERY,
        "_text_all": {"patent_abstract": "photographic noodle"},
    },
}


def _get_relation_name(criterion: Criterion) -> str | None:
    """Return the relation a criterion applies to, or ``None`` if it applies to the patent itself."""
    relations = {
        next((name for name, fields in RELATED_FIELDS.items() if field in fields), None)
        for field in criterion.fields()
    }
    if len(relations) > 1:
        raise ValueError(
            f"no single row has all of the fields {sorted(criterion.fields())}"
        )
    return next(iter(relations), None)


def _with_relation(
    tables: Tables,
    candidates: DataFrame,
    patent_ids: DataFrame,
    relation: str,
    criteria: Mapping[str, Criterion],
    list_fields: list[str],
) -> DataFrame:
    """Add an any-row match flag per criterion and the list fields, reading the relation only for ``patent_ids``."""
    required_fields = {_LIST_FIELDS[name][0] for name in list_fields}.union(
        *[criterion.fields() for criterion in criteria.values()]
    )
    related = lookup_join(tables[relation], patent_ids, "patent_id", "left_semi")
    if required_fields & set(_INVENTOR_LOCATION_FIELDS):
        related = lookup_join(related, tables["locations"], "location_id")
    if required_fields & set(_INVENTOR_NAME_FIELDS):
        related = lookup_join(related, tables["inventors"], "inventor_id")
    related = related.selectExpr(
        "patent_id",
        *[
            f"{RELATED_FIELDS[relation][name]} AS {name}"
            for name in sorted(required_fields)
        ],
    )

    aggregates = [
        bool_or(criterion.test(_RELATED_FIELD_NAMES)).alias(flag)
        for flag, criterion in criteria.items()
    ]
    positive_predicates = [
        criterion.test(_RELATED_FIELD_NAMES)
        for criterion in criteria.values()
        if not criterion.negated
    ]
    for name in list_fields:
        field, only_matched = _LIST_FIELDS[name]
        values = (
            when(any_of(positive_predicates), col(field))
            if only_matched and positive_predicates
            else field
        )
        aggregates.append(sort_array(collect_set(values)).alias(name))
    candidates = candidates.join(
        related.groupBy("patent_id").agg(*aggregates), "patent_id", "left"
    )
    return candidates.withColumns(
        {name: coalesce(name, array()) for name in list_fields}
    )


def find_patents(tables: Tables, query: Query, fields: Sequence[str] = ()) -> DataFrame:
    """Return ``patent_id`` and the given ``fields`` for patents that match the query.

    A field is a column of ``patents`` or an array aggregated from a relation: ``inventor_ids`` holds the sorted distinct
    values of ``inventor_id``, and ``matched_inventor_ids`` holds only those from rows that match a query criterion.
    Both forms are available for every related field.
    """
    patents = tables["patents"]
    known_fields = {**{name: name for name in patents.columns}, **_RELATED_FIELD_NAMES}
    if unknown_fields := [
        name
        for name in fields
        if name not in patents.columns and name not in _LIST_FIELDS
    ]:
        raise ValueError(
            f"unknown fields {unknown_fields}; known fields are {[*patents.columns, *_LIST_FIELDS]}"
        )
    get_query_fields(query, known_fields)
    criteria = list(iter_criteria(query))
    criteria_by_flag = {
        f"_met_{index}": criterion for index, criterion in enumerate(criteria)
    }
    patent_flags = [
        criterion.test(known_fields).alias(flag)
        for flag, criterion in criteria_by_flag.items()
        if _get_relation_name(criterion) is None
    ]
    patent_columns = dict.fromkeys(
        ["patent_id", *(name for name in fields if name in patents.columns)]
    )
    candidates = checkpoint(
        patents.filter(build_prefilter(query, patents.columns)).select(
            *patent_columns, *patent_flags
        )
    )
    patent_ids = broadcast_if_small(candidates.select("patent_id"))
    for relation, names in RELATED_FIELDS.items():
        relation_criteria = {
            flag: criterion
            for flag, criterion in criteria_by_flag.items()
            if _get_relation_name(criterion) == relation
        }
        list_fields = [
            name
            for name in _LIST_FIELDS
            if name in fields and _LIST_FIELDS[name][0] in names
        ]
        if relation_criteria or list_fields:
            candidates = _with_relation(
                tables, candidates, patent_ids, relation, relation_criteria, list_fields
            )
    predicate = combine_criteria(
        query, lambda criterion: col(f"_met_{criteria.index(criterion)}")
    )
    return candidates.filter(predicate).select(*dict.fromkeys(["patent_id", *fields]))


def entity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    queries: Mapping[str, Query] = PATENT_QUERIES,
    fields: Sequence[str] = PATENT_FIELDS,
    sort: Sort = OLDEST_FIRST,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run named patent queries, list all and matching inventors per patent, and save the results as JSON.

    See :func:`find_patents` for ``fields``. Each saved result is keyed by its full set of request parameters.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)
    sort_order = build_sort_order(sort, tables["patents"].columns, "patent_id")

    def run_query(name: str, query: Query) -> DataFrame:
        def search() -> DataFrame:
            results = page(
                find_patents(tables, query, [*fields, *sort]), sort_order, start, limit
            )
            return results.select(*dict.fromkeys(["patent_id", "result_no", *fields]))

        request = dict(
            query=query,
            fields=fields,
            sort=list(sort.items()),
            start=start,
            limit=limit,
        )
        saved_results = output.for_request("patent_search", **request).keep(
            "patents", search, "json"
        )
        return saved_results.select(lit(name).alias("query_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(run_query, *item) for item in queries.items()]
        ),
    )
