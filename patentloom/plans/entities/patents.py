"""Denormalized patent entities: one row per patent, with nested inventors, assignees and CPC classes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    exists,
    isnull,
    sort_array,
    struct,
    transform,
    year,
)

from patentloom.functions.columns import Names, any_of, as_list, holds
from patentloom.functions.criteria import (
    Criterion,
    Query,
    Sort,
    combine_criteria,
    iter_criteria,
    get_query_fields,
    build_sort_order,
)
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import page
from patentloom.sources.store import OutputFolder
from patentloom.sources.tables import Tables

SCALAR_FIELDS = (
    "patent_type",
    "patent_date",
    "patent_year",
    "kind_code",
    "patent_title",
    "patent_abstract",
)
LIST_FIELDS = {
    "inventors_at_grant": (
        "inventor_id",
        "name_first",
        "name_last",
        "city",
        "state_code",
        "country",
    ),
    "assignees_at_grant": (
        "sequence_no",
        "assignee_id",
        "organization",
        "assignee_type",
    ),
    "cpc_current": ("sequence_no", "subsection_id", "group_id", "subgroup_id"),
}
FIELDS = (
    "patent_id",
    *SCALAR_FIELDS,
    *(f"{name}.{field}" for name, fields in LIST_FIELDS.items() for field in fields),
)

FOREIGN_COMPUTING_QUERY = {
    "_gte": {"patent_year": 2010},
    "_same": {"cpc_current.group_id": "G06F", "cpc_current.sequence_no": 0},
    "_neq": {"inventors_at_grant.country": "US"},
}


def _collect_entries(entries: DataFrame, name: str) -> DataFrame:
    """Collect each patent's distinct entries into an array, sorted by their fields with nulls last."""
    sort_keys = [
        key for field in LIST_FIELDS[name] for key in (isnull(field), col(field))
    ]
    sorted_entries = sort_array(collect_set(struct(*sort_keys)))
    structs = transform(
        sorted_entries,
        lambda x: struct(*[x[field].alias(field) for field in LIST_FIELDS[name]]),
    )
    return entries.groupBy("patent_id").agg(structs.alias(name))


def patent_entities(tables: Tables) -> DataFrame:
    """Return every patent with its array columns. Each array is aggregated before joining to avoid join fan-out."""
    inventors = lookup_join(
        tables["patent_inventors"], tables["locations"], "location_id"
    )
    classes = tables["patent_classes"].filter("scheme = 'cpc' AND class_id IS NOT NULL")
    entries = {
        "inventors_at_grant": lookup_join(
            inventors, tables["inventors"], "inventor_id"
        ),
        "assignees_at_grant": tables["patent_assignees"],
        "cpc_current": classes.selectExpr(
            "*",
            "left(class_id, 3) AS subsection_id",
            "class_id AS group_id",
            "subclass_id AS subgroup_id",
        ),
    }
    patents = tables["patents"].withColumn("patent_year", year("patent_date"))
    for name, df in entries.items():
        patents = patents.join(
            _collect_entries(df, name), "patent_id", "left"
        ).withColumn(name, coalesce(name, array()))
    return patents.select("patent_id", *SCALAR_FIELDS, *LIST_FIELDS)


def patent_entity_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Build and save every patent with its nested inventors, assignees and CPC classes, so searches need no joins.

    Each array is deduplicated, sorted by its fields with nulls last, and empty if the patent has no entries.
    """
    output = OutputFolder(spark, out_dir, overwrite)
    return output.keep(
        "patent_entities", lambda: patent_entities(Tables(spark, data_dir))
    )


def patent_entity_search(
    spark: SparkSession,
    data_dir: str,
    *,
    query: Query = FOREIGN_COMPUTING_QUERY,
    fields: Names = FIELDS,
    matched_only: bool = False,
    sort: Sort | None = None,
    start: int = 0,
    limit: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Search the saved patent entities by any field. Defaults to recent computing patents with a non-US inventor.

    Nested fields use dot notation, e.g. ``inventors_at_grant.city``, and match if any array entry meets the criterion.
    With ``_same``, a single entry of one array must match the whole subquery. ``fields`` accepts scalar fields, nested
    fields and whole arrays. With ``matched_only``, arrays with non-negated criteria are filtered to the entries that
    match at least one of them.
    """
    get_query_fields(query, FIELDS)
    selected_fields = [
        field
        for field in FIELDS
        if {field, field.partition(".")[0]} & {"patent_id", *as_list(fields)}
    ]
    if unknown := sorted(set(as_list(fields)) - {*FIELDS, *LIST_FIELDS}):
        raise ValueError(
            f"unknown fields {unknown}; known fields are {[*FIELDS, *LIST_FIELDS]}"
        )
    entities = patent_entity_table(spark, data_dir, out_dir=out_dir)
    sort_order = build_sort_order(
        sort or {}, ["patent_id", *SCALAR_FIELDS], "patent_id"
    )

    def to_predicate(criterion: Criterion) -> Column:
        name = _get_list_name(criterion)
        return (
            exists(name, lambda entry: _criterion_predicate(criterion, name, entry))
            if name
            else _criterion_predicate(criterion)
        )

    def project_column(name: str) -> Column:
        if name not in LIST_FIELDS:
            return col(name)
        criteria = [
            c
            for c in iter_criteria(query)
            if matched_only and not c.negated and _get_list_name(c) == name
        ]
        entries = (
            F.filter(
                name,
                lambda entry: any_of(
                    _criterion_predicate(c, name, entry) for c in criteria
                ),
            )
            if criteria
            else name
        )
        subfields = [
            field for field in LIST_FIELDS[name] if f"{name}.{field}" in selected_fields
        ]
        return transform(
            entries,
            lambda entry: struct(*[entry[field].alias(field) for field in subfields]),
        ).alias(name)

    columns = list(dict.fromkeys(field.partition(".")[0] for field in selected_fields))
    matches = entities.filter(combine_criteria(query, to_predicate)).select(
        *map(project_column, dict.fromkeys([*columns, *(sort or {})]))
    )
    return page(matches, sort_order, start, limit).select("result_no", *columns)


def _get_list_name(criterion: Criterion) -> str | None:
    """Return the name of the array column that a criterion references, if any."""
    if (
        len(
            names := {field.partition(".")[0] for field in criterion.fields()}
            & set(LIST_FIELDS)
        )
        > 1
    ):
        raise ValueError(f"no one entry has fields of all of {sorted(names)}")
    return next(iter(names), None)


def _criterion_predicate(
    criterion: Criterion, list_name: str | None = None, entry: Column | None = None
) -> Column:
    nested_fields = {
        f"{list_name}.{field}": entry[field] for field in LIST_FIELDS.get(list_name, ())
    }
    predicate = criterion.test(
        {**{field: field for field in ("patent_id", *SCALAR_FIELDS)}, **nested_fields}
    )
    return holds(predicate) if list_name else predicate
