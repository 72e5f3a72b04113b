"""Sparse document-by-class matrices, stored as one row per nonzero cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    substring,
    try_element_at,
)

from patentloom.functions.columns import ColumnLike, Names, as_list, first_element
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.operators.ordering import number_rows

# Maps the first three letters of a class table's name to its class column. Unrecognised names fall back to
# the first of these columns that is present in the table.
CLASS_COLUMNS = {
    "wip": "field_id",
    "cpc": "group_id",
    "ipc": "section",
    "nbe": "subcategory_id",
    "usp": "mainclass_id",
}
RANK_COLUMNS = ("sequence", "sequence_no")
# Up to this width, dense rows use one compiled expression per class, which is faster than looping over the classes.
COMPILED_WIDTH = 500


def infer_class_column(columns: Sequence[str], table_name: str = "") -> str:
    """Infer the class column from the table name, falling back to the first known class column in ``columns``."""
    inferred = CLASS_COLUMNS.get(table_name[:3]) or next(
        (c for c in CLASS_COLUMNS.values() if c in columns), None
    )
    if inferred is None:
        raise ValueError(
            f"name the class column: none of {list(CLASS_COLUMNS.values())} is among {list(columns)}"
        )
    return inferred


def class_column_expr(header: ColumnLike, table_name: ColumnLike) -> Column:
    """Express :func:`infer_class_column` as a Column, for tables of files that each have their own header."""
    prefixes = lit(list(CLASS_COLUMNS))
    columns = lit(list(CLASS_COLUMNS.values()))
    prefix_match = try_element_at(
        map_from_arrays(prefixes, columns), substring(table_name, 1, 3)
    )
    return coalesce(
        prefix_match,
        first_element(F.filter(columns, lambda column: array_contains(header, column))),
    )


def class_matrix(
    assignments: DataFrame,
    class_column: str | None = None,
    document_column: str = "patent_id",
    rank_column: str | None = None,
    table_name: str = "",
    within: Names = (),
) -> DataFrame:
    """Return one row per document and ``class_id``, with ``cell_value`` as the sum of rank + 1 over its assignments.

    Missing ranks default to 0, so a table without ranks yields counts. Rows with a null document or class are
    dropped. ``within`` lists additional grouping columns, producing one matrix per group.
    """
    columns = assignments.columns
    class_column = class_column or infer_class_column(columns, table_name)
    rank_column = rank_column or next(
        (name for name in RANK_COLUMNS if name in columns), None
    )
    if missing := [
        name
        for name in (document_column, class_column, rank_column)
        if name and name not in columns
    ]:
        raise ValueError(f"unknown columns {missing}; the table has {columns}")
    weight = (
        f"coalesce(try_add(try_cast(`{rank_column}` AS bigint), 1), 1)"
        if rank_column
        else "1"
    )
    return (
        assignments.filter(
            f"`{document_column}` IS NOT NULL AND `{class_column}` IS NOT NULL"
        )
        .groupBy(*as_list(within), document_column, col(class_column).alias("class_id"))
        .agg(expr(f"sum({weight}) AS cell_value"))
    )


def matrix_columns(cells: DataFrame) -> DataFrame:
    """Assign each distinct ``class_id`` its 1-based ``column_no`` in the dense matrix, in sorted order."""
    return number_rows(cells.select("class_id").distinct(), ["class_id"], "column_no")


def dense_matrix(cells: DataFrame, document_column: str = "patent_id") -> DataFrame:
    """Return one row per document, with a ``cell_values`` element for each class in :func:`matrix_columns`."""
    column_index = broadcast_if_small(matrix_columns(cells))
    width = column_index.count()
    entries = expr(
        "map_from_entries(collect_list(struct(column_no, cell_value))) AS entries"
    )
    if 0 < width <= COMPILED_WIDTH:
        values_sql = f"array({', '.join(f'coalesce(entries[{i}L], 0L)' for i in range(1, width + 1))})"
    else:
        values_sql = (
            f"transform(sequence(1L, {width}L), no -> coalesce(entries[no], 0L))"
        )
    sparse_rows = (
        lookup_join(cells, column_index, "class_id", "inner")
        .groupBy(document_column)
        .agg(entries)
    )
    return sparse_rows.selectExpr(
        f"`{document_column}`", f"{values_sql} AS cell_values"
    )


def class_memberships(patent_classes: DataFrame, *schemes: str) -> DataFrame:
    """Return distinct (``scheme``, ``patent_id``, ``class_id``) rows, filtered to ``schemes`` if any are given."""
    memberships = patent_classes.filter("class_id IS NOT NULL").select(
        "scheme", "patent_id", "class_id"
    )
    return (
        memberships.filter(col("scheme").isin(*schemes)) if schemes else memberships
    ).distinct()


def sum_over_classes(
    patent_measures: DataFrame,
    memberships: DataFrame,
    measures: Sequence[str],
    group_by: Names = (),
) -> DataFrame:
    """Join each patent's measures to all of its classes and sum them by class and ``group_by``.

    Aggregate person-level data to patents first, so the join sees one row per patent and group, not one per person.
    """
    joined = lookup_join(memberships, patent_measures, "patent_id", "inner")
    return joined.groupBy(*as_list(group_by), "scheme", "class_id").agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def with_class_titles(df: DataFrame, class_catalog: DataFrame) -> DataFrame:
    """Look up each row's ``scheme`` and ``class_id``, adding the class ``title`` and a ``catalogued`` flag."""
    titles = class_catalog.selectExpr(
        "scheme", "class_id", "title", "true AS catalogued"
    )
    return lookup_join(df, titles, ["scheme", "class_id"]).fillna(False, ["catalogued"])
