"""Schema discovery and field extraction for JSON records with no predefined schema.

Records are variants. A value is addressed by its JSON Pointer, such as ``/assigneeName/0``. A *field* is such a path
without the array indices, ``/assigneeName``, and so may have several values in one record.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    flatten,
    lit,
    size,
    split,
    substring,
    to_json,
    transform,
    try_variant_get,
)

from patentloom.functions.columns import ColumnLike, as_column, first_element
from patentloom.session import checkpoint_to_parquet

# Nesting levels flattened per pass. Passes repeat until no nested values remain.
_LEVELS_PER_PASS = 7

_CHILDREN_SQL = """posexplode_outer(coalesce(
    map_entries(try_variant_get(node, '$', 'map<string, variant>')),
    transform(try_variant_get(node, '$', 'array<variant>'), one -> named_struct('key', string(NULL), 'value', one))
)) AS (place, child)"""
_ESCAPED_KEY_SQL = "'/' || replace(replace(child.key, '~', '~0'), '/', '~1')"
_DOUBLE_SQL = "try_cast(literal AS double)"
_INTEGER_SQL = f"""CASE
    WHEN NOT contains(literal, 'E') THEN try_cast(regexp_replace(literal, '[.]0$', '') AS bigint)
    WHEN {_DOUBLE_SQL} % 1 = 0 AND {_DOUBLE_SQL} < pow(2, 63) THEN try_cast({_DOUBLE_SQL} AS bigint)
END"""
_FIELD_TYPE_SQL = """CASE
    WHEN min(value_type) = max(value_type) THEN min(value_type)
    WHEN bool_and(double_value IS NOT NULL) THEN 'double'
    ELSE 'mixed'
END AS field_type"""


def explode_json_values(
    records: DataFrame, keep_cols: Sequence[str], record_col: str = "record"
) -> DataFrame:
    """Return one row per string, number and Boolean at any depth, retaining ``keep_cols``. Does not shuffle.

    Each row has ``value_path``, ``field_path`` and ``value_type`` (boolean, bigint, double or string). Numbers go in
    ``double_value``, and integers that fit also go in ``bigint_value``. All other values go in ``text_value``.
    """
    nodes = records.selectExpr(
        *keep_cols, "'' AS value_path", "'' AS field_path", f"`{record_col}` AS node"
    )
    leaf_dfs = []
    while not leaf_dfs or not nodes.isEmpty():
        nodes = nodes.withColumn("literal", lit(None).cast("string"))
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.selectExpr("*", _CHILDREN_SQL).selectExpr(
                *keep_cols,
                f"value_path || coalesce({_ESCAPED_KEY_SQL}, '/' || place, '') AS value_path",
                f"field_path || coalesce({_ESCAPED_KEY_SQL}, '') AS field_path",
                "child.value AS node",
                "if(place IS NULL, coalesce(literal, to_json(node)), NULL) AS literal",
            )
        nodes = checkpoint_to_parquet(nodes)
        leaf_dfs.append(
            nodes.filter("literal NOT IN ('null', '[]', '{}')").drop("node")
        )
        nodes = nodes.filter("node IS NOT NULL")
    values_df = reduce(DataFrame.union, leaf_dfs).withColumn(
        "is_string", col("literal").startswith('"')
    )
    values_df = values_df.selectExpr(
        "*",
        f"if(is_string, NULL, {_INTEGER_SQL}) AS bigint_value",
        f"if(is_string, NULL, {_DOUBLE_SQL}) AS double_value",
    )
    value_type_sql = (
        "CASE WHEN is_string THEN 'string' WHEN bigint_value IS NOT NULL THEN 'bigint'"
    )
    return values_df.selectExpr(
        "* EXCEPT (literal, is_string)",
        f"{value_type_sql} WHEN double_value IS NOT NULL THEN 'double' ELSE 'boolean' END AS value_type",
        "if(double_value IS NULL, string(parse_json(literal)), NULL) AS text_value",
    )


def discover_fields(values_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Infer each field's narrowest common type, or "mixed", from the output of :func:`explode_json_values`.

    ``n_lists`` is the maximum array nesting depth of the field's values. If it is 0, no record has more than one value.
    """
    path_depths = [size(split(path, "/")) for path in ("value_path", "field_path")]
    aggregates = count("*").alias("n_values"), F.max(
        path_depths[0] - path_depths[1]
    ).alias("n_lists")
    return values_df.groupBy(*within, "field_path").agg(
        expr(_FIELD_TYPE_SQL), *aggregates
    )


def extract_json_field(
    record: ColumnLike, field_path: str, field_type: str, array_depth: int
) -> Column:
    """Extract a field found by :func:`discover_fields` as a scalar, or as an ordered array if it is nested in arrays.

    ``array_depth`` is the field's ``n_lists``. Values of a mixed-type field are cast to strings.
    """

    def flatten_arrays(nodes: Column) -> Column:
        def as_array(node: Column) -> Column:
            return coalesce(try_variant_get(node, "$", "array<variant>"), array(node))

        return reduce(
            lambda acc, _: flatten(transform(acc, as_array)), range(array_depth), nodes
        )

    def get_children(nodes: Column, escaped_key: str) -> Column:
        key = escaped_key.replace("~1", "/").replace("~0", "~")
        if re.fullmatch(r"\w+", key):
            return transform(
                flatten_arrays(nodes),
                lambda node: try_variant_get(node, f"$.{key}", "variant"),
            )
        return transform(
            flatten_arrays(nodes),
            lambda node: try_variant_get(node, "$", "map<string, variant>")[key],
        )

    nodes = flatten_arrays(
        reduce(get_children, field_path.split("/")[1:], array(as_column(record)))
    )
    scalars = F.filter(
        nodes, lambda node: ~substring(to_json(node), 1, 1).isin("{", "[", "n")
    )
    values = transform(
        scalars,
        lambda node: node.try_cast("string" if field_type == "mixed" else field_type),
    )
    return values if array_depth else first_element(values)
