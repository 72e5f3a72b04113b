"""Zero-filled tables for reports that need a row for every year, state or class, even those with no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from patentloom.functions.columns import array_literal
from patentloom.operators.joins import lookup_join
from patentloom.operators.ordering import number_rows

# An axis with at most this many rows is inlined in the query plan as a literal.
INLINE_AXIS_ROWS = 10_000


def cross_join_axis(
    df: DataFrame, axis: DataFrame, max_inline_rows: int = INLINE_AXIS_ROWS
) -> DataFrame:
    """Cross join ``df`` with ``axis``, the other dimension of a dense result.

    Axes are code lists and almost always small enough to inline and explode without a join. A larger axis
    is numbered and joined on its row number.
    """
    axis_rows = axis.limit(max_inline_rows + 1).collect()
    if len(axis_rows) <= max_inline_rows:
        return df.select(
            "*",
            inline(array_literal([row.asDict(True) for row in axis_rows], axis.schema)),
        )
    numbered_axis = number_rows(axis, axis.columns, "_entry")
    exploded = df.withColumn(
        "_entry", expr(f"explode(sequence(1L, {numbered_axis.count()}L))")
    )
    return lookup_join(exploded, numbered_axis, "_entry").drop("_entry")


def fill_grid(
    cells: DataFrame, keys: DataFrame, axis: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Cross join ``keys`` with ``axis`` and add ``value_columns`` from ``cells``, filling missing values with zero."""
    grid = cross_join_axis(keys, axis)
    join_keys = [name for name in grid.columns if name in cells.columns]
    return grid.join(
        cells.select(*join_keys, *value_columns), join_keys, "left"
    ).fillna(0, list(value_columns))
