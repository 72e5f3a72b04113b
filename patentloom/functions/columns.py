"""Helpers for building column expressions."""

import json
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    from_json,
    get,
    lit,
    transform,
)
from pyspark.sql.types import ArrayType, DataType

ColumnLike = Column | str
Names = str | Sequence[str]


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_list(values) -> list:
    """Convert a list, tuple or set to a list; wrap any other value in a single-element list."""
    return (
        list(values) if isinstance(values, list | tuple | set | frozenset) else [values]
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def holds(condition: ColumnLike) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def none_of(conditions: Iterable[Column]) -> Column:
    """Check that no condition is true, treating null as false."""
    return ~holds(any_of(conditions))


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal, passed as a single JSON string to avoid one JVM call per value."""
    return from_json(
        lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def let(value: ColumnLike, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across the lambdas of higher-order functions, so an expensive
    expression used inside one would otherwise be recomputed for every array element.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def first_element(values: ColumnLike) -> Column:
    """Return the first element of an array, or null if the array is null or empty."""
    return get(values, 0)


def list_size(values: ColumnLike) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(values), lit(0))


def flatten_arrays(arrays: ColumnLike) -> Column:
    """Flatten an array of arrays, skipping null inner arrays."""
    return flatten(array_compact(arrays))
