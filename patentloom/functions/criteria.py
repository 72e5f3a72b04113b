"""Search query DSL. Queries are plain dictionaries, so they can be serialized to JSON and used to name saved results.

::

    {"_and": [
        {"category": "UTILITY"},
        {"_between": {"filing_date": ["2010-01-01", None]}},
        {"_text_any": {"title": "syringe needle"}},
        {"_not": {"_text_any": {"text": "sew thread$"}}},
    ]}

A bare ``field: value`` tests for equality, or for membership if the value is a list. Multiple entries in one
dictionary are combined with AND. A null field never matches a criterion, and therefore matches its negation.

``_same`` evaluates a subquery as a single criterion. This matters when fields come from related rows: with
``{"_same": {"inventor_first_name": "Ann", "inventor_last_name": "Lee"}}``, the same inventor must match both names.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, lit, lower

from patentloom.functions import predicates
from patentloom.functions.columns import (
    Names,
    all_of,
    any_of,
    as_column,
    as_list,
    none_of,
)
from patentloom.functions.word_forms import EXACT, WordForms

Query = Mapping[str, Any]
Fields = Mapping[str, predicates.Texts]
Sort = Mapping[str, str]

# Each operator compares one column with the operand. A multi-column field matches if any of its columns matches.
_VALUE_OPERATORS = {
    "_eq": lambda column, operand: column.isin(as_list(operand)),
    "_neq": lambda column, operand: ~column.isin(as_list(operand)),
    "_gt": lambda column, operand: column > operand,
    "_gte": lambda column, operand: column >= operand,
    "_lt": lambda column, operand: column < operand,
    "_lte": lambda column, operand: column <= operand,
    "_between": lambda column, operand: predicates.between(column, *operand),
    "_begins": lambda column, operand: lower(column).startswith(operand.lower()),
    "_contains": lambda column, operand: lower(column).contains(operand.lower()),
    "_in_class": predicates.in_class,
}
_TEXT_OPERATORS = {
    "_text_any": predicates.text_any,
    "_text_all": predicates.text_all,
    "_text_phrase": predicates.phrase,
    "_text_near": lambda texts, operand, forms: predicates.near(texts, *operand, forms),
    "_text_share": lambda texts, operand, forms: predicates.text_min_match(
        texts, *operand, forms
    ),
}
_LOGICAL_OPERATORS = {"_and": all_of, "_or": any_of, "_not": none_of}


def _stringify_integers(operand):
    """Convert integers to strings so Spark casts the operand, not the column, which may contain ids like D123."""
    if isinstance(operand, list | tuple | set | frozenset):
        return [_stringify_integers(value) for value in operand]
    return str(operand) if type(operand) is int else operand


class Criterion(NamedTuple):
    """A single row-level predicate. ``negated`` is true when it is nested under an odd number of ``_not`` operators."""

    operator: str
    field: str
    operand: Any
    negated: bool = False

    def fields(self) -> set[str]:
        """Return the fields referenced by this criterion."""
        if self.operator == "_same":
            return {
                name
                for criterion in iter_criteria(self.operand)
                for name in criterion.fields()
            }
        return {self.field}

    def test(self, fields: Fields, forms: WordForms = EXACT) -> Column:
        """Build the predicate for this criterion, ignoring ``negated``."""
        if self.operator == "_same":
            return build_predicate(self.operand, fields, forms)
        if self.field not in fields:
            raise ValueError(
                f"unknown field {self.field!r}; known fields are {sorted(fields)}"
            )
        columns = as_list(fields[self.field])
        if self.operator in _TEXT_OPERATORS:
            return _TEXT_OPERATORS[self.operator](columns, self.operand, forms)
        return any_of(
            _VALUE_OPERATORS[self.operator](
                as_column(column), _stringify_integers(self.operand)
            )
            for column in columns
        )


def _parse_criteria(key: str, value, negated: bool) -> list[Criterion]:
    if not key.startswith("_"):
        return [Criterion("_eq", key, value, negated)]
    if key == "_same":
        return [Criterion(key, "", value, negated)]
    if key not in _VALUE_OPERATORS and key not in _TEXT_OPERATORS:
        raise ValueError(
            f"unknown operator {key!r}; known are {[*_LOGICAL_OPERATORS, '_same', *_VALUE_OPERATORS, *_TEXT_OPERATORS]}"
        )
    return [Criterion(key, field, operand, negated) for field, operand in value.items()]


def iter_criteria(query: Query, negated: bool = False) -> Iterator[Criterion]:
    """Recursively yield all criteria in a query."""
    for key, value in query.items():
        if key in _LOGICAL_OPERATORS:
            for subquery in as_list(value):
                yield from iter_criteria(subquery, negated != (key == "_not"))
        else:
            yield from _parse_criteria(key, value, negated)


def combine_criteria(
    query: Query, to_predicate: Callable[[Criterion], Column], negated: bool = False
) -> Column:
    """Map each criterion to a predicate and combine them using the query's ``_and``, ``_or`` and ``_not``."""
    conditions = []
    for key, value in query.items():
        if key in _LOGICAL_OPERATORS:
            nested = [
                combine_criteria(subquery, to_predicate, negated != (key == "_not"))
                for subquery in as_list(value)
            ]
            conditions.append(_LOGICAL_OPERATORS[key](nested))
        else:
            conditions.extend(map(to_predicate, _parse_criteria(key, value, negated)))
    return all_of(conditions)


def build_predicate(query: Query, fields: Fields, forms: WordForms = EXACT) -> Column:
    """Compile a query into a predicate. ``fields`` maps each field name to one or more columns."""
    return combine_criteria(query, lambda criterion: criterion.test(fields, forms))


def build_prefilter(query: Query, columns: Collection[str]) -> Column:
    """Build a conservative filter that uses only ``columns`` and keeps every row that could match the full query."""
    fields = {name: name for name in columns}
    return combine_criteria(
        query,
        lambda c: c.test(fields) if c.fields() <= set(fields) else lit(not c.negated),
    )


def get_query_fields(query: Query, known_fields: Collection[str]) -> set[str]:
    """Return the fields referenced by a query. Raise ``ValueError`` if any is not in ``known_fields``."""
    fields = Criterion("_same", "", query).fields()
    if unknown := sorted(fields - set(known_fields)):
        raise ValueError(
            f"unknown fields {unknown}; known fields are {sorted(known_fields)}"
        )
    return fields


def build_sort_order(sort: Sort, columns: Collection[str], key: Names) -> list[Column]:
    """Build sort expressions from ``{column: "asc" or "desc"}``, with nulls last and ``key`` as the tiebreaker."""
    directions = {"asc": asc_nulls_last, "desc": desc_nulls_last}
    if invalid := {
        name: order
        for name, order in sort.items()
        if name not in columns or order not in directions
    }:
        raise ValueError(
            f"cannot sort by {invalid}; give 'asc' or 'desc' for any of {sorted(columns)}"
        )
    return [
        *(directions[order](name) for name, order in sort.items()),
        *map(asc_nulls_last, as_list(key)),
    ]
