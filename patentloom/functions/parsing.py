"""Strict string parsers, independent of the session's ANSI mode and time zone. Malformed input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    from_json,
    lit,
    regexp_extract,
    when,
)

from patentloom.functions.columns import ColumnLike, as_column, holds

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?:[T ]\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d+)?)?)?)(?:Z|([+-]\d{{2}}):?(\d{{2}}))?\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def iso_day(text: ColumnLike) -> Column:
    """Parse a valid calendar date in exact ``YYYY-MM-DD`` format."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_time(text: ColumnLike) -> Column:
    """Parse an ISO 8601 timestamp as ``timestamp_ntz`` in UTC. Input without an offset is assumed to be UTC."""
    local_time, hours, minutes = (
        regexp_extract(text, _TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    offset = when(hours == "", "0:0").otherwise(concat_ws(":", hours, minutes))
    return local_time.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )


def whole_number(text: ColumnLike, data_type: str = "int") -> Column:
    """Parse a string of digits with an optional sign, returning null if it overflows ``data_type``."""
    return regexp_extract(text, r"\A[+-]?\d+\z", 0).try_cast(data_type)


def parse_as(text: ColumnLike, data_type: str) -> Column:
    """Parse a string as the given SQL type."""
    if data_type == "date":
        return iso_day(text)
    if data_type == "timestamp_ntz":
        return iso_time(text)
    if data_type in ("int", "bigint"):
        return whole_number(text, data_type)
    return as_column(text).try_cast(data_type)


def is_json(text: ColumnLike) -> Column:
    """Check whether the string is exactly one JSON value.

    ``from_json`` tolerates trailing garbage and malformed endings. Wrapping the input in an envelope object forces
    the parser to consume all of it to reach the final field, without materializing any values.
    """
    envelope = concat(lit('{"value":'), text, lit(',"closed":true}'))
    return holds(from_json(envelope, "closed boolean", _STRICT_JSON_OPTIONS)["closed"])


def parse_json(text: ColumnLike, schema: str) -> Column:
    """Parse JSON with the given schema. A field with a type mismatch becomes null without affecting other fields."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)
