"""Compute time spans between the events of a prosecution history.

Each history is an array in its application's row, so events are sorted and paired with array functions. This avoids
an explode and a shuffle, and preserves the input partitioning.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    concat,
    datediff,
    expr,
    lit,
    map_from_arrays,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from patentloom.functions.columns import ColumnLike, any_of, first_element, let
from patentloom.functions.parsing import iso_day


class Span(NamedTuple):
    """Regex patterns for the event codes that start a span, end a span, and cancel all open spans."""

    start: str
    end: str
    stop: str | None = None


CLASSIFICATION = "Initial Classification"
ASSIGNMENT = "Art Unit to Examiner"
ACTION = "Examiner to Action"

# Standard examination phases, defined by the patent office's event codes.
DEFAULT_SPANS = {
    CLASSIFICATION: Span(start=r"^PGPC$", end=r"^(OI|PG$)", stop=r"^DOCK$"),
    ASSIGNMENT: Span(start=r"^DOCK$", end=r"^FWDX$", stop=r"^(CTFR|EX\.R|N/=\.)"),
    ACTION: Span(start=r"^FWDX$", end=r"^(CT|EX\.R|N/=\.)", stop=r"^(DOCK$|A)"),
}

_CODE_PATTERN = r"(?:[\w/=]|\\\.)+\$?"
_LITERAL_CODES_PATTERN = re.compile(
    rf"\^(?:({_CODE_PATTERN})|\(({_CODE_PATTERN}(?:\|{_CODE_PATTERN})*)\))"
)
_EMPTY_PAIRS_SQL = "CAST(array() AS array<array<int>>)"


def build_timeline(history: ColumnLike) -> Column:
    """Return the events with a valid date, oldest first, breaking ties by original array order."""
    events = transform(
        history,
        lambda event, index: struct(
            iso_day(event["eventDate"]).alias("date"),
            index.alias("listed"),
            event["eventCode"].alias("code"),
        ),
    )
    return sort_array(F.filter(events, lambda event: event["date"].isNotNull()))


def code_matches(code: Column, pattern: str) -> Column:
    """Match like ``rlike``, but several times faster for typical patterns that only list literal codes and prefixes."""
    literal_match = _LITERAL_CODES_PATTERN.fullmatch(pattern)
    if literal_match is None:
        return code.rlike(pattern)
    literals = (literal_match[1] or literal_match[2]).replace("\\", "").split("|")
    return any_of(
        code == literal[:-1] if literal.endswith("$") else code.startswith(literal)
        for literal in literals
    )


def _get_span_events(events: Column, span: Span) -> Column:
    """Return the timeline index and start/end/stop flags of each event that matches one of the span's patterns."""

    def tag_event(code: Column, index: Column) -> Column:
        flags = [
            lit(False) if pattern is None else code_matches(code, pattern)
            for pattern in span
        ]
        flag_fields = [flag.alias(name) for flag, name in zip(flags, span._fields)]
        return when(any_of(flags), struct(index.alias("index"), *flag_fields))

    return array_compact(transform(events["code"], tag_event))


def _make_queue_state(n_enqueued: Column, n_dequeued: Column, pairs: Column) -> Column:
    """Build the accumulator: counts of enqueued and dequeued starts, and the (start ordinal, end index) pairs."""
    return struct(
        n_enqueued.alias("arrived"), n_dequeued.alias("gone"), pairs.alias("pairs")
    )


def _update_queue_state(queue: Column, signal: Column) -> Column:
    """Apply one event to the FIFO queue: a start is enqueued, an end dequeues the oldest start, a stop clears it."""
    n_enqueued = queue["arrived"]
    n_dequeued = queue["gone"]
    pairs = queue["pairs"]
    is_stop = signal["stop"]
    closes_span = signal["end"] & ~is_stop & (n_dequeued < n_enqueued)
    return _make_queue_state(
        when(signal["start"], n_enqueued + 1).otherwise(n_enqueued),
        when(is_stop, n_enqueued)
        .when(closes_span, n_dequeued + 1)
        .otherwise(n_dequeued),
        when(
            closes_span, concat(pairs, array(array(n_dequeued, signal["index"])))
        ).otherwise(pairs),
    )


def _pair_span_events(span_events: Column) -> Column:
    """Pair start and end events. Long histories are chunked because Spark copies the accumulator at every step."""
    n_events = array_size(span_events)
    empty_pairs = expr(_EMPTY_PAIRS_SQL)
    chunk_size = sqrt(n_events).cast("int") + 32

    def process_chunk(acc: Column, chunk_start: Column) -> Column:
        return aggregate(
            F.slice(span_events, chunk_start, chunk_size),
            _make_queue_state(acc["arrived"], acc["gone"], empty_pairs),
            _update_queue_state,
            lambda state: _make_queue_state(
                state["arrived"], state["gone"], concat(acc["pairs"], state["pairs"])
            ),
        )

    chunk_starts = sequence(lit(1), n_events + 1, chunk_size)
    return aggregate(
        chunk_starts, _make_queue_state(lit(0), lit(0), empty_pairs), process_chunk
    )["pairs"]


def _pairs(events: Column, span_events: Column) -> Column:
    def build_pair(start_index: Column, end_index: Column) -> Column:
        start = events[start_index]
        end = events[end_index]
        n_events = size(events)
        return struct(
            (n_events - start_index).alias("start_pos"),
            start["date"].alias("start_date"),
            start["code"].alias("start_event"),
            (n_events - end_index).alias("end_pos"),
            end["date"].alias("end_date"),
            end["code"].alias("end_event"),
            datediff(end["date"], start["date"]).alias("days"),
        )

    def build_pairs(start_indices: Column) -> Column:
        return transform(
            _pair_span_events(span_events),
            lambda pair: build_pair(start_indices[pair[0]], pair[1]),
        )

    return let(
        F.filter(span_events, lambda signal: signal["start"])["index"], build_pairs
    )


def span_pairs(
    history: ColumnLike, spans: Mapping[str, Span] = DEFAULT_SPANS
) -> Column:
    """Return a map from span name to its start/end event pairs, oldest first.

    Each start is paired with the first unmatched end that follows it and precedes the next stop. A pair contains
    ``days`` and the position, date and code of both events. Positions are 1-based, counting from the newest event.
    A span may also be passed as a plain list of patterns.
    """

    def pair_events(events: Column) -> Column:
        events_by_span = array(
            *[_get_span_events(events, Span(*span)) for span in spans.values()]
        )
        return transform(
            events_by_span, lambda span_events: _pairs(events, span_events)
        )

    return map_from_arrays(lit(list(spans)), let(build_timeline(history), pair_events))


def first_listed_date(history: ColumnLike, code_pattern: str) -> Column:
    """Return the date of the first matching event in array order, or null if that event has no valid date."""
    matching_events = F.filter(
        history, lambda event: code_matches(event["eventCode"], code_pattern)
    )
    return iso_day(first_element(matching_events)["eventDate"])
