import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from patentloom.functions.timelines import DEFAULT_SPANS, Span, code_matches
from patentloom.operators.events import pair_events
from patentloom.operators.records import event_spans, with_timing
from patentloom.plans.examination import event_table_timing
from tests.support import evaluate, collect_sorted

HISTORIES_SCHEMA = "id int, history array<struct<eventDate: string, eventCode: string>>"
EVENT_CODES = [
    "PGPC",
    "PG",
    "OIPE",
    "DOCK",
    "FWDX",
    "FWDX",
    "CTNF",
    "CTFR",
    "EX.R",
    "EXAR",
    "N/=.",
    "A...",
    "fwdx",
    "",
    None,
]
# In these spans, one event code can match the start, end and stop patterns at the same time.
OVERLAPPING_SPANS = {
    "same": Span("^FWDX$", "^FWDX$"),
    "mixed": Span("(?i)X$|DOCK", "T|K$|X", "^DOCK|FR"),
    "as list": ["C", "[A-Z]{4}", "^A"],
}


def brute_force_pairs(history: list[tuple], span: Span) -> list[tuple]:
    """Compute the expected pairs by checking each start event against every later event in date order."""
    events = sorted(
        ((date.fromisoformat(day), code) for day, code in history if day != "bad"),
        key=lambda e: e[0],
    )
    matches = [
        [
            None not in (pattern, code) and bool(re.search(pattern, code))
            for _, code in events
        ]
        for pattern in span
    ]
    is_start, is_end, is_stop = matches
    pairs = {}
    for start in range(len(events)):
        for end in range(start + 1, len(events)):
            is_available = start not in pairs and all(
                end > paired_end for paired_end in pairs.values()
            )
            if (
                is_start[start]
                and is_end[end]
                and is_available
                and not any(is_stop[start + 1 : end + 1])
            ):
                pairs[start] = end
    n = len(events)
    return [
        (n - a, *events[a], n - b, *events[b], (events[b][0] - events[a][0]).days)
        for a, b in pairs.items()
    ]


@pytest.mark.parametrize(
    "spans", [DEFAULT_SPANS, OVERLAPPING_SPANS], ids=["default", "overlapping"]
)
def test_event_spans_match_brute_force_on_random_histories(spark, spans):
    rng = random.Random(1)
    days = ["bad", *(str(date(2020, 2, 25) + timedelta(n)) for n in range(12))]
    histories = [
        [(rng.choice(days), rng.choice(EVENT_CODES)) for _ in range(rng.randrange(40))]
        for _ in range(1500)
    ]
    histories += [
        [
            (rng.choice(days), rng.choice(["FWDX", "CTNF"] * 9 + EVENT_CODES))
            for _ in range(300)
        ]
        for _ in range(5)
    ]
    expected = [
        (index, name, *pair)
        for index, history in enumerate(histories)
        for name, span in spans.items()
        for pair in brute_force_pairs(history, Span(*span))
    ]
    assert len(expected) > 1500
    assert collect_sorted(
        event_spans(
            spark.createDataFrame(enumerate(histories), HISTORIES_SCHEMA), spans
        )
    ) == sorted(expected)


def test_event_table_timing_accepts_custom_date_and_code_columns(spark):
    events_df = spark.createDataFrame(
        [("2020-01-20", "CTNF"), ("2020-01-15", "FWDX"), ("soon", "FWDX")],
        "day string, code string",
    )
    assert collect_sorted(
        event_table_timing(
            spark, "unused", table=events_df, record=None, date="day", code="code"
        )
    ) == [
        (
            "Examiner to Action",
            2,
            date(2020, 1, 15),
            "FWDX",
            1,
            date(2020, 1, 20),
            "CTNF",
            5,
        )
    ]
    with pytest.raises(ValueError, match="unknown columns"):
        event_table_timing(spark, "unused", table=events_df, record=None, code="code")


@pytest.mark.parametrize("chunk_events", [1, 7, 1000])
def test_pair_events_matches_brute_force_for_any_chunk_size(cluster, chunk_events):
    rng = random.Random(2)
    spans = {**DEFAULT_SPANS, **OVERLAPPING_SPANS}
    days = ["bad", *(str(date(2020, 2, 25) + timedelta(n)) for n in range(12))]
    sizes = [300, *(rng.randrange(40) for _ in range(60))]
    histories = [
        [
            (rng.choice(days), rng.choice(["FWDX", "CTNF"] * 4 + EVENT_CODES))
            for _ in range(n)
        ]
        for n in sizes
    ]
    rows = [
        (index, line, *event)
        for index, history in enumerate(histories)
        for line, event in enumerate(history)
    ]
    events_df = cluster.createDataFrame(
        rng.sample(rows, len(rows)), "id int, line int, day string, code string"
    )
    assert collect_sorted(
        pair_events(events_df, "id", "day", "code", spans, ["line"], chunk_events)
    ) == sorted(
        (index, name, *pair)
        for index, history in enumerate(histories)
        for name, span in spans.items()
        for pair in brute_force_pairs(history, Span(*span))
    )


def test_with_timing_handles_missing_and_very_long_histories(spark):
    long_history = (
        [("2020-01-01", "FWDX")] * 50_000
        + [("2020-01-03", "CTNF")] * 49_999
        + [("2020-01-04", "N/=.")]
    )
    histories_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None]), (4, long_history)], HISTORIES_SCHEMA
    )
    empty_summary = (None, None, None, None, 0, False)
    assert collect_sorted(with_timing(histories_df)) == [
        (1, *empty_summary),
        (2, *empty_summary),
        (3, *empty_summary),
        (4, None, None, 2, pytest.approx(2.00002), 50_000, True),
    ]


@pytest.mark.parametrize(
    "pattern",
    [*sorted({p for span in DEFAULT_SPANS.values() for p in span}), "^PG|NF", "^EX.R"],
)
def test_literal_pattern_fast_path_matches_rlike(spark, pattern):
    code = col("x")
    assert all(
        evaluate(
            spark,
            code_matches(code, pattern).eqNullSafe(code.rlike(pattern)),
            EVENT_CODES,
        )
    )
