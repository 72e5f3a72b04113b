"""Pair events into spans, given one event per row and an unbounded number of events per record.

Matching follows a FIFO queue: a start is enqueued, an end dequeues the oldest start, and a stop clears the queue by
counting as one end for every event in the record. The number of dequeued starts is the running sum of ends minus the
ends that hit an empty queue, which is derived from a running minimum. Both are computed within chunks of a record,
and only one summary per chunk is carried forward.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    datediff,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from patentloom.functions.columns import holds
from patentloom.functions.parsing import iso_day
from patentloom.functions.timelines import Span, code_matches
from patentloom.operators.ordering import number_rows
from patentloom.session import checkpoint

CHUNK_EVENTS = 1 << 17


def pair_events(
    events: DataFrame,
    record_column: str | None,
    date_column: str,
    code_column: str,
    spans: Mapping[str, Span],
    tiebreakers: Sequence[str] = (),
    chunk_size: int = CHUNK_EVENTS,
) -> DataFrame:
    """Pair each record's start and end events, as ``functions.timelines.span_pairs`` does for a nested history.

    Events are ordered by ``date_column``, ``tiebreakers`` and ``code_column``, with nulls last. Dates may also be
    timestamps or date strings. Rows with a null record or date are dropped, and duplicates are kept. If
    ``record_column`` is None, the whole table is treated as one record.
    """
    if missing := [
        name
        for name in (record_column, date_column, code_column, *tiebreakers)
        if name is not None and name not in events.columns
    ]:
        raise ValueError(f"unknown columns {missing}; the table has {events.columns}")
    if not spans:
        raise ValueError("at least one span is needed")
    event_time = (
        iso_day(date_column)
        if isinstance(events.schema[date_column].dataType, StringType)
        else col(date_column)
    )
    tiebreaker_aliases = {
        f"tie_{index}": name for index, name in enumerate(tiebreakers)
    }
    events = events.select(
        (lit(0) if record_column is None else col(record_column)).alias("record"),
        event_time.alias("moment"),
        *[col(name).alias(alias) for alias, name in tiebreaker_aliases.items()],
        col(code_column).cast("string").alias("code"),
    ).dropna(subset=["record", "moment"])
    sort_order = list(map(asc_nulls_last, ["moment", *tiebreaker_aliases, "code"]))
    numbered = number_rows(
        events, sort_order, "place", within="record", total="n_events"
    )
    keyed_events = checkpoint(
        _assign_start_numbers(_build_span_signals(numbered, spans, chunk_size))
    )

    def select_side(side: str) -> DataFrame:
        columns = [
            f"{column} AS {side}_{column}" for column in ("pos", "date", "event")
        ]
        return keyed_events.selectExpr(
            "record", "span", f"{side}_ticket AS ticket", *columns
        ).filter("ticket IS NOT NULL")

    pairs = (
        select_side("start")
        .join(select_side("end"), ["record", "span", "ticket"])
        .drop("ticket")
    )
    pairs = pairs.withColumn("days", datediff("end_date", "start_date"))
    return (
        pairs.drop("record")
        if record_column is None
        else pairs.withColumnRenamed("record", record_column)
    )


def _build_span_signals(
    numbered: DataFrame, spans: Mapping[str, Span], chunk_size: int
) -> DataFrame:
    """Select each span's events, with the number of starts each enqueues (``brings``) and dequeues (``takes``)."""

    def build_signal(name: str, span: Span) -> Column:
        is_start, is_end, is_stop = (
            lit(False) if pattern is None else holds(code_matches(col("code"), pattern))
            for pattern in span
        )
        n_dequeues = (
            when(is_stop, col("n_events"))
            .otherwise(is_end.cast("long"))
            .cast("decimal(28, 0)")
        )
        fields = {
            "span": lit(name),
            "brings": is_start.cast("long"),
            "takes": n_dequeues,
            "ends": is_end & ~is_stop,
        }
        return struct(*[value.alias(field) for field, value in fields.items()])

    signals = numbered.select(
        "*",
        inline(
            array(*[build_signal(name, Span(*span)) for name, span in spans.items()])
        ),
    )
    return signals.filter("brings > 0 OR takes > 0").withColumn(
        "chunk", expr(f"place div {int(chunk_size)}")
    )


def _assign_start_numbers(signals: DataFrame) -> DataFrame:
    """Assign each start a sequence number (``start_ticket``), and each end the number of its matching start, if any."""
    chunk_keys = ["record", "span", "chunk"]
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_chunks = (
        Window.partitionBy("record", "span")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def add_running_totals(df: DataFrame, window, min_delta_sql: str) -> DataFrame:
        """Add the counts of starts and ends preceding each row, and the running minimum of their difference."""
        sums = {
            name: zeroifnull(F.sum(source).over(window))
            for name, source in (("brought", "brings"), ("taken", "takes"))
        }
        df = df.withColumns(sums).withColumn(
            "dip", expr(f"brought - taken + {min_delta_sql}")
        )
        return df.withColumn("lowest", F.min("dip").over(window))

    local_totals = add_running_totals(signals, preceding_rows, "-takes")
    chunk_summaries = local_totals.groupBy(*chunk_keys).agg(
        F.sum("brings").alias("brings"),
        F.sum("takes").alias("takes"),
        F.min("dip").alias("dip"),
    )
    chunk_offsets = add_running_totals(chunk_summaries, preceding_chunks, "dip")
    chunk_offsets = chunk_offsets.select(
        *chunk_keys, struct("brought", "taken", "lowest").alias("carried")
    )
    queue_state = local_totals.join(chunk_offsets, chunk_keys).selectExpr(
        "*",
        "carried.brought + brought AS arrived",
        "bigint(carried.taken + taken + least(0, carried.lowest, carried.brought - carried.taken + lowest)) AS gone",
    )
    return queue_state.selectExpr(
        "record",
        "span",
        "int(n_events - place + 1) AS pos",
        "date(moment) AS date",
        "code AS event",
        "if(brings > 0, arrived + 1, NULL) AS start_ticket",
        "if(ends AND gone < arrived, gone + 1, NULL) AS end_ticket",
    )
