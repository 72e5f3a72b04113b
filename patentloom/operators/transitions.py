"""State transitions over time, such as an inventor's changes of location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, struct

from patentloom.operators.ordering import number_rows

CHUNK_ROWS = 20_000


def find_state_changes(
    events: DataFrame,
    entity_key: str,
    state_column: str,
    order_by: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return the distinct events whose ``state_column`` differs from that of the same entity's previous event.

    ``previous`` is a struct of all columns of the previous event, and ``visit_no`` is the global row number.
    Partitioning a window by entity would send all rows of a hot key to one task. To avoid that skew, events are
    numbered in one distributed sort and compared in fixed-size chunks, each overlapping the previous one by a row.
    """
    numbered = number_rows(
        events.distinct(), [entity_key, *order_by, state_column], "visit_no"
    )
    chunk_ids = f"array_distinct(array((visit_no - 1) div {int(chunk_rows)}, visit_no div {int(chunk_rows)}))"
    previous = lag(struct(*events.columns)).over(
        Window.partitionBy("_chunk").orderBy("visit_no")
    )
    return (
        numbered.selectExpr("*", f"explode({chunk_ids}) AS _chunk")
        .withColumn("previous", previous)
        .filter(
            f"previous.`{entity_key}` = `{entity_key}` AND previous.`{state_column}` != `{state_column}`"
        )
        .drop("_chunk")
    )
