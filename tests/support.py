"""Shared test helpers."""

import itertools
import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from patentloom.catalog import build_sql
from patentloom.operators.joins import BROADCAST_LIMIT_SETTING
from patentloom.sources.schemas import TABLE_SCHEMAS
from patentloom.sources.store import SavedTable

# Disable broadcast joins and partition coalescing so that small tables are planned like large ones.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def sample_dir(scale: str) -> Path:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(sample_dir(scale) / f"{name}.parquet")


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts for :func:`write_tables` from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row)) for row in rows]


def write_tables(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet. Unspecified tables are empty and missing fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        schema = pq.read_schema(sample_dir("sf0.001") / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_table.get(name, [])), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_texts(
    folder: Path, texts: Mapping[str, str], changed: int = 1_600_000_000
) -> str:
    """Write text files under ``folder`` and set their modification time to ``changed`` (epoch seconds)."""
    for name, text in texts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
        os.utime(folder / name, (changed, changed))
    return str(folder)


def run_sql(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(query))


def run_reference_sql(data_dir, name: str) -> pa.Table:
    """Run the named reference query from the package's SQL files."""
    return run_sql(data_dir, build_sql(name))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            repr(value)
            for value, field in zip(row, table.schema)
            if not pa.types.is_floating(field.type)
        ]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match within floating-point tolerance, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row!r}, expected {expected_row!r}"
    assert actual.num_rows == expected.num_rows


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` for each of ``values``, supplied as column ``x``."""
    df = spark.createDataFrame(
        [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def list_files_recursive(folder) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def find_saved_table(spark: SparkSession, folder, name: str) -> SavedTable:
    """Search ``folder`` recursively for the named saved table. Exactly one must exist."""
    (commits_dir,) = Path(folder).rglob(f"{name}/_commits")
    return SavedTable(spark, str(commits_dir.parent))


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(table_name: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between write and commit of the named table, once ``after`` of its commits have succeeded."""
    original_commit = SavedTable._commit
    commit_counter = itertools.count()

    def commit_or_fail(table: SavedTable, state: dict) -> None:
        if table.path.endswith(f"/{table_name}") and next(commit_counter) >= after:
            raise SimulatedJobFailure("stopped on purpose")
        original_commit(table, state)

    with mock.patch.object(SavedTable, "_commit", commit_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
