"""Versioned tables with atomic commits, for results that later runs reuse.

Every write goes to a new subdirectory and becomes visible only once a small commit file references it::

    <table>/_writes/3f2a.../series_code=10/part-00000.parquet
    <table>/_commits/00000001.json

Readers use the latest commit, which also stores the schema so that CSV and JSON preserve their types. Files are never
modified in place or deleted. A table supports one writer at a time and any number of concurrent readers.

External tools should read the directories returned by :meth:`SavedTable.live_folders`. They skip names that start with
an underscore, so they find no data at the table root and cannot accidentally mix stale writes with current ones.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StructType

from patentloom.functions.columns import Names, as_list
from patentloom.operators.joins import anti_join, can_broadcast
from patentloom.session import new_scratch_path, run_concurrently
from patentloom.sources.files import COLUMNAR_FORMATS, locate, read_files, write_files

# When a table exceeds this many writes, the smaller half of them are compacted into one.
MAX_WRITES = 16


def request_hash(request: Mapping) -> str:
    """Return a short hash of the request that is stable across runs and independent of key order."""

    def to_serializable(value):
        return sorted(value) if isinstance(value, set | frozenset) else str(value)

    return hashlib.sha256(
        json.dumps(request, sort_keys=True, default=to_serializable).encode()
    ).hexdigest()[:24]


def _merge_rows(rows: DataFrame, merge: Mapping[str, str]) -> DataFrame:
    if not merge:
        return rows
    aggregates = [expr(aggregate).alias(name) for name, aggregate in merge.items()]
    return (
        rows.groupBy(*rows.drop(*merge).columns).agg(*aggregates).select(*rows.columns)
    )


def _get_superseded(state: dict, write_dir: str) -> list[int]:
    return state.get("superseded", {}).get(write_dir, [])


class SavedTable:
    """A versioned table stored in a directory on any file system that Spark can write to.

    ``file_format`` and ``partition_by`` apply when the table is created or replaced; appends use the existing
    layout. ``merge`` makes it a keyed table: it maps the value columns to SQL aggregates, such as a sum or the
    latest value, and the remaining columns form the key. Appends then act as merge-on-read upserts, whose write
    cost scales with the new rows rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        partition_by: Names = (),
        merge: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._layout = {
            "format": file_format,
            "partition_by": as_list(partition_by),
            "merge": dict(merge or {}),
        }

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._version() > 0

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        state = self._complete_state()
        return self._read(state, list(state["writes"]))

    def schema(self) -> StructType:
        """Return the stored schema, including column metadata."""
        return StructType.fromJson(self._complete_state()["schema"])

    def live_folders(self) -> list[str]:
        """Return the data directories of the latest version: one after an overwrite, plus one per append."""
        state, folders = self._state() or {"writes": {}}, []
        for write_dir in state["writes"]:
            if superseded := {
                f"{state['partition_by'][0]}={value}"
                for value in _get_superseded(state, write_dir)
            }:
                folders += [
                    f"{write_dir}/{name}"
                    for name in self._names_in(write_dir)
                    if "=" in name and name not in superseded
                ]
            else:
                folders.append(write_dir)
        return [f"{self.path}/{name}" for name in folders]

    def partition_columns(self) -> list[str]:
        """Return the table's partition columns."""
        return (self._state() or self._layout)["partition_by"]

    def last_batch(self) -> int:
        """Return the highest committed ``batch_id``, or -1 if there is none."""
        return (self._state() or {}).get("batch_id", -1)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._add({**self._new_state(rows), "version": self._version()}, rows)

    def replace_partitions(self, values: list[int], rows: DataFrame) -> None:
        """Overwrite the partitions whose first partition column is in ``values`` with ``rows``.

        Spark's dynamic partition overwrite works in place, one directory at a time. This uses one atomic commit.
        """
        state = self._complete_state()
        superseded = {
            write_dir: sorted({*_get_superseded(state, write_dir), *values})
            for write_dir in state["writes"]
        }
        self._add({**state, "superseded": superseded}, rows)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows. Streams pass their ``batch_id`` so that replaying a batch after a restart is idempotent."""
        state = self._state() or self._new_state(rows)
        if batch_id is None:
            self._add(state, rows)
        elif batch_id > state["batch_id"]:
            self._add({**state, "batch_id": batch_id}, rows)
        elif batch_id < state["batch_id"]:
            raise RuntimeError(
                f"the table at {self.path} is ahead of its stream, whose progress must have been lost"
            )

    def read_or_build(
        self, build: Callable[[], DataFrame], overwrite: bool = False
    ) -> DataFrame:
        """Read the table, building it first if it has no committed version or ``overwrite`` is set."""
        if overwrite or not self.exists():
            self.replace(build())
        return self.read()

    def unseen(self, rows: DataFrame, key: Names) -> DataFrame:
        """Return the rows whose key is not yet in the table.

        If the batch is small enough to broadcast, the existing keys are scanned but not shuffled, at any table size.
        """
        state = self._state()
        key = as_list(key)
        if state is None:
            return rows
        existing_keys = self._keys(state, key)
        incoming_keys = rows.select(*key)
        if can_broadcast(incoming_keys):
            existing_keys = broadcast(
                existing_keys.join(
                    broadcast(incoming_keys), key, "left_semi"
                ).distinct()
            )
        return rows.join(existing_keys, key, "left_anti").select(*rows.columns)

    def rewrite(self, keys: DataFrame, rows: DataFrame) -> None:
        """Rewrite the table, deleting all rows that match ``keys`` and inserting ``rows``."""
        if self.exists():
            rows = anti_join(self.read(), keys, keys.columns).unionByName(rows)
        self.replace(rows)

    def stale_folders(self) -> list[str]:
        """Return directories of superseded or uncommitted writes. They can be deleted once no job uses the table."""
        write_dirs = {f"_writes/{name}" for name in self._names_in("_writes")}
        return [
            f"{self.path}/{name}"
            for name in sorted(
                write_dirs - set((self._state() or {}).get("writes", {}))
            )
        ]

    def _names_in(self, subfolder: str) -> list[str]:
        statuses = (
            self._file_system.globStatus(self._to_path(f"{self.path}/{subfolder}/*"))
            or []
        )
        return [status.getPath().getName() for status in statuses]

    def _complete_state(self) -> dict:
        if (state := self._state()) is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return state

    def _new_state(self, rows: DataFrame) -> dict:
        return {
            **self._layout,
            "schema": rows.schema.jsonValue(),
            "writes": {},
            "batch_id": -1,
            "version": 0,
        }

    def _read(self, state: dict, writes: list[str]) -> DataFrame:
        paths = [f"{self.path}/{name}" for name in writes]
        schema = StructType.fromJson(state["schema"])
        # Spark's partition discovery requires a single root path, so partitioned writes are read separately.
        scans = paths if state["partition_by"] else [paths]
        dfs = [read_files(self.spark, scan, schema, state["format"]) for scan in scans]
        for i, write_dir in enumerate(writes):
            if superseded := _get_superseded(state, write_dir):
                dfs[i] = dfs[i].filter(~col(state["partition_by"][0]).isin(superseded))
        rows = reduce(DataFrame.union, dfs)
        return rows if len(paths) == 1 else _merge_rows(rows, state["merge"])

    def _keys(self, state: dict, key: list[str]) -> DataFrame:
        """Return the existing keys. Text formats cache them in a Parquet index to avoid parsing a write again."""
        if state["format"] in COLUMNAR_FORMATS:
            return self._read(state, list(state["writes"])).select(*key)

        def load_key_index(write_dir: str) -> DataFrame:
            version = f"{write_dir.rpartition('/')[2]}-{len(_get_superseded(state, write_dir))}"
            index = SavedTable(
                self.spark, f"{self.path}/_keys/{'-'.join(key)}/{version}"
            )
            return index.read_or_build(
                lambda: self._read(state, [write_dir]).select(*key).distinct()
            )

        return reduce(DataFrame.union, map(load_key_index, state["writes"]))

    def _add(self, state: dict, rows: DataFrame) -> None:
        writes = {
            **state["writes"],
            **self._write(state, _merge_rows(rows, state["merge"])),
        }
        if len(writes) > MAX_WRITES:
            to_compact = sorted(writes, key=writes.get)[: MAX_WRITES // 2 + 1]
            compacted = self._write(state, self._read(state, to_compact))
            writes = {
                **{
                    name: size
                    for name, size in writes.items()
                    if name not in to_compact
                },
                **compacted,
            }
        self._commit({**state, "writes": writes, "version": state["version"] + 1})

    def _write(self, state: dict, rows: DataFrame) -> dict[str, int]:
        """Write ``rows`` to a new subdirectory and return its relative path mapped to its size in bytes."""
        expected_schema = StructType.fromJson(state["schema"]).simpleString()
        actual_schema = rows.schema.simpleString()
        if expected_schema != actual_schema:
            raise ValueError(
                f"the table at {self.path} holds {expected_schema}, not {actual_schema}"
            )
        name = f"_writes/{uuid.uuid4().hex}"
        write_files(rows, f"{self.path}/{name}", state["format"], state["partition_by"])
        return {
            name: self._file_system.getContentSummary(
                self._to_path(f"{self.path}/{name}")
            ).getLength()
        }

    def _commit(self, state: dict) -> None:
        temp_path = self._to_path(f"{self.path}/_commits/{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(state).encode())
        finally:
            stream.close()
        commit_path = self._commit_path(state["version"])
        if self._file_system.exists(commit_path) or not self._file_system.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(
                f"another job changed the table at {self.path} in the meantime"
            )

    def _version(self) -> int:
        """Return the latest commit version. Versions are contiguous, so an exponential search avoids listing them."""

        def is_missing(version: int) -> bool:
            return not self._file_system.exists(self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _state(self) -> dict | None:
        version = self._version()
        if version == 0:
            return None
        stream = self._file_system.open(self._commit_path(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _commit_path(self, version: int):
        return self._to_path(f"{self.path}/_commits/{version:08d}.json")

    @cached_property
    def _to_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return locate(self.spark, self.path)[0]


class OutputFolder:
    """A job's output directory, together with whether existing tables in it are reused or overwritten.

    Without a path, the job gets a new directory under ``spark.checkpoint.dir`` and always starts from scratch. A
    directory is only valid for one set of input tables: set ``overwrite`` when they change.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, overwrite: bool = False
    ):
        self.spark = spark
        self.path = new_scratch_path(spark) if path is None else str(path).rstrip("/")
        self.overwrite = overwrite

    def for_request(self, name: str, **request) -> "OutputFolder":
        """Return a subdirectory keyed by the request hash, so results are never reused for different parameters."""
        return OutputFolder(
            self.spark, f"{self.path}/{name}/{request_hash(request)}", self.overwrite
        )

    def table(
        self,
        name: str,
        file_format: str = "parquet",
        partition_by: Names = (),
        merge=None,
    ) -> SavedTable:
        """Return a handle to the named table, which need not exist yet."""
        return SavedTable(
            self.spark, f"{self.path}/{name}", file_format, partition_by, merge
        )

    def keep(
        self,
        name: str,
        build: Callable[[], DataFrame],
        file_format: str = "parquet",
        partition_by: Names = (),
    ) -> DataFrame:
        """Read the named table from the output directory, building and saving it first if needed."""
        return self.table(name, file_format, partition_by).read_or_build(
            build, self.overwrite
        )

    def keep_apart(
        self,
        filters: Mapping[str, Column],
        build: Callable[[], DataFrame],
        file_format: str = "parquet",
    ) -> DataFrame:
        """Like :meth:`keep`, but save one table per filter condition and return their union.

        ``build`` runs once for all missing tables, so its result should be checkpointed.
        """
        tables = {name: self.table(name, file_format) for name in filters}
        if missing := [
            name
            for name, table in tables.items()
            if self.overwrite or not table.exists()
        ]:
            df = build()
            run_concurrently(
                self.spark,
                *[
                    partial(tables[name].replace, df.filter(filters[name]))
                    for name in missing
                ],
            )
        return reduce(DataFrame.union, (table.read() for table in tables.values()))
