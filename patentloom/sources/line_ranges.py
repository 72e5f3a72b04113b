"""Read text files by byte range, with support for multiline records.

Whether a range starts inside a record depends on all preceding text, and whether an opening quote is valid depends on
the text after it. The first pass therefore summarizes each split (``piece``) of a file for all four cases. A backward
and then a forward scan over the file's summaries resolves which case applies to each split. The second pass joins the
lines into records. Lines are not shuffled, except for the tail of a record that crosses a split boundary.

Lines are read with Spark's text reader, so every file system and compression codec that Spark supports will work.
"""

import hashlib
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby, islice, product
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.functions.columns import any_of
from patentloom.operators.joins import lookup_join, can_broadcast
from patentloom.session import rebind_to_session, checkpoint_to_parquet, clone_session
from patentloom.sources.files import ARCHIVE_ENDINGS, relative_file_path

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task buffers this much of a range at a time, so even a gzip file, which is a single range, can be any size.
PIECE_BYTES = 32 << 20
# A summary stores a split's leading lines up to this size. The split is read again if more are needed.
HEAD_BYTES = 64 << 10
# Small files are packed into one task until their sizes plus this per-file open cost fill a range. With Spark's 4 MB
# default, each task would get so few files that startup overhead would exceed the read time.
_OPEN_COST_BYTES = 64 << 10
_MIN_RANGE_BYTES = 4 << 20
# Summaries or resolved splits per batch sent from Python to Spark. Summaries with unbounded heads are sent one by one.
_BATCH_ROWS = 128

_CLOSES, _BREAKS, _OPENS, _STAYS_OPEN = 1, 2, 4, 8
_HASH_BASE = 0x9E3779B97F4A7C15

_SPLIT_SUMMARY_SCHEMA = """path string, file_key bigint, file_size bigint, piece bigint, n_lines bigint, n_bytes bigint, hash bigint,
    closes boolean, last_opens boolean, cases array<struct<ends_open: boolean, n_records: bigint, head: binary>>"""
_RESOLVED_SPLIT_SCHEMA = """path string, file_key bigint, piece bigint, fingerprint string, header binary, begins_open boolean,
    ends_open boolean, first_no bigint, n_records bigint, rest binary, lacks_head boolean"""


class LineRules(NamedTuple):
    """Rules for detecting multiline fields. Each rule is a predicate on a line.

    ``opens``       the line, read from the start of a record, ends inside a field, provided the field is closed later
    ``stays_open``  the same, for a line that starts inside a multiline field
    ``closes``      true if the line properly closes a multiline field, false if it rules one out, null if inconclusive

    With ``may_end_open``, a file's trailing newline can be part of a field.
    """

    opens: Callable[[Column], Column]
    stays_open: Callable[[Column], Column]
    closes: Callable[[Column], Column]
    may_end_open: bool = False


class RangedFiles:
    """Reads text files in ranges of ``range_bytes`` (Spark's sizing by default). The constructor runs the first pass.

    ``files`` holds the ``path`` of every non-empty file, its first record as ``header``, and a ``fingerprint`` of its
    lines that is independent of range size and compression. Archives are excluded, as are files whose absolute paths
    are in ``left_out``.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: list[str],
        rules: LineRules,
        range_bytes: int | None = None,
        left_out: Collection[str] = (),
    ):
        self.spark, self.rules = spark, rules
        scan = _scan_in_fixed_ranges(spark, paths, range_bytes)
        self.paths = [
            path for path in scan.inputFiles() if not path.endswith(ARCHIVE_ENDINGS)
        ]
        self._scan = scan.where(
            ~any_of(map(col("_metadata.file_name").endswith, ARCHIVE_ENDINGS))
        )
        if left_out := set(left_out):
            self.paths = [
                path
                for path in self.paths
                if unquote(urlparse(path).path) not in left_out
            ]
            self._scan = self._scan.where(
                ~relative_file_path("/").isin([path[1:] for path in left_out])
            )
        summaries = checkpoint_to_parquet(self._notes(self._scan, HEAD_BYTES))
        self._pieces = checkpoint_to_parquet(
            _resolve_splits(summaries, rules.may_end_open)
        )
        if missing_heads := {
            tuple(row)
            for row in self._pieces.where("lacks_head")
            .select("path", "piece")
            .collect()
        }:
            rescanned = self._notes(
                self._only({path for path, _ in missing_heads}),
                sys.maxsize,
                missing_heads,
            )
            unchanged = summaries.join(
                self._pieces.where("lacks_head"), ["path", "piece"], "left_anti"
            )
            self._pieces = checkpoint_to_parquet(
                _resolve_splits(rescanned.unionByName(unchanged), rules.may_end_open)
            )
        self.files = self._pieces.where("piece = 0").selectExpr(
            "path", "fingerprint", "string(header) AS header"
        )

    def records(self, files: DataFrame) -> DataFrame:
        """Return the non-header records of the given ``files``, each with its file's columns other than ``path``.

        ``record_no`` is 1-based within each file. Records of the same ``piece`` are contiguous within a partition.
        """
        paths = {path for (path,) in files.select("path").collect()}
        splits = self._pieces.select(
            "path", "file_key", "piece", "first_no", "n_records", "rest"
        ).join(files, "path")
        open_splits = self._pieces.where("begins_open OR ends_open").select(
            "file_key", "piece", "begins_open", "ends_open"
        )
        # Safe to collect: at most one entry per split, which is less than Spark's own scheduling metadata.
        boundaries = self.spark.sparkContext.broadcast(
            {row[:2]: row[2:] for row in map(tuple, open_splits.collect())}
        )

        def assemble_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for key, lines in _iter_splits(batches):
                is_open = compute_continuation_flags(
                    lines["marks"].to_numpy(),
                    *boundaries.value.get(key, (False, False)),
                )
                records = _join_lines(
                    lines["line"], np.append(np.flatnonzero(~is_open[:-1]), len(lines))
                )
                columns = [
                    *(np.full(len(records), value) for value in key),
                    np.arange(len(records)),
                    records,
                ]
                yield from pa.table(
                    columns, ["file_key", "piece", "index", "record"]
                ).to_batches(10_000)

        lines = self._lines(
            self._scan if len(paths) == len(self.paths) else self._only(paths)
        )
        records = lines.mapInArrow(
            assemble_records,
            "file_key bigint, piece bigint, index bigint, record binary",
        )
        join_keys = ["file_key", "piece"]
        splits = checkpoint_to_parquet(splits.drop("path"))
        if can_broadcast(splits):
            records = records.join(broadcast(splits), join_keys)
        else:
            records = (
                lookup_join(records, splits, join_keys, "inner")
                .repartition(*join_keys)
                .sortWithinPartitions(*join_keys, "index")
            )
        return records.selectExpr(
            *[f"`{name}`" for name in files.drop("path").columns],
            "piece",
            "first_no + index AS record_no",
            "string(if(index = n_records - 1, concat(record, rest), record)) AS record",
        ).where("record_no > 0")

    def _only(self, paths: set[str]) -> DataFrame:
        return self._scan.where(col("_metadata.file_path").isin(sorted(paths)))

    def _lines(self, scan: DataFrame, *extra_columns: Column) -> DataFrame:
        line, rules = col("value"), self.rules
        flags = coalesce(_BREAKS - rules.closes(line).cast("int"), lit(0))
        flags += _OPENS * rules.opens(line).cast(
            "int"
        ) + _STAYS_OPEN * rules.stays_open(line).cast("int")
        columns = {
            "file_key": xxhash64("_metadata.file_path"),
            "start": col("_metadata.file_block_start"),
            "line": line.cast("binary"),
            "marks": flags.cast("tinyint"),
        }
        return rebind_to_session(
            self.spark,
            scan.select(
                *[column.alias(name) for name, column in columns.items()],
                *extra_columns,
            ),
        )

    def _notes(
        self,
        scan: DataFrame,
        max_head_bytes: int,
        only: set[tuple[str, int]] | None = None,
    ) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(_SPLIT_SUMMARY_SCHEMA))

        def summarize_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = (
                _summarize_split(split_id, lines, max_head_bytes)
                for (_, split_id), lines in _iter_splits(batches)
                if only is None or (lines["path"][0].as_py(), split_id) in only
            )
            return _to_record_batches(
                summaries, schema, _BATCH_ROWS if only is None else 1
            )

        extra_columns = (
            col("_metadata.file_path").alias("path"),
            "_metadata.file_size",
            xxhash64("value").alias("hash"),
        )
        return self._lines(scan, *extra_columns).mapInArrow(
            summarize_splits, _SPLIT_SUMMARY_SCHEMA
        )


def _scan_in_fixed_ranges(
    spark: SparkSession, paths: list[str], range_bytes: int | None
) -> DataFrame:
    """Scan with a fixed range size. Both passes need identical ranges, but Spark sizes them by the available cores."""
    read_session = clone_session(spark, {"spark.sql.files.minPartitionNum": "1"})
    read_session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    scan = read_session.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    if range_bytes is None:
        n_files = len(scan._jdf.inputFiles())
        total_bytes = (
            int(scan._jdf.queryExecution().analyzed().stats().sizeInBytes())
            + _OPEN_COST_BYTES * n_files
        )
        max_range_bytes = (
            read_session._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        range_bytes = min(
            max(total_bytes // spark.sparkContext.defaultParallelism, _MIN_RANGE_BYTES),
            max_range_bytes,
        )
    read_session.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    return scan


def _iter_splits(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.Table]]:
    """Yield ``((file_key, split_id), lines)`` for each split. Split IDs increase within a file."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        current_range, bytes_read = None, 0
        for batch in batches:
            for lines in _slice_by_keys(
                batch, batch["file_key"].to_numpy(), batch["start"].to_numpy()
            ):
                file_key, start = range_key = (
                    lines["file_key"][0].as_py(),
                    lines["start"][0].as_py(),
                )
                sizes = pc.binary_length(lines["line"]).to_numpy().astype(np.int64) + 1
                ends = np.cumsum(sizes) + (
                    bytes_read if range_key == current_range else 0
                )
                current_range, bytes_read, split_ids = (
                    range_key,
                    ends[-1],
                    start + (ends - sizes) // PIECE_BYTES,
                )
                yield from zip(
                    ((file_key, int(split_id)) for split_id in np.unique(split_ids)),
                    _slice_by_keys(lines, split_ids),
                )

    for key, slices in groupby(iter_slices(), lambda item: item[0]):
        yield key, pa.Table.from_batches([lines for _, lines in slices])


def _slice_by_keys(batch: pa.RecordBatch, *keys: np.ndarray) -> list[pa.RecordBatch]:
    offsets = [
        0,
        *np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1,
        len(batch),
    ]
    return [batch[start:end] for start, end in zip(offsets, offsets[1:]) if end > start]


def compute_continuation_flags(
    marks: np.ndarray, begins_open: bool, closes_later: bool
) -> np.ndarray:
    """Return whether each line starts inside a multiline field, plus one flag for the line after the last."""
    close_flags = np.append(
        marks[1:] & (_CLOSES | _BREAKS), _CLOSES if closes_later else _BREAKS
    )
    conclusive_indices = np.flatnonzero(close_flags)
    will_close = np.repeat(
        close_flags[conclusive_indices] == _CLOSES,
        np.diff(conclusive_indices, prepend=-1),
    )
    opens, stays_open = (
        will_close & (marks & flag > 0) for flag in (_OPENS, _STAYS_OPEN)
    )
    # Each line sets, preserves or toggles the state.
    toggled = np.logical_xor.accumulate(opens & ~stays_open)
    last_set_index = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(marks)), -1)
    )
    return np.append(
        begins_open, np.append(opens ^ toggled, begins_open)[last_set_index] ^ toggled
    )


def _join_lines(lines: pa.ChunkedArray, offsets) -> pa.Array:
    record_lines = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), lines.cast(pa.binary()).combine_chunks()
    )
    return pc.binary_join(record_lines, b"\n")


def _summarize_split(piece: int, lines: pa.Table, max_head_bytes: int) -> dict:
    """Summarize a split for each boundary case. ``head`` is the file header or the tail of a record started earlier."""
    flags = lines["marks"].to_numpy()
    n_lines = len(lines)
    byte_offsets = np.append(
        0, np.cumsum(pc.binary_length(lines["line"]).to_numpy() + 1, dtype=np.int64)
    )
    close_flags = flags[flags & (_CLOSES | _BREAKS) > 0]
    powers = np.cumprod(np.full(n_lines, _HASH_BASE, np.uint64))

    def summarize_case(begins_open: bool, closes_later: bool) -> dict:
        is_open = compute_continuation_flags(flags, begins_open, closes_later)
        record_starts = np.flatnonzero(~is_open[:-1])
        end = int(np.append(record_starts[:2], [n_lines] * 2)[int(piece == 0)])
        head = (
            _join_lines(lines["line"][:end], [0, end])[0].as_py()
            if byte_offsets[end] <= max_head_bytes
            else None
        )
        return {
            "ends_open": bool(is_open[-1]),
            "n_records": len(record_starts),
            "head": head,
        }

    return {
        name: lines[name][0].as_py() for name in ("path", "file_key", "file_size")
    } | {
        "piece": piece,
        "n_lines": n_lines,
        "n_bytes": int(byte_offsets[-1]),
        "hash": int(
            (lines["hash"].to_numpy().view(np.uint64) * powers).view(np.int64).sum()
        ),
        "closes": bool(close_flags[0] & _CLOSES) if len(close_flags) else None,
        "last_opens": bool(flags[-1] & _OPENS),
        "cases": [
            summarize_case(*boundaries)
            for boundaries in product([False, True], repeat=2)
        ],
    }


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, size: int = _BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(rows, size)):
        yield from pa.Table.from_pylist(batch, schema).to_batches()


def _resolve_splits(notes: DataFrame, may_end_open: bool) -> DataFrame:
    """Resolve split summaries, streaming them in file and split order to avoid a Python call per small file."""
    schema = to_arrow_schema(StructType.fromDDL(_RESOLVED_SPLIT_SCHEMA))

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_file = groupby(
            (summary for batch in batches for summary in batch.to_pylist()),
            itemgetter("path"),
        )
        return _to_record_batches(
            (
                split
                for _, summaries in by_file
                for split in _resolve_file_splits(list(summaries), may_end_open)
            ),
            schema,
        )

    return (
        notes.repartition("path")
        .sortWithinPartitions("path", "piece")
        .mapInArrow(resolve_partition, _RESOLVED_SPLIT_SCHEMA)
    )


def _resolve_file_splits(splits: list[dict], may_end_open: bool) -> list[dict]:
    """Select the boundary case for each split of a file. ``rest`` is the tail of its last record from later splits."""
    closes_later = False
    for split in reversed(splits):
        split["closes_later"] = closes_later
        closes_later = closes_later if split["closes"] is None else split["closes"]

    header = bytearray()
    is_open = False
    n_records = 0
    n_lines = 0
    lines_hash = 0
    record_buffer = header
    for split in splits:
        case = split["cases"][2 * is_open + split["closes_later"]]
        split.update(
            case,
            begins_open=is_open,
            first_no=n_records,
            rest=bytearray(),
            lacks_head=case["head"] is None,
        )
        record_buffer += b"\n" * is_open + (case["head"] or b"")
        is_open = case["ends_open"]
        n_records = n_records + case["n_records"]
        record_buffer = (
            split["rest"] if case["n_records"] and n_records > 1 else record_buffer
        )
        lines_hash += split["hash"] * pow(_HASH_BASE, n_lines, 1 << 64)
        n_lines += split["n_lines"]

    # The text reader strips the trailing newline and any byte order mark, so infer them from the file size.
    n_bytes = sum(split["n_bytes"] for split in splits)
    if (
        may_end_open
        and splits[-1]["last_opens"]
        and splits[-1]["file_size"] - n_bytes not in (-1, 2)
    ):
        record_buffer += b"\n"
    fingerprint = hashlib.sha256(
        f"{n_lines} {n_bytes} {lines_hash % (1 << 64)}".encode()
    ).hexdigest()[:24]
    return [splits[0] | {"header": header, "fingerprint": fingerprint}, *splits[1:]]
