"""The ``json_records`` data source: streams JSON files of any size, one chunk at a time, into one row per record.

The scanner does not parse JSON. It locates the brackets and commas outside strings and extracts the elements of the
arrays at a given ``depth``. The rest of the file is its *envelope*, where each such array holds only its byte offset::

    {"total": 2, "rows": [{"a": 1}, {"a": 2}]}    has the envelope    {"total": 2, "rows": [21]}

A file is valid if and only if its envelope and all its elements are valid; validation is left to Spark's JSON
functions. At depth 1, a top-level object is treated as a single-element array.

A large file can be split at any comma between two records. To find these commas without a sequential scan, each byte
range is first summarized by its effect on nesting, for both possible start states: inside and outside a string.
"""

import codecs
import json
import re
import sys
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from patentloom.sources.files import ARCHIVE_ENDINGS

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 << 20
RANGE_BYTES = 128 << 20
MAX_RECORD_BYTES = 64 << 20
# Spark's JSON parser rejects deeper nesting.
MAX_DEPTH = 1000
_OPEN_COST_BYTES = 1 << 20

ROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "changed_at": pa.timestamp("us", "UTC"),
        "part": pa.int64(),
        "array_no": pa.int64(),
        "index": pa.int64(),
        "text": pa.binary(),
    }
)
ROW_SCHEMA_DDL = "path string, changed_at timestamp, part bigint, array_no bigint, index bigint, text binary"

_QUOTE, _COMMA, _ARRAY = b'",['
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'",[]{}'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)


class FileSplit(NamedTuple):
    """A file's byte range from ``start`` to ``end``. Split points directly follow a comma in array ``array_no``."""

    path: str
    changed_at: datetime
    start: int = 0
    end: int | None = None
    array_no: int | None = None


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an unescaped Spark-style location to a file system and a path within it."""
    root, path = re.fullmatch(
        r"(?:(\w+:(?://[^/]*)?))?(.*)", location, re.DOTALL
    ).groups()
    file_system, base = fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", root or "file:") + "/"
    )
    return file_system, base.rstrip("/") + path


def list_files(location: str) -> list[fs.FileInfo]:
    """Recursively list the files at a location, skipping non-empty archives and the hidden paths Spark ignores."""
    file_system, root = open_folder(location)
    files = [file_system.get_file_info(root)]
    if not files[0].is_file:
        entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
        files = [
            file
            for file in entries
            if file.is_file
            and not re.search("/[._]", file.path[len(root.rstrip("/")) :])
        ]
    return [
        file
        for file in files
        if not (file.path.endswith(ARCHIVE_ENDINGS) and file.size)
    ]


def is_compressed(path: str) -> bool:
    """Return whether a file is decompressed on read and is therefore not splittable."""
    return path.endswith((".gz", ".bz2", ".zst", ".lz4"))


def _read_chunks(
    file_system: fs.FileSystem, path: str, start: int, end: int | None
) -> Iterator[bytes]:
    with (
        file_system.open_input_stream(path)
        if is_compressed(path)
        else file_system.open_input_file(path)
    ) as stream:
        if start:
            stream.seek(start)
        while chunk := stream.read(
            CHUNK_BYTES if end is None else min(CHUNK_BYTES, end - start)
        ):
            start += len(chunk)
            yield chunk


class _Lexer:
    """Finds the brackets and commas outside strings, carrying state across chunks."""

    def __init__(self, in_string: bool = False, is_escaped: bool = False):
        self.in_string = in_string
        self.is_escaped = is_escaped

    def marks(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
        masked = (
            (b"\\" * self.is_escaped + chunk)
            .replace(b"\\\\", b"__")
            .replace(b'\\"', b"__")
        )
        data = np.frombuffer(masked, np.uint8)[int(self.is_escaped) :]
        positions = np.flatnonzero(_IS_STRUCTURAL_CHAR[data])
        is_quote = data[positions] == _QUOTE
        in_string = np.logical_xor.accumulate(np.append(self.in_string, is_quote))
        self.in_string, self.is_escaped = bool(in_string[-1]), masked.endswith(b"\\")
        positions = positions[~in_string[1:] & ~is_quote]
        return positions, data[positions]


def extract_records(
    chunks: Iterable[bytes], part: FileSplit, depth: int, max_bytes: int
) -> Iterator[tuple]:
    """Yield ``(array_no, index, text)`` for each element, indexed within the split, followed by the split's envelope.

    The envelope row has no ``array_no``. Its text is also ``None`` if the envelope or an element exceeds ``max_bytes``.
    """
    lexer = _Lexer()
    offset = part.start
    envelope = bytearray()
    element = bytearray()
    array_no = part.array_no
    index = 0
    after_comma = True
    current_depth = 0 if array_no is None else depth
    for chunk in chunks:
        positions, tokens = lexer.marks(chunk)
        depths = np.cumsum(np.append(current_depth, _DEPTH_DELTA[tokens]))
        at_target_depth = np.maximum(depths[:-1], depths[1:]) == depth
        cursor, current_depth = 0, depths[-1]
        for position, token in zip(
            positions[at_target_depth].tolist(), tokens[at_target_depth].tolist()
        ):
            if array_no is None:
                if token == _ARRAY:
                    array_no = offset + position
                    index = 0
                    after_comma = False
                    envelope += b"%b[%d" % (chunk[cursor:position], array_no)
                    cursor = position + 1
                continue
            element += chunk[cursor:position]
            if len(element) > max_bytes:
                break
            if token == _COMMA or after_comma or element.strip(b" \t\r\n"):
                yield array_no, index, bytes(element)
            element.clear()
            index = index + 1
            after_comma = True
            cursor = position + (token == _COMMA)
            array_no = array_no if token == _COMMA else None
        (envelope if array_no is None else element).extend(chunk[cursor:])
        offset += len(chunk)
        if max(len(envelope), len(element)) > max_bytes:
            yield None, None, None
            return
    if (
        array_no is not None
        and part.end is None
        and (after_comma or element.strip(b" \t\r\n"))
    ):
        yield array_no, index, bytes(element)
    if part.start == 0:
        envelope = envelope.removeprefix(codecs.BOM_UTF8)
        if depth == 1 and envelope.lstrip().startswith(b"{"):
            yield 0, 0, bytes(envelope)
            envelope = b"[0]"
    yield None, None, bytes(envelope)


def to_record_batches(
    part: FileSplit, rows: Iterable[tuple]
) -> Iterator[pa.RecordBatch]:
    """Group a split's rows into Arrow record batches of roughly ``CHUNK_BYTES``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append((part.path, part.changed_at, part.start, *row))
        batch_bytes += len(row[-1] or b"") + len(part.path) + 64
        if batch_bytes >= CHUNK_BYTES or row[0] is None:
            yield pa.record_batch(list(map(list, zip(*batch))), schema=ROW_SCHEMA)
            batch, batch_bytes = [], 0


class JsonRecordsDataSource(DataSource):
    """Reads JSON records. Once registered, use ``spark.read.format("json_records").option("depth", 2).load(folder)``.

    ``depth`` is 1 for a top-level array, 2 for arrays in the top-level object, and so on. ``cuts`` is a JSON object
    mapping paths to the pairs returned by :func:`find_split_points`, and ``left_out`` is a JSON list of paths to
    exclude. Small files are packed into one partition up to ``range_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "json_records"

    def schema(self) -> str:
        return ROW_SCHEMA_DDL

    def reader(self, schema) -> DataSourceReader:
        return _JsonRecordsReader(dict(self.options))


class _JsonRecordsReader(DataSourceReader):
    def __init__(self, options: dict):
        self.location = options["path"]
        self.depth = int(options.get("depth", 1))
        self.range_bytes = int(options.get("range_bytes", RANGE_BYTES))
        self.max_bytes = int(options.get("max_record_bytes", MAX_RECORD_BYTES))
        self.cuts = json.loads(options.get("cuts", "{}"))
        self.left_out = set(json.loads(options.get("left_out", "[]")))

    def partitions(self) -> list[InputPartition]:
        split_groups, group_bytes = [[]], 0
        for file in (
            file for file in list_files(self.location) if file.path not in self.left_out
        ):
            starts = [(0, None), *self.cuts.pop(file.path, [])]
            for (start, array_no), (end, _) in zip(starts, [*starts[1:], (None, None)]):
                if group_bytes >= self.range_bytes:
                    split_groups.append([])
                    group_bytes = 0
                split_groups[-1].append((file.path, file.mtime, start, end, array_no))
                group_bytes += (end or file.size) - start + _OPEN_COST_BYTES
        return list(map(InputPartition, split_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = open_folder(self.location)
        for split in map(FileSplit._make, partition.value):
            chunks = _read_chunks(file_system, split.path, split.start, split.end)
            yield from to_record_batches(
                split, extract_records(chunks, split, self.depth, self.max_bytes)
            )


class Nesting(NamedTuple):
    """The nesting effect of a JSON segment: it closes ``n_closed`` earlier containers and leaves ``opened`` open.

    In ``opened``, an array is represented by its offset and an object by -1. ``commas[k]`` is the offset of the first
    comma directly inside the enclosing container after ``k`` containers have been closed, or -1 if there is none.
    """

    in_string: bool
    n_closed: int
    opened: list[int]
    commas: list[int]

    def then(self, other: "Nesting") -> "Nesting":
        """Return the combined effect of this segment followed by ``other``."""
        other_commas = other.commas[len(self.opened) :]
        commas = (
            self.commas + other_commas[1:]
            if self.commas[-1] >= 0 or not other_commas
            else self.commas[:-1] + other_commas
        )
        opened = self.opened[: max(len(self.opened) - other.n_closed, 0)] + other.opened
        return Nesting(other.in_string, len(commas) - 1, opened, commas)


def _compute_nesting(lexer: _Lexer, chunk: bytes, offset: int) -> Nesting:
    positions, tokens = lexer.marks(chunk)
    depths = np.cumsum(_DEPTH_DELTA[tokens], dtype=np.int64)
    n_closed = -int(depths.min(initial=0))
    stays_open = (_DEPTH_DELTA[tokens] > 0) & (
        depths == np.minimum.accumulate(depths[::-1])[::-1]
    )
    outer_commas = np.flatnonzero(
        (tokens == _COMMA) & (depths == np.minimum.accumulate(np.minimum(depths, 0)))
    )
    closed_counts, first_indices = np.unique(-depths[outer_commas], return_index=True)
    commas = np.full(n_closed + 1, -1)
    commas[closed_counts] = offset + positions[outer_commas[first_indices]]
    opened = np.where(tokens == _ARRAY, offset + positions, -1)[stays_open]
    return Nesting(lexer.in_string, n_closed, opened.tolist(), commas.tolist())


def scan_range_nesting(
    file_system: fs.FileSystem, path: str, start: int, end: int
) -> list[Nesting | None]:
    """Return a range's nesting when starting outside and inside a string; ``None`` for a case beyond ``MAX_DEPTH``."""
    n_backslashes = 0
    with file_system.open_input_file(path) as file:
        while (
            n_backslashes < start
            and file.read_at(1, start - n_backslashes - 1) == b"\\"
        ):
            n_backslashes += 1
    lexers = [_Lexer(in_string, n_backslashes % 2 == 1) for in_string in (False, True)]
    cases = [Nesting(lexer.in_string, 0, [], [-1]) for lexer in lexers]
    for chunk in _read_chunks(file_system, path, start, end):
        cases = [
            case and case.then(_compute_nesting(lexer, chunk, start))
            for case, lexer in zip(cases, lexers)
        ]
        cases = [
            case if case and max(case.n_closed, len(case.opened)) <= MAX_DEPTH else None
            for case in cases
        ]
        start += len(chunk)
    return cases


def find_split_points(
    range_summaries: Iterable[list], depth: int
) -> list[tuple[int, int]]:
    """Given all of a file's range summaries, return ``(offset, array_no)`` for each range with a record boundary."""
    state = Nesting(False, 0, [], [-1])
    split_points = []
    for cases in range_summaries:
        if cases[state.in_string] is None or state.n_closed:
            break
        segment = Nesting(*cases[state.in_string])
        n_to_close = len(state.opened) - depth
        if (
            0 <= n_to_close <= segment.n_closed
            and min(segment.commas[n_to_close], state.opened[depth - 1]) >= 0
        ):
            split_points.append(
                (segment.commas[n_to_close] + 1, state.opened[depth - 1])
            )
        state = state.then(segment)
    return split_points
