"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Follows the column-wise algorithm of Bauer, Cox, Rosone and Sciortino (2012). Step ``j`` inserts every string's suffix
of length ``j``, adding one symbol per string to the BWT. Each step reads the previous BWT from one file and writes the
next to another using only sequential I/O, keeping just one chunk and a few numbers per string in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from patentloom.llm.buffers import lengths_to_offsets

CHUNK_ROWS = 1 << 17


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol of each suffix in sorted order, and its LCP with the suffix in the previous row.

    The first rows are the strings' empty suffixes. ``marker`` is the sentinel that precedes a whole string.
    """

    symbols: np.ndarray
    prefixes: np.ndarray
    marker: int


class _Insertions(NamedTuple):
    """Suffixes to insert, sorted by row, with their LCPs with the rows above and below."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_bwt(
    strings: np.ndarray,
    lengths: np.ndarray,
    temp_uri: str,
    chunk_rows: int = CHUNK_ROWS,
) -> BurrowsWheelerTransform:
    """Build the BWT of a byte matrix with one string per row, spilling to a new subdirectory of ``temp_uri``."""
    marker = int(strings.max(initial=0)) + 1
    record_dtype = np.dtype(
        [
            ("symbol", np.min_scalar_type(marker)),
            ("prefix", np.min_scalar_type(strings.shape[1])),
        ]
    )
    zeros = np.zeros(len(strings), np.int64)
    insertions = _Insertions(
        np.arange(len(strings)), np.arange(len(strings)), zeros, zeros
    )
    n_rows = 0
    n_steps = int(lengths.max(initial=0)) + 1
    with _task_attempt_dir(temp_uri) as (filesystem, path):
        filesystem.open_output_stream(f"{path}/0").close()
        for step in range(n_steps):
            column = lengths[insertions.strings].astype(np.int64) - step - 1
            symbols = np.where(
                column < 0,
                marker,
                strings[insertions.strings, column].astype(record_dtype["symbol"]),
            )
            n_rows += len(insertions.rows)
            scanner = _InsertionScanner(insertions, symbols, marker)
            with (
                filesystem.open_input_stream(f"{path}/{step}") as source,
                filesystem.open_output_stream(f"{path}/{step + 1}") as sink,
            ):
                for start in range(0, n_rows, chunk_rows):
                    chunk = _merge_chunk(
                        source,
                        record_dtype,
                        insertions,
                        symbols,
                        start,
                        min(start + chunk_rows, n_rows),
                    )
                    sink.write(chunk.view(np.uint8))
                    scanner.read(chunk, start)
            filesystem.delete_file(f"{path}/{step}")
            insertions = scanner.next_insertions(len(strings))
        with filesystem.open_input_stream(f"{path}/{n_steps}") as source:
            records = np.frombuffer(source.read(), record_dtype)
    return BurrowsWheelerTransform(records["symbol"], records["prefix"], marker)


def inverse_suffix_array(
    bwt: BurrowsWheelerTransform, lengths: np.ndarray, n_starts: int
) -> np.ndarray:
    """Return the BWT rows of each string's suffixes starting at positions 0 to ``n_starts - 1``.

    Positions past the end of a string map to the row of its empty suffix.
    """
    n_strings, n_rows = len(lengths), len(bwt.symbols)
    lf_map = np.empty(n_rows, np.min_scalar_type(n_rows + n_strings))
    lf_map[np.argsort(bwt.symbols, kind="stable")] = np.arange(
        n_strings, n_strings + n_rows, dtype=lf_map.dtype
    )
    suffix_rows = np.repeat(
        np.arange(n_strings, dtype=lf_map.dtype)[:, None], n_starts, axis=1
    )
    string_ids = np.arange(n_strings)
    rows = np.arange(n_strings)
    starts = lengths.astype(np.int64)
    while len(string_ids):
        is_active = starts > 0
        string_ids = string_ids[is_active]
        rows = lf_map[rows[is_active]]
        starts = starts[is_active] - 1
        in_range = starts < n_starts
        suffix_rows[string_ids[in_range], starts[in_range]] = rows[in_range]
    return suffix_rows


@contextmanager
def _task_attempt_dir(parent: str) -> Iterator[tuple[fs.FileSystem, str]]:
    """Create a temporary directory for one task attempt, so that a retry never sees partially written files."""
    filesystem, path = fs.FileSystem.from_uri(parent.replace("s3a://", "s3://", 1))
    path = f"{path}/patentloom-{uuid.uuid4().hex}"
    filesystem.create_dir(path)
    try:
        yield filesystem, path
    finally:
        filesystem.delete_dir(path)


def _merge_chunk(
    source,
    record_dtype: np.dtype,
    insertions: _Insertions,
    symbols: np.ndarray,
    start: int,
    end: int,
) -> np.ndarray:
    """Build rows ``[start, end)`` of the next BWT by merging the new suffixes with existing rows from ``source``."""
    below_lo, insert_lo, below_hi, insert_hi = np.searchsorted(
        insertions.rows, [start - 1, start, end - 1, end]
    )
    positions = insertions.rows[insert_lo:insert_hi] - start
    is_existing = np.ones(end - start, bool)
    is_existing[positions] = False
    chunk = np.empty(end - start, record_dtype)
    raw_dtype = f"V{record_dtype.itemsize}"
    chunk.view(raw_dtype)[is_existing] = np.frombuffer(
        source.read((len(chunk) - len(positions)) * record_dtype.itemsize), raw_dtype
    )
    chunk["symbol"][positions] = symbols[insert_lo:insert_hi]
    chunk["prefix"][positions] = insertions.above[insert_lo:insert_hi]
    chunk["prefix"][insertions.rows[below_lo:below_hi] + 1 - start] = insertions.below[
        below_lo:below_hi
    ]
    return chunk


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range. For ranges in ascending order, the cost is linear in their lengths."""
    bounds = np.stack((starts, ends), axis=1)[::-1].ravel()
    return np.minimum.reduceat(values, bounds)[::2][::-1].astype(np.int64)


class _InsertionScanner:
    """Computes the insertion rows and LCPs of the next step's suffixes in a single pass over the BWT.

    The rank of a suffix extended by symbol ``c`` is the number of occurrences of ``c`` above its row. Its LCP with
    each new neighbour is one plus the minimum LCP between its row and the nearest ``c`` above or below.
    """

    # Sentinel minimum for a missing neighbour: adding one gives an LCP of zero.
    NONE = -1

    def __init__(self, insertions: _Insertions, symbols: np.ndarray, marker: int):
        self.new = insertions
        self.symbols = symbols
        self.marker = marker
        self.ranks = np.empty(len(symbols), np.int64)
        self.above = np.empty(len(symbols), np.int64)
        self.below = np.full(len(symbols), self.NONE)
        # Per symbol: running count, minimum LCP since its last occurrence, and the insertion there, if any.
        self.counts = np.zeros(marker + 1, np.int64)
        self.since = np.full(marker + 1, self.NONE)
        self.waiting = np.full(marker + 1, self.NONE)

    def read(self, chunk: np.ndarray, start: int) -> None:
        size = len(chunk)
        max_lcp = np.iinfo(chunk.dtype["prefix"]).max
        symbols = np.ascontiguousarray(chunk["symbol"])
        lcps = np.append(chunk["prefix"], np.full(2, max_lcp, chunk.dtype["prefix"]))
        order = np.argsort(symbols, kind="stable")
        counts = np.bincount(symbols, minlength=self.marker + 1)
        offsets = lengths_to_offsets(counts)

        present = np.flatnonzero(counts)
        first_rows = order[offsets[present]]
        last_rows = order[offsets[present + 1] - 1]
        min_to_first = self.since.copy()
        min_to_first[present] = np.minimum(
            self.since[present], _range_minima(lcps, 0 * first_rows, first_rows + 1)
        )
        resolved = present[self.waiting[present] != self.NONE]
        self.below[self.waiting[resolved]] = min_to_first[resolved]
        self.waiting[present] = self.NONE
        self.since = np.minimum(self.since, lcps.min())
        self.since[present] = _range_minima(
            lcps, last_rows + 1, np.full_like(last_rows, size + 1)
        )

        in_chunk = slice(*np.searchsorted(self.new.rows, [start, start + size]))
        positions = self.new.rows[in_chunk] - start
        new_symbols = self.symbols[in_chunk].astype(np.int64)
        inverse_order = np.empty(size, np.int32)
        inverse_order[order] = np.arange(size, dtype=np.int32)
        sorted_pos = inverse_order[positions]
        rank = sorted_pos - offsets[new_symbols]
        is_first = rank == 0
        is_last = rank == counts[new_symbols] - 1
        min_above = _range_minima(
            lcps,
            np.where(is_first, positions, order[sorted_pos - 1] + 1),
            positions + 1,
        )
        min_below = _range_minima(
            lcps,
            positions + 1,
            np.where(is_last, positions + 1, order[(sorted_pos + 1) % size]) + 1,
        )
        self.ranks[in_chunk] = self.counts[new_symbols] + rank
        self.above[in_chunk] = np.where(is_first, min_to_first[new_symbols], min_above)
        self.below[in_chunk] = np.where(is_last, self.NONE, min_below)
        self.waiting[new_symbols[is_last]] = np.flatnonzero(is_last) + in_chunk.start
        self.counts += counts

    def next_insertions(self, n_strings: int) -> _Insertions:
        active = np.argsort(self.symbols, kind="stable")[
            : np.count_nonzero(self.symbols != self.marker)
        ]
        rows = (
            n_strings
            + lengths_to_offsets(self.counts)[self.symbols[active]]
            + self.ranks[active]
        )
        return _Insertions(
            self.new.strings[active],
            rows,
            self.above[active] + 1,
            self.below[active] + 1,
        )
