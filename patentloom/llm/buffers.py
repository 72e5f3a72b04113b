"""NumPy views of Arrow columns for vectorized processing of text batches.

A batch is a flat array of values plus ``offsets``: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_to_rows(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the row containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, packing the indices into the keys for speed if they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays of unsigned integers element-wise into 64-bit hashes."""
    hashes = np.uint64(0x243F6A8885A308D3)
    for part in parts:
        hashes = (hashes ^ part) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def column_to_buffers(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (as ``dtype``) and offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def buffers_to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column; the inverse of :func:`column_to_buffers`. Each row of a matrix counts as one value."""
    bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * bytes_per_value),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a column into slices of whole texts. A slice may exceed ``max_bytes`` by less than its last text's size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(byte_offsets // max_bytes).tolist())
    )


class TokenizedBatch(NamedTuple):
    """The words of a text batch, as ``ids`` into a ``vocabulary`` and start/end positions in the batch's values."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def normalize_bytes(data: np.ndarray, separators: bytes) -> np.ndarray:
    """Lowercase ASCII letters and replace each separator with a space."""
    table = (
        bytes(range(256))
        .translate(bytes.maketrans(separators, b" " * len(separators)))
        .lower()
    )
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(values: np.ndarray, offsets: np.ndarray) -> TokenizedBatch:
    """Tokenize texts on spaces. The values may be bytes or code points."""
    in_word = values != SPACE
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    words = buffers_to_binary_column(
        values[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedBatch(
        words.indices.to_numpy(),
        words.dictionary,
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort spans over a batch's values and merge overlapping or adjacent spans within each row."""
    order = stable_argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = run_start_mask(positions_to_rows(offsets, starts))
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def build_span_column(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, **fields: pa.Array
) -> pa.Array:
    """Convert sorted spans over a batch's values into one list per row, with row-relative positions."""
    row_starts = offsets[positions_to_rows(offsets, starts)]
    columns = {
        "start": pa.array(starts - row_starts, pa.int32()),
        "end": pa.array(ends - row_starts, pa.int32()),
        **fields,
    }
    spans = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, offsets), pa.int32()), spans
    )
