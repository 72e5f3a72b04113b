"""Suffix-array deduplication: remove substrings from each document that also occur in an earlier document.

A corpus-wide suffix array does not fit on one machine, so texts are first split into *chunks* such that identical
*windows* (substrings of the minimum match length) land in the same bucket. A window's *anchor* (minimizer) is its
substring with the lowest hash. A chunk is a run of windows with the same anchor, which determines its bucket. Each
bucket builds the Burrows-Wheeler transform and LCP array of its distinct chunks, where identical windows are adjacent.

Chunks with a unique anchor cannot contain duplicates and are not shuffled. Identical chunks are shuffled once per
shard. To avoid bucket skew, the windows of a hot (very frequent) anchor are partitioned individually by their own hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from patentloom.llm.buffers import (
    buffers_to_binary_column,
    column_to_buffers,
    merge_spans,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    positions_to_rows,
    run_offsets,
    build_span_column,
    stable_argsort,
    run_start_mask,
)
from patentloom.llm.census import (
    SHARD_BYTES,
    count_features,
    shard_documents,
    cogroup_shards,
    repartition_by_shard,
    get_log_counts,
    build_messages,
    hashes_to_slots,
)
from patentloom.llm.collection_bwt import build_bwt, inverse_suffix_array
from patentloom.llm.frames import SPANS_TYPE
from patentloom.session import get_checkpoint_dir
from patentloom.sources.files import locate

_MAX_DOC_ID = np.iinfo(np.int64).max
# Batch sizes for hashing windows and for copying or transforming chunks, respectively.
_STRETCH = 1 << 17
_BLOCK = 1 << 15

_CHUNKS_SCHEMA = "shard int, bucket int, anchors binary, pieces binary, owners binary"
_REMOVALS_SCHEMA = "shard int, bucket int, cuts binary"
_RESULT_SCHEMA = f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = SHARD_BYTES,
    crowd_size: int = 1 << 15,
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also occurs in a document with a smaller ID.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans, and the ``kept`` bytes,
    which may start or end mid-character. Text is compared as UTF-8, null text is treated as empty, and matching uses
    the original input. Duplicates within a document or between rows with the same ID are retained. IDs must be
    integers, and null IDs sort last. Other columns are ignored, and empty input produces an empty result.

    Each task holds about ``shard_bytes`` of text at a time, or more for a longer document, since documents never span
    shards. Anchors that occur more than ``crowd_size`` times are treated as hot keys. Neither affects the result.
    """
    if not 8 <= min_bytes <= 200:
        raise ValueError("min_bytes must be from 8 to 200")
    shards, n_shards = shard_documents(docs, shard_bytes)
    cutter = _Chunker(min_bytes, max(8, min_bytes - 22), n_shards, crowd_size)
    checkpoint_uri = (
        locate(docs.sparkSession, get_checkpoint_dir(docs.sparkSession))[1]
        .toUri()
        .toASCIIString()
    )

    def extract_anchor_hashes(shard: pa.Table) -> np.ndarray:
        _, data, offsets = _read_shard(shard)
        return cutter.runs(data, offsets)[2]

    anchor_counts = count_features(shards, n_shards, extract_anchor_hashes)
    chunks = repartition_by_shard(
        cogroup_shards(
            shards,
            n_shards,
            anchor_counts,
            partial(_route_chunks, cutter),
            _CHUNKS_SCHEMA,
        ),
        "bucket",
        n_shards,
    )
    removals = chunks.groupBy("bucket").applyInArrow(
        lambda bucket: _find_duplicate_spans(cutter, bucket, checkpoint_uri),
        _REMOVALS_SCHEMA,
    )
    messages = anchor_counts.unionByName(removals, allowMissingColumns=True)
    return cogroup_shards(
        shards,
        n_shards,
        messages,
        partial(_remove_duplicate_spans, cutter),
        _RESULT_SCHEMA,
    )


def _read_shard(shard: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return a shard's document IDs, text bytes and offsets in a deterministic order."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return shard["doc_id"], *column_to_buffers(shard["text"])


def _factorize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode byte matrix rows in order of appearance. Return each row's code and each code's first index."""
    codes = (
        buffers_to_binary_column(matrix, np.arange(len(matrix) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return codes, np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))


class _CandidateChunks(NamedTuple):
    """The chunks in a shard that may contain duplicates.

    ``sent`` holds the first index of each distinct chunk, sorted by bucket. ``kinds`` maps each chunk to its position
    in ``sent``.
    """

    starts: np.ndarray
    lengths: np.ndarray
    slots: np.ndarray
    kinds: np.ndarray
    sent: np.ndarray


@dataclass(frozen=True)
class _Chunker:
    """Splits a shard's texts into content-defined chunks."""

    window: int
    anchor: int
    n_shards: int
    crowd_size: int

    @property
    def max_windows(self) -> int:
        return self.window - self.anchor + 1

    @property
    def max_length(self) -> int:
        return 2 * self.window - self.anchor

    def runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor hash of each run of windows that share an anchor."""
        sizes = np.diff(offsets)
        n_windows = np.maximum(sizes - self.window + 1, 0)
        is_valid_start = np.repeat(
            np.tile([True, False], len(sizes)),
            np.stack((n_windows, sizes - n_windows), axis=1).ravel(),
        )
        results = [
            (np.zeros(0, np.int32), np.zeros(0, np.uint8), np.zeros(0, np.uint64))
        ]
        for start in range(0, len(data) - self.window + 1, _STRETCH):
            batch = data[start : start + _STRETCH + self.window - 1]
            anchors = self._anchor_positions(batch)
            anchors[~is_valid_start[start : start + len(anchors)]] = -1
            runs = run_offsets(anchors)
            is_valid_run = anchors[runs[:-1]] >= 0
            run_starts = runs[:-1][is_valid_run]
            hashes = _hash_strings(batch, anchors[run_starts], self.anchor)
            results.append(
                (
                    (run_starts + start).astype(np.int32),
                    np.diff(runs)[is_valid_run].astype(np.uint8),
                    hashes,
                )
            )
        return tuple(map(np.concatenate, zip(*results)))

    def pieces(
        self, data: np.ndarray, offsets: np.ndarray, answers: pa.Table
    ) -> _CandidateChunks:
        """Return the chunks whose anchor occurs more than once in the corpus, using the counts in ``answers``."""
        starts, n_windows, hashes = self.runs(data, offsets)
        log_counts = get_log_counts(hashes, answers, self.n_shards)
        is_hot = log_counts >= max(self.crowd_size.bit_length(), 1)
        n_chunks = np.where(is_hot, n_windows, log_counts > 0)
        lengths = np.repeat(
            np.where(is_hot, 1, n_windows) + (self.window - 1), n_chunks
        )
        starts = concat_ranges(starts, n_chunks)
        hashes = np.repeat(hashes, n_chunks)
        is_hot = np.repeat(is_hot, n_chunks)
        if len(starts) == 0:
            return _CandidateChunks(starts, lengths, starts, starts, starts)
        hashes[is_hot] = _hash_strings(data, starts[is_hot], self.window)
        slots = hashes_to_slots(hashes, self.n_shards)

        # Deduplicate within each block first to avoid materializing every chunk of a highly repetitive text at once.
        windows = self.windows(data)
        block_codes = []
        first_indices = []
        code_offset = 0
        for offset in range(0, len(starts), _BLOCK):
            codes, unique_rows = _factorize_rows(
                self.spell(
                    windows,
                    starts[offset : offset + _BLOCK],
                    lengths[offset : offset + _BLOCK],
                )
            )
            block_codes.append(codes + code_offset)
            first_indices.append(unique_rows + offset)
            code_offset += len(unique_rows)
        first_indices = np.concatenate(first_indices)
        codes, unique_rows = _factorize_rows(
            self.spell(windows, starts[first_indices], lengths[first_indices])
        )
        order = stable_argsort(slots[first_indices[unique_rows]] >> 32)
        return _CandidateChunks(
            starts,
            lengths,
            slots,
            stable_argsort(order)[codes][np.concatenate(block_codes)],
            first_indices[unique_rows][order],
        )

    def windows(self, data: np.ndarray) -> np.ndarray:
        """Return a zero-padded sliding window view with ``max_length + 1`` bytes for each position."""
        return sliding_window_view(
            np.append(data, np.zeros(self.max_length + 1, np.uint8)),
            self.max_length + 1,
        )

    def spell(
        self, windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Materialize each chunk as a zero-padded row of bytes, with its length in the last column."""
        matrix = windows[starts]
        matrix *= np.arange(self.max_length + 1, dtype=np.uint8) < lengths[:, None]
        matrix[:, -1] = lengths
        return matrix

    def _anchor_positions(self, batch: np.ndarray) -> np.ndarray:
        """Return the start position of each window's lowest-hash substring, choosing the leftmost on ties."""
        keys = batch.astype(np.uint32)
        for step in _doubling_steps(self.anchor):
            keys = keys[:-step] * np.uint32(0x9E3779B1 + 0x10002 * step) + keys[step:]
        keys ^= keys >> 15
        keys *= np.uint32(0x85EBCA6B)
        # The low bits of each key store its offset within the window, which also breaks ties.
        keys &= ~np.uint32(31)
        for step in _doubling_steps(self.max_windows):
            keys = np.minimum(keys[:-step], keys[step:] + np.uint32(step))
        return (keys & 31).view(np.int32) + np.arange(len(keys), dtype=np.int32)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from one element to ``width`` by repeated doubling."""
    covered = 1
    while covered < width:
        yield (step := min(covered, width - covered))
        covered += step


def _hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    starts = starts.astype(np.int64)
    return combine_hashes(
        uint64_view[starts + offset]
        for offset in [*range(0, length - 8, 8), length - 8]
    )


def _route_chunks(cutter: _Chunker, shard: pa.Table, answers: pa.Table) -> pa.Table:
    """Route each distinct chunk to its bucket, along with the shard's minimum document ID for that chunk."""
    doc_ids, data, offsets = _read_shard(shard)
    chunks = cutter.pieces(data, offsets, answers)
    starts = chunks.starts[chunks.sent]
    slots = chunks.slots[chunks.sent]
    bucket_offsets = run_offsets(slots >> 32)
    chunk_doc_ids = doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
        positions_to_rows(offsets, starts)
    ]
    shard_id = shard["shard"][0].as_py()
    buckets = slots[bucket_offsets[:-1]] >> 32
    messages = build_messages(
        shard_id,
        buckets,
        bucket_offsets,
        anchors=slots.astype(np.uint32),
        owners=chunk_doc_ids,
    )
    # Compress with zstd: chunks are the largest shuffle, and Spark's default codec does poorly on short text fragments.
    matrix = cutter.spell(cutter.windows(data), starts, chunks.lengths[chunks.sent])
    compressed = map(
        zstandard.ZstdCompressor(level=1).compress,
        (matrix[start:end] for start, end in pairwise(bucket_offsets)),
    )
    return messages.append_column("pieces", pa.array(compressed, pa.binary()))


def _find_duplicate_spans(
    cutter: _Chunker, bucket: pa.Table, checkpoint_uri: str
) -> pa.Table:
    """For each chunk in a bucket, return the span covered by windows that also occur in earlier documents."""
    doc_ids, offsets = column_to_buffers(bucket["owners"], np.int64)
    decompressed = b"".join(
        map(zstandard.ZstdDecompressor().decompress, bucket["pieces"].to_pylist())
    )
    matrix = np.frombuffer(decompressed, np.uint8).reshape(len(doc_ids), -1)
    codes, first_indices = _factorize_rows(matrix)
    chunk_min_ids = np.full(len(first_indices), _MAX_DOC_ID)
    np.minimum.at(chunk_min_ids, codes, doc_ids)
    has_window = (
        np.arange(cutter.max_windows) + cutter.window <= matrix[first_indices, -1:]
    )
    window_min_ids = np.where(has_window, chunk_min_ids[:, None], _MAX_DOC_ID)
    for block in _blocks_by_anchor(
        column_to_buffers(bucket["anchors"], np.uint32)[0][first_indices]
    ):
        window_min_ids[block] = _min_doc_ids_per_window(
            cutter, matrix[first_indices[block]], window_min_ids[block], checkpoint_uri
        )
    is_duplicate = window_min_ids[codes] < doc_ids[:, None]
    # All windows in a chunk overlap, so the duplicate windows form a single span.
    starts = is_duplicate.argmax(axis=1)
    ends = cutter.max_length - is_duplicate[:, ::-1].argmax(axis=1)
    spans = np.stack((starts, ends * is_duplicate.any(axis=1)), axis=1).astype(np.uint8)
    return build_messages(bucket["shard"], bucket["bucket"], offsets, cuts=spans)


def _blocks_by_anchor(anchors: np.ndarray) -> list[np.ndarray]:
    """Group the indices of chunks with a non-unique anchor into blocks, never splitting an anchor across blocks."""
    order = stable_argsort(anchors)
    sizes = np.diff(run_offsets(anchors[order]))
    order = order[np.repeat(sizes > 1, sizes)]
    offsets = lengths_to_offsets(sizes[sizes > 1])[:-1]
    return np.split(order, offsets[run_start_mask(offsets // _BLOCK)])[1:]


def _min_doc_ids_per_window(
    cutter: _Chunker, chunks: np.ndarray, doc_ids: np.ndarray, checkpoint_uri: str
) -> np.ndarray:
    """For each window in ``chunks``, return the minimum of ``doc_ids`` across all identical windows."""
    bwt = build_bwt(chunks[:, :-1], chunks[:, -1], checkpoint_uri)
    lcp_intervals = np.cumsum(bwt.prefixes < cutter.window, dtype=np.int32)
    window_intervals = lcp_intervals[
        inverse_suffix_array(bwt, chunks[:, -1], cutter.max_windows)
    ]
    min_doc_ids = np.full(lcp_intervals[-1] + 1, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, window_intervals.ravel(), doc_ids.ravel())
    return min_doc_ids[window_intervals]


def _remove_duplicate_spans(
    cutter: _Chunker, shard: pa.Table, letters: pa.Table
) -> pa.Table:
    """Recompute the shard's chunks and remove each distinct chunk's duplicate span from all of its occurrences."""
    doc_ids, data, offsets = _read_shard(shard)
    chunks = cutter.pieces(data, offsets, letters)
    spans = column_to_buffers(letters.sort_by("bucket")["cuts"])[0].reshape(-1, 2)[
        chunks.kinds
    ]
    chunk_doc_ids = doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[
        positions_to_rows(offsets, chunks.starts)
    ]
    is_local_duplicate = chunk_doc_ids > chunk_doc_ids[chunks.sent][chunks.kinds]
    relative_starts = np.where(is_local_duplicate, 0, spans[:, 0])
    ends = np.where(is_local_duplicate, chunks.lengths, spans[:, 1])
    starts, ends = merge_spans(
        (chunks.starts + relative_starts)[ends > 0],
        (chunks.starts + ends)[ends > 0],
        offsets,
    )

    boundaries = np.concatenate(
        ([0], np.stack((starts, ends), axis=1).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_bytes = buffers_to_binary_column(
        data[keep_mask],
        offsets - lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )
    removed_spans = build_span_column(starts, ends, offsets)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "removed": removed_spans,
            "kept": kept_bytes,
        }
    )
