"""Benchmark decontamination: find and remove passages of training text that also appear in test items.

The training texts are not shuffled. A word-level FM-index is built for each shard and queried in bulk with all
benchmark n-grams.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, lit, sort_array

from patentloom.llm.buffers import (
    TokenizedBatch,
    iter_batch_slices,
    column_to_buffers,
    normalize_bytes,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    positions_to_rows,
    build_span_column,
    split_words,
)
from patentloom.llm.fm_index import FMIndex
from patentloom.llm.frames import SPANS_TYPE, replace_spans, with_struct_fields
from patentloom.session import checkpoint_to_parquet

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Sentinel appended to each indexed text so that no match spans two texts. Word symbols start at the next value.
_END_OF_TEXT = 1
_HITS_SCHEMA = f"n_words bigint, hit_words {SPANS_TYPE}, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in ``docs`` that are covered by an n-gram of ``window`` words from a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. An item shorter than
    ``window`` is treated as a single n-gram. A null text in either input has no words. Each row of ``docs`` is
    processed independently and gets these columns, replacing any existing columns of the same name:

    ``n_words``, ``n_hit``  the total and matched word counts
    ``hit_words``           the merged spans of matched words, as word offsets
    ``hit_spans``           the same spans, as code point offsets
    ``item_ids``            the distinct non-null ids of the matched items, as sorted strings
    ``clean_text``          the text with the spans removed

    Duplicate rows get identical results, and empty input gives empty output. The texts are scanned once. Each index
    covers about ``shard_bytes`` of whole texts, or one longer text, and is queried with benchmark blocks of about
    ``block_bytes``. A single block is broadcast. Multiple blocks are read from the shared directory, which must then
    be accessible to PyArrow on the executors. Neither size affects the result.
    """
    if window < 1:
        raise ValueError("a phrase needs at least one word")
    blocks = _build_benchmark_blocks(benchmark, block_bytes)

    @arrow_udf(_HITS_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def load_phrases(block: Broadcast | str) -> _Phrases:
            return _Phrases(
                pq.read_table(block) if isinstance(block, str) else block.value, window
            )

        for texts in batches:
            for shard in iter_batch_slices(texts, shard_bytes):
                yield _search_shard(texts[shard], map(load_phrases, blocks))

    docs = with_struct_fields(docs, search("text")).withColumn(
        "item_ids", sort_array("item_ids")
    )
    n_hit = aggregate(
        "hit_words",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return docs.withColumns(
        {"n_hit": n_hit, "clean_text": replace_spans("text", "hit_spans", "")}
    )


def _build_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> list[Broadcast | str]:
    """Return the benchmark items as one broadcast table, or as Parquet file paths if they exceed ``block_bytes``."""
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").filter(
        "text IS NOT NULL"
    )
    total_bytes = (
        items.selectExpr(
            "sum(16L + octet_length(text) + coalesce(octet_length(item_id), 0))"
        ).first()[0]
        or 0
    )
    if total_bytes <= block_bytes:
        return [benchmark.sparkSession.sparkContext.broadcast(items.toArrow())]
    return checkpoint_to_parquet(
        items.repartition(total_bytes // block_bytes + 1)
    ).inputFiles()


class _Phrases:
    """All word n-grams (phrases) in a block of benchmark items, stored as ranges over the items' words."""

    def __init__(self, block: pa.Table, window: int):
        data, offsets = column_to_buffers(block["text"])
        self.words = split_words(normalize_bytes(data, SEPARATORS), offsets)
        n_words = np.diff(self.words.offsets)
        n_phrases = np.maximum(n_words - window + 1, n_words > 0)
        self.starts = concat_ranges(self.words.offsets[:-1], n_phrases)
        self.lengths = np.repeat(np.minimum(n_words, window), n_phrases)
        self.item_ids = block["item_id"].combine_chunks().cast(pa.string())

    def items_of(self, phrase_indices: np.ndarray) -> pa.Array:
        return self.item_ids.take(
            positions_to_rows(self.words.offsets, self.starts[phrase_indices])
        )


def _search_shard(texts: pa.Array, blocks: Iterable[_Phrases]) -> pa.Array:
    """Index the texts once, search for each block's phrases, and merge the matches."""
    data, offsets = column_to_buffers(texts)
    words = split_words(normalize_bytes(data, SEPARATORS), offsets)
    index = FMIndex(
        np.insert(words.ids + _END_OF_TEXT + 1, words.offsets[1:], _END_OF_TEXT)
    )
    starts = np.zeros(0, np.int64)
    ends = np.zeros(0, np.int64)
    items = []
    for phrases in blocks:
        new_starts, new_ends, matched_items = _find_occurrences(index, words, phrases)
        starts, ends = merge_spans(
            np.append(starts, new_starts), np.append(ends, new_ends), words.offsets
        )
        items.append(matched_items)

    items = _drop_duplicates(pa.concat_tables(items)).sort_by("row")
    item_offsets = lengths_to_offsets(
        np.bincount(items["row"].to_numpy(), minlength=len(texts))
    )
    utf8_continuations = np.flatnonzero(data & 0xC0 == 0x80)
    byte_positions = words.starts[starts], words.ends[ends - 1], offsets
    fields = {
        "n_words": pa.array(np.diff(words.offsets)),
        "hit_words": build_span_column(starts, ends, words.offsets),
        "hit_spans": build_span_column(
            *(pos - np.searchsorted(utf8_continuations, pos) for pos in byte_positions)
        ),
        "item_ids": pa.ListArray.from_arrays(
            item_offsets, items["item"].combine_chunks()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_occurrences(
    index: FMIndex, words: TokenizedBatch, phrases: _Phrases
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return the start and end word offsets of the matches in the shard, and the distinct (``row``, ``item``) pairs."""
    symbols = pc.add(
        pc.index_in(phrases.words.vocabulary, words.vocabulary), _END_OF_TEXT + 1
    ).fill_null(0)
    first_rows, counts = index.search(
        symbols.to_numpy()[phrases.words.ids], phrases.starts, phrases.lengths
    )

    # Identical phrases have the same index rows and length; deduplicate them so each is located only once.
    matched = np.flatnonzero(counts)
    keys = phrases.lengths[matched] * index.n_rows + first_rows[matched]
    _, distinct, phrase_ids = np.unique(keys, return_index=True, return_inverse=True)
    distinct = matched[distinct]
    positions = index.locate(concat_ranges(first_rows[distinct], counts[distinct]))
    hit_phrase_ids = np.repeat(np.arange(len(distinct)), counts[distinct])
    hit_rows = positions_to_rows(
        words.offsets + np.arange(len(words.offsets)), positions
    )
    starts = positions - hit_rows

    text_phrases = _drop_duplicates(pa.table({"row": hit_rows, "kind": hit_phrase_ids}))
    item_phrases = _drop_duplicates(
        pa.table({"item": phrases.items_of(matched), "kind": phrase_ids}).drop_null()
    )
    items = text_phrases.join(
        item_phrases, "kind", join_type="inner", use_threads=False
    ).select(["row", "item"])
    return (
        starts,
        starts + phrases.lengths[distinct][hit_phrase_ids],
        _drop_duplicates(items),
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
