"""Count tokens per document using a tokenizer's vocabulary file."""

import base64
import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from patentloom.llm.buffers import (
    SPACE,
    buffers_to_binary_column,
    iter_batch_slices,
    column_to_buffers,
    lengths_to_offsets,
)

# Pre-tokenization regex for tiktoken rank files, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_RANKS_SLICE_BYTES = 16 << 20
_MODEL_SLICE_BYTES = 1 << 20

Counter = Callable[[pa.Array], np.ndarray]


def tokenizer_version(path: str) -> str:
    """Return the vocabulary's file name and content hash, so counts from different vocabularies are never summed."""
    return (
        f"{Path(path).name}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:12]}"
    )


def count_tokens(
    docs: DataFrame, path: str, max_vocabulary_bytes: int = 64 << 20
) -> DataFrame:
    """Set the ``n_tokens`` column to the number of tokens in ``text``, or 0 for null or empty text.

    ``path`` is a ``.tiktoken``, ``.json`` or ``.model`` file on the driver, which is broadcast to the executors.
    No special tokens are added, and any that appear in the input are treated as ordinary text. Each text is counted
    by a single task, without truncation.
    """
    factories = {
        ".tiktoken": _make_tiktoken_counter,
        ".json": _make_huggingface_counter,
        ".model": _make_sentencepiece_counter,
    }
    if (make_counter := factories.get(Path(path).suffix)) is None:
        raise ValueError(
            f"a vocabulary file ends in one of {list(factories)}, unlike {path}"
        )
    if Path(path).stat().st_size > max_vocabulary_bytes:
        raise ValueError(
            f"{path} is too large to broadcast, unless max_vocabulary_bytes is raised"
        )
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(path).read_bytes())
    slice_bytes = (
        _RANKS_SLICE_BYTES
        if make_counter is _make_tiktoken_counter
        else _MODEL_SLICE_BYTES
    )

    @arrow_udf("bigint")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = make_counter(vocabulary.value)
        for texts in batches:
            for batch_slice in iter_batch_slices(texts, slice_bytes):
                yield pa.array(count(texts[batch_slice]), pa.int64())

    return docs.withColumn("n_tokens", n_tokens("text"))


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return (text.decode(errors="replace") for text in raw)


def _make_tiktoken_counter(vocabulary: bytes) -> Counter:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encode = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def count(texts: pa.Array) -> np.ndarray:
        # No token spans a visible ASCII character and a following space, so each distinct word is encoded only once.
        data, offsets = column_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & (data[:-1].view(np.int8) > SPACE)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffers_to_binary_column(data, word_offsets).dictionary_encode()
        token_counts = np.fromiter(
            map(len, map(encode, _decode_texts(words.dictionary))), np.int32
        )
        return np.diff(
            lengths_to_offsets(token_counts[words.indices.to_numpy()])[
                np.searchsorted(word_offsets, offsets)
            ]
        )

    return count


def _make_huggingface_counter(vocabulary: bytes) -> Counter:
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: np.array(
        [
            len(tokenizer.encode(text, add_special_tokens=False))
            for text in _decode_texts(texts)
        ]
    )


def _make_sentencepiece_counter(vocabulary: bytes) -> Counter:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda texts: np.array(
        [len(model.encode(text)) for text in _decode_texts(texts)]
    )
