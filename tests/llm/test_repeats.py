"""Tests for exact substring deduplication and the underlying column-wise Burrows-Wheeler transform (BWT)."""

import hashlib
import os
import random

import numpy as np
import pytest

from patentloom.llm.collection_bwt import build_bwt, inverse_suffix_array
from patentloom.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    sort_rows,
    prose,
    sample_rows,
    to_span_tuples,
    with_conflicting_columns,
)


def removed(docs, **options) -> list[tuple]:
    rows = remove_repeats(docs, **options).collect()
    return sort_rows(
        (row.doc_id, to_span_tuples(row.removed), bytes(row.kept)) for row in rows
    )


@pytest.mark.parametrize(
    "alphabet",
    [b"ab", b"\x00abc\xff", bytes(range(256))],
    ids=["two", "extremes", "all"],
)
@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
def test_bwt_matches_naive_suffix_sort(tmp_path, alphabet, chunk_rows):
    rng = random.Random(chunk_rows)
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 9))) for _ in range(12)] * 2
    matrix = np.array([list(string.ljust(9, b"\0")) for string in strings], np.uint8)
    lengths = np.array(list(map(len, strings)))
    bwt = build_bwt(matrix, lengths, tmp_path.as_uri(), chunk_rows)

    suffixes = sorted(
        (string[pos:], i, pos)
        for i, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    assert bwt.symbols.tolist() == [
        strings[i][pos - 1] if pos else bwt.marker for _, i, pos in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([prev[0], curr[0]]))
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    assert bwt.prefixes.tolist() == [0, *lcp_lengths]
    suffix_ranks = inverse_suffix_array(bwt, lengths, 10)
    assert [suffix_ranks[i, pos] for _, i, pos in suffixes] == list(
        range(len(suffixes))
    )
    assert not list(tmp_path.iterdir())


def test_removes_repeats_meeting_min_length_from_later_documents_only(spark):
    passage = "".join(map(chr, range(48, 98)))
    docs = [
        (1, passage * 2),
        (2, f"<<{passage}>>"),
        (3, passage[:49]),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    assert removed(documents(spark, docs)) == [
        (1, [], passage.encode() * 2),
        (2, [(2, 52)], b"<<>>"),
        *[(doc_id, [], text.encode()) for doc_id, text in docs[2:]],
    ]


@pytest.mark.parametrize(
    "options",
    [{}, {"min_bytes": 8}, {"min_bytes": 200}, {"shard_bytes": 4000, "crowd_size": 4}],
)
def test_remove_repeats_matches_brute_force_on_edge_cases(cluster, options):
    rng = random.Random(1)
    shared_passage = prose(rng, 50)
    base_text = prose(rng, 120, "é ß 😀 ka lo")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ab" * 200, "ba" * 150]
    texts += [
        f"{prose(rng, 9)} {shared_passage} {prose(rng, 9)}" for _ in range(30)
    ] + [replace_random_words(rng, base_text, 3) for _ in range(20)]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [
        docs[-1],
        (-600, shared_passage),
        (-600, shared_passage),
        (None, base_text),
        (None, "z" * 80),
        (None, "z" * 80),
    ]
    docs_df = with_conflicting_columns(
        documents(cluster, docs), "shard bucket kept removed n_bytes"
    )
    assert removed(docs_df, **options) == sort_rows(
        brute_force.remove_repeated_spans(docs, options.get("min_bytes", 50))
    )


def test_long_texts_are_processed_without_truncation(spark):
    rng = random.Random(2)
    long_text = prose(rng, 60_000)
    docs = [
        (1, long_text),
        (2, prose(rng, 30_000) + long_text[-70:]),
        (3, replace_random_words(rng, long_text, 50)),
        (4, "q" * 150_000),
        (5, "q" * 50),
    ]
    assert removed(documents(spark, docs)) == sort_rows(
        brute_force.remove_repeated_spans(docs, 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert removed(documents(spark, [])) == []
