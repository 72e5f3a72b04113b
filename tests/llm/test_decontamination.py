"""Tests for benchmark contamination detection and the underlying FM-index."""

import hashlib
import random

import numpy as np
import pytest

from patentloom.llm.buffers import lengths_to_offsets
from patentloom.llm.decontamination import find_contamination
from patentloom.llm.fm_index import FMIndex, suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    sample_rows,
    to_span_tuples,
    with_conflicting_columns,
)
from tests.support import collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def hits(contamination_df) -> list[tuple]:
    rows = contamination_df.collect()
    return sort_rows(
        (
            r.doc_id,
            r.n_words,
            to_span_tuples(r.hit_words),
            to_span_tuples(r.hit_spans),
            r.item_ids,
        )
        for r in rows
    )


@pytest.mark.parametrize(
    ("n_symbols", "size"), [(1, 1), (1, 128), (2, 63), (5, 500), (300, 500)]
)
def test_fm_index_locates_all_occurrences(n_symbols, size):
    rng = random.Random(size)
    text = rng.choices(range(1, n_symbols + 1), k=size)
    assert suffix_array(np.array([*text, 0])).tolist() == sorted(
        range(size + 1), key=lambda pos: text[pos:]
    )

    patterns = [
        text[pos : pos + rng.randint(1, 6)] for pos in rng.choices(range(size), k=40)
    ]
    patterns += [
        rng.choices(range(2 * n_symbols + 2), k=rng.randint(1, 3)) for _ in range(40)
    ]
    lengths = np.array(list(map(len, patterns)))
    index = FMIndex(np.array(text), sample_rate=8)
    for pattern, start_row, count in zip(
        patterns,
        *index.search(
            np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
        ),
    ):
        expected = [
            pos for pos in range(size) if text[pos : pos + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(start_row, start_row + count))) == expected


def test_matched_spans_are_merged_and_removed_from_text(spark):
    docs_df = documents(
        spark, [(1, "\ufeffé😀 keep; ONE two, three-four five! \ufeffend one two")]
    )
    items_df = documents(spark, [(10, "one two three four"), (9, "five")], ITEMS_SCHEMA)
    (row,) = find_contamination(docs_df, items_df, window=3).collect()
    assert (row.n_words, row.n_hit, row.item_ids) == (10, 5, ["10", "9"])
    assert (to_span_tuples(row.hit_words), row.clean_text) == (
        [(2, 7)],
        "\ufeffé😀 keep; ! \ufeffend one two",
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark, [(1, "x one"), (2, "two x"), (3, "x on"), (4, "e two")]
    ).coalesce(1)
    assert (
        find_contamination(docs_df, documents(spark, [(1, "one two")], ITEMS_SCHEMA))
        .filter("n_hit > 0")
        .count()
        == 0
    )


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "block_bytes": 500}])
def test_hits_match_brute_force_on_edge_cases(spark, options):
    rng = random.Random(1)
    items = [
        *enumerate(prose(rng, n) for n in (2, 9, 10, 11, 40)),
        *enumerate(EDGE_CASE_TEXTS, 20),
        (None, "no id here"),
    ]
    items += [items[3], (99, items[4][1]), (4, "same id again")]
    excerpts = [
        " ".join(text.split()[rng.randint(0, 1) :])
        for _, text in items
        if text
        for _ in range(3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(rng, 5, 'é ß')} {excerpt}, {rng.choice(excerpts).upper()}"
            for excerpt in excerpts
        ),
    ]
    docs = [
        *enumerate(texts),
        (None, excerpts[0]),
        (7, texts[7]),
        (900, f"{prose(rng, 100_000)} {items[4][1]}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, docs), "n_words hit_words item_ids _fields _earlier_items"
    )
    contamination_df = find_contamination(
        docs_df,
        with_conflicting_columns(documents(spark, items, ITEMS_SCHEMA), "size end"),
        **options,
    )
    assert hits(contamination_df) == sort_rows(brute_force.contamination(docs, items))
    assert collect_sorted(
        contamination_df.select("_fields", "_earlier_items").distinct()
    ) == [("clash", "clash")]


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = documents(spark, [(1, "a")], ITEMS_SCHEMA)
    assert hits(find_contamination(docs_df, documents(spark, [], ITEMS_SCHEMA))) == [
        (1, 2, [], [], [])
    ]
    assert hits(find_contamination(documents(spark, []), items_df)) == []
