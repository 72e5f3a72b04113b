"""Data skew tests where one hot ID, or one text with a null ID, accounts for a third of the rows."""

import random
import re
from collections import Counter
from unittest import mock

import pytest

from patentloom.llm import mixing
from patentloom.llm.census import SHARDS_PER_TASK, shard_documents
from patentloom.llm.jaccard_join import jaccard_join
from patentloom.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    prose,
    to_span_tuples,
)
from tests.support import executed_plan

SHARD_BYTES = 16_000
HOT_ID = 50


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(1)
    base_text = prose(rng, 100)
    unique_id_rows = [
        (
            doc_id,
            prose(rng, 100) if doc_id % 3 else replace_random_words(rng, base_text, 1),
        )
        for doc_id in range(100)
    ]
    return [
        *unique_id_rows,
        *[(HOT_ID, replace_random_words(rng, base_text, 1)) for _ in range(99)],
        (HOT_ID, None),
        *[(None, base_text)] * 100,
    ]


def test_shuffle_partitions_scale_with_corpus_and_input_is_scanned_once(cluster):
    rng = random.Random(2)
    docs_df = documents(cluster, [(doc_id, prose(rng, 30)) for doc_id in range(200)])
    _, n_shards = shard_documents(docs_df, 300)
    plan = executed_plan(remove_repeats(docs_df, shard_bytes=300)).partition(
        "== Initial Plan =="
    )[0]
    partition_counts = [
        int(n) for n in re.findall(r"- Exchange \w+\(.*?, (\d+)\)", plan)
    ]
    assert (
        min(partition_counts)
        >= n_shards / SHARDS_PER_TASK
        > int(cluster.conf.get("spark.sql.shuffle.partitions"))
    )
    assert len(re.findall(r"- (?:\*\(\d+\) )?(?:Scan|LocalTableScan)", plan)) == 1


def test_hot_keys_are_split_across_shards(cluster, docs):
    sharded_df, _ = shard_documents(documents(cluster, docs), SHARD_BYTES)
    assert sort_rows(
        map(tuple, sharded_df.select("doc_id", "text").collect())
    ) == sort_rows(docs)
    shard_sizes_df = (
        sharded_df.selectExpr("shard", "octet_length(text) AS n")
        .groupBy("shard")
        .sum("n")
    )
    assert max(n_bytes for _, n_bytes in shard_sizes_df.collect()) < 2 * SHARD_BYTES


def test_remove_repeats_matches_brute_force(cluster, docs):
    rows = remove_repeats(documents(cluster, docs), shard_bytes=SHARD_BYTES).collect()
    actual = [
        (row.doc_id, to_span_tuples(row.removed), bytes(row.kept)) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force.remove_repeated_spans(docs, 50))


def test_near_duplicate_groups_match_brute_force(cluster, docs):
    texts = dict(sorted((row for row in docs if None not in row), reverse=True))
    component_ids = brute_force.components(
        texts, brute_force.find_jaccard_pairs(texts.items())
    )
    expected = [*texts.items(), *[row for row in docs if row[0] is None]]
    expected = [
        (doc_id, len(brute_force.shingles(text, 5)), component_ids.get(doc_id))
        for doc_id, text in expected
    ]
    groups_df = jaccard_join(documents(cluster, docs), shard_bytes=SHARD_BYTES).groups
    assert sort_rows(map(tuple, groups_df.collect())) == sort_rows(expected)


def test_mixing_distributes_hot_key_copies_across_partitions(cluster):
    rows = [
        *[(None, "a", "same")] * 100,
        *[(doc_id, "a", "other") for doc_id in range(200)],
    ]
    docs_df = documents(cluster, rows, "doc_id long, source string, text string")
    with mock.patch.object(mixing, "_COPIES_PER_RUN", 7):
        mixed = mixing.mix_sources(docs_df, [1], total_share=2)
    mixed = mixed.selectExpr(
        "doc_id", "copy_no", "spark_partition_id() AS task"
    ).collect()
    null_id_rows = [row for row in mixed if row.doc_id is None]
    assert len(mixed) == 600 and sorted(row.copy_no for row in null_id_rows) == list(
        range(1, 201)
    )
    assert max(Counter(row.task for row in null_id_rows).values()) < 120
