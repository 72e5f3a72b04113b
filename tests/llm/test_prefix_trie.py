import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from patentloom.llm import prefix_trie as module
from patentloom.llm.prefix_trie import build_prefix_trie, with_turns
from tests.llm.brute_force import ordered_turns, trie_nodes
from tests.llm.corpus import sample_rows
from tests.support import collect_sorted

# All conversations in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_branching_turns(seed: int, n_conversations: int) -> list[tuple]:
    """Generate shuffled turns from a few distinct texts. About a third of the conversations are identical."""
    rng, rows = random.Random(seed), []
    for conv_id in rng.sample(range(-50, 5000), n_conversations):
        texts = (
            ["a", "bb", "a"]
            if rng.random() < 1 / 3
            else rng.choices(["a", "bb", "ç😀c"], k=rng.randint(1, 6))
        )
        rows += [
            (conv_id, turn, ("user", "assistant")[turn % 2], text)
            for turn, text in enumerate(texts)
        ]
    rng.shuffle(rows)
    return rows


def test_conversations_can_be_reconstructed_from_trie_nodes(spark):
    turns = make_branching_turns(3, 120) + [
        (6000, None, None, "first"),
        (6000, 0, "user", None),
        (6000, 0, "user", None),
    ]
    turns_df = spark.createDataFrame(turns, TURNS_SCHEMA)
    trie = build_prefix_trie(turns_df)
    nodes = {
        (node.conv_id, node.depth): node
        for node in with_turns(trie.nodes, turns_df).collect()
    }

    def reconstruct_turns(conv_id: int, depth: int) -> list[tuple]:
        node = nodes[conv_id, depth]
        return (
            [*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text)]
            if depth
            else []
        )

    reconstructed = {
        conv_id: reconstruct_turns(end.conv_id, end.depth)
        for end in trie.ends.collect()
        for conv_id in end.conv_ids
    }
    assert reconstructed == {
        conv_id: list(conv_turns)
        for conv_id, conv_turns in ordered_turns(turns).items()
    }
    (root,) = (node for node in nodes.values() if node.depth == 0)
    assert sum(len(text or "") for *_, text in turns) - root.saved == sum(
        len(n.text or "") for n in nodes.values()
    )


def test_rejects_non_integer_conversation_ids(spark):
    with pytest.raises(TypeError, match="whole number"):
        build_prefix_trie(
            spark.createDataFrame(
                [], TURNS_SCHEMA.replace("conv_id long", "conv_id string")
            )
        )


def test_accepts_token_count_as_size_column(spark):
    turns_df = spark.createDataFrame(
        [(conv_id, 0, "user", "one token") for conv_id in range(4)], TURNS_SCHEMA
    )
    nodes_df = build_prefix_trie(
        turns_df.withColumn("n_tokens", lit(2)), size="n_tokens"
    ).nodes
    assert collect_sorted(nodes_df, "depth", "saved") == [(0, 6), (1, 6)]
