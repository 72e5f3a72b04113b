"""Tests for token counting and the token ledger's incremental totals."""

import base64
import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers
from patentloom.llm.token_counts import SPLIT_PATTERN, count_tokens, tokenizer_version
from patentloom.llm.token_ledger import TokenLedger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted, session_with, stopping_before_commit

CHANGES_SCHEMA = "doc_id long, source string, lang string, text string, deleted boolean"
TOTALS_COLUMNS = ("source", "lang", "n_docs", "n_bytes", "n_tokens")


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(path: str):
    """Return a reference function that encodes a full text directly with the tokenizer library."""
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if path.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def recompute_totals(docs) -> list[tuple]:
    """Recompute document, byte and token totals per source and language from (source, lang, text) rows."""
    encode = load_encoder(vocabulary())
    n_docs = Counter()
    n_bytes = Counter()
    n_tokens = Counter()
    for source, lang, text in docs:
        n_docs[source, lang] += 1
        n_bytes[source, lang] += len((text or "").encode())
        n_tokens[source, lang] += len(encode(text or ""))
    return sort_rows(
        (*group, n_docs[group], n_bytes[group], n_tokens[group]) for group in n_docs
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\x1f",
        "'s",
        "'",
        "a",
        "é",
        "1",
        "!",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 50_000),
        *("".join(rng.choices(fragments, k=20)) for _ in range(400)),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, enumerate(texts)), "n_tokens"),
        vocabulary(name),
    )
    encode = load_encoder(vocabulary(name))
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == [
        (n, len(encode(text or ""))) for n, text in enumerate(texts)
    ]


def test_totals_match_full_recompute_after_inserts_updates_and_deletes(
    cluster, out_dir
):
    rng, ledger, snapshot = (
        random.Random(2),
        TokenLedger(cluster, out_dir, vocabulary()),
        [],
    )
    assert ledger.totals().count() == ledger.journal().count() == 0
    for batch_id, batch_size in enumerate([30, 20, 0, 20]):
        field_choices = [
            [None, *range(25)],
            ["a", "b", None],
            ["en", None],
            [*EDGE_CASE_TEXTS, prose(rng, 9)],
            [True, False, None],
        ]
        changes = [tuple(map(rng.choice, field_choices)) for _ in range(batch_size)]
        changes += changes[:2]
        changed_ids = {change[0] for change in changes}
        snapshot = [row for row in snapshot if row[0] not in changed_ids] + [
            change for change in changes if not change[4]
        ]
        assert ledger.commit(
            batch_id,
            with_conflicting_columns(
                documents(cluster, changes, CHANGES_SCHEMA),
                "tokenizer n_docs batch_id touched",
            ),
        )
        assert sort_rows(
            collect_sorted(ledger.totals(), *TOTALS_COLUMNS)
        ) == recompute_totals(row[1:4] for row in snapshot)


@pytest.mark.parametrize("stopped_at", ["journal", "totals"])
def test_batch_replay_is_idempotent_after_failed_commit(spark, out_dir, stopped_at):
    ledger = TokenLedger(spark, out_dir, vocabulary())
    initial_df, update_df = (
        documents(spark, [(1, "a", "en", text, False)], CHANGES_SCHEMA)
        for text in ("one", "one two three")
    )
    ledger.commit(0, initial_df)
    with stopping_before_commit(stopped_at):
        ledger.commit(5, update_df)
    assert collect_sorted(ledger.totals(), "n_docs", "n_tokens") == [(1, 1)]
    ledger = TokenLedger(spark, out_dir, vocabulary())
    ledger.commit(5, update_df)
    assert not ledger.commit(5, update_df) and not ledger.commit(0, initial_df)
    assert collect_sorted(ledger.totals(), "n_docs", "n_tokens") == [(1, 3)]
    assert collect_sorted(ledger.journal(), "batch_id", "n_docs", "n_tokens") == [
        (0, 1, 1),
        (5, 0, 2),
    ]


def test_totals_are_per_tokenizer_version_and_deletes_apply_to_all_versions(
    spark, out_dir
):
    vocab_paths = [vocabulary(), vocabulary("piece_bpe_32k.model")]
    docs_df = documents(
        spark,
        [(n, "a", "en", "unbelievably so", False) for n in (1, 2)],
        CHANGES_SCHEMA,
    )
    TokenLedger(spark, out_dir, vocab_paths).commit(0, docs_df)
    ledger = TokenLedger(spark, out_dir, vocab_paths[0])
    ledger.commit(1, documents(spark, [(2, None, None, None, True)], CHANGES_SCHEMA))
    expected = [
        (tokenizer_version(path), 1, len(load_encoder(path)("unbelievably so")))
        for path in vocab_paths
    ]
    assert (
        collect_sorted(ledger.totals(), "tokenizer", "n_docs", "n_tokens") == expected
    )


def count_scanned_rows(df) -> int:
    """Run the query and return the number of rows scanned. Adaptive query execution must be disabled."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def test_selective_id_lookup_avoids_full_journal_scan(spark, out_dir):
    small_page_conf = {
        "parquet.page.row.count.limit": "200",
        "spark.sql.shuffle.partitions": "2",
    }
    session = session_with(
        spark, {"spark.sql.adaptive.enabled": "false", **small_page_conf}
    )
    ledger = TokenLedger(session, out_dir, vocabulary())
    edge_case_ids = [None, -(2**63), 2**63 - 1]

    def make_ids_df(doc_ids):
        return session.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")

    all_ids_df = make_ids_df(edge_case_ids).union(session.range(40_000))
    ledger.commit(
        0,
        all_ids_df.selectExpr(
            "doc_id", "'a' AS source", "'en' AS lang", "'one' AS text"
        ),
    )
    assert count_scanned_rows(ledger.history(make_ids_df([7, 20_000, 39_000]))) < 2_000
    assert (
        count_scanned_rows(ledger.history(make_ids_df(range(50_000, 50_100)))) < 1_000
    )
    for lookup_ids in ([], [None], [*edge_case_ids, 5, 5], range(0, 40_000, 97)):
        assert sort_rows(
            collect_sorted(ledger.history(make_ids_df(lookup_ids)), "doc_id")
        ) == sort_rows((doc_id,) for doc_id in set(lookup_ids))
