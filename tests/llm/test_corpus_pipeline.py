"""End-to-end pipeline tests on the smallest sample plus injected and edge-case documents. The password is fake."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from patentloom.session import checkpoint_to_parquet
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    sort_rows,
    sample_rows,
)
from tests.support import read_sample_table, table

JUNK, ORIGINAL, COPY, NEAR_COPY, QUOTE, SECRET, LONG = range(1000, 1007)
CONFLICTING_COLUMNS = [
    "score",
    "component_id",
    "n_hit",
    "secrets",
    "document",
    "copies",
    "_key",
]


def write_corpus(data_dir, docs: list[dict]) -> str:
    for name in ("labels", "benchmark"):
        pq.write_table(read_sample_table(name), data_dir / f"{name}.parquet")
    docs = pa.Table.from_pylist(docs, read_sample_table("documents").schema)
    for name in CONFLICTING_COLUMNS:
        docs = docs.append_column(name, pa.array(["clash"] * len(docs), pa.string()))
    pq.write_table(docs, data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline and return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(1)
    texts = dict(sample_rows("documents", "doc_id", "text"))
    words = [
        word
        for doc_id, quality in sample_rows("labels", "doc_id", "quality")
        if quality
        for word in texts[doc_id].split(" ")
    ]

    def generate_text(n_words: int = 400) -> str:
        return " ".join(rng.choices(words, k=n_words))

    original, (benchmark_text,) = generate_text(), sample_rows("benchmark", "text")[0]
    injected_texts = [
        "BUY!! NOW!! " * 80,
        original,
        original,
        replace_random_words(rng, original, 2),
        f"{generate_text()} {benchmark_text}",
    ]
    injected_texts += [
        f"{generate_text()} password: hunter-two",
        generate_text(40_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, None, "planted", 0)
        for doc_id, text in enumerate(injected_texts, JUNK)
    ]
    rows += [rows[1], (None, generate_text(), None, None, None)]
    docs = read_sample_table("documents").to_pylist() + table(
        "doc_id text lang source n_chars", *rows
    )
    data_dir = write_corpus(tmp_path_factory.mktemp("corpus"), docs)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_stage = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir))
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def texts_by_id(rows) -> dict:
    return {row.doc_id: row.text for row in rows if row.doc_id is not None}


def test_stages_preserve_input_columns(stages):
    columns = stages["input"][0].__fields__
    for name, rows in stages.items():
        assert rows[0].__fields__ == columns + ["copy_no"] * (name == "mixing")
        assert all(
            row[column] == "clash" for row in rows for column in CONFLICTING_COLUMNS
        )


def test_quality_filter_drops_spam_and_keeps_high_quality_documents(stages):
    retained_texts = texts_by_id(stages["quality"])
    labels = sample_rows("labels", "doc_id", "quality")
    assert JUNK not in retained_texts and {
        ORIGINAL,
        COPY,
        NEAR_COPY,
        QUOTE,
        SECRET,
        LONG,
    } <= set(retained_texts)
    assert sum(
        (doc_id in retained_texts) == quality for doc_id, quality in labels
    ) >= 0.95 * len(labels)


def test_deduplication_keeps_only_first_document_per_group(stages):
    input_texts = texts_by_id(stages["quality"])
    canonical_ids = set(
        brute_force.components(
            input_texts, brute_force.find_jaccard_pairs(input_texts.items())
        ).values()
    )
    assert sorted(
        row.doc_id for row in stages["near_duplicates"] if row.doc_id is not None
    ) == sorted(canonical_ids)
    assert canonical_ids & {ORIGINAL, COPY, NEAR_COPY} == {ORIGINAL}


def test_decontamination_drops_exactly_the_contaminated_documents(stages):
    input_texts = texts_by_id(stages["near_duplicates"])
    contamination_rows = brute_force.contamination(
        input_texts.items(), sample_rows("benchmark", "item_id", "text")
    )
    clean_texts = {
        doc_id: input_texts[doc_id]
        for doc_id, _, spans, *_ in contamination_rows
        if not spans
    }
    assert (
        texts_by_id(stages["decontamination"]) == clean_texts
        and QUOTE not in clean_texts
    )


def test_redacts_secrets_and_leaves_other_documents_unchanged(stages):
    before, after = (
        {row.doc_id: row for row in stages[name]}
        for name in ("decontamination", "secrets")
    )
    assert before.keys() == after.keys() and after[SECRET].text.endswith(
        "password: [REDACTED]"
    )
    for doc_id, row in after.items():
        assert not brute_force.shaped_secrets(row.text)
        assert (
            row.n_chars == len(row.text)
            if brute_force.shaped_secrets(before[doc_id].text)
            else row == before[doc_id]
        )


def test_mixing_upsamples_words_by_50_percent_with_at_most_two_copies(stages):
    n_words_before, n_words_after = (
        sum(len(brute_force.split_on_whitespace(row.text)) for row in stages[name])
        for name in ("secrets", "mixing")
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.2)
    assert {row.copy_no for row in stages["mixing"]} == {1, 2}
    assert {row[:-1] for row in stages["mixing"]} <= set(map(tuple, stages["secrets"]))


@pytest.mark.filterwarnings("ignore:the labels give no rule")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


@pytest.mark.filterwarnings("ignore:the labels give no rule")
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_regardless_of_row_order(
    spark, tmp_path, name, stage
):
    low_quality_ids = [
        doc_id
        for doc_id, quality in sample_rows("labels", "doc_id", "quality")
        if not quality
    ]
    texts = [
        text for text in EDGE_CASE_TEXTS if not brute_force.shaped_secrets(text)
    ] + ["long " * 50_000]
    rows = [
        (doc_id, text, None, None, None, "own")
        for doc_id, text in zip(low_quality_ids, texts)
    ]
    rows += [(None, "no id", "en", "a", 5, "own")] * 2 + [
        (900, "a tie", lang, "a", 5, "own") for lang in ("en", "de")
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copy_no string"
    data_dir = tmp_path
    write_corpus(data_dir, [])
    forward_result, reversed_result = (
        sort_rows(
            map(
                tuple,
                stage(
                    spark, spark.createDataFrame(input_rows, schema), data_dir
                ).collect(),
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    if name == "mixing":
        assert {row[2] for row in forward_result if row[0] == 900} == {
            "en",
            "de",
        } and all(row[5] >= 1 for row in forward_result)
    else:
        assert forward_result == sort_rows(
            row
            for row in rows
            if name != "near_duplicates" or row[:3] != (900, "a tie", "en")
        )
