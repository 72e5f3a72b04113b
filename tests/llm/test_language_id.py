"""Tests for language identification and the underlying conditional random field (CRF), using synthetic languages."""

import itertools
import random
import zlib
from unittest import mock

import numpy as np
import pytest

from patentloom.llm import crf
from patentloom.llm.buffers import lengths_to_offsets
from patentloom.llm.crf import forward_backward
from patentloom.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    documents,
    prose,
    sample_rows,
    to_span_tuples,
    with_conflicting_columns,
)
from tests.support import collect_sorted

SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "ßch rü zt ne ung", "cc": "жа бу ри 𐐨 ne"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (lang, prose(rng, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(40)
    ]
    rows += [*rows[:1] * 60, (None, "ka lo"), ("dd", None), ("dd", "123")]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows, LABELLED_SCHEMA), "draw rank"),
        texts_per_language=30,
    )


def run_language_id(spark, model, texts: list) -> list[tuple]:
    predictions_df = identify_languages(
        with_conflicting_columns(
            documents(spark, enumerate(texts)), "score lang_pred _fields"
        ),
        model,
    )
    return [
        (lang, score, to_span_tuples(spans))
        for _, lang, score, spans in collect_sorted(
            predictions_df, "doc_id", "lang_pred", "score", "lang_spans"
        )
    ]


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    potentials = rng.random((6, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = lengths_to_offsets([3, 0, 5, 1, 3])
    words = rng.integers(0, 6, offsets[-1])
    marginals = np.zeros((len(words), 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)), int)
        weights = potentials[words[start:end], paths].prod(axis=1) * np.exp(
            transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(potentials, words, offsets, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_multilingual_text_is_segmented_at_language_boundaries(spark, model):
    segments = [
        "Жабу 𐐀ри буриж рижа",
        "kalo ne mirune ne ne lomi ruka KAMI loru",
        "rüzt ßchung ztrü",
    ]
    text = "😀 " + ", 12 ".join(segments)
    ((lang, score, spans),) = run_language_id(spark, model, [text])
    assert [(text[start:end], span_lang) for start, end, span_lang in spans] == list(
        zip(segments, ["cc", "aa", "bb"])
    )
    assert (lang, score) == ("aa", pytest.approx(9 / 16, abs=0.05))
    assert model.languages == ["aa", "bb", "cc"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    results = run_language_id(
        spark, model, [None, "", " 12 ½ ! 😀 \u0301", "漢", "x", "x"]
    )
    assert results[:3] == [("und", 0, [])] * 3
    assert (
        all(lang in SYLLABLES and 0 < score <= 1 for lang, score, _ in results[3:])
        and results[4] == results[5]
    )


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    ((lang, score, _),) = run_language_id(
        spark,
        model,
        [
            f"{prose(rng, 20_000, SYLLABLES['aa'])} {prose(rng, 30_000, SYLLABLES['bb'])}"
        ],
    )
    assert (lang, score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_training_batch_size_is_bounded_with_many_languages(spark):
    rng = random.Random(3)
    syllable_pool = [
        "".join(letters) for letters in itertools.product("bdfgklmnprstvz", "aeiou")
    ]
    syllables_by_lang = {
        f"l{i:02}": " ".join(rng.sample(syllable_pool, 10)) for i in range(60)
    }
    rows = [
        (lang, prose(rng, 80, syllables))
        for lang, syllables in syllables_by_lang.items()
        for _ in range(20)
    ]
    batch_sizes = []

    def forward_backward_spy(potentials, words, *args):
        batch_sizes.append(len(words) * potentials.shape[1])
        return forward_backward(potentials, words, *args)

    with mock.patch.object(crf, "forward_backward", forward_backward_spy):
        model = fit_language_model(documents(spark, rows, LABELLED_SCHEMA))
    assert (
        max(batch_sizes)
        < 1.01 * crf.BATCH_CELLS
        < len(rows) * 80 * len(syllables_by_lang) / 2
    )
    results = run_language_id(
        spark,
        model,
        [prose(rng, 30, syllables) for syllables in syllables_by_lang.values()],
    )
    assert [lang for lang, *_ in results] == list(syllables_by_lang)


def test_empty_tables(spark, model):
    assert run_language_id(spark, model, []) == []
    assert run_language_id(
        spark, fit_language_model(documents(spark, [], LABELLED_SCHEMA)), ["ka"]
    ) == [("und", 0, [])]


def test_training_uses_words_after_long_numeric_prefix(spark):
    rng = random.Random(6)
    rows = [("aa", prose(rng, 100, SYLLABLES["aa"])) for _ in range(10)]
    rows += [
        ("bb", "1234 " * 5000 + prose(rng, 100, SYLLABLES["bb"])) for _ in range(10)
    ]
    docs_df = documents(spark, rows, LABELLED_SCHEMA)
    assert set(
        collect_sorted(
            identify_languages(docs_df, fit_language_model(docs_df)),
            "lang",
            "lang_pred",
        )
    ) == {
        ("aa", "aa"),
        ("bb", "bb"),
    }


def test_crf_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(3)
    words = np.array([0, 2, 1, 2, 0])
    labels = np.array([0, 1, 1, 0, 1])
    features = crf.Features(np.array([0, 0, 1, 2, 2]), np.array([0, 1, 1, 2, 3]), 3)
    model = crf.LinearChainCRF(rng.normal(size=(2, 4)), rng.normal(size=(2, 2)))

    def compute_loss() -> float:
        def score_path(sequence: slice, path) -> float:
            slots = [features.slots[features.words == word] for word in words[sequence]]
            emission_score = sum(
                model.weights[label, word_slots].sum()
                for word_slots, label in zip(slots, path)
            )
            return emission_score + sum(
                model.transitions[transition] for transition in itertools.pairwise(path)
            )

        return sum(
            np.logaddexp.reduce(
                [
                    score_path(sequence, path)
                    for path in itertools.product([0, 1], repeat=len(words[sequence]))
                ]
            )
            - score_path(sequence, labels[sequence])
            for sequence in (slice(0, 3), slice(3, 5))
        )

    gradients = crf._Batch(
        lambda _: features, words, np.array([0, 3, 5]), labels, 2
    ).gradients(model)
    for params, gradient in zip(model, gradients):
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
