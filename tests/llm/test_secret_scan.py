"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import hashlib
import itertools
import math
import random
import re
from statistics import NormalDist

import numpy as np
from pyspark.sql.functions import col
from patentloom.llm.secret_scan import (
    ENCODINGS,
    randomness_tests,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    to_span_tuples,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_sorted

NON_SECRET_TOKENS = """
    internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean getElementsByClassName
    MAX_CONNECTIONS_PER_HOST_2 com/en/articles/2020/some-long-slug test_handles_utf8_and_base64_input
    abcdefghijklmnopqrstuvwxyzABCDEF0123456789 12345678901234567890123 100000000000000000000 aB3aB3aB3aB3aB3aB3aB3aB3
    NullPointerExceptionHandler2 src/main/java/org/example/HttpClient4Adapter thisIsAVeryLongVariableNameForTests
""".split()


def run_secret_scan(spark, texts: list, **options) -> list[list[tuple]]:
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "secrets start end value p"
    )
    return [
        to_span_tuples(secrets)
        for _, secrets in collect_sorted(
            scan_secrets(docs_df, **options), "doc_id", "secrets"
        )
    ]


def token(rng: random.Random, encoding: str, length: int) -> str:
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_pattern_detection_matches_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "ſecret",
        "paſſwd",
        "Secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "Z" * 8,
        "0a" * 6,
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "secret: token: abcdefgh",
        *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
    ]
    expected = list(map(brute_force.shaped_secrets, texts))
    assert {kind for secrets in expected for kind, *_ in secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in secrets if span[0] != "random"]
        for secrets in run_secret_scan(spark, texts)
    ] == expected


def test_scores_are_standardised_for_random_tokens_per_encoding(spark):
    rng = random.Random(2)
    encodings = [encoding for encoding in ENCODINGS for _ in range(150)]
    results = evaluate(
        spark,
        randomness_tests(col("x")),
        [token(rng, encoding, 300) for encoding in encodings],
    )
    assert [result.encoding for result in results] == encodings
    scores = np.array([result[1:] for result in results]).reshape(len(ENCODINGS), -1, 3)
    assert (
        np.abs(scores.mean(axis=1)).max() < 0.3
        and np.abs(scores.std(axis=1) - 1).max() < 0.25
    )


def test_scores_detect_skew_runs_and_serial_correlation(spark):
    skewed, long_runs, correlated = evaluate(
        spark,
        randomness_tests(col("x")),
        [
            "0f" * 16,
            "0918273645" * 2 + "afbecd" * 2,
            "0123456789abcdeffedcba9876543210",
        ],
    )
    assert skewed.uniformity > 10 and long_runs.runs > 4 and correlated.serial > 4
    assert long_runs.uniformity < 0 and correlated.uniformity < 0


def test_random_token_recall_increases_with_length(spark):
    rng, recalls = random.Random(3), []
    for length in (20, 32, 64):
        texts = [
            f"é {token(rng, encoding, length)}."
            for encoding in ENCODINGS
            if encoding != "hex"
            for _ in range(40)
        ]
        recalls.append(
            np.mean(
                [
                    any(span[1:] == (2, 2 + length) for span in secrets)
                    for secrets in run_secret_scan(spark, texts)
                ]
            )
        )
    assert (
        0.75 < recalls[0] < recalls[1] <= recalls[2]
        and recalls[1] > 0.95
        and recalls[2] > 0.99
    )


def test_non_secret_tokens_are_not_flagged(spark):
    assert run_secret_scan(
        spark, [*NON_SECRET_TOKENS, " ".join(NON_SECRET_TOKENS)]
    ) == [[]] * (len(NON_SECRET_TOKENS) + 1)


def test_token_with_unknown_encoding_is_not_flagged_alongside_secret(spark):
    key = token(random.Random(6), "base62", 60)
    assert run_secret_scan(spark, [f"{key} docs/v2beta/getting-started_now"]) == [
        [("random", 0, 60)]
    ]


def test_multiple_testing_correction_suppresses_weak_detections(spark):
    rng = random.Random(4)
    identifiers = " " + " ".join(["AbstractSingletonProxyFactoryBean"] * 60)
    short_keys = [token(rng, "base62", 20) for _ in range(30)]
    long_keys = [token(rng, "base62", 80) for _ in range(30)]
    results = run_secret_scan(
        spark, [*short_keys, *(key + identifiers for key in short_keys + long_keys)]
    )
    n_short_isolated, n_short_mixed, n_long_mixed = (
        sum(map(len, results[start : start + 30])) for start in (0, 30, 60)
    )
    assert n_short_mixed < n_short_isolated - 5 and n_long_mixed == 30


def test_redaction_merges_overlapping_spans(spark):
    key = "0123456789abcdef" * 2
    texts = [
        f'\ufeff😀 token = "x.{key}.{key}.y", {key}\ufeff!',
        None,
        "",
        "clean",
        key,
        key,
    ]
    redacted_df = redact_secrets(
        with_conflicting_columns(documents(spark, enumerate(texts)), "redacted_text"),
        "#",
    )
    assert [
        text for _, text in collect_sorted(redacted_df, "doc_id", "redacted_text")
    ] == ['\ufeff😀 token = "#", #\ufeff!', None, "", "clean", "#", "#"]


def test_redacts_large_document_with_many_secrets(spark):
    blob = token(random.Random(5), "base64", 100_000)
    (row,) = redact_secrets(
        documents(spark, [(None, "é token=abcdefg " * 20_000 + blob)]), "#"
    ).collect()
    assert row.redacted_text == "é token=# " * 20_000 + "#"


def test_empty_input_returns_no_rows(spark):
    assert run_secret_scan(spark, []) == []


def test_detection_is_unchanged_for_keys_embedded_in_urls(spark):
    rng = random.Random(9)
    url = "see https://chat.example.test/api/web-hooks/1029384756/"
    keys = [
        "".join(rng.choices("".join(ENCODINGS["base64url"]), k=43)) for _ in range(200)
    ]
    results = collect_sorted(
        scan_secrets(documents(spark, enumerate([*keys, *(url + key for key in keys)])))
    )
    lengths = [[end - start for _, start, end in secrets] for *_, secrets in results]
    assert lengths[:200] == lengths[200:] and lengths[200:].count([43]) > 190


def plain_scores(token: str) -> list[float]:
    """Compute reference z-scores for uniformity, runs and serial correlation.

    The mean and variance of character class transitions are computed by enumerating all symbol triples.
    """
    classes = next(
        classes for classes in ENCODINGS.values() if set(token) <= set("".join(classes))
    )
    alphabet, n = "".join(classes), len(token)
    class_ids = np.repeat(range(len(classes)), list(map(len, classes)))
    k = len(alphabet)
    values = np.array([alphabet.index(symbol) for symbol in token])
    chi_squared = ((np.bincount(values, minlength=k) - n / k) ** 2 / (n / k)).sum()
    is_transition = class_ids[:, None] != class_ids
    mean = is_transition.mean()
    joint_prob = (is_transition[:, :, None] & is_transition).mean()
    stddev = math.sqrt((n - 1) * (mean - mean**2 + 2 * (joint_prob - mean**2)))
    standardised = (values - (k - 1) / 2) / np.arange(k).std()
    return [
        (chi_squared - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n),
        (
            (n - 1) * mean
            - sum(
                left != right for left, right in itertools.pairwise(class_ids[values])
            )
        )
        / stddev,
        standardised[1:] @ standardised[:-1] / math.sqrt(n - 1),
    ]


def test_scores_and_detections_match_brute_force(spark):
    rng = random.Random(4)
    alphabets = [
        "".join(ENCODINGS[encoding]) for encoding in ("base36", "BASE32", "base62")
    ]

    def generate_token() -> str:
        symbols = rng.choice(alphabets)
        return f"2{symbols[20]}3" + "".join(
            rng.choices(symbols[: rng.randint(22, 70)], k=rng.randint(17, 30))
        )

    def get_expected_secrets(tokens: list[str]) -> set[str]:
        combined_scores = [
            max(sum(z) / math.sqrt(3), max(map(abs, z)) - 1)
            for z in map(plain_scores, tokens)
        ]
        ranked = sorted(
            (NormalDist().cdf(z - 0.7 * math.sqrt(len(tok))), tok)
            for z, tok in zip(combined_scores, tokens)
        )
        n_detected = max(
            (
                rank
                for rank, (p, _) in enumerate(ranked, 1)
                if p < 0.05 * rank / len(ranked)
            ),
            default=0,
        )
        return {tok for _, tok in ranked[:n_detected]}

    tokens_by_doc = [
        [generate_token() for _ in range(rng.randint(1, 8))] for _ in range(25)
    ]
    tokens = sum(tokens_by_doc, [])
    scores = evaluate(spark, randomness_tests(col("x")), tokens)
    assert np.allclose([row[1:] for row in scores], list(map(plain_scores, tokens)))
    results = collect_sorted(
        scan_secrets(documents(spark, enumerate(map(" ".join, tokens_by_doc))))
    )
    for (_, text, secrets), doc_tokens in zip(results, tokens_by_doc):
        assert {text[start:end] for _, start, end in secrets} == get_expected_secrets(
            doc_tokens
        )
    assert 0 < sum(len(secrets) for *_, secrets in results) < len(tokens)
