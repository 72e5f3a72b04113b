"""Test search predicates on random texts against a token-based Python reference implementation."""

import random
import re

import pytest

from patentloom.functions import predicates
from patentloom.functions.columns import holds
from patentloom.functions.criteria import build_predicate, build_sort_order
from patentloom.functions.word_forms import ALL_FORMS, WordForms
from tests.support import evaluate, collect_sorted

TEXT_FRAGMENTS = "wet|WET|wetter|silicon|Silicon|sew|threaded|rethread|é|𝐀|7|a|<b>|<wet>|<|>| | | | |, |-|\n|_".split(
    "|"
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(2)
    return [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))
            for _ in range(3000)
        ),
    ]


def tokenize(text: str | None) -> list[str]:
    return [
        word.lower()
        for word in re.findall(r"[^\W_]+", re.sub("<[^>]*>", " ", text or ""))
    ]


def term_distances(words: list[str]) -> list[int]:
    return [
        j - i
        for i, a in enumerate(words)
        for j, b in enumerate(words)
        if (a, b) == ("wet", "silicon")
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            {"_text_any": {"x": "wet sew"}},
            lambda words: bool({"wet", "sew"} & set(words)),
        ),
        ({"_text_all": {"x": ["Wet", "É"]}}, lambda words: {"wet", "é"} <= set(words)),
        (
            {"_text_any": {"x": "thread$"}},
            lambda words: any(word.startswith("thread") for word in words),
        ),
        (
            {"_text_any": {"x": "?et"}},
            lambda words: any(len(word) == 3 and word.endswith("et") for word in words),
        ),
        (
            {"_text_phrase": {"x": "wet silicon"}},
            lambda words: 1 in term_distances(words),
        ),
        (
            {"_text_near": {"x": ["wet", "silicon", 2]}},
            lambda words: bool({1, 2} & set(term_distances(words))),
        ),
        (
            {"_text_share": {"x": ["wet sew a 7 a", 0.7]}},
            lambda words: len({"wet", "sew", "a", "7"} & set(words)) >= 2,
        ),
        ({"_not": {"_text_any": {"x": "wet"}}}, lambda words: "wet" not in words),
    ],
)
def test_text_predicates_match_reference(spark, texts, query, expected):
    expected_matches = [expected(tokenize(text)) for text in texts]
    assert any(expected_matches) and not all(expected_matches)
    assert (
        evaluate(spark, holds(build_predicate(query, {"x": "x"})), texts)
        == expected_matches
    )


def test_followed_by_matches_at_end_of_long_text(spark):
    matches = evaluate(
        spark,
        predicates.followed_by("x", "wet", "silicon", 4),
        ["wet a b c d " * 50_000 + "wet silicon"],
    )
    assert [tuple(occurrence) for occurrence in matches[0]] == [(250_001, 1)]


def test_highlight_preserves_text_and_case(spark):
    highlighted = evaluate(
        spark,
        predicates.highlight("x", "color", ALL_FORMS),
        ["COLOURS, colorful color$", None],
    )
    assert highlighted == ["<span>COLOURS</span>, colorful <span>color</span>$", None]


def test_class_prefixes_apply_to_whole_entries(spark):
    class_lists = ["A01B; f01d5/00", "F01", "F01 ;A", "XF01D", "F01 x", None]
    assert evaluate(spark, holds(predicates.in_class("x", "F01?")), class_lists) == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_dotted_capital_i_does_not_split_token(spark):
    texts = ["İzmir wet silicon", "wet a b İzmir silicon", "wet a b c İzmir silicon"]
    assert evaluate(
        spark, predicates.followed_by("x", "wet", "silicon", 4)["position"], texts
    ) == [[2], [1], []]
    assert evaluate(spark, predicates.text_any("x", "İzmir"), ["in İZMİR", "zmir"]) == [
        True,
        False,
    ]


def test_word_forms():
    assert (
        ALL_FORMS.of("fibres")
        == ALL_FORMS.of("fiber")
        == ["fiber", "fibers", "fibre", "fibres"]
    )
    assert ALL_FORMS.of("noodle") == ["noodle", "noodles"]
    assert {"lens", "lenses", "bias", "biases"} <= {
        *ALL_FORMS.of("lens"),
        *ALL_FORMS.of("bias"),
    }
    assert ALL_FORMS.of("lens") == ["lens", "lenses"] and "lens" in ALL_FORMS.of(
        "lenses"
    )
    assert "new" not in ALL_FORMS.of("news") and "specie" not in ALL_FORMS.of("species")
    assert ALL_FORMS.of("thread$") == ["thread$"]
    assert WordForms(plurals=True).of("battery") == ["batteries", "battery"]
    assert WordForms(plurals=True).of("apparatus") == ["apparatus", "apparatuses"]
    assert WordForms(british=True).of("polymerisation") == [
        "polymerisation",
        "polymerization",
    ]


@pytest.mark.parametrize(
    ("query", "ids"),
    [
        ({}, ["07", "7", "D7"]),
        ({"id": 7}, ["7"]),
        ({"id": ["07", "D7"], "_neq": {"n": 1}}, ["07"]),
        ({"_or": [{"_gt": {"n": 9}}, {"_begins": {"id": "d"}}]}, ["07", "D7"]),
        ({"_not": {"_between": {"n": [2, None]}}}, ["7", "D7"]),
        ({"_and": [{"_lte": {"n": 10}}, {"_contains": {"id": "0"}}]}, ["07"]),
    ],
)
def test_value_predicates(spark, query, ids):
    df = spark.createDataFrame([("7", 1), ("07", 10), ("D7", None)], "id string, n int")
    assert collect_sorted(
        df.filter(build_predicate(query, {"id": "id", "n": "n"})), "id"
    ) == [(value,) for value in ids]


@pytest.mark.parametrize(
    "query",
    [
        {"y": 1},
        {"_like": {"x": 1}},
        {"_text_any": {"x": "!"}},
        {"_text_share": {"x": ["a", 50]}},
    ],
)
def test_rejects_invalid_queries(spark, query):
    with pytest.raises(ValueError):
        build_predicate(query, {"x": "x"})


def test_rejects_invalid_sort_order(spark):
    with pytest.raises(ValueError, match="cannot sort"):
        build_sort_order({"x": "up"}, ["x"], "x")
