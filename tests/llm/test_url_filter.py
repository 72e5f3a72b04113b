"""Tests for URL filtering by allow/block rules and weighted terms. All URLs are synthetic."""

import random
import re

import pytest
from patentloom.llm.url_filter import filter_urls
from tests.llm.corpus import documents, sample_rows, with_conflicting_columns
from tests.support import collect_sorted


def run_url_filter(spark, urls: list, *columns: str, **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        documents(spark, enumerate(urls), "n int, url string"),
        "host rule verdict terms _fields",
    )
    return [
        row[1:]
        for row in collect_sorted(filter_urls(pages_df, **options), "n", *columns)
    ]


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    assert run_url_filter(
        spark, ["x://a.org/b/"], "rule", rules={"a.org/": "allow", "org/b/": "block"}
    ) == [("org/b/",)]


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://a.example/XXX/1": (1, 0, "block"),
        "http://a.example/%70orn2": (1, 0, "block"),
        "http://casino-win.example/": (0, 2, "block"),
        "http://a.example/?q=FreeBets": (0, 2, "block"),
        "http://free.example/cheap/prize": (0, 3, "block"),
        "http://a.example/" + "x/" * 200_000 + "viagra": (1, 0, "block"),
        "http://casino.example/casino/casino": (0, 1, "allow"),
        "http://free.example/track": (0, 2, "allow"),
        "http://essex.example/alphabets/winter/adulté": (0, 0, "allow"),
    }
    assert run_url_filter(spark, [*cases], "n_strict", "n_soft", "verdict") == [
        *cases.values()
    ]


def test_terms_are_ignored_only_inside_allowlisted_phrases(spark):
    cases = {
        "http://a.example/adult-education/free-courses": (["free"], "allow"),
        "http://a.example/Spam_Filter/click": (["click"], "allow"),
        "http://a.example/replica/HotStandby": (["replica"], "allow"),
        "http://a.example/?q=free+young%20adult+books": (["free"], "allow"),
        "http://adult.example/adult-education/free": (["adult", "free"], "block"),
        "http://a.example/adult-educationx/free": (["adult", "free"], "block"),
        "http://a.example/Buy_Followers": (["buy-followers", "followers"], "block"),
    }
    assert run_url_filter(spark, [*cases], "terms", "verdict") == [*cases.values()]


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = random.Random(1)
    weights = {"ab": 0.5, "b": 0.25, "ab-b": 0.25, "b-a": 0.5, "abab": 1.0}
    urls = ["".join(rng.choices("aabb-1", k=rng.randrange(12))) for _ in range(500)]
    matched_terms = [
        sorted(term for term in weights if re.search(f"(?<![a-z]){term}(?![a-z])", url))
        for url in urls
    ]
    expected = [
        (terms, "block" if sum(map(weights.get, terms)) >= 1 else "allow")
        for terms in matched_terms
    ]
    assert (
        run_url_filter(spark, urls, "terms", "verdict", vocabulary=weights) == expected
    )


def test_accepts_empty_input_and_vocabulary_and_rejects_invalid_options(spark):
    assert run_url_filter(spark, [], "verdict") == []
    assert run_url_filter(spark, ["x://porn/"], "verdict", vocabulary={}) == [
        ("allow",)
    ]
    for options in ({"rules": {"net/": "maybe"}}, {"vocabulary": {"a": 0}}):
        with pytest.raises(ValueError):
            run_url_filter(spark, [], "verdict", **options)


def test_rule_table_verdicts_match_brute_force(cluster):
    rng = random.Random(5)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, 4)))
        return host, rng.choice(
            ["", "/" + "".join(rng.choices("x/é", k=rng.randint(0, 4)))]
        )

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rules, host_paths = [rule for rule in rules if len(rule[0] + rule[1]) > 2], [
        generate_host_path() for _ in range(400)
    ]

    def get_expected_match(host: str, path: str) -> tuple:
        matches = [
            (h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return min(
            matches,
            key=lambda match: (-len(match[0]), match[1] != "block", match[0]),
            default=(None, "allow"),
        )

    rules_df = documents(
        cluster,
        [(host + path, verdict) for host, path, verdict in rules],
        "rule string, verdict string",
    )
    actual = run_url_filter(
        cluster,
        [f"http://{host}{path}" for host, path in host_paths],
        "rule",
        "verdict",
        rules=rules_df,
    )
    assert actual == [get_expected_match(*host_path) for host_path in host_paths]


def test_accepts_million_rules_and_vocabulary_as_dataframes(spark):
    rule_expr = "if(id % 3 = 0, 'big.test/' || id, id || '.test/') AS rule"
    rules_df = spark.range(10**6).selectExpr(rule_expr, "'block' AS verdict")
    vocabulary_df = documents(
        spark, [("Knitting", 1.0), (None, 1.0)], "term string, weight double"
    )
    urls = [
        "http://www.big.test/9990/x",
        "http://a.14.test/",
        "http://15.test/porn",
        "http://15.test/knitting",
    ]
    assert run_url_filter(
        spark, urls, "rule", "verdict", rules=rules_df, vocabulary=vocabulary_df
    ) == [
        ("big.test/9990", "block"),
        ("14.test/", "block"),
        (None, "allow"),
        (None, "block"),
    ]
