"""Detect and redact secrets using known patterns and randomness tests on other long tokens.

Everything is implemented as column expressions, so a scan runs row by row in the JVM without a shuffle.
"""

import math
import operator
import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    concat,
    exp,
    get,
    greatest,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from patentloom.functions.columns import array_literal, let
from patentloom.llm.frames import replace_spans

# Finding kinds, in tie-break order for findings with the same start offset.
KINDS = ("assign", "access", "hex", "random")

# Patterns for credential assignments, cloud access key IDs, and long lowercase hex strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"

# Character classes of each encoding, ordered by symbol value. A token is assigned the first encoding that matches.
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
_DIGITS = string.digits
ENCODINGS = {
    "decimal": (_DIGITS[:5], _DIGITS[5:]),
    "hex": (_DIGITS, _LOWER[:6]),
    "HEX": (_DIGITS, _UPPER[:6]),
    "BASE32": (_UPPER, _DIGITS[2:8]),
    "base32": (_LOWER, _DIGITS[2:8]),
    "base36": (_DIGITS, _LOWER),
    "BASE36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_UPPER, _LOWER, _DIGITS + "+/"),
    "base64url": (_UPPER, _LOWER, _DIGITS + "-_"),
}
_ENCODING_SCHEMA = "name string, pattern string, alphabet string, classes string, change double, variance double"

# Identifiers made of plain words and numbers are not encoded data, so they skip the randomness tests.
_PLAIN_PART_PATTERN = "(?:[A-Z]?+[a-z]++|[A-Z]++|[0-9]++)"
_MIXED_PART_PATTERN = f"^[0-9]++$|(?<![A-Za-z0-9])(?!{_PLAIN_PART_PATTERN}[0-9]*+(?![A-Za-z0-9]))[A-Za-z0-9]"


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
    min_structure: float = 0.7,
    whole_assignments: bool = False,
) -> DataFrame:
    """Scan the ``text`` column and add the findings as ``secrets``, overwriting any existing column of that name.

    Each finding has a ``kind``, and ``start`` and ``end`` offsets in code points. Findings are sorted by start and may
    overlap. Null or empty text has no findings. Each text is scanned independently, without truncation and in time
    proportional to its length, so duplicate rows get identical results and empty input gives empty output.

    An ``assign`` finding covers only the assigned value, which is all that needs redacting. With
    ``whole_assignments`` it covers the full match, from the credential keyword to the end of the value.

    A ``random`` finding is a token of at least ``min_length`` characters that looks like random bytes in the smallest
    matching encoding. Three tests measure a token's structure: a chi-squared test of symbol uniformity, a runs test
    on character classes, and the serial correlation of symbol values. The null hypothesis is that the token is
    human-written and deviates from randomness by at least ``min_structure * sqrt(length)`` standard deviations, so a
    short token is weaker evidence than a long one. Each token gets a p-value under that hypothesis, and the
    Benjamini-Hochberg procedure limits the expected fraction of false findings per text to ``false_discovery_rate``.
    """
    if min_length < 8 or not 0 <= false_discovery_rate <= 1:
        raise ValueError(
            "min_length must be at least 8, and false_discovery_rate from 0 to 1"
        )

    def find_secrets(text: Column) -> Column:
        assignments = _find_assigned_secrets(text, whole_assignments)
        pattern_findings = concat(
            assignments,
            _find_pattern_secrets(text, ACCESS_KEY_PATTERN, "access"),
            _find_pattern_secrets(text, HEX_KEY_PATTERN, "hex"),
        )
        random_findings = _find_random_tokens(
            text, false_discovery_rate, min_length, min_structure
        )
        return let(
            sort_array(concat(pattern_findings, random_findings)), _format_findings
        )

    return docs.withColumn("secrets", let(coalesce("text", lit("")), find_secrets))


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", **options
) -> DataFrame:
    """Run :func:`scan_secrets` and add a ``redacted_text`` column. Overlapping findings are merged into one span."""

    def merge_spans(secrets: Column, max_ends: Column) -> Column:
        indices = transform(secrets, lambda _, i: i)
        first_indices = F.filter(
            indices,
            lambda i: (i == 0) | (get(secrets, i)["start"] > get(max_ends, i - 1)),
        )
        last_indices = F.filter(
            indices,
            lambda i: coalesce(
                get(secrets, i + 1)["start"] > get(max_ends, i), lit(True)
            ),
        )

        def make_span(first: Column, last: Column) -> Column:
            return struct(
                get(secrets, first)["start"].alias("start"),
                get(max_ends, last).alias("end"),
            )

        return zip_with(first_indices, last_indices, make_span)

    spans = let(
        "secrets",
        lambda findings: let(
            _prefix_scan(findings["end"], greatest),
            lambda max_ends: merge_spans(findings, max_ends),
        ),
    )
    redacted = let(
        spans, lambda bound_spans: replace_spans("text", bound_spans, replacement)
    )
    return scan_secrets(docs, **options).withColumn("redacted_text", redacted)


def randomness_tests(token: Column) -> Column:
    """Return a struct of the token's ``encoding`` and its ``uniformity``, ``runs`` and ``serial`` z-scores.

    For random symbols each score has mean 0 and variance 1. Structured tokens score higher.
    """

    def compute_scores(encoding: Column, symbols: Column, values: Column) -> Column:
        n = size(values).cast("double")
        k = F.length(encoding["alphabet"]).cast("double")
        sum_squared_counts = _total(
            array_distinct(symbols),
            lambda symbol: F.pow(n - F.length(replace(token, symbol)), 2),
        )
        chi_squared = sum_squared_counts * k / n - n

        def sum_adjacent_pairs(term: Callable[[Column, Column], Column]) -> Column:
            return _total(
                sequence(lit(1), size(values) - 1),
                lambda i: term(values[i - 1], values[i]),
            )

        def get_char_class(value: Column) -> Column:
            return substr(encoding["classes"], value, lit(1))

        transitions = sum_adjacent_pairs(
            lambda left, right: (get_char_class(left) != get_char_class(right)).cast(
                "double"
            )
        )
        lag_product_sum = sum_adjacent_pairs(
            lambda left, right: (left - (k + 1) / 2) * (right - (k + 1) / 2)
        )
        return struct(
            encoding["name"].alias("encoding"),
            ((chi_squared - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)).alias(
                "uniformity"
            ),
            (
                ((n - 1) * encoding["change"] - transitions)
                / sqrt((n - 1) * encoding["variance"])
            ).alias("runs"),
            (lag_product_sum * 12 / (k * k - 1) / sqrt(n - 1)).alias("serial"),
        )

    def score_token(encoding: Column) -> Column:
        def score_symbols(symbols: Column) -> Column:
            values = transform(
                symbols, lambda symbol: position(symbol, encoding["alphabet"])
            )
            return let(
                values,
                lambda bound_values: compute_scores(encoding, symbols, bound_values),
            )

        return let(split(token, ""), score_symbols)

    encodings = [_describe_encoding(*entry) for entry in ENCODINGS.items()]
    encoding_index = coalesce(
        *[
            when(token.rlike(encoding["pattern"]), index)
            for index, encoding in enumerate(encodings)
        ]
    )
    return let(
        get(
            array_literal(encodings, StructType.fromDDL(_ENCODING_SCHEMA)),
            encoding_index,
        ),
        score_token,
    )


def _describe_encoding(name: str, classes: tuple[str, ...]) -> dict:
    """Build encoding metadata, including the mean and variance of class transitions per adjacent random pair."""
    alphabet = "".join(classes)
    p_same_class_pair, p_same_class_triple = (
        sum((len(chars) / len(alphabet)) ** power for chars in classes)
        for power in (2, 3)
    )
    return {
        "name": name,
        "pattern": f"^[{re.escape(alphabet)}]++$",
        "alphabet": alphabet,
        "classes": "".join(
            str(class_index) * len(chars) for class_index, chars in enumerate(classes)
        ),
        "change": 1 - p_same_class_pair,
        "variance": p_same_class_pair
        + 2 * p_same_class_triple
        - 3 * p_same_class_pair**2,
    }


def _total(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers in O(log n) passes."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return let(values, scan)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value`` and ``end`` offset."""

    def add_end_offsets(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        ends = _prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            operator.add,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _make_finding(kind: str, end: Column, length: Column) -> Column:
    return struct(
        (end - length).alias("start"),
        lit(KINDS.index(kind)).alias("kind"),
        end.alias("end"),
    )


def _find_pattern_secrets(text: Column, pattern: str, kind: str) -> Column:
    return transform(
        _find_matches(text, pattern),
        lambda match: _make_finding(kind, match["end"], F.length(match["value"])),
    )


def _find_assigned_secrets(text: Column, whole_assignments: bool) -> Column:
    def get_value_length(match: Column) -> Column:
        return F.length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))

    def to_finding(match: Column) -> Column:
        return _make_finding(
            "assign",
            match["end"],
            F.length(match["value"]) if whole_assignments else get_value_length(match),
        )

    matches = F.filter(
        _find_matches(text, ASSIGNMENT_PATTERN),
        lambda match: get_value_length(match) >= MIN_ASSIGNED_LENGTH,
    )
    return transform(matches, to_finding)


def _normal_cdf(z: Column) -> Column:
    """Approximate the standard normal CDF to within 0.0002 using Page's logistic formula."""
    return let(z, lambda x: 1 / (1 + exp(-1.5976 * x - 0.070566 * x * x * x)))


def _p_value(token: Column, min_structure: float) -> Column:
    """Return the probability that a human-written token at ``min_structure`` would look at least this random.

    The result is 1 if the token matches no encoding.
    """

    def combine_scores(results: Column) -> Column:
        scores = [results["uniformity"], results["runs"], results["serial"]]
        # Stouffer's method pools weak evidence of structure. One extreme score in either tail is also sufficient.
        return greatest(
            sum(scores) / math.sqrt(3), *[F.abs(score) - 1 for score in scores]
        )

    z_score = let(randomness_tests(token), combine_scores) - min_structure * sqrt(
        F.length(token)
    )
    return coalesce(_normal_cdf(z_score), lit(1.0))


def _token_pattern(min_length: int) -> str:
    """Build a regex for a maximal run of base64 or base64url characters. Slashes in URL paths act as delimiters."""
    quantifier = f"{{{int(min_length)},}}+"
    standard = f"(?<![+/_.-])(?!//)[A-Za-z0-9+/]{quantifier}(?![_-])"
    url_safe = f"(?<![_-])[A-Za-z0-9_-]{quantifier}"
    standard_after_prefix = f"(?<=[_-])(?=[A-Za-z0-9/]*+[+])[A-Za-z0-9+/]{quantifier}"
    length_guard = f"(?<![A-Za-z0-9])(?=[A-Za-z0-9+/_-]{{{int(min_length)}}})"
    return f"{length_guard}(?:{standard}|{url_safe}|{standard_after_prefix})={{0,2}}"


def _find_random_tokens(
    text: Column, false_discovery_rate: float, min_length: int, min_structure: float
) -> Column:
    def score_match(match: Column) -> Column:
        p_value = let(
            rtrim(match["value"], lit("=")),
            lambda token: _p_value(token, min_structure),
        )
        return struct(
            p_value.alias("p"),
            _make_finding("random", match["end"], F.length(match["value"])).alias(
                "finding"
            ),
        )

    def apply_benjamini_hochberg(ranked: Column) -> Column:
        passing_ranks = transform(
            ranked,
            lambda x, i: when(
                x["p"] * size(ranked) < false_discovery_rate * (i + 1), i + 1
            ),
        )
        return F.slice(ranked, 1, coalesce(array_max(passing_ranks), lit(0)))["finding"]

    tokens = F.filter(
        _find_matches(text, _token_pattern(min_length)),
        lambda match: match["value"].rlike(_MIXED_PART_PATTERN),
    )
    return let(sort_array(transform(tokens, score_match)), apply_benjamini_hochberg)


def _format_findings(findings: Column) -> Column:
    """Map kind indices to names in sorted findings, and drop random tokens already covered by a pattern match."""

    def should_keep(finding: Column, i: Column) -> Column:
        previous = get(findings, i - 1)
        return (
            (finding["kind"] != KINDS.index("random"))
            | previous.isNull()
            | (previous["end"] < finding["end"])
        )

    def format_finding(finding: Column) -> Column:
        kind = get(array(*map(lit, KINDS)), finding["kind"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    return transform(F.filter(findings, should_keep), format_finding)
