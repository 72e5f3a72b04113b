"""Full-text search predicates.

Words are maximal sequences of letters and digits, matched case-insensitively; markup tags are treated as spaces.
In a search term, the wildcard ``?`` matches one character, and ``$`` or ``*`` matches zero or more. The
``texts`` parameter accepts a single column or a list of columns. Null text contains no words.

Each predicate first applies a substring prefilter, which is much cheaper than tag stripping and regex
matching and eliminates almost all rows.
"""

import math
import os
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    contains,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from patentloom.functions.columns import (
    ColumnLike,
    all_of,
    any_of,
    as_column,
    as_list,
    holds,
    let,
)
from patentloom.functions.text import WORD_CHARACTER, strip_tags, words
from patentloom.functions.word_forms import EXACT, WordForms

Texts = ColumnLike | Sequence[ColumnLike]
Terms = str | Sequence[str]

_WILDCARDS = {"?": WORD_CHARACTER, "$": WORD_CHARACTER + "*", "*": WORD_CHARACTER + "*"}
# Java lookbehind only steps by code point if the pattern contains one above U+FFFF; U+10000 is already a letter.
_WORD_START = "(?<![\\p{L}\\p{N}\U00010000])"
_WORD_END = f"(?!{WORD_CHARACTER})"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]++"


def parse_search_terms(terms: Terms) -> list[str]:
    """Tokenize a string or list of strings into lowercase search terms, preserving wildcards."""
    tokens = [
        term
        for text in as_list(terms)
        for term in re.findall(r"(?:[^\W_]|[?$*])+", str(text))
    ]
    if not tokens:
        raise ValueError(f"no word to search for in {terms!r}")
    return [term.replace("İ", "i").lower() for term in tokens]


def _build_terms_pattern(terms: Sequence[str], forms: WordForms) -> str:
    patterns = (
        "".join(_WILDCARDS.get(char, char) for char in form)
        for term in terms
        for form in forms.of(term)
    )
    return f"(?:{'|'.join(patterns)})"


def _add_word_boundaries(pattern: str) -> str:
    return f"(?iu){_WORD_START}{pattern}{_WORD_END}"


def _may_contain(text: ColumnLike, term: str, forms: WordForms) -> Column:
    stem = max(re.split(r"[?$*]", os.path.commonprefix(forms.of(term))), key=len)
    # Bypass the prefilter for non-ASCII stems, where lowercasing can be context-sensitive,
    # and for text containing İ, which lowercases to two characters.
    return contains(lower(text), lit(stem if stem.isascii() else "")) | contains(
        text, lit("İ")
    )


def text_any(texts: Texts, terms: Terms, forms: WordForms = EXACT) -> Column:
    """Check whether any term matches a whole word in any of the text columns."""
    terms = parse_search_terms(terms)
    pattern = _add_word_boundaries(_build_terms_pattern(terms, forms))
    return any_of(
        any_of(_may_contain(text, term, forms) for term in terms)
        & strip_tags(text).rlike(pattern)
        for text in as_list(texts)
    )


def text_all(texts: Texts, terms: Terms, forms: WordForms = EXACT) -> Column:
    """Check whether every term matches a whole word, not necessarily in the same text column."""
    return all_of(text_any(texts, term, forms) for term in parse_search_terms(terms))


def phrase(texts: Texts, terms: Terms, forms: WordForms = EXACT) -> Column:
    """Check whether the terms match consecutive words in a single text column, ignoring punctuation."""
    terms = parse_search_terms(terms)
    pattern = _add_word_boundaries(
        _WORD_SEPARATOR.join(_build_terms_pattern([term], forms) for term in terms)
    )
    return any_of(
        _may_contain(text, max(terms, key=len), forms) & strip_tags(text).rlike(pattern)
        for text in as_list(texts)
    )


def followed_by(
    text: ColumnLike,
    first: str,
    second: str,
    max_distance: int,
    forms: WordForms = EXACT,
) -> Column:
    """Find all occurrences of ``first`` followed by ``second`` within ``max_distance`` words.

    Return an array of structs with ``position`` (1-based word index) and ``n_followers``; the array is null or empty
    if nothing matches. Each occurrence scans only ``max_distance`` words, so runtime is linear in text length.
    """
    (first,) = parse_search_terms(first)
    (second,) = parse_search_terms(second)
    first_pattern, second_pattern = (
        rf"(?iu)\A{_build_terms_pattern([term], forms)}\z" for term in (first, second)
    )

    def find_matches(tokens: Column) -> Column:
        def match_at(token: Column, index: Column) -> Column:
            followers = F.filter(
                F.slice(tokens, index + 2, max_distance),
                lambda word: word.rlike(second_pattern),
            )
            match = struct(
                (index + 1).alias("position"), size(followers).alias("n_followers")
            )
            return when(token.rlike(first_pattern), match)

        return F.filter(
            transform(tokens, match_at), lambda match: match["n_followers"] > 0
        )

    is_candidate = _may_contain(text, first, forms) & _may_contain(text, second, forms)
    return when(is_candidate, let(words(strip_tags(text)), find_matches))


def near(
    texts: Texts, first: str, second: str, max_distance: int, forms: WordForms = EXACT
) -> Column:
    """Check whether ``second`` occurs at most ``max_distance`` words after ``first`` in a single text column."""
    return any_of(
        array_size(followed_by(text, first, second, max_distance, forms)) > 0
        for text in as_list(texts)
    )


def matched_terms(texts: Texts, terms: Terms, forms: WordForms = EXACT) -> Column:
    """Count the distinct terms that match a word in the text columns."""
    return sum(
        holds(text_any(texts, term, forms)).cast("int")
        for term in sorted(set(parse_search_terms(terms)))
    )


def min_required_terms(terms: Terms, min_match: float) -> int:
    """Convert the fraction ``min_match`` (0 to 1) to a count of distinct terms, rounded down with a minimum of 1."""
    if not 0 <= min_match <= 1:
        raise ValueError(f"the minimum match is a share from 0 to 1, not {min_match}")
    return max(1, math.floor(len(set(parse_search_terms(terms))) * min_match + 1e-9))


def text_min_match(
    texts: Texts, terms: Terms, min_match: float, forms: WordForms = EXACT
) -> Column:
    """Check whether at least the fraction ``min_match`` of the terms match words in the text columns."""
    return matched_terms(texts, terms, forms) >= min_required_terms(terms, min_match)


def count_hits(
    plain_text: ColumnLike, terms: Terms, forms: WordForms = EXACT
) -> Column:
    """Count the words that match any term. The text must be free of markup."""
    terms = parse_search_terms(terms)
    hits = regexp_count(
        plain_text, lit(_add_word_boundaries(_build_terms_pattern(terms, forms)))
    )
    return when(
        any_of(_may_contain(plain_text, term, forms) for term in terms), hits
    ).otherwise(0)


def highlight(plain_text: ColumnLike, terms: Terms, forms: WordForms = EXACT) -> Column:
    """Wrap each word that matches a term in ``<span>`` and ``</span>``."""
    return regexp_replace(
        plain_text,
        _add_word_boundaries(_build_terms_pattern(parse_search_terms(terms), forms)),
        "<span>$0</span>",
    )


def in_class(code_lists: Texts, prefixes: Terms) -> Column:
    """Check whether any class code in a ``;``-delimited list starts with one of the prefixes.

    Matching ignores case and spaces around codes, and ``?`` in a prefix matches any single character.
    """
    any_character = "(?= *[^; ])[^;]"
    patterns = (
        any_character.join(map(re.escape, prefix.split("?")))
        for prefix in as_list(prefixes)
    )
    pattern = f"(?iu)(?:^|;) *+(?:{'|'.join(patterns)})"
    return any_of(as_column(codes).rlike(pattern) for codes in as_list(code_lists))


def between(value: ColumnLike, low=None, high=None) -> Column:
    """Check whether the value is within an inclusive range. Pass ``None`` to leave either side unbounded."""
    value = as_column(value)
    bounds = ([] if low is None else [value >= low]) + (
        [] if high is None else [value <= high]
    )
    return all_of(bounds)
