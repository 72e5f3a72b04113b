"""Filter URLs with allow and block rules, falling back to a weighted vocabulary when no rule matches."""

import re
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)
from pyspark.sql.types import StructType

from patentloom.functions.columns import array_literal, first_element, let
from patentloom.llm.frames import unique_column_name, with_struct_fields
from patentloom.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    can_broadcast,
)
from patentloom.operators.ordering import first_per_key
from patentloom.session import checkpoint_to_parquet

# A URL is blocked when the total weight of its distinct terms reaches this threshold. One strict term is enough.
BLOCKING_WEIGHT = 1.0
# Sentinel weight for an allowlisted phrase. Terms matched inside such a phrase are ignored.
HARMLESS_WEIGHT = -1.0

# Terms associated with adult, gambling, pill-selling, piracy and spam sites, grouped by signal strength.
STRICT_TERMS = """
    porn porno pornos pornography pornstar pornstars freeporn xxx hentai camgirl camgirls sexcam sexcams livesex sexchat
    onlinecasino livecasino freespins no-deposit-bonus
    viagra cialis levitra kamagra no-prescription
    warez keygen keygens serialz
    buy-followers buy-backlinks get-rich-quick"""
SUSPICIOUS_TERMS = """
    adult escort escorts nude nudes sex sexy sexo sexe erotic erotica erotik fetish nsfw hookup striptease
    casino casinos poker bets betting bookmaker sportsbook gambling jackpot slots roulette blackjack baccarat
    apuestas tragamonedas sportwetten spielautomaten paris-sportifs
    pills steroids xanax tramadol phentermine sildenafil tadalafil
    replica torrent torrents nulled cracked dvdrip camrip
    spam payday backlinks clickbait sweepstakes"""
COMMON_TERMS = """
    dating hot babes singles webcam naked uncensored
    win bonus prize cash spins odds wager lottery lotto
    cheap discount meds pharmacy
    free crack leaked
    loans ads track click farm earn forex giveaway followers"""
# Allowlisted phrases that contain the terms above but are harmless.
HARMLESS_PHRASES = """
    adult-education adult-learning adult-literacy adult-care young-adult sex-education sex-ratio sex-differences
    same-sex naked-eye carbon-dating police-escort time-slots memory-slots expansion-slots sleeping-pills
    spam-filter spam-filters spam-filtering spam-protection anti-spam read-replica replica-set hot-standby hot-swap
    hot-reload gluten-free sugar-free toll-free lock-free free-software wind-farm nobel-prize cash-flow odds-ratio"""
DEFAULT_VOCABULARY = {
    **dict.fromkeys(STRICT_TERMS.split(), BLOCKING_WEIGHT),
    **dict.fromkeys(SUSPICIOUS_TERMS.split(), 0.65),
    **dict.fromkeys(COMMON_TERMS.split(), 0.35),
    **dict.fromkeys(HARMLESS_PHRASES.split(), HARMLESS_WEIGHT),
}

# Up to this many rules are evaluated inline as a column expression. Larger rule sets use a join.
MAX_INLINE_RULES = 32

Rules = Mapping[str, str] | DataFrame
Vocabulary = Mapping[str, float] | DataFrame

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_TO_HYPHENS = str.maketrans("_+ ", "---")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "host string, path string, rule string, verdict string"
_HITS_TYPE = pa.struct(
    {
        "n_strict": pa.int32(),
        "n_soft": pa.int32(),
        "term_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


def filter_urls(
    pages: DataFrame,
    rules: Rules | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Classify each row's ``url`` and add the columns below, overwriting existing columns of the same name.

    ``host``, ``path``        the URL components; both are empty if the URL is null or has no ``://``
    ``rule``                  the longest match in ``rules``, if any; block rules win ties
    ``terms``                 the distinct ``vocabulary`` terms in the URL, with their total weight in ``term_weight``
    ``n_strict``, ``n_soft``  the number of terms that block on their own, and that block only in combination
    ``verdict``               ``allow`` or ``block``: from the matching rule if any, otherwise from ``term_weight``

    ``rules`` maps a host and path prefix such as ``example.net/en/`` to a verdict. A rule matches URLs on its host or
    any subdomain whose path starts with that prefix. Terms are matched case-insensitively against the full
    percent-decoded URL and must not be adjacent to a letter, except at a camel-case boundary: ``sex`` matches
    ``FreeSex`` but not ``essex``. Hyphens, underscores, plus signs and spaces are equivalent separators within a term.
    Matches inside a phrase marked with ``HARMLESS_WEIGHT``, such as ``adult-education``, are ignored.

    ``rules`` may also be a DataFrame of any size with ``rule`` and ``verdict`` columns, and ``vocabulary`` a DataFrame
    with ``term`` and ``weight`` columns that is small enough to broadcast. Each URL is classified independently and
    without truncation, so duplicate rows get identical results and empty input gives empty output.
    """
    if isinstance(vocabulary, DataFrame):
        if not can_broadcast(
            terms := vocabulary.dropna(subset=["term", "weight"])
            .groupBy("term")
            .max("weight")
        ):
            raise ValueError(
                f"every task needs the whole vocabulary, which is beyond {BROADCAST_LIMIT_SETTING}"
            )
        vocabulary = dict(terms.collect())
    if any(
        not term or not (weight > 0 or weight == HARMLESS_WEIGHT)
        for term, weight in vocabulary.items()
    ):
        raise ValueError(
            "terms must not be empty, and their weights must be positive or HARMLESS"
        )
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    pages = pages.withColumns({"host": translate(host, _UPPER, _LOWER), "path": path})
    weights = pages.sparkSession.sparkContext.broadcast(
        {_normalize_text(term): float(vocabulary[term]) for term in vocabulary}
    )
    pages = with_struct_fields(pages, _make_term_counter(weights)(url))
    term_verdict = when(col("term_weight") >= BLOCKING_WEIGHT, "block").otherwise(
        "allow"
    )

    def resolve_verdict(rule: Column) -> Column:
        return struct(
            rule["rule"].alias("rule"),
            coalesce(rule["verdict"], term_verdict).alias("verdict"),
        )

    if not isinstance(rules, DataFrame):
        if len(rules or {}) <= MAX_INLINE_RULES:
            return with_struct_fields(
                pages,
                let(
                    _longest_matching_rule(rules or {}, col("host"), col("path")),
                    resolve_verdict,
                ),
            )
        rules = pages.sparkSession.createDataFrame(
            pa.table({"rule": list(rules), "verdict": list(rules.values())})
        )
    rule_col = unique_column_name(pages, "_rule")
    matched_rules = _join_rules(pages, rules).select(
        "host", "path", struct("rule", "verdict").alias(rule_col)
    )
    return with_struct_fields(
        lookup_join(pages, matched_rules, ["host", "path"]),
        resolve_verdict(col(rule_col)),
    ).drop(rule_col)


def _join_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each host and path.

    Each URL is joined on its host suffixes, then on its path truncated to each prefix length used by that host's rules.
    The cost per URL therefore does not grow with the number of rules, even if they all share one host.
    """
    rules = rules.filter("rule IS NOT NULL").selectExpr(
        "rule",
        "verdict",
        "lower(substring_index(rule, '/', 1)) AS ending",
        "substr(rule, length(substring_index(rule, '/', 1)) + 1) AS beginning",
    )
    if invalid_rule := rules.filter(
        "(verdict IN ('allow', 'block')) IS NOT TRUE"
    ).first():
        raise ValueError(
            f"a rule's verdict is 'allow' or 'block', not {invalid_rule.verdict!r}"
        )
    priority_order = [length("rule").desc(), desc("verdict"), "rule"]
    rules = checkpoint_to_parquet(
        first_per_key(rules, ["ending", "beginning"], priority_order)
    )
    max_labels = rules.selectExpr(
        "coalesce(max(size(split(ending, '[.]'))), 1)"
    ).first()[0]
    prefix_lengths = rules.select(
        "ending", length("beginning").alias("length")
    ).distinct()

    n_suffixes = f"least({max_labels}, size(split(host, '[.]')))"
    host_suffixes = (
        f"transform(sequence(1, {n_suffixes}), n -> substring_index(host, '.', -n))"
    )
    urls = (
        pages.select("host", "path")
        .distinct()
        .withColumn("ending", explode(expr(host_suffixes)))
    )
    urls = lookup_join(urls, prefix_lengths, "ending", "inner").filter(
        "length <= length(path)"
    )
    matches = lookup_join(
        urls.withColumn("beginning", left("path", "length")),
        rules,
        ["ending", "beginning"],
        "inner",
    )
    return first_per_key(matches, ["host", "path"], priority_order)


def _longest_matching_rule(
    rules: Mapping[str, str], host: Column, path: Column
) -> Column:
    if invalid_verdicts := set(rules.values()) - {"allow", "block"}:
        raise ValueError(
            f"a rule's verdict is 'allow' or 'block', not {sorted(invalid_verdicts)}"
        )
    parsed_rules = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != "block", rule)
    ):
        rule_host, slash, rule_path = rule.partition("/")
        parsed_rules.append(
            {
                "host": f".{rule_host.lower()}",
                "path": slash + rule_path,
                "rule": rule,
                "verdict": rules[rule],
            }
        )

    def matches_url(rule: Column) -> Column:
        return concat(lit("."), host).endswith(rule["host"]) & path.startswith(
            rule["path"]
        )

    return first_element(
        F.filter(
            array_literal(parsed_rules, StructType.fromDDL(_RULE_SCHEMA)), matches_url
        )
    )


def _normalize_text(text: str) -> str:
    return text.lower().translate(_TO_HYPHENS)


def _find_url_terms(url: str, automaton: ahocorasick.Automaton) -> list[str]:
    """Return the distinct terms in the URL that have no adjacent letter. Camel-case boundaries also separate words."""
    if len(automaton) == 0:
        return []
    decoded = unquote(url)
    terms = set()
    for text in {
        _normalize_text(f"/{variant}/")
        for variant in (decoded, _CAMEL_CASE_BOUNDARY.sub("-", decoded))
    }:
        matches, harmless_positions = [], set()
        for end, (term, is_harmless) in automaton.iter(text):
            span = range(end + 1 - len(term), end + 1)
            if text[span.start - 1].isalpha() or text[span.stop].isalpha():
                continue
            if is_harmless:
                harmless_positions.update(span)
            else:
                matches.append((term, span))
        terms.update(
            term for term, span in matches if not harmless_positions.issuperset(span)
        )
    return sorted(terms)


def _make_term_counter(weights: Broadcast):
    def summarize_terms(terms: list[str]) -> tuple:
        term_weights = [weights.value[term] for term in terms]
        n_strict = sum(weight >= BLOCKING_WEIGHT for weight in term_weights)
        return n_strict, len(terms) - n_strict, round(sum(term_weights, 0.0), 9), terms

    @arrow_udf("n_strict int, n_soft int, term_weight double, terms array<string>")
    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term, weight in weights.value.items():
            automaton.add_word(term, (term, weight == HARMLESS_WEIGHT))
        automaton.make_automaton()
        for urls in batches:
            texts = (
                url.decode(errors="replace")
                for url in urls.cast(pa.large_binary()).to_pylist()
            )
            yield pa.array(
                [summarize_terms(_find_url_terms(url, automaton)) for url in texts],
                _HITS_TYPE,
            )

    return count_terms
