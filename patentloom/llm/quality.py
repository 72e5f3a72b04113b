"""Text quality classifier: a small set of interpretable rules over text statistics, run as one column expression."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    split,
    struct,
)

from patentloom.functions.columns import ColumnLike, let
from patentloom.llm.frames import bounded_sample
from patentloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble

# Count distinct words per segment of this many words, since the type-token ratio falls as texts get longer.
_LEXICAL_DIVERSITY_WORDS = 100
# Pseudocounts added to the label counts when the training set is empty or has only one class.
_PRIOR_GOOD, _PRIOR_BAD = 3, 1


def text_statistics(text: ColumnLike) -> Column:
    """Return a struct of language-independent statistics for the full text. All are 0 for null or empty text."""

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def compute_statistics(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        special_chars = tokenized["marked"]
        n_words, n_lines = size(words), size(lines)
        n_distinct = aggregate(
            sequence(lit(0), n_words, lit(_LEXICAL_DIVERSITY_WORDS)),
            lit(0),
            lambda acc, start: acc
            + size(array_distinct(F.slice(words, start + 1, _LEXICAL_DIVERSITY_WORDS))),
        )
        n_repeats = size(F.filter(words, lambda word, i: word == get(words, i - 1)))
        n_terminated_lines = size(
            F.filter(
                lines,
                lambda line: right(rtrim(line, lit(" \t\r")), lit(1)).isin(*'.?!"。'),
            )
        )

        def chars_per_word(pattern: str) -> Column:
            return safe_ratio(
                length(special_chars)
                - length(regexp_replace(special_chars, pattern, "")),
                n_words,
            )

        features = {
            "n_words": n_words.cast("double"),
            "mean_word_length": safe_ratio(length(array_join(words, "")), n_words),
            "word_variety": safe_ratio(n_distinct, n_words),
            "repeated_word_share": safe_ratio(n_repeats, n_words),
            "capitals_per_word": chars_per_word(r"\p{Lu}+"),
            "digits_per_word": chars_per_word(r"\p{N}+"),
            "stops_per_word": chars_per_word("[.,;:]+"),
            "exclamations_per_word": chars_per_word("[!?]+"),
            "symbols_per_word": chars_per_word(r"""[^\p{L}\p{N}.,;:!?'"()-]+"""),
            "words_per_line": safe_ratio(n_words, n_lines),
            "repeated_line_share": safe_ratio(
                n_lines - size(array_distinct(lines)), n_lines
            ),
            "ended_line_share": safe_ratio(n_terminated_lines, n_lines),
        }
        return struct(*[value.alias(name) for name, value in features.items()])

    text = coalesce(text, lit(""))
    tokenized = struct(
        array_remove(split(text, r"\s+"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marked"),
    )
    return let(tokenized, compute_statistics)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, **options
) -> RuleEnsemble:
    """Fit a model that predicts ``labels.quality`` from text statistics. Print the model to inspect its rules.

    Trains on at most ``sample_rows`` labelled documents, joined and sampled by ``doc_id``. Labels other than 0 and 1
    or without a matching document are dropped, and rows are deduplicated. With fewer than two classes the model has
    no rules; with no labels it always predicts 0.75. ``options`` are passed to :func:`fit_rule_ensemble`.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", col("quality").cast("int")
    )
    labels = labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(bounded_sample(labels, "doc_id", sample_rows)), "doc_id"
    )
    training_data = labelled_docs.select(
        "doc_id", "quality", text_statistics("text").alias("statistics")
    ).distinct()
    sample = (
        training_data.orderBy(*training_data.columns)
        .limit(sample_rows)
        .select("quality", "statistics.*")
        .toArrow()
    )
    features = {name: sample[name].to_numpy() for name in sample.column_names}
    is_good = features.pop("quality")
    n_good = is_good.sum()
    n_bad = len(is_good) - is_good.sum()
    if n_good == 0 or n_bad == 0:
        return RuleEnsemble(math.log((n_good + _PRIOR_GOOD) / (n_bad + _PRIOR_BAD)), {})
    return fit_rule_ensemble(features, is_good, **options)


def quality_score(text: ColumnLike, model: RuleEnsemble) -> Column:
    """Return the probability that a text is high quality, using only the full text as input.

    Null is treated as empty text. Rows are scored independently, so duplicates get the same score and empty input
    produces no scores.
    """
    return let(text_statistics(text), model.probability)
