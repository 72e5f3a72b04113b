"""Word-level language identification with a conditional random field (CRF), supporting mixed-language text.

A word is a run of letters and combining marks. Its features are its affixes, its character n-grams and its
lexicon entry.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    octet_length,
    when,
)

from patentloom.llm.buffers import (
    SPACE,
    TokenizedBatch,
    iter_batch_slices,
    column_to_buffers,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    build_span_column,
    split_words,
    run_start_mask,
)
from patentloom.llm.crf import (
    BATCH_CELLS,
    LinearChainCRF,
    Features,
    fit_crf,
    forward_backward,
)
from patentloom.llm.frames import uniform_hash, with_struct_fields
from patentloom.operators.ordering import top_n_per_key

UNDETERMINED = "und"

_SLOT_BITS = 16
_MAX_NGRAM_LENGTH = 4
_LEXICON_MIN_COUNT = 3
# Words per training sequence, and the mean number of words before a sequence switches to another source text.
_SEQUENCE_WORDS = 60
_MEAN_RUN_WORDS = 20
_SLICE_BYTES = 2 << 20
_BYTES_PER_WORD = 4

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"


class Lexicon(NamedTuple):
    """Frequent training words, each with the index of the language in which its relative frequency is highest."""

    words: pa.Array
    languages: np.ndarray


class LanguageModel(NamedTuple):
    """A fitted CRF with its lexicon and the sorted list of languages that its labels index into."""

    languages: list[str]
    lexicon: Lexicon
    chain: LinearChainCRF


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 500,
    bytes_per_language: int = 1 << 20,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Rows with a null language or no letters are skipped.

    Training uses a bounded sample of whole texts. Each language is sampled until it reaches either
    ``texts_per_language`` distinct texts or ``bytes_per_language``. Because labels are per document, runs of words
    are shuffled into synthetic mixed-language sequences to learn the transition weights.

    The broadcast model holds 256 kB of weights per language, so exceeding ``max_languages`` raises ``ValueError``.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select(
        col("lang").cast("string"), "text", uniform_hash("text").alias("draw")
    )
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages; if that is right, raise max_languages"
        )
    sample_fractions = [
        lit(value)
        for lang, n in text_counts.items()
        for value in (lang, (1.5 * texts_per_language + 50) / n)
    ]
    downsampled = labelled.filter(
        col("draw")
        < create_map(*sample_fractions).cast("map<string, double>")[col("lang")]
    )
    ranked = top_n_per_key(
        downsampled.distinct(), "lang", ["draw", "text"], texts_per_language, "rank"
    )
    text_bytes = octet_length("text")
    ranked = ranked.withColumn(
        "before",
        F.sum(text_bytes).over(Window.partitionBy("lang").orderBy("rank")) - text_bytes,
    )
    sample = ranked.filter(col("before") < bytes_per_language).toArrow()
    return _fit(
        sample.sort_by([("lang", "ascending"), ("rank", "ascending")]),
        sorted(text_counts),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each word in ``text`` and add these columns, replacing any with the same name:

    ``lang_pred``   the language with the highest expected fraction of words; ties go to the first in sort order
    ``score``       that fraction
    ``lang_spans``  runs of words with the same predicted language: ``start`` and ``end`` in code points, and ``lang``

    Null text and text without letters get ``und``, a score of 0 and no spans, as does all text if the model has no
    languages. Rows are scored independently and without truncation. Empty input gives empty output.
    """
    languages = model.languages
    slice_bytes = min(
        _SLICE_BYTES, _BYTES_PER_WORD * BATCH_CELLS // max(len(languages), 1)
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.lexicon), tuple(model.chain))
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(
            languages,
            Lexicon(*broadcast_model.value[0]),
            LinearChainCRF(*broadcast_model.value[1]),
        )
        for texts in batches:
            # Batch texts of similar length together, since a slice takes one step per word of its longest text.
            order = np.argsort(
                pc.binary_length(texts).fill_null(0).to_numpy(), kind="stable"
            )
            texts = texts.take(order)
            predictions = [
                _predict(local_model, texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, slice_bytes)
            ]
            yield pa.concat_arrays(predictions).take(np.argsort(order))

    return with_struct_fields(
        docs,
        predict(when(col("text").rlike(r"\p{L}") & lit(bool(languages)), col("text"))),
    )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> tuple[TokenizedBatch, np.ndarray]:
    """Split texts into lowercase words and return them with the text offsets. All positions are in code points."""
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    char_map = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    char_map[code_points] = SPACE
    for code_point in np.flatnonzero(char_map).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    offsets = lengths_to_offsets(list(map(len, decoded)))
    return split_words(char_map[code_points], offsets), offsets


def _extract_features(vocabulary: pa.Array, lexicon: Lexicon) -> Features:
    """Extract hashed features for each word. Affixes are the n-grams that include the leading or trailing space."""
    code_points, offsets = column_to_buffers(vocabulary, np.uint32)
    padded = np.insert(code_points, np.repeat(offsets, 2)[1:-1], SPACE)
    word_ids = np.arange(len(vocabulary))
    char_word_ids = np.repeat(word_ids, np.diff(offsets) + 2)
    feature_word_ids, hashes = [], []
    ngram_hashes = np.zeros(len(padded) + 1, np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 15 ^ padded[shift:]
        ) * np.uint32(0x9E3779B1)
        is_within_word = (
            char_word_ids[: len(ngram_hashes)] == char_word_ids[shift:]
            if shift
            else padded != SPACE
        )
        feature_word_ids.append(char_word_ids[shift:][is_within_word])
        hashes.append(ngram_hashes[is_within_word])
    lexicon_ids = (
        pc.index_in(vocabulary, lexicon.words).fill_null(len(lexicon.words)).to_numpy()
    )
    for feature_type, values in enumerate(
        (lexicon_ids, np.append(lexicon.languages, -1)[lexicon_ids])
    ):
        feature_word_ids.append(word_ids)
        hashes.append(
            combine_hashes((values.astype(np.uint64), np.uint64(feature_type))).astype(
                np.uint32
            )
        )
    buckets = (np.concatenate(hashes) >> 32 - _SLOT_BITS).astype(np.int64)
    return Features(np.concatenate(feature_word_ids), buckets, len(vocabulary))


def _fit(sample: pa.Table, languages: list[str]) -> LanguageModel:
    words, _ = _tokenize(sample["text"])
    n_labels = max(len(languages), 1)
    labels = np.repeat(
        pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy(),
        np.diff(words.offsets),
    )
    frequent_ids = np.flatnonzero(np.bincount(words.ids) >= _LEXICON_MIN_COUNT)
    lexicon = Lexicon(words.vocabulary.take(frequent_ids), np.zeros_like(frequent_ids))
    max_freqs = np.zeros(len(frequent_ids))
    for label in range(n_labels):
        ids = words.ids[labels == label]
        freqs = np.bincount(ids, minlength=len(words.vocabulary))[frequent_ids] / max(
            len(ids), 1
        )
        lexicon.languages[freqs > max_freqs], max_freqs = label, np.maximum(
            freqs, max_freqs
        )

    rng = np.random.default_rng(0)
    run_offsets = np.union1d(
        words.offsets, np.flatnonzero(rng.random(len(labels)) < 1 / _MEAN_RUN_WORDS)
    )
    run_order = rng.permutation(len(run_offsets) - 1)
    shuffled_indices = concat_ranges(
        run_offsets[:-1][run_order], np.diff(run_offsets)[run_order]
    )
    offsets = np.append(
        np.arange(0, len(shuffled_indices), _SEQUENCE_WORDS), len(shuffled_indices)
    )

    def featurize(word_ids: np.ndarray) -> Features:
        return _extract_features(words.vocabulary.take(word_ids), lexicon)

    crf = fit_crf(
        featurize,
        words.ids[shuffled_indices],
        offsets,
        labels[shuffled_indices],
        (n_labels, 1 << _SLOT_BITS),
    )
    return LanguageModel(languages, lexicon, crf)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words, offsets = _tokenize(texts)
    potentials = model.chain.potentials(
        _extract_features(words.vocabulary, model.lexicon)
    )
    marginals, _ = forward_backward(
        potentials, words.ids, words.offsets, model.chain.transitions
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    n_words = np.diff(words.offsets)
    first_word_indices = words.offsets[:-1][n_words > 0]
    language_scores = np.zeros((len(texts), marginals.shape[1]))
    language_scores[n_words > 0] = (
        np.add.reduceat(marginals, first_word_indices) / n_words[n_words > 0, None]
    )

    labels = marginals.argmax(axis=1)
    is_span_start = run_start_mask(labels)
    is_span_start[first_word_indices] = True
    spans = build_span_column(
        words.starts[is_span_start],
        words.ends[np.roll(is_span_start, -1)],
        offsets,
        lang=label_names.take(labels[is_span_start]),
    )
    predicted_languages = label_names.take(
        np.where(n_words > 0, language_scores.argmax(axis=1), len(model.languages))
    )
    scores = pa.array(language_scores.max(axis=1).round(9).clip(0, 1))
    return pa.StructArray.from_arrays(
        [predicted_languages, scores, spans], ["lang_pred", "score", "lang_spans"]
    )
