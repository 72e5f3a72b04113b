"""Build a training mix from a raw corpus: filter by quality, deduplicate, decontaminate, redact secrets, and mix.

Each stage takes a session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. It returns documents with the same columns; the last stage sets ``copy_no``.

All stages are independent of row order and return empty output for empty input. Null text is scored like empty text,
and neither is treated as a near-duplicate, flagged as contaminated or redacted. Duplicate rows are dropped during
near-duplicate removal. Long texts are not truncated, and extra columns pass through unchanged regardless of name.
"""

import warnings
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from patentloom.llm.decontamination import find_contamination
from patentloom.llm.jaccard_join import drop_near_duplicates
from patentloom.llm.jobs import MIN_QUALITY, MIX, learned_quality, read_documents
from patentloom.llm.mixing import mix_sources
from patentloom.llm.quality import quality_score
from patentloom.llm.secret_scan import redact_secrets
from patentloom.session import releasing_shuffles, apply_checkpointed_steps
from patentloom.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents scoring below ``MIN_QUALITY``.

    If training produces no rules (for example, when all labels are identical), emit a warning and keep all
    documents.
    """
    model = learned_quality(docs, read_table(spark, sf_dir, "labels"))
    if not model.rules:
        warnings.warn(
            "the labels give no rule for quality, so no document is rejected",
            stacklevel=2,
        )
        return docs
    return docs.filter(quality_score("text", model) >= MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that quote a benchmark item, since the surrounding text may also leak the item."""
    flagged_df = find_contamination(
        _pack_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("n_hit = 0").select("document.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` for redacted documents. No rows are dropped."""
    document = col("document").withField("text", col("redacted_text"))
    if "n_chars" in docs.columns:
        redacted_length = length("redacted_text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("secrets") > 0, redacted_length).otherwise(
            col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return (
        redact_secrets(_pack_row_struct(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, returning one row per document copy."""
    return mix_sources(docs, **MIX)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to the shared directory.

    Each checkpoint is deleted as soon as the next one is fully written.
    """
    docs = read_documents(spark, sf_dir)
    with releasing_shuffles(spark):
        return apply_checkpointed_steps(
            docs, [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
        )


def _pack_row_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, to avoid name collisions with an operator's output columns."""
    return docs.select("text", struct("*").alias("document"))
