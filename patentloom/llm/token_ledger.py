"""Token totals by source, language and tokenizer version, maintained incrementally from batches of changes.

Each batch is converted to signed deltas: the new counts of the affected documents minus their recorded counts. Only
the texts in the batch are tokenized, and the sum of its deltas is added to the totals.

Each journal file is sorted by ID, and a batch reads only the ID ranges it affects. Parquet min/max statistics skip the
rest, so inserting new IDs or updating a few existing ones stays cheap as the journal grows.
"""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    negate,
    octet_length,
    shiftright,
    xxhash64,
)

from patentloom.functions.columns import any_of, as_list, holds
from patentloom.llm.frames import as_long_id
from patentloom.llm.token_counts import count_tokens, tokenizer_version
from patentloom.operators.joins import broadcast_if_small
from patentloom.session import create_literal_df, checkpoint_to_parquet
from patentloom.sources.store import SavedTable

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

# A batch's IDs are grouped into about _ID_CELLS equal-width buckets, then merged into at most _ID_STRETCHES ranges.
_ID_CELLS, _ID_STRETCHES = 4096, 32

_MEASURES_SCHEMA = "n_docs bigint, n_bytes bigint, n_tokens bigint"
_ENTRY_SCHEMA = (
    f"doc_id bigint, source string, lang string, tokenizer string, {_MEASURES_SCHEMA}"
)


class TokenLedger:
    """A journal of signed per-document deltas and their totals, stored under ``path``.

    ``tokenizers`` are the vocabulary files used to count inserted and updated texts. Concurrent writers are not
    supported. Readers of the totals see only fully committed batches.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizers: str | Sequence[str]):
        self.spark = spark
        self.tokenizers = {
            tokenizer_version(vocab_path): vocab_path
            for vocab_path in as_list(tokenizers)
        }
        if not self.tokenizers:
            raise ValueError("a ledger needs a tokenizer")
        self._journal = SavedTable(spark, f"{path}/journal")
        self._totals = SavedTable(
            spark, f"{path}/totals", merge={name: f"sum({name})" for name in MEASURES}
        )

    def last_batch(self) -> int:
        """Return the ID of the last batch included in the totals, or -1 if there is none."""
        return self._totals.last_batch()

    def commit(self, batch_id: int, changes: DataFrame) -> bool:
        """Apply a batch of changes and return whether it was new. Can be used as a ``foreachBatch`` sink.

        ``changes`` has ``doc_id``, ``source``, ``lang``, ``text`` and an optional boolean ``deleted``; other columns
        are ignored.

        Rows are upserted by ``doc_id``, replacing that ID's counts across all tokenizers. Rows marked ``deleted``
        remove the counts without adding new ones. Rows that share an ID are all counted as parts of one document, and
        null is a valid ID, source or language. Null text has zero bytes and zero tokens. An empty batch leaves the
        totals unchanged. IDs must be integers.

        Batch IDs must increase. Commits are idempotent: a batch already committed with the same ID and rows is
        skipped, so a replay counts once even after a failure at any point. Any other batch whose ID is not greater
        than the last is rejected.
        """
        if batch_id < 0:
            raise ValueError("batch ids start at 0")
        self._post()
        changes = _normalize_changes(changes)
        fingerprint = _fingerprint(changes)
        if batch_id <= self.last_batch():
            if (
                self._journal.read()
                .filter(col("batch_id") == batch_id)
                .filter(f"receipt = '{fingerprint}'")
                .isEmpty()
            ):
                raise ValueError(
                    f"batch {batch_id} is no replay, and a new one needs an id above {self.last_batch()}"
                )
            return False
        # The commit marker is a journal row with zero measures, so it is saved in the same write as the entries.
        commit_marker = create_literal_df(
            self.spark, [(fingerprint, 0, 0, 0)], f"receipt string, {_MEASURES_SCHEMA}"
        )
        entries = (
            self._entries(changes)
            .unionByName(commit_marker, allowMissingColumns=True)
            .sortWithinPartitions("doc_id")
        )
        self._journal.append(
            entries.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        self._post()
        return True

    def totals(self) -> DataFrame:
        """Return document, byte and token totals by source, language and tokenizer version, omitting empty groups."""
        return (
            self._totals.read().filter("n_docs != 0")
            if self._totals.exists()
            else self._empty().drop("doc_id")
        )

    def journal(self) -> DataFrame:
        """Return the signed deltas of all batches included in the totals, with their ``doc_id`` and ``batch_id``."""
        if not self._journal.exists():
            return self._empty().withColumn("batch_id", lit(0).cast("long"))
        return (
            self._journal.read()
            .filter(f"receipt IS NULL AND batch_id <= {self.last_batch()}")
            .drop("receipt")
        )

    def history(self, docs: DataFrame) -> DataFrame:
        """Return the :meth:`journal` entries whose ``doc_id`` is in ``docs``, using a null-safe match.

        Only the journal ranges around those IDs are read. Many widely scattered IDs still require a full scan.
        """
        doc_ids = checkpoint_to_parquet(
            docs.select(as_long_id(docs, "doc_id").alias("touched")).distinct()
        )
        pruned_journal = self.journal().filter(_id_range_predicate(doc_ids))
        return pruned_journal.join(
            broadcast_if_small(doc_ids),
            col("doc_id").eqNullSafe(col("touched")),
            "left_semi",
        )

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], _ENTRY_SCHEMA).limit(0)

    def _entries(self, changes: DataFrame) -> DataFrame:
        n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
        upserts = (
            changes.filter("NOT deleted").drop("deleted").withColumn("n_bytes", n_bytes)
        )
        new_counts = [
            count_tokens(upserts, vocab_path)
            .withColumns({"tokenizer": lit(version), "n_docs": lit(1)})
            .drop("text")
            for version, vocab_path in self.tokenizers.items()
        ]
        entries = reduce(DataFrame.unionByName, new_counts)
        if self._journal.exists():
            negated = [negate(name).alias(name) for name in MEASURES]
            entries = entries.unionByName(
                self.history(changes).select("doc_id", *GROUP_COLUMNS, *negated)
            )
        return _sums(entries, "doc_id", *GROUP_COLUMNS).filter(
            " OR ".join(f"{name} != 0" for name in MEASURES)
        )

    def _post(self) -> None:
        """Apply the latest journal batch to the totals if it has not been applied yet."""
        if (batch_id := self._journal.last_batch()) > self.last_batch():
            self._totals.append(
                _sums(
                    self._journal.read().filter(col("batch_id") == batch_id),
                    *GROUP_COLUMNS,
                ),
                batch_id,
            )


def _normalize_changes(changes: DataFrame) -> DataFrame:
    is_deleted = (
        holds("deleted") if ("deleted", "boolean") in changes.dtypes else lit(False)
    )
    string_cols = [col(name).cast("string") for name in ("source", "lang", "text")]
    return changes.select(
        as_long_id(changes, "doc_id"), *string_cols, is_deleted.alias("deleted")
    )


def _id_range_predicate(ids: DataFrame) -> Column:
    """Build a Parquet pushdown predicate on ``doc_id`` that covers all ``touched`` IDs and skips their widest gaps."""
    min_max_aggs = F.min("touched"), F.max("touched")
    min_id, max_id, n_null = ids.select(
        *min_max_aggs, count_if(isnull("touched"))
    ).first()
    is_null = isnull("doc_id") if n_null else lit(False)
    if min_id is None:
        return is_null
    bucket = shiftright("touched", ((max_id - min_id) // _ID_CELLS).bit_length())
    bucket_ranges = sorted(
        row[1:] for row in ids.dropna().groupBy(bucket).agg(*min_max_aggs).collect()
    )
    gaps = (
        (prev_max, next_min)
        for (_, prev_max), (next_min, _) in pairwise(bucket_ranges)
        if next_min > prev_max + 1
    )
    widest_gaps = nlargest(_ID_STRETCHES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = [min_id, *sorted(bound for gap in widest_gaps for bound in gap), max_id]
    return is_null | any_of(map(col("doc_id").between, bounds[::2], bounds[1::2]))


def _fingerprint(changes: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    row_hash = xxhash64(*changes.columns, *map(isnull, changes.columns)).cast(
        "decimal(38)"
    )
    return changes.select(concat_ws(":", count("*"), F.sum(row_hash))).first()[0]


def _sums(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in MEASURES])
