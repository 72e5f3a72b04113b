"""Saved tables that are hash-partitioned by key, so updating a few keys rewrites only a few partitions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from patentloom.functions.columns import ColumnLike
from patentloom.operators.joins import anti_join, semi_join
from patentloom.sources.files import locate
from patentloom.sources.store import SavedTable

# Number of buckets for a new table.
BUCKETS_SETTING = "spark.patentloom.buckets"
DEFAULT_BUCKETS = 16
# Limits the rewrite cost of a late-arriving row. A table whose average bucket size exceeds this gets more buckets.
BUCKET_BYTES_SETTING = "spark.patentloom.bucketBytes"
DEFAULT_BUCKET_BYTES = 1 << 30
_HEADROOM = 4


class KeyBuckets:
    """A saved table whose only partition column is a hash bucket of the ``key`` column."""

    def __init__(self, table: SavedTable, key: str):
        self.table, self.key = table, key
        (self.column,) = table.partition_columns()
        if table.exists():
            self.n_buckets = table.schema()[self.column].metadata.get(
                "n_buckets", DEFAULT_BUCKETS
            )
        else:
            self.n_buckets = int(
                table.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )

    def bucket_of(self, key: ColumnLike) -> Column:
        """Return the bucket ID for a key."""
        return pmod(xxhash64(key), lit(self.n_buckets)).cast("int")

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the bucket column. With many buckets, rebalance on it to avoid every task writing a file to every bucket."""
        bucket = self.bucket_of(self.key).alias(
            self.column, metadata={"n_buckets": self.n_buckets}
        )
        df = df.select("*", bucket)
        return (
            df.hint("rebalance", self.column)
            if self.n_buckets > DEFAULT_BUCKETS
            else df
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the saved rows that match a row in ``keys``, reading only the relevant partitions."""
        return semi_join(self._read(self._touched(keys)), keys, keys.columns)

    def rewrite(self, keys: DataFrame, updates: DataFrame) -> None:
        """Replace the saved rows matching ``keys`` with ``updates``. Every row in ``updates`` must match a row in ``keys``.

        Only the affected partitions are read and rewritten, in one atomic update. If the table has outgrown
        its buckets, it is instead fully rewritten with enough buckets to allow for fourfold growth.
        """
        if not self.table.exists():
            self.table.replace(self.arranged(updates))
        elif not (affected_buckets := self._touched(keys)):
            return
        elif (required_buckets := self._buckets_needed()) > self.n_buckets:
            unchanged = anti_join(
                self.table.read().drop(self.column), keys, keys.columns
            )
            self.n_buckets = _HEADROOM * required_buckets
            self.table.replace(self.arranged(unchanged.unionByName(updates)))
        else:
            unchanged = anti_join(self._read(affected_buckets), keys, keys.columns)
            self.table.replace_partitions(
                affected_buckets, self.arranged(unchanged.unionByName(updates))
            )

    def _buckets_needed(self) -> int:
        spark = self.table.spark
        folders = (locate(spark, folder) for folder in self.table.live_folders())
        n_bytes = sum(
            file_system.getContentSummary(folder).getLength()
            for file_system, folder in folders
        )
        return math.ceil(
            n_bytes
            / int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
        )

    def _touched(self, keys: DataFrame) -> list[int]:
        return [
            bucket
            for (bucket,) in keys.select(self.bucket_of(self.key)).distinct().collect()
        ]

    def _read(self, buckets: list[int]) -> DataFrame:
        return (
            self.table.read().filter(col(self.column).isin(buckets)).drop(self.column)
        )
