"""Tables bucketed identically on one key, so that Spark can join and aggregate on that key without a shuffle.

Spark only reads bucketing metadata from its catalog. Each table is registered under a unique temporary name while it
is written or opened, so any session can use the directory and no catalog entries are left behind.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patentloom.session import create_literal_df, run_concurrently
from patentloom.sources.files import locate, read_files, write_files
from patentloom.sources.store import SavedTable

_MANIFEST_SCHEMA = "table_name string, folder string, columns string, n_buckets int"


class ClusteredTables:
    """A directory of tables that are bucketed and sorted by ``key`` and replaced atomically as a set.

    All rows with the same key land in one bucket, which a join cannot split. Heavily skewed keys therefore belong in
    a ``scattered`` table, which is stored alongside the others without bucketing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.key = spark, key
        self.path = locate(spark, path)[1].toString()
        self._listing = SavedTable(spark, f"{self.path}/listing")

    def exists(self) -> bool:
        """Return whether a complete set of tables has been saved."""
        return self._listing.exists()

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        n_buckets: int,
        scattered: Collection[str] = (),
    ) -> None:
        """Write each table with one sorted file per bucket. Tables named in ``scattered`` are not bucketed."""
        version = uuid.uuid4().hex

        def write_table(name: str, df: DataFrame) -> tuple:
            metadata = name, f"{version}/{name}", df.schema.toNullable().toDDL()
            if name in scattered:
                write_files(df, f"{self.path}/{version}/{name}")
                return *metadata, None
            writer = (
                df.repartition(n_buckets, self.key)
                .write.bucketBy(n_buckets, self.key)
                .sortBy(self.key)
            )
            with self._catalog_name() as temp_table:
                writer.saveAsTable(
                    temp_table, "parquet", path=f"{self.path}/{version}/{name}"
                )
            return *metadata, n_buckets

        manifest_rows = run_concurrently(
            self.spark, *[partial(write_table, name, df) for name, df in tables.items()]
        )
        self._listing.replace(
            create_literal_df(self.spark, manifest_rows, _MANIFEST_SCHEMA)
        )

    def read(self) -> dict[str, DataFrame]:
        """Return the saved tables, keyed by name."""

        def read_table(
            folder: str, schema_ddl: str, n_buckets: int | None
        ) -> DataFrame:
            if n_buckets is None:
                return read_files(self.spark, f"{self.path}/{folder}", schema_ddl)
            bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {n_buckets} BUCKETS"
            location = f"{self.path}/{folder}".replace("\\", "\\\\").replace("'", "\\'")
            with self._catalog_name() as temp_table:
                self.spark.sql(
                    f"CREATE TABLE {temp_table} ({schema_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
                )
                return self.spark.table(temp_table)

        return {
            name: read_table(*metadata)
            for name, *metadata in self._listing.read().collect()
        }

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit. The table is external, so its files remain."""
        temp_table = f"patentloom_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
