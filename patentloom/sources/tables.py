"""Resolve input tables by name in one or more data directories.

A table may be stored in any of these formats, in order of precedence:

``<table>``          a table saved by one of the jobs
``<table>.parquet``  a Parquet file or directory
``<table>.json``     JSON files, each containing one object or one array of objects
``<table>.csv``      CSV with a header and NA for null, as exported by other tools
``downloads``        for ``landed_files`` only: the raw files, as ``<file_kind>/<request_key>/<file>``

JSON and CSV files may be of any size, and may have an additional ``.gz``, ``.xz`` or ``.zip`` extension.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from patentloom.functions.columns import Names, as_list
from patentloom.sources.delimited import read_exported_csv
from patentloom.sources.files import (
    ARCHIVE_ENDINGS,
    content_fingerprint,
    path_exists,
    read_landed_files,
)
from patentloom.sources.json_records import read_json_documents
from patentloom.sources.schemas import TABLE_SCHEMAS
from patentloom.sources.store import SavedTable

# In these columns NA is the country code for Namibia, not a null marker.
_COUNTRY_COLUMNS = ("country", "inventor_country")


class Tables:
    """A catalog of input tables, read by name with their declared schemas: ``tables["patents"]``.

    ``data_dir`` may be a list of directories, which are searched in order. List the ``out_dir`` of an upstream job
    first to use its output as input.
    """

    def __init__(self, spark: SparkSession, data_dir: Names):
        self.spark = spark
        self.folders = [str(folder).rstrip("/") for folder in as_list(data_dir)]
        self._found: dict[str, DataFrame | None] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if (table := self.find(name)) is None:
            raise ValueError(f"no table {name!r} in {self.folders}")
        return table

    def find(self, name: str) -> DataFrame | None:
        """Return the table from the first directory that contains it, or None.

        A table without a declared schema must be a :class:`SavedTable` or Parquet.
        """
        if name not in self._found:
            candidates = (self._open(folder, name) for folder in self.folders)
            self._found[name] = next(
                (table for table in candidates if table is not None), None
            )
        return self._found[name]

    def landed(self, *file_kinds: str) -> DataFrame:
        """Return the landed files of the given kinds, with a ``fingerprint`` of each file's text."""
        files = self["landed_files"]
        return files.filter(files["file_kind"].isin(*file_kinds)).withColumn(
            "fingerprint", content_fingerprint("file_text")
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files."""
        matching_folders = (
            folder
            for folder in self.folders
            if path_exists(self.spark, f"{folder}/{name}.parquet")
        )
        folder = next(matching_folders, self.folders[0])
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream source requires a directory or a glob. Using a glob also supports single-file tables.
        return reader.parquet(f"{folder}/{{{name}.parquet}}")

    def _open(self, folder: str, name: str) -> DataFrame | None:
        spark = self.spark
        schema = TABLE_SCHEMAS.get(name)
        path = f"{folder}/{name}"
        if (saved_table := SavedTable(spark, path)).exists():
            return (
                saved_table.read()
                if schema is None
                else _conform_to_schema(saved_table.read(), schema)
            )
        if path_exists(spark, f"{path}.parquet"):
            return spark.read.load(f"{path}.parquet", "parquet", schema)
        if schema is None:
            return None
        for extension in ("", ".gz", *ARCHIVE_ENDINGS):
            if path_exists(spark, f"{path}.json{extension}"):
                return read_json_documents(spark, f"{path}.json{extension}", schema)
            if path_exists(spark, f"{path}.csv{extension}"):
                return read_exported_csv(
                    spark,
                    f"{path}.csv{extension}",
                    schema,
                    literal_columns=_COUNTRY_COLUMNS,
                )
        if name == "landed_files" and path_exists(spark, f"{folder}/downloads"):
            return read_landed_files(spark, f"{folder}/downloads")
        return None


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the declared columns, filling missing ones with nulls."""
    target_schema = StructType.fromDDL(schema)
    return df.withColumns(
        {name: lit(None) for name in target_schema.names if name not in df.columns}
    ).select(*[col(field.name).cast(field.dataType) for field in target_schema])


def read_table(spark: SparkSession, data_dir: Names, name: str) -> DataFrame:
    """Read a single input table by name."""
    return Tables(spark, data_dir)[name]
