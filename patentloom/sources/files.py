"""Read and write Parquet, ORC, JSON, CSV and TSV files.

Formats are named like file extensions, with an optional compression suffix: ``parquet``, ``json.gz``,
``csv.bz2``. Data round-trips unchanged through :func:`write_files` and :func:`read_files` given the same schema.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    convert_timezone,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split_part,
    substr,
    substring,
    substring_index,
    to_json,
    url_decode,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType

from patentloom.functions.columns import ColumnLike, Names, as_list
from patentloom.functions.parsing import whole_number

COLUMNAR_FORMATS = ("parquet", "parquet.gz", "parquet.zst", "orc", "orc.zst")
FILE_FORMATS = (
    *COLUMNAR_FORMATS,
    *(
        name + suffix
        for name in ("json", "csv", "tsv")
        for suffix in ("", ".gz", ".bz2")
    ),
)

# Archive formats that Spark cannot read directly; ``sources.archives`` extracts them first.
ARCHIVE_ENDINGS = (".zip", ".xz")
# Columns that identify an already ingested file. The name alone is not enough, since every release reuses the names.
FILE_IDENTITY = ("file_name", "fingerprint")

_CODECS = {"gz": "gzip", "bz2": "bzip2", "zst": "zstd"}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    **_TIMESTAMP_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Null is written as an empty field and an empty string as "". The reader can only distinguish them if its null marker
# is non-empty, so use two Unicode noncharacters, which do not occur in real text.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\ufdd0\ufdd1"}

_FORMATS = {
    "parquet": ("parquet", {}, {}),
    "orc": ("orc", {}, {}),
    "json": ("json", _TIMESTAMP_OPTIONS, {}),
    "csv": ("csv", _CSV_WRITE_OPTIONS, _CSV_READ_OPTIONS),
    "tsv": (
        "csv",
        {**_CSV_WRITE_OPTIONS, "sep": "\t"},
        {**_CSV_READ_OPTIONS, "sep": "\t"},
    ),
}


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system for a path, and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path, on any file system that Spark can read."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def relative_file_path(
    base_dir: str, uri: ColumnLike = "_metadata.file_path"
) -> Column:
    """Return a file's path (by default the row's source) relative to ``base_dir``, an absolute path with no scheme."""
    path = regexp_replace(uri, "^[^:]+:(//[^/]*)?", "")
    return substr(
        url_decode(replace(path, lit("+"), lit("%2B"))),
        lit(len(base_dir.rstrip("/")) + 2),
    )


def get_format_options(file_format: str) -> tuple[str, dict, dict]:
    """A format's data source with its options for writing and for reading. An unknown format is refused."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"unknown format {file_format!r}; known formats are {list(FILE_FORMATS)}"
        )
    name, _, suffix = file_format.partition(".")
    source, write_options, read_options = _FORMATS[name]
    return (
        source,
        {**write_options, "compression": _CODECS[suffix]} if suffix else write_options,
        read_options,
    )


def flatten_nested(df: DataFrame) -> DataFrame:
    """Flatten for CSV: structs become dotted columns, scalar arrays are joined by "; ", other nested types are JSON."""

    def flatten_column(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten_column(
                    column[field.name], f"{name}.{field.name}", field.dataType
                )
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, AtomicType
        ):
            yield array_join(column.cast("array<string>"), "; ").alias(name)
        else:
            yield (
                column if isinstance(data_type, AtomicType) else to_json(column)
            ).alias(name)

    return df.select(
        *[
            leaf
            for field in df.schema
            for leaf in flatten_column(
                df[f"`{field.name}`"], field.name, field.dataType
            )
        ]
    )


def write_files(
    df: DataFrame, path: str, file_format: str = "parquet", partition_by: Names = ()
) -> None:
    """Write a DataFrame to a new directory, partitioned by ``partition_by``. Fail if the path already exists."""
    source, options, _ = get_format_options(file_format)
    df.write.save(path, source, "errorifexists", as_list(partition_by), **options)


def read_files(
    spark: SparkSession,
    paths: Names,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read files or a partitioned directory, returning the columns in ``schema`` order."""
    source, _, defaults = get_format_options(file_format)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.load(as_list(paths), source, schema, **{**defaults, **options})
    return df.selectExpr(*[f"`{name}`" for name in schema.names])


def content_fingerprint(text: ColumnLike) -> Column:
    """Return a truncated SHA-256 hash of the content, or an empty string for null."""
    return coalesce(substring(sha2(text, 256), 1, 24), lit(""))


def read_landed_files(
    spark: SparkSession, folder: str, file_kind: str | None = None
) -> DataFrame:
    """Read downloads laid out as ``<folder>/<file_kind>/<request_key>/<file>`` into a ``landed_files`` table.

    If ``file_kind`` is given, ``folder`` is that kind's directory, and a file directly in it is its own request. Each
    file becomes one row. Its ``page_no`` is the last number in its name before the extensions, defaulting to 1.
    """
    files = spark.read.text(str(folder), wholetext=True, recursiveFileLookup=True)
    file_name = relative_file_path(locate(spark, folder)[1].toUri().getPath())
    metadata_columns = download_metadata_columns(
        file_name, col("_metadata.file_modification_time"), file_kind
    )
    return files.select(*metadata_columns, col("value").alias("file_text"))


def download_metadata_columns(
    file_name: Column, modified_at: Column, file_kind: str | None = None
) -> list[Column]:
    """Derive the ``landed_files`` metadata columns from a download's relative path and modification time."""
    file_name = concat(lit(f"{file_kind}/"), file_name) if file_kind else file_name
    stem = substring_index(substring_index(file_name, "/", -1), ".", 1)
    return [
        file_name.alias("file_name"),
        split_part(file_name, lit("/"), lit(1)).alias("file_kind"),
        split_part(file_name, lit("/"), lit(2)).alias("request_key"),
        coalesce(whole_number(regexp_extract(stem, r"(\d+)\D*$", 1)), lit(1)).alias(
            "page_no"
        ),
        convert_timezone(None, lit("UTC"), modified_at).alias("landed_at"),
    ]
