"""Parse delimited text from landed files in a table or from large files on disk, using the same grammar for both."""

import posixpath
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    length,
    lit,
    lower,
    nullif,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from patentloom.functions.columns import ColumnLike, Names, as_column, as_list
from patentloom.functions.parsing import parse_as
from patentloom.session import checkpoint, create_literal_df
from patentloom.sources.archives import DECOMPRESSED_SUFFIX, unpack_archives
from patentloom.sources.files import (
    FILE_IDENTITY,
    content_fingerprint,
    locate,
    relative_file_path,
)
from patentloom.sources.line_ranges import LineRules, RangedFiles

_QUOTED_TEXT = r'(?:[^"]++|"")*+'

FileFilter = Callable[[DataFrame], DataFrame]


class Dialect(NamedTuple):
    """Quoting or escaping rules for separators and line breaks: a regex for one raw field and a function to decode it.

    ``line_rules`` express the same grammar per line. The patterns never backtrack, so they run in linear time and
    constant stack space regardless of field length.
    """

    separator: str
    field_pattern: str
    value_of: Callable[[Column], Column]
    line_rules: LineRules

    @property
    def record_pattern(self) -> str:
        return rf"(?s)(?!\z)({self.field_pattern}(?:[{self.separator}]{self.field_pattern})*+)(?:\r?\n|\z)"

    def records(self, text: ColumnLike) -> Column:
        """Split a file's text into records, including the header."""
        return regexp_extract_all(_restore_crlf(text), lit(self.record_pattern), 1)

    def first_record(self, text: ColumnLike) -> Column:
        """Return the first record of the text, without its line ending."""
        return regexp_extract(_restore_crlf(text), self.record_pattern, 1)

    def fields(self, record: ColumnLike) -> Column:
        """Split a record into its decoded field values."""
        field = lit(rf"(?s)[{self.separator}]({self.field_pattern})")
        return transform(
            regexp_extract_all(concat(lit(self.separator), record), field, 1),
            self.value_of,
        )


def _restore_crlf(text: ColumnLike) -> Column:
    text = as_column(text)
    return when(text.endswith("\r"), concat(text, lit("\n"))).otherwise(text)


def quoted_dialect(separator: str) -> Dialect:
    """Build a dialect whose fields may be double-quoted, with embedded quotes escaped by doubling.

    A quote that is not closed right before a separator or line ending is literal, so it cannot corrupt other records.
    """
    closed_field = rf'"{_QUOTED_TEXT}"(?=[{separator}]|\r?\z)'
    unclosed_field = rf'"{_QUOTED_TEXT}\z'
    ends_in_quotes = rf"(?:(?!{unclosed_field})(?>{closed_field}|[^{separator}]*+)[{separator}])*+{unclosed_field}"

    def unquote_field(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(
            field.startswith('"') & field.rlike(rf'\A"{_QUOTED_TEXT}"\z'), unquoted
        ).otherwise(field)

    def matches(line: Column, pattern: str) -> Column:
        return line.contains('"') & line.rlike(rf"\A{pattern}")

    rules = LineRules(
        opens=lambda line: matches(line, ends_in_quotes),
        stays_open=lambda line: ~line.contains('"')
        | matches(line, rf'{_QUOTED_TEXT}(?:\z|"[{separator}]{ends_in_quotes})'),
        closes=lambda line: when(
            matches(line, f'{_QUOTED_TEXT}"'), matches(line, closed_field[1:])
        ),
    )
    field = rf'(?>"{_QUOTED_TEXT}"(?=[{separator}]|\r?\n|\z)|(?:[^{separator}\r\n]++|\r(?!\n))*+)'
    return Dialect(separator, field, unquote_field, rules)


def _unescape(field: Column) -> Column:
    return when(
        field.contains("\\"), regexp_replace(field, r"(?s)\\(.)", "$1")
    ).otherwise(field)


def _has_trailing_escape(line: Column) -> Column:
    return line.endswith("\\") & line.rlike(r"(?s)\A(?:[^\\]++|\\.)*+\\\z")


QUOTED_TSV = quoted_dialect("\t")
QUOTED_CSV = quoted_dialect(",")
ESCAPED_TSV = Dialect(
    "\t",
    r"(?:[^\\\t\r\n]++|\\.?|\r(?!\n))*+",
    _unescape,
    LineRules(
        _has_trailing_escape,
        _has_trailing_escape,
        closes=lambda line: lit(True),
        may_end_open=True,
    ),
)
DIALECTS = {"quoted": QUOTED_TSV, "backslashed": ESCAPED_TSV, "commas": QUOTED_CSV}


class DelimitedFiles(NamedTuple):
    """Delimited files, each with its own header.

    Both DataFrames have ``file_name``, ``request_key``, a content ``fingerprint`` and the column names in ``header``
    (null for a file with no content). ``records`` adds the raw ``record``, its 1-based ``record_no`` and its
    ``fields``. Records from the same file split (``piece``) are contiguous within a partition, and splits are
    numbered in ascending order.
    """

    files: DataFrame
    records: DataFrame

    def fingerprint(self) -> str:
        """Return a checksum that changes when any file's name or content changes."""
        aggregates = count("*"), F.sum(xxhash64(*FILE_IDENTITY).cast("decimal(38)"))
        return self.files.select(concat_ws(":", *aggregates)).first()[0]


def landed_delimited(
    files: DataFrame, dialect: Dialect, choose: FileFilter | None = None
) -> DelimitedFiles:
    """Parse landed files, preserving their other columns. ``choose`` filters the files by name and fingerprint."""
    text = col("file_text")
    files = files.withColumn("fingerprint", content_fingerprint(text))
    if choose:
        files = checkpoint(choose(files))
    files = files.withColumn("header", dialect.fields(dialect.first_record(text)))
    records = files.select(
        "*", posexplode(dialect.records(text)).alias("record_no", "record")
    )
    records = records.drop("file_text").filter("record_no > 0")
    records = records.withColumns({"fields": dialect.fields("record"), "piece": lit(0)})
    return DelimitedFiles(files.drop("file_text"), records)


def read_delimited(
    spark: SparkSession,
    paths: Names,
    dialect: Dialect,
    choose: FileFilter | None = None,
    range_bytes: int | None = None,
) -> DelimitedFiles:
    """Read delimited files or directories from disk. Files may be compressed and of any size.

    ``file_name`` is the path relative to the common root directory, and ``request_key`` is its first component.
    Even a single file with multiline fields is read in parallel, in splits of ``range_bytes``, and yields the same
    records as it would as a landed file. Files excluded by ``choose`` are read only once, to compute their
    fingerprints. A zip or xz archive is treated as a directory of its members; a corrupt one raises ``ValueError``.
    A large gzip file is decompressed once and then split like any other file.
    """

    def to_absolute_path(path: str) -> str:
        return locate(spark, path)[1].toUri().getPath()

    paths, staging_dirs, decompressed_paths = list(map(str, as_list(paths))), [], []
    if unpacked := unpack_archives(spark, paths, range_bytes):
        if corrupt_member := unpacked.members.filter("problem IS NOT NULL").first():
            raise ValueError(f"{corrupt_member.path}: {corrupt_member.problem}")
        staging_dirs, decompressed_paths = [unpacked.folder], unpacked.inflated
    reader = RangedFiles(
        spark, paths + staging_dirs, dialect.line_rules, range_bytes, decompressed_paths
    )
    if not (physical_paths := [unquote(urlparse(uri).path) for uri in reader.paths]):
        raise ValueError(f"no files in {paths}")
    staging_prefix = to_absolute_path(unpacked.folder) if unpacked else ""
    original_paths = {
        staging_prefix + path + DECOMPRESSED_SUFFIX: path for path in decompressed_paths
    }
    logical_paths = [
        original_paths.get(path, path.removeprefix(staging_prefix))
        for path in physical_paths
    ]
    root = posixpath.commonpath(
        [*map(to_absolute_path, paths), *map(posixpath.dirname, logical_paths)]
    )
    file_names = [
        (physical[1:], posixpath.relpath(logical, root))
        for physical, logical in zip(physical_paths, logical_paths)
    ]
    file_names = create_literal_df(spark, file_names, "place string, file_name string")
    files = file_names.join(
        reader.files.withColumn("place", relative_file_path("/", "path")),
        "place",
        "left",
    ).select(
        "path",
        "file_name",
        substring_index("file_name", "/", 1).alias("request_key"),
        coalesce("fingerprint", lit("")).alias("fingerprint"),
        dialect.fields(_strip_line_ending(coalesce("header", lit("")), dialect)).alias(
            "header"
        ),
    )
    files = checkpoint(choose(files) if choose else files)
    records = reader.records(files.filter("path IS NOT NULL"))
    records = records.withColumn("record", _strip_line_ending(col("record"), dialect))
    return DelimitedFiles(
        files.drop("path"), records.withColumn("fields", dialect.fields("record"))
    )


def _strip_line_ending(record: Column, dialect: Dialect) -> Column:
    return when(record.endswith("\r"), dialect.first_record(record)).otherwise(record)


def read_exported_csv(
    spark: SparkSession,
    paths: Names,
    schema: str,
    null_value: str = "NA",
    literal_columns: Sequence[str] = (),
) -> DataFrame:
    """Read CSV from other tools, which write null as ``null_value`` and may add or reorder columns.

    The null marker is kept as text in ``literal_columns``; list country columns there, since NA is Namibia. Blank
    lines are skipped, short records are padded with nulls, and a file with a missing column raises ``ValueError``.
    """
    target_schema, (files, records) = StructType.fromDDL(schema), read_delimited(
        spark, paths, QUOTED_CSV
    )
    header_names = transform("header", lambda name: lower(name))
    missing_columns = array_except(
        lit([name.lower() for name in target_schema.names]), header_names
    )
    if (
        invalid_file := files.filter(
            (size(missing_columns) > 0) & (col("fingerprint") != "")
        )
        .select("file_name", missing_columns)
        .first()
    ):
        raise ValueError(f"{invalid_file[0]} lacks the columns {invalid_file[1]}")

    def cast_field(field):
        text = get_field(find_header_index(field.name.lower()))
        text = text if field.name in literal_columns else nullif(text, lit(null_value))
        return text.try_cast(field.dataType).alias(field.name)

    return (
        records.filter("record != ''")
        .withColumn("header", header_names)
        .select(*map(cast_field, target_schema))
    )


def find_header_index(*names: str) -> Column:
    """Return the 0-based header index of the first of ``names`` that is present in the header."""
    return (
        coalesce(*[nullifzero(array_position("header", name)) for name in names]).cast(
            "int"
        )
        - 1
    )


def get_field(position: Column) -> Column:
    """Return the field at ``position``. Only empty fields become null, so NA is kept as text."""
    return nullif(get("fields", position), lit(""))


def validate_fields(
    raw_values: Mapping[str, Column], types: Mapping[str, str]
) -> Column:
    """Return an error message if the field count differs from the header's or a value cannot be parsed as its type."""
    error = when(
        ~array_size("fields").eqNullSafe(array_size("header")), "wrong number of fields"
    )
    for name, data_type in types.items():
        if data_type != "string":
            is_invalid = (
                raw_values[name].isNotNull()
                & parse_as(raw_values[name], data_type).isNull()
            )
            error = error.when(is_invalid, f"{name} is no {data_type}")
    return error


def cast_records(
    records: DataFrame,
    schema: Mapping[str, str],
    header_aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast ``fields`` to the typed columns of ``schema`` and report validation errors in ``problem``.

    Columns are matched to the header by name or by their entry in ``header_aliases``, in any order, and extra columns
    are ignored. They are matched by position only if no name matches and the column counts are equal.
    A record is invalid if its file is missing a column, if it has no value in the schema's first column, or if it
    fails :func:`validate_fields`. Only invalid records keep the raw ``record``.
    """
    header_indices = array(
        *[
            find_header_index(name, (header_aliases or {}).get(name, name))
            for name in schema
        ]
    )
    is_positional = (array_size(array_compact("_at")) == 0) & (
        array_size("header") == len(schema)
    )
    records = records.withColumn("_at", header_indices)
    records = records.withColumn(
        "_at", when(is_positional, lit(list(range(len(schema))))).otherwise(col("_at"))
    )
    positions = {name: get("_at", index) for index, name in enumerate(schema)}
    raw_values = {name: get_field(position) for name, position in positions.items()}
    header_errors = [
        when(position.isNull(), f"no {name} in the header")
        for name, position in positions.items()
    ]
    key = next(iter(schema))
    error = coalesce(
        *header_errors,
        validate_fields(raw_values, schema),
        when(raw_values[key].isNull(), f"no {key}"),
    )
    typed_values = {
        name: parse_as(raw_values[name], data_type)
        for name, data_type in schema.items()
    }
    validated = records.withColumns({**typed_values, "problem": error})
    validated = validated.withColumn(
        "record", expr("if(problem IS NULL, NULL, record)")
    )
    return validated.drop("fields", "header", "_at", *{"fingerprint"} - set(schema))
