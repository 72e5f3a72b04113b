"""Ingest bulk tables with schema inference: read column names from the headers and infer types from the values."""

import re
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import StructField

from patentloom.functions.columns import Names
from patentloom.functions.parsing import iso_day, parse_as
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.operators.partitioning import Partitioning, choose_partition_column
from patentloom.plans.ingest.bulk import save_dataset
from patentloom.session import checkpoint, run_concurrently
from patentloom.sources.delimited import (
    ESCAPED_TSV,
    DIALECTS,
    QUOTED_TSV,
    DelimitedFiles,
    get_field,
    validate_fields,
    landed_delimited,
    find_header_index,
    read_delimited,
)
from patentloom.sources.store import OutputFolder, SavedTable, request_hash
from patentloom.sources.tables import Tables

LANDED_DIALECTS = {"bulk_tsv": QUOTED_TSV, "class_tsv": ESCAPED_TSV}

# Match only integers that round-trip to the same string, so that IDs keep their leading zeros.
_INTEGER_PATTERN = r"\A(?:0|-?[1-9][0-9]{0,17})\z"
_REJECTION_REASON_SQL = """CASE
    WHEN header IS NULL THEN 'no content'
    WHEN array_contains(header, '') THEN 'empty name in the header'
    WHEN size(array_distinct(header)) < size(header) THEN 'repeated name in the header'
END"""
_CELL_SCHEMA = "column_name string, column_type string, cell_value string"


def bulk_header_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    paths: Names | None = None,
    dialect: str = "quoted",
    types: Mapping[str, str] | None = None,
    partition: Partitioning | None = None,
    file_format: str = "parquet",
    max_names: int = 2000,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Ingest delimited tables into partitioned datasets with inferred schemas, and return one row per cell.

    Ingests every table in the landed ``bulk_tsv`` and ``class_tsv`` files unless ``table`` selects one. With
    ``paths``, that table's files are read from disk in the ``quoted``, ``backslashed`` or ``commas`` dialect.

    A table's columns are the union of its file headers. A column is inferred as ``bigint`` or ``date`` if all its
    values match that type, unless overridden in ``types``. ``partition`` defaults to the column whose cardinality is
    closest to 20. Datasets are written to ``datasets/<table>``, and rejected files and invalid records to
    ``quarantines/<table>``. More than ``max_names`` tables per run or columns per table is treated as an input error.
    """
    if dialect not in DIALECTS:
        raise ValueError(
            f"unknown dialect {dialect!r}; known dialects are {list(DIALECTS)}"
        )
    if table is None and (paths is not None or types or partition is not None):
        raise ValueError("paths, types and partition belong to one table, so name it")
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)

    def ingest_table(name: str) -> DataFrame:
        folder = (
            name
            if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name)
            else f"table_{request_hash({'name': name})}"
        )
        dataset = output.table(f"datasets/{folder}")
        if overwrite or not dataset.exists():
            source = (
                _read_landed_table(tables, name)
                if paths is None
                else read_delimited(spark, paths, DIALECTS[dialect])
            )
            typed_df = _parse_typed_rows(
                source, types or {}, output.table(f"quarantines/{folder}"), max_names
            )
            data_df = typed_df.drop("file_name", "record_no")
            columns = (
                choose_partition_column(data_df)
                if partition is None and data_df.columns
                else partition or ()
            )
            save_dataset(typed_df, output, f"datasets/{folder}", columns, file_format)
        return _cells(dataset).select(lit(name).alias("table_name"), "*")

    if table is None:
        landed = tables["landed_files"].filter(col("file_kind").isin(*LANDED_DIALECTS))
        names = _collect_bounded_names(
            landed.select("request_key").distinct(), "tables", max_names
        )
    else:
        names = [table]
    empty_df = spark.createDataFrame(
        [], f"table_name string, file_name string, record_no int, {_CELL_SCHEMA}"
    ).limit(0)
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(ingest_table, name) for name in names]),
        empty_df,
    )


def _collect_bounded_names(names: DataFrame, label: str, max_names: int) -> list[str]:
    if len(rows := names.limit(max_names + 1).collect()) > max_names:
        raise ValueError(
            f"the files name more than {max_names} {label}; if that is right, raise max_names"
        )
    return [row[0] for row in rows]


def _read_landed_table(tables: Tables, name: str) -> DelimitedFiles:
    sources = [
        landed_delimited(
            tables.landed(kind).filter(col("request_key") == name), dialect
        )
        for kind, dialect in LANDED_DIALECTS.items()
    ]
    return DelimitedFiles(*(reduce(DataFrame.union, dfs) for dfs in zip(*sources)))


def _sanitize_column_names(headers: list[str]) -> dict[str, str]:
    """Map headers to column names, renaming any that would be invalid or ambiguous in Spark or a file format."""
    used_names, names = {"file_name", "record_no"}, {}
    for position, header in enumerate(headers, 1):
        name = (
            header
            if re.fullmatch("[A-Za-z][A-Za-z0-9_]*", header)
            else f"column_{position}"
        )
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names[header] = name
    return names


def _parse_typed_rows(
    source: DelimitedFiles,
    types: Mapping[str, str],
    quarantine: SavedTable,
    max_names: int,
) -> DataFrame:
    """Return valid records as typed columns, with the original headers in column metadata, and quarantine the rest."""
    header_df = source.files.filter(f"{_REJECTION_REASON_SQL} IS NULL").selectExpr(
        "file_name", "posexplode(header) AS (place, heading)"
    )
    first_seen = header_df.groupBy("heading").agg(
        expr("min(struct(file_name, place)) AS seen")
    )
    headers = _collect_bounded_names(first_seen.sort("seen"), "columns", max_names)
    if unknown_columns := sorted(set(types) - set(headers)):
        raise ValueError(f"unknown columns {unknown_columns}; the files have {headers}")
    raw_values = {header: get_field(find_header_index(header)) for header in headers}
    cells = array(*raw_values.values()).cast("array<string>")
    records = source.records.filter(f"{_REJECTION_REASON_SQL} IS NULL").withColumn(
        "problem", validate_fields(raw_values, types)
    )
    invalid_record = expr("if(problem IS NULL, NULL, record) AS record")
    records = checkpoint(
        records.select(
            "file_name", "piece", "problem", invalid_record, cells.alias("cells")
        )
    )
    file_checks = source.files.selectExpr(
        "file_name",
        f"{_REJECTION_REASON_SQL} AS problem",
        "array_join(header, '\\t') AS record",
    )
    valid_df = records.filter("problem IS NULL")

    values = {header: get("cells", index) for index, header in enumerate(headers)}
    _, inferred_types, numbered_df = run_concurrently(
        quarantine.spark,
        lambda: quarantine.replace(
            file_checks.union(records.select(*file_checks.columns)).filter(
                "problem IS NOT NULL"
            )
        ),
        lambda: _infer_types(
            valid_df,
            {header: value for header, value in values.items() if header not in types},
        ),
        lambda: _number_within_files(valid_df),
    )
    typed_columns = [
        parse_as(values[header], types.get(header) or inferred_types[header]).alias(
            name, metadata={"heading": header}
        )
        for header, name in _sanitize_column_names(headers).items()
    ]
    return numbered_df.select(*typed_columns, "file_name", "record_no")


def _infer_types(df: DataFrame, columns: Mapping[str, Column]) -> dict[str, str]:
    type_exprs = [
        when(bool_and(column.rlike(_INTEGER_PATTERN)), "bigint")
        .when(bool_and(when(column.isNotNull(), iso_day(column).isNotNull())), "date")
        .otherwise("string")
        for column in columns.values()
    ]
    return dict(zip(columns, df.select(*type_exprs).first())) if type_exprs else {}


def _number_within_files(records: DataFrame) -> DataFrame:
    """Add a per-file ``record_no`` to checkpointed records without sorting them. Only per-split counts are shuffled."""
    records = records.withColumn("serial", monotonically_increasing_id())
    split_stats = records.groupBy("file_name", "piece").agg(
        count("*").alias("n"), F.max("serial").alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy("file_name").orderBy("piece"))
    offsets = split_stats.select(
        "file_name", "piece", (running_count - col("last")).alias("shift")
    )
    offsets = broadcast_if_small(checkpoint(offsets))
    return lookup_join(records, offsets, ["file_name", "piece"]).withColumn(
        "record_no", expr("serial + shift")
    )


def _cells(dataset: SavedTable) -> DataFrame:
    def build_cell_struct(field: StructField) -> Column:
        header = lit(field.metadata["heading"])
        data_type = lit(field.dataType.simpleString())
        return struct(header, data_type, col(field.name).cast("string").alias("value"))

    cells = array(
        *[
            build_cell_struct(field)
            for field in dataset.schema()
            if "heading" in field.metadata
        ]
    )
    cells = inline(cells.cast(f"array<struct<{_CELL_SCHEMA}>>"))
    return dataset.read().select("file_name", col("record_no").cast("int"), cells)
