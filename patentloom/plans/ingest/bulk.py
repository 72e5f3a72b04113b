"""Ingest bulk releases into typed, partitioned datasets, and upsert newer releases into a stored table."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, lit, row_number, struct, when

from patentloom.functions.columns import Names, as_list
from patentloom.functions.identifiers import series_code
from patentloom.operators.ordering import first_per_key
from patentloom.operators.partitioning import (
    TARGET_PARTITIONS,
    Partitioning,
    choose_partition_column,
    derive_partitions,
    distinct_counts,
)
from patentloom.session import checkpoint, checkpoint_to_parquet
from patentloom.sources.delimited import (
    QUOTED_TSV,
    DelimitedFiles,
    landed_delimited,
    read_delimited,
    cast_records,
)
from patentloom.sources.schemas import BULK_HEADER_ALIASES, BULK_LAYOUTS
from patentloom.sources.store import OutputFolder, SavedTable
from patentloom.sources.tables import Tables, read_table

BULK_TABLES = (
    "patents",
    "inventors",
    "patent_inventors",
    "patent_assignees",
    "patent_classes",
    "locations",
)


def save_dataset(
    df: DataFrame,
    output: OutputFolder,
    name: str,
    partition: Partitioning,
    file_format: str = "parquet",
) -> None:
    """Write a DataFrame as a dataset partitioned by the existing or derived ``partition`` columns."""
    partitioned_df, partition_columns = derive_partitions(df, partition)
    output.table(name, file_format, partition_columns).replace(partitioned_df)


def quarantine_bad_records(records: DataFrame, quarantine: SavedTable) -> DataFrame:
    """Write the raw records with a non-null ``problem`` to the quarantine table and return the valid records."""
    records = checkpoint(records)
    quarantine.replace(
        records.filter("problem IS NOT NULL").select("file_name", "problem", "record")
    )
    return records.filter("problem IS NULL").drop("problem", "record")


def bulk_table_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    layout: Mapping[str, str] | None = None,
    release: str | None = None,
    paths: Names | None = None,
    range_bytes: int | None = None,
    partition: Partitioning | None = None,
    file_format: str = "parquet",
    save_as: str | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
    refresh: bool = False,
) -> DataFrame:
    """Ingest a TSV bulk release into a typed, partitioned dataset, and quarantine invalid records.

    By default, all landed ``bulk_tsv`` files are read as the patent table. ``table`` selects files by request key,
    unless ``release`` overrides that key (e.g. for the table's pre-grant version). ``paths`` reads files or archives
    from disk instead, in splits of ``range_bytes``. The schema comes from the known table or from ``layout``, which
    maps column names to types. Columns are resolved by each file's header.

    ``partition`` defaults to the column whose cardinality is closest to 20. Set ``save_as`` to the name of an input
    table, such as ``patent_inventors``, to let the analyses read the dataset from ``out_dir``. The saved dataset is
    read back and returned with each record's ``file_name`` and the ``partition_column``.

    A fully written dataset is reused. With ``refresh``, it is reused only if a previous refresh built it from files
    with the same names and content, so a scheduled run rebuilds it only when the release has changed.
    """
    table, release = table or "patent", release or table
    if not (layout := layout or BULK_LAYOUTS.get(table)):
        raise ValueError(
            f"{table!r} needs a layout, or bulk_header_ingest; known tables are {sorted(BULK_LAYOUTS)}"
        )
    output = OutputFolder(spark, out_dir, overwrite)
    name = save_as or release or table
    dataset = output.table(name)

    @cache
    def read_source() -> DelimitedFiles:
        if paths is not None:
            return read_delimited(spark, paths, QUOTED_TSV, range_bytes=range_bytes)
        files = Tables(spark, data_dir).landed("bulk_tsv")
        return landed_delimited(
            files.filter(col("request_key") == release) if release else files,
            QUOTED_TSV,
        )

    # Store the fingerprint in the schema metadata so that an interrupted run cannot leave it out of sync with the data.
    source_metadata = {"fingerprint": read_source().fingerprint()} if refresh else {}
    if (
        overwrite
        or not dataset.exists()
        or (refresh and dataset.schema()["file_name"].metadata != source_metadata)
    ):
        records = cast_records(
            read_source().records, layout, BULK_HEADER_ALIASES.get(table)
        )
        valid_df = quarantine_bad_records(
            records, output.table(f"{name}_quarantine")
        ).select(*layout, "file_name")
        if partition is None:
            partition = choose_partition_column(valid_df.drop("file_name"))
        save_dataset(
            valid_df.withMetadata("file_name", source_metadata),
            output,
            name,
            partition,
            file_format,
        )
    return dataset.read().withColumn(
        "partition_column", lit(",".join(dataset.partition_columns()))
    )


def bulk_series_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "patent_inventors",
    partition: Partitioning | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a table partitioned by derived columns. Defaults to ``patent_inventors`` by patent series code.

    Patent numbers increase over time, so their first two characters partition the rows by patent age and kind.
    """
    output = OutputFolder(spark, out_dir, overwrite)
    name = f"{table}_dataset"
    if overwrite or not output.table(name).exists():
        partition = (
            {"series_code": series_code("patent_id")}
            if partition is None
            else partition
        )
        save_dataset(read_table(spark, data_dir, table), output, name, partition)
    return output.table(name).read()


def partition_column_choice(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Names = BULK_TABLES,
    target: int = TARGET_PARTITIONS,
) -> DataFrame:
    """Count the distinct values in each column of the bulk tables and flag each table's best partition column."""
    inputs = Tables(spark, data_dir)
    profiles = (
        distinct_counts(inputs[name]).withColumn("table_name", lit(name))
        for name in as_list(tables)
    )
    rank_window = Window.partitionBy("table_name").orderBy(
        F.abs(col("distinct_values") - target), "column_no"
    )
    return reduce(DataFrame.union, profiles).select(
        "table_name",
        "column_name",
        "distinct_values",
        (row_number().over(rank_window) == 1).alias("chosen"),
    )


def upsert(target_df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes``, which has one row per key and a subset of the columns, into ``target_df``.

    Updates and inserts are computed separately. A full outer join would shuffle the entire target table even for a
    few changes, whereas this approach shuffles only its keys.
    """
    value_columns = changes.drop(key).columns
    new_values = changes.select(key, struct(*value_columns).alias("_new"))
    update_exprs = {
        name: expr(f"if(_new IS NULL, `{name}`, _new.`{name}`)")
        for name in value_columns
    }
    updated_df = (
        target_df.join(new_values, key, "left").withColumns(update_exprs).drop("_new")
    )
    return updated_df.unionByName(
        changes.join(target_df.select(key), key, "left_anti"), allowMissingColumns=True
    )


def _classify_changes(
    changes: DataFrame, baseline_df: DataFrame, key: str
) -> DataFrame:
    """Add an ``outcome`` column marking each change as inserted, updated or unchanged relative to the baseline."""
    values = struct(*changes.drop(key).columns)
    outcome = (
        when(isnull("_old"), "inserted")
        .when(col("_old") == values, "unchanged")
        .otherwise("updated")
    )
    joined_df = changes.join(baseline_df.select(key, values.alias("_old")), key, "left")
    return joined_df.withColumn("outcome", outcome).drop("_old")


def bulk_release_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    paths: Names | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Upsert the landed release into a stored copy of ``patents``.

    Records are deduplicated by patent, keeping the most recently landed. Abstracts, which releases lack, are
    preserved, and no rows are deleted. ``outcome`` is relative to ``patents``, so it does not depend on how releases
    were batched across runs. ``overwrite`` starts from a fresh copy.

    ``paths`` reads the release from files or archives on disk, using file name order as the landing order.
    """
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, out_dir, overwrite)
    target_table = output.table("merged_patents")
    layout = BULK_LAYOUTS["patent"]
    if paths is None:
        source = landed_delimited(tables.landed("bulk_tsv"), QUOTED_TSV)
        order = ["landed_at", "file_name", "record_no"]
    else:
        source = read_delimited(spark, paths, QUOTED_TSV)
        order = ["file_name", "record_no"]
    records = cast_records(source.records, layout, BULK_HEADER_ALIASES["patent"])
    valid_df = quarantine_bad_records(
        records, output.table("merged_patents_quarantine")
    )
    latest_df = first_per_key(valid_df, "patent_id", list(map(desc, order)))
    if target_table.exists() and not overwrite:
        target_df = target_table.read()
    else:
        target_df = tables["patents"].withColumn("outcome", lit("unchanged"))
    changes = checkpoint_to_parquet(
        _classify_changes(latest_df.select(*layout), tables["patents"], "patent_id")
    )
    target_table.replace(upsert(target_df, changes, "patent_id"))
    return target_table.read()
