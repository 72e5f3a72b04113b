"""Schema-on-read JSON ingestion: store complete records so that any field can be listed and selected later."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patentloom.functions.columns import Names, as_list
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.operators.json_fields import (
    discover_fields,
    extract_json_field,
    explode_json_values,
)
from patentloom.sources.json_records import (
    LAYOUTS,
    Layout,
    landed_records,
    parse_landed_json,
    read_json_files,
)
from patentloom.sources.requests import read_request, save_requests
from patentloom.sources.store import OutputFolder, request_hash
from patentloom.sources.tables import Tables

RECORDS, FIELDS = "json_records", "json_fields"
_RECORD_KEY = ("file_name", "record_no", "file_kind")


def json_all_fields_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    file_kind: str | None = None,
    records_at: Names | None = None,
    out_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Ingest all fields of JSON results without a predefined schema, and return one row per value in each record.

    Reads the landed pages and bundles by default, optionally filtered by ``file_kind``. If ``folder`` is set, its
    files are read instead and may be of any size. ``records_at`` is the key path to a file's record array, such as
    ``["response", "docs"]``. Use an empty path for a top-level array or single record, and ``"*"`` for an entity
    payload.

    Complete records are saved by request in ``json_records``, each field and its narrowest type in ``json_fields``,
    and unreadable files in ``json_records_quarantine``. Ingestion is incremental: each run adds only new files.
    """
    output = OutputFolder(spark, out_dir, overwrite)
    _save_records(Tables(spark, data_dir), output, folder, file_kind, records_at)
    values = explode_json_values(output.table(RECORDS).read(), _RECORD_KEY)
    fields = _get_or_discover_fields(output, values).select(
        "file_kind", "field_path", "field_type"
    )
    return lookup_join(
        values, broadcast_if_small(fields), ["file_kind", "field_path"]
    ).selectExpr(
        "file_name",
        "int(record_no) AS record_no",
        "value_path",
        "file_kind",
        "field_path",
        "field_type",
        "text_value",
        "if(field_type = 'bigint', bigint_value, NULL) AS bigint_value",
        "if(field_type = 'bigint', NULL, double_value) AS double_value",
    )


def json_field_table(
    spark: SparkSession,
    data_dir: str,
    *,
    file_kind: str = "search_page",
    fields: Names | Mapping[str, str] | None = None,
    request_key: str | None = None,
    max_fields: int = 2000,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract fields from the saved JSON records of one kind into columns. Defaults to all search result fields.

    Each column is named after its field path, without the leading slash, unless ``fields`` maps names to paths.
    Fields nested in arrays become array columns. If ``out_dir`` has no records yet, the landed files are ingested.
    Exceeding ``max_fields`` raises ``ValueError``, since dynamic JSON keys could produce an unbounded schema.
    """
    output = OutputFolder(spark, out_dir)
    if not (table := output.table(RECORDS)).exists():
        _save_records(Tables(spark, data_dir), output, file_kind=file_kind)
    field_catalog = _get_or_discover_fields(output).filter(
        col("file_kind") == file_kind
    )
    if fields is not None:
        paths = (
            list(fields.values()) if isinstance(fields, Mapping) else as_list(fields)
        )
        field_catalog = field_catalog.filter(col("field_path").isin(paths))
    by_path = {
        row.field_path: row for row in field_catalog.limit(max_fields + 1).collect()
    }
    paths = sorted(by_path) if fields is None else paths
    if len(by_path) > max_fields:
        raise ValueError(
            f"the records have more than {max_fields} fields; choose some, or raise max_fields"
        )
    if unknown_paths := sorted(set(paths) - set(by_path)):
        raise ValueError(
            f"no {file_kind} record has a value at {unknown_paths}; the table {FIELDS} lists the fields"
        )

    records = table.read() if request_key is None else read_request(table, request_key)
    lineage_columns = ["file_name", "record_no", "request_key"]
    names = (
        fields
        if isinstance(fields, Mapping)
        else [_column_name(path, lineage_columns) for path in paths]
    )
    columns = [
        extract_json_field(
            "record", path, by_path[path].field_type, by_path[path].n_lists
        )
        for path in paths
    ]
    aliased_columns = [column.alias(name) for name, column in zip(names, columns)]
    return records.filter(col("file_kind") == file_kind).select(
        *lineage_columns, *aliased_columns
    )


def _column_name(path: str, reserved_names: list[str]) -> str:
    return path or "record" if path[1:].lower() in ("", *reserved_names) else path[1:]


def _save_records(
    tables: Tables,
    output: OutputFolder,
    folder: str | None = None,
    file_kind: str | None = None,
    records_at: Names | None = None,
) -> None:
    layouts = LAYOUTS if file_kind is None else {file_kind: LAYOUTS.get(file_kind)}
    if records_at is not None:
        path = tuple(as_list(records_at))
        inferred_kind = next(
            (kind for kind, layout in LAYOUTS.items() if layout.path == path), "json"
        )
        layouts = {file_kind or inferred_kind: LAYOUTS.get(inferred_kind, Layout(path))}
    if None in layouts.values() or (folder is not None and len(layouts) > 1):
        raise ValueError(
            f"say where the records lie, by records_at or by one of the kinds {list(LAYOUTS)}"
        )
    if folder is None:
        landed = tables.landed(*layouts)
        save_requests(
            landed,
            lambda df: parse_landed_json(df, layouts),
            landed_records,
            output,
            RECORDS,
            "parquet",
        )
    else:
        files, extract_records = read_json_files(
            tables.spark, folder, *next(iter(layouts.items()))
        )
        save_requests(files, lambda df: df, extract_records, output, RECORDS, "parquet")


def _get_or_discover_fields(
    output: OutputFolder, values: DataFrame | None = None
) -> DataFrame:
    """Return the field catalog, rebuilding it if it is missing or the records version in its metadata is stale."""
    records = output.table(RECORDS)
    fields = output.table(FIELDS)
    version = {"records": request_hash({"writes": records.live_folders()})}
    if not fields.exists() or fields.schema()["field_path"].metadata != version:
        values = (
            explode_json_values(records.read(), _RECORD_KEY)
            if values is None
            else values
        )
        fields.replace(
            discover_fields(values, ["file_kind"]).withMetadata("field_path", version)
        )
    return fields.read()
