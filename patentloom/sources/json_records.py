"""Read JSON into one row per record, from landed files or from files of any size on disk."""

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    expr,
    isnull,
    left,
    length,
    lit,
    map_filter,
    map_values,
    posexplode,
    sort_array,
    struct,
    substr,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from patentloom.functions.columns import first_element, holds
from patentloom.functions.parsing import is_json, parse_json
from patentloom.operators.joins import broadcast_if_small, lookup_join
from patentloom.session import (
    checkpoint,
    create_literal_df,
    rebind_to_session,
    checkpoint_to_parquet,
    clone_session,
)
from patentloom.sources import json_scan
from patentloom.sources.archives import DECOMPRESSED_SUFFIX, unpack_archives
from patentloom.sources.files import (
    download_metadata_columns,
    content_fingerprint,
    locate,
    relative_file_path,
)
from patentloom.sources.json_pages import BUNDLE_REPAIR_SUFFIX, EXAM_RECORD_SCHEMA
from patentloom.sources.json_scan import (
    MAX_RECORD_BYTES,
    FileSplit,
    to_record_batches,
    extract_records,
    find_split_points,
    scan_range_nesting,
)

LINEAGE_COLUMNS = (
    "file_name",
    "file_kind",
    "request_key",
    "page_no",
    "landed_at",
    "fingerprint",
)
# Path wildcard that matches the only field of a response that is not a count, total or error flag.
PAYLOAD = "*"


class Layout(NamedTuple):
    """The key ``path`` to a file's record array, and the suffix (``ending``) appended to retry a malformed file."""

    path: tuple[str, ...]
    ending: str = ""


LAYOUTS = {
    "search_page": Layout(("patents",)),
    "action_page": Layout(("response", "docs")),
    "exam_bundle": Layout(("PatentData",), BUNDLE_REPAIR_SUFFIX),
    "entity_page": Layout((PAYLOAD,)),
}


class JsonFiles(NamedTuple):
    """Scanned JSON files. ``files`` has their ``LINEAGE_COLUMNS``, a ``repaired`` flag and any error in ``problem``.

    ``records_of`` takes a subset of ``files`` and returns one row per record, with ``record_no`` and ``record``.
    """

    files: DataFrame
    records_of: Callable[[DataFrame], DataFrame]


def as_variant(text: Column) -> Column:
    """Parse JSON text into a variant, preserving all fields. Return null if it is invalid."""
    return when(is_json(text), try_parse_json(text))


def _create_parsing_session(spark: SparkSession) -> SparkSession:
    """Create a session that keeps the last value of a duplicate JSON key. By default, duplicate keys fail parsing."""
    return clone_session(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def _parse_entries(files: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Replace ``file_text`` with ``entries``, ``repaired`` and ``problem``, using the layout for each file's kind."""

    def dispatch_by_kind(build_expr: Callable[[Layout], Column]) -> Column:
        return coalesce(
            *[
                when(col("file_kind") == kind, build_expr(layout))
                for kind, layout in layouts.items()
            ]
        )

    def get_child(value: Column, key: str) -> Column:
        fields = try_variant_get(value, "$", "map<string, variant>")
        if key != PAYLOAD:
            return try_element_at(fields, lit(key))
        payloads = map_filter(
            fields,
            lambda name, _: ~name.isin("error", "count") & ~name.contains("total_"),
        )
        return when(F.size(payloads) == 1, first_element(map_values(payloads)))

    text = col("file_text")
    document = col("whole")
    repaired_document = as_variant(
        concat(
            text,
            dispatch_by_kind(lambda layout: lit(layout.ending or None).cast("string")),
        )
    )
    files = files.withColumn("whole", as_variant(text))
    files = files.withColumns(
        {"repaired": document.isNull(), "whole": coalesce(document, repaired_document)}
    )
    record_array = dispatch_by_kind(
        lambda layout: reduce(get_child, layout.path, document)
    )
    is_error_response = dispatch_by_kind(
        lambda layout: lit(PAYLOAD in layout.path)
    ) & try_variant_get(document, "$.error", "boolean")
    error = (
        when(text.isNull(), "no content")
        .when(document.isNull(), "not valid JSON")
        .when(is_error_response, "error response")
        .when(
            isnull("entries"),
            dispatch_by_kind(
                lambda layout: lit(f"no {'.'.join(layout.path) or 'top'} array")
            ),
        )
    )
    is_single_record = dispatch_by_kind(
        lambda layout: lit(not layout.path)
    ) & text.rlike(r"\A\s*\{")
    entries = when(is_single_record, array(document)).otherwise(
        try_variant_get(record_array, "$", "array<variant>")
    )
    files = files.withColumn("entries", entries)
    return files.withColumn("problem", error).drop("file_text", "whole")


def parse_landed_json(
    files: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse landed files into ``entries``, preserving all fields and reporting errors in ``problem``."""
    spark = files.sparkSession
    return rebind_to_session(
        spark,
        checkpoint(
            _parse_entries(
                rebind_to_session(_create_parsing_session(spark), files), layouts
            )
        ),
    )


def landed_records(opened: DataFrame) -> DataFrame:
    """Explode parsed files into one row per entry, with ``record`` as a variant."""
    entries = opened.select(
        *LINEAGE_COLUMNS, "repaired", posexplode("entries").alias("record_no", "record")
    )
    return entries.withColumn("record_no", col("record_no").cast("long") + 1)


def read_json_files(
    spark: SparkSession,
    folder: str,
    file_kind: str,
    layout: Layout | None = None,
    parse: Callable[[Column], Column] = as_variant,
    range_bytes: int = json_scan.RANGE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> JsonFiles:
    """Read a JSON file or directory one record at a time. Files are named as in ``read_landed_files``.

    ``parse`` converts a record's text to its value, or to null if it is invalid. As with landed files, one invalid
    record rejects the whole file. A file is also rejected if a record, or the envelope outside its arrays, exceeds
    ``max_record_bytes``. Files larger than ``range_bytes`` are split and read in parallel, including large gzip files
    after decompression. A file in any other codec is streamed by a single task.

    A zip or xz archive is treated as a directory of its members, which are also split. A file's ``fingerprint`` is
    derived from its records and envelope, and is independent of split boundaries and compression.
    """
    layout = layout or LAYOUTS[file_kind]
    parsing_session = _create_parsing_session(spark)
    scan = partial(
        _scan,
        parsing_session,
        depth=len(layout.path) + 1,
        range_bytes=range_bytes,
        max_bytes=max_record_bytes,
    )
    rows, members = _scan_with_archives(parsing_session, str(folder), scan, range_bytes)
    text = col("text").cast("string")
    is_record = col("array_no").isNotNull()
    rows = rows.withColumn(
        "hash", when(is_record, xxhash64("array_no", "text")).cast("decimal(19)")
    )
    rows = checkpoint_to_parquet(
        rows.withColumns(
            {"record": when(is_record, parse(text)), "text": when(~is_record, text)}
        )
    )

    split_keys = ["name", "array_no", "part"]
    aggregates = bool_or("broken").alias("broken"), F.sum("hash").alias("hash")
    split_stats = rows.withColumn("broken", is_record & isnull("record")).groupBy(
        *split_keys
    )
    split_stats = split_stats.agg(count("*").alias("n"), *aggregates)
    split_stats = checkpoint(
        split_stats.withColumn(
            "through",
            F.sum("n").over(Window.partitionBy(*split_keys[:2]).orderBy("part")),
        )
    )
    envelopes = rows.filter(~is_record).groupBy("name", "changed_at")
    envelopes = envelopes.agg(
        sort_array(collect_list(struct("part", "text")))["text"].alias("texts")
    )
    files = envelopes.join(
        split_stats.groupBy("name").agg(*aggregates), "name", "left"
    ).join(members, "name", "left")
    metadata_columns = download_metadata_columns(
        col("name"), coalesce("packed_at", "changed_at"), file_kind
    )
    files = files.select(
        "*", *metadata_columns, array_join("texts", "").alias("file_text")
    )
    files = files.withColumn(
        "fingerprint", content_fingerprint(concat_ws(":", "hash", "file_text"))
    )
    files = _parse_entries(files, {file_kind: layout})
    size_error = when(
        exists("texts", isnull), f"a value of more than {max_record_bytes} bytes"
    )
    error = coalesce(
        "damage", size_error, when(holds("broken"), "not valid JSON"), "problem"
    )
    array_no = try_variant_get(first_element("entries"), "$", "bigint")
    files = checkpoint(
        files.select(
            *LINEAGE_COLUMNS,
            "repaired",
            error.alias("problem"),
            "name",
            array_no.alias("array_no"),
        )
    )
    files, rows, split_stats = (
        rebind_to_session(spark, df) for df in (files, rows, split_stats)
    )

    def get_records(selected_files: DataFrame) -> DataFrame:
        selected_splits = broadcast_if_small(
            checkpoint(
                split_stats.join(
                    selected_files.filter("problem IS NULL"), split_keys[:2]
                )
            )
        )
        records = lookup_join(rows, selected_splits, split_keys, "inner").withColumn(
            "record_no", expr("through - n + index + 1")
        )
        return records.select(*LINEAGE_COLUMNS, "repaired", "record_no", "record")

    return JsonFiles(files, get_records)


def read_json_documents(
    spark: SparkSession, path: str, schema: str, **size_options: int
) -> DataFrame:
    """Read files of any size that each hold one object or one array of objects. Invalid files raise ``ValueError``."""
    files, get_records = read_json_files(
        spark,
        path,
        "table",
        Layout(()),
        partial(_parse_with_schema, schema),
        **size_options,
    )
    if invalid_file := files.filter("problem IS NOT NULL").first():
        raise ValueError(f"{invalid_file.name} in {path}: {invalid_file.problem}")
    return get_records(files).select("record.entry.*")


def read_exam_bundles(
    spark: SparkSession, folder: str, *extra_columns: str, **size_options: int
) -> JsonFiles:
    """Read examination record bundles from disk. The records have the columns of ``json_pages.bundled_records``."""
    files, get_records = read_json_files(
        spark,
        folder,
        "exam_bundle",
        parse=partial(_parse_with_schema, EXAM_RECORD_SCHEMA),
        **size_options,
    )
    columns = (
        "file_name",
        "fingerprint",
        "int(record_no) AS record_no",
        "request_key",
        "repaired",
        "record.entry.patentCaseMetadata AS case_metadata",
        "record.entry.prosecutionHistoryDataBag AS history_bag",
    )
    return JsonFiles(
        files,
        lambda selected_files: get_records(selected_files).selectExpr(
            *columns, *extra_columns
        ),
    )


def _parse_with_schema(schema: str, text: Column) -> Column:
    """Parse a record's declared fields into ``entry``. The outer struct distinguishes null from invalid records."""
    return when(is_json(text), struct(parse_json(text, schema).alias("entry")))


def _scan_with_archives(
    spark: SparkSession, folder: str, scan: Callable, range_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned rows of all files and archive members, and each member's timestamp and extraction error."""
    if not (unpacked := unpack_archives(spark, [folder], range_bytes)):
        return scan(folder), create_literal_df(
            spark, [], "name string, packed_at timestamp, damage string"
        ).limit(0)
    root = locate(spark, folder)[1].toUri().getPath().rstrip("/")
    root = posixpath.dirname(root) if root in unpacked.inflated else root
    name_expr = f"substr(path, {len(root) + 2}) AS name"
    members = unpacked.members.selectExpr(
        name_expr, "changed_at AS packed_at", "problem AS damage"
    )
    rows = scan(folder, left_out=unpacked.inflated).unionByName(
        scan(unpacked.folder + root)
    )
    is_decompressed = col("name").isin(
        [path[len(root) + 1 :] + DECOMPRESSED_SUFFIX for path in unpacked.inflated]
    )
    original_name = when(
        is_decompressed, left("name", length("name") - len(DECOMPRESSED_SUFFIX))
    ).otherwise(col("name"))
    return rows.withColumn("name", original_name), members.withColumn(
        "name", original_name
    )


def _scan(
    spark: SparkSession,
    folder: str,
    depth: int,
    range_bytes: int,
    max_bytes: int,
    left_out: Sequence[str] = (),
) -> DataFrame:
    """Read rows from the ``json_records`` data source, with the file path relative to ``folder`` in ``name``."""
    file_system, hadoop_path = locate(spark, folder)
    is_file = file_system.getFileStatus(hadoop_path).isFile()
    try:
        _, root = json_scan.open_folder(hadoop_path.toString())
    except (pa.ArrowException, OSError):
        root = (hadoop_path.getParent() if is_file else hadoop_path).toUri().getPath()
        return _scan_whole_files(spark, folder, root, depth, max_bytes)
    # Use a unique name: Spark refuses to register one in this session if the thread's active session already has it.
    source_name = f"{json_scan.JsonRecordsDataSource.name()}_{uuid.uuid4().hex}"
    spark.dataSource.register(
        type(
            source_name,
            (json_scan.JsonRecordsDataSource,),
            {"name": classmethod(lambda _: source_name)},
        )
    )
    split_points = json.dumps(
        _compute_split_points(spark, hadoop_path.toString(), depth, range_bytes)
    )
    options = dict(
        depth=depth,
        cuts=split_points,
        range_bytes=range_bytes,
        max_record_bytes=max_bytes,
    )
    path_prefix = root.removesuffix(hadoop_path.toUri().getPath())
    options["left_out"] = json.dumps([path_prefix + path for path in left_out])
    rows = spark.read.load(
        hadoop_path.toString(), source_name, json_scan.ROW_SCHEMA_DDL, **options
    )
    root = posixpath.dirname(root) if is_file else root
    return rows.withColumn("name", substr("path", lit(len(root.rstrip("/")) + 2))).drop(
        "path"
    )


def _scan_whole_files(
    spark: SparkSession, folder: str, root: str, depth: int, max_bytes: int
) -> DataFrame:
    """Return the same rows as ``_scan`` on file systems only Spark can open. Each file must fit in a task's memory."""

    def split_into_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            split = FileSplit(file["name"], file["file_modification_time"])
            yield from to_record_batches(
                split, extract_records([file["value"]], split, depth, max_bytes)
            )

    columns = (
        relative_file_path(root).alias("name"),
        "_metadata.file_modification_time",
        col("value").cast("binary"),
    )
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        *columns
    )
    return files.mapInArrow(
        split_into_records, json_scan.ROW_SCHEMA_DDL
    ).withColumnRenamed("path", "name")


def _compute_split_points(
    spark: SparkSession, uri: str, depth: int, range_bytes: int
) -> dict[str, list]:
    """Compute split points for large files. Executors scan them, and only a pair of numbers per range is collected."""
    files = json_scan.list_files(uri)
    large_files = [
        (f.path, f.size)
        for f in files
        if f.size > range_bytes and not json_scan.is_compressed(f.path)
    ]
    if not large_files:
        return {}
    file_system, _ = json_scan.open_folder(uri)

    @arrow_udf("string")
    def scan_nesting(paths: pa.Array, start_offsets: pa.Array) -> pa.Array:
        ranges = zip(paths.to_pylist(), start_offsets.to_pylist())
        return pa.array(
            [
                json.dumps(
                    scan_range_nesting(file_system, path, offset, offset + range_bytes)
                )
                for path, offset in ranges
            ]
        )

    def resolve_split_points(ranges: pa.Table) -> pa.Table:
        nesting_summaries = map(
            json.loads, ranges.sort_by("start")["survey"].to_pylist()
        )
        return pa.table(
            {
                "path": ranges["path"][:1],
                "cuts": [json.dumps(find_split_points(nesting_summaries, depth))],
            }
        )

    start_offsets = expr(
        f"explode(sequence(0L, size - 1, {int(range_bytes)}L)) AS start"
    )
    ranges = create_literal_df(spark, large_files, "path string, size bigint").select(
        "path", start_offsets
    )
    ranges = ranges.repartition(sum(size // range_bytes + 1 for _, size in large_files))
    ranges_by_file = ranges.withColumn("survey", scan_nesting("path", "start")).groupBy(
        "path"
    )
    return {
        path: json.loads(split_points)
        for path, split_points in ranges_by_file.applyInArrow(
            resolve_split_points, "path string, cuts string"
        ).collect()
    }
