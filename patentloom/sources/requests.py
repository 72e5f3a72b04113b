"""Store paginated request results so that a single request can be read without a full table scan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from patentloom.operators.joins import anti_join
from patentloom.session import checkpoint
from patentloom.sources.buckets import KeyBuckets
from patentloom.sources.files import FILE_IDENTITY
from patentloom.sources.store import OutputFolder, SavedTable

# Partition by bucket: one partition per request would create millions of small files.
BUCKET_COLUMN = "request_bucket"

Transform = Callable[[DataFrame], DataFrame]


def save_parsed(
    pages: DataFrame,
    key: str,
    parse: Transform,
    table: SavedTable,
    overwrite: bool = False,
) -> DataFrame:
    """Append one row for each page whose ``key`` is not yet in the table, and return the full table.

    ``parse`` parses each page and reports errors in ``problem``. Failed pages stay in ``<table>_quarantine`` until they
    parse successfully. With ``overwrite``, the given ``pages`` are reparsed and replaced; other rows are preserved.
    """
    parsed = checkpoint(parse(pages if overwrite else table.unseen(pages, key)))
    _get_sibling_table(table, "quarantine").rewrite(
        parsed.select(key), parsed.filter("problem IS NOT NULL").select(key, "problem")
    )
    valid_rows = parsed.filter("problem IS NULL").drop("problem")
    if overwrite:
        table.rewrite(parsed.select(key), valid_rows)
    else:
        table.append(valid_rows)
    return table.read()


def save_requests(
    files: DataFrame,
    parse: Transform,
    to_rows: Transform,
    output: OutputFolder,
    name: str,
    file_format: str,
    assemble: Transform | None = None,
) -> DataFrame:
    """Incrementally ingest the landed ``files`` and return the rows of all requests saved so far.

    ``parse`` parses each file and reports errors in ``problem``. Failed files are recorded in ``<name>_quarantine`` and
    retried on every run, so a refetched or late-arriving page completes its request. ``to_rows`` converts the valid
    files to rows. If a request's rows depend on one another, ``assemble`` rebuilds them from the union of existing and
    new rows, and must tolerate duplicates. Only the partitions holding those requests are rewritten.

    Files are identified by name and ``fingerprint``: a known name with new content is ingested, and an identical file
    is skipped. A file is recorded in the ``<name>_files`` manifest only after its rows are saved. If a run fails in
    between, the next run rereads the file without adding duplicates. With ``overwrite``, the requests in ``files`` are
    replaced.
    """
    table = output.table(name, file_format, BUCKET_COLUMN)
    manifest = _get_sibling_table(table, "files")
    parsed = checkpoint(
        parse(files if output.overwrite else manifest.unseen(files, FILE_IDENTITY))
    )
    valid_files = parsed.filter("problem IS NULL").drop("problem")
    request_keys = parsed.select("request_key")
    manifest_entries = valid_files.select("request_key", *FILE_IDENTITY)

    failed_files = parsed.filter("problem IS NOT NULL").select(
        "request_key", "page_no", "file_name", "problem"
    )
    attempted_keys = request_keys if output.overwrite else parsed.select("file_name")
    _get_sibling_table(table, "quarantine").rewrite(attempted_keys, failed_files)
    if table.exists() and not output.overwrite and valid_files.isEmpty():
        return table.read().drop(BUCKET_COLUMN)

    buckets = KeyBuckets(table, "request_key")
    rows = to_rows(valid_files)
    if output.overwrite:
        # Delete the manifest entries first so that the next run reprocesses the files if this one is interrupted.
        manifest.rewrite(request_keys, manifest_entries.limit(0))
        buckets.rewrite(request_keys, assemble(rows) if assemble else rows)
    elif (existing_rows := _read_existing_rows(buckets, valid_files)) is None:
        table.append(buckets.arranged(assemble(rows) if assemble else rows))
    elif assemble:
        buckets.rewrite(
            valid_files.select("request_key"),
            assemble(existing_rows.select(*rows.columns).union(rows)),
        )
    elif "file_name" in rows.columns:
        table.append(buckets.arranged(anti_join(rows, existing_rows, FILE_IDENTITY)))
    else:
        table.append(
            buckets.arranged(rows.exceptAll(existing_rows.select(*rows.columns)))
        )
    manifest.append(manifest_entries)
    return table.read().drop(BUCKET_COLUMN)


def _get_sibling_table(table: SavedTable, suffix: str) -> SavedTable:
    return SavedTable(table.spark, f"{table.path}_{suffix}")


def _read_existing_rows(buckets: KeyBuckets, pages: DataFrame) -> DataFrame | None:
    """Return the saved rows for the requests in ``pages``, or ``None`` if all of the requests are new."""
    table = buckets.table
    request_keys = pages.select("request_key").distinct()
    if (
        not table.exists()
        or table.unseen(request_keys, "request_key").count() == request_keys.count()
    ):
        return None
    return buckets.matching(request_keys)


def read_request(table: SavedTable, request_key: str) -> DataFrame:
    """Return the saved rows of one request, reading only the partition that contains it."""
    bucket = KeyBuckets(table, "request_key").bucket_of(lit(request_key))
    return (
        table.read()
        .filter((col(BUCKET_COLUMN) == bucket) & (col("request_key") == request_key))
        .drop(BUCKET_COLUMN)
    )
