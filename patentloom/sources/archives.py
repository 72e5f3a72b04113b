"""Extract the zip and xz archives used for bulk releases, bundles and exports, which Spark cannot read natively.

An archive is treated as a directory of its members: ``raw/patent.tsv.zip`` contains ``raw/patent.tsv.zip/patent.tsv``.
Executors stream the members to the checkpoint directory, where they are read in byte ranges like any other file. Members
can therefore be of any size, and only their decompression is limited to a single task.

Spark can read gzip files but cannot split them, so large ones are decompressed the same way and keep their names.
"""

import gzip
import lzma
import posixpath
import re
import shutil
import sys
import uuid
import zipfile
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patentloom.session import new_scratch_path, checkpoint_to_parquet
from patentloom.sources.files import ARCHIVE_ENDINGS, locate
from patentloom.sources.json_scan import open_folder

# Serialize this module's functions with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small members are batched into one task until their compressed sizes plus a per-member open cost reach this limit.
TASK_BYTES = 32 << 20
# Gzip files up to this size are not worth decompressing in advance.
GZIP_BYTES = 16 << 20
# Suffix appended to a gzip file's name for its decompressed copy.
DECOMPRESSED_SUFFIX = ".inflated"
_OPEN_COST_BYTES = 64 << 10
_CHUNK_BYTES = 4 << 20

# Errors raised by corrupt, encrypted or unsupported archives. File system errors fail the task instead.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    pa.ArrowInvalid,
)
# Magic bytes of an empty zip file. ``zipfile`` would seek before the start of such a file, which PyArrow rejects.
_EMPTY_ZIP_SIGNATURE = b"PK\x05\x06"
_SPLIT_SCHEMA = "archive string, path string, changed_at timestamp, first int, end int, n_bytes bigint"
_MEMBER_SCHEMA = "path string, changed_at timestamp, problem string"


class UnpackedArchives(NamedTuple):
    """Result of extracting archives.

    ``members`` holds each member's absolute ``path``, its archive's ``changed_at`` and any error in ``problem``.
    Each member is written to its path under ``folder``, as an empty file if extraction failed. ``inflated`` lists the
    absolute paths of the gzip files that were decompressed. Each is one member, so the original must not be read as well.
    """

    folder: str
    members: DataFrame
    inflated: list[str]


class _ArchiveMember(NamedTuple):
    name: str
    n_bytes: int
    open: Callable[[], BinaryIO]


def unpack_archives(
    spark: SparkSession, paths: list[str], range_bytes: int | None = None
) -> UnpackedArchives | None:
    """Extract any archives at or under ``paths`` to a scratch directory that is deleted when the application exits.

    PyArrow must be able to open both the archives and the checkpoint directory from the executors. Members with names
    that Spark ignores are skipped, and names are sanitized to prevent path traversal outside the archive's directory.

    A gzip file is decompressed if it exceeds ``GZIP_BYTES`` or ``range_bytes``, unless PyArrow cannot access it.
    """
    glob_pattern = f"*{{{','.join(ARCHIVE_ENDINGS)},.gz}}"
    archives = spark.read.load(
        paths, "binaryFile", recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    if not archives.inputFiles():
        return None
    file_system, location = locate(spark, new_scratch_path(spark))
    is_gzip = col("path").endswith(".gz")
    large_gzip_paths = []
    n_gzips = sum(uri.endswith(".gz") for uri in archives.inputFiles())
    if n_gzips and all(
        _can_open(locate(spark, path)[1].toString())
        for path in [*paths, location.toString()]
    ):
        is_large = col("length") > min(range_bytes or GZIP_BYTES, GZIP_BYTES)
        large_gzip_paths = [
            path
            for (path,) in archives.where(is_gzip & is_large).select("path").collect()
        ]
    if n_gzips == len(archives.inputFiles()) and not large_gzip_paths:
        return None
    archives = archives.where(~is_gzip | col("path").isin(large_gzip_paths))
    file_system.mkdirs(location)
    file_system.deleteOnExit(location)
    folder = location.toString()

    archives = archives.selectExpr("path AS archive", "modificationTime AS changed_at")
    splits = checkpoint_to_parquet(
        _flat_map(archives, partial(_shares, task_bytes=TASK_BYTES), _SPLIT_SCHEMA)
    )
    n_splits, n_bytes = splits.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    n_tasks = min(
        max(n_splits, 1),
        max(n_bytes // TASK_BYTES, spark.sparkContext.defaultParallelism),
    )
    members = checkpoint_to_parquet(
        _flat_map(
            splits.repartition(n_tasks), partial(_unpack_split, folder), _MEMBER_SCHEMA
        )
    )
    return UnpackedArchives(folder, members, list(map(_strip_scheme, large_gzip_paths)))


def _can_open(location: str) -> bool:
    try:
        open_folder(location)
    except (pa.ArrowException, OSError):
        return False
    return True


def _strip_scheme(location: str) -> str:
    return re.sub(r"^\w+:(//[^/]*)?", "", location)


def _flat_map(
    rows: DataFrame, func: Callable[[dict], Iterator[dict]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                [row | result for result in func(row)], arrow_schema
            )

    return rows.mapInArrow(map_batches, schema)


@contextmanager
def _open_archive_members(archive: str) -> Iterator[list[_ArchiveMember]]:
    """Open an archive and yield its member list. If listing fails, the list holds one placeholder that raises on open."""

    def raise_bad_archive(reason: str) -> BinaryIO:
        raise zipfile.BadZipFile(reason)

    file_system, path = open_folder(archive)
    stem, _, extension = posixpath.basename(path).rpartition(".")
    open_stream = {"xz": lzma.open, "gz": gzip.open}.get(extension)
    with file_system.open_input_file(path) as file:
        try:
            members = (
                [_ArchiveMember(stem, file.size(), partial(open_stream, file))]
                if open_stream
                else _list_zip_members(file)
            )
        except _CORRUPT_ARCHIVE_ERRORS as error:
            members = [_ArchiveMember(stem, 0, partial(raise_bad_archive, str(error)))]
        if any(member.name.endswith(ARCHIVE_ENDINGS) for member in members):
            members = [
                _ArchiveMember(
                    stem.partition(".")[0],
                    0,
                    partial(raise_bad_archive, "it holds another archive"),
                )
            ]
        yield members


def _list_zip_members(file: pa.NativeFile) -> list[_ArchiveMember]:
    if file.read_at(len(_EMPTY_ZIP_SIGNATURE), 0) == _EMPTY_ZIP_SIGNATURE:
        return []
    archive, members = zipfile.ZipFile(file), []
    for entry in archive.infolist():
        # Hadoop does not allow colons in file names.
        parts = [
            part
            for part in re.split(r"[/\\]", entry.filename.replace(":", "%3A"))
            if part not in ("", ".", "..")
        ]
        if (
            parts
            and not entry.is_dir()
            and not any(part.startswith(("_", ".")) for part in parts)
        ):
            members.append(
                _ArchiveMember(
                    "/".join(parts), entry.compress_size, partial(archive.open, entry)
                )
            )
    if duplicate_names := [
        name for name, n in Counter(member.name for member in members).items() if n > 1
    ]:
        raise zipfile.BadZipFile(f"several members are named {duplicate_names[0]}")
    return members


def _shares(archive: dict, task_bytes: int) -> Iterator[dict]:
    """Group an archive's members into splits of about ``task_bytes``, each covering the index range ``[first, end)``."""
    path = _strip_scheme(archive["archive"])
    start = 0
    n_bytes = 0
    with _open_archive_members(archive["archive"]) as members:
        for index, member in enumerate(members):
            if n_bytes and n_bytes + member.n_bytes > task_bytes:
                yield {"path": path, "first": start, "end": index, "n_bytes": n_bytes}
                start, n_bytes = index, 0
            n_bytes += member.n_bytes + _OPEN_COST_BYTES
        yield {"path": path, "first": start, "end": len(members), "n_bytes": n_bytes}


def _unpack_split(folder: str, share: dict) -> Iterator[dict]:
    """Extract the members of one split.

    Each is written to a temporary file and renamed when complete, so the task can safely be killed or run twice.
    """
    file_system, root = open_folder(folder)
    is_gzip = share["path"].endswith(".gz")
    file_system.create_dir(root if is_gzip else root + share["path"])
    with _open_archive_members(share["archive"]) as members:
        for member in members[share["first"] : share["end"]]:
            path = share["path"] + (
                DECOMPRESSED_SUFFIX if is_gzip else f"/{member.name}"
            )
            temp_path, error_message = f"{root}/_{uuid.uuid4().hex}", None
            try:
                with member.open() as source, file_system.open_output_stream(
                    temp_path
                ) as target:
                    shutil.copyfileobj(source, target, _CHUNK_BYTES)
            except _CORRUPT_ARCHIVE_ERRORS as error:
                file_system.open_output_stream(temp_path).close()
                error_message = f"unreadable archive: {error}"
            file_system.create_dir(posixpath.dirname(root + path))
            file_system.move(temp_path, root + path)
            yield {"path": path, "problem": error_message}
