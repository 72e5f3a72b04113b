"""Tests for reading compressed releases, bundles and exports. All archives, valid or corrupt, are synthetic."""

import gzip
import io
import json
import lzma
import os
import zipfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from patentloom.plans import classes, ingest
from patentloom.sources import archives
from patentloom.sources.delimited import QUOTED_TSV, read_delimited
from patentloom.sources.json_records import read_exam_bundles
from patentloom.sources.tables import Tables
from tests.support import (
    list_files_recursive,
    collect_sorted,
    table,
    write_tables,
    write_texts,
)

RELEASE_HEADER = "number\ttype\tdate\tkind\tnum_claims\twithdrawn\ttitle\n"


def make_zip(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def write_bytes(
    folder: Path, files: dict[str, bytes], mtime: int = 1_500_000_000
) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
        os.utime(folder / name, (mtime, mtime))
    return str(folder)


def make_bundle(*app_numbers: int) -> str:
    records = [
        {"patentCaseMetadata": {"applicationNumberText": {"value": str(number)}}}
        for number in app_numbers
    ]
    return json.dumps({"PatentData": records})


def test_members_are_fully_extracted_under_archive_dir_or_reported_as_failed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "TASK_BYTES", 200_000)
    members = {f"part {number}%/é.txt": f"{number}\n" * 1000 for number in range(20)}
    edge_case_members = {
        "../../out.txt": "up",
        "/c:/root.txt": "root",
        "__MACOSX/x": "",
        ".hidden": "",
        "folder/": "",
    }
    files = {
        "a b+%/many.zip": make_zip(members),
        "odd.zip": make_zip(edge_case_members),
        "nothing.zip": make_zip({}),
        "two streams.txt.xz": lzma.compress(b"one ") + lzma.compress(b"two"),
        "cut.txt.xz": lzma.compress(os.urandom(5000))[:-40],
        "cut.zip": make_zip(members)[:-30],
        "tiny.zip": b"PK",
        "flipped.zip": make_zip(
            {"good": "fine", "bad": "intact"}, zipfile.ZIP_STORED
        ).replace(b"intact", b"intakt"),
        "nested.zip": make_zip({"inner.zip": make_zip(members)}),
        "twice.zip": make_zip({"a": "1", "./a": "2"}),
    }
    unpacked = archives.unpack_archives(spark, [write_bytes(tmp_path, files)])
    root = Path(unpacked.folder.removeprefix("file:"))
    actual = {
        str(file).removeprefix(f"{root}{tmp_path}/"): file.read_text()
        for file in list_files_recursive(root)
    }
    failed_paths = [
        "cut.txt.xz/cut.txt",
        "cut.zip/cut",
        "flipped.zip/bad",
        "nested.zip/nested",
        "tiny.zip/tiny",
    ]
    assert actual == {
        f"a b+%/many.zip/{name}": text for name, text in members.items()
    } | {
        "odd.zip/out.txt": "up",
        "odd.zip/c%3A/root.txt": "root",
        "two streams.txt.xz/two streams.txt": "one two",
        "flipped.zip/good": "fine",
        **dict.fromkeys([*failed_paths, "twice.zip/twice"], ""),
    }
    assert collect_sorted(
        unpacked.members.selectExpr("path", "problem IS NULL")
    ) == sorted((f"{tmp_path}/{name}", bool(text)) for name, text in actual.items())


def test_zipped_file_is_split_across_tasks_and_matches_uncompressed_records_and_fingerprint(
    spark, tmp_path
):
    text = "id\ttext\n" + "".join(f'{number}\t"two\nlines"\n' for number in range(2000))
    input_files = {
        "b.tsv.zip": make_zip({"b.tsv": text}),
        "c/c.tsv.xz": lzma.compress(text.encode()),
        "a.tsv": text.encode(),
    }
    files_df, records_df = read_delimited(
        spark, write_bytes(tmp_path, input_files), QUOTED_TSV, range_bytes=8000
    )
    expected_files = [
        ("a.tsv", "a.tsv"),
        ("b.tsv.zip/b.tsv", "b.tsv.zip"),
        ("c/c.tsv.xz/c.tsv", "c"),
    ]
    assert (
        collect_sorted(files_df, "file_name", "request_key") == expected_files
        and len(set(collect_sorted(files_df, "fingerprint"))) == 1
    )
    actual = collect_sorted(
        records_df.withColumn("task", spark_partition_id()),
        "file_name",
        "record_no",
        "fields",
        "task",
    )
    expected = [
        (name, number + 1, [str(number), "two\nlines"])
        for name, _ in expected_files
        for number in range(2000)
    ]
    assert [row[:3] for row in actual] == expected
    assert (
        len({partition_id for name, *_, partition_id in actual if name.startswith("b")})
        >= 4
    )


def test_release_is_merged_from_archive_and_corrupt_archive_leaves_output_unchanged(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path / "data",
        patents=table("patent_id patent_title", ("1", "old"), ("2", "old")),
    )
    records = "".join(
        f"{number}{chr(9) * 6}{title}\n"
        for number, title in [(1, "newer"), (3, "new"), (1, "newest")]
    )
    release = make_zip({"patent.tsv": RELEASE_HEADER + records})
    write_bytes(tmp_path, {"patent.tsv.zip": release, "cut.tsv.zip": release[:60]})
    merged_df = ingest.bulk_release_merge(
        spark, data_dir, paths=tmp_path / "patent.tsv.zip", out_dir=out_dir
    )
    expected = [
        ("1", "newest", "updated"),
        ("2", "old", "unchanged"),
        ("3", "new", "inserted"),
    ]
    assert collect_sorted(merged_df, "patent_id", "patent_title", "outcome") == expected
    files_before = list_files_recursive(out_dir)
    with pytest.raises(ValueError, match="cut.tsv: unreadable archive"):
        ingest.bulk_release_merge(
            spark, data_dir, paths=tmp_path / "cut.tsv.zip", out_dir=out_dir
        )
    assert list_files_recursive(out_dir) == files_before


def test_cached_matrices_are_reused_only_when_input_files_are_unchanged(
    spark, tmp_path, out_dir
):
    def build_matrix(class_id: str) -> list[tuple]:
        text = f"patent_id\tgroup_id\tsequence\n1\t{class_id}\t2\n"
        folder = write_bytes(
            tmp_path / "raw",
            {"cpc_current.tsv.zip": make_zip({"cpc_current.tsv": text})},
        )
        return [
            row[-3:]
            for row in collect_sorted(
                classes.class_matrix_from_files(
                    spark, "", folder=folder, out_dir=out_dir
                )
            )
        ]

    assert build_matrix("G06F") == [("1", "G06F", 3)]
    files_before = list_files_recursive(out_dir)
    assert (
        build_matrix("G06F") == [("1", "G06F", 3)]
        and list_files_recursive(out_dir) == files_before
    )
    assert build_matrix("H04L") == [("1", "H04L", 3)]


def test_compressed_bundles_inherit_archive_metadata_and_corrupt_bundles_are_flagged(
    spark, tmp_path
):
    yearly_bundles = {
        "2019.json": make_bundle(*range(40)),
        "2020.json": make_bundle(50, 51)[:-2],
        "2021.json.gz": gzip.compress(b"{}"),
    }
    write_bytes(
        tmp_path,
        {
            "r.zip": make_zip(yearly_bundles),
            "s/1.json.xz": lzma.compress(make_bundle(60).encode()),
            "t.zip": b"busy",
        },
    )
    write_texts(tmp_path, {"u.json": make_bundle(70), "v.zip": ""})
    files_df, read_records = read_exam_bundles(spark, tmp_path, range_bytes=1000)
    archive_mtime = datetime(2017, 7, 14, 2, 40)
    text_mtime = datetime(2020, 9, 13, 12, 26, 40)
    metadata_df = files_df.selectExpr(
        "name", "request_key", "landed_at", "substring_index(problem, ':', 1)"
    )
    assert collect_sorted(metadata_df) == [
        ("r.zip/2019.json", "r.zip", archive_mtime, None),
        ("r.zip/2020.json", "r.zip", archive_mtime, None),
        ("r.zip/2021.json.gz", "r.zip", archive_mtime, "no PatentData array"),
        ("s/1.json.xz/1.json", "s", archive_mtime, None),
        ("t.zip/t", "t.zip", archive_mtime, "unreadable archive"),
        ("u.json", "u.json", text_mtime, None),
        ("v.zip", "v.zip", text_mtime, "not valid JSON"),
    ]
    app_numbers_df = read_records(files_df).selectExpr(
        "int(case_metadata.applicationNumberText.value)", "repaired"
    )
    assert collect_sorted(app_numbers_df) == [
        (number, number in (50, 51)) for number in (*range(40), 50, 51, 60, 70)
    ]


def test_reads_compressed_table_exports(spark, tmp_path):
    exports = {
        "inventors.csv.xz": lzma.compress(
            b"inventor_id,name_first,name_last,male_flag\na,Ann,NA,0\n"
        ),
        "patents.json.zip": make_zip(
            {"1.json": '{"patent_id": "1"}', "more.json": '[{"patent_id": "2"}, {}]'}
        ),
    }
    tables = Tables(spark, write_bytes(tmp_path, exports))
    assert collect_sorted(tables["inventors"]) == [("a", "Ann", None, 0)]
    assert collect_sorted(tables["patents"], "patent_id") == [(None,), ("1",), ("2",)]


def test_large_gzip_file_is_split_across_tasks_and_preserves_name_and_fingerprint(
    spark, tmp_path
):
    text = "id\ttext\n" + "".join(f'{number}\t"two\nlines"\n' for number in range(2000))
    large_gzip = gzip.compress(text[:999].encode()) + gzip.compress(text[999:].encode())
    small_gzip = gzip.compress(b"id\n7")
    input_files = {
        "a b+%.tsv.gz": large_gzip,
        "b.tsv": text.encode(),
        "c.tsv.gz": small_gzip,
        "d.zip": make_zip({"d.tsv.gz": large_gzip}),
    }
    files_df, records_df = read_delimited(
        spark, write_bytes(tmp_path, input_files), QUOTED_TSV, range_bytes=4000
    )
    fingerprints = dict(collect_sorted(files_df, "file_name", "fingerprint"))
    assert (
        fingerprints["a b+%.tsv.gz"]
        == fingerprints["b.tsv"]
        == fingerprints["d.zip/d.tsv.gz"]
        != fingerprints["c.tsv.gz"]
        and len(fingerprints) == 4
    )
    actual = collect_sorted(
        records_df.withColumn("task", spark_partition_id()),
        "file_name",
        "record_no",
        "fields",
        "task",
    )
    assert [row[:3] for row in actual[:2000]] == [
        ("a b+%.tsv.gz", n + 1, [str(n), "two\nlines"]) for n in range(2000)
    ]
    assert len({row[3] for row in actual[:2000]}) >= 8 and len(actual) == 6001


@pytest.mark.parametrize("given", ["", "r/a.json.gz"])
def test_large_gzip_bundle_is_split_without_duplicates_and_corrupt_bundle_is_reported(
    spark, tmp_path, given
):
    large_gzip = gzip.compress(make_bundle(*range(900)).encode())
    input_files = {
        "r/a.json.gz": large_gzip,
        "r/b.json.gz": gzip.compress(make_bundle(7).encode()),
        "r/cut.json.gz": large_gzip[:-50],
    }
    files_df, read_records = read_exam_bundles(
        spark, f"{write_bytes(tmp_path, input_files)}/{given}", range_bytes=2000
    )
    actual = collect_sorted(
        read_records(files_df),
        "file_name",
        "record_no",
        "case_metadata.applicationNumberText.value",
    )
    file_name = "exam_bundle/a.json.gz" if given else "exam_bundle/r/a.json.gz"
    other_records = [] if given else [("exam_bundle/r/b.json.gz", 1, "7")]
    assert (
        actual
        == [(file_name, number + 1, str(number)) for number in range(900)]
        + other_records
    )
    corrupt_files = collect_sorted(
        files_df.filter("problem LIKE 'unreadable%'"), "file_name"
    )
    assert corrupt_files == ([] if given else [("exam_bundle/r/cut.json.gz",)])
