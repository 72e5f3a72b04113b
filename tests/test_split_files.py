"""Test byte-range reads and content fingerprinting of delimited files on disk. All files are synthetic."""

import bz2
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from patentloom.plans import classes, ingest
from patentloom.sources import line_ranges
from patentloom.sources.delimited import (
    DIALECTS,
    QUOTED_TSV,
    landed_delimited,
    read_delimited,
    read_exported_csv,
)
from tests.support import (
    list_files_recursive,
    collect_sorted,
    find_saved_table,
    write_tables,
    write_texts,
)

TEXT_FRAGMENTS = [
    "a",
    "é",
    "\t",
    "\t",
    ",",
    "\n",
    "\n",
    "\n",
    "\r",
    '"',
    '"',
    '""',
    "\\",
    '\t"',
    '"\n',
    '\n"',
    "\\\n",
]
RELEASE_HEADER = "number\ttype\tdate\tkind\tnum_claims\twithdrawn\ttitle\n"


def make_malformed_files(seed: int) -> dict[str, str]:
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices(rng.sample(TEXT_FRAGMENTS, 9), k=rng.randint(0, 120)))
        for _ in range(12)
    ]
    texts += [
        "",
        "\n",
        "a\\\n",
        "h\na\\",
        'h\n"a\nb"\r',
        'h\n"' + "x\n" * 150 + '"\n1',
        'h\n"' + "x\n" * 150 + '"y\n',
    ]
    return {f"a b+{number}%.tsv": text for number, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("dialect", "session", "piece_bytes", "head_bytes"),
    [
        ("quoted", "spark", 7, 1000),
        ("backslashed", "spark", 5, 1000),
        ("commas", "cluster", 40, 3),
    ],
)
def test_disk_and_landed_readers_parse_malformed_files_identically(
    request, tmp_path, monkeypatch, dialect, session, piece_bytes, head_bytes
):
    monkeypatch.setattr(line_ranges, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(line_ranges, "HEAD_BYTES", head_bytes)
    spark = request.getfixturevalue(session)
    texts = make_malformed_files(piece_bytes)
    on_disk = read_delimited(
        spark, write_texts(tmp_path, texts), DIALECTS[dialect], range_bytes=100
    )
    landed = landed_delimited(
        spark.createDataFrame(texts.items(), ["file_name", "file_text"]),
        DIALECTS[dialect],
    )
    assert collect_sorted(on_disk.files, "file_name", "header") == collect_sorted(
        landed.files, "file_name", "header"
    )
    columns = ["file_name", "record_no", "record", "fields", "header"]
    assert collect_sorted(on_disk.records, *columns) == collect_sorted(
        landed.records, *columns
    )


def test_reads_multiline_file_in_parallel_without_shuffle(spark, tmp_path):
    values = [f'first line\n{number}\t""\nlast line' for number in range(2000)]
    write_texts(
        tmp_path,
        {
            "a.tsv": "id\ttext\n"
            + "".join(f'{n}\t"{value}"\r\n' for n, value in enumerate(values))
        },
    )
    records_df = read_delimited(spark, tmp_path, QUOTED_TSV, range_bytes=8000).records
    expected = [
        (n + 1, [str(n), value.replace('""', '"')]) for n, value in enumerate(values)
    ]
    assert collect_sorted(records_df, "record_no", "fields") == expected
    assert records_df.select(spark_partition_id()).distinct().count() >= 9
    assert (
        "hashpartitioning"
        not in records_df._jdf.queryExecution().executedPlan().toString()
    )


def test_packs_small_files_into_few_partitions(spark, tmp_path):
    write_texts(
        tmp_path,
        {
            f"{number:03}.tsv": f"id\tfield_{number}\n{number}\tx\n"
            for number in range(700)
        },
    )
    records_df = read_delimited(spark, tmp_path, QUOTED_TSV).records
    expected = [
        (f"{number:03}.tsv", ["id", f"field_{number}"], [str(number), "x"])
        for number in range(700)
    ]
    assert collect_sorted(records_df, "file_name", "header", "fields") == expected
    assert (
        records_df.select(spark_partition_id()).distinct().count()
        <= spark.sparkContext.defaultParallelism + 1
    )


def test_unclosed_quote_does_not_drop_records(spark, tmp_path, out_dir):
    titles = ["Wheel", '"Smart phone', *["Lamp"] * 97, '"Two\nlines"']
    lines = [
        f"{number}\tutility\t2020-01-07\tB2\t1\t0\t{title}\n"
        for number, title in enumerate(titles)
    ]
    input_dir = write_texts(
        tmp_path / "raw", {"patent.tsv": RELEASE_HEADER + "".join(lines) + "short\n"}
    )
    ingested_df = ingest.bulk_table_ingest(
        spark,
        "unused",
        paths=input_dir,
        range_bytes=1000,
        partition=[],
        out_dir=out_dir,
    )
    titles_by_id = dict(collect_sorted(ingested_df, "patent_id", "patent_title"))
    assert len(titles_by_id) == 100 and (titles_by_id["1"], titles_by_id["99"]) == (
        '"Smart phone',
        "Two\nlines",
    )
    assert collect_sorted(
        find_saved_table(spark, out_dir, "patent_quarantine").read(), "record"
    ) == [("short",)]


def test_fingerprint_depends_on_content_and_line_order_not_splits_or_compression(
    spark, tmp_path
):
    text = "".join(f"{number}\tx\n" for number in range(100))
    write_texts(
        tmp_path,
        {
            "a.tsv": text,
            "b.tsv": text.replace("98\tx\n99", "99\tx\n98"),
            "c.tsv": text + "\n",
        },
    )
    (tmp_path / "a.tsv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "a.tsv.bz2").write_bytes(bz2.compress(text.encode()))
    files = collect_sorted(
        read_delimited(spark, tmp_path, QUOTED_TSV, range_bytes=200).files,
        "file_name",
        "fingerprint",
    )
    assert (
        len({fingerprint for name, fingerprint in files if name.startswith("a")}) == 1
        and len({fingerprint for _, fingerprint in files}) == 3
    )


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_class_files_are_deduplicated_by_content_not_name(
    spark, tmp_path, out_dir, order
):
    texts = {
        "a": "patent_id\tgroup_id\n1\tG06F\n\tbad\n",
        "b": "patent_id\tgroup_id\n2\tG06F\n2\tH04L\nshort\n",
    }
    data_dir = write_tables(tmp_path / "data")
    for number, release in enumerate(order):
        input_dir = write_texts(
            tmp_path / str(number), {"cpc_current.tsv": texts[release]}
        )
        classes.class_files_to_contrast(
            spark, data_dir, folder=input_dir, out_dir=out_dir
        )
    loaded_rows = collect_sorted(
        find_saved_table(spark, out_dir, "patent_classes").read(),
        "patent_id",
        "class_id",
    )
    assert loaded_rows == [("1", "G06F"), ("2", "G06F"), ("2", "H04L")]
    quarantined_rows = collect_sorted(
        find_saved_table(spark, out_dir, "patent_classes_quarantine").read(), "record"
    )
    assert quarantined_rows == [("\tbad",), ("short",)]


def test_refresh_rebuilds_dataset_only_when_source_files_change(
    spark, tmp_path, out_dir
):
    def run_refresh(title: str) -> list[tuple]:
        input_dir = write_texts(tmp_path / "raw", {"a.tsv": f"id\ttitle\n1\t{title}\n"})
        options = dict(
            table="nber_category",
            paths=input_dir,
            partition=[],
            out_dir=out_dir,
            refresh=True,
        )
        return collect_sorted(
            ingest.bulk_table_ingest(spark, "unused", **options), "title"
        )

    assert run_refresh("old") == [("old",)]
    files_before = list_files_recursive(out_dir)
    assert (
        run_refresh("old") == [("old",)]
        and list_files_recursive(out_dir) == files_before
    )
    assert run_refresh("new") == [("new",)]


def test_read_exported_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    write_texts(
        tmp_path,
        {
            "a.csv": '﻿id,note\r\n1,"x,\r\ny"\r\n\r\n2\r\n',
            "b.csv": "Note,id\nNA,3",
            "c.csv": "",
        },
    )
    assert collect_sorted(
        read_exported_csv(spark, tmp_path, "id int, note string")
    ) == [(1, "x,\r\ny"), (2, None), (3, None)]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_exported_csv(spark, tmp_path, "id int, other string")
