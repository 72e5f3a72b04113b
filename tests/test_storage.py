"""Tests for file formats and saved tables. The malformed records are synthetic."""

import gzip
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct, transform

from patentloom.operators.class_matrix import class_matrix
from patentloom.plans.classes.files import read_class_files
from patentloom.session import (
    new_scratch_path,
    get_checkpoint_dir,
    apply_checkpointed_steps,
)
from patentloom.sources import files, store
from patentloom.sources.delimited import (
    ESCAPED_TSV,
    QUOTED_TSV,
    read_delimited,
    read_exported_csv,
    cast_records,
)
from patentloom.sources.json_records import read_json_documents
from patentloom.sources.store import OutputFolder, SavedTable, request_hash
from tests.support import (
    evaluate,
    list_files_recursive,
    collect_sorted,
    session_with,
    stopping_before_commit,
)

EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    "\\",
    ",",
    "\t",
    "\n",
    "\r",
    "\r\n",
    " ",
    "#",
    "NA",
    "null",
    "é",
    "𝐀",
    "'",
    "a",
]


def make_edge_case_texts(n: int) -> list[str]:
    rng = random.Random(6)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5))) for _ in range(n)
    ]


@pytest.mark.parametrize(
    "file_format",
    ["parquet", "orc", "json", "json.gz", "csv", "csv.gz", "csv.bz2", "tsv"],
)
def test_round_trip_preserves_schema_and_rows(cluster, out_dir, file_format):
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [
        (text, 2**63 - 1, 0.1 + 0.2, True, date(1500, 1, 1), timestamp, text)
        for text in make_edge_case_texts(500)
    ]
    rows += [
        (None,) * 7,
        ("x" * 300_000, 0, -1e-300, False, date.max, datetime.min, ""),
    ]
    df = cluster.createDataFrame(
        rows,
        "a string, n bigint, x double, b boolean, d date, t timestamp_ntz, z string",
    )
    saved_df = OutputFolder(cluster, out_dir).keep("rows", lambda: df, file_format)
    assert saved_df.dtypes == df.dtypes
    assert collect_sorted(saved_df) == collect_sorted(df)


def test_partitioned_write_preserves_partition_values_and_column_order(spark, out_dir):
    df = spark.createDataFrame(
        [("07", 1), ("7", 2), ("a/=%", 3), (None, 4)], "code string, n int"
    )
    table = SavedTable(spark, out_dir, partition_by="code")
    table.append(df)
    table.append(df.limit(0))
    assert collect_sorted(table.read()) == collect_sorted(df)
    assert len(list(Path(out_dir).glob("_writes/*/code=*"))) == 4


def test_read_or_build_reuses_committed_table_and_rebuilds_uncommitted_table(
    spark, out_dir
):
    table = SavedTable(spark, f"{out_dir}/t")
    with stopping_before_commit("t"):
        table.read_or_build(lambda: spark.range(1))
    assert not table.exists()
    assert table.read_or_build(lambda: spark.range(2)).count() == 2
    assert table.read_or_build(lambda: spark.range(3)).count() == 2
    with stopping_before_commit("t"):
        table.replace(spark.range(4))
    assert table.read().count() == 2
    assert table.read_or_build(lambda: spark.range(5), overwrite=True).count() == 5
    assert len(table.stale_folders()) == 3


def test_overwrite_preserves_existing_files_and_reader_snapshots(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = SavedTable(spark, tmp_path)
    snapshot_df = table.read_or_build(lambda: spark.range(2))
    files_before = list_files_recursive(tmp_path)
    table.replace(snapshot_df.filter("id > 0"))
    assert files_before <= list_files_recursive(tmp_path)
    assert (snapshot_df.count(), table.read().count()) == (2, 1)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        files.write_files(snapshot_df, str(tmp_path))


def test_external_readers_never_see_stale_writes(spark, out_dir):
    table = SavedTable(spark, out_dir, partition_by="part")
    for n in (2, 3):
        table.replace(spark.range(n).selectExpr("id", "id % 2 AS part"))
    assert collect_sorted(spark.read.parquet(*table.live_folders())) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(out_dir)


def test_keyed_table_appends_are_idempotent_and_compacted(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "MAX_WRITES", 3)
    table = SavedTable(spark, out_dir, merge={"cell_value": "sum(cell_value)"})
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5]:
        table.append(
            spark.range(batch_id + 1).selectExpr("id", "1L AS cell_value"), batch_id
        )
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        table.append(table.read(), batch_id=0)
    assert collect_sorted(SavedTable(spark, out_dir).read()) == [
        (n, 6 - n) for n in range(6)
    ]
    assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_key_lookup_does_not_reparse_saved_json(spark, out_dir):
    table = SavedTable(spark, out_dir, "json.gz")
    table.append(spark.range(3))
    table.append(table.unseen(spark.range(5), "id"))
    unseen_df = table.unseen(spark.range(6), "id")
    assert (table.read().count(), collect_sorted(unseen_df)) == (5, [(5,)])
    assert all(path.endswith(".parquet") for path in unseen_df.inputFiles())


def test_append_rejects_schema_mismatch_and_concurrent_write(
    spark, out_dir, monkeypatch
):
    table = SavedTable(spark, out_dir)
    concurrent_writer = SavedTable(spark, out_dir)

    def write_after_concurrent_commit(state, rows):
        concurrent_writer.append(spark.range(1))
        return concurrent_writer._write(state, rows)

    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))
    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(spark.range(9))
    assert table.read().count() == 2


def test_request_hash_depends_only_on_content():
    assert (
        request_hash({"a": 1, "b": {"x", "y"}})
        == request_hash({"b": ["x", "y"], "a": 1})
        != request_hash({"a": 2})
    )


def test_checkpoint_dir_holds_scratch_data_and_is_required_on_cluster(
    spark, monkeypatch
):
    assert new_scratch_path(spark).startswith(get_checkpoint_dir(spark) + "/")
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


@pytest.mark.parametrize(
    ("dialect", "protect"),
    [
        (QUOTED_TSV, lambda text: '"' + text.replace('"', '""') + '"'),
        (
            ESCAPED_TSV,
            lambda text: "".join(
                "\\" + char if char in "\\\t\r\n" else char for char in text
            ),
        ),
    ],
    ids=["quoted", "backslashed"],
)
def test_tsv_round_trip_preserves_special_characters(spark, dialect, protect):
    texts = [*make_edge_case_texts(599), 'a"\\' * 100_000]
    records = [texts[start : start + 3] for start in range(0, 600, 3)]
    content = "\n".join("\t".join(map(protect, record)) for record in records)
    parsed = transform(dialect.records("x"), lambda record: dialect.fields(record))
    assert evaluate(spark, parsed, [content, content + "\r\n"]) == [records, records]


@pytest.mark.parametrize("range_bytes", [16, None])
def test_delimited_records_are_cast_and_validated(spark, tmp_path, range_bytes):
    content = b'id\tname\tn\n007\t"N\tA"""\t1\n8\tNA\t\n9\tx\tmany\n10\tshort\n'
    (tmp_path / "a.tsv.gz").write_bytes(gzip.compress(content))
    records_df = read_delimited(
        spark, str(tmp_path), QUOTED_TSV, range_bytes=range_bytes
    ).records
    records_df = cast_records(
        records_df, {"id": "string", "name": "string", "n": "int"}
    )
    assert collect_sorted(records_df.filter("problem IS NULL"), "id", "name", "n") == [
        ("007", 'N\tA"', 1),
        ("8", "NA", None),
    ]
    assert collect_sorted(
        records_df.dropna(subset="problem"), "file_name", "problem"
    ) == [
        ("a.tsv.gz", "n is no int"),
        ("a.tsv.gz", "wrong number of fields"),
    ]


def test_builds_class_matrix_from_tsv_files(spark, tmp_path):
    for name in ("1.tsv", "2.tsv"):
        (tmp_path / name).write_text(
            "patent_id\tnote\tsection\tsequence\nA\tx\\\ty\tG\t1\nB\t\t\t0\nshort\n"
        )
    assignments_df, errors_df = read_class_files(
        read_delimited(spark, str(tmp_path), ESCAPED_TSV)
    )
    assert collect_sorted(class_matrix(assignments_df, "class_id")) == [("A", "G", 4)]
    assert errors_df.count() == 4


@pytest.mark.parametrize(
    ("dialect", "broken"),
    [(QUOTED_TSV, '"a\nb"'), (ESCAPED_TSV, "a\\\nb")],
    ids=["quoted", "backslashed"],
)
def test_files_with_multiline_fields_are_splittable(spark, tmp_path, dialect, broken):
    (tmp_path / "plain [1].tsv").write_text("n\ttext\n" + "n\ttext\n" * 3000)
    (tmp_path / "50% broken.tsv").write_text("n\ttext\n" + f"1\t{broken}\n" * 3000)
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "8k"})
    records_df = read_delimited(session, str(tmp_path), dialect).records
    assert collect_sorted(
        records_df.groupBy("file_name", "fields").agg(
            count("*"), count_distinct("piece")
        )
    ) == [
        ("50% broken.tsv", ["1", "a\nb"], 3000, 3),
        ("plain [1].tsv", ["n", "text"], 3000, 3),
    ]


def test_reads_csv_and_json_exported_by_external_tools(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'extra,country,n,note\nx,NA,NA,"two\nlines"\ny,,3,NA\n'
    )
    schema = "n int, country string, note string"
    exported_df = read_exported_csv(
        spark, str(tmp_path / "a.csv"), schema, literal_columns=["country"]
    )
    assert collect_sorted(exported_df) == [(None, "NA", "two\nlines"), (3, None, None)]
    (tmp_path / "a.json").write_text('[\n{"a": {"b": [1, 2]},\n "c": [{"d": 1}]}]')
    schema = "a struct<b: array<int>>, c array<struct<d: int>>"
    nested_df = read_json_documents(spark, str(tmp_path / "a.json"), schema)
    assert files.flatten_nested(nested_df).first().asDict() == {
        "a.b": "1; 2",
        "c": '[{"d":1}]',
    }


def test_read_landed_files_returns_content_and_path_metadata(spark, tmp_path):
    request_dir = tmp_path / "hit_page" / "wet+dry one"
    request_dir.mkdir(parents=True)
    (request_dir / "v2_page_12.html").write_text("a\r\nb\n")
    landed_df = files.read_landed_files(spark, str(tmp_path))
    assert dict(landed_df.dtypes)["landed_at"] == "timestamp_ntz"
    assert collect_sorted(landed_df.drop("landed_at")) == [
        (
            "hit_page/wet+dry one/v2_page_12.html",
            "hit_page",
            "wet+dry one",
            12,
            "a\r\nb\n",
        )
    ]


def test_checkpointed_steps_delete_intermediate_results_but_keep_input(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "given"))
    input_paths = []

    def double_ids(df):
        input_paths.append(Path(df.inputFiles()[0].removeprefix("file://")))
        return df.selectExpr("2 * id AS id")

    result_df = apply_checkpointed_steps(
        spark.read.parquet(str(tmp_path / "given")), [double_ids] * 3
    )
    assert collect_sorted(result_df) == [(8 * n,) for n in range(5)]
    assert [path.exists() for path in input_paths] == [True, False, False]
