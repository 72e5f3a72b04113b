"""End-to-end tests from raw files through ingestion to analysis. All files are synthetic."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from patentloom.plans import classes, examination, ingest
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    list_files_recursive,
    collect_sorted,
    run_sql,
    find_saved_table,
    write_tables,
    write_texts,
)


def make_bundle(*records: tuple[str | None, int]) -> str:
    """Build a JSON bundle from (application number, day) pairs, forwarded on 1 January and rejected on the given day."""
    entries = [
        {
            "patentCaseMetadata": {"applicationNumberText": {"value": number}},
            "prosecutionHistoryDataBag": {
                "prosecutionHistoryData": [
                    {"eventDate": f"2020-01-{day:02d}", "eventCode": "CTNF"},
                    {"eventDate": "2020-01-01", "eventCode": "FWDX"},
                ]
            },
        }
        for number, day in records
    ]
    return json.dumps({"PatentData": entries})


def test_downloads_produce_class_contrast_and_timings_end_to_end(spark, tmp_path):
    raw_dir = write_texts(
        tmp_path / "raw",
        {
            "inventor.tsv": "name_last\tid\tname_first\tmale_flag\textra\nLee\ta\tAnn\t\tx\nRoe\tb\tBob\t1\ty\n",
            "patent_inventor.tsv": "inventor_id\tpatent_id\tlocation_id\na\t01\t\nb\t02\t\n",
            "classes/wipo.tsv": "patent_id\tfield_id\tsequence\n01\t16\t0\n02\t35\t0\n",
            "classes/cpc_current/1.tsv": "group_id\tpatent_id\nG06F\t01\nG06F\t02\n",
            "bundles/1.json": make_bundle(("10/000001", 6)),
        },
    )
    data_dir = write_texts(
        tmp_path / "data",
        {
            "given_names.csv": "given_name,name_source,country,name_count,prob_fem\nann,x,ALL,1,1\nbob,x,ALL,1,0\n",
            "class_catalog.json": '[\n{"scheme": "cpc", "class_id": "G06F", "title": "Computing"}\n]',
            "downloads/exam_bundle/r/2.json": make_bundle(("10/000002", 9))[:-2],
        },
    )
    for name in ("inventor", "patent_inventor"):
        ingest.bulk_table_ingest(
            spark,
            data_dir,
            table=name,
            paths=f"{raw_dir}/{name}.tsv",
            save_as=f"{name}s",
            out_dir=data_dir,
        )
    classes.class_files_to_contrast(
        spark, data_dir, folder=f"{raw_dir}/classes", out_dir=data_dir
    )
    examination.exam_bundles_to_timing(
        spark, data_dir, folder=f"{raw_dir}/bundles", out_dir=data_dir
    )
    examination.exam_bundles_to_timing(spark, data_dir, out_dir=data_dir)

    assert collect_sorted(classes.class_sex_contrast(spark, data_dir)) == [
        ("cpc", "G06F", "Computing", 1, 1, 100, 100, 0),
        ("wipo", "16", None, 1, 0, 100, 0, 100),
        ("wipo", "35", None, 0, 1, 0, 100, -100),
    ]
    assert collect_sorted(
        examination.event_span_timing(spark, data_dir), "appl_id", "days"
    ) == [("10000001", 5), ("10000002", 8)]


def test_bulk_ingest_maps_columns_by_header_and_quarantines_files_missing_a_column(
    spark, tmp_path, out_dir
):
    texts = {
        "a.tsv": "id\ttitle\n1\tChemical\n",
        "b.tsv": "title\tn\tid\nDrugs\t5\t03\n",
        "c.tsv": "id\tn\n4\t7\n",
    }
    options = dict(
        paths=write_texts(tmp_path / "raw", texts), partition=[], out_dir=out_dir
    )
    builtin_layout_df = ingest.bulk_table_ingest(
        spark, "unused", table="nber_category", **options
    )
    assert collect_sorted(builtin_layout_df, "class_id", "title") == [
        ("03", "Drugs"),
        ("1", "Chemical"),
    ]
    quarantine_df = find_saved_table(spark, out_dir, "nber_category_quarantine").read()
    assert collect_sorted(quarantine_df) == [
        ("c.tsv", "no title in the header", "4\t7")
    ]
    custom_layout_df = ingest.bulk_table_ingest(
        spark, "unused", table="mine", layout={"id": "string", "n": "int"}, **options
    )
    assert collect_sorted(custom_layout_df, "id", "n") == [("03", 5), ("4", 7)]


def test_header_ingest_infers_schema_from_files(spark, tmp_path, out_dir):
    texts = {
        "a.tsv": 'id\tday\tn\tshare\n007\t2020-02-29\t-1\t0.5\nshort\n8\t\t2\thalf\n"9\n"\t\t0\t\n',
        "b.tsv": "n\tnote\n3\tNA\n",
        "c.tsv": "n\tn\n1\t2\n",
    }
    options = dict(
        table="odd",
        paths=write_texts(tmp_path / "raw", texts),
        types={"share": "double"},
        out_dir=out_dir,
    )
    cells_df = ingest.bulk_header_ingest(spark, "unused", partition="n", **options)
    assert collect_sorted(cells_df.filter("column_name = 'day'")) == [
        ("odd", "a.tsv", 1, "day", "date", "2020-02-29"),
        ("odd", "a.tsv", 2, "day", "date", None),
        ("odd", "b.tsv", 1, "day", "date", None),
    ]
    assert collect_sorted(
        find_saved_table(spark, out_dir, "datasets/odd").read(),
        "n",
        "id",
        "day",
        "share",
        "note",
    ) == [
        (-1, "007", date(2020, 2, 29), 0.5, None),
        (0, "9\n", None, None, None),
        (3, None, None, None, "NA"),
    ]
    assert collect_sorted(
        find_saved_table(spark, out_dir, "quarantines/odd").read(),
        "file_name",
        "problem",
    ) == [
        ("a.tsv", "share is no double"),
        ("a.tsv", "wrong number of fields"),
        ("c.tsv", "repeated name in the header"),
    ]
    files_before = list_files_recursive(out_dir)
    assert ingest.bulk_header_ingest(spark, "unused", **options).count() == 15
    assert list_files_recursive(out_dir) == files_before


def landed_files(data_dir: str, kind: str) -> list[dict]:
    return pq.read_table(
        f"{data_dir}/landed_files.parquet", filters=[("file_kind", "=", kind)]
    ).to_pylist()


def load_in_three_runs(spark, job, data_dir: str, files: list[dict], work_dir: Path):
    """Load the even-indexed files, then the odd-indexed files, then replay the first batch."""
    for batch_id, batch in enumerate([files[::2], files[1::2], files[::2]]):
        tables_dir = write_tables(work_dir / f"all{batch_id}", landed_files=batch)
        (work_dir / str(batch_id)).mkdir()
        (work_dir / str(batch_id) / "landed_files.parquet").symlink_to(
            f"{tables_dir}/landed_files.parquet"
        )
        result_df = job(
            spark, [work_dir / str(batch_id), data_dir], out_dir=work_dir / "out"
        )
    return result_df


def test_incremental_class_file_load_matches_reference_contrast(
    spark, data_dirs, tmp_path
):
    data_dir = data_dirs["awkward"]
    result_df = load_in_three_runs(
        spark,
        classes.class_files_to_contrast,
        data_dir,
        landed_files(data_dir, "class_tsv"),
        tmp_path,
    )
    assert_tables_equal(
        result_df, run_reference_sql(data_dir, "class_files_to_contrast")
    )


def expected_snapshots(files: list[dict]) -> dict[tuple, dict]:
    """Return the last record in file name order for each application and landing time, computed without Spark."""
    snapshots = {}
    for file in sorted(files, key=lambda file: file["file_name"]):
        for text in (file["file_text"], f"{file['file_text']}]}}"):
            try:
                records = json.loads(text or "")["PatentData"]
            except (ValueError, KeyError):
                continue
            for record in filter(None, records if isinstance(records, list) else []):
                metadata = record.get("patentCaseMetadata")
                if number := ((metadata or {}).get("applicationNumberText") or {}).get(
                    "value"
                ):
                    row = {
                        "case_metadata": metadata,
                        "history_bag": record.get("prosecutionHistoryDataBag"),
                    }
                    snapshots[number.replace("/", ""), file["landed_at"]] = row
    return snapshots


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_bundle_timing_matches_merged_snapshots_for_full_and_incremental_loads(
    spark, data_dirs, tmp_path, data
):
    data_dir = data_dirs[data]
    files = landed_files(data_dirs[data], "exam_bundle")
    snapshots = expected_snapshots(files)
    snapshots |= {
        (row["appl_id"], row["fetched_at"]): row
        for row in pq.read_table(f"{data_dir}/exam_records.parquet").to_pylist()
    }
    rows = [
        {**row, "appl_id": appl_id, "fetched_at": fetched_at}
        for (appl_id, fetched_at), row in snapshots.items()
    ]
    merged_dir = write_tables(tmp_path / "combined", exam_records=rows)

    job = examination.exam_bundles_to_timing
    result_df = (
        job(spark, data_dir)
        if data == "sample"
        else load_in_three_runs(spark, job, data_dir, files, tmp_path)
    )
    expected_timing = run_reference_sql(merged_dir, "application_timing_summary")
    assert_tables_equal(result_df.select(expected_timing.column_names), expected_timing)
    expected_latest = run_sql(
        merged_dir,
        """SELECT appl_id, count(*) AS n_snapshots, max(fetched_at) AS fetched_at,
            arg_max_null(case_metadata.applicationStatusCategory, fetched_at) AS status,
            arg_max(coalesce(len(history_bag.prosecutionHistoryData), 0), fetched_at)::INTEGER AS n_events
        FROM exam_records GROUP BY appl_id""",
    )
    assert_tables_equal(result_df.select(expected_latest.column_names), expected_latest)


@pytest.mark.parametrize("order", ["ab", "ba"])
def test_snapshot_deduplication_prefers_original_then_last_record(
    spark, tmp_path, out_dir, order
):
    original = {"appl_id": "1", "fetched_at": datetime(1970, 1, 2)}
    data_dir = write_tables(tmp_path / "data", exam_records=[original, original])
    bundles = {
        "a": make_bundle(("1", 9), ("2", 9), (None, 9)),
        "b": make_bundle(("2", 5), ("2/", 3)),
    }
    for name in order:
        folder = write_texts(
            tmp_path / name,
            {f"{name}.json": bundles[name], f"{name}.html": "busy"},
            changed=86_400,
        )
        timing_df = examination.exam_bundles_to_timing(
            spark, data_dir, folder=folder, out_dir=out_dir
        )
    assert collect_sorted(timing_df, "appl_id", "n_snapshots", "first_action_days") == [
        ("1", 1, None),
        ("2", 1, 2),
    ]
    assert collect_sorted(
        find_saved_table(spark, out_dir, "exam_records_quarantine").read()
    ) == [
        ("exam_bundle/a.html", 0, "not valid JSON"),
        ("exam_bundle/a.json", 3, "no application number"),
        ("exam_bundle/b.html", 0, "not valid JSON"),
    ]
