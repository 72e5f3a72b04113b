"""Test how jobs write output, quarantine bad records, reuse results and resume. The malformed files are synthetic."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import substring

from patentloom.catalog import get_jobs
from patentloom.plans import examination, ingest, search_sets
from patentloom.sources.requests import read_request
from tests.awkward_tables import BULK_HEADER
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    executed_plan,
    list_files_recursive,
    collect_sorted,
    sample_dir,
    read_sample_table,
    find_saved_table,
    stopping_before_commit,
    write_tables,
)


@pytest.fixture(scope="module")
def small() -> str:
    return str(sample_dir("sf0.001"))


def landed(
    file_kind: str, request_key: str, *texts: str | None, day: int = 1
) -> list[dict]:
    metadata = {
        "file_kind": file_kind,
        "request_key": request_key,
        "landed_at": datetime(2022, 7, day),
    }
    return [
        {**metadata, "file_name": f"{request_key}{n}", "page_no": n, "file_text": text}
        for n, text in enumerate(texts)
    ]


def test_bulk_ingest_applies_schema_partitioning_and_format_and_quarantines_invalid_rows(
    spark, tmp_path, out_dir
):
    files = landed(
        "bulk_tsv",
        "wipo_pregrant",
        "patent_id\tfield_id\tsequence\n071\t3\t0\n082\t4\tx\n\t5\t1\n",
    )
    files += landed("bulk_tsv", "other", "header\n1")
    data_dir = write_tables(tmp_path / "data", landed_files=files)
    options = dict(table="wipo", release="wipo_pregrant", out_dir=out_dir)
    partition_spec = {"series": lambda df: substring(df["patent_id"], 1, 2)}
    ingested_df = ingest.bulk_table_ingest(
        spark, data_dir, partition=partition_spec, file_format="orc", **options
    )
    assert collect_sorted(ingested_df) == [
        ("071", "3", 0, "wipo_pregrant0", "07", "series")
    ]
    assert list(Path(out_dir).glob("wipo_pregrant/_writes/*/series=07/*.orc"))
    assert collect_sorted(
        find_saved_table(spark, out_dir, "wipo_pregrant_quarantine").read()
    ) == [
        ("wipo_pregrant0", "no patent_id", "\t5\t1"),
        ("wipo_pregrant0", "sequence is no int", "082\t4\tx"),
    ]
    (tmp_path / "wipo.tsv").write_text("a\tb\tc\n9\t8\t7\n")
    overwritten_df = ingest.bulk_table_ingest(
        spark, data_dir, paths=str(tmp_path / "wipo.tsv"), overwrite=True, **options
    )
    assert collect_sorted(overwritten_df) == [("9", "8", 7, "wipo.tsv", "patent_id")]


def test_merge_is_atomic_and_idempotent(spark, small, tmp_path, out_dir):
    baseline_dir = write_tables(
        tmp_path / "data", patents=read_sample_table("patents").to_pylist()
    )
    baseline_df = ingest.bulk_release_merge(spark, baseline_dir, out_dir=out_dir)
    with stopping_before_commit("merged_patents"):
        ingest.bulk_release_merge(spark, small, out_dir=out_dir)
    assert_tables_equal(
        find_saved_table(spark, out_dir, "merged_patents").read(), baseline_df
    )
    for _ in range(2):
        merged_df = ingest.bulk_release_merge(spark, small, out_dir=out_dir)
        assert_tables_equal(merged_df, run_reference_sql(small, "bulk_release_merge"))


def test_merge_outcome_is_relative_to_original_table(spark, tmp_path, out_dir):
    def run_merge(day: int, *records: str) -> list[tuple]:
        files = landed(
            "bulk_tsv", f"day{day}", BULK_HEADER + "\n".join(records), day=day
        )
        patents = [
            {"patent_id": patent_id, "patent_title": "old"} for patent_id in "12"
        ]
        data_dir = write_tables(
            tmp_path / str(day), patents=patents, landed_files=files
        )
        return collect_sorted(
            ingest.bulk_release_merge(spark, data_dir, out_dir=out_dir),
            "patent_id",
            "patent_title",
            "outcome",
        )

    changed = [f"{patent_id}{chr(9) * 6}new" for patent_id in "123"]
    assert run_merge(1, *changed) == [
        ("1", "new", "updated"),
        ("2", "new", "updated"),
        ("3", "new", "inserted"),
    ]
    restored = [f"{patent_id}{chr(9) * 6}old" for patent_id in "13"]
    assert run_merge(2, *restored) == [
        ("1", "old", "unchanged"),
        ("2", "new", "updated"),
        ("3", "old", "inserted"),
    ]


@pytest.mark.parametrize(
    ("job", "kind", "table"),
    [
        (ingest.exam_bundle_ingest, "exam_bundle", "bundled_records"),
        (ingest.office_action_page_ingest, "action_page", "paged_actions"),
        (ingest.search_result_ingest, "search_page", "search_hits"),
        (ingest.entity_page_ingest, "entity_page", "entities"),
        (ingest.fulltext_hit_ingest, "hit_page", "fulltext_hits"),
    ],
)
def test_ingests_late_and_refetched_pages_without_duplicates(
    spark, tmp_path, out_dir, job, kind, table
):
    files = [
        file
        for file in read_sample_table("landed_files", "sf0.01").to_pylist()
        if file["file_kind"] == kind
    ]
    files = [{**file, "request_key": "r"} for file in files[:10]]
    early_dir = write_tables(
        tmp_path / "early", landed_files=[*files[:5], {**files[5], "file_text": "busy"}]
    )
    late_dir = write_tables(tmp_path / "late", landed_files=files[4:])
    expected = run_reference_sql(
        write_tables(tmp_path / "all", landed_files=files), job.__name__
    )
    assert 0 < job(spark, early_dir, out_dir=out_dir).count() < expected.num_rows
    with stopping_before_commit(f"{table}_files"):
        job(spark, late_dir, out_dir=out_dir)
    assert_tables_equal(job(spark, late_dir, out_dir=out_dir), expected)


def test_request_ingest_is_idempotent_and_supports_retry_and_overwrite(
    spark, tmp_path, out_dir
):
    valid_json = '{"PatentData":[{}]}'
    truncated_json = '{"PatentData":[{},{}'

    def run_ingest(name: str, files: list[dict], **options) -> list[tuple]:
        data_dir = write_tables(tmp_path / name, landed_files=files)
        records_df = ingest.exam_bundle_ingest(
            spark, data_dir, out_dir=out_dir, **options
        )
        return collect_sorted(records_df.groupBy("request_key").count())

    first_batch = landed("exam_bundle", "a", valid_json, valid_json) + landed(
        "exam_bundle", "b", "<html>busy</html>"
    )
    with stopping_before_commit("bundled_records"):
        run_ingest("stopped", first_batch)
    assert run_ingest("first", first_batch) == [("a", 2)]
    quarantine = find_saved_table(spark, out_dir, "bundled_records_quarantine")
    assert collect_sorted(quarantine.read()) == [("b", 0, "b0", "not valid JSON")]
    assert run_ingest(
        "second",
        landed("exam_bundle", "a", valid_json)
        + landed("exam_bundle", "b", truncated_json),
    ) == [("a", 2), ("b", 2)]
    assert quarantine.read().count() == 0
    assert run_ingest(
        "third", landed("exam_bundle", "a", valid_json), overwrite=True
    ) == [("a", 1), ("b", 2)]
    request_df = read_request(find_saved_table(spark, out_dir, "bundled_records"), "b")
    assert collect_sorted(request_df, "record_no", "repaired") == [(1, True), (2, True)]
    assert "PartitionFilters: [isnotnull(request_bucket" in executed_plan(request_df)


def test_action_ingest_applies_start_and_limit_in_source_order(spark, tmp_path):
    pages = [
        '{"response":{"docs":[{"id":9},{"id":5}]}}',
        '{"response":{"docs":[{"id":5},{"id":7},{"id":1}]}}',
    ]
    data_dir = write_tables(tmp_path, landed_files=landed("action_page", "r", *pages))
    assert collect_sorted(
        ingest.office_action_page_ingest(spark, data_dir, start=1, limit=2), "action_id"
    ) == [(5,), (7,)]


def test_entity_ingest_accepts_non_default_entities_and_rejects_unknown(
    spark, tmp_path
):
    page = '{"count":1,"nber_categories":[{"nber_category_id":1,"nber_category_title":"Chemical"}]}'
    data_dir = write_tables(tmp_path, landed_files=landed("entity_page", "r", page))
    categories_df = ingest.entity_page_ingest(
        spark, data_dir, entities="nber_categories"
    )
    assert collect_sorted(categories_df) == [("r", "nber_categories", "1", "Chemical")]
    with pytest.raises(ValueError, match="unknown entities"):
        ingest.entity_page_ingest(spark, data_dir, entities=["lawyers"])


def test_entity_ingest_preserves_yearly_counts_and_coordinates(spark, tmp_path):
    years = '[{"year":2001,"num_patents":2}]'
    pages = [
        f'{{"inventors":[{{"inventor_years":{years}}}]}}',
        f'{{"assignees":[{{"assignee_years":{years},"lastknown_latitude":1.5,"lastknown_longitude":"-2"}}]}}',
    ]
    data_dir = write_tables(tmp_path, landed_files=landed("entity_page", "r", *pages))
    entities_df = ingest.entity_page_ingest(
        spark, data_dir, entities=["inventors", "assignees"]
    )
    assert collect_sorted(
        entities_df,
        "inventor_years",
        "assignee_years",
        "lastknown_latitude",
        "lastknown_longitude",
    ) == [
        (None, years, 1.5, -2.0),
        (years, None, None, None),
    ]


def test_class_codes_are_case_insensitive_and_failures_are_quarantined(
    spark, data_dirs, out_dir
):
    schedule_df = ingest.class_schedule_ingest(
        spark, data_dirs["awkward"], codes=["D99", "zzz"], out_dir=out_dir
    )
    assert collect_sorted(schedule_df) == [
        ("d99", 1, "Odd", None, "No number"),
        ("d99", 2, "Odd", 7.0, "Ok"),
    ]
    assert collect_sorted(
        find_saved_table(spark, out_dir, "class_schedules_quarantine").read()
    ) == [("ZZZ", "no content")]
    all_schedules_df = ingest.class_schedule_ingest(
        spark, data_dirs["awkward"], out_dir=out_dir
    )
    assert_tables_equal(
        all_schedules_df,
        run_reference_sql(data_dirs["awkward"], "class_schedule_ingest"),
    )


def test_document_landing_deduplicates_and_reports_rejected_and_missing_ids(
    spark, tmp_path, out_dir
):
    documents = [{"guid": f"US-{n}-A1", "source_db": "x"} for n in (1, 1, 2)]
    data_dir = write_tables(tmp_path / "data", publications=documents)
    with stopping_before_commit("documents"):
        ingest.document_landing(spark, data_dir, ids="US1A1", out_dir=out_dir)
    assert collect_sorted(
        ingest.document_landing(spark, data_dir, ids="US1A1", out_dir=out_dir), "guid"
    ) == [("US-1-A1",)]
    ids = ["US-1-A1", "US-2-A1", "US2A1", "US3A1", "US-4"]
    stored_df = ingest.document_landing(spark, data_dir, ids=ids, out_dir=out_dir)
    assert collect_sorted(stored_df, "guid") == [("US-1-A1",), ("US-2-A1",)]
    assert collect_sorted(find_saved_table(spark, out_dir, "rejected_ids").read()) == [
        ("US-4",)
    ]
    assert collect_sorted(find_saved_table(spark, out_dir, "missing_ids").read()) == [
        ("US3A1", "US-3-A1")
    ]

    later_dir = write_tables(
        tmp_path / "later", publications=[{"guid": "US-3-A1", "source_db": "x"}]
    )
    ingest.document_landing(
        spark, later_dir, ids=["US5A1", "US-4", "US-6"], out_dir=out_dir
    )
    assert collect_sorted(
        find_saved_table(spark, out_dir, "missing_ids").read(), "guid"
    ) == [("US-3-A1",), ("US-5-A1",)]
    ingest.document_landing(spark, later_dir, ids="US-3-A1", out_dir=out_dir)
    assert collect_sorted(
        find_saved_table(spark, out_dir, "missing_ids").read(), "guid"
    ) == [("US-5-A1",)]
    assert collect_sorted(find_saved_table(spark, out_dir, "rejected_ids").read()) == [
        ("US-4",),
        ("US-6",),
    ]


def test_incremental_record_load_matches_full_load(spark, small, tmp_path, out_dir):
    records = sorted(
        read_sample_table("exam_records").to_pylist(),
        key=lambda row: (row["fetched_at"], row["appl_id"]),
    )
    for index, batch in enumerate([records[:40], records[30:], records]):
        data_dir = write_tables(tmp_path / str(index), exam_records=batch)
        stored_df = ingest.exam_record_store(spark, data_dir, out_dir=out_dir)
    assert_tables_equal(stored_df, run_reference_sql(small, "exam_record_store"))


@pytest.mark.parametrize(
    ("job", "finished", "interrupted"),
    [
        (examination.seed_examiner_expansion, "examiner_actions", "records"),
        (search_sets.search_set_inventor_table, "records", "inventors"),
    ],
)
def test_staged_jobs_resume_after_last_completed_stage(
    spark, small, out_dir, job, finished, interrupted
):
    with stopping_before_commit(interrupted):
        job(spark, small, out_dir=out_dir)
    stage_path = find_saved_table(spark, out_dir, finished).path
    files_before = list_files_recursive(stage_path)
    assert_tables_equal(
        job(spark, small, out_dir=out_dir), run_reference_sql(small, job.__name__)
    )
    assert list_files_recursive(stage_path) == files_before


def test_saves_actions_and_records_for_single_examiner(spark, small, out_dir):
    times_df = examination.examiner_examination_times(
        spark, small, examiner="100000", out_dir=out_dir
    )
    assert times_df.count() > 0
    assert_tables_equal(
        times_df,
        examination.examiner_examination_times(spark, small).filter(
            "examiner_id = '100000'"
        ),
    )
    assert collect_sorted(
        find_saved_table(spark, out_dir, "actions")
        .read()
        .select("examiner_id")
        .distinct()
    ) == [("100000",)]
    assert (
        find_saved_table(spark, out_dir, "records").read().count() >= times_df.count()
    )
