"""Tests for nested, bucketed and partially rewritten tables. The patents and pages are synthetic."""

import json
from datetime import date, datetime

import pytest

from patentloom.plans import entities, ingest, inventors, search
from patentloom.plans.inventors import enrichment
from patentloom.sources.buckets import BUCKET_BYTES_SETTING, BUCKETS_SETTING, KeyBuckets
from patentloom.sources.clustered import ClusteredTables
from patentloom.sources.requests import read_request
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    executed_plan,
    list_files_recursive,
    collect_sorted,
    find_saved_table,
    session_with,
    stopping_before_commit,
    table,
    write_tables,
)


def action_page(request_key: str, page_no: int, *action_ids: int) -> dict:
    text = json.dumps(
        {
            "response": {
                "numFound": 3,
                "docs": [{"id": action_id} for action_id in action_ids],
            }
        }
    )
    metadata = {
        "file_kind": "action_page",
        "request_key": request_key,
        "page_no": page_no,
        "landed_at": datetime(2022, 7, 1),
    }
    return {"file_name": f"{request_key}/{page_no}", "file_text": text, **metadata}


def test_late_page_atomically_rewrites_single_bucket(spark, tmp_path, out_dir):
    pages = [action_page(f"r{n}", 1, 1, 2) for n in range(40)]
    initial_dir = write_tables(tmp_path / "early", landed_files=pages)
    updated_dir = write_tables(
        tmp_path / "late", landed_files=[*pages, action_page("r7", 2, 2, 3)]
    )
    ingest.office_action_page_ingest(
        session_with(spark, {BUCKETS_SETTING: "20"}), initial_dir, out_dir=out_dir
    )
    saved_table = find_saved_table(spark, out_dir, "paged_actions")
    with stopping_before_commit("paged_actions"):
        ingest.office_action_page_ingest(spark, updated_dir, out_dir=out_dir)
    assert collect_sorted(
        read_request(saved_table, "r7"), "action_id", "request_complete"
    ) == [(1, False), (2, False)]

    files_before = list_files_recursive(out_dir)
    result_df = ingest.office_action_page_ingest(spark, updated_dir, out_dir=out_dir)
    assert_tables_equal(
        result_df, run_reference_sql(updated_dir, "office_action_page_ingest")
    )
    assert collect_sorted(
        read_request(saved_table, "r7"), "action_id", "request_complete"
    ) == [(1, True), (2, True), (3, True)]
    assert (
        len(
            {
                file.parent
                for file in list_files_recursive(out_dir) - files_before
                if file.name.endswith(".json.gz")
            }
        )
        == 1
    )
    assert (
        spark.read.json(saved_table.live_folders(), recursiveFileLookup=True).count()
        == 81
    )


def test_late_page_triggers_rebucketing_of_oversized_buckets(spark, tmp_path, out_dir):
    pages = [action_page(f"r{n}", 1, 1, 2) for n in range(40)]
    initial_dir = write_tables(tmp_path / "early", landed_files=pages)
    updated_dir = write_tables(
        tmp_path / "late", landed_files=[*pages, action_page("r7", 2, 2, 3)]
    )
    small_bucket_session = session_with(
        spark, {BUCKETS_SETTING: "1", BUCKET_BYTES_SETTING: "100"}
    )
    ingest.office_action_page_ingest(small_bucket_session, initial_dir, out_dir=out_dir)
    saved_table = find_saved_table(spark, out_dir, "paged_actions")
    with stopping_before_commit("paged_actions"):
        ingest.office_action_page_ingest(
            small_bucket_session, updated_dir, out_dir=out_dir
        )
    assert (
        KeyBuckets(saved_table, "request_key").n_buckets == 1
        and read_request(saved_table, "r7").count() == 2
    )

    result_df = ingest.office_action_page_ingest(
        small_bucket_session, updated_dir, out_dir=out_dir
    )
    assert_tables_equal(
        result_df, run_reference_sql(updated_dir, "office_action_page_ingest")
    )
    assert (
        KeyBuckets(saved_table, "request_key").n_buckets >= 8
        and read_request(saved_table, "r7").count() == 3
    )


def test_links_of_skewed_patent_are_stored_outside_buckets(
    cluster, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(enrichment, "LINKS_PER_BUCKET", 20)
    links = [
        ("hot" if n % 3 == 0 else str(n // 4), f"i{n}", [None, "x", "y", "y"][n % 4])
        for n in range(120)
    ]
    assignees = [
        (patent_id, f"a{n}", f"Owner {n}", 0)
        for patent_id in ("hot", "1")
        for n in range(30)
    ]
    data_dir = write_tables(
        tmp_path,
        patents=table("patent_id num_claims", ("hot", 3), ("1", 4)),
        locations=table("location_id country", ("x", "US"), ("y", "DE")),
        patent_inventors=table("patent_id inventor_id location_id", *links),
        patent_assignees=table(
            "patent_id assignee_id organization sequence_no", *assignees
        ),
    )
    result_df = inventors.clustered_patent_inventors(cluster, data_dir, out_dir=out_dir)
    assert_tables_equal(
        result_df, run_reference_sql(data_dir, "enriched_patent_inventors")
    )
    saved_tables = ClusteredTables(cluster, f"{out_dir}/by_patent", "patent_id").read()
    hot_key_counts = {
        name: df.filter("patent_id = 'hot'").count()
        for name, df in saved_tables.items()
    }
    assert hot_key_counts == {
        "patents": 1,
        "patent_assignees": 1,
        "patent_inventors": 0,
        "crowded_links": 40,
    }


def test_clustered_table_enrichment_avoids_shuffle_on_patent_id(
    cluster, data_dirs, out_dir
):
    inventors.clustered_patent_inventors(
        cluster, data_dirs["awkward"], n_buckets=5, out_dir=out_dir
    )
    files_before = list_files_recursive(out_dir)
    plan = executed_plan(
        inventors.clustered_patent_inventors(
            cluster, data_dirs["awkward"], out_dir=out_dir
        )
    )
    assert (
        "SelectedBucketsCount: 5 out of 5" in plan and "BroadcastExchange" not in plan
    )
    assert not [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "patent_id" in line
    ]
    assert (
        list_files_recursive(out_dir) == files_before
        and cluster.catalog.listTables() == []
    )


def test_patent_entity_search_filters_on_nested_fields(spark, tmp_path, out_dir):
    inventor_rows = [("a", "Ann", "Lee"), ("b", "Bob", "Roe"), ("c", "Ann", "Roe")]
    data_dir = write_tables(
        tmp_path,
        patents=table(
            "patent_id patent_date",
            ("1", date(2001, 2, 3)),
            ("2", date(2005, 1, 1)),
            ("3", None),
        ),
        inventors=table("inventor_id name_first name_last", *inventor_rows),
        patent_inventors=table(
            "patent_id inventor_id",
            ("1", "b"),
            ("1", "a"),
            ("1", "a"),
            ("2", "c"),
            ("2", "x"),
        ),
    )

    def run_search(query: dict, **options) -> list[tuple]:
        fields = ["patent_year", "inventors_at_grant.inventor_id"]
        df = entities.patent_entity_search(
            spark, data_dir, query=query, fields=fields, out_dir=out_dir, **options
        )
        return [
            (patent_id, year, "".join(inventor_id for (inventor_id,) in entries))
            for _, patent_id, year, entries in collect_sorted(df)
        ]

    name_query = {
        "inventors_at_grant.name_first": "Ann",
        "inventors_at_grant.name_last": "Roe",
    }
    assert run_search(name_query, sort={"patent_date": "desc"}) == [
        ("2", 2005, "cx"),
        ("1", 2001, "ab"),
    ]
    assert run_search({"_same": name_query}, matched_only=True) == [("2", 2005, "c")]
    assert run_search({"_not": name_query}) == [("3", None, "")]
    with pytest.raises(ValueError, match="no one entry"):
        run_search({"_same": {**name_query, "cpc_current.group_id": "G06F"}})


def test_class_entity_search_returns_nber_categories_and_subcategories(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        patent_classes=table(
            "patent_id scheme class_id",
            ("1", "nber", "31"),
            ("2", "nber", "32"),
            ("2", "cpc", "A"),
        ),
        class_catalog=table(
            "scheme class_id title",
            ("nber", "3", "Drugs and medical"),
            ("nber", "31", "Drugs"),
        ),
    )
    result_df = search.class_entity_search(
        spark, data_dir, levels=["nber_category", "nber_subcategory"]
    )
    assert collect_sorted(result_df, "entity", "entity_id", "title", "num_patents") == [
        ("nber_category", "3", "Drugs and medical", 2),
        ("nber_subcategory", "31", "Drugs", 1),
        ("nber_subcategory", "32", None, 1),
    ]
