"""Test search jobs with non-default options. All documents and people are synthetic."""

from datetime import date, datetime

import pytest

from patentloom import Tables
from patentloom.plans import search
from patentloom.plans.search.entities import find_patents
from tests.support import collect_sorted, table, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("search"),
        publications=table(
            "guid source_db language_code family_id date_published invention_title application_number assignee_names",
            (
                "US-1-A1",
                "US-PGPUB",
                "EN",
                1,
                date(2001, 1, 1),
                "Colour fibres",
                "10/000001",
                ["Acme Corp"],
            ),
            (
                "US-2-B2",
                "USPAT",
                "EN",
                1,
                date(2002, 1, 1),
                "Color fiber",
                "10/000001",
                None,
            ),
            (
                "US-3-A1",
                "US-PGPUB",
                "EN",
                None,
                date(2003, 1, 1),
                "A color",
                "10/000003",
                [],
            ),
            ("US-4-A1", "US-PGPUB", "DE", None, None, "Color", None, None),
        ),
        patents=table(
            "patent_id patent_abstract",
            ("1", "a motorcycle"),
            ("2", "a scooter"),
            ("D3", None),
        ),
        inventors=table("inventor_id name_last", ("a", "Example"), ("b", "Sample")),
        patent_inventors=table(
            "patent_id inventor_id location_id",
            ("1", "a", "us"),
            ("1", "b", "na"),
            ("2", "b", "na"),
        ),
        locations=table("location_id country", ("us", "US"), ("na", "NA")),
        patent_classes=table(
            "patent_id scheme class_id", ("2", "cpc", "G01W"), ("1", "uspc", "G01W")
        ),
        patent_assignees=table(
            "patent_id assignee_id organization", ("D3", "o", "Acme")
        ),
        office_actions=table(
            "action_id examiner_numbers", *[(n, [f"{n % 3} "]) for n in range(9)]
        ),
        exam_records=table(
            "appl_id fetched_at case_metadata",
            ("1", datetime(2020, 1, 1), {"inventionTitle": "wet silicon"}),
            ("1", datetime(2021, 1, 1), {"inventionTitle": "dry silicon"}),
            ("2", datetime(2020, 1, 1), {"inventionTitle": "Silicon, wet"}),
        ),
    )


def values(df, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


@pytest.mark.parametrize(
    ("options", "guids"),
    [
        ({}, ["US-3-A1", "US-2-B2"]),
        (
            {"databases": ["pub", "nowhere"], "english_only": False},
            ["US-3-A1", "US-1-A1", "US-4-A1"],
        ),
        ({"databases": "US-PGPUB", "british": False}, ["US-3-A1"]),
        ({"sort": {"application_number": "asc"}, "start": 1, "limit": 1}, ["US-3-A1"]),
        ({"query": {"_text_any": {"text": "unheard"}}}, []),
    ],
)
def test_corpus_search(spark, data_dir, options, guids):
    options = {
        "query": {"_text_any": {"ti": "color"}},
        "out_dir": f"{data_dir}/shared_by_all_requests",
        **options,
    }
    assert [
        guid
        for _, guid in collect_sorted(
            search.corpus_search(spark, data_dir, **options), "result_no", "guid"
        )
    ] == guids


def test_corpus_search_count_only(spark, data_dir):
    count_df = search.corpus_search(
        spark, data_dir, query={"_gte": {"pd": "2001-01-01"}}, count_only=True
    )
    assert collect_sorted(count_df) == [(3,)]


def test_section_text_search(spark, data_dir):
    searches = {
        "owner": {"assignee": "acme corp"},
        "late": {"published_from": "2002-06-01"},
        "any": {"text": "fibres"},
    }
    result_df = search.section_text_search(spark, data_dir, searches=searches)
    assert collect_sorted(result_df, "search_name", "guid") == [
        ("any", "US-1-A1"),
        ("late", "US-3-A1"),
        ("owner", "US-1-A1"),
    ]


def test_patent_text_by_ids_handles_all_id_kinds(spark, data_dir):
    ids = {
        "application": [10000001],
        "patent": ["US2"],
        "document": ["US-1-A1"],
        "publication": ["US-3-A1"],
    }
    result_df = search.patent_text_by_ids(spark, data_dir, ids=ids, grants=True)
    assert collect_sorted(result_df, "id_kind", "request_id", "guid") == [
        ("application", "US10000001", "US-2-B2"),
        ("patent", "US2", "US-2-B2"),
        ("publication", "US-3-A1", "US-3-A1"),
    ]


@pytest.mark.parametrize(
    ("query", "patent_ids"),
    [
        ({"patent_id": 1}, ["1"]),
        ({"cpc_group_id": "G01W"}, ["2"]),
        (
            {
                "_or": [
                    {"inventor_last_name": "Example"},
                    {"_begins": {"assignee_organization": "acm"}},
                ]
            },
            ["1", "D3"],
        ),
        ({"_not": {"inventor_country": "US"}}, ["2", "D3"]),
        (
            {
                "_not": {
                    "_not": {"inventor_country": "US"},
                    "_text_any": {"patent_abstract": "a"},
                }
            },
            ["1", "D3"],
        ),
    ],
)
def test_find_patents_filters_on_related_tables(spark, data_dir, query, patent_ids):
    assert (
        values(find_patents(Tables(spark, data_dir), query), "patent_id") == patent_ids
    )


def test_find_patents_returns_full_and_matched_lists_of_related_values(spark, data_dir):
    query = {"_or": [{"inventor_country": "US"}, {"patent_id": "D3"}]}
    array_fields = ["inventor_last_names", "matched_inventor_ids", "assignee_ids"]
    result_df = find_patents(Tables(spark, data_dir), query, array_fields)
    assert collect_sorted(result_df) == [
        ("1", ["Example", "Sample"], ["a"], []),
        ("D3", [], [], ["o"]),
    ]


def test_same_operator_requires_one_related_row_to_match_all_conditions(
    spark, data_dir
):
    tables = Tables(spark, data_dir)
    conditions = {"inventor_last_name": "Example", "inventor_country": "NA"}
    assert collect_sorted(
        find_patents(tables, conditions, ["matched_inventor_ids"])
    ) == [("1", ["a", "b"])]
    assert collect_sorted(find_patents(tables, {"_same": conditions})) == []
    non_us_query = {
        "_same": {
            "inventor_last_name": ["Example", "Sample"],
            "_not": {"inventor_country": "US"},
        }
    }
    assert collect_sorted(
        find_patents(tables, non_us_query, ["matched_inventor_ids"])
    ) == [("1", ["b"]), ("2", ["b"])]


def test_inventor_assignee_class_and_citation_searches(spark, data_dir):
    inventors_df = search.inventor_entity_search(
        spark, data_dir, query={"_gt": {"num_patents": 1}}, on_patents={"patent_id": 1}
    )
    assert values(inventors_df, "name_last") == ["Sample"]
    assert values(
        search.assignee_entity_search(spark, data_dir, query={"assignee_id": "o"}),
        "organization",
    ) == ["Acme"]
    assert values(
        search.class_entity_search(spark, data_dir, on_patents={"inventor_id": "a"}),
        "entity",
    ) == ["uspc_mainclass"]
    assert (
        search.citation_search(spark, data_dir, query={"patent_number": 1}).count() == 0
    )


@pytest.mark.parametrize(
    ("job", "options", "message"),
    [
        (search.corpus_search, {"databases": ["FPRS"]}, "no known database"),
        (search.patent_text_by_ids, {"ids": {"serial": ["1"]}}, "id kinds"),
        (search.entity_search, {"fields": ["colour"]}, "unknown field"),
        (search.entity_search, {"queries": {"q": {"colour": "red"}}}, "unknown field"),
        (
            search.entity_search,
            {"queries": {"q": {"_same": {"inventor_id": "a", "assignee_id": "o"}}}},
            "no single row",
        ),
        (search.assignee_entity_search, {"query": {"colour": "red"}}, "unknown field"),
        (search.assignee_entity_search, {"fields": ["colour"]}, "unknown field"),
        (search.class_entity_search, {"levels": "nber"}, "unknown level"),
        (search.citation_search, {"entity": "books"}, "unknown entit"),
        (search.citation_search, {"query": {"colour": "red"}}, "unknown field"),
    ],
)
def test_rejects_invalid_search_options(spark, data_dir, job, options, message):
    with pytest.raises(ValueError, match=message):
        job(spark, data_dir, **options)
