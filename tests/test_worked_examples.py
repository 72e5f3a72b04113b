"""Test jobs against hand-computed results on small synthetic tables that include ties, nulls and duplicate rows."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import sqrt
from typing import NamedTuple

import pytest

from patentloom.catalog import get_jobs
from tests.support import collect_sorted, table, write_tables

Y19, Y20, Y21 = (date(year, 1, 1) for year in (2019, 2020, 2021))
THIRD, STEEP = 100 / 3, sqrt(3) / 2
PHARMA = "Pharmaceuticals"
CIVIL = "Civil engineering"


def make_citation_page(request: str, entity: str, *citations: tuple) -> dict:
    cited_col = (
        "cited_patent_number"
        if entity == "patent_citations"
        else "cited_application_number"
    )
    text = json.dumps(
        {entity: table(f"patent_number {cited_col} citation_sequence", *citations)}
    )
    metadata = {
        "file_name": request,
        "request_key": request,
        "page_no": 1,
        "landed_at": datetime(2022, 7, 1),
    }
    return {**metadata, "file_kind": "entity_page", "file_text": text}


# Based on given names, patents 1 to 3 have a female inventor and patents 4 and 5 do not.
# The source's male_flag also marks inventor c as female.
GRANTS = dict(
    given_names=table(
        "given_name name_source country name_count prob_fem",
        ("ann", "world", "ALL", 3, 1.0),
        ("ann", "births", "ALL", 1, 0.2),
        ("bob", "world", "ALL", 2, 0.0),
        ("pat", "world", "ALL", 1, 0.5),
        ("ann", "world", "US", 1, 0.9),
        ("bob", "world", "US", 1, 0.1),
    ),
    inventors=table(
        "inventor_id name_first male_flag",
        ("a", "Ann", 0),
        ("b", "Bob", 1),
        ("c", "Bob", 0),
        ("p", "Pat"),
        ("z", None, 1),
    ),
    locations=table(
        "location_id city country state_fips county_fips",
        ("ca", "Davis", "US", "6", "6113"),
        ("ny", "Troy", None, "36", "36083"),
        ("na", "Windhoek", "NA"),
    ),
    patents=table(
        "patent_id patent_date",
        ("1", Y19),
        ("2", Y20),
        ("3", Y21),
        ("4", Y21),
        ("5", None),
    ),
    patent_inventors=table(
        "patent_id inventor_id location_id",
        *[("1", "a", "ca"), ("1", "a", "ca"), ("2", "a", "ny"), ("3", "a", "ca")],
        *[("1", "b", "ny"), ("4", "b", "ca"), ("5", "b", "na")],
        *[("3", "c", None), ("4", "c", "na"), ("2", "p", "ny")],
    ),
    patent_assignees=table(
        "patent_id assignee_id organization sequence_no",
        *[("1", "x", "X-Ray Co", 0), ("1", "x", "X-Ray Co", 0), ("3", "x", "X-RAY", 0)],
        *[("2", "y", "Yew University", 0), ("4", "y", "Yew University", 0)],
        *[("4", "v", None, 1), ("4", None, None, 2), ("5", "w", "3W", 0)],
    ),
    patent_classes=table(
        "patent_id scheme class_id subclass_id",
        *[
            ("1", "cpc", "G01W", "G01W1/00"),
            ("1", "cpc", "G01W"),
            ("2", "cpc", "G01W"),
            ("4", "cpc", None),
        ],
        *[("3", "cpc", "G06F"), ("4", "cpc", "G06F", "G06F3/00"), ("5", "cpc", "G06F")],
        *[
            ("1", "uspc", "001"),
            ("2", "uspc", "001"),
            ("3", "uspc", "002"),
            ("4", "uspc", "001"),
            ("9", "uspc", "003"),
        ],
        *[
            ("1", "wipo", "16"),
            ("2", "wipo", "35"),
            ("3", "wipo", "16"),
            ("3", "wipo", "35"),
            ("4", "wipo", "35"),
        ],
    ),
    class_catalog=table(
        "scheme class_id title",
        *[
            ("cpc", "G01W", "Weather"),
            ("cpc", "G06F", "Computing"),
            ("uspc", "001", "One"),
        ],
        *[("wipo", "16", PHARMA), ("wipo", "35", CIVIL)],
    ),
    landed_files=[
        make_citation_page(
            "first", "patent_citations", ("3", "1", 0), ("3", "3", None), ("1", "4", 0)
        ),
        make_citation_page("again", "patent_citations", ("3", "1", 0)),
        make_citation_page("other", "application_citations", ("4", "2001/1", 0)),
    ],
)


def record(
    number: int,
    published_date: str,
    main_class: str,
    events: str,
    inventors: list[tuple],
    **metadata: str,
) -> dict:
    """Build an examination record snapshot. ``events`` is a comma-separated list of "code day" pairs for January 2020."""
    contacts = [
        {
            "name": {
                "personNameOrOrganizationNameOrEntityName": [
                    {"personStructuredName": name}
                ]
            },
            "countryCode": country,
            "geographicRegionName": {"value": state},
        }
        for name, (_, _, country, state) in zip(
            table("firstName lastName", *inventors), inventors
        )
    ]
    classes = [
        {"ipOfficeCode": "US", "nationalClass": main_class},
        {"nationalSubclass": "9"},
    ]
    parties = [
        {"inventorOrDeceasedInventor": [{"contactOrPublicationContact": contacts}]}
    ]
    history = [
        (f"2020-01-{day:0>2}", code) for code, day in map(str.split, events.split(", "))
    ]
    return {
        "appl_id": f"1000000{number}",
        "fetched_at": datetime(2021, 1, 1),
        "case_metadata": {
            "patentPublicationIdentification": {
                "publicationNumber": f"US{number}A1",
                "publicationDate": published_date,
            },
            "patentClassificationBag": {
                "cpcClassificationBagOrIPCClassificationOrECLAClassificationBag": classes
            },
            "partyBag": {"applicantBagOrInventorBagOrOwnerBag": parties},
            **metadata,
        },
        "history_bag": {
            "prosecutionHistoryData": table("eventDate eventCode", *reversed(history))
        },
    }


FIRST_RECORD = record(
    1,
    "2010-01-01",
    "424",
    "PGPC 1, OIPE 3, DOCK 4, FWDX 8, CTNF 18, FWDX 19, N/=. 21",
    [("Ann", "Lee", "US", "CA"), ("Bob", "Roe", None, "NY")],
    applicationStatusCategory="Patented Case",
    applicationTypeCategory="Utility",
    businessEntityStatusCategory="SMALL",
    firstInventorToFileIndicator="true",
)
REJECTION = {
    "ground": "102",
    "claim_numbers": [1, 2],
    "cited": {"guid": "US-9-B2", "paragraph": 7},
}
APPLICATIONS = dict(
    exam_records=[
        FIRST_RECORD,
        FIRST_RECORD,
        {"appl_id": "10000001", "fetched_at": datetime(2020, 1, 1)},
        record(
            2,
            "2012-01-01",
            "424",
            "PGPC 1, OIPE 5, DOCK 6, FWDX 10, CTNF 30",
            [("Ann", "Lee", "US", "CA"), ("Ann", "Wu", "DE", None)],
            applicationStatusCategory="Abandoned",
            applicationTypeCategory="Utility",
            businessEntityStatusCategory="UNDISCOUNTED",
        ),
        record(3, "2013-02-30", "123", "FWDX 1, CTFR 31", [("Bob", "Kim", "US", None)]),
        {"appl_id": "10000004", "fetched_at": datetime(2020, 1, 1)},
    ],
    publications=table(
        "guid source_db application_number cpc_inventive abstract_html filing_date date_published",
        *[
            (
                "US-1-A1",
                "US-PGPUB",
                "10/000001",
                "G01W1/00",
                "Pharmaceutical climate change",
            )
        ]
        * 2,
        ("US-2-A1", "US-PGPUB", "10/000002", "F01D1/00", "climate gear gear"),
        ("US-3-A1", "US-PGPUB", "10/000003", "F01D1/00", "gear change"),
        ("US-5-A1", "US-PGPUB"),
        *[
            (
                "US-7-B2",
                "USPAT",
                "10/000001",
                " G01W1/00; F01D",
                None,
                Y20,
                date(2020, 1, 11),
            )
        ]
        * 2,
        ("US-8-B2", "USPAT", "10/000002", "G01W9/00", None, Y20, date(2020, 1, 31)),
        ("US-9-B2", "USPAT", None, ";G01W", None, None, Y20),
    ),
    office_actions=table(
        "action_id application_numbers sections rejections",
        *[(1, ["10/000001", "x"], {"art_unit": "17"}, [REJECTION, REJECTION, None])]
        * 2,
        (2, [], None, []),
        (3,),
    ),
)


class Example(NamedTuple):
    job: str
    rows: list[tuple]
    options: dict = {}
    columns: str = ""
    tables: dict | None = None


def add_reversed_pairs(*rows: tuple) -> list[tuple]:
    return list({*rows, *[(second, first, *rest) for first, second, *rest in rows]})


CLASS_EXAMPLES = [
    Example(
        "class_sex_contrast",
        [
            ("cpc", "G01W", "Weather", 2, 0, 2 * THIRD, 0, 2 * THIRD),
            ("cpc", "G06F", "Computing", 1, 2, THIRD, 100, -2 * THIRD),
            ("uspc", "001", "One", 2, 1, 2 * THIRD, 100, -THIRD),
            ("uspc", "002", None, 1, 0, THIRD, 0, THIRD),
            ("uspc", "003", None, 0, 0, 0, 0, 0),
            ("wipo", "16", PHARMA, 2, 0, 50, 0, 50),
            ("wipo", "35", CIVIL, 2, 1, 50, 100, -50),
        ],
    ),
    Example(
        "class_contrast_extremes",
        [
            ("cpc", "bottom", "G06F", 1, "Computing", 1, 2, -2 * THIRD),
            ("cpc", "top", "G06F", 1, "Computing", 1, 2, -2 * THIRD),
            ("uspc", "bottom", "001", 3, "One", 2, 1, -THIRD),
            ("uspc", "top", "002", 1, None, 1, 0, THIRD),
        ],
        {"n": 1, "rare_up_to": 2},
    ),
    Example(
        "class_yearly_contrast",
        [
            *[(2019, "001", 1, 0, 100, 0, 0), (2019, "002", 0, 0, 0, 0, 0)],
            *[(2020, "001", 1, 0, 100, 0, 0), (2020, "002", 0, 0, 0, 0, 0)],
            *[(2021, "001", 0, 1, 0, 100, -100), (2021, "002", 1, 0, 100, 0, 100)],
        ],
    ),
    Example(
        "class_contrast_trend",
        [("001", "One", -STEEP, -STEEP), ("002", None, STEEP, STEEP)],
    ),
]

INVENTOR_EXAMPLES = [
    Example(
        "enriched_patent_inventors",
        [
            *[("1", "a", Y19, "x", "X-Ray Co", "US", "06113", "F", "F", "F", 3, 1)] * 2,
            ("1", "b", Y19, "x", "X-Ray Co", "US", "36083", "M", "M", "M", 3, 1),
            ("2", "a", Y20, "y", "Yew University", "US", "36083", "F", "F", "F", 2, 1),
            ("2", "p", Y20, "y", "Yew University", "US", "36083", "U", "U", "U", 2, 1),
            ("3", "a", Y21, "x", "X-RAY", "US", "06113", "F", "F", "F", 2, 1),
            ("4", "b", Y21, "y", "Yew University", "US", "06113", "M", "M", "M", 2, 2),
            ("4", "c", Y21, "y", "Yew University", "NA", None, "M", "F", "F", 2, 2),
            ("5", "b", None, "w", "3W", "NA", None, "M", "M", "M", 1, 1),
        ],
        columns="patent_id inventor_id patent_date assignee_id organization country county_fips"
        " name_sex flag_sex sex n_inventors n_countries",
    ),
    Example(
        "inventor_last_location",
        [
            ("a", "F", "3", Y21, "ca", "US", "06", "06113"),
            ("b", "M", "4", Y21, "ca", "US", "06", "06113"),
            ("c", "M", "4", Y21, "na", "NA", None, None),
        ],
    ),
    Example(
        "place_sex_breakdown",
        [
            ("country", "NA", 0, 1, 0, 50, -50, 1, False, 1),
            ("country", "US", 1, 1, 100, 50, 50, 2, True, 9),
            ("county", "06113", 1, 1, 100, 100, 0, 2, True, 9),
            ("county", "36083", 0, 0, 0, 0, 0, 0, False, 0),
            ("state", "06", 1, 1, 100, 100, 0, 2, True, 9),
            ("state", "36", 0, 0, 0, 0, 0, 0, False, 0),
        ],
        {"large_above": 1, "cap_above": 1, "cap_value": 9},
    ),
    Example(
        "sex_method_comparison",
        [
            ("aggregate", 5, 0.6, 0.4),
            ("births", 5, 0.2, 0),
            ("census", 5, 0, 0),
            ("social", 5, 0, 0),
            ("world", 5, 0.6, 0.4),
        ],
    ),
]

COHORT_EXAMPLES = [
    Example(
        "cohort_country_proportions",
        [("NA", 0, 2, 2, 0, False), ("US", 4, 2, 6, 2 / 3, True)],
        {"large_above": 2},
    ),
    Example(
        "country_class_shares",
        [
            ("NA", "G06F", 1, 1, 100, 100),
            ("US", "G01W", 3, 1, 75, 50),
            ("US", "G06F", 1, 1, 25, 50),
        ],
    ),
    Example(
        "country_class_cumulative",
        [("US", "G01W", 1, 75, 50, 25)],
        {"n_countries": 1, "n_classes": 1},
    ),
    Example(
        "country_class_cumulative",
        [
            *[("NA", "G06F", 1, 100, 100, 0), ("NA", "G01W", 2, 100, 100, 0)],
            *[("US", "G06F", 1, 25, 50, -25), ("US", "G01W", 2, 100, 100, 0)],
        ],
        {"n_countries": 1, "large_above": 1},
    ),
    Example(
        "organization_sex_contrast",
        [
            ("x", "X-RAY", 2, 0, 50, 0, 50, 1, True),
            ("y", "Yew University", 2, 0, 50, 0, 50, 2, False),
            ("w", "3W", 0, 1, 0, 100, -100, 3, True),
        ],
        {"n": 1},
    ),
    Example(
        "organization_class_cumulative",
        [
            *[
                ("x", "G01W", "X", 1, 2 * THIRD, 100, -THIRD),
                ("x", "G06F", "X", 2, 100, 100, 0),
            ],
            *[("y", "G01W", "Yew", 1, 50, 0, 50), ("y", "G06F", "Yew", 2, 100, 100, 0)],
        ],
        {"n_organizations": 2},
    ),
    Example(
        "field_cpc_prevalence",
        [
            ("G01W", "Weather", 100, 50, 50, 75, 50, 25),
            ("G06F", "Computing", 0, 50, -50, 25, 50, -25),
        ],
    ),
    Example(
        "field_sex_breakdown",
        [
            *[
                (method, PHARMA, *rest)
                for method in ("flag", "name", "combined")
                for rest in [("F", 2, 2 * THIRD), ("M", 1, THIRD), ("U", 0, 0)]
            ],
            *[
                (method, CIVIL, *rest)
                for method in ("flag", "combined")
                for rest in [("F", 2, 50), ("M", 1, 25), ("U", 1, 25)]
            ],
            *[
                ("name", CIVIL, "F", 1, 25),
                ("name", CIVIL, "M", 2, 50),
                ("name", CIVIL, "U", 1, 25),
            ],
        ],
    ),
    Example(
        "new_inventor_field_balance",
        [(2019, "F", 1, 0, 100), (2019, "M", 1, 0, 100), (2021, "F", 0, 1, -100)],
    ),
]

MOBILITY_EXAMPLES = [
    Example(
        "organization_attractiveness",
        [
            ("x", "X-RAY", 1, 0, 1, 50, 0, 50, True),
            ("y", "Yew University", 1, 1, 2, 50, 100, -50, True),
        ],
    ),
    Example(
        "organization_attractiveness",
        [("x", False), ("y", False)],
        {"n": 0},
        "assignee_id is_extreme",
    ),
    Example(
        "organization_attraction_trend",
        [("x", False, 1, None, None, None), ("y", True, -1, None, 1, 1)],
        {"first_year": 2020, "recent_from": 2021},
    ),
    Example(
        "state_migration_matrix",
        [("06", "36", 1, 1, 1, 2, True), ("36", "06", 2, 2, 2, 1, True)],
        {"major_above": 0},
    ),
    Example(
        "state_migration_matrix",
        [("06", False), ("36", False)],
        {"major_above": 1},
        "from_state is_major",
    ),
    Example(
        "recent_state_move_shares",
        [("06", "36", 1, 0, 50, 0, 50), ("36", "06", 1, 1, 50, 100, -50)],
    ),
    Example(
        "state_move_core_matrix",
        [
            ("06", "06", 0, 0, 0, 25),
            ("06", "36", 50, 0, 50, 25),
            ("36", "06", 50, 100, -50, -25),
            ("36", "36", 0, 0, 0, -25),
        ],
    ),
    Example("state_move_core_matrix", [], {"core_above": 50}),
]

ENTITY_EXAMPLES = [
    Example(
        "inventor_entity_table",
        [
            ("a", 3, 2, Y19, Y21, 3, "Davis", "US"),
            ("b", 3, 4, Y19, Y21, 2, "Davis", "US"),
            ("c", 2, 3, Y21, Y21, 1, "Windhoek", "NA"),
            ("p", 1, 1, Y20, Y20, 1, "Troy", None),
            ("z", 0, 0, None, None, 0, None, None),
        ],
    ),
    Example(
        "assignee_entity_table",
        [
            ("v", None, 1, 2, Y21, Y21, 1),
            ("w", "3W", 1, 1, None, None, 0),
            ("x", "X-RAY", 2, 3, Y19, Y21, 2),
            ("y", "Yew University", 2, 4, Y20, Y21, 2),
        ],
    ),
    Example(
        "entity_yearly_patents",
        [
            *[
                ("inventor", *rest)
                for rest in [
                    ("a", 2019, 1),
                    ("a", 2020, 1),
                    ("a", 2021, 1),
                    ("b", 2019, 1),
                ]
            ],
            *[
                ("inventor", *rest)
                for rest in [("b", 2021, 1), ("c", 2021, 2), ("p", 2020, 1)]
            ],
            *[
                ("assignee", *rest, 1)
                for rest in [
                    ("v", 2021),
                    ("x", 2019),
                    ("x", 2021),
                    ("y", 2020),
                    ("y", 2021),
                ]
            ],
        ],
    ),
    Example(
        "patent_citation_counts",
        [("1", 1, 0, 1, 1), ("3", 2, 0, 2, 1), ("4", 0, 1, 1, 1)],
    ),
    Example(
        "inventor_entity_search",
        [("a", 2, 1), ("b", 4, 2), ("c", 3, 3), ("z", 0, 4)],
        {"query": {"_neq": {"num_patents": 1}}, "fields": ["num_assignees"]},
    ),
    Example(
        "inventor_entity_search",
        [("c", 2, 1)],
        {
            "query": {"name_first": "Bob", "_not": {"_gt": {"num_assignees": 3}}},
            "fields": ["matched_patents"],
        },
    ),
    Example(
        "assignee_entity_search",
        [
            ("meteorology", "x", 1, "X-RAY", 1, 2, 3, Y19, Y21, 2),
            ("meteorology", "y", 2, "Yew University", 1, 2, 4, Y20, Y21, 2),
            ("universities", "y", 1, "Yew University", 2, 2, 4, Y20, Y21, 2),
        ],
    ),
    Example(
        "assignee_entity_search",
        [("query", "v", 2, 2), ("query", "x", 3, 3)],
        {
            "query": {},
            "fields": ["num_inventors"],
            "sort": {"num_inventors": "asc"},
            "start": 1,
            "limit": 2,
        },
    ),
    Example(
        "class_entity_search",
        [
            ("cpc_group", "G06F", 1, "Computing", 3, 3, 4, Y21, Y21, 1),
            ("cpc_subgroup", "G06F3/00", 1, None, 1, 2, 2, Y21, Y21, 1),
            ("cpc_subsection", "G06", 1, None, 3, 3, 4, Y21, Y21, 1),
            ("uspc_mainclass", "001", 1, "One", 3, 4, 3, Y19, Y21, 3),
            ("uspc_mainclass", "002", 2, None, 1, 2, 1, Y21, Y21, 1),
        ],
    ),
    Example(
        "class_entity_search",
        [("uspc_mainclass", "002", 2, 2), ("uspc_mainclass", "003", 3, 0)],
        {"levels": "uspc_mainclass", "fields": ["num_inventors"], "start": 1},
    ),
    Example(
        "citation_search",
        [
            ("applications_cited", 1, "4", 0, "2001/1"),
            *[("cited_by", 1, "1", 0, "4"), ("cited_by", 2, "3", None, "3")],
            *[("patents_cited", 1, "3", 0, "1"), ("patents_cited", 2, "3", None, "3")],
        ],
        columns="query_name result_no patent_number citation_sequence cited_number",
    ),
    Example(
        "citation_search",
        [("query", 1, "4"), ("query", 2, "3")],
        {
            "entity": "patent_citations",
            "fields": ["cited_number"],
            "sort": {"cited_number": "desc"},
            "limit": 2,
        },
    ),
]

EXAMINATION_EXAMPLES = [
    Example(
        "application_features",
        [
            (
                "10000001",
                date(2010, 1, 1),
                None,
                "Patented Case",
                "Utility",
                "SMALL",
                "true",
                "US 424 9",
                2,
                10,
                2,
                True,
            ),
            (
                "10000002",
                date(2012, 1, 1),
                None,
                "Abandoned",
                "Utility",
                "UNDISCOUNTED",
                "false",
                "US 424 9",
                4,
                20,
                1,
                False,
            ),
            (
                "10000003",
                None,
                None,
                None,
                None,
                None,
                "false",
                "US 123 9",
                None,
                30,
                1,
                False,
            ),
            (
                "10000004",
                None,
                None,
                None,
                None,
                None,
                "false",
                "",
                None,
                None,
                0,
                False,
            ),
        ],
    ),
    Example(
        "office_action_rejections",
        [
            (1, 1, "10/000001", "17", None, "102", [1, 2], "US-9-B2", 7),
            (1, 2, "10/000001", "17", None, "102", [1, 2], "US-9-B2", 7),
            (1, 3, "10/000001", "17", None, None, None, None, None),
        ],
    ),
    Example(
        "timing_correlations",
        add_reversed_pairs(
            *[
                ("assignment_days", f"{name}_days", 2, None)
                for name in (
                    "assignment",
                    "classification",
                    "first_action",
                    "mean_action",
                )
            ],
            *[
                ("classification_days", f"{name}_days", 2, 1)
                for name in ("classification", "first_action", "mean_action")
            ],
            *[
                (name, name, 3, 1)
                for name in ("first_action_days", "mean_action_days", "n_actions")
            ],
            ("assignment_days", "n_actions", 2, None),
            ("classification_days", "n_actions", 2, -1),
            ("first_action_days", "mean_action_days", 3, 240 / sqrt(200 * 872 / 3)),
            ("first_action_days", "n_actions", 3, -STEEP),
            ("mean_action_days", "n_actions", 3, -38 / sqrt(1744)),
        ),
    ),
    Example(
        "grant_processing_times",
        [
            ("US-7-B2", Y20, date(2020, 1, 11), 10, "G01W", 20, "424", 20),
            ("US-8-B2", Y20, date(2020, 1, 31), 30, "G01W", 20, "424", 20),
            ("US-9-B2", None, Y20, None, None, None, None, None),
        ],
    ),
    Example(
        "seed_term_similarity", [("change", 1, sqrt(0.5)), ("climate", 2, sqrt(0.5))]
    ),
    Example(
        "term_timing_association",
        [
            ("classification_days", "gear", 1, 1),
            ("first_action_days", "gear", 1, 0.5),
            ("mean_action_days", "gear", 1, 14 / sqrt(2 * 872 / 3)),
            ("n_actions", "change", 1, 0.5),
        ],
        {"n": 1},
    ),
]

SEARCH_SET_EXAMPLES = [
    Example(
        "inventor_sex_profile",
        [
            ("F", 1, 1, 1, 2010, 1, 1, 1, 2, 2, 10, 2, 1, 1),
            ("M", 0.5, 1, 0, 2010, 1, 1, 0.5, 1.5, 2, 20, 1.5, 0.5, 1),
            ("U", 0, 0, None, 2012, 1, 0, 0, 2, 4, 20, 1, 0, 0),
            ("difference", 0.5, 0, 1, 0, 0, 0, 0.5, 0.5, 0, -10, 0.5, 0.5, 0),
        ],
    ),
    Example(
        "name_source_agreement",
        [
            ("births", 0, 0.6),
            ("census", 0.2, 0),
            ("in_country", 1, 0.8),
            ("social", 0.2, 0),
            ("world", 0.8, 1),
        ],
    ),
    Example(
        "name_source_correlations",
        add_reversed_pairs(
            *[
                ("world", "world", 5, 1),
                ("world", "births", 5, -1),
                ("births", "births", 5, 1),
            ],
            *[
                ("in_country", "world", 4, 1),
                ("in_country", "births", 4, -1),
                ("in_country", "in_country", 4, 1),
            ],
            *[
                (zero_variance_source, other_source, 5, None)
                for zero_variance_source in ("census", "social")
                for other_source in ("world", "births", "census", "social")
            ],
            *[("census", "in_country", 4, None), ("social", "in_country", 4, None)],
        ),
    ),
    Example(
        "search_set_class_highlights",
        [
            ("mechanical", "123", 1, 1, 0, None),
            ("overlapping", "424", 1, 1, 1, None),
            ("pharmaceutical", "424", 1, 1, 1, None),
        ],
        {"n": 1},
    ),
    Example(
        "saved_search_overview",
        [
            ("all", 3, 5, 3, 4),
            ("mechanical", 2, 3, 2, 3),
            ("pharmaceutical", 1, 2, 1, 2),
        ],
    ),
]

UNPOPULATED_COLUMNS = (
    "patent_type",
    "kind_code",
    "num_claims",
    "withdrawn",
    "patent_title",
    "patent_abstract",
)
INVENTORY_EXAMPLES = [
    Example(
        "landed_file_manifest",
        [("a/b.c/US-1.json.gz", "US-1", 2), ("x", "x", None)],
        columns="file_name file_id n_chars",
        tables=dict(
            landed_files=table(
                "file_name file_text", ("a/b.c/US-1.json.gz", "é😀"), ("x", None)
            )
        ),
    ),
    Example(
        "partition_column_choice",
        [
            ("patent_id", 5, False),
            ("patent_date", 4, True),
            *[(name, 1, False) for name in UNPOPULATED_COLUMNS],
        ],
        {"tables": "patents", "target": 3},
        "column_name distinct_values chosen",
    ),
    Example(
        "request_id_batches",
        [
            *[
                ("application", f"1000000{number}", number, 1, 1)
                for number in (1, 2, 3)
            ],
            *[
                ("patent", "1", 1, 1, 1),
                ("patent", "2", 2, 1, 1),
                ("patent", "3", 3, 1, 1),
            ],
            *[("patent", "4", 4, 1, 2), ("patent", "5", 5, 2, 2)],
        ],
        {"size": 4},
    ),
    Example(
        "class_matrix_dense",
        [("1", [1, 0]), ("2", [0, 1]), ("3", [1, 1]), ("4", [0, 1])],
    ),
    Example(
        "class_matrix_dense",
        [("1", [2, 0]), ("2", [1, 0]), ("3", [0, 1]), ("4", [0, 1]), ("5", [0, 1])],
        {"scheme": "cpc"},
    ),
]

FAMILIES = table(
    "guid family_id source_db language_code date_published",
    *[
        ("EP-1", 1, "FPRS", "EN", Y19),
        ("US-1", 1, "USPAT", "DE", Y21),
        ("US-1", 1, "USPAT", "DE", Y21),
    ],
    *[("US-2", 2, "US-PGPUB", "EN", Y21), ("US-3", 2, "USPAT", "EN", None)],
    *[("US-5", 2, "USPAT", "EN", Y19), ("US-4", 2, "USPAT", "EN", Y19)],
    *[("US-6", None, "USOCR"), ("US-7", None, "USOCR")],
)
TEXT_PUBLICATIONS = table(
    "guid source_db invention_title abstract_html claims_html",
    *[("1", "USPAT", "Wet, wet etching of silicon", "silicon wet a b c d silicon")] * 2,
    (
        "2",
        "FPRS",
        "Colours of FIBRE-colorant",
        "<vapor>vapours",
        "<p>a wetter<b>wet</b>. Silicon silicones silicon",
    ),
    ("3", "USPAT", None, "fibers"),
)
SEARCH_EXAMPLES = [
    Example(
        "family_representatives",
        [("EP-1", 1, 2), ("US-4", 2, 4), ("US-6", None, 1), ("US-7", None, 1)],
        columns="guid family_id family_count",
        tables=dict(publications=FAMILIES),
    ),
    Example(
        "proximity_search",
        [("1", "invention_title", 2, 1), ("2", "claims_html", 2, 3)],
        tables=dict(publications=TEXT_PUBLICATIONS),
    ),
    Example(
        "variant_search_highlight",
        [
            ("2", 2, 1, "<span>Colours</span> of <span>FIBRE</span>-colorant"),
            ("3", 0, 1, None),
        ],
        tables=dict(publications=TEXT_PUBLICATIONS),
    ),
]

# 2019-01-01 and 2021-01-01 as days since the Unix epoch.
DAY_19, DAY_21 = 17897, 18628
CASELOADS = table(
    "action_id application_numbers examiner_numbers",
    *[
        (1, ["10/000001"], [" e1 "]),
        (2, ["10000002"], ["e1"]),
        (3, ["10000002"], ["e2"]),
        (4, ["10000003"], ["e2"]),
    ],
    *[
        (5, ["10000004", "10000001"], ["e3"]),
        (6, ["10000001"], [" "]),
        (7, ["10000005"], [" "]),
    ],
)
POPULATION_EXAMPLES = [
    Example(
        "cohort_summary",
        [
            ("n_inventors", 8, 1, 1.75, 2, 17 / 8, 3, 3),
            ("n_countries", 8, 1, 1, 1, 1.25, 1.25, 2),
            ("n_patents", 3, 2, 2.5, 3, 3, 3.5, 4),
            (
                "first_date",
                8,
                DAY_19,
                DAY_19,
                DAY_19,
                (7 * DAY_19 + DAY_21) / 8,
                DAY_19,
                DAY_21,
            ),
            ("last_date", 8, *[DAY_21] * 6),
        ],
    ),
    Example("coinventor_expansion_closure", [("a", 0), ("b", 0), ("c", 0), ("p", 1)]),
    Example(
        "seed_expansion_closure",
        [("10000001", 0), ("10000002", 1), ("10000003", 2)],
        tables=APPLICATIONS | dict(office_actions=CASELOADS),
    ),
]

LETTERS = dict(
    office_actions=table(
        "action_id examiner_numbers body_text",
        *[
            (
                1,
                [" 7 "],
                [
                    "Calls are directed to Examiner Ann Lee, whose number is 5.\n/ANN LEE/\nExaminer, Art"
                ],
            )
        ]
        * 2,
        (
            2,
            ["7"],
            ["Calls are directed to examiner Ann B. Lee who may be reached by day."],
        ),
        (3, [" "], ["Allowed.\nBob  Roe\nExaminer"]),
        (4,),
    )
)
LETTER_EXAMPLES = [
    Example(
        "examiner_name_in_text",
        [(1, "7", "Ann Lee"), (2, "7", "Ann B. Lee"), (3, None, None), (4, None, None)],
        tables=LETTERS,
    ),
    Example(
        "examiner_name_signed",
        [(1, "7", "ANN LEE"), (2, "7", None), (3, None, "Bob Roe"), (4, None, None)],
        tables=LETTERS,
    ),
    Example(
        "examiner_directory",
        [
            ("7", "Ann B. Lee", "ANN LEE", 2),
            ("NA1", None, "Bob Roe", 1),
            ("NA2", None, None, 1),
        ],
        tables=LETTERS,
    ),
]

# Term counts per document are 2, 1, 0, 0 for "gear" and 1, 0, 2, 0 for "wheel".
# The sum of squared deviations is 2.75 for each term.
UNITS = [
    ("1", "A", "gear gear wheel"),
    ("2", "A", "the gear"),
    ("3", "B", "wheel wheel lens"),
    ("4", "B", None),
]
GEAR, WHEEL = 1.5 / sqrt(2.75), 0.5 / sqrt(2.75)
ART_UNITS = dict(
    publications=table(
        "guid source_db application_number abstract_html",
        *[(n, "US-PGPUB", n, text) for n, _, text in UNITS],
    ),
    exam_records=table(
        "appl_id fetched_at case_metadata",
        *[
            (n, datetime(2021, 1, 1), {"groupArtUnitNumber": {"value": unit}})
            for n, unit, _ in UNITS
        ],
    ),
)
ART_UNIT_EXAMPLES = [
    Example(
        "art_unit_top_terms",
        [
            ("A", "gear", 1, GEAR),
            ("A", "wheel", 2, -WHEEL),
            ("B", "wheel", 1, WHEEL),
            ("B", "gear", 2, -GEAR),
        ],
        columns="art_unit term term_rank loading",
        tables=ART_UNITS,
    ),
    Example(
        "art_unit_confusion",
        [("A", "A", 2, 1), ("B", "A", 1, 0.5), ("B", "B", 1, 0.5)],
        tables=ART_UNITS,
    ),
]

EXAMPLES = [
    *CLASS_EXAMPLES,
    *INVENTOR_EXAMPLES,
    *COHORT_EXAMPLES,
    *MOBILITY_EXAMPLES,
    *ENTITY_EXAMPLES,
    *EXAMINATION_EXAMPLES,
    *SEARCH_SET_EXAMPLES,
    *INVENTORY_EXAMPLES,
    *SEARCH_EXAMPLES,
    *POPULATION_EXAMPLES,
    *LETTER_EXAMPLES,
    *ART_UNIT_EXAMPLES,
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by example index."""
    shared_data_dir = write_tables(
        tmp_path_factory.mktemp("worked"), **GRANTS, **APPLICATIONS
    )

    def prepare_data_dir(example: Example) -> str:
        return (
            write_tables(tmp_path_factory.mktemp(example.job), **example.tables)
            if example.tables
            else shared_data_dir
        )

    def run_example(example: Example, data_dir: str) -> list[tuple]:
        return collect_sorted(
            get_jobs()[example.job](spark, data_dir, **example.options),
            *example.columns.split(),
        )

    selected_indices = [
        item.callspec.params["number"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        i: pool.submit(run_example, EXAMPLES[i], prepare_data_dir(EXAMPLES[i]))
        for i in selected_indices
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[example.job for example in EXAMPLES]
)
def test_job_returns_expected_rows(results, number):
    expected = sorted(
        EXAMPLES[number].rows,
        key=lambda row: [(value is not None, value) for value in row],
    )
    assert results[number].result() == [
        tuple(
            pytest.approx(value, abs=1e-9) if type(value) in (int, float) else value
            for value in row
        )
        for row in expected
    ]
