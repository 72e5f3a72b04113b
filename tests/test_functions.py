"""Tests for the identifier, parsing, name and examiner letter functions. All names and letters are synthetic."""

import random
import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from patentloom.functions import identifiers, letters, names, parsing, statistics, text
from patentloom.operators.actions import aggregate_examiners, extract_examiner_names
from patentloom.plans.examination import (
    inventors_from_documents,
    inventors_from_records,
)
from tests.support import evaluate, collect_sorted, write_tables

CASES = [
    (
        identifiers.document_id,
        {
            "US2004A1": "US-2004-A1",
            "US-11-B2": "US-11-B2",
            "US--1A": "US--1-A",
            "x": "x",
        },
    ),
    (
        identifiers.repair_document_id,
        {"US2004A1": "US-2004-A1", "US-2004A1": "US-2004A1", None: None},
    ),
    (
        identifiers.is_document_id,
        {"US-20040216465-A1": True, "US-3000000-A": False, "us-1-a1": False},
    ),
    (identifiers.document_number, {"US-11391845-B2": "11391845", "US11391845": None}),
    (
        identifiers.slashed_application_number,
        {"10612573": "10/612573", "10/612573": "10/612573", "x12": "x12"},
    ),
    (
        identifiers.prefixed_number,
        {"16/978,600": "US16978600", "US9748552": "US9748552", "D123": "USD123"},
    ),
    (identifiers.series_code, {"07123": "07", "7": "7", "": None}),
    (identifiers.file_id, {"a.b/c.json.gz": "c", "plain": "plain", ".hidden": ""}),
    (
        identifiers.url_host,
        {
            "https://Me@WWW.A.example:80/x": "www.a.example",
            "a.example": None,
            "x://?q": None,
        },
    ),
    (
        parsing.iso_day,
        {
            "2020-02-29": date(2020, 2, 29),
            "2021-02-29": None,
            "2020-1-1": None,
            "2020-01-01\n": None,
        },
    ),
    (
        parsing.whole_number,
        {"-7": -7, "2147483648": None, "1.0": None, " 1": None, "": None},
    ),
    (
        parsing.is_json,
        {
            '{"a":[1]}': True,
            '{"a":[1]} x': False,
            '{"a":[1': False,
            "{'a':1}": False,
            None: False,
        },
    ),
    (
        parsing.iso_time,
        {
            "2020-03-08T02:30:00": datetime(2020, 3, 8, 2, 30),
            "2020-01-01T00:10:00.5-0030": datetime(2020, 1, 1, 0, 40, 0, 500000),
            "2020-01-01T00:00:00+02:00": datetime(2019, 12, 31, 22),
            "2020": None,
            "2020-01-01T25:00": None,
        },
    ),
    (
        names.name_key,
        {
            "J. Robert Smith": "robert",
            "Anne-Marie K.": "anne-marie",
            " Lead": "",
            None: "",
        },
    ),
    (names.short_name, {"Acme, Inc.": "Acme", "3 Co": ""}),
    (names.letter_groups, {"Abc": [" ab", "abc", "bc "], "": []}),
    (text.capitalize, {"élan vital": "Élan vital", "": ""}),
    (lambda code: text.zero_pad(code, 2), {"6": "06", "123": "123", None: None}),
    (
        text.spell_out_markers,
        {
            '[0012] <figref idref="D">FIG. 3</figref>': "SECID SEC0012 FIGREF FIGTYPED FIGID3"
        },
    ),
    (
        letters.contact_name,
        {
            "questions can be directed to Ann B. Example, whose number is": "Ann B. Example",
            "directed to Primary Examiner Bo Sample who may be reached": "Bo Sample",
            "directed to the help desk whose number": None,
        },
    ),
    (
        letters.signed_name,
        {
            "body\nAnn B. Example\nPrimary Examiner\nfoot": "Ann B. Example",
            "text.\n/BO SAMPLE/ bo@office.example\nExaminer": "BO SAMPLE",
            "Quoted Signer\nExaminer AU 1\n" + "more text " * 300: None,
            "The Examiner finds nothing.": None,
        },
    ),
]


@pytest.mark.parametrize(
    ("function", "examples"), CASES, ids=[function.__name__ for function, _ in CASES]
)
def test_column_function_returns_expected_values(cluster, function, examples):
    assert (
        dict(zip(examples, evaluate(cluster, function("x"), list(examples))))
        == examples
    )


def signed_name_step_by_step(body: str) -> str | None:
    signature_block = re.sub(r"\s{10,}", " ", body.rstrip()[-2001:], count=1) + "XXEE"
    cleaned = re.sub(
        rf"(?a)\s+[\w.]+@office\.example|{letters.SIGNATURE_NOISE_PATTERN}",
        "",
        signature_block,
    )
    title_match = re.search(letters.SIGNATURE_TITLE_PATTERN, cleaned, re.ASCII)
    segments = (
        re.findall(r"[^\n/]+", cleaned[: title_match.start()]) if title_match else []
    )
    return (
        (
            re.sub(
                letters.NAME_NOISE_PATTERN,
                "",
                re.sub(r"\s+", " ", segments[-1]),
                count=1,
            )
            or None
        )
        if segments
        else None
    )


def test_signed_name_matches_reference_on_random_signatures(spark):
    tokens = [
        "Examiner",
        "Primary ",
        "Art",
        "AU",
        "Ann",
        "b.c",
        "word",
        "é",
        "𝐀",
        "/",
        "\n",
        ",",
        "7",
        "_x000d_",
    ]
    tokens += [
        " ",
        " ",
        " " * 11,
        "@office.example",
        "number='1'",
        "May 1, 2001",
        "\nExaminer",
    ]
    rng = random.Random(10)
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(10_000)]
    expected = list(map(signed_name_step_by_step, bodies))
    assert sum(name is not None for name in expected) > 1000
    assert evaluate(spark, letters.signed_name("x"), bodies) == expected


def test_name_key_strips_any_number_of_dotted_or_hyphenated_leading_initials(spark):
    rng = random.Random(11)
    inputs = [
        "".join(rng.choices("aaaab.- ", k=rng.randrange(20))) for _ in range(5000)
    ] + ["a." * 50_000 + " x"]
    assert evaluate(spark, names.name_key("x"), inputs) == [
        re.sub("^([a-z-]{0,6}[.-])+ | +.*", "", x) for x in inputs
    ]


def test_sex_labels(spark):
    assert evaluate(
        spark, names.sex_from_probability("x"), [0.51, 0.5, 0.0, None], "double"
    ) == list("FUMU")
    assert evaluate(
        spark, names.probability_from_male_flag("x"), [0, 1, 2, None], "int"
    ) == [1.0, 0.0, 0.5, 0.5]
    assert evaluate(spark, names.sex_with_fallback("x", lit("F")), ["M", "U"]) == [
        "M",
        "F",
    ]


def test_correlation_uses_complete_pairs_and_is_null_for_constants(spark):
    rows = [("up", 1, 0.1), ("up", 2, 0.2), ("up", None, 9.0), ("one", 1, 1.0)]
    rows += [("flat", 1, 0.1 + 0.2), ("flat", 2, 0.3), ("flat", None, 5.0)]
    series_df = spark.createDataFrame(rows, "g string, x int, y double")
    correlations_df = series_df.groupBy("g").agg(statistics.pearson("x", "y"))
    assert collect_sorted(correlations_df) == [
        ("flat", None),
        ("one", None),
        ("up", pytest.approx(1)),
    ]


def test_aggregate_examiners_keeps_longest_name_and_does_not_merge_unidentified_examiners(
    cluster,
):
    actions = [
        (1, None, ["questions can be directed to Ann B. Example, whose number is"]),
        (2, ["000 "], ["body\nB. Sample\nPrimary Examiner\nfoot"]),
        (3, ["000"], ["body\nBo C. Sample\nPrimary Examiner\nfoot"]),
        (4, [" "], []),
    ]
    schema = "action_id bigint, examiner_numbers array<string>, body_text array<string>"
    assert collect_sorted(
        aggregate_examiners(
            extract_examiner_names(cluster.createDataFrame(actions * 2, schema))
        )
    ) == [
        ("000", None, "Bo C. Sample", 2),
        ("NA1", "Ann B. Example", None, 1),
        ("NA2", None, None, 1),
    ]


def test_inventors_from_documents_and_records_match(spark, tmp_path):
    people = [
        ("Ann", "B. C.", "Example", "US", "VA", "Fairtown"),
        ("Bo", None, "Sample", "NA", "N/A", "Farville"),
    ]
    contacts = [
        {
            "name": {
                "personNameOrOrganizationNameOrEntityName": [
                    {
                        "personStructuredName": {
                            "firstName": first,
                            "middleName": middle,
                            "lastName": last,
                        }
                    }
                ]
            },
            "countryCode": country,
            "geographicRegionName": {"value": state},
            "cityName": city,
        }
        for first, middle, last, country, state, city in people
    ]
    inventors = [None, {"contactOrPublicationContact": contacts}]
    parties = [{"applicantName": "x"}, {"inventorOrDeceasedInventor": inventors}]
    metadata = {
        "applicationNumberText": {"value": "10000001"},
        "patentPublicationIdentification": {"publicationNumber": "US2004A1"},
        "partyBag": {"applicantBagOrInventorBagOrOwnerBag": parties},
    }
    document = {
        "guid": "US-2004-A1",
        "application_number": "10/000001",
        "inventors_name": "Example, Ann B. C.; Sample, Bo",
        "inventor_country": "US; NA",
        "inventor_state": "VA; N/A",
        "inventor_city": "Fairtown; Farville",
    }
    record = {"appl_id": "1", "case_metadata": metadata}
    data_dir = write_tables(tmp_path, publications=[document], exam_records=[record])
    doc_inventors_df = inventors_from_documents(spark, data_dir)
    assert collect_sorted(doc_inventors_df) == [
        ("US-2004-A1", position, "10/000001", *person)
        for position, person in enumerate(people, 1)
    ]
    assert collect_sorted(
        inventors_from_records(spark, data_dir), *doc_inventors_df.columns
    ) == collect_sorted(doc_inventors_df)
