"""Input tables with intact keys but otherwise dirty, skewed and edge-case data.

They extend the smallest sample with nulls and empty values at every nesting level, hot keys that account for a third
of the rows, large groups of duplicates, and hand-written edge cases. All names, texts and malformed files here are
synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from patentloom.sources.schemas import TABLE_SCHEMAS
from tests.support import read_sample_table

NON_NULLABLE_COLUMNS = {
    "patents": ["patent_id"],
    "inventors": ["inventor_id"],
    "patent_inventors": ["patent_id", "inventor_id"],
    "patent_assignees": ["patent_id"],
    "patent_classes": ["patent_id", "scheme"],
    "locations": ["location_id"],
    "class_catalog": ["class_id", "scheme"],
    "given_names": ["country", "given_name", "name_source"],
    "publications": ["guid", "source_db"],
    "exam_records": ["appl_id", "fetched_at"],
    "office_actions": ["action_id"],
    "landed_files": ["file_name", "file_kind", "landed_at", "page_no", "request_key"],
    "pages": ["page_id"],
    "labelled_names": ["name_id"],
    "events": ["event_id"],
}
# In these tables, rows that match on the columns above are exact duplicates.
TABLES_WITH_DUPLICATES = ("publications", "exam_records", "office_actions")

BULK_HEADER = "number\ttype\tdate\tkind\tnum_claims\twithdrawn\ttitle\n"
RECORD = '{"patentCaseMetadata":{"applicationNumberText":{"value":"07/000001"}}}'
SCHEDULE_ROW = "<tr><td></td><td>('9', '{}')</td><td></td><td></td><td><a>{}</a></td><td></td></tr>"

FILES = {
    ("bulk_tsv", "patent"): [
        "",
        BULK_HEADER,
        BULK_HEADER
        + 'X1\tNA\t2020-02-29\t A \t+7\t-0\t"two\nlines\tand ""quotes"""\nX2\t""\t\t\t\t\t5" disk',
        BULK_HEADER
        + "X3\tu\t2021-02-29\tA\t1\t0\tt\nX4\tu\t2021-2-3\tA\t1\t0\tt\nX5\tu\t\tA\t2147483648\t0\tt\n\n",
        BULK_HEADER
        + "X6\tu\t\tA\t1.0\t0\tt\nX7\tu\t\tA\t 1\t0\tt\n\tu\t\tA\t1\t0\tt\nX8\tu\t\tA\t1\t0\tt\textra\n",
        (BULK_HEADER + 'X1\tfirst\t\t\t\t\t"t"\nX1\tlast\t\t\t\t\tt\n').replace(
            "\n", "\r\n"
        ),
    ],
    ("class_tsv", "odd names"): [
        "a b\tA\ta\t.x`\tfile_name\n1\t2020-02-29\t007\t-0\tNA\n2\t\t7\t\t\n",
        "a\tnever\n",
        "a\ta\n1\t2\n",
        "a\t\n1\t2\n",
    ],
    ("class_tsv", "wipo"): [
        "patent_id\tfield_id\tsequence\nA\\\tB\t 7\t-3\nA\\\\\t07\tx\nC\t7\nC\t7\t2\nC\t7\t2",
        "patent_id\tgroup_id\nA\tG06F\n",
        "",
    ],
    ("class_tsv", "other table/2"): [
        "section\tgroup_id\tpatent_id\nG\tG06F\tA\n",
        "group_id\tid\nG06F\tA\n",
    ],
    ("exam_bundle", "odd"): [
        '{"PatentData":[' + RECORD,
        '{"PatentData":[' + RECORD + ",",
        '{"PatentData":[' + RECORD + ",null,{}]}",
        '{"PatentData":[' + RECORD + "]} and more",
        '{"PatentData":[',
        '{"PatentData":{"x":1}}',
        "{'PatentData':[{}]}",
    ],
    ("action_page", "odd"): [
        '{"response":{"numFound":3,"docs":[{"id":9007199254740993,"submissionDate":"soon","bodyText":["b"]},{}]}}',
        '{"response":{"docs":[{"id":9007199254740993},{"id":2,"submissionDate":"2020-01-02T03:04:05.678901Z"}]}}',
        '{"response":{"numFound":99}}',
    ],
    ("action_page", "uncounted"): [
        '{"response":{"docs":[{"id":2,"examinerEmployeeNumber":[null,"1"]}]}}'
    ],
    ("action_page", "short"): [
        '{"response":{"numFound":1,"docs":[{"id":2}]}}',
        '{"response":{"numFound":2,"docs":[]}}',
    ],
    ("search_page", "odd"): [
        json.dumps(
            {
                "patents": [
                    {
                        "guid": "",
                        "inventionTitle": ' "a",\r\n\\b\r𝐀 ',
                        "datePublished": "2020-12-31T23:30:00-05:00",
                    },
                    {
                        "inventionTitle": "NA",
                        "assigneeName": ["", "x"],
                        "governmentInterest": [],
                        "score": 1e-7,
                    },
                    {},
                ]
            }
        ),
        "[]",
    ],
    ("entity_page", "odd"): [
        '{"error":true,"patent_citations":[{"patent_number":"1"}]}',
        '{"count":1,"inventors":[{"inventor_id":"1"}]}',
        '{"grand_total_x":2,"patent_citations":[{"patent_number":"007","citation_date":"1999-01-00"},{},{}]}',
    ],
    ("hit_page", "odd"): [
        "<TR><TD>1</TD><TD><A HREF=x>1</A><A HREF=x>failed page</A></TD></TR>",
        "Results of Search\n<TR><TD>x</TD><A HREF=x>1</A><A HREF=x>no index</A></TR>\n"
        "<TR><TD>2</TD><A HREF=x>one link</A></TR>\n<tr><td>3</td><A HREF=x>3</A><A HREF=x>lower</A></tr>\n"
        "<TR><TD>4</TD><A HREF=x>4,000</A><A HREF=x>\n a &amp;\tb \n</A></TR>\n<TR><TD>5</TD><A></A><A></A></TR>",
    ],
}

TEXTS = [
    "WET wet<b>x</b>silicon, silicon. Wetter silicon; wet a b c d silicon",
    "Colours <i class='color'>fibre</i>s vapor2 VAPOUR-color écolor 𝐀color colorful",
    "global<br>warming and Climate...change; pharmaceuticals",
    "global warmings, climate  changes, pharmaceutically",
    "syringe 1 < 2 threaded photographics 3 > 2 noodles turbine-vane",
    "Syringe photographic noodle sewing turbine vanes",
]
EXAMINER_SIGNATURES = [
    "directed to Primary Examiner Ann Example, whose number is 1.\n/Ann  Example/_x000d_ \nExaminer, Art Unit 1",
    "directed to Examiner , whose number\n\n//\nPrimary Examiner",
    "x"
    + " " * 12
    + "y\nBo Sample _x000d_ z"
    + " " * 12
    + "bo@office.example May 1, 2001\nPetitions Examiner \t\n",
    "Old Signer\nExaminer AU 1\n" + "filler " * 400,
]
URLS = [
    "ftp://me:pw@a@Host.Example:21/x",
    "a.example/x",
    "http://",
    "x://h?u=y://z",
    "http://h:/",
    "http:// H #:1",
]


def _corrupt_value(value, rng: random.Random):
    """Randomly inject nulls, empty strings or lists, and whitespace padding at any nesting level."""
    chance = rng.random()
    if chance < 0.03:
        return None
    if isinstance(value, dict):
        return {key: _corrupt_value(item, rng) for key, item in value.items()}
    if isinstance(value, list):
        return [] if chance < 0.05 else [_corrupt_value(item, rng) for item in value]
    if isinstance(value, str) and chance < 0.06:
        return "" if chance < 0.05 else f" {value}\t"
    return value


def _make_dirty_rows(name: str, rng: random.Random) -> list[dict]:
    rows, key_cols = read_sample_table(name).to_pylist(), NON_NULLABLE_COLUMNS[name]
    if name in TABLES_WITH_DUPLICATES:
        rows = list({tuple(row[col] for col in key_cols): row for row in rows}.values())
    return [
        {
            col: value if col in key_cols else _corrupt_value(value, rng)
            for col, value in row.items()
        }
        for row in rows
    ]


def _add_skewed_rows(rows: list[dict], rng: random.Random, **overrides) -> None:
    """Append sampled rows with ``overrides`` applied until they make up a third of the table."""
    rows += [{**rng.choice(rows), **overrides} for _ in range(len(rows) // 2)]


def _add_hot_keys(tables: dict[str, list[dict]], rng: random.Random) -> None:
    tables["inventors"].append(
        {"inventor_id": "busy", "name_first": "J. Zed", "male_flag": 0}
    )
    _add_skewed_rows(tables["patent_inventors"], rng, inventor_id="busy")
    _add_skewed_rows(
        tables["patent_assignees"],
        rng,
        assignee_id="big",
        organization="3 Big Co",
        sequence_no=0,
    )
    _add_skewed_rows(
        tables["patent_classes"], rng, patent_id=tables["patents"][0]["patent_id"]
    )
    for patent in tables["patents"][:2]:
        patent_key = {"patent_id": patent["patent_id"]}
        for inventor in rng.sample(tables["inventors"], 110):
            link = rng.choice(tables["patent_inventors"])
            tables["patent_inventors"].append(
                {**link, **patent_key, "inventor_id": inventor["inventor_id"]}
            )
        tables["patent_assignees"] += [
            {**patent_key, "assignee_id": f"a{n}"} for n in rng.sample(range(150), 110)
        ]

    records = tables["exam_records"]
    timestamps = [
        datetime(2023, 1, 1) + timedelta(microseconds=n)
        for n in range(len(records) // 2)
    ]
    records += [
        {**rng.choice(records), "appl_id": records[0]["appl_id"], "fetched_at": ts}
        for ts in timestamps
    ]
    for row in tables["publications"][::3]:
        row["family_id"] = 1
    for row in tables["office_actions"][::3]:
        row["examiner_numbers"] = ["\t100000 \n"]
    _add_skewed_rows(tables["events"], rng, user_id=1)
    for name in TABLES_WITH_DUPLICATES:
        _add_skewed_rows(tables[name], rng, **tables[name][1])
        tables[name] += rng.sample(tables[name], 20)


def _add_edge_cases(tables: dict[str, list[dict]], rng: random.Random) -> None:
    base_row = {"given_name": "zed", "country": "ALL", "name_count": 3}
    tables["given_names"] += [{**base_row, "name_source": "unlisted", "prob_fem": 0.9}]
    tables["given_names"] += [
        {
            **base_row,
            "given_name": "tie",
            "name_source": source,
            "prob_fem": probability,
        }
        for source, probability in [("world", 0.1), ("births", 0.7), ("census", 0.7)]
    ]
    names = ["Tie", "a.-b. Zed X", "  Zed", "ÉLODIE", "van-der. ZED", "-"]
    for inventor, name in zip(tables["inventors"], names):
        inventor.update(name_first=name, name_last=name, male_flag=7)
    used_location_ids = {
        link["location_id"] for link in tables["patent_inventors"][:40]
    }
    for location in tables["locations"]:
        if location["location_id"] in used_location_ids:
            location.update(
                state_fips=rng.choice(["6", "06", "123", ""]),
                county_fips=rng.choice(["1", "1234567", ""]),
            )
    tables["patents"].append(
        {
            "patent_id": "",
            "patent_date": date(2021, 1, 1),
            "patent_abstract": "<motorcycle>",
        }
    )
    tables["patent_inventors"] += [
        {"patent_id": number, "inventor_id": "busy"} for number in ["", "7", "07", "/="]
    ]
    tables["patent_classes"] += 2 * [
        {"patent_id": "7", "scheme": "wipo", "class_id": "", "sequence_no": 2**31 - 1}
    ]

    for document in rng.sample(tables["publications"], 45):
        document[rng.choice(["invention_title", "claims_html", "description_html"])] = (
            rng.choice(TEXTS)
        )
        document["abstract_html"] = f"{document['abstract_html']} {rng.choice(TEXTS)}"
        document["cpc_additional"] = rng.choice(
            [" g01w1/00 ;x", "F01", "F01 ;G01", "xF01A; f01 b", "AG01W"]
        )
        document["inventors_name"] = rng.choice(
            ["Solo", " A, B  C D; ; E,F ", "A, B;C, D", document["inventors_name"]]
        )
    for action, signature in zip(tables["office_actions"][5:], EXAMINER_SIGNATURES):
        action.update(body_text=[signature], examiner_numbers=["NA1"])
    for record, number in zip(
        tables["exam_records"][5:], ["PCT/US12345", "1", "US--12--A1", "US12-A1"]
    ):
        identifiers = {
            "applicationNumberText": {"value": number},
            "patentPublicationIdentification": {
                "publicationNumber": number,
                "publicationDate": "2020-02-30",
            },
        }
        record["case_metadata"] = {**(record["case_metadata"] or {}), **identifiers}

    rows = [
        SCHEDULE_ROW.format(*cells)
        for cells in [(0, "Heading"), ("1.2.3", "No number "), (".5", "9"), (7, "Ok")]
    ]
    page = [
        "Start global footer",
        "<table summary><tr><b>Class</b><b>Odd</b>",
        *rows,
        "Start global footer",
        rows[-1],
    ]
    tables["class_catalog"].append(
        {"class_id": "d99", "scheme": "uspc", "schedule_html": "\n".join(page)}
    )
    tables["pages"] += [
        {"page_id": -1 - index, "url": url} for index, url in enumerate(URLS)
    ]
    tables["landed_files"] += [
        {
            "file_name": f"a.b/{kind}_{request}_{index}.x.gz",
            "file_kind": kind,
            "request_key": request,
            "page_no": -index,
            "landed_at": datetime(2022, 8, 1),
            "file_text": text,
        }
        for (kind, request), texts in FILES.items()
        for index, text in enumerate([*texts, None])
    ]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    tables = {name: _make_dirty_rows(name, rng) for name in TABLE_SCHEMAS}
    _add_edge_cases(tables, rng)
    _add_hot_keys(tables, rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
