"""Test spelling correction and spelling variants. All documents and misspellings are synthetic."""

import random

import pytest

from patentloom import OutputFolder
from patentloom.plans import search
from patentloom.plans.search.documents import open_index
from patentloom.sources.tables import read_table
from tests.support import collect_sorted, table, write_tables

RNG = random.Random(4)
RANDOM_WORDS = sorted(
    {"".join(RNG.choices("xyé", k=RNG.randint(1, 7))) for _ in range(400)}
)
TITLES = [
    "Wet silicon wafer",
    "Silicon lamp",
    "Silicone seal",
    "Turbine vane",
    " ".join(RANDOM_WORDS),
]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, str]:
    base_dir = tmp_path_factory.mktemp("spelling")
    rows = [
        (f"US-{number}-A1", "USPAT", "EN", title) for number, title in enumerate(TITLES)
    ]
    data_dir = write_tables(
        base_dir / "data",
        publications=table("guid source_db language_code invention_title", *rows),
    )
    open_index(OutputFolder(spark, base_dir / "out")).add(
        read_table(spark, data_dir, "publications")
    )
    return data_dir, str(base_dir / "out")


@pytest.mark.parametrize("job", [search.corpus_search])
def test_misspelled_query_matches_only_with_spell_check(spark, corpus, job):
    options = dict(query={"_text_phrase": {"title": "wet sillikon"}}, out_dir=corpus[1])
    assert job(spark, corpus[0], **options).count() == 0
    assert collect_sorted(
        job(spark, corpus[0], **options, spell_check=True), "guid"
    ) == [("US-0-A1",)]
