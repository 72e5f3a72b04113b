"""Tests for updating inverted indexes when documents change. All documents and records are synthetic."""

from datetime import datetime

import pytest

from patentloom import OutputFolder
from patentloom.plans import search
from patentloom.plans.search.documents import open_index
from patentloom.session import create_literal_df
from patentloom.sources.tables import read_table
from tests.support import collect_sorted, table, write_tables


def publications(folder, titles: dict[str, str | None]) -> str:
    rows = [(guid, "USPAT", title) for guid, title in titles.items()]
    return write_tables(
        folder, publications=table("guid source_db invention_title", *rows, *rows[:1])
    )


def guids(spark, guid_chars: str):
    return create_literal_df(spark, [(guid,) for guid in guid_chars], "guid string")


def make_snapshot(
    appl_id: str, year: int, title: str | None, status: str = "Docketed"
) -> dict:
    metadata = {"inventionTitle": title, "applicationStatusCategory": status}
    return {
        "appl_id": appl_id,
        "fetched_at": datetime(year, 1, 1),
        "case_metadata": metadata,
    }


def test_mostly_deleted_segment_is_compacted_and_index_can_become_empty(
    cluster, tmp_path, out_dir
):
    documents_df = read_table(
        cluster,
        publications(tmp_path, {"a": "one", "b": "one two", "c": "three"}),
        "publications",
    )
    index = open_index(OutputFolder(cluster, out_dir))
    index.revise(documents_df)
    index.revise(documents_df, guids(cluster, "bc"))
    assert [
        (segment.n_documents, segment.n_words, segment.gone)
        for segment in index.segments
    ] == [(1, 1, None)]
    assert collect_sorted(index.terms()) == [("one", 1)]
    index.revise(documents_df.limit(0), guids(cluster, "a"))
    assert index.n_documents == index.postings().count() == index.terms().count() == 0
