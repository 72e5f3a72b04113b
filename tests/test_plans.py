"""Test the scans and shuffles in the physical plans of selected jobs."""

import re

from patentloom.plans import examination, search
from tests.support import executed_plan, session_with


def test_timing_summary_reads_only_histories_and_shuffles_once(spark, data_dirs):
    plan = executed_plan(
        examination.application_timing_summary(spark, data_dirs["sample"])
    ).split("Initial Plan")[0]
    assert "case_metadata" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_search_pushes_down_filters_and_does_not_shuffle_text(spark, data_dirs):
    session = session_with(spark, {"spark.sql.maxMetadataStringLength": "5000"})
    plan = executed_plan(search.corpus_match_counts(session, data_dirs["sample"]))
    assert re.search(
        r"PushedFilters: \[[^\n]*In\(source_db[^\n]*EqualTo\(language_code,EN\)", plan
    )
    assert "inventors_name" not in plan
    assert not re.search(r"(?:Exchange|Aggregate)[^\n]*_html", plan)
