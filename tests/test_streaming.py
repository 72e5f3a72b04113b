"""Batch boundaries, arrival order, stops and restarts do not change what a stream leaves in its table."""

import pyarrow.parquet as pq
import pytest

from patentloom import streaming
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_sorted,
    find_saved_table,
    stopping_before_commit,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "source", "interrupted"),
    [
        (streaming.stream_document_landing, "publications", "streamed_documents"),
        (streaming.stream_exam_timing_upsert, "exam_records", "current_timing"),
        (streaming.stream_examiner_caseload, "office_actions", "caseloads"),
        (streaming.stream_examiner_caseload, "office_actions", "caseloads_ledger"),
        (streaming.stream_class_matrix, "patent_classes", "streamed_class_matrices"),
    ],
)
def test_a_stream_that_stops_midway_ends_like_one_batch(
    spark, data_dirs, tmp_path, out_dir, job, source, interrupted
):
    rows = pq.read_table(f"{data_dirs['awkward']}/{source}.parquet")
    folder = tmp_path / f"{source}.parquet"
    folder.mkdir()

    def arrive(part: int) -> None:
        pq.write_table(
            rows.take(list(range(part, rows.num_rows, 3))),
            folder / f"part-{part}.parquet",
        )

    def run():
        return job(spark, str(tmp_path), out_dir=out_dir, files_per_batch=1)

    assert run().count() == 0
    arrive(0)
    arrive(1)
    with stopping_before_commit(interrupted, after=1):
        run()
    arrive(2)
    expected = run_reference_sql(data_dirs["awkward"], job.__name__)
    assert_tables_equal(run(), expected)
    assert_tables_equal(run(), expected)


def test_malformed_guids_are_quarantined_once(spark, tmp_path, out_dir):
    documents = [
        {"guid": guid, "source_db": "USOCR"}
        for guid in ("US-1-A", "US-1-A", "US2A1", "US-3-A1")
    ]
    store = streaming.stream_document_landing(
        spark, write_tables(tmp_path, publications=documents), out_dir=out_dir
    )
    assert collect_sorted(store, "guid") == [("US-3-A1",)]
    quarantine = find_saved_table(spark, out_dir, "streamed_documents_quarantine")
    assert collect_sorted(quarantine.read(), "guid") == [("US-1-A",), ("US2A1",)]
