"""Tests for the DataFrame helpers shared by the operators."""

import random
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentloom.llm import frames
from patentloom.llm.frames import bounded_sample, ensure_parallelism
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_tables_equal, collect_sorted


def write_synthetic_table(spark, data_dir, n_rows: int, n_files: int = 1):
    """Write and read back a Parquet table with duplicate IDs and about 1 KB of poorly compressible text per row."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(rng.randbytes(500).hex() for _ in range(n_rows)),
    ]
    for file_index in range(n_files):
        arrow_table = pa.table(
            {
                "doc_id": [i % len(EDGE_CASE_TEXTS) for i in range(len(texts))],
                "text": texts,
            }
        )
        pq.write_table(arrow_table, data_dir / f"{file_index}.parquet")
    return spark.read.parquet(str(data_dir))


def test_ensure_parallelism_repartitions_single_row_group_and_preserves_rows(
    spark, tmp_path
):
    input_df = write_synthetic_table(spark, tmp_path, 3000)
    repartitioned_df = ensure_parallelism(input_df)
    assert [
        df.selectExpr("spark_partition_id()").distinct().count() > 1
        for df in (input_df, repartitioned_df)
    ] == [False, True]
    assert_tables_equal(repartitioned_df, input_df)


@pytest.mark.parametrize(
    ("n_rows", "n_files", "limit"),
    [(0, 1, 1 << 30), (3000, 2, 1 << 30), (3000, 1, 1 << 20)],
    ids=["tiny", "enough files", "too large"],
)
def test_ensure_parallelism_skips_tiny_parallel_or_oversized_input(
    spark, tmp_path, n_rows, n_files, limit
):
    input_df = write_synthetic_table(spark, tmp_path, n_rows, n_files)
    with mock.patch.object(frames, "MAX_SPREAD_BYTES", limit):
        assert ensure_parallelism(input_df) is input_df


def test_bounded_sample_is_unaffected_by_partitioning_or_precomputed_row_count(spark):
    df = spark.range(5000)
    sample = collect_sorted(bounded_sample(df, "id", 50))
    assert len(sample) == 50 and sample == collect_sorted(
        bounded_sample(df.repartition(5), "id", 50, n_rows=5000)
    )
