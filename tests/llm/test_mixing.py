"""Tests for resampling sources to match target mixture weights."""

import random
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, xxhash64
from patentloom.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import documents, sample_rows, with_conflicting_columns
from tests.support import collect_sorted

SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Weights apply to B, a, blank, c, null in order. Of 450 words, B is capped at 20, then a at 80 instead of 86.
    source_sizes = {"B": 10, "a": 40, "blank": 0, "c": 150, None: 100}
    docs_df = documents(
        spark,
        [
            (doc_id, source, "w\t" * size)
            for doc_id, (source, size) in enumerate(source_sizes.items())
        ],
        SCHEMA,
    )
    plan_df = plan_mix(
        with_conflicting_columns(docs_df, "size target weight end rank"),
        [5, 2, 1],
        total_share=1.5,
    )
    assert collect_sorted(plan_df, "doc_id", "source_size", "target") == [
        (0, 10, 20),
        (1, 40, 80),
        (2, 0, 0),
        (3, 150, 250),
        (4, 100, 100),
    ]


def test_budget_above_total_capacity_is_allocated_only_to_weighted_sources(spark):
    docs_df = documents(
        spark, [(1, "a", "w w"), (2, None, "w"), (3, "unnamed", "w")], SCHEMA
    )
    assert collect_sorted(
        plan_mix(docs_df, {"a": 0.1, None: 3}, total_share=9),
        "doc_id",
        "target",
        "copies",
    ) == [(1, 4, 2), (2, 2, 2), (3, 0, 0)]


def test_sampling_is_systematic_and_depends_on_seed_not_partitioning(spark, cluster):
    rng = random.Random(1)
    rows = [
        (doc_id, "hot" if doc_id % 4 else "rare", "w " * rng.randint(1, 60))
        for doc_id in range(2000)
    ] + [(2000, "hot", "w " * 300)]
    columns = ["source", "size", "doc_id", "source_size", "target", "copies"]
    plan_df = plan_mix(documents(spark, rows, SCHEMA), {"hot": 3, "rare": 2}).select(
        *columns
    )
    for _, group in plan_df.toPandas().groupby("source"):
        sampling_rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert set(group.copies) == {int(sampling_rate), int(sampling_rate) + 1}
        assert (group.copies - sampling_rate).groupby(
            group["size"]
        ).sum().cumsum().abs().max() < 1.001
        assert (
            abs((group.copies * group["size"]).sum() - group.target.iloc[0])
            <= group["size"].max()
        )
    repartitioned_df = documents(cluster, rows[::-1], SCHEMA).repartition(5)
    assert collect_sorted(
        plan_mix(repartitioned_df, {"hot": 3, "rare": 2}), *columns
    ) == collect_sorted(plan_df)
    assert collect_sorted(
        plan_mix(repartitioned_df, {"hot": 3, "rare": 2}, seed=1), *columns
    ) != collect_sorted(plan_df)


def test_emits_one_row_per_copy_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (1, "a", "z"),
        (None, None, "w " * 200_000),
        (3, "a", None),
        (4, "blank", ""),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(documents(spark, rows, SCHEMA), "_key copies content"),
        [1],
        total_share=2,
    )
    assert mixed_df.columns == [
        "doc_id",
        "source",
        "text",
        "_key",
        "copies",
        "content",
        "copy_no",
    ]
    assert collect_sorted(
        mixed_df.selectExpr("doc_id", "left(text, 3)", "copy_no")
    ) == [
        *[(None, "w w", 1), (None, "w w", 2)],
        *[(1, "x y", copy_no) for copy_no in (1, 2, 3, 4)],
        *[(1, "z", 1), (1, "z", 2), (3, None, 1), (3, None, 2)],
    ]


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert mix_sources(documents(spark, [], SCHEMA), [1]).count() == 0
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            plan_mix(documents(spark, [], SCHEMA), weights)


def test_copy_count_equals_number_of_integers_in_sampling_interval(cluster):
    rng = random.Random(8)
    docs = [
        (doc_id, rng.choice(["a", "a", "b", None]), "w " * rng.randint(1, 30))
        for doc_id in range(200)
    ]
    plan_df = plan_mix(
        documents(cluster, docs, SCHEMA), [5, 2, 1], total_share=1.2, seed=3
    )
    plan_df = plan_df.withColumns(
        {"draw": xxhash64(lit(3), "doc_id"), "offset": xxhash64(lit(3), "source")}
    )
    for _, rows in groupby(
        plan_df.orderBy("source", "size", "draw").collect(), lambda row: row.source
    ):
        for rank, row in enumerate(rows):
            sampling_rate = Fraction(row.target) / row.source_size
            start = Fraction(row.offset % 2**22, 2**22) + rank * sampling_rate
            assert row.copies == sum(
                start < point <= start + sampling_rate for point in range(500)
            )
