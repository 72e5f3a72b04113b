"""Test the generic operators against brute-force results, using multi-partition data with a hot key."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc

from patentloom.operators import joins, links, ordering, shares, summaries
from patentloom.operators.class_matrix import (
    class_matrix,
    dense_matrix,
    infer_class_column,
    matrix_columns,
)
from patentloom.operators.grids import cross_join_axis
from patentloom.operators.partitioning import choose_partition_column
from patentloom.operators.transitions import find_state_changes
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    executed_plan,
    collect_sorted,
    session_with,
)


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(3)
    numbers = rng.sample(range(5000), 600)
    return [
        (rng.choice(["hot", "hot", f"g{rng.randrange(30)}"]), n, rng.choice("ab"))
        for n in numbers
    ]


def make_df(session, rows):
    return session.createDataFrame(rows, "g string, n int, state string").repartition(5)


def test_row_numbers_are_contiguous_across_partitions(cluster, skewed):
    rows = [*skewed, (None, -1, "a"), (None, -2, "a")]
    group_sizes = Counter(row[0] for row in skewed)
    numbered_df = ordering.number_rows(
        make_df(cluster, rows), [desc("n")], "no", total="of"
    )
    descending = sorted((row[1] for row in rows), reverse=True)
    assert collect_sorted(numbered_df, "no", "n", "of") == [
        (row_no, n, 602) for row_no, n in enumerate(descending, 1)
    ]
    expected = [(None, -2, 1, 2), (None, -1, 2, 2)]
    for key, group_rows in groupby(sorted(skewed), lambda row: row[0]):
        expected += [
            (key, row[1], row_no, group_sizes[key])
            for row_no, row in enumerate(group_rows, 1)
        ]
    assert (
        collect_sorted(
            ordering.number_rows(make_df(cluster, rows), ["n"], "no", "g", "of"),
            "g",
            "n",
            "no",
            "of",
        )
        == expected
    )


def test_sort_splits_hot_key_across_partitions(cluster, skewed):
    sorted_df = ordering._sort_into_partitions(make_df(cluster, skewed), ["g", "n"])
    assert (
        max(size for _, size in sorted_df.groupBy("_block").count().collect())
        < len(skewed) / 2
    )


def test_cumulative_sum(cluster, skewed):
    values = sorted(row[1] for row in skewed)
    cumulative_df = ordering.with_cumulative_sum(
        make_df(cluster, skewed), ["n"], "n", "sum"
    )
    assert collect_sorted(cumulative_df, "n", "sum") == list(
        zip(values, accumulate(values))
    )


def test_pagination_has_no_overlaps_or_gaps(cluster):
    df = cluster.range(10_050)
    slices = [(0, 7), (7, 0), (7, 9990), (9997, 20), (10_017, None)]
    pages = [
        collect_sorted(ordering.page(df, ["id"], start, limit))
        for start, limit in slices
    ]
    assert [row for page in pages for row in page] == [
        (n, n + 1) for n in range(10_050)
    ]


def test_assigns_fixed_and_balanced_batches(cluster):
    df = cluster.createDataFrame(
        [(size, n) for size in range(1, 24) for n in range(size)], "size int, n int"
    )
    batched_df = ordering.assign_batches(df, ["n"], 5, "no", "size")
    batches = collect_sorted(batched_df, "size", "n", "fixed_batch", "balanced_batch")
    assert batches == [
        (size, n, n // 5 + 1, batch)
        for size in range(1, 24)
        for batch, members in enumerate(np.array_split(range(size), -(-size // 5)), 1)
        for n in members
    ]


def test_random_sample_is_uniform_and_deterministic_per_seed(cluster):
    names_df = cluster.range(4000).selectExpr("format_string('name %04d', id) AS name")
    sample = collect_sorted(ordering.random_sample(names_df, 1000, seed=1))
    assert len(set(sample)) == 1000
    assert 450 < sum(name < "name 2000" for (name,) in sample) < 550
    assert (
        collect_sorted(
            ordering.random_sample(
                names_df.union(names_df).repartition(7), 1000, seed=1
            )
        )
        == sample
    )
    assert collect_sorted(ordering.random_sample(names_df, 1000, seed=2)) != sample


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
def test_detects_state_changes_across_chunk_boundaries(cluster, skewed, chunk_rows):
    changes_df = find_state_changes(
        make_df(cluster, skewed * 2), "g", "state", ["n"], chunk_rows
    )
    expected = [
        (b[0], a[1], b[1])
        for a, b in pairwise(sorted(skewed))
        if a[0] == b[0] and a[2] != b[2]
    ]
    assert collect_sorted(changes_df, "g", "previous.n", "n") == expected


def test_lookup_against_aggregated_table_uses_skew_join(spark):
    size_config_keys = [
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ]
    session = session_with(
        spark,
        {
            **CLUSTER_LIKE_SETTINGS,
            "spark.sql.shuffle.partitions": "32",
            **dict.fromkeys(size_config_keys, "8k"),
        },
    )
    df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id)"
    )
    assert "skew=true" in executed_plan(
        joins.lookup_join(df, df.groupBy("key").count(), "key")
    )


def test_null_join_keys_never_match(cluster):
    df = cluster.createDataFrame([(None,), ("",), ("a",), ("b",)], "k string")
    keys_df = cluster.createDataFrame([(None,), ("a",), ("a",)], "k string")
    assert collect_sorted(joins.semi_join(df, keys_df, "k")) == [("a",)]
    assert collect_sorted(joins.anti_join(df, keys_df, "k")) == [(None,), ("",), ("b",)]
    assert [
        flag for _, flag in collect_sorted(joins.flag_matching(df, keys_df, "k", "in"))
    ] == [False, False, True, False]


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("50", False)])
def test_fetch_by_keys_respects_broadcast_limit_and_shuffles_wide_rows_once(
    spark, limit, is_broadcast
):
    session = session_with(
        spark, {**CLUSTER_LIKE_SETTINGS, joins.BROADCAST_LIMIT_SETTING: limit}
    )
    df = session.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "y"), ("c", "z")], "k string, wide string"
    )
    matched_df = joins.fetch_by_keys(
        df, session.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string"), "k"
    )
    plan = executed_plan(matched_df).split("Initial Plan")[0]
    assert collect_sorted(matched_df) == [("a", "x"), ("b", "y")]
    assert ("BroadcastExchange" in plan) == is_broadcast
    assert len(re.findall(r"Exchange hashpartitioning.*\n.*wide", plan)) == 1


@pytest.mark.parametrize("n_rows", [10_000, 300_000])
def test_fetch_by_keys_without_broadcast_prefilters_rows_before_shuffle(
    cluster, n_rows
):
    df = cluster.range(n_rows).selectExpr("id", "repeat('x', 50) AS wide")
    shuffled_counts = []

    def count_and_deduplicate(candidates_df):
        shuffled_counts.append(candidates_df.count())
        return candidates_df.dropDuplicates(["id"])

    keys_df = cluster.range(6000).selectExpr("int(id % 2000 * 3) AS id")
    assert collect_sorted(
        joins.fetch_by_keys(df, keys_df, "id", count_and_deduplicate), "id"
    ) == [(n,) for n in range(0, 6000, 3)]
    assert 2000 <= shuffled_counts[0] <= 2020


@pytest.mark.parametrize("inline_rows", [2, 3])
def test_cross_join_axis_result_is_independent_of_inline_threshold(
    cluster, inline_rows
):
    axis_df = cluster.createDataFrame(
        [('a"', 0.1), ("é", None), (None, 1e-300)], "label string, weight double"
    )
    grid_df = cross_join_axis(cluster.range(2), axis_df, inline_rows)
    assert collect_sorted(grid_df) == [
        (n, *entry) for n in range(2) for entry in collect_sorted(axis_df)
    ]


def test_bfs_distances_fully_traverses_long_chain(spark, monkeypatch):
    monkeypatch.setattr(links, "LEVELS_PER_UNION", 4)
    chain_edges = [(member, hub) for hub in range(12) for member in (hub, hub + 1)]
    hot_hub_edges = [(member, 99) for member in [3, *range(100, 400)]]
    edges_df = spark.createDataFrame(
        [*chain_edges, *chain_edges, *hot_hub_edges, (500, 50), (None, 0), (501, None)],
        "member int, hub int",
    )
    seeds_df = spark.createDataFrame([(0,), (0,), (-1,), (None,)], "member int")
    expected = [
        (-1, 0),
        *((n, n) for n in range(13)),
        *((n, 4) for n in range(100, 400)),
    ]
    assert (
        collect_sorted(links.bfs_distances(seeds_df, edges_df, "member", "hub"))
        == expected
    )


@pytest.mark.parametrize("crowd_size", [0, 4, 1000])
def test_count_partners_is_exact_for_any_hot_hub_threshold(cluster, crowd_size):
    rng = random.Random(4)
    left, right = (
        {(int(rng.paretovariate(0.6)), rng.randrange(60)) for _ in range(200)}
        for _ in range(2)
    )
    partners_by_actor = defaultdict(set)
    for hub, actor in left:
        partners_by_actor[actor] |= {
            partner for partner_hub, partner in right if partner_hub == hub
        }
    edge_dfs = [
        cluster.createDataFrame(sorted(edges), ["hub", name])
        for edges, name in [(left, "a"), (right, "b")]
    ]
    counts_df = links.count_partners(*edge_dfs, "hub", "n", crowd_size)
    assert collect_sorted(counts_df) == sorted(
        (actor, len(partners))
        for actor, partners in partners_by_actor.items()
        if partners
    )


@pytest.mark.parametrize(("crowd_size", "n_tasks"), [(1000, 25), (10, 21)])
def test_count_partners_derives_partition_count_from_pair_count(
    spark, monkeypatch, crowd_size, n_tasks
):
    monkeypatch.setattr(links, "LINKS_PER_TASK", 100)
    edges = [(hub, hub + offset) for hub in range(20) for offset in range(10)] + [
        (99, 100 + n) for n in range(20)
    ]
    actors_df, partners_df = (
        spark.createDataFrame(edges, ["hub", name]) for name in "ab"
    )
    counts_df = links.count_partners(actors_df, partners_df, "hub", "n", crowd_size)
    pairs = {
        (actor, partner)
        for hub, actor in edges
        for partner_hub, partner in edges
        if hub == partner_hub
    }
    assert collect_sorted(counts_df) == sorted(
        Counter(actor for actor, _ in pairs).items()
    )
    assert re.search(
        rf"hashpartitioning\(a#\w+, b#\w+, {n_tasks}\), REPARTITION_BY_NUM",
        executed_plan(counts_df),
    )


def test_count_partners_scales_to_hub_with_ten_billion_pairs(spark):
    actors_df, partners_df = (
        spark.range(100_000).selectExpr("id div 100000 AS hub", f"id AS {name}")
        for name in "ab"
    )
    assert collect_sorted(
        links.count_partners(actors_df, partners_df, "hub", "n").groupBy("n").count()
    ) == [(100_000, 100_000)]


def test_quantiles_are_exact(cluster):
    values = np.random.default_rng(5).normal(size=(203, 2)).round(1)
    df = cluster.createDataFrame(
        [(*map(float, row), None) for row in values], "a double, b double, none double"
    )
    summary_df = summaries.five_number_summary(
        summaries.unpivot_measures(df, {name: name for name in df.columns})
    )
    actual = collect_sorted(
        summary_df, "measure", "n_values", "mean", *summaries.QUANTILES
    )
    for row, column in zip(actual, values.T):
        assert row[1:] == pytest.approx(
            (
                203,
                column.mean(),
                *np.quantile(column, list(summaries.QUANTILES.values())),
            )
        )
    assert actual[2] == ("none", 0, *[None] * 6)


def test_percentages_handle_groups_and_zero_totals(cluster):
    counts_df = cluster.createDataFrame(
        [("x", 1, 0), ("x", 3, 0), (None, 2, 5)], "g string, a int, b int"
    )
    assert collect_sorted(
        shares.compare_shares(counts_df, "a", "b", within="g"),
        "g",
        "a_pct",
        "b_pct",
        "difference",
    ) == [
        (None, 100, 100, 0),
        ("x", 25, None, None),
        ("x", 75, None, None),
    ]
    assert collect_sorted(
        shares.with_percentages(counts_df.filter("b = 0"), ["b"], if_empty=0), "b_pct"
    ) == [(0,), (0,)]


def test_choose_partition_column_counts_null_as_distinct_and_prefers_leftmost(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 23 AS a", "id % 18 AS b", "nullif(id % 22, 0) AS c", "0 AS d"
    )
    assert choose_partition_column(df) == "b"
    assert choose_partition_column(df.select("id", "d")) == "d"


def test_class_matrix_in_sparse_and_dense_form(cluster):
    df = cluster.createDataFrame(
        [("a", 1, 1), ("a", 3, 0), ("b", 2, 0)], ["patent_id", "class", "sequence"]
    )
    sparse_df = class_matrix(df, "class")
    assert collect_sorted(sparse_df) == [("a", 1, 2), ("a", 3, 1), ("b", 2, 1)]
    assert collect_sorted(dense_matrix(sparse_df)) == [
        ("a", [2, 0, 1]),
        ("b", [0, 1, 0]),
    ]
    assert collect_sorted(matrix_columns(sparse_df)) == [(1, 1), (2, 2), (3, 3)]
    assert (
        collect_sorted(class_matrix(df.drop("sequence"), "class"), "cell_value")
        == [(1,)] * 3
    )
    with pytest.raises(ValueError, match="unknown columns"):
        class_matrix(df, "class", rank_column="rank")


def test_dense_matrix_handles_many_columns(spark):
    sparse_df = spark.range(600).selectExpr(
        "id % 2 AS patent_id", "id AS class_id", "id + 1 AS cell_value"
    )
    assert collect_sorted(dense_matrix(sparse_df)) == [
        (row, [(n + 1) * (n % 2 == row) for n in range(600)]) for row in (0, 1)
    ]


def test_infers_class_column_from_table_name_or_columns():
    assert infer_class_column(["group_id", "section"], "ipcr") == "section"
    assert infer_class_column(["section", "group_id"], "mine") == "group_id"
    with pytest.raises(ValueError, match="name the class column"):
        infer_class_column(["patent_id"])
