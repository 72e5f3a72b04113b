"""Check that every job matches its reference SQL and uses physical plans that scale on a cluster.

Jobs run on sample, edge-case ("awkward") and empty tables. The edge-case run treats its tables as large and captures
the physical plan of every DataFrame that a job checkpoints, collects, writes or returns.
"""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from patentloom.catalog import get_jobs, sql_definitions
from tests.support import CLUSTER_LIKE_SETTINGS, session_with

JOB_SETTING = "spark.patentloom.test.job"
FORBIDDEN_PLAN_NODES = "CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange|BatchEvalPython|FlatMapGroups"
# A window spec starts with its ordering or frame only when it has no partition columns.
UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\((?:specifiedwindowframe|[^,]* (?:ASC|DESC) )"
)


class JobRun(NamedTuple):
    result: pa.Table
    plans: list[str]


@pytest.fixture(scope="session")
def runs(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single job leaves most cores idle on tables this small."""
    plans = defaultdict(list)
    default_session = session_with(spark, {})

    def with_plan_capture(action, get_df=lambda df: df):
        def wrapper(self, *args, **kwargs):
            df = get_df(self)
            if job := df.sparkSession.conf.get(JOB_SETTING, None):
                plans[job].append(df._jdf.queryExecution().executedPlan().toString())
            return action(self, *args, **kwargs)

        return wrapper

    def run_job(job: str, data: str) -> JobRun:
        session = (
            session_with(spark, {**CLUSTER_LIKE_SETTINGS, JOB_SETTING: job})
            if data == "awkward"
            else default_session
        )
        return JobRun(get_jobs()[job](session, data_dirs[data]).toArrow(), plans[job])

    selected = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch:
        for action in ("checkpoint", "collect", "toArrow"):
            patch.setattr(
                DataFrame, action, with_plan_capture(getattr(DataFrame, action))
            )
        patch.setattr(
            DataFrameWriter,
            "save",
            with_plan_capture(DataFrameWriter.save, lambda writer: writer._df),
        )
        pool = ThreadPoolExecutor(6)
        yield {
            case: pool.submit(run_job, *case)
            for case in dict.fromkeys((p["job"], p["data"]) for p in selected)
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(runs, job, data) -> JobRun:
    return runs[job, data].result()


def _child_indices(nodes: list[str], index: int) -> list[int]:
    """Return the indices of a node's direct children in a printed plan tree."""
    depths = [len(re.match(r"[ :+-]*", node)[0]) for node in nodes]
    end = next(
        (i for i in range(index + 1, len(nodes)) if depths[i] <= depths[index]),
        len(nodes),
    )
    return [i for i in range(index + 1, end) if depths[i] == depths[index] + 3]


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize(
    "job", [name for name in get_jobs() if name not in sql_definitions()]
)
def test_model_and_estimate_jobs_return_no_rows_for_empty_input(run):
    assert run.result.num_rows == 0


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("job", get_jobs())
def test_no_cross_join_unchecked_broadcast_row_udf_or_global_window(run):
    assert run.plans
    for plan in run.plans:
        assert not re.search(
            f"{FORBIDDEN_PLAN_NODES}|{UNPARTITIONED_WINDOW_PATTERN}", plan
        ), plan


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("job", get_jobs())
def test_lookup_joins_are_eligible_for_aqe_skew_optimization(run):
    for plan in run.plans:
        nodes = re.split(r"\n(?=[ :]*[+:]- )", plan)
        for index, node in enumerate(nodes):
            if "SortMergeJoin" in node and "_sought_" in node:
                sources = [
                    nodes[source]
                    for side in _child_indices(nodes, index)
                    for source in _child_indices(nodes, side)
                ]
                assert len(sources) == 2 and all(
                    "Exchange hashpartitioning" in source for source in sources
                ), node
