import pytest

from patentloom import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS, sample_dir, session_with, write_tables


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session configured to exercise the code paths used for large datasets."""
    return session_with(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the directories of three input datasets: a regular sample, schema-valid edge cases, and empty tables."""
    return {
        "sample": str(sample_dir("sf0.01")),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
