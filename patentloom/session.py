"""Helpers for Spark sessions and the shared checkpoint directory where jobs store intermediate data."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from patentloom.functions.columns import array_literal
from patentloom.sources.files import locate

MAX_CONCURRENT_JOBS = 16

# Tuning only; these settings do not affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_releasing_lock = threading.Lock()
_releasing_blocks = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("patentloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with this session's config plus overrides, for steps that must not modify the caller's config."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Return ``df`` bound to another session. File splits still follow the config of the session that opened the files."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in df.schema
    ]
    return spark.range(0).select(*null_columns).limit(0).union(df)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, single-partition DataFrame from string and numeric literals.

    Unlike ``createDataFrame``, this does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    row_array = array_literal(
        [dict(zip(struct_type.names, row)) for row in rows], struct_type
    )
    return spark.range(0, 1, numPartitions=1).select(inline(row_array))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="patentloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/patentloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory, so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so Spark has accurate size statistics when planning later joins.

    The data is written to a new directory, which is deleted when the application exits.
    """
    return _checkpoint_to_path(df, new_scratch_path(df.sparkSession))


def apply_checkpointed_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, checkpointing each result as in :func:`checkpoint_to_parquet`.

    Each checkpoint is deleted once the next is fully written, so at most two exist at a time.
    """
    previous_path = None
    for step in steps:
        path = new_scratch_path(df.sparkSession)
        df = _checkpoint_to_path(step(df), path)
        file_system, hadoop_path = locate(df.sparkSession, path)
        if previous_path is not None:
            file_system.delete(previous_path, True)
        previous_path = hadoop_path
    return df


def _checkpoint_to_path(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    file_system, hadoop_path = locate(df.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark clean up the shuffle files of each action in the block as soon as that action completes.

    Otherwise they remain until JVM garbage collection runs, so a multi-step job needs enough disk space
    for the shuffle files of all its steps.
    """
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _releasing_lock:
        # Reference-counted per session: the first block enables cleanup and the last disables it, unless the caller enabled it.
        if (
            owns_setting := _releasing_blocks[spark] > 0
            or spark.conf.get(config_key) != "true"
        ):
            _releasing_blocks[spark] += 1
            spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        with _releasing_lock:
            _releasing_blocks[spark] -= owns_setting
            if _releasing_blocks[spark] == 0:
                del _releasing_blocks[spark]
                spark.conf.set(config_key, not owns_setting)


def run_concurrently(spark: SparkSession, *actions: Callable) -> tuple:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
