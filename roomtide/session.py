"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from roomtide.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# None of these settings affect results.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One hotel can account for a large share of all rows, so skew join optimization is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages compress about 20x, so even a few megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Capturing a Python call site for every expression slows down building the large page-parsing plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and a per-session class loader slows down compiling the generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

_ROWS_PER_TASK = 250_000
# Spark sizes tasks by compressed bytes, but a row of small numbers takes about 15x that space in a sort.
_SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}


def session_builder(app_name: str = "roomtide") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


@contextmanager
def default_settings(
    spark: SparkSession, settings: dict[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(rows: DataFrame) -> int:
    """Return a task count that uses every core and bounds the rows per task as the table grows. Assumes narrow rows."""
    return max(
        rows.count() // _ROWS_PER_TASK + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def small_task_conf(spark: SparkSession, tasks: int) -> AbstractContextManager:
    """Temporarily use small partitions to limit sort size. Session settings take precedence. See `task_count`."""
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            tasks, shuffle_partitions(spark)
        )
    }
    return default_settings(spark, _SMALL_TASK_CONF | partition_conf)


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. A checkpoint directory is required except in local mode."""
    context = spark.sparkContext
    directory = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not directory:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="roomtide-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(directory)
    return directory.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str, name: str | None = None) -> str:
    """Return a path under the shared directory, suffixed with the caller's unique `name` or else a random UUID."""
    return f"{shared_dir(spark)}/roomtide/{purpose}-{name or uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back.

    The result survives executor loss, truncates the lineage, and has accurate size statistics for join planning.
    """
    path = scratch_dir(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_copy(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but read the copy in the given session and delete its directory on exit."""
    temp_dir = scratch_dir(spark, "batch")
    rows.write.parquet(temp_dir)
    try:
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        file_system, hadoop_path = files.get_fs_and_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
