"""Helpers for cluster parallelism and for intermediate results that survive executor loss.

All intermediate data is stored under ``spark.checkpoint.dir``, which all executors share.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 4

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory, setting the checkpoint directory if needed.

    Only local-mode sessions may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="simrec-"))
    return f"{configured_dir or sc.getCheckpointDir()}/simrec-{sc.applicationId}"


def unique_name(label: str) -> str:
    """Generate a unique directory or table name prefixed with ``label``."""
    return f"{label}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{unique_name(label)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate the named aggregates over them in the same pass."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return checkpoint(rows.observe(observation, *metric_cols)), observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_and_measure(rows, count=F.count("*"))
    return checkpointed_df, metrics["count"]


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the scratch directory and read them back.

    Iterative algorithms use this instead of a checkpoint: Parquet has accurate size statistics,
    while a checkpoint inherits the optimizer's estimate, which grows with each iteration's joins.
    """
    staging_dir = new_scratch_path(rows.sparkSession, "stage")
    rows.write.partitionBy(*partition_by).parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers so partitioned writes skip the per-task sort.

    A task that writes more than ``MAX_OPEN_FILES`` partitions falls back to sorting its remaining
    rows. A nonzero limit already configured on the session takes precedence.
    """
    previous_limit = spark.conf.get(OPEN_FILES_SETTING)
    spark.conf.set(OPEN_FILES_SETTING, int(previous_limit) or MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES_SETTING, previous_limit)


def create_local_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))


def get_total_cores(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    return max(
        get_total_cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def hash_repartition(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into a fixed number of partitions that AQE will not coalesce."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Apply ``hash_repartition`` only if ``df`` has at most one input partition per core.

    Such a table is cheap to shuffle, and most of its input partitions may be empty.
    """
    return (
        hash_repartition(df, *keys)
        if df.rdd.getNumPartitions() <= get_total_cores(df.sparkSession)
        else df
    )


def map_concurrently(spark: SparkSession, func: Callable, inputs: Sequence) -> list:
    """Apply ``func`` to each input in a thread pool so independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), value)
            for value in inputs
        ]
        return [future.result() for future in futures]
