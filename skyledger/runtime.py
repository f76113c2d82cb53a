"""Spark session setup, shared scratch storage and common execution helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

Materializer = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings only affect performance and housekeeping, never results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs; `master` defaults to the cluster's configuration."""
    builder = SparkSession.builder.appName("skyledger")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A single-machine session without the setting gets a temporary folder. On a cluster such a folder
    would be lost with its machine, so there the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs without an explicit output path."""
    return f"{get_shared_folder(spark)}/skyledger/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a shared scratch directory and reads it back.

    This gives the optimizer accurate size statistics, whereas a checkpoint keeps its plan's
    estimate, which repeated self-joins inflate. The scratch directory is deleted on exit, so
    `materialize` the result first.
    """
    scratch_dir = new_work_path(spark, purpose)
    table_ids = count()

    def write_and_reload(frame: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        frame.write.parquet(path, compression="zstd")
        return spark.read.schema(frame.schema).parquet(path)

    try:
        yield write_and_reload
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within the context for reuse across writes; lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all and raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimate_num_partitions(
    spark: SparkSession, num_items: int, per_task: int = 2000
) -> int:
    """Estimate the partition count for a compute-heavy stage that Spark would under-partition.

    Uses one partition per core, or more for large `num_items`, capped at
    `spark.sql.shuffle.partitions`.
    """
    target_partitions = max(
        spark.sparkContext.defaultParallelism, num_items // per_task
    )
    return min(target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
