"""Scratch tables on shared storage and per-worker object caching for multi-pass jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from skyledger.runtime import Materializer, temporary_tables

S = TypeVar("S")
T = TypeVar("T")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Wrap `temporary_tables` to clean up a table's shuffle files as soon as it is written.

    The table survives executor loss, so keeping its shuffle files would only waste disk space.
    """
    with temporary_tables(spark, purpose) as write_table:

        def write_with_cleanup(df: DataFrame) -> DataFrame:
            if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
                return write_table(df)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            try:
                return write_table(df)
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")

        yield write_with_cleanup


def cache_per_worker(
    spark: SparkSession, factory: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Return a getter for use in tasks that computes `factory(source)` once per Python worker.

    `source` is broadcast, so its size must not depend on the data.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> T:
        # Workers cache broadcast values across tasks.
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_create
