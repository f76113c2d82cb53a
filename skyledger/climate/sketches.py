"""Approximate distinct city counts over any date range, from bounded-size HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from skyledger.functions.times import utc_date
from skyledger.operators.readings import any_rain, filter_not_null
from skyledger.runtime import new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def build_city_sketches(raw_df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of `reporting` and `rainy` cities per country and UTC date."""
    reading_date = utc_date(col("dt")).alias("date")
    city_days_df = (
        filter_not_null(raw_df, "id", "dt")
        .groupBy("country", reading_date, "id")
        .agg(any_rain())
    )
    return city_days_df.groupBy("country", "date").agg(
        hll_sketch_agg("id", _SKETCH_PRECISION).alias("reporting"),
        hll_sketch_agg(when(col("rainy"), col("id")), _SKETCH_PRECISION).alias("rainy"),
    )


def estimate_rolling_city_counts(
    sketches_df: DataFrame, window_days: int = 7
) -> DataFrame:
    """Estimate distinct cities in the trailing `window_days` days per `build_city_sketches` row."""
    exploded_df = sketches_df.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    rolling_df = exploded_df.groupBy(
        "country", date_add("date", "age").alias("date")
    ).agg(
        F.min("age").alias("age"),
        hll_sketch_estimate(hll_union_agg("reporting")).alias("reporting_cities"),
        hll_sketch_estimate(hll_union_agg("rainy")).alias("rainy_cities"),
    )
    return rolling_df.filter(col("age") == 0).drop("age")


def approx_rainy_cities(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate rolling 7-day counts of reporting and rainy cities."""
    sketches_df = build_city_sketches(read_dataset(spark, data_dir, "raw_readings"))
    table = SnapshotTable(spark, path or new_work_path(spark, "city_sketches"))
    return estimate_rolling_city_counts(table.replace(sketches_df).read())
