"""Rankings and distributions of the forecast history, computed without deduplication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, percentile_approx, when

from skyledger.functions import exact
from skyledger.functions.times import utc_date, week_start
from skyledger.operators.ranking import get_top_n_per_key
from skyledger.operators.readings import filter_not_null
from skyledger.sources.datasets import read_dataset

_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_leaderboard(history_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank the `top_n` hottest and coldest cities per country and UTC day by mean temperature."""
    city_means_df = (
        filter_not_null(history_df, "city_id", "dt", "temp")
        .groupBy("country", utc_date(col("dt")).alias("date"), "city_id")
        .agg(exact.total(col("temp")).alias("temp"))
        .withColumn("mean_temp", exact.mean(col("temp"), places=2))
        .withColumn("side", explode(lit(["hottest", "coldest"])))
    )
    sort_key = when(col("side") == "hottest", -1).otherwise(1) * col("mean_temp")
    ranked_df = get_top_n_per_key(
        city_means_df,
        ["country", "date", "side"],
        [sort_key, "city_id"],
        top_n,
        "place",
    )
    return ranked_df.select("country", "date", "side", "place", "city_id", "mean_temp")


def compute_temperature_percentiles(
    history_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate temperature percentiles per country and week with bounded, mergeable sketches."""
    week = week_start(utc_date(col("dt"))).alias("week_start")
    estimates = percentile_approx(
        "temp", list(_PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    percentile_cols = (
        estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
    )
    by_country_week = filter_not_null(history_df, "dt", "temp").groupBy("country", week)
    return by_country_week.agg(count("*").alias("row_count"), *percentile_cols)


def find_heavy_hitter_cities(
    history_df: DataFrame, share_denominator: int = 100
) -> DataFrame:
    """Find cities that account for at least `1 / share_denominator` of the history's rows.

    Map-side partial aggregation makes exact counts no more expensive than a sketch.
    """
    counts_df = (
        filter_not_null(history_df, "city_id")
        .groupBy("city_id")
        .agg(count("*").alias("estimated_rows"))
    )
    with_total_df = counts_df.withColumn(
        "total_rows", counts_df.select(F.sum("estimated_rows")).scalar()
    )
    return with_total_df.filter(
        col("estimated_rows") * share_denominator >= col("total_rows")
    )


def daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest and three coldest cities per country and day."""
    return build_leaderboard(read_dataset(spark, data_dir, "forecast_history"))


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles per country and week, for normal-range bands on charts."""
    return compute_temperature_percentiles(
        read_dataset(spark, data_dir, "forecast_history")
    )


def approx_most_polled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with an outsized share of history rows, and thus of API quota and storage."""
    return find_heavy_hitter_cities(read_dataset(spark, data_dir, "forecast_history"))
