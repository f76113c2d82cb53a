"""Dashboard aggregates of observed weather, computed from deduplicated readings."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    getbit,
    grouping_id,
    lit,
    nullif,
    posexplode_outer,
    translate,
    trim,
    try_divide,
    when,
)

from skyledger.functions.times import utc_date, week_start
from skyledger.functions.weather import DIRECTION_LIMITS, compass_point
from skyledger.operators.ranking import highest
from skyledger.operators.readings import any_rain, distinct_readings, filter_not_null
from skyledger.runtime import new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

# Lowercase condition labels that are pivoted into their own columns.
CONDITION_TYPES = ("clear", "clouds", "drizzle", "rain", "thunderstorm", "snow", "mist")

# Grouping columns for each rollup level.
ROLLUP_LEVELS = {
    "city_week": ["country", "id", "week_start"],
    "country_week": ["country", "week_start"],
    "country": ["country"],
    "week": ["week_start"],
    "total": [],
}

_CALM_SPEED_THRESHOLD = 0.5


def aggregate_by_local_day(raw_df: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and the most frequent condition by city and local date."""
    labels = collect_set("main").alias("labels")
    readings_df = distinct_readings(raw_df, "temp", "humidity", "timezone", labels)
    local_date = utc_date(col("dt") + coalesce("timezone", lit(0))).alias("local_date")
    exploded_df = readings_df.select(
        "*", local_date, posexplode_outer("labels").alias("index", "label")
    )

    # Count every label of a reading, but take measures from the first only to avoid double counting.
    is_first_label = coalesce("index", lit(0)) == 0
    temp = when(is_first_label, col("temp"))
    humidity = when(is_first_label, col("humidity"))
    label_stats_df = exploded_df.groupBy("id", "local_date", "label").agg(
        count("label").alias("votes"),
        count_if(is_first_label).alias("readings"),
        F.min(temp).alias("min_temp"),
        F.max(temp).alias("max_temp"),
        F.sum(temp).alias("temp_sum"),
        count(temp).alias("temps"),
        F.sum(humidity).alias("humidity_sum"),
        count(humidity).alias("humidities"),
    )
    return label_stats_df.groupBy("id", "local_date").agg(
        F.sum("readings").alias("readings"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        try_divide(F.sum("temp_sum"), F.sum("temps")).alias("mean_temp"),
        try_divide(F.sum("humidity_sum"), F.sum("humidities")).alias("mean_humidity"),
        highest(col("votes"), col("label"))["name"].alias("main_weather"),
    )


def compute_weekly_rollup(raw_df: DataFrame) -> DataFrame:
    """Compute reading, rainy reading and city counts and mean temperature for `ROLLUP_LEVELS`."""
    group_keys = ROLLUP_LEVELS["city_week"]
    readings_df = distinct_readings(raw_df, "temp", "country", any_rain())
    # Pre-aggregate to the finest grain, because the grouping sets expand each row into five.
    city_week_df = (
        readings_df.withColumn("week_start", week_start(utc_date(col("dt"))))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("readings"),
            count_if("rainy").alias("rainy_readings"),
            F.sum("temp").alias("temp_sum"),
            count("temp").alias("temps"),
        )
        .withColumn("city", col("id"))
    )
    rollup_df = city_week_df.groupingSets(
        list(ROLLUP_LEVELS.values()), *group_keys
    ).agg(
        grouping_id().alias("mask"),
        F.sum("readings").alias("readings"),
        F.sum("rainy_readings").alias("rainy_readings"),
        count_distinct("city").alias("cities"),
        try_divide(F.sum("temp_sum"), F.sum("temps")).alias("mean_temp"),
    )

    def get_grouping_id(level_keys: list[str]) -> int:
        return sum(
            1 << bit
            for bit, key in enumerate(reversed(group_keys))
            if key not in level_keys
        )

    level_names = (
        when(col("mask") == get_grouping_id(keys), name)
        for name, keys in ROLLUP_LEVELS.items()
    )
    return rollup_df.select(coalesce(*level_names).alias("level"), "*").drop("mask")


def count_conditions(raw_df: DataFrame) -> DataFrame:
    """Count readings per city for each of the `CONDITION_TYPES` and `other`, ignoring case."""
    conditions = (*CONDITION_TYPES, "other")
    label = translate(trim("main"), string.ascii_uppercase, string.ascii_lowercase)
    position = nullif(array_position(lit(list(CONDITION_TYPES)), label), lit(0))
    bit_index = coalesce(position, lit(len(conditions))).cast("int") - 1
    bitmask = bit_or(call_function("shiftleft", lit(1), bit_index)).alias("seen")
    counts = (
        F.sum(getbit("seen", lit(bit))).alias(name)
        for bit, name in enumerate(conditions)
    )
    return (
        distinct_readings(raw_df, bitmask)
        .groupBy("id")
        .agg(count("*").alias("readings"), *counts)
    )


def aggregate_by_wind_sector(raw_df: DataFrame) -> DataFrame:
    """Aggregate reading counts, shares and wind speeds by city and compass sector (or `calm`)."""
    speed, degrees = col("speed"), col("deg")
    sector = when(speed < _CALM_SPEED_THRESHOLD, "calm").when(
        degrees.between(*DIRECTION_LIMITS), compass_point(degrees)
    )
    wind_df = (
        distinct_readings(raw_df, "speed", "deg")
        .filter(speed >= 0)
        .withColumn("sector", sector)
    )
    by_sector = filter_not_null(wind_df, "sector").groupBy("id", "sector")
    sector_stats_df = by_sector.agg(
        count("*").alias("readings"),
        avg("speed").alias("mean_speed"),
        F.max("speed").alias("max_speed"),
    )
    share = col("readings") / F.sum("readings").over(Window.partitionBy("id"))
    return sector_stats_df.select(
        "id", "sector", "readings", share.alias("share"), "mean_speed", "max_speed"
    )


def local_day_summary(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write and return the refined daily summary by city and local date."""
    daily_df = aggregate_by_local_day(read_dataset(spark, data_dir, "raw_readings"))
    return (
        SnapshotTable(spark, path or new_work_path(spark, "local_days"))
        .replace(daily_df)
        .read()
    )


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by week, country and city into one table for a drill-down dashboard."""
    return compute_weekly_rollup(read_dataset(spark, data_dir, "raw_readings"))


def condition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's readings by weather condition, with one column per condition."""
    return count_conditions(read_dataset(spark, data_dir, "raw_readings"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind frequency and speed by city and direction."""
    return aggregate_by_wind_sector(read_dataset(spark, data_dir, "raw_readings"))
