"""Fallback lookup, sensor validation and gap filling based on neighbouring cities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit

from skyledger.defaults import REPORT_PERIOD
from skyledger.functions.times import Period
from skyledger.operators.joins import join_lookup
from skyledger.operators.nearest import find_nearest_neighbours
from skyledger.operators.neighbourhoods import NeighbourhoodSearch, leave_one_out_median
from skyledger.operators.readings import (
    compute_daily_mean_temperatures,
    filter_not_null,
    get_temperature_readings,
)
from skyledger.runtime import materialize
from skyledger.sources.datasets import read_dataset
from skyledger.spatial.positions import NEIGHBOUR_RADIUS_KM, get_city_positions

_SITE_DAY_KEY = ["point", "date"]


def compare_with_neighbours(
    raw_df: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_neighbours: int = 3,
    max_deviation: float = 5,
) -> DataFrame:
    """Compare each city's daily temperature with the exact median of the other cities in range.

    A row is flagged as `suspect` if it differs by more than `max_deviation` degrees. Co-located
    cities share one neighbourhood search.
    """
    cities_df = materialize(get_city_positions(raw_df).select("id", "point"))
    daily_df = materialize(
        compute_daily_mean_temperatures(get_temperature_readings(raw_df)).join(
            cities_df, "id"
        )
    )
    weight = count("*").alias("weight")
    median_stats_df = NeighbourhoodSearch(cities_df, radius_km).middles(
        centres=daily_df.groupBy(_SITE_DAY_KEY).agg(weight),
        members=daily_df.groupBy(*_SITE_DAY_KEY, col("temp").alias("value")).agg(
            weight
        ),
    )
    median_stats_df = median_stats_df.filter(col("size") > min_neighbours)

    median = leave_one_out_median(col("temp"))
    return join_lookup(daily_df, median_stats_df, _SITE_DAY_KEY).select(
        "id",
        "date",
        col("temp").alias("day_temp"),
        (col("size") - 1).alias("neighbours"),
        median.alias("neighbour_median"),
        (F.round(F.abs(col("temp") - median), 6) > max_deviation).alias("suspect"),
    )


def _propagate_from_frontier(
    frontier_df: DataFrame, missing_df: DataFrame, search: NeighbourhoodSearch
) -> DataFrame:
    """Fill gaps breadth-first, returning `value` and `step` for each reachable site and day.

    An unfilled site has no neighbour that was filled before the previous step, or it would already
    be filled too. Each step therefore propagates only the previous step's values, and queries only
    the unfilled sites adjacent to them.
    """
    missing_df, step_dfs = materialize(missing_df), []
    while True:
        filter_adjacent = search.beside(frontier_df)
        candidates_df = filter_adjacent(missing_df)
        if step_dfs:
            candidates_df = candidates_df.join(
                filter_adjacent(reduce(DataFrame.union, step_dfs)),
                _SITE_DAY_KEY,
                "left_anti",
            )
        frontier_df = materialize(
            filter_not_null(search.means(candidates_df, frontier_df), "value")
        )
        step_dfs.append(frontier_df.withColumn("step", lit(len(step_dfs) + 1)))
        if frontier_df.isEmpty():
            return reduce(DataFrame.union, step_dfs)


def fill_from_neighbours(
    raw_df: DataFrame, period: Period, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return a temperature for every city and day in `period`, imputing gaps from neighbours.

    `fill_round` is 0 for measured values. Otherwise it is the first iteration in which the city had
    neighbours with a value, and their mean is imputed. Both columns are null for unreachable gaps.
    """
    cities_df = materialize(get_city_positions(raw_df).select("id", "point"))
    measured_df = compute_daily_mean_temperatures(
        get_temperature_readings(raw_df.filter(period.covers(col("dt"))))
    )
    date_spine_df = cities_df.withColumn("date", explode(period.dates()))
    daily_df = materialize(date_spine_df.join(measured_df, ["id", "date"], "left"))
    known_df = filter_not_null(daily_df, "temp")
    missing_df = daily_df.filter(col("temp").isNull())

    weight = count("*").alias("weight")
    imputed_df = _propagate_from_frontier(
        known_df.groupBy(_SITE_DAY_KEY).agg(weight, avg("temp").alias("value")),
        missing_df.groupBy(_SITE_DAY_KEY).agg(weight),
        NeighbourhoodSearch(cities_df, radius_km),
    )
    filled_df = join_lookup(missing_df, imputed_df, _SITE_DAY_KEY, "left").select(
        "id", "date", "value", "step"
    )
    return known_df.select("id", "date", "temp", lit(0).alias("fill_round")).union(
        filled_df
    )


def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's three nearest neighbours, as fallbacks when its own data is missing."""
    return find_nearest_neighbours(
        get_city_positions(read_dataset(spark, data_dir, "raw_readings")), 3
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily temperature with its neighbours' to flag faulty stations."""
    return compare_with_neighbours(read_dataset(spark, data_dir, "raw_readings"))


def fill_days_from_neighbours(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return daily temperatures for `period`, iteratively imputing gaps from reporting cities."""
    return fill_from_neighbours(read_dataset(spark, data_dir, "raw_readings"), period)
