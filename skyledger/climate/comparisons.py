"""Compare cities by their daily temperatures over a period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from skyledger.defaults import REPORT_PERIOD
from skyledger.functions.times import Period
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import (
    compute_daily_mean_temperatures,
    filter_not_null,
    get_plausible_temperatures,
)
from skyledger.operators.similarity import find_most_similar
from skyledger.runtime import materialize
from skyledger.sources.datasets import read_dataset


def build_temperature_profiles(raw_df: DataFrame, period: Period) -> DataFrame:
    """Build each city's `profile` array of daily means (null if missing), with count and mean."""
    daily_df = compute_daily_mean_temperatures(
        get_plausible_temperatures(raw_df.filter(period.covers(col("dt"))))
    )
    indexed_df = daily_df.withColumn("day", period.day_number(col("date")))
    temp_exprs = (
        F.max(when(col("day") == day, col("temp"))) for day in range(period.days)
    )
    return indexed_df.groupBy("id").agg(
        array(*temp_exprs).alias("profile"),
        count("*").alias("days_with_data"),
        avg("temp").alias("plain_temp"),
    )


def find_similar_cities(
    raw_df: DataFrame, period: Period, tolerance: float = 1.2, miss_rate: float = 0.02
) -> DataFrame:
    """Find an approximate nearest neighbour for each city with a complete temperature profile.

    Matches are within `tolerance` of the true nearest neighbour, except for about `miss_rate` of
    the cities, which get a somewhat less similar match.
    """
    complete_df = build_temperature_profiles(raw_df, period).filter(
        col("days_with_data") == period.days
    )
    vectors_df = complete_df.select("id", col("profile").alias("vector"))
    return find_most_similar(vectors_df, tolerance, miss_rate)


def _weighted_sum(weights: Column, values: Column) -> Column:
    products = zip_with(weights, values, lambda weight, value: weight * value)
    return aggregate(array_compact(products), lit(0.0), lambda acc, x: acc + x)


def _estimate_day_effects(
    cities_df: DataFrame, num_days: int, updates: int
) -> DataFrame:
    """Estimate each country's array of day `effects` with `updates` fixed-point iterations.

    Substituting the city baselines into the effects formula gives `effects = offset + mix *
    effects`, with one `offset` and one row of `mix` per day. Both are averages over cities, so the
    cities are scanned once and the iterations run on a `num_days` x `num_days` matrix.
    """
    observed_df = filter_not_null(
        cities_df.select("*", posexplode("profile").alias("day", "temp")), "temp"
    )
    equations_df = observed_df.groupBy("country", "day").agg(
        struct(
            avg(col("temp") - col("plain_temp")).alias("offset"),
            array(*(avg(col("shares")[day]) for day in range(num_days))).alias("mix"),
        ).alias("equation")
    )
    equations_by_day = map_from_entries(collect_list(struct("day", "equation"))).alias(
        "by_day"
    )

    def update_effects(effects: Column, _: Column) -> Column:
        def compute_effect(day: Column) -> Column:
            equation = try_element_at("by_day", day)
            return equation["offset"] + _weighted_sum(equation["mix"], effects)

        return transform(sequence(lit(0), lit(num_days - 1)), compute_effect)

    initial_effects = array_repeat(lit(0.0), num_days)
    effects = aggregate(array_repeat(lit(0), updates), initial_effects, update_effects)
    return (
        equations_df.groupBy("country")
        .agg(equations_by_day)
        .select("country", effects.alias("effects"))
    )


def compute_adjusted_temperatures(
    raw_df: DataFrame, period: Period, iterations: int = 10
) -> DataFrame:
    """Estimate each city's baseline temperature, adjusted for which days it has data for.

    A city's daily mean is modelled as its baseline plus a country-level day effect. Starting from
    zero effects, each iteration refits all baselines and then all effects.
    """
    country_variants_df = raw_df.select("id", "country").distinct()
    countries_df = country_variants_df.groupBy("id").agg(
        F.max("country").alias("country")
    )
    day_weights = transform(
        "profile", lambda t: t.isNotNull().cast("int") / col("days_with_data")
    )
    cities_df = materialize(
        build_temperature_profiles(raw_df, period)
        .join(countries_df, "id")
        .withColumn("shares", day_weights)
    )
    effects_df = _estimate_day_effects(cities_df, period.days, updates=iterations - 1)
    baseline = col("plain_temp") - _weighted_sum(col("shares"), col("effects"))
    return join_lookup(cities_df, effects_df, ["country"]).select(
        "id", "country", "days_with_data", "plain_temp", baseline.alias("adjusted_temp")
    )


def similar_weather_cities(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Match each city to the one with the most similar daily temperatures, in any location."""
    return find_similar_cities(read_dataset(spark, data_dir, "raw_readings"), period)


def coverage_adjusted_temperature(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return mean temperatures adjusted for differences in date coverage between cities."""
    return compute_adjusted_temperatures(
        read_dataset(spark, data_dir, "raw_readings"), period
    )
