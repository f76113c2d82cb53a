"""Forecast verification: compare each forecast with the reading nearest its slot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt

from skyledger.functions.times import DAY, SLOT, WEEK, seconds_until, time_bucket
from skyledger.functions.weather import is_plausible_temp, is_rain
from skyledger.operators.joins import join_lookup
from skyledger.operators.ranking import get_max_row_per_key
from skyledger.operators.readings import deduplicate_forecasts, filter_not_null
from skyledger.operators.sequences import (
    in_sequence,
    nearest_in_time,
    nearest_to_grid,
    with_exponential_average,
)
from skyledger.runtime import materialize
from skyledger.sources.datasets import read_dataset

MATCH_TOLERANCE_SECONDS = SLOT // 2


def lead_seconds() -> Column:
    """Return the forecast lead time in seconds, from issue time to slot time."""
    return seconds_until(col("dt"), col("issued_at"))


def _with_nearest_reading(
    forecasts_df: DataFrame, raw_df: DataFrame, value: Column, how: str
) -> DataFrame:
    """Add `nearest`: the `dt` and maximum `value` of the city's reading nearest to the slot.

    The lookup runs once per slot, regardless of the number of issues. Off-grid slots need the
    more expensive general search, which runs only if any exist.
    """
    join_key = "city_id"
    samples_df = filter_not_null(raw_df, "id", "dt").select(
        col("id").alias(join_key), "dt", value.alias("value")
    )
    matches_df = nearest_to_grid(samples_df, join_key, SLOT, MATCH_TOLERANCE_SECONDS)
    off_grid_df = forecasts_df.filter(col("dt") % SLOT != 0)
    if not off_grid_df.isEmpty():
        readings_df = samples_df.groupBy(join_key, "dt").agg(
            F.max("value").alias("value")
        )
        matches_df = matches_df.union(
            nearest_in_time(off_grid_df, readings_df, join_key, MATCH_TOLERANCE_SECONDS)
        )
    return join_lookup(forecasts_df, matches_df, [join_key, "dt"], how)


def with_observed_temp(
    forecasts_df: DataFrame, raw_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `observed_dt` and `observed_temp` from the city's nearest plausible reading.

    Unmatched forecasts are dropped, or kept with nulls if `how` is `left`.
    """
    temp = col("temp")
    return _with_nearest_reading(
        forecasts_df, raw_df.filter(is_plausible_temp(temp)), temp, how
    ).select(
        *forecasts_df.columns,
        col("nearest.dt").alias("observed_dt"),
        col("nearest.value").alias("observed_temp"),
    )


def with_rain_outcome(forecasts_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add `outcome` (1 if the nearest reading had rain, else 0), dropping unmatched forecasts."""
    outcome = col("nearest.value").cast("double").alias("outcome")
    matched_df = _with_nearest_reading(
        forecasts_df, raw_df, is_rain(col("main")), "inner"
    )
    return matched_df.select(*forecasts_df.columns, outcome)


def pair_forecasts_with_observations(
    history_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Left join each forecast temperature to the observed temperature."""
    forecasts_df = deduplicate_forecasts(
        history_df, F.max("temp").alias("forecast_temp")
    )
    return with_observed_temp(forecasts_df, raw_df, how="left")


def compute_error_by_lead(history_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compute temperature bias, MAE and RMSE by country and lead time in whole days."""
    forecasts_df = deduplicate_forecasts(
        history_df.filter(lead_seconds() >= 0), "temp", "country"
    )
    matched_df = with_observed_temp(filter_not_null(forecasts_df, "temp"), raw_df)
    lead_days = time_bucket(lead_seconds(), DAY).cast("int").alias("lead_days")
    error = col("temp") - col("observed_temp")
    return matched_df.groupBy("country", lead_days).agg(
        count("*").alias("pairs"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def compute_rain_reliability(
    history_df: DataFrame, raw_df: DataFrame, num_bands: int = 10
) -> DataFrame:
    """Compute the observed rain rate and Brier score for each forecast probability band."""
    pop = col("pop")
    matched_df = with_rain_outcome(
        deduplicate_forecasts(history_df, "pop").filter(pop.between(0, 1)), raw_df
    )
    # Comparing with each band edge is exact; multiplying could round a value into the wrong band.
    band = sum(
        ((pop >= edge / num_bands).cast("int") for edge in range(1, num_bands)), lit(0)
    )
    return matched_df.groupBy(band.alias("band")).agg(
        count("*").alias("forecasts"),
        avg(pop).alias("mean_pop"),
        avg("outcome").alias("rain_rate"),
        avg(F.pow(pop - col("outcome"), 2)).alias("brier"),
    )


def compute_running_bias(
    history_df: DataFrame, raw_df: DataFrame, alpha: float = 0.1
) -> DataFrame:
    """Compute each slot's latest forecast error and its exponential moving average per city."""
    positive_lead_df = filter_not_null(history_df, "city_id", "temp").filter(
        lead_seconds() > 0
    )
    forecasts_df = positive_lead_df.select("city_id", "dt", "issued_at", "temp")
    latest_df = get_max_row_per_key(
        forecasts_df, ["city_id", "dt"], ["issued_at", "temp"]
    )
    error = (col("temp") - col("observed_temp")).alias("error")
    errors_df = materialize(
        with_observed_temp(latest_df, raw_df).select("city_id", "dt", error)
    )
    ordered_errors = in_sequence(
        errors_df, ["city_id"], ["dt"], time_bucket(col("dt"), WEEK)
    )
    smoothed_df = with_exponential_average(ordered_errors, "city_id", "error", alpha)
    return smoothed_df.select("city_id", "dt", "error", col("average").alias("bias"))


def read_history_and_raw(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the forecast history and raw readings from `data_dir`."""
    history_df = read_dataset(spark, data_dir, "forecast_history")
    return history_df, read_dataset(spark, data_dir, "raw_readings")


def match_forecasts_to_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each forecast to the reading nearest its slot time."""
    return pair_forecasts_with_observations(*read_history_and_raw(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature forecast error by country and lead time in days."""
    return compute_error_by_lead(*read_history_and_raw(spark, data_dir))


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast rain probabilities with observed rain rates."""
    return compute_rain_reliability(*read_history_and_raw(spark, data_dir))


def running_forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's forecast bias over time as an exponential moving average of its errors."""
    return compute_running_bias(*read_history_and_raw(spark, data_dir))
