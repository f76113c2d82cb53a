"""Bias correction and calibration of the service's forecasts, trained on its past errors.

Both models train only on forecasts issued, and readings taken, before a cutoff. Inference uses
only the saved model and the forecast being corrected.
"""

from __future__ import annotations

import logging
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    least,
    lit,
    rint,
    timestamp_seconds,
)

from skyledger.defaults import TRAINING_CUTOFF
from skyledger.forecasts.verification import (
    lead_seconds,
    read_history_and_raw,
    with_observed_temp,
    with_rain_outcome,
)
from skyledger.functions.times import DAY, midnight_epoch
from skyledger.models.linear import (
    HeldOutError,
    StoredModel,
    fit_least_squares,
    fit_weights,
    compute_ridge_penalty,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.readings import (
    FORECAST_KEY,
    any_rain,
    deduplicate_forecasts,
    filter_not_null,
)
from skyledger.runtime import materialize, new_work_path
from skyledger.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_MAX_LEAD_DAYS = 7


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _lead_days() -> Column:
    return _clip(lead_seconds() / DAY, 0, _MAX_LEAD_DAYS)


def _issued_before(cutoff: date) -> Column:
    return col("issued_at") < timestamp_seconds(lit(midnight_epoch(cutoff)))


def _filter_before_cutoff(
    history_df: DataFrame, raw_df: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    return history_df.filter(_issued_before(cutoff)), raw_df.filter(
        col("dt") < midnight_epoch(cutoff)
    )


class TemperatureCorrection(StoredModel):
    """Temperature bias model: a global term for time of day and lead time, plus city offsets."""

    # Larger errors come from faulty readings rather than from the forecast.
    max_error = 8.0
    # Shrink each city's offset as if it had this many additional zero-error forecasts.
    prior_examples = 5

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.offsets = SnapshotTable(spark, f"{self.path}/city_offsets")

    def fit(self, history_df: DataFrame, raw_df: DataFrame, cutoff: date) -> Self:
        """Train on data from before `cutoff` and save the model."""
        history_df, raw_df = _filter_before_cutoff(history_df, raw_df, cutoff)
        error = _clip(self._error_of("forecast_temp"), -self.max_error, self.max_error)
        matched_df = with_observed_temp(self._forecasts(history_df), raw_df)
        train_df = materialize(
            matched_df.select(*FORECAST_KEY, "daytime", error.alias("label"))
        )
        features = self._features()
        self._store_weights(fit_least_squares(train_df, features))

        residual_sum = F.sum(col("label") - self._score(features))
        offset = (residual_sum / (count("*") + self.prior_examples)).alias("offset")
        self.offsets.replace(train_df.groupBy("city_id").agg(offset))
        return self

    def predict(self, history_df: DataFrame) -> DataFrame:
        """Return forecast and corrected temperatures. Unseen cities get only the global term."""
        forecasts_df = join_lookup(
            self._forecasts(history_df), self.offsets.read(), ["city_id"], "left"
        )
        expected_error = self._score(self._features()) + coalesce("offset", lit(0.0))
        corrected_temp = (col("forecast_temp") - expected_error).alias("corrected_temp")
        return forecasts_df.select(*FORECAST_KEY, "forecast_temp", corrected_temp)

    def evaluate(self, predictions_df: DataFrame, raw_df: DataFrame) -> HeldOutError:
        """Save and return the mean absolute error of the corrected and uncorrected forecasts."""
        losses = (
            F.abs(self._error_of(name)) for name in ("corrected_temp", "forecast_temp")
        )
        return self._report(
            with_observed_temp(predictions_df, raw_df), "mean_absolute_error", *losses
        )

    @staticmethod
    def _error_of(col_name: str) -> Column:
        return col(col_name) - col("observed_temp")

    @staticmethod
    def _forecasts(history_df: DataFrame) -> DataFrame:
        daytime = F.max((col("sys_pod") == "d").cast("double")).alias("daytime")
        temp = F.max("temp").alias("forecast_temp")
        return filter_not_null(
            deduplicate_forecasts(history_df, temp, daytime), "forecast_temp"
        )

    @staticmethod
    def _features() -> dict[str, Column]:
        return {"daytime": coalesce("daytime", lit(0.5)), "lead_days": _lead_days()}


class RainCalibration(StoredModel):
    """Logistic regression of observed rain on forecast probability, condition and lead time."""

    def fit(self, history_df: DataFrame, raw_df: DataFrame, cutoff: date) -> Self:
        """Train on data from before `cutoff` and save the model."""
        history_df, raw_df = _filter_before_cutoff(history_df, raw_df, cutoff)
        # There are at most a few thousand distinct feature combinations. Training iterates over
        # these, weighted by count, so the history is scanned only once.
        train_df = with_rain_outcome(self._forecasts(history_df), raw_df)
        weighted_df = materialize(
            train_df.groupBy("chance", "lead_days", "rainy", "outcome").count()
        )
        class_counts = [
            total for _, total in weighted_df.groupBy("outcome").sum("count").collect()
        ]
        if len(class_counts) == 2:
            penalty = compute_ridge_penalty(sum(class_counts))
            estimator = LogisticRegression(
                labelCol="outcome", weightCol="count", regParam=penalty
            )
            self._store_weights(fit_weights(weighted_df, self._features(), estimator))
        else:
            log.warning(
                "rain and its absence were not both observed, so the stated chances stay"
            )
            self._store_weights({"log_odds": 1.0})
        return self

    def predict(self, history_df: DataFrame) -> DataFrame:
        """Return the original and calibrated rain probability for each forecast."""
        probability = (1 / (1 + exp(-self._score(self._features())))).alias(
            "rain_probability"
        )
        return self._forecasts(history_df).select(*FORECAST_KEY, "pop", probability)

    def evaluate(self, predictions_df: DataFrame, raw_df: DataFrame) -> HeldOutError:
        """Save and return the Brier score of the calibrated and original probabilities."""
        losses = (
            F.pow(col(name) - col("outcome"), 2) for name in ("rain_probability", "pop")
        )
        return self._report(
            with_rain_outcome(predictions_df, raw_df), "brier_score", *losses
        )

    @staticmethod
    def _forecasts(history_df: DataFrame) -> DataFrame:
        clipped_pop = _clip(rint(col("pop") * 100) / 100, 0.005, 0.995)
        forecasts_df = filter_not_null(
            deduplicate_forecasts(history_df, "pop", any_rain()), "pop"
        )
        return forecasts_df.withColumns(
            {"chance": clipped_pop, "lead_days": floor(_lead_days())}
        )

    @staticmethod
    def _features() -> dict[str, Column]:
        log_odds = F.log(col("chance") / (1 - col("chance")))
        rainy = col("rainy").cast("double")
        return {
            "log_odds": log_odds,
            "lead_days": col("lead_days"),
            "log_odds_by_lead": log_odds * col("lead_days"),
            "rainy": rainy,
            "log_odds_if_rainy": log_odds * rainy,
        }


def _fit_and_predict(
    model: TemperatureCorrection | RainCalibration, data_dir: str, cutoff: date
) -> DataFrame:
    history_df, raw_df = read_history_and_raw(model.spark, data_dir)
    model.fit(history_df, raw_df, cutoff)
    predictions_df = materialize(
        model.predict(history_df.filter(~_issued_before(cutoff)))
    )
    model.evaluate(predictions_df, raw_df)
    return predictions_df


def correct_forecast_temperature(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Fit the temperature bias model and correct forecasts issued on or after `cutoff`."""
    model = TemperatureCorrection(
        spark, path or new_work_path(spark, "temperature_correction")
    )
    return _fit_and_predict(model, data_dir, cutoff)


def predict_rain(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Fit the rain probability model and calibrate forecasts issued on or after `cutoff`."""
    model = RainCalibration(spark, path or new_work_path(spark, "rain_calibration"))
    return _fit_and_predict(model, data_dir, cutoff)
