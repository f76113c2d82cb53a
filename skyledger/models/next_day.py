"""Next-day mean temperature prediction from readings alone, for cities that have no forecast."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, unix_date

from skyledger.defaults import TRAINING_CUTOFF
from skyledger.models.linear import HeldOutError, StoredModel, fit_least_squares
from skyledger.operators.readings import (
    compute_daily_mean_temperatures,
    filter_not_null,
    get_plausible_temperatures,
)
from skyledger.runtime import materialize, new_work_path
from skyledger.sources.datasets import read_dataset

# Window bounds as day offsets. Each feature is the window mean minus the current day's temperature.
_LAG_WINDOWS = {
    "yesterday": (-1, -1),
    "two_days_ago": (-2, -2),
    "three_days_ago": (-3, -3),
    "past_week": (-6, 0),
    "past_month": (-29, 0),
}


def build_daily_examples(raw_df: DataFrame) -> DataFrame:
    """Return one row per city and day with `day_temp`, lag features and `tomorrow` if observed."""
    city_window = Window.partitionBy("id").orderBy(unix_date("date"))

    def rolling_mean(start: int, end: int) -> Column:
        return avg("temp").over(city_window.rangeBetween(start, end))

    features = (
        coalesce(rolling_mean(*bounds) - col("temp"), lit(0.0)).alias(name)
        for name, bounds in _LAG_WINDOWS.items()
    )
    return compute_daily_mean_temperatures(get_plausible_temperatures(raw_df)).select(
        "id",
        "date",
        col("temp").alias("day_temp"),
        rolling_mean(1, 1).alias("tomorrow"),
        *features,
    )


class NextDayModel(StoredModel):
    """Autoregressive model of next-day temperature change, shared by all cities, seen or unseen."""

    def fit(self, daily_df: DataFrame, cutoff: date) -> Self:
        """Train on `build_daily_examples` rows whose next day ends by `cutoff`; save the model."""
        labeled_df = filter_not_null(daily_df, "tomorrow").filter(
            col("date") < cutoff - timedelta(days=1)
        )
        train_df = labeled_df.withColumn("label", col("tomorrow") - col("day_temp"))
        self._store_weights(fit_least_squares(train_df, self._features()))
        return self

    def predict(self, daily_df: DataFrame) -> DataFrame:
        """Add `next_day_temp` to the output of `build_daily_examples`."""
        return daily_df.withColumn(
            "next_day_temp", col("day_temp") + self._score(self._features())
        )

    def evaluate(self, predictions_df: DataFrame) -> HeldOutError:
        """Save and return the mean absolute error of the model and a no-change baseline."""
        losses = (
            F.abs(col(name) - col("tomorrow")) for name in ("next_day_temp", "day_temp")
        )
        return self._report(
            filter_not_null(predictions_df, "tomorrow"), "mean_absolute_error", *losses
        )

    @staticmethod
    def _features() -> dict[str, Column]:
        return {name: col(name) for name in _LAG_WINDOWS}


def predict_next_day_temperature(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    path: str | None = None,
) -> DataFrame:
    """Predict each city's daily mean temperature one day ahead, from `cutoff` onwards."""
    daily_df = materialize(
        build_daily_examples(read_dataset(spark, data_dir, "raw_readings"))
    )
    model = NextDayModel(spark, path or new_work_path(spark, "next_day_model")).fit(
        daily_df, cutoff
    )
    predictions_df = model.predict(
        daily_df.filter(col("date") >= cutoff - timedelta(days=1))
    )
    model.evaluate(predictions_df)
    return predictions_df.select("id", "date", "day_temp", "next_day_temp")
