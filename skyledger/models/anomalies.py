"""Weather anomaly detection on each city's daily temperature, humidity, pressure and wind.

Days are scored by Mahalanobis distance, which detects unusual combinations, such as hot and
humid where heat is normally dry, as well as single extreme values.
"""

from __future__ import annotations

from itertools import product
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    lit,
    pandas_udf,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from skyledger.functions import weather
from skyledger.operators.readings import (
    group_by_city_and_day,
    distinct_readings,
    filter_not_null,
)
from skyledger.runtime import materialize, new_work_path
from skyledger.sources.datasets import read_dataset
from skyledger.sources.snapshots import SnapshotTable

# Valid range of each measure. Values outside it are treated as sensor faults.
MEASURES = {
    "temp": weather.TEMP_LIMITS,
    "humidity": weather.HUMIDITY_LIMITS,
    "pressure": weather.PRESSURE_LIMITS,
    "speed": weather.SPEED_LIMITS,
}
_COVARIANCE_CELLS = list(product(MEASURES, repeat=2))

# Added to every variance to keep the covariance matrix invertible when a measure is constant.
_MIN_VARIANCE = 0.01


def compute_daily_measure_means(raw_df: DataFrame) -> DataFrame:
    """Return the mean of each of the `MEASURES` per city and day, dropping days missing any."""
    valid_measures = (
        F.max(when(col(name).between(*limits), col(name))).alias(name)
        for name, limits in MEASURES.items()
    )
    daily_groups = group_by_city_and_day(
        distinct_readings(raw_df.where(col("dt") > 0), *valid_measures)
    )
    return filter_not_null(
        daily_groups.agg(*(avg(name).alias(name) for name in MEASURES)), *MEASURES
    )


def _mahalanobis(deviation: Column, covariance: Column) -> Column:
    @pandas_udf("double")
    def compute_distance(deviations: pd.Series, covariances: pd.Series) -> pd.Series:
        vectors = np.stack(deviations)[:, :, None]
        matrices = np.stack(covariances).reshape(
            len(vectors), len(MEASURES), len(MEASURES)
        )
        return pd.Series(
            np.sqrt((vectors * np.linalg.solve(matrices, vectors)).sum(axis=(1, 2)))
        )

    return compute_distance(deviation, covariance)


def _departure(name: str, deviation: Column) -> Column:
    z_score = deviation / sqrt(col("covariance")[_COVARIANCE_CELLS.index((name, name))])
    return struct(
        F.abs(z_score).alias("size"),
        lit(name).alias("main_measure"),
        z_score.alias("departure"),
    )


class CityNormals:
    """Per-city mean and covariance of the `MEASURES`, persisted as a table.

    A few weeks of data are too little to estimate a covariance, so each city's is shrunk towards
    the pooled covariance of all cities, which is weighted as `prior_days` additional days.
    """

    prior_days = 10

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path)

    def fit(self, daily_df: DataFrame) -> Self:
        """Fit and save every city's normals from `compute_daily_measure_means`, however sparse."""
        city_stats_df = daily_df.groupBy("id").agg(
            count("*").alias("days"),
            array(*map(avg, MEASURES)).alias("normal"),
            array(*(covar_pop(a, b) * count("*") for a, b in _COVARIANCE_CELLS)).alias(
                "scatter"
            ),
        )
        city_stats_df = materialize(city_stats_df)
        dof, scatter = col("days") - 1, col("scatter")
        pooled_exprs = (
            try_divide(F.sum(scatter[index]), F.sum(dof))
            for index in range(len(_COVARIANCE_CELLS))
        )
        pooled_cov = city_stats_df.agg(*pooled_exprs).first()
        covariance = (
            (scatter[index] + self.prior_days * (pooled_cov[index] or 0.0))
            / (dof + self.prior_days)
            + (_MIN_VARIANCE if a == b else 0.0)
            for index, (a, b) in enumerate(_COVARIANCE_CELLS)
        )
        self.table.replace(
            city_stats_df.select("id", "normal", array(*covariance).alias("covariance"))
        )
        return self

    def rank(self, daily_df: DataFrame) -> DataFrame:
        """Add each day's anomaly `score`, its 1-based `city_rank` and its most anomalous measure.

        `main_measure` names that measure, and `departure` is its signed z-score.
        """
        deviations = [
            col(name) - col("normal")[index] for index, name in enumerate(MEASURES)
        ]
        scored_df = daily_df.join(self.table.read(), "id").select(
            *daily_df.columns,
            F.round(_mahalanobis(array(*deviations), col("covariance")), 6).alias(
                "score"
            ),
            greatest(*map(_departure, MEASURES, deviations)).alias("largest"),
        )
        rank_window = Window.partitionBy("id").orderBy(desc("score"), "date")
        return scored_df.select(
            *daily_df.columns,
            "score",
            row_number().over(rank_window).alias("city_rank"),
            "largest.main_measure",
            "largest.departure",
        )


def unusual_weather_days(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Rank each city's days by anomaly score, relative to that city's normals."""
    daily_df = materialize(
        compute_daily_measure_means(read_dataset(spark, data_dir, "raw_readings"))
    )
    return (
        CityNormals(spark, path or new_work_path(spark, "city_normals"))
        .fit(daily_df)
        .rank(daily_df)
    )
