"""Shared utilities for fitting linear models with MLlib and evaluating them on held-out data.

Weights are stored as a small table and applied as a column expression, so a saved model can be
loaded without MLlib, and scoring adds no shuffle or Python UDF to the query plan.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, lit

from skyledger.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_INTERCEPT = "intercept"


def fit_weights(
    train_df: DataFrame,
    features: Mapping[str, Column],
    estimator: LinearRegression | LogisticRegression,
) -> dict[str, float]:
    """Fit `estimator` on `train_df` and return the intercept and feature weights."""
    vector = array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    )
    model = estimator.fit(train_df.withColumn("features", vector))
    return {
        _INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray())),
    }


def compute_ridge_penalty(num_examples: int) -> float:
    """Return an L2 penalty that regularizes small samples and constant or collinear features."""
    return 1e-4 + 1 / num_examples


def fit_least_squares(
    train_df: DataFrame, features: Mapping[str, Column]
) -> dict[str, float]:
    """Return single-pass ridge regression weights for `label`, or `{}` if the input is empty."""
    num_examples = train_df.count()
    if not num_examples:
        log.warning(
            "there is no example to learn from, so the model keeps to its baseline"
        )
        return {}
    return fit_weights(
        train_df,
        features,
        LinearRegression(solver="normal", regParam=compute_ridge_penalty(num_examples)),
    )


@dataclass(frozen=True)
class HeldOutError:
    """Mean loss of a model and its baseline on held-out examples."""

    metric: str
    examples: int
    model: float | None
    baseline: float | None


class StoredModel:
    """Base class for models that persist their `weights` and latest `evaluation` in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.weights = SnapshotTable(spark, f"{self.path}/weights")
        self.evaluation = SnapshotTable(spark, f"{self.path}/evaluation")

    def _store_weights(self, weights: Mapping[str, float]) -> None:
        columns = (
            lit(float(w)).alias(name) for name, w in {_INTERCEPT: 0, **weights}.items()
        )
        self.weights.replace(self.spark.range(1, numPartitions=1).select(*columns))

    def _score(self, features: Mapping[str, Column]) -> Column:
        weights = self.weights.read().first().asDict()
        intercept = lit(weights.pop(_INTERCEPT))
        return sum(
            (features[name] * weight for name, weight in weights.items()), intercept
        )

    def _report(
        self, eval_df: DataFrame, metric: str, model_loss: Column, baseline_loss: Column
    ) -> HeldOutError:
        summary_df = eval_df.agg(
            lit(metric).alias("metric"),
            count("*").alias("examples"),
            avg(model_loss).alias("model"),
            avg(baseline_loss).alias("baseline"),
        )
        error = HeldOutError(*self.evaluation.replace(summary_df).read().first())
        log.info("%s: %s", type(self).__name__, error)
        return error
