"""Document quality classification with co-training (Blum and Mitchell, 1998).

One logistic regression uses only text features, the other only metadata. In each round both score
all unlabelled documents, and each passes its most confident predictions to the other as
pseudo-labels. Both are calibrated on held-out ground-truth labels. A final regression on those
labels blends their log-odds, so that an uninformative view gets a low weight.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    lit,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from skyledger.llm.corpus import sample_labels
from skyledger.llm.quality_features import (
    NUM_METADATA_BUCKETS,
    NUM_TEXT_FEATURES,
    metadata_view,
    text_view,
)
from skyledger.runtime import materialize

_OTHER_VIEW = {"text": "metadata", "metadata": "text"}
_RIDGE_PENALTIES = {"text": 0.01, "metadata": 5.0}


class LinearModel(NamedTuple):
    """Log-odds as a linear function of features."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


@dataclass(frozen=True)
class QualityModel:
    """The calibrated `views`, their `blend`, and how many pseudo-labels each view `received`."""

    categories: Sequence[str]
    sizes: Sequence[str]
    views: dict[str, LinearModel]
    blend: LinearModel
    received: dict[str, int]


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    prior: Sequence[float] | float = 0.0,
) -> LinearModel:
    """Fit a logistic regression with damped Newton steps and L2 regularization towards `prior`."""
    design = np.column_stack([features, np.ones(len(labels))])
    prior_mean = np.append(np.broadcast_to(prior, features.shape[1]), 0.0)
    penalty = np.append(np.full(features.shape[1], ridge), 0.01)

    def loss(coef: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * labels) * (design @ coef)).sum()
        return log_loss + penalty @ (coef - prior_mean) ** 2 / 2

    coef = prior_mean
    for _ in range(50):
        probs = (1 + np.tanh(design @ coef / 2)) / 2
        gradient = design.T @ (probs - labels) + penalty * (coef - prior_mean)
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design + np.diag(penalty), gradient
        )
        while gradient @ step > 1e-9 and loss(coef - step) > loss(coef):
            step /= 2
        coef = coef - step
        if gradient @ step <= 1e-9:
            break
    return LinearModel(coef[:-1], float(coef[-1]))


def _build_feature_matrix(table: pa.Table, view: str) -> np.ndarray:
    values = pc.list_flatten(table[view]).to_numpy()
    if view == "text":
        return values.reshape(-1, NUM_TEXT_FEATURES)
    matrix = np.zeros((len(table), NUM_METADATA_BUCKETS), np.float32)
    np.add.at(matrix, (pc.list_parent_indices(table[view]).to_numpy(), values), 1)
    return matrix


def _log_odds(model: LinearModel, view: str) -> Column:
    weights = lit(model.weights)
    if view == "text":
        terms = zip_with(view, weights, lambda feature, weight: feature * weight)
    else:
        terms = transform(view, lambda bucket: weights[bucket])
    return aggregate(terms, lit(model.bias), lambda acc, term: acc + term)


def _fit_view(view: str, examples: pa.Table, calibration: pa.Table) -> LinearModel:
    """Fit the model for one view and calibrate it with Platt scaling (Platt, 1999)."""
    model = fit_logistic(
        _build_feature_matrix(examples, view),
        examples["label"].to_numpy(),
        _RIDGE_PENALTIES[view],
    )
    logits = model(_build_feature_matrix(calibration, view))[:, None]
    scaler = fit_logistic(logits, calibration["label"].to_numpy(), ridge=4.0, prior=1.0)
    return LinearModel(
        model.weights * scaler.weights[0], model.bias * scaler.weights[0] + scaler.bias
    )


def _select_pseudo_labels(
    pool_df: DataFrame, logits: Column, confidence: float, quotas: Sequence[int]
) -> pa.Table:
    """Pseudo-label the most confidently predicted rows of each class, up to that class's quota."""
    class_dfs = []
    for label, quota in enumerate(quotas):
        margin = logits if label else -logits
        confident_df = pool_df.filter(
            margin >= np.log(confidence / (1 - confidence)).item()
        )
        top_df = confident_df.orderBy(margin.desc(), "key").limit(quota)
        class_dfs.append(top_df.withColumn("label", lit(label)))
    return class_dfs[0].union(class_dfs[1]).toArrow()


def _build_feature_views(
    docs_df: DataFrame,
    categories: Sequence[str],
    sizes: Sequence[str],
    passthrough_col: Column | str,
) -> DataFrame:
    metadata = metadata_view(categories, sizes).alias("metadata")
    return docs_df.select(passthrough_col, text_view().alias("text"), metadata)


def co_train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str] = ("lang", "source"),
    sizes: Sequence[str] = ("n_chars",),
    max_examples: int = 40_000,
    rounds: int = 3,
    growth_rate: float = 0.05,
    confidence: float = 0.95,
) -> QualityModel:
    """Co-train on up to `max_examples` labels (`doc_id`, `quality`) and all other documents.

    `categories` and `sizes` name the metadata columns. A quarter of the examples is held out for
    calibration. In each round, a view produces up to `growth_rate` times as many pseudo-labels as
    there are examples, with the same class balance, using only predictions that meet the
    `confidence` threshold. Without labels every document scores 0.5.
    """
    sample_df = broadcast(sample_labels(labels_df, "quality", max_examples))
    features_df = _build_feature_views(docs_df, categories, sizes, "doc_id").join(
        sample_df, "doc_id", "left"
    )
    key = xxhash64("doc_id", "text", "metadata").alias("key")
    features_df = materialize(features_df.select(key, "text", "metadata", "label"))

    labelled_df = features_df.filter(col("label").isNotNull()).distinct()
    labelled = labelled_df.orderBy("key").limit(max_examples).toArrow()
    is_held_out = labelled["key"].to_numpy() % 4 == 0
    calibration = labelled.filter(is_held_out)
    seed_set = labelled.filter(~is_held_out)
    quotas = [
        math.ceil(growth_rate * n)
        for n in np.bincount(labelled["label"].to_numpy(), minlength=2)
    ]

    examples = dict.fromkeys(_OTHER_VIEW, seed_set)
    views = {view: _fit_view(view, seed_set, calibration) for view in _OTHER_VIEW}
    for _ in range(rounds):
        for teacher, student in _OTHER_VIEW.items():
            used_keys_df = docs_df.sparkSession.createDataFrame(
                examples[student][len(seed_set) :].select(["key"])
            )
            pool_df = features_df.filter(col("label").isNull()).join(
                broadcast(used_keys_df), "key", "anti"
            )
            pseudo_labels = _select_pseudo_labels(
                pool_df, _log_odds(views[teacher], teacher), confidence, quotas
            )
            examples[student] = pa.concat_tables(
                [examples[student], pseudo_labels.cast(seed_set.schema)]
            )
        views = {
            view: _fit_view(view, examples[view], calibration) for view in _OTHER_VIEW
        }

    logits = np.column_stack(
        [
            model(_build_feature_matrix(calibration, view))
            for view, model in views.items()
        ]
    )
    blend = fit_logistic(logits, calibration["label"].to_numpy(), ridge=4.0, prior=0.5)
    pseudo_label_counts = {
        view: len(table) - len(seed_set) for view, table in examples.items()
    }
    return QualityModel(categories, sizes, views, blend, pseudo_label_counts)


def _score_rows(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Return each input row as a `row` struct, with its scores in a `quality` struct."""
    features_df = _build_feature_views(
        docs_df, model.categories, model.sizes, struct("*").alias("row")
    )
    logits = {
        f"{view}_score": _log_odds(view_model, view)
        for view, view_model in model.views.items()
    }
    weighted = (
        weight * logit
        for weight, logit in zip(model.blend.weights.tolist(), logits.values())
    )
    logits = {"score": sum(weighted, lit(model.blend.bias)), **logits}
    probs = ((1 / (1 + exp(-logit))).alias(name) for name, logit in logits.items())
    return features_df.select("row", struct(*probs).alias("quality"))


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality` struct with `score`, `text_score` and `metadata_score`.

    Each score is the probability that the document is high quality. Null text is treated as empty,
    and null metadata as a regular value. All rows and columns are preserved, including duplicate
    rows; an existing `quality` column is replaced.
    """
    return _score_rows(docs_df.drop("quality"), model).select("row.*", "quality")


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs_df` that score at least `threshold`."""
    return (
        _score_rows(docs_df, model)
        .filter(col("quality.score") >= threshold)
        .select("row.*")
    )
