"""Score document quality from a small labelled set using co-training (Blum and Mitchell, 1998).

One logistic classifier is trained on document text and another on page metadata. In each round,
both score every unlabelled document, and each one's high-confidence predictions become
pseudo-labels for the other. A separate labelled split is then used to calibrate and blend the two.

The texts are read once, and all later passes use the materialized feature vectors. Only model
fitting runs on the driver, on samples whose size is capped by ``TrainingConfig``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, exp, isnull, struct, when

from stakewatch.functions.draws import random_uniform
from stakewatch.llm.views import VIEW_DIMENSIONS, as_matrix, extract_features
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.scratch import cached, materialize

register_pickle_by_value(__name__)

TRAIN = "train"
CALIBRATE = "calibrate"
HOLD_OUT = "hold_out"

_L2_PENALTIES = {"text": 0.01, "page": 0.2}
_CALIBRATION_L2_PENALTY = 1.0

# A fit has converged when a step reduces the total loss by less than this.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training hyperparameters, split fractions and sample size limits.

    Each fit uses at most ``max_labelled`` labelled and ``max_pseudo_labelled`` pseudo-labelled
    rows, sampled by hash. The total weight of the pseudo-labels is capped at ``pseudo_weight``
    times that of the true labels.
    """

    exchanges: int = 3
    confidence: float = 0.9
    pseudo_weight: float = 0.5
    max_labelled: int = 10_000
    max_pseudo_labelled: int = 10_000
    calibration_share: float = 0.2
    hold_out_share: float = 0.1
    seed: int = 0


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    weights: np.ndarray | float = 1.0,
    prior: float = 0.0,
) -> LinearModel:
    """Fit a logistic regression with damped Newton steps, which converge on any input, even empty.

    The L2 penalty ``ridge`` shrinks each coefficient towards ``prior`` and the bias towards zero.
    """
    design = np.column_stack([features, np.ones(len(features))])
    prior_mean = np.r_[np.full(design.shape[1] - 1, prior), 0.0]

    def compute_loss(params: np.ndarray) -> float:
        logits = design @ params
        log_loss = weights * (np.logaddexp(0, logits) - targets * logits)
        return log_loss.sum() + ridge * np.sum((params - prior_mean) ** 2) / 2

    params, improvement = prior_mean, math.inf
    while improvement > _TOLERANCE:
        probs = np.exp(-np.logaddexp(0, -(design @ params)))
        gradient = design.T @ (weights * (probs - targets)) + ridge * (
            params - prior_mean
        )
        scaled = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(params)), gradient
        )
        while (improvement := compute_loss(params) - compute_loss(params - step)) < 0:
            step /= 2
        params = params - step
    return LinearModel(params[:-1], float(params[-1]))


def _log_odds(view: str, classifier: LinearModel) -> Column:
    @arrow_udf("double")
    def predict_log_odds(vectors: pa.Array) -> pa.Array:
        return pa.array(classifier.log_odds(as_matrix(vectors, view)))

    return predict_log_odds(view)


class QualityModel(NamedTuple):
    """A calibrated classifier per view and the model that blends them.

    ``pseudo_labels`` holds each view's number of high-confidence predictions in each round.
    """

    views: dict[str, LinearModel]
    blend: LinearModel
    pseudo_labels: list[dict[str, int]]

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add text_score, page_score and score, each the probability a document is high quality."""
        logits = {
            f"{view}_score": _log_odds(view, model)
            for view, model in self.views.items()
        }
        weighted_logits = (
            col(name) * float(weight)
            for name, weight in zip(logits, self.blend.weights)
        )
        scored_df = features_df.withColumns(logits).withColumn(
            "score", sum(weighted_logits, self.blend.bias)
        )
        return scored_df.withColumns(
            {n: 1 / (1 + exp(-col(n))) for n in (*logits, "score")}
        )


def with_labels(
    features_df: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Add label and split columns, both null for unlabelled rows.

    Splits are assigned by text hash, so duplicates of a held-out document can't leak into training.
    """
    is_positive = col("quality") > 0
    consensus_label = when(F.min(is_positive) == F.max(is_positive), F.min(is_positive))
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(consensus_label.alias("label"))
    )
    split_key = random_uniform(training.seed, "text_hash")
    split = (
        when(isnull("label"), None)
        .when(split_key < training.hold_out_share, HOLD_OUT)
        .when(
            split_key < training.hold_out_share + training.calibration_share, CALIBRATE
        )
        .otherwise(TRAIN)
    )
    return features_df.join(doc_labels, "doc_id", "left").withColumn("split", split)


def _sampling_key(seed: int) -> Column:
    return random_uniform(seed, struct("doc_id", "text_hash"))


def _sample(
    df: DataFrame, fraction: Column | float, max_rows: int, seed: int
) -> pa.Table:
    """Sample a ``fraction`` of the rows by hash, up to ``max_rows``, in deterministic order."""
    sampled_df = df.filter(_sampling_key(seed) < fraction)
    return sampled_df.orderBy(_sampling_key(seed) / fraction).limit(max_rows).toArrow()


def _sample_labelled(
    labelled_df: DataFrame, split: str, training: TrainingConfig
) -> pa.Table:
    split_df = labelled_df.filter(col("split") == split)
    max_rows = training.max_labelled
    return _sample(
        split_df, max_rows / max(split_df.count(), 1), max_rows, training.seed
    )


def _get_targets(sample: pa.Table) -> np.ndarray:
    return sample["label"].to_numpy().astype(float)


def _fit_view(
    view: str, labelled: pa.Table, pseudo_labelled: pa.Table, training: TrainingConfig
) -> LinearModel:
    features = np.concatenate(
        [as_matrix(sample[view], view) for sample in (labelled, pseudo_labelled)]
    )
    pseudo_row_weight = min(
        1.0, training.pseudo_weight * len(labelled) / max(len(pseudo_labelled), 1)
    )
    weights = np.repeat([1.0, pseudo_row_weight], [len(labelled), len(pseudo_labelled)])
    return fit_logistic(
        features,
        np.r_[_get_targets(labelled), _get_targets(pseudo_labelled)],
        _L2_PENALTIES[view],
        weights,
    )


def _exchange_pseudo_labels(
    unlabelled_df: DataFrame,
    models: dict[str, LinearModel],
    labelled: pa.Table,
    training: TrainingConfig,
    seed: int,
) -> tuple[dict[str, LinearModel], dict[str, int]]:
    """Refit each view on the other's confident predictions. Also return their count per view.

    A pseudo-label is dropped if the student is more confident of the opposite class, as the two
    views would otherwise just swap predictions. Pseudo-labels are sampled to match the class
    balance of the true labels, so that the easier class doesn't dominate over successive rounds.
    """
    margin = math.log(training.confidence / (1 - training.confidence))
    positive_rate = (_get_targets(labelled).sum() + 1) / (len(labelled) + 2)
    max_rows = training.max_pseudo_labelled
    logits = {
        f"{view}_odds": _log_odds(view, classifier)
        for view, classifier in models.items()
    }
    refitted_models, confident_counts = {}, {}
    with cached(unlabelled_df.withColumns(logits)) as scored_df:
        for student, teacher in zip(VIEW_DIMENSIONS, reversed(VIEW_DIMENSIONS)):
            teacher_logit = col(f"{teacher}_odds")
            agrees_with_ensemble = (
                teacher_logit * (teacher_logit + col(f"{student}_odds")) > 0
            )
            confident_df = scored_df.filter(
                (F.abs(teacher_logit) >= margin) & agrees_with_ensemble
            ).select("doc_id", "text_hash", student, (teacher_logit > 0).alias("label"))
            num_positive, num_negative = confident_df.agg(
                count_if("label"), count_if(~col("label"))
            ).first()
            fraction = when(
                col("label"), max_rows * positive_rate / max(num_positive, 1)
            )
            fraction = fraction.otherwise(
                max_rows * (1 - positive_rate) / max(num_negative, 1)
            )
            refitted_models[student] = _fit_view(
                student,
                labelled,
                _sample(confident_df, fraction, max_rows, seed),
                training,
            )
            confident_counts[teacher] = num_positive + num_negative
    return refitted_models, confident_counts


def _calibrate(
    models: dict[str, LinearModel], sample: pa.Table
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Platt-scale each view, then fit a blend, which stays near a plain average with few labels."""
    targets = _get_targets(sample)
    calibrated_models = {}
    logits = []
    for view, model in models.items():
        features = as_matrix(sample[view], view)
        (slope,), intercept = fit_logistic(
            model.log_odds(features), targets, _CALIBRATION_L2_PENALTY, prior=1
        )
        calibrated_models[view] = LinearModel(
            model.weights * slope, model.bias * slope + intercept
        )
        logits.append(calibrated_models[view].log_odds(features))
    blend = fit_logistic(
        np.column_stack(logits), targets, _CALIBRATION_L2_PENALTY, prior=1 / len(models)
    )
    return calibrated_models, blend


def co_train(
    labelled_df: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model on the materialized output of :func:`with_labels`."""
    train_sample = _sample_labelled(labelled_df, TRAIN, training)
    models = {
        view: _fit_view(view, train_sample, train_sample.slice(0, 0), training)
        for view in VIEW_DIMENSIONS
    }
    unlabelled_df = labelled_df.filter(isnull("label"))
    history = []
    for round_num in range(1, training.exchanges + 1):
        models, confident_counts = _exchange_pseudo_labels(
            unlabelled_df, models, train_sample, training, training.seed + round_num
        )
        history.append(confident_counts)
    models, blend = _calibrate(
        models, _sample_labelled(labelled_df, CALIBRATE, training)
    )
    return QualityModel(models, blend, history)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    training: TrainingConfig = TrainingConfig(),
    min_score: float = 0.5,
) -> DataFrame:
    """Score each row of (doc_id, text, *metadata) after training on ``labels`` (doc_id, quality).

    Returns doc_id, score, kept, text_score, page_score, label and split. Rows in the ``hold_out``
    split are excluded from training, so they can be used to evaluate accuracy.

    Null text is treated as empty and a null category as its own category. Rows with null ids, null
    labels or conflicting labels stay unlabelled, and duplicate rows are all scored. Without any
    labels, every score is 0.5.
    """
    labelled_df = materialize(
        with_labels(extract_features(documents, metadata), labels, training)
    )
    meets_threshold = (col("score") >= min_score).alias("kept")
    scored_df = co_train(labelled_df, training).score(labelled_df)
    return scored_df.select(
        "doc_id", "score", meets_threshold, "text_score", "page_score", "label", "split"
    )
