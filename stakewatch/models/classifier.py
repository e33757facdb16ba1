"""Train, persist and evaluate a fraud classifier on labelled transactions."""

import uuid
import warnings
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    rint,
    stack,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.literals import literal_dataframe
from stakewatch.functions.money import to_cents
from stakewatch.models.behaviour import LEVELS
from stakewatch.operators.histogram import add_cumulative_sums
from stakewatch.partitioning.joins import skew_safe_join
from stakewatch.schemas import TEXT, schema
from stakewatch.sources.scratch import cached, materialize
from stakewatch.sources.table import Table

# This table points to the current model's directory, so saving a model never overwrites files.
_CURRENT_MODEL_SCHEMA = schema(fraud_share=DoubleType(), regression=TEXT)

_HASHED_FEATURES = 2**13
_CELLS_PER_TASK = 200_000


def _with_features(levels_df: DataFrame) -> DataFrame:
    """Hash the levels and their pairwise feature crosses so a linear model can fit interactions."""
    crosses = {f"{a}_{b}": col(a) * 1000 + col(b) for a, b in combinations(LEVELS, 2)}
    columns = [*LEVELS, *crosses]
    hasher = FeatureHasher(
        inputCols=columns, categoricalCols=columns, outputCol="features"
    )
    return hasher.setNumFeatures(_HASHED_FEATURES).transform(
        levels_df.withColumns(crosses)
    )


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression on behaviour levels, or a constant if training data lacks a class."""

    fraud_share: float
    regression: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        levels_df: DataFrame,
        weight: Column | int = 1,
        tolerance: float = 0.003,
        max_iterations: int = 500,
    ) -> "FraudModel":
        """Train on the labelled rows from ``add_behaviour_levels``, weighted by ``weight``.

        The input is scanned once. The optimiser iterates on the counts per combination of levels
        until the gradient vanishes or twenty steps reduce the loss by less than ``tolerance`` times
        the initial loss. Warns if ``max_iterations`` is reached first.
        """
        labelled_df = levels_df.filter(all_not_null("is_fraud"))
        label = col("is_fraud").cast("double").alias("label")
        counts_df = labelled_df.groupBy(*LEVELS, label).agg(
            F.sum(lit(weight)).alias("count")
        )
        with cached(counts_df) as cached_df:
            fraud_count = F.sum(when(col("label") == 1, col("count")))
            n_groups, total, fraud_count = cached_df.agg(
                count("*"), F.sum("count"), fraud_count
            ).first()
            if fraud_count in (None, total):
                return cls(float(bool(fraud_count)), None)
            estimator = LogisticRegression(
                weightCol="count",
                regParam=2 / total,
                standardization=False,
                tol=tolerance,
                maxIter=max_iterations,
            )
            training_df = _with_features(cached_df).repartition(
                n_groups // _CELLS_PER_TASK + 1
            )
            regression = estimator.fit(training_df)
        if regression.summary.totalIterations >= max_iterations:
            warnings.warn(
                f"The fraud model did not settle in {max_iterations} iterations."
            )
        return cls(fraud_count / total, regression)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model under ``path`` and mark it as the current version."""
        model_dir = None
        if self.regression is not None:
            model_dir = f"regression-{uuid.uuid4().hex}"
            self.regression.save(f"{path}/{model_dir}")
        metadata_df = literal_dataframe(
            spark, [(self.fraud_share, model_dir)], _CURRENT_MODEL_SCHEMA
        )
        Table(spark, f"{path}/current", _CURRENT_MODEL_SCHEMA).replace(metadata_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        metadata = Table(spark, f"{path}/current", _CURRENT_MODEL_SCHEMA).read().first()
        if metadata is None:
            raise FileNotFoundError(f"No fraud model is saved at {path}")
        fraud_share, model_dir = metadata
        regression = (
            LogisticRegressionModel.load(f"{path}/{model_dir}") if model_dir else None
        )
        return cls(fraud_share, regression)

    def score(self, levels_df: DataFrame) -> DataFrame:
        """Add ``fraud_score`` (0 to 1) and ``predicted_fraud`` (true for scores above 0.5)."""
        if self.regression is None:
            scored_df = levels_df.withColumn("fraud_score", lit(self.fraud_share))
        else:
            score = vector_to_array("probability")[1].alias("fraud_score")
            predictions_df = self.regression.transform(
                _with_features(levels_df.select(*LEVELS).distinct())
            )
            scored_df = skew_safe_join(
                levels_df, materialize(predictions_df.select(*LEVELS, score)), LEVELS
            )
        return scored_df.withColumn("predicted_fraud", col("fraud_score") > 0.5)


def evaluate_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Compute ROC AUC on the labelled rows for both the ``model`` and ``amount`` rankings.

    Scores that agree to nine decimal places are ties. The AUC is null if either class is missing.
    """
    rankings = stack(
        lit(2),
        lit("model"),
        rint(col("fraud_score") * 1e9).cast("long"),
        lit("amount"),
        coalesce(to_cents(), lit(0)),
    )
    is_fraud = col("is_fraud")
    positives = col("frauds")
    negatives = col("honest")
    histogram = (
        scored_df.filter(is_fraud.isNotNull())
        .select(is_fraud, rankings.alias("ranking", "cents"))
        .groupBy("ranking", "cents")
        .agg(count_if(is_fraud).alias("frauds"), count_if(~is_fraud).alias("honest"))
    )
    concordant_pairs = positives * (col("honest_up_to") - negatives / 2)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        add_cumulative_sums(histogram, {"honest_up_to": negatives}, ["ranking"])
        .groupBy("ranking")
        .agg(
            F.sum(positives).alias("fraud_count"),
            F.sum(negatives).alias("honest_count"),
            try_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
        )
    )
