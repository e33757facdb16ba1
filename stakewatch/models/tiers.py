"""Clustering of amounts into tiers: small, medium, and VIP or suspect."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, when
from pyspark.sql.types import DoubleType, IntegerType

from stakewatch.functions import moments
from stakewatch.functions.literals import literal_dataframe
from stakewatch.functions.money import Number
from stakewatch.models.kmeans import cluster_tiers
from stakewatch.models.lloyd import (
    amount_points,
    cluster_boundaries,
    fit_until_converged,
)
from stakewatch.operators.baseline import Baseline
from stakewatch.rules import CLUSTER_COUNT, CLUSTER_SEED, Z_THRESHOLD
from stakewatch.schemas import schema
from stakewatch.sources.table import Table

_SAVED_MODEL_SCHEMA = schema(prediction=IntegerType(), centre=DoubleType())


@dataclass(frozen=True)
class AmountModel:
    """A k-means model of amounts, stored as ascending cluster centres.

    Scoring needs only a few comparisons and supports both batch and streaming DataFrames.
    """

    centres: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        transactions: DataFrame,
        k: int = CLUSTER_COUNT,
        seed: int = CLUSTER_SEED,
        weight: Column | None = None,
    ) -> "AmountModel":
        """Fit k-means to the unscaled non-null amounts. If none exist, the model has no centres."""
        fits = fit_until_converged(
            amount_points(transactions, weight=weight), [k], seed
        )
        return cls(
            tuple(cluster.centre for clusters in fits.values() for cluster in clusters)
        )

    def require_centres(self) -> "AmountModel":
        """Return this model, or raise ``ValueError`` if it has no centres."""
        if not self.centres:
            raise ValueError(
                "There is nothing to cluster: no transaction has an amount."
            )
        return self

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, replacing the current one."""
        centres = enumerate(self.require_centres().centres)
        Table(spark, path, _SAVED_MODEL_SCHEMA).replace(
            literal_dataframe(spark, centres, _SAVED_MODEL_SCHEMA)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return Table(spark, path, _SAVED_MODEL_SCHEMA).exists()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AmountModel":
        saved_rows = sorted(Table(spark, path, _SAVED_MODEL_SCHEMA).read().collect())
        if not saved_rows:
            raise FileNotFoundError(f"No amount model is saved at {path}")
        return cls(tuple(row.centre for row in saved_rows))

    @property
    def centres_column(self) -> Column:
        return lit(list(self.centres)).cast("array<double>").alias("centres")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``centre`` and ``tier`` columns, dropping rows with a null amount.

        An amount halfway between two centres is assigned to the lower one.
        """
        amount = col("amount")
        exceeded = (
            (amount.cast("double") > boundary).cast("int")
            for boundary in cluster_boundaries(self.centres)
        )
        predictions = df.filter(amount.isNotNull()).withColumn(
            "prediction", sum(exceeded, lit(0))
        )
        centre = get(self.centres_column, "prediction")
        return cluster_tiers(predictions.withColumn("centre", centre))


def cluster_costs(transactions: DataFrame, model: AmountModel) -> DataFrame:
    """Return each cluster's row count and sum of squared distances to its centre."""
    residual = col("amount").cast("double") - col("centre")
    return (
        model.assign(transactions)
        .groupBy("prediction", "centre")
        .agg(count("*").alias("row_count"), F.sum(residual * residual).alias("cost"))
    )


def user_tier_mix(transactions: DataFrame, model: AmountModel) -> DataFrame:
    """Count each user's amounts per tier.

    This distinguishes high rollers from players with only a few suspect stakes.
    """
    count_cols = ("small_count", "medium_count", "vip_count")
    return (
        model.assign(transactions)
        .groupBy("user_id")
        .agg(
            count("*").alias("amount_count"),
            *(
                count_if(col("prediction") == i).alias(name)
                for i, name in enumerate(count_cols)
            ),
        )
        .withColumn("vip_share", col("vip_count") / col("amount_count"))
    )


def cluster_outliers(
    transactions: DataFrame, model: AmountModel, threshold: Number = Z_THRESHOLD
) -> DataFrame:
    """Return the rows that are anomalies within their tier, with their per-tier ``z_score``."""
    predictions = model.assign(transactions)
    is_outlier = lit(False)
    score = lit(None).cast("double")
    for cluster_id, *sums in (
        predictions.groupBy("prediction").agg(*moments.moment_sums()).collect()
    ):
        baseline = Baseline.from_sums(*sums)
        in_tier = col("prediction") == cluster_id
        is_outlier |= in_tier & baseline.is_anomaly(threshold)
        score = when(in_tier, baseline.z_score()).otherwise(score)
    return predictions.filter(is_outlier).withColumn("z_score", score)
