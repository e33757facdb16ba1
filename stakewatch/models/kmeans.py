"""MLlib k-means on numeric columns, plus summary statistics and tier names for amount clusters."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, lit

from stakewatch.functions.moments import (
    amount_mean,
    amount_std,
    mean_from_sums,
    moment_sums,
    std_from_sums,
)
from stakewatch.rules import CLUSTER_COUNT, CLUSTER_SEED, TIER_NAMES


def assemble_features(df: DataFrame, columns: Sequence[str] = ("amount",)) -> DataFrame:
    """Assemble ``columns`` into an unscaled ``features`` vector, dropping rows with null inputs."""
    assembler = VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid="skip"
    )
    return assembler.transform(df)


def fit_clusters(
    features: DataFrame,
    k: int = CLUSTER_COUNT,
    seed: int = CLUSTER_SEED,
    weight: str | None = None,
    tolerance: float = 1e-4,
    max_iterations: int = 500,
) -> KMeansModel:
    """Fit k-means until no centre moves more than ``tolerance``; raise after ``max_iterations``.

    ``weight`` names a row count column for pre-aggregated input. With fewer than k distinct points,
    the model has one cluster per distinct point.
    """
    if features.isEmpty():
        raise ValueError("There is nothing to cluster: no row has all its features.")
    # Using more than the default two init steps finds k centres even with an extreme outlier. Only
    # the row solver handles fewer than k distinct points.
    estimator = KMeans(
        k=k,
        seed=seed,
        maxIter=max_iterations + 1,
        tol=tolerance,
        initSteps=k + 1,
        solver="row",
    )
    model = (estimator.setWeightCol(weight) if weight else estimator).fit(features)
    if model.summary.numIter > max_iterations:
        raise RuntimeError(f"K-means did not settle in {max_iterations} iterations.")
    return model


def renumber_clusters(clustered_df: DataFrame, order: Sequence[int]) -> DataFrame:
    """Replace each ``prediction`` with its zero-based index in ``order``."""
    position = array_position(lit(list(order)), col("prediction"))
    return clustered_df.withColumn("prediction", (position - 1).cast("int"))


def assign_clusters(features: DataFrame, model: KMeansModel) -> DataFrame:
    """Add ``prediction``, numbering clusters by ascending centre instead of MLlib's order."""
    centres = model.clusterCenters()
    sorted_ids = sorted(range(len(centres)), key=lambda i: tuple(centres[i]))
    return renumber_clusters(model.transform(features), sorted_ids)


def cluster_summary(clustered_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the count, mean, sample standard deviation and range of each cluster's amounts.

    Results are sorted by ascending mean. ``weight`` names a row count column for pre-aggregated
    input.
    """
    grouped = clustered_df.groupBy("prediction")
    min_max_aggs = [
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    ]
    if weight:
        stats_df = grouped.agg(*moment_sums(weight=weight), *min_max_aggs).select(
            "prediction",
            "amount_count",
            mean_from_sums(),
            std_from_sums(),
            "min_amount",
            "max_amount",
        )
    else:
        stats_df = grouped.agg(count("*"), amount_mean(), amount_std(), *min_max_aggs)
    columns = (
        "prediction",
        "row_count",
        "avg_amount",
        "std_dev",
        "min_amount",
        "max_amount",
    )
    return stats_df.toDF(*columns).orderBy("avg_amount")


def cluster_tiers(
    clustered_df: DataFrame, tier_names: Sequence[str] = TIER_NAMES
) -> DataFrame:
    """Add a ``tier`` column by mapping each ``prediction`` to its tier name."""
    return clustered_df.withColumn("tier", get(lit(list(tier_names)), "prediction"))
