"""User segmentation by betting behaviour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    stddev_samp,
    struct,
)

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.moments import amount_mean
from stakewatch.functions.money import is_above
from stakewatch.models.kmeans import assemble_features, fit_clusters, renumber_clusters
from stakewatch.rules import CLUSTER_COUNT, CLUSTER_SEED, HIGH_VALUE
from stakewatch.sources.scratch import materialize

FEATURES = ("activity", "stake_level", "high_value_share")

# The fit converges when no centre moves by more than this many standard deviations.
_TOLERANCE = 2e-3


def user_features(transactions: DataFrame) -> DataFrame:
    """Compute each user's log row count, log mean absolute amount and high-value share."""
    return (
        transactions.filter(all_not_null("user_id", "amount"))
        .groupBy("user_id")
        .agg(
            log1p(count("*")).alias("activity"),
            log1p(amount_mean(F.abs("amount"))).alias("stake_level"),
            (count_if(is_above(HIGH_VALUE)) / count("*")).alias("high_value_share"),
        )
    )


def _standardise_features(users: DataFrame) -> dict[str, Column] | None:
    """Return a z-score expression per feature (0 if constant), or None if there are no users."""
    feature_stats = users.agg(
        *(struct(avg(c), stddev_samp(c), F.min(c) < F.max(c)) for c in FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return None
    return {
        f"standard_{name}": (col(name) - mean) / std if has_variance else lit(0.0)
        for name, (mean, std, has_variance) in zip(FEATURES, feature_stats)
    }


def user_segments(
    transactions: DataFrame, k: int = CLUSTER_COUNT, seed: int = CLUSTER_SEED
) -> DataFrame:
    """Return each user's features and k-means ``segment``, numbered by ascending stake level."""
    users = materialize(user_features(transactions))
    standardised = _standardise_features(users)
    if standardised is None:
        return users.withColumn("segment", lit(0))
    points = assemble_features(users.withColumns(standardised), list(standardised))
    predictions = fit_clusters(points, k, seed, tolerance=_TOLERANCE).transform(points)
    stake_levels = dict(
        predictions.groupBy("prediction").agg(avg("stake_level")).collect()
    )
    renumbered = renumber_clusters(
        predictions, sorted(stake_levels, key=stake_levels.get)
    )
    return renumbered.select(*users.columns, col("prediction").alias("segment"))
