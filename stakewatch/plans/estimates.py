"""Approximate queries that trade accuracy for a single inexpensive pass over the data."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators import sketches
from stakewatch.sources.inputs import read_transactions
from stakewatch.sources.scratch import output_path
from stakewatch.sources.table import publish


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts, per month and overall."""
    return sketches.approx_amount_quantiles(read_transactions(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active users, and the number who staked above 4000."""
    return sketches.approx_active_users(read_transactions(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter accounts by share of transactions, with estimated counts."""
    return sketches.approx_heavy_users(read_transactions(spark, data_dir))


def sampled_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write a sample (10% by default) and estimate the high-value count and mean tax from it."""
    sample_df = sketches.sample_transactions(
        read_transactions(spark, data_dir), fraction, seed
    )
    published_df = publish(
        sample_df, f"{output_path(spark, output_dir)}/transaction_sample"
    )
    return sketches.estimates_from_sample(published_df, fraction)
