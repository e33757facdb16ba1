"""Running totals per user and per hour. Both use partial aggregation before the shuffle."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from stakewatch.functions.clock import hour_start
from stakewatch.functions.moments import mean_from_sums, moment_sums, std_from_sums
from stakewatch.functions.money import is_above, compute_tax
from stakewatch.rules import HIGH_VALUE
from stakewatch.streaming.runner import StreamJob, deduplicate_stream, build_upsert_job


def user_volatility(feed: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains ``user_volatility``: count, mean and sample stddev per user."""
    user_stats_df = (
        deduplicate_stream(feed.select("id", "user_id", "amount"))
        .groupBy("user_id")
        .agg(count("*").alias("row_count"), *moment_sums())
        .withColumns({"avg_amount": mean_from_sums(), "std": std_from_sums()})
        .select("user_id", "row_count", "avg_amount", "std")
    )
    return build_upsert_job(user_stats_df, path, "user_volatility", "user_id")


def hourly_totals(
    feed: DataFrame, path: str, late_threshold: timedelta = timedelta(hours=1)
) -> StreamJob:
    """Build a job that maintains ``hourly_totals`` by event time, however late rows arrive."""
    is_late = col("committed_at") > col("transaction_date") + lit(late_threshold)
    hourly_df = (
        deduplicate_stream(
            feed.select("id", "amount", "transaction_date", "committed_at")
        )
        .groupBy(hour_start().alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(is_above(HIGH_VALUE)).alias("high_value_count"),
            count_if(is_late).alias("late_count"),
            F.sum("amount").alias("total_amount"),
        )
        .withColumn("total_tax", compute_tax("total_amount"))
    )
    return build_upsert_job(hourly_df, path, "hourly_totals", "hour_start")
