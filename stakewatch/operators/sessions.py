"""Sessionization of each user's transactions by inactivity gap.

A user's rows in one gap-sized time bucket always belong to the same session, so they are
pre-aggregated before any shuffle. With the default gap, this leaves at most 48 partial sessions per
user per day, regardless of activity, and the window runs only over those. A completed session can
also be treated as a partial session, which lets late-arriving rows extend or merge stored sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
)

from stakewatch.functions.clock import time_bucket
from stakewatch.functions.columns import all_not_null
from stakewatch.functions.money import Number, decimal_literal
from stakewatch.rules import SESSION_GAP, SPIKE_FACTOR
from stakewatch.schemas import MONEY_TOTAL


def build_partial_sessions(
    transactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate transactions by user and time bucket, excluding rows with a null user or date."""
    return (
        transactions.filter(all_not_null("user_id", "transaction_date"))
        .groupBy("user_id", time_bucket("transaction_date", gap).alias("stretch"))
        .agg(
            F.min("transaction_date").alias("session_start"),
            F.max("transaction_date").alias("session_end"),
            count("*").alias("row_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            count_if("is_fraud").alias("fraud_count"),
            min_by("amount", struct("transaction_date", "id")).alias("first_amount"),
            min_by("id", struct("transaction_date", "id")).alias("first_id"),
        )
        .drop("stretch")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("user_id").orderBy("session_start", "first_id")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(col("session_start") > max_prev_end + lit(gap), lit(True))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        partial_sessions.withColumn("opens", is_new_session)
        .withColumn("session", count_if("opens").over(running_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
            F.max("max_amount").alias("max_amount"),
            F.sum("fraud_count").alias("fraud_count"),
            max_by("first_amount", "opens").alias("first_amount"),
            max_by("first_id", "opens").alias("first_id"),
        )
        .drop("session")
    )


def sessionize(transactions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per session with its time range, amount metrics and labelled fraud count."""
    partial_sessions = build_partial_sessions(transactions, gap)
    # A user's partial sessions from one table never share a start time, so the expensive first-row
    # columns can be replaced with constants.
    simplified = partial_sessions.withColumns(
        {"first_amount": lit(0), "first_id": lit(0)}
    )
    return merge_partial_sessions(simplified, gap).drop("first_amount", "first_id")


def is_tilt(factor: Number = SPIKE_FACTOR) -> Column:
    """Return whether a session's maximum amount is strictly above ``factor`` times its first."""
    return col("max_amount") > col("first_amount") * decimal_literal(factor)
