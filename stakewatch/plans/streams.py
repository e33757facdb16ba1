"""Streaming queries that process all available files in the data directory, then stop.

When rerun with the same ``output_dir``, each query resumes and processes only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakewatch.plans.anomalies import AMOUNT_STATS_SQL
from stakewatch.plans.behaviour import (
    BURSTS_OF_ROWS_SQL,
    JUDGED_ROWS_SQL,
    SESSIONS_OF_ROWS_SQL,
)
from stakewatch.plans.quality import UNKNOWN_USER_SQL
from stakewatch.sources.inputs import read_accounts, read_transactions, stream_input
from stakewatch.sources.scratch import output_path
from stakewatch.streaming import (
    behaviour,
    cluster_refresh,
    ingest,
    resets,
    scoring,
    totals,
)

# Reusable subquery: the deduplicated transaction feed.
DELIVERED_SQL = "(SELECT DISTINCT * FROM transaction_feed)"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "transaction_feed")


def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the stream exactly once, quarantining rows whose user has no matching account."""
    path = f"{output_path(spark, output_dir)}/stream_ingest_transactions"
    get_accounts = partial(read_accounts, spark, data_dir)
    return ingest.ingest_transactions(
        _feed(spark, data_dir), get_accounts, path
    ).catch_up()


STREAM_INGEST_TRANSACTIONS_SQL = f"""
SELECT *, CASE WHEN {UNKNOWN_USER_SQL} THEN 'quarantine' ELSE 'stored' END AS destination
FROM {DELIVERED_SQL}
"""


def stream_zscore_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on streamed amounts more than three standard deviations from the historical mean."""
    path = f"{output_path(spark, output_dir)}/stream_zscore_alerts"
    history = read_transactions(spark, data_dir)
    return scoring.zscore_alerts(_feed(spark, data_dir), history, path).catch_up()


STREAM_ZSCORE_ALERTS_SQL = f"""
SELECT id, user_id, amount, transaction_date, abs(amount - mean) / nullif(std, 0) AS z_score
FROM {DELIVERED_SQL}, ({AMOUNT_STATS_SQL})
WHERE z_score > 3
"""


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of spikes in the stream, correcting it for late-arriving rows."""
    path = f"{output_path(spark, output_dir)}/stream_spike_alerts"
    return behaviour.spike_alerts(_feed(spark, data_dir), path).catch_up()


STREAM_SPIKE_ALERTS_SQL = f"""
SELECT id, user_id, amount, avg_last_3, transaction_date
FROM ({JUDGED_ROWS_SQL.format(rows=DELIVERED_SQL)})
WHERE is_spike
"""


def stream_velocity_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of five-minute bursts, correcting it for late-arriving rows."""
    path = f"{output_path(spark, output_dir)}/stream_velocity_bursts"
    return behaviour.burst_alerts(_feed(spark, data_dir), path).catch_up()


STREAM_VELOCITY_BURSTS_SQL = BURSTS_OF_ROWS_SQL.format(rows=DELIVERED_SQL)


def stream_user_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count, mean and standard deviation per user."""
    path = f"{output_path(spark, output_dir)}/stream_user_volatility"
    return totals.user_volatility(_feed(spark, data_dir), path).catch_up()


STREAM_USER_VOLATILITY_SQL = f"""
SELECT user_id, count(*) AS row_count, avg(amount) AS avg_amount, stddev_samp(amount) AS std
FROM {DELIVERED_SQL}
GROUP BY user_id
"""


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts and tax totals by event time, including late-arriving rows."""
    path = f"{output_path(spark, output_dir)}/stream_hourly_totals"
    return totals.hourly_totals(_feed(spark, data_dir), path).catch_up()


STREAM_HOURLY_TOTALS_SQL = f"""
SELECT date_trunc('hour', transaction_date) AS hour_start, count(*) AS row_count,
       count(*) FILTER (amount > 4000) AS high_value_count,
       count(*) FILTER (committed_at > transaction_date + INTERVAL 1 HOUR) AS late_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       CAST(sum(amount * 0.19) AS DECIMAL(23, 4)) AS total_tax
FROM {DELIVERED_SQL}
GROUP BY hour_start
"""


def stream_tilt_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the stream and report sessions with a stake above five times the opening stake."""
    path = f"{output_path(spark, output_dir)}/stream_tilt_sessions"
    return behaviour.tilt_sessions(_feed(spark, data_dir), path).catch_up()


STREAM_TILT_SESSIONS_SQL = f"""
SELECT user_id, session_start, session_end, row_count, first_amount, max_amount, total_amount
FROM ({SESSIONS_OF_ROWS_SQL.format(rows=f"(FROM {DELIVERED_SQL} WHERE amount > 0)")})
WHERE max_amount > 5 * first_amount
"""


def stream_high_value_after_reset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on amounts above 4000 within an hour after a password reset on the same account."""
    return resets.high_value_after_reset(
        _feed(spark, data_dir),
        stream_input(spark, data_dir, "password_resets"),
        partial(read_accounts, spark, data_dir),
        f"{output_path(spark, output_dir)}/stream_high_value_after_reset",
    ).catch_up()


STREAM_HIGH_VALUE_AFTER_RESET_SQL = """
SELECT DISTINCT t.id, reset_id, user_id, amount, transaction_date, requested_at
FROM transaction_feed t
JOIN user_accounts a ON a.id = t.user_id
JOIN password_resets r ON r.username = a.username
WHERE amount > 4000
  AND requested_at BETWEEN transaction_date - INTERVAL 1 HOUR AND transaction_date
"""


def stream_tier_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign amount tiers to streamed transactions using a model fitted on historical data."""
    path = f"{output_path(spark, output_dir)}/stream_tier_scoring"
    history = read_transactions(spark, data_dir)
    return scoring.tier_scoring(_feed(spark, data_dir), history, path).catch_up()


def stream_cluster_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the three amount clusters from the stream, weighting recent rows more heavily."""
    path = f"{output_path(spark, output_dir)}/stream_cluster_refresh"
    history = read_transactions(spark, data_dir)
    return cluster_refresh.refresh_clusters(
        _feed(spark, data_dir), history, path
    ).catch_up()
