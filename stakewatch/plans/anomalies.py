"""Anomaly detection queries for transaction amounts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stakewatch.operators import anomalies
from stakewatch.operators.baseline import Baseline
from stakewatch.sources.inputs import read_transactions
from stakewatch.sources.scratch import output_path
from stakewatch.sources.table import publish

logger = logging.getLogger(__name__)


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean and standard deviation of amounts, the baseline for z-scores."""
    return anomalies.amount_stats(read_transactions(spark, data_dir))


AMOUNT_STATS_SQL = """
SELECT count(*) AS row_count, count(amount) AS amount_count,
       avg(amount) AS mean, stddev_samp(amount) AS std
FROM user_transactions
"""


def transaction_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with its absolute z-score against the global baseline."""
    return anomalies.add_z_score(read_transactions(spark, data_dir))


TRANSACTION_ZSCORES_SQL = f"""
SELECT t.*, abs(amount - CAST(mean AS DECIMAL(14, 6))) / nullif(std, 0) AS z_score
FROM user_transactions t, ({AMOUNT_STATS_SQL})
"""


def zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions more than three standard deviations from the global mean."""
    return anomalies.zscore_anomalies(read_transactions(spark, data_dir))


ZSCORE_ANOMALIES_SQL = f"""
SELECT t.*, abs(amount - mean) / nullif(std, 0) AS z_score
FROM user_transactions t, ({AMOUNT_STATS_SQL})
WHERE z_score > 3
"""


def anomaly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly count as a single row, even when it is 0."""
    return anomalies.anomaly_count(read_transactions(spark, data_dir))


ANOMALY_COUNT_SQL = f"SELECT count(*) AS anomaly_count FROM ({ZSCORE_ANOMALIES_SQL})"


def zscore_anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 50 anomalies by z-score, with the total anomaly count.

    An empty report has no row to hold the count, so the count is also logged and published as the
    single-row table ``anomaly_count``.
    """
    transactions_df = read_transactions(spark, data_dir)
    baseline = Baseline.of(transactions_df)
    count_df = anomalies.anomaly_count(transactions_df, baseline=baseline)
    (count,) = publish(
        count_df, f"{output_path(spark, output_dir)}/anomaly_count"
    ).first()
    logger.info("Found %d anomalies", count)
    top_df = anomalies.top_anomalies(transactions_df, baseline=baseline)
    return top_df.withColumn("anomaly_count", lit(count).cast("long"))


ZSCORE_ANOMALY_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY z_score DESC, id) AS INTEGER) AS list_rank,
       id, amount, z_score, count(*) OVER () AS anomaly_count
FROM ({ZSCORE_ANOMALIES_SQL})
ORDER BY list_rank
LIMIT 50
"""


def user_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions more than three standard deviations from their user's mean."""
    transactions_df = read_transactions(spark, data_dir).select(
        "id", "user_id", "amount"
    )
    anomalies_df = anomalies.group_anomalies(transactions_df, "user_id")
    return anomalies_df.withColumnsRenamed(
        {"group_mean": "user_mean", "group_std": "user_std"}
    )


USER_ZSCORE_ANOMALIES_SQL = """
SELECT *, abs(amount - user_mean) / nullif(user_std, 0) AS z_score
FROM (
    SELECT id, user_id, amount,
           avg(amount) OVER own AS user_mean, stddev_samp(amount) OVER own AS user_std
    FROM user_transactions
    WINDOW own AS (PARTITION BY user_id)
)
WHERE z_score > 3
"""


def point_in_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that were anomalous at insertion time, without look-ahead."""
    return anomalies.point_in_time_anomalies(read_transactions(spark, data_dir))


POINT_IN_TIME_ANOMALIES_SQL = """
SELECT *, abs(amount - mean_so_far) / nullif(std_so_far, 0) AS z_score
FROM (
    SELECT id, amount,
           avg(amount) OVER so_far AS mean_so_far, stddev_samp(amount) OVER so_far AS std_so_far
    FROM user_transactions
    WINDOW so_far AS (ORDER BY id ROWS UNBOUNDED PRECEDING)
)
WHERE z_score > 3
"""


def masked_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in up to five passes, each excluding the rows flagged by earlier passes."""
    return anomalies.masked_anomalies(read_transactions(spark, data_dir))


MASKED_ANOMALIES_SQL = """
WITH RECURSIVE passes AS (
    SELECT id, amount, 0 AS found_round, CAST(0 AS DOUBLE) AS z_score
    FROM user_transactions
    UNION ALL
    SELECT id, amount, found_round + 1,
           abs(amount - avg(amount) OVER ()) / nullif(stddev_samp(amount) OVER (), 0)
    FROM passes
    WHERE z_score <= 3 AND found_round < 5
)
SELECT * FROM passes WHERE z_score > 3
"""


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by median absolute deviation, so extreme outliers can't mask others."""
    return anomalies.robust_anomalies(read_transactions(spark, data_dir))


ROBUST_ANOMALIES_SQL = """
WITH centred AS (
    SELECT id, amount, median(CAST(amount AS DECIMAL(14, 4))) OVER () AS middle
    FROM user_transactions
), spread AS (
    SELECT *, median(abs(amount - middle)) OVER () AS deviation FROM centred
)
SELECT id, amount, CAST(middle AS DOUBLE) AS median_amount, CAST(deviation AS DOUBLE) AS mad,
       abs(amount - middle) / (1.4826 * deviation) AS robust_score
FROM spread
WHERE deviation > 0 AND abs(amount - middle) > 3 * 1.4826 * deviation
"""
