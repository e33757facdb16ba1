"""Queries that combine and evaluate the z-score, spike and amount-rule detectors."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators import detectors
from stakewatch.plans.anomalies import ZSCORE_ANOMALIES_SQL
from stakewatch.plans.behaviour import JUDGED_TRANSACTIONS_SQL
from stakewatch.sources.inputs import read_accounts, read_transactions
from stakewatch.sources.scratch import output_path
from stakewatch.sources.table import publish

FLAGGED_TRANSACTIONS_SQL = f"""
SELECT *, id IN (SELECT id FROM ({ZSCORE_ANOMALIES_SQL})) AS is_anomaly,
       coalesce(amount > 4500, false) AS over_limit
FROM ({JUDGED_TRANSACTIONS_SQL})
"""


def alert_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranked review queue of all transactions flagged by any detector."""
    transactions_df = read_transactions(spark, data_dir)
    queue_df = detectors.alert_queue(transactions_df, read_accounts(spark, data_dir))
    return publish(queue_df, f"{output_path(spark, output_dir)}/alert_queue")


ALERT_QUEUE_SQL = f"""
SELECT t.id, user_id, username, amount, transaction_date, is_anomaly, is_spike, over_limit,
       row_number() OVER (
           ORDER BY is_anomaly::INT + is_spike::INT + over_limit::INT DESC, amount DESC, t.id
       ) AS list_rank
FROM ({FLAGGED_TRANSACTIONS_SQL}) t
LEFT JOIN user_accounts a ON a.id = t.user_id
WHERE is_anomaly OR is_spike OR over_limit
"""


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile per account with its volume, volatility and alert counts by detector."""
    transactions_df = read_transactions(spark, data_dir)
    return detectors.account_risk_profile(
        transactions_df, read_accounts(spark, data_dir)
    )


ACCOUNT_RISK_PROFILE_SQL = f"""
SELECT a.id AS user_id, username, role, count(t.id) AS row_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount, max(amount) AS max_amount,
       stddev_samp(amount) AS std, max(transaction_date) AS last_seen,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (amount > 4000) AS high_value_count,
       count(*) FILTER (is_anomaly) AS anomaly_count, count(*) FILTER (is_spike) AS spike_count
FROM user_accounts a
LEFT JOIN ({FLAGGED_TRANSACTIONS_SQL}) t ON t.user_id = a.id
GROUP BY a.id, username, role
"""


def daily_fraud_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily volume, labelled fraud and alert counts, overwriting the previous output.

    All days are rewritten because new rows shift the global mean, which can change any day's
    anomalies.
    """
    summary_df = detectors.daily_fraud_summary(read_transactions(spark, data_dir))
    return publish(summary_df, f"{output_path(spark, output_dir)}/daily_fraud_summary")


DAILY_FRAUD_SUMMARY_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS txn_day, count(*) AS row_count,
       count(DISTINCT user_id) AS user_count, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (amount > 4000) AS high_value_count,
       count(*) FILTER (is_anomaly) AS anomaly_count, count(*) FILTER (is_spike) AS spike_count
FROM ({FLAGGED_TRANSACTIONS_SQL})
GROUP BY txn_day
"""


def detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the detectors, individually and combined, against the stored fraud labels."""
    return detectors.detector_accuracy(read_transactions(spark, data_dir))


DETECTOR_ACCURACY_SQL = f"""
SELECT detector,
       count(*) FILTER (hit AND is_fraud) AS true_pos,
       count(*) FILTER (hit AND NOT is_fraud) AS false_pos,
       count(*) FILTER (NOT hit AND is_fraud) AS false_neg,
       count(*) FILTER (NOT hit AND NOT is_fraud) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM (
    SELECT detector, is_fraud,
           CASE detector WHEN 'anomaly' THEN is_anomaly WHEN 'spike' THEN is_spike
                         WHEN 'over_limit' THEN over_limit
                         ELSE is_anomaly OR is_spike OR over_limit END AS hit
    FROM (VALUES ('anomaly'), ('spike'), ('over_limit'), ('any')) detectors (detector)
    LEFT JOIN ({FLAGGED_TRANSACTIONS_SQL}) ON true
)
GROUP BY detector
"""


def fraud_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount rule's precision-recall curve to evaluate the fixed threshold of 4500."""
    return detectors.fraud_threshold_curve(read_transactions(spark, data_dir))


FRAUD_THRESHOLD_CURVE_SQL = """
WITH amounts AS (
    SELECT amount, count(*) AS labelled, count(*) FILTER (is_fraud) AS frauds
    FROM user_transactions
    WHERE amount IS NOT NULL AND is_fraud IS NOT NULL
    GROUP BY amount
)
SELECT amount AS threshold,
       CAST(sum(labelled) OVER from_top - labelled AS BIGINT) AS flagged_count,
       CAST(sum(frauds) OVER from_top - frauds AS BIGINT) AS true_pos,
       true_pos / nullif(flagged_count, 0) AS precision_rate,
       true_pos / nullif(sum(frauds) OVER (), 0) AS recall_rate
FROM amounts
WINDOW from_top AS (ORDER BY amount DESC)
"""
