"""Queries over each user's history: spikes, bursts, stake escalation and sessions."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators import (
    accounts,
    clean_spikes,
    escalation,
    sessions,
    spikes,
    velocity,
)
from stakewatch.sources.inputs import read_accounts, read_input, read_transactions

# Subquery template that adds the trailing mean and spike flag to `{rows}`.
JUDGED_ROWS_SQL = """
SELECT *, CAST(avg(amount) OVER previous AS DECIMAL(14, 6)) AS avg_last_3,
       coalesce(amount * count(amount) OVER previous > 5 * sum(amount) OVER previous, false)
           AS is_spike
FROM {rows}
WINDOW previous AS (
    PARTITION BY user_id ORDER BY transaction_date NULLS FIRST, id
    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
)
"""
JUDGED_TRANSACTIONS_SQL = JUDGED_ROWS_SQL.format(rows="user_transactions")


def trailing_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction with the mean amount of the user's previous three transactions."""
    return spikes.trailing_average(read_transactions(spark, data_dir).drop("is_fraud"))


TRAILING_AVERAGE_SQL = f"""
SELECT id, user_id, amount, transaction_date, avg_last_3 FROM ({JUDGED_TRANSACTIONS_SQL})
"""


def all_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above five times the mean of the user's previous three transactions."""
    return spikes.spikes(read_transactions(spark, data_dir))


ALL_SPIKES_SQL = f"""
SELECT id, user_id, amount, avg_last_3, transaction_date
FROM ({JUDGED_TRANSACTIONS_SQL})
WHERE is_spike
"""


def spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest spikes, the most likely cases of tilt or account takeover."""
    return spikes.top_spikes(read_transactions(spark, data_dir))


SPIKE_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY amount DESC, id) AS INTEGER) AS list_rank, *,
       least(count(*) OVER (), 100) AS case_count
FROM ({ALL_SPIKES_SQL})
ORDER BY list_rank
LIMIT 100
"""


def spike_setting_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert volume and detected fraud for 16 combinations of lookback and spike factor."""
    return spikes.spike_setting_sweep(read_transactions(spark, data_dir))


SPIKE_SETTING_SWEEP_SQL = " UNION ALL ".join(f"""
    SELECT {lookback} AS history_rows, factor, count(id) AS spike_count,
           count(DISTINCT user_id) AS user_count, count(*) FILTER (is_fraud) AS fraud_count
    FROM (VALUES (2), (3), (5), (10)) factors (factor)
    LEFT JOIN (
        SELECT *, count(amount) OVER previous AS amounts, sum(amount) OVER previous AS total
        FROM user_transactions
        WINDOW previous AS (
            PARTITION BY user_id ORDER BY transaction_date NULLS FIRST, id
            ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING
        )
    ) ON amount * amounts > factor * total
    GROUP BY factor
    """ for lookback in (1, 3, 5, 10))


def clean_baseline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes against a baseline that excludes earlier spikes, so one can't mask the next."""
    return clean_spikes.clean_baseline_spikes(read_transactions(spark, data_dir))


def spikes_after_password_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spikes within 24 hours after a password reset, which suggest account takeover."""
    return accounts.spikes_after_reset(
        read_transactions(spark, data_dir),
        read_accounts(spark, data_dir),
        read_input(spark, data_dir, "password_resets"),
    )


SPIKES_AFTER_PASSWORD_RESET_SQL = f"""
SELECT s.id, s.user_id, s.amount, s.transaction_date, r.reset_id, r.requested_at
FROM ({ALL_SPIKES_SQL}) s
JOIN user_accounts a ON a.id = s.user_id
JOIN password_resets r ON r.username = a.username
WHERE r.requested_at BETWEEN s.transaction_date - INTERVAL 24 HOUR AND s.transaction_date
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY r.requested_at DESC, r.reset_id DESC) = 1
"""


def velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose user made ten or more transactions in the trailing five minutes."""
    return velocity.velocity_bursts(read_transactions(spark, data_dir))


BURSTS_OF_ROWS_SQL = """
SELECT id, user_id, transaction_date, count(*) OVER recent AS recent_count,
       CAST(sum(amount) OVER recent AS DECIMAL(20, 2)) AS recent_amount
FROM {rows}
WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY user_id ORDER BY transaction_date
    RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW
)
QUALIFY recent_count >= 10
"""
VELOCITY_BURSTS_SQL = BURSTS_OF_ROWS_SQL.format(rows="user_transactions")


def stake_escalation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of four or more increasing stakes that end above five times the first stake."""
    return escalation.stake_escalation_runs(read_transactions(spark, data_dir))


STAKE_ESCALATION_RUNS_SQL = """
WITH steps AS (
    SELECT *, row_number() OVER history AS step,
           coalesce(lag(amount) OVER history > 0 AND amount > lag(amount) OVER history, false)
               AS rises
    FROM user_transactions
    WINDOW history AS (PARTITION BY user_id ORDER BY transaction_date NULLS FIRST, id)
), runs AS (
    SELECT *, sum(CAST(NOT rises AS INT)) OVER (PARTITION BY user_id ORDER BY step) AS run
    FROM steps
    WHERE amount > 0
)
SELECT arg_min(id, step) AS first_id, arg_max(id, step) AS last_id, user_id, count(*) AS row_count,
       arg_min(amount, step) AS first_amount, arg_max(amount, step) AS last_amount,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM runs
GROUP BY user_id, run
HAVING row_count >= 4 AND last_amount > 5 * first_amount
"""


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's transactions, splitting on inactivity gaps of more than 30 minutes."""
    return sessions.sessionize(read_transactions(spark, data_dir))


# Subquery template that sessionizes `{rows}`.
SESSIONS_OF_ROWS_SQL = """
WITH pauses AS (
    SELECT *, transaction_date > lag(transaction_date) OVER history + INTERVAL 30 MINUTE AS paused
    FROM {rows}
    WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY transaction_date, id)
), numbered AS (
    SELECT *, sum(CAST(paused IS TRUE AS INT)) OVER history AS session
    FROM pauses
    WINDOW history AS (PARTITION BY user_id ORDER BY transaction_date, id)
)
SELECT user_id, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
       count(*) AS row_count, CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       max(amount) AS max_amount, count(*) FILTER (is_fraud) AS fraud_count,
       first(amount ORDER BY transaction_date, id) AS first_amount
FROM numbered
GROUP BY user_id, session
"""
PLAY_SESSIONS_SQL = f"""
SELECT * EXCLUDE (first_amount) FROM ({SESSIONS_OF_ROWS_SQL.format(rows="user_transactions")})
"""
