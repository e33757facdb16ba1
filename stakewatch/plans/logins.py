"""Queries over the log of login attempts."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators import logins
from stakewatch.sources.inputs import read_accounts, read_input, read_transactions


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each login attempt's account and role, flagging unknown and ambiguous usernames."""
    attempts = read_input(spark, data_dir, "login_attempts")
    return logins.account_lookup(attempts, read_accounts(spark, data_dir))


ACCOUNT_LOOKUP_SQL = """
SELECT attempt_id, l.username, attempted_at,
       CASE count(id) OVER attempt WHEN 0 THEN 'unknown' WHEN 1 THEN 'found'
                                   ELSE 'ambiguous' END AS status,
       count(id) OVER attempt AS account_count, id AS user_id, role
FROM (SELECT DISTINCT * FROM login_attempts) l
LEFT JOIN user_accounts a ON a.username = l.username
WINDOW attempt AS (PARTITION BY attempt_id)
QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY id) = 1
"""


def account_takeover_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins after 5+ consecutive failures and sum the next 24 hours' stakes."""
    return logins.detect_account_takeovers(
        read_input(spark, data_dir, "login_attempts"),
        read_accounts(spark, data_dir),
        read_transactions(spark, data_dir),
    )


ACCOUNT_TAKEOVER_CASES_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY attempted_at, attempt_id) AS step
    FROM (SELECT DISTINCT * FROM login_attempts WHERE succeeded IS NOT NULL)
), cases AS (
    SELECT *, step - 1 - lag(step, 1, 0) OVER (PARTITION BY username ORDER BY step) AS failed_count
    FROM numbered
    WHERE succeeded
    QUALIFY failed_count >= 5
)
SELECT attempt_id, a.id AS user_id, attempted_at, failed_count, count(t.id) AS row_count,
       count(*) FILTER (amount > 4000) AS high_value_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount
FROM cases c
JOIN user_accounts a ON a.username = c.username
LEFT JOIN user_transactions t
    ON t.user_id = a.id
    AND transaction_date BETWEEN attempted_at AND attempted_at + INTERVAL 24 HOUR
GROUP BY attempt_id, a.id, attempted_at, failed_count
"""
