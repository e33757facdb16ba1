"""Data quality checks for constraints that file storage does not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stakewatch.operators import accounts, quality
from stakewatch.sources.inputs import read_accounts, read_input, read_transactions

# Reusable predicate: `user_id` is non-null and has no matching account.
UNKNOWN_USER_SQL = (
    "(user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM user_accounts))"
)

# Reusable subquery: deduplicated raw lines with their string fields parsed into typed columns.
TYPED_LINES_SQL = r"""
SELECT DISTINCT *,
       regexp_full_match(trim(amount, ' '), '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
       CASE WHEN is_number THEN TRY_CAST(TRY_CAST(
           regexp_extract(amount, '[+-]?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(38, 2)
       ) AS DECIMAL(10, 2)) END AS typed_amount,
       CASE WHEN trim(transaction_date, ' ') = 'DEFAULT' THEN received_at
            WHEN trim(transaction_date, ' ') >= '0001' AND regexp_full_match(
                trim(transaction_date, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
            ) THEN TRY_CAST(transaction_date AS TIMESTAMP) END AS typed_date,
       CASE WHEN lower(trim(is_fraud, ' ')) IN ('true', 't') THEN true
            WHEN lower(trim(is_fraud, ' ')) IN ('false', 'f') THEN false
            WHEN trim(is_fraud, ' ') = 'DEFAULT' THEN false END AS typed_label
FROM incoming_transactions
"""


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored, feed and incoming transactions whose user has no matching account."""
    id_columns = {
        "user_transactions": "id",
        "transaction_feed": "id",
        "incoming_transactions": "line_id",
    }
    tables = {
        name: read_input(spark, data_dir, name).select(
            col(id_column).alias("row_id"), "user_id"
        )
        for name, id_column in id_columns.items()
    }
    combined = quality.union_with_table_name(**tables)
    return quality.orphan_rows(
        combined, read_accounts(spark, data_dir), "row_id"
    ).distinct()


ORPHAN_TRANSACTIONS_SQL = f"""
SELECT * FROM (
    SELECT 'user_transactions' AS table_name, id AS row_id, user_id FROM user_transactions
    UNION SELECT 'transaction_feed', id, user_id FROM transaction_feed
    UNION SELECT 'incoming_transactions', line_id, user_id FROM incoming_transactions
)
WHERE {UNKNOWN_USER_SQL}
"""


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per constraint in the raw accounts and transactions before loading."""
    raw_accounts = read_input(spark, data_dir, "incoming_accounts")
    return quality.union_with_table_name(
        incoming_accounts=quality.account_violations(raw_accounts),
        incoming_transactions=quality.constraint_report(
            read_input(spark, data_dir, "incoming_transactions"),
            decimals=["amount"],
            accounts=read_accounts(spark, data_dir),
            copies_share="line_id",
        ),
    )


CONSTRAINT_REPORT_SQL = f"""
SELECT 'incoming_accounts' AS table_name,
       unnest(['id', 'username', 'password_hash', 'id', 'username', 'password_hash', 'role'])
           AS column_name,
       unnest(['not_null', 'not_null', 'not_null', 'unique',
               'max_length', 'max_length', 'max_length']) AS rule_name,
       unnest([count(*) - count(id), count(*) - count(username), count(*) - count(password_hash),
               count(id) - count(DISTINCT id), count(*) FILTER (length(username) > 50),
               count(*) FILTER (length(password_hash) > 100),
               count(*) FILTER (length(role) > 20)]) AS violations
FROM incoming_accounts
UNION ALL
SELECT 'incoming_transactions', unnest(['user_id', 'amount', 'amount']),
       unnest(['foreign_key', 'number', 'range']),
       unnest([count(*) FILTER ({UNKNOWN_USER_SQL}), count(*) FILTER (NOT is_number),
               count(*) FILTER (is_number AND typed_amount IS NULL)])
FROM ({TYPED_LINES_SQL})
"""


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transactions stored under a different id, with the original's id."""
    return quality.duplicate_transactions(read_transactions(spark, data_dir))


DUPLICATE_TRANSACTIONS_SQL = """
SELECT id, min(id) OVER alike AS first_id, user_id, amount, transaction_date,
       count(*) OVER alike AS group_size
FROM user_transactions
WHERE user_id IS NOT NULL AND amount IS NOT NULL AND transaction_date IS NOT NULL
WINDOW alike AS (PARTITION BY user_id, amount, transaction_date)
QUALIFY id > first_id
"""


def shared_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate usernames, which make logins ambiguous and resets affect multiple accounts."""
    return accounts.shared_usernames(read_accounts(spark, data_dir))


SHARED_USERNAMES_SQL = """
SELECT username, count(*) AS account_count, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT role) + CAST(bool_or(role IS NULL) AS BIGINT) AS role_count
FROM user_accounts
GROUP BY username
HAVING count(*) > 1
"""
