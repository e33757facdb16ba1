"""The full analysis run, and volatility, high-value, tax, drift and pagination queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stakewatch.jobs.analysis_run import run_analyses
from stakewatch.operators import paging, reports
from stakewatch.plans.anomalies import ANOMALY_COUNT_SQL
from stakewatch.plans.behaviour import ALL_SPIKES_SQL
from stakewatch.sources.inputs import read_transactions
from stakewatch.sources.scratch import output_path


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run and save all core analyses on one table snapshot, or resume an interrupted run."""
    return run_analyses(
        spark, data_dir, f"{output_path(spark, output_dir)}/analysis_run"
    )


FULL_ANALYSIS_RUN_SQL = f"""
SELECT count(*) AS total_rows, (count(*) + 24) // 25 AS total_pages,
       ({ANOMALY_COUNT_SQL}) AS anomaly_count,
       (SELECT least(count(*), 100) FROM ({ALL_SPIKES_SQL})) AS case_count,
       count(amount) AS clustered_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id FROM user_transactions)) AS user_count,
       count(*) FILTER (amount > 4000) AS high_value_count, avg(amount * 0.19) AS avg_tax
FROM user_transactions
"""


def user_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by the standard deviation of their amounts, highest first."""
    return reports.user_volatility(read_transactions(spark, data_dir))


USER_VOLATILITY_SQL = """
SELECT user_id, stddev_samp(amount) AS std,
       row_number() OVER (ORDER BY round(std, 9) DESC NULLS LAST, user_id NULLS FIRST) AS list_rank
FROM user_transactions
GROUP BY user_id
"""


def high_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with an amount above 4000."""
    return reports.high_value_rows(read_transactions(spark, data_dir))


HIGH_VALUE_ROWS_SQL = "SELECT * FROM user_transactions WHERE amount > 4000"


def high_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions with an amount above 4000."""
    return reports.high_value_count(read_transactions(spark, data_dir))


HIGH_VALUE_COUNT_SQL = (
    f"SELECT count(*) AS high_value_count FROM ({HIGH_VALUE_ROWS_SQL})"
)


def label_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel all transactions, flagging amounts above 4500 as fraud."""
    return reports.label_fraud(read_transactions(spark, data_dir))


LABEL_FRAUD_SQL = "SELECT * REPLACE (amount > 4500 AS is_fraud) FROM user_transactions"


def transaction_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its unrounded 19% tax."""
    return reports.with_tax(read_transactions(spark, data_dir))


TRANSACTION_TAX_SQL = """
SELECT *, CAST(amount * 0.19 AS DECIMAL(13, 4)) AS tax FROM user_transactions
"""


def mean_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean tax per transaction at the 19% rate."""
    return reports.mean_tax(read_transactions(spark, data_dir))


MEAN_TAX_SQL = "SELECT avg(amount * 0.19) AS avg_tax FROM user_transactions"


def tax_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tax by user and month, with per-user and per-month subtotals and a grand total."""
    return reports.tax_totals(read_transactions(spark, data_dir))


TAX_TOTALS_SQL = """
SELECT ['user_month', 'user', 'month', 'total'][grouping(user_id, txn_month) + 1] AS grain,
       user_id, txn_month, count(*) AS row_count,
       CAST(sum(amount) AS DECIMAL(20, 2)) AS total_amount,
       CAST(sum(amount * 0.19) AS DECIMAL(23, 4)) AS total_tax
FROM (
    SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month
    FROM user_transactions
    WHERE amount IS NOT NULL
)
GROUP BY CUBE (user_id, txn_month)
HAVING count(*) > 0
"""


def amount_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the amount distribution to detect stale thresholds."""
    return reports.amount_drift_by_month(read_transactions(spark, data_dir))


AMOUNT_DRIFT_BY_MONTH_SQL = """
WITH dated AS (
    SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS txn_month, amount
    FROM user_transactions
    WHERE amount IS NOT NULL AND transaction_date IS NOT NULL
), paired AS (
    SELECT txn_month, amount, 1 AS own FROM dated
    UNION ALL
    SELECT CAST(txn_month + INTERVAL 1 MONTH AS DATE), amount, 0 FROM dated
), gaps AS (
    SELECT *, sum(own) OVER up_to / nullif(sum(own) OVER whole, 0)
              - sum(1 - own) OVER up_to / nullif(sum(1 - own) OVER whole, 0) AS gap
    FROM paired
    WINDOW whole AS (PARTITION BY txn_month), up_to AS (PARTITION BY txn_month ORDER BY amount)
)
SELECT txn_month, count(*) FILTER (own = 1) AS row_count,
       avg(amount) FILTER (own = 1) AS avg_amount, max(abs(gap)) AS max_gap
FROM gaps
GROUP BY txn_month
HAVING row_count > 0
"""


def browse_pages(
    spark: SparkSession, data_dir: str, pages: Iterable[int] | None = None
) -> DataFrame:
    """Return pages of 25 transactions in id order, by default the first, middle and last."""
    pager = paging.Pager(read_transactions(spark, data_dir))
    last_page = max(pager.total_pages, 1)
    return pager.fetch([1, (last_page + 1) // 2, last_page] if pages is None else pages)


PAGED_TRANSACTIONS_SQL = """
SELECT id, user_id, amount, transaction_date, is_fraud, (row_idx + 24) // 25 AS page, row_idx,
       (page - 1) * 25 + 1 AS start_idx, least(page * 25, total_rows) AS end_idx,
       total_rows, (total_rows + 24) // 25 AS total_pages
FROM (
    SELECT *, row_number() OVER (ORDER BY id) AS row_idx, count(*) OVER () AS total_rows
    FROM user_transactions
)
"""
BROWSE_PAGES_SQL = f"""
SELECT * FROM ({PAGED_TRANSACTIONS_SQL}) WHERE page IN (1, (total_pages + 1) // 2, total_pages)
"""


def page_rows(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return one page of 25 transactions in id order."""
    return paging.page_rows(read_transactions(spark, data_dir), page)


PAGE_ROWS_SQL = "SELECT * FROM user_transactions ORDER BY id LIMIT 25"


def page_info(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return the total row and page counts, and the row range of the given page."""
    return paging.page_info(read_transactions(spark, data_dir), page)


PAGE_INFO_SQL = """
SELECT count(*) AS total_rows, (count(*) + 24) // 25 AS total_pages,
       nullif(least(count(*), 1), 0) AS start_idx, nullif(least(count(*), 25), 0) AS end_idx
FROM user_transactions
"""


def page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id range of each page, for direct page lookups."""
    return paging.page_index(read_transactions(spark, data_dir))


PAGE_INDEX_SQL = f"""
SELECT page, start_idx, end_idx, min(id) AS first_id, max(id) AS last_id
FROM ({PAGED_TRANSACTIONS_SQL})
GROUP BY ALL
"""
