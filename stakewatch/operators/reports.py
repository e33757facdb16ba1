"""Volatility, high-value, tax and drift reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    grouping,
    lit,
    rint,
    stack,
    try_divide,
    when,
)

from stakewatch.functions.clock import month_of
from stakewatch.functions.columns import all_not_null
from stakewatch.functions.moments import amount_mean, amount_std
from stakewatch.functions.money import Number, is_above, compute_tax
from stakewatch.operators.histogram import amount_histogram, add_cumulative_sums
from stakewatch.partitioning.running import add_row_numbers
from stakewatch.rules import FRAUD_THRESHOLD, HIGH_VALUE, TAX_RATE
from stakewatch.schemas import MONEY_TOTAL
from stakewatch.sources.scratch import materialize


def label_fraud(
    transactions: DataFrame, threshold: Number = FRAUD_THRESHOLD
) -> DataFrame:
    """Flag amounts strictly above ``threshold`` as ``is_fraud``. Null amounts get a null flag."""
    return transactions.withColumn("is_fraud", is_above(threshold))


def high_value_rows(
    transactions: DataFrame, threshold: Number = HIGH_VALUE
) -> DataFrame:
    """Return the rows with an amount strictly above ``threshold``."""
    return transactions.filter(is_above(threshold))


def high_value_count(
    transactions: DataFrame, threshold: Number = HIGH_VALUE
) -> DataFrame:
    """Return one row with the number of amounts strictly above ``threshold``."""
    return high_value_rows(transactions, threshold).agg(
        F.count("*").alias("high_value_count")
    )


def with_tax(transactions: DataFrame, rate: Number = TAX_RATE) -> DataFrame:
    """Add each row's exact ``tax``."""
    return transactions.withColumn("tax", compute_tax("amount", rate))


def mean_tax(transactions: DataFrame, rate: Number = TAX_RATE) -> DataFrame:
    """Return one row with ``avg_tax``, the mean tax over non-null amounts."""
    return transactions.agg((amount_mean() * float(rate)).alias("avg_tax"))


def tax_totals(transactions: DataFrame, rate: Number = TAX_RATE) -> DataFrame:
    """Sum amounts and tax by user and month, with user and month subtotals and a grand total.

    ``grain`` distinguishes subtotals from groups whose user or month is null.
    """
    by_user = grouping("user_id") == 0
    by_month = grouping("txn_month") == 0
    grain = (
        when(by_user & by_month, "user_month")
        .when(by_user, "user")
        .when(by_month, "month")
        .otherwise("total")
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row into four.
    user_month_totals = (
        transactions.filter(all_not_null("amount"))
        .groupBy("user_id", month_of().alias("txn_month"))
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("total"))
    )
    return (
        user_month_totals.cube("user_id", "txn_month")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("row_count"),
            F.sum("total").cast(MONEY_TOTAL).alias("total_amount"),
        )
        .select("grain", "user_id", "txn_month", "row_count", "total_amount")
        .withColumn("total_tax", compute_tax("total_amount", rate))
    )


def user_volatility(transactions: DataFrame) -> DataFrame:
    """Return each user's sample standard deviation ``std`` and ``list_rank``, highest first.

    Users with a null standard deviation rank last. Ties are broken by ascending user id.
    """
    user_stddevs = materialize(
        transactions.groupBy("user_id").agg(amount_std().alias("std"))
    )
    # Round so that floating-point noise does not break ties between equal standard deviations.
    sort_key = coalesce(-rint(col("std") * 1e9), lit(1.0))
    ranked = add_row_numbers(user_stddevs, [sort_key, "user_id"], "list_rank")
    return ranked.select("user_id", "std", "list_rank")


def amount_drift_by_month(transactions: DataFrame) -> DataFrame:
    """Return each month's row count, mean amount and distribution drift from the previous month.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance between the two months' amounts; it is
    null if the previous month has no amounts.
    """
    dated_txns = transactions.filter(all_not_null("transaction_date"))
    histogram = materialize(amount_histogram(dated_txns, month_of().alias("txn_month")))
    month = col("txn_month")
    count = col("row_count")
    zero = lit(0).cast("long")
    # Emit each count twice: for its own month, and as the baseline for the next month.
    stacked = stack(lit(2), month, count, zero, add_months(month, 1), zero, count)
    paired_counts = (
        histogram.select("cents", stacked.alias("txn_month", "now", "before"))
        .groupBy(month, "cents")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    monthly_totals = paired_counts.groupBy(month).agg(
        F.sum("now").alias("row_count"),
        F.sum("before").alias("rows_before"),
        F.sum(col("cents").cast("double") * col("now")).alias("total_cents"),
    )
    count_cols = {"up_to_now": col("now"), "up_to_before": col("before")}
    cdf_diff = try_divide("up_to_now", "row_count") - try_divide(
        "up_to_before", "rows_before"
    )
    return (
        add_cumulative_sums(paired_counts, count_cols, ["txn_month"])
        # Safe to broadcast: one row per calendar month, regardless of table size.
        .join(broadcast(monthly_totals.filter(count > 0)), "txn_month")
        .groupBy(month, count)
        .agg(
            (F.max("total_cents") / count / 100).alias("avg_amount"),
            F.max(F.abs(cdf_diff)).alias("max_gap"),
        )
    )
