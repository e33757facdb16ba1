"""Reports combining the three detectors: alert queue, risk profiles and accuracy against labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from stakewatch.functions.clock import day_of
from stakewatch.functions.columns import all_not_null
from stakewatch.functions.moments import amount_std
from stakewatch.functions.money import is_above, to_cents, from_cents
from stakewatch.operators.accounts import with_account
from stakewatch.operators.baseline import Baseline
from stakewatch.operators.histogram import add_cumulative_sums
from stakewatch.operators.history import TrailingAmounts, UserHistory
from stakewatch.partitioning.running import add_row_numbers
from stakewatch.rules import FRAUD_THRESHOLD, HIGH_VALUE, HISTORY_ROWS, SPIKE_FACTOR
from stakewatch.sources.scratch import materialize

FLAGS = ("is_anomaly", "is_spike", "over_limit")


def flag_transactions(transactions: DataFrame) -> DataFrame:
    """Add the three detectors' ``FLAGS``. A flag that can't be computed is false."""
    trailing = TrailingAmounts(HISTORY_ROWS)
    with_history = UserHistory(transactions, HISTORY_ROWS).with_columns(trailing)
    return with_history.select(
        *transactions.columns,
        coalesce(Baseline.of(transactions).is_anomaly(), lit(False)).alias(
            "is_anomaly"
        ),
        trailing.is_spike(SPIKE_FACTOR).alias("is_spike"),
        coalesce(is_above(FRAUD_THRESHOLD), lit(False)).alias("over_limit"),
    )


def _hit_counts() -> dict[str, Column]:
    return {
        "fraud_count": count_if("is_fraud"),
        "high_value_count": count_if(is_above(HIGH_VALUE)),
        "anomaly_count": count_if("is_anomaly"),
        "spike_count": count_if("is_spike"),
    }


def alert_queue(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return flagged rows with usernames, ranked by descending flag count and amount, then id."""
    flagged = flag_transactions(transactions).filter(greatest(*FLAGS))
    alerts = materialize(
        flagged.select("id", "user_id", "amount", "transaction_date", *FLAGS)
    )
    flag_count = sum(col(flag).cast("int") for flag in FLAGS)
    ranked = add_row_numbers(alerts, [-flag_count, -to_cents(), "id"], "list_rank")
    return with_account(ranked, accounts, ["username"]).select(
        "id", "user_id", "username", "amount", "transaction_date", *FLAGS, "list_rank"
    )


def account_risk_profile(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's volume, volatility and hit counts; counts are 0 if it never played."""
    hit_counts = _hit_counts()
    activity = (
        flag_transactions(transactions)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
            amount_std().alias("std"),
            F.max("transaction_date").alias("last_seen"),
            *(count.alias(name) for name, count in hit_counts.items()),
        )
    )
    return (
        accounts.select(col("id").alias("user_id"), "username", "role")
        .join(activity, "user_id", "left")
        .fillna(0, ["row_count", *hit_counts])
    )


def daily_fraud_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, labelled fraud and hits by day. The detectors run on the whole table."""
    return (
        flag_transactions(transactions)
        .groupBy(day_of().alias("txn_day"))
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("amount").alias("total_amount"),
            *(count.alias(name) for name, count in _hit_counts().items()),
        )
    )


def detector_accuracy(transactions: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each detector and of ``any`` of them.

    Unlabelled rows contribute to the baselines and user histories, but are not counted.
    """
    detectors = {
        "anomaly": col("is_anomaly"),
        "spike": col("is_spike"),
        "over_limit": col("over_limit"),
        "any": greatest(*FLAGS),
    }
    is_fraud = col("is_fraud")
    true_pos = col("true_pos")
    confusion_counts = [
        struct(
            lit(name).alias("detector"),
            count_if(is_flagged & is_fraud).alias("true_pos"),
            count_if(is_flagged & ~is_fraud).alias("false_pos"),
            count_if(~is_flagged & is_fraud).alias("false_neg"),
            count_if(~is_flagged & ~is_fraud).alias("true_neg"),
        )
        for name, is_flagged in detectors.items()
    ]
    return (
        flag_transactions(transactions)
        .agg(array(*confusion_counts).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("precision_rate", try_divide(true_pos, true_pos + col("false_pos")))
        .withColumn("recall_rate", try_divide(true_pos, true_pos + col("false_neg")))
    )


def fraud_threshold_curve(transactions: DataFrame) -> DataFrame:
    """Compute precision and recall of ``amount > threshold`` at every distinct labelled amount."""
    # Negate the amounts so that the counts accumulate in descending order of amount.
    histogram = materialize(
        transactions.filter(all_not_null("amount", "is_fraud"))
        .groupBy((-to_cents()).alias("cents"))
        .agg(F.count("*").alias("rows"), count_if("is_fraud").alias("frauds"))
    )
    total_frauds = histogram.agg(F.sum("frauds")).scalar()
    return (
        add_cumulative_sums(
            histogram, {"rows_from": col("rows"), "frauds_from": col("frauds")}
        )
        .select(
            from_cents(-col("cents")).alias("threshold"),
            (col("rows_from") - col("rows")).alias("flagged_count"),
            (col("frauds_from") - col("frauds")).alias("true_pos"),
        )
        .withColumn("precision_rate", try_divide("true_pos", "flagged_count"))
        .withColumn("recall_rate", try_divide("true_pos", total_frauds))
    )
