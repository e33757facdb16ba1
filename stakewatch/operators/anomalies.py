"""Anomaly detection on amounts, using z-scores and the median absolute deviation (MAD)."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide, when

from stakewatch.functions import moments
from stakewatch.functions.columns import all_not_null
from stakewatch.functions.money import (
    Number,
    as_fraction,
    to_cents,
    from_cents,
    is_outside_range,
)
from stakewatch.operators.baseline import Baseline
from stakewatch.operators.histogram import amount_histogram, get_cents_at_ranks
from stakewatch.operators.ranking import top_rows
from stakewatch.partitioning.joins import skew_safe_join
from stakewatch.partitioning.running import running_totals
from stakewatch.rules import TOP_ANOMALIES, Z_THRESHOLD
from stakewatch.sources.scratch import cached, materialize

# Converts a median absolute deviation to a standard deviation, for normally distributed data.
MAD_SCALE = Fraction("1.4826")


def amount_stats(transactions: DataFrame) -> DataFrame:
    """Return one row with the row count and the amount count, mean and sample standard deviation."""
    return transactions.agg(
        F.count("*").alias("row_count"),
        F.count("amount").alias("amount_count"),
        moments.amount_mean().alias("mean"),
        moments.amount_std().alias("std"),
    )


def add_z_score(transactions: DataFrame) -> DataFrame:
    """Add each row's ``z_score`` against the whole table, with the mean rounded to six decimals."""
    return transactions.withColumn(
        "z_score", Baseline.of(transactions).z_score(mean_decimals=6)
    )


def zscore_anomalies(
    transactions: DataFrame,
    threshold: Number = Z_THRESHOLD,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Return rows scoring strictly above ``threshold`` in either tail, with their ``z_score``.

    The baseline is computed from ``transactions`` by default. Pass one to use this on a stream.
    """
    baseline = baseline or Baseline.of(transactions)
    anomalies = transactions.filter(baseline.is_anomaly(threshold))
    return anomalies.withColumn("z_score", baseline.z_score())


def anomaly_count(
    transactions: DataFrame,
    threshold: Number = Z_THRESHOLD,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Return one row with the number of anomalies, even when it is 0."""
    anomalies = zscore_anomalies(transactions, threshold, baseline)
    return anomalies.agg(F.count("*").alias("anomaly_count"))


def top_anomalies(
    transactions: DataFrame,
    threshold: Number = Z_THRESHOLD,
    k: int = TOP_ANOMALIES,
    baseline: Baseline | None = None,
) -> DataFrame:
    """Return the top ``k`` anomalies by descending z-score, breaking ties by ascending id."""
    anomalies = zscore_anomalies(transactions, threshold, baseline)
    top_k = top_rows(anomalies, [desc("z_score"), "id"], k)
    return top_k.select("list_rank", "id", "amount", "z_score")


def group_anomalies(
    df: DataFrame, key: str, threshold: Number = Z_THRESHOLD
) -> DataFrame:
    """Return the anomalies within each group, with ``group_mean``, ``group_std`` and ``z_score``.

    Null keys form one group. A group contains an anomaly only if its minimum or maximum is one,
    so only those groups are joined back to the input.
    """
    stats = df.groupBy(key).agg(
        moments.amount_mean().alias("group_mean"),
        moments.amount_std().alias("group_std"),
        (F.min(to_cents()) / 100).alias("lowest"),
        (F.max(to_cents()) / 100).alias("highest"),
    )

    def is_anomaly(amount_col: str) -> Column:
        return moments.exceeds_z_threshold(
            amount_col, "group_mean", "group_std", threshold
        )

    flagged_groups = stats.filter(is_anomaly("lowest") | is_anomaly("highest")).drop(
        "lowest", "highest"
    )
    return (
        skew_safe_join(df, materialize(flagged_groups), [key], nulls_match=True)
        .filter(is_anomaly("amount"))
        .withColumn("z_score", moments.z_score("amount", "group_mean", "group_std"))
    )


def point_in_time_anomalies(
    transactions: DataFrame, threshold: Number = Z_THRESHOLD
) -> DataFrame:
    """Return rows that were anomalies at insert time, scored against all rows up to their id."""
    amounts = transactions.filter(all_not_null("amount")).select("id", "amount")
    value = col("amount").cast("double")
    count = col("amount_count")
    sums = {
        "amount_count": lit(1),
        "total_amount": col("amount"),
        "total_squares": moments.squared(),
        "rough_total": value,
        "rough_squares": value * value,
    }
    # Pre-filter with a lower bound on the variance, so most rows skip the slow exact computation.
    approx_mean = col("rough_total") / count
    variance_lower_bound = col("rough_squares") / count * (1 - 1e-6) - approx_mean**2
    return (
        running_totals(amounts, ["id"], sums)
        .filter(
            (value - approx_mean) ** 2 >= float(threshold) ** 2 * variance_lower_bound
        )
        .withColumns(
            {
                "mean_so_far": moments.mean_from_sums(),
                "std_so_far": moments.std_from_sums(),
            }
        )
        .drop(*sums)
        .filter(
            moments.exceeds_z_threshold(
                "amount", "mean_so_far", "std_so_far", threshold
            )
        )
        .withColumn("z_score", moments.z_score("amount", "mean_so_far", "std_so_far"))
    )


def _compute_iterative_baselines(
    histogram: DataFrame, threshold: Number, passes: int
) -> list[Baseline]:
    """Compute up to ``passes`` baselines, excluding anomalies after each until none remain."""
    amount = from_cents(col("cents"))
    weight = col("row_count")
    sums = [F.sum(weight), F.sum(amount * weight), F.sum(amount * amount * weight)]
    baselines: list[Baseline] = []
    while len(baselines) < passes:
        baseline = Baseline.from_sums(*histogram.agg(*sums).first())
        if not baseline.variance or baseline in baselines:
            break
        baselines.append(baseline)
        histogram = histogram.filter(
            col("cents").between(*baseline.normal_range(threshold))
        )
    return baselines


def masked_anomalies(
    transactions: DataFrame, threshold: Number = Z_THRESHOLD, passes: int = 5
) -> DataFrame:
    """Repeat the z-score test, excluding detected anomalies, to find the ones they masked.

    ``found_round`` is the 1-based pass that flagged a row, and ``z_score`` its score in that pass.
    The passes run on the amount histogram, so the table is scanned twice regardless of ``passes``.
    """
    with cached(amount_histogram(transactions)) as histogram:
        baselines = _compute_iterative_baselines(histogram, threshold, passes)
    is_anomaly = lit(False)
    found_round = lit(None).cast("int")
    score = lit(None).cast("double")
    for pass_number, baseline in reversed(list(enumerate(baselines, start=1))):
        flagged_in_pass = baseline.is_anomaly(threshold)
        is_anomaly = flagged_in_pass | is_anomaly
        found_round = when(flagged_in_pass, pass_number).otherwise(found_round)
        score = when(flagged_in_pass, baseline.z_score()).otherwise(score)
    return transactions.filter(is_anomaly).select(
        "id", "amount", found_round.alias("found_round"), score.alias("z_score")
    )


def _median(histogram: DataFrame, count: int) -> Fraction:
    middle = get_cents_at_ranks(
        histogram, [(count + 1) // 2, count // 2 + 1], col("row_count")
    )
    return Fraction(sum(middle), 2)


def median_and_mad(transactions: DataFrame) -> tuple[Fraction, Fraction]:
    """Return the exact median amount and MAD in cents, or zeros if there are no amounts."""
    with cached(amount_histogram(transactions)) as histogram:
        count = histogram.agg(F.sum("row_count")).first()[0]
        if not count:
            return Fraction(0), Fraction(0)
        median = _median(histogram, count)
        # The median may end in half a cent, so double the deviations to keep them integers.
        doubled = histogram.withColumn(
            "cents", F.abs(col("cents") * 2 - int(median * 2))
        )
        return median, _median(doubled, count) / 2


def robust_anomalies(
    transactions: DataFrame, threshold: Number = Z_THRESHOLD
) -> DataFrame:
    """Detect anomalies using the median and MAD, which are robust to a few extreme amounts."""
    median, mad = median_and_mad(transactions)
    margin = as_fraction(threshold) * MAD_SCALE * mad
    is_anomaly = (
        is_outside_range(math.ceil(median - margin), math.floor(median + margin))
        if mad
        else lit(False)
    )
    score = try_divide(F.abs(to_cents() - float(median)), lit(float(MAD_SCALE * mad)))
    return transactions.filter(is_anomaly).select(
        "id",
        "amount",
        lit(float(median / 100)).alias("median_amount"),
        lit(float(mad / 100)).alias("mad"),
        score.alias("robust_score"),
    )
