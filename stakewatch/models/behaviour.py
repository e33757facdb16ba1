"""Bin transaction behaviour into discrete levels and score the rarity of each combination.

Levels have low cardinality, so the number of combinations is bounded regardless of table size.
Models train on the counts per combination, which take a single aggregation to compute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    floor,
    hour,
    lag,
    lit,
    log,
    log2,
    signum,
    try_divide,
    when,
)

from stakewatch.functions.clock import time_bucket
from stakewatch.operators.history import TrailingAmounts, UserHistory
from stakewatch.rules import HISTORY_ROWS
from stakewatch.sources.scratch import materialize

LEVELS = ("amount_level", "jump_level", "pace_level", "burst_level", "hour_level")

# Sentinel for a level that cannot be computed because an input is null.
UNKNOWN = -99

# Smoothing strength, in pseudo-counts, of the prior that treats the levels as independent.
_PRIOR_ROWS = 200


def _time_gap_level(gap_micros: Column) -> Column:
    """Bin a time gap on a log2 scale, capped near an hour. A zero gap (e.g. a bulk load) is -1."""
    log2_bin = floor(log2(1 + gap_micros / 1e6))
    return when(gap_micros == 0, -1).when(log2_bin > 12, 12).otherwise(log2_bin)


def add_behaviour_levels(transactions: DataFrame) -> DataFrame:
    """Add the ``LEVELS`` columns, using only the current row and the same user's earlier rows.

    The levels are log2 bins of the amount, its ratio to the trailing mean, and the time since the
    previous row and since three rows back, plus the time of day in two-hour bins.
    """
    history = UserHistory(transactions, HISTORY_ROWS)
    trailing = TrailingAmounts(HISTORY_ROWS)
    event_time = time_bucket("transaction_date")
    history_df = history.with_columns(
        trailing,
        pace=event_time - lag(event_time).over(history.window),
        burst=event_time - lag(event_time, HISTORY_ROWS).over(history.window),
    )
    amount = col("amount").cast("double")
    trailing_mean = try_divide(trailing.total_cents, trailing.amount_count) / 100
    log_ratio = floor(log2((1 + F.abs(amount)) / (1 + F.abs(trailing_mean))))
    levels = (
        signum(amount) * floor(log2(1 + F.abs(amount))),
        when(log_ratio < -6, -6).when(log_ratio > 6, 6).otherwise(log_ratio),
        _time_gap_level(col("pace")),
        _time_gap_level(col("burst")),
        floor(hour("transaction_date") / 2),
    )
    return history_df.select(
        *transactions.columns,
        *(
            coalesce(v.cast("int"), lit(UNKNOWN)).alias(name)
            for name, v in zip(LEVELS, levels)
        ),
    )


def _score_rarity(counts_df: DataFrame, factors: list[str]) -> DataFrame:
    """Score each combination by the negative log of its estimated probability.

    The observed frequency is smoothed towards the product of the marginal frequencies, so that
    combinations seen only once can still be ranked. There are at most a few thousand combinations,
    so a single partition is enough.
    """
    total = col("total")
    marginals = [
        F.sum("count").over(Window.partitionBy(name)) / total for name in factors
    ]
    prior_count = _PRIOR_ROWS * aggregate("shares", lit(1.0), lambda acc, x: acc * x)
    rarest_position = array_position("shares", array_min("shares")).cast("int")
    return (
        counts_df.coalesce(1)
        .withColumn("total", counts_df.agg(F.sum("count")).scalar())
        .withColumn("shares", array(*marginals))
        .select(
            *factors,
            log((total + _PRIOR_ROWS) / (col("count") + prior_count)).alias(
                "anomaly_score"
            ),
            element_at(lit(factors), rarest_position).alias("rarest_factor"),
        )
    )


def behaviour_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Compute unsupervised anomaly scores from the joint rarity of stake, jump, pace and hour.

    ``anomaly_score`` is never null or negative, and an increase of 1 means about 2.7 times as rare.
    ``rarest_factor`` tells an analyst which of the four is most unusual on its own.
    """
    factors = {
        "stake": floor(col("amount_level") / 2),
        "jump": floor((col("jump_level") + 2) / 4),
        "pace": floor(col("pace_level") / 4),
        "hour": floor(col("hour_level") / 3),
    }
    columns = ["id", "user_id", "amount", "transaction_date"]
    levels_df = add_behaviour_levels(transactions.select(columns))
    factor_columns = (level.cast("byte").alias(name) for name, level in factors.items())
    binned_df = materialize(levels_df.select(*columns, *factor_columns))
    # Safe to broadcast: at most 28 * 5 * 6 * 5 combinations, regardless of row count.
    scores_df = _score_rarity(binned_df.groupBy(*factors).count(), list(factors))
    joined_df = binned_df.join(broadcast(scores_df), list(factors))
    return joined_df.select(*columns, "anomaly_score", "rarest_factor")
