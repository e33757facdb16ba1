"""Detection of spikes above a user's trailing mean, which may indicate tilt or account takeover."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    getbit,
    lit,
    shiftleft,
)
from pyspark.sql.types import IntegerType

from stakewatch.functions.literals import literal_dataframe
from stakewatch.functions.money import Number
from stakewatch.operators.history import TrailingAmounts, UserHistory
from stakewatch.operators.ranking import top_rows
from stakewatch.partitioning.slices import Slices
from stakewatch.rules import HISTORY_ROWS, SPIKE_FACTOR, TOP_SPIKES
from stakewatch.schemas import schema


def trailing_average(transactions: DataFrame, n: int = HISTORY_ROWS) -> DataFrame:
    """Add ``avg_last_<n>``, the mean amount over up to ``n`` preceding rows for the same user."""
    trailing = TrailingAmounts(n)
    windowed = UserHistory(transactions, n).with_columns(trailing)
    return windowed.select(*transactions.columns, trailing.mean.alias(f"avg_last_{n}"))


def spikes(
    transactions: DataFrame,
    n: int = HISTORY_ROWS,
    factor: Number = SPIKE_FACTOR,
    slices: Slices | None = None,
) -> DataFrame:
    """Return the rows whose amount is strictly above ``factor`` times their trailing mean.

    This applies even if the mean is zero or negative. One preceding amount is sufficient, and
    spikes count toward the trailing mean of later rows. See :class:`UserHistory` for ``slices``.
    """
    trailing = TrailingAmounts(n)
    return (
        UserHistory(transactions, n, slices)
        .with_columns(trailing)
        .filter(trailing.is_spike(factor))
        .select(
            "id",
            "user_id",
            "amount",
            trailing.mean.alias(f"avg_last_{n}"),
            "transaction_date",
        )
    )


def top_spikes(
    transactions: DataFrame,
    n: int = HISTORY_ROWS,
    factor: Number = SPIKE_FACTOR,
    k: int = TOP_SPIKES,
) -> DataFrame:
    """Return the top ``k`` spikes by amount, with rank and result count. Lower ids win ties."""
    all_spikes = spikes(transactions, n, factor)
    top_k = top_rows(all_spikes, [desc("amount"), "id"], k)
    return top_k.select(
        "list_rank", *all_spikes.columns, col("list_length").alias("case_count")
    )


def spike_setting_sweep(
    transactions: DataFrame,
    window_sizes: Sequence[int] = (1, 3, 5, 10),
    factors: Sequence[int] = (2, 3, 5, 10),
) -> DataFrame:
    """Count spikes, their users and their fraud labels per window size and factor, in one pass."""
    settings = list(product(window_sizes, factors))
    if len(settings) > 63:
        raise ValueError(f"One sweep takes at most 63 settings: {len(settings)}")
    # One bit per setting. Pre-aggregate by user and bitmask before exploding into settings.
    spike_mask = sum(
        shiftleft(TrailingAmounts(n).is_spike(factor).cast("long"), idx)
        for idx, (n, factor) in enumerate(settings)
    )
    mask_counts = (
        UserHistory(transactions, max(window_sizes))
        .with_columns(*map(TrailingAmounts, window_sizes))
        .groupBy("user_id", spike_mask.alias("hits"))
        .agg(count("*").alias("rows"), count_if("is_fraud").alias("frauds"))
    )
    setting_counts = (
        mask_counts.withColumn("setting", explode(lit(list(range(len(settings))))))
        .filter(getbit("hits", "setting") == 1)
        .groupBy("setting")
        .agg(
            F.sum("rows").alias("spike_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum("frauds").alias("fraud_count"),
        )
    )
    param_grid = literal_dataframe(
        transactions.sparkSession,
        [(idx, *setting) for idx, setting in enumerate(settings)],
        schema(setting=IntegerType(), history_rows=IntegerType(), factor=IntegerType()),
    )
    return param_grid.join(setting_counts, "setting", "left").drop("setting").fillna(0)
