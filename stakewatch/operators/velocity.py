"""Detect bursts of transactions in a short period, which the amount-based detectors miss."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, explode, lit, when

from stakewatch.functions.clock import MICROSECOND, time_bucket
from stakewatch.functions.columns import all_not_null
from stakewatch.functions.money import to_cents, from_cents
from stakewatch.operators.history import USER
from stakewatch.partitioning.joins import MAX_ID, MIN_ID, skew_safe_join
from stakewatch.partitioning.running import apply_slice_offsets, compute_slice_offsets
from stakewatch.partitioning.slices import SLICE, Slices
from stakewatch.rules import BURST_PERIOD, BURST_ROWS
from stakewatch.schemas import MONEY_TOTAL
from stakewatch.sources.scratch import materialize

_VALUES = ("recent_count", "amount_count", "recent_cents")


def _value_if_flagged(flag_col: str, value_col: str) -> Column:
    return when(col(flag_col), col(value_col)).otherwise(0)


def _sum_within_period(value_col: str, period_micros: int) -> Column:
    """Compute the rolling sum within a slice as cumulative entries minus cumulative exits."""
    time_window = Window.partitionBy(*USER, SLICE).orderBy("tick")
    entry_total, exit_total = (
        F.sum(_value_if_flagged(flag_col, value_col)).over(
            time_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        for flag_col, offset in (("enters", 0), ("leaves", -period_micros - 1))
    )
    return entry_total - coalesce(exit_total, lit(0))


def _totals_across_slices(
    df: DataFrame, slices: Slices, period_micros: int
) -> DataFrame:
    """Compute rolling totals when some users span multiple slices.

    Most rows enter and exit the rolling window within their own slice. The rest are aggregated per
    timestamp and emitted as events in their entry and exit slices. Slice offsets propagate their
    values to the slices in between.
    """
    entry_position = {"id": lit(MIN_ID)}
    exit_position = {"tick": col("tick") + period_micros, "id": lit(MAX_ID)}
    is_within_slice = slices.holds(**entry_position) & slices.holds(**exit_position)
    labelled_df = (
        slices.label(df)
        .withColumn("enters", is_within_slice)
        .withColumn("leaves", col("enters"))
    )
    cross_slice_groups = labelled_df.filter(~col("enters")).groupBy(*USER, "tick")
    tick_totals_df = materialize(
        cross_slice_groups.agg(*(F.sum(name).alias(name) for name in _VALUES))
    )
    events_df = (
        slices.label(tick_totals_df, **entry_position)
        .withColumn("enters", lit(True))
        .union(
            slices.label(tick_totals_df, **exit_position).withColumn(
                "enters", lit(False)
            )
        )
        .withColumn("leaves", ~col("enters"))
    )
    partitioned_df = slices.gather(
        labelled_df.unionByName(events_df, allowMissingColumns=True)
    )
    local_totals_df = partitioned_df.withColumns(
        {name: _sum_within_period(name, period_micros) for name in _VALUES}
    )
    all_slices_df = slices.continuations(df.sparkSession)
    deltas = {
        name: _value_if_flagged("enters", name) - _value_if_flagged("leaves", name)
        for name in _VALUES
    }
    offsets_df = compute_slice_offsets(
        events_df.unionByName(all_slices_df, allowMissingColumns=True), USER, deltas
    )
    # Safe to broadcast: at most two rows per slice, and MAX_SLICES caps the slice count.
    return apply_slice_offsets(
        local_totals_df.filter(all_not_null("id")), broadcast(offsets_df), USER, _VALUES
    )


def recent_activity(transactions_df: DataFrame, period: timedelta) -> DataFrame:
    """Add each user's rolling ``recent_count`` and ``recent_amount`` over the trailing ``period``.

    Both bounds are inclusive, and all rows with the same timestamp are counted. Rows with a null
    user or date are dropped. Results are computed as differences of running totals, because a
    sliding frame would take quadratic time during a burst.
    """
    period_micros = period // MICROSECOND
    df = transactions_df.filter(all_not_null("user_id", "transaction_date")).select(
        "id",
        "user_id",
        "transaction_date",
        time_bucket("transaction_date").alias("tick"),
        lit(1).alias("recent_count"),
        col("amount").isNotNull().cast("int").alias("amount_count"),
        coalesce(to_cents(), lit(0)).alias("recent_cents"),
    )
    endpoints_df = df.withColumn(
        "tick", explode(array("tick", col("tick") + period_micros))
    )
    slices = Slices.plan(endpoints_df, USER, ["tick", "id"])
    if slices.cut_count:
        totals_df = _totals_across_slices(df, slices, period_micros)
    else:
        labelled_df = slices.label(df).withColumns(
            {"enters": lit(True), "leaves": lit(True)}
        )
        totals_df = labelled_df.withColumns(
            {name: _sum_within_period(name, period_micros) for name in _VALUES}
        )
    amount = when(col("amount_count") > 0, from_cents(col("recent_cents"), MONEY_TOTAL))
    return totals_df.select(
        "id",
        "user_id",
        "transaction_date",
        "recent_count",
        amount.alias("recent_amount"),
    )


def velocity_bursts(
    transactions_df: DataFrame,
    period: timedelta = BURST_PERIOD,
    min_rows: int = BURST_ROWS,
) -> DataFrame:
    """Return rows whose user made at least ``min_rows`` transactions in the trailing ``period``."""
    return recent_activity(transactions_df, period).filter(
        col("recent_count") >= min_rows
    )


def filter_by_bucket_offset(
    df: DataFrame, reference_df: DataFrame, period: timedelta, offsets: Sequence[int]
) -> DataFrame:
    """Keep rows whose time bucket is at one of ``offsets`` from a reference row of the same user.

    Each time bucket is one ``period`` long. Positive offsets select later buckets.
    """
    bucket = time_bucket("transaction_date", period)
    target_bucket = explode(array(*(bucket + offset for offset in offsets))).alias(
        "stretch"
    )
    targets_df = reference_df.select(*USER, target_bucket).distinct()
    bucketed_df = df.withColumn("stretch", bucket)
    return skew_safe_join(
        bucketed_df, targets_df, [*USER, "stretch"], "left_semi"
    ).select(df.columns)
