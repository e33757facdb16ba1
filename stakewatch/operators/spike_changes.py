"""Incremental spike detection for new rows, including arbitrarily late arrivals.

A new row affects only itself and the few rows after it, so only those rows are rescored.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from stakewatch.functions.clock import day_of
from stakewatch.functions.columns import all_not_null
from stakewatch.operators.history import (
    HISTORY_ORDER,
    USER,
    TrailingAmounts,
    UserHistory,
)
from stakewatch.partitioning.joins import skew_safe_join, get_time_bounds
from stakewatch.partitioning.slices import Slices
from stakewatch.rules import HISTORY_ROWS, SPIKE_FACTOR

HISTORY_COLUMNS = ("id", "user_id", "amount", "transaction_date")

_MAX_DATE_SQL = "date'9999-12-31'"


def _prune_history(history: DataFrame) -> DataFrame:
    """Keep each user's rows at or after ``since``, plus the preceding ``HISTORY_ROWS`` rows.

    If ``undated`` is set, also keep the rows with a null date and the first ``HISTORY_ROWS`` after
    them. The input is scanned once, and Spark also applies the per-group limit before the shuffle.
    """
    txn_time = col("transaction_date")
    role = col("role")
    always_keep = coalesce(txn_time >= col("since"), txn_time.isNull() & col("undated"))
    roles = (
        when(always_keep, lit(["kept"]))
        .when(col("undated"), lit(["latest", "earliest"]))
        .otherwise(lit(["latest"]))
    )
    # Each "kept" row gets its own partition and passes the limit; "latest" rows sort descending.
    window = Window.partitionBy(*USER, role, when(role == "kept", col("id")))
    desc_order = (when(role == "latest", col(name)).desc() for name in HISTORY_ORDER)
    return (
        history.withColumn("role", explode(roles))
        .withColumn(
            "place", row_number().over(window.orderBy(*desc_order, *HISTORY_ORDER))
        )
        .filter(col("place") <= HISTORY_ROWS)
        .select(*HISTORY_COLUMNS)
        .distinct()
    )


def arrival_spans(new_rows: DataFrame) -> DataFrame:
    """Return each user's earliest new timestamp (``since``) and a null-date flag (``undated``)."""
    txn_time = col("transaction_date")
    return new_rows.groupBy(*USER).agg(
        F.min(txn_time).alias("since"), bool_or(txn_time.isNull()).alias("undated")
    )


def get_context_rows(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the subset of ``history`` needed to score ``new_rows`` and the rows they affect.

    For each user with new rows, this is every row from the earliest new timestamp onward, plus the
    lookback rows before it. New rows with a null date sort first; they need only the user's undated
    and earliest rows, not the entire history that follows.
    """
    spans = arrival_spans(new_rows)
    return _prune_history(
        skew_safe_join(history.select(*HISTORY_COLUMNS), spans, USER, nulls_match=True)
    )


def with_expiry(history: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Add the expiry date ``needed_until``. New rows dated after it can be scored without this row.

    The expiry is the date of the user's third following row. A user's last rows never expire, nor
    do the first ones, because new rows with a null date sort ahead of them. Adding rows can only
    make the true expiry earlier, so a date computed from partial history remains safe.

    Pass the history's ``slices`` if they have been planned already.
    """
    slices = slices or Slices.plan(history, USER, HISTORY_ORDER)
    lead_time = lead("transaction_date", HISTORY_ROWS).over(slices.window)
    lag_time = lag("transaction_date", HISTORY_ROWS).over(slices.window)
    expiry_date = coalesce(
        when(lag_time.isNotNull(), day_of(lead_time)), expr(_MAX_DATE_SQL)
    )
    return slices.label(history).select(
        *HISTORY_COLUMNS, expiry_date.alias("needed_until")
    )


def filter_unexpired(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Keep the :func:`with_expiry` rows that ``new_rows`` may need, using predicate pushdown."""
    earliest, _ = get_time_bounds(arrival_spans(new_rows), "since", timedelta())
    return history.filter(
        col("needed_until") >= coalesce(day_of(earliest), expr(_MAX_DATE_SQL))
    )


def mark_arrivals(context_rows: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Union the new rows with any stored context rows, adding an ``is_new`` flag."""
    flagged_rows = new_rows.select(*HISTORY_COLUMNS, lit(True).alias("is_new"))
    if context_rows is None:
        return flagged_rows
    return flagged_rows.unionByName(context_rows.withColumn("is_new", lit(False)))


def spike_changes(flagged_rows: DataFrame, old_spikes: DataFrame) -> DataFrame:
    """Return the rows whose result differs from ``old_spikes``, with their new ``avg_last_3``.

    ``change_type`` is ``added``, ``removed`` or ``revised`` (still a spike, but with a new mean).
    ``old_spikes`` covers only stored rows, so a new row counts as a change only if it is a spike.
    """
    history = UserHistory(flagged_rows, HISTORY_ROWS)
    trailing = TrailingAmounts(HISTORY_ROWS)
    follows_arrival = F.max("is_new").over(
        history.window.rowsBetween(-HISTORY_ROWS, -1)
    )
    is_spike = trailing.is_spike(SPIKE_FACTOR)
    affected = (
        history.with_columns(trailing, follows_arrival=follows_arrival)
        .filter(when(col("is_new"), is_spike).otherwise(col("follows_arrival")))
        .withColumns({"avg_last_3": trailing.mean, "is_spike": is_spike})
    )
    # Six decimal places are enough to distinguish any two different means of up to three amounts.
    old_mean = col("old_mean")
    change_type = (
        when(old_mean.isNull(), when(col("is_spike"), "added"))
        .when(~col("is_spike"), "removed")
        .when(old_mean != col("avg_last_3"), "revised")
    )
    old_means = old_spikes.select("id", col("avg_last_3").alias("old_mean"))
    return (
        affected.join(old_means, "id", "left")
        .select(*HISTORY_COLUMNS, "avg_last_3", change_type.alias("change_type"))
        .filter(all_not_null("change_type"))
    )
