"""Detection of gradual stake escalation (tilt): runs of strictly increasing stakes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from stakewatch.functions.money import Number, decimal_literal
from stakewatch.operators.history import UserHistory
from stakewatch.partitioning.slices import SLICE
from stakewatch.rules import SPIKE_FACTOR
from stakewatch.schemas import MONEY_TOTAL


def _find_partial_runs(transactions: DataFrame) -> DataFrame:
    """Aggregate the partial runs within each slice, with no shuffle beyond the window's own.

    A partial run with ``piece`` 0 continues a run from the previous slice. It is ``at_edge`` if it
    contains the last row of its slice, and so may continue in the next.
    """
    history = UserHistory(transactions, lookback=1)
    window, amount = history.window, col("amount")
    prev_amount = lag(amount).over(window)
    next_amount = lead(amount).over(window)
    flagged = history.with_columns(
        rises=coalesce((prev_amount > 0) & (amount > prev_amount), lit(False)),
        next_rises=next_amount > amount,
        at_edge=lead("id").over(window).isNull(),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        flagged.filter(
            (amount > 0) & (col("rises") | col("next_rises") | col("at_edge"))
        )
        .withColumns(
            {
                "piece": count_if(~col("rises")).over(running_window),
                "step": row_number().over(window),
            }
        )
        .groupBy("user_id", SLICE, "piece")
        .agg(
            min_by("id", "step").alias("first_id"),
            max_by("id", "step").alias("last_id"),
            count("*").alias("row_count"),
            F.min(amount).alias("first_amount"),
            F.max(amount).alias("last_amount"),
            F.sum(amount).alias("total_amount"),
            bool_or("at_edge").alias("at_edge"),
        )
    )


def _merge_partial_runs(partial_runs: DataFrame, is_complete: Column) -> DataFrame:
    """Merge partial runs across slice boundaries.

    Each window partition holds at most two partial runs per slice.
    """
    cross_slice_window = (
        Window.partitionBy("user_id", "whole_run")
        .orderBy(SLICE, "piece")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partial_runs.withColumn("whole_run", when(is_complete, col("first_id")))
        .withColumn("run", count_if(col("piece") > 0).over(cross_slice_window))
        .groupBy("user_id", "whole_run", "run")
        .agg(
            min_by("first_id", SLICE).alias("first_id"),
            max_by("last_id", SLICE).alias("last_id"),
            F.sum("row_count").alias("row_count"),
            F.min("first_amount").alias("first_amount"),
            F.max("last_amount").alias("last_amount"),
            F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
        )
    )


def stake_escalation_runs(
    transactions: DataFrame, min_rows: int = 4, factor: Number = SPIKE_FACTOR
) -> DataFrame:
    """Return runs of at least ``min_rows`` rows whose last amount exceeds ``factor`` times the first.

    A run is a maximal sequence of a user's consecutive rows with positive, strictly increasing
    amounts.
    """
    if min_rows < 2:
        raise ValueError(f"A rising run has at least two rows: {min_rows}")
    is_escalation = (col("row_count") >= min_rows) & (
        col("last_amount") > col("first_amount") * decimal_literal(factor)
    )
    is_complete = (col("piece") > 0) & ~col("at_edge")
    partial_runs = _find_partial_runs(transactions).filter(is_escalation | ~is_complete)
    runs = _merge_partial_runs(partial_runs, is_complete).filter(is_escalation)
    return runs.select(
        "first_id",
        "last_id",
        "user_id",
        "row_count",
        "first_amount",
        "last_amount",
        "total_amount",
    )
