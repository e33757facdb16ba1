"""Running totals and row numbers that avoid moving a whole table or group into one task.

A window computes the running total within each slice. The contribution of preceding slices comes
from an offset table with one row per slice, which is aggregated before any shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lit

from stakewatch.functions.columns import as_column
from stakewatch.partitioning.joins import null_safe_join
from stakewatch.partitioning.slices import SLICE, Slices


class Aggregator(NamedTuple):
    """An aggregate function paired with a function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: coalesce(left + right, left, right))
MAX = Aggregator(F.max, greatest)


def carried(name: str) -> str:
    """Return the name of a value's offset column in the :func:`compute_slice_offsets` output."""
    return f"_carried_{name}"


def compute_slice_offsets(
    labelled_df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    aggregator: Aggregator = SUM,
) -> DataFrame:
    """For each slice of a group, aggregate every value over the group's preceding slices."""
    slice_totals_df = labelled_df.groupBy(*keys, SLICE).agg(
        *(aggregator.aggregate(value).alias(name) for name, value in values.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_totals_df.select(
        *keys,
        SLICE,
        *(
            aggregator.aggregate(name).over(preceding_window).alias(carried(name))
            for name in values
        ),
    )


def apply_slice_offsets(
    df: DataFrame,
    offsets_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    aggregator: Aggregator = SUM,
) -> DataFrame:
    """Combine within-slice aggregates with the offsets from :func:`compute_slice_offsets`."""
    joined_df = null_safe_join(df, offsets_df, [*keys, SLICE], "left")
    totals = {
        name: aggregator.combine(col(carried(name)), col(name)) for name in value_cols
    }
    return joined_df.withColumns(totals).drop(*map(carried, value_cols))


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    keys: Sequence[str] = (),
    aggregator: Aggregator = SUM,
) -> DataFrame:
    """Add a running aggregate of each value per group, up to and including the current row.

    ``df`` is evaluated more than once and must be deterministic.
    """
    slices = Slices.plan(df, keys, order_by)
    labelled_df = slices.label(df)
    running_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    result_df = slices.gather(labelled_df).withColumns(
        {
            name: aggregator.aggregate(value).over(running_window)
            for name, value in values.items()
        }
    )
    if slices.cut_count:
        # Safe to broadcast: at most two rows per slice, and MAX_SLICES caps the slice count.
        offsets_df = compute_slice_offsets(
            labelled_df.filter(slices.in_cut_group()), keys, values, aggregator
        )
        result_df = apply_slice_offsets(
            result_df, broadcast(offsets_df), keys, list(values), aggregator
        )
    return result_df.drop(SLICE)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in ascending order, nulls first. The sort key must be unique."""
    sort_keys = {f"_order_{i}": as_column(key) for i, key in enumerate(order_by)}
    numbered_df = running_totals(
        df.withColumns(sort_keys), list(sort_keys), {name: lit(1)}
    )
    return numbered_df.withColumn(name, col(name) + (start - 1)).drop(*sort_keys)
