"""Exact order statistics from counts per distinct amount.

Pre-aggregating reduces the data before any shuffle and removes skew caused by frequent amounts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.money import to_cents
from stakewatch.partitioning.running import apply_slice_offsets, compute_slice_offsets
from stakewatch.partitioning.slices import SLICE

# Slice width in cents. Amounts have ten digits, so this bounds both slice size and slice count.
_SLICE_WIDTH = 2**17


def amount_histogram(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``row_count`` of each distinct non-null amount, as ``cents``, within ``keys``."""
    return (
        transactions.filter(all_not_null("amount"))
        .groupBy(*keys, to_cents().alias("cents"))
        .agg(count("*").alias("row_count"))
    )


def add_cumulative_sums(
    histogram: DataFrame, values: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of each value within its group, ordered by ascending ``cents``."""
    sliced = histogram.withColumn(SLICE, floor(col("cents") / _SLICE_WIDTH))
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy("cents")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums = sliced.withColumns(
        {name: F.sum(v).over(running_window) for name, v in values.items()}
    )
    return apply_slice_offsets(
        local_sums, compute_slice_offsets(sliced, keys, values), keys, list(values)
    )


def get_cents_at_ranks(
    histogram: DataFrame, ranks: Sequence[int], weight: Column
) -> list[int]:
    """Return the ``cents`` at the given 1-based ranks, counting each value ``weight`` times."""
    max_rank = col("last_place")
    ranked = add_cumulative_sums(histogram, {"last_place": weight})
    return list(
        ranked.agg(
            *(F.min(when(max_rank >= rank, col("cents"))) for rank in ranks)
        ).first()
    )
