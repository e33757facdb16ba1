"""Means, sample standard deviations and z-scores of amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    sqrt,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from stakewatch.functions.columns import as_column
from stakewatch.functions.money import Number, to_cents, from_cents
from stakewatch.schemas import MONEY_TOTAL

# Conservative bound on the relative floating-point error of a mean or standard deviation.
_FLOAT_TOLERANCE = 1e-14


def amount_mean(amount: Column | str = "amount") -> Column:
    """Return an aggregate for the unrounded mean, as a double."""
    return avg(to_cents(amount)) / 100


def amount_std(amount: Column | str = "amount") -> Column:
    """Return an aggregate for the sample standard deviation, exactly 0 if all amounts are equal.

    Merging the partial aggregates of ``stddev_samp`` can leave a small rounding error in that case.
    """
    cents = to_cents(amount)
    all_equal = (F.count(cents) > 1) & (F.min(cents) == F.max(cents))
    return when(all_equal, 0.0).otherwise(stddev_samp(cents) / 100)


def squared(amount: Column | str = "amount") -> Column:
    return (as_column(amount) * as_column(amount)).cast("decimal(28,4)")


def moment_sums(
    amount: Column | str = "amount", weight: str | None = None
) -> list[Column]:
    """Return the ``amount_count``, ``total_amount`` and ``total_squares`` aggregates.

    The sums are exact, so partial results can be merged in any order. ``weight`` names a column
    of frequency weights: the number of records that each row represents.
    """
    value = as_column(amount)
    square = squared(amount)
    count = F.count(amount)
    if weight:
        count = zeroifnull(F.sum(when(value.isNotNull(), col(weight))))
        value = value * col(weight)
        square = square * col(weight)
    return [
        count.alias("amount_count"),
        F.sum(value).alias("total_amount"),
        F.sum(square).alias("total_squares"),
    ]


def mean_from_sums() -> Column:
    """Compute the mean from the :func:`moment_sums` columns."""
    return try_divide(col("total_amount").cast("double"), col("amount_count"))


def std_from_sums() -> Column:
    """Compute the sample standard deviation from the :func:`moment_sums` columns.

    The sum of squares is first centered on the mean rounded to cents, using decimal arithmetic,
    to avoid catastrophic cancellation after the cast to double.
    """
    count = col("amount_count")
    total = col("total_amount").cast(MONEY_TOTAL)
    shift = from_cents(to_cents(mean_from_sums()))
    shifted_sum = (total - count * shift).cast(MONEY_TOTAL)
    shifted_sum_squares = col("total_squares") - shift * (total + shifted_sum)
    centered_sum_squares = (
        shifted_sum_squares.cast("double") - F.pow(shifted_sum, 2) / count
    )
    return when(count > 1, sqrt(centered_sum_squares / (count - 1)))


def z_score(amount: Column | str, mean: Column | str, std: Column | str) -> Column:
    """Return the absolute z-score, or null if the standard deviation is null or 0."""
    return try_divide(
        F.abs(as_column(amount).cast("double") - as_column(mean)), as_column(std)
    )


def exceeds_z_threshold(
    amount: Column | str, mean: str, std: str, threshold: Number
) -> Column:
    """Check whether :func:`z_score` exceeds ``threshold`` by more than floating-point error."""
    deviation = F.abs(as_column(amount).cast("double") - col(mean))
    deviation_lower_bound = (
        deviation * (1 - _FLOAT_TOLERANCE) - F.abs(mean) * _FLOAT_TOLERANCE
    )
    return try_divide(deviation_lower_bound, std) > float(threshold)
