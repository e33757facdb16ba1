"""The overall mean and standard deviation of amounts, used by the z-score detectors."""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stakewatch.functions.moments import moment_sums
from stakewatch.functions.money import Number, as_fraction, to_cents, is_outside_range
from stakewatch.rules import Z_THRESHOLD


@dataclass(frozen=True)
class Baseline:
    """The exact count, sum and sum of squares of a set of amounts, in cents.

    Exact sums reduce a z-score test to a range predicate on the amount. The range is the same on
    any cluster, and the predicate can be pushed down to Parquet and database scans.
    """

    count: int
    total: int
    squares: int

    @classmethod
    def of(cls, transactions: DataFrame) -> "Baseline":
        """Aggregate the non-null amounts in one pass."""
        return cls.from_sums(*transactions.agg(*moment_sums()).first())

    @classmethod
    def from_sums(
        cls, count: int | None, total: Decimal | None, squares: Decimal | None
    ) -> "Baseline":
        if not count:
            return cls(0, 0, 0)
        return cls(count, int(Fraction(total) * 100), int(Fraction(squares) * 100**2))

    @property
    def variance(self) -> Fraction:
        """The sample variance in cents squared, or 0 with fewer than two amounts."""
        if self.count < 2:
            return Fraction(0)
        return Fraction(
            self.count * self.squares - self.total**2, self.count * (self.count - 1)
        )

    def normal_range(self, threshold: Number = Z_THRESHOLD) -> tuple[int, int] | None:
        """Return the min and max cents scoring at most ``threshold``, or None if variance is 0."""
        if threshold < 0:
            raise ValueError(f"The threshold must not be negative: {threshold}")
        if not self.variance:
            return None
        margin = math.isqrt(
            math.floor((as_fraction(threshold) * self.count) ** 2 * self.variance)
        )
        return (
            -((margin - self.total) // self.count),
            (self.total + margin) // self.count,
        )

    def is_anomaly(self, threshold: Number = Z_THRESHOLD) -> Column:
        """Check whether ``amount`` scores strictly above ``threshold``; never true for nulls."""
        bounds = self.normal_range(threshold)
        return is_outside_range(*bounds) if bounds else lit(False)

    def z_score(self, mean_decimals: int | None = None) -> Column:
        """Return the absolute z-score of ``amount``, or null if the variance is 0.

        If ``mean_decimals`` is set, the mean is first rounded to that many decimal places, with
        halves rounded away from zero.
        """
        if not self.variance:
            return lit(None).cast("double")
        mean = Fraction(self.total, self.count)
        if mean_decimals is not None:
            rounding_unit = Fraction(100, 10**mean_decimals) * (-1 if mean < 0 else 1)
            mean = math.floor(mean / rounding_unit + Fraction(1, 2)) * rounding_unit
        int_mean = round(mean)
        return F.abs(to_cents() - int_mean - float(mean - int_mean)) / math.sqrt(
            self.variance
        )
