"""Exact arithmetic on monetary amounts."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, when

from stakewatch.functions.columns import as_column, integer_divide
from stakewatch.rules import TAX_RATE
from stakewatch.schemas import MONEY, MONEY_MEAN

Number = int | float | str | Decimal


def as_fraction(number: Number) -> Fraction:
    """Convert a number to a fraction via its string form, so the float 0.1 is exactly 1/10."""
    return Fraction(str(number))


def decimal_literal(number: Number) -> Column:
    """Build a decimal literal for exact amount comparisons that support predicate pushdown."""
    return lit(Decimal(str(number)))


def to_cents(amount: Column | str = "amount") -> Column:
    """Convert an amount to integer cents via a double, which is fast and exact for ten digits."""
    return rint(as_column(amount).cast("double") * 100).cast("long")


def from_cents(cents: Column, data_type=MONEY) -> Column:
    return (cents.cast("decimal(19,0)") * decimal_literal("0.01")).cast(data_type)


def is_above(threshold: Number, amount: Column | str = "amount") -> Column:
    """Check whether the amount is strictly above the threshold. A null amount yields null."""
    return as_column(amount) > decimal_literal(threshold)


def is_outside_range(
    low_cents: int, high_cents: int, amount: Column | str = "amount"
) -> Column:
    """Check whether the amount is outside an inclusive range. Supports predicate pushdown."""
    low, high = (lit(Decimal(bound).scaleb(-2)) for bound in (low_cents, high_cents))
    return (as_column(amount) < low) | (as_column(amount) > high)


def compute_tax(amount: Column | str = "amount", rate: Number = TAX_RATE) -> Column:
    """Compute the exact tax without rounding to cents."""
    return as_column(amount) * decimal_literal(rate)


def mean_amount(total_cents: Column, count: Column) -> Column:
    """Compute the mean to six decimal places, rounding half away from zero; null if count is 0.

    Uses integer arithmetic because decimal division is several times slower.
    """
    abs_micros = integer_divide(F.abs(total_cents) * 20_000 + count, count * 2)
    signed_micros = when(total_cents < 0, -abs_micros).otherwise(abs_micros)
    mean = signed_micros.cast("decimal(14,0)") * decimal_literal("0.000001")
    return when(count > 0, mean.cast(MONEY_MEAN))
