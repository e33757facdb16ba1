"""Window calculations over each user's transactions in chronological order."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from stakewatch.functions.money import Number, as_fraction, to_cents, mean_amount
from stakewatch.partitioning.slices import IS_OVERLAP, Slices

# Rows with a null user_id share one history. Null dates sort first within each history.
USER = ("user_id",)
HISTORY_ORDER = ("transaction_date", "id")

_CENTS = "_cents"


class TrailingAmounts(NamedTuple):
    """Sum and count of the non-null amounts in a window of up to ``rows`` preceding rows.

    Rows with a null amount still count toward the window size. :meth:`UserHistory.with_columns`
    adds the two columns that :attr:`mean` and :meth:`is_spike` read, so each is computed only once.
    """

    rows: int

    @property
    def total_cents(self) -> str:
        return f"_total_cents_{self.rows}"

    @property
    def amount_count(self) -> str:
        return f"_amount_count_{self.rows}"

    def columns(self, window: WindowSpec) -> dict[str, Column]:
        if self.rows < 1:
            raise ValueError(f"A history needs at least one row: {self.rows}")
        frame = window.rowsBetween(-self.rows, -1)
        return {
            self.total_cents: F.sum(_CENTS).over(frame),
            self.amount_count: count(_CENTS).over(frame),
        }

    @property
    def mean(self) -> Column:
        """The trailing mean to six decimal places, or null if the window has no amounts."""
        return mean_amount(col(self.total_cents), col(self.amount_count))

    def is_spike(self, factor: Number) -> Column:
        """Return whether the amount is strictly above ``factor`` times the exact trailing mean."""
        numerator, denominator = as_fraction(factor).as_integer_ratio()
        if denominator > 10_000:
            raise ValueError(f"A factor may have at most four decimals: {factor}")
        scaled_cents = to_cents() * col(self.amount_count) * denominator
        return coalesce(scaled_cents > col(self.total_cents) * numerator, lit(False))


class UserHistory:
    """Computes window columns over at most ``lookback`` preceding rows per user.

    This takes one shuffle, and skewed users are split across tasks. The transactions are counted
    and sampled first, so the input must be deterministic. Pass ``slices`` to skip those two passes;
    it must have been planned for the same rows and ``lookback``.
    """

    def __init__(
        self, transactions: DataFrame, lookback: int, slices: Slices | None = None
    ):
        slices = slices or Slices.plan(transactions, USER, HISTORY_ORDER, lookback)
        self.window = slices.window
        self._rows = slices.with_lookback(transactions).withColumn(_CENTS, to_cents())

    def with_columns(self, *trailing: TrailingAmounts, **columns: Column) -> DataFrame:
        """Return the rows with their slice, trailing aggregates and columns over :attr:`window`."""
        for amounts in trailing:
            columns |= amounts.columns(self.window)
        return (
            self._rows.withColumns(columns)
            .filter(~col(IS_OVERLAP))
            .drop(IS_OVERLAP, _CENTS)
        )
