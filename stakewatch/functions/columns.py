"""Helpers for building column expressions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to avoid deep nesting."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return call_function("div", dividend, lit(divisor))
