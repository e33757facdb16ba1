"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` interpret their arguments in the session time zone, which
shifts timestamps that fall in a daylight saving gap.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, hour, lit, make_dt_interval, trunc

from stakewatch.functions.columns import as_column, integer_divide

MICROSECOND = timedelta(microseconds=1)


def time_bucket(time: Column | str, unit: timedelta = MICROSECOND) -> Column:
    """Return the timestamp's bucket index: the number of whole units since 0001-01-01."""
    elapsed = as_column(time) - expr("timestamp_ntz'0001-01-01 00:00:00'")
    return integer_divide(elapsed, lit(unit))


def day_of(time: Column | str = "transaction_date") -> Column:
    return as_column(time).cast("date")


def month_of(time: Column | str = "transaction_date") -> Column:
    """Return the first day of the month."""
    return trunc(day_of(time), "month")


def hour_start(time: Column | str = "transaction_date") -> Column:
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))
