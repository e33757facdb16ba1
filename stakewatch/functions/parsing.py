"""Parse raw string fields into typed values.

Each parser trims spaces and returns null for null or invalid input. The parsers are stricter than
Spark's casts, which also accept ``1e3``, ``2024-8-2`` or ``yes``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when

from stakewatch.schemas import MONEY, DEFAULT_MARKER, TIME

# Accepted formats for numbers, timestamps and booleans.
_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)
_TRUE_VALUES = ("true", "t")
_FALSE_VALUES = ("false", "f")


def is_number(text: Column | str) -> Column:
    """Check whether the text is an optionally signed decimal number of any size."""
    return trim(text).rlike(_NUMBER_PATTERN)


def parse_amount(text: Column | str) -> Column:
    """Parse an amount, rounding half away from zero to cents. Return null on overflow."""
    return when(is_number(text), trim(text).try_cast(MONEY))


def parse_timestamp(text: Column | str, default: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss[.ffffff]`` timestamp, or use ``default`` if omitted."""
    trimmed = trim(text)
    return when(trimmed == DEFAULT_MARKER, default).when(
        trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast(TIME)
    )


def parse_boolean(text: Column | str, default: Column) -> Column:
    """Parse a boolean case-insensitively, or use ``default`` if omitted."""
    trimmed = trim(text)
    return (
        when(trimmed == DEFAULT_MARKER, default)
        .when(lower(trimmed).isin(*_TRUE_VALUES), True)
        .when(lower(trimmed).isin(*_FALSE_VALUES), False)
    )
