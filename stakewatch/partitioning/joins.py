"""Join helpers for large tables, with skew handling and range pruning."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, octet_length, sequence
from pyspark.sql.types import StringType

from stakewatch.functions.clock import day_of
from stakewatch.partitioning.slices import SLICE, Slices
from stakewatch.session import max_broadcast_bytes

MIN_ID = -(2**63)
MAX_ID = 2**63 - 1

# Memory used by a broadcast hash table per row and per column, excluding string data.
_ROW_BYTES = 32
_COLUMN_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df``, including string data, and return whether it is small enough to broadcast."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    count, *string_bytes = df.agg(
        F.count("*"), *(F.sum(octet_length(c)) for c in string_cols)
    ).first()
    size = count * (_ROW_BYTES + _COLUMN_BYTES * len(df.columns)) + sum(
        filter(None, string_bytes)
    )
    return size <= max_broadcast_bytes(df.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality, keeping one copy of each join key."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def sliced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str = "id",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skewed keys in ``left``.

    Hot keys in ``left`` are sliced by its long column ``row_id``. Only the ``right`` rows with
    those keys are replicated, once per slice. ``left`` is evaluated more than once.
    """
    join = null_safe_join if nulls_match else type(left).join
    slices = Slices.plan(left, keys, [row_id])
    if not slices.cut_count:
        return join(left, right, list(keys), how)
    for name, bound in (("_first", MIN_ID), ("_last", MAX_ID)):
        right = slices.label(right, name, **{row_id: lit(bound)})
    right = right.withColumn(SLICE, explode(sequence("_first", "_last")))
    return join(
        slices.label(left), right.drop("_first", "_last"), [*keys, SLICE], how
    ).drop(SLICE)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    row_id: str = "id",
    nulls_match: bool = False,
) -> DataFrame:
    """Use a broadcast join if ``right`` is small enough, falling back to :func:`sliced_join`.

    Both sides are evaluated more than once, so materialize them first if they are expensive.
    """
    if not fits_broadcast(right):
        return sliced_join(
            left, right, keys, how, row_id=row_id, nulls_match=nulls_match
        )
    join = null_safe_join if nulls_match else type(left).join
    return join(left, broadcast(right), list(keys), how)


def filter_by_key_range(
    existing_df: DataFrame, incoming_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the existing rows between the minimum and maximum incoming key.

    Keys increase over time, so this filter lets the scan skip most historical data.
    """
    min_key, max_key = incoming_df.agg(F.min(key), F.max(key)).first()
    return existing_df.filter(col(key).between(min_key, max_key))


def get_time_bounds(
    incoming_df: DataFrame, time_col: str, margin: timedelta
) -> list[Column]:
    """Return the min and max incoming timestamps, widened by ``margin``, as filter literals."""
    bounds = (F.min(time_col) - lit(margin), F.max(time_col) + lit(margin))
    bound_strings = incoming_df.agg(*(bound.cast("string") for bound in bounds)).first()
    return [lit(value).cast("timestamp_ntz") for value in bound_strings]


def filter_by_date_range(
    existing_df: DataFrame, incoming_df: DataFrame, time_col: str, margin: timedelta
) -> DataFrame:
    """Return the existing rows whose ``day`` overlaps the range from :func:`get_time_bounds`.

    The ``day`` column is needed because Spark can skip Parquet pages by date, but not by
    ``timestamp_ntz``.
    """
    date_bounds = map(day_of, get_time_bounds(incoming_df, time_col, margin))
    return existing_df.filter(col("day").between(*date_bounds)).drop("day")


def get_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key: str = "id"
) -> DataFrame:
    """Return the deduplicated incoming rows whose key is not in ``existing_df``.

    Rows with the same key are assumed to be identical.
    """
    existing_keys_df = filter_by_key_range(existing_df.select(key), incoming_df, key)
    return incoming_df.distinct().join(existing_keys_df, key, "left_anti")
