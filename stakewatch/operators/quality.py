"""Data quality checks for constraints that files don't enforce: keys, lengths and foreign keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.literals import literal_dataframe
from stakewatch.functions.parsing import is_number, parse_amount
from stakewatch.partitioning.distinct import distinct_count, sample_hot_values
from stakewatch.partitioning.joins import fits_broadcast, skew_safe_join
from stakewatch.partitioning.sizing import is_large
from stakewatch.partitioning.slices import SLICE, Slices
from stakewatch.schemas import (
    ACCOUNT_LENGTHS,
    ACCOUNT_REQUIRED,
    COUNT,
    ID,
    TEXT,
    schema,
)
from stakewatch.sources.scratch import materialize

_PROFILE_STATS_SCHEMA = schema(
    column_name=TEXT,
    row_count=COUNT,
    null_count=COUNT,
    distinct_count=COUNT,
    last_id=ID,
)


def orphan_rows(df: DataFrame, accounts: DataFrame, row_id: str = "id") -> DataFrame:
    """Return the rows whose non-null ``user_id`` has no matching account.

    If the accounts are too large to broadcast, only the distinct user ids are anti-joined against
    them, which still avoids shuffling the full rows.
    """
    user_rows = df.filter(all_not_null("user_id"))
    known_ids = accounts.select(col("id").alias("user_id"))
    if fits_broadcast(known_ids):
        return user_rows.join(broadcast(known_ids), "user_id", "left_anti").select(
            df.columns
        )
    unknown_ids = materialize(
        user_rows.select("user_id").distinct().join(known_ids, "user_id", "left_anti")
    )
    orphans = skew_safe_join(
        user_rows, unknown_ids, ["user_id"], "left_semi", row_id=row_id
    )
    return orphans.select(df.columns)


def _violation(column: str, rule: str, count: Column) -> Column:
    return struct(
        lit(column).alias("column_name"),
        lit(rule).alias("rule_name"),
        count.alias("violations"),
    )


def _checks_from_profile(
    profile: DataFrame, key: str, not_null: Sequence[str]
) -> DataFrame:
    """Derive the ``not_null`` and ``unique`` check results from a :func:`column_profile`."""

    def build_check(name: str, rule: str, count: Column) -> Column:
        return _violation(name, rule, F.max(when(col("column_name") == name, count)))

    null_count = col("null_count")
    duplicates = col("row_count") - null_count - col("distinct_count")
    checks = [build_check(name, "not_null", null_count) for name in not_null]
    return profile.agg(
        array(*checks, build_check(key, "unique", duplicates)).alias("checks")
    )


def constraint_report(
    df: DataFrame,
    key: str | None = None,
    not_null: Sequence[str] = (),
    max_length: Mapping[str, int] | None = None,
    decimals: Sequence[str] = (),
    accounts: DataFrame | None = None,
    copies_share: str | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return the number of ``violations`` for each column and rule, including zero counts.

    ``key`` must be ``unique``. Each column in ``decimals``, whether string or numeric, must be a
    ``number`` in the valid amount ``range``. If ``accounts`` is given, ``user_id`` is checked as a
    ``foreign_key``. Nulls violate only ``not_null``. ``copies_share`` names a deduplication key:
    rows with the same value in that column are counted once.

    Pass the input's :func:`column_profile` as ``profile`` to reuse its distinct and null counts.
    It is ignored when ``copies_share`` is set, because the profile includes duplicate rows.
    """

    def count_rows(condition: Column) -> Column:
        if copies_share is None:
            return count_if(condition)
        return count_distinct(when(condition, col(copies_share)))

    reports, checks = [], []
    if key and profile is not None and copies_share is None:
        reports.append(_checks_from_profile(profile, key, not_null))
    else:
        checks += [
            _violation(name, "not_null", count_rows(col(name).isNull()))
            for name in not_null
        ]
        if key:
            duplicates = count_rows(col(key).isNotNull()) - distinct_count(
                df, df.count(), key
            )
            checks.append(_violation(key, "unique", duplicates))
    for name, limit in (max_length or {}).items():
        checks.append(_violation(name, "max_length", count_rows(length(name) > limit)))
    for name in decimals:
        text = col(name).cast("string")
        is_out_of_range = is_number(text) & parse_amount(text).isNull()
        checks.append(_violation(name, "number", count_rows(~is_number(text))))
        checks.append(_violation(name, "range", count_rows(is_out_of_range)))
    if checks:
        reports.append(df.agg(array(*checks).alias("checks")))
    if accounts is not None:
        orphans = orphan_rows(df, accounts, copies_share or "id")
        check = _violation("user_id", "foreign_key", count_rows(lit(True)))
        reports.append(orphans.agg(array(check).alias("checks")))
    if not reports:
        raise ValueError("A constraint report needs at least one rule.")
    return reduce(DataFrame.union, reports).select(inline("checks"))


def account_violations(
    accounts: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Return the constraint report for the accounts table."""
    return constraint_report(
        accounts, "id", ACCOUNT_REQUIRED, ACCOUNT_LENGTHS, profile=profile
    )


def union_with_table_name(**results: DataFrame) -> DataFrame:
    """Union DataFrames with the same schema, prepending a ``table_name`` column."""
    labelled = (
        df.select(lit(name).alias("table_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def column_profile(df: DataFrame) -> DataFrame:
    """Return null and distinct counts per column, along with the table's row count and next id.

    The statistics are computed eagerly, so using the result does not rescan ``df``.
    """
    spark, columns = df.sparkSession, df.columns
    # Aggregate separately: combined with the distinct counts, these would be buffered per value.
    row_count, last_id, *non_null_counts = df.agg(
        F.count("*"), F.max("id"), *map(F.count, columns)
    ).first()
    sample = sample_hot_values(df, row_count) if is_large(spark, row_count) else None
    cardinalities = df.agg(
        *(distinct_count(df, row_count, name, sample) for name in columns)
    ).first()
    stats = [
        (name, row_count, row_count - non_null_count, cardinality, last_id or 0)
        for name, non_null_count, cardinality in zip(
            columns, non_null_counts, cardinalities
        )
    ]
    profile = literal_dataframe(spark, stats, _PROFILE_STATS_SCHEMA)
    return profile.withColumn("next_id", col("last_id") + 1).drop("last_id")


def duplicate_transactions(transactions: DataFrame) -> DataFrame:
    """Return rows with the same user, amount and time as a lower id, e.g. from repeated inserts.

    ``first_id`` identifies the original row, and ``group_size`` includes it. Typical groups use a
    window after one shuffle. Skewed groups are sliced and get their statistics from an aggregation.
    """
    keys = ["user_id", "amount", "transaction_date"]
    candidates = transactions.select("id", *keys).filter(all_not_null(*keys))
    slices = Slices.plan(candidates, keys, ["id"])
    labelled = slices.label(candidates)
    aggregates = {"first_id": F.min("id"), "group_size": F.count("*")}
    slice_window = Window.partitionBy(*keys, SLICE)
    with_stats = slices.gather(labelled).withColumns(
        {name: expr.over(slice_window) for name, expr in aggregates.items()}
    )
    if slices.cut_count:
        # Safe to broadcast: one row per split group, and MAX_SLICES limits the number of splits.
        skewed = labelled.filter(slices.in_cut_group()).groupBy(*keys)
        group_stats = skewed.agg(
            *(expr.alias(f"whole_{name}") for name, expr in aggregates.items())
        )
        with_stats = with_stats.join(broadcast(group_stats), keys, "left").withColumns(
            {name: coalesce(f"whole_{name}", name) for name in aggregates}
        )
    duplicates = with_stats.filter(col("id") != col("first_id"))
    return duplicates.select("id", "first_id", *keys, "group_size")
