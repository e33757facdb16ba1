"""Approximate aggregations using mergeable sketches and sampling. Each scans the table once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    month,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    year,
)

from stakewatch.functions.clock import day_of, month_of
from stakewatch.functions.columns import all_not_null
from stakewatch.functions.draws import random_uniform
from stakewatch.functions.moments import amount_mean
from stakewatch.functions.money import is_above, to_cents, from_cents
from stakewatch.rules import HIGH_VALUE, TAX_RATE

# These sketch sizes give a rank error near 0.01%, distinct counts within about 0.5%, and per-user
# counts overestimated by at most 0.022% of all rows.
_QUANTILE_SKETCH_SIZE = 32_768
_DISTINCT_SKETCH_BITS = 15
_TRACKED_USERS = 12_000

# Midpoint between the row share that must be reported (0.1%) and the share that must not (0.05%).
_HEAVY_HITTER_THRESHOLD = 0.00075

# Number of intermediate tasks that merge per-partition sketches before the final single-task merge.
_MERGE_TASKS = 256


def _merge_bucket_id() -> Column:
    return pmod(spark_partition_id(), lit(_MERGE_TASKS))


def approx_amount_quantiles(
    transactions: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate amount quantiles per month and for ``all`` rows, which includes null dates."""
    monthly_sketches = (
        transactions.filter(all_not_null("amount"))
        .withColumn("merge_task", _merge_bucket_id())
        .groupBy(month_of().alias("month"), "merge_task")
        .agg(kll_sketch_agg_bigint(to_cents(), _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    month_name = format_string("%04d-%02d", year("month"), month("month"))
    periods = array_compact(
        array(lit("all"), when(col("month").isNotNull(), month_name))
    )
    estimates = [
        struct(
            lit(permille).alias("permille"),
            kll_sketch_get_n_bigint("sketch").alias("amount_count"),
            from_cents(
                kll_sketch_get_quantile_bigint("sketch", lit(permille / 1000))
            ).alias("amount"),
        )
        for permille in permilles
    ]
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select("period_name", inline(array(*estimates)))
    )


def approx_active_users(transactions: DataFrame) -> DataFrame:
    """Estimate daily active users, plus active and high-value users over a trailing 7 days."""
    high_value_user = when(is_above(HIGH_VALUE), col("user_id"))
    daily_sketches = (
        transactions.filter(all_not_null("user_id", "transaction_date"))
        .withColumn("merge_task", _merge_bucket_id())
        .groupBy(day_of().alias("day"), "merge_task")
        .agg(
            hll_sketch_agg("user_id", _DISTINCT_SKETCH_BITS).alias("users"),
            hll_sketch_agg(high_value_user, _DISTINCT_SKETCH_BITS).alias(
                "high_value_users"
            ),
        )
        .groupBy("day")
        .agg(
            *(hll_union_agg(name).alias(name) for name in ("users", "high_value_users"))
        )
    )
    daily_users = when(col("age") == 0, hll_sketch_estimate("users"))
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("day", "age").alias("txn_day"))
        .agg(
            F.max(daily_users).alias("day_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("week_users"),
            hll_sketch_estimate(hll_union_agg("high_value_users")).alias(
                "week_high_value_users"
            ),
        )
        .filter(all_not_null("day_users"))
    )


def approx_heavy_users(transactions: DataFrame) -> DataFrame:
    """Estimate row counts for heavy hitters: all users above 0.1% of rows, and none below 0.05%."""
    max_items = lit(_TRACKED_USERS)
    partial_sketches = (
        transactions.filter(all_not_null("user_id"))
        .withColumn("merge_task", _merge_bucket_id())
        .groupBy("merge_task")
        .agg(
            call_function("approx_top_k_accumulate", col("user_id"), max_items).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_users = call_function("approx_top_k_estimate", col("sketch"), max_items)
    counts = merged.select(
        inline(top_users).alias("user_id", "approx_count"), "total_rows"
    )
    return counts.filter(
        col("approx_count") > col("total_rows") * _HEAVY_HITTER_THRESHOLD
    )


def sample_transactions(
    transactions: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Sample rows with a non-null amount at rate ``fraction``, deterministically by id and seed."""
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1: {fraction}")
    return transactions.filter(
        col("amount").isNotNull() & (random_uniform(seed) < fraction)
    )


def estimates_from_sample(sample: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return one row with the sample size and the table's estimated high-value count and mean tax."""
    return sample.agg(
        count("*").alias("sample_rows"),
        F.round(count_if(is_above(HIGH_VALUE)) / fraction)
        .cast("long")
        .alias("high_value_count"),
        (amount_mean() * float(TAX_RATE)).alias("avg_tax"),
    )
