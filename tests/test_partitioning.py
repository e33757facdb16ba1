"""Slicing bounds task size under key skew without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, when

from stakewatch.partitioning.joins import fits_broadcast, skew_safe_join, get_new_rows
from stakewatch.partitioning.running import MAX, add_row_numbers, running_totals
from stakewatch.partitioning.slices import IS_OVERLAP, MAX_SLICES, SLICE, Slices
from stakewatch.schemas import ID, TEXT, schema
from stakewatch.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from stakewatch.sources.inputs import read_transactions
from stakewatch.sources.synthetic import generate_transactions
from tests.support import assert_same_rows, make_df, transaction, to_tuples

ORDER = ["transaction_date", "id"]


@pytest.fixture
def transactions(spark, awkward_dir):
    return read_transactions(spark, awkward_dir)


def make_skewed_transactions(spark, num_rows):
    """Generate rows with one user and timestamp, so no key or time bucket can split them."""
    timestamp = expr("timestamp_ntz'2024-01-01 03:00:00.417203'")
    return generate_transactions(spark, num_rows).withColumn(
        "transaction_date", timestamp
    )


def test_hot_key_with_single_timestamp_is_sliced_evenly(spark, configure):
    configure({MIN_SLICE_ROWS: 1000})
    df = make_skewed_transactions(spark, 128_000)
    sliced_df = Slices.plan(df, ["user_id"], ORDER, lookback=3).with_lookback(df)
    sizes = sliced_df.groupBy(SLICE).agg(count("*"), count_if(IS_OVERLAP)).collect()
    assert max(size for _, size, _ in sizes) < 2 * 128_000 / 64
    assert all(overlap >= 3 for slice_id, _, overlap in sizes if slice_id)
    assert sum(size - overlap for _, size, overlap in sizes) == 128_000


def test_unskewed_groups_are_not_sliced(spark, configure):
    configure({MIN_SLICE_ROWS: 1000})
    df = generate_transactions(spark, 50_000, users=500)
    assert Slices.plan(df, ["user_id"], ["id"]).cut_count == 0


def test_slicing_plans_and_runs_at_max_slices(spark, configure):
    configure({MIN_SLICE_ROWS: 1, "spark.sql.shuffle.partitions": 100_000})
    df = make_skewed_transactions(spark, 2 * MAX_SLICES)
    slices = Slices.plan(df, ["user_id"], ORDER)
    assert slices.cut_count == MAX_SLICES - 1
    assert slices.label(df).filter(col(SLICE) != floor((col("id") - 1) / 2)).isEmpty()


@pytest.mark.parametrize("keys", [[], ["user_id"], ["user_id", "is_fraud"]])
def test_running_totals_match_plain_window(as_if_large, transactions, keys):
    window = Window.partitionBy(*keys).orderBy(*ORDER)
    assert_same_rows(
        running_totals(transactions, ORDER, {"total": col("amount")}, keys),
        transactions.withColumn("total", F.sum("amount").over(window)),
    )


def test_running_max_carries_across_all_null_slices(as_if_large, transactions):
    sparse_amount = when(col("amount") > 4000, col("amount"))
    window = Window.partitionBy("user_id").orderBy(*ORDER)
    assert_same_rows(
        running_totals(transactions, ORDER, {"top": sparse_amount}, ["user_id"], MAX),
        transactions.withColumn("top", F.max(sparse_amount).over(window)),
    )


def test_row_numbers_are_ordered_and_consecutive(as_if_large, transactions):
    numbered_df = add_row_numbers(
        transactions.select("id"), [-col("id")], "number", start=5
    )
    ids = sorted((row.id for row in transactions.collect()), reverse=True)
    assert to_tuples(numbered_df) == [
        (row_id, n) for n, row_id in enumerate(ids, start=5)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_join_matches_plain_join(spark, as_if_large, transactions, how):
    rows = [(1, "a"), (1, "b"), (2, None), (None, "c")]
    notes_df = make_df(spark, rows, schema(user_id=ID, note=TEXT))
    joined_df = skew_safe_join(transactions, notes_df, ["user_id"], how)
    assert_same_rows(joined_df, transactions.join(notes_df, "user_id", how))


def test_fits_broadcast_accounts_for_string_size(spark, configure):
    configure({MAX_BROADCAST_BYTES: 1000})
    assert fits_broadcast(make_df(spark, [("short",), (None,)], schema(note=TEXT)))
    assert not fits_broadcast(make_df(spark, [("long" * 300,)], schema(note=TEXT)))


def test_get_new_rows_deduplicates_and_excludes_existing_ids(spark):
    incoming_df = make_df(spark, [transaction(n) for n in (2, 3, 3, 9)])
    existing_df = make_df(
        spark, [transaction(1), transaction(2, amount=5), transaction(10)]
    )
    assert_same_rows(
        get_new_rows(incoming_df, existing_df), [transaction(3), transaction(9)]
    )
