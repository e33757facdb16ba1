"""Large tables increase task count rather than task size, without changing results."""

import pytest

from stakewatch.plans import behaviour, loads
from stakewatch.session import MAX_TASK_ROWS, MIN_SLICE_ROWS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    max_task_shuffle_rows,
    get_reference_sql,
    transaction,
    write_tables,
)

ROWS, TASK_ROWS = 60_000, 5000


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {
            MAX_TASK_ROWS: TASK_ROWS,
            MIN_SLICE_ROWS: 1000,
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


def stake(number: int) -> tuple:
    """Build a transaction. Stakes rise in runs of ten (a few null); user 0 has every third run."""
    run_id, offset = divmod(number, 10)
    amount = offset + 1 if number % 997 else None
    return transaction(number, run_id if run_id % 3 else 0, amount, number // 2)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    feed_ids = [0, 0, *range(ROWS - 100, ROWS + 400)]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        user_transactions=map(stake, range(ROWS)),
        transaction_feed=[(*stake(row_id), at(0)) for row_id in feed_ids],
    )


def assert_correct_with_bounded_tasks(spark, query, data_dir: str) -> None:
    def run() -> None:
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)

    assert 0 < max_task_shuffle_rows(spark, run) < 2 * TASK_ROWS


def test_user_histories_are_sorted_with_bounded_task_size(spark, data_dir):
    assert_correct_with_bounded_tasks(spark, behaviour.stake_escalation_runs, data_dir)


def test_init_store_validates_and_profiles_with_bounded_task_size(spark, data_dir):
    assert_correct_with_bounded_tasks(spark, loads.init_store, data_dir)


def test_full_load_merges_and_reconciles_with_bounded_task_size(spark, data_dir):
    expected = [
        ("user_transactions", "stored", ROWS, ROWS),
        ("transaction_feed", "unchanged", 102, 101),
        ("transaction_feed", "inserted", 400, 400),
    ]

    def run() -> None:
        assert_same_rows(loads.full_load_run(spark, data_dir), expected)

    assert 0 < max_task_shuffle_rows(spark, run) < 2 * TASK_ROWS
