"""Jobs limit table scans, and sharing work between steps does not change results."""

import pytest

from stakewatch.jobs.spike_table import SpikeTable
from stakewatch.jobs.store import Store, init_store
from stakewatch.operators.quality import constraint_report
from stakewatch.operators.spike_changes import mark_arrivals, spike_changes, with_expiry
from stakewatch.operators.spikes import spikes
from stakewatch.plans import loads
from stakewatch.schemas import ACCOUNTS
from stakewatch.session import MAX_TASK_ROWS, MIN_SLICE_ROWS
from stakewatch.sources.inputs import read_feed, read_transactions
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    rows_read,
    rows_shuffled,
    transaction,
    write_tables,
)

ROWS = 6000


def stake(number: int) -> tuple:
    """Build a transaction with a small stake or a periodic spike. User 0 has a third of them."""
    user_id = number % 50 if number % 3 else 0
    return transaction(number, user_id, 1 + number % 5 if number % 17 else 900, number)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("passes"),
        user_transactions=map(stake, range(ROWS)),
        transaction_feed=[(*stake(row_id), at(0)) for row_id in range(ROWS, 2 * ROWS)],
    )


def test_spike_table_init_counts_and_samples_input_once(
    spark, configure, data_dir, tmp_path
):
    configure({MIN_SLICE_ROWS: 500})
    table = SpikeTable(spark, f"{tmp_path}/spikes")
    df = read_transactions(spark, data_dir)
    assert ROWS <= rows_read(spark, lambda: table.start(df)) <= 4 * ROWS
    assert rows_read(spark, lambda: table.start(df)) == 0


def test_spike_table_update_aggregates_incoming_rows_once(spark, data_dir, tmp_path):
    table = SpikeTable(spark, f"{tmp_path}/spikes")
    table.start(make_df(spark, [stake(0)]))
    assert (
        ROWS
        <= rows_read(spark, lambda: table.add(read_feed(spark, data_dir)))
        < 5 * ROWS
    )


def test_incoming_non_spike_rows_skip_join_shuffle(spark, configure, data_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    incoming_df = mark_arrivals(None, read_feed(spark, data_dir))
    changes_df = spike_changes(incoming_df, spikes(read_transactions(spark, data_dir)))
    # The two windows shuffle ROWS rows each; the join should shuffle little more than the spikes.
    assert 2 * ROWS <= rows_shuffled(spark, changes_df.collect) < 2.5 * ROWS


def test_spike_table_preserves_nulls_and_duplicates(spark, as_if_large, tmp_path):
    edge_cases = [
        transaction(None, 0, 900, 7.5),
        transaction(80, None, 1),
        transaction(81, None, 70, 1),
    ]
    existing = [
        *map(stake, [*range(60), 18, 51]),
        *edge_cases,
        transaction(82, 0, None, None),
    ]
    undated = [transaction(90, None, 500, None), transaction(91, 17, 1, None)]
    table = SpikeTable(spark, f"{tmp_path}/spikes")
    df = make_df(spark, existing)
    table.start(df)
    assert_same_rows(table.table.read(), spikes(df))
    assert_same_rows(table.history.read(), with_expiry(df))
    assert table.add(make_df(spark, [])).isEmpty()
    changes_df = table.add(make_df(spark, [*undated, *undated, stake(3)]))
    assert_same_rows(
        changes_df.select("id", "change_type"), [(17, "added"), (81, "removed")]
    )


@pytest.mark.parametrize(
    "task_rows, passes", [(ROWS, 4), (500, 9)], ids=["small", "large"]
)
def test_init_store_shares_scans_between_validation_and_profiling(
    spark, configure, data_dir, task_rows, passes
):
    def run() -> None:
        assert_matches_sql(
            loads.init_store(spark, data_dir), loads.INIT_STORE_SQL, data_dir
        )

    configure({MAX_TASK_ROWS: task_rows})
    assert ROWS <= rows_read(spark, run) < (passes + 1) * ROWS


@pytest.mark.parametrize("task_rows", [ROWS, 2], ids=["small", "large"])
def test_init_store_counts_null_and_duplicate_keys(
    spark, configure, tmp_path, task_rows
):
    # The usernames and hashes are synthetic test data.
    accounts = [(1, "a", "x", None), (1, "A", None, ""), (None, None, "x", "r" * 21)]
    edge_cases = [
        transaction(None, None, None, None, None),
        transaction(-5, 99, 1, fraud=True),
    ]
    rows = [
        *edge_cases,
        *edge_cases,
        *(transaction(-number) for number in range(2, 20)),
    ]
    data_dir = write_tables(tmp_path, user_accounts=accounts, user_transactions=rows)
    configure({MAX_TASK_ROWS: task_rows})
    profile_df = loads.init_store(spark, data_dir, f"{tmp_path}/store")
    assert_matches_sql(profile_df, loads.INIT_STORE_SQL, data_dir)
    assert_same_rows(
        Store(spark, f"{tmp_path}/store").rule_violations.read(),
        [
            ("user_accounts", "id", "not_null", 1),
            ("user_accounts", "username", "not_null", 1),
            ("user_accounts", "password_hash", "not_null", 1),
            ("user_accounts", "id", "unique", 1),
            ("user_accounts", "username", "max_length", 0),
            ("user_accounts", "password_hash", "max_length", 0),
            ("user_accounts", "role", "max_length", 1),
            ("user_transactions", "id", "not_null", 2),
            ("user_transactions", "id", "unique", 2),
            ("user_transactions", "user_id", "foreign_key", 2),
        ],
    )
    report_without_profile = constraint_report(read_transactions(spark, data_dir), "id")
    assert_same_rows(report_without_profile, [("id", "unique", 2)])


def test_store_profile_reflects_subsequent_writes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    init_store(store, make_df(spark, [], ACCOUNTS), make_df(spark, []))
    assert_same_rows(
        store.profile().drop("table_name", "column_name"), [(0, 0, 0, 1)] * 9
    )
    Store(spark, str(tmp_path)).transactions.append(make_df(spark, [stake(7)]))
    assert_same_rows(
        store.profile().filter("column_name = 'id'"),
        [("user_accounts", "id", 0, 0, 0, 1), ("user_transactions", "id", 1, 0, 1, 8)],
    )
