"""Tests for crash recovery, idempotency and output correctness of the batch jobs."""

from collections import Counter
from datetime import date

import pytest

from stakewatch.jobs import analysis_run
from stakewatch.jobs.account_loads import PasswordResetLoader
from stakewatch.jobs.spike_table import SpikeTable
from stakewatch.jobs.store import (
    Store,
    append_synthetic_transactions,
    init_store,
    merge_feed,
)
from stakewatch.jobs.transaction_loads import BatchLoader, LineLoader
from stakewatch.jobs.user_stats import UserStats
from stakewatch.operators.spike_changes import filter_unexpired
from stakewatch.operators.spikes import spikes
from stakewatch.plans import detectors, loads, reports
from stakewatch.schemas import ACCOUNTS, FEED, PASSWORD_RESETS, RAW_TRANSACTIONS
from stakewatch.sources.inputs import read_feed, read_transactions
from stakewatch.sources.table import read_published
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    money,
    rows_scanned,
    run_sql,
    shared_data_dir,
    get_reference_sql,
    transaction,
    to_tuples,
    write_tables,
)

# All account names and password hashes in this file are fake test data.
ANN = (1, "ann", "made-up", "user")

RESTARTABLE = [
    loads.init_store,
    loads.append_rows,
    loads.merge_feed,
    loads.load_transaction_batches,
    loads.load_transactions_with_quarantine,
    loads.load_accounts,
    loads.apply_password_resets,
    loads.release_quarantine,
    loads.incremental_user_stats,
    detectors.daily_fraud_summary,
]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def accounts(spark):
    return make_df(spark, [ANN], ACCOUNTS)


def raw_lines(spark, *lines):
    """Build raw transactions from (line id, batch id, user id, amount string) tuples."""
    rows = [
        (n, batch, at(0), *values, "DEFAULT", "DEFAULT") for n, batch, *values in lines
    ]
    return make_df(spark, rows, RAW_TRANSACTIONS)


@pytest.mark.parametrize("job", RESTARTABLE, ids=lambda job: job.__name__)
def test_job_recovers_from_crash_after_any_write(
    spark, awkward_dir, tmp_path, despite_stops, job
):
    result = despite_stops(lambda: job(spark, awkward_dir, str(tmp_path)))
    assert_matches_sql(result, get_reference_sql(job), awkward_dir)


def test_init_store_reports_violations_and_rerun_is_noop(spark, store, accounts):
    rows = [transaction(1, 99), transaction(1, None, fraud=None)]
    init_store(store, accounts, make_df(spark, rows))
    init_store(store, accounts, make_df(spark, [transaction(5)]))
    assert_same_rows(store.transactions.read(), rows)
    assert_same_rows(
        store.rule_violations.read().where("violations > 0").drop("table_name"),
        [("id", "unique", 1), ("user_id", "foreign_key", 1)],
    )
    assert_same_rows(
        store.column_defaults.read().drop("table_name"),
        [
            ("role", "'user'"),
            ("is_fraud", "false"),
            ("transaction_date", "localtimestamp()"),
        ],
    )


def test_bulk_fill_appends_sequential_ids_with_uniform_labelled_amounts(
    spark, awkward_dir, store
):
    new_pdf = loads.bulk_fill_transactions(spark, awkward_dir, store.path).toPandas()
    existing_df = read_transactions(spark, awkward_dir)
    max_id = max(row.id for row in existing_df.collect())
    assert sorted(new_pdf.id) == list(range(max_id + 1, max_id + 100_001))
    assert (
        set(new_pdf.user_id) == {0}
        and new_pdf.transaction_date.nunique(dropna=True) == 1
    )
    assert (
        new_pdf.is_fraud == (new_pdf.amount > 4500)
    ).all() and new_pdf.amount.between(10, 5000).all()
    histogram = Counter(min((amount - 10) // 499, 9) for amount in new_pdf.amount)
    assert all(9_000 <= histogram[bucket] <= 11_000 for bucket in range(10))
    assert_same_rows(store.transactions.read().where(f"id <= {max_id}"), existing_df)


def test_labelled_append_to_empty_store_is_idempotent(spark, store):
    for _ in range(2):
        append_synthetic_transactions(
            store, make_df(spark, [], ACCOUNTS), rows=2, label="set_up"
        )
    assert_same_rows(
        store.transactions.read().select("id", "user_id"), [(1, None), (2, None)]
    )


def test_rejected_batch_is_reported_and_loads_once_valid(spark, store, accounts):
    loader = BatchLoader(store)
    lines = raw_lines(
        spark, (1, 7, 1, "5"), (2, 8, 1, "6"), (3, 7, 2, "7"), (4, 9, 1, "?")
    )
    loader.load(lines, accounts)
    assert_same_rows(
        loader.rejected.read(), [(7, 3, "unknown_user", 1), (9, 4, "bad_amount", 1)]
    )
    loader.load(lines.where("line_id = 1"), accounts)
    assert_same_rows(loader.loaded().select("line_id"), [(2,)])
    merge_feed(store, make_df(spark, [(*transaction(1, 1, 60), at(0))], FEED))
    loader.load(lines, make_df(spark, [ANN, (2, *ANN[1:])], ACCOUNTS))
    assert_same_rows(loader.rejected.read(), [(9, 4, "bad_amount", 1)])
    assert_same_rows(
        store.transactions.read().select("id", "amount"), [(1, 60), (2, 5), (3, 7)]
    )


def test_quarantine_preserves_raw_text(spark, store, accounts):
    loader = LineLoader(store)
    loader.load(raw_lines(spark, (1, 7, 1, "5"), (2, 7, 1, " 2,5")), accounts)
    assert_same_rows(loader.loaded.read(), [(1, 7, 1, 5, at(0), False)])
    quarantined_df = loader.quarantine.read().select("line_id", "raw_amount", "status")
    assert_same_rows(quarantined_df, [(2, " 2,5", "bad_amount")])


def test_stale_or_invalid_password_reset_is_not_applied(spark, store, accounts):
    store.accounts.create(accounts)
    loader = PasswordResetLoader(store)
    requests = [(5, "ann", "newer", at(9)), (6, "ann", None, at(10))]
    loader.apply(make_df(spark, requests, PASSWORD_RESETS))
    loader.apply(make_df(spark, [(7, "ann", "older", at(8))], PASSWORD_RESETS))
    assert_same_rows(loader.stored_hashes(), [(1, "ann", "newer", "user", 5)])
    assert_same_rows(loader.unusable.read(), [(6, "ann", at(10), "null_hash")])


def test_merge_feed_is_idempotent(spark, awkward_dir, store):
    store.transactions.create(read_transactions(spark, awkward_dir))
    assert not merge_feed(store, read_feed(spark, awkward_dir)).isEmpty()
    assert merge_feed(store, read_feed(spark, awkward_dir)).isEmpty()


def test_incremental_spike_update_applies_feed_exactly_once(
    spark, awkward_dir, tmp_path
):
    assert not loads.incremental_spike_update(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert loads.incremental_spike_update(spark, awkward_dir, str(tmp_path)).isEmpty()
    all_transactions = make_df(
        spark, to_tuples(run_sql(loads.APPEND_ROWS_SQL, awkward_dir))
    )
    assert_same_rows(
        SpikeTable(spark, f"{tmp_path}/spikes").table.read(), spikes(all_transactions)
    )


def test_interrupted_spike_update_completes_on_restart(
    spark, awkward_dir, tmp_path, despite_stops
):
    spike_table = SpikeTable(spark, f"{tmp_path}/spikes")
    despite_stops(lambda: spike_table.start(read_transactions(spark, awkward_dir)))
    despite_stops(lambda: spike_table.add(read_feed(spark, awkward_dir)))
    all_transactions = make_df(
        spark, to_tuples(run_sql(loads.APPEND_ROWS_SQL, awkward_dir))
    )
    assert_same_rows(spike_table.table.read(), spikes(all_transactions))


def test_daily_update_scans_under_a_quarter_of_history(spark, tmp_path):
    history = read_transactions(spark, shared_data_dir("sf0.1"))
    daily_feed = read_feed(spark, shared_data_dir("sf0.1")).where(
        "date(committed_at) = '2024-07-15'"
    )
    spike_table = SpikeTable(spark, f"{tmp_path}/spikes")
    spike_table.start(history)
    assert (
        rows_scanned(filter_unexpired(spike_table.history.read(), daily_feed))
        < history.count() / 4
    )


def test_full_load_accounts_for_every_input_row(
    spark, awkward_dir, store, despite_stops
):
    totals = despite_stops(
        lambda: loads.full_load_run(spark, awkward_dir, store.path)
    ).collect()
    for name, rows in generate_edge_case_tables().items():
        row_count = sum(
            total.row_count for total in totals if total.input_table == name
        )
        assert row_count == (0 if name == "login_attempts" else len(rows))
    ledger = read_published(spark, f"{store.path}/ledger")
    sql_by_predicate = {
        "input_table = 'incoming_accounts'": (
            f"SELECT line_id, status FROM ({loads.LOAD_ACCOUNTS_SQL})"
        ),
        "input_table = 'transaction_feed'": (
            f"SELECT id, change_type FROM ({loads.MERGE_FEED_SQL})"
            " SEMI JOIN transaction_feed USING (id)"
        ),
        "outcome IN ('applied', 'missing')": (
            f"SELECT DISTINCT reset_id, 'applied' FROM ({loads.APPLY_PASSWORD_RESETS_SQL})"
            " WHERE reset_id IS NOT NULL"
        ),
    }
    for predicate, sql in sql_by_predicate.items():
        entries = ledger.where(predicate).select("input_id", "outcome")
        assert_same_rows(entries, run_sql(sql, awkward_dir))
    insert_outcomes = {"user_transactions": "stored", "transaction_feed": "inserted"}
    insert_outcomes |= {"incoming_transactions": "loaded"}
    expected = sum(
        t.distinct_count
        for t in totals
        if insert_outcomes.get(t.input_table) == t.outcome
    )
    ids = to_tuples(store.transactions.read().select("id"))
    assert len(ids) == len(set(ids)) == expected


def test_full_load_preserves_loaded_transaction_on_feed_id_collision(
    spark, tmp_path, store
):
    line = (1, 1, at(0), 1, "777", "DEFAULT", "DEFAULT")
    data_dir = write_tables(
        tmp_path / "data", user_accounts=[ANN], incoming_transactions=[line]
    )
    loads.full_load_run(spark, data_dir, store.path)
    add_file(tmp_path / "data", "transaction_feed", [(*transaction(1, 1, 5), at(0))])
    totals = loads.full_load_run(spark, data_dir, store.path)
    assert ("transaction_feed", "id_clash", 1, 1) in to_tuples(totals)
    assert to_tuples(store.transactions.read().select("id", "amount")) == [(1, 777)]
    assert to_tuples(
        store.id_clashes.read().select("stored.amount", "delivered.amount")
    ) == [(777, 5)]


def test_merge_feed_records_overwritten_local_row(spark, store, accounts, caplog):
    (generated,) = to_tuples(append_synthetic_transactions(store, accounts, rows=1))
    merge_feed(store, make_df(spark, [(*transaction(1, 1, 5), at(0))], FEED))
    assert to_tuples(store.transactions.read()) == [transaction(1, 1, 5)]
    assert to_tuples(store.id_clashes.read().select("stored.*")) == [generated]
    assert "1 delivered ids were already given out" in caplog.text


def test_weekly_upserts_compact_into_one_self_contained_commit(
    spark, tmp_path, despite_stops
):
    monday_minutes = 3 * 24 * 60
    feed = [
        (*transaction(1, 1, None, fraud=None), at(monday_minutes - 0.001)),
        *[(*transaction(3, 1, 30, fraud=True), at(monday_minutes))] * 2,
        (*transaction(2, 1, 20), at(monday_minutes + 30 * 24 * 60)),
    ]
    initial_rows = [transaction(1, 1, 10, fraud=True), transaction(2, 1, 20)]
    data_dir = write_tables(
        tmp_path / "data", user_transactions=initial_rows, transaction_feed=feed
    )
    commit_log = despite_stops(
        lambda: loads.compact_store(spark, data_dir, str(tmp_path))
    )
    assert sorted(to_tuples(commit_log.drop("folder"))) == [
        (0, "initial", 2, 1, 30, True),
        (1, "upsert", 1, 0, None, True),
        (2, "upsert", 1, 1, 30, True),
        (3, "upsert", 1, 0, 20, True),
        (4, "compacted", 3, 1, 50, False),
    ]
    table = Store(spark, str(tmp_path)).transactions
    folders = [row.folder for row in commit_log.orderBy("write_no").collect()]
    assert_same_rows(table.read(), table.read_at(3))
    assert all(folders[-1] in file for file in table.read().inputFiles())
    assert all((tmp_path / "user_transactions" / folder).is_dir() for folder in folders)


def test_compacts_empty_table_without_upserts(spark, tmp_path):
    commit_log = loads.compact_store(spark, write_tables(tmp_path)).drop("folder")
    assert_same_rows(
        commit_log,
        [(0, "initial", 0, 0, None, True), (1, "compacted", 0, 0, None, False)],
    )


def test_user_stats_do_not_double_count_reprocessed_day(spark, awkward_dir, tmp_path):
    history = read_transactions(spark, awkward_dir)
    feed = read_feed(spark, awkward_dir)
    stats = UserStats(spark, str(tmp_path))
    stats.start(history)
    stats.add(history, feed, [date(2024, 3, 31)])
    first_day_count = sum(row.added_count for row in stats.current().collect())
    stats.add(history, feed)
    assert (
        0 < first_day_count < sum(row.added_count for row in stats.current().collect())
    )
    assert_matches_sql(stats.current(), loads.INCREMENTAL_USER_STATS_SQL, awkward_dir)


def test_run_scans_input_at_most_six_times(
    spark, as_if_large, awkward_dir, tmp_path, monkeypatch
):
    transactions = read_transactions(spark, awkward_dir)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    instrumented_df = transactions.mapInArrow(count_rows, transactions.schema)
    monkeypatch.setattr(analysis_run, "read_pinned", lambda *_: instrumented_df)
    analysis_run.run_analyses(spark, awkward_dir, str(tmp_path))
    assert 0 < row_counter.value <= 6 * transactions.count()


def run_interrupted_analysis(spark, data_dir, output_dir, monkeypatch) -> None:
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(analysis_run.ANALYSES, "page_totals", lambda *_: 1 / 0)
        reports.full_analysis_run(spark, data_dir, output_dir)


def test_restarted_run_uses_pinned_input_files(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data", user_transactions=[transaction(1, 1, 5000)]
    )
    run_interrupted_analysis(spark, data_dir, str(tmp_path), monkeypatch)
    add_file(tmp_path / "data", "user_transactions", [transaction(2, 2, 6000)])
    summary = reports.full_analysis_run(spark, data_dir, str(tmp_path))
    assert to_tuples(summary) == [(1, 1, 0, 0, 1, 1, 1, 950)]
    for name in analysis_run.ANALYSES:
        assert len(list(tmp_path.glob(f"analysis_run/{name}/commit=*"))) == 1


def test_restarted_run_uses_pinned_commit(spark, store, tmp_path, monkeypatch):
    store.transactions.create(make_df(spark, [transaction(1, 1, 5000)]))
    run_interrupted_analysis(spark, store.path, str(tmp_path), monkeypatch)
    store.transactions.upsert(
        make_df(spark, [transaction(1, 1, 1), transaction(2, 2, money(2))])
    )
    summary = reports.full_analysis_run(spark, store.path, str(tmp_path))
    assert to_tuples(summary) == [(1, 1, 0, 0, 1, 1, 1, 950)]


def test_restarted_run_fails_if_pinned_file_changed(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path / "data", user_transactions=[transaction(1, 1, 5000)]
    )
    run_interrupted_analysis(spark, data_dir, str(tmp_path), monkeypatch)
    next(tmp_path.glob("data/user_transactions.parquet/*")).touch()
    with pytest.raises(RuntimeError, match="has changed"):
        reports.full_analysis_run(spark, data_dir, str(tmp_path))
