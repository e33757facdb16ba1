"""A stream's final output is independent of arrival order, batch size and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from itertools import permutations

import pytest

from stakewatch.jobs.spike_table import SpikeTable
from stakewatch.models.tiers import AmountModel
from stakewatch.plans import streams
from stakewatch.sources.inputs import read_feed, read_transactions, stream_input
from stakewatch.streaming import behaviour, totals
from tests.awkward import generate_edge_case_tables
from tests.support import (
    START,
    add_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    get_reference_sql,
    transaction,
    to_tuples,
    write_tables,
)

STREAMED_TABLES = ("transaction_feed", "password_resets")
STREAMS_WITH_SQL = [
    streams.stream_ingest_transactions,
    streams.stream_zscore_alerts,
    streams.stream_spike_alerts,
    streams.stream_velocity_bursts,
    streams.stream_user_volatility,
    streams.stream_hourly_totals,
    streams.stream_tilt_sessions,
    streams.stream_high_value_after_reset,
]


def add_feed_file(data_dir, *rows, days: int = 0) -> None:
    add_file(
        data_dir, "transaction_feed", [(*row, START + timedelta(days)) for row in rows]
    )


@pytest.mark.parametrize("stream", STREAMS_WITH_SQL, ids=lambda stream: stream.__name__)
def test_handles_late_and_duplicate_rows_across_restarts(
    spark, tmp_path, despite_stops, stream
):
    tables = generate_edge_case_tables(seed=1)
    initial_batches = {name: tables[name][0::3] for name in STREAMED_TABLES}
    data_dir = write_tables(tmp_path, **(tables | initial_batches))

    def run():
        return stream(spark, data_dir, f"{tmp_path}/output")

    run()
    for name in STREAMED_TABLES:
        add_file(tmp_path, name, tables[name][1::3])
    despite_stops(run)
    for name in STREAMED_TABLES:
        add_file(tmp_path, name, tables[name][2::3] + tables[name][:30])
    result_df = run()
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, get_reference_sql(stream), data_dir)


def test_running_stream_processes_files_in_separate_micro_batches(spark, tmp_path):
    add_feed_file(tmp_path, transaction(1, 1, 10))
    feed_df = stream_input(spark, str(tmp_path), "transaction_feed", max_batch_bytes=1)
    job = totals.user_volatility(feed_df, f"{tmp_path}/output")
    query = job.start("0 seconds")
    try:
        add_feed_file(tmp_path, transaction(1, 1, 10), transaction(2, 1, 10))
        query.processAllAvailable()
        assert query.lastProgress.batchId >= 1
    finally:
        query.stop()
    assert to_tuples(job.result()) == [(1, 2, 10, 0)]


def test_late_row_retracts_spike_alert(spark, tmp_path):
    add_feed_file(tmp_path, transaction(1, 1, 10, 1), transaction(2, 1, 100, 3))
    feed_df = stream_input(spark, str(tmp_path), "transaction_feed")
    job = behaviour.spike_alerts(feed_df, f"{tmp_path}/output")
    assert to_tuples(job.catch_up().select("id")) == [(2,)]
    add_feed_file(tmp_path, transaction(3, 1, 90, 2))
    # Make the file late too, by backdating its modification time to years before the first file's.
    os.utime(max(tmp_path.glob("transaction_feed.parquet/*")), (1e8, 1e8))
    assert to_tuples(job.catch_up().select("id")) == [(3,)]


def test_history_compaction_and_pruning_preserve_spikes(spark, tmp_path, despite_stops):
    def make_txn(row_id: int, day: float | None) -> tuple:
        minutes = None if day is None else day * 24 * 60
        return transaction(
            row_id, row_id % 2, [1, 2, 1, 40, 3, 900, 2][row_id % 7], minutes
        )

    data_dir = write_tables(
        tmp_path, transaction_feed=[(*make_txn(n, n), START) for n in range(60)]
    )
    feed_df = stream_input(spark, data_dir, "transaction_feed", max_batch_bytes=1)
    job = behaviour.spike_alerts(feed_df, f"{tmp_path}/output", compact_after=2)
    job.catch_up()
    spike_table = SpikeTable(spark, f"{tmp_path}/output/alerts")
    # Only each user's first three and last three rows never expire.
    assert (
        spike_table.history.read().filter("year(needed_until) > 2024").count() == 2 * 6
    )
    add_feed_file(
        tmp_path,
        make_txn(61, 61),
        make_txn(66, 58.5),
        make_txn(70, None),
        make_txn(77, None),
    )
    assert_matches_sql(
        despite_stops(job.catch_up), streams.STREAM_SPIKE_ALERTS_SQL, data_dir
    )
    add_feed_file(tmp_path, make_txn(80, 56.5), make_txn(82, None))
    add_feed_file(tmp_path, make_txn(87, 20.5), make_txn(96, 33.5))
    assert_matches_sql(job.catch_up(), streams.STREAM_SPIKE_ALERTS_SQL, data_dir)
    assert len(spike_table.history.current()) == len(spike_table.table.current()) == 2


def test_late_rows_trigger_then_update_burst_alert(spark, tmp_path):
    add_feed_file(
        tmp_path,
        transaction(1, 1, 10, 4),
        transaction(2, 1, 20, 9),
        transaction(3, 1, 5, 9.1),
    )
    feed_df = stream_input(spark, str(tmp_path), "transaction_feed")
    job = behaviour.burst_alerts(feed_df, f"{tmp_path}/output", min_rows=3)
    assert job.catch_up().isEmpty()
    add_feed_file(tmp_path, transaction(4, 1, None, 4), transaction(5, 2, 1, 9))
    assert to_tuples(job.catch_up()) == [(2, 1, at(9), 3, 30)]
    add_feed_file(tmp_path, transaction(6, 1, 1, 5), transaction(7, 1, 1, 14.5))
    expected = [(6, 1, at(5), 3, 11), (2, 1, at(9), 4, 31), (3, 1, at(9.1), 3, 26)]
    assert_same_rows(job.catch_up(), expected)


def test_transaction_reset_and_account_can_arrive_in_any_order(spark, tmp_path):
    # The username and hashes are synthetic test data.
    row_by_table = {
        "transaction_feed": (*transaction(1, 7, 5000, 30), START),
        "password_resets": (2, "ann", "made-up", START),
        "user_accounts": (7, "ann", "made-up", "user"),
    }

    def get_alert_counts(arrival_order: tuple[str, ...]) -> list[int]:
        run_dir = tmp_path / "-".join(arrival_order)
        session = spark.newSession()
        counts = []
        data_dir = write_tables(run_dir)
        for name in arrival_order:
            add_file(run_dir, name, [row_by_table[name]])
            alerts_df = streams.stream_high_value_after_reset(
                session, data_dir, f"{run_dir}/output"
            )
            counts.append(alerts_df.count())
        return counts

    with ThreadPoolExecutor(6) as pool:
        assert (
            list(pool.map(get_alert_counts, permutations(row_by_table)))
            == [[0, 0, 1]] * 6
        )


@pytest.mark.parametrize("stream", [behaviour.spike_alerts, totals.user_volatility])
def test_checkpoint_loss_causes_no_data_loss_or_duplicates(spark, tmp_path, stream):
    add_feed_file(tmp_path, transaction(1, 1, 10, 1), transaction(2, 1, 100, 2))
    feed_df = stream_input(spark, str(tmp_path), "transaction_feed")
    job = stream(feed_df, f"{tmp_path}/output")
    job.catch_up()
    add_feed_file(tmp_path, transaction(3, 1, 1000, 3))
    restarted_job = replace(job, path=f"{tmp_path}/new checkpoint")
    assert_same_rows(
        restarted_job.catch_up(), stream(feed_df, f"{tmp_path}/afresh").catch_up()
    )


def test_late_rows_merge_sessions_then_retract_tilt_alert(spark, tmp_path):
    add_feed_file(tmp_path, transaction(1, 1, 10, 0), transaction(2, 1, 100, 60))
    feed_df = stream_input(spark, str(tmp_path), "transaction_feed")
    job = behaviour.tilt_sessions(feed_df, f"{tmp_path}/output")
    assert job.catch_up().isEmpty()
    add_feed_file(tmp_path, transaction(3, 1, 20, 30))
    assert to_tuples(job.catch_up()) == [(1, at(0), at(60), 3, 10, 100, 130)]
    add_feed_file(tmp_path, transaction(0, 1, 20, 0))
    assert job.catch_up().isEmpty()


def test_tier_scoring_reuses_initial_model_after_restart(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_edge_case_tables())
    model = AmountModel.fit(read_transactions(spark, data_dir))
    streams.stream_tier_scoring(spark, data_dir, f"{tmp_path}/output")
    add_file(tmp_path, "user_transactions", [transaction(-99, 1, 9e7)])
    add_file(
        tmp_path,
        "transaction_feed",
        generate_edge_case_tables()["transaction_feed"][:50],
    )
    add_feed_file(tmp_path, transaction(-98, None, 26000, None))
    scored_df = streams.stream_tier_scoring(spark, data_dir, f"{tmp_path}/output")
    expected_df = model.assign(read_feed(spark, data_dir).distinct())
    assert_same_rows(
        scored_df, expected_df.select(*scored_df.columns[:-1], model.centres_column)
    )


def test_tier_scoring_requires_historical_amounts(spark, tmp_path):
    with pytest.raises(ValueError, match="nothing to cluster"):
        streams.stream_tier_scoring(spark, write_tables(tmp_path))


def test_centroids_track_recent_rows_across_restarts(spark, tmp_path, despite_stops):
    history = [
        transaction(n, 1, amount) for n, amount in enumerate([10, 10, 1000, 9000])
    ]
    data_dir = write_tables(tmp_path, user_transactions=history)

    def run():
        model_df = streams.stream_cluster_refresh(spark, data_dir, f"{tmp_path}/output")
        return model_df.select("tier", "centre", "weight", "stream_rows")

    add_feed_file(
        tmp_path, transaction(5, 1, 40), transaction(5, 1, 40), transaction(6, 1, None)
    )
    assert_same_rows(run().filter("tier = 'small'"), [("small", 20.0, 3.0, 1)])
    add_feed_file(tmp_path, transaction(5, 1, 40))
    add_feed_file(tmp_path, transaction(7, None, 70, None), days=7)
    # After one half-life, the three earlier rows decay to a total weight of 1.5; the new row has 1.
    expected = [
        ("small", 40.0, 2.5, 2),
        ("medium", 1e3, 0.5, 0),
        ("vip_or_suspect", 9e3, 0.5, 0),
    ]
    assert_same_rows(despite_stops(run), expected)


@pytest.mark.parametrize("earlier_rows", [0, 1])
def test_future_dated_row_does_not_block_centroid_updates(
    spark, tmp_path, earlier_rows
):
    history = [
        transaction(n, 1, amount) for n, amount in enumerate([10, 10, 1000, 9000])
    ]
    data_dir = write_tables(tmp_path, user_transactions=history)

    def refresh_and_get_min_centroid() -> float:
        model_df = streams.stream_cluster_refresh(spark, data_dir, f"{tmp_path}/output")
        return min(row.centre for row in model_df.collect())

    add_feed_file(tmp_path, *[transaction(5, 1, 10)] * earlier_rows)
    add_feed_file(tmp_path, transaction(6, 1, 10), days=365)
    assert refresh_and_get_min_centroid() == 10
    add_feed_file(tmp_path, *(transaction(n, 1, 300) for n in range(10, 1010)), days=1)
    assert refresh_and_get_min_centroid() > 295
