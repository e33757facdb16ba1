"""Tests of the user-history detectors against known results and a brute-force reference."""

from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stakewatch.operators import clean_spikes, spikes
from stakewatch.operators.clean_spikes import clean_baseline_spikes
from stakewatch.operators.escalation import stake_escalation_runs
from stakewatch.operators.sessions import sessionize
from stakewatch.operators.spike_changes import get_context_rows
from stakewatch.operators.velocity import velocity_bursts
from stakewatch.sources.inputs import read_transactions
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    physical_plan,
    shared_data_dir,
    transaction,
    to_tuples,
    make_transactions_with_amounts,
)

# Maps each transaction to its expected trailing average.
HISTORIES = {
    transaction(1, 1, 10, 1): None,
    transaction(2, 1, 50, 2): "10",
    transaction(3, 1, 150.01, 3): "30",
    transaction(4, 1, None, 4): "70.003333",
    transaction(5, 1, 600, 5): "100.005",
    transaction(6, 2, 1, 1): None,
    transaction(7, 2, 9, 1): "1",
    transaction(8, 3, 700, 1): None,
    transaction(10, None, 11, 2): "2",
    transaction(11, None, 2, None): None,
}


def test_trailing_average_ignores_nulls_but_counts_them_in_window_frame(spark):
    averages_df = spikes.trailing_average(make_df(spark, HISTORIES))
    assert_same_rows(
        averages_df, [(*row, mean and Decimal(mean)) for row, mean in HISTORIES.items()]
    )


def test_top_spikes_are_ordered_by_amount(spark):
    top_df = spikes.top_spikes(make_df(spark, HISTORIES)).select(
        "list_rank", "id", "case_count"
    )
    assert to_tuples(top_df) == [(1, 5, 4), (2, 3, 4), (3, 10, 4), (4, 7, 4)]


def test_stakes_after_negative_trailing_average_are_spikes(spark):
    spikes_df = spikes.spikes(
        make_transactions_with_amounts(spark, [0, -0.01, -0.01, 0.01])
    )
    expected = [(3, Decimal("-0.005")), (4, Decimal("-0.006667"))]
    assert_same_rows(spikes_df.select("id", "avg_last_3"), expected)


def test_spike_window_size_and_factor_are_configurable(spark, as_if_large):
    df = make_transactions_with_amounts(
        spark, [100] + [10] * 6 + [15, 10, 10, 10, 10, 10, 10, 15.01] + [10] * 9
    )
    assert to_tuples(spikes.spikes(df, n=6, factor=1.5).select("id", "avg_last_6")) == [
        (15, 10)
    ]
    with pytest.raises(ValueError, match="four decimals"):
        spikes.spikes(df, factor=10 / 3)


def reference_clean_spikes(rows: list[tuple]) -> list[tuple]:
    baseline_amounts = defaultdict(list)
    spike_rows = []
    for row_id, user, amount, time, _ in sorted(
        rows, key=lambda r: (r[3] or datetime.min, r[0])
    ):
        window = baseline_amounts[user][-3:]
        if amount is None or amount <= 0:
            continue
        if amount * len(window) > 5 * sum(window):
            mean = (sum(window) / len(window)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            spike_rows.append((row_id, user, amount, time, mean))
        else:
            baseline_amounts[user].append(amount)
    return spike_rows


def assert_clean_spikes_match_reference(df) -> None:
    expected = reference_clean_spikes(to_tuples(df))
    assert expected
    assert_same_rows(clean_baseline_spikes(df), expected)


def test_clean_spikes_match_reference_on_shared_data(spark):
    assert_clean_spikes_match_reference(
        read_transactions(spark, shared_data_dir("sf0.001"))
    )


def test_clean_spikes_match_reference_on_edge_cases(
    spark, as_if_large, configure, awkward_dir
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert_clean_spikes_match_reference(read_transactions(spark, awkward_dir))


@pytest.mark.parametrize(
    "amounts",
    [
        [1] + [100] * 200,
        [1] + [100] * 40 + [5, 15, 35] + [100] * 40 + [9000] * 20,
        [1] + ([100] * 9 + [2]) * 20,
    ],
    ids=[
        "stuck for good",
        "stuck and then released",
        "a few accepted among many spikes",
    ],
)
def test_baseline_propagates_across_slices(spark, as_if_large, amounts):
    assert_clean_spikes_match_reference(make_transactions_with_amounts(spark, amounts))


def test_stable_baseline_converges_within_four_passes(spark, as_if_large, monkeypatch):
    original_learn = clean_spikes._ScanHistory.learn
    slice_counts = []

    def learn_spy(scan_history, scan_results):
        original_learn(scan_history, scan_results)
        slice_counts.append(len(scan_history._walks))

    monkeypatch.setattr(clean_spikes._ScanHistory, "learn", learn_spy)
    assert_clean_spikes_match_reference(
        make_transactions_with_amounts(spark, [1] + ([100] * 9 + [2]) * 400)
    )
    # The + 1 accounts for the final pass that fetches the corrected rows.
    assert slice_counts[0] >= 32 and len(slice_counts) + 1 <= 4


def test_sequential_scan_skips_users_without_spikes(spark, monkeypatch):
    original, captured = clean_spikes._steered, []
    monkeypatch.setattr(
        clean_spikes,
        "_steered",
        lambda *a: captured.append(original(*a)) or captured[-1],
    )
    stakes = [(1, 10), (1, 40), (1, 100), (2, 10), (2, 51), (2, 52)]
    df = make_df(spark, [transaction(n, *stake, n) for n, stake in enumerate(stakes)])
    assert_clean_spikes_match_reference(df)
    assert {row.user_id for row in captured[0].collect()} == {2}


def test_escalation_run_spans_multiple_slices(spark, as_if_large):
    df = make_transactions_with_amounts(
        spark, [7, *range(1, 101), 100, 1, 2, 3, 5, 0, 1, 2, None, 3, 9]
    )
    assert_same_rows(stake_escalation_runs(df), [(2, 101, 1, 100, 1, 100, 5050)])


def test_burst_window_includes_both_bounds_and_timestamp_ties(spark, as_if_large):
    stakes = [(2, 0)] * 9 + [(2, 5), (2, 5), (2, 5.001)] + [(None, 60)] * 40
    df = make_df(spark, [transaction(n, 1, *stake) for n, stake in enumerate(stakes)])
    expected = [(9, 11, 22), (10, 11, 22), *((n, 40, None) for n in range(12, 52))]
    assert_same_rows(
        velocity_bursts(df).select("id", "recent_count", "recent_amount"), expected
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark):
    df = make_df(
        spark,
        [transaction(n, 1, 1, m) for n, m in enumerate([0, 30, 60, 90.001, None])],
    )
    sessions_df = sessionize(df).select("session_start", "session_end", "row_count")
    assert_same_rows(sessions_df, [(at(0), at(60), 3), (at(90.001), at(90.001), 1)])


def test_context_includes_only_history_adjacent_to_new_rows(spark):
    history = [
        transaction(n, n // 100, 1, n) for n in [*range(100, 150), *range(200, 250)]
    ]
    new_rows = [transaction(900, 1, 1, 147.5), transaction(901, 1, 1, None)]
    context_df = get_context_rows(make_df(spark, history), make_df(spark, new_rows))
    assert sorted(row.id for row in context_df.collect()) == [
        100,
        101,
        102,
        145,
        146,
        147,
        148,
        149,
    ]
    assert "row_number(), 3, Partial" in physical_plan(context_df)
