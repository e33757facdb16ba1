"""Known-answer tests for thresholds, tax, volatility and pagination."""

from decimal import Decimal

import pytest

from stakewatch.operators import anomalies, paging, reports, spikes
from stakewatch.sources.inputs import read_transactions
from tests.support import (
    make_df,
    physical_plan,
    transaction,
    to_tuples,
    make_transactions_with_amounts,
    write_tables,
)


def test_metrics_match_known_values_for_three_transactions(spark):
    df = make_df(
        spark, [transaction(n, 1, a) for n, a in enumerate([100, 50000, 25.5], start=1)]
    )
    assert to_tuples(anomalies.amount_stats(df)) == [
        (3, 3, 16708.5, pytest.approx(28831.308794))
    ]
    scores = [row.z_score for row in anomalies.add_z_score(df).collect()]
    assert scores == pytest.approx([0.576058, 1.154700, 0.578642], abs=1e-6)
    assert [row.id for row in spikes.spikes(df).collect()] == [2]
    assert to_tuples(reports.mean_tax(df)) == [(pytest.approx(3174.615),)]
    assert to_tuples(reports.high_value_count(df)) == [(1,)]


def test_thresholds_are_exclusive(spark):
    df = make_transactions_with_amounts(spark, [3999.99, 4000, 4000.01, None, -5000])
    assert [row.id for row in reports.high_value_rows(df).collect()] == [3]
    labelled_df = reports.label_fraud(
        make_transactions_with_amounts(spark, [4500, 4500.01, None])
    )
    assert [row.is_fraud for row in labelled_df.collect()] == [False, True, None]


def test_tax_is_exact_and_mean_ignores_nulls(spark):
    df = make_transactions_with_amounts(spark, [100, 0.01, None])
    assert [row.tax for row in reports.with_tax(df).collect()] == [
        19,
        Decimal("0.0019"),
        None,
    ]
    assert reports.mean_tax(df).first().avg_tax == pytest.approx(9.50095)


def test_volatility_ranks_nulls_last_and_breaks_ties_by_user(spark):
    amounts = {5: [1, 9], 4: [3, 3], None: [7, 7], 3: [1], 2: [None], 6: [0, 100]}
    pairs = [
        (user_id, amount) for user_id, values in amounts.items() for amount in values
    ]
    df = make_df(spark, [transaction(n, *pair) for n, pair in enumerate(pairs)])
    ranked_df = reports.user_volatility(df).select("list_rank", "user_id")
    assert to_tuples(ranked_df) == list(enumerate([6, 5, None, 4, 2, 3], start=1))


@pytest.mark.parametrize("size, pages", [(0, 0), (25, 1), (26, 2), (51, 3)])
def test_pagination_returns_each_row_once(spark, as_if_large, size, pages):
    ids = [n**5 for n in range(size)]
    pager = paging.Pager(
        make_df(spark, [transaction(row_id) for row_id in reversed(ids)])
    )
    assert (pager.total_rows, pager.total_pages) == (size, pages)
    pages_df = (
        pager.fetch(range(1, pages + 2)).orderBy("id").select("id", "page", "row_idx")
    )
    assert to_tuples(pages_df) == [
        (row_id, n // 25 + 1, n + 1) for n, row_id in enumerate(ids)
    ]


def test_page_is_ordered_by_id_and_reports_row_range(spark, as_if_large):
    df = make_transactions_with_amounts(spark, range(60)).repartition(5)
    assert [row.id for row in paging.page_rows(df, 3).collect()] == list(range(51, 61))
    assert to_tuples(paging.page_info(df, 3)) == [(60, 3, 51, 60)]
    assert to_tuples(paging.page_info(df, 4)) == [(60, 3, None, None)]


@pytest.mark.parametrize(
    "fetch",
    [paging.page_rows, paging.page_info, lambda df, n: paging.Pager(df).fetch([1, n])],
)
def test_rejects_page_number_below_one(spark, fetch):
    with pytest.raises(ValueError, match="at least 1"):
        fetch(make_transactions_with_amounts(spark, [1]), 0)


def test_deep_page_sorts_few_rows_with_skewed_ids(spark, monkeypatch):
    ids_df = spark.range(2**40, 2**40 + 2_000_000).union(spark.range(-100, 100))
    df = ids_df.union(
        make_df(spark, [transaction(-(2**63)), transaction(2**63 - 1)]).select("id")
    )
    original_within, row_counts = paging._within, []

    def within_spy(table, extents):
        row_counts.append(sum(extent.rows for extent in extents))
        return original_within(table, extents)

    monkeypatch.setattr(paging, "_within", within_spy)
    first_id = 2**40 + 25 * 40_000 - 201
    assert to_tuples(paging.page_rows(df, 40_001)) == [
        (first_id + n,) for n in range(25)
    ]
    assert row_counts[-1] < 5000


def test_large_and_non_contiguous_pages_avoid_deeply_nested_filters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_transactions=map(transaction, range(1, 1001))
    )
    df = read_transactions(spark, data_dir)
    large_page_df = paging.Pager(df, page_size=200).fetch([1]).select("id")
    assert "GreaterThanOrEqual(id,1), LessThanOrEqual(id,200)]" in physical_plan(
        large_page_df
    )
    assert sorted(to_tuples(large_page_df)) == [(n,) for n in range(1, 201)]
    non_contiguous_df = (
        paging.Pager(df, page_size=1).fetch(range(1, 200, 2)).select("id", "page")
    )
    assert sorted(to_tuples(non_contiguous_df)) == [(n, n) for n in range(1, 200, 2)]


def test_page_index_includes_partial_last_page(spark):
    df = make_df(spark, [transaction(10 * n) for n in range(26)])
    assert sorted(to_tuples(paging.page_index(df))) == [
        (1, 1, 25, 0, 240),
        (2, 26, 26, 250, 250),
    ]
