"""Tests that estimates meet their error bounds, with enough rows to force sketch compression."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, make_dt_interval, when

from stakewatch.functions.draws import random_int, random_uniform
from stakewatch.plans import estimates
from stakewatch.sources.synthetic import generate_transactions
from stakewatch.sources.table import read_published
from tests.support import run_sql, to_tuples, write_tables


@pytest.fixture(scope="module")
def many_rows_dir(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("many"))
    has_user_id = random_uniform(4) > 0.02
    timestamp = expr("timestamp_ntz'2024-01-25 00:00:00'") + make_dt_interval(
        random_int(12, 3)
    )
    df = generate_transactions(spark, 400_000).withColumns(
        {
            "user_id": when(has_user_id, floor(F.pow(1e7, random_uniform(1)))),
            "amount": when(random_uniform(2) > 0.02, col("amount") - 100).cast(
                "decimal(10,2)"
            ),
            "transaction_date": when(random_uniform(5) > 0.02, timestamp),
        }
    )
    df.repartition(6).write.mode("append").parquet(
        f"{data_dir}/user_transactions.parquet"
    )
    return data_dir


@pytest.fixture(params=["many_rows_dir", "awkward_dir", "empty"])
def data_dir(request, tmp_path):
    if request.param == "empty":
        return write_tables(tmp_path)
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sorted_amounts_sql = """
        SELECT period, list(CAST(amount * 100 AS BIGINT) ORDER BY amount)
        FROM (SELECT *, unnest(['all', strftime(transaction_date, '%Y-%m')]) AS period
              FROM user_transactions)
        WHERE amount IS NOT NULL AND period IS NOT NULL GROUP BY period
    """
    cents_by_period = dict(to_tuples(run_sql(sorted_amounts_sql, data_dir)))
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (period, permille)
        for period in cents_by_period
        for permille in (500, 900, 990, 999)
    )
    for period, permille, count, amount in actual:
        ranks = (
            np.flatnonzero(np.array(cents_by_period[period]) == int(amount * 100)) + 1
        )
        assert count == len(cents_by_period[period])
        assert np.abs(ranks - count * permille / 1000).min() <= 0.0005 * count + 1


def test_approx_active_users_are_within_five_percent(spark, data_dir):
    exact_sql = """
        WITH active AS (
            SELECT CAST(transaction_date AS DATE) AS day, user_id, max(amount) AS amount
            FROM user_transactions WHERE user_id IS NOT NULL GROUP BY ALL
        )
        SELECT d.day, count(DISTINCT user_id) FILTER (a.day = d.day), count(DISTINCT user_id),
               count(DISTINCT user_id) FILTER (amount > 4000)
        FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day BETWEEN d.day - 6 AND d.day
        GROUP BY d.day ORDER BY d.day
    """
    actual = sorted(estimates.approx_active_users(spark, data_dir).collect())
    for row, (day, *counts) in zip(
        actual, to_tuples(run_sql(exact_sql, data_dir)), strict=True
    ):
        assert (row.txn_day, row[1:]) == (day, pytest.approx(counts, rel=0.05, abs=2))


def test_approx_heavy_users_finds_heavy_hitters_and_excludes_infrequent_users(
    spark, data_dir
):
    exact_sql = "SELECT user_id, count(*) FROM user_transactions WHERE user_id IS NOT NULL GROUP BY 1"
    counts = dict(to_tuples(run_sql(exact_sql, data_dir)))
    total = sum(counts.values())
    actual = estimates.approx_heavy_users(spark, data_dir).collect()
    heavy_hitters = {user for user, count in counts.items() if count > 0.001 * total}
    assert heavy_hitters <= {row.user_id for row in actual}
    for user, estimate, total_rows in actual:
        assert total_rows == total
        assert counts[user] >= 0.0005 * total >= abs(estimate - counts[user])


def test_sample_is_published_deterministic_and_unbiased(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT count(amount), count(*) FILTER (amount > 4000), avg(amount), stddev_samp(amount)
        FROM user_transactions
    """
    ((count, high_value_count, mean, std),) = to_tuples(run_sql(exact_sql, data_dir))
    actual = estimates.sampled_estimates(spark, data_dir, str(tmp_path)).first()
    assert actual == estimates.sampled_estimates(spark, data_dir).first()
    assert (
        actual.sample_rows
        == read_published(spark, f"{tmp_path}/transaction_sample").count()
    )
    assert abs(actual.sample_rows - count / 10) <= 1.5 * math.sqrt(count) + 1
    assert (
        abs(actual.high_value_count - high_value_count)
        <= 15 * math.sqrt(high_value_count) + 10
    )
    if count:
        assert abs(actual.avg_tax - 0.19 * mean) <= 0.95 * std / math.sqrt(
            actual.sample_rows
        )
    else:
        assert actual.avg_tax is None
