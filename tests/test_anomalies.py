"""Edge-case tests for the z-score anomaly detectors."""

import statistics

import pytest
from pyspark.sql import functions as F

from stakewatch.functions.moments import moment_sums, std_from_sums
from stakewatch.operators import anomalies
from stakewatch.operators.baseline import Baseline
from stakewatch.plans.anomalies import zscore_anomaly_report
from stakewatch.sources.table import read_published
from tests.support import (
    assert_same_rows,
    money,
    transaction,
    to_tuples,
    make_transactions_with_amounts,
    write_tables,
)

DETECTORS = {
    "overall": anomalies.zscore_anomalies,
    "per user": lambda df: anomalies.group_anomalies(df, "user_id"),
    "point in time": anomalies.point_in_time_anomalies,
    "masked": anomalies.masked_anomalies,
}
parametrize_detectors = pytest.mark.parametrize(
    "detect", DETECTORS.values(), ids=DETECTORS
)


@parametrize_detectors
def test_detects_lower_tail_anomalies(spark, detect):
    (anomaly,) = detect(
        make_transactions_with_amounts(spark, [1000] * 10 + [None, 10])
    ).collect()
    assert (anomaly.id, anomaly.z_score) == (12, pytest.approx(3.015113))


@parametrize_detectors
def test_z_score_of_exactly_three_is_not_flagged(spark, detect):
    assert detect(
        make_transactions_with_amounts(spark, [0.03] + [0.10] * 17 + [0.17])
    ).isEmpty()


@parametrize_detectors
def test_detects_one_cent_outlier_at_maximum_amount(spark, detect):
    (anomaly,) = detect(
        make_transactions_with_amounts(spark, ["99999999.98"] * 15 + ["99999999.99"])
    ).collect()
    assert (anomaly.id, anomaly.z_score) == (16, pytest.approx(3.75, rel=1e-4))


def test_ten_rows_cannot_exceed_z_score_threshold(spark):
    df = make_transactions_with_amounts(spark, [10] * 9 + [1000])
    assert anomalies.add_z_score(df).agg(F.max("z_score")).first()[0] == pytest.approx(
        2.846050
    )
    assert to_tuples(anomalies.anomaly_count(df)) == [(0,)]


@pytest.mark.parametrize(
    "amounts, std", [([0.07] * 49, 0.0), ([5], None), ([None], None)]
)
def test_z_score_is_null_when_stddev_is_zero_or_null(spark, amounts, std):
    df = make_transactions_with_amounts(spark, amounts).repartition(3)
    assert anomalies.amount_stats(df).first().std == std
    assert {row.z_score for row in anomalies.add_z_score(df).collect()} == {None}
    assert anomalies.robust_anomalies(df).isEmpty()


def test_top_anomalies_are_ordered_by_score_then_id(spark):
    df = make_transactions_with_amounts(spark, [0] * 200 + [500, -900, 900, -500])
    assert to_tuples(anomalies.top_anomalies(df, k=3).select("list_rank", "id")) == [
        (1, 202),
        (2, 203),
        (3, 201),
    ]


def test_each_iteration_detects_previously_masked_anomalies(spark):
    df = make_transactions_with_amounts(
        spark, [1] * 30 + [10**power for power in range(1, 8)]
    )
    anomalies_df = anomalies.masked_anomalies(df).select("amount", "found_round")
    assert_same_rows(anomalies_df, [(money(10 ** (8 - i)), i) for i in range(1, 6)])


def test_even_count_median_preserves_fractional_cents(spark):
    (anomaly,) = anomalies.robust_anomalies(
        make_transactions_with_amounts(spark, [0.01, 0.02, 0.05, 9000])
    ).collect()
    assert (anomaly.id, anomaly.median_amount, anomaly.mad) == (4, 0.035, 0.02)


@pytest.mark.parametrize(
    "cents", [[1, 2, 4], [-700, 13, 13, 90], [5] * 17 + [2, 8], [-3, -4]]
)
@pytest.mark.parametrize("threshold", [0.5, 3])
def test_normal_range_matches_values_within_threshold(cents, threshold):
    baseline = Baseline(len(cents), sum(cents), sum(value**2 for value in cents))
    low, high = baseline.normal_range(threshold)
    mean = statistics.mean(cents)
    std = statistics.stdev(cents)
    expected = [
        value for value in range(-2000, 2000) if abs(value - mean) <= threshold * std
    ]
    assert list(range(low, high + 1)) == expected


def test_std_from_sums_is_numerically_stable_for_large_mean(spark):
    amounts = [money("-99999999.99") + money(offset / 100) for offset in (0, 1, 1, 3)]
    sums_df = make_transactions_with_amounts(spark, amounts).agg(*moment_sums())
    expected = float(statistics.stdev(amounts))
    assert sums_df.select(std_from_sums()).first()[0] == pytest.approx(
        expected, rel=1e-12
    )


def test_report_without_anomalies_publishes_zero_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, user_transactions=[transaction(n, 1, n) for n in range(5)]
    )
    assert zscore_anomaly_report(spark, data_dir, f"{tmp_path}/output").isEmpty()
    assert to_tuples(read_published(spark, f"{tmp_path}/output/anomaly_count")) == [
        (0,)
    ]
