"""Check physical plans for the properties needed to scale to large tables."""

import re

import pytest

from stakewatch.plans import anomalies, behaviour, detectors, learning, quality, reports
from tests.support import physical_plan


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_high_value_count_pushes_down_filter_and_prunes_columns(spark, awkward_dir):
    plan = physical_plan(reports.high_value_count(spark, awkward_dir))
    assert "GreaterThan(amount,4000.00)" in plan
    assert "ReadSchema: struct<amount:decimal(10,2)>" in plan


@pytest.mark.parametrize(
    "query",
    [
        anomalies.zscore_anomalies,
        anomalies.robust_anomalies,
        anomalies.masked_anomalies,
    ],
)
def test_anomaly_filters_are_pushed_down_without_shuffle(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*LessThan\(amount,.*GreaterThan\(amount,", plan)
    assert "Exchange" not in operators(plan)


USER_WINDOWS = [
    behaviour.trailing_average,
    behaviour.all_spikes,
    behaviour.spike_report,
]


@pytest.mark.parametrize(
    "query",
    [*USER_WINDOWS, behaviour.clean_baseline_spikes, quality.duplicate_transactions],
)
def test_unskewed_window_uses_one_scan_and_one_shuffle(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert operators(plan).count("Scan") == operators(plan).count("Exchange") == 1


@pytest.mark.parametrize("query", USER_WINDOWS)
def test_hot_key_adds_no_extra_scan_or_shuffle(spark, as_if_large, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert operators(plan).count("Scan") == operators(plan).count("Exchange") == 1
    assert re.search(r"hashpartitioning\(user_id#\w+, _slice#", plan)


@pytest.mark.parametrize(
    "query", [anomalies.zscore_anomaly_report, behaviour.spike_report]
)
def test_top_k_reports_avoid_global_sort(spark, awkward_dir, query):
    plan = physical_plan(query(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_first_page_uses_top_k_without_shuffle(spark, awkward_dir):
    plan_operators = operators(physical_plan(reports.page_rows(spark, awkward_dir)))
    assert (
        "TakeOrderedAndProject" in plan_operators and "Exchange" not in plan_operators
    )


def test_deep_page_pushes_down_id_range(spark, as_if_large, awkward_dir):
    plan = physical_plan(reports.browse_pages(spark, awkward_dir, pages=[20]))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(id,", plan)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "query",
    [
        anomalies.transaction_zscores,
        anomalies.user_zscore_anomalies,
        behaviour.play_sessions,
        behaviour.stake_escalation_runs,
        behaviour.velocity_bursts,
        detectors.account_risk_profile,
        learning.assign_amount_tiers,
        quality.duplicate_transactions,
        reports.tax_totals,
    ],
)
def test_plan_avoids_cross_join_python_and_single_partition(
    spark, as_if_large, awkward_dir, query
):
    plan = physical_plan(query(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InArrow|SinglePartition", plan)
