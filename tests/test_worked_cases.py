"""Check queries against hand-calculated results on a small dataset of boundary values.

The usernames and hashes are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from stakewatch.plans.catalog import all_queries
from tests.support import (
    assert_same_rows,
    at,
    money,
    transaction,
    to_tuples,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60

TABLES = {
    "user_accounts": [
        (1, "ann", "h", None),
        (2, "ann", "h", "user"),
        (3, "Ann", "h", "admin"),
    ],
    "user_transactions": [
        transaction(1, 1, 10, 0),
        transaction(7, 1, 10, 0),
        transaction(2, 1, 50, 1),
        transaction(3, 1, 4500, 2, True),
        transaction(4, 2, 1000, 0),
        transaction(5, 2, 5000.01, MINUTES_PER_DAY + 1, True),
        transaction(6, 9, 4500.01, None, None),
        transaction(8, None, 10, 31 * MINUTES_PER_DAY, True),
    ],
    "password_resets": [
        (1, "ann", "h", at(1)),
        (2, "ann", "h", at(MINUTES_PER_DAY + 1.001)),
    ],
    "incoming_accounts": [
        (1, 3, "bo", "h", None),
        (2, 7, "x" * 51, "h", None),
        (3, 7, "x" * 50, "h", "DEFAULT"),
        (4, 7, "cy", "h", ""),
    ],
    # The historical mean plus three standard deviations is 8881.88.
    "transaction_feed": [
        *[(*transaction(20, 1, 4000.01, 61), at(121))] * 2,
        (*transaction(21, 1, 4000, 61), at(121.001)),
        (*transaction(22, 7, 8882, 120), at(120)),
        (*transaction(23, None, 8881, None), at(120)),
        (*transaction(24, 8, None, 120), at(120)),
    ],
    "login_attempts": [
        *((n, "ann", at(1), False) for n in range(5)),
        (5, "ann", at(1), None),
        (6, "ann", at(1), True),
        *((n, "Ann", at(1), False) for n in (7, 8, 9, 10, 10)),
        (11, "Ann", at(1), True),
        (12, None, at(1), True),
    ],
}

# Query name -> (columns to compare, all expected rows).
EXPECTED_RESULTS = {
    "alert_queue": (
        "id username list_rank",
        [(5, "ann", 1), (6, None, 2), (3, "ann", 3)],
    ),
    "account_risk_profile": (
        "user_id row_count total_amount spike_count high_value_count",
        [(1, 4, 4570, 1, 1), (2, 2, money(6000.01), 1, 1), (3, 0, None, 0, 0)],
    ),
    "daily_fraud_summary": (
        "txn_day row_count user_count fraud_count spike_count",
        [
            (date(2024, 3, 1), 5, 2, 1, 1),
            (date(2024, 3, 2), 1, 1, 1, 1),
            (date(2024, 4, 1), 1, 0, 1, 0),
            (None, 1, 1, 0, 0),
        ],
    ),
    "detector_accuracy": (
        "detector true_pos false_pos false_neg precision_rate",
        [
            ("anomaly", 0, 0, 3, None),
            ("spike", 2, 0, 1, 1.0),
            ("over_limit", 1, 0, 2, 1.0),
            ("any", 2, 0, 1, 1.0),
        ],
    ),
    "fraud_threshold_curve": (
        "threshold flagged_count true_pos",
        [(10, 4, 2), (50, 3, 2), (1000, 2, 2), (4500, 1, 1), (money(5000.01), 0, 0)],
    ),
    "spike_setting_sweep": (
        "factor spike_count user_count",
        [(2, 3, 2), (3, 3, 2), (5, 2, 2), (10, 1, 1)] * 4,
    ),
    "spikes_after_password_reset": ("id reset_id", [(3, 1), (5, 1)]),
    "tax_totals": (
        "grain total_tax",
        [
            ("total", Decimal("2865.2038")),
            *(("month", Decimal(tax)) for tax in ("2008.3019", "1.9", "855.0019")),
            *(
                (grain, Decimal(tax))
                for grain in ("user", "user_month")
                for tax in ("868.3", "1140.0019", "855.0019", "1.9")
            ),
        ],
    ),
    "amount_drift_by_month": ("row_count max_gap", [(6, None), (1, 2 / 3)]),
    "duplicate_transactions": ("id first_id group_size", [(7, 1, 2)]),
    "shared_usernames": (
        "username account_count first_id role_count",
        [("ann", 2, 1, 2)],
    ),
    "load_accounts": (
        "line_id role status",
        [
            (1, None, "id_taken"),
            (2, None, "long_username"),
            (3, "user", "loaded"),
            (4, "", "id_repeated"),
        ],
    ),
    "release_quarantine": ("id status", [(22, "released"), (24, "held")]),
    "account_lookup": (
        "status account_count user_id role",
        [
            *[("ambiguous", 2, 1, None)] * 7,
            *[("found", 1, 3, "admin")] * 5,
            ("unknown", 0, None, None),
        ],
    ),
    "account_takeover_cases": (
        "attempt_id user_id failed_count row_count high_value_count total_amount",
        [(6, 1, 5, 2, 1, 4550), (6, 2, 5, 1, 1, money(5000.01))],
    ),
    "stream_ingest_transactions": (
        "id destination",
        [
            (20, "stored"),
            (21, "stored"),
            (22, "quarantine"),
            (23, "stored"),
            (24, "quarantine"),
        ],
    ),
    "stream_zscore_alerts": ("id", [(22,)]),
    "stream_hourly_totals": (
        "hour_start row_count high_value_count late_count",
        [(at(60), 2, 1, 1), (at(120), 2, 1, 0), (None, 1, 1, 0)],
    ),
    "stream_high_value_after_reset": ("id reset_id", [(20, 1)]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(name: str) -> list[tuple]:
        columns, _ = EXPECTED_RESULTS[name]
        return to_tuples(
            all_queries()[name](spark.newSession(), data_dir).select(columns.split())
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(results, name):
    _, expected = EXPECTED_RESULTS[name]
    assert_same_rows(results[name].result(), expected)
