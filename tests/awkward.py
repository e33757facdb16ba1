"""Small test tables covering the edge cases that production data may contain.

All names, hashes and malformed strings are synthetic. The data is skewed, with one user holding a
third of the transactions. Timestamps and amounts include ties and exact threshold values, every
nullable column has nulls, and timestamps span the central European daylight saving gap.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import money

DST_NIGHT_START = datetime(2024, 3, 31, 1)
HOUSE_USER_ID = 1
NAMES = ["ann", "ann", "Ann", "ann ", "", "zoë", "zoë", "bo,\t'b\"", "🎲" * 50, "ann"]
AMOUNT_TEXTS = [
    "64.48",
    "+0012.30",
    "-7.455",
    " 5 ",
    "1.005",
    "0.00499999999999999999999999999999999999999",
    "99999999.994",
    "0" * 60 + "1.5",
    None,
]
BAD_AMOUNT_TEXTS = [
    "99999999.995",
    "-100000000",
    "7" * 50,
    "25,35",
    "",
    "1e3",
    ".5",
    "5.",
    "１２",
    "5\n",
    "\t5",
    "NaN",
]
DATE_TEXTS = [
    "2024-08-02 19:41:32.252",
    "2024-03-31 02:30:00",
    " 2024-02-29 23:59:59.999999",
    "DEFAULT",
    " DEFAULT ",
    None,
]
BAD_DATE_TEXTS = [
    "2023-02-29 10:00:00",
    "2024-07-19 24:00:00",
    "0000-01-01 00:00:00",
    "2024-8-2 10:00:00",
    "2024-08-02",
    "2024-08-02T10:00:00",
    "2024-08-02 10:00:00.1234567",
    "2024-08-02 10:00:60",
    "default",
    "",
]
LABEL_TEXTS = ["true", "T", "FALSE ", "f", "DEFAULT", None]
BAD_LABEL_TEXTS = ["yes", "1", "", "Default"]


def _sometimes_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _time(rng: Random) -> datetime:
    if rng.random() < 0.15:
        days = rng.choice([-90, -31, 1, 2, 40])
        return DST_NIGHT_START + timedelta(days=days, hours=rng.randrange(3))
    jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    return DST_NIGHT_START + timedelta(minutes=5 * rng.randrange(50)) + jitter


def _amount(rng: Random):
    if rng.random() < 0.06:
        return money(rng.choice([4000, 4000.01, 4500, 4500.01, 9000, 25000, -25000]))
    if rng.random() < 0.4:
        return money(rng.choice([0, -10, 0.01, 10, 10, 50, 50.01, 250]))
    return money(rng.lognormvariate(3.5, 1.5))


def _transactions(rng: Random, ids: list[int]) -> list[tuple]:
    rows = []
    for row_id in ids:
        user_id = HOUSE_USER_ID if rng.random() < 1 / 3 else rng.randrange(-1, 24)
        in_bulk_load = user_id == HOUSE_USER_ID and rng.random() < 0.5
        timestamp = (
            DST_NIGHT_START + timedelta(minutes=90) if in_bulk_load else _time(rng)
        )
        amount = money(10) if in_bulk_load and rng.random() < 0.4 else _amount(rng)
        values = (user_id, amount, timestamp, rng.random() < 0.2)
        rows.append((row_id, *(_sometimes_null(rng, value) for value in values)))
    return rows


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    duplicated_rows = (
        rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 2)
    )
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _raw_transactions(rng: Random) -> list[tuple]:
    def make_row(line_id: int, batch_id: int, **overrides) -> tuple:
        defaults = {
            "user": rng.choice([HOUSE_USER_ID, HOUSE_USER_ID, 2, 3, None]),
            "amount": rng.choice(AMOUNT_TEXTS),
            "date": rng.choice(DATE_TEXTS),
            "label": rng.choice(LABEL_TEXTS),
        }
        return (line_id, batch_id, _time(rng), *(defaults | overrides).values())

    invalid_cases = [
        *({"amount": text} for text in BAD_AMOUNT_TEXTS),
        *({"date": text} for text in BAD_DATE_TEXTS),
        *({"label": text} for text in BAD_LABEL_TEXTS),
        {"user": 99},
        {"user": 99, "date": "?", "label": "?"},
    ]
    line_ids = iter(rng.sample(range(1000), 150 + len(invalid_cases)))
    valid_rows = [
        make_row(next(line_ids), rng.choice([0, 1, rng.randrange(12)]))
        for _ in range(150)
    ]
    return valid_rows + [
        make_row(next(line_ids), rng.choice([1, 2, 50]), **case)
        for case in invalid_cases
    ]


def _raw_accounts(rng: Random) -> list[tuple]:
    return [
        (
            line_id,
            _sometimes_null(rng, rng.choice([100, rng.randrange(15, 60)])),
            rng.choice([*NAMES, None, "🎲" * 51]),
            rng.choice(["made-up"] * 6 + ["", "h" * 100, "h" * 101, None]),
            rng.choice(
                ["DEFAULT", "DEFAULT ", "default", "", "r" * 20, "r" * 21, None]
            ),
        )
        for line_id in rng.sample(range(500), 120)
    ]


def _login_attempts(rng: Random) -> list[tuple]:
    usernames = [*NAMES, "ann", "ann", None, "nobody", "a_n", "zoe\u0308"]
    return [
        (
            attempt_id,
            rng.choice(usernames),
            _time(rng),
            _sometimes_null(rng, rng.random() < 0.2),
        )
        for attempt_id in rng.sample(range(2000), 500)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    ids = rng.sample(range(-20, 900), 300) + rng.sample(range(2**40, 2**40 + 900), 300)
    new_ids = rng.sample(range(2**40 + 900, 2**40 + 2000), 240) + [-500, 950]
    stored_rows = _transactions(rng, ids)
    feed_rows = _transactions(rng, new_ids + ids[:10]) + stored_rows[10:20]
    reset_rows = [
        (
            reset_id,
            rng.choice([*NAMES, None, "nobody"]),
            rng.choice([f"made-up-{reset_id}"] * 4 + ["h" * 100, "h" * 101, None]),
            _time(rng),
        )
        for reset_id in rng.sample(range(300), 70)
    ]
    return {
        "user_transactions": stored_rows,
        "user_accounts": [
            (
                user_id,
                NAMES[user_id % len(NAMES)],
                "made-up",
                rng.choice(["user", "User", "", None]),
            )
            for user_id in [*range(20), 30, 2**35]
        ],
        "transaction_feed": _with_duplicates(
            rng, [(*row, _time(rng)) for row in feed_rows]
        ),
        "incoming_transactions": _with_duplicates(rng, _raw_transactions(rng)),
        "incoming_accounts": _raw_accounts(rng),
        "password_resets": _with_duplicates(rng, reset_rows),
        "login_attempts": _with_duplicates(rng, _login_attempts(rng)),
    }
