"""Tests for type conversion, column defaults and constraint checks on incoming rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import lit, localtimestamp
from pyspark.sql.types import DecimalType

from stakewatch.functions.parsing import parse_amount, parse_boolean, parse_timestamp
from stakewatch.operators import quality
from stakewatch.operators.conform import conform_table
from stakewatch.schemas import (
    FLAG,
    ID,
    TEXT,
    TIME,
    TRANSACTIONS,
    TRANSACTION_DEFAULTS,
    schema,
)
from stakewatch.sources.synthetic import generate_transactions
from tests import awkward
from tests.support import assert_same_rows, make_df, money, transaction, to_tuples

RECEIVED = datetime(2024, 8, 1, 12)


def parse_texts(spark, texts, parse_expr) -> list:
    return [
        v
        for (v,) in to_tuples(
            make_df(spark, zip(texts), schema(text=TEXT)).select(parse_expr)
        )
    ]


def test_parse_amount_rounds_once_half_away_from_zero(spark):
    expected = ["64.48", "12.30", "-7.46", "5", "1.01", "0", "99999999.99", "1.5", None]
    assert parse_texts(spark, awkward.AMOUNT_TEXTS, parse_amount("text")) == list(
        map(money, expected)
    )


def test_parse_timestamp_preserves_microseconds_and_defaults_only_when_omitted(spark):
    parse_expr = parse_timestamp("text", lit(str(RECEIVED)).cast(TIME))
    assert parse_texts(spark, awkward.DATE_TEXTS, parse_expr) == [
        datetime(2024, 8, 2, 19, 41, 32, 252000),
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 2, 29, 23, 59, 59, 999999),
        RECEIVED,
        RECEIVED,
        None,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_strings_parse_to_null_without_raising(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    for texts, parse_expr in [
        (awkward.BAD_AMOUNT_TEXTS, parse_amount("text")),
        (awkward.BAD_DATE_TEXTS, parse_timestamp("text", localtimestamp())),
        (awkward.BAD_LABEL_TEXTS, parse_boolean("text", lit(False))),
    ]:
        assert set(parse_texts(spark, texts, parse_expr)) == {None}


def test_defaults_apply_only_to_missing_columns(spark):
    source_schema = schema(id=ID, amount=DecimalType(12, 3))
    missing_cols_df = make_df(spark, [(1, Decimal("-1.005"))], source_schema)
    row = conform_table(missing_cols_df, TRANSACTIONS, TRANSACTION_DEFAULTS).first()
    assert (row.user_id, row.amount, row.is_fraud) == (None, money("-1.01"), False)
    assert row.transaction_date is not None
    explicit_null_df = make_df(spark, [(1, None)], schema(id=ID, is_fraud=FLAG))
    assert (
        conform_table(explicit_null_df, TRANSACTIONS, TRANSACTION_DEFAULTS)
        .first()
        .is_fraud
        is None
    )
    with pytest.raises(ArithmeticException):
        conform_table(
            make_df(spark, [(1, Decimal(10**8))], source_schema), TRANSACTIONS
        ).collect()


def test_constraint_report_counts_violations_per_rule(spark):
    rows = [(1, "x" * 51, money(1)), (1, "x" * 50, money(10**8)), (None, None, None)]
    df = make_df(spark, rows, schema(id=ID, name=TEXT, amount=DecimalType(12, 2)))
    assert to_tuples(
        quality.constraint_report(df, "id", ["id"], {"name": 50}, ["amount"])
    ) == [
        ("id", "not_null", 1),
        ("id", "unique", 1),
        ("name", "max_length", 1),
        ("amount", "number", 0),
        ("amount", "range", 1),
    ]


def test_orphan_rows_ignores_null_user_id(spark):
    transactions = make_df(
        spark, [transaction(1, 1), transaction(2, 99), transaction(3, None)]
    )
    accounts = make_df(spark, [(1,)], schema(id=ID))
    assert_same_rows(quality.orphan_rows(transactions, accounts), [transaction(2, 99)])


def test_generated_amounts_depend_only_on_seed_and_id(spark):
    def get_amounts(**kwargs) -> dict:
        return dict(
            generate_transactions(spark, **kwargs).select("id", "amount").collect()
        )

    assert (
        get_amounts(n=60)
        == get_amounts(n=25) | get_amounts(n=35, first_id=26)
        != get_amounts(n=60, seed=7)
    )
    assert set(get_amounts(n=60, low=1, high=1.02).values()) == set(
        map(money, [1, 1.01, 1.02])
    )
