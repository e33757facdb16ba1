"""Apply table schemas, defaults and validation rules to incoming rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, min_by, when
from pyspark.sql.types import StructType

from stakewatch.functions.parsing import parse_amount, parse_boolean, parse_timestamp
from stakewatch.operators.accounts import flag_orphans
from stakewatch.partitioning.joins import skew_safe_join
from stakewatch.partitioning.running import add_row_numbers
from stakewatch.schemas import (
    ACCOUNT_DEFAULTS,
    ACCOUNT_LENGTHS,
    DEFAULT_MARKER,
    TRANSACTION_DEFAULTS,
)
from stakewatch.sources.scratch import materialize

LOADED = "loaded"


def conform_table(
    df: DataFrame, schema: StructType, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast ``df`` to ``schema``, filling each missing column with its default or with null.

    Explicit nulls are preserved. In ANSI mode, a value that can't be cast raises an error.
    """

    def column_or_default(name: str) -> Column:
        return (
            col(name)
            if name in df.columns
            else expr((defaults or {}).get(name, "null"))
        )

    return df.select(
        *(column_or_default(f.name).cast(f.dataType).alias(f.name) for f in schema)
    )


def get_max_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 for an empty table."""
    return df.agg(F.max("id")).first()[0] or 0


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Assign consecutive ids from ``start`` by ascending ``order_by``, which must have no ties."""
    return add_row_numbers(df, order_by, "id", start)


def validate_transaction_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Parse raw lines and set ``status`` to each line's first validation error, or ``loaded``.

    Unparseable values become null; the original strings are kept in ``raw_<column>``. An omitted
    date defaults to ``received_at``.
    """
    raw_names = {
        name: f"raw_{name}" for name in ("amount", "transaction_date", "is_fraud")
    }
    parsed_cols = {
        "amount": parse_amount(raw_names["amount"]),
        "transaction_date": parse_timestamp(
            raw_names["transaction_date"], col("received_at")
        ),
        "is_fraud": parse_boolean(
            raw_names["is_fraud"], expr(TRANSACTION_DEFAULTS["is_fraud"])
        ),
    }

    def is_invalid(name: str) -> Column:
        return col(raw_names[name]).isNotNull() & col(name).isNull()

    status = (
        when(is_invalid("amount"), "bad_amount")
        .when(is_invalid("transaction_date"), "bad_date")
        .when(is_invalid("is_fraud"), "bad_label")
        .when(col("is_orphan"), "unknown_user")
        .otherwise(LOADED)
    )
    parsed_lines = (
        flag_orphans(lines, accounts, "line_id")
        .withColumnsRenamed(raw_names)
        .withColumns(parsed_cols)
    )
    return parsed_lines.withColumn("status", status).drop("is_orphan")


def rejected_batches(validated_lines: DataFrame) -> DataFrame:
    """Return each rejected batch's first invalid line, its ``reason`` and the invalid line count."""
    return (
        validated_lines.filter(col("status") != LOADED)
        .groupBy("batch_id")
        .agg(
            F.min("line_id").alias("line_id"),
            min_by("status", "line_id").alias("reason"),
            count("*").alias("bad_lines"),
        )
    )


def _first_account_violation() -> Column:
    """Return the first row-level constraint that an account line violates, or null."""

    def is_too_long(name: str) -> Column:
        return length(name) > ACCOUNT_LENGTHS[name]

    return (
        when(col("id").isNull(), "null_id")
        .when(col("username").isNull(), "null_username")
        .when(is_too_long("username"), "long_username")
        .when(col("password_hash").isNull(), "null_hash")
        .when(is_too_long("password_hash"), "long_hash")
        .when(is_too_long("role"), "long_role")
    )


def validate_account_lines(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fill in the default role and set ``status`` to each line's first validation error.

    If several valid lines share an unused id, only the lowest ``line_id`` is ``loaded``.
    """
    role = when(col("role") == DEFAULT_MARKER, expr(ACCOUNT_DEFAULTS["role"]))
    lines = lines.withColumn("role", role.otherwise(col("role")))
    incoming_ids = (
        lines.filter(_first_account_violation().isNull())
        .groupBy("id")
        .agg(F.min("line_id").alias("first_line"), count("*").alias("claims"))
        .join(accounts.select("id", lit(True).alias("is_taken")), "id", "left")
    )
    conflicting_ids = materialize(
        incoming_ids.filter(col("is_taken") | (col("claims") > 1))
    )
    status = coalesce(
        _first_account_violation(),
        when(col("is_taken"), "id_taken")
        .when(col("line_id") > col("first_line"), "id_repeated")
        .otherwise(LOADED),
    )
    joined = skew_safe_join(lines, conflicting_ids, ["id"], "left", row_id="line_id")
    return joined.select(*lines.columns, status.alias("status"))
