"""Synthetic transactions for seeding a new installation or load testing a cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp

from stakewatch.functions.draws import random_int
from stakewatch.functions.money import Number, is_above, as_fraction, from_cents
from stakewatch.rules import (
    FILL_MAX_AMOUNT,
    FILL_MIN_AMOUNT,
    FILL_ROWS,
    FRAUD_THRESHOLD,
)

_ROWS_PER_TASK = 5_000_000


def generate_transactions(
    spark: SparkSession,
    n: int = FILL_ROWS,
    users: int = 1,
    low: Number = FILL_MIN_AMOUNT,
    high: Number = FILL_MAX_AMOUNT,
    seed: int = 42,
    first_id: int = 1,
    first_user: int | None = 1,
) -> DataFrame:
    """Generate ``n`` transactions with consecutive ids, uniform amounts and the current timestamp.

    Rows are labelled by the fraud amount threshold and assigned round-robin to ``users``
    consecutive user ids. For a given seed, each id gets the same amount on any cluster.
    """
    min_cents = int(as_fraction(low) * 100)
    max_cents = int(as_fraction(high) * 100)
    if n < 0 or users < 1 or min_cents > max_cents:
        raise ValueError(
            f"Can't spread {n} rows from {low} to {high} over {users} users."
        )
    ids_df = spark.range(first_id, first_id + n, numPartitions=n // _ROWS_PER_TASK + 1)
    return ids_df.select(
        "id",
        (lit(first_user).cast("long") + (col("id") - first_id) % users).alias(
            "user_id"
        ),
        from_cents(min_cents + random_int(max_cents - min_cents + 1, seed)).alias(
            "amount"
        ),
        localtimestamp().alias("transaction_date"),
    ).withColumn("is_fraud", is_above(FRAUD_THRESHOLD))
