"""Update per-user statistics incrementally from daily transactions, without rescanning history."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stakewatch.functions.clock import day_of
from stakewatch.functions.moments import mean_from_sums, moment_sums, std_from_sums
from stakewatch.partitioning.joins import null_safe_join, get_new_rows
from stakewatch.partitioning.running import SUM
from stakewatch.schemas import (
    COUNT,
    ID,
    MONEY,
    MONEY_SQUARES,
    MONEY_TOTAL,
    TIME,
    schema,
)
from stakewatch.sources.table import FREQUENT_CHANGES, Table

_INCREMENT_SCHEMA = schema(id=ID, user_id=ID, amount=MONEY, committed_at=TIME)
_SUMS_SCHEMA = schema(
    user_id=ID,
    row_count=COUNT,
    added_count=COUNT,
    amount_count=COUNT,
    total_amount=MONEY_TOTAL,
    total_squares=MONEY_SQUARES,
)


def _aggregate_user_sums(df: DataFrame, added: bool) -> DataFrame:
    sums = df.groupBy("user_id").agg(count("*").alias("row_count"), *moment_sums())
    return sums.withColumn("added_count", col("row_count") * int(added))


class UserStats:
    """Maintains exact per-user sums for deriving counts, means and standard deviations.

    New rows are first logged in ``increments`` and then merged into ``sums``. The log prevents
    double counting when a day is replayed, and lets an interrupted run complete the merge.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.increments = Table(spark, f"{path}/increments", _INCREMENT_SCHEMA)
        self.sums = Table(
            spark,
            f"{path}/sums",
            _SUMS_SCHEMA,
            ["user_id"],
            compact_after=FREQUENT_CHANGES,
        )

    def start(self, history: DataFrame) -> None:
        """Initialize the sums from ``history``, unless they already exist."""
        self.sums.create(_aggregate_user_sums(history, added=False))

    def add(
        self, history: DataFrame, feed: DataFrame, days: Collection[date] | None = None
    ) -> None:
        """Add unprocessed feed rows to the sums, optionally only for the given commit days.

        ``history`` is the data passed to :meth:`start`. Only its ids in the feed's range are read.
        """
        self._add_last_increment()
        if days is not None:
            feed = feed.filter(day_of("committed_at").isin(list(days)))
        processed_ids = history.select("id").union(self.increments.read().select("id"))
        self.increments.append(
            get_new_rows(feed.select(_INCREMENT_SCHEMA.names), processed_ids)
        )
        self._add_last_increment()

    def _add_last_increment(self) -> None:
        commits = self.increments.commits()
        if (
            not commits
            or (increment_df := self.increments.rows_of(commits[-1])).isEmpty()
        ):
            return
        old_names = {
            name: f"old_{name}" for name in _SUMS_SCHEMA.names if name != "user_id"
        }
        existing_df = self.sums.read().withColumnsRenamed(old_names)
        joined_df = null_safe_join(
            _aggregate_user_sums(increment_df, added=True),
            existing_df,
            ["user_id"],
            "left",
        )
        totals = {
            name: SUM.combine(col(name), col(old_name))
            for name, old_name in old_names.items()
        }
        self.sums.upsert(
            joined_df.withColumns(totals), f"increment_{commits[-1].number}"
        )

    def current(self) -> DataFrame:
        """Return one row of statistics per user, identical to a full recomputation."""
        return self.sums.read().select(
            "user_id",
            "row_count",
            "added_count",
            "total_amount",
            mean_from_sums().alias("avg_amount"),
            std_from_sums().alias("std"),
        )
