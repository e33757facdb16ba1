"""Store feed transactions, quarantining those from unknown users until their account exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stakewatch.operators.accounts import with_account
from stakewatch.operators.quality import orphan_rows
from stakewatch.partitioning.joins import get_new_rows
from stakewatch.schemas import FEED, FLAG, schema
from stakewatch.sources.scratch import cached, materialize
from stakewatch.sources.table import DELETE, FREQUENT_CHANGES, Table


class FeedStore:
    """Keeps each ingested id in exactly one of the ``stored`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.stored = Table(
            spark, f"{path}/stored", FEED, (), schema(was_held=FLAG), FREQUENT_CHANGES
        )
        self.quarantine = Table(
            spark, f"{path}/quarantine", FEED, ["id"], compact_after=FREQUENT_CHANGES
        )

    def placed(self, before: str | None = None) -> DataFrame:
        """Return the union of both tables, with each row's table name as ``destination``."""
        stored_df = self.stored.read(before=before).withColumn(
            "destination", lit("stored")
        )
        return stored_df.union(
            self.quarantine.read(before=before).select("*", lit("quarantine"))
        )

    def admit(
        self, incoming_df: DataFrame, accounts_df: DataFrame, label: str = ""
    ) -> None:
        """Ingest new transactions, quarantining those that reference a user with no account."""
        with cached(get_new_rows(incoming_df, self.placed(before=label))) as new_df:
            quarantined_df = self.quarantine.append(
                orphan_rows(new_df, accounts_df), label
            )
            # Anti-join on the committed quarantine rows, as accounts may change before a replay.
            self.stored.append(
                new_df.join(quarantined_df.select("id"), "id", "left_anti"), label
            )

    def release(self, accounts_df: DataFrame) -> None:
        """Move quarantined rows whose user now has an account to ``stored``.

        Rows are appended before they are deleted, so the next run completes an interrupted move.
        """
        releasable_df = materialize(
            with_account(self.quarantine.read(), accounts_df, [], "left_semi")
        )
        self.stored.append_unseen(releasable_df.withColumn("was_held", lit(True)))
        self.quarantine.apply(releasable_df, lit(DELETE))

    def ever_held(self) -> DataFrame:
        """Return all rows ever quarantined, with a ``status`` of ``released`` or ``held``."""
        released_df = self.stored.read(audit=True).filter("was_held").select(FEED.names)
        quarantined_df = self.quarantine.read().withColumn("status", lit("held"))
        return quarantined_df.union(released_df.select("*", lit("released")))
