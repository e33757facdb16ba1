"""Load raw transaction lines, either batch by batch or line by line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stakewatch.functions.columns import all_not_null
from stakewatch.jobs.store import Store
from stakewatch.operators import conform
from stakewatch.operators.conform import LOADED
from stakewatch.partitioning.joins import skew_safe_join, get_new_rows
from stakewatch.schemas import COUNT, FLAG, ID, MONEY, TEXT, TIME, TRANSACTIONS, schema
from stakewatch.session import run_concurrently
from stakewatch.sources.scratch import cached, materialize
from stakewatch.sources.table import DELETE, UPSERT, Table

_LINE_SCHEMA = schema(
    line_id=ID,
    batch_id=ID,
    user_id=ID,
    amount=MONEY,
    transaction_date=TIME,
    is_fraud=FLAG,
)
_QUARANTINED_LINE_SCHEMA = schema(
    _LINE_SCHEMA,
    status=TEXT,
    received_at=TIME,
    raw_amount=TEXT,
    raw_transaction_date=TEXT,
    raw_is_fraud=TEXT,
)
_REJECTION_SCHEMA = schema(batch_id=ID, line_id=ID, reason=TEXT, bad_lines=COUNT)


def _validate_pending_lines(
    lines: DataFrame, processed_df: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Validate lines not in ``processed_df``, caching them since the account join rereads them."""
    with cached(get_new_rows(lines, processed_df, "line_id")) as pending_df:
        return materialize(conform.validate_transaction_lines(pending_df, accounts))


class BatchLoader:
    """Inserts raw lines into the store in atomic batches: one invalid line fails its batch."""

    def __init__(self, store: Store):
        self.store = store
        self.rejected = Table(
            store.spark,
            f"{store.path}/rejected_batches",
            _REJECTION_SCHEMA,
            key=["batch_id"],
        )

    def load(self, lines: DataFrame, accounts: DataFrame) -> None:
        """Append valid batches with new sequential ids and record invalid ones in ``rejected``.

        Each transaction stores its line id, so no line is appended twice. A rejected batch is
        revalidated only when its invalid line is resubmitted.
        """
        existing_df = self.store.transactions.read(audit=True)
        validated_df = _validate_pending_lines(lines, existing_df, accounts)
        retried_df = self.rejected.read().join(validated_df, "line_id", "left_semi")
        rejection_changes = retried_df.withColumn("action", lit(DELETE)).unionByName(
            conform.rejected_batches(validated_df).withColumn("action", lit(UPSERT))
        )
        self.rejected.apply(rejection_changes, col("action"))
        parsed_df = validated_df.select(_LINE_SCHEMA.names)
        rejected_df = self.rejected.read().select("batch_id")
        accepted_df = skew_safe_join(
            parsed_df, rejected_df, ["batch_id"], "left_anti", row_id="line_id"
        )
        new_transactions = conform.assign_ids(
            accepted_df, ["line_id"], conform.get_max_id(existing_df) + 1
        )
        self.store.transactions.append(
            new_transactions.withColumn("is_local", lit(True))
        )

    def loaded(self) -> DataFrame:
        """Return the transactions loaded from raw lines, with their line and batch ids."""
        df = self.store.transactions.read(audit=True)
        return df.filter(all_not_null("line_id")).select(
            "line_id", "batch_id", *TRANSACTIONS.names
        )


class LineLoader:
    """Parses raw lines individually: valid ones go to ``loaded``, the rest to ``quarantine``."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.loaded = Table(store.spark, f"{store.path}/loaded_lines", _LINE_SCHEMA)
        self.quarantine = Table(
            store.spark, f"{store.path}/quarantined_lines", _QUARANTINED_LINE_SCHEMA
        )

    def load(self, lines: DataFrame, accounts: DataFrame) -> None:
        """Load or quarantine the lines that are not yet in either table."""
        validated_df = _validate_pending_lines(lines, self.outcomes(), accounts)
        run_concurrently(
            self.spark,
            lambda: self.loaded.append(validated_df.filter(col("status") == LOADED)),
            lambda: self.quarantine.append(
                validated_df.filter(col("status") != LOADED)
            ),
        )

    def outcomes(self) -> DataFrame:
        """Return every processed line with its parsed values and ``status``."""
        loaded_df = self.loaded.read().withColumn("status", lit(LOADED))
        return loaded_df.union(self.quarantine.read().select(loaded_df.columns))
