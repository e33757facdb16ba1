"""A persisted spike table, updated incrementally for new and late-arriving transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stakewatch.operators.history import HISTORY_ORDER, USER
from stakewatch.operators.spike_changes import (
    HISTORY_COLUMNS,
    arrival_spans,
    mark_arrivals,
    get_context_rows,
    spike_changes,
    filter_unexpired,
    with_expiry,
)
from stakewatch.operators.spikes import spikes
from stakewatch.partitioning.joins import get_new_rows
from stakewatch.partitioning.slices import Slices
from stakewatch.rules import HISTORY_ROWS
from stakewatch.schemas import DAY, ID, MONEY, MONEY_MEAN, TEXT, TIME, schema
from stakewatch.session import run_concurrently
from stakewatch.sources.scratch import cached
from stakewatch.sources.table import DELETE, FREQUENT_CHANGES, INSERT, UPSERT, Table

_SPIKE_SCHEMA = schema(
    id=ID, user_id=ID, amount=MONEY, avg_last_3=MONEY_MEAN, transaction_date=TIME
)
_HISTORY_SCHEMA = schema(
    id=ID, user_id=ID, amount=MONEY, transaction_date=TIME, needed_until=DAY
)
_CHANGE_COLUMNS = (*HISTORY_COLUMNS, "avg_last_3", "change_type")


def _cluster_by_expiry(rows: DataFrame, slices: Slices | None = None) -> DataFrame:
    """Cluster rows by expiry date so that scans can skip expired data using Parquet statistics."""
    partitioned_df = with_expiry(rows, slices).repartitionByRange("needed_until", "id")
    return partitioned_df.sortWithinPartitions("needed_until")


class SpikeTable:
    """Tracks spikes across all ingested rows. An update scores and writes only the affected rows.

    Ingested rows are stored in ``history``, sorted by expiry date. An update reads only the rows
    from its earliest new transaction onward, plus a few per user, regardless of history size.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = FREQUENT_CHANGES
    ):
        self.table = Table(
            spark, path, _SPIKE_SCHEMA, ["id"], schema(change_type=TEXT), compact_after
        )
        self.history = Table(
            spark,
            f"{path}_history",
            _HISTORY_SCHEMA,
            compact_after=compact_after,
            arrange=_cluster_by_expiry,
        )

    def start(self, transactions_df: DataFrame) -> None:
        """Initialize the spike and history tables from the transactions, skipping any that exist."""
        builders = {self.table: spikes, self.history: _cluster_by_expiry}
        if all(table.exists() for table in builders):
            return
        slices = Slices.plan(transactions_df, USER, HISTORY_ORDER, HISTORY_ROWS)

        def init_table(table: Table) -> None:
            if not table.exists():
                table.replace(builders[table](transactions_df, slices=slices))

        run_concurrently(
            self.table.spark,
            lambda: init_table(self.table),
            lambda: init_table(self.history),
        )

    def add(self, incoming_df: DataFrame) -> DataFrame:
        """Ingest rows, ignoring duplicates and existing ids, and return the spike table's changes.

        New rows are persisted before they are scored, so the next update completes an interrupted
        one, and replaying the same rows is a no-op.
        """
        recovered_changes_df = self._score_last_arrivals()
        batch_df = incoming_df.select(*HISTORY_COLUMNS)
        deduplicated_df = (
            get_new_rows(batch_df, self.history.read())
            if self.history.exists()
            else batch_df.distinct()
        )
        with cached(deduplicated_df) as new_df:
            slices = Slices.plan(new_df, USER, HISTORY_ORDER)
            if slices.row_count:
                with_expiry_df = with_expiry(new_df, slices)
                self.history.append(with_expiry_df.sortWithinPartitions("needed_until"))
        return recovered_changes_df.union(self._score_last_arrivals())

    def _score_last_arrivals(self) -> DataFrame:
        """Apply and return the spike changes for the last history append, unless already applied."""
        *earlier_commits, last_commit = self.history.current() or [None]
        label = (
            f"history_{last_commit.number}"
            if last_commit and last_commit.kind == "append"
            else None
        )
        if label is None or self.table.has_written(label):
            return self.table.rows_of().select(*_CHANGE_COLUMNS)
        new_df = self.history.rows_of(last_commit)
        if not earlier_commits:
            return self._apply(mark_arrivals(None, new_df), self.table.rows_of(), label)
        # Cache the spans, since both filter_unexpired and get_context_rows use them internally.
        with cached(arrival_spans(new_df)):
            history_df = filter_unexpired(
                self.history.rows_of(*earlier_commits), new_df
            )
            with cached(
                mark_arrivals(get_context_rows(history_df, new_df), new_df)
            ) as marked_df:
                # Recompute the old spikes from the context rows to avoid reading the spike table.
                return self._apply(
                    marked_df, spikes(marked_df.filter(~col("is_new"))), label
                )

    def _apply(
        self, marked_df: DataFrame, old_spikes_df: DataFrame, label: str
    ) -> DataFrame:
        change_type = col("change_type")
        action = (
            when(change_type == "added", INSERT)
            .when(change_type == "removed", DELETE)
            .otherwise(UPSERT)
        )
        return self.table.apply(
            spike_changes(marked_df, old_spikes_df), action, label
        ).select(*_CHANGE_COLUMNS)
