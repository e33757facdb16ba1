"""Ingest the transaction stream with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stakewatch.jobs.feed_store import FeedStore
from stakewatch.streaming.runner import StreamJob, build_foreach_batch_job


def ingest_transactions(
    feed: DataFrame, load_accounts: Callable[[], DataFrame], path: str
) -> StreamJob:
    """Build a job that appends transactions to ``stored``, or ``quarantine`` if no account matches.

    ``load_accounts`` is called for every micro-batch to pick up newly created accounts.
    """
    store = FeedStore(feed.sparkSession, path)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store.admit(batch_df, load_accounts(), label)

    return build_foreach_batch_job(feed, path, process_batch, store.placed)
