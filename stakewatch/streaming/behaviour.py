"""Streaming detection of spikes, velocity bursts and tilt sessions.

A late-arriving row can invalidate an earlier alert, and detecting that may require any part of the
user's history. The history is stored in a table, where a very active user's rows are spread across
many tasks; as per-key streaming state they would be a single value.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stakewatch.functions.clock import day_of
from stakewatch.functions.columns import all_not_null
from stakewatch.jobs.spike_table import SpikeTable
from stakewatch.operators.sessions import (
    is_tilt,
    merge_partial_sessions,
    build_partial_sessions,
)
from stakewatch.operators.spike_changes import HISTORY_COLUMNS
from stakewatch.operators.velocity import filter_by_bucket_offset, velocity_bursts
from stakewatch.partitioning.joins import get_time_bounds, filter_by_date_range
from stakewatch.rules import BURST_PERIOD, BURST_ROWS, SESSION_GAP
from stakewatch.schemas import COUNT, DAY, ID, MONEY_TOTAL, TIME, TRANSACTIONS, schema
from stakewatch.sources.scratch import cached
from stakewatch.sources.table import DELETE, FREQUENT_CHANGES, INSERT
from stakewatch.streaming.runner import StreamJob, build_foreach_batch_job, stream_table

_BURST_SCHEMA = schema(
    id=ID,
    user_id=ID,
    transaction_date=TIME,
    recent_count=COUNT,
    recent_amount=MONEY_TOTAL,
)
_SESSION_KEY = ("user_id", "session_start")
_REPORTED_COLUMNS = (
    "session_end",
    "row_count",
    "first_amount",
    "max_amount",
    "total_amount",
)


def spike_alerts(
    feed: DataFrame, path: str, compact_after: int = FREQUENT_CHANGES
) -> StreamJob:
    """Build a job that keeps ``alerts`` in sync with the spikes in all rows received so far."""
    spike_table = SpikeTable(feed.sparkSession, f"{path}/alerts", compact_after)
    transactions_df = feed.select(*HISTORY_COLUMNS)
    return build_foreach_batch_job(
        transactions_df, path, lambda df, _: spike_table.add(df), spike_table.table.read
    )


def burst_alerts(
    feed: DataFrame,
    path: str,
    period: timedelta = BURST_PERIOD,
    min_rows: int = BURST_ROWS,
) -> StreamJob:
    """Build a job that keeps ``alerts`` in sync with the velocity bursts in all rows received.

    A late-arriving row can create or update alerts, but never retract one. Counts are recomputed
    only for users with new rows, and only within a few periods of each new row.
    """
    valid_df = feed.select(*HISTORY_COLUMNS).filter(
        all_not_null("user_id", "transaction_date")
    )
    history_table = stream_table(
        feed.sparkSession, f"{path}/history", schema(valid_df.schema, day=DAY)
    )
    alerts_table = stream_table(
        feed.sparkSession, f"{path}/alerts", _BURST_SCHEMA, ["id"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_df = history_table.append_unseen(
            batch_df.withColumn("day", day_of()), label=label
        )
        history_df = filter_by_date_range(
            history_table.read(), new_df, "transaction_date", 2 * period
        )
        with cached(
            filter_by_bucket_offset(history_df, new_df, period, (-1, 0, 1))
        ) as context_df:
            bursts_df = velocity_bursts(context_df, period, min_rows)
            # Only rows at bucket offsets 0 and 1 have their full lookback window in context_df.
            alerts_table.upsert(
                filter_by_bucket_offset(bursts_df, new_df, period, (0, 1)), label
            )

    return build_foreach_batch_job(valid_df, path, process_batch, alerts_table.read)


def _session_changes(sessions_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return deletes for stored sessions near the new rows, and inserts for their replacements."""
    partial_sessions_df = build_partial_sessions(new_df)
    user_bounds_df = partial_sessions_df.groupBy("user_id").agg(
        (F.min("session_start") - lit(SESSION_GAP)).alias("since"),
        (F.max("session_end") + lit(SESSION_GAP)).alias("until"),
    )
    lower_bound, _ = get_time_bounds(new_df, "transaction_date", SESSION_GAP)
    affected_df = (
        sessions_df.filter(col("last_day") >= day_of(lower_bound))
        .join(user_bounds_df, "user_id")
        .filter("session_end >= since AND session_start <= until")
        .select(partial_sessions_df.columns)
    )
    merged_df = merge_partial_sessions(affected_df.unionByName(partial_sessions_df))
    deletes_df = affected_df.withColumn("action", lit(DELETE))
    changes_df = deletes_df.unionByName(merged_df.withColumn("action", lit(INSERT)))
    return changes_df.withColumn("last_day", day_of("session_end"))


def tilt_sessions(feed: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains ``tilt_sessions``, the sessions whose stakes rose fivefold.

    Open sessions are included, and only positive amounts are considered. A late-arriving row can
    extend, merge or retract reported sessions.
    """
    spark = feed.sparkSession
    stakes_df = feed.filter(col("amount") > 0).filter(
        all_not_null("user_id", "transaction_date")
    )
    sessions_df = build_partial_sessions(stakes_df).withColumn(
        "last_day", day_of("session_end")
    )
    report_df = sessions_df.select(*_SESSION_KEY, *_REPORTED_COLUMNS)
    history_table = stream_table(spark, f"{path}/history", TRANSACTIONS)
    sessions_table = stream_table(
        spark, f"{path}/sessions", sessions_df.schema, _SESSION_KEY
    )
    tilt_table = stream_table(
        spark, f"{path}/tilt_sessions", report_df.schema, _SESSION_KEY
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_df = history_table.append_unseen(batch_df, label=label)
        with cached(
            _session_changes(sessions_table.read(before=label), new_df)
        ) as changes_df:
            tilt_table.apply(changes_df.filter(is_tilt()), col("action"), label)
            sessions_table.apply(changes_df, col("action"), label)

    return build_foreach_batch_job(
        stakes_df.select(TRANSACTIONS.names), path, process_batch, tilt_table.read
    )
