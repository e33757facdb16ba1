"""Alerts for high-value stakes placed shortly after a password reset.

Either side of the join can arrive arbitrarily late, so both are retained indefinitely. They are
stored as tables and joined per micro-batch, because a stream-stream join would put a bulk load
under a single state key, in a single task.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame

from stakewatch.functions.clock import day_of
from stakewatch.functions.columns import all_not_null
from stakewatch.operators.accounts import pair_with_resets, with_account
from stakewatch.operators.reports import high_value_rows
from stakewatch.partitioning.joins import filter_by_date_range, filter_by_key_range
from stakewatch.schemas import DAY, ID, MONEY, TEXT, TIME, schema
from stakewatch.session import run_concurrently
from stakewatch.sources.scratch import cached
from stakewatch.streaming.runner import StreamJob, build_foreach_batch_job, stream_table

_STAKE_SCHEMA = schema(id=ID, user_id=ID, amount=MONEY, transaction_date=TIME)
_RESET_SCHEMA = schema(reset_id=ID, username=TEXT, requested_at=TIME)
_ALERT_SCHEMA = schema(
    id=ID,
    reset_id=ID,
    user_id=ID,
    amount=MONEY,
    transaction_date=TIME,
    requested_at=TIME,
)


def high_value_after_reset(
    feed: DataFrame,
    resets_df: DataFrame,
    load_accounts: Callable[[], DataFrame],
    path: str,
    period: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Build a job that joins high-value stakes to their account's resets in the prior ``period``.

    Each matching pair is appended to ``alerts``. A stake with no known account stays in ``waiting``
    and is retried on every micro-batch and every run, so the result does not depend on the arrival
    order of stakes, resets and accounts.
    """
    spark = feed.sparkSession
    stakes_table = stream_table(
        spark, f"{path}/stakes", schema(_STAKE_SCHEMA, username=TEXT, day=DAY)
    )
    resets_table = stream_table(spark, f"{path}/resets", schema(_RESET_SCHEMA, day=DAY))
    pending_table = stream_table(spark, f"{path}/waiting", _STAKE_SCHEMA)
    alerts_table = stream_table(spark, f"{path}/alerts", _ALERT_SCHEMA)

    def match_stakes_to_resets(stakes_df: DataFrame, requests_df: DataFrame) -> None:
        """Append new alerts. Safe to retry: steps are idempotent and ``waiting`` is written last."""
        dated_requests_df = requests_df.withColumn("day", day_of("requested_at"))
        pending_df = stakes_df.union(pending_table.read()).distinct()
        with cached(
            with_account(pending_df, load_accounts(), ["username"])
        ) as enriched_df:
            resolved_df = enriched_df.filter(all_not_null("username"))
            run_concurrently(
                stakes_df.sparkSession,
                lambda: stakes_table.append_unseen(
                    resolved_df.withColumn("day", day_of())
                ),
                lambda: resets_table.append_unseen(dated_requests_df, "reset_id"),
            )
            stored_resets_df = filter_by_date_range(
                resets_table.read(), resolved_df, "transaction_date", period
            )
            stored_stakes_df = filter_by_date_range(
                stakes_table.read(), requests_df, "requested_at", period
            )
            pairs_df = pair_with_resets(resolved_df, stored_resets_df, period)
            pairs_df = pairs_df.unionByName(
                pair_with_resets(stored_stakes_df, requests_df, period)
            )
            with cached(pairs_df.distinct()) as candidates_df:
                existing_df = filter_by_key_range(alerts_table.read(), candidates_df)
                alerts_table.append(
                    candidates_df.join(existing_df, ["id", "reset_id"], "left_anti")
                )
            pending_table.replace(enriched_df.filter(~all_not_null("username")))

    def process_batch(batch_df: DataFrame, _: str) -> None:
        requests_df = (
            batch_df.filter(all_not_null("reset_id"))
            .select(_RESET_SCHEMA.names)
            .distinct()
        )
        match_stakes_to_resets(
            batch_df.filter(all_not_null("id")).select(_STAKE_SCHEMA.names), requests_df
        )

    def retry_pending() -> None:
        if not with_account(
            pending_table.read(), load_accounts(), [], "left_semi"
        ).isEmpty():
            match_stakes_to_resets(
                pending_table.rows_of(), resets_table.rows_of().drop("day")
            )

    high_stakes_df = (
        high_value_rows(feed)
        .filter(all_not_null(*_STAKE_SCHEMA.names))
        .select(_STAKE_SCHEMA.names)
    )
    valid_resets_df = resets_df.filter(all_not_null("username")).select(
        _RESET_SCHEMA.names
    )
    events_df = high_stakes_df.unionByName(valid_resets_df, allowMissingColumns=True)
    return replace(
        build_foreach_batch_job(events_df, path, process_batch, alerts_table.read),
        settle=retry_pending,
    )
