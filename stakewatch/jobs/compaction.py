"""Load a feed in weekly batches, compact the table and report which folders are safe to delete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc
from pyspark.sql.types import IntegerType

from stakewatch.functions.clock import day_of
from stakewatch.functions.literals import literal_dataframe
from stakewatch.schemas import FLAG, MONEY_TOTAL, TEXT, schema
from stakewatch.sources.table import Commit, Table

_WRITE_LOG_SCHEMA = schema(
    write_no=IntegerType(), write_kind=TEXT, folder=TEXT, clearable=FLAG
)
_WRITE_KIND_LABELS = {
    "full": "compacted",
    "change": "upsert",
    "append": "append",
    "merge": "merged",
}


def upsert_by_week(table: Table, feed_df: DataFrame) -> None:
    """Upsert the feed in one write per Monday-to-Sunday week of ``committed_at``, oldest first.

    A week is rewritten only if it has gained rows, so the load is idempotent.
    """
    week_start = trunc(day_of("committed_at"), "week")
    weekly_stats_df = feed_df.groupBy(week_start).agg(
        count("*"), F.min("id"), F.max("id")
    )
    for start_date, row_count, *id_range in sorted(weekly_stats_df.collect()):
        # Ids increase over time, so filtering on the id range lets the scan skip other weeks.
        week_df = feed_df.filter(
            col("id").between(*id_range) & (week_start == start_date)
        )
        label = f"week_{start_date.toordinal()}.{row_count}"
        table.upsert(week_df.select(table.schema.names).distinct(), label)


def compact_if_needed(table: Table) -> None:
    """Rewrite the table as a single snapshot, unless the last commit was already a compaction."""
    last_commit = table.current()[-1]
    if last_commit.kind != "full" or last_commit.number == 0:
        table.replace(table.read(audit=True))


def get_write_log(table: Table) -> DataFrame:
    """Return one row per commit to a transaction table, with metrics computed from its stored data.

    A commit is ``clearable`` if the current table state doesn't depend on its ``folder``.
    """
    commits = table.commits()
    active_commits = table.current()

    def to_log_row(commit: Commit) -> tuple:
        kind = _WRITE_KIND_LABELS[commit.kind] if commit.number else "initial"
        return (
            commit.number,
            kind,
            "/".join(commit.path.split("/")[-2:]),
            commit not in active_commits,
        )

    metrics_df = table.summarise(
        commits,
        count("*").alias("row_count"),
        count_if("is_fraud").alias("fraud_count"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
    )
    return (
        literal_dataframe(table.spark, map(to_log_row, commits), _WRITE_LOG_SCHEMA)
        .join(metrics_df, col("write_no") == col("commit"), "left")
        .fillna(0, ["row_count", "fraud_count"])
        .select(
            "write_no", "write_kind", "folder", *metrics_df.columns[1:], "clearable"
        )
    )
