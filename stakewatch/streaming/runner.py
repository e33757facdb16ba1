"""Run streaming queries with a checkpoint, a state store and an exactly-once sink."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stakewatch.session import is_local, with_defaults
from stakewatch.sources.table import FREQUENT_CHANGES, Table

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Streams commit on every micro-batch, so their tables use automatic compaction.
stream_table = partial(Table, compact_after=FREQUENT_CHANGES)


def _state_settings(spark: SparkSession, is_long_running: bool) -> dict[str, str]:
    """Return settings that keep state on disk and leave no store open after a one-off run."""
    prefix = "spark.sql.streaming.stateStore"
    settings = {
        f"{prefix}.providerClass": _ROCKSDB,
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
        f"{prefix}.unloadOnCommit": "false" if is_long_running else "true",
    }
    if is_local(spark):
        # Each partition opens its own state store; in local mode, more than one per core is wasteful.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@dataclass(frozen=True)
class StreamJob:
    """A resumable streaming job that stores its checkpoint and tables under ``path``.

    ``settle`` is a callback for pending work that must run even when no new files have arrived.
    """

    spark: SparkSession
    path: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    settle: Callable[[], object] = lambda: None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``), else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer.option("checkpointLocation", f"{self.path}/checkpoint")
        with with_defaults(self.spark, _state_settings(self.spark, bool(interval))):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the stored result."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        self.settle()
        return self.result()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by id, at the cost of one state key per id.

    Spark shuffles rows for streaming deduplication without a map-side combine. Each Arrow batch is
    therefore deduplicated first, so a heavily duplicated id cannot overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["id"], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        ["id"]
    )


def build_foreach_batch_job(
    stream_df: DataFrame,
    path: str,
    batch_handler: Callable[[DataFrame, str], object],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that calls ``batch_handler`` with each micro-batch and a label for its writes.

    A batch replayed after a restart gets the same label, which makes its writes idempotent.
    The label also identifies the query, because batch ids restart at 0 if the checkpoint is lost.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = (
            batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
            or ""
        )
        batch_handler(batch_df, f"batch_{batch_id}.{query_id[:8]}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(stream_df.sparkSession, path, writer, read_result)


def build_append_job(stream_df: DataFrame, path: str, table_name: str) -> StreamJob:
    """Build a job that appends one row per id to ``table_name``, deduplicating against the table."""
    table = stream_table(
        stream_df.sparkSession, f"{path}/{table_name}", stream_df.schema
    )

    def append_batch(batch_df: DataFrame, label: str) -> None:
        table.append_unseen(batch_df, label=label)

    return build_foreach_batch_job(stream_df, path, append_batch, table.read)


def build_upsert_job(
    agg_df: DataFrame, path: str, table_name: str, key: str
) -> StreamJob:
    """Build a job that upserts into ``table_name`` by ``key``, writing only the changed rows."""
    table = stream_table(
        agg_df.sparkSession, f"{path}/{table_name}", agg_df.schema, [key]
    )

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        if table.has_written(label):
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, label)

    return build_foreach_batch_job(agg_df, path, upsert_batch, table.read, "update")
