"""Shard a corpus using fixed virtual slots.

Each record is permanently assigned to one of a few thousand slots by a hash of its doc_id. A small,
versioned map assigns slots to shards so that the shards are balanced by byte size. When the corpus
grows or the shard count changes, rebalancing updates the map and only reassigned slots move.

The records never leave the JVM. Only the map, with one row per slot, is planned in Python.
"""

import heapq
import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegerType, LongType, StructType

from stakewatch.functions.literals import typed_literal, literal_dataframe
from stakewatch.llm.text import null_to_empty
from stakewatch.partitioning.joins import fits_broadcast
from stakewatch.sources.table import Table

VIRTUAL_SLOTS = 4096
MAX_FILE_BYTES = 256 * 2**20

_SLOT_MAP_SCHEMA = (
    StructType()
    .add("virtual_slot", IntegerType())
    .add("shard", IntegerType())
    .add("bytes", LongType())
)


class SlotMap(NamedTuple):
    """Each slot's shard assignment, and its size in bytes when this version was created."""

    version: int
    shard_of: list[int]
    bytes_of: list[int]


def record_size(text: Column | str = "text") -> Column:
    """Return a text's UTF-8 size in bytes (zero for null), plus one byte for a separator."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def virtual_slot(slots: int) -> Column:
    """Hash doc_id to a slot. Records with the same doc_id, including null, share a slot."""
    return pmod(xxhash64("doc_id"), lit(slots)).cast("int")


def slot_bytes(documents: DataFrame, slots: int) -> list[int]:
    bytes_by_slot = dict(
        documents.groupBy(virtual_slot(slots)).agg(F.sum(record_size())).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(slots)]


def rebalance(
    shard_of: Sequence[int],
    bytes_of: Sequence[int],
    num_shards: int,
    tolerance: float = 0.005,
) -> list[int]:
    """Rebalance a slot map across ``num_shards`` shards while limiting data movement.

    Slots from removed shards go to the least loaded shards. Slots then move from larger shards to
    the least loaded one, until loads differ by at most ``tolerance`` of the mean or no move helps.
    """
    if not 1 <= num_shards <= len(shard_of):
        raise ValueError(f"{len(shard_of)} slots can't fill {num_shards} shards.")
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    unassigned = []
    for size, slot in sorted(zip(bytes_of, range(len(bytes_of)))):
        (
            shard_slots[shard_of[slot]] if shard_of[slot] < num_shards else unassigned
        ).append((size, slot))
    loads = [sum(size for size, _ in slots) for slots in shard_slots]

    def least_loaded_shard() -> int:
        return min(range(num_shards), key=loads.__getitem__)

    def assign_slot(entry: tuple[int, int], shard: int) -> None:
        insort(shard_slots[shard], entry)
        loads[shard] += entry[0]

    def find_best_move(target: int) -> tuple[int, tuple[int, int]] | None:
        """Find the largest shard that can narrow its gap to ``target``, and the best slot to move."""
        for source in heapq.nlargest(
            num_shards, range(num_shards), key=loads.__getitem__
        ):
            gap = loads[source] - loads[target]
            if gap <= tolerance * sum(loads) / num_shards:
                break
            index = bisect_left(shard_slots[source], (gap / 2,))
            nearest = shard_slots[source][max(index - 1, 0) : index + 1]
            if candidates := [entry for entry in nearest if 0 < entry[0] < gap]:
                return source, min(
                    candidates, key=lambda entry: abs(entry[0] - gap / 2)
                )
        return None

    for entry in reversed(unassigned):
        assign_slot(entry, least_loaded_shard())
    while move := find_best_move(target := least_loaded_shard()):
        source, entry = move
        shard_slots[source].remove(entry)
        loads[source] -= entry[0]
        assign_slot(entry, target)
    assignments = {
        slot: shard for shard, slots in enumerate(shard_slots) for _, slot in slots
    }
    return [assignments[slot] for slot in range(len(shard_of))]


class SlotMapStore:
    """Stores all versions of a slot map at ``path``. Versions are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, _SLOT_MAP_SCHEMA)

    def versions(self) -> list[int]:
        return [commit.number for commit in self._table.commits()]

    def read(self, version: int) -> SlotMap:
        if version not in self.versions():
            raise ValueError(f"{self._table.path} has no version {version}.")
        _, shard_of, bytes_of = zip(*sorted(self._table.read_at(version).collect()))
        return SlotMap(version, list(shard_of), list(bytes_of))

    def balance(
        self, documents: DataFrame, num_shards: int, slots: int = VIRTUAL_SLOTS
    ) -> SlotMap:
        """Measure slot sizes and store a rebalanced version. Only the first call uses ``slots``."""
        versions = self.versions()
        if versions:
            initial_shard_of = self.read(versions[-1]).shard_of
        else:
            initial_shard_of = [slot % max(num_shards, 1) for slot in range(slots)]
        bytes_of = slot_bytes(documents, len(initial_shard_of))
        shard_of = rebalance(initial_shard_of, bytes_of, num_shards)
        rows = zip(range(len(initial_shard_of)), shard_of, bytes_of)
        self._table.replace(
            literal_dataframe(self._table.spark, rows, _SLOT_MAP_SCHEMA)
        )
        return SlotMap(self.versions()[-1], shard_of, bytes_of)


def _plan_file_layout(slot_map: SlotMap, file_bytes: float) -> tuple[list[dict], int]:
    """Return each slot's shard, start and width (in units of files), and the total file count."""
    layout = [{}] * len(slot_map.shard_of)
    offset = 0.0
    previous_shard = None
    for shard, slot in sorted(zip(slot_map.shard_of, range(len(layout)))):
        if previous_shard not in (None, shard):
            offset = math.floor(offset) + 1.0
        width = slot_map.bytes_of[slot] / file_bytes
        layout[slot] = {"shard": shard, "start": offset, "width": width}
        offset, previous_shard = offset + width, shard
    return layout, math.floor(offset) + 1


def write_shards(
    documents: DataFrame,
    slot_map: SlotMap,
    path: str,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write every row, as the struct ``document``, to ``<path>/data/shard=<number>``.

    Each shard is sorted by slot, then by a hash of doc_id and text. It is split into evenly sized
    files with one task each, so neither a shard nor a hot slot bottlenecks on a single task.
    Duplicate rows are preserved. The file manifest, ``<path>/files``, is written last.
    """
    spark = documents.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout, num_files = _plan_file_layout(
        slot_map, min(max_file_bytes, sum(slot_map.bytes_of) / num_partitions + 1)
    )
    slot_ranges = typed_literal(
        layout, "array<struct<shard: int, start: double, width: double>>"
    )
    slot_range = get(slot_ranges, "virtual_slot")
    slot_fraction = col("rank") / float(2**53)
    assigned_df = documents.select(
        struct("*").alias("document"),
        virtual_slot(len(layout)).alias("virtual_slot"),
        shiftrightunsigned(xxhash64("text", "doc_id"), 11).alias("rank"),
    ).withColumns(
        {
            "shard": slot_range.shard,
            "file": (slot_range.start + slot_range.width * slot_fraction).cast("int"),
        }
    )
    sorted_df = assigned_df.repartitionById(num_files, "file").sortWithinPartitions(
        "shard", "virtual_slot", "rank"
    )
    output_df = sorted_df.drop("rank")
    output_df.write.option("maxRecordsPerFile", 0).partitionBy("shard").parquet(
        f"{path}/data"
    )
    if documents.isEmpty():
        # An empty partitioned write creates no data files, so readers could not infer the schema.
        output_df.drop("shard").limit(0).write.mode("append").parquet(
            f"{path}/data/shard=0"
        )
    grouped_by_file = (
        spark.read.schema(output_df.schema)
        .parquet(f"{path}/data")
        .groupBy("shard", "file")
    )
    preceding_files = (
        Window.partitionBy("shard")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_position = coalesce(F.sum("count").over(preceding_files), lit(0))
    grouped_by_file.count().withColumn("first_position", first_position).write.parquet(
        f"{path}/files"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read document, shard, virtual_slot and position (contiguous from 0 within each shard)."""
    data_df = spark.read.parquet(f"{path}/data").withColumn(
        "row", col("_metadata.row_index")
    )
    manifest_df = spark.read.parquet(f"{path}/files").select("file", "first_position")
    position = col("first_position") + col("row")
    return data_df.join(
        broadcast(manifest_df) if fits_broadcast(manifest_df) else manifest_df, "file"
    ).select("document", "shard", "virtual_slot", position.alias("position"))
