"""Test that shards hold each row once, are balanced by bytes, and rebalance with little data movement."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from stakewatch.llm import queries
from stakewatch.llm.sharding import SlotMapStore, read_shards, rebalance, write_shards
from tests.llm import corpus
from tests.llm.corpus import make_document
from tests.support import assert_same_rows, shared_data_dir, to_tuples


def bytes_per_shard(shard_by_slot: list[int], slot_sizes: list[int]) -> Counter:
    totals = Counter()
    for shard, size in zip(shard_by_slot, slot_sizes):
        totals[shard] += size
    return totals


def assert_gapless(shard_positions: list[tuple[int, int]]) -> None:
    by_shard = defaultdict(list)
    for shard, position in sorted(shard_positions):
        by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions))) for positions in by_shard.values()
    )


def test_balances_all_documents_across_sixteen_shards_by_size(spark):
    result = queries.document_shards(spark, shared_data_dir("sf0.01"))
    rows = result.collect()
    texts = [
        (row[0], row[1].encode())
        for row in corpus.read_shared_rows("documents", "sf0.01")
    ]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts]
    assert_same_rows([row[:3] for row in rows], expected)
    assert_gapless([(row.shard, row.slot) for row in rows])
    totals = bytes_per_shard([row.shard for row in rows], [row.size for row in rows])
    assert sorted(totals) == list(range(16)) and max(totals.values()) < 1.01 * min(
        totals.values()
    )
    corpus.assert_efficient_jvm_plan(result)


def test_edge_case_rows_round_trip_and_hot_slot_is_split_across_files(spark, tmp_path):
    rows = corpus.make_edge_case_documents() + [
        make_document(5, corpus.generate_prose(n)) for n in range(100)
    ]
    documents = corpus.with_clashing_columns(
        corpus.table(spark, "documents", rows),
        "shard",
        "virtual_slot",
        "file",
        "rank",
        "_metadata",
    )
    slot_map = SlotMapStore(spark, f"{tmp_path}/map").balance(documents, 3, slots=64)
    for name, file_bytes in (("small", 10_000), ("large", 10**9)):
        write_shards(documents, slot_map, f"{tmp_path}/{name}", file_bytes)
    small_files_df, large_files_df = (
        read_shards(spark, f"{tmp_path}/{name}") for name in ("small", "large")
    )
    assert_same_rows(small_files_df.select("document.*"), documents)
    assert_gapless(to_tuples(small_files_df.select("shard", "position")))
    columns = ["document.doc_id", "document.text", "shard", "position"]
    assert_same_rows(small_files_df.select(columns), large_files_df.select(columns))
    hot_slot_df = spark.read.parquet(f"{tmp_path}/small/data").filter(
        "document.doc_id = 5"
    )
    assert hot_slot_df.select("file").distinct().count() > 5


@pytest.mark.parametrize("shards", [12, 16, 17, 32])
def test_rebalance_data_movement_is_near_minimal(shards):
    rng = Random(0)
    slot_sizes = [int(rng.lognormvariate(9, 1)) for _ in range(4096)]
    before = rebalance([slot % 16 for slot in range(4096)], slot_sizes, 16)
    after = rebalance(before, slot_sizes, shards)
    totals = bytes_per_shard(after, slot_sizes)
    assert len(totals) == shards and max(totals.values()) < 1.01 * min(totals.values())
    moved_bytes = sum(
        size for size, old, new in zip(slot_sizes, before, after) if old != new
    )
    assert moved_bytes <= 1.1 * sum(slot_sizes) * abs(shards - 16) / max(shards, 16)


def test_oversized_slot_gets_dedicated_shard():
    slot_sizes = [1000] + [10] * 30
    assert sorted(
        bytes_per_shard(rebalance([0] * 31, slot_sizes, 4), slot_sizes).values()
    ) == [100] * 3 + [1000]
    with pytest.raises(ValueError, match="can't fill"):
        rebalance([0] * 31, slot_sizes, 32)


def test_all_slot_map_versions_remain_readable(spark, tmp_path):
    documents = corpus.table(
        spark, "documents", [make_document(n, "x" * n) for n in range(300)]
    )
    store = SlotMapStore(spark, str(tmp_path))
    first = store.balance(documents, 4, slots=128)
    second = store.balance(documents, 5)
    assert [store.read(version) for version in store.versions()] == [first, second]
    assert len(second.shard_of) == 128 and set(second.shard_of) == set(range(5))
    with pytest.raises(ValueError, match="no version"):
        store.read(2)
