"""Test that SimHash near-duplicate groups match a brute-force pairwise comparison."""

import re
from collections import Counter
from functools import reduce
from itertools import pairwise
from operator import xor
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from stakewatch.llm import queries
from stakewatch.llm.anchors import (
    flips_by_syndrome,
    link_similar_fingerprints,
    replicate_to_anchors,
)
from stakewatch.llm.components import connected_components
from stakewatch.llm.simhash import drop_near_duplicates, near_duplicates
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_prose
from tests.support import assert_same_rows, physical_plan, to_tuples


def fingerprint(text: str | None) -> int:
    words = corpus.words(corpus.lower(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    values: list[int], max_distance: int
) -> dict[int, int]:
    """Map each signed value to the smallest value in its connected component.

    Two values share an edge if their Hamming distance is at most ``max_distance``.
    """
    distinct = np.unique(np.array(values, np.int64))
    adjacency = (
        np.bitwise_count((distinct[:, None] ^ distinct).view(np.uint64)) <= max_distance
    )
    roots, previous_roots = distinct, None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        roots = np.where(adjacency, roots, roots.max()).min(axis=1)
    return dict(zip(distinct.tolist(), roots.tolist()))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's document ID, fingerprint, component ID and root fingerprint."""
    fingerprints = [fingerprint(text) for _, text, *_ in rows]
    root_by_fingerprint = reference_connected_components(
        [to_signed_int64(value) for value in fingerprints], 3
    )
    roots = [root_by_fingerprint[to_signed_int64(value)] for value in fingerprints]
    id_root_pairs = sorted(
        (row[0], root) for row, root in zip(rows, roots) if row[0] is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(id_root_pairs)}
    return [
        (r[0], f"{fp:016x}", min_id_by_root.get(root), root)
        for r, fp, root in zip(rows, fingerprints, roots)
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    original = generate_prose(1, 900)
    edited = [make_document(5000 + n, f"{original} postscript {n}") for n in range(30)]
    duplicates = [
        make_document(
            6000 + n, generate_prose(2).upper() if n % 2 else generate_prose(2)
        )
        for n in range(120)
    ]
    return [
        *corpus.read_shared_rows("documents"),
        *corpus.make_edge_case_documents(),
        *edited,
        *duplicates,
    ]


def test_groups_match_brute_force(spark, tmp_path, rows):
    expected = [row[:3] for row in brute_force_groups(rows)]
    assert len({value for _, value, group in expected if group == 5000}) > 1
    actual = queries.simhash_groups(
        spark, corpus.write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(actual, expected)


def test_skewed_duplicate_group_is_spread_across_partitions(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    rows = [make_document(n, generate_prose(0 if n % 3 else n, 30)) for n in range(600)]
    groups = near_duplicates(corpus.table(spark, "documents", rows))
    actual = to_tuples(groups.withColumn("task", spark_partition_id()))
    assert_same_rows(
        [row[:3] for row in actual], [row[:3] for row in brute_force_groups(rows)]
    )
    rows_per_partition = Counter(
        partition_id for _, _, group, partition_id in actual if group == 0
    )
    assert rows_per_partition.total() == 401 and max(rows_per_partition.values()) < 160


def test_deduplication_keeps_one_full_row_per_group(spark, rows):
    documents = corpus.with_clashing_columns(
        corpus.table(spark, "documents", rows),
        "fingerprint",
        "root",
        "leader",
        "hashes",
    )
    deduplicated = drop_near_duplicates(documents)
    assert (
        len(
            re.findall(
                r"Exchange\nInput .*(?:first|document)#", physical_plan(deduplicated)
            )
        )
        == 1
    )
    min_id_by_root = {root: min_id for _, _, min_id, root in brute_force_groups(rows)}
    assert deduplicated.columns == documents.columns
    assert Counter(row[0] for row in to_tuples(deduplicated)) == Counter(
        min_id_by_root.values()
    )
    assert set(to_tuples(deduplicated)) <= set(to_tuples(documents))


def test_anchors_form_a_covering_code(spark):
    assert all(flips and flips[0].bit_count() <= 1 for flips in flips_by_syndrome(1))
    values = [to_signed_int64(Random(n).getrandbits(64)) for n in range(50)]
    replicas = to_tuples(
        replicate_to_anchors(
            spark.createDataFrame(pa.table({"fingerprint": values})), 1
        )
    )
    assert max(Counter(value for value, _, _ in replicas).values()) == 34
    for value, anchor, is_home in replicas:
        codeword, half = anchor >> 1, value >> 32 * (anchor & 1) & 2**32 - 1
        assert reduce(xor, (bit for bit in range(32) if codeword >> bit & 1), 0) == 0
        assert (codeword ^ half).bit_count() <= (1 if is_home else 2)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_components_match_reference_with_skewed_anchors(
    spark, as_if_large, configure, distance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 500})
    rng = Random(distance)

    def flip_random_bits(centre: int, bits: range) -> int:
        flipped = rng.sample(bits, rng.randint(0, distance + 1))
        return to_signed_int64(centre ^ sum(1 << bit for bit in flipped))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    values = [
        flip_random_bits(centre, range(64)) for centre in centres for _ in range(4)
    ]
    values += [flip_random_bits(centres[2], range(24, 64)) for _ in range(300)]
    expected = reference_connected_components(values, distance)
    fingerprints = spark.createDataFrame(pa.table({"fingerprint": list(expected)}))
    roots = connected_components(
        link_similar_fingerprints(fingerprints, distance, tile_size=16)
    )
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    chain = Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((n, 1000) for n in range(1001, 1200)),
        (7, 7),
        (2001, 2000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip(["node", "parent"], zip(*edges))))
    )
    expected = [*((n, 0) for n in range(1, 300)), *edges[299:-2], (2001, 2000)]
    assert_same_rows(connected_components(edges_df, links_per_task=100), expected)


def test_rejects_excessive_hamming_distance(spark):
    with pytest.raises(ValueError, match="bit distance"):
        link_similar_fingerprints(spark.range(1).toDF("fingerprint"), 8)
