"""Link 64-bit fingerprints by Hamming distance, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a covering code: every value lies within the covering radius of
one, its home anchor. Each value is replicated to every anchor within that radius plus the
threshold, so by the triangle inequality it reaches the home anchor of each of its neighbours, where
the two are compared.

A Hamming code with covering radius 1 is applied to each 32-bit half separately. Two fingerprints
within d bits are within d // 2 bits in at least one half, so d // 2 is the threshold. For d = 3
this gives at most 34 replicas per fingerprint over 2^28 anchors, whereas a single Hamming code over
all 64 bits would need about ten thousand.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from stakewatch.functions.literals import typed_literal
from stakewatch.llm.components import LINK_SCHEMA, build_star_links
from stakewatch.partitioning.joins import fits_broadcast
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.scratch import materialize

register_pickle_by_value(__name__)

HALF_BITS = 32
COVERING_RADIUS = 1

# Beyond this distance a fingerprint would be replicated to over ten thousand anchors.
MAX_DISTANCE = 7


def flips_by_syndrome(radius: int) -> list[list[int]]:
    """Return, for each syndrome, the XOR masks of up to ``radius`` bits that yield a codeword.

    The mask for the home anchor comes first. A value's syndrome is the XOR of the positions of its
    set bits, and codewords have syndrome 0.
    """
    masks = [[] for _ in range(HALF_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(HALF_BITS), weight):
            masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return masks


def _syndrome(half: Column) -> Column:
    def compute_parity_bit(position: int) -> Column:
        parity_mask = sum(1 << bit for bit in range(HALF_BITS) if bit >> position & 1)
        return shiftleft(
            bit_count(half.bitwiseAND(parity_mask)).bitwiseAND(1), position
        )

    return reduce(add, map(compute_parity_bit, range((HALF_BITS - 1).bit_length())))


def replicate_to_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Return (fingerprint, anchor, is_home) rows for all anchors within range of either half."""
    masks = typed_literal(
        flips_by_syndrome(COVERING_RADIUS + threshold), "array<array<long>>"
    )
    value = col("fingerprint")
    halves = array(
        value.bitwiseAND(2**HALF_BITS - 1), shiftrightunsigned(value, HALF_BITS)
    )
    anchor = col("half").bitwiseXOR(col("flip")) * 2 + col("side")
    return (
        fingerprints.select(value, posexplode(halves).alias("side", "half"))
        .select(
            "*", posexplode(get(masks, _syndrome(col("half")))).alias("rank", "flip")
        )
        .select(value, anchor.alias("anchor"), (col("rank") == 0).alias("is_home"))
    )


def _split_skewed_anchors(
    replicas: DataFrame, home_anchors: DataFrame, tile_size: int
) -> DataFrame:
    """Salt skewed anchors into tiles, replicating all of an anchor's rows to each of its tiles.

    A fingerprint is marked ``is_resident`` in exactly one tile of its home anchor, chosen by hash.
    """
    tile_counts = home_anchors.groupBy("anchor").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    skewed_anchors = materialize(tile_counts.filter("tiles > 1"))
    if fits_broadcast(skewed_anchors):
        skewed_anchors = broadcast(skewed_anchors)
    num_tiles = coalesce("tiles", lit(1))
    is_resident = col("is_home") & (
        col("tile") == pmod(xxhash64("fingerprint"), num_tiles)
    )
    return (
        replicas.join(skewed_anchors, "anchor", "left")
        .withColumn("tile", explode(sequence(lit(0), num_tiles - 1)))
        .select("anchor", "tile", is_resident.alias("is_resident"), "fingerprint")
    )


def _compare_within_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the preceding ``is_resident`` rows in its tile and link the matches.

    Only ``is_resident`` rows are buffered between batches.
    """
    buffer = None
    for batch in batches:
        batch = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchor, tile, is_resident, values = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        row_idx = np.arange(len(values))
        is_tile_start = np.r_[
            True, (anchor[1:] != anchor[:-1]) | (tile[1:] != tile[:-1])
        ]
        tile_start = np.maximum.accumulate(row_idx * is_tile_start)
        buffer = batch.slice(tile_start[-1], is_resident[tile_start[-1] :].sum())
        left_idx = row_idx
        right_idx = tile_start
        links = []
        while (is_candidate := (right_idx < left_idx) & is_resident[right_idx]).any():
            left_idx = left_idx[is_candidate]
            right_idx = right_idx[is_candidate]
            is_match = (
                np.bitwise_count((values[left_idx] ^ values[right_idx]).view("u8"))
                <= max_distance
            )
            links.append([values[left_idx[is_match]], values[right_idx[is_match]]])
            right_idx = right_idx + 1
        if links:
            yield build_star_links(*np.hstack(links))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return (node, parent) links that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` is read twice, and its fingerprint column must be distinct and non-null.
    The links form the same connected components as the full set of matching pairs, but a dense
    cluster yields a few links per member rather than one per pair. A task buffers at most about
    ``tile_size`` rows of an anchor between batches.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance has to be from 0 to {MAX_DISTANCE}.")
    home_anchors = replicate_to_anchors(fingerprints, 0).filter("is_home")
    return (
        _split_skewed_anchors(
            replicate_to_anchors(fingerprints, max_distance // 2),
            home_anchors,
            tile_size,
        )
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile", desc("is_resident"))
        .mapInArrow(
            partial(_compare_within_tiles, max_distance=max_distance), LINK_SCHEMA
        )
    )
