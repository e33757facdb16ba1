"""Find near duplicates by SimHash (Charikar, 2002).

A fingerprint bit is set if it is set in over half the XXH64 hashes of a text's word shingles.
Fingerprints are deduplicated before comparison, so exact copies add no comparison cost. Similar
fingerprints are linked with no false negatives, and each connected component forms a group.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stakewatch.llm.anchors import link_similar_fingerprints
from stakewatch.llm.components import connected_components
from stakewatch.llm.text import null_to_empty, row_key
from stakewatch.partitioning.joins import sliced_join
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.scratch import materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

_HASH_SEED = 42

# Number of hashes unpacked into bits at a time, small enough for the bit counts to fit in uint16.
_HASH_BATCH_SIZE = 2**15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.int64:
    """Compute the fingerprint of a UTF-8 text. Lower-casing and word splitting are ASCII-only."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the row key and fingerprint, as a signed long, of each row of (doc_id, text)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            )
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": np.fromiter(fingerprints, "i8")}
            )

    keyed_df = documents.select(
        row_key().alias("key"), null_to_empty("text").cast("binary").alias("text")
    )
    return keyed_df.mapInArrow(
        fingerprint_batches, keyed_df.select("key").schema.add("fingerprint", "long")
    )


def _first_key() -> Column:
    return F.min(struct(isnull("key.doc_id"), "key")).key


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its first row key and its component's root."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(_first_key().alias("key"))
    )
    roots_df = connected_components(
        link_similar_fingerprints(distinct_df, max_distance)
    )
    joined_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(members: DataFrame) -> DataFrame:
    return materialize(members.groupBy("root").agg(_first_key().alias("leader"))).hint(
        "merge"
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint (16 hex digits) and component_id for each row of (doc_id, text).

    component_id is the smallest doc_id in the row's group, and null only if no member has an id.
    A text shorter than ``shingle_words`` forms one shingle. A null or blank text has fingerprint
    zero and is linked like any other. Duplicate rows are preserved, and rows that only share an id
    are each grouped by their own text. Sliced joins handle skew from very large groups.
    """
    row_id = monotonically_increasing_id()
    fingerprints_df = materialize(
        compute_fingerprints(documents, shingle_words).withColumn("id", row_id)
    )
    members_df = materialize(_assign_components(fingerprints_df, max_distance))
    groups_df = sliced_join(
        members_df.drop("key"),
        _select_representatives(members_df),
        ["root"],
        row_id="fingerprint",
    )
    return sliced_join(
        fingerprints_df, groups_df.hint("merge"), ["fingerprint"]
    ).select(
        "key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicates` group, with all its columns.

    The row with the smallest doc_id is kept, with nulls last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and text. The texts are shuffled once.
    """

    def flatten_key(key: Column) -> list[Column]:
        """Flatten the struct key to avoid an extra shuffle between the aggregation and the join."""
        return [xxhash64(key.doc_id).alias("id_hash"), key.text_hash.alias("text_hash")]

    representatives_df = _select_representatives(
        _assign_components(compute_fingerprints(documents, shingle_words), max_distance)
    )
    keys_df = representatives_df.select(flatten_key(col("leader")))
    documents_df = documents.select(
        *flatten_key(row_key()), struct("*").alias("document")
    )
    deduplicated_df = documents_df.dropDuplicates(keys_df.columns)
    return deduplicated_df.join(keys_df, keys_df.columns, "left_semi").select(
        "document.*"
    )
