"""Store a corpus as grammar-compressed token ids, with range reads by doc_id.

The token ids of all documents form one stream in doc_id order, which is split into shards at
document boundaries. The output directory holds two Parquet-backed tables, so it works on any Hadoop
file system, and readers are isolated from task retries and aborted jobs:

``shards``
    One row per shard: its document ids and lengths, and its Re-Pair grammar as four binary
    columns (see :class:`stakewatch.llm.grammar.Grammar`).
``parts``
    One row per write partition, with the stream offset of its first shard. It is written last,
    and its label identifies the matching version of ``shards``.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from stakewatch.llm.grammar import Grammar, compress
from stakewatch.llm.text import null_to_empty
from stakewatch.llm.tokenizing import TextEncoder
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.table import Table

register_pickle_by_value(__name__)

# Target text size per shard. Task memory is a fixed multiple of this or of the longest document.
SHARD_BYTES = 2 * 2**20

_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "terminals binary, rules binary, lengths binary, sequence binary"
)
_STORED_SHARD_SCHEMA = f"part int, first_id long, last_id long, {_SHARD_SCHEMA}"
_PART_SCHEMA = "part int, start long"
_DOCUMENT_SCHEMA = "part int, doc_id long, offset long, n_tokens long, ids binary"


def _open_tables(spark: SparkSession, path: str) -> tuple[Table, Table]:
    shard_table = Table(
        spark, f"{path}/shards", StructType.fromDDL(_STORED_SHARD_SCHEMA)
    )
    return shard_table, Table(spark, f"{path}/parts", StructType.fromDDL(_PART_SCHEMA))


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[list, list]]:
    doc_ids, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            buffered_bytes += len(texts[-1]) + 1
            if buffered_bytes >= shard_bytes:
                yield doc_ids, texts
                doc_ids, texts, buffered_bytes = [], [], 0
    if doc_ids:
        yield doc_ids, texts


def _get_encoder(tokenizer: Broadcast) -> TextEncoder:
    """Return the worker's encoder, cached in the broadcast value for reuse across tasks."""
    if "encoder" not in tokenizer.value:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.value["encoder"] = TextEncoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for doc_ids, texts in _split_into_shards(batches, shard_bytes):
        token_ids, end_offsets = _get_encoder(tokenizer).encode(texts)
        stream = np.insert(token_ids, end_offsets, end_id)
        index_columns = {
            "offset": [offset],
            "n_tokens": [len(stream)],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_lengths": [np.diff(end_offsets, prepend=0) + 1],
        }
        grammar_columns = {
            name: [data] for name, data in compress(stream).to_bytes().items()
        }
        yield pa.record_batch(index_columns | grammar_columns)
        offset += len(stream)


def _decode_shards(
    batches: Iterator[pa.RecordBatch], id_range: tuple[int, int] | None
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        doc_ids = shard["doc_ids"].values
        start, stop = 0, len(doc_ids)
        if id_range:
            non_null_ids = pc.drop_null(doc_ids).to_numpy()
            start = non_null_ids.searchsorted(id_range[0])
            stop = non_null_ids.searchsorted(id_range[1], "right")
        offsets = np.r_[0, np.cumsum(shard["doc_lengths"].values.to_numpy())][
            start : stop + 1
        ]
        grammar = Grammar.from_bytes(*(shard[name].as_py() for name in Grammar._fields))
        token_ids = grammar.extract(offsets[0], offsets[-1])
        tokens_by_doc = np.split(token_ids, offsets[1:] - offsets[0])[:-1]
        yield pa.record_batch(
            {
                "part": pa.repeat(shard["part"], stop - start),
                "doc_id": doc_ids[start:stop],
                "offset": shard["offset"].as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.array(
                    [tokens.tobytes() for tokens in tokens_by_doc], pa.binary()
                ),
            }
        )


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each (doc_id, text) row, append ``end_id``, and write the result to ``path``.

    ``tokenizer_file`` is a JSON definition for the tokenizers library, local to the driver.
    Null text is treated as empty. Every row is written: null ids sort last, duplicate rows are
    adjacent, and ties on doc_id are broken by text hash. Documents are never split or truncated.
    """
    spark = documents.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = spark.sparkContext.broadcast({"definition": definition})
    encode = partial(
        _encode_shards, tokenizer=tokenizer, end_id=end_id, shard_bytes=shard_bytes
    )
    input_df = documents.select(
        col("doc_id").cast("long"),
        null_to_empty("text").cast("binary").alias("text"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
        # Acts as a salt, so range partitioning can spread identical rows across partitions.
        spark_partition_id().alias("origin"),
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_df = input_df.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    shards = sorted_df.mapInArrow(encode, _SHARD_SCHEMA).select(
        spark_partition_id().alias("part"),
        array_min("doc_ids").alias("first_id"),
        array_max("doc_ids").alias("last_id"),
        "*",
    )
    shard_table, part_table = _open_tables(spark, path)
    parts = (
        shard_table.replace(shards)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    # An unpartitioned window is safe here because there is only one row per write task.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = parts.withColumn(
        "start", zeroifnull(F.sum("n_tokens").over(preceding_window))
    )
    part_table.replace(part_offsets, label=str(shard_table.current()[-1].number))


def read_tokens(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read the stored documents as doc_id, start (stream offset), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit integers, including the end token. Given an
    inclusive ``id_range``, only overlapping shards are read and only matching documents are
    decompressed.
    """
    shard_table, part_table = _open_tables(spark, path)
    if not (commits := part_table.current()):
        raise FileNotFoundError(f"No tokens are stored at {path}")
    shards = shard_table.read_at(int(commits[-1].label))
    parts = part_table.rows_of(*commits)
    if id_range:
        min_id, max_id = id_range
        if min_id > max_id:
            raise ValueError(f"The id range ends before it starts: {id_range}")
        shards = shards.filter((col("last_id") >= min_id) & (col("first_id") <= max_id))
    return (
        shards.mapInArrow(partial(_decode_shards, id_range=id_range), _DOCUMENT_SCHEMA)
        # Small enough to broadcast: one row per write task.
        .join(broadcast(parts), "part").select(
            "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
        )
    )
