"""Extract two disjoint feature views of a document for co-training.

The text view covers content: relative frequencies of hashed words and of characters. The page view
covers crawl metadata: categories such as source and language, plus size, layout and compression
ratio. Each view is a short float16 vector, serialized as bytes.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, pmod, xxhash64

from stakewatch.llm.text import null_to_empty
from stakewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_BUCKETS = 128
_CATEGORY_BUCKETS = 64
_BINS_PER_METRIC = 16
_NON_ASCII_BIN = 128

# Word frequencies are noisier than character frequencies, which causes overfitting on few labels.
_WORD_WEIGHT = 0.25

# The log2 range covered by the bins of each page metric.
_METRIC_RANGES = {
    "bytes": (4, 18),
    "bytes_per_line": (3, 13),
    "bytes_per_word": (1.5, 4),
    "compression": (-0.5, 4.5),
}

# The number of features in each view.
VIEW_DIMENSIONS = {
    "text": _WORD_BUCKETS + _NON_ASCII_BIN + 4,
    "page": _CATEGORY_BUCKETS + _BINS_PER_METRIC * len(_METRIC_RANGES),
}


def _extract_text_features(text: bytes, word_counts: Counter) -> np.ndarray:
    word_freqs = np.fromiter(word_counts.values(), float) / max(word_counts.total(), 1)
    buckets = np.fromiter(map(zlib.crc32, word_counts), int) % _WORD_BUCKETS
    char_bins = np.minimum(np.frombuffer(text, np.uint8), _NON_ASCII_BIN)
    diversity = [
        len(word_counts) / max(word_counts.total(), 1),
        word_freqs @ word_freqs,
        1 / (len(word_counts) + 1),
    ]
    bucket_freqs = np.bincount(buckets, word_freqs, _WORD_BUCKETS) * _WORD_WEIGHT
    char_freqs = np.bincount(char_bins, minlength=_NON_ASCII_BIN + 1) / max(
        len(text), 1
    )
    return np.sqrt(np.concatenate([bucket_freqs, char_freqs, diversity]))


def _extract_page_features(
    text: bytes, n_words: int, categories: list[int]
) -> np.ndarray:
    size = len(text) + 1
    metrics = {
        "bytes": size,
        "bytes_per_line": size / (text.count(b"\n") + 1),
        "bytes_per_word": size / max(n_words, 1),
        "compression": size / len(zlib.compress(text, level=1)),
    }
    active_indices = list(categories)
    for i, (name, (low, high)) in enumerate(_METRIC_RANGES.items()):
        bin_index = int(
            (math.log2(metrics[name]) - low) / (high - low) * _BINS_PER_METRIC
        )
        first_bin = _CATEGORY_BUCKETS + i * _BINS_PER_METRIC
        active_indices.append(first_bin + min(max(bin_index, 0), _BINS_PER_METRIC - 1))
    return np.bincount(active_indices, minlength=VIEW_DIMENSIONS["page"])


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = {view: [] for view in VIEW_DIMENSIONS}
        for content, categories in zip(
            batch["content"], batch["categories"].to_pylist()
        ):
            text = content.as_py()
            word_counts = Counter(text.split())
            vectors["text"].append(_extract_text_features(text, word_counts))
            vectors["page"].append(
                _extract_page_features(text, word_counts.total(), categories)
            )
        feature_batch = batch.select(["doc_id", "text_hash"])
        for view, rows in vectors.items():
            packed = pa.array(
                [row.astype("<f2").tobytes() for row in rows], pa.binary()
            )
            feature_batch = feature_batch.append_column(view, packed)
        yield feature_batch


def as_matrix(vectors: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    """Deserialize a column of vectors into a float32 matrix with one row per vector."""
    values = np.frombuffer(b"".join(vectors.to_pylist()), "<f2")
    return values.reshape(-1, VIEW_DIMENSIONS[view]).astype(np.float32)


def extract_features(
    documents: DataFrame, category_columns: Sequence[str]
) -> DataFrame:
    """Return doc_id, text_hash and both views per row. ``category_columns`` feed the page view."""
    buckets = (
        pmod(xxhash64(lit(name), name), lit(_CATEGORY_BUCKETS))
        for name in category_columns
    )
    input_df = documents.select(
        "doc_id",
        xxhash64(null_to_empty("text")).alias("text_hash"),
        array(*buckets).cast("array<int>").alias("categories"),
        null_to_empty("text").cast("binary").alias("content"),
    )
    schema = (
        input_df.select("doc_id", "text_hash")
        .schema.add("text", "binary")
        .add("page", "binary")
    )
    return input_df.mapInArrow(_featurize_batches, schema)
