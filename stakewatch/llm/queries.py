"""Predefined queries that run each text operator over a whole table, with production settings.

They return counts and digests for comparing runs. Use the operators directly to get the texts,
spans and files themselves.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from stakewatch.llm import mixing, sharding
from stakewatch.llm.cotraining import score_quality
from stakewatch.llm.decontamination import find_contamination
from stakewatch.llm.quality_rules import quality_report
from stakewatch.llm.secret_scan import (
    BASE_DETECTORS,
    EXAMPLE,
    OWNER_SPECIFIC,
    scan_secrets,
)
from stakewatch.llm.simhash import near_duplicates
from stakewatch.llm.tables import read_documents, read_table
from stakewatch.llm.text import null_to_empty, word_count
from stakewatch.llm.token_files import read_tokens, write_tokens
from stakewatch.sources.scratch import materialize, output_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
TOKENIZER_NAME = "byte_bpe_50k.json"


def production_mix(documents: DataFrame, size: Column) -> DataFrame:
    """Plan a mix that preserves the corpus size, with source weights cycling through 5, 2 and 1."""
    sources_df = mixing.source_sizes(documents, size)
    return mixing.plan_mix(mixing.assign_cyclic_weights(sources_df, SOURCE_WEIGHTS))


def store_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum."""
    spark = documents.sparkSession
    path = f"{output_path(spark, output_dir)}/tokens"
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_tokens(documents, path, tokenizer_file)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the number of words that the weighted source mix samples from each document."""
    sizes_df = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    return mixing.sample_copy_counts(
        sizes_df, production_mix(sizes_df, col("size")), seed
    ).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        (col("document.size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials, using source as the owner and doc_id as the repository.

    A base detector's span covers the full match, so an assignment's span begins with its keyword.
    """

    def to_span(finding: Column, index: Column) -> Column:
        start = when(finding.is_base, finding.match_start).otherwise(finding.start)
        kind = finding.kind.alias("kind")
        end = finding.end.alias("end")
        return struct(start.alias("start"), ~finding.is_base, index, kind, end)

    def format_spans(flag: str) -> Column:
        matches = F.filter("findings", lambda finding: finding[flag])
        sorted_spans = sort_array(transform(matches, to_span))
        formatted = transform(
            sorted_spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_findings(field: str, value: str) -> Column:
        matches = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    return scan_secrets(read_documents(spark, data_dir), "doc_id", "source").select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in BASE_DETECTORS),
        sha2(format_spans("is_base"), 256).alias("base_sha256"),
        format_spans("is_reported").alias("spans"),
        count_findings("verdict", OWNER_SPECIFIC),
        count_findings("verdict", EXAMPLE),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark texts."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def token_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Store all documents as compressed token ids, and verify them by reading them back."""
    return store_tokens(read_documents(spark, data_dir), output_dir, tokenizer_file)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's length, repetition and distance from its language reference."""
    return quality_report(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled and unlabelled documents, and score them all."""
    return score_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def document_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = SHARDS,
) -> DataFrame:
    """Write all documents to shards balanced by byte size, and return each document's location.

    ``slot`` is the position within the shard. Another run with the same ``output_dir`` rebalances
    the stored map and writes the next version.
    """
    documents = read_documents(spark, data_dir)
    base_path = output_path(spark, output_dir)
    slot_map = sharding.SlotMapStore(spark, f"{base_path}/slot_map").balance(
        documents, shards
    )
    path = f"{base_path}/shards-{slot_map.version}"
    sharding.write_shards(documents, slot_map, path)
    return sharding.read_shards(spark, path).select(
        "document.doc_id",
        sharding.record_size("document.text").alias("size"),
        crc32(null_to_empty("document.text").cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
