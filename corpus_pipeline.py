"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. Empty
input produces empty output. See each operator's docstring for how it handles nulls and duplicates.

Run as a job with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stakewatch.llm.decontamination import drop_contaminated
from stakewatch.llm.mixing import resample_documents
from stakewatch.llm.quality_rules import filter_by_quality
from stakewatch.llm.queries import production_mix, store_tokens
from stakewatch.llm.simhash import drop_near_duplicates
from stakewatch.llm.tables import read_documents, read_table
from stakewatch.llm.text import word_count
from stakewatch.session import session_builder
from stakewatch.sources.scratch import materialize
from stakewatch.sources.table import is_published, publish, read_published


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Upsampled copies keep their id."""
    return resample_documents(docs, production_mix(docs, word_count("text")))


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row as token ids, and return its position in the token stream and its checksum."""
    return store_tokens(docs, output_dir)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet.

    If ``output_dir`` is set, the token files and stage outputs are persisted there, and an
    interrupted run resumes after its last completed stage.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        run_stage = (
            partial(stage, output_dir=output_dir) if stage is token_output else stage
        )
        if output_dir is None:
            docs = materialize(run_stage(spark, docs, sf_dir))
        elif is_published(spark, f"{output_dir}/{name}"):
            docs = read_published(spark, f"{output_dir}/{name}")
        else:
            docs = publish(run_stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="folder with the documents and the benchmark")
    parser.add_argument(
        "output_dir", help="folder for the token files and each stage's result"
    )
    arguments = parser.parse_args()
    encoded_df = run(
        session_builder().getOrCreate(), arguments.data_dir, arguments.output_dir
    )
    encoded_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
