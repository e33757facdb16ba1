"""Test the output of each corpus pipeline stage and the handling of empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from stakewatch.llm import queries
from stakewatch.llm.chat import conversation_digests, format_conversations
from stakewatch.llm.licenses import scan_licenses
from stakewatch.llm.tables import read_documents, read_table
from stakewatch.sources.table import read_published
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_low_quality_text, generate_prose
from tests.support import to_tuples


def test_each_stage_drops_expected_rows_when_resumed_after_failure(
    spark, tmp_path, monkeypatch
):
    item = generate_prose(777, 30)
    long_text = generate_prose(778, 3000)
    clean = [
        make_document(n, generate_prose(n), source=f"site{n % 4}") for n in range(2, 80)
    ]
    low_quality = [
        make_document(100 + n, generate_low_quality_text(n, 400)) for n in range(3)
    ]
    duplicates = [
        make_document(200, long_text),
        make_document(201, long_text),
        make_document(202, f"{long_text} Ps"),
    ]
    contaminated = [make_document(300, f"{generate_prose(779)} {item}")]
    rows = (
        clean
        + low_quality
        + duplicates
        + contaminated
        + corpus.make_edge_case_documents()
    )
    data_dir = corpus.write_corpus(tmp_path, documents=rows, benchmark=[(1, item)])
    output_dir = f"{tmp_path}/output"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(queries, "read_tokens", lambda *_: 1 / 0)
        corpus_pipeline.run(spark, data_dir, output_dir)
    tokens = corpus_pipeline.run(spark, data_dir, output_dir)
    assert len(list(tmp_path.glob("output/*/commit=*"))) == len(corpus_pipeline.STAGES)
    results = [
        read_published(spark, f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        result.dtypes == read_documents(spark, data_dir).dtypes
        for result in results[:-1]
    )
    assert all(set(to_tuples(result)) <= set(rows) for result in results[:-1])
    input_ids = Counter(row[0] for row in rows)
    filtered, deduplicated, decontaminated, mixed, tokenized = (
        Counter(r[0] for r in to_tuples(df)) for df in results
    )
    too_short_ids = range(9000, 9000 + len(corpus.EDGE_CASE_TEXTS))
    assert input_ids - filtered == Counter([100, 101, 102, None, *too_short_ids])
    assert filtered - deduplicated == Counter([201, 202, 9050])
    assert deduplicated - decontaminated == Counter([300])
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed.values()) > 1
        and tokenized == mixed
    )
    assert tokens.selectExpr("max(start + n_tokens) = sum(n_tokens)").first()[0]


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = corpus.write_corpus(tmp_path)
    files = read_documents(spark, data_dir).toDF(
        "doc_id", "text", "path", "repository", "n_chars"
    )
    turns = read_table(spark, data_dir, "conversations")
    jobs = [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.simhash_groups,
        queries.source_mix,
        queries.secret_spans,
        queries.benchmark_overlap,
        queries.quality_verdicts,
        queries.document_shards,
        lambda *_: scan_licenses(files),
        lambda *_: conversation_digests(format_conversations(turns)),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(lambda job: job(spark, data_dir).collect(), jobs)) == [
            []
        ] * len(jobs)
