"""Test quality metrics against pure-Python references, and the filtering of low-quality text."""

import math
import re
from collections import Counter

import pytest

from stakewatch.llm import queries
from stakewatch.llm.quality_rules import (
    filter_by_quality,
    language_references,
    quality_report,
)
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_low_quality_text, generate_prose
from tests.support import assert_same_rows, physical_plan, shared_data_dir, to_tuples


def base_counts(doc_id, text, *_) -> tuple:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def jensen_shannon_distance(counts: list[int], reference: list[float]) -> float:
    def entropy(probs) -> float:
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    probs = [count / sum(counts) for count in counts]
    mixture = [(p + q) / 2 for p, q in zip(probs, reference, strict=True)]
    return math.sqrt(entropy(mixture) - (entropy(probs) + entropy(reference)) / 2)


def distinct_words(count: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def test_base_counts_match_python_reference(spark, as_if_large, tmp_path):
    passage = distinct_words(15, "p")
    texts = [f"{passage} {distinct_words(gap)} {passage}" for gap in (69, 70)]
    texts += [
        distinct_words(19),
        distinct_words(20),
        "a " * 8,
        "a " * 9,
        "a b " * 30,
        "<#> $5 & %",
    ]
    rows = [make_document(1000 + i, text) for i, text in enumerate(texts)]
    rows += [*corpus.read_shared_rows("documents"), *corpus.make_edge_case_documents()]
    actual = to_tuples(
        queries.quality_verdicts(spark, corpus.write_corpus(tmp_path, documents=rows))
    )
    expected = [base_counts(*row) for row in rows]
    assert [row[-1] for row in expected[:4]] == [True, False, True, False]
    assert_same_rows([row[:7] for row in actual], expected)
    assert not any(failed and kept for *_, failed, kept, _, _ in actual)


def test_references_are_mean_histograms_and_distances_are_jensen_shannon(spark):
    rows = [make_document(n, generate_prose(n, 100 + 10 * n)) for n in range(12)]
    documents = corpus.table(spark, "documents", rows)
    references = language_references(documents)
    (reference,) = references.collect()
    report = quality_report(documents, references)
    assert reference.documents == 12 and reference.common_words[0] == "the"
    frequencies = [
        corpus.words(text).count("the") / len(corpus.words(text))
        for _, text, *_ in rows
    ]
    assert reference.word_shares[0] == pytest.approx(sum(frequencies) / 12, abs=1e-6)
    for row in report.collect():
        text = rows[row.doc_id][1]
        common_word_counts = [
            corpus.words(text).count(word) for word in reference.common_words
        ]
        word_histogram = [*common_word_counts, row.n_words - sum(common_word_counts)]
        char_class_counts = [
            sum(map(predicate, text))
            for predicate in (str.islower, str.isspace, str.isupper)
        ]
        char_histogram = [
            *char_class_counts,
            0,
            0,
            0,
            len(text) - sum(char_class_counts),
            0,
        ]
        assert row.word_distance == pytest.approx(
            jensen_shannon_distance(word_histogram, reference.word_shares)
        )
        assert row.character_distance == pytest.approx(
            jensen_shannon_distance(char_histogram, reference.character_shares)
        )
    corpus.assert_efficient_jvm_plan(report)
    assert "hashpartitioning" not in physical_plan(report)


def test_keeps_prose_and_drops_low_quality_text_even_when_heavily_duplicated(spark):
    clean = [make_document(n, generate_prose(n, 20 + 5 * n)) for n in range(80)]
    insufficient_data = [
        make_document(100, generate_low_quality_text(0, 20)),
        make_document(101, generate_low_quality_text(0), "rare"),
    ]
    insufficient_data += [make_document(102, generate_prose(1), None)]
    low_quality = [
        make_document(200 + n, generate_low_quality_text(n, 400)) for n in range(6)
    ]
    low_quality += [
        make_document(300 + n, generate_low_quality_text(1)) for n in range(100)
    ] + [make_document(None, None)]
    rows = clean + insufficient_data + low_quality
    documents = corpus.with_clashing_columns(
        corpus.table(spark, "documents", rows), "kept", "n_words", "documents", "vote"
    )
    assert_same_rows(filter_by_quality(documents), documents.filter("doc_id < 200"))


def test_filtering_is_independent_of_other_languages(spark):
    # Both the prose and the heavily duplicated corrupted text are synthetic.
    rows = [make_document(n, generate_prose(n), "es") for n in range(12)]
    rows += [
        make_document(100 + n, generate_low_quality_text(1), "es") for n in range(30)
    ]
    spanish_df = corpus.table(spark, "documents", rows).select("doc_id", "text", "lang")
    english_df = spark.range(1000, 32_000).selectExpr("id", "string(id)", "'en'")
    for documents in (spanish_df, spanish_df.union(english_df)):
        filtered = filter_by_quality(documents).filter("lang = 'es'").select("doc_id")
        assert_same_rows(filtered, [(n,) for n in range(12)])


def test_references_deduplicate_texts_per_language(spark, as_if_large):
    copy_counts = {"en": 60, "es": 1, None: 7}
    texts = [generate_prose(1), generate_prose(2)]
    rows = [
        make_document(n, texts[0], lang)
        for lang, count in copy_counts.items()
        for n in range(count)
    ]
    rows += [make_document(None, texts[1], lang) for lang in copy_counts] * 2
    references = language_references(corpus.table(spark, "documents", rows)).collect()
    assert {row.lang: row.documents for row in references} == dict.fromkeys(
        copy_counts, 2
    )
    mean_frequency = (
        sum(words.count("the") / len(words) for words in map(corpus.words, texts)) / 2
    )
    for row in references:
        assert row.word_shares[row.common_words.index("the")] == pytest.approx(
            mean_frequency, abs=1e-6
        )


def test_verdicts_agree_with_the_shared_labels(spark):
    labels = {
        doc_id: label
        for doc_id, label, _ in corpus.read_shared_rows("labels", "sf0.01")
    }
    report = queries.quality_verdicts(spark, shared_data_dir("sf0.01")).collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in report if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 4 * confusion_matrix[0, True]
    )
