"""Test the co-trained classifier's accuracy and calibration on held-out documents."""

import numpy as np
import pytest

from stakewatch.llm import queries
from stakewatch.llm.cotraining import (
    TrainingConfig,
    co_train,
    fit_logistic,
    score_quality,
    with_labels,
)
from stakewatch.llm.views import extract_features
from stakewatch.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import make_document, generate_low_quality_text, generate_prose
from tests.support import assert_same_rows


def test_predicts_held_out_labels_on_shared_data(spark, tmp_path):
    labels = corpus.read_shared_rows("labels", "sf0.01")
    rows = corpus.read_shared_rows("documents", "sf0.01")
    data_dir = corpus.write_corpus(tmp_path, documents=rows, labels=labels[::2])
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, data_dir).collect()
    }
    assert len(scored) == len(rows)
    y_true = np.array([quality for _, quality, _ in labels[1::2]], bool)
    scores = np.array([scored[doc_id].score for doc_id, *_ in labels[1::2]])
    assert (
        np.mean(scores[y_true] >= 0.5) > 0.98 and np.mean(scores[~y_true] < 0.5) > 0.85
    )
    assert np.mean((scores - y_true) ** 2) < 0.02


def test_pseudo_labels_generalize_to_unlabelled_corruption_type(spark):
    """Only one corruption type is labelled, but the unlabelled documents share the same sources."""
    labelled = [make_document(n, generate_prose(n), source="news") for n in range(30)]
    labelled += [
        make_document(100 + n, generate_low_quality_text(3 * n, 120), source="spam")
        for n in range(30)
    ]
    unlabelled = [
        make_document(200 + n, generate_prose(200 + n), source="news")
        for n in range(60)
    ]
    unlabelled += [
        make_document(
            300 + n,
            generate_low_quality_text(3 * n, 120).translate(
                str.maketrans("#*%&", "0123")
            ),
            source="spam",
        )
        for n in range(60)
    ]
    labels = corpus.table(
        spark, "labels", [(row[0], int(row[0] < 100), 0) for row in labelled]
    )
    features = extract_features(
        corpus.table(spark, "documents", labelled + unlabelled), ["source"]
    )
    split_fractions = {"calibration_share": 0.0, "hold_out_share": 0.0}
    training_df = materialize(
        with_labels(features, labels, TrainingConfig(**split_fractions))
    )

    def score_unlabelled_spam(exchanges: int) -> float:
        model = co_train(
            training_df, TrainingConfig(exchanges=exchanges, **split_fractions)
        )
        assert len(model.pseudo_labels) == exchanges
        assert all(
            min(label_counts.values()) > 0 for label_counts in model.pseudo_labels
        )
        return (
            model.score(training_df.filter("doc_id >= 300"))
            .agg({"text_score": "avg"})
            .first()[0]
        )

    assert score_unlabelled_spam(2) < min(0.1, score_unlabelled_spam(0) / 4)


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = corpus.make_edge_case_documents() + [
        make_document(n, generate_low_quality_text(n) if n % 2 else generate_prose(n))
        for n in range(40)
    ]
    labels = [(n, 1 - n % 2, None) for n in range(40)] * 2
    labels += [(None, 1, 0), (9000, None, 0), (9001, 0, 0), (9001, 1, 0), (12345, 1, 0)]
    documents = corpus.with_clashing_columns(
        corpus.table(spark, "documents", rows),
        "score",
        "label",
        "split",
        "page",
        "content",
    )
    config = TrainingConfig(exchanges=1, max_labelled=20)
    scored = score_quality(
        documents, corpus.table(spark, "labels", labels), training=config
    )
    actual = scored.collect()
    assert_same_rows([row[:1] for row in actual], [row[:1] for row in rows])
    assert all(0 < row.score < 1 and row.kept == (row.score >= 0.5) for row in actual)
    assert {row.doc_id for row in actual if row.split} == set(range(40))


def test_keeps_all_documents_when_labels_are_empty(spark):
    documents = corpus.table(
        spark,
        "documents",
        [make_document(1, generate_prose(1)), make_document(2, None)],
    )
    labels = corpus.table(spark, "labels", [])
    scored = score_quality(documents, labels, training=TrainingConfig(exchanges=1))
    assert_same_rows(scored.select("score", "kept"), [(0.5, True)] * 2)


def test_fit_logistic_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    targets = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [2, -1] + 0.5)))
    weights, bias = fit_logistic(features, targets, ridge=0.01)
    assert [*weights, bias] == pytest.approx([2, -1, 0.5], abs=0.1)
