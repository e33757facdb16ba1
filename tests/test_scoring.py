"""Evaluate model scores against held-out labels."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from stakewatch.jobs.scoring import train_and_score
from stakewatch.models.behaviour import behaviour_anomaly_scores, add_behaviour_levels
from stakewatch.models.classifier import FraudModel
from stakewatch.plans import learning
from stakewatch.plans.loads import NEW_FEED_ROWS_SQL
from stakewatch.sources.inputs import read_feed, read_transactions
from stakewatch.sources.table import read_published
from tests.awkward import DST_NIGHT_START
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    shared_data_dir,
    transaction,
)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    is_fraud = labels.astype(bool)
    u_statistic = (
        scores.rank()[is_fraud].sum() - is_fraud.sum() * (is_fraud.sum() + 1) / 2
    )
    return u_statistic / (is_fraud.sum() * (~is_fraud).sum())


@pytest.mark.filterwarnings("error:The fraud model")
def test_classifier_outperforms_amount_baseline_on_held_out_rows(spark, tmp_path):
    data_dir = shared_data_dir("sf0.01")
    scores = learning.fraud_classifier(spark, data_dir, str(tmp_path)).toPandas()
    labels = run_sql(
        f"SELECT id, is_fraud FROM ({NEW_FEED_ROWS_SQL})", data_dir
    ).to_pandas()
    assert sorted(scores.id) == sorted(labels.id)
    assert (scores.predicted_fraud == (scores.fraud_score > 0.5)).all()
    eval_pdf = scores.merge(labels.dropna())
    expected = {
        "model": roc_auc(eval_pdf.fraud_score, eval_pdf.is_fraud),
        "amount": roc_auc(eval_pdf.amount.astype(float).fillna(0), eval_pdf.is_fraud),
    }
    assert expected["model"] > max(0.85, expected["amount"])
    metrics_df = read_published(spark, f"{tmp_path}/fraud_classifier/quality")
    assert dict(metrics_df.select("ranking", "roc_auc").collect()) == pytest.approx(
        expected
    )


def test_edge_case_rows_are_scored_without_label_leakage(spark, awkward_dir, tmp_path):
    history_df = read_transactions(spark, awkward_dir)
    feed_df = read_feed(spark, awkward_dir)
    scores = train_and_score(history_df, feed_df, f"{tmp_path}/given").collect()
    expected = run_sql(
        f"SELECT id, user_id, amount FROM ({NEW_FEED_ROWS_SQL})", awkward_dir
    )
    assert_same_rows([row[:3] for row in scores], expected)
    assert all(0 <= row.fraud_score <= 1 for row in scores)
    flipped_df = feed_df.withColumn("is_fraud", ~col("is_fraud"))
    assert_same_rows(
        train_and_score(history_df, flipped_df, f"{tmp_path}/flipped"), scores
    )


@pytest.mark.parametrize("label, score", [(None, 0), (True, 1)])
def test_scores_are_constant_when_training_data_lacks_a_class(
    spark, tmp_path, label, score
):
    history_df = make_df(
        spark, [transaction(1, 1, 5, 1, label), transaction(2, 1, 9000, 2, label)]
    )
    feed_df = make_df(
        spark, [transaction(3, 1, 7, 3), transaction(4, None, None, None)]
    )
    scores_df = train_and_score(history_df, feed_df, str(tmp_path)).select(
        "id", "fraud_score"
    )
    assert_same_rows(scores_df, [(3, score), (4, score)])


def test_behaviour_levels_do_not_leak_future_data(spark, as_if_large, awkward_dir):
    df = read_transactions(spark, awkward_dir)
    date = col("transaction_date")
    is_early = date.isNull() | (
        date < lit(str(DST_NIGHT_START.replace(hour=3))).cast("timestamp_ntz")
    )
    assert_same_rows(
        add_behaviour_levels(df).where(is_early),
        add_behaviour_levels(df.where(is_early)),
    )


def test_behaviour_anomaly_scores_outperform_amount_baseline(spark):
    data_dir = shared_data_dir("sf0.01")
    scores = learning.behaviour_anomaly_scores(spark, data_dir).toPandas()
    labels = run_sql("SELECT id, is_fraud FROM user_transactions", data_dir).to_pandas()
    eval_pdf = scores.merge(labels.dropna())
    baseline_auc = roc_auc(eval_pdf.amount.astype(float).fillna(0), eval_pdf.is_fraud)
    assert roc_auc(eval_pdf.anomaly_score, eval_pdf.is_fraud) > max(0.75, baseline_auc)


def test_every_edge_case_row_gets_anomaly_score(spark, as_if_large, awkward_dir):
    scores = learning.behaviour_anomaly_scores(spark, awkward_dir).collect()
    expected = run_sql(
        "SELECT * EXCLUDE (is_fraud) FROM user_transactions", awkward_dir
    )
    assert_same_rows([row[:4] for row in scores], expected)
    assert all(row.anomaly_score >= 0 and row.rarest_factor for row in scores)


def test_rare_combination_of_common_levels_scores_highest(spark):
    noon, night = 12 * 60, 2 * 60
    samples = [(10, noon)] * 300 + [(900, night)] * 300 + [(900, noon)]
    df = make_df(
        spark, [transaction(n, n, *sample) for n, sample in enumerate(samples)]
    )
    assert (
        behaviour_anomaly_scores(df).orderBy(desc("anomaly_score"), "id").first().id
        == 600
    )


def test_fit_warns_when_it_does_not_converge(spark, awkward_dir):
    features_df = add_behaviour_levels(read_transactions(spark, awkward_dir))
    with pytest.warns(UserWarning, match="did not settle in 2 "):
        FraudModel.fit(features_df, max_iterations=2)
