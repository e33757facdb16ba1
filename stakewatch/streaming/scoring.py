"""Score incoming transactions against a baseline or model fitted on historical data.

The baseline or model is saved on the first run, so scoring is consistent across restarts.
"""

from pyspark.sql import DataFrame

from stakewatch.functions.moments import moment_sums
from stakewatch.models.tiers import AmountModel
from stakewatch.operators.anomalies import zscore_anomalies
from stakewatch.operators.baseline import Baseline
from stakewatch.sources.table import Table
from stakewatch.streaming.runner import StreamJob, build_append_job


def zscore_alerts(feed: DataFrame, history_df: DataFrame, path: str) -> StreamJob:
    """Build a job that appends z-score anomalies to ``alerts``, using the historical baseline."""
    sums_df = history_df.agg(*moment_sums())
    baseline_table = Table(feed.sparkSession, f"{path}/baseline", sums_df.schema)
    baseline_table.create(sums_df)
    transactions_df = feed.select("id", "user_id", "amount", "transaction_date")
    alerts_df = zscore_anomalies(
        transactions_df, baseline=Baseline.from_sums(*baseline_table.read().first())
    )
    return build_append_job(alerts_df, path, "alerts")


def tier_scoring(feed: DataFrame, history_df: DataFrame, path: str) -> StreamJob:
    """Build a job that appends each transaction with a non-null amount, and its tier, to ``tiers``."""
    spark = feed.sparkSession
    model_path = f"{path}/model"
    if not AmountModel.is_saved(spark, model_path):
        AmountModel.fit(history_df).save(spark, model_path)
    model = AmountModel.load(spark, model_path)
    input_df = feed.select("id", "user_id", "amount")
    scored_df = model.assign(input_df).select(
        *input_df.columns, "prediction", "tier", model.centres_column
    )
    return build_append_job(scored_df, path, "tiers")
