"""Train the fraud model on stored transactions and score new ones from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from stakewatch.models.behaviour import add_behaviour_levels
from stakewatch.models.classifier import FraudModel, evaluate_roc_auc
from stakewatch.partitioning.joins import get_new_rows
from stakewatch.sources.scratch import materialize
from stakewatch.sources.table import publish


def train_and_score(history_df: DataFrame, feed_df: DataFrame, path: str) -> DataFrame:
    """Write the trained ``model``, the ``scores`` for new feed ids and a ``quality`` report.

    Scoring uses the model reloaded from storage. The feed's labels are used only for evaluation.
    """
    spark = history_df.sparkSession
    new_df = materialize(get_new_rows(feed_df.select(history_df.columns), history_df))
    is_new = col("is_new")
    combined_df = history_df.withColumn("is_new", lit(False)).union(
        new_df.select("*", lit(True))
    )
    # Compute training and scoring features in one pass: new rows keep their identifying columns,
    # while historical rows are aggregated into counts.
    masked_columns = {
        name: when(is_new, col(name)) for name in ("id", "user_id", "amount")
    }
    masked_df = (
        add_behaviour_levels(combined_df)
        .withColumns(masked_columns)
        .drop("transaction_date")
    )
    features_df = materialize(masked_df.groupBy(masked_df.columns).count())
    FraudModel.fit(features_df.filter(~is_new), col("count")).save(
        spark, f"{path}/model"
    )
    predictions_df = FraudModel.load(spark, f"{path}/model").score(
        features_df.filter(is_new)
    )
    output_columns = [*masked_columns, "fraud_score", "predicted_fraud"]
    scores_df = publish(
        predictions_df.select(*output_columns, "is_fraud"), f"{path}/scores"
    )
    publish(evaluate_roc_auc(scores_df), f"{path}/quality")
    return scores_df.select(output_columns)
