"""ML queries: amount clustering, user segmentation and fraud scoring."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from stakewatch.jobs.scoring import train_and_score
from stakewatch.models import auditable, behaviour, comparison, kmeans, segments, tiers
from stakewatch.models.tiers import AmountModel
from stakewatch.sources.inputs import read_feed, read_transactions
from stakewatch.sources.scratch import materialize, output_path


def amount_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the three amount clusters: small, medium, and VIP or suspect."""
    transactions = read_transactions(spark, data_dir)
    model = AmountModel.fit(transactions).require_centres()
    summary = kmeans.cluster_summary(model.assign(transactions))
    return kmeans.cluster_tiers(summary).select(
        "prediction", "tier", *summary.columns[1:]
    )


def fit_amount_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the amount model, then reload it and summarize its centroids."""
    transactions = read_transactions(spark, data_dir)
    model_path = f"{output_path(spark, output_dir)}/amount_model"
    AmountModel.fit(transactions).save(spark, model_path)
    return tiers.cluster_costs(transactions, AmountModel.load(spark, model_path))


def assign_amount_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cluster, centroid and tier to each transaction with a non-null amount."""
    transactions = read_transactions(spark, data_dir).select("id", "user_id", "amount")
    return AmountModel.fit(transactions).assign(transactions)


def user_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's transactions per amount tier."""
    transactions = read_transactions(spark, data_dir)
    model = AmountModel.fit(transactions)
    return tiers.user_tier_mix(transactions, model).select("*", model.centres_column)


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are outliers within their amount tier."""
    transactions = read_transactions(spark, data_dir)
    model = AmountModel.fit(transactions)
    outliers = tiers.cluster_outliers(transactions, model)
    return outliers.select(
        "id", "amount", "prediction", "z_score", model.centres_column
    )


def reproducible_amount_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three amount clusters with deterministic initialization, for reproducible audits."""
    return auditable.reproducible_amount_clusters(read_transactions(spark, data_dir))


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amount clusterings for k from 2 to 8 to validate the fixed choice of k=3."""
    return comparison.choose_cluster_count(read_transactions(spark, data_dir))


def monthly_amount_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three amount clusters per month to track tier drift."""
    return comparison.monthly_amount_clusters(read_transactions(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's MLlib feature vector as an array."""
    assembled = kmeans.assemble_features(read_transactions(spark, data_dir))
    return assembled.select("id", vector_to_array("features").alias("features"))


ASSEMBLE_FEATURES_SQL = """
SELECT id, [CAST(amount AS DOUBLE)] AS features FROM user_transactions WHERE amount IS NOT NULL
"""


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize three MLlib clusters fitted on distinct amounts weighted by row count."""
    transactions = read_transactions(spark, data_dir)
    amount_counts = materialize(transactions.groupBy("amount").count())
    model = kmeans.fit_clusters(kmeans.assemble_features(amount_counts), weight="count")
    predictions = kmeans.assign_clusters(kmeans.assemble_features(transactions), model)
    return kmeans.cluster_summary(predictions)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into three segments by activity, typical stake and high-value share."""
    return segments.user_segments(read_transactions(spark, data_dir))


def fraud_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a fraud classifier on the stored labels and score the transaction feed."""
    transactions = read_transactions(spark, data_dir)
    feed = read_feed(spark, data_dir)
    return train_and_score(
        transactions, feed, f"{output_path(spark, output_dir)}/fraud_classifier"
    )


def behaviour_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised behavioural anomaly score for each transaction."""
    return behaviour.behaviour_anomaly_scores(read_transactions(spark, data_dir))
