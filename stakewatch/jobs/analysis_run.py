"""Run all core analyses as one restartable job against a single table snapshot."""

from collections.abc import Callable
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from stakewatch.functions.moments import mean_from_sums, moment_sums
from stakewatch.functions.money import is_above
from stakewatch.models.kmeans import cluster_summary, cluster_tiers
from stakewatch.models.tiers import AmountModel
from stakewatch.operators import anomalies, paging, reports, spikes
from stakewatch.operators.baseline import Baseline
from stakewatch.rules import HIGH_VALUE, TAX_RATE
from stakewatch.session import run_concurrently
from stakewatch.sources.pinned import read_pinned
from stakewatch.sources.scratch import cached
from stakewatch.sources.table import is_published, publish, read_published


class _AnalysisInputs(NamedTuple):
    """The transactions and their ``count`` per amount. Most analyses need only the counts."""

    rows: DataFrame
    amounts: DataFrame
    baseline: Baseline

    def count(self, name: str, condition: Column | str = "true") -> DataFrame:
        return self.amounts.filter(condition).agg(
            zeroifnull(F.sum("count")).alias(name)
        )


def _cluster_profile(given: _AnalysisInputs) -> DataFrame:
    model = AmountModel.fit(given.amounts, weight=col("count"))
    return cluster_tiers(cluster_summary(model.assign(given.amounts), weight="count"))


def _mean_tax(given: _AnalysisInputs) -> DataFrame:
    sums_df = given.amounts.agg(*moment_sums(weight="count"))
    return sums_df.select((mean_from_sums() * float(TAX_RATE)).alias("avg_tax"))


ANALYSES: dict[str, Callable[[_AnalysisInputs], DataFrame]] = {
    "anomaly_count": lambda given: given.count(
        "anomaly_count", given.baseline.is_anomaly()
    ),
    "top_anomalies": lambda given: anomalies.top_anomalies(
        given.rows, baseline=given.baseline
    ),
    "top_spikes": lambda given: spikes.top_spikes(given.rows),
    "amount_clusters": _cluster_profile,
    "user_volatility": lambda given: reports.user_volatility(given.rows),
    "high_value_count": lambda given: given.count(
        "high_value_count", is_above(HIGH_VALUE)
    ),
    "mean_tax": _mean_tax,
    "page_totals": lambda given: paging.with_total_pages(given.count("total_rows")),
}


def run_analyses(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Publish the ``ANALYSES`` missing from ``output_path`` and return :func:`run_summary`.

    The first run pins a snapshot of the transactions. Every analysis reads that snapshot, even
    after a restart, so the results stay consistent when new rows arrive.
    """
    pending = [
        name for name in ANALYSES if not is_published(spark, f"{output_path}/{name}")
    ]
    if pending:
        transactions_df = read_pinned(
            spark, data_dir, "user_transactions", f"{output_path}/input"
        )
        with cached(transactions_df.groupBy("amount").count()) as amount_counts_df:
            baseline = Baseline.from_sums(
                *amount_counts_df.agg(*moment_sums(weight="count")).first()
            )
            inputs = _AnalysisInputs(transactions_df, amount_counts_df, baseline)

            def publish_analysis(name: str) -> None:
                publish(ANALYSES[name](inputs), f"{output_path}/{name}")

            run_concurrently(
                spark, *(partial(publish_analysis, name) for name in pending)
            )
    return run_summary(spark, output_path)


def run_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """Return a single-row summary of a completed run's published results."""
    read_result = cache(lambda name: read_published(spark, f"{output_path}/{name}"))
    metrics = {
        "total_rows": read_result("page_totals").select("total_rows"),
        "total_pages": read_result("page_totals").select("total_pages"),
        "anomaly_count": read_result("anomaly_count"),
        "case_count": read_result("top_spikes").agg(F.count("*")),
        "clustered_rows": read_result("amount_clusters").agg(
            coalesce(F.sum("row_count"), lit(0))
        ),
        "user_count": read_result("user_volatility").agg(F.count("*")),
        "high_value_count": read_result("high_value_count"),
        "avg_tax": read_result("mean_tax"),
    }
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        *(df.scalar().alias(name) for name, df in metrics.items())
    )
