"""Update amount clusters from the stream using mini-batch k-means with exponential decay.

Weights decay by commit time rather than by batch count, so the decay rate is independent of the
trigger interval.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, IntegerType

from stakewatch.functions.clock import MICROSECOND, time_bucket
from stakewatch.functions.columns import all_not_null
from stakewatch.models.kmeans import cluster_tiers
from stakewatch.models.tiers import AmountModel, cluster_costs
from stakewatch.schemas import COUNT, TIME, schema
from stakewatch.streaming.runner import StreamJob, build_foreach_batch_job, stream_table

_CLOCK_QUANTILE = 0.9

_MODEL_SCHEMA = schema(
    prediction=IntegerType(),
    centre=DoubleType(),
    start_centre=DoubleType(),
    weight=DoubleType(),
    stream_rows=COUNT,
    as_of=TIME,
)


def _build_initial_model(history_df: DataFrame) -> DataFrame:
    """Fit the initial clusters on historical data, weighting each by its row count."""
    return cluster_costs(
        history_df, AmountModel.fit(history_df).require_centres()
    ).withColumns(
        {
            "start_centre": col("centre"),
            "weight": col("row_count"),
            "stream_rows": lit(0),
            "as_of": lit(None),
        }
    )


def _advance_model_clock(
    batch_df: DataFrame, prev_time: datetime | None, half_life: timedelta
) -> list[datetime]:
    """Return the model's timestamps before and after the batch, or ``[]`` for an empty batch.

    To be robust to outlier commit times, the clock moves forward or backward towards a high
    quantile, by at most one half-life per row.
    """
    quantiles = percentile_approx(
        "committed_at", [1 - _CLOCK_QUANTILE, _CLOCK_QUANTILE]
    )
    row_count, quantile_times = batch_df.agg(count("*"), quantiles).first()
    if not row_count:
        return []
    prev_time = prev_time or quantile_times[0]
    half_lives = (quantile_times[1] - prev_time) / half_life
    return [
        prev_time,
        prev_time + half_life * max(-row_count, min(half_lives, row_count)),
    ]


def _update_model(
    model_df: DataFrame, batch_df: DataFrame, half_life: timedelta
) -> DataFrame:
    """Update each centre to the weighted mean of its previous value and its newly assigned rows."""
    clusters = sorted(model_df.select("prediction", "centre", "as_of").collect())
    timestamps = _advance_model_clock(batch_df, clusters[0].as_of, half_life)
    if not timestamps:
        return model_df
    prev_time, current_time = (
        lit(str(timestamp)).cast(TIME) for timestamp in timestamps
    )

    def compute_decay_factor(timestamp: Column) -> Column:
        age = greatest(time_bucket(current_time) - time_bucket(timestamp), lit(0))
        return F.pow(0.5, age / (half_life // MICROSECOND))

    row_weight = compute_decay_factor(col("committed_at"))
    batch_stats_df = (
        AmountModel(tuple(cluster.centre for cluster in clusters))
        .assign(batch_df)
        .groupBy("prediction")
        .agg(
            count("*").alias("new_rows"),
            F.sum(row_weight).alias("new_weight"),
            F.sum(row_weight * (col("amount") - col("centre"))).alias("pull"),
        )
    )
    total_weight = col("weight") * compute_decay_factor(prev_time) + col("new_weight")
    return (
        model_df.join(batch_stats_df, "prediction", "left")
        .fillna(0)
        .withColumns(
            {
                "centre": col("centre") + zeroifnull(try_divide("pull", total_weight)),
                "weight": total_weight,
                "stream_rows": col("stream_rows") + col("new_rows"),
                "as_of": current_time,
            }
        )
    )


def refresh_clusters(
    feed: DataFrame,
    history_df: DataFrame,
    path: str,
    half_life: timedelta = timedelta(days=7),
) -> StreamJob:
    """Build a job that incrementally updates ``model``, starting from the historical clusters.

    Weights halve every ``half_life``. Unlike the other streams, the result depends slightly on
    micro-batch boundaries.
    """
    model_table = stream_table(feed.sparkSession, f"{path}/model", _MODEL_SCHEMA)
    if not model_table.exists():
        model_table.replace(_build_initial_model(history_df))
    valid_df = feed.select("id", "amount", "committed_at").filter(
        all_not_null("amount")
    )
    seen_table = stream_table(feed.sparkSession, f"{path}/history", valid_df.schema)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_df = seen_table.append_unseen(batch_df, label=label)
        model_table.replace(
            _update_model(model_table.read(before=label), new_df, half_life), label
        )

    return build_foreach_batch_job(
        valid_df, path, process_batch, lambda: cluster_tiers(model_table.read())
    )
