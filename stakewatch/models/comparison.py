"""Compare k-means fits on amounts across cluster counts and across calendar months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    make_date,
    try_divide,
    when,
    year,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.literals import typed_literal, literal_dataframe
from stakewatch.models.lloyd import (
    Cluster,
    amount_points,
    assign_to_fits,
    fit_until_converged,
)
from stakewatch.rules import CLUSTER_COUNT, CLUSTER_SEED
from stakewatch.schemas import COUNT, FLAG, MONEY, schema
from stakewatch.sources.scratch import cached

_K_SELECTION_SCHEMA = schema(
    k=IntegerType(),
    centres=ArrayType(DoubleType()),
    cost=DoubleType(),
    silhouette=DoubleType(),
    is_best=FLAG,
)
_MONTHLY_CLUSTER_SCHEMA = schema(
    month=IntegerType(),
    prediction=IntegerType(),
    row_count=COUNT,
    avg_amount=DoubleType(),
    min_amount=MONEY,
    max_amount=MONEY,
)


def _compute_silhouette_scores(
    points: DataFrame, fits: dict[int, list[Cluster]]
) -> dict[int, float]:
    """Compute the mean silhouette score of each fit in one pass, using squared distances.

    The mean squared distance to a cluster's rows equals the squared distance to its mean plus its
    variance, so no pairwise distances are needed. Rows in singleton clusters score 0.
    """
    cluster_stats = [
        [
            {"rows": c.row_count, "mean": c.mean, "variance": c.variance}
            for c in fits.get(k, ())
        ]
        for k in range(max(fits) + 1)
    ]
    stats_by_k = typed_literal(
        cluster_stats, "array<array<struct<rows long, mean double, variance double>>>"
    )
    clusters = col("clusters")
    cluster_id = col("prediction")

    def mean_squared_distance(cluster: Column) -> Column:
        deviation = col("amount").cast("double") - cluster["mean"]
        return deviation * deviation + cluster["variance"]

    own_cluster = get(clusters, cluster_id)
    other_dists = (
        when(cluster_id != i, mean_squared_distance(get(clusters, i)))
        for i in range(max(fits))
    )
    intra_dist = col("within")
    inter_dist = col("beside")
    score = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    mean_scores = (
        assign_to_fits(
            points, {(0, k): [c.centre for c in fit] for k, fit in fits.items()}
        )
        .withColumn("clusters", get(stats_by_k, "k"))
        .withColumn(
            "within",
            mean_squared_distance(own_cluster)
            * try_divide(own_cluster["rows"], own_cluster["rows"] - 1),
        )
        .withColumn("beside", least(*other_dists))
        .groupBy("k")
        .agg(F.sum(score * col("weight")) / F.sum("weight"))
    )
    return dict(mean_scores.collect())


def choose_cluster_count(
    transactions: DataFrame,
    k_values: Sequence[int] = range(2, 9),
    seed: int = CLUSTER_SEED,
) -> DataFrame:
    """Return the centres, cost and silhouette score for each k with enough distinct amounts.

    ``is_best`` marks the highest silhouette score, with ties going to the lower k.
    """
    if min(k_values) < 2:
        raise ValueError(f"A silhouette needs at least two clusters: {min(k_values)}")
    counts_df = transactions.groupBy("amount").count()
    with cached(amount_points(counts_df, weight=col("count"))) as points:
        converged_fits = sorted(fit_until_converged(points, k_values, seed).items())
        fits = {
            k: clusters for (_, k), clusters in converged_fits if len(clusters) == k
        }
        scores = _compute_silhouette_scores(points, fits) if fits else {}
    best_k = max(fits, key=scores.get, default=None)
    rows = [
        (
            k,
            [c.centre for c in clusters],
            sum(c.cost for c in clusters),
            scores[k],
            k == best_k,
        )
        for k, clusters in fits.items()
    ]
    return literal_dataframe(transactions.sparkSession, rows, _K_SELECTION_SCHEMA)


def monthly_amount_clusters(
    transactions: DataFrame, k: int = CLUSTER_COUNT, seed: int = CLUSTER_SEED
) -> DataFrame:
    """Fit each calendar month independently and return each cluster's size, mean and range."""
    dated_df = transactions.filter(all_not_null("transaction_date"))
    points = amount_points(
        dated_df, year("transaction_date") * 12 + F.month("transaction_date") - 1
    )
    rows = [
        (
            month,
            cluster_id,
            cluster.row_count,
            cluster.mean,
            cluster.lowest,
            cluster.highest,
        )
        for (month, _), clusters in sorted(
            fit_until_converged(points, [k], seed).items()
        )
        for cluster_id, cluster in enumerate(clusters)
    ]
    month_start = add_months(make_date(lit(0), lit(1), lit(1)), "month")
    result = literal_dataframe(transactions.sparkSession, rows, _MONTHLY_CLUSTER_SCHEMA)
    return result.select(
        month_start.alias("txn_month"), *_MONTHLY_CLUSTER_SCHEMA.names[1:]
    )
