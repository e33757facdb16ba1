"""Lloyd's k-means on amounts as DataFrame aggregations, batching many fits into each pass.

Each iteration scans the amount column once and aggregates to one row per cluster. Unlike MLlib's
k-means, all months or all values of k share each scan, no caching is required, and a given seed
produces the same clusters regardless of partitioning.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline, lit, when

from stakewatch.functions.columns import all_not_null
from stakewatch.functions.literals import typed_literal
from stakewatch.models.seeding import initialise_centres
from stakewatch.rules import CLUSTER_SEED

# Identifies a fit by (group, requested number of clusters).
FitKey = tuple[int, int]

# A fit has converged when updating the centres would reduce the cost by at most the first fraction,
# and no centre would shift by more than the second fraction of the distance to a neighbour.
# Reassigning rows then saves at most eight times the second fraction, so one more iteration would
# reduce the cost by less than 1.5% in total.
_COST_TOLERANCE = 0.002
_CENTRE_SHIFT_TOLERANCE = 0.0015
_MAX_ITERATIONS = 1000


class Cluster(NamedTuple):
    """A centre and statistics of its assigned rows. ``cost`` sums their squared distances to it."""

    centre: float
    row_count: int
    mean: float
    cost: float
    lowest: Decimal
    highest: Decimal

    @property
    def variance(self) -> float:
        """The population variance of the cluster's amounts."""
        return max(self.cost / self.row_count - (self.mean - self.centre) ** 2, 0.0)


def amount_points(
    df: DataFrame, group: Column | None = None, weight: Column | None = None
) -> DataFrame:
    """Build the k-means input: non-null ``amount``, a small integer ``group`` id and ``weight``."""
    return df.filter(all_not_null("amount")).select(
        lit(0 if group is None else group).alias("group"),
        "amount",
        lit(1 if weight is None else weight).alias("weight"),
    )


def cluster_boundaries(centres: Sequence[float]) -> list[float]:
    """Return the midpoints between adjacent centres, which must be in ascending order."""
    return [(low + high) / 2 for low, high in pairwise(centres)]


def assign_to_fits(
    points: DataFrame, centres: Mapping[FitKey, Sequence[float]]
) -> DataFrame:
    """Explode points to one row per fit of their group, adding k, prediction and centre."""
    min_group = min(centres)[0]
    max_group = max(centres)[0]
    fits_by_group = [[] for _ in range(min_group, max_group + 1)]
    for (group, k), fit_centres in centres.items():
        fit = {
            "k": k,
            "centres": fit_centres,
            "borders": cluster_boundaries(fit_centres),
        }
        fits_by_group[group - min_group].append(fit)
    fit_type = "struct<k int, centres array<double>, borders array<double>>"
    fits = typed_literal(fits_by_group, f"array<array<{fit_type}>>")
    above_boundary_flags = [
        when(col("amount").cast("double") > get("borders", i), 1).otherwise(0)
        for i in range(max(map(len, centres.values())) - 1)
    ]
    return (
        points.select("*", inline(get(fits, col("group") - min_group)))
        .withColumn("prediction", sum(above_boundary_flags, lit(0)))
        .select(
            *points.columns,
            "k",
            "prediction",
            get("centres", "prediction").alias("centre"),
        )
    )


def _compute_cluster_stats(
    points: DataFrame, centres: Mapping[FitKey, Sequence[float]]
) -> dict[FitKey, list[Cluster]]:
    """Compute each fit's cluster statistics in ascending centre order, omitting empty clusters."""
    residual = col("amount").cast("double") - col("centre")
    weight = col("weight")
    totals = (
        assign_to_fits(points, centres)
        .groupBy("group", "k", "prediction")
        .agg(
            F.sum(weight),
            F.sum(residual * weight),
            F.sum(residual * residual * weight),
            F.min("amount"),
            F.max("amount"),
        )
    )
    clusters = defaultdict(list)
    for (
        group,
        k,
        cluster_id,
        count,
        residual_sum,
        cost,
        min_amount,
        max_amount,
    ) in sorted(totals.collect()):
        centre = centres[group, k][cluster_id]
        mean = (
            float(min_amount)
            if min_amount == max_amount
            else centre + residual_sum / count
        )
        clusters[group, k].append(
            Cluster(centre, count, mean, cost, min_amount, max_amount)
        )
    return clusters


def _next_centres(clusters: list[Cluster], k: int) -> list[float] | None:
    """Return the centres for the next iteration, or None if the fit has converged."""
    splittable = [cluster for cluster in clusters if cluster.lowest < cluster.highest]
    to_split = sorted(splittable, key=lambda cluster: -cluster.cost)[
        : k - len(clusters)
    ]
    if to_split:
        unsplit_means = [
            cluster.mean for cluster in clusters if cluster not in to_split
        ]
        return sorted(
            unsplit_means
            + [float(bound) for c in to_split for bound in (c.lowest, c.highest)]
        )
    cost_reduction = sum(c.row_count * (c.mean - c.centre) ** 2 for c in clusters)
    is_stable = all(
        abs(cluster.mean - cluster.centre)
        <= _CENTRE_SHIFT_TOLERANCE * (high.centre - low.centre)
        for low, high in pairwise(clusters)
        for cluster in (low, high)
    )
    if is_stable and cost_reduction <= _COST_TOLERANCE * sum(
        cluster.cost for cluster in clusters
    ):
        return None
    return [cluster.mean for cluster in clusters]


def fit_until_converged(
    points: DataFrame, k_values: Sequence[int], seed: int = CLUSTER_SEED
) -> dict[FitKey, list[Cluster]]:
    """Fit k-means to convergence for every group from :func:`amount_points` and every k.

    A group with fewer than k distinct amounts gets one cluster per distinct amount.
    """
    if min(k_values) < 1:
        raise ValueError(f"A fit needs at least one cluster: {min(k_values)}")
    centres = initialise_centres(points, k_values, seed)
    fits: dict[FitKey, list[Cluster]] = {}
    for _ in range(_MAX_ITERATIONS):
        if not centres:
            return fits
        fits |= _compute_cluster_stats(points, centres)
        new_centres = {
            (group, k): _next_centres(fits[group, k], k) for group, k in centres
        }
        centres = {
            key: fit_centres for key, fit_centres in new_centres.items() if fit_centres
        }
    raise RuntimeError(f"K-means did not settle in {_MAX_ITERATIONS} iterations.")
