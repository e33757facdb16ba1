"""Initial centres for k-means on amounts, computed from a coarse histogram.

Spark counts the amounts in bins 0.2% wide: at most 24,000 bins, regardless of the number of rows.
Each fit then runs on its own bins in a single task. The resulting centres are accurate enough that
k-means over the full table usually converges after one iteration.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, log1p, rint, signum

from stakewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CELLS_PER_LOG_UNIT = 512
_NUM_RESTARTS = 8
_MAX_STEPS = 1000


def _kmeans_plus_plus_init(
    values: np.ndarray, weights: np.ndarray, k: int, rng
) -> np.ndarray:
    """Sample up to ``k`` initial centres using k-means++ (Arthur and Vassilvitskii, 2007)."""
    centres = [rng.choice(values, p=weights / weights.sum())]
    distances = (values - centres[0]) ** 2
    while len(centres) < k and distances.any():
        centres.append(
            rng.choice(values, p=weights * distances / (weights @ distances))
        )
        distances = np.minimum(distances, (values - centres[-1]) ** 2)
    return np.sort(centres)


def _find_best_centres(
    values: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means fits on ascending values."""
    rng = np.random.default_rng(seed)
    cum_weights, cum_sums = (
        np.append(0, np.cumsum(x)) for x in (weights, weights * values)
    )
    fits = []
    for _ in range(_NUM_RESTARTS):
        centres = _kmeans_plus_plus_init(values, weights, k, rng)
        for _ in range(_MAX_STEPS):
            inner_edges = np.searchsorted(
                values, (centres[1:] + centres[:-1]) / 2, side="right"
            )
            edges = np.unique([0, *inner_edges, len(values)])
            previous = centres
            centres = np.diff(cum_sums[edges]) / np.diff(cum_weights[edges])
            if np.array_equal(previous, centres):
                break
        fits.append(
            (weights @ (values - np.repeat(centres, np.diff(edges))) ** 2, centres)
        )
    return min(fits, key=lambda fit: fit[0])[1]


def initialise_centres(
    points: DataFrame, k_values: Sequence[int], seed: int
) -> dict[tuple[int, int], list[float]]:
    """Return ascending initial centres for each ``(group, k)``.

    ``points`` must have ``group``, ``amount`` and ``weight`` columns.
    """
    value = col("amount").cast("double")
    bin_index = signum(value) * floor(log1p(F.abs(value) * 100) * _CELLS_PER_LOG_UNIT)
    histogram = points.groupBy("group", bin_index.cast("int").alias("cell")).agg(
        F.sum("weight").alias("weight"),
        (F.sum(rint(value * 100) * col("weight")) / F.sum("weight") / 100).alias(
            "value"
        ),
    )

    def fit_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        group, k = (part.as_py() for part in key)
        table = table.sort_by("cell")
        centres = _find_best_centres(
            table["value"].to_numpy(), table["weight"].to_numpy(), k, seed
        )
        return pa.table({"group": [group], "k": [k], "centres": [centres.tolist()]})

    group_centres = (
        histogram.withColumn("k", explode(lit(list(k_values))))
        .groupBy("group", "k")
        .applyInArrow(fit_group, "group long, k long, centres array<double>")
    )
    return {(group, k): centres for group, k, centres in group_centres.collect()}
