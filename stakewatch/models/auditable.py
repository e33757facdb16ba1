"""Reproducible k-means on amounts, using deterministic initialisation and exact fractions."""

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.types import DoubleType, IntegerType

from stakewatch.functions.literals import typed_literal, literal_dataframe
from stakewatch.functions.money import from_cents
from stakewatch.operators.histogram import amount_histogram, get_cents_at_ranks
from stakewatch.rules import CLUSTER_COUNT
from stakewatch.schemas import COUNT, schema
from stakewatch.sources.scratch import cached

_RESULT_SCHEMA = schema(
    prediction=IntegerType(),
    centre=DoubleType(),
    row_count=COUNT,
    lowest=COUNT,
    highest=COUNT,
)


class _ClusterStats(NamedTuple):
    """Statistics of the rows assigned to one centre, with amounts in cents."""

    mean: Fraction
    row_count: int
    lowest: int
    highest: int


def _assign_to_centres(
    histogram: DataFrame, centres: list[Fraction]
) -> dict[int, _ClusterStats]:
    """Assign amounts to the nearest centre and return cluster stats. Ties go to the lower id."""
    distinct_centres = sorted(set(centres))
    # An array literal keeps the boundaries out of the generated code, so iterations can reuse it.
    boundaries = typed_literal(
        [math.floor((a + b) / 2) for a, b in pairwise(distinct_centres)], "array<long>"
    )
    centre_index = size(F.filter(boundaries, lambda boundary: col("cents") > boundary))
    totals = histogram.groupBy(centre_index.alias("passed")).agg(
        F.sum("total"), F.sum("row_count"), F.min("cents"), F.max("cents")
    )
    return {
        centres.index(distinct_centres[i]): _ClusterStats(
            Fraction(total) / count, count, min_cents, max_cents
        )
        for i, total, count, min_cents, max_cents in totals.collect()
    }


def reproducible_amount_clusters(
    transactions: DataFrame, k: int = CLUSTER_COUNT, max_iterations: int = 20
) -> DataFrame:
    """Run k-means, initialised at the medians of k equal-sized buckets of the distinct amounts.

    Stops after ``max_iterations`` or once no centre moves. Empty clusters keep their centre and are
    omitted from the result. The table is scanned once; iterations use a cached amount histogram.
    """
    total = (col("cents").cast("decimal(10,0)") * col("row_count")).alias("total")
    stats: dict[int, _ClusterStats] = {}
    with cached(amount_histogram(transactions).select("*", total)) as histogram:
        if distinct_count := histogram.count():
            ranks = [
                math.ceil(Fraction(distinct_count * (2 * i + 1), 2 * k))
                for i in range(k)
            ]
            centres = list(map(Fraction, get_cents_at_ranks(histogram, ranks, lit(1))))
            for _ in range(max_iterations):
                stats = _assign_to_centres(histogram, centres)
                new_centres = [
                    stats[i].mean if i in stats else c for i, c in enumerate(centres)
                ]
                if new_centres == centres:
                    break
                centres = new_centres
    rows = [(i, float(mean / 100), *rest) for i, (mean, *rest) in sorted(stats.items())]
    return literal_dataframe(transactions.sparkSession, rows, _RESULT_SCHEMA).select(
        "prediction",
        "centre",
        "row_count",
        from_cents(col("lowest")).alias("min_amount"),
        from_cents(col("highest")).alias("max_amount"),
    )
