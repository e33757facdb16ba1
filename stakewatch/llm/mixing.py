"""Mix the sources of a corpus to target weights, by upsampling and downsampling their documents.

Only per-source totals are shuffled. The documents are read in place and everything runs in the
JVM. Sources stay in a DataFrame, so high-cardinality sources such as web hosts are supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stakewatch.functions.draws import random_uniform
from stakewatch.partitioning.joins import skew_safe_join
from stakewatch.partitioning.running import add_row_numbers, running_totals
from stakewatch.sources.scratch import materialize


def source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` per ``source`` as source_size, including the null source."""
    return materialize(
        documents.groupBy("source").agg(
            coalesce(F.sum(size), lit(0)).alias("source_size")
        )
    )


def assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin from ``cycle``, ordering sources by code point with nulls last."""
    ranked = add_row_numbers(sources, [isnull("source"), "source"], "rank", start=0)
    weights = lit([float(weight) for weight in cycle])
    weight_index = (col("rank") % len(cycle)).cast("int")
    return materialize(
        ranked.withColumn("weight", get(weights, weight_index)).drop("rank")
    )


def plan_mix(
    sources: DataFrame, fraction: float = 1.0, max_repeats: float = 3
) -> DataFrame:
    """Add a target size and a sampling rate to rows of (source, source_size, weight).

    A budget of ``fraction`` times the total size is allocated by weight. Each target is capped at
    ``max_repeats`` times its source's size, and the excess is redistributed by weight. If every
    source is capped, the mix falls short of the budget. A source with no size or no positive
    weight gets nothing.
    """
    size = col("source_size")
    weight = col("weight")
    capacity = size * float(max_repeats)
    total_size, total_capacity = sources.agg(
        F.sum(size), F.sum(when(weight > 0, capacity))
    ).first()
    # Sort by descending capacity per weight and treat each prefix as the set of uncapped sources.
    # Every incorrect prefix underestimates the size per unit of weight, so take the maximum.
    weighted_sources = sources.filter(weight > 0).withColumn(
        "pressure", -try_divide(capacity, weight)
    )
    prefix_sums = running_totals(
        weighted_sources,
        ["pressure", "source"],
        {"free_weight": weight, "free_limit": capacity},
    )
    remaining_budget = fraction * (total_size or 0) - (
        (total_capacity or 0) - col("free_limit")
    )
    size_per_weight = (
        prefix_sums.agg(F.max(remaining_budget / col("free_weight"))).first()[0] or 0.0
    )
    target = when(weight > 0, least(weight * size_per_weight, capacity)).otherwise(0.0)
    rate = when(size > 0, least(target / size, lit(float(max_repeats)))).otherwise(0.0)
    return sources.select(
        "source", size, weight, target.alias("target"), rate.alias("rate")
    )


def sample_copy_counts(
    documents: DataFrame, plan: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each row as a ``document`` struct, with its source's plan and number of ``copies``.

    The source's rate is rounded stochastically: its integer part, plus one copy with probability
    equal to its fractional part. The random value is a hash of ``seed`` and doc_id, so it is stable
    across reruns and retries, and identical for rows with the same id, including null. Sources
    missing from the plan get no copies.
    """
    rows = documents.select(
        struct("*").alias("document"), "source", xxhash64("doc_id").alias("id")
    )
    rate = coalesce("rate", lit(0.0))
    has_extra_copy = random_uniform(seed) < rate - floor(rate)
    rows_with_plan = skew_safe_join(rows, plan, ["source"], "left", nulls_match=True)
    return rows_with_plan.withColumn(
        "copies", floor(rate) + has_extra_copy.cast("long")
    ).drop("id")


def resample_documents(
    documents: DataFrame, plan: DataFrame, seed: int = 0
) -> DataFrame:
    """Emit each row, unchanged, the number of times given by :func:`sample_copy_counts`."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        sample_copy_counts(documents, plan, seed)
        .select("document", repeats)
        .select("document.*")
    )
