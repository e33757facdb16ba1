"""Exact distinct counts with bounded task size, for both high-cardinality and skewed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, count_distinct

from stakewatch.functions.columns import all_not_null
from stakewatch.partitioning.sizing import is_large, repartition_if_large, task_count
from stakewatch.partitioning.slices import MAX_SLICES
from stakewatch.schemas import FLAG
from stakewatch.sources.scratch import materialize

_SAMPLES_PER_TASK = 32


def sample_hot_values(df: DataFrame, row_count: int) -> DataFrame:
    """Materialize a sample of a few rows per task to capture the hot values of every column."""
    num_tasks = min(task_count(df.sparkSession, row_count), MAX_SLICES)
    return materialize(
        df.sample(min(_SAMPLES_PER_TASK * num_tasks / row_count, 1.0), seed=0)
    )


def distinct_count(
    df: DataFrame, row_count: int, column: str, sample_df: DataFrame | None = None
) -> Column:
    """Return an expression for ``df.agg`` that counts the distinct non-null values of ``column``.

    Large tables are shuffled before deduplication, so no task has to hold every value from its
    input files. Flag columns skip this because of their low cardinality. A sample identifies values
    hot enough to overload a task, and only their sampled copies are shuffled. The sample affects
    task balance only, never the count. Columns can share one :func:`sample_hot_values` result.
    """
    values_df = df.filter(all_not_null(column)).select(column)
    if not is_large(df.sparkSession, row_count) or values_df.schema[0].dataType == FLAG:
        return count_distinct(column)
    if sample_df is None:
        sample_df = sample_hot_values(values_df, row_count)
    hot_values_df = sample_df.filter(all_not_null(column)).select(column)
    reduced_df = values_df.join(broadcast(hot_values_df), column, "left_anti").union(
        hot_values_df
    )
    return (
        repartition_if_large(reduced_df, row_count, column)
        .distinct()
        .agg(count("*"))
        .scalar()
    )
