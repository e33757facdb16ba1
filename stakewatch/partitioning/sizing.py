"""Size shuffles by row count so that task size stays bounded as a table grows.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
Narrow rows take many times their compressed size in a sort or a hash table.
"""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.session import max_task_rows


def _shuffle_partitions(spark: SparkSession) -> int:
    partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for ``row_count`` rows, at least the shuffle partition count."""
    return max(_shuffle_partitions(spark), -(-row_count // max_task_rows(spark)))


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Return whether tasks would exceed the row limit if Spark coalesced them to one per core."""
    min_tasks = min(spark.sparkContext.defaultParallelism, _shuffle_partitions(spark))
    return row_count > min_tasks * max_task_rows(spark)


def repartition_if_large(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition a large table by ``keys``, replacing the shuffle of the next join or aggregation.

    Pass the same ``row_count`` for both sides of a join. Small tables are returned unchanged.
    """
    spark = df.sparkSession
    if not is_large(spark, row_count):
        return df
    return df.repartition(task_count(spark, row_count), *keys)
