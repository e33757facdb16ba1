"""Checkpointing and caching for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stakewatch.session import is_local, with_defaults
from stakewatch.sources.files import make_temporary_folder

# Let AQE coalesce the partitions of a small cached result, so each scan launches fewer tasks.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stakewatch-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under the cluster's ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark)}/stakewatch/{prefix}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return the directory for a job's tables: ``output_dir`` if set, else a new scratch path."""
    return output_dir or scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. Files last until the application ends."""
    spark = rows.sparkSession
    temp_dir = scratch_path(spark, "step")
    make_temporary_folder(spark, temp_dir)
    rows.write.parquet(f"{temp_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed from lineage."""
    with with_defaults(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
