"""SparkSession setup and library-specific tuning settings."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.stakewatch.minSliceRows"
MAX_BROADCAST_BYTES = "spark.stakewatch.maxBroadcastBytes"
MAX_TASK_ROWS = "spark.stakewatch.maxTaskRows"


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split, regardless of parallelism."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "50000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of the broadcast side of a join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(128 * 2**20)))


def max_task_rows(spark: SparkSession) -> int:
    """Return the target average row count per shuffle partition for large tables."""
    return int(spark.conf.get(MAX_TASK_ROWS, "1000000"))


def session_builder(app_name: str = "stakewatch") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The library also works without them."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # These three settings reduce per-query overhead, which adds up in iterative jobs.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
