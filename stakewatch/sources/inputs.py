"""Readers that load input tables from a data directory with their declared schemas.

Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``. A stored table at
``<data_dir>/<name>`` takes precedence, so a store or a database snapshot can also be analysed.
"""

from pyspark.sql import DataFrame, SparkSession

from stakewatch.schemas import INPUT_TABLES
from stakewatch.sources.table import Table

# Micro-batch size limit when processing a backlog. It also bounds reprocessing after a restart.
MAX_BATCH_BYTES = 32 * 2**30

# By default, a file stream silently skips new files more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def stored_input(spark: SparkSession, data_dir: str, name: str) -> Table:
    schema = INPUT_TABLES[name]
    return Table(spark, f"{data_dir}/{name}", schema, key=schema.names[:1])


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = stored_input(spark, data_dir, name)
    if table.exists():
        return table.read()
    return spark.read.schema(table.schema).parquet(input_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "user_transactions")


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "user_accounts")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "transaction_feed")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream of existing and newly added files."""
    # Braces turn the path into a glob, which is the only way a file stream accepts a single file.
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(input_path(data_dir, f"{{{name}}}"))
    )
