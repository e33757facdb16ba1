"""Read a fixed snapshot of a growing input table without copying its data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType, TimestampType

from stakewatch.schemas import COUNT, TEXT, schema
from stakewatch.sources.inputs import input_path, stored_input
from stakewatch.sources.table import Table

_FILE_MANIFEST_SCHEMA = schema(
    path=TEXT, length=COUNT, modificationTime=TimestampType()
)


def _read_pinned_files(
    spark: SparkSession, path: str, table_schema: StructType, pin_path: str
) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    current_files_df = reader.load(path).select(_FILE_MANIFEST_SCHEMA.names)
    manifest_table = Table(spark, pin_path, _FILE_MANIFEST_SCHEMA)
    if not manifest_table.exists():
        manifest_table.replace(current_files_df)
    elif changed_file := manifest_table.read().subtract(current_files_df).first():
        raise RuntimeError(
            f"{changed_file.path} has changed since this run began; start a new run."
        )
    # Collecting is safe: Spark holds the same file list in memory for any scan of the table.
    file_paths = [row.path for row in manifest_table.read().select("path").collect()]
    return spark.read.schema(table_schema).parquet(*file_paths)


def _read_pinned_commit(table: Table, pin_path: str) -> DataFrame:
    pin_table = Table(table.spark, pin_path, schema(number=COUNT))
    pin_table.create(
        table.spark.range(1).select(lit(table.current()[-1].number).alias("number"))
    )
    return table.read_at(pin_table.read().first().number)


def read_pinned(
    spark: SparkSession, data_dir: str, table_name: str, pin_path: str
) -> DataFrame:
    """Read the input table snapshot pinned at ``pin_path``, pinning it on the first call.

    The pin records the commit number for a stored table, or a file manifest otherwise. Rows added
    later are ignored. Raises ``RuntimeError`` if a pinned file has been modified or deleted.
    """
    stored_table = stored_input(spark, data_dir, table_name)
    if stored_table.exists():
        return _read_pinned_commit(stored_table, pin_path)
    return _read_pinned_files(
        spark, input_path(data_dir, table_name), stored_table.schema, pin_path
    )
