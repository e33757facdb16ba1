"""File system operations missing from the DataFrame API. They work on any Hadoop file system."""

import re

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return paths under ``folder`` that match a glob, or an empty list if it does not exist."""
    escaped_folder = re.sub(r"([\[\]{}*?\\])", r"\\\1", folder)
    fs, glob_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def list_partition_numbers(
    spark: SparkSession, folder: str, partition_key: str
) -> list[int]:
    """Return the values of ``<partition_key>=<number>`` entries, using one directory listing."""
    fs, parent = _get_fs_and_path(spark, folder)
    if not fs.exists(parent):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(parent))
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return [
        int(number) for number in re.findall(rf"/{partition_key}=(\d+)[,}}]", listing)
    ]


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
