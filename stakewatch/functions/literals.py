"""Embed small Python values as literals in a query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, to_json
from pyspark.sql.types import ArrayType, DataType, StructType

# Spark's JSON writer truncates timestamps to milliseconds by default.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_text(value: Column) -> Column:
    """Serialize a nested value to JSON that round-trips through :func:`json_literal`."""
    return to_json(value, _JSON_OPTIONS)


def json_literal(text: str, data_type: DataType | str) -> Column:
    """Build a nested literal from JSON, sent in one call and parsed during plan optimization."""
    return from_json(lit(text), data_type, {"mode": "FAILFAST"})


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    return json_literal(json.dumps(value, default=str), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small single-partition DataFrame that doesn't require a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, ArrayType(schema)))
    )
