"""Reading the stored Parquet tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tomeflow.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan one table with an explicit schema, so no inference pass runs and
    filters and column pruning reach the Parquet reader."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
