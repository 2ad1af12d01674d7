"""The staging table of book observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeflow.schemas import STAGING_COLUMNS, STAGING_SCHEMA


def read_staging(spark: SparkSession, path: str, with_row_ref: bool = False) -> DataFrame:
    """Scan staging Parquet with its schema.

    ``with_row_ref`` adds ``source_file`` and ``row_index``, a stable identity
    for each stored row, copies included.
    """
    df = spark.read.schema(STAGING_SCHEMA).parquet(path)
    if with_row_ref:
        df = df.select(*STAGING_COLUMNS, F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.row_index").alias("row_index"))
    return df
