"""Staging rows from a few given values; all else is NULL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeflow.schemas import STAGING_FIELDS


def staging(spark: SparkSession, rows: list[dict]) -> DataFrame:
    texts = [tuple(None if r.get(n) is None else str(r[n]) for n, _ in STAGING_FIELDS) for r in rows]
    frame = spark.createDataFrame(texts, ", ".join(f"{n} string" for n, _ in STAGING_FIELDS))
    given = frame.select(*(F.col(n).cast(t).alias(n) for n, t in STAGING_FIELDS))
    return given.withColumn("load_batch", F.coalesce("load_batch", F.lit(1).cast("long")))
