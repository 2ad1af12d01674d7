"""Parallel range reads of a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries on a numeric ``column``.

    ``lower`` and ``upper`` only set the stride; rows outside them still land
    in the first and last ranges.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict[str, str] | None = None) -> None:
    """Append (or overwrite) ``df`` into a JDBC table, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode(mode)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
