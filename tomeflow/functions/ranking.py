"""Distributed positions (1..n) in a total order.

A ``row_number`` over an unpartitioned window sorts everything in one task.
Here the rows are range-partitioned and sorted within partitions, each row
gets its partition id and a per-partition increasing id, and the rows are
checkpointed so later steps see exactly that layout.  Per-partition counts
(one row per partition and group) give each partition its offset; the
offsets are broadcast back, so no step holds more than one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeflow.session import checkpoint_root


def positions(df: DataFrame, order: list[Column], name: str = "position",
              group: str | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (within ``group``).

    ``order`` must be a total order (ties make positions arbitrary but still
    a permutation of 1..n).
    """
    checkpoint_root(df.sparkSession)
    lead = [F.col(group).asc_nulls_last()] if group else []
    laid_out = (df.repartitionByRange(*(lead + order))
                .sortWithinPartitions(*(lead + order))
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    fixed = laid_out.checkpoint(eager=True)
    keys = ["_pid"] + ([group] if group else [])
    stats = fixed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = (Window.partitionBy(*([group] if group else [])).orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    offsets = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    placed = fixed.join(F.broadcast(offsets.select(*keys, "_off", "_first")), keys, "left")
    if group:
        placed = placed.withColumn("_g", F.col(group))
    pos = (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint")
    return placed.withColumn(name, pos).drop("_pid", "_mid", "_off", "_first", "_g")
