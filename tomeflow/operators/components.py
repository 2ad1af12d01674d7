"""Connected components of an edge table, in few rounds.

Each round runs two steps over the edges.  The large star points every
larger neighbour of a node at the smallest member of its neighbourhood; the
small star does the same for the smaller neighbours and the node itself.
Chains roughly halve per round, so even components many thousand links long
settle in a few tens of rounds, and the loop ends only when a round changes
nothing.  Both steps are partial aggregates plus equi-joins.  The smallest
neighbours are stored before they are joined: with plain shuffles on both sides,
Spark can split a node that holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.session import drop_stored, fresh_work_dir, store


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    both = edges.select("child", "parent").union(edges.select(F.col("parent"), F.col("child")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = store(least.select("node", F.least("node", "least").alias("least")), path)
    return (both.where(F.col("other") > F.col("node")).join(least, "node")
            .select(F.col("other").alias("child"), F.col("least").alias("parent")).distinct())


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    least = store(edges.groupBy("child").agg(F.min("parent").alias("least")), path)
    return (edges.join(least, "child")
            .select(F.explode(F.array(F.struct(F.col("parent").alias("child"), F.col("least").alias("parent")),
                                      F.struct(F.col("child"), F.col("least").alias("parent")))).alias("e"))
            .select("e.child", "e.parent").where(F.col("child") > F.col("parent")).distinct())


def _state(edges: DataFrame) -> tuple:
    key = F.xxhash64("child", "parent")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(key.cast("decimal(38,0)")), F.expr("bit_xor(xxhash64(parent, child))"))
                 .first())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one orderable type, whatever their names;
    direction, repeats, nulls and self-links do not matter.  Returns ``node``
    and ``component`` (the smallest node reachable) for nodes with at least
    one link to another node.  An empty input gives an empty result.
    """
    spark = links.sparkSession
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.where(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct())
    folder = fresh_work_dir(spark, "components")
    edges, path = store(edges, f"{folder}/0"), f"{folder}/0"
    before, turn = _state(edges), 0
    while before[0]:
        turn += 1
        wide = store(_large_star(edges, f"{folder}/{turn}-a"), f"{folder}/{turn}-wide")
        edges = store(_small_star(wide, f"{folder}/{turn}-b"), f"{folder}/{turn}")
        for old in (path, f"{folder}/{turn}-a", f"{folder}/{turn}-wide", f"{folder}/{turn}-b"):
            drop_stored(spark, old)
        path, after = f"{folder}/{turn}", _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(roots)
