"""Nearest neighbours through permutations of pivots.

Every vector is known by its nearest pivots in order.  Each pivot has an
inverted file with the vectors that list it and its place in their order.  A
query adds up, over the files of its own pivots, how far the places differ
(the footrule distance), takes the closest share of the vectors, and ranks
those by their true distance.

Vectors are dealt out in blocks of fixed size, each with its own inverted
files, and the queries in blocks too, so a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 2048
SAMPLE_ROWS = 2000  # pivots are drawn from so many vectors at most


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id, v`` without null, empty, zero and non-finite vectors; components as doubles."""
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(~bad & F.exists("v", lambda x: x != 0)))


def nearest_pivots(points: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    gaps = (points ** 2).sum(axis=1)[:, None] - 2 * points @ pivots.T + (pivots ** 2).sum(axis=1)
    return np.argsort(gaps, axis=1, kind="stable")[:, :depth]


class PivotFiles:
    """Inverted files of one block of vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, pivots: np.ndarray, depth: int):
        self.ids, self.points, self.pivots, self.depth = ids, points, pivots, depth
        lists = nearest_pivots(points, pivots, depth)
        order = np.argsort(lists.ravel(), kind="stable")
        self.row, self.place = order // lists.shape[1], order % lists.shape[1]
        self.begin = np.searchsorted(lists.ravel()[order], np.arange(len(pivots) + 1))

    def footrule(self, listed: np.ndarray) -> np.ndarray:
        """Distance to every vector; a pivot that only one side lists counts as one place after the last."""
        depth = len(listed)
        # As if no pivot were shared: the distances of all places to the one after the last, on both sides.
        total = np.full(len(self.ids), depth * (depth + 1), np.int64)
        for place, pivot in enumerate(listed.tolist()):
            own = slice(self.begin[pivot], self.begin[pivot + 1])
            there = self.place[own]
            total[self.row[own]] += np.abs(there - place) - (depth - there) - (depth - place)
        return total

    def search(self, query: int, point: np.ndarray, listed: np.ndarray, k: int, share: float) -> pd.DataFrame:
        far = self.footrule(listed)
        wanted = min(len(far), max(k + 1, int(np.ceil(share * len(far)))))
        near = np.flatnonzero((far <= np.partition(far, wanted - 1)[wanted - 1]) & (self.ids != query))
        score = np.sqrt(((self.points[near] - point) ** 2).sum(axis=1))
        best = np.lexsort((self.ids[near], score))[:k]
        return pd.DataFrame({"query_id": query, "vec_id": self.ids[near][best], "score": score[best]})


def nearest(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector: str = "embedding", k: int = 10,
            pivots: int = 128, depth: int = 48, share: float = 0.3) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance in double precision.

    ``queries`` has the same columns as ``vectors``; a row is never its own neighbour.
    ``share`` of each block is ranked by true distance.  Null, empty, zero and
    non-finite vectors take no part, nor do vectors of another length than most.
    Equal distances go to the smaller id.  Returns ``query_id``, ``rank`` from 1,
    the neighbour's id and ``score``, the distance; fewer than ``k`` rows where there
    are fewer vectors, none for an empty table.  Ids must be unique.
    """
    points, asked = usable(vectors, id_column, vector), usable(queries, id_column, vector)
    schema = "query_id long, vec_id long, score double"
    sizes = points.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_column} long, score double")
    points, asked = points.where(F.size("v") == sizes["n"]), asked.where(F.size("v") == sizes["n"])
    drawn = points.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()["v"]
    chosen = np.array(list(dict.fromkeys(map(tuple, drawn)))[:pivots])
    depth = min(depth, len(chosen))
    blocks = -(-sizes["count"] // BLOCK_ROWS)
    query_blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def search(_: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        files = PivotFiles(left["id"].to_numpy(), np.stack(left["v"]), chosen, depth)
        wanted = np.stack(right["v"])
        lists = nearest_pivots(wanted, chosen, depth)
        return pd.concat([files.search(q, p, o, k, share) for q, p, o in zip(right["id"], wanted, lists)])

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    cells = ["block", "query_block"]
    found = (dealt(points, "block", blocks, "query_block", query_blocks).groupBy(*cells)
             .cogroup(dealt(asked, "query_block", query_blocks, "block", blocks).groupBy(*cells))
             .applyInPandas(search, schema))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))
