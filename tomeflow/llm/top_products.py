"""Exact search for the highest inner products by the threshold algorithm.

Vectors are stored in blocks with one sorted list of rows for each dimension.  A
query reads the lists of its dimensions from their best ends, all to the same depth, and
scores every row that it meets.  No row further down can score more than the
values at that depth together, so reading stops once this bound is below the
worst of the results so far.

A task takes one block of queries through a series of vector blocks and carries the
results from one to the next, so later blocks often end early.  There are about as many
series as blocks in each: neither the work of a task nor the results to be merged
grow with all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomeflow.session import fresh_work_dir, store

BLOCK_ROWS = 8192     # vectors in a block, about
QUERY_ROWS = 16384
FIRST_DEPTH = 32


class Block:
    """Rows of whole numbers with a list for each dimension, lowest value first."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, lists: np.ndarray):
        self.ids, self.points, self.lists = ids, points, lists

    def ends(self, query: np.ndarray, lo: int, hi: int) -> np.ndarray:
        """Places ``lo`` to ``hi`` of the lists that count for a query, from the end that scores more."""
        used = np.flatnonzero(query) if query.any() else np.zeros(1, np.int64)
        rising, size = used[query[used] > 0], len(self.ids)
        return np.concatenate([self.lists[rising, size - hi:size - lo][:, ::-1], self.lists[used[query[used] <= 0], lo:hi]])

    def bound(self, query: np.ndarray, depth: int) -> float:
        """The most that a row can score which no list has before ``depth``."""
        at = self.ends(query, depth, depth + 1)[:, 0]
        used = np.flatnonzero(query)
        used = np.concatenate([used[query[used] > 0], used[query[used] <= 0]])
        return (query[used] * self.points[at[:len(used)], used]).sum()

    def search(self, query: np.ndarray, own: int, k: int, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Improve the ``k`` best results so far by the rows of this block, the query's own row left out."""
        lo, hi, seen = 0, min(FIRST_DEPTH, len(self.ids)), np.zeros(len(self.ids), bool)
        # A row with an equal score still counts if its id is smaller, so only a lower bound ends the search.
        while lo < len(self.ids) and (len(scores) < k or self.bound(query, lo) >= scores[-1]):
            met = np.zeros(len(seen), bool)
            met[self.ends(query, lo, hi)] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            found = self.points[new] @ query
            good = self.ids[new] != own
            if len(scores) == k:
                good &= found >= scores[-1]
            if good.any():
                scores, ids = np.append(scores, found[good]), np.append(ids, self.ids[new[good]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
            lo, hi = hi, min(4 * hi, len(self.ids))
        return scores, ids


def scaled(vectors: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """``id, size, v`` with ``floor(scale * x)`` for each component; without null and incomplete vectors."""
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    return (given.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(~bad & (F.size("v") > 0))
            .select("id", F.size("v").alias("size"), F.transform("v", lambda x: F.floor(x * scale).cast("long")).alias("v")))


def blocks_of(rows: DataFrame, count: int) -> DataFrame:
    """Rows of equal length dealt into ``count`` blocks, each stored as one row with its lists."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        points = table["v"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        lists = np.argsort(points, axis=0, kind="stable").T.astype("<i4")
        return pa.table({"size": pa.array([key[0].as_py()], pa.int32()), "block": pa.array([key[1].as_py()], pa.int64()),
                         "ids": pa.array([table["id"].to_numpy()], pa.list_(pa.int64())),
                         "points": [points.astype("<i8").tobytes()], "lists": [np.ascontiguousarray(lists).tobytes()]})

    return rows.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")).applyInArrow(
        pack, "size int, block long, ids array<long>, points binary, lists binary")


def highest_products(vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                     k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Components count as ``floor(scale * x)``, so scores are whole numbers; they must fit in 64 bits.
    ``queries`` has the same columns as ``vectors``; a row is never its own result.  Equal scores
    go to the smaller id.  Null and empty vectors and those with null or non-finite components take no part, zero
    vectors do; a query meets vectors of its own length.  Returns ``query_id``, ``rank`` from 1, the
    vector's id and ``score``; fewer than ``k`` rows where there are fewer vectors, none for an empty table.
    Other columns are ignored.  Ids must be unique.
    """
    folder = fresh_work_dir(vectors.sparkSession, "top-products")
    points, asked = scaled(vectors, id_column, vector, scale), scaled(queries, id_column, vector, scale)
    count, query_count = max(1, -(-points.count() // BLOCK_ROWS)), max(1, -(-asked.count() // QUERY_ROWS))
    series = math.isqrt(count - 1) + 1

    def cell(query_block: str, part: str) -> list:
        return [F.xxhash64("size", query_block, part).alias("cell"), "size", query_block, part]

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    files = (store(blocks_of(points, count), f"{folder}/vectors").withColumn("part", F.col("block") % series)
             .withColumn("query_block", every(query_count)).select(*cell("query_block", "part"), "block", "ids", "points", "lists"))
    wanted = (store(blocks_of(asked, query_count), f"{folder}/queries").withColumnRenamed("block", "query_block")
              .withColumn("part", every(series)).select(*cell("query_block", "part"), F.lit(-1).cast("long").alias("block"), "ids", "points",
                                                        F.lit(None).cast("binary").alias("lists")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, cell = [], None  # of each query: its id, its vector, and the scores and ids of its results

        def results() -> Iterator[pa.RecordBatch]:
            if asked:
                sizes = [len(ids) for *_, ids in asked]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([own for own, *_ in asked], sizes), pa.int64()), pa.array(np.concatenate([ids for *_, ids in asked]), pa.int64()),
                     pa.array(np.concatenate([scores for *_, scores, _ in asked]).astype(np.int64))], ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(len(batch)):
                own, block, size = ((batch[c][i].as_py()) for c in ("cell", "block", "size"))
                ids = batch["ids"][i].values.to_numpy()
                rows = np.frombuffer(batch["points"][i].as_buffer(), "<i8").reshape(-1, size)
                if np.abs(rows).max() < 1 << 20:
                    rows = rows.astype(float)  # exact, and faster to multiply
                if own != cell:
                    yield from results()
                    cell, asked = own, []
                if block < 0:
                    nothing = np.zeros(0, np.int64)
                    asked = [(q, v, nothing, nothing) for q, v in zip(ids.tolist(), rows)]
                elif asked:
                    lists = Block(ids, rows, np.frombuffer(batch["lists"][i].as_buffer(), "<i4").reshape(size, -1))
                    asked = [(q, v, *lists.search(v, q, k, scores, found)) for q, v, scores, found in asked]
        yield from results()

    found = (files.union(wanted).repartition("cell").sortWithinPartitions("cell", "size", "query_block", "part", "block")
             .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_column), "score"))
