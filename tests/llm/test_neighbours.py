"""Neighbours found against all distances."""

import numpy as np
from pyspark.sql import functions as F

from tomeflow.llm.neighbours import nearest


def test_recall_and_distances(spark, monkeypatch):
    from tomeflow.llm import neighbours
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 700)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    draw = np.random.default_rng(1)
    points = draw.normal(size=(3000, 24))
    points[5:40] = points[4]  # repeated vectors
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(9000, None, 0), (9100, [0.0] * 24, 0), (9200, [1.0] * 23 + [None], 0), (9300, [float("nan")] * 24, 0),
             (9400, [1.0, 2.0], 0), (9500, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = nearest(table, table.where(F.col("vec_id") % 50 == 0)).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        gaps = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(3000), gaps)) if i != query][:10]
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own["score"], gaps[own["vec_id"]], atol=1e-12)
        hits += len(set(order) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 60 and hits >= 0.9 * 600


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(table.limit(0), table.limit(0)).count() == 0
