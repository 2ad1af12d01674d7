"""Connected components against a plain union-find, long chains included."""

import random

from pyspark.sql import functions as F

from tomeflow.operators.components import connected_components


def by_union_find(pairs):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {x: find(x) for x in root}


def test_one_chain_of_2000_links_is_one_component(spark):
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain)
    assert found.agg(F.min("component"), F.max("component"), F.count("node")).first() == (0, 0, 2001)


def test_random_graph_equals_union_find(spark):
    draw = random.Random(5)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(180)] + [(7, 7), (None, 3), (4, None), (1, 2), (2, 1)]
    found = connected_components(spark.createDataFrame(pairs, "x long, y long"))
    assert {r["node"]: r["component"] for r in found.collect()} == by_union_find(pairs)


def test_no_links_give_no_rows(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string")).count() == 0
