"""Exact inner-product search against a full comparison.  The vectors are drawn at random."""

import numpy as np
import pytest

from tomeflow.llm import top_products


def plain(rows, asked, k):
    whole = {i: np.floor(256 * np.array(v, float)).astype(int) for i, v in rows
             if v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in asked:
        if q in whole:
            others = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [40, 8192])
def test_equals_full_comparison(spark, monkeypatch, block_rows):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(top_products, "QUERY_ROWS", 15)
    draw = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.normal(0, 0.2, (300, 6)))]
    rows += [(1000 + i, rows[i % 7][1]) for i in range(60)]  # many equal scores
    rows += [(2000, None), (2010, []), (2020, [0.0] * 6), (2030, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2040, [float("nan")] * 6), (2050, [1.0, 2.0]),
             (2060, [5000.5, 0.0, 0.0, 0.0, 0.0, 1.0]), (2070, [-1.0, 3.0]), (2080, [float("inf")] * 6)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    got = top_products.highest_products(frame, frame.where("vec_id % 10 = 0"), k=5)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, [i for i, _ in rows if i % 10 == 0], 5)


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_products.highest_products(frame, frame.where("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 128)]
    assert top_products.highest_products(frame.limit(0), frame.limit(0)).count() == 0


def test_search_ends_before_the_lists_do():
    draw = np.random.default_rng(1)
    points = draw.integers(-100, 100, (20000, 2)).astype(float)
    block = top_products.Block(np.arange(len(points)), points, np.argsort(points, axis=0, kind="stable").T)
    depths, bound = [], block.bound
    block.bound = lambda query, depth: depths.append(depth) or bound(query, depth)
    block.search(np.array([3.0, 1.0]), -1, 5, np.zeros(0), np.zeros(0, int))
    assert max(depths) < len(points) / 4
