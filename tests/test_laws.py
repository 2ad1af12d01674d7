"""Laws of the history, tree and cluster jobs, checked against brute force on the small tables."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from tomeflow.operators import clusters, design
from tomeflow.sources.staging import read_staging


def staging(spark, d):
    return read_staging(spark, os.path.join(d, "staging_books.parquet"))


def test_scd2_intervals_tile(spark, odd_dir):
    rows = design.product_scd2(staging(spark, odd_dir)).collect()
    by_key = defaultdict(list)
    for r in rows:
        by_key[r.product_key].append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.version_number)
        assert [v.version_number for v in versions] == list(range(1, len(versions) + 1))
        assert sum(v.is_current for v in versions) == 1 and versions[-1].is_current
        for a, b in zip(versions, versions[1:]):
            assert a.expiration_date == b.effective_date
        assert str(versions[-1].expiration_date) == "9999-12-31"


def test_tree_parents_exist_and_counts_nest(spark, odd_dir):
    st = staging(spark, odd_dir)
    nodes = {r.full_path: r for r in design.category_hierarchy(st).collect()}
    assert all(r.parent_path is None or r.parent_path in nodes for r in nodes.values())
    counts = {r.full_path: r.total_products for r in design.category_product_counts(st).collect()}
    assert set(counts) == set(nodes) | {""}
    for path, node in nodes.items():
        parent = node.parent_path if node.parent_path is not None else ""
        assert counts[parent] >= counts[path]


def test_clusters_match_brute_force(spark, small_dir):
    st = staging(spark, small_dir)
    got = {r.page_url: r.cluster_id for r in clusters.product_url_clusters(st).collect()}
    pairs = st.select(F.regexp_replace("url", r"\?.*$", "").alias("u"), "title", "language", "page_count",
                      "weight", "dimensions", "publish_year").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p in pairs:
        find(("u", p.u))
        if p.title is not None:
            key = ("p", p.title, p.language or "", p.page_count or 0, float(p.weight or 0), p.dimensions or "",
                   p.publish_year or 0)
            a, b = find(("u", p.u)), find(key)
            if a != b:
                parent[a] = b
    comp = defaultdict(list)
    for p in pairs:
        comp[find(("u", p.u))].append(p.u)
    want = {u: min(us) for us in comp.values() for u in us}
    assert got == want
