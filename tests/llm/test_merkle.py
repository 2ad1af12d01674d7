"""Merkle proofs against a plain tree built level by level.  The rows are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tomeflow.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(level):
    """Root of a list of hashes, and for each leaf the hashes beside its way up."""
    members, beside = [[i] for i in range(len(level))], [[] for _ in level]
    while len(level) > 1:
        runs = range(0, len(level), 3)
        for lo in runs:
            for k in range(lo, min(lo + 3, len(level))):
                for leaf in members[k]:
                    beside[leaf].append((level[lo:k], level[k + 1:lo + 3]))
        level, members = [h(*level[i:i + 3]) for i in runs], [sum(members[i:i + 3], []) for i in runs]
    return level[0], beside


def plain(rows):
    """doc_id to (leaf, subroot, root, proof, folded root) of rows (id, group, text, text to check)."""
    leaf = {i: h(f"{len(str(i))}:{i}", "-" if t is None else f"{len(t.encode())}:{t}") for i, _, t, _ in rows}
    claim = {i: h(f"{len(str(i))}:{i}", "-" if c is None else f"{len(c.encode())}:{c}") for i, _, _, c in rows}
    groups = sorted({g for _, g, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    own = {g: sorted(i for i, o, _, _ in rows if o == g) for g in groups}
    trees = {g: climb([leaf[i] for i in own[g]]) for g in groups}
    root, above = climb([trees[g][0] for g in groups])
    out = {}
    for g, upper in zip(groups, above):
        for i, beside in zip(own[g], trees[g][1]):
            way, folded = beside + upper, claim[i]
            for left, right in way:
                folded = h(*left, folded, *right)
            out[i] = (leaf[i], trees[g][0], root, h(*(x for pair in way for side in pair for x in side)), folded, folded == root)
    return out


def prove(spark, rows, **options):
    frame = spark.createDataFrame(rows, "doc_id long, g string, t string, c string").repartition(5)
    hashed = frame.select("doc_id", "g", merkle.row_digest(F.col("doc_id"), F.col("t")).alias("before"),
                          merkle.row_digest(F.col("doc_id"), F.col("c")).alias("now"), F.lit(1).alias("root"))
    return merkle.prove_rows(hashed, "doc_id", "g", "before", "now", **options).collect()


@pytest.mark.parametrize("height", [1, 2, 7])
def test_equals_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "Z": 9, "é": 10, "hot": 61}
    rows = [(100 * k + i, g, None if i == 1 else f"text {i}\n", None if i == 1 else f"text {i}" + "\n" * (i % 2))
            for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    got = {r["doc_id"]: tuple(r)[1:] for r in prove(spark, rows)}
    assert got == plain(rows)
    assert {v[-1] for v in got.values()} == {True, False}


def test_single_row_empty_table_repeated_and_null_ids(spark):
    assert tuple(prove(spark, [(7, "x", "t", "t")])[0])[1:] == plain([(7, "x", "t", "t")])[7]
    assert prove(spark, []) == []
    rows = prove(spark, [(None, None, "t", "t"), (1, "x", "t", "t"), (1, "x", "t", "u")], with_way=True)
    assert sorted((str(r["doc_id"]), r["verified"]) for r in rows) == [("1", False), ("1", True), ("None", True)]
    assert all(merkle.fold(r["leaf"].encode(), merkle.read_way(r["way"].encode())).decode() == r["root"] for r in rows)


def test_layout_has_each_place_once_and_subtrees_together():
    for height in range(8):
        assert sorted(np.concatenate(merkle.places(height)).tolist()) == list(range(merkle.nodes(height)))
    # Height 3 is cut in half: a root with its three children's level above trees of four nodes.
    assert merkle.places(3)[1][:3].tolist() == [4, 8, 12] and merkle.places(3)[0][:3].tolist() == [5, 6, 7]
