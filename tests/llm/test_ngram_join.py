"""Similar documents against a comparison of all pairs."""

import random

import pytest

from tomeflow.llm.ngram_join import across_blocks, similar_documents


def all_pairs(rows, n, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        grams = [tuple(words[k:k + n]) for k in range(len(words) - n + 1)] or ([tuple(words)] if words else [])
        sets[i] = set(grams)
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_rows():
    """Random word salad with edited copies, repeats and odd rows."""
    draw = random.Random(3)
    word = lambda: draw.choice("the of and to in").strip() if draw.random() < .3 else f"w{draw.randrange(4000)}"
    rows = [(0, None), (1, ""), (2, " \t\n "), (3, "One"), (4, "one"), (5, "one two"), (6, "ONE\x0btwo"), (7, "one two")]
    for k in range(60):
        base = [word() for _ in range(draw.choice([3, 8, 30, 60, 200]))]
        for _ in range(draw.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 4])):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows) + 5, " ".join(copy).upper() if draw.random() < .2 else " ".join(copy)))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_equals_all_pairs(spark, n, percent):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, size string, component_id int")
    found = similar_documents(docs, n=n, percent=percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows, n, percent)
    assert len(found) == len(rows)


def test_blocks_find_the_same(spark, monkeypatch):
    """Tiny blocks, so that every tile and group is dealt out to several tasks."""
    from tomeflow.llm import ngram_join
    monkeypatch.setattr(ngram_join, "TILE_BYTES", 2000)
    rows = made_up_rows()
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), n=3, percent=90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows, 3, 90)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_rows_left_over_cross_blocks(spark, tmp_path):
    """A group of 1,000 rows in 10 blocks: 990 are linked, 10 are not, so each row is compared once more and these 10 with every block."""
    rows = spark.range(1000).selectExpr("id", "7L as component")
    groups = spark.createDataFrame([(7, 0, 999, 10)], "component long, a long, b long, blocks long")
    links = spark.range(1, 990).selectExpr("0L as a", "id as b")
    cells = across_blocks(rows, groups, ["component"], links, str(tmp_path / "some"))
    assert cells.count() == 1000 + 10 * 9 and cells.select("cell").distinct().count() == 10
    everyone = spark.range(1, 1000).selectExpr("0L as a", "id as b")
    assert across_blocks(rows, groups, ["component"], everyone, str(tmp_path / "all")).count() == 0
