"""Benchmark search: planted copies are found, others are not, and alignments equal the textbook recurrence."""

import random

import numpy as np

from tomeflow.llm.decontaminate import alignment_scores, contaminated, corpus_counts, item_ngrams, rare_seeds


def textbook_score(a, b):
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h)) / (2 * len(a))


def test_alignment_equals_the_textbook():
    draw = random.Random(1)
    pairs = [([draw.randrange(9) for _ in range(draw.randrange(1, 14))], [draw.randrange(9) for _ in range(draw.randrange(1, 40))])
             for _ in range(120)]
    got = alignment_scores([np.array(a) for a, _ in pairs], [np.array(b) for _, b in pairs])
    assert np.allclose(got, [textbook_score(a, b) for a, b in pairs])


def test_finds_copies_and_edited_copies(spark):
    """Made-up items and documents; every fifth word of an edited copy is another one."""
    draw = random.Random(2)
    salad = lambda n: [draw.choice(["the", "of", "and"]) if draw.random() < .4 else f"w{draw.randrange(5000)}" for _ in range(n)]
    items = [(i, salad(draw.randrange(15, 60))) for i in range(20)]
    rows, planted = [(500, None), (501, ""), (502, "... !"), (503, "of")], set()
    for d in range(80):
        words = salad(draw.randrange(300))
        if d % 2:
            i, copy = items[draw.randrange(20)]
            copy = [("other" if d % 4 == 1 and k % 5 == 2 else w) for k, w in enumerate(copy)]
            words[len(words) // 2:len(words) // 2] = [w.upper() + "," * (k % 7 == 0) for k, w in enumerate(copy)]
            planted.add((d, i))
        rows.append((d, " ".join(words)))
    rows.append((600, rows[5][1]))
    planted.add((600, next(i for d, i in planted if d == 1)))
    docs = spark.createDataFrame([(d, t, 1.0) for d, t in rows], "doc_id long, text string, score double")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(77, None), (78, ""), (79, "of the"), (None, "of the and")],
                                  "item_id long, text string")
    found = contaminated(docs, bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == planted
    assert contaminated(docs, bench.limit(0)).count() == 0
    assert contaminated(docs.limit(0), bench).count() == 0


def test_finds_copies_without_their_rarest_words(spark):
    """Made-up items of common words and a few names; the copies have other names."""
    draw = random.Random(3)
    common = [f"c{k}" for k in range(40)]
    items, copies = [], []
    for i, (length, names) in enumerate([(20, {3, 8, 13, 18}), (38, {2, 7, 12, 17, 22, 27, 32, 36})]):
        words = [f"name{i}x{k}" if k in names else draw.choice(common) for k in range(length)]
        items.append((i, " ".join(words)))
        copies.append((i, " ".join(f"other{k}" if k in names else w for k, w in enumerate(words))))
    filler = [(100 + d, " ".join(draw.choice(common) for _ in range(60))) for d in range(50)]
    found = contaminated(spark.createDataFrame(copies + filler, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]): round(r["score"], 2) for r in found} == {(0, 0): 0.7, (1, 1): 0.68}


def test_aligns_all_of_a_stretched_copy(spark):
    """A foreign word after every second one; only the copy's end has three words of the item in a row."""
    item = [f"w{k}" for k in range(40)]
    copy = " ".join(w + " new" * (k % 2 == 1 and k < 37) for k, w in enumerate(item))
    found = contaminated(spark.createDataFrame([(1, copy)], "doc_id long, text string"),
                         spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert [r["score"] for r in found.collect()] == [(2 * 40 - 18) / 80]


def test_common_phrases_are_no_seeds(spark):
    """Made-up items that share a phrase with every document; it seeds nothing, and every copy is still found."""
    items = [(i, " ".join(["one", "of", "the", "many"] + [f"w{i}x{k}" for k in range(36)])) for i in range(5)]
    filler = [(d, f"a{d} one of the many b{d}") for d in range(100, 200)]
    bench = spark.createDataFrame(items, "id long, text string")
    docs = spark.createDataFrame(filler + items + [(None, items[2][1]), (3, items[4][1])], "id long, text string")
    grams = item_ngrams(bench, 3)
    seeds = rare_seeds(grams, corpus_counts(docs, grams, 3), 3, 0.6)
    assert seeds.groupBy("item").count().select("count").distinct().collect() == [(36,)]
    found = contaminated(docs, bench.withColumnRenamed("id", "item_id"), "id").collect()
    assert {(r["id"], r["item_id"]) for r in found} == {(i, i) for i in range(5)} | {(None, 2), (3, 4)}
