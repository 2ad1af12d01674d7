"""Removed words against a look at every window of every document."""

import hashlib
import random

import pytest

from tomeflow.llm.repeats import lengths, without_repeats


def by_every_window(rows, window):
    words = {i: (t or "").encode().split() for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, w in words.items():
        cover = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < i:
                cover |= set(range(k, k + window))
        kept = b" ".join(x for k, x in enumerate(w) if k not in cover)
        out[i] = (len(w), len(cover), hashlib.sha256(kept).hexdigest(), kept.decode())
    return out


def made_up_rows(window):
    """Word salad that shares passages around the window's length, with copies and odd rows."""
    draw = random.Random(window)
    salad = lambda n: [f"w{draw.randrange(900)}" for _ in range(n)]
    shared = [salad(n) for n in (window - 1, window, window + 1, 2 * window, 5 * window)] + [["same"] * (2 * window)]
    rows = [(900, None), (901, ""), (902, "\n \t"), (903, " ".join(shared[1])), (904, "é" * 3000)]
    for i in draw.sample(range(800), 70):
        parts = [salad(draw.randrange(40))]
        for _ in range(draw.randrange(4)):
            parts += [draw.choice(shared), salad(draw.randrange(30))]
        rows.append((i, draw.choice([" ", "  ", "\n"]).join(w for p in parts for w in p)))
    return rows + [(2000 + i, t) for i, t in rows[5:25]]


@pytest.mark.parametrize("window, first", [(50, 25), (12, 3), (20, 25)])
def test_equals_every_window(spark, window, first):
    rows = made_up_rows(window)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, starts string")
    found = without_repeats(docs, window=window, first=first, with_text=True).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == by_every_window(rows, window)
    assert len(found) == len(rows)


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_lengths_at_most_double():
    assert lengths(50, 25) == [25, 50]
    assert lengths(100, 13) == [13, 25, 50, 100]
