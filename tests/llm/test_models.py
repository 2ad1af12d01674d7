"""Language and quality models: accuracy on held-out rows, and odd rows.  All texts are random letters."""

import random

from pyspark.sql import functions as F

from tomeflow.llm.languages import identify_languages, language_profiles
from tomeflow.llm.quality import fit_quality, score_quality

SYLLABLES = {"aa": "the ing er on st wh".split(), "bb": "sch ung ich ge ü tz".split(), "cc": "ción os rr ue ñ la".split()}


def prose(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(words))


def test_languages(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, lang, draw.randrange(5, 60)), lang, 9) for i in range(240) for lang in [draw.choice(list(SYLLABLES))]]
    rows += [(900, None, "aa", 0), (901, "", "aa", 0), (902, "12 !? 3", None, 0), (903, prose(draw, "bb", 40_000), None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    profiles = language_profiles(docs.where("doc_id % 3 > 0"))
    found = {r["doc_id"]: r for r in identify_languages(docs, profiles).collect()}
    held_out = [r for r in rows[:240] if r[0] % 3 == 0]
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in held_out) >= 0.97 * len(held_out)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert found[903]["lang_pred"] == "bb" and all(0 <= r["score"] <= 1 for r in found.values())
    assert identify_languages(docs.limit(0), profiles).count() == 0
    assert identify_languages(docs, language_profiles(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_quality(spark):
    draw = random.Random(7)
    rows = []
    for i in range(600):
        text, good = prose(draw, draw.choice(list(SYLLABLES)), draw.randrange(20, 120)), draw.random() < .6
        rows.append((i, text if good else text.replace(" ", "### ") if i % 2 else text.upper() + "!!", int(good)))
    odd = [(900, None, 1), (901, "", 1), (902, rows[0][1] * 300, rows[0][2]), (903, "x", None)]
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows + odd] + [(None, 1)], "doc_id long, quality int")
    net = fit_quality(docs, labels.where("doc_id % 4 != 2 or doc_id is null"))
    found = {r["doc_id"]: r for r in score_quality(docs, net).collect()}
    held_out = [r for r in rows if r[0] % 4 == 2]
    assert sum(found[i]["predicted"] == q for i, _, q in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == len(rows) + len(odd)
    assert found[902]["predicted"] == rows[0][2]
    fit_quality(docs.limit(0), labels.limit(0))
    assert score_quality(docs.limit(0), net).count() == 0
