"""Stages of the corpus pipeline on rows with repeated and null ids, or without labels.  All texts are made up."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def salad(name, n=30):
    return " ".join(f"{name}{k}" for k in range(n))


def test_near_copies_with_repeated_and_null_ids(spark):
    rows = [(7, salad("a")), (7, salad("a")), (3, salad("a") + " more"), (None, salad("a")), (None, salad("b")), (5, salad("c")),
            (5, salad("d")), (None, salad("e")), (None, salad("e"))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [
        (salad("a") + " more", 3), (salad("b"), None), (salad("c"), 5), (salad("d"), 5), (salad("e"), None)]


def test_benchmark_items_with_repeated_and_null_ids(spark, tmp_path):
    spark.createDataFrame([(1, salad("item"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, salad("item")), (1, salad("a")), (None, salad("item")), (None, salad("b"))]
    kept = corpus_pipeline.without_benchmark(spark, spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA), str(tmp_path))
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(salad("a"), 1), (salad("b"), None)]


def test_languages_without_any_label(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 345.", None), (3, None, None), (4, "日本", None), (5, "", None)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [(1, "some text", None), (4, "日本", None)]
