"""Column names that clash with the operators' own, and row numbers.  The texts are made up."""

import corpus_pipeline
from tomeflow.llm import jobs, languages, pseudonyms, quality, sentencepiece_tokens, tables

NAMES = ["_found", "found", "_row", "row", "SCORE", "N_Replaced", "Lang_Pred"]


def clashing(spark):
    rows = [(i, f"the {w} of text number {i}", "en") for i, w in enumerate("one two three four five".split())]
    return spark.createDataFrame([r + tuple(f"{n} {r[0]}" for n in NAMES) for r in rows], ["doc_id", "text", "lang", *NAMES])


def test_other_columns_stay(spark):
    docs = clashing(spark)
    profiles = languages.language_profiles(docs)
    net = quality.fit_quality(docs, docs.selectExpr("doc_id", "doc_id % 2 as quality"))
    for result, own in ((sentencepiece_tokens.encode_texts(docs, jobs.sentencepiece_model()), {"token_ids", "n_tokens", "restored"}),
                        (pseudonyms.pseudonymise(docs, "key for tests"), {"n_replaced"}),
                        (languages.identify_languages(docs, profiles), {"lang_pred", "score"}), (quality.score_quality(docs, net), {"score", "predicted"})):
        kept = [c for c in docs.columns if c.lower() not in own]
        assert sorted(result.columns) == sorted([*kept, *own])
        assert sorted(result.select(*kept).collect()) == sorted(docs.select(*kept).collect())


def test_pipeline_stages_keep_all_columns(spark, tmp_path):
    clashing(spark).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a quite different item of some more words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "token_ids", "n_tokens", "restored"]
    assert sorted(out.select(*docs.columns).collect()) == sorted(docs.collect())


def test_row_numbers_are_unique_and_stay(spark, tmp_path):
    spark.range(0, 100, 1, 5).write.parquet(f"{tmp_path}/t")
    table = tables.numbered(spark.read.parquet(f"{tmp_path}/t"), "n")
    first = sorted(table.collect())
    assert first == sorted(table.collect()) and len({r.n for r in first}) == 100
    dropped = table.where("id % 7 = 0").select("n")
    assert sorted(r.id for r in tables.without_rows(table, "n", dropped).collect()) == [i for i in range(100) if i % 7]
