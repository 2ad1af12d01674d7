"""Quality rules that route rows, and their counts.  Rules and rows are made up."""

from pyspark.sql import functions as F

from tests.rows import staging
from tomeflow.operators import quality
from tomeflow.schemas import QUALITY_RULES_SCHEMA

RULES = [(1, "title", "staging_books", "title", "not_blank", None, None, None, "ERROR", "REJECT"),
         (2, "pages", "staging_books", "page_count", "range", 1.0, 9.0, None, "WARNING", "FLAG"),
         (3, "once", "staging_books", "url", "unique", None, None, None, "ERROR", "REJECT"),
         (4, "publisher", "staging_books", "publisher", "not_null", None, None, None, "INFO", "LOG")]
ROWS = [dict(url="a", title="T", page_count=5), dict(url="b", title=" ", page_count=5), dict(url="c", title="T", page_count=0),
        dict(url="d", title="T", page_count=5), dict(url="d", title="T", page_count=99)]


def test_gate(spark, tmp_path):
    rows, rules = staging(spark, ROWS), spark.createDataFrame(RULES, QUALITY_RULES_SCHEMA)
    run = lambda df, rules, name: quality.gate(df, rules, *(f"{tmp_path}/{name}/{part}" for part in ("clean", "bad", "work")))
    judged = run(rows, rules, "one")
    assert sorted((r.url, r.outcome, r.failed_rules) for r in judged.collect()) == [
        ("a", "accepted", []), ("b", "quarantined", ["title"]), ("c", "flagged", ["pages"]),
        ("d", "quarantined", ["once"]), ("d", "quarantined", ["pages", "once"])]
    clean, bad = spark.read.parquet(f"{tmp_path}/one/clean"), spark.read.parquet(f"{tmp_path}/one/bad")
    assert clean.columns == rows.columns and sorted(r.url for r in clean.collect()) == ["a", "c"]
    assert sorted(clean.union(bad.drop("failed_rules")).select("url", "page_count").collect()) == sorted(rows.select("url", "page_count").collect())
    assert run(clean, rules, "two").where("outcome = 'quarantined'").count() == 0
    assert run(rows, rules.limit(0), "three").where("outcome = 'accepted' and size(failed_rules) = 0").count() == len(ROWS)


def test_rule_counts(spark):
    got = quality.quality_rule_results(staging(spark, ROWS), spark.createDataFrame(RULES, QUALITY_RULES_SCHEMA)).collect()
    assert {r.rule_id: (r.rows_checked, r.rows_passed, r.rows_failed, r.failure_rate, r.failed_sample) for r in got} == {
        1: (5, 4, 1, 20.0, ["b"]), 2: (5, 3, 2, 40.0, ["c", "d"]), 3: (5, 3, 2, 40.0, ["d"]), 4: (5, 0, 5, 100.0, ["a", "b", "c", "d", "d"])}
    none = quality.quality_rule_results(staging(spark, ROWS).limit(0), spark.createDataFrame(RULES, QUALITY_RULES_SCHEMA)).collect()
    assert {(r.rows_checked, r.rows_failed, r.failure_rate) for r in none} == {(0, 0, 0.0)}
