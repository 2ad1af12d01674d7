"""The work list of the next crawl, on rows written by hand."""

from tests.rows import staging
from tomeflow.operators.crawl import WANTED_FIELDS, plan_recrawl


def test_reasons_and_missing_fields(spark):
    whole = dict(publisher="P", supplier="S", category_2="C", publish_year=2020, page_count=10, weight=1, rating=5)
    links = spark.createDataFrame([("s/new?a=1",), ("s/new",), ("s/whole?b",), ("s/gone",), ("?x",), (None,)], "url string")
    attempts = spark.createDataFrame(
        [(1, "s/whole", "failed", "2024-01-01"), (2, "s/whole?r", "inserted", "2024-01-02"), (4, "s/bad", "failed", "2024-01-01"),
         (3, "s/bad", "inserted", "2024-01-01"), (5, "s/gone", "failed", "2024-01-03"), (5, "s/gone", "failed", "2024-01-03")],
        "attempt_id long, url string, status string, started_at string")
    fetches = spark.createDataFrame([(1, "s/gone", "2024-01-01", 200), (2, "s/gone", "2024-01-02", 404), (3, "s/bad", "2024-01-01", 404),
                                     (4, "s/bad?y", "2024-01-01", 200)], "page_id long, url string, fetched_at string, http_status int")
    rows = staging(spark, [
        dict(url="s/whole", time_collect="2024-01-01 00:00:00", **whole | {"rating": 0}), dict(url="s/whole?z", time_collect=None, rating=4),
        dict(url="s/part", time_collect="2024-01-05 00:00:00", **whole | {"supplier": " \t", "weight": 0}),
        dict(url="s/part", time_collect="2024-01-04 00:00:00", publisher="Q"), dict(url="s/bad")])
    got = {r.page_url: (r.reasons, r.missing_fields, r.last_collected and str(r.last_collected)) for r in
           plan_recrawl(links, attempts, rows, fetches).collect()}
    assert got == {"s/new": (["new"], [], None), "s/bad": (["failed", "incomplete"], WANTED_FIELDS, None),
                   "s/part": (["incomplete"], ["supplier", "weight"], "2024-01-05 00:00:00")}
