"""The daily run: stopped before the marts, then run again."""

import pytest

from tomeflow.operators import marts
from tomeflow.plans import daily, warehouse
from tomeflow.sources.staging import read_staging
from tomeflow.sources.tables import read_table, table_path


def test_next_run_completes_the_work(spark, small_dir, tmp_path, monkeypatch):
    folder = str(tmp_path / "daily")
    pages, rules = (read_table(spark, small_dir, name) for name in ("book_pages", "quality_rules"))
    staging = read_staging(spark, table_path(small_dir, "staging_books"))

    def stop(*_):
        raise RuntimeError("no marts today")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "write_marts", stop)
        with pytest.raises(RuntimeError, match="no marts today"):
            daily.run_daily(spark, staging, pages, rules, folder, "2026-01-01 00:00:00")
    assert daily.last_success(spark, folder, "star_schema") == 1 and daily.last_success(spark, folder, "marts") is None
    scraped = read_staging(spark, f"{folder}/staging_books").count()

    mart = daily.run_daily(spark, staging, pages, rules, folder, "2026-01-02 00:00:00")
    assert read_staging(spark, f"{folder}/staging_books").count() == scraped > 0
    clean, held = (spark.read.parquet(f"{folder}/{name}/2") for name in ("clean", "quarantine"))
    assert clean.count() + held.count() == staging.count() + scraped and held.count() > 0
    columns = ["collect_year", "collect_month", "title", "author_name", "category_2", "total_sold", "total_revenue", "record_count"]
    got, want = mart.select(*columns), marts.staged_sales_mart(clean).select(*columns)
    assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    log = [(r.run, r.etl_step, r.status) for r in daily.read_log(spark, folder).orderBy("started_at").collect()]
    steps = ["stage_pages", "quality_gate", "star_schema", "marts", "bi_files"]
    assert log == [(1, s, "FAILED" if s == "marts" else "SUCCESS") for s in steps[:4]] + [(2, s, "SUCCESS") for s in steps]
