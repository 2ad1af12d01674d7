"""A stream that refreshes the warehouse, and a warehouse of empty tables.  The landing records are made up."""

import json

import pytest

from tests.rows import staging
from tomeflow.operators import marts
from tomeflow.plans import warehouse
from tomeflow.schemas import BOOK_COLUMNS, LANDING_SCHEMA
from tomeflow.sources.staging import read_staging
from tomeflow.streaming import refresh

OLD = [dict(url="a", title="T1", author="An", category_1="C", language="Tiếng Việt", category_2="X", sold_count_numeric=5, discount_price=10, time_collect="2024-01-03 00:00:00"),
       dict(url="b", title="T2", author="Bo", category_1="C", language="Tiếng Việt", category_2="X", sold_count_numeric=7, discount_price=10, time_collect="2024-02-03 00:00:00")]
NEW = [dict(url="a", title="T1", author="An", category_1="C", language="Tiếng Việt", category_2="X", sold_count_numeric=6, discount_price="12", time_collect="2024-01-09 00:00:00"),
       dict(url="c", title="T3", author="Cy", category_1="C", language="Tiếng Việt", category_2="Y", sold_count_numeric=1, discount_price="9", time_collect="2024-03-09 00:00:00")]


def land(spark, folder, rows):
    frame = spark.createDataFrame([(i, "2024-04-01 00:00:00", "crawler", p) for i, p in rows], "record_id long, arrived_at string, source string, payload string")
    frame.select(*(frame[f.name].cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA)).coalesce(1).write.mode("append").parquet(f"{folder}/landing")


def stream(spark, folder):
    refresh.start_refresh(spark, f"{folder}/landing", f"{folder}/staged", f"{folder}/bad", f"{folder}/wh", f"{folder}/checkpoint").awaitTermination()


def test_mart_equals_one_build_also_after_a_stop_between_steps(spark, tmp_path, monkeypatch):
    staging(spark, OLD).write.parquet(f"{tmp_path}/old")
    warehouse.build_warehouse(spark, f"{tmp_path}/old", f"{tmp_path}/wh")
    authors = set(spark.read.parquet(f"{tmp_path}/wh/dim_author").collect())
    land(spark, tmp_path, [(1, json.dumps(NEW[0])), (1, json.dumps(NEW[0])), (2, "[1]")])

    def stop(*_):
        raise RuntimeError("stopped before the marts")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "write_marts", stop)
        with pytest.raises(Exception, match="stopped before the marts"):
            stream(spark, tmp_path)
    stream(spark, tmp_path)
    land(spark, tmp_path, [(1, json.dumps(NEW[0])), (3, json.dumps(NEW[1]))])
    stream(spark, tmp_path)

    every = staging(spark, OLD + NEW).select(*BOOK_COLUMNS, "load_batch")
    columns = ["collect_year", "collect_month", "title", "author_name", "category_2", "total_sold", "total_revenue", "record_count"]
    got = warehouse.read_mart(spark, f"{tmp_path}/wh").select(*columns).collect()
    assert sorted(got) == sorted(marts.staged_sales_mart(every).select(*columns).collect())
    assert authors <= set(spark.read.parquet(f"{tmp_path}/wh/dim_author").collect())
    assert [r.record_id for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [2]
    assert read_staging(spark, f"{tmp_path}/staged").count() == 2


def test_empty_tables_can_be_loaded_and_read(spark, tmp_path):
    place = str(tmp_path / "empty")
    report = {r.table_name: r for r in warehouse.create_warehouse_tables(spark, place).collect()}
    assert len(report) == 9 and all(r.created and r.row_count == 0 for r in report.values())
    assert report["dim_author"].column_names == ["author_id", "author_name"]
    assert not any(r.created for r in warehouse.create_warehouse_tables(spark, place).collect())
    warehouse.build_warehouse(spark, f"{place}/staging_books", place)
    assert [warehouse.read_mart(spark, place, name).count() for name in ("sales_mart", "top_10_monthly")] == [0, 0]
    staging(spark, OLD).write.mode("append").parquet(f"{place}/staging_books")
    warehouse.build_warehouse(spark, f"{place}/staging_books", place)
    assert warehouse.read_mart(spark, place).count() == 2
    assert {r.table_name: r.row_count for r in warehouse.create_warehouse_tables(spark, place).collect()}["fact_book_sales"] == 2
