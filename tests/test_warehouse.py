"""Warehouse loads: empty staging, one dimension at a time, fact ids, and text kept exactly in CSV files."""

import os

from pyspark.sql import functions as F

from tomeflow.operators import marts
from tomeflow.plans import report_jobs, warehouse as plan, warehouse_jobs
from tomeflow.schemas import STAGING_SCHEMA
from tomeflow.session import fresh_work_dir, path_exists
from tomeflow.sources.staging import read_staging


def test_empty_staging_gives_empty_tables(spark, tmp_path):
    spark.createDataFrame([], STAGING_SCHEMA).write.parquet(f"{tmp_path}/staging_books.parquet")
    for job in (warehouse_jobs.warehouse_etl, warehouse_jobs.load_dim_author, warehouse_jobs.load_dim_date,
                warehouse_jobs.build_sales_mart, warehouse_jobs.build_top_10_monthly, report_jobs.revenue_share):
        assert job(spark, str(tmp_path)).count() == 0


def test_one_dimension_touches_no_other(spark, small_dir):
    folder = fresh_work_dir(spark, "warehouse")
    plan.load_dimension(spark, read_staging(spark, f"{small_dir}/staging_books.parquet", True), folder, "dim_author")
    assert [n for n in plan.DIM_SCHEMAS if path_exists(spark, f"{folder}/{n}")] == ["dim_author"]


def test_fact_ids_are_unique_and_stay(spark, small_dir):
    staging = read_staging(spark, f"{small_dir}/staging_books.parquet", True)
    folder = fresh_work_dir(spark, "warehouse")
    plan.load_batches(spark, staging, folder)
    before = {r[0] for r in plan.read_star(spark, folder).fact.select("fact_id").collect()}
    plan.load_batches(spark, staging, folder, only_new=False)
    after = [r[0] for r in plan.read_star(spark, folder).fact.select("fact_id").collect()]
    assert len(after) == staging.count() == len(before) and set(after) == before


def test_mart_takes_one_scan_and_no_join(spark, small_dir):
    plan_text = report_jobs.author_summary(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan_text.count("FileScan") == 1 and "Join" not in plan_text


def test_author_ranks(spark):
    """Hand-written observations of two months."""
    rows = [("2024-01-05 00:00:00", " An ", 5), ("2024-01-06 00:00:00", "An", None), ("2024-01-07 00:00:00", "Bo", 5),
            ("2024-01-07 00:00:00", "Cy", 9), ("2024-02-01 00:00:00", "An", 0), (None, "An", 7), ("2024-02-01 00:00:00", " ", 7)]
    staging = spark.createDataFrame(rows, "t string, author string, sold_count_numeric int").withColumn(
        "time_collect", F.to_timestamp_ntz("t"))
    assert sorted(tuple(r) for r in marts.author_monthly_rank(staging).collect()) == [
        (2024, 1, "An", 5, 2), (2024, 1, "Bo", 5, 3), (2024, 1, "Cy", 9, 1), (2024, 2, "An", 0, 1)]
