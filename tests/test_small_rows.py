"""Reports, repairs and design tables on a few rows written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from tests.rows import staging
from tomeflow.operators import clean, design, quality, reports
from tomeflow.plans import warehouse
from tomeflow.schemas import IMPUTE_POOLS_SCHEMA, SALES_MART_SCHEMA


def mart(spark, rows):
    """(category, units, revenue, rating) as rows of the sales mart."""
    given = spark.createDataFrame(rows, "category_2 string, total_sold long, total_revenue string, avg_rating double")
    return given.select(*(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in given.columns else F.lit(1).cast(f.dataType).alias(f.name)
                          for f in SALES_MART_SCHEMA))


def test_rating_histogram(spark):
    got = reports.rating_histogram(mart(spark, [("A", 1, "1", r) for r in (0.0, 1.0, 2.9, 5.0, 5.0)]), bins=4).collect()
    assert [(r.bin, r.bin_start, r.bin_end, r.row_count) for r in got] == [(1, 1, 2, 1), (2, 2, 3, 1), (3, 3, 4, 0), (4, 4, 5, 2)]
    assert {round(r.mean_rating, 9) for r in got} == {3.475}
    only = reports.rating_histogram(mart(spark, [("A", 1, "1", 5.0)])).where("row_count > 0").collect()
    assert [(r.bin, r.row_count) for r in only] == [(11, 1)]
    assert reports.rating_histogram(mart(spark, [("A", 1, "1", 0.0)])).count() == 0


def test_sales_revenue_grid_and_rating_insights(spark):
    rows = mart(spark, [("A", 0, "0", 4.0), ("A", 10, "100", 5.0), ("A", 10, "100", 2.0), ("B", 5, "10", 0.0)])
    grid = {(r.sold_bin, r.revenue_bin): (r.row_count, r.mean_rating) for r in reports.sales_revenue_grid(rows, bins=2).collect()}
    assert grid == {(1, 1): (1, 4.0), (2, 2): (2, 3.5), (2, 1): (1, 0.0)}
    found = reports.rating_insights(rows).collect()
    assert sorted((r.category_2, r.band, r.row_count, r.mean_sold) for r in found) == [("A", "2-3", 1, 10.0), ("A", "4-5", 2, 5.0)]
    assert all(abs(r.corr_rating_sold + 0.188982) < 1e-6 for r in found)


def test_find_and_fill_missing_values(spark):
    whole = dict(publisher="P", supplier="S", category_2="A", category_3="B", dimensions="1x2", publish_year=2020, page_count=9, weight=1, rating=4,
                 sold_count="5", sold_count_numeric=5)
    rows = staging(spark, [whole | dict(url="ok"), whole | dict(url="gaps", publisher=" \t", rating=0, sold_count=""), whole | dict(url="null", category_2=None)])
    assert {r.url: r.missing_fields for r in clean.find_incomplete(rows).collect()} == {"gaps": ["publisher", "rating"], "null": ["category_2"]}
    pools = spark.createDataFrame([(c, i, f"{c} {i}") for c in clean.CATEGORICAL_FILLS for i in (1, 2, 3)], IMPUTE_POOLS_SCHEMA)
    filled = {r.url: r for r in clean.impute_categorical(rows, pools, seed=7).collect()}
    assert filled["ok"].imputed_fields == [] and filled["ok"].publisher == "P" and filled["gaps"].imputed_fields == ["publisher"]
    assert filled["gaps"].publisher in {"publisher 1", "publisher 2", "publisher 3"} and filled["null"].category_2.startswith("category_2 ")
    sold = {r.url: r for r in clean.impute_sold(rows, seed=7).collect()}
    assert (sold["ok"].sold_count, sold["ok"].imputed) == ("5", False)
    assert 50 <= sold["gaps"].sold_count_numeric <= 2000 and sold["gaps"].sold_count == f"Đã bán {sold['gaps'].sold_count_numeric}"


def test_times_have_a_space_between_date_and_hour(spark):
    texts = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-01-02T03:04:05",), (" ",)], "t string")
    assert [r[0] for r in texts.select(clean.parse_timestamp(F.col("t"))).collect()] == [dt.datetime(2024, 1, 2, 3, 4, 5), None, None]


def test_calendar(spark):
    holidays = spark.createDataFrame([(dt.date(2025, 1, 1), "Tết Dương lịch")], "holiday_date date, holiday_name string")
    days = {str(r.full_date): r for r in design.calendar_dimension(spark, "2024-12-28", "2025-01-01", holidays).collect()}
    assert len(days) == 5 and (days["2024-12-28"].is_weekend, days["2024-12-30"].is_workday) == (True, True)
    new_year = days["2025-01-01"]
    assert (new_year.date_key, new_year.day_name_vi, new_year.iso_week, new_year.quarter_name, new_year.is_workday, str(new_year.week_start)) == (
        20250101, "Thứ Tư", 1, "Q1", False, "2024-12-30")


def test_natural_keys_and_rollups(spark):
    rows = staging(spark, [dict(url="https://x/Sách-Đỏ.html?a=1", title="T1", author=" Đỗ An ", category_1="Văn Học", category_2="", category_3="Thơ!",
                                sold_count_numeric=3, rating=4), dict(url="y", title="T1", author="Đỗ An", sold_count_numeric=2, rating=5)])
    keys = {(r.kind, r.source_value): r.natural_key for r in design.natural_keys(rows).collect()}
    assert keys == {("product", "https://x/Sách-Đỏ.html?a=1"): "sach-do", ("product", "y"): "y", ("author", "Đỗ An"): "do-an",
                    ("category", "Văn Học > Thơ!"): "van-hoc/tho"}
    assert [tuple(r) for r in design.dimension_rollups(rows).collect()] == [("author", "Đỗ An", 1, 5, 4.5)]


def test_profile_counts_null_keys_as_repeated(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (None, "b"), (2, "c")], "k int, v string")
    got = quality.quality_profile(rows, "t", "k", "2026-01-01 00:00:00").first()
    assert (got.table_name, got.total_records, got.null_count, got.duplicate_count) == ("t", 4, 2, 2)


def test_constraints_find_what_breaks_them(spark, tmp_path):
    staging(spark, [dict(url="a", title="T", author="An", discount_percent=120, rating=4), dict(url="b", title="U", author="Bo", rating=5)]
            ).write.parquet(f"{tmp_path}/s")
    star = warehouse.build_warehouse(spark, f"{tmp_path}/s", f"{tmp_path}/wh")
    found = lambda dims: {r.constraint_name: r.violations for r in quality.check_constraints(star.fact, dims).where("violations > 0").collect()}
    assert found(star.dims()) == {"ck_discount_percent": 1}
    assert found(star.dims() | {"dim_author": star.dim_author.where("author_name = 'An'")}) == {"ck_discount_percent": 1, "fk_author_id": 1}
    assert found(star.dims() | {"dim_author": star.dim_author.union(star.dim_author)}) == {
        "ck_discount_percent": 1, "pk_dim_author": 4, "uq_dim_author": 4}
