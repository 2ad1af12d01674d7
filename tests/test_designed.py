"""The designed warehouse: rows written by hand for its keys, and SQL for what its fact shares with the versioned one."""

import pytest

from tests.compare import assert_same
from tests.rows import staging
from tomeflow.plans import design_jobs, designed
from tomeflow.plans.product_sql import VERSIONED_FACT_SQL
from tomeflow.schemas import CRAWL_ATTEMPTS_SCHEMA, HOLIDAYS_SCHEMA, QUALITY_RULES_SCHEMA

SHARED = "date_key, product_key, version_number, quantity_sold, revenue, url_path, crawl_timestamp, elt_batch_id"


def build(spark, rows, folder):
    others = [spark.createDataFrame([], s) for s in (HOLIDAYS_SCHEMA, CRAWL_ATTEMPTS_SCHEMA, QUALITY_RULES_SCHEMA)]
    return designed.build_designed_warehouse(spark, staging(spark, rows), *others, str(folder))


def test_one_dimension_row_for_all_spellings(spark, tmp_path):
    rows = [dict(url="a", time_collect="2024-01-01 00:00:00", author="Nguyễn Ánh", category_1="Sách", category_2="Văn học", sold_count_numeric=3),
            dict(url="a", time_collect="2024-01-03 00:00:00", author=" NGUYEN  ANH.", category_1="SÁCH", category_2="Văn Học", category_3=" ", sold_count_numeric=4),
            dict(url="b", time_collect="2024-01-03 00:00:00", author="村上", category_1="Sách", category_3="X"),
            dict(url="c", time_collect="2024-01-02 00:00:00", author="\t", category_2="Y"), dict(url="d", author="Undated")]
    got = build(spark, rows, tmp_path / "w")
    fact = {(r.url_path, r.author_id, r.publisher_id, r.category_id) for r in got["fact_sales"].collect()}
    assert fact == {("a", "nguyen-anh", "khong-xac-dinh", "sach/van-hoc"), ("b", "村上", "khong-xac-dinh", "sach"),
                    ("c", "khong-xac-dinh", "khong-xac-dinh", "khong-phan-loai")}
    assert {(r.author_id, r.total_products, r.total_sold) for r in got["dim_author"].collect()} == {
        ("nguyen-anh", 1, 7), ("村上", 1, 0), ("khong-xac-dinh", 1, 0)}
    assert {(r.category_id, r.depth, r.parent_id, r.total_products) for r in got["dim_category"].collect()} == {
        ("sach", 1, None, 2), ("sach/van-hoc", 2, "sach", 1), ("khong-phan-loai", 1, None, 1)}
    assert got["dim_date"].count() == 3 and len(got) == 9
    before = {name: sorted(map(str, t.collect())) for name, t in got.items()}
    got = build(spark, rows, tmp_path / "w")
    assert {name: sorted(map(str, t.collect())) for name, t in got.items()} == before
    got["dim_author"] = got["dim_author"].where("author_id != '村上'")
    assert designed.unmatched_keys(got) == {"dim_author": 1}


def test_no_rows(spark, tmp_path):
    assert [t.count() for t in build(spark, [], tmp_path / "w").values()] == [0] * 9


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fact_equals_the_versioned_one(spark, request, which):
    data_dir = request.getfixturevalue(which)
    fact = design_jobs.build_designed_warehouse(spark, data_dir).selectExpr(*SHARED.split(", "))
    assert assert_same(fact, data_dir, f"SELECT {SHARED} FROM ({VERSIONED_FACT_SQL})") > 0
