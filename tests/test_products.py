"""Product jobs against independent SQL, and rows written by hand for their rules."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.rows import staging
from tomeflow.operators import products
from tomeflow.plans import design_jobs, designed
from tomeflow.plans import product_sql as S

CASES = {"consolidate_products": S.CONSOLIDATE_PRODUCTS_SQL, "monthly_net_sales": S.MONTHLY_NET_SALES_SQL,
         "price_change_events": S.PRICE_CHANGE_EVENTS_SQL, "net_sales_mart": S.NET_SALES_MART_SQL,
         "load_versioned_fact": S.VERSIONED_FACT_SQL, "promotion_uplift": S.PROMOTION_UPLIFT_SQL}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, small_dir, odd_dir, name):
    for data_dir in (small_dir, odd_dir):
        assert assert_same(getattr(design_jobs, name)(spark, data_dir), data_dir, CASES[name]) > 0


def test_latest_value_that_is_given(spark):
    rows = staging(spark, [
        dict(url="s/a.html?x=1", time_collect="2024-01-01 00:00:00", title="Old", author="An", page_count=10, category_1="A", category_2="B", category_3="C"),
        dict(url="s/a.html", time_collect="2024-02-01 00:00:00", title="New", author=" \t", page_count=0, category_1="Z", category_2="", category_3="C"),
        dict(url="s/a.html", time_collect=None, title="Undated", publisher="P")])
    row = products.consolidate_products(rows).first()
    assert (row.product_key, row.title, row.author, row.page_count, row.publisher, row.supplier) == ("a", "New", "An", 10, "P", None)
    assert (row.category_1, row.category_2, row.category_3, str(row.last_collected)) == ("A", "B", "C", "2024-02-01 00:00:00")


def test_units_are_the_rise_of_the_counter(spark):
    seen = [("2024-01-05", 10), ("2024-01-20", 15), ("2024-02-01", 12), ("2024-04-01", 40), ("2024-04-01", 40), ("2024-05-01", 0)]
    rows = staging(spark, [dict(url="a", time_collect=f"{day} 00:00:00", sold_count_numeric=n) for day, n in seen])
    got = products.monthly_net_sales(rows).orderBy("collect_month").collect()
    assert [tuple(r)[2:] for r in got] == [(1, 15, 5), (2, 15, 0), (4, 40, 25)]


def test_a_price_learnt_for_the_first_time_is_no_change(spark):
    seen = [("2024-01-01", 0, 50), ("2024-01-02", 80, 50), ("2024-01-03", 0, 60), ("2024-01-04", 90, 60), ("2024-01-04", 70, 60)]
    rows = staging(spark, [dict(url="a", time_collect=f"{day} 00:00:00", original_price=o, discount_price=d) for day, o, d in seen])
    got = products.price_change_events(rows).orderBy("change_date").collect()
    assert [(r.change_date.day, *(None if x is None else int(x) for x in tuple(r)[2:])) for r in got] == [(3, 80, 80, 50, 60), (4, 80, 90, 60, 60)]


def test_late_rows_renumber_versions_of_loaded_batches(spark, tmp_path):
    seen = [(1, "2024-01-01", "a", 10), (2, "2024-01-05", "a", 30), (2, "2024-01-05", "b", 30), (3, "2024-01-03", "a", 20)]
    rows = staging(spark, [dict(load_batch=b, url=u, time_collect=f"{day} 00:00:00", page_count=n) for b, day, u, n in seen])
    designed.load_versioned_fact(spark, rows.where("load_batch < 3"), f"{tmp_path}/w")
    loaded = designed.load_versioned_fact(spark, rows, f"{tmp_path}/w", batches=[3])
    want = designed.load_versioned_fact(spark, rows, f"{tmp_path}/whole")
    assert sorted(loaded.collect()) == sorted(want.collect())
    assert {(r.date_key, r.version_number) for r in want.where("product_key = 'a'").collect()} == {(20240101, 1), (20240103, 2), (20240105, 3)}
    again = designed.load_versioned_fact(spark, rows, f"{tmp_path}/w", batches=[3])
    assert again.count() == rows.where(F.col("time_collect").isNotNull()).count()


def test_uplift_compares_daily_sales_on_sale_and_at_list_price(spark):
    seen = [("01 00", 10, 100), ("01 12", 12, 80), ("03 12", 8, 100), ("04 12", 20, 80), ("04 12", 20, 100), ("05 12", 24, 0), ("06 12", 26, 100)]
    rows = staging(spark, [dict(url="a", time_collect=f"2024-01-{t}:00:00", sold_count_numeric=n, original_price=100, discount_price=d) for t, n, d in seen]
                   + [dict(url="b", time_collect="2024-01-01 00:00:00", sold_count_numeric=1, original_price=1, discount_price=1)])
    # At list price from 1 to 1.5 (2 sold) and from 3.5 to 4.5 (8 above the top of 12); on sale from 1.5 to 3.5 (none) and from 4.5 to 6.5 (6).
    assert [tuple(r) for r in products.promotion_uplift(rows).collect()] == [("a", 4.0, 6, 1.5, 10, (6 / 4) / (10 / 1.5))]
