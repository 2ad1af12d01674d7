"""Spark jobs against independent DuckDB SQL on the small and the odd tables."""

import pytest

from tests.compare import assert_same
from tomeflow.plans import design_jobs, report_jobs, warehouse_jobs
from tomeflow.plans import report_sql as S

CASES = [
    ("build_sales_mart", warehouse_jobs.build_sales_mart, S.SALES_MART_SQL, False),
    ("build_top_10_monthly", warehouse_jobs.build_top_10_monthly, S.TOP_10_MONTHLY_SQL, False),
    ("load_dim_author", warehouse_jobs.load_dim_author, S.DIM_AUTHOR_SQL, False),
    ("load_dim_publisher", warehouse_jobs.load_dim_publisher, S.DIM_PUBLISHER_SQL, False),
    ("load_dim_supplier", warehouse_jobs.load_dim_supplier, S.DIM_SUPPLIER_SQL, False),
    ("load_dim_category", warehouse_jobs.load_dim_category, S.DIM_CATEGORY_SQL, False),
    ("load_dim_product", warehouse_jobs.load_dim_product, S.DIM_PRODUCT_SQL, False),
    ("load_dim_date", warehouse_jobs.load_dim_date, S.DIM_DATE_SQL, False),
    ("sales_extract", report_jobs.sales_extract, S.SALES_EXTRACT_SQL, False),
    ("author_summary", report_jobs.author_summary, S.AUTHOR_SUMMARY_SQL, False),
    ("category_summary", report_jobs.category_summary, S.CATEGORY_SUMMARY_SQL, False),
    ("monthly_timeseries", report_jobs.monthly_timeseries, S.MONTHLY_TIMESERIES_SQL, True),
    ("yearly_sales", report_jobs.yearly_sales, S.YEARLY_SALES_SQL, False),
    ("month_of_year_sales", report_jobs.month_of_year_sales, S.MONTH_OF_YEAR_SALES_SQL, False),
    ("dashboard_kpis", report_jobs.dashboard_kpis, S.DASHBOARD_KPIS_SQL, False),
    ("top_books", report_jobs.top_books, S.TOP_BOOKS_SQL,
     ["total_sold", "title", "author_name", "category", "total_revenue"]),
    ("top_bestsellers", report_jobs.top_bestsellers, S.TOP_BESTSELLERS_SQL, True),
    ("top_revenue_books", report_jobs.top_revenue_books, S.TOP_REVENUE_BOOKS_SQL, True),
    ("category_distribution", report_jobs.category_distribution, S.CATEGORY_DISTRIBUTION_SQL, True),
    ("top_authors", report_jobs.top_authors, S.TOP_AUTHORS_SQL, True),
    ("revenue_growth", report_jobs.revenue_growth, S.REVENUE_GROWTH_SQL, True),
    ("bi_measures", report_jobs.bi_measures, S.BI_MEASURES_SQL, False),
    ("category_period_matrix", report_jobs.category_period_matrix, S.CATEGORY_PERIOD_MATRIX_SQL, False),
    ("author_monthly_rank", report_jobs.author_monthly_rank, S.AUTHOR_MONTHLY_RANK_SQL, False),
    ("price_segments", report_jobs.price_segments, S.PRICE_SEGMENTS_SQL, False),
    ("revenue_share", report_jobs.revenue_share, S.REVENUE_SHARE_SQL, False),
    ("slice_mart", report_jobs.slice_mart, S.SLICE_MART_SQL, False),
    ("discount_performance", design_jobs.discount_performance, S.DISCOUNT_PERFORMANCE_SQL, False),
    ("catalog_statistics", report_jobs.catalog_statistics, S.CATALOG_STATISTICS_SQL, False),
    ("category_stats", report_jobs.category_stats, S.CATEGORY_STATS_SQL, True),
    ("publisher_stats", report_jobs.publisher_stats, S.PUBLISHER_STATS_SQL, True),
    ("top_values", report_jobs.top_values, S.TOP_VALUES_SQL, False),
    ("books_newest_first", report_jobs.books_newest_first, S.BOOKS_NEWEST_FIRST_SQL, False),
    ("search_books", report_jobs.search_books, S.SEARCH_BOOKS_SQL, True),
    ("top_authors_by_units", report_jobs.top_authors_by_units, S.TOP_AUTHORS_BY_UNITS_SQL, True),
    ("avg_price_by_category", report_jobs.avg_price_by_category, S.AVG_PRICE_BY_CATEGORY_SQL, False),
    ("enrich_fact", design_jobs.enrich_fact, S.ENRICH_FACT_SQL, False),
    ("crawl_run_metrics", design_jobs.crawl_run_metrics, S.CRAWL_RUN_METRICS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, ordered, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(spark, data_dir), data_dir, sql, ordered)
