"""Report and catalogue jobs over a data folder holding ``staging_books.parquet``.

Mart reports read the sales mart of the whole staging table (computed
lazily, so Catalyst plans staging -> star -> mart -> report as one query);
catalogue reports read the one-row-per-url catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomeflow.operators import catalog, marts, reports
from tomeflow.plans.warehouse_jobs import staged_sales_mart
from tomeflow.session import fresh_work_dir, store, tune
from tomeflow.sources.staging import read_staging
from tomeflow.sources.tables import table_path


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_sales_mart(tune(spark), data_dir)


def _stored_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart written once, for reports that read it several times."""
    return store(_mart(spark, data_dir), fresh_work_dir(spark, "sales_mart"))


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(tune(spark), table_path(data_dir, "staging_books"))


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalogue(_staging(spark, data_dir))


# ---------------------------------------------------------------- mart reports

def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_extract(_mart(spark, data_dir))


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_summary(_mart(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_summary(_mart(spark, data_dir))


def monthly_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_timeseries(_mart(spark, data_dir))


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_sales(_mart(spark, data_dir))


def month_of_year_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_of_year_sales(_mart(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_histogram(_stored_mart(spark, data_dir), bins=20)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_kpis(_mart(spark, data_dir))


def sales_revenue_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_revenue_grid(_stored_mart(spark, data_dir), bins=10)


def top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_books(_mart(spark, data_dir), n=50)


def top_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_bestsellers(_mart(spark, data_dir), n=10)


def top_revenue_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_revenue_books(_mart(spark, data_dir), n=10)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_distribution(_mart(spark, data_dir), n=15)


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_authors(_mart(spark, data_dir), n=10)


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_growth(_mart(spark, data_dir))


def bi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bi_measures(_stored_mart(spark, data_dir))


def category_period_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_period_matrix(_mart(spark, data_dir), years=[2024, 2025])


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_segments(reports.sales_extract(_mart(spark, data_dir)))


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_share(_stored_mart(spark, data_dir))


def rating_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_insights(_stored_mart(spark, data_dir))


def slice_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales extract sliced to one category and year within a price-per-book range."""
    extract = reports.sales_extract(_mart(spark, data_dir))
    return reports.slice_mart(extract, category="VĂN HỌC", year=2025, min_price=50000, max_price=200000)


# ---------------------------------------------------------------- catalogue reports

def search_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue search for 'mùa' priced 50,000-200,000 VND rated at least 4."""
    return catalog.search_books(_catalogue(spark, data_dir), keyword="mùa", min_price=50000,
                                max_price=200000, min_rating=4)


def catalog_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_statistics(_catalogue(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_stats(_catalogue(spark, data_dir))


def publisher_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.publisher_stats(_catalogue(spark, data_dir), n=20)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.top_values(_catalogue(spark, data_dir), n=5)


def books_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.books_newest_first(_catalogue(spark, data_dir))


def top_authors_by_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.top_authors_by_units(_staging(spark, data_dir), n=5)


def avg_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.avg_price_by_category(_staging(spark, data_dir))


def author_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.author_monthly_rank(_staging(spark, data_dir))


def discount_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.discount_sales_correlation(_staging(spark, data_dir))


def approx_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.approx_dashboard_kpis(_staging(spark, data_dir))
