"""Design-table, quality and crawl-log jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomeflow.operators import clusters, crawl, design, forecast, marts, products, quality
from tomeflow.plans import designed
from tomeflow.plans import warehouse as plan
from tomeflow.session import fresh_work_dir, store, tune
from tomeflow.sources.staging import read_staging
from tomeflow.sources.tables import read_table, table_path

CALENDAR_START, CALENDAR_END = "2024-01-01", "2025-12-31"
DEFAULT_RUN_TS = "2026-01-01 00:00:00"
BESTSELLER_MIN_SOLD = 1000

# Raw tables profiled by the quality log, with their keys.
PROFILED_TABLES = [("staging_books", "url"), ("book_pages", "page_id"), ("scraped_fields", "fetch_id"),
                   ("landing_records", "record_id"), ("crawl_attempts", "attempt_id")]


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(tune(spark), table_path(data_dir, "staging_books"))


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    holidays = read_table(tune(spark), data_dir, "holidays")
    return design.calendar_dimension(spark, CALENDAR_START, CALENDAR_END, holidays)


def product_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history and store it; return the stored table."""
    history = design.product_scd2(_staging(spark, data_dir))
    path = fresh_work_dir(spark, "product_scd2")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enrich_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.enrich_fact(_staging(spark, data_dir), BESTSELLER_MIN_SOLD)


def natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.natural_keys(_staging(spark, data_dir))


def dimension_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.dimension_rollups(_staging(spark, data_dir))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.category_hierarchy(_staging(spark, data_dir))


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return design.category_product_counts(_staging(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw tables, append the rows to a data-quality log, return them."""
    tune(spark)
    rows = None
    for name, key in PROFILED_TABLES:
        p = quality.quality_profile(read_table(spark, data_dir, name), name, key, DEFAULT_RUN_TS)
        rows = p if rows is None else rows.unionByName(p)
    log = fresh_work_dir(spark, "data_quality_log")
    quality.with_log_id(rows).write.mode("append").parquet(log)
    return spark.read.parquet(log).drop("log_id")


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = read_table(tune(spark), data_dir, "quality_rules")
    return quality.quality_rule_results(_staging(spark, data_dir), rules)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route staged rows into a clean and a quarantine table by the quality rules; return every row's outcome."""
    rules, folder = read_table(tune(spark), data_dir, "quality_rules"), fresh_work_dir(spark, "quality_gate")
    judged = quality.gate(_staging(spark, data_dir), rules, f"{folder}/clean", f"{folder}/quarantine", f"{folder}/work")
    return judged.select("url", "time_collect", "load_batch", "outcome", "failed_rules")


def load_versioned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product history and the fact that refers to it; return the fact."""
    return designed.load_versioned_fact(spark, _staging(spark, data_dir), fresh_work_dir(spark, "designed"))


def build_designed_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine designed tables; return the fact with all its keys."""
    holidays, attempts, rules = (read_table(tune(spark), data_dir, name) for name in ("holidays", "crawl_attempts", "quality_rules"))
    tables = designed.build_designed_warehouse(spark, _staging(spark, data_dir), holidays, attempts, rules, fresh_work_dir(spark, "designed"))
    return tables["fact_sales"].select("date_key", "product_key", "version_number", "author_id", "publisher_id", "supplier_id", "category_id",
                                       "quantity_sold", "revenue", "url_path", "crawl_timestamp", "elt_batch_id")


def consolidate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.consolidate_products(_staging(spark, data_dir))


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.monthly_net_sales(_staging(spark, data_dir))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.price_change_events(_staging(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.promotion_uplift(_staging(spark, data_dir))


def net_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart on the units really sold, store it and return the stored table."""
    return store(products.net_sales_mart(_staging(spark, data_dir)), f"{fresh_work_dir(spark, 'net_sales_mart')}/mart")


def forecast_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category from the stored mart on the units really sold."""
    return forecast.forecast_category_sales(net_sales_mart(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, then count constraint violations in its tables."""
    wh_dir = fresh_work_dir(spark, "warehouse")
    staging = read_staging(spark, table_path(data_dir, "staging_books"), with_row_ref=True)
    plan.load_batches(spark, staging, wh_dir)
    star = plan.read_star(spark, wh_dir)
    return quality.check_constraints(star.fact, star.dims())


def crawl_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crawl run log, store it and return the stored table."""
    runs = crawl.crawl_run_metrics(read_table(tune(spark), data_dir, "crawl_attempts"))
    path = fresh_work_dir(spark, "crawl_run_log")
    runs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def discount_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.discount_performance(_staging(spark, data_dir))


def product_url_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.product_url_clusters(_staging(spark, data_dir))
