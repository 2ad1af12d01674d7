"""Jobs over stored pages: product field extraction, listing-link discovery
and the page-to-staging load."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tomeflow.operators import crawl, extract
from tomeflow.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from tomeflow.session import fresh_work_dir, tune
from tomeflow.sources import html_pages
from tomeflow.sources.staging import read_staging
from tomeflow.sources.tables import read_table, table_path

LISTING_MARK = "/danh-muc/"
DEFAULT_LOAD_BATCH = 1000000


def fetched_pages(pages: DataFrame, listing: bool) -> DataFrame:
    """Successful fetches with HTML, listing pages or product pages."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    is_listing = F.col("url").contains(LISTING_MARK)
    return pages.where(ok & (is_listing if listing else ~is_listing))


def product_raw_fields(pages: DataFrame) -> DataFrame:
    return html_pages.extract_product_fields(fetched_pages(pages, listing=False))


def unseen_listing_links(pages: DataFrame, staging: DataFrame) -> DataFrame:
    """Distinct (page_id, link) of listing tiles whose link is not a staged url."""
    links = html_pages.extract_listing_links(fetched_pages(pages, listing=True))
    links = links.where((F.col("url") != "") & ~F.lower("url").contains("flashsale")).distinct()
    known = staging.select("url").distinct()
    return links.join(known, "url", "left_anti").select("page_id", "url")


def pages_to_staging(spark: SparkSession, pages: DataFrame, staging_path: str,
                     load_batch: int) -> tuple[DataFrame, dict]:
    """Extract product pages, normalise them and write them as one staging
    batch (replacing that batch if it was loaded before).

    Returns the new rows (with page_id) and counts of pages skipped for
    having no title or no base price.
    """
    product = fetched_pages(pages, listing=False)
    obs_in, obs_raw = Observation("pages_in"), Observation("pages_titled")
    product = product.observe(obs_in, F.count(F.lit(1)).alias("n"))
    raw = html_pages.extract_product_fields(product).observe(obs_raw, F.count(F.lit(1)).alias("n"))
    records = extract.to_staging_records(raw, "page_id").withColumn("load_batch", F.lit(load_batch).cast("bigint"))
    work = fresh_work_dir(spark, "scraped_batch")
    records.write.mode("overwrite").parquet(work)
    rows = spark.read.parquet(work)
    (rows.select(*STAGING_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(staging_path))
    total, titled = obs_in.get["n"], obs_raw.get["n"]
    kept = rows.count()
    return rows, {"pages": total, "skipped_no_title": total - titled, "skipped_no_price": titled - kept}


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(tune(spark), data_dir, "book_pages")
    return product_raw_fields(pages).drop("fetched_at")


def discover_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(tune(spark), data_dir, "book_pages")
    staging = read_staging(spark, table_path(data_dir, "staging_books"))
    return unseen_listing_links(pages, staging)


def scrape_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every product page as staging batch ``DEFAULT_LOAD_BATCH`` into a
    new staging table; return the rows written."""
    pages = read_table(tune(spark), data_dir, "book_pages")
    staging_path = fresh_work_dir(spark, "staging_books")
    rows, _ = pages_to_staging(spark, pages, staging_path, DEFAULT_LOAD_BATCH)
    return rows.select("page_id", *STAGING_COLUMNS)


def plan_recrawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages that the next crawl should visit, and why."""
    pages, attempts = (read_table(tune(spark), data_dir, name) for name in ("book_pages", "crawl_attempts"))
    staging = read_staging(spark, table_path(data_dir, "staging_books"))
    return crawl.plan_recrawl(unseen_listing_links(pages, staging), attempts, staging, pages)


__all__ = ["extract_product_fields", "discover_listing_links", "scrape_pages_to_staging", "plan_recrawl",
           "pages_to_staging", "STAGING_SCHEMA"]
