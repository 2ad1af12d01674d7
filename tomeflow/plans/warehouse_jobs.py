"""Warehouse jobs over a data folder holding ``staging_books.parquet``.

Each job loads every staging batch into a new warehouse folder under the
session's checkpoint root and returns the stored table it produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomeflow.operators import marts
from tomeflow.plans import warehouse as plan
from tomeflow.session import fresh_work_dir
from tomeflow.sources.staging import read_staging
from tomeflow.sources.tables import table_path


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, table_path(data_dir, "staging_books"), with_row_ref=True)


def _dimension(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh_dir = fresh_work_dir(spark, "warehouse")
    plan.load_dimension(spark, _staging(spark, data_dir), wh_dir, name)
    return spark.read.schema(plan.DIM_SCHEMAS[name]).parquet(f"{wh_dir}/{name}")


def load_dim_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author dimension: distinct space-trimmed non-blank names."""
    return _dimension(spark, data_dir, "dim_author")


def load_dim_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher dimension: distinct space-trimmed non-blank names."""
    return _dimension(spark, data_dir, "dim_publisher")


def load_dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier dimension: distinct space-trimmed non-blank names."""
    return _dimension(spark, data_dir, "dim_supplier")


def load_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category dimension: distinct three-level paths."""
    return _dimension(spark, data_dir, "dim_category")


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension keyed by six attributes, url of the first observation."""
    return _dimension(spark, data_dir, "dim_product")


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension: distinct timestamps with calendar parts."""
    return _dimension(spark, data_dir, "dim_date")


def warehouse_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every staging batch; return the fact table."""
    wh_dir = fresh_work_dir(spark, "warehouse")
    plan.load_batches(spark, _staging(spark, data_dir), wh_dir)
    return plan.read_fact(spark, wh_dir)


def _with_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh_dir = fresh_work_dir(spark, "warehouse")
    plan.load_batches(spark, _staging(spark, data_dir), wh_dir)
    plan.write_marts(spark, wh_dir, names=(name,))
    return plan.read_mart(spark, wh_dir, name)


def build_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full warehouse build; return the stored monthly sales mart."""
    return _with_mart(spark, data_dir, "sales_mart")


def build_top_10_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full warehouse build; return the stored monthly top-10 table."""
    return _with_mart(spark, data_dir, "top_10_monthly")


def staged_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales mart of the whole staging table, computed lazily without
    writing the warehouse; reports build on it."""
    return marts.staged_sales_mart(read_staging(spark, table_path(data_dir, "staging_books")))

