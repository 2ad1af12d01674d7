"""Field normalisation and record cleaning jobs over a data folder.

Normalisers read ``scraped_fields``; conforming and coercion read the
``landing_records`` stream table as a batch; sentinel handling, completeness
checks and the opt-in repairs read ``staging_books``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomeflow.operators import clean, extract
from tomeflow.session import tune
from tomeflow.sources.staging import read_staging
from tomeflow.sources.tables import read_table, table_path

DEFAULT_SEED = 42
DEFAULT_RUN_TS = "2026-01-01 00:00:00"
SENTINEL_COLUMNS = ["author", "publisher", "supplier", "category_2", "category_3", "dimensions",
                    "url_img", "sold_count", "rating", "publish_year", "page_count", "weight"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(tune(spark), data_dir, "scraped_fields")


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(tune(spark), data_dir, "landing_records")


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(tune(spark), table_path(data_dir, "staging_books"))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.normalize_prices(_raw(spark, data_dir))


def resolve_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.resolve_prices(_raw(spark, data_dir))


def normalize_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.normalize_discounts(_raw(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.normalize_ratings(_raw(spark, data_dir))


def normalize_sold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.normalize_sold_counts(_raw(spark, data_dir))


def normalize_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.normalize_specs(_raw(spark, data_dir))


def breadcrumb_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.breadcrumb_categories(_raw(spark, data_dir))


def resolve_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.resolve_parties(_raw(spark, data_dir))


def resolve_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.resolve_images(_raw(spark, data_dir))


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.apply_defaults(_landing(spark, data_dir))


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.coerce_fields(_landing(spark, data_dir), DEFAULT_RUN_TS)


def replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.replace_sentinels(_staging(spark, data_dir), SENTINEL_COLUMNS)


def find_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.find_incomplete(_staging(spark, data_dir))


def impute_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    pools = read_table(spark, data_dir, "impute_pools")
    return clean.impute_categorical(_staging(spark, data_dir), pools, DEFAULT_SEED)


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_numeric(_staging(spark, data_dir), DEFAULT_SEED)


def impute_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_sold(_staging(spark, data_dir), DEFAULT_SEED)
