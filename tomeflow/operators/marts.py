"""The two monthly marts built on the star schema.

Both aggregate the fact before joining the descriptive dimensions: title and
author name are functions of their ids, so grouping by ids and attaching the
names afterwards gives the same rows while the product and author joins see
one row per product-month instead of one per observation.  The date and
category joins come first because the grouping needs their columns; AQE
turns them into broadcast joins when the runtime size of the dimension side
is under the broadcast threshold and keeps sort-merge joins otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeflow.functions.ranking import positions
from tomeflow.operators import warehouse as wh
from tomeflow.schemas import PRODUCT_KEY, SALES_MART_COLUMNS, TOP10_COLUMNS


def exact_mean(c: str):
    """Mean as an exact decimal sum divided by the count of non-NULL values."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def mart_measures() -> list[Column]:
    revenue = F.coalesce(F.col("discount_price"), F.lit(0)) * F.col("sold_count_numeric")
    return [F.sum("sold_count_numeric").cast("bigint").alias("total_sold"),
            F.sum(revenue).cast("decimal(38,2)").alias("total_revenue"),
            exact_mean("rating").alias("avg_rating"),
            F.count(F.lit(1)).alias("record_count")]


def sales_mart(fact: DataFrame, dim_date: DataFrame, dim_category: DataFrame,
               dim_product: DataFrame, dim_author: DataFrame) -> DataFrame:
    """Units, revenue, mean rating and observation count per month, category_2,
    product and author, over facts with sales that have all four dimensions."""
    facts = fact.where(F.col("sold_count_numeric") > 0).select(
        "date_id", "category_id", "product_id", "author_id",
        "sold_count_numeric", "discount_price", "rating")
    dated = facts.join(dim_date.select("date_id", "collect_year", "collect_month"), "date_id")
    categorised = dated.join(dim_category.select("category_id", "category_2"), "category_id")
    grouped = categorised.groupBy("collect_year", "collect_month", "category_2",
                                  "product_id", "author_id").agg(*mart_measures())
    named = (grouped.join(dim_product.select("product_id", "title"), "product_id")
             .join(dim_author.select("author_id", "author_name"), "author_id"))
    return named.select(*SALES_MART_COLUMNS)


def staged_sales_mart(staging: DataFrame) -> DataFrame:
    """The sales mart straight from observations: their months, names and key
    hashes are all in the row, so one aggregate does without dimensions."""
    sold = F.col("sold_count_numeric")
    rows = staging.where((sold > 0) & F.col("time_collect").isNotNull() & F.col("category_1").isNotNull()).select(
        F.year("time_collect").alias("collect_year"), F.month("time_collect").alias("collect_month"),
        F.coalesce("category_2", F.lit("")).alias("category_2"), wh.product_id().alias("product_id"), "title",
        wh.party_id("author").alias("author_id"), wh.party_name("author").alias("author_name"),
        "sold_count_numeric", "discount_price", "rating")
    keys = SALES_MART_COLUMNS[:7]
    return (rows.where(F.col("product_id").isNotNull() & F.col("author_id").isNotNull()).groupBy(*keys)
            .agg(*mart_measures()).select(*SALES_MART_COLUMNS))


def top_10_monthly(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
                   n: int = 10) -> DataFrame:
    """The n products with most units in each month, authorless and unsold included.

    Ties break on the product key.  The rank filter lets Spark insert a
    partial window-group limit before the shuffle, so each month's partition
    receives at most n rows per map task rather than every product.
    """
    facts = fact.where(F.col("product_id").isNotNull()).select("date_id", "product_id", "sold_count_numeric")
    dated = facts.join(dim_date.select("date_id", "collect_year", "collect_month"), "date_id")
    totals = dated.groupBy("collect_year", "collect_month", "product_id").agg(
        F.sum(F.coalesce(F.col("sold_count_numeric"), F.lit(0))).cast("bigint").alias("total_sold"))
    keyed = totals.join(dim_product.select("product_id", *PRODUCT_KEY), "product_id")
    order = [F.col("total_sold").desc()] + [F.col(c).asc_nulls_last() for c in PRODUCT_KEY]
    w = Window.partitionBy("collect_year", "collect_month").orderBy(*order)
    ranked = keyed.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*TOP10_COLUMNS)


def author_monthly_rank(staging: DataFrame) -> DataFrame:
    """All authors ranked by units within each month, unsold ones too.

    Positions come from a distributed sort of the month totals, so no task
    holds a month's authors.
    """
    rows = staging.select(F.year("time_collect").alias("collect_year"), F.month("time_collect").alias("collect_month"),
                          wh.party_name("author").alias("author_name"), "sold_count_numeric").dropna(
        subset=["collect_year", "author_name"])
    totals = rows.groupBy("collect_year", "collect_month", "author_name").agg(
        F.sum(F.coalesce("sold_count_numeric", F.lit(0))).cast("bigint").alias("total_sold"))
    month = totals.withColumn("month", F.col("collect_year") * 12 + F.col("collect_month"))
    ranked = positions(month, [F.col("total_sold").desc(), F.col("author_name").asc()], "author_rank", "month")
    return ranked.select("collect_year", "collect_month", "author_name", "total_sold", F.col("author_rank").cast("int"))


def discount_performance(staging: DataFrame) -> DataFrame:
    """Effective discount per month: 1 - revenue / revenue at list price."""
    sold = F.col("sold_count_numeric")
    rows = staging.where((sold > 0) & (F.col("discount_price") > 0) & (F.col("original_price") > 0)
                         & F.col("time_collect").isNotNull())
    dated = rows.select(F.year("time_collect").alias("collect_year"), F.month("time_collect").alias("collect_month"),
                        "discount_price", "original_price", "sold_count_numeric")
    g = dated.groupBy("collect_year", "collect_month").agg(
        F.sum(F.col("discount_price") * sold).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.col("original_price") * sold).cast("decimal(38,2)").alias("list_revenue"))
    rate = F.lit(1.0) - F.col("revenue").cast("double") / F.col("list_revenue").cast("double")
    return g.select("collect_year", "collect_month", "revenue", "list_revenue", rate.alias("discount_rate"))
