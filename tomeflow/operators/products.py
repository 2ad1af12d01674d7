"""What the observations of a product page say over time: its latest facts, real sales and price changes.

A product's key is the last segment of its page's url.  Each job first reduces the
observations to one row per product, or per product and period, in a partial
aggregate, so windows only sort as many rows per product as there are periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tomeflow.functions.text import is_blank, url_slug_segment
from tomeflow.operators import clean
from tomeflow.operators import warehouse as wh
from tomeflow.operators.marts import exact_mean

CURRENT_COLUMNS = ["title", "author", "publisher", "supplier", "category_1", "category_2", "category_3", "original_price",
                   "discount_price", "rating", "sold_count_numeric", "publish_year", "language", "page_count", "weight",
                   "dimensions", "url_img"]
LEVELS = ["category_1", "category_2", "category_3"]


def with_product_key(staging: DataFrame) -> DataFrame:
    return staging.withColumn("product_key", url_slug_segment("url"))


def consolidate_products(staging: DataFrame) -> DataFrame:
    """One current record per product: the latest value of each column that is not missing.

    Missing are NULL, 0 and blank text.  Ties go to the later batch, then to the larger value.
    The three category levels come from one row in which all are given.
    """
    def latest(given: Column, *columns: str) -> Column:
        return F.max(F.when(given, F.struct("time_collect", "load_batch", *columns)))

    found = [latest(~clean.missing_value(c), c).alias(c) for c in CURRENT_COLUMNS if c not in LEVELS]
    path = latest(~is_blank(LEVELS[0]) & ~is_blank(LEVELS[1]) & ~is_blank(LEVELS[2]), *LEVELS).alias("path")
    merged = with_product_key(staging).groupBy("product_key").agg(*found, path, F.max("time_collect").alias("last_collected"))
    return merged.select("product_key", *(F.col(f"{'path' if c in LEVELS else c}.{c}").alias(c) for c in CURRENT_COLUMNS), "last_collected")


def counted_months(staging: DataFrame) -> DataFrame:
    """Per product and month with a counter: its highest, the earliest one, and what the mart needs of the rows."""
    rows = with_product_key(staging.where(F.col("time_collect").isNotNull() & (F.col("sold_count_numeric") > 0)))
    earliest = F.min(F.struct("time_collect", -F.col("sold_count_numeric")))
    return (rows.groupBy("product_key", F.year("time_collect").alias("collect_year"), F.month("time_collect").alias("collect_month"))
            .agg(F.max("sold_count_numeric").alias("top"), (-earliest["col2"]).alias("opening"),
                 exact_mean("rating").alias("avg_rating"), F.count(F.lit(1)).alias("record_count")))


def with_units(months: DataFrame) -> DataFrame:
    """Add ``closing_count``, the highest counter so far, and ``units_sold``, its rise since the month before.

    What was sold before a product's first observation belongs to no month.
    """
    order = Window.partitionBy("product_key").orderBy("collect_year", "collect_month")
    closed = months.withColumn("closing_count", F.max("top").over(order))
    before = F.coalesce(F.lag("closing_count").over(order), F.col("opening"))
    return closed.withColumn("units_sold", F.col("closing_count") - before)


def monthly_net_sales(staging: DataFrame) -> DataFrame:
    """Units really sold per product and month, from the rise of the page's running counter."""
    return with_units(counted_months(staging)).select("product_key", "collect_year", "collect_month", "closing_count", "units_sold")


PRICES = ["original_price", "discount_price"]


def daily_prices(staging: DataFrame) -> DataFrame:
    """Per product and observed day: both prices as last known at its end, and before it (``old_``)."""
    dated = with_product_key(staging.where(F.col("time_collect").isNotNull()))
    last = [F.max(F.when(F.col(p) > 0, F.struct("time_collect", p))).alias(p) for p in PRICES]
    days = dated.groupBy("product_key", F.to_date("time_collect").alias("day")).agg(*last)
    order = Window.partitionBy("product_key").orderBy("day")
    carried = days.select("product_key", "day", *(F.last(f"{p}.{p}", ignorenulls=True).over(order).alias(p) for p in PRICES))
    return carried.select("*", *(F.lag(p).over(order).alias(f"old_{p}") for p in PRICES))


def price_change_events(staging: DataFrame) -> DataFrame:
    """Days on which a product's list or discounted price changed, with the prices before and after.

    A price that becomes known for the first time is no change.
    """
    changed = [F.coalesce(F.col(p) != F.col(f"old_{p}"), F.lit(False)) for p in PRICES]
    return daily_prices(staging).where(changed[0] | changed[1]).select(
        "product_key", F.col("day").alias("change_date"),
        *(F.col(f"{was}{p}").alias(f"{name}_{p}") for p in PRICES for was, name in (("old_", "old"), ("", "new"))))


def net_sales_mart(staging: DataFrame) -> DataFrame:
    """Monthly mart on the units really sold, at the price known at the month's end.

    Title, author and category are the product's current ones, so they are the same in all its months.
    """
    sales = with_units(counted_months(staging))
    month_of = lambda day: F.year(day) * 12 + F.month(day)
    # A month with a counter has an observed day, and prices are carried on to every such day.
    prices = daily_prices(staging).groupBy("product_key", month_of("day").alias("month")).agg(F.max_by("discount_price", "day").alias("price"))
    priced = (sales.withColumn("month", F.col("collect_year") * 12 + F.col("collect_month")).join(prices, ["product_key", "month"], "left")
              .withColumn("price", F.coalesce("price", F.lit(0))))
    current = consolidate_products(staging).select("product_key", "title", wh.party_name("author").alias("author_name"), "category_2")
    return priced.join(current, "product_key").select(
        "collect_year", "collect_month", "category_2", "product_key", "title", "author_name", F.col("units_sold").cast("long").alias("total_sold"),
        (F.col("units_sold") * F.col("price")).cast("decimal(38,2)").alias("total_revenue"), "avg_rating", "record_count")


def promotion_uplift(staging: DataFrame) -> DataFrame:
    """Per product: days and units really sold on sale and at list price, and the ratio of their daily sales.

    Between two observations the earlier one says whether the product is on sale.  A counter
    that falls is ignored until it rises above its highest value.  Days are reduced to their highest and first counter
    before products are looked at over time, so a product with very many observations is worked on day by day.
    """
    rows = staging.where(F.col("time_collect").isNotNull() & (F.col("sold_count_numeric") > 0)
                         & (F.col("original_price") > 0) & (F.col("discount_price") > 0))
    seen = with_product_key(rows).groupBy("product_key", F.to_date("time_collect").alias("day"), "time_collect").agg(
        F.max("sold_count_numeric").alias("sold"), F.max(F.col("discount_price") < F.col("original_price")).alias("on_sale"))
    order = Window.partitionBy("product_key").orderBy("day")
    days = (seen.groupBy("product_key", "day").agg(F.max("sold").alias("top"), F.min(F.struct("time_collect", "sold")).alias("first"))
            .select("product_key", "day", F.max("top").over(order).alias("closing"), F.lead("first").over(order).alias("next"))
            .withColumn("before", F.lag("closing").over(order)))
    within = Window.partitionBy("product_key", "day").orderBy("time_collect")
    counted = (seen.join(days, ["product_key", "day"])
               .withColumn("counter", F.greatest("before", F.max("sold").over(within)))
               .withColumn("until", F.coalesce(F.lead("time_collect").over(within), "next.time_collect"))
               .withColumn("reached", F.coalesce(F.lead("counter").over(within), F.greatest("closing", "next.sold"))))
    spans = counted.select("product_key", "on_sale", F.expr("timestampdiff(MICROSECOND, time_collect, until)").alias("time"),
                           (F.col("reached") - F.col("counter")).cast("long").alias("units"))
    total = lambda column, sale: F.coalesce(F.sum(F.when(F.col("on_sale") == sale, F.col(column))), F.lit(0))
    sums = spans.where("time is not null").groupBy("product_key").agg(*(
        (total("time", sale) / 86_400_000_000).alias(f"{name}_days") if column == "time" else total("units", sale).alias(f"{name}_units")
        for name, sale in (("sale", True), ("list", False)) for column in ("time", "units")))
    a_day = lambda name: F.try_divide(F.col(f"{name}_units").cast("double"), F.col(f"{name}_days"))
    return sums.withColumn("uplift", F.try_divide(a_day("sale"), a_day("list")))
