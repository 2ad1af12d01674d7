"""Reports over the monthly sales mart: summaries, rankings, distributions and
BI measures.  Every function takes the mart as a DataFrame and returns a small
DataFrame; nothing is collected.

Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a
per-partition top-k followed by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeflow.functions.ranking import positions

UNKNOWN_CATEGORY = "Không phân loại"   # label for a mart row without category
UNKNOWN_AUTHOR = "Không xác định"      # label for a mart row without author


def mean_of(c: str) -> Column:
    """Plain mean of a double column, NULLs ignored."""
    return F.avg(F.col(c).cast("double"))


def money_sum(c: str) -> Column:
    return F.sum(c).cast("decimal(38,2)")


def units_sum(c: str) -> Column:
    return F.sum(c).cast("bigint")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double"))), F.lit(0.0))


# ---------------------------------------------------------------- extracts

def sales_extract(mart: DataFrame) -> DataFrame:
    """Mart rows without ids, with readable labels, revenue in billions and price per book."""
    return mart.select(
        "collect_year", "collect_month",
        F.coalesce("category_2", F.lit(UNKNOWN_CATEGORY)).alias("category"),
        "title",
        F.coalesce("author_name", F.lit(UNKNOWN_AUTHOR)).alias("author_name"),
        "total_sold", "total_revenue", "avg_rating", "record_count",
        (F.col("total_revenue").cast("double") / F.lit(1e9)).alias("revenue_billions"),
        ratio(F.col("total_revenue"), F.col("total_sold")).alias("price_per_book"))


def author_summary(mart: DataFrame) -> DataFrame:
    rows = mart.where(F.col("author_name").isNotNull() & (F.col("author_name") != ""))
    return rows.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("book_count"),
        units_sum("total_sold").alias("total_books_sold"),
        money_sum("total_revenue").alias("total_revenue_author"),
        mean_of("avg_rating").alias("avg_author_rating"))


def category_summary(mart: DataFrame) -> DataFrame:
    rows = mart.where(F.col("category_2").isNotNull())
    return rows.groupBy(F.col("category_2").alias("category")).agg(
        F.count(F.lit(1)).alias("book_count"),
        units_sum("total_sold").alias("total_sold"),
        money_sum("total_revenue").alias("total_revenue"),
        mean_of("avg_rating").alias("avg_rating"),
        mean_of("total_sold").alias("avg_sold_per_book"))


def monthly_timeseries(mart: DataFrame) -> DataFrame:
    return (mart.groupBy("collect_year", "collect_month").agg(
        units_sum("total_sold").alias("monthly_sold"),
        money_sum("total_revenue").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("book_count"),
        mean_of("avg_rating").alias("monthly_avg_rating"))
        .orderBy("collect_year", "collect_month"))


def yearly_sales(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("collect_year").isNotNull()).groupBy("collect_year").agg(
        units_sum("total_sold").alias("total_sold"),
        money_sum("total_revenue").alias("total_revenue"),
        F.count("title").alias("title_count")))


def month_of_year_sales(mart: DataFrame) -> DataFrame:
    return (mart.where(F.col("collect_month").isNotNull()).groupBy("collect_month").agg(
        units_sum("total_sold").alias("total_sold"),
        money_sum("total_revenue").alias("total_revenue")))


def dashboard_kpis(mart: DataFrame) -> DataFrame:
    return mart.agg(
        F.count(F.lit(1)).alias("total_rows"),
        units_sum("total_sold").alias("total_sold"),
        money_sum("total_revenue").alias("total_revenue"),
        F.count_distinct("author_name").alias("total_authors"),
        F.count_distinct("category_2").alias("total_categories"))


# ---------------------------------------------------------------- distributions

def _bounds(values: DataFrame, c: str) -> DataFrame:
    """One-row lo/hi of a column, widened by 0.5 each way when they are equal."""
    b = values.agg(F.min(F.col(c).cast("double")).alias("lo"), F.max(F.col(c).cast("double")).alias("hi"))
    same = F.col("lo") == F.col("hi")
    return b.select(F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                    F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    w = (hi - lo) / F.lit(bins)
    return F.least(F.floor((x.cast("double") - lo) / w) + 1, F.lit(bins)).cast("int")


def rating_histogram(mart: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width bins of positive mean ratings, empty bins included.

    The bounds are one row, joined to every value by a broadcast of that row.
    """
    values = mart.where(F.col("avg_rating") > 0).select("avg_rating")
    bounds = _bounds(values, "avg_rating")
    stats = values.agg(F.avg("avg_rating").alias("mean_rating"), F.count(F.lit(1)).alias("n"))
    binned = values.crossJoin(F.broadcast(bounds)).select(
        _bin(F.col("avg_rating"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"))
    frame = (values.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
             .crossJoin(F.broadcast(bounds.crossJoin(stats).where(F.col("n") > 0))))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (frame.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_start"),
        (F.col("lo") + F.col("bin") * w).alias("bin_end"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "mean_rating").orderBy("bin"))


def sales_revenue_grid(mart: DataFrame, bins: int = 10) -> DataFrame:
    """Count and mean rating of mart rows per cell of a sold x revenue grid."""
    sold_b = _bounds(mart, "total_sold").select(F.col("lo").alias("slo"), F.col("hi").alias("shi"))
    rev_b = _bounds(mart, "total_revenue").select(F.col("lo").alias("rlo"), F.col("hi").alias("rhi"))
    cells = mart.crossJoin(F.broadcast(sold_b.crossJoin(rev_b))).select(
        _bin(F.col("total_sold"), F.col("slo"), F.col("shi"), bins).alias("sold_bin"),
        _bin(F.col("total_revenue"), F.col("rlo"), F.col("rhi"), bins).alias("revenue_bin"),
        "avg_rating")
    return cells.groupBy("sold_bin", "revenue_bin").agg(
        F.count(F.lit(1)).alias("row_count"), mean_of("avg_rating").alias("mean_rating"))


# ---------------------------------------------------------------- rankings

def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_books(mart: DataFrame, n: int = 50) -> DataFrame:
    order = [F.col("total_sold").desc_nulls_last()] + _asc(
        "title", "author_name", "category_2", "collect_year", "collect_month", "total_revenue")
    return mart.orderBy(*order).limit(n).select(
        "title", "author_name", F.col("category_2").alias("category"), "total_sold",
        "total_revenue", "avg_rating", "record_count")


def top_bestsellers(mart: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_sold").desc_nulls_last()] + _asc("title", "author_name", "collect_year", "collect_month")
    return mart.orderBy(*order).limit(n).select("title", "total_sold", "author_name", "collect_year")


def top_revenue_books(mart: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last()] + _asc(
        "title", "author_name", "total_sold", "collect_year", "collect_month")
    return mart.orderBy(*order).limit(n).select("title", "total_revenue", "author_name", "total_sold")


def category_distribution(mart: DataFrame, n: int = 15) -> DataFrame:
    counts = mart.where(F.col("category_2").isNotNull()).groupBy("category_2").agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.orderBy(F.col("row_count").desc(), F.col("category_2").asc()).limit(n)


def top_authors(mart: DataFrame, n: int = 10) -> DataFrame:
    groups = mart.where(F.col("author_name").isNotNull()).groupBy("author_name").agg(
        units_sum("total_sold").alias("total_sold"),
        money_sum("total_revenue").alias("total_revenue"),
        F.count("title").alias("title_count"))
    return groups.orderBy(F.col("total_sold").desc_nulls_last(), F.col("author_name").asc()).limit(n)


# ---------------------------------------------------------------- BI measures

def revenue_growth(mart: DataFrame) -> DataFrame:
    """Growth against the previous calendar month, found by a join on the
    month index so a missing month is never skipped over."""
    months = monthly_timeseries(mart).select(
        "collect_year", "collect_month", "monthly_revenue",
        (F.col("collect_year") * 12 + F.col("collect_month") - 1).alias("idx"))
    prev = months.select((F.col("idx") + 1).alias("idx"), F.col("monthly_revenue").alias("prev_revenue"))
    joined = months.join(prev, "idx", "left")
    growth = F.when(F.col("prev_revenue").isNull() | (F.col("prev_revenue") == 0), F.lit(0.0)).otherwise(
        (F.col("monthly_revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return joined.select("collect_year", "collect_month", "monthly_revenue", "prev_revenue",
                         growth.alias("growth")).orderBy("collect_year", "collect_month")


def bi_measures(mart: DataFrame) -> DataFrame:
    top = F.min(F.struct((-F.col("total_sold")).alias("neg_sold"),
                         F.col("title").isNull().alias("tn"), F.col("title").alias("t")))
    agg = mart.agg(
        money_sum("total_revenue").alias("total_revenue"),
        units_sum("total_sold").alias("total_sold"),
        mean_of("avg_rating").alias("avg_rating"),
        F.count_distinct("author_name").alias("distinct_authors"),
        top.alias("top"))
    return agg.select("total_revenue", "total_sold", "avg_rating", "distinct_authors",
                      ratio(F.col("total_revenue"), F.col("total_sold")).alias("weighted_avg_price"),
                      F.col("top.t").alias("top_title"))


def category_period_matrix(mart: DataFrame, years: list[int] = (2024, 2025)) -> DataFrame:
    """Revenue of each category_2 per listed year, one column per year."""
    years = list(years)
    cats = mart.where(F.col("category_2").isNotNull())
    cells = [F.sum(F.when(F.col("collect_year") == y, F.col("total_revenue"))).cast("decimal(38,2)")
             .alias(f"revenue_{y}") for y in years]
    return cats.groupBy("category_2").agg(*cells)


# Price-per-book segments: name and lower bound (inclusive), ascending.
PRICE_SEGMENTS = [("under_50k", 0), ("50k_100k", 50000), ("100k_200k", 100000),
                  ("200k_500k", 200000), ("500k_plus", 500000)]


def price_segment(price: Column) -> Column:
    expr = F.lit(PRICE_SEGMENTS[0][0])
    for name, lower in PRICE_SEGMENTS[1:]:
        expr = F.when(price >= lower, F.lit(name)).otherwise(expr)
    return expr


def price_segments(extract: DataFrame) -> DataFrame:
    rows = extract.withColumn("segment", price_segment(F.col("price_per_book")))
    return rows.groupBy("collect_year", "collect_month", "category", "segment").agg(
        F.count(F.lit(1)).alias("row_count"),
        units_sum("total_sold").alias("total_sold"),
        money_sum("total_revenue").alias("total_revenue"))


def revenue_share(mart: DataFrame) -> DataFrame:
    """Revenue and share of the total per category_2 and per author_name.

    The grand total is a one-row aggregate broadcast to the grouped rows; ranks
    come from a distributed sort, as there may be many authors.
    """
    total = mart.agg(F.sum("total_revenue").alias("grand"))
    parts = []
    for dim, col in (("category", "category_2"), ("author", "author_name")):
        g = mart.groupBy(F.col(col).alias("value")).agg(money_sum("total_revenue").alias("revenue"))
        parts.append(g.withColumn("dimension", F.lit(dim)))
    groups = parts[0].unionByName(parts[1])
    share = F.when(F.col("grand") != 0, F.col("revenue").cast("double") / F.col("grand").cast("double"))
    order = [F.col("revenue").desc_nulls_last(), F.col("value").asc_nulls_last()]
    ranked = positions(groups.crossJoin(F.broadcast(total)), order, "rank", group="dimension")
    return ranked.select("dimension", "value", "revenue", share.alias("share"), F.col("rank").cast("int"))


def pearson(x: str, y: str) -> Column:
    """Pearson correlation, NULL when either side is constant or under two rows."""
    sx, sy = F.stddev_samp(F.col(x).cast("double")), F.stddev_samp(F.col(y).cast("double"))
    cov = F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double"))
    return F.when((sx > 0) & (sy > 0), cov / (sx * sy))


def rating_insights(mart: DataFrame) -> DataFrame:
    rated = mart.where(F.col("avg_rating") > 0)
    band_no = F.least(F.floor("avg_rating"), F.lit(4)).cast("int")
    band = F.concat(band_no.cast("string"), F.lit("-"), (band_no + 1).cast("string"))
    corr = rated.agg(pearson("avg_rating", "total_sold").alias("corr_rating_sold"))
    groups = rated.groupBy("category_2", band.alias("band")).agg(
        F.count(F.lit(1)).alias("row_count"), mean_of("total_sold").alias("mean_sold"))
    return groups.crossJoin(F.broadcast(corr))


def slice_mart(extract: DataFrame, category: str | None = None, year: int | None = None,
               month: int | None = None, author: str | None = None,
               min_price: float | None = None, max_price: float | None = None) -> DataFrame:
    """Optional filters over the sales extract; an absent parameter adds none."""
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.col("category") == category)
    if year is not None:
        cond = cond & (F.col("collect_year") == year)
    if month is not None:
        cond = cond & (F.col("collect_month") == month)
    if author is not None:
        cond = cond & (F.col("author_name") == author)
    if min_price is not None:
        cond = cond & (F.col("price_per_book") >= min_price)
    if max_price is not None:
        cond = cond & (F.col("price_per_book") <= max_price)
    return extract.where(cond)
