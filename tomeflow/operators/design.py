"""Designed warehouse tables: calendar, product history, enriched facts,
natural keys, dimension roll-ups and the category tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomeflow.functions.keys import surrogate_key
from tomeflow.functions.text import is_blank, slug, strip_ws, url_slug_segment
from tomeflow.operators import warehouse as wh
from tomeflow.schemas import PRODUCT_KEY

# Weekday names, Monday first.
WEEKDAYS_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAYS_VI = ["Thứ Hai", "Thứ Ba", "Thứ Tư", "Thứ Năm", "Thứ Sáu", "Thứ Bảy", "Chủ Nhật"]
MONTHS_EN = ["January", "February", "March", "April", "May", "June", "July", "August",
             "September", "October", "November", "December"]
OPEN_END = "9999-12-31"


def calendar_dimension(spark: SparkSession, start: str, end: str, holidays: DataFrame) -> DataFrame:
    """One row per day from start to end inclusive, with names, ISO week,
    quarter and weekend/holiday/workday flags.  The holiday table is a fixed
    calendar and is broadcast."""
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                      F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    d = F.col("full_date")
    wd = F.weekday(d)  # 0 = Monday
    hol = holidays.select(F.col("holiday_date").alias("full_date"), "holiday_name").dropDuplicates(["full_date"])
    cal = days.join(F.broadcast(hol), "full_date", "left")
    is_weekend = wd >= 5
    is_holiday = F.col("holiday_name").isNotNull()
    return cal.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d,
        F.element_at(F.array(*[F.lit(x) for x in WEEKDAYS_EN]), wd + 1).alias("day_name_en"),
        F.element_at(F.array(*[F.lit(x) for x in WEEKDAYS_VI]), wd + 1).alias("day_name_vi"),
        F.dayofmonth(d).alias("day_of_month"), F.dayofyear(d).alias("day_of_year"),
        F.date_sub(d, wd).alias("week_start"), F.date_add(F.date_sub(d, wd), 6).alias("week_end"),
        F.weekofyear(d).alias("iso_week"),
        F.month(d).alias("month"),
        F.element_at(F.array(*[F.lit(x) for x in MONTHS_EN]), F.month(d)).alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.quarter(d).alias("quarter"), F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        (F.dayofmonth(d) == 1).alias("is_month_start"), (d == F.last_day(d)).alias("is_month_end"),
        is_weekend.alias("is_weekend"), is_holiday.alias("is_holiday"),
        (~is_weekend & ~is_holiday).alias("is_workday"),
        "holiday_name").orderBy("full_date")


TRACKED = ["title", "page_count", "weight", "dimensions", "publish_year", "original_price"]


def daily_versions(staging: DataFrame) -> DataFrame:
    """Per product page (url slug) and observed day: its tracked attributes and ``version_number``,
    which grows when they change; ``_new`` is 1 on a version's first day.

    The last observation of each key and day is a partial ``max`` over a
    struct, so after that step a key has at most one row per calendar day;
    the per-key window then sorts a number of rows bounded by the days
    covered, however many observations the key has.
    """
    rest = [c for c in staging.columns if c not in ("time_collect", "url", "load_batch", "source_file", "row_index")]
    obs = staging.where(F.col("time_collect").isNotNull()).select(
        url_slug_segment("url").alias("product_key"), F.to_date("time_collect").alias("day"),
        F.struct("time_collect", "url", *rest).alias("o"))
    daily = obs.groupBy("product_key", "day").agg(F.max("o").alias("o")).select(
        "product_key", "day", *[F.col(f"o.{c}").alias(c) for c in TRACKED])
    w = Window.partitionBy("product_key").orderBy("day")
    same = F.lit(True)
    for c in TRACKED:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = daily.withColumn("_new", F.when(F.lag("day").over(w).isNull(), 1)
                              .when(same, 0).otherwise(1))
    return starts.withColumn("version_number", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))


def product_scd2(staging: DataFrame) -> DataFrame:
    """Type 2 history per product page: a version per run of days with unchanged
    tracked attributes, half-open [effective, expiration)."""
    return version_history(daily_versions(staging))


def version_history(versions: DataFrame) -> DataFrame:
    """One row per version of ``daily_versions``."""
    first = versions.where("_new = 1").select("product_key", "version_number", *TRACKED,
                                              F.col("day").alias("effective_date"))
    wv = Window.partitionBy("product_key").orderBy("version_number")
    nxt = F.lead("effective_date").over(wv)
    return first.select(
        "product_key", "version_number", *TRACKED, "effective_date",
        F.coalesce(nxt, F.to_date(F.lit(OPEN_END))).alias("expiration_date"),
        nxt.isNull().alias("is_current"))


def versioned_fact(staging: DataFrame, versions: DataFrame, *more: Column) -> DataFrame:
    """The designed fact: every dated observation with its day and the product version of that day, and ``more`` of its columns.

    ``versions`` (``daily_versions`` of all observations) has exactly one row for the product and day
    of each observation, so a plain equi-join finds the version without trying any other.
    """
    dated = staging.where(F.col("time_collect").isNotNull()).withColumns(
        {"product_key": url_slug_segment("url"), "day": F.to_date("time_collect")})
    sold = F.coalesce("sold_count_numeric", F.lit(0))
    return dated.join(versions.select("product_key", "day", "version_number"), ["product_key", "day"]).select(
        F.date_format("day", "yyyyMMdd").cast("int").alias("date_key"), "product_key", "version_number", sold.alias("quantity_sold"),
        F.coalesce("rating_count", F.lit(0)).alias("review_count"),
        (sold.cast("decimal(10,0)") * F.col("discount_price")).cast("decimal(26,2)").alias("revenue"),
        "original_price", "discount_price", "discount_percent", "rating", F.col("url").alias("url_path"),
        F.col("time_collect").alias("crawl_timestamp"), F.col("load_batch").alias("elt_batch_id"), *more)


def enrich_fact(staging: DataFrame, min_sold: int = 1000) -> DataFrame:
    """Revenue, on-sale and bestseller flags and lineage for every observation."""
    d, o, s = F.col("discount_price"), F.col("original_price"), F.col("sold_count_numeric")
    return staging.select(
        "url", F.col("time_collect").alias("crawl_time"), "load_batch",
        F.lit("staging_books").alias("source"),
        (s.cast("decimal(10,0)") * d).cast("decimal(26,2)").alias("revenue"),
        F.coalesce((d > 0) & (d < o), F.lit(False)).alias("is_on_sale"),
        F.coalesce(s >= min_sold, F.lit(False)).alias("is_bestseller"))


def natural_keys(staging: DataFrame) -> DataFrame:
    """Readable keys for products (url slug), parties (name slug) and
    categories (level slugs joined by '/'); collisions are kept."""
    products = staging.select("url").distinct().select(
        F.lit("product").alias("kind"), F.col("url").alias("source_value"),
        slug(url_slug_segment("url")).alias("natural_key"))
    parts = [products]
    for kind in ("author", "publisher", "supplier"):
        names = wh.party_dimension_rows(staging, kind).select(F.col(f"{kind}_name").alias("source_value"))
        parts.append(names.select(F.lit(kind).alias("kind"), "source_value",
                                  slug("source_value").alias("natural_key")))
    cats = wh.category_dimension_rows(staging)
    levels = F.filter(F.array("category_1", "category_2", "category_3"), lambda x: x != "")
    parts.append(cats.select(
        F.lit("category").alias("kind"), F.array_join(levels, " > ").alias("source_value"),
        F.array_join(F.transform(levels, lambda x: slug(x)), "/").alias("natural_key")).distinct())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["kind", "source_value"])


def dimension_rollups(staging: DataFrame) -> DataFrame:
    """Distinct products, units and mean rating per author, publisher and supplier.

    Every name comes from an observation, so the three dimensions are grouped in
    one pass over them.
    """
    named = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), wh.party_name(kind).alias("name"))
                                for kind in ("author", "publisher", "supplier"))))
    rows = staging.select(named.alias("_d"), wh.product_id().alias("product_id"), "sold_count_numeric", "rating")
    stats = rows.where(F.col("_d.name").isNotNull()).groupBy("_d.kind", "_d.name").agg(
        F.count_distinct("product_id").alias("book_count"), F.sum("sold_count_numeric").cast("bigint").alias("units"),
        F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias("mean_rating"))
    return stats.select("kind", "name", "book_count", F.when(F.col("kind") == "author", F.col("units")).alias("total_sold"),
                        F.when(F.col("kind") != "supplier", F.col("mean_rating")).alias("avg_rating"))


def _trimmed_levels() -> list[Column]:
    return [strip_ws(f"category_{i}").alias(f"l{i}") for i in (1, 2, 3)]


def _prefixes() -> Column:
    """Struct per valid path prefix: depth, name, full_path, parent_path."""
    l1, l2, l3 = F.col("l1"), F.col("l2"), F.col("l3")
    ok = lambda c: c.isNotNull() & (c != "")
    p1 = l1
    p2 = F.concat_ws(" > ", l1, l2)
    p3 = F.concat_ws(" > ", l1, l2, l3)
    mk = lambda depth, name, path, parent: F.struct(F.lit(depth).alias("depth"), name.alias("name"),
                                                    path.alias("full_path"), parent.alias("parent_path"))
    arr = F.array(
        F.when(ok(l1), mk(1, l1, p1, F.lit(None).cast("string"))),
        F.when(ok(l1) & ok(l2), mk(2, l2, p2, p1)),
        F.when(ok(l1) & ok(l2) & ok(l3), mk(3, l3, p3, p2)))
    return F.filter(arr, lambda x: x.isNotNull())


def category_hierarchy(staging: DataFrame) -> DataFrame:
    """One node per distinct path prefix of the trimmed three-level categories."""
    paths = staging.select(*_trimmed_levels()).distinct()
    nodes = paths.select(F.inline(_prefixes()))
    return nodes.select("full_path", F.col("depth").cast("int"), "name", "parent_path").distinct()


def category_product_counts(staging: DataFrame) -> DataFrame:
    """Distinct products under every tree node, plus the root ('' at depth 0)."""
    keyed = staging.where(F.col("title").isNotNull()).select(
        surrogate_key(*wh.product_parts()).alias("pid"), *_trimmed_levels()).distinct()
    nodes = keyed.select("pid", F.inline(_prefixes())).select("pid", "full_path", "depth")
    root = keyed.where(F.col("l1").isNotNull() & (F.col("l1") != "")).select(
        "pid", F.lit("").alias("full_path"), F.lit(0).alias("depth"))
    pairs = nodes.unionByName(root).distinct()
    return pairs.groupBy("full_path", "depth").agg(F.count(F.lit(1)).alias("total_products")).select(
        "full_path", F.col("depth").cast("int"), "total_products")


# ---------------------------------------------------------------- one key per name, however it is spelled

UNKNOWN_PARTY, NO_CATEGORY = "khong-xac-dinh", "khong-phan-loai"
PARTIES = ["author", "publisher", "supplier"]


def name_key(name: Column | str) -> Column:
    """The slug of a name or, where nothing of it fits into one, the trimmed name itself."""
    return F.coalesce(F.nullif(slug(name), F.lit("")), strip_ws(name))


def party_key(kind: str) -> Column:
    return F.when(is_blank(kind), UNKNOWN_PARTY).otherwise(name_key(kind)).alias(f"{kind}_id")


def category_nodes() -> Column:
    """Tree nodes that a row's category levels lead through, top first; the last one is the row's own category."""
    nodes, filled, path = [], F.lit(True), None
    for depth in (1, 2, 3):
        level = f"category_{depth}"
        filled, parent = filled & ~is_blank(level), path
        path = name_key(level) if path is None else F.concat_ws("/", path, name_key(level))
        nodes.append(F.when(filled, F.struct(path.alias("category_id"), F.lit(depth).alias("depth"), strip_ws(level).alias("name"),
                                             (F.lit(None).cast("string") if parent is None else parent).alias("parent_id"))))
    none = F.struct(F.lit(NO_CATEGORY).alias("category_id"), F.lit(1).alias("depth"), F.lit(None).cast("string").alias("name"),
                    F.lit(None).cast("string").alias("parent_id"))
    return F.when(is_blank("category_1"), F.array(none)).otherwise(F.array_compact(F.array(*nodes)))


def party_dimension(rows: DataFrame, kind: str) -> DataFrame:
    """One row per key with one of its spellings, its products, units and mean rating."""
    return rows.groupBy(f"{kind}_id").agg(F.min(f"{kind}_name").alias(f"{kind}_name"), F.count_distinct("product_key").alias("total_products"),
                                          F.sum("quantity_sold").alias("total_sold"),
                                          F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias("avg_rating"))


def category_dimension(rows: DataFrame) -> DataFrame:
    """The category tree: one row per key with its parent and the products at or below it."""
    nodes = rows.select("product_key", F.inline("category_nodes"))
    found = nodes.groupBy("category_id").agg(F.min(F.struct("depth", "name", "parent_id")).alias("node"), F.count_distinct("product_key").alias("total_products"))
    return found.select("category_id", "node.*", "total_products")


__all__ = ["calendar_dimension", "product_scd2", "enrich_fact", "natural_keys", "dimension_rollups",
           "category_hierarchy", "category_product_counts", "PRODUCT_KEY"]
