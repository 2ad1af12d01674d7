"""Star-schema loads: six insert-only dimensions and the sales fact.

Every dimension id is the deterministic key hash of its natural key
(``functions.keys``).  Loading therefore has one shape per dimension:
normalise the natural key, keep the distinct values, anti-join the rows
already stored, and append.  Because the id is a function of the key, a fact
row's foreign keys are computed from the staging row itself: the fact load is
a narrow projection of staging with no shuffle and no lookup join, however
large the dimensions grow.  ``quality.check_constraints`` verifies afterwards
that every foreign key has its dimension row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeflow.functions.keys import surrogate_key
from tomeflow.functions.text import trim_spaces
from tomeflow.schemas import CATEGORY_KEY, FACT_COLUMNS, PRODUCT_KEY

PARTY_COLUMNS = {"author": ("author_id", "author_name"),
                 "publisher": ("publisher_id", "publisher_name"),
                 "supplier": ("supplier_id", "supplier_name")}


# ---------------------------------------------------------------- natural keys

def party_name(c: str) -> Column:
    """Author/publisher/supplier name: U+0020 trimmed; blank or NULL gives NULL."""
    t = trim_spaces(c)
    return F.when(t != "", t)


def category_parts(prefix: str = "") -> list[Column]:
    """(category_1, category_2, category_3) with levels 2 and 3 NULL read as ''."""
    return [F.col(f"{prefix}category_1").alias("category_1"),
            F.coalesce(F.col(f"{prefix}category_2"), F.lit("")).alias("category_2"),
            F.coalesce(F.col(f"{prefix}category_3"), F.lit("")).alias("category_3")]


def product_parts(prefix: str = "") -> list[Column]:
    """The six product attributes with NULL text as '' and NULL numbers as 0."""
    return [F.col(f"{prefix}title").alias("title"),
            F.coalesce(F.col(f"{prefix}language"), F.lit("")).alias("language"),
            F.coalesce(F.col(f"{prefix}page_count"), F.lit(0)).alias("page_count"),
            F.coalesce(F.col(f"{prefix}weight"), F.lit(0).cast("decimal(10,3)")).alias("weight"),
            F.coalesce(F.col(f"{prefix}dimensions"), F.lit("")).alias("dimensions"),
            F.coalesce(F.col(f"{prefix}publish_year"), F.lit(0)).alias("publish_year")]


def party_id(c: str) -> Column:
    name = party_name(c)
    return F.when(name.isNotNull(), surrogate_key(name))


def category_id() -> Column:
    return F.when(F.col("category_1").isNotNull(), surrogate_key(*category_parts()))


def product_id() -> Column:
    return F.when(F.col("title").isNotNull(), surrogate_key(*product_parts()))


def date_id() -> Column:
    return F.when(F.col("time_collect").isNotNull(), surrogate_key(F.col("time_collect")))


# ---------------------------------------------------------------- dimensions

def _insert_new(candidates: DataFrame, existing: DataFrame | None, key: list[str]) -> DataFrame:
    if existing is None:
        return candidates
    return candidates.join(existing.select(*key), key, "left_anti")


def party_dimension_rows(staging: DataFrame, kind: str) -> DataFrame:
    """Distinct trimmed non-blank names of one party column with their ids."""
    id_col, name_col = PARTY_COLUMNS[kind]
    names = (staging.select(party_name(kind).alias(name_col))
             .where(F.col(name_col).isNotNull()).distinct())
    return names.select(surrogate_key(name_col).alias(id_col), name_col)


def load_party_dimension(staging: DataFrame, existing: DataFrame | None, kind: str) -> DataFrame:
    """Rows to append to ``dim_<kind>``: names not stored yet (insert-only)."""
    _, name_col = PARTY_COLUMNS[kind]
    return _insert_new(party_dimension_rows(staging, kind), existing, [name_col])


def category_dimension_rows(staging: DataFrame) -> DataFrame:
    triples = (staging.where(F.col("category_1").isNotNull())
               .select(*category_parts()).distinct())
    return triples.select(surrogate_key(*CATEGORY_KEY).alias("category_id"), *CATEGORY_KEY)


def load_category_dimension(staging: DataFrame, existing: DataFrame | None) -> DataFrame:
    return _insert_new(category_dimension_rows(staging), existing, CATEGORY_KEY)


def product_dimension_rows(staging: DataFrame) -> DataFrame:
    """One row per six-attribute key; url and url_img of its first observation.

    First = lowest load_batch, then earliest time_collect (NULL last), then url,
    then url_img.  ``min`` over a struct is a partial aggregate, so a product
    observed in a third of all rows is combined map-side before the shuffle.
    """
    first = F.min(F.struct(
        F.col("load_batch").alias("b"),
        F.col("time_collect").isNull().alias("tn"), F.col("time_collect").alias("t"),
        F.col("url").isNull().alias("un"), F.col("url").alias("u"),
        F.col("url_img").isNull().alias("in"), F.col("url_img").alias("i")))
    keyed = staging.where(F.col("title").isNotNull()).select(
        *product_parts(), "load_batch", "time_collect", "url", "url_img")
    products = keyed.groupBy(*PRODUCT_KEY).agg(first.alias("first"))
    return products.select(surrogate_key(*PRODUCT_KEY).alias("product_id"), *PRODUCT_KEY,
                           F.col("first.u").alias("url"), F.col("first.i").alias("url_img"))


def load_product_dimension(staging: DataFrame, existing: DataFrame | None) -> DataFrame:
    return _insert_new(product_dimension_rows(staging), existing, PRODUCT_KEY)


def with_date_parts(dates: DataFrame) -> DataFrame:
    """Calendar parts of a zone-less timestamp, read as stored."""
    ts = F.col("time_collect")
    return dates.select(
        "date_id", "time_collect",
        F.to_date(ts).alias("collect_date"), F.year(ts).alias("collect_year"),
        F.month(ts).alias("collect_month"), F.dayofmonth(ts).alias("collect_day"),
        F.hour(ts).alias("collect_hour"))


def date_dimension_rows(staging: DataFrame) -> DataFrame:
    stamps = staging.where(F.col("time_collect").isNotNull()).select("time_collect").distinct()
    return with_date_parts(stamps.select(surrogate_key("time_collect").alias("date_id"), "time_collect"))


def load_date_dimension(staging: DataFrame, existing: DataFrame | None) -> DataFrame:
    return _insert_new(date_dimension_rows(staging), existing, ["time_collect"])


# ---------------------------------------------------------------- fact

ROW_BITS = 40  # rows that one source file may hold, as a power of two


def fact_rows(staging: DataFrame) -> DataFrame:
    """One fact row per staging row, repeats included.

    fact_id puts the stored number of the source file before the row's index in
    it, so it is unique however many rows there are, and the same in every load.
    Without these columns a per-job row number is used, which is unique
    within the load.
    """
    stored = {"file_no", "row_index"} <= set(staging.columns)
    fact_id = F.shiftleft("file_no", ROW_BITS) + F.col("row_index") if stored else F.monotonically_increasing_id()
    return staging.select(
        fact_id.alias("fact_id"),
        product_id().alias("product_id"),
        party_id("author").alias("author_id"),
        party_id("publisher").alias("publisher_id"),
        party_id("supplier").alias("supplier_id"),
        category_id().alias("category_id"),
        date_id().alias("date_id"),
        "original_price", "discount_price", "discount_percent", "rating",
        "rating_count", "sold_count_numeric", "load_batch",
    ).select(*FACT_COLUMNS)
