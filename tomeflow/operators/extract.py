"""Normalising raw scraped field texts into typed book fields.

Input rows follow ``schemas.SCRAPED_FIELDS_SCHEMA``: one product fetch with
the raw texts, lists and label/value structs the page scraper collected.
Every step is a column expression (higher-order functions over the lists),
so the whole normalisation is one narrow, code-generated projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeflow.functions.prices import (digits_value, shop_price, signed_percent, sold_counter,
                                       star_rating)
from tomeflow.functions.text import is_blank, strip_ws, try_cast

def zero_price() -> Column:
    return F.lit(0).cast("decimal(15,2)")


# ---------------------------------------------------------------- prices

def price_values(c: str = "price_texts") -> Column:
    return F.transform(F.col(c), lambda t: shop_price(t))


def base_price() -> Column:
    """First price text with 'đ', two adjacent digits and a positive value,
    else the first fallback selector with a positive value (its text, or
    data_price when the text is blank)."""
    texts = F.filter(F.col("price_texts"),
                     lambda t: t.contains("đ") & t.rlike("[0-9]{2}") & (shop_price(t) > 0))
    from_text = shop_price(F.try_element_at(texts, F.lit(1)))
    sel_values = F.transform(F.col("selector_prices"), lambda s: shop_price(
        F.when(is_blank(s["text"]), s["data_price"]).otherwise(s["text"])))
    from_sel = F.try_element_at(F.filter(sel_values, lambda v: v > 0), F.lit(1))
    return F.when(from_text > 0, from_text).otherwise(from_sel)


def explicit_price(c: str) -> Column:
    """Digits of an explicit price span as an integer (no scaling); NULL when
    the span holds no digit, 0 when the number does not fit."""
    t = F.col(c)
    return F.when(t.rlike("[0-9]"), F.coalesce(digits_value(t), zero_price()))


def resolve_prices(raw: DataFrame) -> DataFrame:
    base = raw.withColumn("_base", base_price()).where(F.col("_base").isNotNull())
    return base.select(
        "fetch_id",
        F.coalesce(explicit_price("old_price_text"), F.col("_base")).cast("decimal(15,2)").alias("original_price"),
        F.coalesce(explicit_price("current_price_text"), F.col("_base")).cast("decimal(15,2)").alias("discount_price"))


# ---------------------------------------------------------------- other fields

def spec_text(label_words: str) -> Column:
    """Text of the first spec whose label contains the words: its first div
    when non-blank, else its value, stripped; NULL when there is no such spec."""
    hit = F.try_element_at(F.filter(F.col("specs"), lambda s: s["label"].contains(label_words)), F.lit(1))
    text = F.when(~is_blank(hit["first_div"]), hit["first_div"]).otherwise(hit["value"])
    return F.when(hit.isNotNull(), F.coalesce(strip_ws(text), F.lit("")))


def spec_value(label_words: str) -> Column:
    """Value cell (not its div) of the first spec with the label, stripped, '' when absent."""
    hit = F.try_element_at(F.filter(F.col("specs"), lambda s: s["label"].contains(label_words)), F.lit(1))
    return F.coalesce(strip_ws(hit["value"]), F.lit(""))


def all_digits_int(text: Column) -> Column:
    return F.coalesce(F.when(text.rlike("^[0-9]+$"), try_cast(text, "int")), F.lit(0))


def spec_weight(text: Column) -> Column:
    """kg: digits and dots kept; above 10 the number is grams."""
    w = F.regexp_replace(text, r"[^0-9.]", "")
    num = F.when(w.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), try_cast(w, "decimal(38,10)"))
    kg = F.when(num > 10, F.bround(num / 1000, 3)).otherwise(num)
    return F.coalesce(try_cast(kg, "decimal(10,3)"), F.lit(0).cast("decimal(10,3)"))


def normalize_specs(raw: DataFrame) -> DataFrame:
    return raw.select(
        "fetch_id",
        all_digits_int(F.coalesce(spec_text("Năm XB"), F.lit(""))).alias("publish_year"),
        all_digits_int(F.coalesce(spec_text("Số trang"), F.lit(""))).alias("page_count"),
        spec_weight(F.coalesce(spec_text("Trọng lượng"), F.lit(""))).alias("weight"),
        F.coalesce(spec_text("Kích Thước Bao Bì"), F.lit("")).alias("dimensions"))


def breadcrumb_columns(legacy: bool = False) -> tuple[Column, Column]:
    crumbs = F.transform(F.col("crumbs"), lambda c: F.coalesce(strip_ws(c), F.lit("")))
    n = F.size(crumbs)
    c2, c3, c4 = (F.try_element_at(crumbs, F.lit(i)) for i in (2, 3, 4))
    cat2 = F.when(n >= 2, c2).otherwise(F.lit(""))
    joined = c3 if legacy else F.concat(c3, F.lit(" - "), c4)
    cat3 = F.when(n == 4, joined).when(n >= 3, c3).otherwise(F.lit(""))
    return cat2, cat3


def breadcrumb_categories(raw: DataFrame, legacy: bool = False) -> DataFrame:
    cat2, cat3 = breadcrumb_columns(legacy)
    return raw.select("fetch_id", cat2.alias("category_2"), cat3.alias("category_3"))


def _clean(c: Column) -> Column:
    return F.coalesce(strip_ws(c), F.lit(""))


def party_columns() -> tuple[Column, Column, Column]:
    """(author, publisher, supplier) in the shop's precedence order."""
    blocks = F.col("supplier_blocks")
    first = F.try_element_at(blocks, F.lit(1))
    author = spec_value("Tác giả")
    has_pub_spec = F.exists(F.col("specs"), lambda s: s["label"].contains("Nhà xuất bản"))
    first_value, first_label = _clean(first["value"]), F.coalesce(first["label"], F.lit(""))
    first_has_value = first["value"].isNotNull()
    pub_from_block = F.when(first_has_value & first_label.contains("Nhà xuất bản"), first_value)
    publisher = F.when(has_pub_spec, spec_value("Nhà xuất bản")).otherwise(
        F.coalesce(pub_from_block, F.lit("")))
    link = _clean(first["link_text"])
    labelled = F.when(first_has_value & first_label.contains("Nhà cung cấp"), first_value)
    rest = _clean(F.replace(F.coalesce(first["text"], F.lit("")), F.lit("Nhà cung cấp:"), F.lit("")))
    supplier = (F.when(first.isNull(), F.lit("")).when(first["link_text"].isNotNull(), link)
                .otherwise(F.coalesce(labelled, rest)))
    valued = F.filter(blocks, lambda b: b["value"].isNotNull())
    sup_override = F.try_element_at(F.filter(valued, lambda b: F.lower(F.coalesce(b["label"], F.lit("")))
                                             .contains("nhà cung cấp")), F.lit(-1))
    pub_override = F.try_element_at(F.filter(valued, lambda b: (~F.lower(F.coalesce(b["label"], F.lit("")))
                                                                .contains("nhà cung cấp"))
                                             & F.lower(F.coalesce(b["label"], F.lit(""))).contains("nhà xuất bản")),
                                    F.lit(-1))
    supplier = F.coalesce(strip_ws(sup_override["value"]), supplier)
    publisher = F.coalesce(strip_ws(pub_override["value"]), publisher)
    return author, publisher, supplier


def resolve_parties(raw: DataFrame) -> DataFrame:
    author, publisher, supplier = party_columns()
    return raw.select("fetch_id", author.alias("author"), publisher.alias("publisher"),
                      supplier.alias("supplier"))


def image_url() -> Column:
    src = F.col("img_src")
    skip = src.isNull() | (src == "") | src.contains("placeholder")
    return F.when(skip, F.col("img_data_src")).otherwise(src)


def resolve_images(raw: DataFrame) -> DataFrame:
    return raw.select("fetch_id", image_url().alias("url_img"))


def normalize_prices(raw: DataFrame) -> DataFrame:
    return raw.select("fetch_id", price_values().alias("price_values"))


def normalize_discounts(raw: DataFrame) -> DataFrame:
    return raw.select("fetch_id", signed_percent(F.col("discount_text")).alias("discount_percent"))


def normalize_ratings(raw: DataFrame) -> DataFrame:
    return raw.select("fetch_id", star_rating("rating_text", "star_width").alias("rating"))


def normalize_sold_counts(raw: DataFrame, scale_bare_k: bool = False) -> DataFrame:
    token, number = sold_counter("sold_text", scale_bare_k)
    return raw.select("fetch_id", token.alias("sold_count"), number.alias("sold_count_numeric"))


def to_staging_records(raw: DataFrame, id_col: str = "fetch_id", scale_bare_k: bool = False) -> DataFrame:
    """Raw field texts to staging book records in one projection.

    Rows without a base price are dropped.  Text fields with nothing found
    are '', numbers 0; only url_img may be NULL.
    """
    from tomeflow.schemas import CATEGORY_1_DEFAULT, LANGUAGE_DEFAULT
    cat2, cat3 = breadcrumb_columns()
    author, publisher, supplier = party_columns()
    token, number = sold_counter("sold_text", scale_bare_k)
    priced = raw.withColumn("_base", base_price()).where(F.col("_base").isNotNull())
    return priced.select(
        id_col,
        F.coalesce(strip_ws("title_text"), F.lit("")).alias("title"),
        author.alias("author"), publisher.alias("publisher"), supplier.alias("supplier"),
        F.lit(CATEGORY_1_DEFAULT).alias("category_1"), cat2.alias("category_2"), cat3.alias("category_3"),
        F.coalesce(explicit_price("old_price_text"), F.col("_base")).cast("decimal(15,2)").alias("original_price"),
        F.coalesce(explicit_price("current_price_text"), F.col("_base")).cast("decimal(15,2)").alias("discount_price"),
        signed_percent(F.col("discount_text")).alias("discount_percent"),
        star_rating("rating_text", "star_width").alias("rating"),
        F.lit(0).alias("rating_count"),
        token.alias("sold_count"), number.alias("sold_count_numeric"),
        all_digits_int(F.coalesce(spec_text("Năm XB"), F.lit(""))).alias("publish_year"),
        F.lit(LANGUAGE_DEFAULT).alias("language"),
        all_digits_int(F.coalesce(spec_text("Số trang"), F.lit(""))).alias("page_count"),
        spec_weight(F.coalesce(spec_text("Trọng lượng"), F.lit(""))).alias("weight"),
        F.coalesce(spec_text("Kích Thước Bao Bì"), F.lit("")).alias("dimensions"),
        "url", image_url().alias("url_img"), F.col("fetched_at").alias("time_collect"))
