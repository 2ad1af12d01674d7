"""Conforming, coercing, checking and (opt-in) repairing book records.

Arriving records (landing stream payloads, CSV/JSON snapshots) are conformed
to the 22 staging fields with the scraper's defaults.  The repair steps
invent values only when asked, from draws seeded by (seed, url, column), and
say which fields they filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tomeflow.functions.seeded import draw_index, draw_int, draw_tenths
from tomeflow.functions.text import is_blank, strip_ws, try_cast
from tomeflow.schemas import (BOOK_COLUMNS, BOOK_TYPES, CATEGORY_1_DEFAULT, LANGUAGE_DEFAULT,
                              STAGING_COLUMNS)

TEXT_DEFAULTS = {"category_1": CATEGORY_1_DEFAULT, "language": LANGUAGE_DEFAULT}
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def default_for(name: str) -> Column:
    """The scraper's value for a field it did not find."""
    t = BOOK_TYPES[name]
    if name == "time_collect":
        return F.lit(None).cast(t)
    if isinstance(t, T.StringType):
        return F.lit(TEXT_DEFAULTS.get(name, ""))
    return F.lit(0).cast(t)


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' as a zone-less timestamp; NULL otherwise."""
    t = strip_ws(text)
    return F.when(t.rlike(TIMESTAMP_TEXT), try_cast(t, "timestamp_ntz"))


def cast_text(text: Column, t: T.DataType) -> Column:
    """A JSON value's text cast to a staging type, NULL when it does not fit."""
    if isinstance(t, T.StringType):
        return text
    if isinstance(t, T.TimestampNTZType):
        return parse_timestamp(text)
    trimmed = strip_ws(text)
    if isinstance(t, T.DecimalType):
        return F.when(trimmed.rlike(PLAIN_NUMBER), try_cast(trimmed, t))
    return try_cast(trimmed, t)


# ---------------------------------------------------------------- payloads

PAYLOAD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in BOOK_COLUMNS]
                              + [T.StructField("_corrupt", T.StringType())])


def parse_payloads(landing: DataFrame) -> DataFrame:
    """Parse each payload as a JSON object of text values.

    Adds ``rec`` (the fields as text) and ``is_object`` (the payload is one
    JSON object).  Anything else -- arrays, scalars, truncated text -- is
    captured by the parser's corrupt-record column instead of failing.
    """
    rec = F.from_json("payload", PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt",
                                                  "mode": "PERMISSIVE"})
    parsed = landing.withColumn("rec", rec)
    ok = F.col("payload").isNotNull() & F.col("rec").isNotNull() & F.col("rec._corrupt").isNull()
    return parsed.withColumn("is_object", F.coalesce(ok, F.lit(False)))


def conformed_fields(rec: str = "rec") -> list[Column]:
    """The 22 staging columns from parsed text fields, defaults where absent or unfit."""
    return _conformed(lambda name: F.col(f"{rec}.{name}"))


def conformed_fields_from(df: DataFrame) -> list[Column]:
    """As ``conformed_fields`` for text columns at the top level of ``df``."""
    return _conformed(lambda name: F.col(name) if name in df.columns else F.lit(None).cast("string"))


def _conformed(field) -> list[Column]:
    out = []
    for name in BOOK_COLUMNS:
        value = cast_text(field(name), BOOK_TYPES[name])
        out.append(F.coalesce(value, default_for(name)).alias(name))
    return out


def apply_defaults(landing: DataFrame) -> DataFrame:
    """One conformed record per landing row whose payload is a JSON object."""
    parsed = parse_payloads(landing).where("is_object")
    return parsed.select("record_id", *conformed_fields())


def coerce_fields(landing: DataFrame, run_ts: str) -> DataFrame:
    """Prices and percent as numbers (0 on failure); a blank or unparsable
    collection time becomes the run time."""
    parsed = parse_payloads(landing).where("is_object")
    cols = []
    for name in ("original_price", "discount_price", "discount_percent"):
        cols.append(F.coalesce(cast_text(F.col(f"rec.{name}"), BOOK_TYPES[name]),
                               F.lit(0).cast(BOOK_TYPES[name])).alias(name))
    ts = F.coalesce(parse_timestamp(F.col("rec.time_collect")), F.lit(run_ts).cast("timestamp_ntz"))
    return parsed.select("record_id", *cols, ts.alias("time_collect"))


# ---------------------------------------------------------------- sentinels

SENTINEL_TEXTS = ["", "0", "0.0"]


def replace_sentinels(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL in place of the values that stand for 'missing' in listed columns:
    NULL, NaN, '', 0, '0', '0.0'.  Other values stay exactly as they are."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name not in columns:
            out.append(c)
            continue
        if isinstance(f.dataType, T.StringType):
            sentinel = c.isin(*SENTINEL_TEXTS)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            sentinel = F.isnan(c) | (c == 0)
        elif isinstance(f.dataType, T.NumericType):
            sentinel = c == 0
        else:
            sentinel = F.lit(False)
        out.append(F.when(~F.coalesce(sentinel, F.lit(False)), c).alias(f.name))
    return df.select(*out)


# ---------------------------------------------------------------- repair

INCOMPLETE_TEXT = ["publisher", "supplier", "category_2"]
INCOMPLETE_NUMBERS = ["publish_year", "page_count", "weight", "rating"]


def missing_number(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == 0)


def missing_value(c: str) -> Column:
    """NULL, blank text, or zero."""
    col = F.col(c)
    if c in BOOK_TYPES and isinstance(BOOK_TYPES[c], T.StringType):
        return is_blank(col)
    return missing_number(c)


def _names_where(checks: list[tuple[str, Column]]) -> Column:
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def find_incomplete(staging: DataFrame) -> DataFrame:
    """Rows missing a key attribute, with the names of the missing ones."""
    checks = ([(c, is_blank(c)) for c in INCOMPLETE_TEXT] + [(c, missing_number(c)) for c in INCOMPLETE_NUMBERS])
    marked = staging.withColumn("missing_fields", _names_where(checks))
    return marked.where(F.size("missing_fields") > 0)


CATEGORICAL_FILLS = ["publisher", "supplier", "category_2", "category_3", "dimensions"]


def pool_arrays(pools: DataFrame) -> DataFrame:
    """One row holding each column's pool as an array ordered by position.

    The pool table has a fixed, small size; copies of a row are dropped.
    """
    entries = pools.select("column_name", "position", "pool_value").distinct()
    per_col = entries.groupBy("column_name").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("position", "pool_value"))),
                    lambda s: s["pool_value"]).alias("pool"))
    return per_col.groupBy().pivot("column_name", CATEGORICAL_FILLS).agg(F.first("pool"))


def _pool_pick(seed: int, c: str) -> Column:
    pool = F.col(f"_pool_{c}")
    return F.element_at(pool, (draw_index(seed, F.col("url"), c, F.size(pool)) + 1).cast("int"))


def categorical_fills(seed: int, missing=is_blank) -> list[tuple[str, Column, Column]]:
    return [(c, missing(c), _pool_pick(seed, c)) for c in CATEGORICAL_FILLS]


def numeric_fills(seed: int, missing=missing_number) -> list[tuple[str, Column, Column]]:
    url = F.col("url")
    low_pages = (F.lower(F.coalesce(F.col("title"), F.lit(""))).contains("toán")
                 | F.lower(F.coalesce(F.col("category_1"), F.lit(""))).contains("giáo khoa"))
    pages = F.when(low_pages, draw_int(seed, url, "page_count", 100, 300)).otherwise(
        draw_int(seed, url, "page_count", 150, 400))
    return [
        ("publish_year", missing("publish_year"), draw_int(seed, url, "publish_year", 2020, 2024)),
        ("page_count", missing("page_count"), pages),
        ("weight", missing("weight"), draw_tenths(seed, url, "weight", 0.2, 2.5, 10, 3)),
        ("rating", missing("rating"), draw_tenths(seed, url, "rating", 3.5, 4.8, 3, 2)),
        ("rating_count", missing("rating_count"), draw_int(seed, url, "rating_count", 10, 500)),
    ]


def sold_missing() -> Column:
    return is_blank("sold_count") | missing_number("sold_count_numeric")


def sold_fill(seed: int) -> tuple[Column, Column]:
    n = draw_int(seed, F.col("url"), "sold", 50, 2000)
    return n, F.concat(F.lit("Đã bán "), n.cast("string"))


def _apply_fills(df: DataFrame, fills: list[tuple[str, Column, Column]], gate: Column | None,
                 extra: list[str] | None = None) -> DataFrame:
    gate = F.lit(True) if gate is None else gate
    names = _names_where([(c, gate & cond) for c, cond, _ in fills])
    replaced = {c: F.when(gate & cond, value.cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                for c, cond, value in fills}
    cols = [replaced.get(c, F.col(c)) for c in df.columns if not c.startswith("_pool_")]
    return df.select(*cols, names.alias("imputed_fields"))


def with_pools(df: DataFrame, pools: DataFrame) -> DataFrame:
    arrays = pool_arrays(pools).select(*[F.col(c).alias(f"_pool_{c}") for c in CATEGORICAL_FILLS])
    return df.crossJoin(F.broadcast(arrays))


def impute_categorical(staging: DataFrame, pools: DataFrame, seed: int) -> DataFrame:
    """Blank publisher, supplier, categories and dimensions from the pools."""
    return _apply_fills(with_pools(staging, pools), categorical_fills(seed), None)


def impute_numeric(staging: DataFrame, seed: int) -> DataFrame:
    """Zero or NULL year, pages, weight, rating and rating count from ranges."""
    return _apply_fills(staging, numeric_fills(seed), None)


def impute_sold(staging: DataFrame, seed: int) -> DataFrame:
    """One draw sets both the sold number and its 'Đã bán N' text."""
    miss = F.coalesce(sold_missing(), F.lit(False))
    n, text = sold_fill(seed)
    return staging.select(
        *[F.when(miss, n).otherwise(F.col(c)).alias(c) if c == "sold_count_numeric"
          else F.when(miss, text).otherwise(F.col(c)).alias(c) if c == "sold_count"
          else F.col(c) for c in staging.columns],
        miss.alias("imputed"))


def legacy_repair(books: DataFrame, pools: DataFrame, seed: int) -> DataFrame:
    """Repair rows missing a key attribute; present values never change.

    A value is missing when NULL, blank or 0.  ``imputed_fields`` lists the
    filled columns in ascending order.
    """
    needs = F.lit(False)
    for c in INCOMPLETE_TEXT + INCOMPLETE_NUMBERS:
        needs = needs | F.coalesce(missing_value(c), F.lit(False))
    df = with_pools(books, pools).withColumn("_needs", needs)
    fills = categorical_fills(seed, missing_value) + numeric_fills(seed, missing_value)
    n, text = sold_fill(seed)
    sold_miss = missing_value("sold_count") | missing_value("sold_count_numeric")
    fills += [("sold_count_numeric", sold_miss, n), ("sold_count", sold_miss, text)]
    repaired = _apply_fills(df, fills, F.col("_needs"))
    names = F.array_distinct(F.sort_array(F.col("imputed_fields")))
    return repaired.drop("_needs").withColumn("imputed_fields", names)


__all__ = ["apply_defaults", "coerce_fields", "replace_sentinels", "find_incomplete",
           "impute_categorical", "impute_numeric", "impute_sold", "legacy_repair",
           "parse_payloads", "conformed_fields", "STAGING_COLUMNS"]
