"""Explicit schemas of every stored table.

Timestamps are zone-less local clock values (``TimestampNTZType``); money is
VND in decimals; surrogate ids and counts are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()
D = T.DateType()
PRICE = T.DecimalType(15, 2)
PERCENT = T.DecimalType(5, 2)
RATING = T.DecimalType(3, 2)
WEIGHT = T.DecimalType(10, 3)
SUM_MONEY = T.DecimalType(38, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 22 fields of one book observation, in stored order.
BOOK_FIELDS: list[tuple[str, T.DataType]] = [
    ("title", S), ("author", S), ("publisher", S), ("supplier", S),
    ("category_1", S), ("category_2", S), ("category_3", S),
    ("original_price", PRICE), ("discount_price", PRICE), ("discount_percent", PERCENT),
    ("rating", RATING), ("rating_count", I), ("sold_count", S), ("sold_count_numeric", I),
    ("publish_year", I), ("language", S), ("page_count", I), ("weight", WEIGHT),
    ("dimensions", S), ("url", S), ("url_img", S), ("time_collect", TS),
]
BOOK_COLUMNS = [n for n, _ in BOOK_FIELDS]
BOOK_TYPES = dict(BOOK_FIELDS)
BOOK_SCHEMA = struct(*BOOK_FIELDS)

STAGING_FIELDS = BOOK_FIELDS + [("load_batch", L)]
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]
STAGING_SCHEMA = struct(*STAGING_FIELDS)

# Defaults the scraper gives a field it could not find.
CATEGORY_1_DEFAULT = "Sách trong nước"
LANGUAGE_DEFAULT = "Tiếng Việt"

BOOK_PAGES_SCHEMA = struct(("page_id", L), ("url", S), ("fetched_at", TS),
                           ("http_status", I), ("html", S))

SPEC = struct(("label", S), ("value", S), ("first_div", S))
SELECTOR_PRICE = struct(("selector", S), ("text", S), ("data_price", S))
SUPPLIER_BLOCK = struct(("label", S), ("link_text", S), ("value", S), ("text", S))

RAW_FIELDS = [
    ("title_text", S), ("price_texts", T.ArrayType(S)),
    ("current_price_text", S), ("old_price_text", S), ("discount_text", S),
    ("rating_text", S), ("star_width", S), ("sold_text", S),
    ("specs", T.ArrayType(SPEC)), ("crumbs", T.ArrayType(S)),
    ("selector_prices", T.ArrayType(SELECTOR_PRICE)),
    ("supplier_blocks", T.ArrayType(SUPPLIER_BLOCK)),
    ("img_src", S), ("img_data_src", S),
]
SCRAPED_FIELDS_SCHEMA = struct(
    ("fetch_id", L), ("url", S), ("fetched_at", TS),
    ("title_text", S), ("price_texts", T.ArrayType(S)),
    ("selector_prices", T.ArrayType(SELECTOR_PRICE)),
    ("current_price_text", S), ("old_price_text", S), ("discount_text", S),
    ("rating_text", S), ("star_width", S), ("sold_text", S),
    ("specs", T.ArrayType(SPEC)), ("crumbs", T.ArrayType(S)),
    ("supplier_blocks", T.ArrayType(SUPPLIER_BLOCK)),
    ("img_src", S), ("img_data_src", S),
)

LANDING_SCHEMA = struct(("record_id", L), ("arrived_at", TS), ("source", S), ("payload", S))

CRAWL_ATTEMPTS_SCHEMA = struct(
    ("attempt_id", L), ("run_id", L), ("category_path", S), ("page_no", I), ("url", S),
    ("status", S), ("started_at", TS), ("ended_at", TS), ("error", S))

HOLIDAYS_SCHEMA = struct(("holiday_date", D), ("holiday_name", S))

QUALITY_RULES_SCHEMA = struct(
    ("rule_id", L), ("rule_name", S), ("table_name", S), ("column_name", S),
    ("check_kind", S), ("min_value", T.DoubleType()), ("max_value", T.DoubleType()),
    ("pattern", S), ("severity", S), ("action", S))

IMPUTE_POOLS_SCHEMA = struct(("column_name", S), ("position", I), ("pool_value", S))

TABLE_SCHEMAS = {
    "staging_books": STAGING_SCHEMA,
    "book_pages": BOOK_PAGES_SCHEMA,
    "scraped_fields": SCRAPED_FIELDS_SCHEMA,
    "landing_records": LANDING_SCHEMA,
    "crawl_attempts": CRAWL_ATTEMPTS_SCHEMA,
    "holidays": HOLIDAYS_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
    "impute_pools": IMPUTE_POOLS_SCHEMA,
}

# Warehouse tables.
DIM_AUTHOR_SCHEMA = struct(("author_id", L), ("author_name", S))
DIM_PUBLISHER_SCHEMA = struct(("publisher_id", L), ("publisher_name", S))
DIM_SUPPLIER_SCHEMA = struct(("supplier_id", L), ("supplier_name", S))
DIM_CATEGORY_SCHEMA = struct(("category_id", L), ("category_1", S), ("category_2", S), ("category_3", S))
DIM_PRODUCT_SCHEMA = struct(
    ("product_id", L), ("title", S), ("language", S), ("page_count", I), ("weight", WEIGHT),
    ("dimensions", S), ("publish_year", I), ("url", S), ("url_img", S))
DATE_PART_FIELDS = [("collect_date", D), ("collect_year", I), ("collect_month", I),
                    ("collect_day", I), ("collect_hour", I)]
DIM_DATE_SCHEMA = struct(("date_id", L), ("time_collect", TS), *DATE_PART_FIELDS)
FACT_SCHEMA = struct(
    ("fact_id", L), ("product_id", L), ("author_id", L), ("publisher_id", L),
    ("supplier_id", L), ("category_id", L), ("date_id", L),
    ("original_price", PRICE), ("discount_price", PRICE), ("discount_percent", PERCENT),
    ("rating", RATING), ("rating_count", I), ("sold_count_numeric", I), ("load_batch", L))
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

SALES_MART_SCHEMA = struct(
    ("collect_year", I), ("collect_month", I), ("category_2", S), ("product_id", L), ("title", S),
    ("author_id", L), ("author_name", S), ("total_sold", L), ("total_revenue", T.DecimalType(38, 2)),
    ("avg_rating", T.DoubleType()), ("record_count", L))
SALES_MART_COLUMNS = SALES_MART_SCHEMA.fieldNames()
TOP10_SCHEMA = struct(("collect_year", I), ("collect_month", I), ("product_id", L), ("title", S), ("total_sold", L))
TOP10_COLUMNS = TOP10_SCHEMA.fieldNames()

# The designed fact, whose products are versions.
VERSIONED_FACT_SCHEMA = struct(
    ("date_key", I), ("product_key", S), ("version_number", I), ("quantity_sold", I), ("review_count", I),
    ("revenue", T.DecimalType(26, 2)), ("original_price", PRICE), ("discount_price", PRICE), ("discount_percent", PERCENT),
    ("rating", RATING), ("url_path", S), ("crawl_timestamp", TS), ("elt_batch_id", L))

INGEST_METRICS_SCHEMA = struct(("batch_id", L), ("first_arrived", TS), ("last_arrived", TS), ("received", L),
                               ("accepted", L), ("duplicate", L), ("quarantined", L))

DATA_QUALITY_LOG_SCHEMA = struct(("log_id", L), ("check_time", TS), ("table_name", S), ("total_records", L),
                                 ("null_count", L), ("duplicate_count", L), ("notes", S))

# Product identity: six descriptive attributes, not the url.
PRODUCT_KEY = ["title", "language", "page_count", "weight", "dimensions", "publish_year"]
CATEGORY_KEY = ["category_1", "category_2", "category_3"]
