"""Reference SQL (DuckDB) for the product jobs; the tests compare the Spark jobs with it."""

from tomeflow.operators.products import CURRENT_COLUMNS, LEVELS

_KEYED = r"""WITH o AS (SELECT regexp_replace(regexp_extract(regexp_replace(url, '[?#].*$', ''), '([^/]*)/*$', 1), '\.html$', '') AS product_key,
  * FROM staging_books)"""
_NUMBERS = {"original_price", "discount_price", "rating", "sold_count_numeric", "publish_year", "page_count", "weight"}
_LAST = "time_collect DESC NULLS LAST, load_batch DESC"


def _given(column: str) -> str:
    return f"{column} <> 0" if column in _NUMBERS else rf"NOT regexp_full_match({column}, '[\s\pZ]*')"


_PATH = " AND ".join(_given(c) for c in LEVELS)

CONSOLIDATE_PRODUCTS_SQL = _KEYED + "\nSELECT product_key, " + ",\n  ".join(
    f"first({c} ORDER BY {_LAST}, {'category_1 DESC, category_2 DESC, category_3' if c in LEVELS else c} DESC) "
    f"FILTER ({_PATH if c in LEVELS else _given(c)}) AS {c}" for c in CURRENT_COLUMNS) + """,
  max(time_collect) AS last_collected FROM o GROUP BY product_key"""

_SALES = _KEYED + """, u AS (SELECT * FROM o WHERE time_collect IS NOT NULL AND sold_count_numeric > 0),
f AS (SELECT product_key, first(sold_count_numeric ORDER BY time_collect, sold_count_numeric DESC) AS opening FROM u GROUP BY 1),
m AS (SELECT product_key, year(time_collect) AS y, month(time_collect) AS m, max(sold_count_numeric) AS top,
  CAST(sum(rating) AS DOUBLE) / nullif(count(rating), 0) AS avg_rating, count(*) AS record_count FROM u GROUP BY 1, 2, 3),
c AS (SELECT *, max(top) OVER (PARTITION BY product_key ORDER BY y, m) AS closing FROM m),
s AS (SELECT *, closing - coalesce(lag(closing) OVER (PARTITION BY product_key ORDER BY y, m), opening) AS units FROM c JOIN f USING (product_key))"""

MONTHLY_NET_SALES_SQL = _SALES + """
SELECT product_key, y AS collect_year, m AS collect_month, closing AS closing_count, units AS units_sold FROM s"""


def _price_before(column: str, moment: str) -> str:
    """The last known price of the product in ``d`` before a moment."""
    return f"""(SELECT first(p.{column} ORDER BY p.time_collect DESC, p.{column} DESC) FROM o p
  WHERE p.product_key = d.product_key AND p.time_collect < {moment} AND p.{column} > 0)"""


PRICE_CHANGE_EVENTS_SQL = _KEYED + f""", d AS (SELECT DISTINCT product_key, CAST(time_collect AS DATE) AS day FROM o WHERE time_collect IS NOT NULL),
e AS (SELECT product_key, day AS change_date,
  {_price_before('original_price', 'd.day')} AS old_original_price, {_price_before('original_price', 'd.day + 1')} AS new_original_price,
  {_price_before('discount_price', 'd.day')} AS old_discount_price, {_price_before('discount_price', 'd.day + 1')} AS new_discount_price FROM d)
SELECT * FROM e WHERE old_original_price <> new_original_price OR old_discount_price <> new_discount_price"""

NET_SALES_MART_SQL = _SALES + f""", k AS ({CONSOLIDATE_PRODUCTS_SQL[len(_KEYED):]}),
d AS (SELECT s.*, make_date(y, m, 1) + INTERVAL 1 MONTH AS ending FROM s)
SELECT y AS collect_year, m AS collect_month, category_2, product_key, title, nullif(trim(author, ' '), '') AS author_name,
  CAST(units AS BIGINT) AS total_sold, CAST(units * coalesce({_price_before('discount_price', 'd.ending')}, 0) AS DECIMAL(38,2)) AS total_revenue,
  avg_rating, record_count FROM d JOIN k USING (product_key)"""

VERSIONED_FACT_SQL = _KEYED + """, t AS (SELECT *, CAST(time_collect AS DATE) AS day FROM o WHERE time_collect IS NOT NULL),
l AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY product_key, day ORDER BY time_collect DESC, url DESC, title DESC NULLS LAST,
  author DESC NULLS LAST, publisher DESC NULLS LAST, supplier DESC NULLS LAST, category_1 DESC NULLS LAST, category_2 DESC NULLS LAST,
  category_3 DESC NULLS LAST, original_price DESC NULLS LAST, discount_price DESC NULLS LAST, discount_percent DESC NULLS LAST,
  rating DESC NULLS LAST, rating_count DESC NULLS LAST, sold_count DESC NULLS LAST, sold_count_numeric DESC NULLS LAST,
  publish_year DESC NULLS LAST, language DESC NULLS LAST, page_count DESC NULLS LAST, weight DESC NULLS LAST, dimensions DESC NULLS LAST,
  url_img DESC NULLS LAST) = 1),
h AS (SELECT product_key, day, row(title, page_count, weight, dimensions, publish_year, original_price) AS v FROM l),
n AS (SELECT product_key, day, CASE WHEN lag(day) OVER w IS NULL OR v IS DISTINCT FROM lag(v) OVER w THEN 1 ELSE 0 END AS fresh
  FROM h WINDOW w AS (PARTITION BY product_key ORDER BY day)),
s AS (SELECT product_key, day, row_number() OVER w AS version_number, lead(day, 1, DATE '9999-12-31') OVER w AS expires
  FROM n WHERE fresh = 1 WINDOW w AS (PARTITION BY product_key ORDER BY day))
SELECT CAST(strftime(t.day, '%Y%m%d') AS INT) AS date_key, product_key, CAST(version_number AS INT) AS version_number,
  coalesce(sold_count_numeric, 0) AS quantity_sold, coalesce(rating_count, 0) AS review_count,
  CAST(coalesce(sold_count_numeric, 0) * discount_price AS DECIMAL(26,2)) AS revenue, original_price, discount_price, discount_percent, rating,
  url AS url_path, time_collect AS crawl_timestamp, load_batch AS elt_batch_id
FROM t JOIN s USING (product_key) WHERE t.day >= s.day AND t.day < s.expires"""

PROMOTION_UPLIFT_SQL = _KEYED + """, g AS (SELECT product_key, time_collect AS t, max(sold_count_numeric) AS sold, bool_or(discount_price < original_price) AS sale
  FROM o WHERE time_collect IS NOT NULL AND sold_count_numeric > 0 AND original_price > 0 AND discount_price > 0 GROUP BY 1, 2),
c AS (SELECT *, max(sold) OVER (PARTITION BY product_key ORDER BY t) AS counter FROM g),
n AS (SELECT product_key, sale, epoch_us(lead(t) OVER w) - epoch_us(t) AS us, lead(counter) OVER w - counter AS units
  FROM c WINDOW w AS (PARTITION BY product_key ORDER BY t)),
s AS (SELECT product_key, coalesce(sum(us) FILTER (sale), 0) / 86400000000 AS sale_days, CAST(coalesce(sum(units) FILTER (sale), 0) AS BIGINT) AS sale_units,
  coalesce(sum(us) FILTER (NOT sale), 0) / 86400000000 AS list_days, CAST(coalesce(sum(units) FILTER (NOT sale), 0) AS BIGINT) AS list_units
  FROM n WHERE us IS NOT NULL GROUP BY 1)
SELECT *, (sale_units / nullif(sale_days, 0)) / nullif(list_units / nullif(list_days, 0), 0) AS uplift FROM s"""
