"""Reference SQL (DuckDB dialect) for the warehouse, mart and catalogue jobs.

Each constant states, independently of the Spark code, what one job returns,
over views named after the stored tables (``staging_books`` and so on).  The
test suite runs them in DuckDB and compares with the Spark results.  Ids are
the same 60-bit MD5 key hashes the jobs use, so they compare exactly.
"""

# The 60-bit MD5 key of text parts joined by U+001F, NULL marked by U+0000.
def _key(*parts: str) -> str:
    joined = ", ".join(f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts)
    return f"CAST(('0x' || substr(md5(concat_ws(chr(31), {joined})), 1, 15)) AS BIGINT)"


PRODUCT_PARTS = ("title", "coalesce(language, '')", "coalesce(page_count, 0)",
                 "coalesce(weight, CAST(0 AS DECIMAL(10,3)))", "coalesce(dimensions, '')",
                 "coalesce(publish_year, 0)")

STAR_CTE = f"""
obs AS (
  SELECT s.*,
    CASE WHEN title IS NOT NULL THEN {_key(*PRODUCT_PARTS)} END AS product_id,
    CASE WHEN trim(author, ' ') <> '' THEN {_key("trim(author, ' ')")} END AS author_id,
    CASE WHEN trim(author, ' ') <> '' THEN trim(author, ' ') END AS author_name,
    CASE WHEN category_1 IS NOT NULL THEN {_key("category_1", "coalesce(category_2, '')", "coalesce(category_3, '')")} END AS category_id,
    CASE WHEN time_collect IS NOT NULL THEN {_key("time_collect")} END AS date_id
  FROM staging_books s
)"""

SALES_MART_CTE = STAR_CTE + """,
sales_mart AS (
  SELECT CAST(year(time_collect) AS INTEGER) AS collect_year, CAST(month(time_collect) AS INTEGER) AS collect_month,
         coalesce(category_2, '') AS category_2, product_id, title, author_id, author_name,
         CAST(sum(sold_count_numeric) AS BIGINT) AS total_sold,
         CAST(sum(coalesce(discount_price, 0) * sold_count_numeric) AS DECIMAL(38,2)) AS total_revenue,
         CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating,
         count(*) AS record_count
  FROM obs
  WHERE sold_count_numeric > 0 AND product_id IS NOT NULL AND author_id IS NOT NULL
    AND category_id IS NOT NULL AND date_id IS NOT NULL
  GROUP BY ALL
),
sales_extract AS (
  SELECT collect_year, collect_month, coalesce(category_2, 'Không phân loại') AS category, title,
         coalesce(author_name, 'Không xác định') AS author_name, total_sold, total_revenue, avg_rating,
         record_count, CAST(total_revenue AS DOUBLE) / 1e9 AS revenue_billions,
         CASE WHEN coalesce(total_sold, 0) = 0 THEN 0.0 ELSE CAST(total_revenue AS DOUBLE) / total_sold END AS price_per_book
  FROM sales_mart
)"""

SALES_MART_SQL = "WITH " + SALES_MART_CTE + "\nSELECT * FROM sales_mart"

TOP_10_MONTHLY_SQL = "WITH " + STAR_CTE + """,
totals AS (
  SELECT CAST(year(time_collect) AS INTEGER) AS collect_year, CAST(month(time_collect) AS INTEGER) AS collect_month,
         product_id, title, coalesce(language, '') AS language, coalesce(page_count, 0) AS page_count,
         coalesce(weight, 0) AS weight, coalesce(dimensions, '') AS dimensions, coalesce(publish_year, 0) AS publish_year,
         CAST(sum(coalesce(sold_count_numeric, 0)) AS BIGINT) AS total_sold
  FROM obs WHERE product_id IS NOT NULL AND date_id IS NOT NULL
  GROUP BY ALL
)
SELECT collect_year, collect_month, product_id, title, total_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY collect_year, collect_month
            ORDER BY total_sold DESC, title, language, page_count, weight, dimensions, publish_year) AS rn
  FROM totals) WHERE rn <= 10"""

AUTHOR_MONTHLY_RANK_SQL = "WITH " + STAR_CTE + """,
totals AS (
  SELECT CAST(year(time_collect) AS INTEGER) AS collect_year, CAST(month(time_collect) AS INTEGER) AS collect_month,
         author_name, CAST(sum(coalesce(sold_count_numeric, 0)) AS BIGINT) AS total_sold
  FROM obs WHERE author_name IS NOT NULL AND date_id IS NOT NULL
  GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY collect_year, collect_month
               ORDER BY total_sold DESC, author_name) AS INTEGER) AS author_rank
FROM totals"""

DIM_AUTHOR_SQL = "WITH " + STAR_CTE + "\nSELECT DISTINCT author_id, author_name FROM obs WHERE author_id IS NOT NULL"
DIM_PUBLISHER_SQL = f"""SELECT DISTINCT {_key("trim(publisher, ' ')")} AS publisher_id, trim(publisher, ' ') AS publisher_name
FROM staging_books WHERE trim(publisher, ' ') <> ''"""
DIM_SUPPLIER_SQL = f"""SELECT DISTINCT {_key("trim(supplier, ' ')")} AS supplier_id, trim(supplier, ' ') AS supplier_name
FROM staging_books WHERE trim(supplier, ' ') <> ''"""
DIM_CATEGORY_SQL = "WITH " + STAR_CTE + """
SELECT DISTINCT category_id, category_1, coalesce(category_2, '') AS category_2, coalesce(category_3, '') AS category_3
FROM obs WHERE category_id IS NOT NULL"""
DIM_PRODUCT_SQL = "WITH " + STAR_CTE + """
SELECT product_id, title, coalesce(language, '') AS language, coalesce(page_count, 0) AS page_count,
       coalesce(weight, 0) AS weight, coalesce(dimensions, '') AS dimensions, coalesce(publish_year, 0) AS publish_year,
       arg_min({'u': url, 'i': url_img},
               (load_batch, time_collect IS NULL, time_collect, url IS NULL, url, url_img IS NULL, url_img)) AS f
FROM obs WHERE product_id IS NOT NULL GROUP BY ALL"""
DIM_PRODUCT_SQL = ("SELECT product_id, title, language, page_count, weight, dimensions, publish_year, "
                   "f.u AS url, f.i AS url_img FROM (" + DIM_PRODUCT_SQL + ")")
DIM_DATE_SQL = "WITH " + STAR_CTE + """
SELECT DISTINCT date_id, time_collect, CAST(time_collect AS DATE) AS collect_date,
       CAST(year(time_collect) AS INTEGER) AS collect_year, CAST(month(time_collect) AS INTEGER) AS collect_month,
       CAST(day(time_collect) AS INTEGER) AS collect_day, CAST(hour(time_collect) AS INTEGER) AS collect_hour
FROM obs WHERE date_id IS NOT NULL"""

_M = "WITH " + SALES_MART_CTE + "\n"

SALES_EXTRACT_SQL = _M + "SELECT * FROM sales_extract"
AUTHOR_SUMMARY_SQL = _M + """SELECT author_name, count(*) AS book_count, CAST(sum(total_sold) AS BIGINT) AS total_books_sold,
  CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue_author, avg(avg_rating) AS avg_author_rating
FROM sales_mart WHERE author_name IS NOT NULL AND author_name <> '' GROUP BY author_name"""
CATEGORY_SUMMARY_SQL = _M + """SELECT category_2 AS category, count(*) AS book_count, CAST(sum(total_sold) AS BIGINT) AS total_sold,
  CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, avg(avg_rating) AS avg_rating, avg(total_sold) AS avg_sold_per_book
FROM sales_mart WHERE category_2 IS NOT NULL GROUP BY category_2"""
MONTHLY_TIMESERIES_SQL = _M + """SELECT collect_year, collect_month, CAST(sum(total_sold) AS BIGINT) AS monthly_sold,
  CAST(sum(total_revenue) AS DECIMAL(38,2)) AS monthly_revenue, count(*) AS book_count, avg(avg_rating) AS monthly_avg_rating
FROM sales_mart GROUP BY ALL ORDER BY collect_year, collect_month"""
YEARLY_SALES_SQL = _M + """SELECT collect_year, CAST(sum(total_sold) AS BIGINT) AS total_sold,
  CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, count(title) AS title_count
FROM sales_mart WHERE collect_year IS NOT NULL GROUP BY ALL"""
MONTH_OF_YEAR_SALES_SQL = _M + """SELECT collect_month, CAST(sum(total_sold) AS BIGINT) AS total_sold,
  CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue FROM sales_mart WHERE collect_month IS NOT NULL GROUP BY ALL"""
DASHBOARD_KPIS_SQL = _M + """SELECT count(*) AS total_rows, CAST(sum(total_sold) AS BIGINT) AS total_sold,
  CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, count(DISTINCT author_name) AS total_authors,
  count(DISTINCT category_2) AS total_categories FROM sales_mart"""
TOP_BOOKS_SQL = _M + """SELECT title, author_name, category_2 AS category, total_sold, total_revenue, avg_rating, record_count
FROM sales_mart ORDER BY total_sold DESC NULLS LAST, title, author_name, category_2, collect_year, collect_month, total_revenue LIMIT 50"""
TOP_BESTSELLERS_SQL = _M + """SELECT title, total_sold, author_name, collect_year FROM sales_mart
ORDER BY total_sold DESC NULLS LAST, title, author_name, collect_year, collect_month LIMIT 10"""
TOP_REVENUE_BOOKS_SQL = _M + """SELECT title, total_revenue, author_name, total_sold FROM sales_mart
ORDER BY total_revenue DESC NULLS LAST, title, author_name, total_sold, collect_year, collect_month LIMIT 10"""
CATEGORY_DISTRIBUTION_SQL = _M + """SELECT category_2, count(*) AS row_count FROM sales_mart WHERE category_2 IS NOT NULL
GROUP BY category_2 ORDER BY row_count DESC, category_2 LIMIT 15"""
TOP_AUTHORS_SQL = _M + """SELECT author_name, CAST(sum(total_sold) AS BIGINT) AS total_sold,
  CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, count(title) AS title_count
FROM sales_mart WHERE author_name IS NOT NULL GROUP BY author_name ORDER BY total_sold DESC NULLS LAST, author_name LIMIT 10"""
REVENUE_GROWTH_SQL = _M + """, m AS (
  SELECT collect_year, collect_month, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS monthly_revenue,
         collect_year * 12 + collect_month - 1 AS idx FROM sales_mart GROUP BY ALL)
SELECT a.collect_year, a.collect_month, a.monthly_revenue, b.monthly_revenue AS prev_revenue,
  CASE WHEN b.monthly_revenue IS NULL OR b.monthly_revenue = 0 THEN 0.0
       ELSE CAST(a.monthly_revenue - b.monthly_revenue AS DOUBLE) / CAST(b.monthly_revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1 ORDER BY 1, 2"""
BI_MEASURES_SQL = _M + """SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(sum(total_sold) AS BIGINT) AS total_sold,
  avg(avg_rating) AS avg_rating, count(DISTINCT author_name) AS distinct_authors,
  CASE WHEN coalesce(sum(total_sold), 0) = 0 THEN 0.0 ELSE CAST(sum(total_revenue) AS DOUBLE) / sum(total_sold) END AS weighted_avg_price,
  (SELECT title FROM sales_mart ORDER BY total_sold DESC, title NULLS LAST LIMIT 1) AS top_title
FROM sales_mart"""
CATEGORY_PERIOD_MATRIX_SQL = _M + """SELECT category_2,
  CAST(sum(CASE WHEN collect_year = 2024 THEN total_revenue END) AS DECIMAL(38,2)) AS revenue_2024,
  CAST(sum(CASE WHEN collect_year = 2025 THEN total_revenue END) AS DECIMAL(38,2)) AS revenue_2025
FROM sales_mart WHERE category_2 IS NOT NULL GROUP BY category_2"""
PRICE_SEGMENTS_SQL = _M + """SELECT collect_year, collect_month, category,
  CASE WHEN price_per_book >= 500000 THEN '500k_plus' WHEN price_per_book >= 200000 THEN '200k_500k'
       WHEN price_per_book >= 100000 THEN '100k_200k' WHEN price_per_book >= 50000 THEN '50k_100k'
       ELSE 'under_50k' END AS segment,
  count(*) AS row_count, CAST(sum(total_sold) AS BIGINT) AS total_sold, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM sales_extract GROUP BY ALL"""
REVENUE_SHARE_SQL = _M + """, g AS (
  SELECT 'category' AS dimension, category_2 AS value, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue FROM sales_mart GROUP BY 2
  UNION ALL
  SELECT 'author', author_name, CAST(sum(total_revenue) AS DECIMAL(38,2)) FROM sales_mart GROUP BY 2),
t AS (SELECT sum(total_revenue) AS grand FROM sales_mart)
SELECT dimension, value, revenue,
  CASE WHEN grand <> 0 THEN CAST(revenue AS DOUBLE) / CAST(grand AS DOUBLE) END AS share,
  CAST(row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC NULLS LAST, value NULLS LAST) AS INTEGER) AS rank
FROM g, t"""
SLICE_MART_SQL = _M + """SELECT * FROM sales_extract WHERE category = 'VĂN HỌC' AND collect_year = 2025
  AND price_per_book >= 50000 AND price_per_book <= 200000"""
DISCOUNT_PERFORMANCE_SQL = "WITH " + STAR_CTE + """
SELECT CAST(year(time_collect) AS INTEGER) AS collect_year, CAST(month(time_collect) AS INTEGER) AS collect_month,
  CAST(sum(discount_price * sold_count_numeric) AS DECIMAL(38,2)) AS revenue,
  CAST(sum(original_price * sold_count_numeric) AS DECIMAL(38,2)) AS list_revenue,
  1 - CAST(sum(discount_price * sold_count_numeric) AS DOUBLE) / CAST(sum(original_price * sold_count_numeric) AS DOUBLE) AS discount_rate
FROM obs WHERE date_id IS NOT NULL AND sold_count_numeric > 0 AND discount_price > 0 AND original_price > 0 GROUP BY ALL"""

# The one-row-per-url catalogue: first row by batch, time (NULL last), then all columns.
CATALOGUE_CTE = """
catalogue AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY load_batch, time_collect NULLS LAST, title NULLS LAST,
      author NULLS LAST, publisher NULLS LAST, supplier NULLS LAST, category_1 NULLS LAST, category_2 NULLS LAST,
      category_3 NULLS LAST, original_price NULLS LAST, discount_price NULLS LAST, discount_percent NULLS LAST,
      rating NULLS LAST, rating_count NULLS LAST, sold_count NULLS LAST, sold_count_numeric NULLS LAST,
      publish_year NULLS LAST, language NULLS LAST, page_count NULLS LAST, weight NULLS LAST, dimensions NULLS LAST,
      url_img NULLS LAST) AS rn
    FROM staging_books) WHERE rn = 1
)"""
_C = "WITH " + CATALOGUE_CTE + "\n"
_PRICE = "CASE WHEN discount_price > 0 THEN discount_price ELSE original_price END"

CATALOG_STATISTICS_SQL = _C + f"""SELECT count(*) AS total_books,
  count(*) FILTER (WHERE discount_price > 0 OR original_price > 0) AS books_with_price,
  count(*) FILTER (WHERE author IS NOT NULL AND author <> '') AS books_with_author,
  count(*) FILTER (WHERE publisher IS NOT NULL AND publisher <> '') AS books_with_publisher,
  coalesce(round_even(CAST(sum({_PRICE}) FILTER (WHERE discount_price > 0 OR original_price > 0) AS DOUBLE)
     / count({_PRICE}) FILTER (WHERE discount_price > 0 OR original_price > 0), 0), 0.0) AS average_price
FROM catalogue"""
CATEGORY_STATS_SQL = _C + f"""SELECT category_1, count(*) AS total_books,
  CAST(sum({_PRICE}) AS DOUBLE) / count({_PRICE}) AS avg_price, CAST(sum(rating) AS DOUBLE) / count(rating) AS avg_rating
FROM catalogue WHERE category_1 IS NOT NULL AND category_1 <> '' GROUP BY category_1 ORDER BY total_books DESC, category_1"""
PUBLISHER_STATS_SQL = _C + f"""SELECT publisher, count(*) AS total_books, CAST(sum({_PRICE}) AS DOUBLE) / count({_PRICE}) AS avg_price
FROM catalogue WHERE publisher IS NOT NULL AND publisher <> '' GROUP BY publisher ORDER BY total_books DESC, publisher LIMIT 20"""
TOP_VALUES_SQL = _C + """, c AS (
  SELECT 'category_1' AS field, category_1 AS value, count(*) AS row_count FROM catalogue
  WHERE category_1 IS NOT NULL AND category_1 <> '' GROUP BY 2
  UNION ALL
  SELECT 'publisher', publisher, count(*) FROM catalogue WHERE publisher IS NOT NULL AND publisher <> '' GROUP BY 2)
SELECT field, value, row_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY field ORDER BY row_count DESC, value) AS rank FROM c) WHERE rank <= 5"""
BOOKS_NEWEST_FIRST_SQL = _C + """SELECT row_number() OVER (ORDER BY load_batch DESC, time_collect DESC NULLS LAST, url) AS position,
  url, title, author, publisher, discount_price, original_price, load_batch AS created_batch, time_collect FROM catalogue"""
SEARCH_BOOKS_SQL = _C + f"""SELECT title, author, publisher, category_1, CAST({_PRICE} AS DECIMAL(15,2)) AS price, rating, url
FROM catalogue
WHERE (lower(title) LIKE '%mùa%' OR lower(author) LIKE '%mùa%' OR lower(publisher) LIKE '%mùa%')
  AND {_PRICE} >= 50000 AND {_PRICE} <= 200000 AND rating >= 4
ORDER BY rating DESC NULLS LAST, price NULLS LAST, url NULLS LAST LIMIT 50"""
TOP_AUTHORS_BY_UNITS_SQL = """SELECT author, CAST(sum(sold_count_numeric) AS BIGINT) AS units FROM staging_books
WHERE author IS NOT NULL GROUP BY author ORDER BY units DESC NULLS LAST, author LIMIT 5"""
AVG_PRICE_BY_CATEGORY_SQL = """SELECT category_1, CAST(sum(discount_price) AS DOUBLE) / count(discount_price) AS avg_discount_price
FROM staging_books WHERE category_1 IS NOT NULL GROUP BY category_1"""
ENRICH_FACT_SQL = """SELECT url, time_collect AS crawl_time, load_batch, 'staging_books' AS source,
  CAST(sold_count_numeric * discount_price AS DECIMAL(26,2)) AS revenue,
  coalesce(discount_price > 0 AND discount_price < original_price, false) AS is_on_sale,
  coalesce(sold_count_numeric >= 1000, false) AS is_bestseller FROM staging_books"""
CRAWL_RUN_METRICS_SQL = """WITH a AS (SELECT DISTINCT * FROM crawl_attempts),
r AS (
  SELECT run_id, min(started_at) AS start_time, max(coalesce(ended_at, started_at)) AS end_time,
    min(category_path) AS category_crawled, min(page_no) || '-' || max(page_no) AS page_range, count(*) AS total_found,
    count(*) FILTER (WHERE status = 'inserted') AS inserted, count(*) FILTER (WHERE status = 'updated') AS updated,
    count(*) FILTER (WHERE status = 'skipped') AS skipped, count(*) FILTER (WHERE status = 'failed') AS failed
  FROM a GROUP BY run_id)
SELECT run_id, start_time, end_time, CAST(date_diff('second', start_time, end_time) AS BIGINT) AS duration_seconds,
  category_crawled, page_range, total_found, inserted, updated, skipped, failed,
  CASE WHEN date_diff('second', start_time, end_time) <> 0 THEN (inserted + updated) / date_diff('second', start_time, end_time) END AS records_per_second,
  CASE WHEN inserted + updated <> 0 THEN date_diff('second', start_time, end_time) / (inserted + updated) END AS seconds_per_record,
  CASE WHEN failed = 0 THEN 'SUCCESS' WHEN inserted + updated = 0 THEN 'FAILED' ELSE 'PARTIAL' END AS status
FROM r"""
