"""Listing jobs: current items, category and daily summaries, price changes,
marketplace codes, search, category samples and key conflicts.

Each job takes a session and the folder holding the landed tables.  The
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketpulse.operators import listings, validation
from marketpulse.plans.checks_sql import LISTING_CHECKS_SQL
from marketpulse.sources.tables import RAW_LISTINGS, SEARCH_TERMS, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_LISTINGS)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.valid_listings(_raw(spark, data_dir))


def current_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.latest_products(_valid(spark, data_dir))


LATEST_PRODUCTS_CTE = """,
latest AS (
  SELECT item_id, record_id, title, round(price, 2) AS price, currency, category, seller, collected_at,
         partition_date, 1 AS rn
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY collected_at DESC, record_id DESC) AS r
        FROM valid_listings) WHERE r = 1
)"""


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid observation of every listed item."""
    return current_items(spark, data_dir)


LATEST_PRODUCTS_SQL = "WITH " + LISTING_CHECKS_SQL + LATEST_PRODUCTS_CTE + "\nSELECT * FROM latest"


def product_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listing prices and sellers per category."""
    return listings.product_category_summary(current_items(spark, data_dir))


PRODUCT_CATEGORY_SUMMARY_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + LATEST_PRODUCTS_CTE
    + """
SELECT category, count(*)::BIGINT AS product_count, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, count(DISTINCT seller)::BIGINT AS unique_sellers, max(collected_at) AS last_updated
FROM latest WHERE category IS NOT NULL GROUP BY category"""
)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five most frequent categories among valid listings."""
    return listings.top_categories(_valid(spark, data_dir))


def _top_sql(key: str) -> str:
    return (
        "WITH "
        + LISTING_CHECKS_SQL
        + f""",
counts AS (SELECT partition_date, {key}, count(*)::BIGINT AS listing_count FROM valid_listings
           WHERE {key} IS NOT NULL GROUP BY partition_date, {key}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY partition_date ORDER BY listing_count DESC, {key} ASC)::INTEGER AS rank
           FROM counts)
SELECT partition_date, rank, {key}, listing_count FROM ranked WHERE rank <= 5"""
    )


TOP_CATEGORIES_SQL = _top_sql("category")


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the five sellers with the most valid listings."""
    return listings.top_sellers(_valid(spark, data_dir))


TOP_SELLERS_SQL = _top_sql("seller")


def daily_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, count and price range of the valid listings (zeros on days without any)."""
    return listings.daily_product_stats(validation.checked_listings(_raw(spark, data_dir)))


DAILY_PRODUCT_STATS_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + """
SELECT partition_date, count(*) FILTER (WHERE NOT blocked)::BIGINT AS count,
       coalesce(avg(price) FILTER (WHERE NOT blocked), 0) AS avg_price,
       coalesce(min(price) FILTER (WHERE NOT blocked), 0) AS min_price,
       coalesce(max(price) FILTER (WHERE NOT blocked), 0) AS max_price
FROM listing_flagged GROUP BY partition_date"""
)


def daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and category, price level and seller spread of valid listings."""
    return listings.daily_category_prices(_valid(spark, data_dir))


DAILY_CATEGORY_PRICES_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + """
SELECT partition_date, category, count(*)::BIGINT AS listing_count, count(DISTINCT item_id)::BIGINT AS item_count,
       count(DISTINCT seller)::BIGINT AS seller_count, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price
FROM valid_listings WHERE category IS NOT NULL GROUP BY partition_date, category"""
)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's price from one valid observation to the next."""
    return listings.listing_price_changes(_valid(spark, data_dir))


LISTING_PRICE_CHANGES_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + """,
prev AS (SELECT record_id, item_id, collected_at, price,
                lag(price) OVER (PARTITION BY item_id ORDER BY collected_at, record_id) AS prev_price
         FROM valid_listings)
SELECT record_id, item_id, collected_at, price, prev_price, price - prev_price AS price_change,
       CASE WHEN prev_price <> 0 THEN (price - prev_price) / prev_price * 100 END AS change_percent
FROM prev"""
)


def listing_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketplace category and condition codes of each raw listing."""
    return listings.listing_codes(_raw(spark, data_dir))


LISTING_CODES_SQL = """
SELECT record_id,
  CASE category WHEN 'Electronics' THEN '58058' WHEN 'Computers' THEN '58058' WHEN 'Cell Phones' THEN '15032'
    WHEN 'Video Games' THEN '1249' WHEN 'Home & Garden' THEN '11700' WHEN 'Fashion' THEN '11450'
    WHEN 'Sports' THEN '888' WHEN 'Automotive' THEN '6000' ELSE '58058' END AS category_id,
  CASE condition WHEN 'New' THEN '1000' WHEN 'Used' THEN '3000' WHEN 'Refurbished' THEN '2000'
    WHEN 'For parts or not working' THEN '7000' ELSE '1000' END AS condition_id
FROM raw_listings"""

# The search the registered query runs: a category, keywords from its search terms and the default condition.
DEFAULT_SEARCH = {"category": "Electronics", "keywords": "smart watch", "limit": 50, "condition": "New"}


def search_listings(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_SEARCH["category"],
    keywords: str = DEFAULT_SEARCH["keywords"],
    limit: int = DEFAULT_SEARCH["limit"],
    condition: str = DEFAULT_SEARCH["condition"],
) -> DataFrame:
    """Stored valid listings matching category, condition and keywords, newest first."""
    return listings.search_listings(_valid(spark, data_dir), category, keywords, limit, condition)


_CATEGORY_CODE_SQL = """CASE category WHEN 'Electronics' THEN '58058' WHEN 'Computers' THEN '58058' WHEN 'Cell Phones' THEN '15032'
    WHEN 'Video Games' THEN '1249' WHEN 'Home & Garden' THEN '11700' WHEN 'Fashion' THEN '11450'
    WHEN 'Sports' THEN '888' WHEN 'Automotive' THEN '6000' ELSE '58058' END"""
_CONDITION_CODE_SQL = """CASE condition WHEN 'New' THEN '1000' WHEN 'Used' THEN '3000' WHEN 'Refurbished' THEN '2000'
    WHEN 'For parts or not working' THEN '7000' ELSE '1000' END"""

SEARCH_LISTINGS_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + f""",
matched AS (SELECT * FROM valid_listings
            WHERE {_CATEGORY_CODE_SQL} = '58058' AND {_CONDITION_CODE_SQL} = '1000'
              AND contains(lower(title), 'smart') AND contains(lower(title), 'watch'))
SELECT (row_number() OVER (ORDER BY collected_at DESC, record_id DESC))::INTEGER AS rank, record_id, item_id, title,
       category, condition, collected_at
FROM matched ORDER BY collected_at DESC, record_id DESC LIMIT 50"""
)


def category_sample(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = listings.DEFAULT_SAMPLE_CATEGORIES,
    products_per_category: int = 100,
) -> DataFrame:
    """Listings per category by its search terms, the quota split evenly across terms."""
    terms = read_table(spark, data_dir, SEARCH_TERMS)
    return listings.category_sample(_valid(spark, data_dir), terms, categories, products_per_category)


CATEGORY_SAMPLE_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + f""",
chosen AS (SELECT * FROM (VALUES ('Electronics'), ('Computers'), ('Cell Phones'), ('Video Games')) t(category)),
terms AS (
  SELECT c.category, coalesce(s.term, 'popular items') AS term
  FROM chosen c LEFT JOIN search_terms s ON s.category = c.category
),
quotas AS (SELECT *, least(100 // count(*) OVER (PARTITION BY category), 200) AS quota FROM terms),
coded AS (SELECT *, {_CATEGORY_CODE_SQL} AS code FROM valid_listings WHERE {_CONDITION_CODE_SQL} = '1000'),
quota_codes AS (SELECT q.*, {_CATEGORY_CODE_SQL.replace('category', 'q.category')} AS code FROM quotas q),
matched AS (
  SELECT q.category, q.term, q.quota, l.record_id, l.collected_at
  FROM coded l JOIN quota_codes q ON l.code = q.code
  WHERE list_bool_and(list_transform(list_filter(regexp_split_to_array(trim(q.term), '\\s+'), lambda w: length(w) > 0),
                                     lambda w: contains(lower(l.title), lower(w))))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category, term ORDER BY collected_at DESC, record_id DESC) AS rank
           FROM matched)
SELECT category, term, rank::INTEGER AS rank, record_id FROM ranked WHERE rank <= quota"""
)


def listing_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose (item_id, collected_at) repeats within their day or against earlier days."""
    return listings.listing_key_conflicts(_raw(spark, data_dir))


LISTING_KEY_CONFLICTS_SQL = """
WITH firsts AS (
  SELECT *, min(partition_date) OVER (PARTITION BY item_id, collected_at) AS first_day,
         min(record_id) OVER (PARTITION BY item_id, collected_at, partition_date) AS first_id
  FROM raw_listings
),
marked AS (
  SELECT record_id, item_id, collected_at, partition_date,
         CASE WHEN partition_date > first_day THEN 'stored' WHEN record_id > first_id THEN 'in_batch' ELSE 'none' END AS conflict
  FROM firsts
)
SELECT *, conflict = 'none' AS safe FROM marked"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's price level from week to week, whatever the mix of its listings."""
    return listings.category_price_index(validation.valid_listings(read_table(spark, data_dir, RAW_LISTINGS)))


CATEGORY_PRICE_INDEX_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + """,
p AS (SELECT category, item_id, upper(currency) AS cur, CAST(date_trunc('week', collected_at) AS DATE) AS w,
             arg_max(price, {'a': collected_at, 'b': record_id}) AS price
      FROM valid_listings WHERE price BETWEEN 0.01 AND 100000 GROUP BY ALL),
w AS (SELECT category, w, lag(w) OVER (PARTITION BY category ORDER BY w) AS pw FROM (SELECT DISTINCT category, w FROM p)),
c AS (SELECT w.category, w.w, w.pw, count(b.price) AS n, avg(ln(a.price / b.price)) AS l
      FROM w JOIN p a ON a.category = w.category AND a.w = w.w
      LEFT JOIN p b ON b.category = w.category AND b.w = w.pw AND b.item_id = a.item_id AND b.cur = a.cur GROUP BY ALL)
SELECT category, w AS week_start, pw AS previous_week, n::BIGINT AS matched_items, exp(l) AS price_ratio,
       100 * exp(sum(coalesce(l, 0)) OVER (PARTITION BY category ORDER BY w)) AS price_index FROM c"""
)
