"""Summary jobs: market overview, per-day collection summary, raw batch
metrics, table statistics and collection status.

The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import listings, market, monitoring, summaries, validation
from marketpulse.plans.checks_sql import ALL_CHECKS_SQL, LISTING_CHECKS_SQL, QUOTE_CHECKS_SQL, clean_number
from marketpulse.plans.listing_jobs import LATEST_PRODUCTS_CTE
from marketpulse.plans.market_jobs import LATEST_STOCKS_CTE
from marketpulse.sources.tables import LANDED_TABLES, QUOTES, RAW_LISTINGS, read_table


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows: current listings ('Products') and current quotes ('Stocks')."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    quotes = read_table(spark, data_dir, QUOTES)
    return summaries.market_overview(
        listings.latest_products(validation.valid_listings(raw)),
        market.latest_stocks(validation.valid_quotes(quotes)),
    )


MARKET_OVERVIEW_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + LATEST_PRODUCTS_CTE
    + ","
    + QUOTE_CHECKS_SQL
    + LATEST_STOCKS_CTE
    + """
SELECT 'Products' AS data_type, count(*)::BIGINT AS total_records, count(DISTINCT category)::BIGINT AS categories,
       avg(price) AS avg_price, max(collected_at) AS last_updated FROM latest
UNION ALL
SELECT 'Stocks', count(*)::BIGINT, count(DISTINCT sector)::BIGINT, avg(current_price), max(collected_at) FROM latest_quotes"""
)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the full collection summary with top lists and both quality scores."""
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    quotes = read_table(spark, data_dir, QUOTES)
    checked_l = validation.checked_listings(raw)
    checked_q = validation.checked_quotes(quotes)
    valid_l = validation.valid_listings(raw)
    return summaries.daily_summary(
        listings.daily_product_stats(checked_l),
        market.daily_stock_stats(checked_q),
        listings.top_categories(valid_l),
        listings.top_sellers(valid_l),
        market.top_movers(validation.valid_quotes(quotes)),
        validation.all_metrics(raw, quotes),
    )


DAILY_SUMMARY_SQL = (
    "WITH "
    + ALL_CHECKS_SQL
    + """,
days AS (SELECT partition_date FROM raw_listings UNION SELECT partition_date FROM quotes),
ps AS (SELECT partition_date, count(*) FILTER (WHERE NOT blocked) AS n, avg(price) FILTER (WHERE NOT blocked) AS a,
              min(price) FILTER (WHERE NOT blocked) AS lo, max(price) FILTER (WHERE NOT blocked) AS hi
       FROM listing_flagged GROUP BY partition_date),
ss AS (SELECT partition_date, count(*) FILTER (WHERE NOT blocked) AS n, avg(clean_price) FILTER (WHERE NOT blocked) AS a,
              avg(clean_change) FILTER (WHERE NOT blocked) AS c,
              count(*) FILTER (WHERE NOT blocked AND clean_change > 0) AS up,
              count(*) FILTER (WHERE NOT blocked AND clean_change < 0) AS down
       FROM quote_flagged GROUP BY partition_date),
cat_counts AS (SELECT partition_date, category, count(*) AS k FROM valid_listings WHERE category IS NOT NULL GROUP BY ALL),
cats AS (SELECT partition_date, list({'category': category, 'listing_count': k::BIGINT} ORDER BY r) AS l
         FROM (SELECT *, row_number() OVER (PARTITION BY partition_date ORDER BY k DESC, category) AS r FROM cat_counts)
         WHERE r <= 5 GROUP BY partition_date),
sel_counts AS (SELECT partition_date, seller, count(*) AS k FROM valid_listings WHERE seller IS NOT NULL GROUP BY ALL),
sels AS (SELECT partition_date, list({'seller': seller, 'listing_count': k::BIGINT} ORDER BY r) AS l
         FROM (SELECT *, row_number() OVER (PARTITION BY partition_date ORDER BY k DESC, seller) AS r FROM sel_counts)
         WHERE r <= 5 GROUP BY partition_date),
moves AS (SELECT partition_date, record_id, symbol, clean_change AS x FROM valid_quotes WHERE clean_change IS NOT NULL),
gain AS (SELECT partition_date, list({'symbol': symbol, 'day_change_percent': x} ORDER BY r) AS l
         FROM (SELECT *, row_number() OVER (PARTITION BY partition_date ORDER BY x DESC, record_id) AS r FROM moves)
         WHERE r <= 3 GROUP BY partition_date),
lose AS (SELECT partition_date, list({'symbol': symbol, 'day_change_percent': x} ORDER BY r) AS l
         FROM (SELECT *, row_number() OVER (PARTITION BY partition_date ORDER BY x ASC, record_id) AS r FROM moves)
         WHERE r <= 3 GROUP BY partition_date),
pq AS (SELECT partition_date, quality_score FROM metric_rows WHERE source = 'product_data'),
sq AS (SELECT partition_date, quality_score FROM metric_rows WHERE source = 'stock_data')
SELECT d.partition_date, coalesce(ps.n, 0)::BIGINT AS product_count, coalesce(ps.a, 0) AS avg_product_price,
       coalesce(ps.lo, 0) AS min_product_price, coalesce(ps.hi, 0) AS max_product_price,
       coalesce(cats.l, []) AS top_categories, coalesce(sels.l, []) AS top_sellers,
       coalesce(ss.n, 0)::BIGINT AS stock_count, coalesce(ss.a, 0) AS avg_stock_price, coalesce(ss.c, 0) AS avg_stock_change,
       coalesce(ss.up, 0)::BIGINT AS positive_movers, coalesce(ss.down, 0)::BIGINT AS negative_movers,
       coalesce(gain.l, []) AS top_gainers, coalesce(lose.l, []) AS top_losers,
       coalesce(pq.quality_score, 0) AS product_quality_score, coalesce(sq.quality_score, 0) AS stock_quality_score,
       (coalesce(pq.quality_score, 0) + coalesce(sq.quality_score, 0)) / 2 AS data_quality_overall
FROM days d LEFT JOIN ps USING (partition_date) LEFT JOIN ss USING (partition_date) LEFT JOIN cats USING (partition_date)
  LEFT JOIN sels USING (partition_date) LEFT JOIN gain USING (partition_date) LEFT JOIN lose USING (partition_date)
  LEFT JOIN pq USING (partition_date) LEFT JOIN sq USING (partition_date)"""
)


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and day, size and mean price of the raw batch before validation."""
    return summaries.batch_metrics(read_table(spark, data_dir, RAW_LISTINGS), read_table(spark, data_dir, QUOTES))


BATCH_METRICS_SQL = f"""
SELECT 'product_data' AS source, partition_date, count(*)::BIGINT AS row_count,
       coalesce(avg({clean_number('price')}), 0) AS avg_price, NULL::DOUBLE AS avg_change
FROM raw_listings GROUP BY partition_date
UNION ALL
SELECT 'stock_data', partition_date, count(*)::BIGINT, coalesce(avg({clean_number('current_price')}), 0),
       coalesce(avg({clean_number('day_change_percent')}), 0)
FROM quotes GROUP BY partition_date"""


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed table: rows, columns and latest collection time; unreadable tables report their error."""
    readers = {name: (lambda name=name: read_table(spark, data_dir, name)) for name in LANDED_TABLES}
    return summaries.table_stats(spark, readers)


def _table_stats_sql() -> str:
    with_time = {"raw_listings", "listing_responses", "quotes"}
    parts = []
    for name in LANDED_TABLES:
        last = "max(collected_at)" if name in with_time else "NULL::TIMESTAMP"
        parts.append(
            f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, "
            f"(SELECT count(*) FROM (DESCRIBE {name}))::BIGINT AS column_count, {last} AS last_collected_at, "
            f"NULL::VARCHAR AS error FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_STATS_SQL = _table_stats_sql()


def last_run_time(spark: SparkSession, data_dir: str) -> dt.datetime:
    """The run time of the newest collected day: midnight after the greatest partition_date."""
    last = (
        read_table(spark, data_dir, RAW_LISTINGS).select("partition_date")
        .union(read_table(spark, data_dir, QUOTES).select("partition_date"))
        .agg(F.max("partition_date"))
        .first()[0]
    ) or dt.date(1970, 1, 1)
    return dt.datetime.combine(last + dt.timedelta(days=1), dt.time())


def collection_status(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Per stored raw table: rows, last update, age and freshness, and the overall status.

    ``as_of`` defaults to the run time of the newest collected day.
    """
    if as_of is None:
        as_of = last_run_time(spark, data_dir)
    tables = {RAW_LISTINGS: read_table(spark, data_dir, RAW_LISTINGS), QUOTES: read_table(spark, data_dir, QUOTES)}
    return monitoring.collection_status(tables, as_of)


COLLECTION_STATUS_SQL = """
WITH run_clock AS (SELECT max(d) + INTERVAL 1 DAY AS t FROM (SELECT max(partition_date) AS d FROM raw_listings
                                                         UNION ALL SELECT max(partition_date) FROM quotes)),
stats AS (
  SELECT 'raw_listings' AS table_name, count(*)::BIGINT AS row_count, max(collected_at) AS last_update FROM raw_listings
  UNION ALL SELECT 'quotes', count(*)::BIGINT, max(collected_at) FROM quotes
)
SELECT table_name, row_count, last_update,
       round(epoch_us((SELECT t FROM run_clock) - last_update) / 3600000000.0, 2) AS hours_ago,
       epoch_us((SELECT t FROM run_clock) - last_update) / 3600000000.0 < 24 AS is_fresh, 'healthy' AS status
FROM stats WHERE row_count > 0"""
