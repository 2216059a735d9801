"""Market jobs: current quotes, sector and market summaries, movers, company
reports and price-bar views.

Each job takes a session and the folder holding the landed tables.  The
``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import market, validation
from marketpulse.plans.checks_sql import QUOTE_CHECKS_SQL, clean_number
from marketpulse.sources.bars import scan_price_bars as scan_bars
from marketpulse.sources.tables import (
    ANALYST_ACTIONS,
    COMPANY_PROFILES,
    EARNINGS_ESTIMATES,
    PRICE_BARS,
    QUOTES,
    WATCHLIST,
    read_table,
)


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, QUOTES)


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.valid_quotes(_quotes(spark, data_dir))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.latest_stocks(_valid(spark, data_dir))


LATEST_STOCKS_CTE = f""",
latest_quotes AS (
  SELECT symbol, record_id, sector, clean_price AS current_price, clean_change AS day_change_percent,
         clean_cap AS market_cap, volume, collected_at, 1 AS rn
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY collected_at DESC, record_id DESC) AS r
        FROM valid_quotes) WHERE r = 1
)"""


def latest_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid quote of every symbol."""
    return current_quotes(spark, data_dir)


LATEST_STOCKS_SQL = "WITH " + QUOTE_CHECKS_SQL + LATEST_STOCKS_CTE + "\nSELECT * FROM latest_quotes"


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current quotes per sector: movers, mean change and price, total market value."""
    return market.sector_performance(current_quotes(spark, data_dir))


SECTOR_PERFORMANCE_SQL = (
    "WITH "
    + QUOTE_CHECKS_SQL
    + LATEST_STOCKS_CTE
    + """
SELECT sector, count(*)::BIGINT AS company_count, avg(day_change_percent) AS avg_change_percent,
       count(*) FILTER (WHERE day_change_percent > 0)::BIGINT AS positive_movers,
       count(*) FILTER (WHERE day_change_percent < 0)::BIGINT AS negative_movers,
       avg(current_price) AS avg_price, sum(market_cap) AS total_market_cap, max(collected_at) AS last_updated
FROM latest_quotes WHERE sector IS NOT NULL GROUP BY sector"""
)

_DISTINCT_QUOTES_CTE = f"""
dq AS (
  SELECT * EXCLUDE (copy_no, day_change_percent, market_cap, current_price),
         {clean_number('day_change_percent')} AS day_change_percent,
         {clean_number('market_cap')} AS market_cap,
         {clean_number('current_price')} AS current_price
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS copy_no FROM quotes) WHERE copy_no = 1
)"""


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and sector of the unvalidated quotes: companies, mean change, total value."""
    return market.sector_rollup(validation.distinct_quotes(_quotes(spark, data_dir)))


SECTOR_ROLLUP_SQL = (
    "WITH "
    + _DISTINCT_QUOTES_CTE
    + """
SELECT partition_date, sector, list(symbol ORDER BY record_id) AS companies, count(*)::BIGINT AS company_count,
       avg(day_change_percent) AS avg_change, coalesce(sum(market_cap), 0) AS total_market_cap
FROM dq WHERE sector IS NOT NULL AND sector <> '' GROUP BY partition_date, sector"""
)


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, a summary of the unvalidated quote batch."""
    quotes = validation.distinct_quotes(_quotes(spark, data_dir))
    return market.market_summary(quotes, _table(spark, data_dir, WATCHLIST))


MARKET_SUMMARY_SQL = (
    "WITH "
    + _DISTINCT_QUOTES_CTE
    + """,
q AS (SELECT dq.*, w.segment FROM dq LEFT JOIN watchlist w ON dq.symbol = w.symbol)
SELECT partition_date, count(*)::BIGINT AS total_companies,
       count(*) FILTER (WHERE segment = 'ecommerce')::BIGINT AS ecommerce_companies,
       count(*) FILTER (WHERE segment = 'tech')::BIGINT AS tech_companies,
       avg(day_change_percent) AS avg_day_change_percent,
       count(*) FILTER (WHERE day_change_percent > 0)::BIGINT AS positive_movers,
       count(*) FILTER (WHERE day_change_percent < 0)::BIGINT AS negative_movers,
       arg_max(symbol, (day_change_percent, -record_id)) FILTER (WHERE day_change_percent IS NOT NULL) AS highest_gainer_symbol,
       max(day_change_percent) AS highest_gainer_change,
       arg_min(symbol, (day_change_percent, record_id)) FILTER (WHERE day_change_percent IS NOT NULL) AS biggest_loser_symbol,
       min(day_change_percent) AS biggest_loser_change,
       arg_max(symbol, (volume, -record_id)) FILTER (WHERE volume IS NOT NULL) AS most_active_symbol,
       sum(volume)::BIGINT AS total_volume, max(collected_at) AS collected_at
FROM q GROUP BY partition_date"""
)


def daily_stock_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, count, mean price and change and movers of the valid quotes."""
    return market.daily_stock_stats(validation.checked_quotes(_quotes(spark, data_dir)))


DAILY_STOCK_STATS_SQL = (
    "WITH "
    + QUOTE_CHECKS_SQL
    + """
SELECT partition_date, count(*) FILTER (WHERE NOT blocked)::BIGINT AS count,
       coalesce(avg(clean_price) FILTER (WHERE NOT blocked), 0) AS avg_price,
       coalesce(avg(clean_change) FILTER (WHERE NOT blocked), 0) AS avg_change,
       count(*) FILTER (WHERE NOT blocked AND clean_change > 0)::BIGINT AS positive_movers,
       count(*) FILTER (WHERE NOT blocked AND clean_change < 0)::BIGINT AS negative_movers
FROM quote_flagged GROUP BY partition_date"""
)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the three largest and three smallest percent changes among valid quotes."""
    return market.top_movers(_valid(spark, data_dir))


TOP_MOVERS_SQL = (
    "WITH "
    + QUOTE_CHECKS_SQL
    + """,
moves AS (SELECT partition_date, record_id, symbol, clean_change AS day_change_percent FROM valid_quotes
          WHERE clean_change IS NOT NULL),
ranked AS (
  SELECT partition_date, 'gainer' AS kind,
         row_number() OVER (PARTITION BY partition_date ORDER BY day_change_percent DESC, record_id)::INTEGER AS rank,
         record_id, symbol, day_change_percent FROM moves
  UNION ALL
  SELECT partition_date, 'loser',
         row_number() OVER (PARTITION BY partition_date ORDER BY day_change_percent ASC, record_id)::INTEGER,
         record_id, symbol, day_change_percent FROM moves
)
SELECT * FROM ranked WHERE rank <= 3"""
)


def sector_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and sector, over each symbol's last valid quote of that day."""
    return market.sector_daily_trend(_valid(spark, data_dir))


SECTOR_DAILY_TREND_SQL = (
    "WITH "
    + QUOTE_CHECKS_SQL
    + """,
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition_date, symbol
                                                     ORDER BY collected_at DESC, record_id DESC) AS r
                        FROM valid_quotes) WHERE r = 1)
SELECT partition_date, sector, count(*)::BIGINT AS company_count, avg(clean_change) AS avg_change_percent,
       count(*) FILTER (WHERE clean_change > 0)::BIGINT AS positive_movers,
       count(*) FILTER (WHERE clean_change < 0)::BIGINT AS negative_movers,
       sum(clean_cap) AS total_market_cap
FROM last WHERE sector IS NOT NULL GROUP BY partition_date, sector"""
)


def quote_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes whose (symbol, partition_date, collected_at) repeats, and repeated deliveries."""
    return market.quote_key_conflicts(_quotes(spark, data_dir))


QUOTE_KEY_CONFLICTS_SQL = """
WITH d AS (SELECT record_id, any_value(symbol) AS symbol, any_value(partition_date) AS partition_date,
                  any_value(collected_at) AS collected_at, count(*) > 1 AS duplicate_delivery
           FROM quotes GROUP BY record_id),
m AS (SELECT *, CASE WHEN record_id > min(record_id) OVER (PARTITION BY symbol, partition_date, collected_at)
                     THEN 'in_batch' ELSE 'none' END AS conflict FROM d)
SELECT record_id, symbol, partition_date, collected_at, conflict, conflict = 'none' AS safe, duplicate_delivery FROM m"""


def tag_watchlist(spark: SparkSession, data_dir: str, tracked_only: bool = False) -> DataFrame:
    """Each company tagged e-commerce, tech or untracked, with its display name."""
    return market.tag_watchlist(
        _table(spark, data_dir, COMPANY_PROFILES), _table(spark, data_dir, WATCHLIST), tracked_only
    )


TAG_WATCHLIST_SQL = """
SELECT coalesce(p.symbol, w.symbol) AS symbol, w.segment, w.symbol IS NOT NULL AS tracked,
       coalesce(w.company_name, p.longName, coalesce(p.symbol, w.symbol)) AS company_name
FROM company_profiles p FULL OUTER JOIN watchlist w ON p.symbol = w.symbol"""


def financial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's profile figures grouped into five report sections."""
    return market.financial_metrics(_table(spark, data_dir, COMPANY_PROFILES), _table(spark, data_dir, WATCHLIST))


def _struct_sql(fields) -> str:
    inner = ", ".join(f"{out} := {src}" for out, src in fields)
    return "struct_pack(" + inner + ")"


FINANCIAL_METRICS_SQL = (
    "SELECT p.symbol, coalesce(w.company_name, p.longName, p.symbol) AS company_name, "
    + ", ".join(f"{_struct_sql(fields)} AS {section}" for section, fields in market.FINANCIAL_SECTIONS)
    + " FROM company_profiles p LEFT JOIN watchlist w ON p.symbol = w.symbol"
)


def earnings_calendar(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Each chosen symbol's first listed earnings date with estimates and company name."""
    return market.earnings_calendar(
        _table(spark, data_dir, EARNINGS_ESTIMATES),
        _table(spark, data_dir, COMPANY_PROFILES),
        _table(spark, data_dir, WATCHLIST),
        symbols,
    )


EARNINGS_CALENDAR_SQL = """
WITH e AS (SELECT * FROM earnings_estimates WHERE symbol IN (SELECT symbol FROM watchlist)),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY earnings_date,
                         eps_estimate DESC NULLS LAST, revenue_estimate DESC NULLS LAST) AS r FROM e) WHERE r = 1)
SELECT f.symbol, coalesce(w.company_name, p.longName, f.symbol) AS company_name, f.earnings_date,
       f.eps_estimate, f.revenue_estimate
FROM first f LEFT JOIN watchlist w ON f.symbol = w.symbol LEFT JOIN company_profiles p ON f.symbol = p.symbol"""


def latest_recommendation(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Each chosen symbol's most recent analyst action."""
    return market.latest_recommendation(
        _table(spark, data_dir, ANALYST_ACTIONS), _table(spark, data_dir, WATCHLIST), symbols
    )


LATEST_RECOMMENDATION_SQL = """
WITH a AS (SELECT * FROM analyst_actions WHERE symbol IN (SELECT symbol FROM watchlist)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY action_date DESC,
                        firm ASC NULLS LAST, to_grade ASC NULLS LAST) AS r FROM a) WHERE r = 1)
SELECT symbol, action_date, coalesce(firm, 'Unknown') AS firm, coalesce(action, 'Unknown') AS action,
       coalesce(from_grade, '') AS from_grade, coalesce(to_grade, '') AS to_grade
FROM last"""

_DISTINCT_BARS_CTE = """
bars AS (
  SELECT symbol, bar_date, open_price, high_price, low_price, close_price, adj_close, volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_date
                                     ORDER BY close_price DESC NULLS LAST, open_price DESC NULLS LAST,
                                              high_price DESC NULLS LAST, low_price DESC NULLS LAST,
                                              adj_close DESC NULLS LAST, volume DESC NULLS LAST) AS copy_no
        FROM price_bars) WHERE copy_no = 1
)"""


def last_bar_time(spark: SparkSession, data_dir: str) -> dt.datetime | None:
    """The newest bar_date: one scalar, the default evaluation time of bar views."""
    return _table(spark, data_dir, PRICE_BARS).agg(F.max("bar_date")).first()[0]


def quote_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Each symbol's current quote from its last two bars and its profile (as of the newest bar by default)."""
    return market.quote_snapshot(
        _table(spark, data_dir, PRICE_BARS),
        _table(spark, data_dir, COMPANY_PROFILES),
        _table(spark, data_dir, WATCHLIST),
        as_of,
    )


QUOTE_SNAPSHOT_SQL = (
    "WITH "
    + _DISTINCT_BARS_CTE
    + """,
ordered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS n,
                   lead(close_price) OVER (PARTITION BY symbol ORDER BY bar_date DESC) AS prior_close FROM bars),
last AS (SELECT o.*, coalesce(p."previousClose", o.prior_close, o.close_price) AS prev, p.currency AS pc,
                p."marketCap" AS market_cap, p.sector, coalesce(w.company_name, p."longName", o.symbol) AS company_name
         FROM ordered o LEFT JOIN company_profiles p ON o.symbol = p.symbol LEFT JOIN watchlist w ON o.symbol = w.symbol
         WHERE n = 1)
SELECT symbol, bar_date, company_name, close_price AS current_price, prev AS previous_close,
       close_price - prev AS day_change,
       CASE WHEN prev = 0 THEN 0.0 ELSE (close_price - prev) / prev * 100 END AS day_change_percent,
       volume, coalesce(pc, 'USD') AS currency, market_cap, sector
FROM last"""
)


def quote_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quote per symbol and trading day from the bar history and profiles."""
    return market.quote_backfill(_table(spark, data_dir, PRICE_BARS), _table(spark, data_dir, COMPANY_PROFILES))


QUOTE_BACKFILL_SQL = (
    "WITH "
    + _DISTINCT_BARS_CTE
    + """,
withprev AS (SELECT b.*, coalesce(lag(close_price) OVER (PARTITION BY b.symbol ORDER BY bar_date), p."previousClose",
                                   close_price) AS prev
             FROM bars b LEFT JOIN company_profiles p ON b.symbol = p.symbol)
SELECT symbol, bar_date, close_price AS current_price, prev AS previous_close, close_price - prev AS day_change,
       CASE WHEN prev = 0 THEN 0.0 ELSE (close_price - prev) / prev * 100 END AS day_change_percent, volume
FROM withprev"""
)


def resample_bars(spark: SparkSession, data_dir: str, interval: str = "1wk") -> DataFrame:
    """Daily bars rolled up to weekly (default) or monthly bars per symbol."""
    return market.resample_bars(_table(spark, data_dir, PRICE_BARS), interval)


RESAMPLE_BARS_SQL = (
    "WITH "
    + _DISTINCT_BARS_CTE
    + """
SELECT symbol, date_trunc('week', bar_date)::TIMESTAMP AS bucket_start, arg_min_null(open_price, bar_date) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price, arg_max_null(close_price, bar_date) AS close_price,
       arg_max_null(adj_close, bar_date) AS adj_close, sum(volume)::BIGINT AS volume, count(*)::BIGINT AS bar_count
FROM bars GROUP BY symbol, date_trunc('week', bar_date)"""
)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the return from each bar's close to the next."""
    return market.daily_returns(_table(spark, data_dir, PRICE_BARS))


DAILY_RETURNS_SQL = (
    "WITH "
    + _DISTINCT_BARS_CTE
    + """,
p AS (SELECT symbol, bar_date, close_price, lag(close_price) OVER (PARTITION BY symbol ORDER BY bar_date) AS prev_close
      FROM bars)
SELECT *, CASE WHEN prev_close <> 0 THEN close_price / prev_close - 1 END AS daily_return FROM p"""
)


def scan_price_bars(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] | None = None,
    period: str = "1mo",
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Bars of the chosen symbols (the watchlist by default) over a look-back period.

    ``as_of`` defaults to the newest bar, so the default view is the last month of history.
    """
    bars = _table(spark, data_dir, PRICE_BARS)
    if as_of is None:
        as_of = last_bar_time(spark, data_dir) or dt.datetime(1970, 1, 1)
    chosen = market.chosen_symbols(spark, symbols, _table(spark, data_dir, WATCHLIST))
    return scan_bars(bars, chosen, period, as_of)


SCAN_PRICE_BARS_SQL = """
SELECT symbol, bar_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM price_bars
WHERE symbol IN (SELECT symbol FROM watchlist)
  AND bar_date <= (SELECT max(bar_date) FROM price_bars)
  AND bar_date >= (SELECT max(bar_date) FROM price_bars) - INTERVAL 1 MONTH"""


def symbol_performance(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None, period: str = "1mo", as_of: dt.datetime | None = None
) -> DataFrame:
    """Return, volatility and deepest fall of each symbol (all by default) over a look-back period."""
    bars = _table(spark, data_dir, PRICE_BARS)
    as_of = as_of or last_bar_time(spark, data_dir) or dt.datetime(1970, 1, 1)
    chosen = market.chosen_symbols(spark, symbols, bars.select("symbol").distinct())
    return market.symbol_performance(scan_bars(bars, chosen, period, as_of))


SYMBOL_PERFORMANCE_SQL = """
WITH b AS (SELECT symbol, bar_date, max(close_price) AS c FROM price_bars
           WHERE close_price > 0 AND isfinite(close_price) AND bar_date >= (SELECT max(bar_date) FROM price_bars) - INTERVAL 1 MONTH
           GROUP BY ALL),
m AS (SELECT *, c / lag(c) OVER w - 1 AS g, c / max(c) OVER w - 1 AS below FROM b WINDOW w AS (PARTITION BY symbol ORDER BY bar_date))
SELECT symbol, count(*)::BIGINT AS bar_count, arg_min(c, bar_date) AS first_close, arg_max(c, bar_date) AS last_close,
       arg_max(c, bar_date) / arg_min(c, bar_date) - 1 AS total_return, stddev_samp(g) AS volatility, min(below) AS max_drawdown
FROM m GROUP BY symbol"""


def analyst_track_record(spark: SparkSession, data_dir: str, horizon: int = 20) -> DataFrame:
    """Share-price moves after each analyst firm's actions."""
    return market.analyst_track_record(_table(spark, data_dir, ANALYST_ACTIONS), _table(spark, data_dir, PRICE_BARS), horizon)


USABLE_CLOSES_CTE = """
b AS (SELECT symbol, bar_date, max(close_price) AS c FROM price_bars
      WHERE close_price > 0 AND isfinite(close_price) GROUP BY ALL)"""

ANALYST_TRACK_RECORD_SQL = (
    "WITH "
    + USABLE_CLOSES_CTE
    + """,
m AS (SELECT symbol, bar_date, lead(c, 20) OVER (PARTITION BY symbol ORDER BY bar_date) / c - 1 AS g FROM b),
a AS (SELECT DISTINCT * FROM analyst_actions),
r AS (SELECT a.firm, a.action, m.g FROM a ASOF LEFT JOIN m
      ON a.symbol = m.symbol AND date_trunc('day', a.action_date) > m.bar_date)
SELECT coalesce(firm, 'Unknown') AS firm, coalesce(action, 'Unknown') AS action, count(*) AS action_count,
       count(g) AS measured_count, avg(g) AS avg_return, median(g) AS median_return,
       avg(CASE WHEN g > 0 THEN 1.0 WHEN g IS NOT NULL THEN 0.0 END) AS rise_share
FROM r GROUP BY coalesce(firm, 'Unknown'), coalesce(action, 'Unknown')"""
)


def market_peers(
    spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None, peers: int = 10, min_returns: int = 20
) -> DataFrame:
    """The companies whose share prices move most like those of the chosen ones (the watchlist by default)."""
    chosen = market.chosen_symbols(spark, symbols, _table(spark, data_dir, WATCHLIST))
    return market.market_peers(_table(spark, data_dir, PRICE_BARS), chosen, peers, min_returns)


MARKET_PEERS_SQL = (
    "WITH "
    + USABLE_CLOSES_CTE
    + """,
r AS (SELECT symbol, bar_date, lag(bar_date) OVER w AS since, c / lag(c) OVER w - 1 AS g FROM b
      WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
p AS (SELECT x.symbol, y.symbol AS peer_symbol, corr(x.g, y.g) AS correlation, count(*) AS common_returns
      FROM r x JOIN r y ON x.bar_date = y.bar_date AND x.since = y.since AND x.symbol <> y.symbol
      WHERE x.symbol IN (SELECT symbol FROM watchlist)
      GROUP BY ALL HAVING count(*) >= 20 AND min(x.g) < max(x.g) AND min(y.g) < max(y.g))
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer_symbol) AS rank, peer_symbol,
       correlation, common_returns
FROM p QUALIFY rank <= 10"""
)
