"""Jobs that store tables: ingestion, conforming, validation, the daily run and
the current-item merge.

Each job writes into a store folder (a fresh one under the shared checkpoint
root unless the caller names one) and returns what it reads back.  Day tables
are written with dynamic partition overwrite, so rerunning a day replaces
exactly that day's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketpulse.functions.columns import run_time
from marketpulse.operators import conform, listings, market, summaries, validation
from marketpulse.operators.rules import LISTING_RULES, PRODUCT_SOURCE, QUOTE_RULES, STOCK_SOURCE
from marketpulse.plans.checks_sql import ALL_CHECKS_SQL, clean_number
from marketpulse.plans.storage import (
    DAY,
    read_stored,
    store_for,
    table_location,
    warn_low_scores,
    write_and_read_days,
    write_days,
    write_table,
)
from marketpulse.sources import payloads
from marketpulse.sources.tables import LISTING_RESPONSES, QUOTES, RAW_LISTINGS, WATCHLIST, read_table


def ingest_listing_responses(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Flatten landed search responses into raw listing rows stored by day.

    Unparseable bodies are set aside in their own table with their response id.
    """
    store = store_for(spark, "ingest_listing_responses", store)
    responses = read_table(spark, data_dir, LISTING_RESPONSES)
    write_days(payloads.unparseable_bodies(responses), store, "unparseable_responses", processed=responses)
    return write_and_read_days(payloads.ingest_listing_responses(responses), store, "raw_listings", responses)


QUOTE_STATUS_COLUMNS = ("record_id", "partition_date", "stored", "reject_reason")


def ingest_quotes(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit distinct landed quotes to the stored types; store those that fit, set aside the rest."""
    store = store_for(spark, "ingest_quotes", store)
    quotes = validation.distinct_quotes(read_table(spark, data_dir, QUOTES))
    fitted = conform.conform_quotes(quotes)
    kept, rejects = conform.stored_quotes(fitted), conform.rejected_quotes(fitted, quotes.columns)
    write_days(kept, store, "raw_stock_data", processed=quotes)
    write_days(rejects, store, "quote_rejects", processed=quotes)
    back_kept = read_stored(spark, store, "raw_stock_data", kept).select(
        "record_id", DAY, F.lit(True).alias("stored"), F.lit(None).cast("string").alias("reject_reason")
    )
    back_rejects = read_stored(spark, store, "quote_rejects", rejects).select(
        "record_id", DAY, F.lit(False).alias("stored"), "reject_reason"
    )
    return back_kept.unionByName(back_rejects)


CONFORMED_LISTING_COLUMNS = ("record_id", "stored", "reject_reason", "price", "shipping_cost", "end_time", "currency")


def conform_listings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Fit raw listings to the stored types; rows that fit are stored, rejects keep their reason."""
    store = store_for(spark, "conform_listings", store)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    fitted = conform.conform_listings(raw)
    kept, rejects = conform.stored_listings(fitted, raw.columns), fitted.where(~F.col("stored")).drop("stored")
    write_days(kept, store, "listings", processed=raw)
    write_days(rejects, store, "listing_rejects", processed=raw)
    reason = F.lit(None).cast("string").alias("reject_reason")
    back = read_stored(spark, store, "listings", kept).select("record_id", F.lit(True).alias("stored"), reason, *CONFORMED_LISTING_COLUMNS[3:])
    typed = [F.col(f"stored_{c}").alias(c) for c in CONFORMED_LISTING_COLUMNS[3:]]
    set_aside = read_stored(spark, store, "listing_rejects", rejects).select("record_id", F.lit(False).alias("stored"), "reject_reason", *typed)
    return back.unionByName(set_aside)


def _validate(
    checked: DataFrame, rules, source: str, store: str, valid_table: str, quarantine_table: str, issues_table: str
) -> DataFrame:
    metrics = validation.quality_metrics(checked, rules, source)
    write_days(metrics, store, f"{source}_quality_metrics")
    stored_metrics = read_stored(checked.sparkSession, store, f"{source}_quality_metrics", metrics)
    warn_low_scores(stored_metrics)
    raw_columns = [c for c in checked.columns if not c.startswith("_check_") and c != validation.BLOCKED]
    valid = checked.where(~F.col(validation.BLOCKED)).select(*raw_columns)
    scored = validation.with_day_score(valid, validation.day_scores(checked))
    write_days(scored, store, valid_table, processed=checked)
    quarantine = validation.quarantine_rows(checked, rules).select(*raw_columns, "blocking_rules", "issue_count")
    write_days(quarantine, store, quarantine_table, processed=checked)
    write_days(validation.issue_rows(checked, rules, with_details=True), store, issues_table, processed=checked)
    return scored


def validate_listings_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Check each day's raw listings, store valid rows with the day's score, the
    quarantine, all issues and one metrics row per day; warn for days below 95."""
    store = store_for(spark, "validate_listings_daily", store)
    checked = validation.checked_listings(read_table(spark, data_dir, RAW_LISTINGS))
    scored = _validate(checked, LISTING_RULES, PRODUCT_SOURCE, store, "validated_products", "listing_quarantine", "listing_issues")
    back = read_stored(spark, store, "validated_products", scored)
    return back.select("record_id", "item_id", "price", "category", DAY, "validation_score", "validation_timestamp")


def validate_quotes_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Check each day's distinct raw quotes, store valid ones with the day's score,
    the quarantine, all issues and one metrics row per day; warn for days below 95."""
    store = store_for(spark, "validate_quotes_daily", store)
    # The de-duplicated, checked quotes feed four writes; keep them rather than shuffle four times.
    checked = validation.checked_quotes(read_table(spark, data_dir, QUOTES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = _validate(checked, QUOTE_RULES, STOCK_SOURCE, store, "validated_stock_data", "quote_quarantine", "quote_issues")
    finally:
        checked.unpersist()
    back = read_stored(spark, store, "validated_stock_data", scored)
    return back.select("record_id", "symbol", "current_price", DAY, "validation_score", "validation_timestamp")


def quality_metrics_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the per-source, per-day quality metrics as one table and read it back."""
    store = store_for(spark, "quality_metrics", store)
    metrics = validation.all_metrics(read_table(spark, data_dir, RAW_LISTINGS), read_table(spark, data_dir, QUOTES))
    return write_and_read_days(metrics, store, "data_quality_metrics")


def market_summary_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store one market summary row per day (a rerun replaces the day's row) and read it back."""
    store = store_for(spark, "market_summary", store)
    quotes = validation.distinct_quotes(read_table(spark, data_dir, QUOTES))
    return write_and_read_days(market.market_summary(quotes, read_table(spark, data_dir, WATCHLIST)), store, "market_summary")


def price_history_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the long price history of valid listings and quotes by day and read it back."""
    store = store_for(spark, "price_history", store)
    history = summaries.price_history(
        validation.valid_listings(read_table(spark, data_dir, RAW_LISTINGS)),
        validation.valid_quotes(read_table(spark, data_dir, QUOTES)),
    )
    return write_and_read_days(history, store, "price_history")


DAILY_SUMMARY_COLUMNS = (
    "partition_date",
    "products_collected",
    "stocks_collected",
    "avg_product_price",
    "avg_stock_price",
    "avg_stock_change_percent",
    "positive_stock_movers",
    "negative_stock_movers",
    "product_quality_score",
    "stock_quality_score",
    "generated_at",
)


def stored_daily_summary(checked_listings: DataFrame, checked_quotes: DataFrame, metrics: DataFrame) -> DataFrame:
    """The flat stored summary: valid counts and means per side, movers, both scores, run time."""
    p = listings.daily_product_stats(checked_listings).select(
        DAY, F.col("count").alias("products_collected"), F.col("avg_price").alias("avg_product_price")
    )
    s = market.daily_stock_stats(checked_quotes).select(
        DAY,
        F.col("count").alias("stocks_collected"),
        F.col("avg_price").alias("avg_stock_price"),
        F.col("avg_change").alias("avg_stock_change_percent"),
        F.col("positive_movers").alias("positive_stock_movers"),
        F.col("negative_movers").alias("negative_stock_movers"),
    )
    scores = metrics.groupBy(DAY).agg(
        F.max(F.when(F.col("source") == PRODUCT_SOURCE, F.col("quality_score"))).alias("product_quality_score"),
        F.max(F.when(F.col("source") == STOCK_SOURCE, F.col("quality_score"))).alias("stock_quality_score"),
    )
    days = p.join(s, DAY, "full_outer").join(scores, DAY, "left")
    zero = F.lit(0.0)
    none = F.lit(0).cast("bigint")
    filled = {
        "products_collected": none, "stocks_collected": none, "avg_product_price": zero, "avg_stock_price": zero,
        "avg_stock_change_percent": zero, "positive_stock_movers": none, "negative_stock_movers": none,
        "product_quality_score": zero, "stock_quality_score": zero,
    }
    return days.select(
        DAY,
        *[F.coalesce(F.col(name), default).alias(name) for name, default in filled.items()],
        run_time(DAY).alias("generated_at"),
    )


def daily_summaries(raw: DataFrame, quotes: DataFrame) -> DataFrame:
    """The rows that the daily run stores as summaries, one per day."""
    return stored_daily_summary(
        validation.checked_listings(raw), validation.checked_quotes(quotes), validation.all_metrics(raw, quotes)
    ).select(*DAILY_SUMMARY_COLUMNS)


DAILY_SUMMARY_SCHEMA = (
    "partition_date date, products_collected bigint, stocks_collected bigint, avg_product_price double, "
    "avg_stock_price double, avg_stock_change_percent double, positive_stock_movers bigint, "
    "negative_stock_movers bigint, product_quality_score double, stock_quality_score double, "
    "generated_at timestamp_ntz"
)


COMPLETED_DAYS = "_completed_days"


def _completed_days(spark: SparkSession, store: str) -> set[dt.date]:
    try:
        done = spark.read.schema(f"{DAY} date, completed boolean").parquet(table_location(store, COMPLETED_DAYS))
        return {r[0] for r in done.select(DAY).distinct().collect()}
    except AnalysisException:
        return set()


def _run_days(spark: SparkSession, raw: DataFrame, quotes: DataFrame, watchlist: DataFrame, store: str, days: DataFrame) -> None:
    """One batch of days, also those that have lost all rows of a source, written from one de-duplication of the quotes.

    The distinct quotes (a shuffle) are kept, memory then disk, while the
    batch's tables are written; listing checks are a narrow projection and are
    cheaper to re-scan than to keep.  A lost executor's share is recomputed.
    """
    distinct = validation.distinct_quotes(quotes).persist(StorageLevel.MEMORY_AND_DISK)
    checked_l = validation.check_rows(raw, LISTING_RULES)
    checked_q = validation.check_rows(distinct, QUOTE_RULES)
    try:
        _write_day_tables(spark, raw, distinct, checked_l, checked_q, watchlist, store, days)
    finally:
        distinct.unpersist()


def _write_day_tables(spark, raw, distinct, checked_l, checked_q, watchlist, store, days) -> None:
    write_days(raw, store, "raw_products", processed=days)
    write_days(distinct, store, "raw_stock_data", processed=days)
    metrics = validation.quality_metrics(checked_l, LISTING_RULES, PRODUCT_SOURCE).unionByName(
        validation.quality_metrics(checked_q, QUOTE_RULES, STOCK_SOURCE)
    )
    write_days(metrics, store, "data_quality_metrics")
    stored_metrics = read_stored(spark, store, "data_quality_metrics", metrics).join(days, DAY, "left_semi")
    warn_low_scores(stored_metrics)
    for checked, rules, valid_table, quarantine_table in (
        (checked_l, LISTING_RULES, "validated_products", "listing_quarantine"),
        (checked_q, QUOTE_RULES, "validated_stock_data", "quote_quarantine"),
    ):
        raw_columns = [c for c in checked.columns if not c.startswith("_check_") and c != validation.BLOCKED]
        valid = checked.where(~F.col(validation.BLOCKED)).select(*raw_columns)
        write_days(validation.with_day_score(valid, validation.day_scores(checked)), store, valid_table, processed=days)
        write_days(
            validation.quarantine_rows(checked, rules).select(*raw_columns, "blocking_rules", "issue_count"),
            store,
            quarantine_table,
            processed=days,
        )
    write_days(market.market_summary(distinct, watchlist), store, "market_summary", processed=days)
    write_days(stored_daily_summary(checked_l, checked_q, stored_metrics), store, "daily_summaries")


def daily_collection_run(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    days_per_batch: int = 92,
    rerun: bool = False,
) -> DataFrame:
    """Run the daily job over a date range and return the stored daily summaries.

    Days are processed in batches of ``days_per_batch``; every batch is one set
    of distributed jobs over all of its days.  A finished day is recorded in the
    store, so a stopped run resumes with the first unfinished batch; ``rerun``
    redoes finished days, replacing their rows in every table.
    """
    store = store_for(spark, "daily_collection_run", store)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    quotes = read_table(spark, data_dir, QUOTES)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    if start is not None:
        raw, quotes = raw.where(F.col(DAY) >= F.lit(start)), quotes.where(F.col(DAY) >= F.lit(start))
    if end is not None:
        raw, quotes = raw.where(F.col(DAY) <= F.lit(end)), quotes.where(F.col(DAY) <= F.lit(end))
    days = sorted(
        r[0] for r in raw.select(DAY).union(quotes.select(DAY)).distinct().collect() if r[0] is not None
    )
    done = set() if rerun else _completed_days(spark, store)
    pending = [d for d in days if d not in done]
    for i in range(0, len(pending), days_per_batch):
        batch = pending[i : i + days_per_batch]
        chosen = F.col(DAY).isin(batch)
        marks = spark.createDataFrame([(d, True) for d in batch], f"{DAY} date, completed boolean")
        _run_days(spark, raw.where(chosen), quotes.where(chosen), watchlist, store, marks)
        write_days(marks, store, COMPLETED_DAYS)
    summaries_path = table_location(store, "daily_summaries")
    return spark.read.schema(DAILY_SUMMARY_SCHEMA).parquet(summaries_path).select(*DAILY_SUMMARY_COLUMNS)


CURRENT_ITEM_COLUMNS = ("record_id", "title", "price", "seller", "collected_at", DAY)


def merge_current_items(state: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Merge validated rows into the one-row-per-item state.

    An item keeps the row with the greatest collected_at, then the later day,
    then the greater record_id, which is what merging the days one after the
    other (a day's row replaces the stored one when it is as new or newer)
    leaves.  The merge is idempotent, so re-merging a day changes nothing.
    """
    rows = valid.select("item_id", *CURRENT_ITEM_COLUMNS, run_time(DAY).alias("updated_at"))
    if state is not None:
        rows = state.select(*rows.columns).unionByName(rows)
    merged = rows.groupBy("item_id").agg(
        F.max_by(F.struct(*CURRENT_ITEM_COLUMNS, "updated_at"), F.struct("collected_at", DAY, "record_id")).alias("row")
    )
    return merged.select("item_id", "row.*")


def upsert_validated_listings(
    spark: SparkSession, data_dir: str, store: str | None = None, days_per_batch: int = 31
) -> DataFrame:
    """Merge each day's valid listings, in day order, into a table of one current row per item.

    The merged state is written after every batch of days; each new state is
    checkpointed first, so writing it never reads the files it replaces.
    """
    store = store_for(spark, "upsert_validated_listings", store)
    location = table_location(store, "current_items")
    valid = validation.valid_listings(read_table(spark, data_dir, RAW_LISTINGS))
    days = sorted(r[0] for r in valid.select(DAY).distinct().collect())
    state = None
    try:
        state = spark.read.parquet(location)
    except AnalysisException:
        state = None
    for i in range(0, len(days), days_per_batch):
        batch = days[i : i + days_per_batch]
        merged = merge_current_items(state, valid.where(F.col(DAY).isin(batch))).checkpoint()
        write_table(merged, store, "current_items")
        state = spark.read.schema(merged.schema).parquet(location)
    if state is None:
        state = merge_current_items(None, valid)
    return state.select("item_id", "record_id", "title", "price", "seller", "collected_at", "updated_at")


def market_data_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market bundle as one long table of JSON payloads.

    ``kind`` is 'quote' (current quote of each tracked symbol), 'market_summary'
    (one per day), 'earnings', 'recommendation' or 'bar' (the last month of
    bars of the tracked symbols).
    """
    from marketpulse.plans import market_jobs

    watchlist = read_table(spark, data_dir, WATCHLIST)
    tracked = watchlist.select("symbol")
    snapshot = market_jobs.quote_snapshot(spark, data_dir).join(tracked, "symbol", "left_semi")
    summary = market_jobs.market_summary(spark, data_dir)
    earnings = market_jobs.earnings_calendar(spark, data_dir)
    advice = market_jobs.latest_recommendation(spark, data_dir)
    bars = market_jobs.scan_price_bars(spark, data_dir)

    def bundle(df: DataFrame, kind: str, symbol, at: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            (F.col(symbol) if symbol else F.lit(None).cast("string")).alias("symbol"),
            F.col(at).cast("timestamp_ntz").alias("observed_at"),
            F.to_json(F.struct(*df.columns)).alias("payload"),
        )

    return (
        bundle(snapshot, "quote", "symbol", "bar_date")
        .unionByName(bundle(summary, "market_summary", None, "collected_at"))
        .unionByName(bundle(earnings, "earnings", "symbol", "earnings_date"))
        .unionByName(bundle(advice, "recommendation", "symbol", "action_date"))
        .unionByName(bundle(bars, "bar", "symbol", "bar_date"))
    )


# DuckDB statements of the stored results, over the landed tables.

VALIDATE_LISTINGS_DAILY_SQL = (
    "WITH "
    + ALL_CHECKS_SQL
    + """
SELECT v.record_id, v.item_id, v.price, v.category, v.partition_date, m.quality_score AS validation_score,
       m.generated_at AS validation_timestamp
FROM valid_listings v JOIN listing_metric_rows m ON v.partition_date = m.partition_date"""
)

VALIDATE_QUOTES_DAILY_SQL = (
    "WITH "
    + ALL_CHECKS_SQL
    + """,
day_scores AS (SELECT partition_date, 100.0 * (count(*) FILTER (WHERE NOT blocked))::DOUBLE / count(*) AS score
               FROM quote_flagged GROUP BY partition_date)
SELECT v.record_id, v.symbol, v.current_price, v.partition_date, m.score AS validation_score,
       CAST(v.partition_date AS TIMESTAMP) + INTERVAL 1 DAY AS validation_timestamp
FROM valid_quotes v JOIN day_scores m ON v.partition_date = m.partition_date"""
)

QUALITY_METRICS_TABLE_SQL = "WITH " + ALL_CHECKS_SQL + "\nSELECT * FROM metric_rows"

PRICE_HISTORY_TABLE_SQL = (
    "WITH "
    + ALL_CHECKS_SQL
    + """
SELECT 'product' AS price_type, record_id, item_id, NULL::VARCHAR AS symbol, round(price, 2) AS price,
       coalesce(currency, 'USD') AS currency, collected_at, partition_date FROM valid_listings
UNION ALL
SELECT 'stock', record_id, NULL::VARCHAR, symbol, clean_price, coalesce(currency, 'USD'), collected_at, partition_date
FROM valid_quotes"""
)

DAILY_COLLECTION_RUN_SQL = (
    "WITH "
    + ALL_CHECKS_SQL
    + """,
days AS (SELECT partition_date FROM raw_listings UNION SELECT partition_date FROM quotes),
ps AS (SELECT partition_date, count(*) FILTER (WHERE NOT blocked) AS n, avg(price) FILTER (WHERE NOT blocked) AS a
       FROM listing_flagged GROUP BY partition_date),
ss AS (SELECT partition_date, count(*) FILTER (WHERE NOT blocked) AS n, avg(clean_price) FILTER (WHERE NOT blocked) AS a,
              avg(clean_change) FILTER (WHERE NOT blocked) AS c,
              count(*) FILTER (WHERE NOT blocked AND clean_change > 0) AS up,
              count(*) FILTER (WHERE NOT blocked AND clean_change < 0) AS down
       FROM quote_flagged GROUP BY partition_date)
SELECT d.partition_date, coalesce(ps.n, 0)::BIGINT AS products_collected, coalesce(ss.n, 0)::BIGINT AS stocks_collected,
       coalesce(ps.a, 0) AS avg_product_price, coalesce(ss.a, 0) AS avg_stock_price,
       coalesce(ss.c, 0) AS avg_stock_change_percent, coalesce(ss.up, 0)::BIGINT AS positive_stock_movers,
       coalesce(ss.down, 0)::BIGINT AS negative_stock_movers,
       coalesce((SELECT quality_score FROM metric_rows m WHERE m.source = 'product_data' AND m.partition_date = d.partition_date), 0) AS product_quality_score,
       coalesce((SELECT quality_score FROM metric_rows m WHERE m.source = 'stock_data' AND m.partition_date = d.partition_date), 0) AS stock_quality_score,
       CAST(d.partition_date AS TIMESTAMP) + INTERVAL 1 DAY AS generated_at
FROM days d LEFT JOIN ps USING (partition_date) LEFT JOIN ss USING (partition_date)"""
)


def _overflow(column: str, kind: str) -> str:
    fitted = f"TRY_CAST(round({column}) AS BIGINT)" if kind == "bigint" else f"TRY_CAST({column} AS {kind.upper()})"
    return f"WHEN {column} IS NOT NULL AND {fitted} IS NULL THEN 'overflow:{column}'"


INGEST_QUOTES_SQL = (
    "WITH dq AS (SELECT * EXCLUDE (copy_no, "
    + ", ".join(n for n, k in conform.QUOTE_TYPES if k != "string" and n not in ("volume", "avg_volume"))
    + "), "
    + ", ".join(
        f"{clean_number(n)} AS {n}" for n, k in conform.QUOTE_TYPES if k != "string" and n not in ("volume", "avg_volume")
    )
    + """
  FROM (SELECT *, row_number() OVER (PARTITION BY record_id) AS copy_no FROM quotes) WHERE copy_no = 1),
r AS (SELECT record_id, partition_date, CASE
  WHEN symbol IS NULL THEN 'null:symbol' WHEN current_price IS NULL THEN 'null:current_price'
  WHEN collected_at IS NULL THEN 'null:collected_at' WHEN partition_date IS NULL THEN 'null:partition_date'
  """
    + "\n  ".join(_overflow(n, k) for n, k in conform.QUOTE_TYPES if k != "string")
    + """
  END AS reject_reason FROM dq)
SELECT record_id, partition_date, reject_reason IS NULL AS stored, reject_reason FROM r"""
)

CONFORM_LISTINGS_SQL = f"""
WITH l AS (SELECT *, {clean_number('price')} AS p, {clean_number('shipping_cost')} AS sc FROM raw_listings),
r AS (SELECT *, CASE WHEN item_id IS NULL THEN 'null:item_id' WHEN title IS NULL THEN 'null:title'
                     WHEN p IS NULL THEN 'null:price' WHEN collected_at IS NULL THEN 'null:collected_at'
                     WHEN TRY_CAST(p AS DECIMAL(10,2)) IS NULL THEN 'overflow:price'
                     WHEN sc IS NOT NULL AND TRY_CAST(sc AS DECIMAL(8,2)) IS NULL THEN 'overflow:shipping_cost' END AS reason
      FROM l)
SELECT record_id, reason IS NULL AS stored, reason AS reject_reason, TRY_CAST(p AS DECIMAL(10,2)) AS price,
       TRY_CAST(sc AS DECIMAL(8,2)) AS shipping_cost,
       CASE WHEN regexp_full_match(end_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9:.]+Z')
            THEN coalesce(try_strptime(end_time, '%Y-%m-%dT%H:%M:%S.%gZ'), try_strptime(end_time, '%Y-%m-%dT%H:%M:%SZ')) END
         AS end_time,
       coalesce(currency, 'USD') AS currency
FROM r"""


def read_listing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed search responses as one row per returned item, keeping the raw field texts."""
    return payloads.read_listing_payloads(read_table(spark, data_dir, LISTING_RESPONSES))
