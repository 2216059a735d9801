"""Listing tables that grow by the day: a history without repeats and restated daily figures.

Both jobs look only at landed days they have not finished and at small side
tables (keys, first sightings), never at the listings stored before.  Calling a
job again with the same store continues it; a stopped run repeats its unfinished
days with the same result.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions.columns import count_where
from marketpulse.operators import listings, validation
from marketpulse.plans.checks_sql import LISTING_CHECKS_SQL
from marketpulse.plans.storage import DAY, read_if_stored, store_for, write_days
from marketpulse.sources.tables import RAW_LISTINGS, read_table

KEYS_SCHEMA = f"item_id string, collected_at timestamp_ntz, {DAY} date"
LOADED_SCHEMA = f"{DAY} date, landed_rows long, already_stored long, repeated_in_day long, loaded_rows long"


def load_new_listings(spark: SparkSession, data_dir: str, store: str | None = None, days_per_batch: int = 92) -> DataFrame:
    """Load landed days into a history that holds every item and collection time once.

    New rows are checked against a table of stored keys, by day, of which only the
    files that reach into the new days' collection times are read.  Refused rows are
    stored with their reason.  A day counts as loaded once its counts are written;
    loading it again changes nothing.
    """
    store = store_for(spark, "load_new_listings", store)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    done = [r[0] for r in read_if_stored(spark, store, "loaded_days", LOADED_SCHEMA).select(DAY).distinct().collect()]
    landed = raw.where(~F.col(DAY).isin(done)).groupBy(DAY).agg(F.min("collected_at"), F.max("collected_at"))
    pending = sorted(tuple(r) for r in landed.collect())  # one entry a day
    for i in range(0, len(pending), days_per_batch):
        days, first, last = zip(*pending[i : i + days_per_batch])
        known = read_if_stored(spark, store, "listing_keys", KEYS_SCHEMA).where(
            F.col(DAY).isin(done) & F.col("collected_at").between(F.lit(min(first)), F.lit(max(last)))
        )
        marked = listings.mark_refused(raw.where(F.col(DAY).isin(list(days))), known).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _write_loaded(marked, store, spark.createDataFrame([(d,) for d in days], f"{DAY} date"))
        finally:
            marked.unpersist()
        done += days
    so_far = F.sum("loaded_rows").over(Window.orderBy(DAY))  # one row a day
    return read_if_stored(spark, store, "loaded_days", LOADED_SCHEMA).select(
        DAY, "landed_rows", "already_stored", "repeated_in_day", "loaded_rows", so_far.alias("stored_rows")
    )


def _write_loaded(marked: DataFrame, store: str, days: DataFrame) -> None:
    reason = F.col("refused_as")
    loaded = marked.where(reason.isNull()).drop("refused_as")
    write_days(loaded, store, "listing_history", processed=days)
    write_days(marked.where(reason.isNotNull()), store, "refused_listings", processed=days)
    write_days(loaded.select("item_id", "collected_at", DAY), store, "listing_keys", processed=days)
    counts = marked.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("landed_rows"),
        *[count_where(reason == name).alias(name) for name in ("already_stored", "repeated_in_day")],
        count_where(reason.isNull()).alias("loaded_rows"),
    )
    write_days(counts, store, "loaded_days")


LOAD_NEW_LISTINGS_SQL = """
WITH k AS (SELECT partition_date, min(partition_date) OVER (PARTITION BY item_id, collected_at) AS first_day,
                  row_number() OVER (PARTITION BY item_id, collected_at ORDER BY partition_date, record_id) AS n
           FROM raw_listings),
d AS (SELECT partition_date, count(*) AS landed_rows, count(*) FILTER (WHERE partition_date > first_day) AS already_stored,
             count(*) FILTER (WHERE partition_date = first_day AND n > 1) AS repeated_in_day,
             count(*) FILTER (WHERE n = 1) AS loaded_rows
      FROM k GROUP BY partition_date)
SELECT *, (sum(loaded_rows) OVER (ORDER BY partition_date))::BIGINT AS stored_rows FROM d"""


STATEMENTS_SCHEMA = (
    "observed_date date, revision int, new_rows long, listing_count long, item_count long, price_sum double, "
    f"min_price double, max_price double, {DAY} date"
)
SIGHTINGS_SCHEMA = f"observed_date date, item_id string, {DAY} date"


def restate_daily_listings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Listing figures by day of observation, restated whenever late rows land; every statement is kept.

    Newly landed days add statements to the stored ones, which stay as they are.
    The newest stored day is always stated again, as more of it may have landed.
    Distinct items are counted from a stored table of each day's first sightings.
    """
    store = store_for(spark, "restate_daily_listings", store)
    raw = read_table(spark, data_dir, RAW_LISTINGS)
    statements = read_if_stored(spark, store, "daily_statements", STATEMENTS_SCHEMA)
    sightings = read_if_stored(spark, store, "first_sightings", SIGHTINGS_SCHEMA)
    newest = statements.agg(F.max(DAY)).first()[0]
    if newest is not None:
        raw = raw.where(F.col(DAY) >= F.lit(newest))
        statements, sightings = (table.where(F.col(DAY) < F.lit(newest)) for table in (statements, sightings))
    valid = validation.valid_listings(raw).withColumn("observed_date", F.to_date("collected_at"))
    first, last = raw.agg(F.to_date(F.min("collected_at")), F.to_date(F.max("collected_at"))).first()
    known = sightings.where(F.col("observed_date").between(F.lit(first), F.lit(last)))
    new_items = listings.first_sightings(valid, known)
    write_days(new_items, store, "first_sightings", processed=raw)
    new_items = read_if_stored(spark, store, "first_sightings", SIGHTINGS_SCHEMA)
    if newest is not None:
        new_items = new_items.where(F.col(DAY) >= F.lit(newest))
    stated = listings.restated_days(valid, new_items, statements)
    write_days(stated, store, "daily_statements", processed=raw)
    latest = F.max(DAY).over(Window.partitionBy("observed_date"))
    return read_if_stored(spark, store, "daily_statements", STATEMENTS_SCHEMA).select(
        "observed_date", DAY, "revision", "new_rows", "listing_count", "item_count",
        (F.col("price_sum") / F.col("listing_count")).alias("avg_price"), "min_price", "max_price",
        (F.col(DAY) == latest).alias("is_latest"),
    )


RESTATE_DAILY_LISTINGS_SQL = (
    "WITH "
    + LISTING_CHECKS_SQL
    + """,
v AS (SELECT collected_at::DATE AS observed_date, partition_date, item_id, price FROM valid_listings),
s AS (SELECT DISTINCT observed_date, partition_date AS stated_on FROM v),
f AS (SELECT observed_date, stated_on, count(*) FILTER (WHERE partition_date = stated_on) AS new_rows,
             count(*) AS listing_count, count(DISTINCT item_id) AS item_count, avg(price) AS avg_price,
             min(price) AS min_price, max(price) AS max_price
      FROM s JOIN v USING (observed_date) WHERE partition_date <= stated_on GROUP BY ALL)
SELECT observed_date, stated_on AS partition_date,
       row_number() OVER (PARTITION BY observed_date ORDER BY stated_on) AS revision, new_rows, listing_count, item_count,
       avg_price, min_price, max_price, stated_on = max(stated_on) OVER (PARTITION BY observed_date) AS is_latest
FROM f"""
)
