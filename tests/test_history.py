"""Listing history and restated figures: days that land one after the other give what one run gives."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketpulse.operators import market
from marketpulse.plans import history_jobs
from marketpulse.plans.storage import table_location
from marketpulse.sources.tables import RAW_LISTINGS, table_path
from tests.oracle import normalized_rows

FIRST_STOP, SECOND_STOP = dt.date(2026, 2, 1), dt.date(2026, 2, 2)


def _landed_until(data_dir, last_day):
    """A data folder as it looked at the end of a day."""
    rows = pq.read_table(table_path(data_dir, RAW_LISTINGS))
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    pq.write_table(rows.filter(pc.less_equal(rows["partition_date"], last_day)), table_path(folder, RAW_LISTINGS))
    return folder


@pytest.mark.parametrize("job", [history_jobs.load_new_listings, history_jobs.restate_daily_listings])
def test_later_days_continue_the_stored_ones(spark, small_dir, job):
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    early = job(spark, _landed_until(small_dir, FIRST_STOP), store).drop("is_latest").collect()
    job(spark, _landed_until(small_dir, SECOND_STOP), store).collect()
    final = job(spark, small_dir, store)
    rows = normalized_rows(final.collect())
    assert rows == normalized_rows(job(spark, small_dir).collect())
    assert set(normalized_rows(early)) <= set(normalized_rows(final.drop("is_latest").collect()))
    assert rows == normalized_rows(job(spark, small_dir, store).collect())  # nothing new has landed


def test_a_stopped_load_repeats_its_days(spark, small_dir):
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    whole = normalized_rows(history_jobs.load_new_listings(spark, small_dir, store).collect())
    # days without counts are days whose load was stopped
    counts = spark.read.parquet(table_location(store, "loaded_days"))
    kept = counts.where(F.col("partition_date") <= F.lit(FIRST_STOP)).checkpoint()
    kept.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("partition_date").parquet(
        table_location(store, "loaded_days")
    )
    assert normalized_rows(history_jobs.load_new_listings(spark, small_dir, store, days_per_batch=40).collect()) == whole
    history = spark.read.parquet(table_location(store, "listing_history"))
    raw = spark.read.parquet(table_path(small_dir, RAW_LISTINGS))
    assert history.count() == history.select("item_id", "collected_at").distinct().count() == whole[-1][-1]
    assert set(history.columns) == set(raw.columns)
    refused = spark.read.parquet(table_location(store, "refused_listings"))
    assert refused.count() + history.count() == raw.count()
    assert {r[0] for r in refused.select("refused_as").distinct().collect()} <= {"already_stored", "repeated_in_day"}


def test_actions_are_measured_from_the_close_before_their_day(spark):
    day = dt.datetime(2026, 1, 5)
    bars = [("AAAA", day + dt.timedelta(days=k), c) for k, c in enumerate([10.0, 20.0, 0.0, 30.0, 15.0])]
    actions = [
        ("AAAA", day + dt.timedelta(days=1, hours=9), "Firm", "up"),  # from 10 to 30
        ("AAAA", day + dt.timedelta(days=1, hours=9), "Firm", "up"),  # delivered again
        ("AAAA", day + dt.timedelta(days=3), "Firm", "up"),  # from 20 to 15
        ("AAAA", day, "Firm", "up"),  # no close before
        ("AAAA", day + dt.timedelta(days=9), None, None),  # no close after
        ("GONE", day, "Firm", "down"),
    ]
    found = market.analyst_track_record(
        spark.createDataFrame(actions, "symbol string, action_date timestamp_ntz, firm string, action string"),
        spark.createDataFrame(bars, "symbol string, bar_date timestamp_ntz, close_price double"),
        horizon=2,
    )
    assert {tuple(r) for r in found.collect()} == {
        ("Firm", "up", 3, 2, 0.875, 0.875, 0.5), ("Firm", "down", 1, 0, None, None, None), ("Unknown", "Unknown", 1, 0, None, None, None),
    }


def test_peers_share_dates_and_move(spark):
    day = dt.datetime(2026, 1, 5)
    closes = {
        "AAAA": [1, 2, 3, 5], "LIKE": [10, 20, 30, 50], "BACK": [8, 4, 3, 2.9], "FLAT": [7, 7, 7, 7], "GAPS": [1, None, 3, 5],
    }
    rows = [(s, day + dt.timedelta(days=k), c and float(c)) for s, cs in closes.items() for k, c in enumerate(cs)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date timestamp_ntz, close_price double")
    chosen = spark.createDataFrame([("AAAA",), ("AAAA",), ("NONE",)], "symbol string")
    found = market.market_peers(bars, chosen, min_returns=3).orderBy("rank").collect()
    assert [(r.symbol, r["rank"], r.peer_symbol, r.common_returns) for r in found] == [("AAAA", 1, "LIKE", 3), ("AAAA", 2, "BACK", 3)]
    assert found[0].correlation == pytest.approx(1.0) and found[1].correlation < 0
