"""Look-back periods of the bar scan and the bar roll-ups on hand-built bars."""

from __future__ import annotations

import datetime as dt

from marketpulse.operators import market
from marketpulse.sources.bars import scan_price_bars

BARS = "symbol string, bar_date timestamp_ntz, open_price double, high_price double, low_price double, " \
       "close_price double, adj_close double, volume bigint"


def test_period_starts():
    as_of = dt.datetime(2026, 3, 31, 12, 0)
    assert market.period_start("1d", as_of) == dt.datetime(2026, 3, 30, 12, 0)
    assert market.period_start("5d", as_of) == dt.datetime(2026, 3, 26, 12, 0)
    assert market.period_start("1mo", as_of) == dt.datetime(2026, 2, 28, 12, 0)
    assert market.period_start("3mo", as_of) == dt.datetime(2025, 12, 31, 12, 0)
    assert market.period_start("1y", as_of) == dt.datetime(2025, 3, 31, 12, 0)
    assert market.period_start("ytd", as_of) == dt.datetime(2026, 1, 1)
    assert market.period_start("max", as_of) is None


def _bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_scan_keeps_both_ends_and_every_delivery(spark):
    rows = [("AB", dt.datetime(2026, 3, d), 1.0, 2.0, 0.5, 1.5, 1.4, 10) for d in (1, 2, 31)] + [
        ("AB", dt.datetime(2026, 3, 2), 1.0, 2.0, 0.5, 1.7, 1.6, 10),
        ("CD", dt.datetime(2026, 3, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 10),
        ("AB", dt.datetime(2026, 2, 27), 1.0, 2.0, 0.5, 1.5, 1.4, 10),
        ("AB", dt.datetime(2026, 2, 28), 1.0, 2.0, 0.5, 1.5, 1.4, 10),
        ("AB", dt.datetime(2026, 4, 1), 1.0, 2.0, 0.5, 1.5, 1.4, 10),
    ]
    chosen = spark.createDataFrame([("AB",)], "symbol string")
    got = scan_price_bars(_bars(spark, rows), chosen, "1mo", dt.datetime(2026, 3, 31))
    dates = sorted((r.bar_date.month, r.bar_date.day) for r in got.collect())
    assert dates == [(2, 28), (3, 1), (3, 2), (3, 2), (3, 31)]


def test_repeated_bar_keeps_greater_close_and_weekly_buckets(spark):
    rows = [
        ("AB", dt.datetime(2026, 3, 2), 1.0, 3.0, 0.5, 2.0, None, 10),
        ("AB", dt.datetime(2026, 3, 2), 1.0, 3.0, 0.5, 2.5, 2.4, 10),
        ("AB", dt.datetime(2026, 3, 4), 2.0, 4.0, 1.5, 3.0, None, 5),
        ("AB", dt.datetime(2026, 3, 9), 3.0, 5.0, 2.5, 4.0, 3.9, 7),
    ]
    weekly = {r.bucket_start: r for r in market.resample_bars(_bars(spark, rows), "1wk").collect()}
    first = weekly[dt.datetime(2026, 3, 2)]
    assert (first.open_price, first.high_price, first.low_price, first.close_price) == (1.0, 4.0, 0.5, 3.0)
    assert first.adj_close is None and first.volume == 15 and first.bar_count == 2
    returns = {r.bar_date.day: r for r in market.daily_returns(_bars(spark, rows)).collect()}
    assert returns[2].prev_close is None and returns[2].close_price == 2.5
    assert abs(returns[4].daily_return - (3.0 / 2.5 - 1)) < 1e-12


def test_snapshot_previous_close_fallbacks(spark):
    rows = [
        ("PROF", dt.datetime(2026, 3, 2), 1.0, 1.0, 1.0, 10.0, 10.0, 1),
        ("PROF", dt.datetime(2026, 3, 3), 1.0, 1.0, 1.0, 12.0, 12.0, 2),
        ("PRIOR", dt.datetime(2026, 3, 2), 1.0, 1.0, 1.0, 10.0, 10.0, 1),
        ("PRIOR", dt.datetime(2026, 3, 3), 1.0, 1.0, 1.0, 11.0, 11.0, 2),
        ("ONE", dt.datetime(2026, 3, 3), 1.0, 1.0, 1.0, 5.0, 5.0, 3),
        ("ZERO", dt.datetime(2026, 3, 3), 1.0, 1.0, 1.0, 5.0, 5.0, 3),
        ("PROF", dt.datetime(2026, 3, 4), 1.0, 1.0, 1.0, 99.0, 99.0, 9),
    ]
    profiles = spark.createDataFrame(
        [("PROF", "Prof Corp", None, 8.0, 1e9, "Tech"), ("ZERO", None, "EUR", 0.0, None, "")],
        "symbol string, longName string, currency string, previousClose double, marketCap double, sector string",
    )
    watchlist = spark.createDataFrame([("PRIOR", "Prior Inc", "tech")], "symbol string, company_name string, segment string")
    snap = {
        r.symbol: r
        for r in market.quote_snapshot(_bars(spark, rows), profiles, watchlist, dt.datetime(2026, 3, 3)).collect()
    }
    assert snap["PROF"].previous_close == 8.0 and snap["PROF"].current_price == 12.0
    assert snap["PROF"].day_change_percent == 50.0 and snap["PROF"].company_name == "Prof Corp"
    assert snap["PRIOR"].previous_close == 10.0 and snap["PRIOR"].company_name == "Prior Inc"
    assert snap["ONE"].previous_close == 5.0 and snap["ONE"].day_change == 0.0 and snap["ONE"].company_name == "ONE"
    assert snap["ZERO"].day_change_percent == 0.0 and snap["ZERO"].currency == "EUR"
    assert snap["PRIOR"].currency == "USD" and snap["PROF"].bar_date == dt.datetime(2026, 3, 3)
