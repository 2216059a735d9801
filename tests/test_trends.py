"""Price index, symbol performance, completeness, spikes, competitors and the funnel on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import statistics
import tempfile

from marketpulse.operators import listings, market

MONDAY = dt.datetime(2026, 1, 5)


def test_price_index_compares_items_with_themselves(spark):
    def row(key, item, price, day, category="Toys", currency="USD"):
        return (key, category, item, currency, price, MONDAY + dt.timedelta(days=day))

    rows = [
        row(1, "a", 10.0, 0), row(2, "a", 20.0, 6), row(3, "b", 5.0, 1), row(4, "new and dear", 5000.0, 8),
        row(5, "a", 40.0, 7, currency="usd"), row(6, "b", 2.5, 13), row(7, "b", 200_000.0, 13), row(8, "b", 9.0, 13, currency="EUR"),
        row(9, "c", 1.0, 28), row(10, "c", 2.0, 35), row(11, "c", 2.0, 35),
    ]
    valid = spark.createDataFrame(rows, "record_id long, category string, item_id string, currency string, price double, collected_at timestamp_ntz")
    found = listings.category_price_index(valid).orderBy("week_start").collect()
    assert [(r.week_start.day, r.previous_week and r.previous_week.day, r.matched_items) for r in found] == [(5, None, 0), (12, 5, 2), (2, 12, 0), (9, 2, 1)]
    assert [r.price_ratio and round(r.price_ratio, 9) for r in found] == [None, 1.0, None, 2.0]
    assert [round(r.price_index, 6) for r in found] == [100, 100, 100, 200]


def test_symbol_performance_equals_a_plain_loop(spark):
    closes = {"UP": [1.0, 2.0, 4.0], "DIP": [10.0, 5.0, 8.0, 4.0, 12.0], "ONE": [3.0], "TWO": [3.0, 6.0], "NONE": [0.0, None, math.nan, math.inf]}
    rows = [(s, MONDAY + dt.timedelta(days=k), c) for s, values in closes.items() for k, c in enumerate(values)]
    rows.append(("UP", MONDAY, 0.5))  # a revised close of the first day
    found = {r.symbol: r for r in market.symbol_performance(spark.createDataFrame(rows, "symbol string, bar_date timestamp_ntz, close_price double")).collect()}
    assert set(found) == {"UP", "DIP", "ONE", "TWO"}
    for symbol, r in found.items():
        values = closes[symbol]
        gains = [b / a - 1 for a, b in zip(values, values[1:])]
        fall = min(v / max(values[: k + 1]) - 1 for k, v in enumerate(values))
        assert (r.bar_count, r.first_close, r.last_close) == (len(values), values[0], values[-1])
        assert math.isclose(r.max_drawdown, fall) and math.isclose(r.total_return, values[-1] / values[0] - 1)
        assert r.volatility is None if len(gains) < 2 else math.isclose(r.volatility, statistics.stdev(gains), abs_tol=1e-12)
