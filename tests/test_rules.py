"""The listing and quote rules on hand-built rows: a worked example and every boundary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketpulse.operators import validation
from marketpulse.operators.rules import LISTING_RULES, QUOTE_RULES

DAY = dt.date(2026, 1, 5)
MIDNIGHT = dt.datetime(2026, 1, 6)
LISTING = (
    "record_id bigint, item_id string, title string, price double, currency string, category string, "
    "seller string, location string, collected_at timestamp_ntz, partition_date date"
)
QUOTE = (
    "record_id bigint, symbol string, current_price double, currency string, day_change_percent double, "
    "volume bigint, market_cap double, collected_at timestamp_ntz, partition_date date"
)


def _listing(i, **kw):
    row = dict(record_id=i, item_id="lamp-204", title="Brass desk lamp", price=64.5, currency="USD",
               category="Electronics", seller="corner_shop", location="PT", collected_at=MIDNIGHT, partition_date=DAY)
    row.update(kw)
    return row


def _quote(i, **kw):
    row = dict(record_id=i, symbol="ABCD", current_price=10.0, currency="USD", day_change_percent=1.0,
               volume=100, market_cap=1e9, collected_at=MIDNIGHT, partition_date=DAY)
    row.update(kw)
    return row


def _issues(spark, rows, schema, rules):
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    checked = validation.check_rows(df, rules)
    issues = validation.issue_rows(checked, rules).orderBy("record_id", "rule_position").collect()
    out = {r["record_id"]: [] for r in rows}
    for i in issues:
        out[i.record_id].append((i.field, i.rule, i.severity))
    return out, checked


def test_listing_boundaries(spark):
    cases = {
        1: (dict(title=None), [("title", "required", "critical")]),
        2: (dict(title="\t"), [("title", "required", "critical")]),
        3: (dict(title="x" * 200), []),
        4: (dict(title="x" * 201), [("title", "string_length", "warning")]),
        5: (dict(seller=""), [("seller", "string_length", "warning")]),
        6: (dict(location=""), []),
        7: (dict(title="a < b > c"), [("title", "no_html", "warning")]),
        8: (dict(title="<> and a < b"), []),
        9: (dict(price=0.0), [("price", "positive_number", "error"), ("price", "reasonable_price", "warning")]),
        10: (dict(price=0.005), [("price", "reasonable_price", "warning")]),
        11: (dict(price=0.01), []),
        12: (dict(price=100000.0), []),
        13: (dict(price=100000.01), [("price", "reasonable_price", "warning")]),
        14: (dict(price=float("nan")), [("price", "required", "critical")]),
        15: (dict(currency="usd"), []),
        16: (dict(category="electronics"), [("category", "known_category", "info")]),
        17: (dict(collected_at=MIDNIGHT - dt.timedelta(hours=24)), []),
        18: (dict(collected_at=MIDNIGHT - dt.timedelta(hours=24, microseconds=1)),
             [("collected_at", "recent_timestamp", "warning")]),
        19: (dict(collected_at=MIDNIGHT + dt.timedelta(minutes=5)), []),
        20: (dict(collected_at=MIDNIGHT + dt.timedelta(minutes=6)), [("collected_at", "future_timestamp", "warning")]),
        21: (dict(item_id="abc\n"), [("item_id", "alphanumeric", "warning")]),
        22: (dict(category=" Computers"), [("category", "known_category", "info")]),
    }
    rows = [_listing(i, **kw) for i, (kw, _) in cases.items()]
    issues, _ = _issues(spark, rows, LISTING, LISTING_RULES)
    for i, (_, want) in cases.items():
        assert issues[i] == want, i


def test_quote_boundaries(spark):
    cases = {
        1: (dict(symbol="GOOGL"), []),
        2: (dict(symbol="BRK.B"), [("symbol", "stock_symbol", "warning")]),
        3: (dict(symbol="aapl"), [("symbol", "stock_symbol", "warning")]),
        4: (dict(symbol="ABCDEF"), [("symbol", "stock_symbol", "warning")]),
        5: (dict(day_change_percent=50.0), []),
        6: (dict(day_change_percent=-50.0), []),
        7: (dict(day_change_percent=50.01), [("day_change_percent", "reasonable_change", "warning")]),
        8: (dict(volume=0), []),
        9: (dict(volume=-1), [("volume", "positive_integer", "error")]),
        10: (dict(market_cap=None), []),
        11: (dict(market_cap=0.0), [("market_cap", "positive_number", "error")]),
        12: (dict(collected_at=MIDNIGHT + dt.timedelta(minutes=6)), []),
        13: (dict(current_price=float("nan")), [("current_price", "required", "critical")]),
        14: (dict(day_change_percent=float("nan")), []),
    }
    rows = [_quote(i, **kw) for i, (kw, _) in cases.items()]
    issues, checked = _issues(spark, rows, QUOTE, QUOTE_RULES)
    for i, (_, want) in cases.items():
        assert issues[i] == want, i
    blocked = {r.record_id for r in checked.where(F.col("blocked")).collect()}
    assert blocked == {9, 11, 13}


def test_blank_quote_currency_is_reported_but_does_not_block(spark):
    issues, checked = _issues(spark, [_quote(1, currency="")], QUOTE, QUOTE_RULES)
    assert ("currency", "required", "critical") in issues[1]
    assert checked.where(F.col("blocked")).count() == 0


def test_blank_quote_currency_counts_as_invalid_but_is_kept(spark):
    rows = [_quote(0), _quote(1, currency=" "), _quote(2, volume=-1), _quote(3)]
    checked = validation.check_rows(spark.createDataFrame([tuple(r.values()) for r in rows], QUOTE), QUOTE_RULES)
    metrics = validation.quality_metrics(checked, QUOTE_RULES, "stock_data").first()
    assert (metrics.valid_records, metrics.invalid_records, metrics.quality_score, metrics.critical_issues) == (2, 2, 50.0, 1)
    kept = checked.where(~checked[validation.BLOCKED])
    scored = validation.with_day_score(kept, validation.day_scores(checked)).collect()
    assert [(r.record_id, r.validation_score) for r in scored] == [(0, 75.0), (1, 75.0), (3, 75.0)]
