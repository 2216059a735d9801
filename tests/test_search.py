"""Search and category samples on hand-built listings."""

from __future__ import annotations

import datetime as dt

from marketpulse.operators import listings

ROWS = "record_id bigint, item_id string, title string, category string, condition string, collected_at timestamp_ntz"


def _listings(spark):
    day = dt.datetime(2026, 1, 5)
    rows = [
        (1, "a", "Smart WATCH pro", "Electronics", "New", 1),
        (2, "b", "smart watch", "Computers", "Brand New", 2),
        (3, "c", "watch smart", None, "New", 3),
        (4, "d", "smart watch", "Cell Phones", "New", 4),
        (5, "e", "smart watch", "Electronics", "Used", 5),
        (6, "f", "smartwatch", "Electronics", "New", 6),
        (7, "g", "smart watch", "Electronics", "New", 3),
    ]
    return spark.createDataFrame(
        [(i, item, title, cat, cond, day + dt.timedelta(hours=h)) for i, item, title, cat, cond, h in rows],
        ROWS,
    )


def test_search_uses_codes_keywords_and_recency(spark):
    got = listings.search_listings(_listings(spark), "Electronics", "smart  Watch", limit=10).collect()
    # keywords are substrings, so 'smartwatch' matches; equal times go to the greater record_id
    assert [(r.rank, r.record_id) for r in got] == [(1, 6), (2, 7), (3, 3), (4, 2), (5, 1)]
    assert [r.record_id for r in listings.search_listings(_listings(spark), "Electronics", "smart", limit=2).collect()] == [6, 7]
    assert listings.search_listings(_listings(spark), "Electronics", "smart", limit=1000).count() == 5


def test_category_sample_splits_the_quota_across_terms(spark):
    terms = spark.createDataFrame(
        [("Electronics", "smart watch", 0), ("Electronics", "pro", 1), ("Electronics", "nothing", 2)],
        "category string, term string, position int",
    )
    got = listings.category_sample(_listings(spark), terms, ["Electronics", "Fashion"], products_per_category=7)
    rows = sorted((r.category, r.term, r.rank, r.record_id) for r in got.collect())
    # three terms share a quota of 7, two rows each; Fashion has no terms and no listings
    assert rows == [
        ("Electronics", "pro", 1, 1),
        ("Electronics", "smart watch", 1, 6),
        ("Electronics", "smart watch", 2, 7),
    ]
