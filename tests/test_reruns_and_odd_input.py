"""Reruns of a day, repeated bars and odd responses, against rows written by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from marketpulse.operators.market import distinct_bars
from marketpulse.plans.storage import write_days

DAY_1, DAY_2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def test_a_rerun_day_without_rows_keeps_none(spark):
    store = tempfile.mkdtemp(prefix="marketpulse-rerun-")
    schema = "record_id long, reason string, partition_date date"
    source = spark.createDataFrame([(1, DAY_1), (2, DAY_2)], "record_id long, partition_date date")
    write_days(spark.createDataFrame([(1, "bad", DAY_1), (2, "bad", DAY_2)], schema), store, "rejects", processed=source)
    # the only rejected row of the first day was corrected, and only that day runs again
    again = source.where("record_id = 1")
    write_days(spark.createDataFrame([], schema), store, "rejects", processed=again)
    left = spark.read.schema(schema).parquet(os.path.join(store, "rejects")).collect()
    assert [(r.record_id, r.partition_date) for r in left] == [(2, DAY_2)]


def test_of_a_repeated_bar_the_greater_close_counts(spark):
    when = dt.datetime(2026, 1, 5)
    rows = [("AAAA", when, 9.0, 9.0, 1.0, 5.0, 5.0, 10), ("AAAA", when, 2.0, 9.5, 1.0, 9.0, None, 11)]
    schema = (
        "symbol string, bar_date timestamp_ntz, open_price double, high_price double, low_price double, "
        "close_price double, adj_close double, volume long"
    )
    (bar,) = distinct_bars(spark.createDataFrame(rows, schema)).collect()
    assert (bar.open_price, bar.close_price, bar.adj_close, bar.volume) == (2.0, 9.0, None, 11)
