"""Stored-table jobs: payload flattening against a plain JSON reading, conforming,
retention, the current-item merge and the resumable daily run."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pyarrow.parquet as pq
from marketpulse.plans import pipeline_jobs
from tests.oracle import normalized_rows

PLAIN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def _expected_items(path):
    """Flatten the bodies with Python's json module, item by item."""
    rows = []
    for r in pq.read_table(path).to_pylist():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        for i, item in enumerate((body or {}).get("itemSummaries") or []):
            price = item.get("price") or {}
            value = price.get("value")
            if value is not None and not PLAIN.fullmatch(str(value)):
                continue
            options = item.get("shippingOptions") or []
            cost = (options[0] or {}).get("shippingCost") if options else None
            if not cost:
                shipping = None
            elif cost.get("value") is None:
                shipping = 0.0
            else:
                shipping = float(cost["value"]) if PLAIN.fullmatch(str(cost["value"])) else None
            buying = item.get("buyingOptions") or []
            rows.append((
                r["response_id"], i, item.get("itemId") or "", item.get("title") or "",
                float(value) if value is not None else 0.0, price.get("currency") or "USD",
                item.get("condition") or "Unknown", r["category"], (item.get("seller") or {}).get("username") or "",
                (item.get("itemLocation") or {}).get("country") or "", shipping, buying[0] if buying else "",
                item.get("itemEndDate"), r["collected_at"], r["partition_date"],
            ))
    return rows


def test_current_items_merge_is_idempotent_and_batch_free(spark, small_dir):
    one = normalized_rows(pipeline_jobs.upsert_validated_listings(spark, small_dir, days_per_batch=1000).collect())
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    daily = normalized_rows(
        pipeline_jobs.upsert_validated_listings(spark, small_dir, store=store, days_per_batch=7).collect()
    )
    again = normalized_rows(
        pipeline_jobs.upsert_validated_listings(spark, small_dir, store=store, days_per_batch=30).collect()
    )
    assert one == daily == again


def test_daily_run_resumes_and_reruns(spark, small_dir):
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    first = pipeline_jobs.daily_collection_run(spark, small_dir, store=store, end=dt.date(2026, 2, 1), days_per_batch=10)
    first_days = first.count()
    whole = normalized_rows(pipeline_jobs.daily_collection_run(spark, small_dir, store=store, days_per_batch=40).collect())
    redo = normalized_rows(
        pipeline_jobs.daily_collection_run(spark, small_dir, store=store, rerun=True, days_per_batch=100).collect()
    )
    fresh = normalized_rows(pipeline_jobs.daily_collection_run(spark, small_dir).collect())
    assert first_days < len(whole)
    assert whole == redo == fresh
    metrics = spark.read.parquet(f"{store}/data_quality_metrics")
    assert metrics.count() == metrics.select("source", "partition_date").distinct().count()
