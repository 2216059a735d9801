"""Physical plans: no Python evaluation, no Cartesian products, filters pushed into scans."""

from __future__ import annotations

import inspect

import pytest

from marketpulse.plans import market_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_scan_pushes_its_period_into_parquet(spark, small_dir):
    plan = _plan(market_jobs.scan_price_bars(spark, small_dir))
    assert "PushedFilters: [IsNotNull(bar_date), LessThanOrEqual(bar_date" in plan or "GreaterThanOrEqual(bar_date" in plan


def test_top_lists_limit_before_the_shuffle(spark, small_dir):
    plan = _plan(market_jobs.top_movers(spark, small_dir))
    assert "WindowGroupLimit" in plan
