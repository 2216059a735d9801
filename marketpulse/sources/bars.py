"""Scans of landed daily price bars over a look-back period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.columns import ntz_literal
from marketpulse.operators.market import period_start

BAR_OUTPUT = ("symbol", "bar_date", "open_price", "high_price", "low_price", "close_price", "adj_close", "volume")


def scan_price_bars(bars: DataFrame, symbols: DataFrame, period: str, as_of: dt.datetime) -> DataFrame:
    """Bars of the given symbols with ``start <= bar_date <= as_of``.

    The period bounds become literal filters, so they reach the Parquet scan;
    the symbol list is a caller-sized table, matched by a semi join.
    Bars delivered twice are all returned.
    """
    start = period_start(period, as_of)
    window = F.col("bar_date") <= ntz_literal(as_of)
    if start is not None:
        window = window & (F.col("bar_date") >= ntz_literal(start))
    chosen = symbols.select("symbol").distinct()
    return bars.where(window).join(chosen, "symbol", "left_semi").select(*BAR_OUTPUT)
