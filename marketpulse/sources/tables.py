"""Readers for the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder.  Reads are lazy, so the columns and filters of the query that uses a
table reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LISTINGS = "raw_listings"
LISTING_RESPONSES = "listing_responses"
QUOTES = "quotes"
PRICE_BARS = "price_bars"
COMPANY_PROFILES = "company_profiles"
WATCHLIST = "watchlist"
EARNINGS_ESTIMATES = "earnings_estimates"
ANALYST_ACTIONS = "analyst_actions"
SEARCH_TERMS = "search_terms"

LANDED_TABLES = (
    RAW_LISTINGS,
    LISTING_RESPONSES,
    QUOTES,
    PRICE_BARS,
    COMPANY_PROFILES,
    WATCHLIST,
    EARNINGS_ESTIMATES,
    ANALYST_ACTIONS,
    SEARCH_TERMS,
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """A glob that names the same dataset, as file streams need a pattern or folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
