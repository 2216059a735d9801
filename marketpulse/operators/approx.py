"""Approximate aggregates over listings: sketches that stay small however many
rows a group holds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), quantiles the
Greenwald-Khanna summary of ``percentile_approx``; both merge partial sketches
across partitions, so no group is ever gathered in one task.  Heavy sellers
are counted with a partial-and-final aggregate, which pre-combines every
partition before the shuffle even when one seller holds a large share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)
# Sellers with at least this share of valid listings are reported.
HEAVY_SHARE = 0.01


def approx_distinct_items(raw_listings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct item_id per day among raw listings ('' counts)."""
    return raw_listings.groupBy("partition_date").agg(
        F.approx_count_distinct("item_id", rsd).cast("double").alias("item_estimate")
    )


def approx_unique_sellers(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null sellers per day and non-null category of valid listings."""
    return (
        valid.where(F.col("category").isNotNull())
        .groupBy("partition_date", "category")
        .agg(F.approx_count_distinct("seller", rsd).cast("double").alias("seller_estimate"))
    )


def approx_price_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null category of valid listings: row count and the 50th, 90th and 99th price percentiles."""
    q = F.percentile_approx("price", list(QUANTILES), accuracy)
    summary = valid.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("row_count"), q.alias("q")
    )
    return summary.select(
        "category", "row_count", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_sellers(valid: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Sellers holding at least ``share`` of the valid listings, with their listing counts.

    Counts are exact (so within any tolerance); the per-seller aggregate is
    combined per partition before the shuffle.  The total is one scalar count
    that becomes a literal threshold.
    """
    total = valid.count()
    counts = valid.where(F.col("seller").isNotNull()).groupBy("seller").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(total * share)).select(
        "seller", F.col("n").cast("double").alias("listing_estimate")
    )
