"""Listing analytics: current items, category summaries, daily top lists,
price changes, marketplace codes, search and key conflicts.

Inputs are raw or validated listing frames with the landed listing columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.columns import count_where, round_half_up, safe_ratio
from marketpulse.operators.validation import BLOCKED

# Marketplace category codes by exact category name; any other value gets the default.
CATEGORY_CODES = {
    "Electronics": "58058",
    "Computers": "58058",
    "Cell Phones": "15032",
    "Video Games": "1249",
    "Home & Garden": "11700",
    "Fashion": "11450",
    "Sports": "888",
    "Automotive": "6000",
}
DEFAULT_CATEGORY_CODE = "58058"

# Marketplace condition codes by exact condition name; any other value gets the default.
CONDITION_CODES = {
    "New": "1000",
    "Used": "3000",
    "Refurbished": "2000",
    "For parts or not working": "7000",
}
DEFAULT_CONDITION_CODE = "1000"

# Search results are capped at this many rows, as the marketplace search is.
SEARCH_RESULT_CAP = 200

LATEST_PRODUCT_COLUMNS = ("record_id", "title", "price", "currency", "category", "seller", "collected_at", "partition_date")


def _lookup(c: Column, table: dict[str, str], default: str) -> Column:
    expr = None
    for key, code in table.items():
        expr = F.when(c == key, F.lit(code)) if expr is None else expr.when(c == key, F.lit(code))
    return expr.otherwise(F.lit(default))


def category_code(c: str | Column) -> Column:
    return _lookup(F.col(c) if isinstance(c, str) else c, CATEGORY_CODES, DEFAULT_CATEGORY_CODE)


def condition_code(c: str | Column) -> Column:
    return _lookup(F.col(c) if isinstance(c, str) else c, CONDITION_CODES, DEFAULT_CONDITION_CODE)


def code_of_category(name: str | None) -> str:
    return CATEGORY_CODES.get(name, DEFAULT_CATEGORY_CODE) if name is not None else DEFAULT_CATEGORY_CODE


def code_of_condition(name: str | None) -> str:
    return CONDITION_CODES.get(name, DEFAULT_CONDITION_CODE) if name is not None else DEFAULT_CONDITION_CODE


def listing_codes(raw_listings: DataFrame) -> DataFrame:
    """Each listing's marketplace category and condition codes, as text."""
    return raw_listings.select(
        "record_id",
        category_code("category").alias("category_id"),
        condition_code("condition").alias("condition_id"),
    )


def latest_products(valid: DataFrame) -> DataFrame:
    """The newest valid row of every item: greatest collected_at, then record_id.

    A grouped ``max_by`` rather than a window, so each partition reduces its
    items before the shuffle.  ``price`` is the stored (2-place) price.
    """
    newest = valid.groupBy("item_id").agg(
        F.max_by(F.struct(*LATEST_PRODUCT_COLUMNS), F.struct("collected_at", "record_id")).alias("row")
    )
    return newest.select(
        "item_id",
        "row.record_id",
        "row.title",
        round_half_up("row.price", 2).alias("price"),
        "row.currency",
        "row.category",
        "row.seller",
        "row.collected_at",
        "row.partition_date",
        F.lit(1).alias("rn"),
    )


def product_category_summary(latest: DataFrame) -> DataFrame:
    """Per non-null category of the current items: counts, prices, distinct sellers, last update."""
    return (
        latest.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("product_count"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.countDistinct("seller").alias("unique_sellers"),
            F.max("collected_at").alias("last_updated"),
        )
    )


def _top_per_day(valid: DataFrame, key: str, n: int) -> DataFrame:
    counts = valid.where(F.col(key).isNotNull()).groupBy("partition_date", key).agg(
        F.count(F.lit(1)).alias("listing_count")
    )
    order = Window.partitionBy("partition_date").orderBy(F.desc("listing_count"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("partition_date", "rank", key, "listing_count")


def top_categories(valid: DataFrame, n: int = 5) -> DataFrame:
    """Per day, the n most frequent non-null categories; ties by name."""
    return _top_per_day(valid, "category", n)


def top_sellers(valid: DataFrame, n: int = 5) -> DataFrame:
    """Per day, the n sellers with most valid listings; '' counts, null does not."""
    return _top_per_day(valid, "seller", n)


def daily_product_stats(checked: DataFrame) -> DataFrame:
    """Per day of the raw table: count and price range of its valid rows, zeros when none."""
    ok = ~F.col(BLOCKED)
    price = F.when(ok, F.col("price"))
    return checked.groupBy("partition_date").agg(
        count_where(ok).alias("count"),
        F.coalesce(F.avg(price), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.min(price), F.lit(0.0)).alias("min_price"),
        F.coalesce(F.max(price), F.lit(0.0)).alias("max_price"),
    )


def daily_category_prices(valid: DataFrame) -> DataFrame:
    """Per day and non-null category: rows, distinct items and sellers, price level."""
    return (
        valid.where(F.col("category").isNotNull())
        .groupBy("partition_date", "category")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.countDistinct("item_id").alias("item_count"),
            F.countDistinct("seller").alias("seller_count"),
            F.avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def listing_price_changes(valid: DataFrame) -> DataFrame:
    """Each valid observation with the price of the item's previous one."""
    order = Window.partitionBy("item_id").orderBy("collected_at", "record_id")
    prev = F.lag("price").over(order)
    with_prev = valid.select("record_id", "item_id", "collected_at", "price", prev.alias("prev_price"))
    change = F.col("price") - F.col("prev_price")
    return with_prev.select(
        "record_id",
        "item_id",
        "collected_at",
        "price",
        "prev_price",
        change.alias("price_change"),
        (safe_ratio(change, F.col("prev_price")) * 100).alias("change_percent"),
    )


def _keywords_match(title: Column, keywords: Column) -> Column:
    """Every keyword of the array occurs in the title, ignoring case."""
    lowered = F.lower(title)
    return F.forall(keywords, lambda k: F.contains(lowered, F.lower(k)))


def split_keywords(keywords: str | None) -> list[str]:
    return [k for k in (keywords or "").split() if k]


def search_listings(
    valid: DataFrame,
    category: str | None,
    keywords: str | None,
    limit: int = 50,
    condition: str = "New",
) -> DataFrame:
    """Valid listings matching the category and condition codes and all keywords, newest first."""
    n = max(0, min(limit, SEARCH_RESULT_CAP))
    matched = valid.where(
        (category_code("category") == F.lit(code_of_category(category)))
        & (condition_code("condition") == F.lit(code_of_condition(condition)))
    )
    for word in split_keywords(keywords):
        matched = matched.where(F.locate(word.lower(), F.lower(F.col("title"))) > 0)
    top = matched.orderBy(F.desc("collected_at"), F.desc("record_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("collected_at"), F.desc("record_id")))
    return top.select(
        rank.alias("rank"), "record_id", "item_id", "title", "category", "condition", "collected_at"
    )


DEFAULT_SAMPLE_CATEGORIES = ("Electronics", "Computers", "Cell Phones", "Video Games")
DEFAULT_TERM = "popular items"


def category_terms(search_terms: DataFrame, categories: Sequence[str], products_per_category: int) -> DataFrame:
    """The terms of each chosen category in position order, with the per-term quota.

    A category without terms gets the single default term.  The result has one
    row per (category, term): a few rows per category chosen by the caller.
    """
    spark = search_terms.sparkSession
    chosen = spark.createDataFrame([(c,) for c in categories], "category string")
    terms = search_terms.join(chosen, "category", "left_semi")
    with_default = chosen.join(terms, "category", "left").select(
        "category",
        F.coalesce("term", F.lit(DEFAULT_TERM)).alias("term"),
        F.coalesce("position", F.lit(0)).alias("position"),
    )
    per_category = Window.partitionBy("category")
    quota = F.floor(F.lit(products_per_category) / F.count(F.lit(1)).over(per_category)).cast("int")
    return with_default.withColumn("quota", F.least(quota, F.lit(SEARCH_RESULT_CAP)))


def category_sample(
    valid: DataFrame,
    search_terms: DataFrame,
    categories: Sequence[str] = DEFAULT_SAMPLE_CATEGORIES,
    products_per_category: int = 100,
    condition: str = "New",
) -> DataFrame:
    """Per category and term, the search result with the term as keywords and the term's quota.

    One join of the listings to the caller-sized term list on the
    category code, then a per-(category, term) top-k; a listing may appear
    under several terms.
    """
    terms = category_terms(search_terms, categories, products_per_category).select(
        "category", "term", "quota", category_code("category").alias("code"),
        F.split(F.trim("term"), "\\s+").alias("words"),
    )
    candidates = valid.where(condition_code("condition") == F.lit(code_of_condition(condition))).select(
        "record_id", "title", "collected_at", category_code("category").alias("code")
    )
    matched = candidates.join(terms, "code").where(
        _keywords_match(F.col("title"), F.filter("words", lambda w: F.length(w) > 0))
    )
    order = Window.partitionBy("category", "term").orderBy(F.desc("collected_at"), F.desc("record_id"))
    ranked = matched.withColumn("rank", F.row_number().over(order))
    kept = ranked.where((F.col("rank") <= SEARCH_RESULT_CAP) & (F.col("rank") <= F.col("quota")))
    return kept.select("category", "term", "rank", "record_id")


def listing_key_conflicts(raw_listings: DataFrame) -> DataFrame:
    """Mark rows whose (item_id, collected_at) repeats.

    'stored' when the key occurs on an earlier day, 'in_batch' when a row of
    the same day has it with a smaller record_id, else 'none' (safe to insert).
    """
    key = Window.partitionBy("item_id", "collected_at")
    first = F.min(F.struct("partition_date", "record_id")).over(key)
    marked = raw_listings.select("record_id", "item_id", "collected_at", "partition_date", first.alias("first"))
    conflict = (
        F.when(F.col("partition_date") > F.col("first.partition_date"), F.lit("stored"))
        .when(F.col("record_id") > F.col("first.record_id"), F.lit("in_batch"))
        .otherwise(F.lit("none"))
    )
    return marked.select(
        "record_id", "item_id", "collected_at", "partition_date", conflict.alias("conflict"),
        (conflict == "none").alias("safe"),
    )


def category_price_index(valid: DataFrame, lowest: float = 0.01, highest: float = 100_000.0) -> DataFrame:
    """Each category's price level from week to week, every item compared only with itself.

    A series (category, item, currency) has one price a week, its last one.  The
    series priced in a week and in the category's week before give a geometric
    mean of price changes; the index chains these means.  Prices outside the given
    bounds are left out.  Windows run over the weeks of a category, which the
    calendar bounds.
    """
    weekly = (
        valid.where(F.col("price").between(lowest, highest))
        .groupBy("category", "item_id", F.upper("currency").alias("currency"), F.trunc(F.col("collected_at").cast("date"), "week").alias("week_start"))
        .agg(F.max_by("price", F.struct("collected_at", "record_id")).alias("price"))
    )
    by_week = Window.partitionBy("category").orderBy("week_start")
    weeks = weekly.select("category", "week_start").distinct().withColumn("previous_week", F.lag("week_start").over(by_week))
    before = weekly.withColumnsRenamed({"week_start": "previous_week", "price": "price_before"})
    changes = (
        weekly.join(weeks, ["category", "week_start"])
        .join(before, ["category", "item_id", "currency", "previous_week"])
        .groupBy("category", "week_start")
        .agg(F.count(F.lit(1)).alias("matched_items"), F.avg(F.log(F.col("price") / F.col("price_before"))).alias("log_change"))
    )
    chained = F.sum(F.coalesce("log_change", F.lit(0.0))).over(by_week)
    return weeks.join(changes, ["category", "week_start"], "left").select(
        "category", "week_start", "previous_week", F.coalesce("matched_items", F.lit(0)).alias("matched_items"),
        F.exp("log_change").alias("price_ratio"), (F.exp(chained) * 100).alias("price_index"),
    )


def mark_refused(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Tell which rows repeat an item and collection time, in ``refused_as``.

    'already_stored' when the key is among the ``known`` ones or an earlier day of
    ``rows`` has it, 'repeated_in_day' when a row of the same day has it with a
    smaller record_id, else null.  Keys are reduced before they are compared.
    """
    key = ["item_id", "collected_at"]
    first = rows.groupBy(*key).agg(F.min(F.struct("partition_date", "record_id")).alias("first"))
    first = first.join(known.select(*key, F.lit(True).alias("stored")), key, "left")
    reason = F.when(F.col("stored") | (F.col("partition_date") > F.col("first.partition_date")), "already_stored").when(
        F.col("record_id") > F.col("first.record_id"), "repeated_in_day"
    )
    return rows.join(first, key).select(*[rows[c] for c in rows.columns], reason.alias("refused_as"))


def first_sightings(valid: DataFrame, known: DataFrame) -> DataFrame:
    """The landing day on which each item of an ``observed_date`` is first seen, without those ``known`` before."""
    key = ["observed_date", "item_id"]
    return valid.groupBy(*key).agg(F.min("partition_date").alias("partition_date")).join(known, key, "left_anti")


def restated_days(valid: DataFrame, new_items: DataFrame, before: DataFrame) -> DataFrame:
    """What is known about each ``observed_date`` after every landing day of ``valid``.

    ``before`` holds earlier statements: the last one of an observed day is where
    its new ones go on from.  Running totals cover one row per pair of days.
    """
    pair = ["observed_date", "partition_date"]
    landed = valid.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("new_rows"), F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
    )
    seen = new_items.groupBy(*pair).agg(F.count(F.lit(1)).alias("item_count"))
    steps = landed.join(seen, pair, "left").withColumns(
        {"revision": F.lit(1), "listing_count": F.col("new_rows"), "is_new": F.lit(True)}
    )
    totals = [c for c in before.columns if c not in pair]
    last = before.groupBy("observed_date").agg(F.max_by(F.struct("partition_date", *totals), "partition_date").alias("last"))
    steps = steps.unionByName(last.select("observed_date", "last.*", F.lit(False).alias("is_new")))
    so_far = Window.partitionBy("observed_date").orderBy("partition_date")

    def total(name: str, kind: str):
        return F.sum(name).over(so_far).cast(kind).alias(name)

    return steps.select(
        "observed_date", total("revision", "int"), "new_rows", total("listing_count", "long"),
        total("item_count", "long"), total("price_sum", "double"), F.min("min_price").over(so_far).alias("min_price"),
        F.max("max_price").over(so_far).alias("max_price"), "partition_date", "is_new",
    ).where("is_new").drop("is_new")
