"""Stock-market analytics: current quotes, sector and market summaries, top
movers, watchlist tagging, company profiles, earnings, analyst actions and
price bars.

Quote inputs are the landed quote rows (copies removed where a job says so);
bar inputs are daily OHLC bars.  Lookups that are configuration-sized
(watchlist, chosen symbols) are broadcast by Spark if small enough; everything else is grouped or
joined by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions.columns import count_where, nan_to_null, ntz_literal, safe_ratio
from marketpulse.operators.validation import BLOCKED

LATEST_STOCK_COLUMNS = ("record_id", "sector", "current_price", "day_change_percent", "market_cap", "volume", "collected_at")
ECOMMERCE = "ecommerce"
TECH = "tech"


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows with NaN measures turned into nulls."""
    out = quotes
    for name in ("current_price", "day_change_percent", "market_cap", "day_change", "pe_ratio"):
        if name in quotes.columns:
            out = out.withColumn(name, nan_to_null(name))
    return out


def latest_stocks(valid: DataFrame) -> DataFrame:
    """The newest valid quote of every symbol: greatest collected_at, then record_id."""
    newest = clean_quotes(valid).groupBy("symbol").agg(
        F.max_by(F.struct(*LATEST_STOCK_COLUMNS), F.struct("collected_at", "record_id")).alias("row")
    )
    return newest.select("symbol", *[f"row.{c}" for c in LATEST_STOCK_COLUMNS], F.lit(1).alias("rn"))


def _mover_counts(change: Column) -> list[Column]:
    return [count_where(change > 0).alias("positive_movers"), count_where(change < 0).alias("negative_movers")]


def sector_performance(latest: DataFrame) -> DataFrame:
    """Per non-null sector of the current quotes: movers, mean change and price, total value."""
    change = F.col("day_change_percent")
    return (
        latest.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            F.count(F.lit(1)).alias("company_count"),
            F.avg(change).alias("avg_change_percent"),
            *_mover_counts(change),
            F.avg("current_price").alias("avg_price"),
            F.sum("market_cap").alias("total_market_cap"),
            F.max("collected_at").alias("last_updated"),
        )
    )


def sector_rollup(quotes: DataFrame) -> DataFrame:
    """Per day and named sector of unvalidated quotes: companies in record order, mean change, total value.

    The company list of a sector-day is bounded by the symbols quoted that
    day, not by the size of the history.
    """
    q = clean_quotes(quotes).where(F.col("sector").isNotNull() & (F.col("sector") != ""))
    rolled = q.groupBy("partition_date", "sector").agg(
        F.array_sort(F.collect_list(F.struct("record_id", "symbol"))).alias("ordered"),
        F.avg("day_change_percent").alias("avg_change"),
        F.coalesce(F.sum("market_cap"), F.lit(0.0)).alias("total_market_cap"),
    )
    companies = F.transform("ordered", lambda s: s["symbol"])
    return rolled.select(
        "partition_date",
        "sector",
        companies.alias("companies"),
        F.size("ordered").cast("bigint").alias("company_count"),
        "avg_change",
        "total_market_cap",
    )


def market_summary(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per day of the unvalidated quote batch: counts by segment, mean change, movers,
    top gainer, biggest loser, most active symbol and volume.

    Nulls never win; ties go to the smallest record_id.  The watchlist is a
    configuration-sized table, which Spark broadcasts if it is small.
    """
    segments = watchlist.select("symbol", F.col("segment").alias("_segment"))
    q = clean_quotes(quotes).join(segments, "symbol", "left")
    change = F.col("day_change_percent")
    by_change_up = F.when(change.isNotNull(), F.struct(change, -F.col("record_id")))
    by_change_down = F.when(change.isNotNull(), F.struct(change, F.col("record_id")))
    by_volume = F.when(F.col("volume").isNotNull(), F.struct(F.col("volume"), -F.col("record_id")))
    return q.groupBy("partition_date").agg(
        F.count(F.lit(1)).alias("total_companies"),
        count_where(F.col("_segment") == ECOMMERCE).alias("ecommerce_companies"),
        count_where(F.col("_segment") == TECH).alias("tech_companies"),
        F.avg(change).alias("avg_day_change_percent"),
        *_mover_counts(change),
        F.max_by("symbol", by_change_up).alias("highest_gainer_symbol"),
        F.max(change).alias("highest_gainer_change"),
        F.min_by("symbol", by_change_down).alias("biggest_loser_symbol"),
        F.min(change).alias("biggest_loser_change"),
        F.max_by("symbol", by_volume).alias("most_active_symbol"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.max("collected_at").alias("collected_at"),
    )


def daily_stock_stats(checked: DataFrame) -> DataFrame:
    """Per day of the quotes: count, mean price and change, movers of the valid quotes; zeros when none."""
    ok = ~F.col(BLOCKED)
    q = clean_quotes(checked)
    change = F.when(ok, F.col("day_change_percent"))
    return q.groupBy("partition_date").agg(
        count_where(ok).alias("count"),
        F.coalesce(F.avg(F.when(ok, F.col("current_price"))), F.lit(0.0)).alias("avg_price"),
        F.coalesce(F.avg(change), F.lit(0.0)).alias("avg_change"),
        *_mover_counts(change),
    )


def top_movers(valid: DataFrame, n: int = 3) -> DataFrame:
    """Per day, the n largest ('gainer') and n smallest ('loser') changes; ties to the smaller record_id."""
    q = clean_quotes(valid).where(F.col("day_change_percent").isNotNull())
    cols = ("partition_date", "record_id", "symbol", "day_change_percent")
    up = Window.partitionBy("partition_date").orderBy(F.desc("day_change_percent"), F.asc("record_id"))
    down = Window.partitionBy("partition_date").orderBy(F.asc("day_change_percent"), F.asc("record_id"))
    gainers = q.select(*cols).withColumn("rank", F.row_number().over(up)).where(F.col("rank") <= n)
    losers = q.select(*cols).withColumn("rank", F.row_number().over(down)).where(F.col("rank") <= n)
    out = ("partition_date", "kind", "rank", "record_id", "symbol", "day_change_percent")
    return gainers.withColumn("kind", F.lit("gainer")).select(*out).unionByName(
        losers.withColumn("kind", F.lit("loser")).select(*out)
    )


def sector_daily_trend(valid: DataFrame) -> DataFrame:
    """Per day and sector, over each symbol's last valid quote of the day."""
    q = clean_quotes(valid)
    last = q.groupBy("partition_date", "symbol").agg(
        F.max_by(
            F.struct("sector", "day_change_percent", "market_cap"), F.struct("collected_at", "record_id")
        ).alias("row")
    ).select("partition_date", "symbol", "row.*")
    change = F.col("day_change_percent")
    return (
        last.where(F.col("sector").isNotNull())
        .groupBy("partition_date", "sector")
        .agg(
            F.count(F.lit(1)).alias("company_count"),
            F.avg(change).alias("avg_change_percent"),
            *_mover_counts(change),
            F.sum("market_cap").alias("total_market_cap"),
        )
    )


def quote_key_conflicts(quotes: DataFrame) -> DataFrame:
    """Mark quotes whose (symbol, partition_date, collected_at) repeats with a smaller record_id.

    ``duplicate_delivery`` tells that the record_id itself came more than once.
    """
    deliveries = quotes.groupBy("record_id").agg(
        F.first("symbol").alias("symbol"),
        F.first("partition_date").alias("partition_date"),
        F.first("collected_at").alias("collected_at"),
        (F.count(F.lit(1)) > 1).alias("duplicate_delivery"),
    )
    key = Window.partitionBy("symbol", "partition_date", "collected_at")
    first_id = F.min("record_id").over(key)
    conflict = F.when(F.col("record_id") > first_id, F.lit("in_batch")).otherwise(F.lit("none"))
    return deliveries.select(
        "record_id", "symbol", "partition_date", "collected_at", conflict.alias("conflict"),
        (conflict == "none").alias("safe"), "duplicate_delivery",
    )


def display_names(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """symbol, segment, tracked, company_name for every profile or watchlist symbol."""
    w = watchlist.select("symbol", F.col("company_name").alias("_watch_name"), "segment")
    p = profiles.select("symbol", "longName").dropDuplicates(["symbol"])
    both = p.join(w, "symbol", "full_outer")
    return both.select(
        "symbol",
        "segment",
        F.col("_watch_name").isNotNull().alias("tracked"),
        F.coalesce("_watch_name", "longName", "symbol").alias("company_name"),
    )


def tag_watchlist(profiles: DataFrame, watchlist: DataFrame, tracked_only: bool = False) -> DataFrame:
    """Tag each company as e-commerce, tech or untracked and resolve its display name."""
    tagged = display_names(profiles, watchlist)
    return tagged.where(F.col("tracked")) if tracked_only else tagged


def _named(df: DataFrame, profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add company_name: the watchlist name, else the profile's longName, else the symbol."""
    w = watchlist.select("symbol", F.col("company_name").alias("_watch_name"))
    p = profiles.select("symbol", F.col("longName").alias("_long_name"))
    named = df.join(w, "symbol", "left").join(p, "symbol", "left")
    return named.withColumn("company_name", F.coalesce("_watch_name", "_long_name", "symbol")).drop(
        "_watch_name", "_long_name"
    )


# Profile fields grouped into report sections: (section, [(output name, profile field)]).
FINANCIAL_SECTIONS = (
    (
        "valuation_metrics",
        (
            ("market_cap", "marketCap"),
            ("enterprise_value", "enterpriseValue"),
            ("pe_ratio", "trailingPE"),
            ("forward_pe", "forwardPE"),
            ("peg_ratio", "pegRatio"),
            ("price_to_book", "priceToBook"),
            ("price_to_sales", "priceToSalesTrailing12Months"),
        ),
    ),
    (
        "profitability_metrics",
        (
            ("profit_margin", "profitMargins"),
            ("operating_margin", "operatingMargins"),
            ("return_on_equity", "returnOnEquity"),
            ("return_on_assets", "returnOnAssets"),
        ),
    ),
    (
        "growth_metrics",
        (
            ("revenue_growth", "revenueGrowth"),
            ("earnings_growth", "earningsGrowth"),
            ("revenue_per_share", "revenuePerShare"),
            ("book_value_per_share", "bookValue"),
        ),
    ),
    (
        "financial_health",
        (
            ("total_cash", "totalCash"),
            ("total_debt", "totalDebt"),
            ("debt_to_equity", "debtToEquity"),
            ("current_ratio", "currentRatio"),
            ("quick_ratio", "quickRatio"),
        ),
    ),
    (
        "dividend_info",
        (
            ("dividend_yield", "dividendYield"),
            ("payout_ratio", "payoutRatio"),
            ("dividend_rate", "dividendRate"),
            ("ex_dividend_date", "exDividendDate"),
        ),
    ),
)


def financial_metrics(profiles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each profile's figures renamed into five sections; absent fields are null."""
    present = set(profiles.columns)

    def field(source: str, name: str) -> Column:
        kind = "bigint" if name == "ex_dividend_date" else "double"
        value = F.col(source) if source in present else F.lit(None)
        return value.cast(kind).alias(name)

    sections = [F.struct(*[field(src, out) for out, src in fields]).alias(section) for section, fields in FINANCIAL_SECTIONS]
    w = watchlist.select("symbol", F.col("company_name").alias("_watch_name"))
    named = profiles.join(w, "symbol", "left")
    return named.select(
        "symbol", F.coalesce("_watch_name", "longName", "symbol").alias("company_name"), *sections
    )


def chosen_symbols(spark, symbols: Sequence[str] | None, watchlist: DataFrame) -> DataFrame:
    """The symbols a report covers: the caller's list, else the watchlist."""
    if symbols is None:
        return watchlist.select("symbol")
    return spark.createDataFrame([(s,) for s in symbols], "symbol string")


def earnings_calendar(
    estimates: DataFrame, profiles: DataFrame, watchlist: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Each chosen symbol's earliest earnings entry with its estimates and company name."""
    chosen = chosen_symbols(estimates.sparkSession, symbols, watchlist)
    e = estimates.join(chosen, "symbol", "left_semi")
    order = Window.partitionBy("symbol").orderBy(
        F.asc("earnings_date"), F.desc_nulls_last("eps_estimate"), F.desc_nulls_last("revenue_estimate")
    )
    first = e.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")
    return _named(first, profiles, watchlist).select(
        "symbol", "company_name", "earnings_date", "eps_estimate", "revenue_estimate"
    )


def latest_recommendation(actions: DataFrame, watchlist: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Each chosen symbol's most recent analyst action, with defaults for missing text."""
    chosen = chosen_symbols(actions.sparkSession, symbols, watchlist)
    a = actions.join(chosen, "symbol", "left_semi")
    order = Window.partitionBy("symbol").orderBy(
        F.desc("action_date"), F.asc_nulls_last("firm"), F.asc_nulls_last("to_grade")
    )
    last = a.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1)
    return last.select(
        "symbol",
        "action_date",
        F.coalesce("firm", F.lit("Unknown")).alias("firm"),
        F.coalesce("action", F.lit("Unknown")).alias("action"),
        F.coalesce("from_grade", F.lit("")).alias("from_grade"),
        F.coalesce("to_grade", F.lit("")).alias("to_grade"),
    )


BAR_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close", "volume")
# Copies of a bar are compared by their close first.
BAR_PRIORITY = ("close_price", *[c for c in BAR_COLUMNS if c != "close_price"])


def distinct_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and bar_date; of a bar delivered twice, the one with the greater close."""
    kept = bars.groupBy("symbol", "bar_date").agg(F.max(F.struct(*BAR_PRIORITY)).alias("bar"))
    return kept.select("symbol", "bar_date", *[f"bar.{c}" for c in BAR_COLUMNS])


def _change_columns(current: Column, previous: Column) -> list[Column]:
    change = current - previous
    percent = F.when(previous == 0, F.lit(0.0)).otherwise(F.try_divide(change, previous) * 100)
    return [change.alias("day_change"), percent.alias("day_change_percent")]


def quote_snapshot(
    bars: DataFrame, profiles: DataFrame, watchlist: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """Each symbol's current quote from its last two bars (up to ``as_of``) and its profile."""
    b = distinct_bars(bars if as_of is None else bars.where(F.col("bar_date") <= ntz_literal(as_of)))
    newest_first = Window.partitionBy("symbol").orderBy(F.desc("bar_date"))
    last = (
        b.select(
            "symbol", "bar_date", "close_price", "volume",
            F.lead("close_price").over(newest_first).alias("_prior_close"),
            F.row_number().over(newest_first).alias("_n"),
        )
        .where(F.col("_n") == 1)
    )
    p = profiles.select(
        "symbol",
        F.col("previousClose").alias("_profile_close"),
        F.col("currency").alias("_currency"),
        F.col("marketCap").alias("market_cap"),
        "sector",
    )
    joined = _named(last.join(p, "symbol", "left"), profiles, watchlist)
    current = F.col("close_price")
    previous = F.coalesce("_profile_close", "_prior_close", "close_price")
    return joined.select(
        "symbol",
        "bar_date",
        "company_name",
        current.alias("current_price"),
        previous.alias("previous_close"),
        *_change_columns(current, previous),
        "volume",
        F.coalesce("_currency", F.lit("USD")).alias("currency"),
        F.col("market_cap").cast("double").alias("market_cap"),
        "sector",
    )


def quote_backfill(bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """One quote per symbol and trading day; the previous close is the prior bar's,
    else the profile's, else the day's own close."""
    b = distinct_bars(bars)
    prior = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("bar_date"))
    p = profiles.select("symbol", F.col("previousClose").alias("_profile_close"))
    with_prior = b.select("symbol", "bar_date", "close_price", "volume", prior.alias("_prior_close")).join(
        p, "symbol", "left"
    )
    current = F.col("close_price")
    previous = F.coalesce("_prior_close", "_profile_close", "close_price")
    return with_prior.select(
        "symbol",
        "bar_date",
        current.alias("current_price"),
        previous.alias("previous_close"),
        *_change_columns(current, previous),
        "volume",
    )


RESAMPLE_UNITS = {"1d": "day", "1wk": "week", "1mo": "month"}


def resample_bars(bars: DataFrame, interval: str = "1wk") -> DataFrame:
    """Roll daily bars up to day, week (from Monday) or calendar-month buckets per symbol."""
    if interval not in RESAMPLE_UNITS:
        raise ValueError(f"interval must be one of {sorted(RESAMPLE_UNITS)}")
    b = distinct_bars(bars).withColumn(
        "bucket_start", F.date_trunc(RESAMPLE_UNITS[interval], "bar_date").cast("timestamp_ntz")
    )
    return b.groupBy("symbol", "bucket_start").agg(
        F.min_by("open_price", "bar_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "bar_date").alias("close_price"),
        F.max_by("adj_close", "bar_date").alias("adj_close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Per symbol, the return from each bar's close to the next."""
    b = distinct_bars(bars)
    prev = F.lag("close_price").over(Window.partitionBy("symbol").orderBy("bar_date"))
    with_prev = b.select("symbol", "bar_date", "close_price", prev.alias("prev_close"))
    return with_prev.withColumn("daily_return", safe_ratio(F.col("close_price"), F.col("prev_close")) - 1)


PERIOD_DAYS = {"1d": 1, "5d": 5}
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24, "5y": 60, "10y": 120}


def _minus_months(ts: dt.datetime, months: int) -> dt.datetime:
    total = ts.year * 12 + (ts.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    next_month = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_month - dt.timedelta(days=1)).day
    return ts.replace(year=year, month=month, day=min(ts.day, last_day))


def period_start(period: str, as_of: dt.datetime) -> dt.datetime | None:
    """Start of a look-back period ending at ``as_of``; None for 'max'."""
    if period == "max":
        return None
    if period == "ytd":
        return dt.datetime(as_of.year, 1, 1)
    if period in PERIOD_DAYS:
        return as_of - dt.timedelta(days=PERIOD_DAYS[period])
    if period in PERIOD_MONTHS:
        return _minus_months(as_of, PERIOD_MONTHS[period])
    raise ValueError(f"unknown period {period!r}")


def usable_closes(bars: DataFrame) -> DataFrame:
    """symbol, bar_date and close of every bar whose close is a positive finite number.

    Of a bar delivered twice the greater close counts.
    """
    close = F.col("close_price")
    return bars.where((close > 0) & (close < float("inf"))).groupBy("symbol", "bar_date").agg(F.max(close).alias("close"))


def symbol_performance(bars: DataFrame) -> DataFrame:
    """Per symbol, return, volatility and deepest fall over the bars given."""
    closes = usable_closes(bars)
    by_date = Window.partitionBy("symbol").orderBy("bar_date")
    moves = closes.select(
        "symbol", "bar_date", "close",
        (F.col("close") / F.lag("close").over(by_date) - 1).alias("gain"),
        (F.col("close") / F.max("close").over(by_date) - 1).alias("below_top"),
    )
    found = moves.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bar_count"),
        F.min_by("close", "bar_date").alias("first_close"),
        F.max_by("close", "bar_date").alias("last_close"),
        F.when(F.count("gain") > 1, F.stddev_samp("gain")).alias("volatility"),
        F.min("below_top").alias("max_drawdown"),
    )
    gain = (F.col("last_close") / F.col("first_close") - 1).alias("total_return")
    return found.select("symbol", "bar_count", "first_close", "last_close", gain, "volatility", "max_drawdown")


def analyst_track_record(actions: DataFrame, bars: DataFrame, horizon: int = 20) -> DataFrame:
    """How share prices moved after each firm's upgrades, downgrades and other actions.

    An action is measured from the last close before its day, so that the first
    reaction counts, to the close ``horizon`` bars later.  Actions without either
    close are counted but not measured; repeated deliveries count once.  Bars and
    actions of a symbol are sorted together, so finding the close needs no join.
    """
    by_date = Window.partitionBy("symbol").orderBy("bar_date")
    closes = usable_closes(bars).where(F.col("symbol").isNotNull())
    moves = closes.select(
        "symbol", F.col("bar_date").alias("at"), F.lit(1).alias("is_bar"),
        F.struct((F.lead("close", horizon).over(by_date) / F.col("close") - 1).alias("gain")).alias("bar"),
    )
    taken = actions.distinct().select(
        "symbol", F.to_date("action_date").cast("timestamp_ntz").alias("at"), F.lit(0).alias("is_bar"),
        F.coalesce("firm", F.lit("Unknown")).alias("firm"), F.coalesce("action", F.lit("Unknown")).alias("action"),
    )
    # a bar of the action's own day sorts behind the action
    until_now = Window.partitionBy("symbol").orderBy("at", "is_bar").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = taken.unionByName(moves, allowMissingColumns=True)
    measured = both.withColumn("gain", F.last("bar", ignorenulls=True).over(until_now)["gain"]).where(F.col("is_bar") == 0)
    return measured.groupBy("firm", "action").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.count("gain").alias("measured_count"),
        F.avg("gain").alias("avg_return"),
        F.median("gain").alias("median_return"),
        F.avg((F.col("gain") > 0).cast("double")).alias("rise_share"),
    )


def market_peers(bars: DataFrame, chosen: DataFrame, peers: int = 10, min_returns: int = 20) -> DataFrame:
    """For each chosen symbol, the symbols whose returns correlate most with its own.

    Two returns are compared where they span the same two dates.  Pairs with fewer
    than ``min_returns`` of them, or with one side that never changes, are left out.
    Work grows with the chosen symbols times all returns; each pair is summed up
    before the shuffle.
    """
    by_date = Window.partitionBy("symbol").orderBy("bar_date")
    returns = usable_closes(bars).select(
        "symbol", "bar_date", F.lag("bar_date").over(by_date).alias("since"),
        (F.col("close") / F.lag("close").over(by_date) - 1).alias("gain"),
    ).where(F.col("since").isNotNull())
    own = returns.join(chosen.select("symbol").distinct(), "symbol", "left_semi")
    others = returns.withColumnsRenamed({"symbol": "peer_symbol", "gain": "peer_gain"})
    pairs = (
        own.join(others, ["bar_date", "since"])
        .where(F.col("symbol") != F.col("peer_symbol"))
        .groupBy("symbol", "peer_symbol")
        .agg(
            F.count(F.lit(1)).alias("common_returns"),
            # null, not an error, where a side never changes
            F.try_divide(F.covar_pop("gain", "peer_gain"), F.stddev_pop("gain") * F.stddev_pop("peer_gain")).alias("correlation"),
            (F.min("gain") < F.max("gain")).alias("moves"),
            (F.min("peer_gain") < F.max("peer_gain")).alias("peer_moves"),
        )
        .where((F.col("common_returns") >= min_returns) & F.col("moves") & F.col("peer_moves"))
    )
    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer_symbol")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= peers)
    return ranked.select("symbol", "rank", "peer_symbol", "correlation", "common_returns")
