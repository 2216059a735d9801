"""Applying rule lists to whole tables.

``check_rows`` evaluates every rule of a list in one narrow projection, as one
boolean column per rule plus ``blocked``.  Everything else is derived from
those flags:

* issues: one row per failed check (an ``explode`` of the failed rules);
* per-day quality metrics: one partial-and-final aggregate over the flags,
  counting issues (not rows) per severity;
* validated rows and the quarantine: a filter on ``blocked``.

No row ever enters Python, and the metrics never need the issue rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions.columns import count_where, nan_to_null, run_time
from marketpulse.operators.rules import (
    CRITICAL,
    ERROR,
    INFO,
    LISTING_RULES,
    PRODUCT_SOURCE,
    QUOTE_RULES,
    SEVERITIES,
    STOCK_SOURCE,
    BLOCKING,
    WARNING,
    Rule,
)

BLOCKED = "blocked"


def check_name(position: int) -> str:
    return f"_check_{position:02d}"


def check_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one boolean flag per rule (true when the row fails it) and ``blocked``."""
    flags = [F.coalesce(rule.fails(df), F.lit(False)).alias(check_name(i)) for i, rule in enumerate(rules)]
    checked = df.select("*", *flags)
    blocking = [F.col(check_name(i)) for i, rule in enumerate(rules) if rule.blocking]
    blocked = F.lit(False)
    for flag in blocking:
        blocked = blocked | flag
    return checked.withColumn(BLOCKED, blocked)


def _flag_sum(rules: Sequence[Rule], keep) -> Column:
    total: Column = F.lit(0)
    for i, rule in enumerate(rules):
        if keep(rule):
            total = total + F.col(check_name(i)).cast("int")
    return total


def issue_rows(checked: DataFrame, rules: Sequence[Rule], with_details: bool = False) -> DataFrame:
    """One row per failed check: record_id, partition_date, field, rule, severity.

    ``rule_position`` orders the issues of a row as the rule list does.  With
    ``with_details`` the issue also carries its message and the value as text.
    """
    entries = []
    for i, rule in enumerate(rules):
        fields = [
            F.lit(i).alias("rule_position"),
            F.lit(rule.field).alias("field"),
            F.lit(rule.name).alias("rule"),
            F.lit(rule.severity).alias("severity"),
        ]
        if with_details:
            present = rule.field in checked.columns
            value = F.col(rule.field).cast("string") if present else F.lit(None).cast("string")
            if present and dict(checked.dtypes)[rule.field] in ("double", "float"):
                value = nan_to_null(rule.field).cast("string")
            fields += [rule.message(checked).alias("message"), value.alias("value")]
        entries.append(F.when(F.col(check_name(i)), F.struct(*fields)))
    exploded = checked.select("record_id", "partition_date", F.explode(F.array(*entries)).alias("issue"))
    return exploded.where(F.col("issue").isNotNull()).select("record_id", "partition_date", "issue.*")


def metric_aggregates(rules: Sequence[Rule]) -> list[Column]:
    """The per-day sums behind the quality metrics; usable in batch and streaming aggregates."""
    by_severity = {s: _flag_sum(rules, lambda r, s=s: r.severity == s) for s in SEVERITIES}
    return [
        F.count(F.lit(1)).alias("total_records"),
        count_where(_flag_sum(rules, lambda r: r.severity in BLOCKING) == 0).alias("valid_records"),
        F.sum(by_severity[CRITICAL]).cast("bigint").alias("critical_issues"),
        F.sum(by_severity[ERROR]).cast("bigint").alias("error_issues"),
        F.sum(by_severity[WARNING]).cast("bigint").alias("warning_issues"),
        F.sum(by_severity[INFO]).cast("bigint").alias("info_issues"),
    ]


def finish_metrics(daily: DataFrame, source: str) -> DataFrame:
    """Metric rows from the per-day sums: invalid rows, score and run time."""
    return daily.select(
        F.lit(source).alias("source"),
        "partition_date",
        "total_records",
        "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        "critical_issues",
        "error_issues",
        "warning_issues",
        "info_issues",
        (F.lit(100.0) * F.col("valid_records") / F.col("total_records")).alias("quality_score"),
        run_time("partition_date").alias("generated_at"),
    )


def quality_metrics(checked: DataFrame, rules: Sequence[Rule], source: str) -> DataFrame:
    """Per-day quality metrics of a checked table.

    ``valid_records`` counts rows without an error or critical issue, also where
    such an issue does not keep the row out of the validated table; the severity
    columns count issues.  ``quality_score`` is 100 times valid over total and
    ``generated_at`` is the day's run time.
    """
    return finish_metrics(checked.groupBy("partition_date").agg(*metric_aggregates(rules)), source)


def quarantine_rows(checked: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Blocked rows with the sorted 'field:rule' list of what blocks them and their issue count."""
    blocking = [F.when(F.col(check_name(i)), F.lit(f"{r.field}:{r.name}")) for i, r in enumerate(rules) if r.blocking]
    return (
        checked.where(F.col(BLOCKED))
        .withColumn("blocking_rules", F.array_sort(F.array_compact(F.array(*blocking))))
        .withColumn("issue_count", _flag_sum(rules, lambda r: True).cast("bigint"))
    )


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows delivered more than once count once; copies share their record_id."""
    return quotes.dropDuplicates(["record_id"])


def checked_listings(raw_listings: DataFrame, rules: Sequence[Rule] = LISTING_RULES) -> DataFrame:
    return check_rows(raw_listings, rules)


def checked_quotes(quotes: DataFrame, rules: Sequence[Rule] = QUOTE_RULES) -> DataFrame:
    return check_rows(distinct_quotes(quotes), rules)


def valid_listings(raw_listings: DataFrame, rules: Sequence[Rule] = LISTING_RULES) -> DataFrame:
    """Raw listing rows without blocking issues, with their raw columns."""
    return checked_listings(raw_listings, rules).where(~F.col(BLOCKED)).select(*raw_listings.columns)


def valid_quotes(quotes: DataFrame, rules: Sequence[Rule] = QUOTE_RULES) -> DataFrame:
    """Distinct quote rows without blocking issues, with their raw columns."""
    return checked_quotes(quotes, rules).where(~F.col(BLOCKED)).select(*quotes.columns)


def listing_metrics(raw_listings: DataFrame, rules: Sequence[Rule] = LISTING_RULES) -> DataFrame:
    return quality_metrics(checked_listings(raw_listings, rules), rules, PRODUCT_SOURCE)


def quote_metrics(quotes: DataFrame, rules: Sequence[Rule] = QUOTE_RULES) -> DataFrame:
    return quality_metrics(checked_quotes(quotes, rules), rules, STOCK_SOURCE)


def all_metrics(raw_listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Quality metrics of both sources, one row per source and day."""
    return listing_metrics(raw_listings).unionByName(quote_metrics(quotes))


def day_scores(checked: DataFrame) -> DataFrame:
    """Per day, the share of rows that nothing keeps out of the validated table, and the run time."""
    kept = F.lit(100.0) * count_where(~F.col(BLOCKED)) / F.count(F.lit(1))
    return checked.groupBy("partition_date").agg(kept.alias("validation_score")).withColumn("validation_timestamp", run_time("partition_date"))


def with_day_score(valid: DataFrame, scores: DataFrame) -> DataFrame:
    """Attach the day's score and run time to validated rows.

    The scores hold one row per day, so the broadcast side is bounded by the
    number of calendar days, not by the data volume.
    """
    return valid.join(F.broadcast(scores), "partition_date", "left")


def listing_issues(raw_listings: DataFrame, rules: Sequence[Rule] = LISTING_RULES) -> DataFrame:
    issues = issue_rows(checked_listings(raw_listings, rules), rules)
    return issues.select("record_id", "partition_date", "field", "rule", "severity")


def quote_issues(quotes: DataFrame, rules: Sequence[Rule] = QUOTE_RULES) -> DataFrame:
    issues = issue_rows(checked_quotes(quotes, rules), rules)
    return issues.select("record_id", "partition_date", "field", "rule", "severity")


def sourced_issues(raw_listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Issues of both sources with their source and rule position."""
    listing = issue_rows(checked_listings(raw_listings), LISTING_RULES).withColumn("source", F.lit(PRODUCT_SOURCE))
    quote = issue_rows(checked_quotes(quotes), QUOTE_RULES).withColumn("source", F.lit(STOCK_SOURCE))
    return listing.unionByName(quote)
