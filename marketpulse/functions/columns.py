"""Column helpers shared by the operators.

All of them are built-in expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property, as a regex class body.
UNICODE_WHITE_SPACE = (
    "\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for a string that is empty or holds only Unicode white space."""
    return col(c).rlike(f"^[{UNICODE_WHITE_SPACE}]*\\z")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so it is never mistaken for a large number."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def run_time(partition_date: str | Column) -> Column:
    """A day's run time: the midnight that ends the day."""
    return F.date_add(col(partition_date), 1).cast("timestamp_ntz")


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a double half away from zero at ``scale`` decimal places."""
    return F.round(col(c), scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is null or zero."""
    return F.try_divide(numerator, F.when(denominator != 0, denominator))


def mean_or_zero(c: str | Column) -> Column:
    """Mean of the non-null values, 0.0 when there are none."""
    return F.coalesce(F.avg(col(c)), F.lit(0.0))


def count_where(condition: Column) -> Column:
    """Rows where ``condition`` holds, as a bigint."""
    return F.count(F.when(condition, F.lit(1)))


def greatest_by(value: Column, *order: Column) -> Column:
    """The value at the row with the greatest ordering tuple."""
    return F.max_by(value, F.struct(*order))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return micros / F.lit(3_600_000_000.0)


def ntz_literal(value) -> Column:
    """A wall-clock ``timestamp_ntz`` literal from a datetime, date or ISO text."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ") if hasattr(value, "hour") else f"{value} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")
