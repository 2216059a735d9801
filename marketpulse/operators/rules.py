"""Severity-graded data-quality rules.

A rule is data: the field it checks, its name and severity, a predicate that
is true when a row fails, and the message of the issue.  Predicates are
built-in column expressions of the whole row, so a caller can add
cross-column rules without a Python UDF.  Null passes every rule except
``required``, and a NaN is treated as null.

The rule lists are applied in order; the position of a rule in its list is the
issue order used by reports.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions.columns import is_blank, nan_to_null, run_time

CRITICAL = "critical"
ERROR = "error"
WARNING = "warning"
INFO = "info"

# Severities from least to most serious, and the ones that block a row.
SEVERITIES = (INFO, WARNING, ERROR, CRITICAL)
BLOCKING = (ERROR, CRITICAL)

# Currency codes accepted by the currency check.
KNOWN_CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD", "JPY", "CNY")

# The marketplace categories the listing rules know.
KNOWN_CATEGORIES = (
    "Electronics",
    "Computers",
    "Cell Phones",
    "Video Games",
    "Home & Garden",
    "Fashion",
    "Sports",
    "Automotive",
)

# Inclusive length limits of the listing text fields.
LISTING_LENGTHS = {"item_id": (1, 50), "title": (1, 200), "seller": (1, 80), "location": (0, 100)}

# Thresholds of the numeric checks.
MIN_REASONABLE_PRICE = 0.01
MAX_REASONABLE_PRICE = 100000
MAX_REASONABLE_CHANGE = 50
RECENT_WINDOW_HOURS = 24
FUTURE_TOLERANCE_MINUTES = 5


@dataclass(frozen=True)
class Rule:
    """One check of one field.

    ``fails(df)`` returns a boolean column that is true on failing rows;
    ``message(df)`` returns the issue text.  Both receive the frame so that a
    rule can look at the field's type and at other columns.
    """

    field: str
    name: str
    severity: str
    fails: Callable[[DataFrame], Column]
    message: Callable[[DataFrame], Column]
    blocks: bool | None = None

    @property
    def blocking(self) -> bool:
        """Whether a failure keeps the row out of the validated table.

        Errors and critical issues block unless the rule says otherwise.
        """
        if self.blocks is not None:
            return self.blocks
        return self.severity in BLOCKING

    def non_blocking(self) -> Rule:
        return Rule(self.field, self.name, self.severity, self.fails, self.message, blocks=False)


def _type_of(df: DataFrame, field: str) -> T.DataType | None:
    for f in df.schema.fields:
        if f.name == field:
            return f.dataType
    return None


def _value(df: DataFrame, field: str) -> Column:
    """The field's value; an absent column is null, a NaN is null."""
    dtype = _type_of(df, field)
    if dtype is None:
        return F.lit(None)
    c = F.col(field)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(c)
    return c


def _as_number(df: DataFrame, field: str) -> Column:
    """The field as a double: numbers as they are, text through try_cast."""
    dtype = _type_of(df, field)
    v = _value(df, field)
    if isinstance(dtype, T.StringType):
        return nan_to_null(F.expr(f"try_cast(`{field}` as double)"))
    if isinstance(dtype, T.NumericType):
        return v.cast("double")
    return F.lit(None).cast("double")


def _not_numeric(df: DataFrame, field: str) -> Column:
    """True for a non-null value that is not a number."""
    dtype = _type_of(df, field)
    if dtype is None or isinstance(dtype, T.NumericType):
        return F.lit(False)
    if isinstance(dtype, T.StringType):
        return F.col(field).isNotNull() & F.expr(f"try_cast(`{field}` as double)").isNull()
    return F.col(field).isNotNull()


def _text(msg: str) -> Callable[[DataFrame], Column]:
    return lambda df: F.lit(msg)


def required(field: str) -> list[Rule]:
    def fails(df: DataFrame) -> Column:
        v = _value(df, field)
        if isinstance(_type_of(df, field), T.StringType):
            return v.isNull() | is_blank(v)
        return v.isNull()

    return [Rule(field, "required", CRITICAL, fails, _text(f"{field} has no value"))]


def string_length(field: str, low: int, high: int) -> list[Rule]:
    def wrong_type(df: DataFrame) -> Column:
        dtype = _type_of(df, field)
        if dtype is None or isinstance(dtype, T.StringType):
            return F.lit(False)
        return F.col(field).isNotNull()

    def fails(df: DataFrame) -> Column:
        if not isinstance(_type_of(df, field), T.StringType):
            return F.lit(False)
        return ~F.length(F.col(field)).between(low, high)

    def message(df: DataFrame) -> Column:
        return F.format_string(
            f"{field} has %d characters, allowed are {low} to {high}", F.length(F.col(field))
        )

    return [
        Rule(field, "string_type", ERROR, wrong_type, _text(f"{field} is not text")),
        Rule(field, "string_length", WARNING, fails, message),
    ]


def _string_pattern(field: str, name: str, severity: str, fails_on: Callable[[Column], Column], msg) -> list[Rule]:
    def fails(df: DataFrame) -> Column:
        if not isinstance(_type_of(df, field), T.StringType):
            return F.lit(False)
        return fails_on(F.col(field))

    return [Rule(field, name, severity, fails, msg)]


def alphanumeric(field: str) -> list[Rule]:
    return _string_pattern(
        field,
        "alphanumeric",
        WARNING,
        lambda c: ~c.rlike("^[A-Za-z0-9_-]+\\z"),
        _text(f"{field} has characters other than letters, digits, '-' and '_'"),
    )


def no_html(field: str) -> list[Rule]:
    return _string_pattern(
        field, "no_html", WARNING, lambda c: c.rlike("<[^>]+>"), _text(f"{field} has markup in it")
    )


def stock_symbol(field: str) -> list[Rule]:
    return _string_pattern(
        field,
        "stock_symbol",
        WARNING,
        lambda c: ~c.rlike("^[A-Z]{1,5}\\z"),
        lambda df: F.format_string("'%s' does not look like a ticker symbol", F.col(field)),
    )


def positive_number(field: str) -> list[Rule]:
    def fails(df: DataFrame) -> Column:
        return _as_number(df, field) <= 0

    return [
        Rule(field, "numeric_type", ERROR, lambda df: _not_numeric(df, field), _text(f"{field} cannot be read as a number")),
        Rule(field, "positive_number", ERROR, fails, _text(f"{field} is zero or less")),
    ]


def reasonable_price(field: str) -> list[Rule]:
    def fails(df: DataFrame) -> Column:
        x = _as_number(df, field)
        return (x > MAX_REASONABLE_PRICE) | (x < MIN_REASONABLE_PRICE)

    def message(df: DataFrame) -> Column:
        x = _as_number(df, field)
        amount = F.format_number(x, 2)
        return F.when(
            x > MAX_REASONABLE_PRICE, F.concat(F.lit("A price of "), amount, F.lit(" is too high to be likely"))
        ).otherwise(F.concat(F.lit("A price of "), F.regexp_replace(amount, ",", ""), F.lit(" is too low to be likely")))

    return [Rule(field, "reasonable_price", WARNING, fails, message)]


def currency_code(field: str) -> list[Rule]:
    def fails(df: DataFrame) -> Column:
        if not isinstance(_type_of(df, field), T.StringType):
            return F.lit(False)
        return ~F.upper(F.col(field)).isin(*KNOWN_CURRENCIES)

    return [
        Rule(
            field,
            "currency_code",
            WARNING,
            fails,
            lambda df: F.concat(F.lit("No such currency is traded here: "), F.col(field).cast("string")),
        )
    ]


def known_category(field: str) -> list[Rule]:
    def fails(df: DataFrame) -> Column:
        if _type_of(df, field) is None:
            return F.lit(False)
        return ~F.col(field).cast("string").isin(*KNOWN_CATEGORIES)

    return [
        Rule(
            field,
            "known_category",
            INFO,
            fails,
            lambda df: F.format_string("'%s' is none of the categories collected", F.col(field).cast("string")),
        )
    ]


def reasonable_change(field: str) -> list[Rule]:
    def fails(df: DataFrame) -> Column:
        return F.abs(_as_number(df, field)) > MAX_REASONABLE_CHANGE

    return [
        Rule(field, "numeric_type", ERROR, lambda df: _not_numeric(df, field), _text(f"{field} cannot be read as a number")),
        Rule(
            field,
            "reasonable_change",
            WARNING,
            fails,
            lambda df: F.concat(
                F.lit("A move of "), F.regexp_replace(F.format_number(_as_number(df, field), 2), ",", ""),
                F.lit("% in one day is beyond the usual range"),
            ),
        ),
    ]


def positive_integer(field: str) -> list[Rule]:
    """Fails when the value truncated toward zero is negative, so 0 and -0.5 pass."""

    def not_integer(df: DataFrame) -> Column:
        dtype = _type_of(df, field)
        if dtype is None or isinstance(dtype, T.IntegralType):
            return F.lit(False)
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            x = _value(df, field)
            return x.isNotNull() & ((x == float("inf")) | (x == float("-inf")))
        if isinstance(dtype, T.StringType):
            return F.col(field).isNotNull() & F.expr(f"try_cast(`{field}` as bigint)").isNull()
        return F.col(field).isNotNull()

    def fails(df: DataFrame) -> Column:
        dtype = _type_of(df, field)
        if dtype is None:
            return F.lit(False)
        if isinstance(dtype, T.IntegralType):
            return F.col(field) < 0
        if isinstance(dtype, T.StringType):
            return F.expr(f"try_cast(`{field}` as bigint)") < 0
        return _value(df, field) <= -1

    return [
        Rule(field, "integer_type", ERROR, not_integer, _text(f"{field} cannot be read as a whole number")),
        Rule(field, "positive_integer", ERROR, fails, _text(f"{field} is a whole number below zero")),
    ]


def _timestamp_type_rule(field: str) -> Rule:
    def wrong_type(df: DataFrame) -> Column:
        dtype = _type_of(df, field)
        if dtype is None or isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return F.lit(False)
        return F.col(field).isNotNull()

    return Rule(field, "datetime_type", ERROR, wrong_type, _text(f"{field} is not a time"))


def _timestamp(df: DataFrame, field: str) -> Column:
    if isinstance(_type_of(df, field), (T.TimestampType, T.TimestampNTZType)):
        return F.col(field).cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def recent_timestamp(field: str, future_check: bool) -> list[Rule]:
    """Compare with the run time of the row's day (the midnight that ends it)."""

    def too_old(df: DataFrame) -> Column:
        cutoff = run_time("partition_date") - F.expr(f"INTERVAL {RECENT_WINDOW_HOURS} HOURS")
        return _timestamp(df, field) < cutoff

    def in_future(df: DataFrame) -> Column:
        limit = run_time("partition_date") + F.expr(f"INTERVAL {FUTURE_TOLERANCE_MINUTES} MINUTES")
        return _timestamp(df, field) > limit

    rules = [
        _timestamp_type_rule(field),
        Rule(field, "recent_timestamp", WARNING, too_old, _text("Collected over a day before the run")),
    ]
    if future_check:
        rules.append(Rule(field, "future_timestamp", WARNING, in_future, _text("Collected after the run")))
    return rules


def _listing_rules() -> tuple[Rule, ...]:
    rules: list[Rule] = []
    rules += required("item_id") + string_length("item_id", *LISTING_LENGTHS["item_id"]) + alphanumeric("item_id")
    rules += required("title") + string_length("title", *LISTING_LENGTHS["title"]) + no_html("title")
    rules += required("price") + positive_number("price") + reasonable_price("price")
    rules += required("currency") + currency_code("currency")
    rules += required("category") + known_category("category")
    rules += string_length("seller", *LISTING_LENGTHS["seller"])
    rules += string_length("location", *LISTING_LENGTHS["location"])
    rules += required("collected_at") + recent_timestamp("collected_at", future_check=True)
    return tuple(rules)


def _quote_rules() -> tuple[Rule, ...]:
    rules: list[Rule] = []
    rules += required("symbol") + stock_symbol("symbol")
    rules += required("current_price") + positive_number("current_price")
    # A blank quote currency is reported as critical but does not block the
    # quote: the price is still usable, and the stored currency defaults to USD.
    rules += [r.non_blocking() for r in required("currency")] + currency_code("currency")
    rules += reasonable_change("day_change_percent")
    rules += positive_integer("volume")
    rules += positive_number("market_cap")
    rules += required("collected_at") + recent_timestamp("collected_at", future_check=False)
    return tuple(rules)


LISTING_RULES: tuple[Rule, ...] = _listing_rules()
QUOTE_RULES: tuple[Rule, ...] = _quote_rules()

PRODUCT_SOURCE = "product_data"
STOCK_SOURCE = "stock_data"
