"""Rule-based document quality: a table of thresholds compiled into one projection.

``measure`` adds the counts, ``judge`` turns a threshold table into one boolean
column per rule and a verdict.  Everything is built-in Spark expressions; a
row never leaves the executor's JVM and nothing is shuffled.

Null texts count as empty.  An empty or very short text fails ``MIN_WORDS``.
Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_WHITE_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Words that running prose in English, German, French or Spanish cannot do without.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "for", "on", "with", "this", "be", "was", "are", "by", "at", "it",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "auf", "für", "ein", "eine", "im", "dem", "des",
    "le", "la", "les", "de", "et", "un", "une", "est", "que", "qui", "dans", "en", "du", "pour", "sur", "par",
    "el", "los", "las", "y", "una", "por", "con", "para", "es", "se", "lo", "del", "al", "su", "no",
)
#: Length of the word windows in which repetition is counted, a power of two.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


class Threshold(NamedTuple):
    """A document passes when ``low <= measure <= high``; a missing bound never fails."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Measures are columns that ``measure`` adds or SQL expressions on them.
THRESHOLDS = (
    Threshold("mean_word_length", "try_divide(word_chars, n_words)", 2.0, 20.0),
    Threshold("symbol_ratio", "try_divide(n_symbols, n_words)", None, 0.1),
    Threshold("stop_word_ratio", "try_divide(n_stop_words, n_words)", 0.02, None),
    Threshold("duplicate_line_ratio", "try_divide(n_dup_lines, n_lines)", None, 0.5),
)


def words(text: Column) -> Column:
    """The words of a text: maximal runs without ASCII white space."""
    return F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")


def _paired(hashes: str, distance: int) -> Column:
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that thresholds refer to; columns of the same names are replaced.

    n_words, word_chars (code points in words), n_symbols, n_stop_words,
    n_lines (with a word), n_dup_lines (equal to an earlier one) and
    n_repeat_words (words inside a ``WINDOW``-word sequence that the text holds
    twice or more).

    The windows are first only counted as distinct; texts with equal windows,
    which are few, sort them together with their starts.  Equal windows are
    then neighbours, and each repeated start, in order, covers
    ``min(WINDOW, distance to the one before)`` new words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_WHITE_SPACE))
    staged = docs.withColumns({"_words": words(text), "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    width = 1
    while width < WINDOW:
        # a window of twice the width is the pair of a window and the one that follows it
        staged = staged.withColumn("_windows", _paired("_windows", width))
        width *= 2
    whole = F.slice("_windows", 1, F.greatest(F.size("_windows") - (WINDOW - 1), F.lit(0)))
    staged = staged.withColumn("_windows", whole)
    by_hash = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
    )
    staged = staged.drop("_words", "_lines").withColumn("_by_hash", by_hash).drop("_windows")
    starts = F.filter(
        F.transform(
            "_by_hash",
            lambda x, i: F.when(
                F.coalesce(x["hash"] == F.get("_by_hash", i - 1)["hash"], F.lit(False))
                | F.coalesce(x["hash"] == F.get("_by_hash", i + 1)["hash"], F.lit(False)),
                x["at"],
            ),
        ),
        lambda at: at.isNotNull(),
    )
    covered = F.aggregate(
        F.sort_array(starts),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct(
            (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words"), at.alias("last")
        ),
        lambda seen: seen["words"],
    )
    return staged.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_by_hash")


def rule(threshold: Threshold) -> Column:
    """True where a document passes; a measure that is undefined (no words) passes."""
    value = F.expr(threshold.measure)
    passes = F.lit(True)
    if threshold.low is not None:
        passes = passes & (value >= threshold.low)
    if threshold.high is not None:
        passes = passes & (value <= threshold.high)
    return F.coalesce(passes, F.lit(True))


def judge(measured: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS) -> DataFrame:
    """Add ``base_failed``, one ``pass_<name>`` column per threshold and the verdict ``kept``.

    All thresholds become expressions of a single projection.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT
    )
    passes = {f"pass_{t.name}": rule(t) for t in thresholds}
    kept = ~base_failed
    for column in passes.values():
        kept = kept & column
    return measured.withColumns({"base_failed": base_failed, **passes, "kept": kept})


def quality_verdicts(docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, text_col: str = "text") -> DataFrame:
    """The documents with their measures, rule results and verdict."""
    return judge(measure(docs, text_col), thresholds)


def keep_good(docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS, text_col: str = "text") -> DataFrame:
    """The documents that pass, with their own columns.

    The row number in the condition keeps the optimizer from moving the filter
    below the measures, where it would repeat each of them many times over.
    """
    whole = docs.select(F.struct("*").alias("_document"), F.col(text_col).alias("_text"))
    judged = quality_verdicts(whole, thresholds, "_text").withColumn("_row", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("_row") >= 0)).select("_document.*")
