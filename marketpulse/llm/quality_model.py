"""A document quality classifier learned from trusted positives and unlabelled text.

No document has to be marked as bad.  With the share of good documents in the
corpus (the class prior), the error on bad ones can be estimated as the error on
unlabelled text less what its good part contributes.  That estimate is kept from
turning negative, which would otherwise reward overfitting, and the sum of both
errors is minimised by gradient descent.  The prior is estimated as well: among
the texts that look best there are hardly any bad ones, so there unlabelled texts
are as many as their good part.

The model adds up one weight per feature and value range.  It is fitted on at
most ``MAX_FIT_ROWS`` rows of each kind; scoring reads every text in full and
moves nothing between tasks.  Null texts are scored as empty ones, and repeated
rows get equal scores.  Without two labelled good documents, as in an empty table, no
model is fitted and every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.words import find_words, slices, utf8, windows

#: Bound on the trusted positives, and on the unlabelled texts, that the model is fitted on.
MAX_FIT_ROWS = 10_000
RANGES = 12
STEPS = 400
RATE = 0.2
DECAY = 1e-4
MAX_PRIOR = 0.99
#: How far off an estimated prior may be.
PRIOR_ERROR = 0.03
REPEAT_WORDS = 4

_UPPER, _DIGIT, _LETTER = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_UPPER[65:91] = True
_DIGIT[48:58] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SYMBOL = ~(_LETTER | _DIGIT)
_SYMBOL[[9, 10, 11, 12, 13, 32, 33, 34, 39, 44, 45, 46, 58, 59, 63]] = False
_LOUD = np.zeros(256, bool)
_LOUD[[33, 63]] = True
_BREAK = np.zeros(256, bool)
_BREAK[10] = True


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)


def _distinct(values: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct values in each text."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return np.bincount(text[new], minlength=texts).astype(float)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: length, kinds of characters, and how much the text repeats itself."""
    data, offsets = utf8(texts)
    words = find_words(data, offsets)
    n = words.counts.astype(float)
    some = np.maximum(n, 1)
    size = np.maximum(np.diff(offsets), 1)
    hashes = words.hashes()
    runs, place = windows(hashes, words.first, REPEAT_WORDS)
    stutter = np.zeros(len(hashes), bool)
    stutter[1:] = hashes[1:] == hashes[:-1]
    same = np.bincount(words.text_of, stutter, len(n)) if len(hashes) else np.zeros(len(n))
    distinct_runs = _distinct(runs, words.text_of[place], len(n))
    return np.column_stack([
        np.log1p(n),
        _per_text(_LETTER[data], offsets) / some,
        _per_text(_SYMBOL[data], offsets) / some,
        _per_text(_UPPER[data], offsets) / size,
        _per_text(_DIGIT[data], offsets) / size,
        _per_text(_LOUD[data], offsets) / some,
        _per_text(_BREAK[data], offsets) / some,
        same / some,
        1 - distinct_runs / np.maximum(n - REPEAT_WORDS + 1, 1) * (n >= REPEAT_WORDS) - (n < REPEAT_WORDS),
    ])


class Model(NamedTuple):
    """Cut points of each feature, and a weight for each range between them."""

    cuts: list[np.ndarray]
    weights: np.ndarray
    constant: float

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability that each text is a good one."""
        total = np.full(len(values), self.constant)
        total += _ranges(values, self.cuts) @ self.weights
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _ranges(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """One-hot ranges of all features, side by side."""
    return np.hstack([np.eye(len(c) + 1)[np.searchsorted(c, v, side="left")] for c, v in zip(cuts, values.T)])


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float | None) -> Model:
    """Minimise ``prior * E+[loss(good)] + max(0, Eu[loss(bad)] - prior * E+[loss(bad)])`` with the logistic loss.

    While the second part is below zero its gradient is reversed, which undoes
    the overfitting that made it so.  Without a prior the model only tells the two
    samples apart.
    """
    share, weight = (0.0, 1.0) if prior is None else (prior, prior)
    both = np.vstack([positives, unlabelled])
    shares = np.linspace(0, 1, RANGES + 1)[1:-1]
    # the ends of both samples get ranges of their own: bad texts are few and far out
    shares = np.concatenate([[0.01, 0.03], shares, [0.97, 0.99]])
    cuts = [np.unique(np.quantile(column, shares)) for column in both.T]
    good, mixed = _ranges(positives, cuts), _ranges(unlabelled, cuts)
    good, mixed = (np.column_stack([x, np.ones(len(x))]) for x in (good, mixed))
    theta, mean, square = np.zeros((3, good.shape[1]))
    for step in range(1, STEPS + 1):
        p_good, p_mixed = (1 / (1 + np.exp(-np.clip(x @ theta, -30, 30))) for x in (good, mixed))
        bad_part = -np.log1p(-np.minimum(p_mixed, 1 - 1e-12)).mean() + share * np.log1p(-np.minimum(p_good, 1 - 1e-12)).mean()
        bad_slope = mixed.T @ p_mixed / len(mixed) - share * (good.T @ p_good) / len(good)
        slope = -bad_slope if bad_part < 0 else bad_slope + weight * (good.T @ (p_good - 1)) / len(good)
        slope[:-1] += DECAY * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    if prior is not None:  # it also says about where good texts begin: the score is one half in the widest gap there
        scores = np.sort(mixed @ theta)
        first, last = (int(np.clip(1 - prior + side * PRIOR_ERROR, 0, 1) * (len(scores) - 1)) for side in (-1, 1))
        near = scores[first : last + 2]
        gap = int(np.argmax(np.diff(near)))
        theta[-1] -= near[gap : gap + 2].mean()
    return Model(cuts, theta[:-1], float(theta[-1]))


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled ones, from how both spread over a score.

    Models tell positives from unlabelled texts on one half of each and score the
    other half.  Of any set of texts, the unlabelled sample holds at least the prior
    times the share that the positives have there, so the least ratio over all sets
    of best scores bounds the prior, and meets it where no bad text scores as high.
    Each ratio is given one standard error, as the least of many is too small.
    """
    scores = [np.zeros(len(x)) for x in (positives, unlabelled)]
    for half in (0, 1):
        model = fit(positives[half::2], unlabelled[half::2], None)
        for found, x in zip(scores, (positives, unlabelled)):
            found[1 - half :: 2] = model.score(x[1 - half :: 2])
    good, mixed = (np.sort(x) for x in scores)
    cuts = np.quantile(good, np.linspace(0, 0.9, 91))
    above_good, above_mixed = (1 - np.searchsorted(x, cuts) / len(x) for x in (good, mixed))
    error = np.sqrt(above_mixed * (1 - above_mixed) / len(mixed) + above_good * (1 - above_good) / len(good))
    return float(np.clip(np.min((above_mixed + error) / above_good), 0.01, MAX_PRIOR))


def _some_rows(rows: DataFrame, id_col: str, most: int) -> DataFrame:
    """The ``most`` rows whose ids have the smallest hashes; rows without an id are left out."""
    known = rows.where(F.col(id_col).isNotNull())
    hashed = known.select(F.xxhash64(id_col).alias("hash"))
    last = hashed.orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    return known.where(F.xxhash64(id_col) <= F.lit(last).cast("long"))


def _features_of(docs: DataFrame, text_col: str, most: int) -> np.ndarray:
    """Feature rows of a bounded sample, computed in the tasks that read the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(list(features(part.column("text"))), pa.list_(pa.float64()))], ["x"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "x array<double>").limit(most).collect()
    return np.array([r["x"] for r in rows], float)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    max_rows: int = MAX_FIT_ROWS,
) -> Model | None:
    """Fit on labelled good documents and on other texts; None if there are no good ones.

    Labels of bad documents are not used.
    """
    good = _some_rows(labels.where(F.col(label_col) == 1).select(id_col).distinct(), id_col, max_rows)
    positives = _features_of(docs.join(good, id_col, "left_semi"), text_col, max_rows)
    unlabelled = _features_of(_some_rows(docs, id_col, max_rows), text_col, max_rows)
    if len(positives) < 2 or len(unlabelled) < 2:
        return None
    return fit(positives, unlabelled, estimate_prior(positives, unlabelled))


def score(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document; without a model every score is 0.5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = model.score(features(part.column("text"))) if model else np.full(len(part), 0.5)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found)], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def fold(id_col: str = "doc_id", folds: int = 5) -> Column:
    """A fixed fold of each document; fold 0 is kept for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % folds
