"""Licence texts in documents, found by diagonal voting.

Every pair of neighbouring words of a document is hashed and joined to the
places where the licence templates have that pair.  A match at word ``p`` of the
document and ``q`` of the template votes for the diagonal ``p - q``: a template
that stands unbroken puts all its votes on one diagonal, an edited one on a few
neighbouring ones, which are merged.  Common word pairs vote now and then wherever
they stand; a notice's diagonal needs ``MIN_VOTES``, and a place of the template
counts once however often it is voted for.  Matches are verified on the words
themselves, not on their hashes.

The templates are a fixed, small table and the only thing broadcast; of the
documents' word pairs only those that match travel between tasks.

Null and empty texts have no words and no licences.  Every row is scanned and
returned on its own, also when its id is null or stands on other rows as well.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.llm.license_texts import NOTICES, PHRASES
from marketpulse.llm.words import Words, byte_class, find_words, lower_ascii, slices, utf8, windows
from marketpulse.session import stored

#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
GRAM = 2
#: Words that an edited notice may have gained or lost between two of its parts.
DIAGONAL_GAP = 4
#: Votes that a diagonal of a notice needs to count.
MIN_VOTES = 3
#: Share of a notice's word pairs that must be found.
MIN_COVERAGE = 0.5
#: First element of every document's hashes, so that documents without words leave a row as well.
_MARK = -1


def _words(texts: pa.Array) -> Words:
    data, offsets = utf8(texts)
    return find_words(lower_ascii(data), offsets, ALPHANUMERIC)


def template_grams(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """(gram, template, label, is_phrase, grams, place, first, second): every word pair of every template."""
    rows = []
    named = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    for number, (text, label, is_phrase) in enumerate(named):
        words = _words(pa.array([text]))
        grams, _ = windows(words.hashes(), words.first, GRAM)
        split = text.split()
        rows += [
            (int(g), number, label, is_phrase, len(grams), place, split[place], split[place + 1])
            for place, g in enumerate(grams.view(np.int64))
        ]
    return spark.createDataFrame(
        rows, "gram long, template int, label string, is_phrase boolean, grams int, place int, first string, second string"
    )


def word_pairs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, n_words, text, starts, ends, hashes): a number of the row, the text in lower case, its words' byte ranges and pair hashes."""
    names = ["row", "id", "n_words", "text", "starts", "ends", "hashes"]

    def lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            _, offsets = utf8(part.column("text"))
            words = _words(part.column("text"))
            grams, place = windows(words.hashes(), words.first, GRAM)
            per_text = np.maximum(words.counts - (GRAM - 1), 0)
            marked = np.full(len(grams) + len(part), _MARK, np.int64)
            marked[np.arange(len(grams)) + words.text_of[place] + 1] = grams.view(np.int64)
            base = np.repeat(offsets[:-1], words.counts)
            text = pa.Array.from_buffers(
                pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"), part.column("id"), pa.array(words.counts), text.cast(pa.binary()),
                    lists((words.starts - base).astype(np.int32), words.counts),
                    lists((words.ends - base).astype(np.int32), words.counts), lists(marked, per_text + 1),
                ],
                names,
            )

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        run, f"row bigint, id {kind}, n_words bigint, text binary, starts array<int>, ends array<int>, hashes array<bigint>"
    )


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
) -> DataFrame:
    """(id, n_words, found): each row's licence spans, in words, ends exclusive.

    A span has template, label, is_phrase, start, end and coverage, the share
    of the template's word pairs found there.  Phrases count only as a whole.
    """
    templates = template_grams(docs.sparkSession, phrases, notices)
    pairs = word_pairs(docs, id_col, text_col).select("row", "id", "n_words", "text", "starts", "ends", F.posexplode("hashes").alias("at", "gram"))
    matched = pairs.join(F.broadcast(templates), "gram", "left").where((F.col("at") == 0) | F.col("template").isNotNull())

    def word(number):
        start = F.get("starts", number)
        return F.substring("text", start + 1, F.get("ends", number) - start).cast("string")

    position = F.col("at") - 1
    same = (word(position) == F.col("first")) & (word(position + 1) == F.col("second"))
    votes = matched.select(
        "row", "id", "n_words", "template", "label", "is_phrase", "grams", position.alias("position"),
        (position - F.col("place")).alias("diagonal"), F.when(F.col("template").isNotNull(), same).alias("same"),
    ).where((F.col("position") < 0) | F.col("same"))
    # stored, so that a row keeps its number when a task is repeated
    by_diagonal = ["row", "id", "template", "label", "is_phrase", "grams", "diagonal"]
    diagonals = stored(votes, "licence-votes").groupBy(*by_diagonal).agg(
        F.max("n_words").alias("n_words"), F.count("template").alias("votes"),
        F.min("position").alias("start"), (F.max("position") + GRAM).alias("end"),
        F.collect_set(F.col("position") - F.col("diagonal")).alias("places"),
    )
    enough = F.when(F.col("is_phrase"), F.col("grams")).otherwise(F.least(F.lit(MIN_VOTES), F.col("grams")))
    whole = diagonals.where(F.col("template").isNull() | (F.col("votes") >= enough))
    # neighbouring diagonals of a notice form one span
    by_template = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("is_phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -(2**30)).over(by_template) > DIAGONAL_GAP)
    merged = (
        whole.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(by_template))
        .withColumn("place", F.explode_outer("places"))
        .groupBy("row", "id", "template", "label", "is_phrase", "grams", "span")
        .agg(F.max("n_words").alias("n_words"), F.count_distinct("place").alias("places"), F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("coverage", F.col("places") / F.col("grams"))
    )
    span = F.when(
        F.col("template").isNotNull() & (F.col("coverage") >= MIN_COVERAGE),
        F.struct("template", "label", "is_phrase", "start", "end", "coverage"),
    )
    found = merged.groupBy("row", "id").agg(F.max("n_words").alias("n_words"), F.collect_list(span).alias("found"))
    return found.select(F.col("id").alias(id_col), "n_words", "found")
