"""Near-duplicate documents by SimHash, compared through a pivot distance table.

A document's fingerprint has a bit set when more than half of its shingle
hashes have it.  Documents whose fingerprints differ in few bits are linked,
and linked documents form groups.

Equal fingerprints are collapsed first, so a group of copies is one row from
then on.  The distances of every fingerprint to a set of reference fingerprints
are computed once; by the triangle inequality two fingerprints cannot be closer
than the largest difference between their rows of that table, which discards
most pairs before their bits are compared.  Pairs come from a join on parts of
the fingerprint that must be equal: with ``d`` differing bits and ``d + 2``
parts at least two parts agree, so no link is missed.

Null, empty and white-space texts have fingerprint 0 and are linked like any
other.  Texts shorter than a shingle hash their whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.row_keys import with_row_keys
from marketpulse.llm.words import NOT_SPACE, Words, find_words, lower_ascii, slices, utf8
from marketpulse.operators.components import connected_components
from marketpulse.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Reference fingerprints: pseudorandom, equal in every run.
PIVOTS = tuple(int(x) for x in np.random.Generator(np.random.PCG64(11)).integers(-(2**63), 2**63, 16, dtype=np.int64))


def _spaced(words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The same words with single spaces between them: bytes, starts and ends."""
    inside = NOT_SPACE[words.data]
    after = np.zeros(len(words.data) + 1, bool)
    after[words.ends] = True
    kept = inside | after[:-1]
    place = np.cumsum(kept)
    return np.where(inside, words.data, 32)[kept].tobytes(), place[words.starts] - 1, place[words.ends - 1]


def fingerprint_texts(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """One 64-bit fingerprint per text."""
    data, offsets = utf8(texts)
    words = find_words(lower_ascii(data), offsets)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(words.counts)
    if not len(some):
        return out
    text, starts, ends = _spaced(words)
    shingles = np.maximum(words.counts[some] - shingle_words + 1, 1)
    begin = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(words.first[some] - begin[:-1], shingles) + np.arange(begin[-1])
    last = np.minimum(first + shingle_words, np.repeat(words.first[some + 1], shingles)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(text[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, begin[-1]
    )
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    counts = np.add.reduceat(bits, begin[:-1], axis=0, dtype=np.int32)
    majority = np.packbits(2 * counts > shingles[:, None], axis=1, bitorder="little")
    out[some] = np.ascontiguousarray(majority).view("<u8").ravel()
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = fingerprint_texts(part.column("text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints)], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, fingerprint bigint")


def _pivot_table(fingerprint: Column) -> list[Column]:
    """Distances to the pivots, eight to a 64-bit number, eight bits each."""
    distances = [F.bit_count(fingerprint.bitwiseXOR(F.lit(p))).cast("long") for p in PIVOTS]
    packed = []
    for k in range(0, len(distances), 8):
        row = F.lit(0).cast("long")
        for j, distance in enumerate(distances[k : k + 8]):
            row = row.bitwiseOR(F.shiftleft(distance, 8 * j))
        packed.append(row)
    return packed


def _within(a: str, b: str, most: int) -> Column:
    """No coordinate of two packed table rows differs by more than ``most``."""
    near = F.lit(True)
    for j in range(8):
        x, y = (F.shiftrightunsigned(F.col(c), 8 * j).bitwiseAND(F.lit(0xFF)) for c in (a, b))
        near = near & (F.abs(x - y) <= most)
    return near


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    A fingerprint has at most a fixed number of others within that distance,
    however many documents there are, so the result cannot grow with the
    square of a group of near copies.
    """
    parts = max_bits + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    masks = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(parts)]
    keys = []
    for number, chosen in enumerate(combinations(masks, 2)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bits")))
    table = _pivot_table(F.col("fingerprint"))
    rows = distinct.select("fingerprint", *[t.alias(f"t{i}") for i, t in enumerate(table)], F.explode(F.array(*keys)).alias("key"))
    rows = rows.select("key.part", "key.bits", "fingerprint", *[f"t{i}" for i in range(len(table))])
    other = rows.select("part", "bits", F.col("fingerprint").alias("b"), *[F.col(f"t{i}").alias(f"u{i}") for i in range(len(table))])
    candidates = rows.withColumnRenamed("fingerprint", "a").join(other, ["part", "bits"]).where(F.col("a") < F.col("b"))
    for i in range(len(table)):
        candidates = candidates.where(_within(f"t{i}", f"u{i}", max_bits))
    return candidates.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b").distinct()


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, first_id, component) of every distinct fingerprint; ``first_id`` is the smallest id that has it."""
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    return distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component_id): the smallest id reachable over links, for every document.

    Fingerprints are written once to the shared checkpoint folder; everything
    after reads those few bytes per document.  Rows with a null id are grouped
    like others but never name a group that has an id.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    grouped = _components(prints, max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row of each group, that with the smallest id; all copies and near copies of it go.

    A null id counts as the greatest.  Of rows with equal ids the first stored one stays.
    """
    keyed = with_row_keys(docs)
    key = F.col("document")[id_col]
    ranked = keyed.select(
        F.struct(key.isNull().alias("unnamed"), key.alias("id"), "row").alias("rank"), F.col("document")[text_col].alias("text")
    )
    prints = fingerprints(ranked, "rank", "text", shingle_words).checkpoint()
    kept = _components(prints, max_bits).groupBy("component").agg(F.min("first_id").alias("first")).select("first.row")
    return keyed.join(kept, "row", "left_semi").select("document.*")
