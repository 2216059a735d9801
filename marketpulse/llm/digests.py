"""Locality-sensitive document digests from the quartiles of hashed byte triplets.

Triplets of bytes, taken at several spacings, are hashed into buckets and
counted.  Each bucket is written down as the quarter it falls into when buckets
are ranked by count, together with the logarithm of the text's length.  Similar
texts have similar counts and so digests that differ in few places.  The difference
of two digests is bounded, which turns it into a likeness from 0 to 1.

Null and empty texts have the digest of no triplets at all.  Equal texts always
have equal digests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.words import slices
from marketpulse.session import stored

BUCKETS = 1024
#: Distances of the second and third byte from the first.  Neighbours tell short texts apart; wide triplets reach into the next word.
SPACINGS = ((1, 2), (3, 7), (5, 11))
LENGTH_STEPS = 256
#: Share of the difference that the lengths can make up.
LENGTH_WEIGHT = 0.1
#: Documents whose order one task works out.
RANGE_DOCUMENTS = 5_000

_TABLES = np.random.Generator(np.random.PCG64(3)).integers(0, BUCKETS, (len(SPACINGS), 3, 256), dtype=np.uint16)


def digest(text: str) -> bytes:
    """Two bits per bucket, then one byte for the length."""
    encoded = text.encode()
    # padded, so that a single byte makes triplets too
    data = np.frombuffer(b"\0\0" + encoded + b"\0\0" if encoded else b"", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for (second, third), (a, b, c) in zip(SPACINGS, _TABLES):
        n = len(data) - third
        if n > 0:
            counts += np.bincount(a[data[:n]] ^ b[data[second : second + n]] ^ c[data[third:]], minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    quarter = (counts[:, None] > cuts).sum(axis=1).astype(np.uint8)
    packed = quarter[0::4] | quarter[1::4] << 2 | quarter[2::4] << 4 | quarter[3::4] << 6
    return packed.tobytes() + bytes([min(LENGTH_STEPS - 1, round(12 * math.log1p(len(encoded))))])


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, 0 for the largest difference."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    apart = 0
    for shift in (0, 2, 4, 6):
        apart += int(np.abs((x[:-1] >> shift & 3).astype(np.int8) - (y[:-1] >> shift & 3).astype(np.int8)).sum())
    length = abs(int(x[-1]) - int(y[-1])) / (LENGTH_STEPS - 1)
    return 1 - (1 - LENGTH_WEIGHT) * apart / (3 * BUCKETS) - LENGTH_WEIGHT * length


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [digest(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.binary())], ["id", "digest"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, digest binary").withColumnRenamed("id", id_col)


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (bucket, borrowed, id, text) from which each document's follower by descending id can be read.

    Documents are dealt to ranges of ids.  Sorted by bucket, ``borrowed`` and
    descending id, every document stands right before its follower: the first
    document of the next range is lent to the range before it, and the very
    first to the last range.  Null ids come last; repeated ids are ordered by text.
    """
    key = F.coalesce(F.col(id_col), F.lit(-(2**63)))
    keyed = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    count = keyed.count()
    ranges = max(1, -(-count // RANGE_DOCUMENTS))
    cuts = []
    if ranges > 1:
        steps = [k / ranges for k in range(1, ranges)]
        cuts = sorted(set(keyed.agg(F.percentile_approx("key", steps, 100 * ranges)).first()[0]))

    edges = np.array(cuts, np.int64)

    @F.pandas_udf("int")
    def range_of(keys):
        import pandas as pd

        return pd.Series(np.searchsorted(edges, keys.to_numpy(np.int64), side="left").astype(np.int32))

    placed = keyed.withColumn("bucket", range_of("key")) if cuts else keyed.withColumn("bucket", F.lit(0))
    heads = stored(placed.groupBy("bucket").agg(F.max("key").alias("key")), "range-heads")  # one row per range
    last = heads.agg(F.min_by("bucket", "key")).first()[0]
    before = F.lag("bucket", 1, last).over(Window.orderBy(F.desc("key")))
    lent = placed.join(heads.select("key", before.alias("lent_to")), "key", "left")
    copies = F.array_compact(F.array("bucket", "lent_to"))
    return lent.select(F.posexplode(copies).alias("copy", "bucket"), "id", "text", "key").select(
        "bucket", (F.col("copy") > 0).alias("borrowed"), "id", "text", "key"
    )


def half_replaced(text: str, following: str) -> str:
    """The text with its second half replaced by the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far digests tell an edited copy from the next document.

    Per document: id, text length, the edited text's SHA-256, both digests and
    the likeness of the document's digest to that of the edited text and to
    that of the next document by descending id.  Texts are moved once.
    """
    from hashlib import sha256

    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # bucket, borrowed, id, text, digest of the row before
        id_type = pa.int64()
        for part in slices(batches, "text"):
            id_type = part.schema.field("id").type
            rows = []
            for bucket, borrowed, key, text in zip(*(part.column(c).to_pylist() for c in ("bucket", "borrowed", "id", "text"))):
                text = text or ""
                own = digest(text)
                if before is not None and before[0] == bucket and not before[1]:
                    edited = half_replaced(before[3], text)
                    other = digest(edited)
                    rows.append((
                        before[2], len(before[3]), sha256(edited.encode()).hexdigest(), before[4].hex(), other.hex(),
                        likeness(before[4], other), likeness(before[4], own),
                    ))
                before = (bucket, borrowed, key, text, own)
            columns = list(zip(*rows)) or [()] * len(names)
            types = [id_type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    source = with_next(docs, id_col, text_col)
    ordered = source.repartition("bucket").sortWithinPartitions("bucket", "borrowed", F.desc("key"), F.desc("text")).drop("key")
    kind = source.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(
        run,
        f"id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    ).withColumnRenamed("id", id_col)
