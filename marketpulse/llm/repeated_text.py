"""Remove passages that an earlier document already has, by compacting repeated paths of word windows.

A run of ``WINDOW`` words is an edge of a De Bruijn graph.  An edge that starts in
several documents is repeated, and its home is where the smallest document id
has it first.  Runs of repeated edges whose homes run on as well are
nonbranching paths; each stands for one long repeated span, known by its place in
the document and at its home.

1. Edges go to buckets by the smallest hash of the shorter word runs inside them,
   which neighbouring edges mostly share.  A bucket thus sees pieces of paths
   rather than single edges.  Edges that repeat within one part of the table are
   settled before the shuffle, so a passage that many documents share arrives
   once per part and not once per document.  The edges across its ends differ
   from document to document but go to the same few buckets; buckets are
   therefore counted first, and large ones split by the edges' own hashes.
2. Joins find the pieces without a predecessor and without a successor, which
   are the two ends of each path.
3. The words at both places of each path are digested and compared.  Paths whose
   words differ, which takes a collision of hashes, are dropped.

Null and empty texts have no words.  Texts are told apart by the row they are
stored in; the id only says which is earlier.  Of equal ids, neither is.
A null id counts as the greatest.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.words import mix, slices, utf8, windows, word_hashes
from marketpulse.session import stored

WINDOW = 13
#: Length of the shorter runs that choose an edge's bucket; WINDOW - ANCHOR + 1 must be a power of two.
ANCHOR = 6
#: Text whose edges one bucket holds, on average.
BUCKET_BYTES = 6 << 20
#: A bucket with more than so many times the average number of edges is split.
UNEVEN = 2
PART_BYTES = 8 << 20
#: Edges worked on at once; a longer text is taken in stretches.
PART_EDGES = 1 << 20
LAST_ID = 2**63 - 1
HASH_BYTES = 6

_PATHS = ["doc", "start", "n", "home", "home_start"]


def later_copies(edges: np.ndarray, ids: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that a document with a smaller id has as well, and for each the place in the arrays of its home."""
    order = np.argsort(edges)
    same = edges[order[1:]] == edges[order[:-1]]
    if not same.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    repeated = np.zeros(len(order), bool)
    repeated[1:] |= same
    repeated[:-1] |= same
    some = order[repeated]
    some = some[np.lexsort((at[some], doc[some], ids[some], edges[some]))]
    first = np.ones(len(some), bool)
    first[1:] = edges[some[1:]] != edges[some[:-1]]
    home = some[np.maximum.accumulate(np.where(first, np.arange(len(some)), 0))]
    later = ids[some] > ids[home]
    return some[later], home[later]


def joined_runs(doc: np.ndarray, at: np.ndarray, home: np.ndarray, home_at: np.ndarray) -> list[np.ndarray]:
    """Merge neighbouring edges whose homes are neighbours too: doc, start, n, home, home_start."""
    order = np.lexsort((at, doc))
    doc, at, home, home_at = doc[order], at[order], home[order], home_at[order]
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(at) != 1) | (np.diff(home) != 0) | (np.diff(home_at) != 1)
    starts = np.flatnonzero(new)
    return [doc[starts], at[starts], np.diff(np.append(starts, len(doc))), home[starts], home_at[starts]]


def _pack(values: np.ndarray) -> bytes:
    """Differences of neighbours, byte by byte of their significance, compressed."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.int64).ravel())


def _anchors(hashes: np.ndarray, first: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each edge, the smallest hash of the ``ANCHOR``-word runs inside it."""
    runs, at = windows(hashes, first, ANCHOR)
    smallest = np.full(len(hashes) + WINDOW, np.uint64(2**64 - 1))
    smallest[at] = runs
    width = 1
    while width < WINDOW - ANCHOR + 1:
        smallest[:-width] = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    return smallest[place]


def _dealt(values: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    """A place from 0 to ``places`` - 1 for each 64-bit value, by its upper half."""
    return ((values >> np.uint64(32)) * np.asarray(places).astype(np.uint64) >> np.uint64(32)).astype(np.int64)


def _part_edges(part: pa.RecordBatch, buckets: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The part's edges with id, document, place and bucket; its later copies, their homes, and all other edges."""
    hashes, first = word_hashes(*utf8(part.column("text")))
    docs, keys = (part.column(c).to_numpy(zero_copy_only=False) for c in ("doc", "id"))
    for start in range(0, len(hashes) - WINDOW + 1, PART_EDGES):
        some = hashes[start : start + PART_EDGES + WINDOW - 1]
        inside = np.clip(first - start, 0, len(some))
        edges, place = windows(some, inside, WINDOW)
        # smallest values crowd near zero, so they are spread again before they are dealt out
        bucket = _dealt(mix(_anchors(some, inside, place)), buckets)
        place += start
        text = np.searchsorted(first, place, side="right") - 1
        doc, ids, at = docs[text], keys[text], place - first[text]
        copies, homes = later_copies(edges, ids, doc, at)
        fresh = np.ones(len(edges), bool)
        fresh[copies] = False
        yield edges, ids, doc, at, bucket, copies, homes, np.flatnonzero(fresh)


def _bucket_splits(docs: DataFrame, buckets: int) -> np.ndarray:
    """Into how many each bucket is split.  Per bucket, one number reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for part in slices(batches, "text", PART_BYTES):
            for *_, bucket, _, _, fresh in _part_edges(part, buckets):
                counts += np.bincount(bucket[fresh], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    splits = np.ones(buckets, np.int64)
    if buckets > 1:
        counted = docs.mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
        most = max(1, UNEVEN * sum(r["n"] for r in counted) // buckets)
        for r in counted:
            splits[r["bucket"]] = -(-r["n"] // most)
    return splits


def _edges(docs: DataFrame, buckets: int) -> DataFrame:
    """Edges of all documents, one row per bucket and part of the table, with the paths settled there."""
    splits = _bucket_splits(docs, buckets)
    first = np.cumsum(splits) - splits

    def packed(edges, ids, doc, at, bucket, copies, homes, fresh) -> pa.RecordBatch:
        bucket = first[bucket] + _dealt(edges, splits[bucket])
        known = joined_runs(doc[copies], at[copies], doc[homes], at[homes])
        fresh = fresh[np.argsort(bucket[fresh], kind="stable")]
        filled, begin = np.unique(bucket[fresh], return_index=True)
        short = edges.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
        rows: dict[str, list] = {name: [] for name in schema.names}
        for k, (number, rows_of) in enumerate(zip(filled.tolist(), np.split(fresh, begin[1:]))):
            rows["bucket"].append(number)
            rows["n_edges"].append(len(rows_of))
            rows["edges"].append(short[rows_of].tobytes())
            rows["ids"].append(_pack(ids[rows_of]))
            rows["docs"].append(_pack(doc[rows_of]))
            rows["places"].append(_pack(at[rows_of]))
            # settled paths travel with the part's first rows, dealt out evenly
            rows["known"].append(np.stack([c[k :: len(filled)] for c in known]).astype("<i8").tobytes())
        return pa.RecordBatch.from_pydict(rows, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", PART_BYTES):
            for found in _part_edges(part, buckets):
                if len(found[0]):
                    yield packed(*found)

    schema = pa.schema([("bucket", pa.int64()), ("n_edges", pa.int64()), *[(c, pa.binary()) for c in ("edges", "ids", "docs", "places", "known")]])
    return docs.mapInArrow(run, "bucket bigint, n_edges bigint, edges binary, ids binary, docs binary, places binary, known binary")


def _bucket_paths(table: pa.Table) -> pa.Table:
    """Pieces of repeated paths among the edges of one bucket."""
    counts = table.column("n_edges").to_pylist()
    edges = np.zeros((sum(counts), 8), np.uint8)
    edges[:, :HASH_BYTES] = np.frombuffer(b"".join(table.column("edges").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    ids, doc, at = (
        np.concatenate([_unpack(x, n) for x, n in zip(table.column(c).to_pylist(), counts)]) for c in ("ids", "docs", "places")
    )
    copies, homes = later_copies(edges.view(np.uint64).ravel(), ids, doc, at)
    found = joined_runs(doc[copies], at[copies], doc[homes], at[homes])
    known = [np.frombuffer(x, "<i8").reshape(5, -1) for x in table.column("known").to_pylist()]
    return pa.table({name: np.concatenate([found[i], *[k[i] for k in known]]).astype(np.int64) for i, name in enumerate(_PATHS)})


def repeated_paths(docs: DataFrame) -> DataFrame:
    """(doc, start, n, home, home_start): every maximal path, ``n`` edges long.  ``docs`` has doc, id and text."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = _edges(docs, max(1, -(-size // BUCKET_BYTES))).groupBy("bucket").applyInArrow(
        _bucket_paths, ", ".join(f"{c} bigint" for c in _PATHS)
    )
    pieces = stored(pieces, "path-pieces")
    # pieces of one path follow each other on the same diagonal of the same pair of documents
    line = ["doc", "home", "shift"]
    pieces = pieces.select("doc", "home", (F.col("home_start") - F.col("start")).alias("shift"), "start", (F.col("start") + F.col("n")).alias("end"))
    heads = pieces.drop("end").join(pieces.select(*line, F.col("end").alias("start")), [*line, "start"], "left_anti")
    tails = pieces.drop("start").join(pieces.select(*line, F.col("start").alias("end")), [*line, "end"], "left_anti")
    heads = heads.withColumn("k", F.row_number().over(Window.partitionBy(*line).orderBy("start")))
    tails = tails.withColumn("k", F.row_number().over(Window.partitionBy(*line).orderBy("end")))
    return heads.join(tails, [*line, "k"]).select(
        "doc", "start", (F.col("end") - F.col("start")).alias("n"), "home", (F.col("start") + F.col("shift")).alias("home_start")
    )


def _cut_and_digest(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Join texts to the spans asked for; give what is left of each text and a digest of each span.

    ``spans`` has doc, start, n and own: whether the span is to be cut out.
    """
    asked = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "n", "own")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            out: list[tuple] = []
            for doc, key, text, wanted in zip(*(part.column(c).to_pylist() for c in ("doc", "id", "text", "spans"))):
                words = (text or "").encode().split()
                kept = bytearray(b"\1") * len(words)
                digests = []
                for span in wanted or ():
                    start, end = span["start"], span["start"] + span["n"] + WINDOW - 1
                    digests.append({"start": start, "n": span["n"], "digest": blake2b(b" ".join(words[start:end]), digest_size=16).digest()})
                    if span["own"]:
                        kept[start:end] = bytes(end - start)
                left = b" ".join([w for w, k in zip(words, kept) if k]) if wanted else b" ".join(words)
                out.append((doc, key, len(words), kept.count(0), left.decode(), digests))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    digest_type = pa.list_(pa.struct([("start", pa.int64()), ("n", pa.int64()), ("digest", pa.binary())]))
    schema = pa.schema([
        ("doc", pa.int64()), ("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
        ("digests", digest_type),
    ])
    return docs.join(asked, "doc", "left").select("doc", "id", "text", "spans").mapInArrow(
        run,
        "doc bigint, id bigint, n_words bigint, n_removed bigint, kept_text string, "
        "digests array<struct<start:bigint,n:bigint,digest:binary>>",
    )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", outputs: dict[str, str] | None = None
) -> DataFrame:
    """(id, n_words, n_removed, kept_text) of every document.

    ``kept_text`` has the words that are left, joined by single spaces.
    ``outputs`` names SQL expressions of it to return in its place, so that a
    caller who needs only a digest or a length does not store all texts again.
    """
    outputs = outputs or {"kept_text": "kept_text"}
    keyed = stored(
        docs.select(
            F.monotonically_increasing_id().alias("doc"),
            F.coalesce(F.col(id_col), F.lit(LAST_ID)).cast("long").alias("id"),
            F.col(text_col).alias("text"),
        ),
        "numbered-texts",
    )
    paths = stored(repeated_paths(keyed), "repeated-paths")
    spans = (
        paths.select("doc", "start", "n", F.lit(True).alias("own"))
        .unionByName(paths.select(F.col("home").alias("doc"), F.col("home_start").alias("start"), "n", F.lit(False).alias("own")))
        .groupBy("doc", "start", "n")
        .agg(F.max("own").alias("own"))
    )
    columns = ["doc", "id", "n_words", "n_removed", *[F.expr(e).alias(name) for name, e in outputs.items()]]
    cut = stored(_cut_and_digest(keyed, spans).select(*columns, "digests"), "cut-texts")
    digests = cut.select("doc", F.explode("digests").alias("d")).select("doc", "d.start", "d.n", "d.digest").distinct()
    at_home = digests.select(F.col("doc").alias("home"), F.col("start").alias("home_start"), "n", F.col("digest").alias("home_digest"))
    false_paths = (
        paths.join(digests, ["doc", "start", "n"])
        .join(at_home, ["home", "home_start", "n"])
        .where(F.col("digest") != F.col("home_digest"))
        .select("doc", "start", "n")
    )
    result = cut.drop("digests")
    if not false_paths.isEmpty():
        wrong = false_paths.select("doc").distinct()
        true_spans = spans.where("own").join(false_paths, ["doc", "start", "n"], "left_anti")
        again = _cut_and_digest(keyed.join(wrong, "doc", "left_semi"), true_spans.join(wrong, "doc", "left_semi"))
        result = result.join(wrong, "doc", "left_anti").unionByName(again.select(*columns))
    key = F.when(F.col("id") != LAST_ID, F.col("id"))
    return result.select(key.alias(id_col), *result.columns[2:])
