"""Mine hard negatives by a secondary sort of scored pairs.

An anchor's positives are the best-scoring other rows with its label.  Each
positive opens a window of scores, from a lower to an upper share of its own;
the best rows of other labels inside the window are its hard negatives.

1. Anchors are scored against every row in blocks.  Each task keeps, per anchor,
   the rows that could be among its positives.
2. With the windows known, each task keeps the rows that could be among the
   negatives of one.
3. What is left is keyed by (anchor, descending score, id), dealt out by anchor
   and sorted within partitions.  One pass over the sorted rows opens a window at
   each positive and emits the negatives that fall into it.  It remembers the open
   windows of one anchor and nothing else.

Anchors are taken in turns of bounded size, so the broadcast does not grow with
the table.

Rows without an id, label or whole vector take no part.  Rows that repeat id,
label and vector count once.  Of anchors that share an id, the one with the least
label and vector counts, and no row with its id is paired with it.  Without
anchors or positives the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.vectors import blocks, matrix, whole_vectors
from marketpulse.session import new_store, stored

#: Vectors of the anchors that are scored in one turn.
ANCHOR_BYTES = 8 << 20
_LEAST = -(2**62)


class Anchors(NamedTuple):
    """The anchors of one turn; vectors stand in columns."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Inner products of all rows with all anchors: floating point where that is exact, as it is much faster."""
        largest = float(np.abs(rows).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * len(self.vectors)
        if largest < 2**53:
            return rows.astype(float) @ self.vectors.astype(float)
        return rows @ self.vectors


def best_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` greatest scores in each group; ties go to the smaller id, repeats count once."""
    order = np.lexsort((ids, -score, group))
    g, s, i = group[order], score[order], ids[order]
    new = np.ones(len(order), bool)
    new[1:] = (g[1:] != g[:-1]) | (s[1:] != s[:-1]) | (i[1:] != i[:-1])
    order, g = order[new], g[new]
    return order[np.arange(len(g)) - np.searchsorted(g, g) < most]


class Shortlist:
    """The best rows seen so far for each anchor, and the least score that still gets onto its list."""

    def __init__(self, anchors: int, most: int):
        self.most = most
        self.anchor, self.score, self.ids = np.zeros((3, 0), np.int64)
        self.least = np.full(anchors, _LEAST)

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        both = [np.concatenate(x) for x in ((self.anchor, anchor), (self.score, score), (self.ids, ids))]
        best = best_of_each(*both, self.most)
        self.anchor, self.score, self.ids = (x[best] for x in both)
        ends = np.cumsum(np.bincount(self.anchor, minlength=len(self.least)))
        full = np.flatnonzero(np.diff(ends, prepend=0) == self.most)
        self.least[full] = self.score[ends[full] - 1]


def _batch(anchors: Anchors, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchors.ids[anchor]), pa.array(score), pa.array(ids)], ["anchor", "score", "id"])


def _positives(rows: DataFrame, anchors: Anchors, most: int) -> DataFrame:
    """(anchor, score, id): each anchor's best rows of its own label."""
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        found = Shortlist(len(anchors.ids), most)
        for part, vectors in blocks(batches, "vector", 8 * len(anchors.ids)):
            ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
            scores = anchors.scores(vectors)
            row, anchor = np.nonzero((labels[:, None] == anchors.labels) & (scores >= found.least))
            other = ids[row] != anchors.ids[anchor]
            row, anchor = row[other], anchor[other]
            found.add(anchor, scores[row, anchor].astype(np.int64), ids[row])
        yield _batch(anchors, found.anchor, found.score, found.ids)

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = rows.mapInArrow(run, "anchor bigint, score bigint, id bigint")
    # repeated rows share their rank
    return near.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= most).drop("rank").distinct()


def _percent(score: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of each score, rounded down, without leaving 64 bits."""
    return score // 100 * share + score % 100 * share // 100


def _negatives(rows: DataFrame, anchors: Anchors, positives: pa.Table, most: int, window: tuple[int, int]) -> DataFrame:
    """(anchor, score, id): rows of other labels that may be among the ``most`` best of a window."""
    score = positives.column("score").to_numpy()
    order = np.argsort(anchors.ids)
    of = order[np.searchsorted(anchors.ids, positives.column("anchor").to_numpy(), sorter=order)]
    by_anchor = np.argsort(of, kind="stable")
    place = np.arange(len(of)) - np.searchsorted(of[by_anchor], of[by_anchor])
    low = np.full((place.max(initial=-1) + 1, len(anchors.ids)), 1, np.int64)
    high = np.zeros_like(low)
    low[place, of[by_anchor]] = -_percent(score[by_anchor], -window[0])
    high[place, of[by_anchor]] = _percent(score[by_anchor], window[1])
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        lists = [Shortlist(len(anchors.ids), most) for _ in low]
        for part, vectors in blocks(batches, "vector", 8 * len(anchors.ids)):
            ids, labels = (part.column(c).to_numpy() for c in ("id", "label"))
            scores = anchors.scores(vectors)
            apart = labels[:, None] != anchors.labels
            for found, least, greatest in zip(lists, low, high):
                row, anchor = np.nonzero(apart & (scores >= np.maximum(least, found.least)) & (scores <= greatest))
                other = ids[row] != anchors.ids[anchor]
                row, anchor = row[other], anchor[other]
                found.add(anchor, scores[row, anchor].astype(np.int64), ids[row])
        # a row can serve several windows of its anchor
        found = [np.concatenate([getattr(x, c) for x in lists] or [np.zeros(0, np.int64)]) for c in ("anchor", "score", "ids")]
        distinct = best_of_each(*found, len(found[0]))
        yield _batch(anchors, *(x[distinct] for x in found))

    return rows.mapInArrow(run, "anchor bigint, score bigint, id bigint")


def emit_windows(pairs: DataFrame, most: int, window: tuple[int, int]) -> DataFrame:
    """Read (anchor, score, negative, id) in the order of its keys and emit each positive's negatives."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    schema = pa.schema([(c, pa.int32() if c == "rank" else pa.int64()) for c in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = anchor = None
        opened: list[list[int]] = []  # id, score and negatives so far of the anchor's positives
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "score", "negative", "id"))):
                if row == before:
                    continue
                before = row
                if row[0] != anchor:
                    anchor, opened = row[0], []
                _, score, negative, key = row
                if not negative:
                    opened.append([key, score, 0])
                    continue
                for positive in opened:
                    if positive[2] < most and window[0] * positive[1] <= 100 * score <= window[1] * positive[1]:
                        positive[2] += 1
                        out.append((anchor, positive[0], positive[2], key, positive[1], score))
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    # at equal scores positives come first, as their windows may reach up to them
    keys = ["anchor", F.desc("score"), "negative", "id"]
    return pairs.repartition("anchor").sortWithinPartitions(*keys).mapInArrow(
        run, ", ".join(f"{c} {'int' if c == 'rank' else 'bigint'}" for c in names)
    )


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Vectors hold whole numbers whose inner products fit 64 bits; ids are whole
    numbers as well.  ``window`` gives the least and greatest score of a negative,
    in percent of its positive's.
    """
    spark = rows.sparkSession
    known = whole_vectors(rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vector_col)
    known = stored(
        known.select(
            F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
            F.col(vector_col).cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        ),
        "labelled-vectors",
    )
    anchors = known.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    counted = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    turns = -(-counted[0] * 8 * (counted[1] or 0) // ANCHOR_BYTES)
    store = new_store(spark, "hard-negatives")
    pairs = spark.createDataFrame([], "anchor bigint, score bigint, negative boolean, id bigint")
    emit_windows(pairs, negatives, window).write.parquet(store)
    for turn in range(turns):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).toArrow().combine_chunks()
        if not len(table):
            continue
        ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
        chosen = Anchors(ids, labels, np.ascontiguousarray(matrix(table.column("vector").combine_chunks()).T))
        scored = known.select("id", "label", "vector")
        near = _positives(scored, chosen, positives).toArrow()
        if not len(near):
            continue
        opening = spark.createDataFrame(near).withColumn("negative", F.lit(False))
        others = _negatives(scored, chosen, near, negatives, window).withColumn("negative", F.lit(True))
        emit_windows(opening.unionByName(others), negatives, window).write.mode("append").parquet(store)
    return spark.read.schema(
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    ).parquet(store)
