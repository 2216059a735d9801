"""Pack tokenised examples into sequences under several limits at once.

A sequence may hold so many tokens, so many segments and so many loss-bearing
tokens.  Examples are vectors of these three; the next ones placed in a sequence
are those whose vector has the largest dot product with the room left, so what is
scarce is used for examples that need it.  Examples with equal vectors are one
group and are placed together while they fit.  When no whole example fits, one is
cut to fill the sequence.

Each task packs the texts it reads as they stream by and holds a bounded number
of tokens, so nothing is shuffled and no group is gathered.  What is left at a
task's end goes into sequences whose length is a power of two.

Null and empty texts consist of the end token alone.  Repeated rows are packed
one by one; an empty table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.tokens import word_encoder
from marketpulse.llm.words import slices


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048


#: Tokens a task gathers before it packs them.
BUFFER_TOKENS = 1 << 20


class Piece(NamedTuple):
    """Part of an example: its row, first token, length and place in its sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


def _loss(start: int, length: int, prompt: int) -> int:
    """Tokens of a piece that lie after the prompt."""
    return max(0, start + length - max(start, prompt))


class _Groups:
    """Examples not yet placed, by what they need of tokens, segments and loss-bearing tokens."""

    def __init__(self) -> None:
        self.needs = np.zeros((0, 3), np.int64)
        self.counts = np.zeros(0, np.int64)
        self.items: list[list[int]] = []
        self.number: dict[tuple[int, int], int] = {}

    def add_all(self, lengths: np.ndarray, losses: np.ndarray) -> None:
        """Examples 0, 1, ... of which some length is left."""
        some = np.flatnonzero(lengths)
        needs, group = np.unique(np.stack([lengths[some], np.ones(len(some), np.int64), losses[some]], axis=1), axis=0, return_inverse=True)
        self.needs, self.counts = needs, np.bincount(group.ravel(), minlength=len(needs))
        in_groups = some[np.argsort(group.ravel(), kind="stable")]
        self.items = [part.tolist() for part in np.split(in_groups, np.cumsum(self.counts)[:-1])] if len(some) else []
        self.number = {(tokens, loss): k for k, (tokens, _, loss) in enumerate(needs.tolist())}

    def add(self, item: int, length: int, loss: int) -> None:
        group = self.number.setdefault((length, loss), len(self.items))
        if group == len(self.items):
            self.needs = np.vstack([self.needs, [length, 1, loss]])
            self.counts = np.append(self.counts, 0)
            self.items.append([])
        self.items[group].append(item)
        self.counts[group] += 1

    def take(self, group: int) -> int:
        self.counts[group] -= 1
        return self.items[group].pop()


def pack(lengths: np.ndarray, prompts: np.ndarray, limits: Limits, last: bool) -> tuple[list[Piece], list[tuple[int, int]]]:
    """Fill sequences with examples; returns the pieces and, unless this is the last call, what is left.

    ``prompts`` are the tokens at the start of each example that bear no loss.
    The rest (example, first token) is less than a sequence can hold.
    """
    pieces: list[Piece] = []
    start = [0] * len(lengths)
    lengths = lengths.astype(np.int64)
    waiting = _Groups()
    waiting.add_all(lengths, np.maximum(0, lengths - prompts))
    scale = np.array(limits, float)
    sequence = 0
    total = int(lengths.sum())
    while total >= limits.tokens or (last and total):
        size = min(limits.tokens, 1 << (total.bit_length() - 1)) if total < limits.tokens else limits.tokens
        room = np.array([size, limits.segments, limits.loss_tokens], np.int64)
        offset = 0

        def place(item: int, length: int) -> None:
            nonlocal offset
            pieces.append(Piece(item, start[item], length, sequence, offset))
            start[item] += length
            offset += length

        while room[0] and room[1] and offset < total:
            fits = (waiting.counts > 0) & (waiting.needs <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, (waiting.needs / scale) @ (room / scale), -1)))
                needs = waiting.needs[best]
                copies = min(int(waiting.counts[best]), *(int(r // n) for r, n in zip(room, needs) if n))
                for _ in range(copies):
                    place(waiting.take(best), int(needs[0]))
                room -= copies * needs
                continue
            best = int(np.argmax(np.where(waiting.counts > 0, waiting.needs[:, 0], -1)))
            item = waiting.items[best][-1]
            prompt, whole = int(prompts[item]), int(lengths[item])
            length = int(min(room[0], waiting.needs[best, 0], max(0, prompt - start[item]) + room[2]))
            if length == 0:
                break
            waiting.take(best)
            room -= (length, 1, _loss(start[item], length, prompt))
            place(item, length)
            if start[item] < whole:
                waiting.add(item, whole - start[item], _loss(start[item], whole - start[item], prompt))
        total -= offset
        sequence += 1
    return pieces, [(i, at) for i, at in enumerate(start) if at < lengths[i]]


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, ids, sequence_id and offset.

    ``ids`` are the piece's tokens as little-endian 32-bit numbers.  A prompt,
    if there is one, precedes the text and bears no loss; every example ends
    with ``end_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 40
        held: list[tuple] = []  # id, tokens, first token not yet placed, prompt length
        gathered = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal held, gathered, base
            lengths = np.array([len(ids) // 4 - at for _, ids, at, _ in held], np.int64)
            prompts = np.array([max(0, prompt - at) for _, _, at, prompt in held], np.int64)
            pieces, rest = pack(lengths, prompts, limits, last)
            rows = [(held[p.example], p) for p in pieces]
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([h[0] for h, _ in rows], id_type),
                    pa.array([h[2] + p.start for h, p in rows], pa.int64()),
                    pa.array([p.length for _, p in rows], pa.int64()),
                    pa.array([len(h[1]) // 4 for h, _ in rows], pa.int64()),
                    pa.array([h[1][4 * (h[2] + p.start) : 4 * (h[2] + p.start + p.length)] for h, p in rows], pa.binary()),
                    pa.array([base + p.sequence for _, p in rows], pa.int64()),
                    pa.array([p.offset for _, p in rows], pa.int64()),
                ],
                ["id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"],
            )
            base += pieces[-1].sequence + 1 if pieces else 0
            held = [(held[i][0], held[i][1], held[i][2] + at, held[i][3]) for i, at in rest]
            gathered = sum(len(ids) // 4 - at for _, ids, at, _ in held)
            return out

        id_type = pa.int64()
        for part in slices(batches, "text"):
            id_type = part.schema.field("id").type
            prompts = encoder.encode(part.column("prompt").to_pylist()) if prompt_col else [b""] * len(part)
            for key, prompt, ids in zip(part.column("id").to_pylist(), prompts, encoder.encode(part.column("text").to_pylist())):
                held.append((key, prompt + ids + end, 0, len(prompt) // 4))
                gathered += len(held[-1][1]) // 4
                if gathered >= BUFFER_TOKENS:
                    yield flush(last=False)
        if held:
            yield flush(last=True)

    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("text")]
    source = docs.select(*columns, *([F.col(prompt_col).alias("prompt")] if prompt_col else []))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)
