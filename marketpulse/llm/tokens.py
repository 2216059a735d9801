"""Token counts and token ids of whole texts, for any ``tokenizers`` file.

Texts reach Python in Arrow batches and are encoded in parts of bounded size.
Most words of a corpus are frequent ones, so texts are split where the
tokenizer itself always splits, and what the library returned for a piece is
kept for its next occurrence.  A text without safe places is encoded as a whole.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.words import slices

#: Memory for pieces per generation; two generations are held.
REMEMBERED_BYTES = 48 << 20
#: Longer pieces hardly ever come back and are forgotten at once.
LONG_PIECE = 64
#: Pieces handed to the library at once.
BATCH_PIECES = 4096
#: White space next to a space, or at an end: the tokens there depend on more than the next word.
_UNSAFE_SPACE = re.compile(r"\s |(?= \s)|^ | $")


def load(path: str) -> Any:
    """The tokenizer of a file, on one thread: Spark already uses all cores."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Memory:
    """Remembers a function of pieces; frequent pieces survive when old ones are forgotten."""

    def __init__(self, compute: Callable[[list], list]):
        self.compute, self.recent, self.older = compute, {}, {}
        self.size, self.passing = 0, []

    def learn(self, pieces: set) -> dict:
        """Make ``recent`` hold all the pieces, until the next call at least, and return it."""
        for piece in self.passing:
            del self.recent[piece]
        if self.size > REMEMBERED_BYTES:
            self.older, self.recent, self.size = self.recent, {}, 0
        missing = []
        for piece in pieces.difference(self.recent):
            known = self.older.get(piece)
            if known is None:
                missing.append(piece)
            else:
                self._keep(piece, known)
        self.passing = [piece for piece in missing if len(piece) > LONG_PIECE]
        for k in range(0, len(missing), BATCH_PIECES):
            part = missing[k : k + BATCH_PIECES]
            for piece, result in zip(part, self.compute(part)):
                self._keep(piece, result)
        return self.recent

    def _keep(self, piece: Any, result: Any) -> None:
        self.recent[piece] = result
        if len(piece) <= LONG_PIECE:
            self.size += sys.getsizeof(piece) + sys.getsizeof(result) + 100  # and its place in the dictionary


def split_safely(text: str) -> list[str]:
    """Cut before each single space that stands between words.

    Byte-level tokenizers join such a space to the word after it, so the parts
    give the same tokens as the whole.  Other texts come back in one part.
    """
    if _UNSAFE_SPACE.search(text):
        return _split_around_spaces(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]]


def _split_around_spaces(text: str) -> list[str]:
    return re.split(r"(?<=\S)(?= \S)", text)


@lru_cache(maxsize=2)
def piece_lengths(path: str) -> Memory:
    """Token counts of pieces; a Python worker keeps them for its next tasks."""
    tokenizer = load(path)
    return Memory(lambda parts: [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)])


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every text, without added special tokens.

    For byte-level tokenizers.  Null and empty texts have no tokens; repeated
    rows are counted one by one, and an empty table gives an empty result.  Only
    lengths leave the Arrow function.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = piece_lengths(tokenizer_path)
        for part in slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            cut = [split_safely(t) for t in texts]
            known = memory.learn({piece for pieces in cut for piece in pieces})
            counts = [sum(map(known.__getitem__, pieces)) for pieces in cut]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"]
            )

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)


class WordEncoder:
    """Ids of texts for tokenizers that drop white space and case and never join letters to punctuation.

    A space may then stand between an ASCII letter and punctuation without
    changing the ids, which makes most pieces plain lower-case words.
    """

    _LETTER_END = re.compile(rb"(?<=[a-z])(?=[.,:;!?*#$%&|])")
    _SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.memory = Memory(self._encode)

    def _encode(self, pieces: list[bytes]) -> list[bytes]:
        """Encode many pieces as one text and tell them apart by the places of their tokens."""
        out = []
        for k in range(0, len(pieces), 256):
            part = [p.decode() for p in pieces[k : k + 256]]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4")
            places = np.array([a for a, _ in encoded.offsets], np.int64)
            starts = np.cumsum([0, *[len(p) + 1 for p in part]])
            cuts = np.searchsorted(places, starts)
            out += [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        cut: list[list[bytes] | bytes] = []
        for text in texts:
            if text and "<|" in text:  # may hold the name of a special token
                cut.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes())
            else:
                cut.append(self._LETTER_END.sub(b" ", (text or "").encode().translate(self._SPACES).lower()).split())
        known = self.memory.learn({piece for pieces in cut if isinstance(pieces, list) for piece in pieces})
        return [p if isinstance(p, bytes) else b"".join(map(known.__getitem__, p)) for p in cut]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file; a Python worker keeps it, and what it remembers, for its next tasks."""
    return WordEncoder(path)
