"""Tables of vectors as numpy matrices, for functions on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a matrix that is worked on at once.
BLOCK_BYTES = 8 << 20


def whole_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows with a vector of finite numbers, as long as the longest vector of the table."""
    longest = rows.agg(F.max(F.size(vector_col))).first()[0] or 0
    finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return rows.where((F.size(vector_col) == max(longest, 1)) & F.coalesce(finite, F.lit(False)))


def whole_numbers(vector_col: str, scale: int, shift: int = 0) -> Column:
    """Each component times ``scale``, rounded down, plus ``shift``."""
    return F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale) + shift)


def matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector; all are equally long."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def blocks(batches: Iterator[pa.RecordBatch], vector_col: str, row_bytes: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut to ``BLOCK_BYTES``, with their vectors; ``row_bytes`` is what one row takes in the caller's work."""
    for batch in batches:
        if not len(batch):
            continue
        size = row_bytes or 8 * max(1, len(batch.column(vector_col)[0]))
        step = max(1, BLOCK_BYTES // size)
        for start in range(0, len(batch), step):
            part = batch.slice(start, step)
            yield part, matrix(part.column(vector_col))
