"""A key of its own for every row of a table of documents.

Ids can be null, and a row that was delivered twice has its id twice, so ids
alone cannot join a result back to the row it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.session import stored


def with_row_keys(docs: DataFrame) -> DataFrame:
    """(row, document): a number for every row, and the row's columns.

    Both are written to the shared folder, as numbers given anew on every read
    could differ from one read to the next.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "keyed-documents")
