"""Web archives (WARC): write pages, index the records, read selected ones by byte ranges.

Records are written by Spark's text writer, whose line end is the blank lines that
end a record, so archives are committed like any other table and on any storage.

The index comes first: one row per record with its file, offset, length, URL and
payload digest, taken from the record headers alone.  A selection of its rows is
then read in order of file and offset; records that lie close together share one
byte-range read, and the rest of a file is never touched.  Archives must lie where
Arrow's file systems reach them from every executor (a shared folder, HDFS or an
object store).

Null and empty pages have an empty payload.  Of the pages with equal payloads, that
with the greatest id is a response and the others are revisits of it; rows that
repeat its id are responses as well.  A null id is less than any other, and among
themselves pages without ids are all responses.  An empty table gives no records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from marketpulse.session import stored

BREAK = "\r\n\r\n"
#: Bytes read at once while looking for record headers.
SCAN_BYTES = 1 << 20
#: Records closer than this are read together, up to so many bytes a read.
NEAR_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Stretch of an archive whose records one task reads.
STRETCH_BYTES = 64 << 20

_INDEX = {
    "type": "WARC-Type", "id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "url": "WARC-Target-URI",
    "digest": "WARC-Payload-Digest",
}
_ID_START, _ID_END = "<urn:page:", ">"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: ten hexadecimal digits at a time give eight characters."""
    hashed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hashed, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _urn(key: Column) -> Column:
    return F.concat(F.lit(_ID_START), F.coalesce(F.url_encode(key.cast("string")), F.lit("")), F.lit(_ID_END))


def page_key(urn: Column) -> Column:
    """The page id, as text, in a record id; null if the page had none."""
    inner = F.substring(urn, len(_ID_START) + 1, F.length(urn) - len(_ID_START) - len(_ID_END))
    return F.when(F.length(inner) > 0, F.url_decode(inner))


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
    captured: dt.datetime | None = None, revisit_bytes: int = 0,
) -> None:
    """Write one record per page.  Payloads of fewer than ``revisit_bytes`` bytes are always written out."""
    body = F.coalesce(F.col(body_col), F.lit(""))
    read = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"))
    read = read.withColumn("digest", payload_digest(F.col("body"))).withColumn("size", F.octet_length("body"))
    shared = (
        read.where(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.min("id").alias("least"), F.count_if(F.col("id").isNull()).alias("unnamed"))
        .where((F.col("least") != F.col("original")) | (F.col("original").isNotNull() & (F.col("unnamed") > 0)))
    )
    # stored, so that Spark knows how small it is and need not shuffle the pages
    records = read.join(stored(shared.select("digest", "original"), "shared-payloads"), "digest", "left")
    revisits = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(BREAK))
    kept = F.when(revisits, "").otherwise(F.col("body"))
    when = f"{captured or dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    lines = [
        F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("id"))),
        F.lit(f"WARC-Date: {when}"),
        F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("original")))),
        F.when(revisits, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(kept)),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(BREAK), http, kept)
    records.select(record.alias("value")).write.option("lineSep", BREAK).text(folder)


def _opened(path: str) -> pa.NativeFile:
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def record_headers(file: pa.NativeFile, size: int) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Offset, length and header fields of each record; long payloads are jumped over."""
    at, begin, held, end_mark = 0, 0, b"", BREAK.encode()
    while at < size:
        head_end = held.find(end_mark, at - begin)
        want = SCAN_BYTES
        while head_end < 0:
            if begin == at and len(held) == size - at:
                raise ValueError(f"no record header at byte {at}")
            begin, held = at, file.read_at(min(want, size - at), at)
            head_end, want = held.find(end_mark), 2 * want
        fields = _fields(held[at - begin : head_end])
        length = begin + head_end - at + int(fields["content-length"]) + 2 * len(end_mark)
        yield at, length, fields
        at += length


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(file, offset, length, type, id, refers_to, url, digest) of every record, stored as a table."""
    names = ["file", "offset", "length", *_INDEX]
    schema = pa.schema([(c, pa.int64() if c in ("offset", "length") else pa.string()) for c in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
                rows = []
                with _opened(path) as file:
                    for offset, length, fields in record_headers(file, size):
                        rows.append((path, offset, length, *(fields.get(f.lower()) for f in _INDEX.values())))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    found = files.mapInArrow(run, ", ".join(f"{c} {'bigint' if c in ('offset', 'length') else 'string'}" for c in names))
    return stored(found.withColumn("digest", F.regexp_replace("digest", "^sha1:", "")), "archive-index")


def _payload(record: bytes) -> tuple[bytes | None, int]:
    """A record's payload and its full size; a revisit has no payload of its own."""
    end_mark = BREAK.encode()
    head, _, block = record[: -len(end_mark)].partition(end_mark)
    fields = _fields(head)
    if not fields.get("content-type", "").startswith("application/http"):
        return block, len(block)
    http, _, payload = block.partition(end_mark)
    if fields.get("warc-type") == "revisit":
        return None, int(_fields(http).get("content-length", 0))
    return payload, len(payload)


def read_records(index: DataFrame) -> DataFrame:
    """Add ``payload`` and ``payload_bytes`` to the index rows of the records wanted."""

    def read(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
        start = rows[0]["offset"]
        with _opened(rows[0]["file"]) as file:
            data = file.read_at(rows[-1]["offset"] + rows[-1]["length"] - start, start)
        cut = [_payload(data[r["offset"] - start : r["offset"] + r["length"] - start]) for r in rows]
        own = pa.RecordBatch.from_pylist(rows, schema=schema)
        return pa.RecordBatch.from_arrays(
            [*own.columns, pa.array([p for p, _ in cut], pa.binary()), pa.array([n for _, n in cut], pa.int64())],
            [*schema.names, "payload", "payload_bytes"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near: list[dict] = []
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                if near and (
                    row["file"] != near[0]["file"]
                    or row["offset"] - near[-1]["offset"] - near[-1]["length"] > NEAR_BYTES
                    or row["offset"] + row["length"] - near[0]["offset"] > READ_BYTES
                ):
                    yield read(near, schema)
                    near = []
                near.append(row)
        if near:
            yield read(near, schema)

    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    ordered = index.repartition("file", stretch).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(run, StructType([*index.schema.fields, StructField("payload", BinaryType()), StructField("payload_bytes", LongType())]))
