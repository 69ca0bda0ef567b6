"""Web pages as WARC archives: written with revisit records for repeated payloads, and read back.

A long record is split into segments that may lie in different archives.  Reading groups the
segments by the record they continue, puts them in order, checks the total length and undoes the
chunked transfer coding of the HTTP response inside.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sponsorpulse.sources.staging import staged

#: Longer blocks are split into segments.
SEGMENT_BYTES = 32 * 1024
#: Chunks of the transfer coding.
CHUNK_BYTES = 8 * 1024
#: Keeps an archive small enough to be read as one value.
RECORDS_PER_FILE = 5000
END = b"\r\n\r\n"

RECORD_SCHEMA = (
    "type string, page_id long, url string, digest string, refers_to long, date string, "
    "origin string, segment int, total_bytes long, block binary"
)
CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary, intact boolean"
)


def _head(first: str, **fields: object) -> bytes:
    lines = [first, *(f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + END


#: The standard's name for revisit records of a payload that is stored elsewhere.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _records(row: dict, date: str) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each of them."""
    payload, refers_to = row["payload"].encode(), row["refers_to"]
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode()
    html = {"Content_Type": "text/html; charset=utf-8"}
    if refers_to is None:
        block = _head("HTTP/1.1 200 OK", **html, Transfer_Encoding="chunked")
        chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
        block += b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0" + END
    else:
        block = _head("HTTP/1.1 200 OK", **html, Content_Length=len(payload))
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    origin = f"<{uuid.uuid4().urn}>"
    for number, part in enumerate(parts, 1):
        yield _head(
            "WARC/1.1",
            WARC_Type="continuation" if number > 1 else "response" if refers_to is None else "revisit",
            WARC_Record_ID=origin if number == 1 else f"<{uuid.uuid4().urn}>",
            WARC_Date=date,
            WARC_Target_URI=row["url"] and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["url"]),
            WARC_Profile=SAME_PAYLOAD if refers_to is not None and number == 1 else None,
            WARC_Payload_Digest=digest,
            WARC_Segment_Number=number if len(parts) > 1 else None,
            WARC_Segment_Origin_ID=origin if number > 1 else None,
            WARC_Segment_Total_Length=len(block) if number == len(parts) > 1 else None,
            Page_ID=row["page_id"],
            Refers_To_Page_ID=refers_to,
            Content_Type="application/http; msgtype=response",
            Content_Length=len(part),
        ) + part


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_bytes: int = 0,
    captured_at: dt.datetime | None = None,
) -> None:
    """Write one capture per page into gzipped archives in a new folder.

    Of captures with equal payloads of at least ``min_bytes`` bytes, the one with the smallest id
    is stored; the others become revisit records that name it.  A null page has an empty payload.
    Rows that repeat that smallest id are all stored.  Other columns are not read.
    """
    date = f"{captured_at or dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    long_enough = F.octet_length("payload") >= min_bytes
    repeated = rows.where(long_enough).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # From a table, the digests are broadcast if few, else adaptive execution can split a payload with very many copies.
    repeated = staged(repeated, "repeated-payloads")
    refers_to = F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    marked = rows.join(repeated, "sha1", "left").select("page_id", "url", "payload", "sha1", refers_to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                records = [r for row in batch.slice(at, 256).to_pylist() for r in _records(row, date)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    records = marked.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    writer = records.write.option("lineSep", END.decode()).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Named fields up to the next blank line, names in lower case."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parse(archive: bytes) -> Iterator[dict]:
    packed = archive[:2] == b"\x1f\x8b"
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)) if packed else io.BytesIO(archive))
    while version := stream.readline():
        if not version.strip():
            continue  # blank lines end a record
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        head = _fields(stream)
        number = lambda name: int(head[name]) if name in head else None
        yield {
            "type": head["warc-type"],
            "page_id": number("page-id"),
            "url": head.get("warc-target-uri"),
            "digest": head.get("warc-payload-digest", "").removeprefix("sha1:"),
            "refers_to": number("refers-to-page-id"),
            "date": head["warc-date"],
            "origin": head.get("warc-segment-origin-id", head["warc-record-id"]),
            "segment": number("warc-segment-number"),
            "total_bytes": number("warc-segment-total-length"),
            "block": stream.read(int(head["content-length"])),
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder; each archive is read by one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                held: list[dict] = []
                for record in _parse(archive.as_py()):
                    held.append(record)
                    if len(held) == 256:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    text, long = pa.string(), pa.int64()
    types = {"page_id": long, "refers_to": long, "total_bytes": long, "segment": pa.int32(), "block": pa.binary()}
    schema = pa.schema([(name, types.get(name, text)) for name in (c.split()[0] for c in RECORD_SCHEMA.split(", "))])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORD_SCHEMA)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: segments joined in order to ``blocks``, with the total length that the last one states.

    Only records that were split are shuffled.
    """
    whole = records.where("segment is null").withColumn("blocks", F.array("block")).drop("block", "segment", "origin")
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))["block"].alias("blocks")
    same = [first(c) for c in ("type", "page_id", "url", "digest", "refers_to", "date")]
    joined = records.where("segment is not null").groupBy("origin").agg(*same, F.max("total_bytes").alias("total_bytes"), parts)
    return whole.unionByName(joined.drop("origin"))


def _unchunk(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding."""
    chunks, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(chunks)
        chunks.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _capture(record: dict) -> dict:
    block = b"".join(record["blocks"])
    head, _, body = block.partition(END)
    fields = _fields(io.BytesIO(head.partition(b"\r\n")[2]))
    out = {"page_id": record["page_id"], "url": record["url"], "record_type": record["type"], "refers_to": record["refers_to"]}
    if record["type"] == "revisit":
        return out | {"payload_digest": record["digest"], "payload_bytes": int(fields["content-length"]), "payload": None, "intact": True}
    complete = record["total_bytes"] in (None, len(block))
    if not complete:
        return out | {"payload_digest": record["digest"], "payload_bytes": None, "payload": None, "intact": False}
    payload = _unchunk(body) if fields.get("transfer-encoding") == "chunked" else body
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return out | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload, "intact": digest == record["digest"]}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per capture: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload and intact.

    A revisit has no payload of its own; its digest and length are those of the capture it refers
    to.  A record with segments missing gives a row without payload, and like one whose payload
    does not match its digest it is not intact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield pa.RecordBatch.from_pylist([_capture(r) for r in batch.slice(at, 256).to_pylist()], schema=schema)

    text, long = pa.string(), pa.int64()
    types = {"string": text, "long": long, "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in CAPTURE_SCHEMA.split(", "))])
    return reassemble(read_records(spark, folder)).mapInArrow(run, CAPTURE_SCHEMA)
