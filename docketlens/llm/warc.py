"""Web archives: writes pages as WARC records and reads archives record by record.

Every record is a gzip member of its own.  The reader inflates a member piece by
piece, takes the record's block by its Content-Length, and checks the payload
against its digest.  Of equal payloads one is stored; the others are revisit
records that keep the HTTP headers and refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of records in one archive file, as far as records are not larger.
ARCHIVE_BYTES = 8 << 20
#: Bytes inflated at once.
INFLATE_BYTES = 64 << 10
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2020-01-01T00:00:00Z"
#: An empty gzip member, which Spark's text writer puts after each row; it holds no record.
_END = bytes.fromhex("1f8b080000000000000303000000000000000000")
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, intact boolean"


def mark_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url, payload and refers_to: for a repeated payload, the largest page_id that has it; else null.

    Null html is an empty payload.  Pages that share both id and payload are all kept.
    """
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"), F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    groups = pages.groupBy("digest").agg(F.max("page_id").alias("keep"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    refers = F.when(~F.col("keep").eqNullSafe(F.col("page_id")), F.col("keep"))
    return pages.join(groups, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(marked: DataFrame, folder: str) -> None:
    """Writes the pages of `mark_revisits` as archives of about `ARCHIVE_BYTES` below `folder`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[name] for name in ("page_id", "url", "payload", "refers_to"))):
                held.append(write_record(*(value.as_py() for value in row)))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch({"archive": pa.array([b"".join(held)], pa.binary())})
                    held, size = [], 0
        if held:
            yield pa.record_batch({"archive": pa.array([b"".join(held)], pa.binary())})

    archives = marked.mapInArrow(run, "archive binary").select(F.col("archive").cast("string"))
    archives.write.option("encoding", "ISO-8859-1").option("lineSep", _END.decode("latin-1")).option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of all archives in `folder`.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload, also
    of revisits, whose `payload` is null.  `intact` is false if a stored payload does
    not have its digest.  A file that breaks off within a record stops the job.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(), "intact": pa.bool_()})
        for batch in batches:
            for content in batch["content"]:
                held = []
                for record in read_records(content.as_buffer()):
                    held.append(record)
                    if len(held) == 500:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held = []
                yield pa.RecordBatch.from_pylist(held, schema)

    return files.mapInArrow(run, RECORDS)


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit where `refers_to` is given, as one gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else _name(refers_to),
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    text = (name or "none").strip("<>").rpartition(":")[2]
    return None if text == "none" else int(text)


def members(archive: memoryview | pa.Buffer) -> Iterator[bytes]:
    """The content of each gzip member that has any, inflated piece by piece."""
    data, at = memoryview(archive), 0
    while at < len(data):
        inflate, out = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if at >= len(data):
                raise EOFError("the archive breaks off within a record")
            piece = data[at : at + INFLATE_BYTES]
            out.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
        if any(out):
            yield b"".join(out)


def read_records(archive: memoryview | pa.Buffer) -> Iterator[dict]:
    for member in members(archive):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields["content-length"])
        if len(rest) < size:
            raise EOFError("the archive breaks off within a record")
        http, _, payload = rest[:size].partition(b"\r\n\r\n")
        stored = fields["warc-type"] == "response"
        expected = fields["warc-payload-digest"].partition(":")[2]
        yield {
            "page_id": _number(fields["warc-record-id"]),
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "refers_to": _number(fields.get("warc-refers-to")),
            "payload_bytes": len(payload) if stored else int(_fields(http)["content-length"]),
            "payload_digest": expected,
            "payload": payload if stored else None,
            "intact": digest(payload) == expected if stored else True,
        }


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}
