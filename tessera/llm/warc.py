"""Write web pages to WARC archives and read them back, long records in segments.

Every page is one HTTP response in chunked transfer framing.  A page whose
payload another page has already is a revisit record that names that page and
holds no payload.  A block longer than ``SEGMENT_BYTES`` goes on in
continuation records.  The reader groups these by the id of the record they
continue, orders them by segment number, checks the total length and takes the
payload out of its chunks.

Archives are gzip files with one member for each record, and one for the blank
lines behind it.  ``Page-ID``, ``Refers-To-Page-ID`` and ``Payload-Length`` are
extension fields; all other fields are those of WARC 1.1.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 100          #: payloads under this size are always stored
SEGMENT_BYTES = 64 << 10   #: block bytes in one record
CHUNK_BYTES = 16 << 10     #: payload bytes in one chunk
READ_BYTES = 16 << 10      #: archive bytes that are unpacked at a time
BLANK_LINES = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD = ("record_id string, segment int, total long, page_id long, url string, record_type string, refers_to long, "
          "payload_digest string, payload_bytes long, block binary")


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; extensions and trailers are left out."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size
        if len(parts[-1]) < size or body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is cut off")
        at += 2


def payload_of(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def record(fields: dict[str, object], block: bytes) -> bytes:
    """A record without the blank lines behind it; fields without a value are left out."""
    fields |= {"Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page."""
    payload, name = (page["html"] or "").encode(), f"<urn:uuid:{uuid.uuid4()}>"
    revisit = page["refers_to"] is not None
    url = None if page["url"] is None else re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    block = HTTP_HEAD + (b"" if revisit else chunked(payload))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        fields = {"WARC-Record-ID": name if number == 1 else f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date, "WARC-Target-URI": url}
        if number == 1:
            fields |= {"WARC-Type": "revisit" if revisit else "response", "Content-Type": "application/http;msgtype=response",
                       "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                       "WARC-Payload-Digest": f"sha256:{page['payload_digest']}", "Payload-Length": len(payload),
                       "Page-ID": page["page_id"], "Refers-To-Page-ID": page["refers_to"]}
        else:
            fields |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
        if len(parts) > 1:
            fields |= {"WARC-Segment-Number": number, "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}
        yield record(fields, part)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of each record of an archive file."""
    data, at = memoryview(data), 0
    while at < len(data):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(data):
                raise ValueError("the archive is cut off")
            parts.append(member.decompress(data[at:at + READ_BYTES]))
            at += READ_BYTES
        at = min(at, len(data)) - len(member.unused_data)
        text = b"".join(parts)
        if text == BLANK_LINES:
            continue
        head, _, block = text.partition(b"\r\n\r\n")
        fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
        if len(block) != int(fields["content-length"]):
            raise ValueError(f"record {fields['warc-record-id']} has {len(block)} bytes, not {fields['content-length']}")
        yield fields, block


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages with ``payload_digest`` and, for all but the first of equal payloads, the ``refers_to`` of the first."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), F.sha2(payload, 256).alias("payload_digest"))
    first = (pages.where(F.octet_length(payload) >= LEAST_BYTES).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    refers_to = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    return pages.join(first, "payload_digest", "left").withColumn("refers_to", refers_to).drop("first", "copies")


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_BYTES``, the one with the
    smallest page_id is stored and the others refer to it; rows that repeat its
    page_id are stored too.  A null page counts as an empty one; null ids and
    addresses stay null.  Further columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in (row for i in range(0, len(batch), 200) for row in batch.slice(i, 200).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array([gzip_member(r) for r in page_records(page, segment_bytes)], pa.binary())], ["value"])

    # the text writer passes bytes on as they are and ends each row with the member that holds the blank lines
    records = mark_revisits(pages).mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    records.write.option("encoding", "ISO-8859-1").option("lineSep", gzip_member(BLANK_LINES).decode("latin-1")).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page of a folder of archives.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_digest``, ``payload_bytes`` and ``payload``, which
    is null for a revisit.  A record whose segments don't add up to its total
    length is an error, as is a payload that doesn't have its digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def rows(segmented: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema([("record_id", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("page_id", pa.int64()), ("url", pa.string()),
                                ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("block", pa.binary())])
            number = lambda f, k: int(f[k]) if k in f else None
            for content in (c for batch in batches for c in batch.column("content")):
                found, size = [], 0
                for f, block in read_records(content.as_buffer()):
                    if ("warc-segment-number" in f) != segmented:
                        continue
                    found.append({
                        "record_id": f.get("warc-segment-origin-id", f["warc-record-id"]), "segment": number(f, "warc-segment-number"),
                        "total": number(f, "warc-segment-total-length"), "page_id": number(f, "page-id"), "url": f.get("warc-target-uri"),
                        "record_type": f["warc-type"], "refers_to": number(f, "refers-to-page-id"), "block": block,
                        "payload_digest": f.get("warc-payload-digest", "").removeprefix("sha256:"), "payload_bytes": number(f, "payload-length")})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)
        return files.mapInArrow(run, RECORD)

    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    parts = F.sort_array(F.collect_list(F.struct("segment", F.col("block").cast("string").alias("block"))))
    joined = (rows(segmented=True).groupBy("record_id")
              .agg(parts.alias("parts"), F.max("total").alias("total"), *map(first, ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes"]))
              .withColumn("block", F.array_join("parts.block", "").cast("binary")))
    wrong = F.coalesce(F.octet_length("block") != F.col("total"), F.lit(True)) | F.col("record_type").isNull()
    joined = joined.withColumn("block", F.when(wrong, F.raise_error(F.concat(F.lit("segments are missing from record "), "record_id"))).otherwise(F.col("block")))
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes"]
    whole = rows(segmented=False).select(*names, "block").unionByName(joined.select(*names, "block"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [None if kind.as_py() == "revisit" else payload_of(block.as_py()) for kind, block in zip(batch.column("record_type"), batch.column("block"))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(payloads, pa.binary())], names=[*names, "payload"])

    pages = whole.mapInArrow(decode, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary")
    broken = (F.col("payload").isNotNull()) & (F.sha2("payload", 256) != F.col("payload_digest"))
    return pages.withColumn("payload_digest", F.when(broken, F.raise_error(F.lit("a payload doesn't have its digest"))).otherwise(F.col("payload_digest")))
