"""Write pages as WARC archives and read them back, with segmented records and chunked transfer framing.

Equal payloads are stored once: the page with the largest id is a response, the others are revisits. A
payload beyond the segment size continues in further records, which the reader groups by their origin,
orders by number and checks against the total length.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import cut_lineage

#: An archive file holds at most ``RECORDS_PER_FILE`` records of ``SEGMENT_BYTES``, so that one task can hold it.
SEGMENT_BYTES, RECORDS_PER_FILE = 256 << 10, 256
CHUNK_BYTES = 16 << 10
END = b"\r\n\r\n"
_PARSED = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, origin string, number int, total long, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes) -> bytes:
    """The body in HTTP/1.1 chunks."""
    parts = [body[k : k + CHUNK_BYTES] for k in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0" + END


def unchunked(framed: bytes) -> bytes:
    """The body behind HTTP/1.1 chunks; chunk extensions are skipped. Raises ValueError if it ends early."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = framed[line + 2 : line + 2 + size]
        if len(part) < size:
            raise ValueError("a chunk ends early")
        parts.append(part)
        at = line + 2 + size + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"Content-Length: %d" % len(block) + END + block


def page_records(page_id: int | None, url: str | None, payload: bytes, response: int | None, segment: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page without the empty lines after each; ``response`` names the page it repeats, if any."""
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {"WARC-Type": "response", "WARC-Record-ID": origin, "WARC-Date": date, "WARC-Target-URI": " ".join((url or "").split()) or None, "WARC-Page-ID": page_id, "WARC-Payload-Digest": "sha1:" + payload_digest(payload)}
    if response is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To-Page-ID": response, "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record(fields, b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + END)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked" + END + chunked(payload)
    if len(block) <= segment:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment])
    for number, start in enumerate(range(segment, len(block), segment), 2):
        last = {"WARC-Segment-Total-Length": len(block)} if start + segment >= len(block) else {}
        own = {"WARC-Type": "continuation", "WARC-Date": date, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": number}
        yield _record(own | last, block[start : start + segment])


def _write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page, url, html, response in zip(*(batch.column(c) for c in ("page_id", "url", "html", "response")), strict=True):
            payload = html.as_buffer().to_pybytes() if html.is_valid else b""
            yield pa.RecordBatch.from_arrays([pa.array(list(page_records(page.as_py(), url.as_py(), payload, response.as_py())), pa.binary())], ["record"])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages(page_id, url, html)`` to a new folder, a record or more per row. NULL html is an empty payload.

    Rows that share both payload and the largest id are all responses.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    last = pages.groupBy("digest").agg(F.max("page_id").alias("last"))
    response = F.when(F.col("page_id").eqNullSafe(F.col("last")), F.lit(None)).otherwise(F.col("last"))
    html = F.when(F.lit(True), F.col("html"))
    records = pages.join(last, "digest").select("page_id", "url", html.alias("html"), response.alias("response")).mapInArrow(_write_records, "record binary")
    text = records.select(F.col("record").cast("string").alias("value"))
    text.write.option("lineSep", END.decode()).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record; a record's length comes from its header, never from its content."""
    at = 0
    while at < len(archive):
        head = archive.index(END, at)
        lines = archive[at:head].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        start = head + len(END)
        end = start + int(fields["Content-Length"])
        yield fields, archive[start:end]
        at = end + len(END)


def _number(value: str | None) -> int | None:
    return None if value is None else int(value)


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(END)
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import gzip

    names = [part.split()[0] for part in _PARSED.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in records_of(gzip.decompress(content.as_buffer())):
                page, kind = _number(fields.get("WARC-Page-ID")), fields["WARC-Type"]
                number, total = _number(fields.get("WARC-Segment-Number")), _number(fields.get("WARC-Segment-Total-Length"))
                if number:
                    rows.append((page, kind, None, None, fields.get("WARC-Payload-Digest"), fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), number, total, block))
                elif kind == "revisit":
                    size = int(block.lower().partition(b"content-length: ")[2].partition(b"\r\n")[0])
                    rows.append((page, kind, _number(fields["WARC-Refers-To-Page-ID"]), size, fields["WARC-Payload-Digest"].removeprefix("sha1:"), None, None, None, None))
                else:
                    payload = _payload(block)
                    rows.append((page, kind, None, len(payload), payload_digest(payload), None, None, None, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names) if rows else pa.RecordBatch.from_arrays([pa.array([], t) for t in types], names)


def _reassemble(group: pa.Table) -> pa.Table:
    parts = sorted(group.select(["number", "total", "block", "page_id"]).to_pylist(), key=lambda row: row["number"])
    block = b"".join(row["block"] for row in parts)
    if [row["number"] for row in parts] != list(range(1, len(parts) + 1)) or parts[-1]["total"] != len(block):
        raise ValueError(f"segments of page {parts[0]['page_id']} are missing")
    payload = _payload(block)
    return pa.table({"page_id": pa.array([parts[0]["page_id"]], pa.int64()), "payload_bytes": [len(payload)], "payload_digest": [payload_digest(payload)]})


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` per page of the archives in ``folder``.

    Sizes and digests of responses are taken from the payload as read, after its segments were put together.
    A missing segment or a wrong total length fails the job.
    """
    parsed = cut_lineage(spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parse, _PARSED))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    split = parsed.where("number is not null").groupBy("origin").applyInArrow(_reassemble, "page_id long, payload_bytes long, payload_digest string")
    split = split.withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("long")})
    return parsed.where("number is null").select(columns).unionByName(split.select(columns))
