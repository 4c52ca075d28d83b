"""Web archives: writing pages as WARC records and reading archives, damaged ones too.

Every record is a gzip member of its own, so a reader can begin at any member.
After a failed check the reader looks for the next member or version line that
opens a valid record, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.tables import stored
from wardlake.llm.words import slices

RECORDS_PER_FILE = 5000
STEP = 1 << 16
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("archive string, offset bigint, length bigint, problem string, record_type string, page_id bigint, url string, "
           "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary")
_OPENING = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"\s", "%20", url),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member that ends in a zero byte, the highest byte of a length below 16 MB; longer data get an empty one behind."""
    packed = gzip.compress(data, 4, mtime=0)
    return packed if packed.endswith(b"\0") else packed + gzip.compress(b"", mtime=0)


def _members(date: str):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            columns = (batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))
            rows = [member(record(page, url, html or b"", first, date))[:-1] for page, url, html, first in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    return members


def write_archives(pages: DataFrame, path: str, least_revisit: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives under ``path``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest id is a response and the others refer to it. A null html
    is an empty payload. Pages without an id are responses. Rows that repeat an
    id are pages of their own. Other columns are not written.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html")).withColumn("payload", F.sha1("html"))
    payloads = stored(pages.where(F.col("page_id").isNotNull() & (F.octet_length("html") >= least_revisit))
                      .select("page_id", "payload"), "payloads")
    firsts = stored(payloads.groupBy("payload").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "first-pages")
    revisits = payloads.join(firsts, "payload").where("page_id > refers_to").distinct()
    # The text sink ends every row with the separator: here, with the zero byte that each member lacks.
    (pages.join(revisits, ["page_id", "payload"], "left").drop("payload").mapInArrow(_members(date), "value binary")
     .select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _inflated(data: memoryview, begin: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``begin``."""
    packed, parts, at = zlib.decompressobj(31), [], begin
    while not packed.eof:
        if at >= len(data):
            raise ValueError("cut off")
        parts.append(packed.decompress(data[at:at + STEP]))
        at = min(at + STEP, len(data))
    return b"".join(parts), at - len(packed.unused_data)


def _parsed(data: bytes, begin: int) -> tuple[dict, int]:
    """Fields and end of the plain record at ``begin``; raises ValueError if a check fails."""
    head_end = data.find(b"\r\n\r\n", begin) if data.startswith(b"WARC/", begin) else -1
    if head_end < 0:
        raise ValueError("no record header")
    lines = data[begin:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        raise ValueError("no content length")
    block_begin = head_end + 4
    end = block_begin + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[block_begin:end]
    http, _, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    stated, kind = fields.get("warc-payload-digest", ""), fields.get("warc-type")
    if kind == "response" and stated.startswith("sha1:") and stated[5:] != digest(payload):
        raise ValueError("wrong digest")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    number = lambda name: int(m[1]) if (m := re.search(r":(\d+)>$", fields.get(name, ""))) else None
    return {"record_type": kind, "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
            "refers_to": number("warc-refers-to"),
            "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
            "payload_digest": stated.removeprefix("sha1:") or digest(payload), "payload": payload}, end + 4


def records(data: bytes, packed: bool = True) -> Iterator[dict]:
    """Records of an archive with their ``offset`` and ``length``, and the gaps between them with their ``problem``.

    What a gzip member holds has the member's offset and length. Without
    ``packed``, members are not unpacked.
    """
    view, at, gap, problem = memoryview(data), 0, None, None
    while at < len(data):
        try:
            if packed and data[at:at + 2] == b"\x1f\x8b":
                content, end = _inflated(view, at)
                found = records(content, packed=False)
            else:
                record_found, end = _parsed(data, at)
                found = [record_found]
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            following = _OPENING.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        for row in found:
            yield row | {"offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def _read(payloads: bool):
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORDS.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                rows, size = [], 0
                for row in records(content.as_buffer().to_pybytes()):
                    size += len(row.get("payload") or b"") if payloads else 100
                    rows.append({n: row.get(n) for n in names} | {"archive": path.as_py()} | ({} if payloads else {"payload": None}))
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all archives under ``path``, plain or packed, as a whole or record by record.

    One row per record, and one per quarantined gap: there ``problem`` tells the
    first failed check, ``offset`` and ``length`` the bytes, and the record's
    columns are null. A revisit tells the size and digest of the payload it
    refers to. Each archive is read as a whole by one task, so archives should
    be of moderate size; those written here have a few thousand records.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_read(payloads), RECORDS)
