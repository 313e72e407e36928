"""Web archives: WARC files of one gzip member for each record, written and read in parallel.

Files are written through Spark's own file writer, so a repeated or lost task leaves no partial
output. They are read in byte ranges. A task looks for gzip's first bytes in its range and tries
to decode what follows; only if that yields the first line of a WARC record did a member begin
there. From then on members follow each other. A task reads every record that begins inside its
range to the end, even if it ends in the next one.
"""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.frames import spread

MAGIC = b"\x1f\x8b\x08"
#: Stands between the records of a file; readers find nothing in it.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
SPLIT_BYTES = 32 << 20
BLOCK = 1 << 18
RECORD_URN = "urn:page:"
DATE = "1970-01-01T00:00:00Z"

RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")


def _header(first: str, fields: dict[str, str | int | None]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None) -> bytes:
    """A response, or a revisit of ``response_id`` that leaves the payload out."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = response_id is not None
    block = http if revisit else http + payload
    return gzip.compress(_header("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{b32encode(sha1(payload).digest()).decode()}",
        "WARC-Refers-To": f"<{RECORD_URN}{response_id}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block)}) + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500).to_pylist()
            yield pa.RecordBatch.from_pydict({"value": pa.array([
                record(r["page_id"], r["url"], (r["html"] or "").encode(), r["response_id"]) for r in rows], type=pa.binary())})


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest id is
    written in full and the others refer to it. Rows that repeat that id are written in full too,
    as are rows without an id. Null payloads are empty.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"))
    large = pages.where(F.octet_length(payload) >= least_bytes)
    copies = large.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1")
    linked = pages.join(spread(copies.drop("n")), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") < F.col("response_id"), F.col("response_id")).alias("response_id"))
    # The text writer puts out the bytes of a string as they are.
    linked.mapInArrow(_records, "value binary").select(F.col("value").cast("string")).write.options(
        encoding="ISO-8859-1", lineSep=EMPTY_MEMBER.decode("latin-1")).text(folder)


class _Range:
    """Members of a file that begin in ``[start, end)``, decoded one by one."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self.file, self.at, self.end = file, start, end
        self.held = b""                                # bytes of the file from self.at on

    def _more(self) -> bool:
        self.file.seek(self.at + len(self.held))
        new = self.file.read(BLOCK)
        self.held += new
        return bool(new)

    def _find(self) -> bool:
        """Move to the next place in the range that looks like a member."""
        while self.at < self.end:
            place = self.held.find(MAGIC)
            if place >= 0:
                self._skip(place)
                return self.at < self.end
            self._skip(max(len(self.held) - len(MAGIC) + 1, 0))
            if not self._more():
                return False
        return False

    def _skip(self, size: int) -> None:
        self.at, self.held = self.at + size, self.held[size:]

    def _decode(self) -> tuple[bytes, int] | None:
        """Content and size of the member here, or None if there is no whole WARC record."""
        decoder, parts, used, known = zlib.decompressobj(31), [], 0, b""
        try:
            while not decoder.eof:
                if used == len(self.held) and not self._more():
                    return None
                parts.append(decoder.decompress(self.held[used:]))
                used = len(self.held) - len(decoder.unused_data)
                known = known if len(known) >= 5 else known + parts[-1][:5]
                if not b"WARC/".startswith(known[:5]):
                    return None
        except zlib.error:
            return None
        return b"".join(parts), used

    def __iter__(self) -> Iterator[bytes]:
        while self._find():
            found = self._decode()
            self._skip(found[1] if found else 1)
            if found and found[0]:
                yield found[0]


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; bytes that aren't UTF-8 become replacement characters."""
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parse(content: bytes) -> dict | None:
    """The record, or None if it lacks its type, id or length."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and "warc-type" in fields and "warc-record-id" in fields):
        return None
    http, payload = {}, rest[:int(length)]
    # Other blocks, such as notes on the crawl or converted text, are payload from their first byte.
    if fields.get("content-type", "").lower().startswith("application/http"):
        sent, _, payload = payload.partition(b"\r\n\r\n")
        http = _fields(sent)
    revisit = fields["warc-type"] == "revisit"
    size = http.get("content-length", "") if revisit else ""
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": digest if revisit else b32encode(sha1(payload).digest()).decode(),
            "payload_bytes": int(size) if size.isascii() and size.isdigit() else len(payload), "payload": None if revisit else payload}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
                       + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for part in batch.to_pylist():
            system, path = fs.FileSystem.from_uri(part["path"])
            with system.open_input_file(path) as file:
                rows, size = [], 0
                for content in _Range(file, part["start"], part["end"]):
                    parsed = _parse(content)
                    if parsed:
                        rows.append(parsed)
                    size += len(content)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archive(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of all gzipped WARC files in a folder, in ranges of ``split_bytes``.

    ``payload`` is what follows the HTTP header, or the whole block of records that hold no HTTP
    message; revisits have none, but keep the digest and size of the payload they refer to.
    Damaged members, and records without type, id or length, are passed over. The folder must be in a file
    system that pyarrow opens by its address (local or shared files, S3, GCS, HDFS).
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))).alias("start")).withColumn(
        "end", F.col("start") + split_bytes)
    # A range is a short row that stands for much work, so the rows are dealt out one by one.
    tasks = spark.sparkContext.defaultParallelism * 4
    return ranges.repartition(tasks, "path", "start").mapInArrow(_read, RECORDS)
