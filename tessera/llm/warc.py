"""Writing pages as WARC archives, and reading archives that may be damaged.

An archive is a series of gzip members with one WARC record each, or of plain records.  The
reader checks every record.  Where a check fails it looks for the next member or version line
that begins a valid record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import file_system, staged
from tessera.session import work_dir
from tessera.sources.tables import read_table

# Payloads shorter than this are always stored in full.
MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 20
_MEMBER = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."


@dataclass
class Record:
    """A WARC record: header fields by lower-case name, and the block."""

    headers: dict[str, str]
    block: bytes
    start: int = 0
    end: int = 0

    def payload(self) -> tuple[dict[str, str], bytes]:
        """HTTP header fields and body of a block that holds an HTTP message, else the block."""
        if not self.headers.get("content-type", "").lower().startswith("application/http"):
            return {}, self.block
        head, _, body = self.block.partition(b"\r\n\r\n")
        return _fields(head), body


@dataclass
class Gap:
    """Bytes of an archive that hold no valid record, and the check that failed first."""

    start: int
    end: int
    reason: str


class Damaged(ValueError):
    """A record did not pass a check."""


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _window(source: BinaryIO, start: int) -> Iterator[bytes]:
    source.seek(start)
    while chunk := source.read(READ_BYTES):
        yield chunk


def fits(named: str, data: bytes) -> bool:
    """Whether ``data`` has the digest that a header names, as hex or base32.

    A missing digest, or one by another algorithm than these, cannot be checked and fits.
    """
    algorithm, _, value = named.partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(algorithm, data, usedforsecurity=False)
    letters = base64.b32encode(found.digest()).decode()
    value = value.strip()
    return value.lower() == found.hexdigest() or value.upper().rstrip("=") == letters.rstrip("=")


def _check(headers: dict[str, str], block: bytes) -> None:
    if not fits(headers.get("warc-block-digest", ""), block):
        raise Damaged("block digest differs")


def _split(data: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields, block and total length of the plain record at the start of ``data``."""
    if not data.startswith(_VERSION):
        raise Damaged("no version line")
    head, mark, _ = data.partition(b"\r\n\r\n")
    headers = _fields(head)
    if not mark or not headers.get("content-length", "").isdigit():
        raise Damaged("no content length")
    begin = len(head) + 4
    end = begin + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("length differs")
    return headers, data[begin:end], end + 4


def _member(source: BinaryIO, start: int) -> Record:
    unzip, parts, read = zlib.decompressobj(31), [], 0
    for chunk in _window(source, start):
        try:
            parts.append(unzip.decompress(chunk))
        except zlib.error as error:
            raise Damaged("bad gzip member") from error
        read += len(chunk) - len(unzip.unused_data)
        if unzip.eof:
            break
    if not unzip.eof:
        raise Damaged("cut short")
    data = b"".join(parts)
    headers, block, length = _split(data)
    if length != len(data):
        raise Damaged("length differs")
    _check(headers, block)
    return Record(headers, block, start, start + read)


def _plain(source: BinaryIO, start: int) -> Record:
    data, need = b"", 0
    for chunk in _window(source, start):
        data += chunk
        if not need and (at := data.find(b"\r\n\r\n")) >= 0:
            length = _fields(data[:at]).get("content-length", "")
            need = at + 8 + int(length) if length.isdigit() else -1
        if need and len(data) >= need:
            break
    headers, block, length = _split(data)
    _check(headers, block)
    return Record(headers, block, start, start + length)


def _next_start(source: BinaryIO, start: int) -> int | None:
    """Offset of the next gzip member or version line at or after ``start``."""
    tail, at = b"", start
    for chunk in _window(source, start):
        data = tail + chunk
        if found := re.search(re.escape(_MEMBER) + b"|" + re.escape(_VERSION), data):
            return at - len(tail) + found.start()
        at += len(chunk)
        tail = data[-(len(_VERSION) - 1) :]
    return None


def salvage(source: BinaryIO) -> Iterator[Record | Gap]:
    """All valid records of a seekable archive in order, and the gaps between them."""
    size = source.seek(0, 2)
    at, gap = 0, None
    while at < size:
        source.seek(at)
        magic = source.read(len(_VERSION))
        try:
            record = (_member if magic.startswith(_MEMBER) else _plain)(source, at)
        except Damaged as error:
            gap = gap or (at, str(error))
            at = _next_start(source, at + 1)
            if at is None:
                break
            continue
        if gap:
            yield Gap(gap[0], at, gap[1])
            gap = None
        yield record
        at = record.end
    if gap:
        yield Gap(gap[0], size, gap[1])


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as a gzip member."""
    headers |= {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    zipped = zlib.compressobj(3, zlib.DEFLATED, 31)
    data = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"
    return zipped.compress(data) + zipped.flush()


def _page_record(page: dict, date: str) -> bytes:
    body = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    if page["url"]:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", "", page["url"])
    if revisit:
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(body)}\r\n\r\n"
    return record_bytes(headers, http.encode() + (b"" if revisit else body))


@dataclass
class _Archives:
    """Archive files that one task writes, each up to ``MAX_ARCHIVE_BYTES``."""

    folder: str
    done: list[tuple[str, int]] = field(default_factory=list)
    out: object = None
    path: str = ""
    records: int = 0

    def add(self, data: bytes) -> None:
        if self.out is None:
            system, folder = file_system(self.folder)
            system.create_dir(folder, recursive=True)
            name = f"pages-{uuid.uuid4().hex}.warc.gz"
            self.path, self.records = f"{self.folder}/{name}", 0
            self.out = system.open_output_stream(f"{folder}/{name}", compression=None)
        self.out.write(data)
        self.records += 1
        if self.out.tell() >= MAX_ARCHIVE_BYTES:
            self.close()

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.done.append((self.path, self.records))
            self.out = None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` as archives in the shared ``folder``; returns their paths and records.

    Of pages with equal html of at least ``MIN_REVISIT_BYTES``, the one with the smallest
    ``page_id`` is stored in full and the others refer to it.  Null html is an empty payload;
    a page without an id is never referred to.  Rows that repeat the smallest id are all stored in
    full.  An empty table gives no archive.  Only files that a task has finished are
    named, so a task that ran again leaves no record twice.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("_digest"))
    first = staged(
        pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("_digest")
        .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1"),
        "warc",
    ).drop("_copies")
    named = pages.join(first, "_digest", "left").select(
        "page_id",
        "url",
        "html",
        F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = _Archives(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for page in batch.slice(at, 500).to_pylist():
                    archives.add(_page_record(page, date))
        archives.close()
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "records": records} for path, records in archives.done],
            pa.schema([("path", pa.string()), ("records", pa.int64())]),
        )

    return staged(named.mapInArrow(write, "path string, records long"), "warc")


RECORDS = (
    "path string, start long, end long, record_type string, record_id string, url string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary, gap string"
)


def read_archives(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """The records and gaps of all archives in ``paths`` (column ``path``), one row each.

    A gap has its byte range and the reason in ``gap`` and null in the record's columns.  An
    payload is checked against the digest that its record names, if any; a record that fails is
    a gap too.  ``payload_digest`` is the payload's SHA-256 in hex.  A revisit holds no payload,
    so there it is the named digest, or null if that is of another kind.  Without ``payloads``
    that column stays null.
    """

    def rows(path: str) -> Iterator[dict]:
        system, inner = file_system(path)
        with system.open_input_file(inner) as source:
            for item in salvage(source):
                place = {"path": path, "start": item.start, "end": item.end}
                if isinstance(item, Gap):
                    yield place | {"gap": item.reason}
                    continue
                http, body = item.payload()
                kind = item.headers.get("warc-type", "")
                named = item.headers.get("warc-payload-digest", "")
                if kind == "revisit":
                    digest = named[7:].lower() if named.lower().startswith("sha256:") else None
                elif fits(named, body):
                    digest = hashlib.sha256(body).hexdigest()
                else:
                    yield place | {"gap": "payload digest differs"}
                    continue
                length = http.get("content-length", "")
                yield place | {
                    "record_type": kind,
                    "record_id": item.headers.get("warc-record-id"),
                    "url": item.headers.get("warc-target-uri"),
                    "refers_to": item.headers.get("warc-refers-to"),
                    "payload_bytes": int(length) if length.isdigit() else len(body),
                    "payload_digest": digest,
                    "payload": body if payloads else None,
                }

    schema = pa.schema(
        [
            (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (column.split() for column in RECORDS.split(", "))
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held: list[dict] = []
                size = 0
                for row in rows(path):
                    held.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = max(1, paths.count())
    return paths.select("path").repartition(files).mapInArrow(read, RECORDS)


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and returns what reading them back gives.

    Byte ranges that hold no valid record are logged in a table of their own.
    """
    pages = read_table(spark, tables_dir, "pages")
    archives = write_archives(pages, f"{work_dir(spark, 'warc-archives')}")
    page = r"^<urn:page:(-?\d+)>$"
    found = staged(read_archives(archives, payloads=False), "warc-records")
    staged(found.where("gap IS NOT NULL").select("path", "start", "end", "gap"), "warc-gaps")
    return (
        found.where("gap IS NULL")
        .select(
            F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
            "url",
        )
    )
