"""WARC archives: writing pages as records, and a reader that survives damage.

Every record is a gzip member of its own. Pages with equal payloads are stored
once: one is a response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.session import saved, scratch_path
from crashlens.sources.tables import read_table

MAX_FILE_BYTES = 1 << 30
READ_BYTES = 1 << 20
VERSION = b"WARC/1.1"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    sha1: bytes
    first_id: int | None


def page_uri(page_id: int | None) -> str:
    """The record id of a page."""
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def record_of(page: Page) -> bytes:
    """One WARC record: the whole response, or a revisit that keeps only its HTTP header."""
    revisit = page.first_id is not None and page.page_id != page.first_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page.payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else page.payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": page_uri(page.page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if page.url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page.url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page.sha1).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": page_uri(page.first_id) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + b"\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one record per row of ``pages`` (page_id, url, html); one row per file written.

    Of rows with equal payloads, those with the smallest page_id are responses and
    the others revisit it. A null html is an empty payload. Other columns are
    ignored. A retried task writes a new file, and only files in the returned
    rows belong to the archive: save them before reading.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    firsts = (rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("copies"))
    rows = rows.join(firsts, "sha1", "left").select(*Page._fields)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        store, name, size = None, None, 0

        def closed() -> pa.RecordBatch:
            store.close()
            return pa.RecordBatch.from_pydict({"file": [name], "bytes": pa.array([size], pa.int64())})

        for batch in batches:
            for values in zip(*batch.columns):
                if store is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    store = system.open_output_stream(f"{root}/{name}", compression=None)
                squeeze = zlib.compressobj(4, wbits=31)
                member = squeeze.compress(record_of(Page(*(v.as_py() for v in values)))) + squeeze.flush()
                store.write(member)
                size += len(member)
                if size >= MAX_FILE_BYTES:
                    yield closed()
                    store = None
        if store is not None:
            yield closed()

    return rows.mapInArrow(write, "file string, bytes long")


class Damaged(ValueError):
    """The bytes at a position are not a whole valid record."""


def _member(store, start: int) -> tuple[bytes, int]:
    """The inflated gzip member at ``start`` and the position after it."""
    inflate, parts, at = zlib.decompressobj(31), [], start
    while not inflate.eof:
        data = store.read_at(READ_BYTES if parts else 1 << 14, at)
        if not data:
            raise Damaged("gzip member is cut off")
        at += len(data)
        try:
            parts.append(inflate.decompress(data))
        except zlib.error as error:
            raise Damaged(f"gzip: {error}") from None
        if len(parts) == 1 and not parts[0].startswith(b"WARC/1.") and len(parts[0]) >= 7:
            raise Damaged("gzip member holds no record")
    return b"".join(parts), at - len(inflate.unused_data)


def _plain(store, start: int) -> tuple[bytes, int]:
    """The uncompressed record at ``start`` and the position after it."""
    data = b""
    while b"\r\n\r\n" not in data:
        more = store.read_at(1 << 14, start + len(data))
        if not more or len(data) > READ_BYTES:
            raise Damaged("record header has no end")
        data += more
    head = data.index(b"\r\n\r\n") + 4
    length = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", data[:head])
    if not length:
        raise Damaged("record has no length")
    end = start + head + int(length[1]) + 4
    if end > store.size():
        raise Damaged("record is cut off")
    return store.read_at(end - start, start), end


def record_at(store, start: int) -> tuple[dict[str, str], bytes, int]:
    """Header fields (lower-case names), block and end of the valid record at ``start``."""
    magic = store.read_at(7, start)
    if magic[:3] == b"\x1f\x8b\x08":
        data, end = _member(store, start)
    elif magic == b"WARC/1.":
        data, end = _plain(store, start)
    else:
        raise Damaged("no record starts here")
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    if not found or not fields.get("content-length", "").isdigit():
        raise Damaged("record has no length")
    block, tail = rest[:int(fields["content-length"])], rest[int(fields["content-length"]):]
    if tail != b"\r\n\r\n":
        raise Damaged("record length is wrong")
    digest = fields.get("warc-block-digest", "").rpartition("sha1:")[2]
    if digest and digest != base64.b32encode(hashlib.sha1(block).digest()).decode():
        raise Damaged("block digest differs")
    return fields, block, end


def next_start(store, start: int) -> int:
    """The next position from ``start`` on where a member or version line could begin."""
    while start < store.size():
        data = store.read_at(READ_BYTES + 9, start)
        if (found := START.search(data)) and found.start() < READ_BYTES:
            return start + found.start()
        start += READ_BYTES
    return store.size()


def salvage(store) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(start, end, error, fields, block) of every valid record and every damaged gap, in order.

    After a failed check the search goes on from the next possible start. A gap
    reaches up to the next valid record and carries the first error in it.
    """
    at, gap, error, size = 0, None, None, store.size()
    while at < size:
        try:
            fields, block, end = record_at(store, at)
        except Damaged as damage:
            gap, error = (at, str(damage)) if gap is None else (gap, error)
            at = next_start(store, at + 1)
            continue
        if gap is not None:
            yield gap, at, error, {}, b""
            gap = None
        yield at, end, None, fields, block
        at = end
    if gap is not None:
        yield gap, size, error, {}, b""


READ_SCHEMA = pa.schema([
    ("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("damage", pa.string()),
    ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(files: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record in the listed files, and one per damaged gap (``damage`` says why).

    Each task reads one file at a time, a record at a time. For a revisit,
    size and digest are those of the payload it refers to, and ``payload`` is null.
    """
    def number(uri: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                with system.open_input_file(f"{root}/{name}") as store:
                    for start, end, damage, fields, block in salvage(store):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        kind = fields.get("warc-type")
                        length = re.search(rb"(?i)content-length: *(\d+)", head)
                        size = int(length[1]) if kind == "revisit" and length else len(payload)
                        kept = payload if with_payload and kind == "response" else None
                        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
                        if kind == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                            damage = "payload digest differs"
                        rows.append((name, start, end, damage, kind, number(fields.get("warc-record-id")),
                                     fields.get("warc-target-uri"), None if kind is None else size, digest,
                                     number(fields.get("warc-refers-to")), kept))
                        held += len(kept or b"")
                        if len(rows) >= 10_000 or held >= 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), READ_SCHEMA.types)], schema=READ_SCHEMA)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), READ_SCHEMA.types)], schema=READ_SCHEMA)

    spread = files.select("file").repartitionByRange(max(files.count(), 1), "file")
    return spread.mapInArrow(read, "file string, start long, end long, damage string, record_type string, page_id long, "
                                   "url string, payload_bytes long, payload_digest string, refers_to long, payload binary")


def build_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as WARC files and lists the records read back from them.

    Damaged gaps between records go to a log beside the files' folder.
    """
    folder = scratch_path(spark, "archives")
    files = saved(spark, write_archives(read_table(spark, root, "pages"), folder), "archive-files")
    records = saved(spark, read_archives(files, folder, with_payload=False), "archive-records")
    write_gaps(records, f"{folder}-gaps")
    return records.filter("record_type is not null").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "damage")


def write_gaps(records: DataFrame, path: str) -> None:
    """Logs the byte ranges that held no readable record: file, start, end and damage."""
    records.filter("record_type is null").select("file", "start", "end", "damage").write.json(path)
