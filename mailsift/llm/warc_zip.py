"""Web archives packed in ZIP files, written and read without unpacking.

Every file holds two stored members: ``archive/pages.warc.gz``, one gzip
member for each WARC record, and ``indexes/index.csv`` with the offset and
length of each record.  A reader takes the directory at the end of the file
(with its ZIP64 extension for large ones), finds both members, and then reads
only the byte ranges of records.

Among records with equal payloads one is a response and the others revisit
it, holding headers alone.  Null payloads are empty.  A page without an id is
revisited by none, and repeated rows of a page that others revisit are all
responses.  No pages give archives without records.  Files are reached through
Arrow's file systems, so that the folder may lie in any store that all
executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrow import add_columns
from mailsift.llm.storage import stored
from mailsift.session import run_dir

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/index.csv"
#: Bytes of records that one row of the reading plan covers, and the rows that one task reads.
RANGE_BYTES, RANGES_PER_TASK = 4 << 20, 8
#: A reader passes its records on once their payloads hold so many bytes, however well they were packed.
BATCH_BYTES = 16 << 20

RECORDS = "record_id string, uri string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as web archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_digests(pages: DataFrame) -> DataFrame:
    """Add payload_digest and payload_bytes of the UTF-8 ``html``."""

    def one(text: str | None) -> tuple[str, int]:
        payload = (text or "").encode()
        return payload_digest(payload), len(payload)

    return add_columns(pages, "html", "payload_digest string, payload_bytes long",
                       lambda: lambda texts: [one(t.as_py()) for t in texts])


def _header(value: str | None) -> str:
    return " ".join((value or "").split())


def _record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP head of its response, but no payload."""
    payload = (html or "").encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {_header(url)}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into archives; returns the path and record count of each.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the largest page_id is the response.  Files of failed attempts may remain
    in ``folder``; only those returned count.
    """
    folder = folder or run_dir(pages.sparkSession, "web-archives")
    rows = with_digests(pages.select("page_id", "url", "html"))
    # Most payloads occur once and need no entry here.  The table is written before the join, so
    # that Spark broadcasts it where it is small, and else can split a payload of very many pages.
    first = stored(rows.select("page_id", "payload_digest", "payload_bytes").where(F.col("payload_bytes") >= least_bytes)
                   .groupBy("payload_digest").agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("_pages"))
                   .where("_pages > 1").drop("_pages"), "repeated-payloads")
    rows = rows.join(first, "payload_digest", "left").select(
        "page_id", "url", "html", "payload_digest", F.expr("nullif(response_id, page_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: list[str] = []
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        store, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        with store.open_output_stream(inner) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as packed:
            with packed.open(ARCHIVE, "w", force_zip64=True) as archive:
                at = 0
                for batch in batches:
                    for i in range(batch.num_rows):
                        member = gzip.compress(_record(*(c[i].as_py() for c in batch.columns)), 1, mtime=0)
                        archive.write(member)
                        index.append(f"{at},{len(member)}\n")
                        at += len(member)
            packed.writestr(INDEX, "".join(index))
        yield pa.record_batch([pa.array([path]), pa.array([len(index)])], names=["path", "records"])

    return stored(rows.mapInArrow(write, "path string, records long"), "archive-list")


def _open(path: str) -> pa.NativeFile:
    store, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    return store.open_input_file(inner)


def _member_start(file: pa.NativeFile, member: zipfile.ZipInfo) -> int:
    """Where a stored member's bytes begin: after its local header, whose name and extra field vary in length."""
    if member.compress_type != zipfile.ZIP_STORED:
        raise ValueError(f"{member.filename} is compressed; only stored members can be read by range")
    file.seek(member.header_offset + 26)
    name, extra = file.read(2), file.read(2)
    return member.header_offset + 30 + int.from_bytes(name, "little") + int.from_bytes(extra, "little")


def record_ranges(archives: DataFrame) -> DataFrame:
    """The byte ranges of whole records in each archive (path): path, start and size."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                ranges: list[list[int]] = []
                with _open(path) as file, zipfile.ZipFile(file) as packed:
                    start = _member_start(file, packed.getinfo(ARCHIVE))
                    with packed.open(INDEX) as index:
                        for line in index:
                            at, size = map(int, line.split(b","))
                            if not ranges or ranges[-1][1] >= RANGE_BYTES:
                                ranges.append([start + at, 0])
                            ranges[-1][1] += size
                yield pa.record_batch([pa.array([path] * len(ranges), pa.string()), pa.array([r[0] for r in ranges], pa.int64()),
                                       pa.array([r[1] for r in ranges], pa.int64())], names=["path", "start", "size"])

    return archives.select("path").mapInArrow(plan, "path string, start long, size long")


def _content_length(lines: list[bytes]) -> int:
    return next(int(line[16:]) for line in lines if line.startswith(b"Content-Length: "))


def _parsed(head: list[bytes], block: bytes) -> tuple:
    fields = dict(line.decode().split(": ", 1) for line in head[1:])
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    name = lambda field: fields[field][10:-1] or None if field in fields else None
    return (name("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], name("WARC-Refers-To"),
            fields["WARC-Payload-Digest"][5:], _content_length(http.split(b"\r\n")), None if revisit else payload)


def _records(members: bytes) -> Iterator[tuple]:
    """The records of whole gzip members, unpacked one at a time."""
    with gzip.open(io.BytesIO(members)) as stream:
        while line := stream.readline():
            head = []
            while line.strip():
                head.append(line[:-2])
                line = stream.readline()
            yield _parsed(head, stream.read(_content_length(head)))
            stream.read(4)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives (path); payload_bytes is that of the full payload, which revisits lack."""
    names = RECORDS.replace(",", "").split()[::2]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(path) as file:
                    file.seek(start)
                    members = file.read(size)
                rows, held = [], 0
                for record in _records(members):
                    rows.append(record)
                    held += len(record[-1] or b"")
                    if held >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    ranges = stored(record_ranges(archives), "record-ranges")
    tasks = ranges.count() // RANGES_PER_TASK + 1
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORDS)
