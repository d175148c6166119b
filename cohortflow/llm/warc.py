"""Web pages in WARC archives, and the archives as a table of payload chunks.

Each record is a gzip member of its own. A page whose payload another page also has is stored
as a revisit that names the page with the payload. Reading yields rows of one payload chunk
each, with the digest of the payload up to there, so no record is held in memory as a whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortflow.llm.files import create, one_task_each, open_file, write_files
from cohortflow.session import new_run_dir
from cohortflow.sources.tables import read_table

#: Payloads of at least so many bytes are stored once only.
MIN_REVISIT_BYTES = 0
#: Bytes of payload in one row.
CHUNK_BYTES = 1 << 20
#: An archive is closed beyond this size.
ARCHIVE_BYTES = 1 << 30
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNKS = ("record_id long, record_type string, refers_to long, chunk long, last boolean, payload_bytes long, "
           "payload_digest string, payload binary")


def base32_sha1(text: Column) -> Column:
    """The SHA-1 digest of a text in upper-case base 32, from groups of 20 bits."""
    digest = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Columns page_id, url, html, digest and refers_to, the largest page_id with the same payload.

    A null html is an empty payload. ``refers_to`` is null for that page itself, for payloads of
    under ``min_bytes`` and for payloads that stand alone. Digests are counted before the join,
    so a payload of very many pages adds one row to it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    shared = pages.where(F.octet_length("html") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("digest", "kept")
    marked = pages.join(shared, "digest", "left")
    return marked.select("page_id", "url", "html", "digest",
                         F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))


def _head(page: int | None, url: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """The headers of a record and of the HTTP response inside it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Target-URI: {url}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    length = len(http) + (size if refers_to is None else 0)
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {length}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(marked: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record for each row of ``mark_revisits`` and returns the manifest of the archives."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
        out, n = None, 0
        for batch in batches:
            for page, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    file, out = create(folder, "pages.warc.gz")
                    n = 0
                payload = html.encode()
                member = zlib.compressobj(1, wbits=31)
                out.write(member.compress(_head(page, url, digest, len(payload), refers_to)))
                for at in range(0, len(payload) if refers_to is None else 0, CHUNK_BYTES):
                    out.write(member.compress(payload[at:at + CHUNK_BYTES]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                n += 1
                if out.tell() > archive_bytes:
                    out.close()
                    out = None
                    yield file, 0, n
        if out is not None:
            out.close()
            yield file, 0, n

    return write_files(marked.select("page_id", "url", "html", "digest", "refers_to"), folder, write)


def _fields(source: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one; nothing at the end of the file."""
    fields = {}
    while (line := source.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
        fields[""] = str(int(fields.get("", "0")) + len(line))
    return fields


def _id(field: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", field or "")
    return int(number[1]) if number else None


def read_records(source: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of the chunk table, one record after the other; wrong digests raise an error."""
    while record := _fields(source):
        http = _fields(source)
        kind, stored = record["warc-type"], record["warc-payload-digest"].removeprefix("sha1:")
        head = _id(record["warc-record-id"]), kind, _id(record.get("warc-refers-to"))
        left = int(record["content-length"]) - int(http[""]) - 2
        if kind == "revisit":
            yield *head, 0, True, int(http["content-length"]), stored, b""
        else:
            digest, chunk, done = hashlib.sha1(usedforsecurity=False), 0, 0
            while left or not chunk:
                payload = source.read(min(chunk_bytes, left))
                if len(payload) < min(chunk_bytes, left):
                    raise ValueError(f"record {head[0]} ends early")
                digest.update(payload)
                left, done = left - len(payload), done + len(payload)
                so_far = base64.b32encode(digest.digest()).decode()
                if not left and so_far != stored:
                    raise ValueError(f"record {head[0]} has another digest than its header says")
                yield *head, chunk, not left, done, so_far, payload
                chunk += 1
        source.read(4)


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES, payload: bool = True) -> DataFrame:
    """The chunk table of all archives.

    Columns: record_id, record_type, refers_to, chunk (from 0), last, payload_bytes and
    payload_digest up to this chunk, payload (left out on request). A revisit has one row with
    the size and digest of the payload it refers to; an empty payload has one empty chunk.
    """
    schema = _CHUNKS if payload else _CHUNKS.rpartition(",")[0]
    names = schema.replace(",", "").split()[::2]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))[:len(names)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=False)], names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, held = [], 0
                with open_file(file) as raw, gzip.GzipFile(fileobj=raw) as source:
                    for row in read_records(source, chunk_bytes):
                        rows.append(row if payload else row[:-1])
                        held += len(row[-1]) if payload else 0
                        if len(rows) >= 5000 or held >= 16 * CHUNK_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return one_task_each(manifest).select("file").mapInArrow(work, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and returns one row for each page."""
    folder = new_run_dir(spark, "warc")
    manifest = write_archives(mark_revisits(read_table(spark, data_dir, "pages")), folder)
    chunks = read_archives(manifest, payload=False).where("last")
    return chunks.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
