"""Web archives: pages as WARC records, compressed one by one with a shared dictionary.

Each file starts with a skippable Zstandard frame that holds the dictionary, so it can be
read without anything else; every record is a frame of its own and can be read from its
offset.  The dictionary is trained on a bounded sample of the records.

Pages with the same content are stored once.  The one with the least id is the response;
the others are revisit records that name it and keep the content's length and digest.

Files are written under a temporary name and then moved to one that depends on the
partition only, so a task that runs again replaces its own file.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.workspace import Workspace

REVISIT_BYTES = 100  # shorter contents are always stored
SAMPLE_ROWS, SAMPLE_CHARACTERS = 600, 20_000  # records the dictionary is trained on
DICTIONARY_BYTES = 64 << 10
_MAGIC = 0x184D2A5D
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _with_originals(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, original): ``original`` is null for responses.

    Ids and digests alone tell which pages are revisits.  Contents are then matched by page,
    so that those of many equal pages are not gathered in one task.
    """
    work = Workspace(pages.sparkSession, "page-digests")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    digests = work.write("digests", rows.where(F.octet_length("payload") >= REVISIT_BYTES).select(
        "page_id", "digest"))
    first = work.write("first", digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    revisits = work.write("revisits", digests.join(first, "digest").where(
        F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))).select(
        F.col("page_id").alias("page"), F.col("digest").alias("content"), "original").distinct())
    work.remove("digests", "first")
    return rows.join(revisits, F.col("page_id").eqNullSafe(F.col("page"))
                     & (F.col("digest") == F.col("content")), "left").select(
        "page_id", "url", "payload", "digest", "original")


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary for typical records, or nothing where there are too few to learn from."""
    short = pages.where(F.length("html") <= SAMPLE_CHARACTERS)
    chosen = short.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_ROWS)
    rows = short.join(F.broadcast(chosen), "page_id").select("page_id", "url", "html").collect()
    samples = [_record(r[0], r[1], r[2].encode(), "0" * 64, None, "") for r in rows]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None,
            date: str) -> bytes:
    """One response or revisit record; control characters in a URL are percent-encoded."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if original is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            *([f"WARC-Target-URI: {target}"] if target else []),
            f"WARC-Payload-Digest: sha256:{digest}",
            *([f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_PROFILE}"]
              if original is not None else []),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> int:
    """Writes all ``pages`` (page_id, url, html) below ``path``; returns the record count.

    A null html is an empty page; a null url leaves the record without a target.  A page
    without an id revisits an equal one that has an id, else it is a response of its own.
    """
    dictionary, date = _dictionary(pages), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        context, records = TaskContext.get(), 0
        name = f"{folder}/pages-{context.partitionId():06d}.warc.zst"
        started = f"{name}.{context.taskAttemptId()}.tmp"
        press = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        with store.open_output_stream(started, compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", _MAGIC, len(dictionary)) + dictionary)
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(press.compress(_record(*row, date)))
                    records += 1
        store.move(started, name)
        yield pa.RecordBatch.from_pydict({"records": pa.array([records], pa.int64())})

    return _with_originals(pages).mapInArrow(run, "records long").agg(
        F.sum("records")).first()[0] or 0


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: page_id, url, record_type, refers_to, payload_bytes and
    payload_digest, both of the full content, and the payload that the record itself holds.

    A response whose content does not match its digest fails the read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in _records(content.as_buffer()):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return files.select("content").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
             "payload_digest string, payload binary")


_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary())])


def _records(content: pa.Buffer) -> Iterator[dict]:
    magic, size = struct.unpack("<II", content[:8]) if content.size >= 8 else (0, 0)
    dictionary = content[8:8 + size].to_pybytes() if magic == _MAGIC else b""
    press = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    body = content[8 + size:] if dictionary else content
    reader = pa.PythonFile(press.stream_reader(pa.BufferReader(body), read_across_frames=True), "r")
    left = b""

    def take(size: int) -> bytes:
        nonlocal left
        while len(left) < size and (more := reader.read(max(size - len(left), 1 << 16))):
            left += more
        out, left = left[:size], left[size:]
        return out

    def head() -> dict[str, str]:
        nonlocal left
        while b"\r\n\r\n" not in left and (more := reader.read(1 << 16)):
            left += more
        lines, _, left = left.partition(b"\r\n\r\n")
        return dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    while fields := head():
        http, _, payload = take(int(fields["Content-Length"])).partition(b"\r\n\r\n")
        take(4)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if fields["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
        yield {"page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
               "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
               "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]),
               "payload_digest": digest, "payload": payload}
