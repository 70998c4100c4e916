"""Web archives (WARC): writing pages as compressed records and reading them back in splits.

An archive holds one gzip member per record, so a reader can start at any member. Large files
are read by many tasks: each scans its byte range for the gzip magic, accepts a candidate only
if it decodes to a WARC header and its checksum holds, and owns the records that start in its
range, whichever range they end in. Damaged bytes cost no record but those they lie in.

Files are opened through Arrow's file systems, so archives may lie on a shared disk, HDFS or
an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.corpus import read_table
from fraudscope.operators.ordered import BROADCAST_ROWS
from fraudscope.session import cut_lineage, local_path, work_path

MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 31
READ_BYTES = 1 << 20
SPLIT_BYTES = 64 << 20
BATCH_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES_SCHEMA = "path string, bytes long"
RECORDS_SCHEMA = (
    "path string, position long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, intact boolean, payload binary"
)


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path in it."""
    plain = local_path(path)
    return fs.FileSystem.from_uri(plain) if "://" in plain else (fs.LocalFileSystem(), plain)


def base32_digest(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def page_record(page: dict, date: str) -> bytes:
    """One record as a gzip member. A revisit has the HTTP header of its payload, but no payload."""
    revisit = page["revisits"]
    payload = b"" if revisit else page["payload"].encode()
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['bytes']}\r\n\r\n"
    ).encode() + payload
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{base32_digest(page['digest'])}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": record_id(page["response_id"]) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    member = zlib.compressobj(6, zlib.DEFLATED, GZIP_WINDOW)
    return member.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + member.flush()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def with_responses(pages: DataFrame) -> DataFrame:
    """Adds each payload's ``digest``, ``bytes`` and the page whose record holds it.

    ``response_id`` is the largest page_id of all pages with equal payloads; the others revisit
    it. Payloads that occur once need no look-up, so only repeated ones are joined back: by
    broadcast if they are few, else by a shuffle in which Spark splits frequent payloads.
    """
    hashed = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload")})
    repeated = cut_lineage(
        hashed.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
        .filter("n > 1").drop("n")
    )
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
    return hashed.join(repeated, "digest", "left").withColumn(
        "revisits", F.coalesce(F.col("response_id") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    )


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Writes ``page_id, url, html`` as WARC files and returns their ``path`` and ``bytes``.

    Each task writes one file under a name of its own and renames it when it is whole, so a
    repeated task replaces the file with an equal one. Null html is an empty payload, a missing
    url an empty address. Rows that repeat in both page_id and payload are all responses. Other
    columns are left out; an empty table gives no file.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = store_of(folder)
        store.create_dir(root, recursive=True)
        path = f"{root}/part-{task.partitionId():06d}.warc.gz"
        unfinished = f"{path}.{task.taskAttemptId()}.part"
        size = 0
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    record = page_record({n: c[row].as_py() for n, c in zip(batch.schema.names, batch.columns, strict=True)}, date)
                    out.write(record)
                    size += len(record)
        store.move(unfinished, path)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{path.rpartition('/')[2]}"]), pa.array([size])], ["path", "bytes"])

    return cut_lineage(with_responses(pages).mapInArrow(write, FILES_SCHEMA)).filter("bytes > 0")


def archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``bytes`` of the finished archives in a folder."""
    store, root = store_of(folder)
    found = store.get_file_info(fs.FileSelector(root))
    rows = [(f"{folder.rstrip('/')}/{x.base_name}", x.size) for x in found if x.base_name.endswith(".warc.gz")]
    return spark.createDataFrame(rows, FILES_SCHEMA)


class Members:
    """Walks over the gzip members of a file that start in a byte range."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self.file, self.at, self.end = file, start, end

    def _next_magic(self) -> int:
        """Position of the next possible member at or after ``at``; -1 if none starts in the range."""
        while self.at < self.end:
            block = self.file.read_at(READ_BYTES + len(MAGIC) - 1, self.at)
            found = block.find(MAGIC)
            if found >= 0:
                return self.at + found if self.at + found < self.end else -1
            self.at += READ_BYTES
        return -1

    def _member(self, position: int) -> tuple[bytes, int] | None:
        """The text of a whole WARC member and where it ends; None if there is none here."""
        decoder, parts, at = zlib.decompressobj(GZIP_WINDOW), [], position
        try:
            while not decoder.eof:
                # The first read is short: most wrong candidates fail on their first bytes.
                block = self.file.read_at(1 << 14 if at == position else READ_BYTES, at)
                if not block:
                    return None
                parts.append(decoder.decompress(block))
                at += len(block)
                if sum(map(len, parts[:2])) >= 5 and not b"".join(parts[:2]).startswith(b"WARC/"):
                    return None
        except zlib.error:
            return None
        text = b"".join(parts)
        return (text, at - len(decoder.unused_data)) if text.startswith(b"WARC/") else None

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        while (position := self._next_magic()) >= 0:
            member = self._member(position)
            if member is None:
                self.at = position + 1
                continue
            self.at = member[1]
            yield position, member[0]


def parsed_record(text: bytes) -> dict:
    """Fields of one record; ``intact`` tells whether a stored payload has the digest it should."""
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields.get("content-length", 0))]
    http, payload, payload_bytes = b"", block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        payload_bytes = int(told[1]) if told else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    stored = fields.get("warc-type") != "revisit"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": payload_bytes,
        "intact": base32_digest(hashlib.sha1(payload).hexdigest()) == digest if stored and digest else None,
        "payload": payload if stored else None,
    }


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (``path, bytes``), one task per byte range.

    Bytes between members that are no record, as a damaged archive has, are skipped. A revisit
    has no payload of its own. An archive stored uncompressed inside a payload looks like
    records of its own to a range that starts in it.
    """
    ranges = files.select(
        "path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")
    )
    names = [x.split()[0] for x in RECORDS_SCHEMA.split(", ")]
    types = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.bool_(), pa.binary()]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types, strict=True)], names)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                store, plain = store_of(path)
                rows, held = [], 0
                with store.open_input_file(plain) as file:
                    for position, text in Members(file, start, min(start + split_bytes, file.size())):
                        rows.append({"path": path, "position": position} | parsed_record(text))
                        held += len(text)
                        if held > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, RECORDS_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Archives all pages, reads the archives back and lists what they hold of each page."""
    files = write_archives(read_table(spark, tables_dir, "pages"), work_path(spark, "page-archives", fresh=True))
    page_id = lambda c: F.regexp_extract(c, r"page:(-?\d+)>", 1).try_cast("long")
    return read_archives(files, split_bytes).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
        "intact",
    )
