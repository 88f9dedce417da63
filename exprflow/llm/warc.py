"""WARC archives: a deterministic sharded writer, and a reader for what it wrote.

Pages are dealt to shards by ranges of ``page_id`` and written in that order.
A shard rolls to a new file when the current one reaches its compressed size.
Record and HTTP headers and digests are made anew from the payload. Each task
writes files under temporary names and returns a manifest row for each. Spark
commits the rows of one attempt per task, so files of failed or repeated
attempts are never named. Only then do the files get their final names, and the
reader opens just the files in the final manifest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprflow.llm.common import stored
from exprflow.sources.tables import new_work_dir

#: Compressed bytes at which a file is closed, and rows that a shard gets.
FILE_BYTES, SHARD_ROWS = 256 << 20, 20_000
#: Ids from which the shards' bounds are taken.
BOUND_IDS = 10_000
DATE = "2025-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, temporary string, records long, bytes long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit with the payload's digest only."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {DATE}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
             f"WARC-Block-Digest: sha1:{_digest(block)}",
             f"WARC-Payload-Digest: sha1:{_digest(payload)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Shard:
    """The open file of one shard; closed files are in ``done``."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.files, self.root = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.done, self.out, self.count = shard, file_bytes, [], None, 0

    def write(self, data: bytes) -> None:
        packed = gzip.compress(data, 6, mtime=0)
        if self.out and self.size + len(packed) > self.file_bytes:
            self.close()
        if not self.out:
            self.temporary = f"_temporary-{uuid.uuid4().hex}"
            self.files.create_dir(self.root, recursive=True)
            self.out = self.files.open_output_stream(posixpath.join(self.root, self.temporary),
                                                     compression=None)
            self.records = self.size = 0
        self.out.write(packed)
        self.records += 1
        self.size += len(packed)

    def close(self) -> None:
        if self.out:
            self.out.close()
            name = f"part-{self.shard:05d}-{self.count:05d}.warc.gz"
            self.done.append((name, self.temporary, self.records, self.size))
            self.out, self.count = None, self.count + 1


def _uri(folder: str) -> str:
    return folder if "://" in folder else folder.replace("file:", "file://") if folder.startswith(
        "file:") else f"file://{folder}"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Write a record per page below ``folder`` and return the manifest of its files.

    Of pages with equal payloads, the one with the least ``page_id`` is a response
    and the others revisit it. Null html is an empty payload, a null url is left
    out, and pages without an id are responses. The same pages give the same
    files. An empty table gives an empty manifest.
    """
    folder = _uri(folder)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("content"))
    keyed = rows.select("page_id", "content")
    first = (keyed.groupBy("content").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("content", "first"))
    repeats = stored(keyed.join(first, "content").where("page_id > first")
                     .select("page_id", "content", F.col("first").alias("refers_to")), "revisits")
    count = pages.count()
    every = max(1, count // BOUND_IDS)
    sampled = sorted(r[0] for r in pages.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0)
                     .select("page_id").where("page_id is not null").distinct().collect())
    shards = max(1, -(-count // shard_rows))
    bounds = sorted({sampled[len(sampled) * i // shards] for i in range(1, shards)}) if sampled else []

    @F.pandas_udf("int")
    def shard_of(ids):
        return ids.map(lambda i: bisect_right(bounds, i) if i == i else 0).astype("int32")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            columns = (batch.column(k) for k in ("shard", "page_id", "url", "html", "refers_to"))
            for number, page_id, url, html, refers_to in zip(*columns):
                if shard is None or shard.shard != number.as_py():
                    if shard:
                        yield from _manifest(shard)
                    shard = _Shard(folder, number.as_py(), file_bytes)
                shard.write(record(page_id.as_py(), url.as_py(), html.as_py().encode(),
                                   refers_to.as_py()))
        if shard:
            yield from _manifest(shard)

    # A repeated row with the id of the response stays a response, as its id isn't larger.
    written = stored(rows.join(repeats.distinct(), ["page_id", "content"], "left").drop("content")
                     .withColumn("shard", shard_of("page_id"))
                     .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "page_id", "url", "html")
                     .mapInArrow(run, MANIFEST), "manifest")

    def publish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column("file"), batch.column("temporary")):
                target = posixpath.join(root, name.as_py())
                # A repeated task finds the file under its final name already.
                if files.get_file_info(target).type == fs.FileType.NotFound:
                    files.move(posixpath.join(root, temporary.as_py()), target)
            yield batch

    return stored(written.mapInArrow(publish, MANIFEST), "manifest").drop("temporary")


def _manifest(shard: _Shard) -> Iterator[pa.RecordBatch]:
    shard.close()
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*shard.done)],
                                     names=["file", "temporary", "records", "bytes"])


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """One row per record of the manifest's files; a revisit has no payload of its own.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload. Stops
    with an error if a block doesn't match its digest.
    """
    folder = _uri(folder)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file"):
                rows, held = [], 0
                with files.open_input_stream(posixpath.join(root, name.as_py()), compression=None) as f:
                    for headers, block in records(gzip.open(f)):
                        rows.append(_parsed(headers, block))
                        held += len(block)
                        if held > 8 << 20:
                            yield _rows(rows)
                            rows, held = [], 0
                if rows:
                    yield _rows(rows)

    # One task for each file; the manifest has one short row for each.
    place = F.row_number().over(Window.orderBy("file")) - 1
    listed = manifest.select("file", place.alias("place"))
    return listed.repartitionById(max(1, manifest.count()), F.col("place")).mapInArrow(run, RECORD)


def _parsed(headers: dict[str, str], block: bytes) -> tuple:
    if "sha1:" + _digest(block) != headers["warc-block-digest"]:
        raise ValueError(f"damaged record {headers['warc-record-id']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    ids = [headers.get(k, "").removeprefix("<urn:page:").rstrip(">")
           for k in ("warc-record-id", "warc-refers-to")]
    own, other = (int(i) if i else None for i in ids)
    return (own, headers.get("warc-target-uri"), headers["warc-type"], other, size,
            headers["warc-payload-digest"].removeprefix("sha1:"),
            payload if headers["warc-type"] == "response" else None)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
    names = [c.split()[0] for c in RECORD.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared work folder and read every record back."""
    folder = new_work_dir(pages.sparkSession, "warc")
    return read_archives(pages.sparkSession, folder, write_archives(pages, folder))
