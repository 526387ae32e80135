"""Web archives: writing pages as WARC records, a two-level index of captures, and reads by range."""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.store import checkpoint, prepare
from tarn.session import configure

ARCHIVE_BYTES = 256 << 20
BLOCK_LINES = 3_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "page_id long, file string, start long, length long, key string"
_ID = "urn:capture:"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def reversed_host_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top level down, then path and query; scheme and ``www.`` don't count."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return quote(url or "", safe="/:?=&%")
    place = f":{port}" if port and port not in (80, 443) else ""
    return quote(f"{','.join(reversed(host.split('.')))}{place}){parts.path or '/'}{'?' + parts.query if parts.query else ''}", safe=",)/:?=&%")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response, or a revisit of the capture ``original``, which carries the headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if original is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{_ID}{original}>"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record; size and digest of a response are taken from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    page = headers["WARC-Record-ID"][1 + len(_ID):-1]
    out = {"page_id": int(page) if page else None, "record_type": headers["WARC-Type"], "refers_to": None, "payload": payload}
    if out["record_type"] == "revisit":
        size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
        return out | {"payload": None, "payload_bytes": size, "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": int(headers["WARC-Refers-To"][1 + len(_ID):-1])}
    return out | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload)}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a compressed record for each page below ``folder``; returns where each lies (CAPTURE).

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest page_id is a
    response and the others are revisits.  Each attempt of a task writes files of its own names, and only
    those of the attempt that succeeded are returned, so a lost executor does no harm.

    A null html is an empty payload.  A row without a page_id can be a revisit but is never referred to; rows
    that repeat the largest page_id are all responses.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = prepare(pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))).withColumn("same", F.sha1("payload"))
    last = checkpoint(rows.groupBy("same").agg(F.max("page_id").alias("last")))
    revisits = (F.octet_length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("last"))
    rows = rows.join(last, "same").select("page_id", "url", "payload", F.when(revisits, F.col("last")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        out = name = None
        for batch in batches:
            found = []
            for page, address, body, original in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                start = out.tell()
                out.write(gzip.compress(record(page, address, body, original, date), 6, mtime=0))
                found.append({"page_id": page, "file": name, "start": start, "length": out.tell() - start, "key": reversed_host_key(address)})
                if out.tell() >= ARCHIVE_BYTES:
                    out = out.close()
            if found:
                yield pa.RecordBatch.from_pylist(found, pa.schema([("page_id", pa.int64()), ("file", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("key", pa.string())]))
        if out is not None:
            out.close()

    files, path = open_folder(folder)
    files.create_dir(path)
    return checkpoint(rows.mapInArrow(write, CAPTURE))


def write_index(captures: DataFrame, folder: str) -> None:
    """Index below ``folder``: ``blocks`` of sorted, compressed lines, each with its first and last key.

    The keys alone are the sparse directory: a column store reads them without the blocks.  Captures are
    sorted by (key, page_id), so a URL with very many captures fills many blocks.
    """
    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[tuple] = []

        def done() -> pa.RecordBatch:
            text = "\n".join("\t".join(map(str, x)) for x in lines)
            return pa.RecordBatch.from_pydict({"block": [uuid.uuid4().hex], "first": [lines[0][0]], "last": [lines[-1][0]], "lines": [gzip.compress(text.encode(), 6, mtime=0)]})

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("key", "file", "start", "length"))):
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    yield done()
                    lines.clear()
        if lines:
            yield done()

    order = [F.col("key"), F.col("page_id"), F.col("file"), F.col("start")]
    ordered = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(block, "block string, first string, last string, lines binary").write.parquet(folder)


def _lines(block: bytes) -> list[list[str]]:
    return [x.split("\t") for x in gzip.decompress(block).decode().split("\n")]


RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_records(blocks: DataFrame, folder: str, keys: list[str] | None = None, payload: bool = False) -> DataFrame:
    """The records that the lines of ``blocks`` point to, each read by its range; with ``keys``, only theirs.

    Lines are sorted, so the ones of a key are found by binary search.
    """
    wanted = None if keys is None else sorted(set(keys))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for packed in batch["lines"].to_pylist():
                lines = _lines(packed)
                if wanted is not None:
                    cuts = [(bisect.bisect_left(lines, [k]), bisect.bisect_left(lines, [k + "\0"])) for k in wanted]
                    lines = [x for a, b in cuts for x in lines[a:b]]
                places = sorted((name, int(start), int(length)) for _, name, start, length in lines)
                found, opened, file = [], None, None
                for name, start, length in places:
                    if name != opened:
                        file, opened = files.open_input_file(f"{path}/{name}"), name
                    found.append(parse_record(gzip.decompress(file.read_at(length, start))))
                columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()} | ({"payload": pa.binary()} if payload else {})
                for first in range(0, len(found), 500):
                    yield pa.RecordBatch.from_pylist([{c: x[c] for c in columns} for x in found[first:first + 500]], pa.schema(columns))

    return blocks.select("lines").mapInArrow(read, RECORD + (", payload binary" if payload else ""))


def look_up(spark: SparkSession, index: str, archives: str, urls: list[str]) -> DataFrame:
    """All captures of some URLs, with payloads; a revisit has none of its own.

    The directory tells which blocks may hold a URL; only those are read.
    """
    configure(spark)
    keys = sorted({reversed_host_key(u) for u in urls})
    blocks = spark.read.parquet(index)
    within = F.lit(False)
    for k in keys:
        within |= (F.col("first") <= k) & (F.col("last") >= k)
    names = [r[0] for r in blocks.where(within).select("block").collect()]
    return read_records(blocks.where(F.col("block").isin(names)), archives, keys, payload=True)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` below ``folder``, index the archives, and read every record back through the index."""
    captures = write_archives(pages, f"{folder}/archives", least_bytes)
    write_index(captures, f"{folder}/index")
    return read_records(pages.sparkSession.read.parquet(f"{folder}/index"), f"{folder}/archives")
