"""Web archives in WARC format with a two-level capture index.

``write_archives`` stores pages, ``read_archives`` reads every record back,
``write_index`` sorts the captures by URL into compressed blocks with a sparse
directory, and ``look_up`` finds the records of some URLs through it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.batches import map_texts
from tonetide.operators.joins import broadcast_if_small
from tonetide.shared import job_dir

#: Captures per index block.
BLOCK = 3000
#: Records per archive file; one task holds a whole file when it is read.
RECORDS_PER_FILE = 20_000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:capture:"
CAPTURE = (
    "url_key string, url string, id string, record_type string, refers_to string, payload_digest string, "
    "payload_bytes bigint, file string, offset bigint, length bigint"
)
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """The URL with its host reversed (``org,example)/path?query``), so that a
    domain's captures are neighbours.  Scheme, port and fragment don't count."""
    try:
        parts = urlsplit(url or "")
        host = parts.hostname or ""
    except ValueError:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + query


def _record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{page or ''}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write a WARC record per row of ``pages``, each its own gzip member.

    Of pages with equal payloads the one with the smallest id is stored in full,
    the others as revisits that name it.  A null page has an empty payload; a
    null URL is left out.  A page without an id is always
    stored in full.

    Spark writes the files itself, so any store that it can write to will do
    and a lost task is simply repeated.  Its text writer ends every row with a
    separator; a gzip member ends with a zero byte unless it holds 16 MiB or
    more, so that byte is left to the writer, and an empty member follows where
    a record doesn't end in one.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    digest = F.concat(F.sha1(html), F.octet_length(html))
    repeated = (
        pages.select(id_col, digest.alias("digest"))
        .groupBy("digest")
        .agg(F.min(id_col).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("repeated"), "first")
    )
    refers_to = F.when(F.col("first") != F.col(id_col), F.col("first").cast("string"))
    rows = pages.join(broadcast_if_small(repeated), digest == F.col("repeated"), "left").select(
        F.col(id_col).cast("string"), url_col, refers_to, html
    )

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        out = []
        for page, url, first, text in zip(*(c.to_pylist() for c in batch.columns)):
            member = gzip.compress(_record(page, url, text.encode(), first, date), 6, mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            out.append(member[:-1])
        return {"record": out}

    (
        map_texts(rows, run, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .text(path)
    )


def _members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of each gzip member that holds something."""
    view, at = memoryview(data), 0
    while at < len(data):
        member, fed, parts = zlib.decompressobj(31), at, []
        while not member.eof and fed < len(data):
            parts.append(member.decompress(view[fed : fed + 65536]))
            fed = min(fed + 65536, len(data))
        end = fed - len(member.unused_data)
        if content := b"".join(parts):
            yield at, end - at, content
        at = end


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a WARC record, with the payload length as
    ``payload_bytes``, and its payload (empty for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    headers["payload_bytes"] = re.search(rb"Content-Length: (\d+)", http)[1].decode()
    return headers, payload


def _id(header: str | None) -> str | None:
    return (header and header[len(_ID) + 1 : -1]) or None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with the columns of
    ``CAPTURE``.  A response whose payload doesn't match its digest or length
    is an error."""
    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1), "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for offset, length, record in _members(data):
                    h, payload = parse_record(record)
                    digest, size, url = h["WARC-Payload-Digest"][5:], int(h["payload_bytes"]), h.get("WARC-Target-URI")
                    if h["WARC-Type"] == "response" and (payload_digest(payload), len(payload)) != (digest, size):
                        raise ValueError(f"{file}, offset {offset}: the payload is damaged")
                    own, first = _id(h["WARC-Record-ID"]), _id(h.get("WARC-Refers-To"))
                    rows.append((url_key(url), url, own, h["WARC-Type"], first, digest, size, file, offset, length))
                yield _batch(rows)

    return files.mapInArrow(run, CAPTURE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64()}
    fields = [pa.field(n, kinds[k]) for n, k in (c.split() for c in CAPTURE.split(", "))]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(fields)], schema=pa.schema(fields)
    )


def write_index(captures: DataFrame, path: str, block: int = BLOCK) -> None:
    """Sort ``captures`` by URL key into compressed blocks (``path``/blocks) and
    keep each block's first and last key in ``path``/directory.  Captures of one
    URL may span blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = []

        def packed(rows: list[list]) -> pa.RecordBatch:
            lines = zlib.compress("\n".join(json.dumps(r, ensure_ascii=False) for r in rows).encode())
            return pa.RecordBatch.from_pydict({"first_key": [rows[0][0]], "last_key": [rows[-1][0]], "captures": [lines]})

        for batch in batches:
            held += map(list, zip(*(c.to_pylist() for c in batch.columns)))
            while len(held) >= block:
                yield packed(held[:block])
                held = held[block:]
        if held:
            yield packed(held)

    captures = captures.checkpoint()
    order = ["url_key", "file", "offset"]
    blocks = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks.mapInArrow(pack, "first_key string, last_key string, captures binary").withColumn(
        "block", F.monotonically_increasing_id()
    ).write.parquet(f"{path}/blocks")
    spark = captures.sparkSession
    spark.read.parquet(f"{path}/blocks").drop("captures").sort("first_key").write.parquet(f"{path}/directory")


def _unpack(blocks: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                rows = [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]
                if keys is not None:
                    found = []
                    for key in keys:
                        at = bisect_left(rows, key, key=lambda r: r[0])
                        while at < len(rows) and rows[at][0] == key:
                            found.append(rows[at])
                            at += 1
                    rows = found
                yield _batch(rows)

    return blocks.select("captures").mapInArrow(run, CAPTURE)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index."""
    return _unpack(spark.read.parquet(f"{path}/blocks"))


def _can_seek(path: str) -> bool:
    """Whether tasks can open files in ``path`` themselves."""
    try:
        FileSystem.from_uri(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _read_ranges(found: DataFrame, archives: str) -> DataFrame:
    """``found`` with the payloads, of which only the records' bytes are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(archives)
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                payload = None
                if row["record_type"] == "response":
                    with store.open_input_file(f"{folder}/{row['file']}") as file:
                        file.seek(row["offset"])
                        payload = parse_record(gzip.decompress(file.read(row["length"])))[1]
                columns = [*batch.slice(i, 1).columns, pa.array([payload], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "payload"])

    return found.mapInArrow(run, f"{CAPTURE}, payload binary")


def look_up(spark: SparkSession, archives: str, index: str, urls: Sequence[str]) -> DataFrame:
    """The captures of a few ``urls`` with their ``payload`` (null for revisits).

    The directory names the blocks that may hold a key, a binary search finds it
    there, and only the byte ranges of its records are read.  In a store that only
    Spark can open, the archive files that hold them are read whole."""
    keys = sorted({url_key(u) for u in urls})
    if not keys:
        return read_index(spark, index).limit(0).withColumn("payload", F.lit(None).cast("binary"))
    may_hold = reduce(lambda a, b: a | b, [(F.col("first_key") <= k) & (F.col("last_key") >= k) for k in keys])
    blocks = spark.read.parquet(f"{index}/directory").where(may_hold).select("block")
    found = _unpack(spark.read.parquet(f"{index}/blocks").join(blocks, "block", "left_semi"), keys).checkpoint()
    if _can_seek(archives):
        return _read_ranges(found, archives)
    names = [r["file"] for r in found.select("file").distinct().collect()]
    if not names:
        return found.withColumn("payload", F.lit(None).cast("binary"))
    files = spark.read.format("binaryFile").load([f"{archives}/{n}" for n in names])
    record = F.substring("content", (F.col("offset") + 1).cast("int"), F.col("length").cast("int"))

    @F.udf(returnType="binary", useArrow=False)
    def payload(data: bytes) -> bytes:
        return parse_record(gzip.decompress(data))[1]

    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    with_record = found.join(files, "file").withColumn("record", record).drop("content")
    return with_record.withColumn("payload", F.when(F.col("record_type") == "response", payload("record"))).drop("record")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives and report every capture."""
    path = job_dir(spark, "web_archive")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archives(pages, f"{path}/records")
    write_index(read_archives(spark, f"{path}/records"), f"{path}/index")
    kind = pages.schema["page_id"].dataType
    return read_index(spark, f"{path}/index").select(
        F.col("id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
