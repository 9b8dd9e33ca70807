"""Web archives (WARC) with a two-level index of captures.

Captures are sorted by their URL with the host reversed, so a site's pages
stand together, and written as gzipped records.  The index lists them in the
same order, in compressed blocks; a sparse directory holds each block's first
key.  To read a URL, the directory is searched by halving, then its block is
read and searched the same way, then the record's own bytes are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.llm.common import join_by_size, run_dir, table, written
from botsift.session import join_path

#: Captures in an index block.
BLOCK = 1_000
#: Blocks that one task reads, about.
TASK_BLOCKS = 4
#: Index blocks that tasks are told of at a time, about 100 MB.
DIRECTORY_ROWS = 500_000
#: Shortest payload that is stored once and only referred to after.
LEAST_SHARED = 0

_DIRECTORY = "part int, first_key string, archive string, index string, start long, size long, captures long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def capture_key(url: Column) -> Column:
    """A URL's sort key: ``http://www.example.com/a`` gives ``com,example,www)/a``.

    Scheme, user and letter case of the host don't count; blanks and control
    characters are left out.  Null gives an empty key, and text that is no URL
    stands for itself after ``)``.
    """
    clean = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "")
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?)?(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(clean, parts, 1)), r"\.")), ",")
    return F.when(clean == "", "").otherwise(F.concat(host, F.regexp_extract(clean, parts, 2), F.lit(")"), F.regexp_extract(clean, parts, 3)))


def sha1_text(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzipped WARC record; a page that refers to another is a revisit, without its payload."""
    digest = sha1_text(payload)
    revisit = refers_to is not None
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(c for c in url or "" if c > " " and c != "\x7f"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": page_id,
    }
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "X-Refers-To-Page-ID": refers_to}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 4, mtime=0)


def parsed(data: bytes) -> dict:
    """A record's page, kind and payload; length and digest are those of the full payload for revisits too."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers_to = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page-ID")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page and int(page), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http.rpartition(b" ")[2]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else sha1_text(payload),
        "payload": None if revisit else payload,
    }


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the archive's directory.

    Of pages with equal payloads, the one with the largest id is the response,
    and the others revisit it; rows that repeat that id are responses too.
    Null html is an empty payload.  Each task writes an archive and an index
    file of its own name, and only finished tasks stand in the directory, so a
    repeated task does no harm.  ``part`` is the task's place in the order of
    captures: a URL with many of them goes on in the files of several tasks.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.sha1("payload")
    shared = written(
        pages.where(F.octet_length("payload") >= LEAST_SHARED).groupBy(digest.alias("digest"))
        .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"), folder, "shared")
    target = join_path(folder, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(target)
        system.create_dir(path, recursive=True)
        name, part = uuid.uuid4().hex, TaskContext.get().partitionId()
        rows, lines, at, start = [], [], 0, 0
        archive_path, index_path = f"{path}/{name}.warc.gz", f"{path}/{name}.index.gz"
        with system.open_output_stream(archive_path, compression=None) as archive, system.open_output_stream(index_path, compression=None) as index:
            def close_block() -> None:
                nonlocal start
                block = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
                index.write(block)
                rows.append((part, lines[0].split("\t")[0], archive_path, index_path, start, len(block), len(lines)))
                start += len(block)
                lines.clear()

            for batch in batches:
                for key, page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    data = record(page_id, url, payload, refers_to)
                    archive.write(data)
                    lines.append(f"{key}\t{at}\t{len(data)}")
                    at += len(data)
                    if len(lines) == BLOCK:
                        close_block()
            if lines:
                close_block()
        names = ["part", "first_key", "archive", "index", "start", "size", "captures"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=pa.schema(
            [("part", pa.int32())] + [(n, pa.string()) for n in names[1:4]] + [(n, pa.int64()) for n in names[4:]]))

    captures = join_by_size(pages.withColumn("digest", digest), shared, "digest", "left").select(
        capture_key(F.col("url")).alias("key"), "page_id", "url", "payload", F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest")).alias("refers_to"))
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return written(ordered.mapInArrow(write, _DIRECTORY), folder, "directory")


def read_captures(directory: DataFrame, keys: DataFrame) -> DataFrame:
    """All records whose capture key is in the column ``key`` of ``keys``; unknown keys give none.

    The directory has one row for each ``BLOCK`` captures.  Up to
    ``DIRECTORY_ROWS`` of them are sent to all tasks at a time, and the keys
    are looked up once for each such part.  A key with many captures has many
    blocks, and each block is read by itself.
    """
    rows = map(tuple, directory.select("first_key", "index", "start", "size", "archive").orderBy("part", "start").toLocalIterator())
    parts = []
    while not parts or blocks:
        blocks = list(islice(rows, DIRECTORY_ROWS))
        parts.append(_read_part(blocks, keys))
    return reduce(DataFrame.union, parts[:-1] or parts)


def _read_part(blocks: list[tuple], keys: DataFrame) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(blocks)

    @F.arrow_udf("array<int>")
    def blocks_of(wanted: pa.Array) -> pa.Array:
        firsts = [b[0] for b in shared.value]
        return pa.array([list(range(max(0, bisect_left(firsts, k) - 1), bisect_right(firsts, k))) for k in wanted.to_pylist()], pa.list_(pa.int32()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        open_block, keys_there, lines, archive = None, [], [], None
        for batch in batches:
            found, size = [], 0
            for number, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != open_block:
                    open_block, (_, index, start, length, name) = number, shared.value[number]
                    system = FileSystem.from_uri(name)[0]
                    with system.open_input_file(index) as file:
                        lines = [line.split("\t") for line in gzip.decompress(file.read_at(length, start)).decode().split("\n")]
                    keys_there = [line[0] for line in lines]
                    if archive:
                        archive.close()
                    archive = system.open_input_file(name)
                for _, at, length in lines[bisect_left(keys_there, key):bisect_right(keys_there, key)]:
                    found.append(parsed(archive.read_at(int(length), int(at))))
                    size += found[-1]["payload_bytes"]
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(found, schema=schema)
                        found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=schema)
        if archive:
            archive.close()

    places = keys.select("key").distinct().select(F.explode(blocks_of("key")).alias("block"), "key")
    tasks = -(-len(blocks) // TASK_BLOCKS) or 1  # explicit: keys are small, but what they lead to is not
    return places.repartition(tasks, "block").sortWithinPartitions("block", "key").mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to an archive, look every URL up in its index, and return what the records say."""
    pages = table(spark, folder, "pages")
    directory = write_archive(pages, run_dir(spark, "archive"))
    found = read_captures(directory, pages.select(capture_key(F.col("url")).alias("key")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
