"""Web pages as WARC records in ZIP packages, written and read through Spark.

A package is a ZIP file with two stored members: the archive, a run of gzipped WARC
records, and an index line for each record.  The reader finds members by the central
directory, also in its ZIP64 form, and reads each record by its byte range; nothing is
unpacked to disk.

Spark's own text writer puts each package into a file of its own, so packages reach
any storage that Spark can write, and a failed task leaves none behind.  The line
break it ends a file with is declared as the ZIP file's comment.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.tables import written
from stratus.llm.words import slices
from stratus.session import run_dir
from stratus.sources.tables import read_table

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/index.cdxj"
#: HTML bytes of one package, about.
PACKAGE_BYTES = 8 << 20
#: Payloads from this size on are kept once; later copies refer to it.
REVISIT_BYTES = 1000
_RECORD_SPACE = uuid.UUID("8f0a4c62-5a3b-4f0e-9d0b-6a5b7a1f2c3d")


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_SPACE, str(page_id))}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: a response, or a revisit that keeps only the HTTP header."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join((url or "").split())
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-ID: {'' if page_id is None else page_id}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[6:6] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to)}",
            f"X-Refers-To-Page-ID: {refers_to}",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_package(records: Iterator[tuple[str, bytes]]) -> bytes:
    """A ZIP package of (url, record) pairs, with a line break as its comment."""
    archive, index = io.BytesIO(), []
    for url, record in records:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed = packer.compress(record) + packer.flush()
        index.append(json.dumps({"url": url, "offset": archive.tell(), "length": len(packed)}))
        archive.write(packed)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(ARCHIVE, archive.getvalue())
        package.writestr(INDEX, "\n".join(index))
        package.comment = b"\n"
    return out.getvalue()


class Member(NamedTuple):
    """Where a stored member's bytes lie."""

    offset: int
    size: int


def members(read: Callable[[int, int], bytes], size: int) -> dict[str, Member]:
    """Stored members of a ZIP file of ``size`` bytes; ``read(offset, length)`` fetches a range."""
    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, at):
        signature, _, where = struct.unpack("<4sIQ", read(tail_at + end - 20, 16))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        count, length, at = struct.unpack("<QQQ", read(where + 32, 24))
    directory, found, place = read(at, length), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46 : place + 46 + name_size].decode()
        extra = directory[place + 46 + name_size : place + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            names = struct.unpack("<HH", read(header + 26, 4))
            found[name] = Member(header + 30 + sum(names), packed)
        place += 46 + name_size + extra_size + comment_size
    return found


def parse_record(record: bytes) -> dict:
    """The fields of a WARC record, with its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    fields |= {"payload": payload, "payload_bytes": size}
    return fields


def records(read: Callable[[int, int], bytes], size: int) -> Iterator[dict]:
    """Every record of a package, each read by the range that the index gives."""
    found = members(read, size)
    index, archive = found[INDEX], found[ARCHIVE]
    for line in read(*index).decode().splitlines():
        entry = json.loads(line)
        yield parse_record(zlib.decompress(read(archive.offset + entry["offset"], entry["length"]), 31))


def write_packages(pages: DataFrame, path: str) -> None:
    """Write ``pages`` (page_id, url, html; null html is empty) as packages under ``path``.

    Of pages with equal payloads of 1000 bytes or more, that with the largest page_id
    is kept whole; the others refer to it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = written(
        pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), F.sha1(payload).alias("digest"), F.length(payload).alias("size")).where(F.col("size") >= REVISIT_BYTES),
        "payload-digests",
    )
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    again = written(digests.join(kept, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    # A repeated page_id may bring another payload along, so the digest decides too.
    marked = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumn("digest", F.sha1(payload)).join(again, ["page_id", "digest"], "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html", PACKAGE_BYTES):
            rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True)
            package = make_package((url, make_record(i, url, (html or "").encode(), to)) for i, url, html, to in rows)
            yield pa.record_batch({"package": pa.array([package[:-1]], pa.binary())})

    packages = marked.select("page_id", "url", "html", "refers_to").mapInArrow(pack, "package binary")
    packages.select(F.col("package").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the packages under ``path``, a row each."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                whole = memoryview(content.as_buffer())
                rows = []
                for r in records(lambda at, n, whole=whole: bytes(whole[at : at + n]), len(whole)):
                    page, to = r["X-Page-ID"], r.get("X-Refers-To-Page-ID")
                    digest = base64.b32decode(r["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    if r["WARC-Type"] == "response" and hashlib.sha1(r["payload"]).hexdigest() != digest:
                        raise ValueError(f"payload of page {page} doesn't match its digest")
                    rows.append((int(page) if page else None, r["WARC-Target-URI"], r["payload_bytes"], digest, r["WARC-Type"], int(to) if to else None, r["payload"]))
                names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
                columns = list(zip(*rows, strict=True)) or [[]] * len(names)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    # One file at a time: a package is read whole, and is of bounded size.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(unpack, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list the records read back."""
    path = run_dir(spark, "web-archive")
    write_packages(read_table(spark, root, "pages"), path)
    return read_packages(spark, path).drop("url", "payload")
