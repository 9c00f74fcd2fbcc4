"""WARC archives of web pages, read back as a table of payload chunks.

Each task writes one archive to shared storage and reports its path, so what a lost or repeated
attempt leaves behind is never read.  A record is read in chunks: a row for each chunk with the
record's id, the chunk's number, and size and digest of the payload so far.  No payload is ever
held whole by the reader, however long it is.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.arrow import for_python, slices
from reelflow.llm.common import broadcast_small, same, stored
from reelflow.session import run_dir

# Payloads from this size on are stored once; equal ones refer to the first.
MIN_SHARED_BYTES = 100
CHUNK_BYTES = 1 << 20
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
CHUNKS = ("key {}, record_type string, refers_to {}, chunk bigint, data binary, bytes_so_far bigint, digest_so_far string, last boolean")


def address(path: str) -> str:
    """A path as Spark takes it, in the form that pyarrow takes: local folders plain, others as an encoded address."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return path
    if scheme in ("file", "dbfs"):
        return ("/dbfs/" if scheme == "dbfs" else "/") + rest.lstrip("/")
    return ("s3" if scheme in ("s3a", "s3n") else scheme) + ":" + quote(rest, safe="/:@")


def first_holders(pages: DataFrame, key: str, body: str, least: int = MIN_SHARED_BYTES) -> DataFrame:
    """(copy, digest, refers_to) for each page whose payload a page with a smaller key has as well."""
    payload = F.encode(F.coalesce(F.col(body), F.lit("")), "utf-8")
    digests = pages.select(F.col(key).alias("copy"), payload.alias("p")).where(F.octet_length("p") >= least).select("copy", F.sha2("p", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("copy").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return digests.join(broadcast_small(stored(firsts)), "digest").where("copy is null or copy > refers_to").distinct()


def record(key: object, url: str | None, payload: bytes, refers_to: object) -> tuple[bytes, bytes]:
    """Head and payload of a response, or of a revisit, which has none."""
    http = HTTP.format(len(payload)).encode()
    digest = hashlib.sha256(payload).hexdigest()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{key}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": "".join((url or "").split()), "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to is not None:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        payload = b""
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v).encode() + b"\r\n" + http, payload


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """Write `pages` as archives below `folder`; returns their paths, one row for each.

    Null pages have an empty payload.  Of equal payloads the smallest key is the response.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(address(folder))
        store.create_dir(top, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for part in slices(batches, "body"):
            out = out or store.open_output_stream(f"{top}/{name}", compression=None)
            for row in part.to_pylist():
                head, payload = record(row["key"], row["url"], (row["body"] or "").encode(), row["refers_to"])
                pack = zlib.compressobj(1, wbits=31)  # a gzip member for each record
                for piece in (head, payload, b"\r\n\r\n"):
                    out.write(pack.compress(piece))
                out.write(pack.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    copies = broadcast_small(stored(first_holders(pages, key, body)))
    digest = F.sha2(F.encode(F.coalesce(F.col("body"), F.lit("")), "utf-8"), 256)
    rows = (for_python(pages).select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(body).alias("body")).withColumn("own", digest)
            .join(copies, same(F.col("key"), F.col("copy")) & (F.col("own") == F.col("digest")), "left"))
    return stored(rows.select("key", "url", "body", "refers_to").mapInArrow(run, "path string"))


def inflated(path: str) -> Iterator[bytes]:
    """The content of a gzip file of many members, in pieces."""
    store, inner = fs.FileSystem.from_uri(address(path))
    with store.open_input_stream(inner, compression=None) as file:
        unpack = zlib.decompressobj(wbits=31)
        while data := file.read(CHUNK_BYTES):
            while data:
                yield unpack.decompress(data, CHUNK_BYTES)
                while unpack.unconsumed_tail:
                    yield unpack.decompress(unpack.unconsumed_tail, CHUNK_BYTES)
                data = unpack.unused_data
                if unpack.eof:
                    unpack = zlib.decompressobj(wbits=31)


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Header fields and content of each record; the content must be read before the next record."""
    held = b""

    def head() -> dict[str, str]:
        nonlocal held
        while b"\r\n\r\n" not in held:
            if (piece := next(pieces, None)) is None:
                return {}
            held += piece
        lines, held = held.split(b"\r\n\r\n", 1)
        return dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])

    def take(n: int) -> Iterator[bytes]:
        nonlocal held
        while n > 0:
            held = held or next(pieces)
            part, held = held[:n], held[n:]
            n -= len(part)
            yield part

    while fields := head():
        http = head()
        yield fields | {"Payload-Length": http["Content-Length"]}, take(int(http["Content-Length"]) if fields["WARC-Type"] == "response" else 0)
        b"".join(take(4))  # the blank lines after a record


def read(paths: DataFrame, key_type: str = "bigint", with_data: bool = True) -> DataFrame:
    """The archives' payloads as rows of at most CHUNK_BYTES, numbered from 0; the last is marked.

    A revisit, like an empty payload, is one row without data; its size and digest are those of the payload
    it stands for.
    """
    number = int if key_type in ("bigint", "int") else str

    def key_of(urn: str | None) -> object:
        value = (urn or "<urn:page:None>")[10:-1]
        return None if value == "None" else number(value)

    def chunks(path: str) -> Iterator[tuple]:
        for fields, content in records(inflated(path)):
            who = key_of(fields["WARC-Record-ID"]), fields["WARC-Type"], key_of(fields.get("WARC-Refers-To"))
            total, size, digest, n = int(fields["Payload-Length"]), 0, hashlib.sha256(), 0
            for data in content:
                digest.update(data)
                size += len(data)
                yield *who, n, data if with_data else None, size, digest.hexdigest(), size == total
                n += 1
            if not n:
                yield *who, 0, None, total, fields["WARC-Payload-Digest"].removeprefix("sha256:"), True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = {int: pa.int64(), str: pa.string()}[number]
        schema = pa.schema([("key", kind), ("record_type", pa.string()), ("refers_to", kind), ("chunk", pa.int64()), ("data", pa.binary()),
                            ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("last", pa.bool_())])
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = chunks(path)
                while some := list(islice(rows, 1000 if not with_data else 4)):
                    columns = zip(zip(*some, strict=True), schema, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in columns], schema=schema)

    return paths.mapInArrow(run, CHUNKS.format(*["bigint" if number is int else "string"] * 2))


def archive(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html", with_data: bool = True) -> DataFrame:
    """Write `pages` to new archives in the shared folder and read them back."""
    folder = run_dir(pages.sparkSession, "warc")
    return read(write(pages, folder, key, url, body), pages.schema[key].dataType.simpleString(), with_data)
