"""Web archives: writing pages as WARC records and reading them back in sequence.

Every record is a gzip member of its own. A page whose payload another page has as well
becomes a revisit record, which holds its HTTP header only and refers to the page that
keeps the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from bizlens.llm.storage import new_mounted_folder, stored

#: Compressed bytes after which a task begins another file.
FILE_BYTES = 1 << 30
#: Bytes that are read and decompressed at a time.
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives label it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
           date: str) -> bytes:
    """One compressed record. Control characters and spaces of the URL are percent-encoded."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    target = re.sub(r"[\x00-\x20\x7f-\x9f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url or "")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page),
              "WARC-Target-URI": target or _name(page)[1:-1], "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _name(refers_to)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block
                           + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               revisit_bytes: int = 0) -> list[str]:
    """Write one record for every row of ``pages``; returns the paths of the archives.

    Of the rows with equal payloads of at least ``revisit_bytes`` bytes, that with the largest id keeps
    the payload and the others revisit it. A null payload is an empty one, and a null URL is replaced by
    the record's name. Rows without an id are written, and revisit a row that has one. Rows
    that share id and payload are written alike. Other columns are not read.
    """
    spark = pages.sparkSession
    folder = new_mounted_folder(spark, "warc")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(f"`{id_col}`").cast("long").alias("page"), F.col(f"`{url_col}`").alias("url"),
                        F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("html"))
    shared = F.when(F.octet_length("html") >= revisit_bytes, F.sha1("html"))
    # Only payloads that occur again: without many of those, the pages themselves need not be shuffled.
    keepers = stored(rows.select("page", shared.alias("same")).where("same is not null").groupBy("same")
                     .agg(F.max("page").alias("keeper"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1 and keeper is not null").drop("n"), "repeated-payloads")
    planned = rows.withColumn("same", shared).join(keepers, "same", "left").select("page", "url", "html", "keeper")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, draft, paths = None, "", []

        def close() -> None:
            if out:
                out.close()
                paths.append(f"{folder}/{TaskContext.get().partitionId():06d}-{len(paths):04d}.warc.gz")
                os.replace(draft, paths[-1])

        for batch in batches:
            for page, url, html, keeper in zip(*batch.columns):
                if out is None or out.tell() >= FILE_BYTES:
                    close()
                    out = open(draft := f"{folder}/{uuid.uuid4().hex}", "wb")
                page, keeper = page.as_py(), keeper.as_py()
                out.write(record(page, url.as_py(), html.as_py().encode("utf-8", "surrogatepass"), keeper,
                                 keeper is not None and keeper != page, date))
        close()
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    return sorted(r.path for r in planned.mapInArrow(write, "path string").collect())


@dataclass
class Record:
    """Header fields of a record by lower-case name, its HTTP header fields and its payload.

    The digest is that of the payload; a revisit, which holds none, has the one that it states.
    """

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes
    payload_digest: str
    intact: bool


def _members(path: str) -> Iterator[bytes]:
    """Decompressed gzip members of a file, read and unpacked a piece at a time."""
    with open(path, "rb") as file:
        unpacker, parts, data = None, [], b""
        while data or (data := file.read(CHUNK)):
            unpacker = unpacker or zlib.decompressobj(wbits=31)
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = None, []
        if unpacker:
            raise ValueError(f"{path} ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def read_records(path: str) -> Iterator[Record]:
    """Records of one archive in order; a file that breaks off or is framed wrongly raises ``ValueError``.

    ``intact`` tells whether the block, and the payload where there is one, have the digests that the record states.
    """
    for member in _members(path):
        head, mark, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        length = int(fields.get("content-length", -1))
        if not (head.startswith(b"WARC/") and mark and rest[length:] == b"\r\n\r\n" and length >= 0):
            raise ValueError(f"{path}: a record's length differs from its Content-Length")
        block = rest[:length]
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        own = stated if fields["warc-type"] == "revisit" else digest(payload)
        yield Record(fields, _fields(http), payload, own, fields.get("warc-block-digest") == f"sha1:{digest(block)}" and own == stated)


def read_warc(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per record of the archives, each file read by one task.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload (which a revisit states
    without holding it), ``record_type`` (response or revisit), ``refers_to`` (the page that a revisit refers
    to), ``url`` and ``intact`` (the digests were verified).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (paths[i.as_py()] for batch in batches for i in batch.column(0)):
            rows = [(_page(r.fields.get("warc-record-id")),
                     int(r.http.get("content-length", 0)) if r.fields["warc-type"] == "revisit" else len(r.payload),
                     r.payload_digest, r.fields["warc-type"],
                     _page(r.fields.get("warc-refers-to")), r.fields.get("warc-target-uri"), r.intact)
                    for r in read_records(path)]
            yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_()]
    return spark.range(0, len(paths), 1, max(1, len(paths))).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url string, intact boolean")
