"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Reading plans a partition for each archive file.  Record headers are parsed
first; records that a pushed-down filter on a header column rules out, and
payloads that the schema doesn't ask for, are skipped without unpacking.
For that the writer notes the length of each compressed record in the ``sl``
(skip length) field of its gzip header.  Archives without it, and archives
that aren't compressed, are read too.
"""

from __future__ import annotations

import datetime as dt
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from clientele.llm.common import ship, stored, table
from clientele.session import new_work_dir

#: Columns and the header each comes from; the payload's length stands in the HTTP header of its block.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ("record_id string, record_type string, uri string, refers_to string, payload_digest string,"
          " payload_bytes long, payload binary")
#: Archive files are closed once they are this large, which bounds the work of a task that reads one.
FILE_BYTES = 128 << 20
_HEAD = struct.Struct("<4sIBBHHHII")  # gzip header with one extra field: tag, its size, packed and full length
_BLOCK = 1 << 16


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:]) if _}


@dataclass
class Record:
    """A record whose headers are read and whose payload is unpacked on demand."""

    headers: dict[str, str]
    http: dict[str, str]
    rest: Iterator[bytes]
    first: bytes
    http_size: int

    def payload(self) -> bytes:
        size = int(self.headers.get("content-length", 0))
        return b"".join([self.first, *self.rest])[:max(0, size - self.http_size)]


def _unpacked(file, start: int, used: list[int]) -> Iterator[bytes]:
    """Bytes of the gzip member at ``start``; leaves its length in ``used`` at the end."""
    unpack, at = zlib.decompressobj(31), start
    while not unpack.eof:
        file.seek(at)
        packed = file.read(_BLOCK)
        if not packed:
            raise EOFError("an archive ends inside a record")
        at += len(packed)
        yield unpack.decompress(packed)
    used[0] = at - len(unpack.unused_data) - start


def _plain(file, start: int, size: int) -> Iterator[bytes]:
    at = start
    while at < size:
        file.seek(at)
        block = file.read(min(_BLOCK, size - at))
        at += len(block)
        yield block


def _until_blank(held: bytes, more: Iterator[bytes]) -> tuple[bytes, bytes]:
    while b"\r\n\r\n" not in held:
        block = next(more, None)
        if block is None:
            return held, b""
        held += block
    head, _, rest = held.partition(b"\r\n\r\n")
    return head, rest


def records(file, size: int) -> Iterator[Record]:
    """Records of an open archive; what is not unpacked by the time the next one is asked for is skipped."""
    at = 0
    while at < size:
        file.seek(at)
        head = file.read(_HEAD.size)
        packed, used = head[:2] == b"\x1f\x8b", [0]
        noted = packed and len(head) == _HEAD.size and head[3] & 4 and head[12:14] == b"sl"
        more = _unpacked(file, at, used) if packed else _plain(file, at, size)
        raw, rest = _until_blank(b"", more)
        headers, http, http_size = _headers(raw.lstrip(b"\r\n")), {}, 0
        if headers.get("content-type", "").startswith("application/http"):
            raw_http, rest = _until_blank(rest, more)
            http, http_size = _headers(raw_http), len(raw_http) + 4
        yield Record(headers, http, more, rest, http_size)
        if noted:
            at += _HEAD.unpack(head)[7]
        elif packed:
            for _ in more:
                pass
            at += used[0]
        else:
            at += len(raw) + 4 + int(headers.get("content-length", 0)) + 4


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType) -> None:
        self.path, self.schema, self.wanted = path, schema, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if column in HEADERS and column not in self.wanted:
                self.wanted[column] = {one.value} if isinstance(one, EqualTo) else set(one.value)
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        store, at = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(at, recursive=True, allow_not_found=True))
        scheme = self.path.partition("://")[0] + "://" if "://" in self.path else ""
        host = self.path[len(scheme):].partition("/")[0] if scheme not in ("", "file://") else ""
        host = "" if at.startswith(host + "/") else host
        return [ArchiveFile(f"{scheme}{host}{f.path}") for f in found if f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # a folder without archives
            return
        store, at = fs.FileSystem.from_uri(partition.path)
        with store.open_input_file(at) as file:
            for record in records(file, file.size()):
                row = {c: record.headers.get(h) for c, h in HEADERS.items()}
                row |= {c: row[c] and row[c].strip("<>") for c in ("record_id", "refers_to")}
                if any(row[c] not in values for c, values in self.wanted.items()):
                    continue
                if "payload_bytes" in self.schema.names:
                    size = record.http.get("content-length")
                    row["payload_bytes"] = int(size if size is not None else
                                               int(record.headers.get("content-length", 0)) - record.http_size)
                if "payload" in self.schema.names:
                    row["payload"] = record.payload()
                yield tuple(row[c] for c in self.schema.names)


@dataclass
class Written(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Files appear under their names only when closed; those of failed tasks are taken back."""

    def __init__(self, path: str) -> None:
        self.path = path

    @staticmethod
    def _record(row: dict, now: str) -> bytes:
        payload = row.get("payload") or b""
        size = row["payload_bytes"] if row.get("payload_bytes") is not None else len(payload)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        link = {c: f"<{row[c]}>" if row.get(c) else None for c in ("record_id", "refers_to")}
        revisits = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", link["record_id"]), ("WARC-Date", now),
                  ("WARC-Profile", revisits if row["record_type"] == "revisit" else None),
                  ("WARC-Target-URI", row.get("uri")), ("WARC-Payload-Digest", row.get("payload_digest")),
                  ("WARC-Refers-To", link["refers_to"]), ("Content-Type", "application/http; msgtype=response"),
                  ("Content-Length", len(http) + len(payload))]
        head = "".join(f"{k}: {' '.join(str(v).split())}\r\n" for k, v in fields if v is not None)
        full = b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n"
        pack = zlib.compressobj(4, zlib.DEFLATED, -15)
        body = pack.compress(full) + pack.flush()
        start = _HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, int.from_bytes(b"sl", "little"), 8,
                           _HEAD.size + len(body) + 8, len(full))
        return start + body + struct.pack("<II", zlib.crc32(full), len(full) & 0xFFFFFFFF)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        now, paths, out, size = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):  # row by row: a batch of payloads is large
                if out is None:
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(paths[-1] + ".part", compression=None), 0
                size += out.write(self._record(batch.slice(i, 1).to_pylist()[0], now))
                if size >= FILE_BYTES:
                    out = out.close()
        if out is not None:
            out.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.move(path + ".part", path)

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (p for m in messages if m for p in m.paths):
            store.delete_file(path + ".part")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; use mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to the session and lets it take filters."""
    ship(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_rows(pages: DataFrame, least: int = 1000) -> DataFrame:
    """Archive records of ``pages`` (``page_id``, ``url``, ``html``), repeated payloads kept once.

    Of equal payloads of at least ``least`` bytes, that of the largest id is
    the response and the others revisit it.  Null pages have an empty payload.
    """
    full = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    # only ids and digests are grouped; payloads move once, to meet their verdict
    small = stored(full.where(F.col("size") >= least).select("page_id", "digest", "size"), "payload-digests")
    last = small.groupBy("digest", "size").agg(F.max("page_id").alias("last"), F.count("*").alias("copies"))
    revisits = (small.join(last.where("copies > 1"), ["digest", "size"]).where("page_id < last")
                .select("page_id", "digest", "last").distinct())
    name = F.concat(F.lit("urn:page:"), F.col("page_id"))
    again = F.col("last").isNotNull()
    # hashing the small side spares a sort of all payloads
    return full.join(revisits.hint("shuffle_hash"), ["page_id", "digest"], "left").select(
        name.alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("uri"), F.when(again, F.concat(F.lit("urn:page:"), F.col("last"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.col("digest")).alias("payload_digest"), F.col("size").alias("payload_bytes"),
        F.when(~again, F.col("payload")).alias("payload"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages as archives and reads back what each record holds, without unpacking payloads."""
    register(spark)
    folder = new_work_dir(spark, "warc")
    archive_rows(table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    headers = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    read = spark.read.format("warc").schema(headers).load(folder)
    number = [F.regexp_extract(c, r"(-?\d+)$", 1).cast("long") for c in ("record_id", "refers_to")]
    return read.select(number[0].alias("page_id"), "payload_bytes",
                       F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
                       F.when(F.col("refers_to").isNotNull(), number[1]).alias("refers_to"))
