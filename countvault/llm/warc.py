"""Web archives (WARC 1.1) as a Spark data source, read and written in parallel."""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

RECORD_TYPE = ("record_id string, record_type string, target_uri string, date string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary")
# Columns read from a record's header alone.
HEADER_COLUMNS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
                  "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_COLUMNS = ["record_id", "record_type", "target_uri", "date", "refers_to", "payload_digest", "payload_bytes", "payload"]
_ARROW = pa.schema([(c, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(c, pa.string())) for c in _COLUMNS])
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _line(value: object) -> str:
    return "".join(c if c >= " " else "%%%02X" % ord(c) for c in str(value))


def record_bytes(row: dict) -> bytes:
    """A record as text: WARC header, HTTP header and, unless it is a revisit, the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    lines = ["WARC/1.1"]
    for column, name in HEADER_COLUMNS.items():
        if row[column] is not None:
            value = _line(row[column])
            lines.append(f"{name}: <{value}>" if column in ("record_id", "refers_to") else f"{name}: {value}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode("utf-8", "replace") + http + payload + b"\r\n\r\n"


def gzip_member(record: bytes, level: int = 1) -> bytes:
    """A gzip member that states its own compressed length, so that readers can pass over it."""
    deflate = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    length = 12 + 12 + len(body) + 8
    ends = zlib.crc32(record).to_bytes(4, "little") + (len(record) & 0xFFFFFFFF).to_bytes(4, "little")
    if length >> 32 or len(record) >> 32:
        return b"\x1f\x8b\x08\0\0\0\0\0\0\xff" + body + ends
    skip = b"sl" + (8).to_bytes(2, "little") + length.to_bytes(4, "little") + len(record).to_bytes(4, "little")
    return b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + len(skip).to_bytes(2, "little") + skip + body + ends


class _Source:
    """Decoded bytes of the record at the file's current place, as far as they are asked for."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start = file, file.tell()
        head = file.read(24)  # peek() gives less at the end of the buffer
        file.seek(self.start)
        self.zipped = head[:2] == b"\x1f\x8b"
        self.inflate, self.length, self.ready, self.taken = zlib.decompressobj(31), None, b"", 0
        if self.zipped and len(head) == 24 and head[3] & 4 and head[12:14] == b"sl":
            self.length = int.from_bytes(head[16:20], "little")

    def _more(self, size: int) -> bytes:
        if not self.zipped:
            return self.file.read(size)
        while not self.inflate.eof:
            data = self.inflate.unconsumed_tail or self.file.read(min(size, 1 << 16))
            out = self.inflate.decompress(data, size)
            if out or not data:
                return out
        return b""

    def read(self, size: int) -> bytes:
        parts = [self.ready[:size]]
        self.ready, missing = self.ready[size:], size - len(parts[0])
        while missing > 0 and (part := self._more(min(missing, 1 << 20))):
            parts.append(part)
            missing -= len(part)
        return b"".join(parts)

    def header(self) -> dict[str, str]:
        """Header fields by lower-case name; empty at the end of the file."""
        while b"\r\n\r\n" not in self.ready and (part := self._more(1024)):
            self.ready += part
        head, found, rest = self.ready.partition(b"\r\n\r\n")
        if not found:
            if self.ready.strip():
                raise ValueError(f"no WARC record at byte {self.start}")
            return {}
        self.ready = rest
        lines = head.decode("utf-8", "replace").lstrip("\r\n").split("\r\n")
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def leave(self, unread: int) -> None:
        """Moves the file to the next record; what is left of this one is not decoded if its length is known."""
        if not self.zipped:
            self.file.seek(self.file.tell() - len(self.ready) + unread + 4)
        elif self.length:
            self.file.seek(self.start + self.length)
        else:
            self.ready = b""
            while self._more(1 << 20):
                self.ready = b""
            self.file.seek(self.file.tell() - len(self.inflate.unused_data))


@dataclass
class WarcFiles(InputPartition):
    paths: list[str]


def _listed(root: str) -> list[tuple[str, int]]:
    """Archives under a path: those its writers committed or, in a folder from elsewhere, all."""
    fs, path = pa.fs.FileSystem.from_uri(root)
    if fs.get_file_info(path).type == pa.fs.FileType.File:
        return [(path, fs.get_file_info(path).size)]
    infos = [i for i in fs.get_file_info(pa.fs.FileSelector(path, recursive=True)) if i.type == pa.fs.FileType.File]
    archives = {i.path: i.size for i in infos if i.base_name.endswith((".warc", ".warc.gz"))}
    lists = [i.path for i in infos if i.base_name.startswith("_committed-")]
    if lists:
        committed = {f"{path.rstrip('/')}/{name}" for p in lists for name in json.loads(fs.open_input_stream(p).read())}
        archives = {p: size for p, size in archives.items() if p in committed}
    return sorted(archives.items())


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.root, self.target = options["path"], int(options.get("partitionbytes", 128 << 20))
        self.tests: list[tuple[str, Filter]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in HEADER_COLUMNS:
                self.tests.append((f.attribute[0], f))
            else:
                yield f

    def partitions(self) -> list[WarcFiles]:
        """Whole files, small ones together up to the target size."""
        planned, size = [], self.target
        for path, length in _listed(self.root):
            if size + length > self.target:
                planned.append(WarcFiles([]))
                size = 0
            planned[-1].paths.append(path)
            size += length
        return planned or [WarcFiles([])]

    def _wanted(self, row: dict) -> bool:
        for column, f in self.tests:
            value = row[column]
            if value is None or isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value \
                    or isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def _rows(self, file: io.BufferedReader) -> Iterator[dict]:
        while file.peek(1):
            source = _Source(file)
            header = source.header()
            if not header:
                return
            row = {c: header.get(name.lower()) for c, name in HEADER_COLUMNS.items()}
            for c in ("record_id", "refers_to"):
                row[c] = row[c] and row[c].strip("<>")
            length = int(header.get("content-length", 0))
            if not self._wanted(row):
                source.leave(length)
                continue
            block = source.read(length)
            source.leave(0)
            row["payload"], row["payload_bytes"] = block, len(block)
            if header.get("content-type", "").startswith("application/http"):
                http, _, payload = block.partition(b"\r\n\r\n")
                row["payload"], row["payload_bytes"] = payload, len(payload)
                if row["record_type"] == "revisit":
                    stated = [line.split(b":")[1] for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
                    row["payload"], row["payload_bytes"] = None, int(stated[0]) if stated else None
            yield row

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        fs, _ = pa.fs.FileSystem.from_uri(self.root)
        rows, size = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as f, io.BufferedReader(f, 1 << 20) as file:
                for row in self._rows(file):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 16 << 20 or len(rows) == 5000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes files of its own; only those listed at the end count, so a task can fail and run again."""

    def __init__(self, options: dict):
        self.root, self.most = options["path"], int(options.get("filebytes", 1 << 30))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        fs, path = pa.fs.FileSystem.from_uri(self.root)
        fs.create_dir(path, recursive=True)
        names, file, size = [], None, 0
        try:
            for batch in iterator:
                for i in range(batch.num_rows):
                    if file is None:
                        names.append(f"{uuid.uuid4().hex}.warc.gz")
                        file, size = fs.open_output_stream(f"{path}/{names[-1]}", compression=None), 0
                    member = gzip_member(record_bytes(batch.slice(i, 1).to_pylist()[0]))
                    file.write(member)
                    size += len(member)
                    if size >= self.most:
                        file.close()
                        file = None
        finally:
            if file is not None:
                file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        fs, path = pa.fs.FileSystem.from_uri(self.root)
        fs.create_dir(path, recursive=True)
        with fs.open_output_stream(f"{path}/_committed-{uuid.uuid4().hex}.json") as f:
            f.write(json.dumps([name for m in messages if m for name in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        fs, path = pa.fs.FileSystem.from_uri(self.root)
        for name in (name for m in messages if m for name in m.names):
            fs.delete_file(f"{path}/{name}")


class WarcDataSource(DataSource):
    """`spark.read.format("warc").load(path)` and `df.write.format("warc").mode("append").save(path)`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_TYPE

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write with mode append")
        return WarcWriter(self.options)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under a path that the cluster shares.

    Conditions on the columns of `HEADER_COLUMNS` are checked on each record's
    header, and payloads of other records are passed over without decoding.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").load(path)


def archive_pages(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", page: str = "html",
                  date: str = "2026-01-01T00:00:00Z", least: int = 100) -> None:
    """Adds one record per page to the archives under `path`.

    The payload is the page in UTF-8, null counting as empty. Of pages with equal
    payloads of at least `least` bytes, that with the smallest key is stored as a
    response; the others become revisits, which refer to it and hold no payload.
    Record IDs are `urn:page:` and the key.
    """
    payload = F.coalesce(F.col(page), F.lit("")).cast("binary")
    digests = pages.select(F.col(id).alias("id"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= least)
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("id <> first").select(F.col("id").alias("revisit"), F.col("digest").alias("same"), "first").distinct()
    name = lambda c: F.concat(F.lit("urn:page:"), c.cast("string"))
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("target_uri"), payload.alias("payload"))
    rows = rows.join(revisits, (F.col("id") == F.col("revisit")) & (F.sha2("payload", 256) == F.col("same")), "left")
    again = F.col("revisit").isNotNull()
    records = rows.select(
        F.coalesce(name(F.col("id")), F.lit("urn:page:")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(date).alias("date"), name(F.col("first")).alias("refers_to"), F.concat(F.lit("sha256:"), F.sha2("payload", 256)).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.when(~again, F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)
