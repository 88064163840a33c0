"""A PySpark data source named ``warc`` that writes and reads web archives.

Every record is a gzip member of its own, as archives are usually stored.  Members
also state their length in a gzip extra field, which other readers ignore: this
reader inflates a record's headers first, and goes on to the next record when a
pushed-down filter rejects it or its payload is not wanted.  Members without that
field, and archives that are not compressed, can be read as well.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage

COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 16


def _files(path: str) -> tuple:
    """The file system of ``path`` and the path in it."""
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def gzip_member(record: bytes) -> bytes:
    """``record`` as a gzip member that states its own length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    extra = b"SL" + struct.pack("<HQ", 8, 24 + len(body) + 8)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(row: Row) -> bytes:
    """A WARC record; ``payload`` is left out of a revisit, whose HTTP headers still state its length."""
    payload = bytes(row.payload or b"")
    revisit = row.record_type == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % row.payload_bytes
    block = http if revisit else http + payload
    headers = {name: getattr(row, column) for column, name in COLUMNS.items()}
    headers["WARC-Payload-Digest"] = row.payload_digest and f"sha1:{row.payload_digest}"
    headers |= {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Profile": PROFILE if revisit else None}
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = [f"{k}: {' '.join(str(v).split())}\r\n" for k, v in headers.items() if v is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


class Inflated:
    """Bytes of one record, read from ``source`` only as far as asked for."""

    def __init__(self, source) -> None:
        self.source, self.start, self.buffer, self.length = source, source.tell(), b"", None
        head = source.read(12)
        self.packed = head[:2] == b"\x1f\x8b"
        if self.packed and len(head) == 12 and head[3] == 4:
            extra = source.read(struct.unpack("<H", head[10:])[0])
            if extra[:2] == b"SL":
                self.length = struct.unpack("<Q", extra[4:12])[0]
        source.seek(self.start)
        self.unpack = zlib.decompressobj(31) if self.packed else None
        self.empty = not head

    def more(self) -> bool:
        if self.packed and self.unpack.eof:
            return False
        chunk = self.source.read(CHUNK)
        self.buffer += self.unpack.decompress(chunk) if self.packed else chunk
        return bool(chunk)

    def until(self, mark: bytes) -> bytes:
        while mark not in self.buffer and self.more():
            pass
        found, _, self.buffer = self.buffer.partition(mark)
        return found

    def take(self, n: int) -> bytes:
        while len(self.buffer) < n and self.more():
            pass
        found, self.buffer = self.buffer[:n], self.buffer[n:]
        return found

    def close(self, headers: int, content: int) -> None:
        """Go to the next record."""
        if self.length:
            self.source.seek(self.start + self.length)
        elif not self.packed:
            self.source.seek(self.start + headers + 4 + content + 4)
        else:
            while self.more():
                self.buffer = b""
            self.source.seek(self.source.tell() - len(self.unpack.unused_data))


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.path, self.payloads = options["path"], options.get("payloads", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            column = test.attribute[0] if isinstance(test, (EqualTo, In)) else None
            if column in COLUMNS and column not in self.wanted:
                self.wanted[column] = set(test.value if isinstance(test, In) else [test.value])
            else:
                yield test

    def partitions(self) -> list[ArchiveFile]:
        from pyarrow.fs import FileSelector

        files, path = _files(self.path)
        return [ArchiveFile(x.path) for x in files.get_file_info(FileSelector(path)) if x.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if partition is None:  # an empty folder
            return
        with _files(self.path)[0].open_input_file(partition.path) as source:
            while not (record := Inflated(source)).empty:
                head = record.until(b"\r\n\r\n")
                headers = _headers(head)
                values = {column: headers.get(name.lower()) for column, name in COLUMNS.items()}
                values["payload_digest"] = (values["payload_digest"] or "").removeprefix("sha1:") or None
                content = int(headers.get("content-length") or 0)
                if all(values[column] in wanted for column, wanted in self.wanted.items()):
                    http = record.until(b"\r\n\r\n") if "application/http" in headers.get("content-type", "") else None
                    skipped = len(http) + 4 if http is not None else 0
                    size = _headers(http).get("content-length") if http is not None else None
                    whole = self.payloads and values["record_type"] != "revisit"
                    payload = record.take(content - skipped) if whole else None
                    yield *values.values(), int(size) if size else content - skipped, payload
                record.close(len(head), content)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceWriter):
    """Each task writes a file under a hidden name; the commit gives it its own."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]

    def write(self, rows: Iterator[Row]) -> Written:
        files, path = _files(self.path)
        files.create_dir(path, recursive=True)
        name = f"{path}/.part-{uuid.uuid4().hex}.tmp"
        with files.open_output_stream(name, compression=None) as out:
            for row in rows:
                out.write(gzip_member(record_bytes(row)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        files, _ = _files(self.path)
        for message in filter(None, messages):
            folder, _, name = message.path.rpartition("/")
            files.move(message.path, f"{folder}/{name[1:-4]}.warc.gz")

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = _files(self.path)
        for message in filter(None, messages):
            files.delete_file(message.path)


class WarcDataSource(DataSource):
    """Options: ``path`` (a folder), ``payloads`` (``false`` leaves payloads undecoded and null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def digest_column(payload: str) -> F.Column:
    """Upper-case base32 of the SHA-1 of a binary column: 40 bits are 10 hex or 8 base32 digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str) -> None:
    """Archive ``pages(page_id, url, html)``: one record each, equal payloads stored once.

    Of equal payloads that of the largest page id is a ``response``, the others are a
    ``revisit`` of it.  A null html is an empty payload.  Repeated rows are records of
    their own; rows without an id are always responses.
    """
    pages.sparkSession.dataSource.register(WarcDataSource)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", F.col("url").alias("target_uri"), payload.alias("payload")).withColumn("payload_digest", digest_column("payload"))
    newest = digested.groupBy("payload_digest").agg(F.max("page_id").alias("newest"))
    revisit = F.coalesce(F.col("page_id") < F.col("newest"), F.lit(False))
    records = digested.join(newest, "payload_digest").select(
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(""))).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("newest"))).alias("refers_to"),
        "payload_digest",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder; filters on header columns are applied while reading."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
