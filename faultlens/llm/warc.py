"""Web archives (WARC 1.1) as a Spark data source that reads and writes.

Register ``WarcDataSource`` once per session, then ``spark.read.format("warc").load(folder)`` gives
one row per record. Each file is a partition. Filters on ``record_type``, ``record_id`` and
``target_uri`` are decided on a record's headers; its payload is then neither inflated nor copied.
``option("payload", "false")`` skips all payloads. The writer compresses each record on its own and
notes the compressed length in the gzip header (the standard's "sl" field), so that skipping is a seek.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

from faultlens.llm.batches import read_table, share_package
from faultlens.session import fresh_dir

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes bigint, headers map<string,string>, payload binary")
FILE_BYTES = 128 << 20
HEADER_COLUMNS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri"}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or of a plain local path, and the path in it."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_fields(block: bytes) -> dict[str, str]:
    fields = {}
    for line in block.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields


def record_bytes(row) -> bytes:
    """One compressed record. A revisit keeps the HTTP headers, with the length of the payload it leaves out."""
    payload = bytes(row["payload"] or b"")
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    uri = "".join(c for c in row["target_uri"] or "" if c not in "\r\n")
    fields = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}",
              "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {uri}",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(body)}"]
    if revisit:
        fields += [f"WARC-Refers-To: {row['refers_to']}", f"WARC-Profile: {SAME_PAYLOAD}"]
    plain = "\r\n".join(fields).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    press = zlib.compressobj(1, zlib.DEFLATED, -15)
    packed = press.compress(plain) + press.flush()
    extra = b"sl" + struct.pack("<HII", 8, len(packed) + 32, len(plain) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + packed
            + struct.pack("<II", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


class _Plain:
    """Bytes of an uncompressed archive."""

    def __init__(self, stream):
        self.stream, self.held = stream, b""

    def more(self) -> bool:
        data = self.stream.read(1 << 16)
        self.held += data
        return bool(data)

    def skip(self, count: int) -> None:
        ahead = count - len(self.held)
        self.held = self.held[count:]
        if ahead > 0:
            self.stream.seek(ahead, 1)

    def next_record(self) -> None:
        pass


class _Packed(_Plain):
    """Bytes of an archive with one gzip member per record; inflates only what is asked for."""

    def __init__(self, stream):
        super().__init__(stream)
        self.packed, self.inflate, self.start, self.length = b"", None, stream.tell(), 0

    def more(self) -> bool:
        if self.inflate is None or self.inflate.eof:
            if self.inflate is not None:
                self.packed = self.inflate.unused_data
            self.start = self.stream.tell() - len(self.packed)
            self.packed += self.stream.read(1 << 12 if not self.packed else 0)
            if not self.packed:
                return False
            while len(self.packed) < 24 and (data := self.stream.read(64)):
                self.packed += data
            marked = self.packed[3:4] == b"\x04" and self.packed[12:14] == b"sl"
            self.length = struct.unpack("<I", self.packed[16:20])[0] if marked else 0
            self.inflate = zlib.decompressobj(31)
        data = self.packed or self.stream.read(1 << 16)
        if not data:
            return False
        self.held += self.inflate.decompress(data, 1 << 16)
        self.packed = self.inflate.unconsumed_tail
        return True

    def skip(self, count: int) -> None:
        while count > len(self.held):
            count -= len(self.held)
            self.held = b""
            if not self.more():
                return
        self.held = self.held[count:]

    def next_record(self) -> None:
        """Go to the next member, by its noted length if there is one."""
        if self.length and self.inflate is not None:
            self.stream.seek(self.start + self.length)
            self.packed, self.inflate, self.held = b"", None, b""


def records(stream, packed: bool, wanted=lambda fields: True, payloads: bool = True) -> Iterator[tuple[dict, dict, bytes]]:
    """(WARC headers, HTTP headers, payload) of each wanted record, headers first."""
    source = (_Packed if packed else _Plain)(stream)
    while True:
        while not source.held.lstrip(b"\r\n"):
            source.held = b""
            if not source.more():
                return
        source.held = source.held.lstrip(b"\r\n")
        while b"\r\n\r\n" not in source.held and source.more():
            pass
        block, _, source.held = source.held.partition(b"\r\n\r\n")
        fields = _header_fields(block)
        left = int(fields["content-length"])
        http: dict[str, str] = {}
        payload = b""
        if wanted(fields):
            if fields.get("content-type", "").startswith("application/http"):
                while b"\r\n\r\n" not in source.held[:left] and len(source.held) < left and source.more():
                    pass
                head, _, _ = source.held[:left].partition(b"\r\n\r\n")
                http = _header_fields(head)
                source.held = source.held[len(head) + 4:]
                left -= len(head) + 4
            if payloads:
                pieces, size = [source.held], len(source.held)
                source.held = b""
                while size < left and source.more():
                    pieces.append(source.held)
                    size += len(source.held)
                    source.held = b""
                whole = b"".join(pieces)
                payload, source.held, left = whole[:left], whole[left:], 0
            yield fields, http, payload
        if packed and source.length:
            source.next_record()
        else:
            source.skip(left)


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        wanted = options.get("payload", "true").lower()
        self.payloads, self.measured = wanted != "false", wanted == "measured"
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters):
        """Keep equality, set and prefix filters on header columns; hand the others back to Spark."""
        for test in filters:
            name = test.attribute[0] if getattr(test, "attribute", None) and len(test.attribute) == 1 else None
            if name in HEADER_COLUMNS and isinstance(test, (EqualTo, In, StringStartsWith)):
                kind = "starts" if isinstance(test, StringStartsWith) else "in"
                self.tests.append((kind, HEADER_COLUMNS[name], tuple(test.value) if isinstance(test, In) else (test.value,)))
            else:
                yield test

    def wanted(self, fields: dict[str, str]) -> bool:
        return all(name in fields and (fields[name].startswith(values) if kind == "starts" else fields[name] in values)
                   for kind, name, values in self.tests)

    def partitions(self):
        """One partition per archive file; the list of a finished write decides, if there is one."""
        files, folder = filesystem(self.path)
        found = [f.path for f in files.get_file_info(fs.FileSelector(folder, recursive=True)) if f.is_file]
        for listed in (f for f in found if f.endswith("/_files")):
            with files.open_input_stream(listed) as stream:
                names = set(stream.read().decode().split())
            base = listed.rpartition("/")[0]
            found = [f for f in found if f.rpartition("/")[0] != base or f.rpartition("/")[2] in names]
        return [ArchiveFile(f) for f in sorted(found) if f.endswith((".warc", ".warc.gz"))] or [ArchiveFile("")]

    def read(self, partition):
        if not partition.path:
            return
        with filesystem(self.path)[0].open_input_file(partition.path) as stream:
            for fields, http, payload in records(stream, partition.path.endswith(".gz"), self.wanted, self.payloads):
                size, digest = http.get("content-length", ""), fields.get("warc-payload-digest")
                size = int(size) if size.isdigit() else None
                if self.measured and fields.get("warc-type") != "revisit":
                    size, digest = len(payload), f"sha1:{payload_digest(payload)}"
                yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                       fields.get("warc-refers-to"), digest, size, fields,
                       payload if self.payloads and not self.measured else None)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Each task writes files of its own; only those of successful tasks are listed in ``_files``."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        files, folder = filesystem(self.path)
        files.create_dir(folder, recursive=True)
        names, stream, size = [], None, 0
        for row in iterator:
            if stream is None or size > FILE_BYTES:
                if stream is not None:
                    stream.close()
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                stream, size = files.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
            data = record_bytes(row)
            stream.write(data)
            size += len(data)
        if stream is not None:
            stream.close()
        return Written(names)

    def commit(self, messages):
        files, folder = filesystem(self.path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/_files") as stream:
            stream.write("\n".join(name for m in messages if m for name in m.names).encode())

    def abort(self, messages):
        files, folder = filesystem(self.path)
        for name in (name for m in messages if m for name in m.names):
            files.delete_file(f"{folder}/{name}")


class WarcDataSource(DataSource):
    """Folder of ``.warc`` and ``.warc.gz`` files, one row per record.

    Length and digest of a payload are those its headers state. The option ``payload`` is ``true`` by default; ``false``
    skips payloads, and ``measured`` decodes them for their length and digest but leaves them out of the rows. The
    payloads of revisits lie elsewhere, so their headers count in any case.
    """

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    share_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  text_col: str = "html") -> None:
    """Write one record per page under ``path``, which must be a new folder.

    Of pages with equal payloads the one with the smallest id is a response; the others become revisits
    that refer to it. A null text is an empty payload. Rows that repeat the smallest id are responses
    too, and rows with a null id refer to the smallest id there is, if any.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.coalesce(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.lit(False))
    rows.join(first, "digest", "left").select(
        F.coalesce(urn("id"), F.lit("<urn:page:>")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, urn("first")).alias("refers_to"), "payload",
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: what each record holds or refers to."""
    path = fresh_dir(spark, "archives")
    archive_pages(read_table(spark, tables_dir, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("bigint"))
    return spark.read.format("warc").option("payload", "measured").load(path).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        number("refers_to").alias("refers_to"))
