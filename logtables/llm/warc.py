"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Each record is written as a gzip member of its own. Its gzip header names the member's length, so a
reader can pass over records without inflating them. Archives without that note, with many records in
a member or without compression are read all the same.
Call ``register(spark)`` once per session before using the source.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from logtables.session import stored

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, headers map<string,string>, payload binary"
)
#: Columns that stand in a header of their own.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length",
}
_DATE = "1970-01-01T00:00:00Z"
_BATCH_BYTES = 16 << 20
_SKIP = b"sl"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path in it. A plain path is a local or mounted one."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def pack_record(headers: dict[str, str], payload: bytes) -> bytes:
    """One record as a gzip member whose extra field holds its compressed and its full length."""
    lines = [*(f"{name}: {' '.join(value.split())}" for name, value in headers.items()), f"Content-Length: {len(payload)}"]
    content = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + payload + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(content) + packer.flush()
    field = struct.pack("<2sHII", _SKIP, 8, 24 + len(body) + 8, len(content) & 0xFFFFFFFF)
    header = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H", len(field)) + field
    return header + body + struct.pack("<II", zlib.crc32(content), len(content) & 0xFFFFFFFF)


class Archive:
    """Reads one archive record by record: headers first, the payload only on demand.

    A gzip member may hold one record or many. A plain archive is read like a single member.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self.fields: dict[str, str] = {}  # the current record's headers by their names in lower case
        self._held = b""  # read from the file, and not inflated yet
        self._inflate: zlib._Decompress | None = None  # none for a plain archive
        self._ended = True  # whether the current member has been inflated to its end
        self._content = b""  # inflated, and not returned yet
        self._left = 0  # bytes of the current payload that are still to come
        self._size = self._full = 0  # the member's noted lengths, compressed and full; no size if it holds more records
        self._used = 0  # compressed bytes of the member that have been inflated

    def next_headers(self) -> dict[str, str] | None:
        """The headers of the next record, or None at the end."""
        self._pass_over()
        while not self._more_records():
            if not self._next_member():
                return None
        while b"\r\n\r\n" not in self._content and self._grow(1 << 12):
            pass
        if not self._content.startswith(b"WARC/"):
            raise ValueError("no record begins where the one before it ends")
        head, _, self._content = self._content.partition(b"\r\n\r\n")
        pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
        headers = {name.strip(): value.strip() for name, value in pairs}
        self.fields = {name.lower(): value for name, value in headers.items()}
        self._left = int(self.fields.get("content-length", 0))
        if len(head) + self._left + 8 & 0xFFFFFFFF != self._full:
            self._size = 0
        return headers

    def payload(self) -> bytes:
        """The current record's payload."""
        return b"".join(self._rest())

    def _rest(self) -> Iterator[bytes]:
        """What is still to come of the current payload, part by part."""
        while self._left and (self._content or self._grow()):
            part, self._content = self._content[: self._left], self._content[self._left :]
            self._left -= len(part)
            yield part

    def _hold(self, size: int) -> bool:
        """Read on until ``size`` bytes are held; false if the file has fewer."""
        while len(self._held) < size:
            data = self._file.read(max(1 << 16, size - len(self._held)))
            if not data:
                return False
            self._held += data
        return True

    def _grow(self, limit: int = 1 << 20) -> bool:
        """Inflate up to ``limit`` more bytes of the current member; false at its end."""
        if self._ended or not self._hold(1):
            return False
        if self._inflate is None:
            self._content, self._held = self._content + self._held, b""
            return True
        before = len(self._held)
        self._content += self._inflate.decompress(self._held, limit)
        self._ended = self._inflate.eof
        self._held = self._inflate.unused_data if self._ended else self._inflate.unconsumed_tail
        self._used += before - len(self._held)
        return True

    def _pass_over(self) -> None:
        """Leave the current record: by the member's noted length, or else by its payload's length."""
        if self._size and not self._ended:
            self._hold(self._size - self._used)
            self._held, self._content, self._ended = self._held[self._size - self._used :], b"", True
        for _ in self._rest():
            pass

    def _more_records(self) -> bool:
        """Pass over the blank lines after a record; false if the member ends with them."""
        while not (self._content[:1].strip(b"\r\n")):
            self._content = self._content.lstrip(b"\r\n")
            if not self._content and not self._grow(1 << 12):
                return False
        return True

    def _next_member(self) -> bool:
        if not self._hold(20):
            return False
        zipped = self._held.startswith(b"\x1f\x8b")
        noted = zipped and self._held[3] & 4 and self._held[12:14] == _SKIP
        self._size, self._full = struct.unpack_from("<II", self._held, 16) if noted and self._hold(24) else (0, 0)
        self._inflate, self._ended, self._used = zlib.decompressobj(31) if zipped else None, False, 0
        return True


class _File(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """One partition per archive. Predicates on header columns are tested before payloads are read.

    A folder's archives are the ``.warc.gz`` and ``.warc`` files in it and in its subfolders. Files whose
    name begins with ``_`` are not committed: a task that was lost may have left them.
    """

    def __init__(self, path: str, payloads: bool):
        self._path, self._payloads = path, payloads
        self._wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for wanted in filters:
            if isinstance(wanted, (EqualTo, In)) and wanted.attribute[0] in HEADERS:
                values = wanted.value if isinstance(wanted, In) else [wanted.value]
                self._wanted.append((wanted.attribute[0], frozenset(values) - {None}))  # nothing equals null
            else:
                yield wanted

    def partitions(self) -> list[InputPartition]:
        system, path = _open(self._path)
        archives = [system.get_file_info(path)]
        if archives[0].type == fs.FileType.Directory:
            inside = system.get_file_info(fs.FileSelector(path, recursive=True))
            named = [x for x in inside if x.path.endswith((".warc.gz", ".warc")) and not x.base_name.startswith("_")]
            archives = [x for x in named if x.type == fs.FileType.File]
        scheme = self._path[: len(self._path) - len(path)] if self._path.endswith(path) else ""
        return [_File(scheme + x.path) for x in sorted(archives, key=lambda x: -(x.size or 0))]

    def read(self, partition: _File) -> Iterator[pa.RecordBatch]:
        system, path = _open(partition.path)
        with system.open_input_stream(path, compression=None) as file:
            archive, rows, size = Archive(file), [], 0
            while (headers := archive.next_headers()) is not None:
                row = {column: archive.fields.get(name.lower()) for column, name in HEADERS.items()}
                length = int(archive.fields.get("content-length", 0))
                row["payload_bytes"] = int(row["payload_bytes"] or length)
                if all(row[column] in values for column, values in self._wanted):
                    payload = archive.payload() if self._payloads else None
                    rows.append(row | {"headers": list(headers.items()), "payload": payload})
                    size += len(payload or b"") + 512
                if size > _BATCH_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    text = {name: pa.string() for name in HEADERS} | {"payload_bytes": pa.int64()}
    fields = [*text.items(), ("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


class _Written(WriterCommitMessage):
    def __init__(self, path: str):
        self.path = path


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name; the commit gives it its final name."""

    def __init__(self, path: str):
        self._path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = _open(self._path)
        system.create_dir(folder, recursive=True)
        name = f"{folder}/_{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(name, compression=None) as file:
            for batch in iterator:
                columns = {field: batch.column(field) for field in batch.schema.names}
                for at in range(batch.num_rows):
                    row = {field: column[at].as_py() for field, column in columns.items()}
                    payload = row.pop("payload") or b""
                    headers = {HEADERS[k]: str(v) for k, v in row.items() if k in HEADERS and v is not None}
                    extra = {k: v for k, v in row.get("headers") or [] if k not in HEADERS.values() and k != "Content-Length" and v is not None}
                    file.write(pack_record({"WARC-Date": _DATE} | headers | extra, payload))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = _open(self._path)
        for message in messages:
            if message:
                folder, _, name = message.path.rpartition("/")
                system.move(message.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _ = _open(self._path)
        for message in messages:
            if message:
                system.delete_file(message.path)


class WarcDataSource(DataSource):
    """Options: ``path``, an archive or a folder of them; ``payloads``, false to read headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with predicates pushed down to it."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 1000
) -> DataFrame:
    """One record per page. Of equal payloads of at least ``least_bytes``, one is stored.

    The page with the largest id is the response, and the others are revisits that refer to it and
    carry no payload. Smaller payloads are all stored, and so are those of pages without an id. Null is
    an empty payload.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    sized = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("number"), F.col(url_col).alias("target_uri"),
        payload.alias("payload"), F.length(payload).cast("bigint").alias("payload_bytes"), F.sha1(payload).alias("digest"),
    )
    groups = sized.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.max("number").alias("kept"), F.count("*").alias("copies")
    )
    repeated = stored(groups.where("copies > 1").select("digest", "kept"), "payloads")
    revisit = F.coalesce(F.col("number") != F.col("kept"), F.lit(False))
    return sized.join(repeated, "digest", "left").select(
        _urn(F.col("id")).alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(revisit, _urn(F.col("kept").cast("string"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"), "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _urn(number: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), number, F.lit(">"))


def page_number(urn: Column) -> Column:
    """The page id in a record id that ``page_records`` made."""
    return F.regexp_extract(urn, "^<urn:page:(.*)>$", 1)
