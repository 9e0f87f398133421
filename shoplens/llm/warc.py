"""Web archives (WARC) as a Spark data source.

``spark.dataSource.register(WarcSource)`` makes ``format("warc")`` available::

    spark.read.format("warc").load(folder).where("record_type = 'response'")
    records.write.format("warc").mode("append").save(folder)

Reading: files (``.warc`` and ``.warc.gz``) are dealt out by size. Conditions on the
record type and the other header columns are checked when a record's headers are
read; the payload of a record that fails them is skipped, and so are all payloads if
``.schema(...)`` names no ``payload``. Skipping seeks past the bytes in plain files and
in archives written here, whose gzip members state their length; members of other
origin must be inflated to find their end. Conditions need the setting
``spark.sql.python.filterPushdown.enabled``, without which Spark refuses to read.

Writing: each record is a gzip member of its own. A task writes under ``_staged``, and
the files move to the folder when all tasks are done, so a lost executor leaves no
half-written or doubled records behind. Existing archives are never replaced.

Paths are those of Arrow's file systems: local, HDFS and object stores.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter,
                                    In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

#: Columns that come from a record's headers.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "date": "WARC-Date",
           "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest",
           "refers_to": "WARC-Refers-To", "content_type": "Content-Type"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"

#: Files are read in tasks of about this many bytes, and closed when they reach it.
FILE_BYTES = 256 << 20
_CHUNK = 1 << 16
_HTTP = "application/http"
#: What written responses say of their payload.
_PAGE = "text/html; charset=utf-8"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Marks the field of a gzip header that holds the member's length.
_LENGTH_FIELD = b"SL"


class ArchiveError(ValueError):
    """An archive isn't well formed."""


class _Plain:
    """Bytes of a file that isn't compressed."""

    def __init__(self, file) -> None:
        self.file, self.size = file, file.size()

    def read(self, n: int) -> bytes:
        return self.file.read(n)

    def skip(self, n: int) -> None:
        self.file.seek(min(self.size, self.file.tell() + n))


class _Members:
    """Inflated bytes of the gzip members of a file, one after another."""

    def __init__(self, file) -> None:
        self.file, self.raw, self.inflate, self.end = file, b"", None, None

    def read(self, n: int) -> bytes:
        """Up to ``n`` bytes; none at the end of the file."""
        while True:
            if self.inflate is None or self.inflate.eof:
                self.raw = self.inflate.unused_data if self.inflate else self.raw
                if len(self.raw) < 24:
                    self.raw += self.file.read(_CHUNK)
                if not self.raw:
                    return b""
                self.inflate, self.end = zlib.decompressobj(31), self._stated_end()
            self.raw = self.raw or self.file.read(_CHUNK)
            out = self.inflate.decompress(self.raw, n)
            if not (out or self.raw or self.inflate.eof):
                raise ArchiveError("the file ends inside a record")
            self.raw = self.inflate.unconsumed_tail
            if out:
                return out

    def _stated_end(self) -> int | None:
        if self.raw[3:4] != b"\x04" or self.raw[12:14] != _LENGTH_FIELD:
            return None
        return self.file.tell() - len(self.raw) + struct.unpack("<Q", self.raw[16:24])[0]

    def skip(self, n: int) -> None:
        if self.end is not None:  # the rest of the member is one record's
            self.file.seek(self.end)
            self.raw, self.inflate = b"", None
            return
        while n > 0 and (out := self.read(min(n, _CHUNK))):
            n -= len(out)


class _Records:
    """Walks through the records of an archive."""

    def __init__(self, source: _Plain | _Members) -> None:
        self.source, self.buffer = source, b""

    def _until_blank_line(self) -> bytes | None:
        self.buffer = self.buffer.lstrip(b"\r\n")
        while (at := self.buffer.find(b"\r\n\r\n")) < 0:
            more = self.source.read(_CHUNK)
            if not more:
                if self.buffer.strip():
                    raise ArchiveError("the file ends inside a header")
                return None
            self.buffer = (self.buffer + more).lstrip(b"\r\n")
        head, self.buffer = self.buffer[:at], self.buffer[at + 4:]
        return head

    def headers(self) -> dict[str, str] | None:
        """Headers of the next record by lower-case name; none at the end."""
        head = self._until_blank_line()
        if head is None:
            return None
        if not head.startswith(b"WARC/"):
            raise ArchiveError(f"no record starts with {head[:40]!r}")
        return _fields(head)

    def block(self, n: int) -> bytes:
        parts, left = [self.buffer[:n]], n - len(self.buffer)
        self.buffer = self.buffer[n:]
        while left > 0:
            if not (more := self.source.read(left)):
                raise ArchiveError("the file ends inside a record")
            parts.append(more)
            left -= len(more)
        return b"".join(parts)

    def skip(self, n: int) -> None:
        inside = min(n, len(self.buffer))
        self.buffer = self.buffer[inside:]
        if n > inside:
            self.source.skip(n - inside)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _http_parts(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, payload = block.partition(b"\r\n\r\n")
    return _fields(head), payload


def _passes(value: str | None, condition: Filter) -> bool:
    if isinstance(condition, IsNotNull) or value is None:
        return value is not None
    if isinstance(condition, In):
        return value in condition.value
    return value.startswith(condition.value) if isinstance(condition, StringStartsWith) else value == condition.value


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]) -> None:
        self.folder, self.columns, self.conditions = folder, columns, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS:
                self.conditions.append((f.attribute[0], f))
            else:
                yield f

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.folder)
        tasks, size = [], FILE_BYTES
        for f in sorted(store.get_file_info(fs.FileSelector(root)), key=lambda f: f.path):
            if f.type == fs.FileType.File and re.search(r"/[^_./][^/]*\.warc(\.gz)?$", f.path):
                if size + f.size > FILE_BYTES:
                    tasks.append(Files([]))
                    size = 0
                tasks[-1].paths.append(f.path)
                size += f.size
        return tasks or [Files([])]

    def read(self, partition: Files) -> Iterator[tuple]:
        store = fs.FileSystem.from_uri(self.folder)[0]
        for path in partition.paths:
            with store.open_input_file(path) as file:
                try:
                    yield from self._rows(_Records((_Members if path.endswith(".gz") else _Plain)(file)))
                except (ArchiveError, zlib.error) as error:
                    raise ArchiveError(f"{path}: {error}") from error

    def _rows(self, records: _Records) -> Iterator[tuple]:
        while (headers := records.headers()) is not None:
            row = {c: headers.get(name.lower()) for c, name in HEADERS.items()}
            length = int(headers.get("content-length", 0))
            if not all(_passes(row[c], f) for c, f in self.conditions):
                records.skip(length)
                continue
            http = (row["content_type"] or "").startswith(_HTTP)
            row["payload_bytes"] = length
            if not ("payload" in self.columns or http and "payload_bytes" in self.columns):
                records.skip(length)
            elif http:
                fields, payload = _http_parts(records.block(length))
                row |= {"payload": payload, "payload_bytes": len(payload)}
                if row["record_type"] == "revisit":  # its payload stands elsewhere
                    row |= {"payload": None, "payload_bytes": int(fields.get("content-length", 0))}
            else:
                row["payload"] = records.block(length)
            yield tuple(row.get(c) for c in self.columns)


@dataclass
class Written(WriterCommitMessage):
    """Files that a task has staged."""

    names: list[str]


def _member(record: bytes) -> bytes:
    """A gzip member that states its own length, so that readers can skip it."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    return (b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", 12) + _LENGTH_FIELD
            + struct.pack("<HQ", 8, size) + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def record_bytes(row: dict) -> bytes:
    """A record as it stands in the archive. The payload of responses and revisits is
    that of an HTTP reply. Control characters, and spaces at either end, are
    percent-encoded in header values."""
    payload = bytes(row.get("payload") or b"")
    headers = {name: row.get(c) for c, name in HEADERS.items()}
    if row["record_type"] in ("response", "revisit"):
        size = row["payload_bytes"] if row["record_type"] == "revisit" else len(payload)
        payload = f"HTTP/1.1 200 OK\r\nContent-Type: {_PAGE}\r\nContent-Length: {size}\r\n\r\n".encode() + payload
        headers["Content-Type"] = f"{_HTTP}; msgtype=response"
    if row["record_type"] == "revisit":
        headers["WARC-Profile"] = _SAME_PAYLOAD
    lines = ["WARC/1.1", *(f"{name}: {_line(value)}" for name, value in headers.items() if value is not None),
             f"Content-Length: {len(payload)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def _line(value: str) -> str:
    return re.sub(r"[\x00-\x1f\x7f]|^ | $", lambda m: f"%{ord(m[0]):02X}", value)


class WarcWriter(DataSourceWriter):
    def __init__(self, folder: str) -> None:
        self.folder, self.job = folder.rstrip("/"), uuid.uuid4().hex[:12]

    def write(self, iterator: Iterator) -> Written:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(f"{root}/_staged/{self.job}", recursive=True)
        names, file = [], None
        try:
            for row in iterator:
                if file is None or file.tell() >= FILE_BYTES:
                    if file is not None:
                        file.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(f"{root}/_staged/{self.job}/{names[-1]}", compression=None)
                file.write(_member(record_bytes(row.asDict())))
        finally:
            if file is not None:
                file.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        store.create_dir(root, recursive=True)
        for name in (name for m in messages if m for name in m.names):
            store.move(f"{root}/_staged/{self.job}/{name}", f"{root}/{name}")

    def abort(self, messages: list[Written | None]) -> None:
        store, root = fs.FileSystem.from_uri(self.folder)
        for name in (name for m in messages if m for name in m.names):
            store.delete_file(f"{root}/_staged/{self.job}/{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to; write to a new folder instead")
        return WarcWriter(self.options["path"])
