"""Read and serialize plain or gzipped WARC records. Headers are parsed first; blocks are read only on demand."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

_END_OF_HEADER = b"\r\n\r\n"
_MAX_HEADER_BYTES = 16 << 20
_SMALL_STEP, _LARGE_STEP = 1024, 1 << 20

# Gzip header with an "sl" (skip lengths) extra field holding the member's compressed and uncompressed sizes.
_GZIP_MAGIC = b"\x1f\x8b"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_HEAD_FORMAT, _HEAD_SIZE = "<10s6sII", 24

_MEMBER_START = re.compile(_GZIP_MAGIC + b"\x08")
_PLAIN_START = re.compile(rb"(?<=\r\n\r\n)WARC/\d\.\d+\r\n")


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def _is_gzip(file: BinaryIO) -> bool:
    file.seek(0)
    return file.read(2) == _GZIP_MAGIC


class _ContentReader:
    """Reads uncompressed content from a byte range of a file, seeking past skipped blocks where the format allows."""

    def __init__(self, file: BinaryIO, start: int, stop: int) -> None:
        self._file = file
        self._stop = stop
        self._is_gzip = _is_gzip(file)
        self._ready = bytearray()
        self._member = None
        self._member_end = 0
        self._member_left = -1
        file.seek(start)

    def _stored(self, size: int) -> bytes:
        return self._file.read(min(size, self._stop - self._file.tell()))

    def _open_member(self) -> bytes:
        start = self._file.tell()
        header = self._stored(_HEAD_SIZE)
        fixed_header, extra, compressed_size, uncompressed_size = struct.unpack(
            _HEAD_FORMAT, header.ljust(_HEAD_SIZE)
        )
        has_skip_lengths = fixed_header[3] & 4 and extra == _SKIP_FIELD
        self._member, self._member_end = (
            zlib.decompressobj(wbits=31),
            start + compressed_size,
        )
        self._member_left = uncompressed_size if has_skip_lengths else -1
        return header

    def _more(self, size: int) -> bytes:
        """Read up to ``size`` more uncompressed bytes. The result is empty only at EOF."""
        if not self._is_gzip:
            return self._stored(size)
        while self._member or self._file.tell() < self._stop:
            compressed = (
                self._member.unconsumed_tail or self._stored(size)
                if self._member
                else self._open_member()
            )
            try:
                data = self._member.decompress(compressed, size)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            self._member_left -= len(data)
            if self._member.eof:
                self._file.seek(-len(self._member.unused_data), 1)
                self._member = None
            elif not compressed and not data:
                raise CorruptArchiveError("the file ends inside a gzip member")
            if data:
                return data
        return b""

    def header(self) -> bytes | None:
        """Read the next record's header, or return None at EOF."""
        while True:
            self._ready = self._ready.lstrip(b"\r\n")
            if (end := self._ready.find(_END_OF_HEADER)) >= 0:
                return self.read(end + len(_END_OF_HEADER))
            data = self._more(max(_SMALL_STEP, len(self._ready)))
            if not data and not self._ready:
                return None
            if not data or len(self._ready) > _MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's header has no end")
            self._ready += data

    def read(self, size: int) -> bytes:
        while len(self._ready) < size:
            if not (
                data := self._more(
                    min(size - len(self._ready) + _SMALL_STEP, _LARGE_STEP)
                )
            ):
                raise CorruptArchiveError("the file ends inside a record")
            self._ready += data
        result = bytes(self._ready[:size])
        del self._ready[:size]
        return result

    def skip_block(self, size: int) -> None:
        """Seek past a block if possible; otherwise read and discard it in bounded chunks."""
        remaining = size - len(self._ready)
        if remaining > 0 and (
            not self._is_gzip or self._member_left == remaining + len(_END_OF_HEADER)
        ):
            target = (
                self._member_end if self._is_gzip else self._file.tell() + remaining
            )
            if target > self._stop:
                raise CorruptArchiveError("the file ends inside a record")
            self._file.seek(target)
            self._ready, self._member = bytearray(), None
            return
        for offset in range(0, size, _LARGE_STEP):
            self.read(min(_LARGE_STEP, size - offset))


def _parse_header(header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Folded lines are joined; duplicate fields keep the last value."""
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
        if name
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"not a record header: {header[:40]!r}")
    return fields


def _is_gzipped_record(compressed: bytes) -> bool:
    try:
        return zlib.decompressobj(wbits=31).decompress(compressed, 5) == b"WARC/"
    except zlib.error:
        return False


def _find_record_start(file: BinaryIO, start: int, stop: int) -> int:
    """Return the offset of the first apparent record boundary in ``[start, stop)``, or ``stop`` if there is none."""
    is_gzip = _is_gzip(file)
    for position in range(start, stop, _LARGE_STEP):
        window_start = file.seek(max(position - len(_END_OF_HEADER), 0))
        end = min(position + _LARGE_STEP, stop) - window_start
        window = file.read(end + _SMALL_STEP)
        for match in (_MEMBER_START if is_gzip else _PLAIN_START).finditer(
            window, position - window_start
        ):
            offset = match.start()
            if offset < end and (
                not is_gzip or _is_gzipped_record(window[offset : offset + _SMALL_STEP])
            ):
                return window_start + offset
    return stop


def read_records(
    file: BinaryIO,
    predicate: Callable[[Mapping[str, str]], bool],
    with_blocks: bool,
    byte_range: range | None = None,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield the header fields and, if requested, the block of each record whose fields match ``predicate``.

    Both ends of ``byte_range`` advance to the next apparent record boundary, so adjacent splits yield every record
    exactly once. If that boundary is inside a nested archive, the preceding split ends mid-record and raises
    :class:`CorruptArchiveError`. A false boundary is therefore always detected when all splits are read.
    """
    start, stop = 0, file.seek(0, 2)
    if byte_range is not None:
        start = byte_range.start and _find_record_start(
            file, byte_range.start, byte_range.stop
        )
        stop = (
            _find_record_start(file, byte_range.stop, stop)
            if start < byte_range.stop
            else start
        )
    reader = _ContentReader(file, start, stop)
    while (header := reader.header()) is not None:
        fields = _parse_header(header)
        size = int(fields["content-length"])
        is_match = predicate(fields)
        block = (
            reader.read(size) if is_match and with_blocks else reader.skip_block(size)
        )
        if is_match:
            yield fields, block


def split_http(fields: Mapping[str, str], block: bytes) -> tuple[bytes | None, bytes]:
    """Split a block into its HTTP status and header lines (None for non-HTTP blocks) and its raw payload."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, _, payload = block.partition(_END_OF_HEADER)
    return tuple(block.split(b"\n\n", 1)) if b"\n\n" in head else (head, payload)


def serialize_record(
    fields: Mapping[str, str], http_head: bytes | None, payload: bytes
) -> bytes:
    """Serialize a WARC record. Line breaks in fields are percent-encoded to prevent header injection."""
    block = payload if http_head is None else http_head + _END_OF_HEADER + payload
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    )
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return header.encode() + _END_OF_HEADER + block + _END_OF_HEADER


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, with skip lengths so that readers can seek past it."""
    body = zlib.compress(record, level, wbits=-15) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    fixed_header = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff"
    return (
        struct.pack(
            _HEAD_FORMAT, fixed_header, _SKIP_FIELD, _HEAD_SIZE + len(body), len(record)
        )
        + body
    )
