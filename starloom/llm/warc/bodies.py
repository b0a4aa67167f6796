"""Decode chunked and compressed HTTP payloads."""

from __future__ import annotations

import re
import zlib

import pyarrow as pa

_CHUNK_HEADER_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)
# Maps HTTP encoding names to Arrow codec names.
_CODECS = {b"gzip": "gzip", b"x-gzip": "gzip", b"br": "brotli", b"zstd": "zstd"}
_DECOMPRESS_CHUNK_BYTES = 1 << 20


def _parse_encodings(http_head: bytes, prefix: bytes) -> list[bytes]:
    values = re.findall(
        rb"^%s-encoding[ \t]*:(.*)$" % prefix, http_head.lower(), re.MULTILINE
    )
    return b" ".join(values).replace(b",", b" ").split()


def _decode_chunked(payload: bytes) -> bytes:
    """Decode a chunked payload. Unchunked data is returned as is, since some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while match := _CHUNK_HEADER_PATTERN.match(payload, position):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        position = match.end() + size
        chunks.append(payload[match.end() : position])
    if chunks:
        raise ValueError("the last chunk is missing")
    return payload


def _inflate(payload: bytes, max_bytes: int) -> bytes:
    """Decompress a "deflate" payload, which servers send with or without the two-byte zlib header."""
    has_header = payload[0] & 0x0F == 8 and int.from_bytes(payload[:2], "big") % 31 == 0
    decompressor = zlib.decompressobj(15 if has_header else -15)
    body = decompressor.decompress(payload, max_bytes + 1)
    if not decompressor.eof or len(body) > max_bytes:
        raise ValueError("the stream is cut short or too long")
    return body


def _decompress(payload: bytes, codec: str, max_bytes: int) -> bytes:
    body = bytearray()
    stream = pa.CompressedInputStream(pa.BufferReader(payload), codec)
    while data := stream.read(_DECOMPRESS_CHUNK_BYTES):
        body += data
        if len(body) > max_bytes:
            raise ValueError("the stream is too long")
    return bytes(body)


def decode_body(
    http_head: bytes | None, payload: bytes, max_bytes: int
) -> bytes | None:
    """Decode a payload using the content and transfer encodings declared in ``http_head``.

    Return None if an encoding is unsupported, the payload is corrupt, or it decompresses to more than ``max_bytes``.
    The limit prevents a decompression bomb from exhausting executor memory.
    """
    encodings = [
        name
        for prefix in (b"content", b"transfer")
        for name in _parse_encodings(http_head or b"", prefix)
    ]
    try:
        while encodings and payload:
            if (encoding := encodings.pop()) == b"chunked":
                payload = _decode_chunked(payload)
            elif encoding == b"deflate":
                payload = _inflate(payload, max_bytes)
            elif encoding != b"identity":
                payload = _decompress(payload, _CODECS[encoding], max_bytes)
    except (KeyError, OSError, ValueError, zlib.error):
        return None
    return payload
