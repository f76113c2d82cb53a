"""Encode and parse WARC records (ISO 28500), uncompressed or as one gzip member per record.

A record's header is always read first, and its block only on request. Gzip members written here
store their length in the conventional `sl` (skip length) extra field so readers can seek past them.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"

# Gzip header prefix with no timestamp. The two lengths stored in the `sl` field follow it.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_SKIP_LENGTH = re.compile(rb"\x1f\x8b\x08\x04.{8}sl\x08\x00(.{4})", re.DOTALL)

_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_LINE_FOLDING = re.compile(r"\r\n[ \t]+")
_HEADER_CHUNK_BYTES = 1024
_MAX_HEADER_BYTES = 16 * 1024**2


def encode_record(
    headers: Mapping[str, object], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record, omitting `None` headers and percent-encoding header control characters."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped = (
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines
    )
    record = (
        "\r\n".join(["WARC/1.1", *escaped]).encode() + BLANK_LINE + block + BLANK_LINE
    )
    if not compress:
        return record
    body = zlib.compress(record, 4, -zlib.MAX_WBITS)
    lengths = struct.pack("<II", len(_GZIP_MEMBER_HEADER) + len(body) + 16, len(record))
    return (
        _GZIP_MEMBER_HEADER
        + lengths
        + body
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


class _UncompressedReader:
    """Byte reader for an uncompressed record."""

    def __init__(self, stream: BinaryIO, start: int) -> None:
        self.read, self._start = stream.read, start

    def end(self, length: int, _: bool) -> int:
        return self._start + length


class _GzipMemberReader:
    """Byte reader that lazily decompresses a gzipped record."""

    def __init__(self, stream: BinaryIO, start: int, prefix: bytes) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
        length_match = _SKIP_LENGTH.match(prefix)
        self._stated_end = length_match and start + int.from_bytes(
            length_match[1], "little"
        )
        self._inflated = 0

    def read(self, size: int) -> bytes:
        chunks = []
        while size and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                max(size, _HEADER_CHUNK_BYTES)
            )
            if not compressed:
                raise ValueError("the file ends inside a gzip member")
            chunks.append(self._inflater.decompress(compressed, size))
            size -= len(chunks[-1])
            self._inflated += len(chunks[-1])
        return b"".join(chunks)

    def end(self, length: int, verify: bool) -> int:
        """Return the offset of the next record.

        If `verify` is set or there is no `sl` field, read to the end of the member, which also
        verifies its checksum.
        """
        if self._stated_end and not verify:
            return self._stated_end
        while self.read(8 * _HEADER_CHUNK_BYTES):
            pass
        if self._inflated > length:
            raise ValueError("a gzip member holds more than one record")
        return self._stream.tell() - len(self._inflater.unused_data)


def _read_header(
    reader: _UncompressedReader | _GzipMemberReader,
) -> tuple[bytes, bytes]:
    """Return a record's raw header and any block bytes that were read along with it."""
    data = reader.read(_HEADER_CHUNK_BYTES)
    if not data.startswith(b"WARC/"):
        raise ValueError("no record begins here")
    while BLANK_LINE not in data:
        if len(data) > _MAX_HEADER_BYTES or not (chunk := reader.read(len(data))):
            raise ValueError("a header has no end")
        data += chunk
    raw_header, _, block_prefix = data.partition(BLANK_LINE)
    return raw_header, block_prefix


def read_records(
    stream: BinaryIO, should_read_block: Callable[[dict[str, str]], bool]
) -> Iterator[tuple[int, dict[str, str], bytes | None]]:
    """Yield each record's offset, headers (keyed by lowercase name) and block (`None` if skipped).

    Corrupt or truncated records raise `ValueError` instead of being treated as end of file.
    """
    offset = 0
    while prefix := stream.read(len(_GZIP_MEMBER_HEADER) + 4):
        stream.seek(offset)
        is_gzip = prefix.startswith(b"\x1f\x8b")
        reader = (
            _GzipMemberReader(stream, offset, prefix)
            if is_gzip
            else _UncompressedReader(stream, offset)
        )
        try:
            raw_header, block_prefix = _read_header(reader)
            lines = _LINE_FOLDING.sub(" ", raw_header.decode(errors="replace")).split(
                "\r\n"
            )[1:]
            pairs = (line.partition(":") for line in lines)
            headers = {name.lower(): value.strip(" \t") for name, _, value in pairs}
            if not headers.get("content-length", "").isdecimal():
                raise ValueError("a record has no length")
            length, block = int(headers["content-length"]), None
            if should_read_block(headers):
                block = block_prefix[:length] + reader.read(
                    max(length - len(block_prefix), 0)
                )
            end = reader.end(
                len(raw_header) + length + 2 * len(BLANK_LINE), block is not None
            )
            stream.seek(end - 1)
            if not stream.read(1):
                raise ValueError("the file ends inside a record")
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"damaged WARC record at byte {offset}: {error}"
            ) from error
        yield offset, headers, block
        offset = end
