"""Encode WARC records as gzip members, and find record boundaries from any byte offset in an archive."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

from tabwright.errors import InvalidInput

GZIP_MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
INFLATE_BYTES = 1 << 13

# An archive nested in a record's payload can appear verbatim in a stored (uncompressed) DEFLATE block, where its
# members look like top-level ones. A stored block holds at most this many bytes, so a chain of members is only
# accepted if it is longer than that or ends at EOF.
MAX_STORED_BLOCK_BYTES = 65_535

_WARC_VERSION_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")


class WarcRecord(NamedTuple):
    """A parsed WARC record. ``offset`` is the byte offset of its gzip member, and header names are lowercase."""

    offset: int
    headers: dict[str, str]
    block: bytes


def encode_member(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as a single gzip member. The output is deterministic."""
    lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return gzip.compress(
        b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"]),
        6,
        mtime=0,
    )


class WarcReader:
    """Buffered reader for an open ``.warc.gz`` file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield records whose members start in ``[start, end)``. Raise on corruption to avoid silent data loss."""
        position = self._first_member(start, end) if start else 0
        if position is None:
            return
        while position < min(end, self._size):
            member = self._member(position)
            if member is None:
                raise InvalidInput(
                    f"{self._name} has no whole WARC record at byte {position}."
                )
            records, position = member
            yield from records
        # The next split finds its first member with this same check, so a member that fails it would be skipped.
        if not self._starts_chain(position):
            raise InvalidInput(
                f"{self._name} is damaged at or soon after byte {position}."
            )

    def _first_member(self, start: int, end: int) -> int | None:
        for window_start in range(start, min(end, self._size), INFLATE_BYTES):
            window = self._read(
                window_start,
                min(INFLATE_BYTES, end - window_start) + len(GZIP_MAGIC) - 1,
            )
            for candidate in re.finditer(GZIP_MAGIC, window):
                if self._starts_chain(window_start + candidate.start()):
                    return window_start + candidate.start()
        return None

    def _starts_chain(self, start: int) -> bool:
        position = start
        while position < self._size and position - start <= MAX_STORED_BLOCK_BYTES:
            member = self._member(position)
            if member is None:
                return False
            position = member[1]
        return True

    def _member(self, start: int) -> tuple[list[WarcRecord], int] | None:
        """Decode the gzip member at ``start`` and return its records and end offset.

        Returns None if decompression, checksum validation or parsing fails.
        """
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        data = bytearray()
        position = start
        while not decompressor.eof:
            chunk = self._read(position, INFLATE_BYTES)
            position += len(chunk)
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(data[:5]):
                return None
        records = _parse_records(bytes(data), start)
        return (records, position - len(decompressor.unused_data)) if records else None

    def _read(self, position: int, size: int) -> bytes:
        buffer_end = self._buffer_start + len(self._buffer)
        if (
            position < self._buffer_start
            or min(position + size, self._size) > buffer_end
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(READ_BYTES, position),
                position,
            )
        return self._buffer[
            position - self._buffer_start : position - self._buffer_start + size
        ]


def _parse_records(data: bytes, offset: int) -> list[WarcRecord]:
    """Parse the records in a decompressed member. Return an empty list if any record is malformed."""
    records, position = [], 0
    while position < len(data):
        version = _WARC_VERSION_PATTERN.match(data, position)
        header_end = data.find(b"\r\n\r\n", position)
        if not version or header_end < 0:
            return []
        lines = _FOLDED_LINE.sub(
            " ", data[version.end() : header_end].decode(errors="replace")
        ).split("\r\n")
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        if (
            "warc-type" not in headers
            or not headers.get("content-length", "").isdecimal()
        ):
            return []
        block_end = header_end + 4 + int(headers["content-length"])
        if data[block_end : block_end + 4] != b"\r\n\r\n":
            return []
        records.append(WarcRecord(offset, headers, data[header_end + 4 : block_end]))
        position = block_end + 4
    return records
