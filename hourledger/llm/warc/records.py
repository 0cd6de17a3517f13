"""Detect and parse a single WARC record at a byte offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa

BLANK_LINE = b"\r\n\r\n"
PAGE_ID_FIELD = "X-Page-ID"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_HEADER_READ_SIZES = (1 << 10, 1 << 16, 1 << 24)
_INFLATE_CHUNK_BYTES = 1 << 13

RangeReader = Callable[[int, int], bytes]


class Record(NamedTuple):
    """Header fields keyed by lowercase name, a lazy block reader, and the next record's offset."""

    fields: dict[str, str]
    block: Callable[[], bytes]
    successor: int

    def payload(self) -> bytes:
        """Return the content block, or only the undecoded body if it is an HTTP message."""
        if self.fields.get("content-type", "").lower().startswith("application/http"):
            return self.block().partition(BLANK_LINE)[2]
        return self.block()


class Split:
    """A byte range of an archive, buffered in memory. Reads past the buffer go to the file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, is_gzip: bool):
        self._file = file
        self._start = start
        self._end = end
        self._is_gzip = is_gzip
        self._file_size = file.size()
        self._held = file.read_at(end - start + _INFLATE_CHUNK_BYTES, start)

    def magic_offsets(self) -> Iterator[int]:
        """Yield every offset in the range that matches the magic bytes, even inside payloads."""
        magic = _GZIP_MAGIC if self._is_gzip else _WARC_MAGIC
        for match in re.finditer(re.escape(magic), self._held):
            if self._start + match.start() < self._end:
                yield self._start + match.start()

    def record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``, or return None if no well-formed record starts there."""
        return (_parse_gzip_record if self._is_gzip else _parse_plain_record)(
            self._read, offset
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._file_size - offset)
        if size <= 0:
            return b""
        if offset + size <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + size]
        return self._file.read_at(size, offset)


def _parse_plain_record(read: RangeReader, offset: int) -> Record | None:
    if not _VERSION_LINE.match(read(offset, 16)):
        return None
    for size in _HEADER_READ_SIZES:
        header, terminator, _ = read(offset, size).partition(BLANK_LINE)
        if b"\r\n" + _WARC_MAGIC in header:
            return None
        if terminator:
            break
    else:
        return None
    lines = _FOLDED_LINE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    if not _CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        return None
    start = offset + len(header) + len(BLANK_LINE)
    length = int(fields["content-length"])
    if read(start + length, len(BLANK_LINE)) != BLANK_LINE:
        return None
    return Record(fields, lambda: read(start, length), start + length + len(BLANK_LINE))


def _parse_gzip_record(read: RangeReader, offset: int) -> Record | None:
    decompressor, member = zlib.decompressobj(GZIP_WBITS), bytearray()
    while not decompressor.eof:
        compressed = read(offset, _INFLATE_CHUNK_BYTES)
        try:
            member += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _WARC_MAGIC.startswith(member[: len(_WARC_MAGIC)]):
            return None
        offset += len(compressed)
    record = _parse_plain_record(
        lambda start, size: bytes(member[start : start + size]), 0
    )
    if record is None or record.successor != len(member):
        return None
    return record._replace(successor=offset - len(decompressor.unused_data))
