"""Read the WARC records that start within a byte range of a plain or gzipped file."""

import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import NamedTuple

import numpy as np
import pyarrow as pa

HEADER_TERMINATOR = b"\r\n\r\n"

# Exit offset of a broken chain, in which a record is not followed by another valid record.
INVALID_OFFSET = -1

_HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w.+-]++:|[ \t])[^\r\n]*+\r\n)*+"
)
_INITIAL_READ_BYTES = 2048
_COMPRESSED_READ_BYTES = 1 << 14
_DECOMPRESSED_READ_BYTES = 1 << 20
_READ_AHEAD_BYTES = 1 << 18


class Record(NamedTuple):
    """A WARC record's file offset, header fields keyed by lowercase name, and content block."""

    offset: int
    fields: dict[str, str]
    block: bytes


class _RecordHeader(NamedTuple):
    """Header fields and content block bounds, relative to the start of the record."""

    fields: dict[str, str]
    block_start: int
    block_end: int


class ByteRange(ABC):
    """A byte range buffered in one read. Only a record that crosses its end needs further reads.

    A candidate parses as a record but may be a false positive inside another record's payload.
    """

    MAGIC: bytes

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._data = file.read_at(
            min(end + _READ_AHEAD_BYTES, self._size) - start, start
        )

    def read(self, start: int, end: int) -> bytes:
        """Read file bytes ``[start, end)``. ``start`` must not precede this range."""
        end = min(end, self._size)
        if end <= self._start + len(self._data):
            return self._data[start - self._start : end - self._start]
        return self._file.read_at(end - start, start) if start < end else b""

    def exits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's offset and the offset where its record chain exits the range."""
        scan_end = self._end - self._start + len(self.MAGIC) - 1
        matches = re.compile(re.escape(self.MAGIC)).finditer(self._data, 0, scan_end)
        starts = (self._start + match.start() for match in matches)
        links = [
            (start, successor)
            for start in starts
            if (successor := self._successor(start))
        ]
        offsets, targets = np.array(links, np.int64).reshape(-1, 2).T.copy()
        while (in_range := (targets != INVALID_OFFSET) & (targets < self._end)).any():
            indices = np.searchsorted(offsets, targets[in_range]).clip(
                max=len(offsets) - 1
            )
            is_candidate = offsets[indices] == targets[in_range]
            targets[in_range] = np.where(is_candidate, targets[indices], INVALID_OFFSET)
        return offsets, targets

    def records(self, offset: int) -> Iterator[Record]:
        """Yield consecutive records from a verified offset to the end of the range."""
        while offset < self._end:
            record, offset = self._record(offset)
            yield record

    @abstractmethod
    def _successor(self, offset: int) -> int | None:
        """Return the next record's expected offset, or None if ``offset`` has no candidate."""

    @abstractmethod
    def _record(self, offset: int) -> tuple[Record, int]:
        """Return the record at a verified offset and the offset of the next record."""


class PlainRange(ByteRange):
    """A range of an uncompressed file, where Content-Length determines the end of each record."""

    MAGIC = b"WARC/1."

    def _successor(self, offset: int) -> int | None:
        if header := self._head(offset):
            end = offset + header.block_end
            if self.read(end, end + len(HEADER_TERMINATOR)) == HEADER_TERMINATOR:
                return end + len(HEADER_TERMINATOR)
        return None

    def _record(self, offset: int) -> tuple[Record, int]:
        fields, start, end = self._head(offset)
        record = Record(offset, fields, self.read(offset + start, offset + end))
        return record, offset + end + len(HEADER_TERMINATOR)

    def _head(self, offset: int) -> _RecordHeader | None:
        return _parse_header(lambda size: self.read(offset, offset + size))


class GzipRange(ByteRange):
    """A range with one gzip member per record. Finding a member's end requires decompressing it."""

    MAGIC = b"\x1f\x8b\x08"

    def _successor(self, offset: int) -> int | None:
        with suppress(zlib.error):
            if header := self._head(offset):
                member = _GzipMember(self, offset)
                member.skip(header.block_end)
                return member.end_after(HEADER_TERMINATOR)
        return None

    def _record(self, offset: int) -> tuple[Record, int]:
        fields, start, end = self._head(offset)
        member = _GzipMember(self, offset)
        member.skip(start)
        return Record(offset, fields, member.take(end - start)), member.end_after(
            HEADER_TERMINATOR
        )

    def _head(self, offset: int) -> _RecordHeader | None:
        return _parse_header(lambda size: _GzipMember(self, offset).take(size))


class _GzipMember:
    """A gzip member that is decompressed lazily as it is read."""

    def __init__(self, source: ByteRange, offset: int) -> None:
        self._source, self._position = source, offset
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def take(self, size: int) -> bytes:
        return b"".join(self._parts(size))

    def skip(self, size: int) -> None:
        for _ in self._parts(size):
            pass

    def end_after(self, expected_suffix: bytes) -> int | None:
        """Return the end offset if only ``expected_suffix`` remains and the checksum is valid."""
        if (
            self.take(len(expected_suffix) + 1) == expected_suffix
            and self._inflater.eof
        ):
            return self._position - len(self._inflater.unused_data)
        return None

    def _parts(self, size: int) -> Iterator[bytes]:
        while size and not self._inflater.eof:
            if not (data := self._inflater.unconsumed_tail):
                data = self._source.read(
                    self._position, self._position + _COMPRESSED_READ_BYTES
                )
                self._position += len(data)
            if not data:
                return
            chunk = self._inflater.decompress(data, min(size, _DECOMPRESSED_READ_BYTES))
            size -= len(chunk)
            yield chunk


def open_range(file: pa.NativeFile, start: int, end: int) -> ByteRange:
    """Open a byte range, detecting gzip compression from the file's magic bytes."""
    is_compressed = file.read_at(len(GzipRange.MAGIC), 0) == GzipRange.MAGIC
    return (GzipRange if is_compressed else PlainRange)(file, start, end)


def parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    pairs = (line.partition(":") for line in lines if line)
    return {name.lower(): value.removeprefix(" ") for name, _, value in pairs}


def _parse_header(read_prefix: Callable[[int], bytes]) -> _RecordHeader | None:
    """Parse a candidate record's header of any length. Return None if it is malformed."""
    read_size = _INITIAL_READ_BYTES
    while match := _HEADER_PATTERN.match(data := read_prefix(read_size)):
        if len(data) < read_size or data.find(b"\n", match.end()) >= 0:
            header = data[: match.end() + 2]
            fields = parse_header_fields(header)
            length = fields.get("content-length", "").strip()
            is_valid = header.endswith(HEADER_TERMINATOR) and re.fullmatch(
                "[0-9]{1,18}", length
            )
            return (
                _RecordHeader(fields, len(header), len(header) + int(length))
                if is_valid
                else None
            )
        read_size *= 4
    return None
