"""Encode WARC records (ISO 28500) as gzip members and read them from any offset in an archive."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r\n")
HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
REQUIRED_HEADERS = {"warc-type", "warc-record-id", "content-length"}
MAX_HEADER_BYTES = 1 << 20
READ_BYTES = 1 << 20
INFLATE_BYTES = 8 << 10
# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 0xFFFF


class CorruptArchive(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


class Record(NamedTuple):
    offset: int
    length: int
    # Header names are lowercase.
    headers: dict[str, str]
    block: bytes


def pack_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a single gzip member, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        b"".join([header_bytes, BLANK_LINE, block, BLANK_LINE]),
        compresslevel=4,
        mtime=0,
    )


class ArchiveReader:
    """Streaming archive reader that holds one record and one read buffer in memory at a time."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_offset = b"", 0

    def records_starting_in(self, start: int, end: int) -> Iterator[Record]:
        """Yield the complete records that start in ``[start, end)``.

        Non-overlapping splits that cover the archive yield each record exactly once.
        """
        offset = (
            0
            if start == 0
            else next(
                filter(self._is_record_start, self._find_magic(start, end)), self._size
            )
        )
        while offset < min(end, self._size):
            record = self._read_record(offset)
            offset += record.length
            yield record
        # The next split would silently skip the records before a corrupt one, so read ahead and raise here.
        self._follow(offset)

    def _is_record_start(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except CorruptArchive:
            return False
        return True

    def _follow(self, start: int) -> None:
        """Validate consecutive records for more than the size of a stored deflate block, or until EOF.

        A nested archive may be stored verbatim inside a gzip member and contain valid records of its
        own, but they never run uninterrupted for that many bytes.
        """
        offset = start
        while offset < self._size and offset - start <= STORED_BLOCK_BYTES:
            offset += self._read_record(offset).length

    def _find_magic(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, min(end, self._size), INFLATE_BYTES):
            chunk = self._read(
                offset, min(INFLATE_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _read_record(self, offset: int) -> Record:
        inflater = zlib.decompressobj(wbits=31)
        data = bytearray()
        position = offset
        headers = None
        block_start = 0
        max_length = MAX_HEADER_BYTES
        try:
            while (
                not inflater.eof
                and len(data) <= max_length
                and (chunk := self._read(position, INFLATE_BYTES))
            ):
                data += inflater.decompress(chunk)
                position += len(chunk) - len(inflater.unused_data)
                if headers is None and (header_end := data.find(BLANK_LINE)) >= 0:
                    headers, block_start = _parse_headers(
                        data[:header_end]
                    ), header_end + len(BLANK_LINE)
                    max_length = (
                        block_start + int(headers["content-length"]) + len(BLANK_LINE)
                    )
            if (
                not inflater.eof
                or headers is None
                or len(data) != max_length
                or not data.endswith(BLANK_LINE)
            ):
                raise ValueError(
                    "the member is cut off, or is not as long as its record"
                )
        except (zlib.error, ValueError) as error:
            raise CorruptArchive(
                f"No record at byte {offset} of {self._name}: {error}"
            ) from error
        return Record(
            offset,
            position - offset,
            headers,
            bytes(data[block_start : -len(BLANK_LINE)]),
        )

    def _read(self, offset: int, count: int) -> bytes:
        if offset < self._buffer_offset or min(
            offset + count, self._size
        ) > self._buffer_offset + len(self._buffer):
            self._buffer, self._buffer_offset = (
                self._file.read_at(min(READ_BYTES, self._size - offset), offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_offset : offset - self._buffer_offset + count
        ]


def _parse_headers(header_bytes: bytearray) -> dict[str, str]:
    version = VERSION_LINE.match(header_bytes)
    if not version:
        raise ValueError("the version line is missing")
    lines = HEADER_FOLD_PATTERN.sub(
        " ", header_bytes[version.end() :].decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not REQUIRED_HEADERS <= headers.keys():
        raise ValueError("a required header is missing")
    return headers
