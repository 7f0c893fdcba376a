"""Encode and parse WARC records, reading headers first and content blocks on demand.

Each record is written as one gzip member whose header stores the member's size in the "sl" extra
field used by several crawlers. This lets a reader seek past records it does not need.
"""

import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header prefix with no mtime, ending just before the 8-byte value of its "sl" extra field.
_SIZED_MEMBER_HEADER = _GZIP_MAGIC + b"\x08\x04\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_UINT32_PAIR_FORMAT = "<II"
_END_OF_RECORD = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_MEMBER_START = re.compile(_GZIP_MAGIC + b"\x08")
_RECORD_START = re.compile(rb"WARC/[0-9]\.[0-9]{1,2}\r\n[A-Za-z-]{1,64}:")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_MAX_HEADER_BYTES = 16 << 20
_HEADER_STEP, _STEP = 1 << 10, 1 << 20


class WarcError(ValueError):
    """Raised when an archive is corrupt or is not a WARC file."""


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, percent-encoding control characters in header values."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", line)
        for line in lines
    ]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    record = head.encode() + block + _END_OF_RECORD
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    body = zlib.compress(record, level, wbits=-15) + trailer
    member_size = (
        len(_SIZED_MEMBER_HEADER) + struct.calcsize(_UINT32_PAIR_FORMAT) + len(body)
    )
    return (
        _SIZED_MEMBER_HEADER
        + struct.pack(_UINT32_PAIR_FORMAT, member_size, len(record))
        + body
    )


def split_http(headers: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP status and header lines (None if not HTTP) and its payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return None, block
    head, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return head.decode(errors="replace"), b"".join(payload)


def find_record_start(file: BinaryIO, start: int, end: int) -> int:
    """Return the first candidate record offset in ``[start, end)``, or ``end`` if there is none.

    An archive nested in a payload can cause a false positive, so callers must verify the result.
    """
    file.seek(0)
    is_gzip = file.read(2) == _GZIP_MAGIC
    for window_start in range(start, end, _STEP):
        file.seek(window_start)
        window = file.read(_STEP + _HEADER_STEP)
        for match in (_MEMBER_START if is_gzip else _RECORD_START).finditer(window):
            if (offset := match.start()) >= min(_STEP, end - window_start):
                break
            if not is_gzip or _member_starts_record(
                window[offset : offset + _HEADER_STEP]
            ):
                return window_start + offset
    return end


def _member_starts_record(member_head: bytes) -> bool:
    try:
        head = zlib.decompressobj(wbits=31).decompress(member_head, _HEADER_STEP)
    except zlib.error:
        return False
    return bool(_RECORD_START.match(head))


class _UncompressedStream:
    """Byte stream over an uncompressed archive."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.pull = file.read

    def position(self, buffered_bytes: int) -> int:
        return self._file.tell() - buffered_bytes

    def skip(self, n: int) -> bool:
        self._file.seek(n - 1, 1)
        return bool(self._file.read(1))


class _GzipStream:
    """Byte stream over a gzipped archive, decompressed on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._open_member(file.tell())

    def _open_member(self, start: int) -> None:
        self._file.seek(start)
        self._start, self._inflater = start, zlib.decompressobj(wbits=31)
        self._input = head = self._file.read(_HEADER_STEP)
        self._at_end = not head
        has_size = (
            len(head) >= 24 and head[3] & 4 and head[10:16] == _SIZED_MEMBER_HEADER[10:]
        )
        self._size, self._left = (
            struct.unpack_from(_UINT32_PAIR_FORMAT, head, 16) if has_size else (0, 0)
        )

    def position(self, buffered_bytes: int) -> int:
        return self._start

    def pull(self, n: int) -> bytes:
        """Read up to ``n`` decompressed bytes from one member. The result is empty only at EOF."""
        while not self._at_end:
            if self._inflater.eof:
                self._open_member(self._file.tell() - len(self._inflater.unused_data))
                continue
            compressed = self._input or self._file.read(8 * _HEADER_STEP)
            data = self._inflater.decompress(compressed, n)
            self._input = self._inflater.unconsumed_tail
            self._left -= len(data)
            if data:
                return data
            if not compressed and not self._inflater.eof:
                raise WarcError("the file ends inside a gzip member")
        return b""

    def skip(self, n: int) -> bool:
        if self._size and n <= self._left <= n + len(_END_OF_RECORD):
            self._file.seek(self._start + self._size - 1)
            is_complete = bool(self._file.read(1))
            self._open_member(self._start + self._size)
            return is_complete
        while n and (data := self.pull(min(n, _STEP))):
            n -= len(data)
        return n == 0


class RecordReader:
    """Reads a plain or gzipped archive, beginning with the record at byte offset ``start``.

    Iteration yields each record's offset and headers, with lowercased header names. The content
    block is skipped unless ``read_block`` is called before advancing to the next record.
    """

    def __init__(self, file: BinaryIO, start: int = 0):
        file.seek(start)
        is_gzip = file.read(2) == _GZIP_MAGIC
        file.seek(start)
        self._source = _GzipStream(file) if is_gzip else _UncompressedStream(file)
        self._buffer, self._unread = b"", 0

    def __iter__(self) -> Iterator[tuple[int, dict[str, str]]]:
        while self._find_record():
            offset = self._source.position(len(self._buffer))
            headers = self._read_headers()
            if not headers.get("content-length", "").isdecimal():
                raise WarcError(f"the record at byte {offset} has no Content-Length")
            self._unread = int(headers["content-length"])
            yield offset, headers
            skip_bytes, self._buffer = (
                self._unread - len(self._buffer),
                self._buffer[self._unread :],
            )
            if skip_bytes > 0 and not self._source.skip(skip_bytes):
                raise WarcError(f"the file ends inside the record at byte {offset}")

    def read_block(self) -> bytes:
        parts, self._buffer = [self._buffer[: self._unread]], self._buffer[
            self._unread :
        ]
        self._unread -= len(parts[0])
        while self._unread:
            parts.append(self._source.pull(min(self._unread, _STEP)))
            if not parts[-1]:
                raise WarcError("the file ends inside a record")
            self._unread -= len(parts[-1])
        return b"".join(parts)

    def _find_record(self) -> bool:
        """Skip the line breaks between records and return whether another record follows."""
        self._buffer = self._buffer.lstrip(b"\r\n")
        while not self._buffer and (data := self._source.pull(_HEADER_STEP)):
            self._buffer = data.lstrip(b"\r\n")
        return bool(self._buffer)

    def _read_headers(self) -> dict[str, str]:
        while not (separator := _BLANK_LINE.search(self._buffer)):
            data = self._source.pull(max(_HEADER_STEP, len(self._buffer)))
            if not data or len(self._buffer) > _MAX_HEADER_BYTES:
                raise WarcError("a record's headers do not end")
            self._buffer += data
        head, self._buffer = (
            self._buffer[: separator.start()],
            self._buffer[separator.end() :],
        )
        version, *lines = re.sub(
            r"\r?\n[ \t]+", " ", head.decode(errors="replace")
        ).split("\n")
        if not version.startswith("WARC/"):
            raise WarcError(f"a record begins with {version[:40]!r}")
        fields = (line.partition(":") for line in lines)
        return {name.strip().lower(): value.strip(" \t\r") for name, _, value in fields}
