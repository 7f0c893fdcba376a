"""Decode the transfer and content encodings of HTTP payloads stored by crawlers."""

import re
import zlib

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15}) *(?:;[^\r\n]*)?\r?\n")
# zlib wbits values to try per encoding. Servers send "deflate" with or without a zlib header.
_WINDOW_BITS = {"gzip": (31,), "x-gzip": (31,), "deflate": (15, -15)}


def decode_body(http_head: str | None, payload: bytes, max_bytes: int) -> bytes | None:
    """Decode ``payload`` using the encodings declared in ``http_head``.

    Return None if an encoding is unsupported, the data is corrupt, or the decompressed size would
    exceed ``max_bytes``.
    """
    body = payload
    for encoding in reversed(
        _parse_encodings(http_head, "content") + _parse_encodings(http_head, "transfer")
    ):
        if body and encoding != "identity":
            body = (
                _decode_chunked(body)
                if encoding == "chunked"
                else _decompress(body, encoding, max_bytes)
            )
    return body


def _parse_encodings(http_head: str | None, kind: str) -> list[str]:
    header_values = re.findall(
        rf"^{kind}-encoding:(.*)", (http_head or "").lower(), re.MULTILINE
    )
    return " ".join(header_values).replace(",", " ").split()


def _decode_chunked(payload: bytes) -> bytes | None:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(payload[size_match.end() : offset])
    return None


def _decompress(payload: bytes, encoding: str, max_bytes: int) -> bytes | None:
    for window_bits in _WINDOW_BITS.get(encoding, ()):
        decompressor = zlib.decompressobj(window_bits)
        try:
            body = decompressor.decompress(payload, max_bytes + 1)
        except zlib.error:
            continue
        return body if decompressor.eof and len(body) <= max_bytes else None
    return None
