"""Encode and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 20
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from the given values."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def encode_gzip_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a standalone gzip member, omitting fields whose value is None."""
    header = _encode_header("WARC/1.1", {**fields, "Content-Length": len(block)})
    return gzip.compress(header + block + 2 * _CRLF, compresslevel=1, mtime=0)


def encode_segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield the encoded record, split into segments if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield encode_gzip_record(fields, block)
        return
    yield encode_gzip_record(
        {**fields, "WARC-Segment-Number": 1}, block[:segment_bytes]
    )
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield encode_gzip_record(continuation, block[start:end])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, with lowercase names, and its content block.

    Raises ValueError if a record is malformed or truncated.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        lines = []
        while line := stream.readline(_MAX_LINE_BYTES).rstrip(_CRLF):
            lines.append(line)
        fields = _parse_header_fields(lines)
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError("a record has no length or is cut off")
        yield fields, block


def encode_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode the payload as an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return encode_http_header({"Transfer-Encoding": "chunked"}) + body


def encode_http_header(fields: Mapping[str, object]) -> bytes:
    return _encode_header(
        "HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", **fields}
    )


def parse_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Return an HTTP message's header fields, with lowercase names, and its raw body."""
    header, _, body = block.partition(2 * _CRLF)
    return _parse_header_fields(header.splitlines()[1:]), body


def decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, dropping extensions and trailers. Raises ValueError if malformed."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(chunks)
        position = start + size + len(_CRLF)
        if body[start + size : position] != _CRLF:
            break
        chunks.append(body[start : start + size])
    raise ValueError("the chunks of a body do not add up")


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header fields. A line that starts with whitespace continues the previous field."""
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name is not None and text.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
