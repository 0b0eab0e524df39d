"""Serialise and parse WARC 1.1 records (ISO 28500) and their HTTP responses (RFC 9112)."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
RECORD_END = 2 * CRLF
GZIP_MAGIC = b"\x1f\x8b"
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_CHUNK_END = re.compile(rb"\r?\n")


class MalformedRecordError(ValueError):
    """Raised when the input is not a well-formed WARC record or HTTP message."""


def sha1_base32(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest that identifies a payload in an archive."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is None."""
    field_lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(field_lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + RECORD_END


def format_segments(
    fields: Mapping[str, object], block: bytes, limit: int
) -> Iterator[bytes]:
    """Serialise a record, adding continuation records if its block exceeds ``limit`` bytes."""
    if len(block) <= limit:
        yield format_record(fields, block)
        return
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:limit])
    origin_id = str(fields["WARC-Record-ID"])
    for segment_number, start in enumerate(range(limit, len(block), limit), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id.removesuffix('>')}:{segment_number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + limit >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + limit])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and the block of each record."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedRecordError("no record begins here")
        header_lines = []
        while (line := stream.readline()) and not line.isspace():
            header_lines.append(line)
        fields = _parse_header_fields(b"".join(header_lines))
        length = parse_non_negative_int(fields.get("content-length"))
        if (
            length is None
            or length >= 1 << 31
            or len(block := stream.read(length)) < length
        ):
            raise MalformedRecordError("a block does not have its stated length")
        yield fields, block


def parse_non_negative_int(value: str | None) -> int | None:
    """Parse a field as a non-negative integer, returning None if it is missing or invalid."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def format_response_head(length: int | None) -> bytes:
    """Build the HTTP status line and headers, using chunked encoding if ``length`` is None."""
    framing = (
        "Transfer-Encoding: chunked" if length is None else f"Content-Length: {length}"
    )
    lines = [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        framing,
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def format_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response, using chunked encoding if the payload exceeds ``chunk_bytes``."""
    if len(payload) <= chunk_bytes:
        return format_response_head(len(payload)) + payload
    chunks = [
        payload[pos : pos + chunk_bytes] for pos in range(0, len(payload), chunk_bytes)
    ]
    framed = (b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return format_response_head(None) + b"".join(framed)


def split_message(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its header fields and raw body."""
    if not (separator := _HEAD_END.search(block)):
        raise MalformedRecordError("an HTTP head does not end")
    return (
        _parse_header_fields(block[: separator.start()].partition(b"\n")[2]),
        block[separator.end() :],
    )


def decode_transfer(headers: Mapping[str, str], body: bytes) -> bytes:
    """Return the payload of a body, stripping any chunk sizes, extensions and trailers."""
    if "chunked" not in headers.get("transfer-encoding", "").lower():
        return body
    chunks, pos = [], 0
    while size_match := _CHUNK_SIZE.match(body, pos):
        stop = size_match.end() + int(size_match[1], 16)
        if stop == size_match.end():
            return b"".join(chunks)
        if stop > len(body) or not (end_match := _CHUNK_END.match(body, stop)):
            break
        chunks.append(body[size_match.end() : stop])
        pos = end_match.end()
    raise MalformedRecordError("the chunks of a body do not add up")


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }
