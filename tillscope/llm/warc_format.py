"""Serialisation and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

CRLF = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
CHUNK_START = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
MAX_LINE_BYTES = 16 * 1024 * 1024
GZIP_WBITS = 16 + zlib.MAX_WBITS

Headers = dict[str, str]


class FramingError(ValueError):
    """Raised when data does not match its declared length or expected delimiters."""


def format_digest_header(sha1_hex: str) -> str:
    """Format a hex SHA-1 digest as a base32 WARC header value."""
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def parse_digest_header(header_value: str) -> str | None:
    """Parse a base32 or hex SHA-1 digest header into lowercase hex. Return None for any other format."""
    if match := re.fullmatch(
        "SHA-?1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", header_value.upper()
    ):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None


def _parse_headers(lines: Iterable[bytes]) -> Headers:
    """Parse headers into a dict keyed by lowercase name. Lines starting with whitespace continue the previous field."""
    headers, name = {}, ""
    for line in lines:
        text = line.decode(errors="replace")
        if text[:1] in (" ", "\t") and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t\r\n")
    return headers


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Build an HTTP response for `payload` using chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return HTTP_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(response: bytes) -> bytes:
    """Return the body of an HTTP response, stripping any chunked framing, chunk extensions and trailers."""
    head_end = HTTP_HEAD_END.search(response)
    if not head_end:
        raise FramingError("The HTTP headers do not end")
    headers = _parse_headers(response[: head_end.start()].splitlines()[1:])
    position = head_end.end()
    if not headers.get("transfer-encoding", "").lower().endswith("chunked"):
        return response[position:]
    chunks = []
    while chunk_header := CHUNK_START.match(response, position):
        end = chunk_header.end() + int(chunk_header[1], 16)
        if end == chunk_header.end():
            return b"".join(chunks)
        if response[end : end + len(CRLF)] != CRLF:
            break
        chunks.append(response[chunk_header.end() : end])
        position = end + len(CRLF)
    raise FramingError(f"Broken chunk at byte {position}")


def segment_record(
    headers: Headers, block: bytes, segment_bytes: int
) -> Iterator[tuple[Headers, bytes]]:
    """Split a record into a first segment and continuation records, or yield it unchanged if its block fits."""
    if len(block) <= segment_bytes:
        yield headers, block
        return
    origin_id = headers["WARC-Record-ID"]
    yield headers | {"WARC-Segment-Number": "1"}, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, origin_id + str(segment_number)).urn}>",
            "WARC-Date": headers["WARC-Date"],
            "WARC-Target-URI": headers["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": str(segment_number),
        }
        if start + segment_bytes >= len(block):
            continuation["WARC-Segment-Total-Length"] = str(len(block))
        yield continuation, block[start : start + segment_bytes]


def compress_record(headers: Headers, block: bytes) -> bytes:
    """Serialise and compress a record as a standalone gzip member."""
    fields = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_WBITS)
    return compressor.compress(header_bytes + block + CRLF + CRLF) + compressor.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[Headers, bytes]]:
    """Yield the headers and block of each record in an uncompressed stream, one record at a time."""
    while version := stream.readline(MAX_LINE_BYTES):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise FramingError(f"No record starts with {version[:20]!r}")
        headers = _parse_headers(
            iter(lambda: stream.readline(MAX_LINE_BYTES).rstrip(CRLF), b"")
        )
        length = headers.get("content-length", "")
        if not re.fullmatch("[0-9]{1,10}", length) or len(
            block := stream.read(int(length))
        ) < int(length):
            raise FramingError(f"Record {headers.get('warc-record-id')} is cut short")
        yield headers, block
