"""WARC 1.1 record I/O: serialize response and revisit records, and parse records of any type."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from string import punctuation
from urllib.parse import quote

from startgate.llm.zip_directory import CorruptArchiveError, ReadAt

RESPONSE, REVISIT = "response", "revisit"
GZIP_WINDOW = 16 + zlib.MAX_WBITS

# Standard WARC-Profile URI for a revisit record with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_BYTES = 4096


def encode_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so that the URL is safe in a header line."""
    return quote(url or "about:blank", safe=punctuation)


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32 SHA-1 digest with the ``sha1:`` prefix used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(
    fields: Mapping[str, object], payload: bytes, refers_to: str | None, level: int
) -> bytes:
    """Serialize an HTML response as one gzip member. With ``refers_to``, write a revisit with only the HTTP header."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to:
        type_fields = {
            "WARC-Type": REVISIT,
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": refers_to,
        }
    else:
        type_fields = {"WARC-Type": RESPONSE}
        block = block + payload
    header = {
        **type_fields,
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in header.items() if value is not None
    )
    return zlib.compress(
        f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE, level, GZIP_WINDOW
    )


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its header fields, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the raw body as captured.
    """
    try:
        data = (
            zlib.decompress(data, GZIP_WINDOW) if data.startswith(_GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise CorruptArchiveError(
            f"A record cannot be decompressed: {error}"
        ) from error
    fields, start, end = _read_header(data)
    if end > len(data):
        raise CorruptArchiveError("A record is shorter than its Content-Length")
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, (
        data[start:end].partition(_BLANK_LINE)[2] if is_http else data[start:end]
    )


def gzip_member_lengths(chunks: Iterable[bytes]) -> Iterator[int]:
    """Yield the compressed length of each member of a multi-member gzip stream."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    length = 0
    for chunk in chunks:
        while chunk:
            decompressor.decompress(chunk)
            length = length + len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield length
                decompressor = zlib.decompressobj(GZIP_WINDOW)
                length = 0
    if length:
        yield length


def plain_record_lengths(read_at: ReadAt, start: int, end: int) -> Iterator[int]:
    """Yield the length of each uncompressed record in a byte range, reading only the headers."""
    while start < end:
        read_size = _HEADER_BYTES
        while (
            _BLANK_LINE not in (header := read_at(min(read_size, end - start), start))
            and read_size < end - start
        ):
            read_size *= 2
        length = min(_read_header(header)[2] + len(_BLANK_LINE), end - start)
        yield length
        start += length


def _read_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return a record's header fields and the start and end offsets of its content block."""
    header_end = data.find(_BLANK_LINE)
    if header_end < 0 or not data.startswith(b"WARC/"):
        raise CorruptArchiveError("A record has no WARC header")
    lines = re.sub(
        r"\r\n[ \t]+", " ", data[:header_end].decode(errors="replace")
    ).split("\r\n")[1:]
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("A record has no Content-Length")
    start = header_end + len(_BLANK_LINE)
    return fields, start, start + int(fields["content-length"])
