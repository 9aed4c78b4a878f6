"""Serialize and parse WARC 1.1 records. Each record is a separate gzip member to allow random access."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Capture(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None

    def uri(self) -> str:
        """Return a header-safe URL, with whitespace and non-ASCII characters percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, digest: str) -> str:
        """Return a deterministic record id, so a revisit can reference a response without reading it."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.uri()} {self.page_id} {digest}').urn}>"


class Record(NamedTuple):
    """A record's WARC headers and HTTP body. The body is empty for a revisit."""

    headers: Mapping[str, str]
    body: bytes


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 hex digest of a payload."""
    return hashlib.sha1(payload, usedforsecurity=False).hexdigest()


def format_record(
    page: Capture,
    payload: bytes,
    digest: str,
    original: Capture | None,
    date: str,
    level: int,
) -> bytes:
    """Serialize a gzipped response record, or a revisit record without the payload if ``original`` is given."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri(),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id(digest),
            "WARC-Refers-To-Target-URI": original.uri(),
            "WARC-Refers-To-Date": date,
        }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(
        warc_header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def parse_record(gzip_member: bytes | memoryview) -> Record:
    """Parse one gzipped record. A corrupt record raises on a checksum or ``Content-Length`` mismatch."""
    warc_header, _, content = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
        _BLANK_LINE
    )
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers.get("Content-Length", -1))
    if not version.startswith("WARC/") or content[length:] != _BLANK_LINE:
        raise ValueError(f"not a whole WARC record: {warc_header[:200]!r}")
    return Record(
        headers, content[content.index(_BLANK_LINE) + len(_BLANK_LINE) : length]
    )
