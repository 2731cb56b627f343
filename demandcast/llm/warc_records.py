"""Serialize and parse individual WARC 1.1 records of HTTP responses (ISO 28500)."""

import base64
import hashlib
import string
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Target URI for pages without a URL.
DEFAULT_TARGET_URI = "about:blank"

COMPRESSION_LEVEL = 3

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. Page ids are null in third-party archives."""

    record_id: str
    record_type: str
    url: str | None
    date: str
    page_id: int | None
    refers_to: int | None
    payload_digest: str | None
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """Return the ``sha1:``-prefixed Base32 digest that web archives use to identify payloads."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL as printable ASCII to prevent header injection through line breaks."""
    return quote(url, safe=string.punctuation) if url else DEFAULT_TARGET_URI


def record_id(page_id: int, date: str) -> str:
    """Return a deterministic record id for a page, so that any task can reference the record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}@{date}').urn}>"


def encode_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    digest: str,
    date: str,
    refers_to: int | None = None,
    refers_to_url: str | None = None,
) -> bytes:
    """Encode a response record as a gzip member.

    If ``refers_to`` is set, encode a revisit record without the payload instead.
    """
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if refers_to is None else b""
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": record_id(refers_to, date),
            "WARC-Refers-To-Target-URI": target_uri(refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": refers_to,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _encode_headers("WARC/1.1", headers) + block + _BLANK_LINE
    return zlib.compress(record, COMPRESSION_LEVEL, _GZIP_WBITS)


def decode_record(data: bytes) -> Record:
    """Parse one record, plain or gzipped. Raises ``ValueError`` if it is truncated or corrupt."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, _GZIP_WBITS)
        except zlib.error as error:
            raise ValueError(f"The record is damaged: {error}") from error
    raw_headers, _, body = data.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip() for name, _, value in fields}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("Not a complete WARC record")

    payload = body[:length]
    digest = headers.get("warc-payload-digest")
    if headers["warc-type"] == "revisit":
        payload = None
    else:
        if headers.get("content-type", "").startswith("application/http"):
            payload = payload.partition(_BLANK_LINE)[2]
        actual_digest = payload_digest(payload)
        digest = digest or actual_digest
        if (
            digest.startswith("sha1:")
            and len(digest) == len(actual_digest)
            and digest != actual_digest
        ):
            raise ValueError("The payload does not match its digest")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    metadata = [
        headers.get(f"warc-{name}")
        for name in ("record-id", "type", "target-uri", "date")
    ]
    return Record(*metadata, page_id, refers_to, digest, payload)


def _encode_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE
