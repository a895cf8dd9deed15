"""Serialization and parsing for WARC 1.1 (ISO 28500) response, revisit and warcinfo records."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, "
    "payload_digest string, payload_bytes bigint, original_id string, payload binary"
)

_BLANK_LINE = b"\r\n\r\n"


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _record_id(*key_parts) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _format_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def format_warcinfo(file_name: str, date: str) -> bytes:
    """Serialize the warcinfo record written at the start of each archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _format_record(
        headers, b"software: clickmart\r\nformat: WARC File Format 1.1\r\n"
    )


def format_capture(capture: dict, date: str) -> bytes:
    """Serialize a capture as a response record, or as a revisit record if `original` is set."""
    sha1 = capture["sha1"]
    original = capture["original"]
    key_parts = date, capture["page_id"], capture["url"], sha1, capture["copy"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*key_parts),
        "WARC-Date": date,
        "WARC-Target-URI": _sanitize_target_uri(capture["url"]),
        "WARC-Payload-Digest": _format_digest(sha1),
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], sha1, 1
            ),
            "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {capture['payload_bytes']}"
    )
    return _format_record(
        headers, http_headers.encode() + _BLANK_LINE + (capture["payload"] or b"")
    )


def _parse_headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def parse_captures(stream: BinaryIO) -> Iterator[dict]:
    """Yield an archive's response and revisit records as rows matching `RECORD_SCHEMA`.

    Raises ValueError if a record is truncated or its payload does not match its digest.
    """
    while version := stream.readline():
        lines = list(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        headers = _parse_headers(lines)
        block = stream.read(int(headers.get("content-length", 0)))
        if not version.startswith(b"WARC/") or stream.read(4) != _BLANK_LINE:
            raise ValueError(f"broken WARC record {headers.get('warc-record-id')}")
        if headers["warc-type"] in ("response", "revisit"):
            yield _parse_capture(headers, block)


def _parse_capture(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(_BLANK_LINE)
    digest = headers["warc-payload-digest"]
    payload_bytes = len(payload)
    if headers["warc-type"] == "revisit":
        payload = None
        payload_bytes = int(
            _parse_headers(http_headers.split(b"\r\n"))["content-length"]
        )
    elif digest != _format_digest(hashlib.sha1(payload).digest()):
        raise ValueError(
            f"wrong payload digest in WARC record {headers['warc-record-id']}"
        )
    return {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "payload_digest": digest.removeprefix("sha1:"),
        "payload_bytes": payload_bytes,
        "original_id": headers.get("warc-refers-to"),
        "payload": payload,
    }
