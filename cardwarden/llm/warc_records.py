"""Format and parse WARC 1.1 (ISO 28500) response and revisit records."""

import base64
import hashlib
import re
from urllib.parse import quote

# Standard profile URI for a revisit whose payload digest matches that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "page_id bigint, record_type string, payload binary, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_url string"
)

_DOUBLE_CRLF = b"\r\n\r\n"
_PAGE_ID_PATTERN = re.compile(r"<urn:page:(-?\d+):")
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20]")


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    original: dict | None,
) -> bytes:
    """Build a response record, or a revisit record if ``original`` holds another page's ``page_id`` and ``url``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_header + _DOUBLE_CRLF + (b"" if original else payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = _format_record_id(original["page_id"], digest)
        headers["WARC-Refers-To-Target-URI"] = _escape_target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return warc_header.encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF


def parse_record(record: bytes) -> dict:
    """Parse a record into ``RECORD_SCHEMA`` fields. A revisit has its original's size and digest, but no payload.

    Raises ValueError if a response's payload does not match the digest in its header.
    """
    warc_header, _, rest = record.partition(_DOUBLE_CRLF)
    headers = _parse_headers(warc_header)
    http_header, _, payload = rest[: int(headers["content-length"])].partition(
        _DOUBLE_CRLF
    )
    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:"))
    is_revisit = headers["warc-type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
    return {
        "page_id": _parse_page_id(headers["warc-record-id"]),
        "record_type": headers["warc-type"],
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            int(_parse_headers(http_header)["content-length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest.hex(),
        "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
        "refers_to_url": headers.get("warc-refers-to-target-uri"),
    }


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'unnumbered' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    return int(match[1]) if (match := _PAGE_ID_PATTERN.match(record_id)) else None


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" ") for name, _, value in fields}
