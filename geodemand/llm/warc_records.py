"""WARC 1.1 response and revisit records (ISO 28500) for HTML pages."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's WARC header fields and HTTP payload. The payload is empty for a revisit."""

    fields: dict[str, str]
    payload: bytes


def format_record(
    fields: Mapping[str, object], payload_bytes: int, payload: bytes
) -> bytes:
    """Serialize a record, omitting `fields` that are None. `payload_bytes` sets the HTTP Content-Length."""
    block = _HTTP_HEADER_TEMPLATE % payload_bytes + payload
    fields = {
        **fields,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _VERSION,
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse_record(data: bytes) -> WarcRecord:
    """Parse one complete record. Content-Length determines where it ends, so the payload can contain any bytes."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields.get("Content-Length", 0))
    if version != _VERSION or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not a whole {_VERSION} record: {data[:80]!r}")
    return WarcRecord(fields, body[:length].partition(_BLANK_LINE)[2])
