"""Serialise and parse WARC 1.1 records of HTML pages, with one gzip member per record."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from hashlib import sha256
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for null URLs, since every capture requires a WARC-Target-URI.
NO_URL = "urn:tillhouse:no-url"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 1 << 14


def build_capture_record(
    page: Mapping, payload: bytes, original: Mapping | None
) -> bytes:
    """Build a response record, or a revisit with only HTTP headers if ``original`` is given."""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": page["date"],
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["size"],
    }
    return build_record(
        fields,
        _format_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        _format_headers("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def compress(record: bytes, level: int) -> bytes:
    return zlib.compress(record, level, _GZIP_WBITS)


def read_captures(source: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from the current position, with file offset and length.

    A response's size and digest reflect the bytes actually read. Raises an error if the file is
    truncated or a payload doesn't match its declared digest.
    """
    for offset, length, member in _read_gzip_members(source):
        fields, body = _parse_message(member)
        record_type = fields["warc-type"]
        if record_type not in ("response", "revisit"):
            continue
        http_headers, payload = _parse_message(body[: int(fields["content-length"])])
        digest = fields["warc-payload-digest"].removeprefix("sha256:")
        if record_type == "response" and sha256(payload).hexdigest() != digest:
            raise ValueError(f"The payload at byte {offset} doesn't match its digest.")
        url = fields["warc-target-uri"]
        yield {
            "page_id": _parse_optional_int(fields.get("page-id")),
            "url": None if url == NO_URL else url,
            "date": fields["warc-date"],
            "record_type": record_type,
            "record_id": fields["warc-record-id"],
            "refers_to": _parse_optional_int(fields.get("refers-to-page-id")),
            "refers_to_record": fields.get("warc-refers-to"),
            "payload_bytes": (
                len(payload)
                if record_type == "response"
                else int(http_headers["content-length"])
            ),
            "payload_digest": digest,
            "payload": payload if record_type == "response" else None,
            "offset": offset,
            "length": length,
        }


def _format_target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    )


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _read_gzip_members(source: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = source.tell(), b""
    while pending := pending or source.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(pending)
        parts = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (chunk := source.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        yield offset, length - len(pending), b"".join(parts)
        offset += length - len(pending)
