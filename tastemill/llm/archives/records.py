"""Serialise and parse individual WARC records (ISO 28500)."""

import zlib
from collections.abc import Mapping

GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"


def serialise(headers: Mapping[str, object], block: bytes, level: int = 3) -> bytes:
    """Serialise a record as an independently readable gzip member. Null headers are omitted."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level, GZIP_WBITS
    )


def _parse_headers(header_bytes: bytes) -> tuple[str, dict[str, str]]:
    unfolded = header_bytes.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    first_line, *lines = unfolded.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first_line, {name.lower(): value.strip(" \t") for name, _, value in pairs}


def parse(data: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """Parse a record into its headers (with lowercase names), HTTP status (if any) and payload.

    Raises ``ValueError`` or ``zlib.error`` if ``data`` is not a complete record.
    """
    record = zlib.decompress(data, GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, headers = _parse_headers(header_bytes)
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("not a whole WARC record")
    block = rest[:length]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    http_headers, _, payload = block.partition(_BLANK_LINE)
    status = http_headers.partition(b" ")[2][:3]
    return headers, int(status) if status.isdigit() else None, payload
