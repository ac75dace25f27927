"""Locate the members of a ZIP file with small range reads, starting from its central directory."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11
_MAX_COMMENT = 0xFFFF


class InvalidPackageError(ValueError):
    """The file is not a ZIP archive, is truncated, or can't be read with range reads."""


class Member(NamedTuple):
    """A ZIP member stored as ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


class _RecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise InvalidPackageError(f"expected a complete {self.signature!r} record")
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and struct layouts; unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and start offset of the central directory."""
    tail_size = min(file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in a comment. The real EOCD record's comment ends at EOF.
    offset = len(tail) - _EOCD.size + 1
    while offset > 0 and (offset := tail.rfind(_EOCD.signature, 0, offset + 3)) >= 0:
        disk, n_entries, size, start, comment_size = _EOCD.unpack(tail, offset)
        if offset + _EOCD.size + comment_size == len(tail):
            break
    else:
        raise InvalidPackageError("no end of a central directory")

    if (locator_offset := offset - _ZIP64_EOCD_LOCATOR.size) >= 0 and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, locator_offset
    ):
        (zip64_offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_offset)
        zip64_eocd = file.read_at(_ZIP64_EOCD.size, zip64_offset)
        disk, n_entries, size, start = _ZIP64_EOCD.unpack(zip64_eocd)
    if disk or start + size > file.size():
        raise InvalidPackageError("the central directory doesn't lie within this file")
    return n_entries, size, start


def _resolve_zip64_values(extra: bytes, values: tuple[int, ...]) -> list[int]:
    """Replace overflowed ``values``, in order, with 64-bit values from the ZIP64 extra field."""
    offset, zip64_values = 0, []
    while offset + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA and offset + 4 + size <= len(extra):
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, offset + 4))
        offset += 4 + size
    if values.count(_IN_ZIP64_EXTRA) > len(zip64_values):
        raise InvalidPackageError("a ZIP64 extra field is missing")
    return [
        zip64_values.pop(0) if value == _IN_ZIP64_EXTRA else value for value in values
    ]


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield each member in the central directory, using its local header to locate its data."""
    n_entries, size, start = _locate_central_directory(file)
    directory, offset = file.read_at(size, start), 0
    for _ in range(n_entries):
        entry = _CENTRAL_HEADER.unpack(directory, offset)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        extra_offset = offset + _CENTRAL_HEADER.size + name_size
        name = directory[extra_offset - name_size : extra_offset]
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437", "replace")
        if flags & _ENCRYPTED:
            raise InvalidPackageError(f"{name} is encrypted")
        extra = directory[extra_offset : extra_offset + extra_size]
        _, compressed_size, header_offset = _resolve_zip64_values(
            extra, (file_size, compressed_size, header_offset)
        )
        field_sizes = _LOCAL_HEADER.unpack(
            file.read_at(_LOCAL_HEADER.size, header_offset)
        )
        yield Member(
            name,
            method,
            header_offset + _LOCAL_HEADER.size + sum(field_sizes),
            compressed_size,
        )
        offset = extra_offset + extra_size + comment_size
