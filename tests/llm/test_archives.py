"""Tests for ZIP directories, indexes and WARC records. Pages and corrupt files are synthetic."""

import gzip
import hashlib
import io
import json
import struct
import zipfile

import pyarrow as pa
import pytest

from tastemill.llm.archives import reader, records
from tastemill.llm.archives.writer import write_packages
from tastemill.llm.archives.zip_directory import InvalidPackageError, read_members
from tests.llm.helpers import sort_rows, prose, table


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_zip_archive(
    members: dict[str, bytes], deflated=(), comment: bytes = b""
) -> bytes:
    with zipfile.ZipFile(stream := io.BytesIO(), "w") as package:
        package.comment = comment
        for name, content in members.items():
            package.writestr(
                name, content, zipfile.ZIP_DEFLATED if name in deflated else None
            )
    return stream.getvalue()


@pytest.mark.parametrize("zip64", [False, True])
def test_read_members_returns_byte_ranges(zip64, monkeypatch):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 8)
    members = {"a": b"first member", "é/b": b"", "c": b"PK\x05\x06" * 9}
    content = make_zip_archive(members, comment=b"PK\x05\x06" + b"misleading" * 3)
    assert (b"PK\x06\x06" in content) == zip64
    actual = read_members(pa.BufferReader(content))
    assert {m.name: content[m.start : m.start + m.size] for m in actual} == members
    assert list(read_members(pa.BufferReader(make_zip_archive({})))) == []


def test_locates_member_beyond_4gb_with_small_reads():
    base_offset, read_sizes = 5 << 30, []

    class SparseFile(io.BytesIO):
        """An in-memory file whose first ``base_offset`` bytes are not stored."""

        def tell(self):
            return super().tell() + base_offset

        def seek(self, offset, whence=0):
            return super().seek(offset - base_offset, whence)

        def size(self):
            return len(self.getvalue()) + base_offset

        def read_at(self, count, offset):
            read_sizes.append(count)
            return self.getvalue()[
                max(offset - base_offset, 0) : offset - base_offset + count
            ].rjust(count, b"\0")

    with zipfile.ZipFile(file := SparseFile(), "w") as package:
        package.writestr("far", b"away")
    (member,) = read_members(file)
    assert (
        member.start > base_offset
        and file.read_at(member.size, member.start) == b"away"
    )
    assert sum(read_sizes) < 70_000


def test_rejects_corrupt_packages():
    content = make_zip_archive({"a": b"member"})
    bad_offset_zip = content[:-6] + struct.pack("<I", 3) + content[-2:]
    for corrupt_zip in (
        b"",
        b"plain text" * 9,
        content[:-1],
        bad_offset_zip,
        b"XX" + content[2:],
    ):
        with pytest.raises(InvalidPackageError):
            list(read_members(pa.BufferReader(corrupt_zip)))


def test_pages_round_trip(spark, tmp_path):
    warc_like = "é\r\n\r\nWARC/1.1\r\n" * 9
    large = "é" * 50
    small = "é" * 49 + "e"
    rows = [(i, f"http://hot.example/{i}", warc_like) for i in range(40, 9, -1)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/é b\r\nX: y", prose(1, 60_000)),
    ]
    rows += [
        (4, "u", small),
        (5, "u", small),
        (7, "u", large),
        *[(6, "u", large)] * 2,
        (None, "u", large),
    ]
    packages_df = write_packages(
        make_pages_df(spark, rows), str(tmp_path / "new folder"), package_bytes=2000
    )
    entries_df = reader.read_index_entries(packages_df, range_bytes=500)
    records_df = reader.read_records(entries_df, range_bytes=1000)

    def get_expected_summary(page_id, _, html):
        payload = (html or "").encode()
        original_id = {warc_like: 10, large: 6}.get(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref

    actual = reader.summarise_payloads(records_df).collect()
    assert sort_rows(actual) == sort_rows(get_expected_summary(*row) for row in rows)
    (record,) = reader.read_records(
        entries_df.filter("url LIKE 'http://a.%'")
    ).collect()
    assert (record.url, record.status) == (
        "http://a.example/%C3%A9%20b%0D%0AX:%20y",
        200,
    )
    assert record.payload.decode() == prose(1, 60_000)

    paths = list(tmp_path.glob("*/*.wacz"))
    assert len(paths) == packages_df.count() > 4
    with zipfile.ZipFile(paths[0]) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )


def test_reads_third_party_packages_and_flags_unreadable_entries(spark, tmp_path):
    gzip_record = records.serialise({"WARC-Type": "resource"}, b"packed")
    plain_record = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 5\r\n\r\nplain\r\n\r\n"
    )

    def make_cdx_line(filename: str, offset: int, length: int) -> bytes:
        entry = json.dumps({"filename": filename, "offset": offset, "length": length})
        return f"key 1 {entry}\n".encode()

    invalid_lines = [
        make_cdx_line("a.warc.gz", 1, 20),
        make_cdx_line("a.warc.gz", 9, 999),
        make_cdx_line("c.warc", 0, 9),
        b"junk",
    ]
    index_blocks = [b"!meta 0 {}\n", make_cdx_line("a.warc.gz", 0, len(gzip_record))]
    members = {
        "archive/a.warc.gz": gzip_record,
        "archive/b.warc": b"skip" + plain_record,
        "archive/c.warc": plain_record,
        "indexes/a.cdx.gz": b"".join(map(gzip.compress, index_blocks)),
        "indexes/b.cdx": b"".join(
            [make_cdx_line("b.warc", 4, len(plain_record)), *invalid_lines]
        ),
    }
    (tmp_path / "a b.wacz").write_bytes(
        make_zip_archive(members, deflated=["indexes/b.cdx", "archive/c.warc"])
    )
    records_df = reader.read_records(
        reader.read_index_entries(reader.find_packages(spark, f"{tmp_path}/*.wacz"))
    )
    actual = records_df.selectExpr(
        "record_type", "string(payload)", "error IS NOT NULL"
    ).collect()
    valid_rows = [("resource", "packed", False), ("resource", "plain", False)]
    assert sort_rows(actual) == sort_rows([*valid_rows, *[(None, None, True)] * 4])


def test_empty_input(spark, tmp_path):
    packages_df = write_packages(make_pages_df(spark, []), str(tmp_path / "archives"))
    records_df = reader.read_records(reader.read_index_entries(packages_df))
    assert reader.summarise_payloads(records_df).collect() == []
