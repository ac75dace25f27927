"""Write pages to ZIP packages, each containing a stored WARC file and its CDXJ index."""

import hashlib
import json
import string
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm import storage
from tastemill.llm.archives.records import serialise
from tastemill.llm.corpus import null_to_empty
from tastemill.llm.lookups import sparse_left_join
from tastemill.sources.files import Folder

MANIFEST = "manifest"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ARCHIVE = "data.warc.gz"
# Limit the records per package, because its index is sorted in memory.
_MAX_RECORDS = 200_000
_ROWS_AT_ONCE = 256


def _record_id(page_id: str, url: str) -> Column:
    record_key = F.to_json(
        F.struct(F.col(page_id).alias("id"), F.col(url).alias("url"), "digest")
    )
    return F.regexp_replace(
        F.md5(record_key), "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
    )


def plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page. For a revisit, ``original`` is the id of the referenced response."""
    payload = null_to_empty("html").cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    sort_key = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    by_digest = hashed_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.min(sort_key).alias("original"), F.count("*").alias("n")
    ).filter("n > 1")
    joined_df = sparse_left_join(hashed_df, duplicates.drop("n"), ["digest"])
    is_revisit = sort_key != F.col("original")
    return joined_df.select(
        "page_id",
        "url",
        "digest",
        _record_id("page_id", "url").alias("record_id"),
        F.length("payload").alias("size"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        F.when(is_revisit, _record_id("original.page_id", "original.url")).alias(
            "original"
        ),
        F.when(is_revisit, F.col("original.url")).alias("original_url"),
    )


def _escape_url(url: str | None) -> str | None:
    return url and quote(url, safe=string.punctuation)


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), the sort key of archive indexes."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path


def _record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["original"],
        "WARC-Refers-To-Target-URI": _escape_url(page["original_url"]),
        "WARC-Refers-To-Date": date if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialise(
        headers, _HTTP_HEAD.format(page["size"]).encode() + page["payload"]
    )


def _add_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Stream a member into the package without ZIP compression and return its resource metadata."""
    digest, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(path), "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _write_package(
    pages: Iterator[dict], folder: str, captured: datetime, max_bytes: int
) -> dict:
    """Write one package, stopping when ``pages`` is exhausted or a size or record limit is hit."""
    index = []
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured:%Y%m%d%H%M%S}"

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = _record(page, date)
            url = _escape_url(page["url"])
            entry = {
                "url": url,
                "mime": "warc/revisit" if page["original"] else "text/html",
                "status": "200",
                "digest": f"sha256:{page['digest']}",
                "length": str(len(record)),
                "offset": str(offset),
                "filename": _ARCHIVE,
            }
            index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode())
            yield record
            offset += len(record)
            if offset >= max_bytes or len(index) >= _MAX_RECORDS:
                return

    path, stream = storage.create(folder, "pages", ".wacz")
    with stream, zipfile.ZipFile(stream, "w") as package:
        archive = _add_member(package, f"archive/{_ARCHIVE}", generate_records())
        resources = [archive, _add_member(package, "indexes/index.cdxj", sorted(index))]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
    return {"path": path, "n_records": len(index)}


def _package_batches(
    batches: Iterator[pa.RecordBatch], **settings
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch[start : start + _ROWS_AT_ONCE].to_pylist()
        for batch in batches
        for start in range(0, len(batch), _ROWS_AT_ONCE)
    )
    for first_page in pages:
        yield pa.RecordBatch.from_pylist(
            [_write_package(chain([first_page], pages), **settings)]
        )


def write_packages(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Returns the ``path`` and ``n_records`` of each package. This table is also written to
    ``<folder>/manifest``, the source of truth for readers. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response record
    and the others become revisit records. Only these pages are shuffled. Records are timestamped
    with ``captured``, which defaults to the current time.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty URL
    becomes ``about:blank``; spaces, line breaks and non-ASCII characters in URLs are
    percent-encoded. Null ids sort last, ties on id are broken by URL, and duplicate rows produce
    identical records. Other columns are ignored, and empty input produces no packages.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    captured = (captured or datetime.now()).astimezone(UTC)
    write_partition = partial(
        _package_batches, folder=target.path, captured=captured, max_bytes=package_bytes
    )
    manifest = plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, n_records long"
    )
    manifest.write.parquet(target.path_of(MANIFEST))
    return spark.read.schema(manifest.schema).parquet(target.path_of(MANIFEST))
