"""Read WARC records from ZIP packages using byte-range reads, without extracting the packages.

Each step returns a DataFrame: :func:`members` reads the central directories,
:func:`read_index_entries` parses the CDXJ indexes, and :func:`read_records` fetches the indexed
byte ranges. Filter the entries, for example by URL or MIME type, to fetch only matching records.
Read parallelism is the same for one large package as for many small ones.
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.llm import storage
from tastemill.llm.archives import records
from tastemill.llm.archives.zip_directory import (
    DEFLATED,
    STORED,
    InvalidPackageError,
    read_members,
)
from tastemill.llm.batches import run_starts
from tastemill.operators.skew import skew_join
from tastemill.scratch import materialise
from tastemill.session import get_shuffle_partitions

RANGE_BYTES = 2 << 20
_CHUNK_BYTES = 1 << 18
# Reads of records separated by at most this many bytes are coalesced.
_GAP_BYTES = 1 << 16
_INDEX_ENTRY_SCHEMA = (
    "url string, mime string, filename string, offset string, length string"
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "status": pa.int32(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file matching a glob, for packages without a manifest."""
    files_df = spark.read.format("binaryFile").load(pattern)
    return files_df.select("path")


def _member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].tolist()):
        try:
            with storage.open_ranges(path) as file:
                rows = [
                    {"path": path, **member._asdict()} for member in read_members(file)
                ]
        except InvalidPackageError as error:
            raise InvalidPackageError(f"{path}: {error}") from None
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def members(packages: DataFrame) -> DataFrame:
    """Return the ``name``, ``method``, ``start`` and ``size`` of every ZIP member in each ``path``.

    Null and duplicate paths are skipped. A corrupt or non-ZIP file fails the job.
    """
    paths = packages.select("path").dropna()
    paths = paths.repartition(
        get_shuffle_partitions(packages.sparkSession), "path"
    ).distinct()
    schema = "path string, name string, method long, start long, size long"
    return materialise(paths.mapInArrow(_member_batches, schema))


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress a stream that may consist of several concatenated members."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(wbits)


def _read_index_lines(file: pa.NativeFile, split: dict) -> Iterator[list[bytes]]:
    """Yield batches of index lines whose preceding newline is in the split's ``[low, high)``."""
    end = split["start"] + split["size"]
    offsets = range(split["start"] + split["low"], end, _CHUNK_BYTES)
    chunks = (
        file.read_at(min(_CHUNK_BYTES, end - offset), offset) for offset in offsets
    )
    if split["method"] not in (STORED, DEFLATED):
        raise InvalidPackageError(
            f"{split['path']}: {split['name']} is neither stored nor deflated"
        )
    if split["method"] == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if split["name"].endswith(".gz"):
        chunks = _decompress_chunks(chunks, records.GZIP_WBITS)

    offset, partial_line, high = split["low"], b"", split["high"] or float("inf")
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        starts = list(accumulate((len(line) + 1 for line in lines), initial=offset))
        in_split = (not start or split["low"] < start <= high for start in starts)
        yield list(compress(lines, in_split))
        if (offset := starts[-1]) > high:
            return


def _line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        with storage.open_ranges(split["path"]) as file:
            for lines in filter(None, _read_index_lines(file, split)):
                yield pa.record_batch(
                    {"path": [split["path"]] * len(lines), "line": lines}
                )


def read_index_entries(
    packages: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Parse each index line into a record's ``url``, ``mime``, ``path``, ``start`` and ``length``.

    Uncompressed indexes are read in parallel splits; compressed ones are streamed. ``start`` is
    null if a line is malformed or doesn't point into an archive stored without ZIP compression.
    """
    members_df = members(packages)
    is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
    starts = F.when(
        is_splittable, F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    )
    indexes = members_df.where(
        F.col("name").rlike(r"\.cdxj?(\.gz)?$") & (F.col("size") > 0)
    )
    splits = indexes.select(
        "*", F.explode(starts.otherwise(F.array(F.lit(0)))).alias("low")
    )
    splits = splits.withColumn(
        "high", F.when(is_splittable, F.col("low") + range_bytes)
    )
    splits = splits.repartition(
        get_shuffle_partitions(packages.sparkSession), "path", "name", "low"
    )

    line = F.col("line").cast("string")
    lines = splits.mapInArrow(_line_batches, "path string, line binary")
    fields = F.from_json(
        F.regexp_extract(line, r"^\S+ \S+ (.*)", 1), _INDEX_ENTRY_SCHEMA
    )
    entries = lines.where(line.rlike(r"^[^!\s]")).select(
        "path", F.inline(F.array(fields))
    )

    archives = members_df.where(
        (F.col("method") == STORED) & F.col("name").rlike(r"\.warc(\.gz)?$")
    )
    archives = archives.withColumn(
        "filename", F.regexp_replace("name", "^archive/", "")
    )
    offset = F.col("offset").try_cast("long")
    length = F.col("length").try_cast("long")
    in_bounds = (length > 0) & offset.between(0, F.col("size") - length)
    return skew_join(entries, archives, "path", "filename", how="left").select(
        "url",
        "mime",
        "path",
        F.when(in_bounds, F.col("start") + offset).alias("start"),
        length.alias("length"),
    )


def _parse_record(data: bytes) -> dict:
    try:
        headers, status, payload = records.parse(data)
    except (ValueError, zlib.error) as error:
        return {"error": str(error)}
    return {"headers": list(headers.items()), "status": status, "payload": payload}


def _record_batches(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, ends = batch["start"].to_numpy(), batch["end"].to_numpy()
        gap_group_ids = np.cumsum(starts - np.roll(ends, 1) > _GAP_BYTES)
        package_ids = batch["path"].dictionary_encode().indices.to_numpy()
        read_boundaries = run_starts(package_ids, starts // range_bytes, gap_group_ids)
        for first, stop in pairwise([*read_boundaries, len(batch)]):
            path, offset = batch["path"][first].as_py(), int(starts[first])
            if offset < 0:
                error_row = {"path": path, "error": "the index names no stored range"}
                rows = [error_row] * (stop - first)
            else:
                with storage.open_ranges(path) as file:
                    data = file.read_at(int(ends[first:stop].max()) - offset, offset)
                rows = [
                    {
                        "path": path,
                        "start": start,
                        **_parse_record(data[start - offset : end - offset]),
                    }
                    for start, end in zip(
                        starts[first:stop].tolist(), ends[first:stop].tolist()
                    )
                ]
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_records(entries: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Fetch one record per row of :func:`read_index_entries`, returning its main headers, all
    ``headers``, the HTTP ``status`` and the raw ``payload``, which is empty for a revisit.

    An unreadable entry yields a row with an ``error`` and no record. Payloads are never truncated,
    duplicate entries yield duplicate rows, and empty input yields no rows.
    """
    start = F.coalesce("start", F.lit(-1))
    end = F.coalesce(F.col("start") + F.col("length"), F.lit(-1))
    ranges = entries.select("path", start.alias("start"), end.alias("end"))
    bucket = F.floor(F.col("start") / range_bytes)
    partitioned_df = ranges.repartition(
        get_shuffle_partitions(entries.sparkSession), "path", bucket
    )
    fetch = partial(_record_batches, range_bytes=range_bytes)
    records_df = partitioned_df.sortWithinPartitions("path", "start").mapInArrow(
        fetch, from_arrow_schema(_RECORD_SCHEMA)
    )
    header_keys = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
        "page_id": "warc-page-id",
        "original": "warc-refers-to",
    }
    headers = (
        F.try_element_at("headers", F.lit(key)).alias(name)
        for name, key in header_keys.items()
    )
    return records_df.select(*headers, "*").withColumn(
        "page_id", F.col("page_id").try_cast("long")
    )


def summarise_payloads(records_df: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each record's full payload from the fetched bytes.

    A revisit takes both values from the response it references, with that response's page id in
    ``refers_to``. All three are null if the response wasn't read.
    """
    size = F.length("payload").cast("long").alias("payload_bytes")
    digest = F.sha2("payload", 256).alias("payload_digest")
    summaries = materialise(
        records_df.select(
            "page_id", size, digest, "record_type", "record_id", "original"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = summaries.where(~is_revisit).selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = summaries.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_df = skew_join(revisits, responses.distinct(), "original", how="left")
    combined_df = summaries.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )
    return combined_df.drop("record_id", "original")
