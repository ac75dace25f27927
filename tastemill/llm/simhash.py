"""Near-duplicate detection with SimHash (Charikar, 2002) and bit-sliced comparison.

Fingerprints are deduplicated first, so exact copies add no comparisons. Two fingerprints within
Hamming distance ``radius`` match on at least one of any ``radius + 1`` bands, so each distinct
fingerprint is assigned to one bucket per band. Oversized buckets are split recursively on the
unmasked bits, which bounds the group size per task without losing any pair. Within a bucket,
:mod:`bit_planes` compares 64 fingerprints at a time and returns a spanning forest, not all pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import run_starts, text_blocks
from tastemill.llm.bit_planes import find_component_roots
from tastemill.llm.corpus import DOCUMENT_KEY, keyed_rows, keyed_texts
from tastemill.llm.lookups import null_safe_join, split_by_bloom_filter
from tastemill.llm.words import Words, xxh64
from tastemill.operators.components import connected_components
from tastemill.operators.ranking import deduplicate_by_key
from tastemill.operators.skew import skew_join
from tastemill.scratch import materialise
from tastemill.vectors.arrays import lengths_to_offsets, spread

BITS = 64
_TEXT_BYTES = 1 << 18
_HASHES_PER_CHUNK = 1 << 13
_BUCKET_KEY = ["mask", "masked"]


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``length``-word shingles and the per-text offsets into them.

    A text with fewer than ``length`` words yields one shingle, or none if it has no words.
    """
    n_words = np.diff(words.offsets)
    counts = np.where(n_words > 0, np.maximum(n_words - length + 1, 1), 0)
    first = spread(words.offsets[:-1], counts)
    last = first + np.repeat(np.minimum(n_words, length) - 1, counts)
    starts = words.starts[first]
    lengths = words.starts[last] + words.lengths[last] - starts
    return xxh64(words.content, starts, lengths), lengths_to_offsets(counts)


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each segment of ``hashes`` delimited by ``offsets``."""
    bit_counts = np.zeros((len(offsets) - 1, BITS), np.int64)
    # Count in slices of at most 128 hashes so that each per-bit counter fits in one byte.
    boundaries = np.union1d(offsets, np.arange(0, len(hashes), 128))
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        chunk = hashes[start : start + _HASHES_PER_CHUNK]
        slice_starts = boundaries[
            slice(*np.searchsorted(boundaries, [start, start + len(chunk)]))
        ]
        bits = (
            np.unpackbits(chunk.view(np.uint8), bitorder="little")
            .view(np.uint64)
            .reshape(-1, 8)
        )
        counts = np.add.reduceat(bits, slice_starts - start).view(np.uint8)
        segment_ids = np.searchsorted(offsets, slice_starts, "right") - 1
        first_idx = run_starts(segment_ids)
        bit_counts[segment_ids[first_idx]] += np.add.reduceat(
            counts, first_idx, dtype=np.int64
        )
    majority = 2 * bit_counts > np.diff(offsets)[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, _TEXT_BYTES):
        fingerprints = majority_bits(*shingle_hashes(Words.of(block["text"]), length))
        yield block.select(DOCUMENT_KEY).append_column(
            "fingerprint", pa.array(fingerprints)
        )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's key and 64-bit ``fingerprint``, which is 0 for a text with no words."""
    map_fn = partial(_fingerprint_batches, length=shingle_words)
    return keyed_texts(docs).mapInArrow(
        map_fn, "doc_id long, text_hash long, fingerprint long"
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended by each of ``radius + 1`` bands of its unset bits, as signed ints."""
    unset_bits = np.array(
        [1 << bit for bit in range(BITS) if not mask >> bit & 1], np.uint64
    )
    bands = np.array_split(unset_bits.view(np.int64), radius + 1)
    return [mask | int(np.bitwise_or.reduce(band)) for band in bands]


def candidate_buckets(
    distinct_df: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Build buckets of 2 to ``bucket_rows`` fingerprints that cover every pair within ``radius``.

    A bucket contains the fingerprints for which ``fingerprint & mask`` equals ``masked``.
    """
    members, masks, results = (
        distinct_df.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.map_from_arrays(
            F.lit(np.array(masks, np.int64)),
            F.array(
                *(
                    F.lit(np.array(_refine_mask(mask, radius), np.int64))
                    for mask in masks
                )
            ),
        )
        bucketed = members.select(
            "fingerprint", F.explode(refined_masks[F.col("mask")]).alias("mask")
        )
        bucketed = bucketed.withColumn("masked", F.expr("fingerprint & mask"))
        sizes = materialise(bucketed.groupBy(*_BUCKET_KEY).count().filter("count > 1"))
        with_sizes, is_oversized = (
            skew_join(bucketed, sizes, *_BUCKET_KEY),
            F.col("count") > bucket_rows,
        )
        results.append(
            with_sizes.filter(~is_oversized).select(*_BUCKET_KEY, "fingerprint")
        )
        masks = [
            row.mask
            for row in sizes.filter(is_oversized).select("mask").distinct().collect()
        ]
        if masks:
            members = materialise(
                with_sizes.filter(is_oversized).select("fingerprint", "mask")
            )
    return reduce(DataFrame.union, results)


def _forest_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        roots = members[find_component_roots(members.view(np.uint64), sizes, radius)]
        is_child = roots != members
        yield pa.record_batch({"one": members[is_child], "other": roots[is_child]})


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 2, bucket_rows: int = 2048
) -> DataFrame:
    """Add ``root``, the smallest ``fingerprint`` in each row's connected component.

    Two fingerprints are connected if their Hamming distance is at most ``radius``.
    """
    if not 0 <= radius < BITS or bucket_rows < 2**radius:
        raise ValueError(
            "the radius must be 0 to 63, and buckets must hold 2 ** radius rows"
        )
    distinct_df = materialise(fingerprints.select("fingerprint").distinct())
    buckets = candidate_buckets(distinct_df, radius, bucket_rows).groupBy(*_BUCKET_KEY)
    members = buckets.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    edges = members.mapInArrow(
        partial(_forest_batches, radius=radius), "one long, other long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = skew_join(fingerprints, roots, "fingerprint", how="left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return the key, ``fingerprint`` and near-duplicate cluster of each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, ``component_size`` is
    the component's row count, and ``is_first`` flags the document with that id.

    Null and empty texts have fingerprint 0 and are clustered normally. A bit set in exactly half
    of the shingles is 0. Texts are never truncated, and duplicate rows get identical results.
    Null ids sort last, so one is only chosen if the component has no other id. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    clustered = materialise(
        cluster_fingerprints(
            materialise(compute_fingerprints(docs, shingle_words)), radius
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("no_id"), *DOCUMENT_KEY)
    components = clustered.groupBy("root").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("component_size")
    )
    return skew_join(clustered, components, "root").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "component_size",
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the first row of each :func:`find_near_duplicates` cluster, with all its columns.

    Documents without a duplicate pass through without a shuffle.
    """
    duplicates = find_near_duplicates(docs, shingle_words, radius).filter(
        "component_size > 1"
    )
    duplicates = materialise(duplicates.select(*DOCUMENT_KEY, "is_first").distinct())
    candidates, unique_docs = split_by_bloom_filter(
        keyed_rows(docs), duplicates, DOCUMENT_KEY
    )
    flagged = null_safe_join(candidates, duplicates.hint("merge"), DOCUMENT_KEY, "left")
    deduplicated = deduplicate_by_key(
        flagged.filter("is_first IS NOT FALSE"), DOCUMENT_KEY, [F.to_json("row")]
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))
