"""Check SimHash fingerprints, bit-sliced comparison and connected components against brute force."""

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tastemill.llm import simhash
from tastemill.llm.bit_planes import find_component_roots
from tests.llm.helpers import (
    make_documents_df,
    sort_rows,
    prose,
    split_words,
    with_edge_case_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    roots = np.arange(len(fingerprints))
    while (
        (new_roots := np.where(adjacency, roots, len(fingerprints)).min(axis=1))
        != roots
    ).any():
        roots = new_roots
    return roots


def make_nearby_fingerprints(seed: int, count: int, max_flips: int) -> np.ndarray:
    """Generate fingerprints within Hamming distance `max_flips` of one random fingerprint."""
    rng = np.random.default_rng(seed)
    bit_masks = np.uint64(1) << rng.integers(0, 64, (count, max_flips), np.uint64)
    bit_masks *= rng.random(bit_masks.shape) < 0.8
    return np.bitwise_xor.reduce(bit_masks, axis=1) ^ rng.integers(
        2**64, dtype=np.uint64
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 5])
def test_bit_sliced_components_do_not_cross_buckets(radius):
    sizes = np.array([1, 63, 2, 64, 65, 1, 200, 3])
    fingerprints = make_nearby_fingerprints(radius, sizes.sum(), radius // 2 + 2)
    starts = np.cumsum(sizes) - sizes
    expected = [
        start + reference_component_roots(fingerprints[start : start + size], radius)
        for start, size in zip(starts, sizes)
    ]
    assert (
        find_component_roots(fingerprints, sizes, radius).tolist()
        == np.concatenate(expected).tolist()
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = np.unique(
        np.concatenate(
            [make_nearby_fingerprints(1, 900, 4), make_nearby_fingerprints(2, 300, 40)]
        ).view(np.int64)
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    actual = dict(
        simhash.cluster_fingerprints(
            fingerprints_df, radius=2, bucket_rows=64
        ).collect()
    )
    assert actual == dict(
        zip(
            fingerprints,
            fingerprints[reference_component_roots(fingerprints.view(np.uint64), 2)],
        )
    )
    bucket_sizes_df = (
        simhash.candidate_buckets(fingerprints_df, 2, 64)
        .groupBy("mask", "masked")
        .count()
    )
    assert bucket_sizes_df.filter("count > 64").isEmpty()


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    base_text = prose(0, 1500)
    near_duplicates = [base_text + " more" * n + prose(n, 3 * n) for n in range(1, 12)]
    return with_edge_case_rows(
        [prose(5), base_text.upper(), *near_duplicates, *[prose(7)] * 12, base_text]
    )


def expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(np.array(fingerprints, np.uint64), 2)
    doc_roots = [
        (doc_id, root) for (doc_id, _), root in zip(rows, roots) if doc_id is not None
    ]
    components = [
        [doc_id for doc_id, doc_root in doc_roots if doc_root == root] for root in roots
    ]
    return [
        (doc_id, fingerprint, min(member_ids, default=None))
        for (doc_id, _), fingerprint, member_ids in zip(rows, fingerprints, components)
    ]


def test_components_match_brute_force(spark, corpus):
    actual = simhash.find_near_duplicates(make_documents_df(spark, corpus)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual]
    assert sort_rows(actual) == sort_rows(expected_components(corpus))
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in actual
                if component_id == 1
            }
        )
        > 2
    )


def test_deduplication_keeps_one_row_per_component(spark, corpus):
    docs_df = make_documents_df(spark, corpus)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    roots = reference_component_roots(
        np.array([reference_fingerprint(text) for _, text in corpus], np.uint64), 2
    )
    assert deduplicated_df.columns == docs_df.columns
    expected = [corpus[root] for root in set(roots)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
