"""Bit-sliced Hamming distance comparisons, 64 fingerprints at a time."""

import numpy as np

from tastemill.vectors.arrays import (
    slice_by_budget,
    lengths_to_run_ids,
    spread,
    union_components,
)

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_PER_CHECK = 8
_BLOCKS_PER_CHUNK = 1 << 15


def transpose(fingerprints: np.ndarray) -> np.ndarray:
    """Return bit planes: ``planes[bit, block]`` holds that bit of 64 fingerprints, one per lane."""
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def match_lanes(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by ``lane_masks``.

    Returns the indices of the queries with a match within Hamming distance ``radius``, and masks
    of the matching lanes. Each lane has a counter whose bits are stored in separate words, so one
    carry-save addition updates 64 distances. Counters are initialised to overflow as soon as the
    radius is exceeded, and a block is pruned once all its lanes have overflowed.
    """
    counter_bits = radius.bit_length()
    initial_count = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES if initial_count >> i & 1 else 0, np.uint64)
        for i in range(counter_bits)
    ]
    query_ids = np.arange(len(queries))
    lane_masks = lane_masks.copy()
    for step in range(LANES):
        # Candidates share runs of bits, so a strided plane order rejects non-matches sooner.
        bit = step * 27 % LANES
        carry = planes[bit][blocks] ^ -(queries >> np.uint64(bit) & np.uint64(1))
        for i in range(counter_bits):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        lane_masks &= ~carry
        if (step + 1) % _PLANES_PER_CHECK == 0:
            active = np.flatnonzero(lane_masks)
            state = (query_ids, queries, blocks, lane_masks, *counters)
            query_ids, queries, blocks, lane_masks, *counters = (
                array[active] for array in state
            )
            if not len(active):
                break
    return query_ids, lane_masks


def find_component_roots(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Two fingerprints are linked if they share a bucket and are within Hamming distance ``radius``.
    Buckets are consecutive runs of the unsigned ``fingerprints``. Each fingerprint is compared
    with the later ones in its bucket, a bounded number of blocks at a time.
    """
    planes = transpose(fingerprints)
    roots = np.arange(len(fingerprints))
    start = roots + 1
    stop = np.cumsum(bucket_sizes)[lengths_to_run_ids(bucket_sizes)]
    n_blocks = np.where(start < stop, (stop - 1) // LANES - start // LANES + 1, 0)
    for chunk in slice_by_budget(n_blocks, _BLOCKS_PER_CHUNK):
        query_ids = chunk.start + lengths_to_run_ids(n_blocks[chunk])
        blocks = spread(start[chunk] // LANES, n_blocks[chunk])
        skip_low = np.maximum(start[query_ids] - blocks * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * LANES - stop[query_ids], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
        hits, lane_masks = match_lanes(
            planes, fingerprints[query_ids], blocks, lane_masks, radius
        )
        set_bits = np.flatnonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little")
        )
        hits = hits[set_bits // LANES]
        roots = union_components(
            roots, query_ids[hits], blocks[hits] * LANES + set_bits % LANES
        )
    return roots
