"""Elias-Fano coding: a sorted sequence of n numbers below u in about 2 + log2(u / n) bits each."""

from functools import cached_property

import numpy as np

from tastemill.llm.batches import chunk_slices, unaligned_words

_HEADER_BYTES = 16
_OCTETS_PER_CHUNK = 1 << 13
_VALUES_PER_SEARCH = 16


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-negative, non-decreasing ``values`` as a byte array.

    Each value's low bits are stored verbatim. Its high bits are encoded by setting one bit in a
    bit vector, at the position given by the high bits plus the value's index.
    """
    values = np.ascontiguousarray(values, "<i8")
    universe = int(values[-1]) + 1 if len(values) else 1
    width = max((universe // max(len(values), 1)).bit_length() - 1, 0)
    if width > 56:
        raise ValueError("the values lie too far apart")
    low = []
    high = np.zeros(len(values) + (universe >> width) + 1, bool)
    for chunk in chunk_slices(len(values)):
        value_bytes = values[chunk].view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(value_bytes, 1, width, bitorder="little")
        low.append(np.packbits(low_bits.ravel(), bitorder="little"))
        high[(values[chunk] >> width) + np.arange(chunk.start, chunk.stop)] = True
    return np.concatenate(
        [
            np.array([len(values), width], "<i8").view(np.uint8),
            *low,
            np.zeros(8, np.uint8),
            np.packbits(high, bitorder="little"),
        ]
    )


def _build_select_index(bitmap: np.ndarray) -> np.ndarray:
    """Return the number of zero bits before each set bit, with a leading 0 prepended."""
    n_set_bits = int(np.bitwise_count(bitmap).sum())
    index = np.zeros(1 + n_set_bits, np.int32 if len(bitmap) < 1 << 28 else np.int64)
    rank = 0
    for start in range(0, len(bitmap), _OCTETS_PER_CHUNK):
        bits = np.unpackbits(
            bitmap[start : start + _OCTETS_PER_CHUNK], bitorder="little"
        )
        positions = np.flatnonzero(bits.view(bool))
        positions -= np.arange(rank - 8 * start, rank - 8 * start + len(positions))
        index[1 + rank : 1 + rank + len(positions)] = positions
        rank += len(positions)
    return index


class EliasFano:
    """Vectorised random access and successor search over an Elias-Fano encoded sequence.

    The low bits are read in place. Select indexes for the ones and zeros of the high bits are
    built lazily, so selecting either takes a single lookup.
    """

    def __init__(self, encoded: np.ndarray):
        self._count, self._width = encoded[:_HEADER_BYTES].view("<i8").tolist()
        high_offset = _HEADER_BYTES + -(-self._count * self._width // 8) + 8
        self._low_words = unaligned_words(encoded[_HEADER_BYTES:high_offset])
        self._high = encoded[high_offset:]

    def __len__(self) -> int:
        return self._count

    @cached_property
    def _buckets(self) -> np.ndarray:
        return _build_select_index(self._high)[1:]

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        return _build_select_index(~self._high)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (
            self._low_words[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        buckets = self._buckets.take(positions).astype(np.int64)
        return buckets << self._width | self._low(positions) if self._width else buckets

    def _stretch(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at positions ``[start, stop)``.

        The low bits of every eighth value are a whole number of bytes apart, so they can be read
        with a strided slice.
        """
        values = self._buckets[start:stop].astype(np.int64) << self._width
        for phase in range(8 if self._width else 0):
            strided, (byte_offset, shift) = values[phase::8], divmod(
                (start + phase) * self._width, 8
            )
            words = self._low_words[byte_offset :: self._width][: len(strided)].view(
                np.int64
            )
            strided |= words >> shift & (1 << self._width) - 1
        return values

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or ``len(self)`` if there is none.

        If the targets cluster in a short range, that range is decoded once and searched. Otherwise
        each target is located by binary search within its bucket.
        """
        buckets = targets >> self._width
        positions = self._bucket_starts.take(buckets, mode="clip").astype(np.int64)
        sizes = self._bucket_starts[1:].take(buckets, mode="clip") - positions
        active = np.flatnonzero(sizes > 0)
        lo, sizes = positions[active], sizes[active]
        start = int(lo.min(initial=len(self)))
        stop = int((lo + sizes).max(initial=0))
        if start < stop <= start + _VALUES_PER_SEARCH * len(active):
            positions[active] = start + self._stretch(start, stop).searchsorted(
                targets[active]
            )
            return positions
        target_low_bits = targets[active] & (1 << self._width) - 1
        while len(active):
            half_sizes = sizes >> 1
            is_below = (self._low(lo + half_sizes) < target_low_bits).astype(np.int64)
            lo += is_below * (half_sizes + 1)
            sizes = sizes - is_below >> 1
            positions[active] = lo
            pending = np.flatnonzero(sizes > 0)
            active = active[pending]
            lo = lo[pending]
            sizes = sizes[pending]
            target_low_bits = target_low_bits[pending]
        return positions
