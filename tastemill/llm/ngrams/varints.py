"""Varint encoding (seven bits per byte) of integers in [0, 2 ** 56), to reduce shuffle size."""

import numpy as np
import pyarrow as pa

from tastemill.llm.batches import CHUNK_SIZE, binary_array, flat_bytes, chunk_slices
from tastemill.vectors.arrays import lengths_to_offsets

# Sized so that a chunk and all its temporary arrays fit in the CPU cache.
_VALUES_PER_CHUNK = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_CONTINUATION_BITS = np.uint64(0x8080808080808080)
# (shift, mask) steps that spread groups of 28, 14 and 7 bits to encode, or compact them to decode.
_STEPS = np.array(
    [(4, 0x000000000FFFFFFF), (2, 0x00003FFF00003FFF), (1, 0x007F007F007F007F)],
    np.uint64,
)


def _steps_for(max_bytes: int) -> np.ndarray:
    """Return the steps needed for varints of up to ``max_bytes``, in the narrowest dtype that fits."""
    return _STEPS[1:].astype(np.uint32) if max_bytes <= 4 else _STEPS


def _encode_chunk(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a chunk of integers and return the bytes and the byte length of each varint."""
    max_bytes = -(-int(numbers.max(initial=0)).bit_length() // 7)
    steps = _steps_for(max_bytes)
    words = numbers.astype(steps.dtype)
    sizes = np.ones(len(numbers), np.uint8)
    for size in range(1, max_bytes):
        sizes += (words >= 1 << 7 * size).view(np.uint8)
    for shift, mask in steps:
        words = words & mask | (words & ~mask) << shift
    used_byte_mask = (
        (_LOW_BYTE_MASKS & _CONTINUATION_BITS >> np.uint64(7))
        .astype(steps.dtype)
        .take(sizes)
    )
    words |= used_byte_mask >> 1
    return words.view(np.uint8).compress(used_byte_mask.view(bool)), sizes


def pack(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode ``numbers`` as a binary array with one value per pair of consecutive ``offsets``."""
    chunks = []
    bytes_written = 0
    byte_offsets = np.empty(len(offsets), np.int64)
    for start in range(0, len(numbers) + 1, _VALUES_PER_CHUNK):
        encoded, sizes = _encode_chunk(numbers[start : start + _VALUES_PER_CHUNK])
        low, high = offsets.searchsorted([start, start + _VALUES_PER_CHUNK])
        if low < high:
            byte_offsets[low:high] = (
                bytes_written + lengths_to_offsets(sizes)[offsets[low:high] - start]
            )
        chunks.append(encoded)
        bytes_written += len(encoded)
    return binary_array(np.concatenate(chunks), byte_offsets)


def unpack(values: pa.Array, dtype: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``values`` into a flat integer array and the offsets of each value within it.

    ``dtype`` must be wide enough for the decoded integers.
    """
    encoded, byte_offsets = flat_bytes(values)
    count = sum(
        np.count_nonzero(encoded[chunk] < 128) for chunk in chunk_slices(len(encoded))
    )
    numbers = np.empty(count, dtype)
    value_offsets = np.zeros(len(byte_offsets), np.int64)
    # A leading zero byte acts as a terminator, so every varint starts after a byte below 128.
    padded = np.zeros(1 + CHUNK_SIZE + 8, np.uint8)
    bytes_read = 0
    n_decoded = 0
    while n_decoded < count:
        chunk = encoded[bytes_read : bytes_read + CHUNK_SIZE]
        padded[1 : 1 + len(chunk)] = chunk
        starts = np.flatnonzero(padded[: 1 + len(chunk)] < 128)
        sizes = starts[1:] - starts[:-1]
        steps = _steps_for(sizes.max())
        words = np.ndarray(len(chunk), steps.dtype, padded, 1, (1,)).take(starts[:-1])
        words &= (_LOW_BYTE_MASKS & ~_CONTINUATION_BITS).astype(steps.dtype).take(sizes)
        for shift, mask in reversed(steps):
            words = words & mask | (words & ~mask) >> shift
        numbers[n_decoded : n_decoded + len(words)] = words
        low, high = byte_offsets.searchsorted(
            [bytes_read, bytes_read + starts[-1]], "right"
        )
        value_offsets[low:high] = n_decoded + starts.searchsorted(
            byte_offsets[low:high] - bytes_read
        )
        bytes_read = bytes_read + starts[-1]
        n_decoded = n_decoded + len(words)
    return numbers, value_offsets
