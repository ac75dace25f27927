"""NumPy views of Arrow batches, for the steps that run inside Python tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.vectors.arrays import slice_by_budget

# Sized so that a chunk and its temporary arrays fit in the CPU cache. Large temporaries also
# need fresh pages from the OS on every allocation, which can cost more than the arithmetic.
CHUNK_SIZE = 1 << 15


def chunk_slices(length: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``CHUNK_SIZE`` that cover ``length`` elements."""
    for start in range(0, length, CHUNK_SIZE):
        yield slice(start, min(start + CHUNK_SIZE, length))


def _run_start_mask(keys: tuple[np.ndarray, ...]) -> np.ndarray:
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any key differs from its previous value."""
    return np.flatnonzero(_run_start_mask(keys))


def label_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the :func:`run_starts` and the run id of each element."""
    is_start = _run_start_mask(keys)
    increments = is_start.astype(np.int64)
    increments[:1] = 0
    return np.flatnonzero(is_start), increments.cumsum()


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative integer ``keys``.

    NumPy's ``sort`` is several times faster than ``argsort``, so each index is packed into the low
    bits of its key. Keys too wide for that take multiple passes, least significant bits first.
    """
    keys, index_bits, order = (
        keys.view(f"u{keys.itemsize}"),
        len(keys).bit_length(),
        None,
    )
    for shift in range(0, int(keys.max(initial=1)).bit_length(), 64 - index_bits):
        packed = np.arange(len(keys), dtype=np.uint64)
        for chunk in chunk_slices(len(keys)):
            chunk_keys = keys[chunk if order is None else order[chunk]]
            packed[chunk] |= (
                chunk_keys.astype(np.uint64, copy=False) >> shift << index_bits
            )
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return order


def text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole documents with about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer of a string or binary array and the byte offsets of its values."""
    _, offsets, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at the given element ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unaligned_words(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian 64-bit word starting at byte ``i``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
