"""Arrow/NumPy conversions for use inside Spark tasks, and row-wise matrix helpers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PAIRS_PER_STEP = 512
_ROWS_PER_STEP = 1024
_COLUMNS_PER_STEP = 16
# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

ArrowColumn = pa.Array | pa.ChunkedArray


def values(table: pa.Table, column: str) -> np.ndarray:
    """Convert a column to a 1-D NumPy array. The column must not contain nulls."""
    return table[column].to_numpy(zero_copy_only=False)


def flattened(lists: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def to_matrix(lists: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flattened(lists).reshape(len(lists), -1)


def drain_to_matrix(
    chunks: list[pa.Array], convert_chunk: Callable[[pa.Array], np.ndarray] = to_matrix
) -> np.ndarray:
    """Concatenate ``chunks``, which must hold at least one row in total, into a matrix.

    The list is emptied as it is copied, to avoid holding two full copies in memory.
    """
    chunks[:] = filter(len, chunks)
    sample = convert_chunk(chunks[0][:1])
    stop = sum(map(len, chunks))
    matrix = np.empty((stop, sample.shape[1]), sample.dtype)
    while chunks:
        start = stop - len(chunks[-1])
        matrix[start:stop], stop = convert_chunk(chunks.pop()), start
        pa.default_memory_pool().release_unused()
    return matrix


def take_rows_in_place(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the rows at ``indices``, overwriting the leading rows of ``matrix`` to store them."""
    for start in range(0, matrix.shape[1], _COLUMNS_PER_STEP):
        columns = slice(start, start + _COLUMNS_PER_STEP)
        matrix[: len(indices), columns] = matrix[indices, columns]
    return matrix[: len(indices)]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def _int32_offsets(lengths: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(lengths).astype(np.int32)


def to_list_array(
    flat_values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``flat_values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(_int32_offsets(lengths), flat_values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each row to one binary value, so Spark copies it in bulk instead of per element."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix))
    return pa.Array.from_buffers(row_type, len(matrix), [None, data]).cast(pa.binary())


def unpack(packed: ArrowColumn, dtype: type) -> np.ndarray:
    """Deserialise the output of :func:`pack_rows` into a matrix. Requires at least one row."""
    row_bytes = len(packed[0].as_py())
    rows = packed.cast(pa.binary(row_bytes))
    rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    data = rows.buffers()[1].slice(rows.offset * row_bytes, len(rows) * row_bytes)
    return np.frombuffer(data, dtype).reshape(len(rows), -1)


def pack_runs(records: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialise ``records`` as consecutive runs of the given lengths, one binary value per run."""
    buffers = [
        None,
        pa.py_buffer(_int32_offsets(lengths * records.itemsize)),
        pa.py_buffer(records),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_runs(packed: ArrowColumn, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of :func:`pack_runs` into records and run lengths."""
    lengths = pc.binary_length(packed).to_numpy().astype(np.int64) // dtype.itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), dtype), lengths


def find_indices(lookup_ids: ArrowColumn, ids: pa.ChunkedArray) -> np.ndarray:
    """Return the index of each of ``lookup_ids`` in ``ids``, or -1 if it is not found."""
    return pc.index_in(lookup_ids, ids.combine_chunks()).fill_null(-1).to_numpy()


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal keys."""
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return starts, np.diff(starts, append=len(keys))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    return np.arange(len(keys)) - np.repeat(*runs(keys))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``budget``.

    An element that exceeds the budget gets its own slice.
    """
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_in_row_chunks(
    func: Callable[[np.ndarray], np.ndarray], matrix: np.ndarray
) -> np.ndarray:
    """Apply the row-wise ``func`` in chunks to keep its temporary arrays small."""
    sample = func(matrix[:1])
    result = np.empty((len(matrix), *sample.shape[1:]), sample.dtype)
    for start in range(0, len(matrix), _ROWS_PER_STEP):
        result[start : start + _ROWS_PER_STEP] = func(
            matrix[start : start + _ROWS_PER_STEP]
        )
    return result


def find_first_occurrences(matrix: np.ndarray) -> np.ndarray:
    """Return the index of each row's first occurrence, which may be the row itself."""
    rows = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    order = np.argsort(rows, kind="stable")
    adjacent = np.column_stack([order, np.roll(order, 1)])
    is_first = apply_in_row_chunks(
        lambda pairs: rows[pairs[:, 0]] != rows[pairs[:, 1]], adjacent
    )
    is_first[:1] = True
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_first][np.cumsum(is_first) - 1]
    return first_indices


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by edges from ``left`` to ``right`` using union-find.

    Return the updated ``roots``, which map each node to the smallest member of its component.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def without_zero_vectors(vectors: pa.Table) -> pa.Table:
    """Drop rows whose ``features`` vector is all zeros."""
    if not len(vectors):
        return vectors
    is_nonzero = to_matrix(vectors["features"]).any(axis=1)
    return vectors if is_nonzero.all() else vectors.filter(is_nonzero)


def to_float64(matrix: np.ndarray) -> np.ndarray:
    """Cast to double precision, copying only if needed."""
    return matrix.astype(np.float64, copy=False)


def rescaled(matrix: np.ndarray) -> np.ndarray:
    """Scale each row losslessly by a power of two to avoid overflow or underflow when squaring."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row; zero rows stay zero."""
    matrix = rescaled(matrix)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def pair_dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the dot products of the given row pairs. Equal rows give bitwise equal results."""
    dots = np.empty(len(left_indices))
    for start in range(0, len(dots), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        left_chunk = to_float64(left[left_indices[chunk]])
        right_chunk = to_float64(right[right_indices[chunk]])
        dots[chunk] = np.einsum("ij,ij->i", left_chunk, right_chunk)
    return dots


def quantise_scores(scores: np.ndarray, decimals: int) -> np.ndarray:
    """Quantise scores to whole numbers that order the same as scores rounded to ``decimals``."""
    return np.rint(scores * 10**decimals)


def hash_integers(numbers: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = numbers.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hashed_normals(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Generate a row of standard normal values per id, determined only by the id and the seed."""
    row_seeds = hash_integers(hash_integers(ids) + np.uint64(seed % 2**64))
    hashes = hash_integers(row_seeds[:, None] + np.arange(width, dtype=np.uint64))
    radius = (hashes >> np.uint64(32)) + 0.5
    angle = hashes & np.uint64(2**32 - 1)
    return np.sqrt(-2 * np.log(radius / 2**32)) * np.cos(angle * (2 * np.pi / 2**32))
