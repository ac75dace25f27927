"""Block-level solver for alternating least squares: one small ridge regression per id."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa

from tastemill.vectors.arrays import (
    drain_to_matrix,
    flattened,
    pack_rows,
    pack_runs,
    pair_dot_products,
    runs,
    unpack,
    unpack_runs,
    values,
)

SOLVED_COLUMNS = ["tile", "id", "n_ratings", "readers", "packed", "equations"]
PAIRS_PER_PIECE = 2048

_BATCH_CELLS = 1 << 16
_PAIR_RECORD = np.dtype([("partner", "<i8"), ("weight", "<i8"), ("target", "<f8")])


@dataclass(frozen=True)
class Ridge:
    """Ridge regression objective: weighted squared error plus an L2 penalty.

    Each entry in ``terms`` is an independently fitted feature slice and its penalty per rating.
    ``damping`` is a penalty that doesn't depend on the number of ratings. For implicit feedback,
    ``background`` is the fixed side's Gram matrix, which treats every pair as having a zero
    target, and ``confidence`` scales the weights of the observed pairs.
    """

    terms: Sequence[tuple[slice, float]]
    damping: float = 0.0
    background: np.ndarray | None = None
    confidence: float = 1.0

    @property
    def width(self) -> int:
        """The total number of features across all terms."""
        return self.terms[-1][0].stop

    def _solve(
        self, lhs: np.ndarray, rhs: np.ndarray, penalty: np.ndarray
    ) -> np.ndarray:
        diagonal = np.arange(lhs.shape[-1])
        lhs[:, diagonal, diagonal] += (penalty + self.damping)[:, None]
        if self.background is not None:
            lhs += self.background
        return np.linalg.solve(lhs, rhs)

    def fit(
        self, design: np.ndarray, target: np.ndarray, n_ratings: np.ndarray
    ) -> np.ndarray:
        """Solve a batch of ridge regressions with the same shape.

        Most ids have fewer ratings than features. For these, the dual form has one unknown per
        rating and gives the same solution at much lower cost.
        """
        solutions = []
        for span, reg in self.terms:
            x = design[:, :, span]
            if x.shape[1] < x.shape[2] and self.background is None:
                solutions.append(x.mT @ self._solve(x @ x.mT, target, reg * n_ratings))
            else:
                solutions.append(self._solve(x.mT @ x, x.mT @ target, reg * n_ratings))
        return np.concatenate(solutions, axis=1)[:, :, 0]

    def equations(self, design: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Build normal equations for a subset of one id's ratings, to be summed across subsets."""
        submatrices = [design[:, span] for span, _ in self.terms]
        systems = [np.hstack([x.T @ x, x.T @ target]) for x in submatrices]
        return np.concatenate([system.ravel() for system in systems])

    def fit_equations(self, equations: np.ndarray, n_ratings: int) -> np.ndarray:
        """Solve one id's summed :meth:`equations`."""
        solutions = []
        for span, reg in self.terms:
            size = span.stop - span.start
            system, equations = np.split(equations, [size * (size + 1)])
            lhs, rhs = np.split(system.reshape(1, size, size + 1), [size], axis=2)
            solutions.append(self._solve(lhs, rhs, np.array([reg * n_ratings])).ravel())
        return np.concatenate(solutions)


def _batch_by_length(
    lengths: np.ndarray, indices: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield ``indices`` in batches of equal-length rows, sized to fit the CPU cache."""
    indices = indices[np.argsort(lengths[indices], kind="stable")]
    for start, count in zip(*runs(lengths[indices])):
        batch_size = max(1, _BATCH_CELLS // (lengths[indices[start]] * width))
        yield from np.split(
            indices[start : start + count], range(batch_size, count, batch_size)
        )


def gather_pairs(pairs: pa.Table) -> pa.Table:
    """Group a block into one row per id, with its ``pairs`` packed in partner id order."""
    pairs = pairs.sort_by([("id", "ascending"), ("partner", "ascending")])
    records = np.empty(len(pairs), _PAIR_RECORD)
    for name in _PAIR_RECORD.names:
        records[name] = values(pairs, name)
    grouped = (
        pairs.group_by(["tile", "id", "sliced"], use_threads=False)
        .aggregate([("weight", "sum"), ("reader", "distinct")])
        .rename_columns({"weight_sum": "n_ratings", "reader_distinct": "readers"})
        .sort_by("id")
    )
    return grouped.append_column(
        "pairs", pack_runs(records, runs(values(pairs, "id"))[1])
    )


class BlockSolver:
    """Holds a task's ``packed`` fixed-side vectors and fits the ids of one ``block`` per call."""

    def __init__(self, ridge: Ridge, dtype: type, partners: pa.Table):
        self._ridge = ridge
        self._dtype = dtype
        self._packed = partners["packed"].chunks
        self._ids, self._rows = np.unique(values(partners, "id"), return_index=True)

    @cached_property
    def _vectors(self) -> np.ndarray:
        """The fixed-side matrix, built lazily so that the ``partners`` table is freed first."""
        return drain_to_matrix(self._packed, partial(unpack, dtype=self._dtype))

    def _rows_of(self, ids: np.ndarray) -> np.ndarray:
        positions = self._ids.searchsorted(ids)
        if (self._ids.take(positions, mode="clip") != ids).any():
            raise ValueError("a rating refers to an id that has no vector")
        return self._rows[positions]

    def __call__(self, rated: pa.Table) -> Iterator[pa.RecordBatch]:
        rated = rated.rename_columns({"block": "tile"})
        yield from _solve_block(
            self._ridge, rated, self._vectors, self._rows_of
        ).to_batches()


def _solve_block(
    ridge: Ridge,
    rated: pa.Table,
    vectors: np.ndarray,
    find_rows: Callable[[np.ndarray], np.ndarray],
) -> pa.Table:
    """Fit each id in a block against the fixed-side ``vectors``, looked up with ``find_rows``.

    ``rated`` holds the output of :func:`gather_pairs`. If it has a ``prior`` column, the penalty
    applies to the distance from that vector. Rows holding only a slice of an id's ratings get
    partial ``equations`` instead of a new vector. Rows with many pairs are processed in chunks to
    avoid copying all their fixed-side vectors at once.
    """
    records, lengths = unpack_runs(rated["pairs"], _PAIR_RECORD)
    partner_rows = find_rows(records["partner"])
    dtype = vectors.dtype
    features = np.zeros((len(rated), ridge.width), dtype)
    residuals = records["target"]
    if "prior" in rated.column_names:
        features += unpack(rated["prior"], dtype)
        prior_rows = np.repeat(np.arange(len(rated)), lengths)
        residuals = residuals - pair_dot_products(
            features, prior_rows, vectors, partner_rows
        )
    scale = np.sqrt(records["weight"] * ridge.confidence)[:, None]
    target = residuals[:, None] * scale

    def build_problem(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        design = vectors[partner_rows[pairs]].astype(np.float64, copy=False)
        design *= scale[pairs]
        return design, target[pairs]

    offsets = np.cumsum(lengths) - lengths
    is_sliced = values(rated, "sliced")
    n_ratings = values(rated, "n_ratings")
    is_chunked = is_sliced | (lengths > PAIRS_PER_PIECE)
    equations = [None] * len(rated)

    for batch in _batch_by_length(lengths, np.flatnonzero(~is_chunked), ridge.width):
        pairs = offsets[batch, None] + np.arange(lengths[batch[0]])
        features[batch] += ridge.fit(*build_problem(pairs), n_ratings[batch])
    for i in np.flatnonzero(is_chunked):
        pairs = offsets[i] + np.arange(lengths[i])
        chunks = np.split(pairs, range(PAIRS_PER_PIECE, len(pairs), PAIRS_PER_PIECE))
        summed = sum(ridge.equations(*build_problem(chunk)) for chunk in chunks)
        if is_sliced[i]:
            equations[i] = summed.tobytes()
        else:
            features[i] += ridge.fit_equations(summed, n_ratings[i])

    solved = rated.append_column("packed", pack_rows(features))
    solved = solved.append_column("equations", pa.array(equations, pa.binary()))
    return solved.select(SOLVED_COLUMNS)


def merge_slices(
    ridge: Ridge, dtype: type, is_final: bool, solved: pa.Table
) -> pa.Table:
    """Sum each sliced id's partial normal equations, and solve them if ``is_final`` is set.

    Slices are summed in ``origin`` order so that task retries give bit-identical results.
    """
    slices = solved.sort_by([("id", "ascending"), ("origin", "ascending")])
    merged = []
    for start, length in zip(*runs(values(slices, "id"))):
        group = slices.slice(start, length)
        equations = unpack(group["equations"], np.float64).sum(axis=0)
        [row] = group.slice(0, 1).to_pylist()
        row["n_ratings"] = values(group, "n_ratings").sum()
        row["readers"] = np.unique(flattened(group["readers"]))
        row["equations"] = None if is_final else equations.tobytes()
        if is_final:
            delta = ridge.fit_equations(equations, row["n_ratings"])
            row["packed"] = (
                (np.frombuffer(row["packed"], dtype) + delta).astype(dtype).tobytes()
            )
        merged.append(row)
    return pa.Table.from_pylist(merged, solved.select(SOLVED_COLUMNS).schema)
