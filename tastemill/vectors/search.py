"""Exact top-k search between two tables of vectors.

Within a tile, a single-precision matrix product prunes nearly all pairs, using a margin that
covers its rounding error. The remaining pairs are rescored in double precision, so the result is
identical to a brute-force search, including ties.

Each task keeps a few candidate blocks in memory and streams many query blocks against them. This
limits both vector replication across tiles and the number of partial results to merge per query.
"""

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastemill.operators.ranking import (
    TIE_DECIMALS,
    order_by_score_desc,
    top_k_per_group,
)
from tastemill.scratch import materialise_sequentially
from tastemill.session import task_slots, estimate_task_count
from tastemill.vectors.arrays import (
    drain_to_matrix,
    find_first_occurrences,
    find_indices,
    pair_dot_products,
    positions_in_runs,
    take_rows_in_place,
    rescaled,
    apply_in_row_chunks,
    quantise_scores,
    to_matrix,
    unit_rows,
    values,
    to_float64,
    without_zero_vectors,
)
from tastemill.vectors.tiles import Grid, Vectors, apply_per_tile, stream_per_tile

_SLAB_CELLS = 4 << 20
_MAX_SLAB_ROWS = 256
_PANEL_COLUMNS = 1024
_PANELS_PER_STRETCH = 16
_GROUP_SIZE, _GROUPS_PER_STRIP = 8, 32
_STRIP_COLUMNS = _GROUP_SIZE * _GROUPS_PER_STRIP
_MAX_CONTENDERS = 1 << 20
_STRIPES_PER_PLACE = 12
_SAFE_LENGTH = 2.0**200
_BLOCKS_PER_TILE = (8, 4)
_EXCLUDED_BLOCKS_PER_TILE = 4
_BLOCKS_PER_WAVE = 128
MATCHES_SCHEMA = "id long, rank int, match_id long, score double"

CellIndices = tuple[np.ndarray, np.ndarray]
RankedMatches = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]

_NO_CELLS = np.empty(0, np.int64), np.empty(0, np.int64)


@dataclass(frozen=True)
class ScoringConfig:
    """Options for scoring, filtering and comparing pairs.

    The score is the dot product, or the cosine similarity if ``cosine`` is set. With ``rounded``,
    scores that are equal to nine decimal places are treated as ties.
    """

    cosine: bool = False
    positive_only: bool = False
    rounded: bool = False

    @property
    def needs_direction(self) -> bool:
        """Whether zero vectors must be filtered out."""
        return self.cosine or self.positive_only


class Comparison:
    """Pairwise row scores for two matrices: approximate for all pairs, exact on demand.

    Approximate scores are normalised to [-1, 1]. Multiplying one by its left row's ``unit`` gives
    the exact score to within ``error * unit``.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, cosine: bool):
        self._cosine = cosine
        self._right, self._right_lengths = self._measured(right)
        self._longest = self._right_lengths.max() or 1.0
        normalise = unit_rows if cosine else lambda rows: rows / self._longest
        self._rough_right = apply_in_row_chunks(
            lambda rows: normalise(to_float64(rows)).astype(np.float32), right
        )
        self.error = (right.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._set_left(left)

    def _measured(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def compute_norms(rows: np.ndarray) -> np.ndarray:
            return np.linalg.norm(to_float64(rows), axis=1)

        with np.errstate(over="ignore"):
            norms = apply_in_row_chunks(compute_norms, matrix)
        # Rescaling copies the matrix, so only do it if squaring could overflow or underflow.
        if (
            self._cosine
            and not ((1 / _SAFE_LENGTH < norms) & (norms < _SAFE_LENGTH)).all()
        ):
            matrix = apply_in_row_chunks(rescaled, matrix)
            norms = apply_in_row_chunks(compute_norms, matrix)
        return matrix, norms

    def _set_left(self, left: np.ndarray) -> None:
        self._left, self._left_lengths = self._measured(left)
        self._rough_left = apply_in_row_chunks(
            lambda rows: unit_rows(to_float64(rows)).astype(np.float32), left
        )
        self.unit = (
            np.ones(len(left)) if self._cosine else self._left_lengths * self._longest
        )

    def with_left(self, left: np.ndarray) -> "Comparison":
        """Return a copy with a new left matrix, reusing the preprocessed right matrix."""
        updated = copy(self)
        updated._set_left(left)
        return updated

    def among(self, columns: np.ndarray) -> "Comparison":
        """Return a copy restricted to the right rows indexed by ``columns``."""
        subset = copy(self)
        subset._right, subset._rough_right = (
            self._right[columns],
            self._rough_right[columns],
        )
        subset._right_lengths = self._right_lengths[columns]
        return subset

    def panels(
        self, row_slice: slice, columns: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield approximate scores for a slice of left rows and the first ``columns`` right rows.

        Each item is a column offset and a panel of scores sized to fit the CPU cache. All panels
        share one buffer.
        """
        left = self._rough_left[row_slice]
        buffer = np.empty(len(left) * _PANEL_COLUMNS, np.float32)
        for start in range(0, columns, _PANEL_COLUMNS):
            right = self._rough_right[start : min(start + _PANEL_COLUMNS, columns)]
            panel = buffer[: len(left) * len(right)].reshape(len(left), len(right))
            yield start, np.matmul(left, right.T, out=panel)

    def cells_above(self, threshold: float) -> Iterator[CellIndices]:
        """Yield bounded batches of the cells whose approximate score is at least ``threshold``."""
        for start in range(0, len(self._left), _MAX_SLAB_ROWS):
            pending, n_pending, end = [], 0, len(self._right)
            for column_offset, panel in self.panels(
                slice(start, start + _MAX_SLAB_ROWS), end
            ):
                rows, columns = _find_cells_meeting_thresholds(
                    panel, np.full(len(panel), threshold, np.float32)
                )
                pending.append((rows + start, columns + column_offset))
                n_pending += len(rows)
                if n_pending >= panel.size or column_offset + panel.shape[1] == end:
                    yield tuple(map(np.concatenate, zip(*pending)))
                    pending, n_pending = [], 0

    def slabs(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the row offset and approximate scores of each batch of left rows.

        All batches share one buffer, so each is valid only until the next is requested.
        """
        batch_size = min(_MAX_SLAB_ROWS, max(1, _SLAB_CELLS // len(self._right)))
        buffer = np.empty((batch_size, len(self._right)), np.float32)
        for start in range(0, len(self._left), batch_size):
            rows = self._rough_left[start : start + batch_size]
            yield start, np.matmul(rows, self._rough_right.T, out=buffer[: len(rows)])

    def ceiling(self, columns: range) -> float:
        """Return an upper bound on the approximate scores in ``columns``, based on vector norms."""
        max_norm = self._right_lengths[columns.start : columns.stop].max()
        return (1.0 if self._cosine else max_norm / self._longest) + self.error

    def group_maxima(
        self, rows: np.ndarray, columns: range, excluded: CellIndices
    ) -> np.ndarray:
        """Return the maximum approximate score per group of ``columns`` for each of ``rows``.

        Scores are computed one strip of columns at a time so they stay in the CPU cache.
        ``excluded`` cells are ignored; they must index into ``rows`` and be sorted by column.
        """
        left = np.ascontiguousarray(self._rough_left[rows].T)
        starts = columns[::_STRIP_COLUMNS]
        strip = np.empty((_STRIP_COLUMNS, len(rows)), np.float32)
        flat = strip.ravel()
        grouped = strip.reshape(_GROUP_SIZE, -1)
        maxima = np.empty((len(starts), grouped.shape[1]), np.float32)
        excluded_bounds = excluded[1].searchsorted([*starts, columns.stop]).tolist()
        excluded_offsets = (excluded[1] - columns.start) % _STRIP_COLUMNS * len(
            rows
        ) + excluded[0]
        for start, strip_maxima, (low, high) in zip(
            starts, maxima, pairwise(excluded_bounds)
        ):
            right = self._rough_right[start : min(start + _STRIP_COLUMNS, columns.stop)]
            np.matmul(right, left, out=strip[: len(right)])
            strip[len(right) :] = flat[excluded_offsets[low:high]] = -np.inf
            np.fmax.reduce(grouped, axis=0, out=strip_maxima)
        return maxima.reshape(-1, len(rows))

    def rough(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return approximate scores for each ``rows[i]`` against the indices in ``columns[i]``."""
        scores = np.empty(columns.shape, np.float32)
        for start in range(0, len(rows), _MAX_SLAB_ROWS):
            batch = slice(start, start + _MAX_SLAB_ROWS)
            right = self._rough_right.take(columns[batch], axis=0, mode="clip")
            scores[batch] = (right @ self._rough_left[rows[batch], :, None])[:, :, 0]
        return scores

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the exact scores of the given pairs."""
        dots = pair_dot_products(self._left, rows, self._right, columns)
        if self._cosine:
            return dots / (self._left_lengths[rows] * self._right_lengths[columns])
        return dots


def find_true_cells(mask: np.ndarray, row_offset: int) -> CellIndices:
    """Return the indices of a sparse mask's true cells in row order, scanning eight at a time."""
    packed = np.packbits(mask)
    nonzero_bytes = np.flatnonzero(packed != 0)
    byte_indices, bit_offsets = np.divmod(
        np.flatnonzero(np.unpackbits(packed[nonzero_bytes])), 8
    )
    rows, columns = np.divmod(
        nonzero_bytes[byte_indices] * 8 + bit_offsets, mask.shape[1]
    )
    return rows + row_offset, columns


def _find_cells_meeting_thresholds(
    scores: np.ndarray, thresholds: np.ndarray
) -> CellIndices:
    """Return the cells that meet their row's threshold. Checking row maxima prunes most rows."""
    active_rows = np.flatnonzero(~(scores.max(axis=1) < thresholds))
    rows, columns = find_true_cells(
        scores[active_rows] >= thresholds[active_rows, None], 0
    )
    return active_rows[rows], columns


def _column_chunk_bounds(end: int) -> np.ndarray:
    """Return the column chunk boundaries at which thresholds are raised. Early chunks are small."""
    bounds = [0]
    while bounds[-1] < end:
        chunk_size = np.clip(
            bounds[-1], _PANEL_COLUMNS, _PANELS_PER_STRETCH * _PANEL_COLUMNS
        )
        bounds.append(min(bounds[-1] + chunk_size, end))
    return np.array(bounds)


def _group_start_offsets(groups: np.ndarray) -> np.ndarray:
    """Return each group's offset in its chunk. Members are ``_GROUPS_PER_STRIP`` columns apart."""
    return groups // _GROUPS_PER_STRIP * _STRIP_COLUMNS + groups % _GROUPS_PER_STRIP


def _update_top_scores(top_scores: np.ndarray, maxima: np.ndarray) -> np.ndarray:
    """Reduce ``maxima`` by stripe and merge them into each row's top k, with the lowest first."""
    k = top_scores.shape[1]
    n_stripes = min(_STRIPES_PER_PLACE * k, len(maxima))
    aligned, remainder = np.split(maxima, [len(maxima) // n_stripes * n_stripes])
    stripe_maxima = np.fmax.reduce(
        aligned.reshape(-1, n_stripes, len(top_scores)), axis=0
    )
    merged = np.fmax(
        np.hstack([top_scores, stripe_maxima.T, remainder.T]), -np.inf, order="C"
    )
    return np.partition(merged, -k, axis=1)[:, -k:]


def _count_preceding_duplicates(matrix: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row, count the identical rows that have a smaller id."""
    first_occurrences = find_first_occurrences(matrix)
    order = np.lexsort((ids, first_occurrences))
    counts = np.empty(len(matrix), np.int64)
    counts[order] = positions_in_runs(first_occurrences[order])
    return counts


def _find_excluded_cells(
    excluded: pa.Table | None, queries: pa.Table, match_ids: np.ndarray
) -> CellIndices:
    """Return the row and column indices of the excluded pairs, sorted by row."""
    if excluded is None:
        return _NO_CELLS
    rows = find_indices(excluded["id"], queries["id"])
    columns = find_indices(excluded["match_id"], pa.chunked_array([match_ids]))
    present = np.flatnonzero((rows >= 0) & (columns >= 0))
    order = present[np.argsort(rows[present])]
    return rows[order], columns[order]


class Candidates:
    """Candidate vectors preprocessed for top-``k`` queries.

    Vectors are sorted by descending norm so a query can skip those too small to reach its top k.
    Duplicate vectors tie, so a query can only return the first k duplicates that it hasn't
    excluded. Excess duplicates are sorted last, which avoids scoring large groups of them.

    ``matrix`` is reordered in place.
    """

    def __init__(
        self, k: int, scoring: ScoringConfig, ids: np.ndarray, matrix: np.ndarray
    ):
        self._k, self._scoring = k, scoring
        excess_rank = np.maximum(_count_preceding_duplicates(matrix, ids) - (k - 1), 0)
        order = np.lexsort((ids, -np.einsum("ij,ij->i", matrix, matrix), excess_rank))
        if scoring.needs_direction:
            order = order[matrix.any(axis=1)[order]]
        self.ids = ids[order]
        self._spare = excess_rank[order]
        self.matrix = take_rows_in_place(matrix, order)

    @cached_property
    def _prepared(self) -> Comparison:
        return Comparison(self.matrix[:0], self.matrix, self._scoring.cosine)

    def among(self, rows: np.ndarray) -> "Candidates":
        """Return a copy restricted to ``rows``, which must be ascending, reusing preprocessing."""
        subset = copy(self)
        subset._prepared = self._prepared.among(rows)
        subset.ids, subset._spare, subset.matrix = (
            self.ids[rows],
            self._spare[rows],
            self.matrix[rows],
        )
        return subset

    def best_for(
        self,
        queries: np.ndarray,
        excluded: CellIndices = _NO_CELLS,
        min_scores: np.ndarray | None = None,
    ) -> RankedMatches:
        """Return the row, rank, id and score of the top matches for a batch of queries.

        ``excluded`` cells are skipped. Matches that score below their query's entry in
        ``min_scores`` may be omitted.
        """
        comparison = self._prepared.with_left(queries)
        rows, ranks, columns, scores = self._winners(comparison, *_NO_CELLS)
        for cells in self._contenders(comparison, excluded, min_scores):
            merged_cells = map(np.concatenate, zip((rows, columns), cells))
            rows, ranks, columns, scores = self._winners(comparison, *merged_cells)
        return rows, ranks, self.ids[columns], scores

    def _winners(
        self, comparison: Comparison, rows: np.ndarray, columns: np.ndarray
    ) -> RankedMatches:
        """Return the row, rank, column and score of each row's top k cells by exact score."""
        scores = comparison.exact(rows, columns)
        sort_scores = (
            quantise_scores(scores, TIE_DECIMALS) if self._scoring.rounded else scores
        )
        order = np.lexsort((self.ids[columns], -sort_scores, rows))
        if self._scoring.positive_only:
            order = order[sort_scores[order] > 0]
        ranks = positions_in_runs(rows[order]).astype(np.int32) + 1
        top_indices = order[ranks <= self._k]
        return (
            rows[top_indices],
            ranks[ranks <= self._k],
            columns[top_indices],
            scores[top_indices],
        )

    def _contenders(
        self,
        comparison: Comparison,
        excluded: CellIndices,
        min_scores: np.ndarray | None,
    ) -> Iterator[CellIndices]:
        """Yield batches of cells whose approximate score is too close to the top k to prune.

        The scan records only each group's maximum and raises the per-row thresholds after each
        column chunk. The few groups that still meet their threshold are then rescored cell by cell.
        """
        scale = comparison.unit
        n_rows = len(comparison.unit)
        margin = np.full(n_rows, 2 * comparison.error)
        if self._scoring.rounded:
            tie_tolerance = 10.0**-TIE_DECIMALS
            margin += tie_tolerance / np.maximum(scale, tie_tolerance / 2)
        lower_bound = (0 if self._scoring.positive_only else -1) - comparison.error
        if min_scores is not None:
            scaled_min = np.divide(
                min_scores, scale, out=np.full(n_rows, lower_bound), where=scale > 0
            )
            lower_bound = np.clip(scaled_min - margin, lower_bound, 2)
        thresholds = np.full(n_rows, lower_bound, np.float32)

        excluded_keys = np.sort(excluded[1].astype(np.int64) * n_rows + excluded[0])
        excluded_columns, excluded_rows = np.divmod(excluded_keys, n_rows)
        scan_limits = self._spare.searchsorted(
            np.bincount(excluded_rows, minlength=n_rows), "right"
        )
        bounds = _column_chunk_bounds(scan_limits.max())

        def rescore_groups(rows: np.ndarray, group_starts: np.ndarray) -> CellIndices:
            columns = group_starts[:, None] + np.arange(
                0, _STRIP_COLUMNS, _GROUPS_PER_STRIP
            )
            ends = np.minimum(
                bounds[bounds.searchsorted(group_starts, "right")], scan_limits[rows]
            )
            eligible = (comparison.rough(rows, columns) >= thresholds[rows, None]) & (
                columns < ends[:, None]
            )
            rows = rows[eligible.nonzero()[0]]
            columns = columns[eligible]
            keys = columns * n_rows + rows
            allowed = excluded_keys.searchsorted(keys) == excluded_keys.searchsorted(
                keys, "right"
            )
            return rows[allowed], columns[allowed]

        top_scores, pending = np.full((n_rows, self._k), -np.inf, np.float32), []
        batch_size = _MAX_CONTENDERS // _GROUP_SIZE
        for start, stop in pairwise(bounds):
            is_active = (scan_limits > start) & (
                thresholds <= comparison.ceiling(range(start, stop))
            )
            if len(active_rows := np.flatnonzero(is_active)):
                in_chunk = np.arange(*excluded_columns.searchsorted([start, stop]))
                in_chunk = in_chunk[is_active[excluded_rows[in_chunk]]]
                chunk_excluded = (
                    active_rows.searchsorted(excluded_rows[in_chunk]),
                    excluded_columns[in_chunk],
                )
                maxima = comparison.group_maxima(
                    active_rows, range(start, stop), chunk_excluded
                )
                top_scores[active_rows] = _update_top_scores(
                    top_scores[active_rows], maxima
                )
                thresholds[:] = np.maximum(thresholds, top_scores[:, 0] - margin)
                groups, positions = find_true_cells(
                    maxima >= thresholds[active_rows], 0
                )
                pending.append(
                    (
                        active_rows[positions],
                        start + _group_start_offsets(groups),
                        maxima[groups, positions],
                    )
                )
            if sum(len(rows) for rows, *_ in pending) > (
                0 if stop == bounds[-1] else batch_size
            ):
                rows, group_starts, max_scores = map(np.concatenate, zip(*pending))
                selected, pending = np.flatnonzero(max_scores >= thresholds[rows]), []
                for batch in np.split(
                    selected, range(batch_size, len(selected), batch_size)
                ):
                    yield rescore_groups(rows[batch], group_starts[batch])


class _TopKSearcher:
    """Callable that holds a tile's candidates and yields the top ``k`` matches for each query."""

    def __init__(self, k: int, scoring: ScoringConfig, candidates: pa.Table):
        self._k, self._scoring = k, scoring
        self._ids = values(candidates, "id")
        self._features = candidates["features"].chunks

    @cached_property
    def _candidates(self) -> Candidates:
        """The preprocessed candidates, built lazily so the source table is released first."""
        return Candidates(
            self._k, self._scoring, self._ids, drain_to_matrix(self._features)
        )

    def __call__(
        self, queries: pa.Table, excluded: pa.Table | None = None
    ) -> Iterator[pa.RecordBatch]:
        if self._k < 1 or not len(self._ids) or not len(self._candidates.ids):
            return
        if self._scoring.needs_direction:
            nonzero_batches = map(without_zero_vectors, queries.to_batches())
            queries = pa.Table.from_batches(nonzero_batches, queries.schema)
        excluded_cells = _find_excluded_cells(excluded, queries, self._candidates.ids)
        starts = np.arange(0, len(queries) + _MAX_SLAB_ROWS, _MAX_SLAB_ROWS)
        for start, (low, high) in zip(
            starts, pairwise(np.searchsorted(excluded_cells[0], starts))
        ):
            batch = queries.slice(start, _MAX_SLAB_ROWS)
            batch_excluded = (
                excluded_cells[0][low:high] - start,
                excluded_cells[1][low:high],
            )
            rows, ranks, ids, scores = self._candidates.best_for(
                to_matrix(batch["features"]), batch_excluded
            )
            yield pa.record_batch(
                {
                    "id": values(batch, "id")[rows],
                    "rank": ranks,
                    "match_id": ids,
                    "score": scores,
                }
            )


def find_top_matches(
    queries: Vectors,
    candidates: Vectors,
    k: int,
    scoring: ScoringConfig,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return ``id``, ``rank``, ``match_id`` and ``score`` for each query's top ``k`` candidates.

    Ties are broken by the smaller id. ``exclude`` has two columns, query id and candidate id; these
    pairs are removed before ranking. Each is shuffled to only one tile, so a query that excludes
    most candidates has its exclusions spread over its whole row of tiles.

    A large search runs in sequential waves of tiles, so only one wave's replicated vectors are on
    disk at a time.
    """
    n_excluded = 0 if exclude is None else exclude.count()
    grid = Grid.over(
        queries, candidates, n_excluded // _EXCLUDED_BLOCKS_PER_TILE, _BLOCKS_PER_TILE
    )
    part = grid.part_of_left(queries, n_excluded)
    streamed_sides = {
        "queries": queries.sent_to(grid.tiles_of_left()).withColumn("part", part)
    }
    if exclude is not None:
        partition_columns = {"tile": grid.tile_of("id", "match_id"), "part": part}
        streamed_sides["excluded"] = (
            exclude.toDF("id", "match_id").distinct().withColumns(partition_columns)
        )
    make_searcher = partial(_TopKSearcher, k, scoring)
    candidates_df = candidates.sent_to(grid.tiles_of_right())

    def search_wave(wave: range) -> DataFrame:
        in_wave = f"tile BETWEEN {wave[0]} AND {wave[-1]}"
        sides = {name: side.filter(in_wave) for name, side in streamed_sides.items()}
        return stream_per_tile(
            make_searcher,
            MATCHES_SCHEMA,
            len(wave),
            candidates_df.filter(in_wave),
            **sides,
        )

    blocks_per_tile = queries.blocks / grid.height + candidates.blocks / grid.width
    slots = task_slots(queries.spark)
    wave_size = max(int(_BLOCKS_PER_WAVE / blocks_per_tile // slots), 1) * slots
    waves = [
        range(grid.tiles)[start : start + wave_size]
        for start in range(0, grid.tiles, wave_size)
    ]
    matches = (
        search_wave(waves[0])
        if len(waves) == 1
        else materialise_sequentially(map(search_wave, waves))
    )
    if grid.width == 1:
        return matches
    # Each tile's results are already limited to k, so sorting before the shuffle saves nothing.
    n_tasks = estimate_task_count(
        queries.spark, queries.rows * min(k * grid.width, candidates.rows)
    )
    order = order_by_score_desc("score", "match_id", scoring.rounded)
    return top_k_per_group(matches.repartition(n_tasks, "id"), ["id"], order, k)
