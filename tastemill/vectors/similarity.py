"""Item-to-item cosine similarity. Zero vectors are never similar to any item."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.vectors import is_nonzero
from tastemill.operators.components import connected_components
from tastemill.operators.ranking import (
    TIE_DECIMALS,
    order_by_score_desc,
    add_group_position,
)
from tastemill.operators.skew import hash_block, skew_join
from tastemill.scratch import materialise
from tastemill.session import map_concurrently, task_slots
from tastemill.vectors.arrays import (
    slice_by_budget,
    drain_to_matrix,
    find_first_occurrences,
    lengths_to_run_ids,
    take_rows_in_place,
    runs,
    spread,
    union_components,
    values,
)
from tastemill.vectors.search import (
    Comparison,
    ScoringConfig,
    find_true_cells,
    find_top_matches,
)
from tastemill.vectors.tiles import Vectors, apply_per_tile

SIMILARITY_THRESHOLD = 0.6
NEAREST_ITEMS = 10

_PAIRS_PER_BATCH = 1 << 18
_ROWS_PER_COMPARISON = 1 << 13


def _build_triangular_tiles(items: Vectors) -> tuple[DataFrame, int]:
    """Replicate vectors to tiles so that every pair is compared in exactly one tile.

    Return the tiled vectors and the tile count. ``half`` is -1 or 1 in a tile that compares two
    blocks, and 0 in a diagonal tile, which compares a block with itself.
    """
    blocks_for_slots = math.ceil(math.sqrt(2 * task_slots(items.spark)))
    n_blocks = max(items.blocks, min(blocks_for_slots, items.useful_blocks))
    tile_expr = (
        "(greatest(own, other) * (greatest(own, other) + 1) >> 1) + least(own, other)"
    )
    tiled_df = (
        items.compact.withColumn("own", hash_block("id", n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .selectExpr(
            f"{tile_expr} AS tile", "int(sign(own - other)) AS half", "id", "features"
        )
    )
    return tiled_df, n_blocks * (n_blocks + 1) // 2


def _iter_similar_pairs(
    matrix: np.ndarray, half: np.ndarray, row_indices: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each similar pair once, in batches of two indices into ``row_indices`` and a cosine.

    Diagonal tiles include self-pairs. Zero vectors are skipped. ``matrix`` is sorted by half in
    place to avoid copying either half, and the left rows are preprocessed one chunk at a time.
    """
    order = np.flatnonzero(matrix.any(axis=1)[row_indices])
    order = order[np.argsort(half[row_indices[order]], kind="stable")]
    half = half[row_indices[order]]
    matrix = take_rows_in_place(matrix, row_indices[order])
    left_slice = slice(half.searchsorted(0, "right"))
    right_slice = slice(half.searchsorted(0), None)
    left = order[left_slice]
    right = order[right_slice]
    comparison = None
    for start in range(0, len(left) if len(right) else 0, _ROWS_PER_COMPARISON):
        chunk = matrix[left_slice][start : start + _ROWS_PER_COMPARISON]
        if comparison is None:
            comparison = Comparison(chunk, matrix[right_slice], cosine=True)
        else:
            comparison = comparison.with_left(chunk)
        for rows, columns in comparison.cells_above(threshold - comparison.error):
            if half[0] == 0:
                in_upper_triangle = start + rows <= columns
                rows = rows[in_upper_triangle]
                columns = columns[in_upper_triangle]
            scores = comparison.exact(rows, columns)
            is_similar = scores > threshold
            yield left[start + rows[is_similar]], right[columns[is_similar]], scores[
                is_similar
            ]


class _DuplicateGroups:
    """A tile's rows grouped by vector and half. ``firsts`` holds one representative per group."""

    def __init__(self, first_occurrences: np.ndarray, half: np.ndarray):
        keys = first_occurrences * 3 + half
        self._rows = np.argsort(keys, kind="stable")
        self._starts, self._sizes = runs(keys[self._rows])
        self.firsts = self._rows[self._starts]

    def _members(self, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in slice_by_budget(self._sizes[groups], _PAIRS_PER_BATCH):
            starts = self._starts[groups[batch]]
            sizes = self._sizes[groups[batch]]
            yield batch.start + lengths_to_run_ids(sizes), self._rows[
                spread(starts, sizes)
            ]

    def row_pairs(
        self, left_groups: np.ndarray, right_groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Expand group pairs into bounded batches of left row, right row and group pair index."""
        for member_pair_ids, left_members in self._members(left_groups):
            for positions, right_rows in self._members(right_groups[member_pair_ids]):
                left_rows = left_members[positions]
                pair_ids = member_pair_ids[positions]
                dedup_mask = (left_groups[pair_ids] != right_groups[pair_ids]) | (
                    left_rows < right_rows
                )
                yield left_rows[dedup_mask], right_rows[dedup_mask], pair_ids[
                    dedup_mask
                ]


def _find_pairs_in_tile(
    threshold: float, vectors: pa.Table
) -> Iterator[pa.RecordBatch]:
    if not len(vectors):
        return
    ids = values(vectors, "id")
    half = values(vectors, "half")
    features = vectors["features"].chunks
    del vectors
    matrix = drain_to_matrix(features)
    duplicates = _DuplicateGroups(find_first_occurrences(matrix), half)
    for left, right, scores in _iter_similar_pairs(
        matrix, half, duplicates.firsts, threshold
    ):
        for left_rows, right_rows, pair_ids in duplicates.row_pairs(left, right):
            min_ids = np.minimum(ids[left_rows], ids[right_rows])
            max_ids = np.maximum(ids[left_rows], ids[right_rows])
            yield pa.record_batch(
                {"item_id": min_ids, "other_id": max_ids, "score": scores[pair_ids]}
            )


def find_similar_pairs_per_tile(
    tiled_df: DataFrame, n_tiles: int, threshold: float
) -> DataFrame:
    """Return similar pairs as ``item_id``, ``other_id`` and ``score``, with the smaller id first.

    Pairs are taken across the two halves of each tile, or within a tile that has only ``half`` 0.
    """
    kernel = partial(_find_pairs_in_tile, threshold)
    return apply_per_tile(
        kernel, "item_id long, other_id long, score double", n_tiles, vectors=tiled_df
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions."""
    stack_expr = "stack(2, item_id, other_id, other_id, item_id) AS (item_id, other_id)"
    return pairs.selectExpr(stack_expr, "score")


def similar_pairs(items: Vectors, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Return all ordered pairs of distinct items whose cosine ``score`` exceeds ``threshold``."""
    return symmetrise_pairs(
        find_similar_pairs_per_tile(*_build_triangular_tiles(items), threshold)
    )


def build_neighbour_lists(pairs: DataFrame) -> DataFrame:
    """Collect each item's :func:`similar_pairs` into ``recs``, by descending score, then by id."""
    sort_key = -F.rint(F.col("score") * 10**TIE_DECIMALS)
    entry = F.struct(F.col("other_id").alias("item_id"), "score").alias("entry")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("worse"), entry))
    )
    # Repartition first, as partial aggregation of the lists would not reduce the shuffle.
    return (
        pairs.repartition("item_id")
        .groupBy("item_id")
        .agg(sorted_entries["entry"].alias("recs"))
    )


def find_nearest_neighbours(items: Vectors, k: int = NEAREST_ITEMS) -> DataFrame:
    """Return each item's ``k`` most similar other items, with no minimum cosine similarity."""
    self_pairs = items.frame.selectExpr("id", "id AS same_id")
    matches = find_top_matches(
        items, items, k, ScoringConfig(cosine=True, rounded=True), exclude=self_pairs
    )
    return matches.toDF("item_id", "rank", "other_id", "score")


def _build_spanning_forest(
    threshold: float, vectors: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per item, preserving the components of the tile's similarity graph."""
    if not len(vectors):
        return
    ids = values(vectors, "id")
    half = values(vectors, "half")
    features = vectors["features"].chunks
    del vectors
    matrix = drain_to_matrix(features)
    # Link duplicate vectors up front and compare only one representative per half.
    roots = np.where(
        matrix.any(axis=1), find_first_occurrences(matrix), np.arange(len(matrix))
    )
    representatives = _DuplicateGroups(roots, half).firsts
    for left, right, _ in _iter_similar_pairs(matrix, half, representatives, threshold):
        roots = union_components(roots, representatives[left], representatives[right])
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    edges = pa.table({"item_id": ids, "other_id": min_ids[roots]})
    yield from edges.filter(pc.field("item_id") != pc.field("other_id")).to_batches()


def find_connected_components(
    items: Vectors, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the id and size of each item's connected component in the similarity graph.

    Each tile emits a spanning forest, so a cluster of near-duplicates needs only one edge per item.
    """
    tiled_df, n_tiles = _build_triangular_tiles(items)
    kernel = partial(_build_spanning_forest, threshold)
    edges = apply_per_tile(
        kernel, "item_id long, other_id long", n_tiles, vectors=tiled_df
    )
    roots = connected_components(edges).toDF("item_id", "group_id")
    non_root_counts = roots.groupBy("group_id").agg(F.count("*").alias("n_followers"))
    components = items.ids("item_id").join(roots, "item_id", "left")
    components = components.withColumn("group_id", F.coalesce("group_id", "item_id"))
    return skew_join(components, non_root_counts, "group_id", how="left").selectExpr(
        "item_id", "group_id", "coalesce(n_followers, 0) + 1 AS group_size"
    )


@dataclass(frozen=True)
class NeighbourGraph:
    """Similarity graph in which items with identical vectors collapse into one *family* node.

    Without deduplication, ``n`` identical vectors would produce ``n * n`` edges. ``members`` has
    ``item_id``, ``family`` (the smallest id among the duplicates) and ``family_size``. ``links``
    has ``family``, ``other_family``, the latter's ``family_size`` and their ``cosine``; each family
    also has a self-loop.
    """

    members: DataFrame
    links: DataFrame

    @classmethod
    def of(
        cls, items: Vectors, threshold: float = SIMILARITY_THRESHOLD
    ) -> "NeighbourGraph":
        """Build the graph from the items that have non-zero vectors."""
        nonzero_df = items.frame.filter(is_nonzero(F.col("features")))
        families = materialise(
            nonzero_df.groupBy("features").agg(
                F.min("id").alias("family"), F.count("*").alias("family_size")
            )
        )
        members = skew_join(nonzero_df, families, "features")
        distinct_vectors = replace(
            items, frame=families.selectExpr("family AS id", "features")
        )
        edges = (
            similar_pairs(distinct_vectors, threshold)
            .toDF("family", "other_family", "cosine")
            .union(families.selectExpr("family", "family", "1D"))
            .join(
                families.selectExpr("family AS other_family", "family_size"),
                "other_family",
            )
        )
        graph_dfs = [
            members.selectExpr("id AS item_id", "family", "family_size"),
            edges,
        ]
        return cls(*map_concurrently(items.spark, materialise, graph_dfs))

    @cached_property
    def ranked_lists(self) -> DataFrame:
        """The members and neighbours of each ``family``, ranked by ``position``, with a count."""
        neighbours = self.members.selectExpr("item_id", "family AS other_family")
        entries = skew_join(neighbours, self.links, "other_family")
        entries = entries.selectExpr("family", "item_id", "cosine AS score")
        order = order_by_score_desc("score", "item_id", rounded=True)
        return materialise(add_group_position(entries, "family", order))
