"""Block partitioning of ratings for alternating least squares.

Rating pairs are hash-partitioned into blocks, once by user and once by item. Fitting a side then
takes a single shuffle: each fixed-side vector is sent once to every task with a rating for it (its
``readers``). A task reuses these vectors across several blocks, as memory allows. An id with more
pairs than the average block is salted into slices whose normal equations are summed afterwards,
so a hot item is never processed by a single task.

The shuffle can contain one vector per pair, making it far larger than the ratings. Blocks are
therefore fitted in waves of bounded size, and each wave's shuffle files are deleted once its
result is materialised.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tastemill.models.ridge import BlockSolver, Ridge, gather_pairs, merge_slices
from tastemill.operators.skew import hash_block, salted_block, skew_join
from tastemill.schemas import OTHER_SIDE, USER_ITEM_KEY
from tastemill.scratch import materialise, materialise_sequentially
from tastemill.session import map_concurrently, task_slots
from tastemill.vectors.arrays import matrix_to_list_array, pack_rows, to_matrix, unpack
from tastemill.vectors.tiles import (
    Vectors,
    get_block_bytes,
    count_blocks,
    group_by_tile,
    stream_per_tile,
)

SLICES_PER_MERGE = 256

_BYTES_PER_PAIR = 32
_MIN_BLOCK_PAIRS = 10_000
_PAIR_BLOCKS_PER_TASK = 16
_VECTOR_BLOCKS_PER_TASK = 8
_VECTOR_BLOCKS_PER_WAVE = 128
_SLICES_PER_SHARE = 4
_RATED_SCHEMA = "tile long, id long, sliced boolean, n_ratings long, readers array<long>, pairs binary"
_SOLVED_SCHEMA = "tile long, id long, n_ratings long, readers array<long>, packed binary, equations binary"


@dataclass(frozen=True)
class _Partitioning:
    """Partitioning plan for one side; ``largest`` is the maximum number of pairs per id.

    Blocks are distributed across ``readers`` tasks. ``partners`` is the estimated upper bound on
    the number of fixed-side vectors each task needs.
    """

    n_ids: int = 0
    n_pairs: int = 0
    largest: int = 0
    blocks: int = 1
    readers: int = 1
    partners: float = 0.0

    @property
    def fair_share(self) -> float:
        return self.n_pairs / self.blocks

    @property
    def most_slices(self) -> int:
        if self.largest <= self.fair_share:
            return 1
        return min(
            self.blocks, math.ceil(self.largest * _SLICES_PER_SHARE / self.fair_share)
        )


def _plan_partitioning(pairs: DataFrame, vector_bytes: int) -> dict[str, _Partitioning]:
    """Size blocks and readers so pairs and vectors fit in task memory, using full task waves."""
    block_bytes = get_block_bytes(pairs.sparkSession)
    slots = task_slots(pairs.sparkSession)
    vectors_per_task = _VECTOR_BLOCKS_PER_TASK * block_bytes / vector_bytes
    blocks_per_task = max(
        min(_PAIR_BLOCKS_PER_TASK, _VECTOR_BLOCKS_PER_WAVE // slots), 1
    )
    pair_counts = (
        pairs.unpivot([], list(USER_ITEM_KEY), "side", "id")
        .groupBy("side", "id")
        .count()
    )
    summary = (
        pair_counts.groupBy("side", F.floor(F.log2("count")))
        .agg(F.count("*"), F.sum("count"), F.max("count"))
        .collect()
    )
    # Per side, one row of (id count, pair count, max pairs) for each log2 bucket of pairs per id.
    histograms = {
        side: np.array(
            sorted(row[2:] for row in summary if row.side == side), int
        ).reshape(-1, 3)
        for side in USER_ITEM_KEY
    }

    def estimate_partners(side: str, blocks: int) -> float:
        n_ids, n_pairs, _ = histograms[OTHER_SIDE[side]].T
        return float(n_ids @ (1 - (1 - 1 / blocks) ** (n_pairs / n_ids)))

    def plan_side(side: str) -> _Partitioning:
        n_ids, n_pairs, max_pairs = histograms[side].T
        plan = _Partitioning(
            int(n_ids.sum()), int(n_pairs.sum()), int(max_pairs.max(initial=0))
        )
        blocks = max(
            count_blocks(plan.n_pairs * _BYTES_PER_PAIR, block_bytes),
            count_blocks(plan.n_ids, vectors_per_task),
        )
        min_readers = count_blocks(blocks, blocks_per_task)
        while estimate_partners(side, min_readers) > vectors_per_task:
            min_readers = math.ceil(min_readers * 1.05)
        parallelism = min(
            count_blocks(min_readers, slots) * slots,
            count_blocks(plan.n_pairs, _MIN_BLOCK_PAIRS),
        )
        readers = max(min_readers, parallelism, min(blocks, slots))
        blocks = count_blocks(blocks, readers) * readers
        return replace(
            plan,
            blocks=blocks,
            readers=readers,
            partners=estimate_partners(side, readers),
        )

    return {side: plan_side(side) for side in USER_ITEM_KEY}


def _assign_tiles(pairs: DataFrame, plans: dict[str, _Partitioning]) -> DataFrame:
    """For both sides, add each pair's block and a flag for ids that are salted into slices."""
    tiled_pairs = pairs
    for side, plan in plans.items():
        n_slices = F.lit(1)
        if plan.most_slices > 1:
            hot_keys = materialise(
                pairs.groupBy(side).count().filter(F.col("count") > plan.fair_share)
            )
            tiled_pairs = skew_join(tiled_pairs, hot_keys, side, how="left")
            n_slices = F.coalesce(
                F.ceil(F.col("count") * _SLICES_PER_SHARE / plan.fair_share), n_slices
            )
        tile = salted_block(side, plan.blocks, OTHER_SIDE[side], n_slices)
        tile_columns = {f"{side}_tile": tile, f"{side}_sliced": n_slices > 1}
        tiled_pairs = tiled_pairs.withColumns(tile_columns).drop("count")
    return tiled_pairs


def _group_pairs_by_id(
    tiled_pairs: DataFrame, side: str, plans: dict[str, _Partitioning]
) -> DataFrame:
    """Group pairs into one row per id or slice, so no row exceeds the average block size."""
    other_side = OTHER_SIDE[side]
    pairs = tiled_pairs.selectExpr(
        f"{side}_tile AS tile",
        f"{side} AS id",
        f"{side}_sliced AS sliced",
        f"{other_side} AS partner",
        f"{other_side}_tile % {plans[other_side].readers} AS reader",
        "weight",
        "target",
    )
    return group_by_tile(pairs, plans[side].blocks).applyInArrow(
        gather_pairs, _RATED_SCHEMA
    )


class RatingBlocks:
    """Rating pairs with ``weight`` and ``target``, materialised in blocks by user and by item.

    Between steps, a side's vectors are a DataFrame of ``id``, ``readers`` and ``packed``
    (``width`` values of ``dtype`` as bytes). :meth:`given` and :meth:`drawn` initialise it,
    :meth:`solve` computes the next one, and :meth:`unpacked` deserialises the final result.
    Single precision halves the shuffle size; computation always uses double precision.
    """

    def __init__(self, pairs: DataFrame, width: int, dtype: type = np.float64):
        self.width, self.dtype = width, dtype
        pairs = materialise(pairs)
        self._cuts = _plan_partitioning(pairs, max(width, 1) * np.dtype(dtype).itemsize)
        tiled_pairs = _assign_tiles(pairs, self._cuts)
        grouped = [
            _group_pairs_by_id(tiled_pairs, side, self._cuts) for side in USER_ITEM_KEY
        ]
        self._rated = dict(
            zip(
                USER_ITEM_KEY,
                map_concurrently(pairs.sparkSession, materialise, grouped),
            )
        )

    def count(self, side: str) -> int:
        """Return the number of distinct ids on a side."""
        return self._cuts[side].n_ids

    def given(
        self, side: str, vectors: DataFrame, default: np.ndarray | None = None
    ) -> DataFrame:
        """Initialise a side from ``id`` and ``features``; missing ids get ``default``, if set."""
        features = (
            F.col("features")
            if default is None
            else F.coalesce("features", F.lit(default))
        )
        join_type = "inner" if default is None else "left"
        joined = self._rated[side].join(
            vectors.select("id", "features"), "id", join_type
        )
        return self._packed(joined, features, to_matrix)

    def drawn(
        self, side: str, init_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Initialise a side with ``init_fn``, which maps an array of ids to their vectors."""
        return self._packed(
            self._rated[side], F.col("id"), lambda ids: init_fn(ids.to_numpy())
        )

    def solve(
        self,
        side: str,
        partners: DataFrame,
        ridge: Ridge,
        prior: DataFrame | None = None,
    ) -> DataFrame:
        """Compute each id's optimal vector and ``n_ratings``, holding the other side fixed.

        Vectors are regularised towards zero, or towards a ``prior`` created by :meth:`given`.
        The result is materialised.
        """
        solver = partial(BlockSolver, ridge, self.dtype)
        block = F.col("tile")
        rated = (
            self._rated[side]
            if prior is None
            else prior.withColumnRenamed("packed", "prior")
        )
        reader = block % self._cuts[side].readers
        rated = rated.withColumns({"block": block, "part": block, "tile": reader})
        replicated_vectors = partners.selectExpr(
            "explode(readers) AS tile", "id", "packed"
        )

        def solve_wave(wave: range) -> DataFrame:
            in_wave = F.col("tile").between(wave[0], wave[-1])
            ratings = rated.filter(in_wave)
            vectors = replicated_vectors.filter(in_wave)
            return stream_per_tile(
                solver, _SOLVED_SCHEMA, len(wave), vectors, rated=ratings
            )

        solved = materialise_sequentially(map(solve_wave, self._waves(side)))
        max_slices = self._cuts[side].most_slices
        if max_slices > 1:
            slices = solved.filter("equations IS NOT NULL")
            while max_slices > 1:
                max_slices = math.ceil(max_slices / SLICES_PER_MERGE)
                slices = self._merge(side, slices, ridge, max_slices)
            solved = solved.filter("equations IS NULL").union(
                materialise_sequentially([slices])
            )
        return solved.drop("tile", "equations")

    def unpacked(self, side: str, solved: DataFrame) -> Vectors:
        """Convert the output of :meth:`solve` to ``id``, ``n_ratings`` and ``features``."""
        dtype = self.dtype

        @F.arrow_udf("array<double>")
        def unpack_features(packed: pa.Array) -> pa.Array:
            return matrix_to_list_array(unpack(packed, dtype).astype(np.float64))

        df = solved.select(
            "id", "n_ratings", unpack_features("packed").alias("features")
        )
        return Vectors(df, self.count(side), self.width, single=dtype is np.float32)

    def _packed(
        self,
        rated: DataFrame,
        source: Column,
        to_vectors: Callable[[pa.Array], np.ndarray],
    ) -> DataFrame:
        dtype = self.dtype

        @F.arrow_udf("binary")
        def pack_features(column: pa.Array) -> pa.Array:
            return pack_rows(to_vectors(column).astype(dtype))

        return rated.withColumn("packed", pack_features(source)).drop("features")

    def _waves(self, side: str) -> list[range]:
        """Split a side's readers into waves that bound shuffle size but fill all task slots."""
        plan = self._cuts[side]
        spark = self._rated[side].sparkSession
        reader_bytes = max(
            plan.partners * self.width * np.dtype(self.dtype).itemsize, 1
        )
        max_readers = _VECTOR_BLOCKS_PER_WAVE * get_block_bytes(spark) / reader_bytes
        slots = task_slots(spark)
        size = max(int(max_readers // slots), 1) * slots
        return [
            range(plan.readers)[start : start + size]
            for start in range(0, plan.readers, size)
        ]

    def _by_tile(self, side: str, df: DataFrame) -> GroupedData:
        return group_by_tile(df, self._cuts[side].blocks)

    def _merge(
        self, side: str, solved: DataFrame, ridge: Ridge, max_slices: int
    ) -> DataFrame:
        """Sum each id's partial normal equations into at most ``max_slices`` slices."""
        dtype = self.dtype
        blocks = self._cuts[side].blocks
        target_tile = (hash_block("id", blocks) + F.col("origin") % max_slices) % blocks
        slices = solved.withColumnRenamed("tile", "origin").withColumn(
            "tile", target_tile
        )
        return self._by_tile(side, slices).applyInArrow(
            lambda table: merge_slices(ridge, dtype, max_slices == 1, table),
            _SOLVED_SCHEMA,
        )
