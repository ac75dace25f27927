"""Partition pairwise work on two large tables into tiles that each fit in one task.

Both tables are hash-partitioned into blocks of bounded size, and a tile pairs one block from each.
Spark shuffles the blocks to their tiles; NumPy reduces each tile to a small set of result rows.
The cross product is never materialised as Spark rows, and neither table is broadcast or collected.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tastemill.operators.skew import hash_block
from tastemill.session import task_slots
from tastemill.vectors.arrays import runs, values

BLOCK_BYTES_SETTING = "spark.tastemill.blockBytes"
DEFAULT_BLOCK_BYTES = 32 << 20

_MAX_TASKS = 100_000
_MIN_BLOCK_ROWS = 256
_BYTES_PER_PAIR = 16
_PART_BYTES = 8 << 20

Kernel = Callable[..., Iterator[pa.RecordBatch]]


def get_block_bytes(spark: SparkSession) -> int:
    """Return the block size in bytes. A Python worker needs up to about 20x this much memory."""
    return int(spark.conf.get(BLOCK_BYTES_SETTING, str(DEFAULT_BLOCK_BYTES)))


def count_blocks(total_size: float, block_size: float) -> int:
    """Return the number of blocks needed to hold ``total_size``, with a minimum of one."""
    return max(1, math.ceil(total_size / block_size))


@dataclass(frozen=True)
class Vectors:
    """A DataFrame of ``id`` and ``features`` with at most ``rows`` vectors of dimension ``width``.

    Features trained in ``single`` precision are also shuffled in it, which is lossless.
    """

    frame: DataFrame
    rows: int
    width: int
    single: bool = False

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> "Vectors":
        """Wrap ``df`` with its row count and dimension, raising if vector dimensions differ."""
        stats = df.selectExpr("count(*)", "min(size(features))", "max(size(features))")
        n_rows, min_width, max_width = stats.first()
        if min_width != max_width:
            raise ValueError(
                f"vectors by {id_column} have {min_width} to {max_width} features"
            )
        return cls(
            df.selectExpr(f"{id_column} AS id", "features"), n_rows, max_width or 0
        )

    @property
    def spark(self) -> SparkSession:
        """The session of the underlying DataFrame."""
        return self.frame.sparkSession

    @property
    def blocks(self) -> int:
        """The number of blocks needed to hold the vectors."""
        total_bytes = self.rows * self.width * (4 if self.single else 8)
        return count_blocks(total_bytes, get_block_bytes(self.spark))

    @property
    def compact(self) -> DataFrame:
        """``id`` and ``features``, with the features cast to the narrowest lossless type."""
        features = (
            F.col("features").cast("array<float>") if self.single else F.col("features")
        )
        return self.frame.select("id", features.alias("features"))

    @property
    def useful_blocks(self) -> int:
        """The number of blocks beyond which task overhead outweighs the work per task."""
        return count_blocks(self.rows, _MIN_BLOCK_ROWS)

    def ids(self, id_column: str) -> DataFrame:
        """Select the ids, aliased as ``id_column``."""
        return self.frame.selectExpr(f"id AS {id_column}")

    def named(self, id_column: str) -> DataFrame:
        """Return the DataFrame with ``id`` renamed to ``id_column``, as accepted by :meth:`of`."""
        return self.frame.withColumnRenamed("id", id_column)

    def among(self, df: DataFrame, id_column: str) -> "Vectors":
        """Filter to the vectors whose id occurs in ``df``."""
        distinct_ids = df.selectExpr(f"{id_column} AS id").distinct()
        return replace(self, frame=self.frame.join(distinct_ids, "id", "left_semi"))

    def sent_to(self, tile: Column) -> DataFrame:
        """Replicate each vector to its tiles, returning ``tile``, ``id`` and ``features``."""
        return self.compact.select(tile.alias("tile"), "id", "features")

    def needed_by(self, df: DataFrame, id_column: str) -> DataFrame:
        """Like :meth:`sent_to`, but only for the tiles in which ``df`` references the vector."""
        references = df.selectExpr("tile", f"{id_column} AS id").distinct()
        return references.join(self.compact, "id").select("tile", "id", "features")


@dataclass(frozen=True)
class Grid:
    """``height`` left blocks by ``width`` right blocks, with tiles numbered from ``origin``.

    The fields are column expressions when each group of rows has its own grid.
    """

    height: int | Column
    width: int | Column
    origin: int | Column = 0

    @classmethod
    def over(
        cls,
        left: Vectors,
        right: Vectors,
        pairs: int = 0,
        span: tuple[int, int] = (1, 1),
    ) -> "Grid":
        """Choose a grid whose tiles each fit in a task and together fill the last wave of tasks.

        ``pairs`` is the number of explicitly listed pairs; each tile's share must also fit in a
        block. A right side that fits in one tile is not split, which avoids merging results.
        Memory-efficient kernels can let a tile ``span`` several left and right blocks to reduce
        vector replication. Spare tasks are used to split the side that sends most data to a tile.
        """
        slots = task_slots(left.spark)
        n_columns = count_blocks(right.blocks, span[1])
        pair_blocks = count_blocks(
            pairs * _BYTES_PER_PAIR / n_columns, get_block_bytes(left.spark)
        )
        min_height = max(count_blocks(left.blocks, span[0]), pair_blocks)
        n_tasks = count_blocks(min_height * n_columns, slots) * slots
        height = max(min_height, min(n_tasks // n_columns, left.useful_blocks))
        if n_columns == 1:
            return cls(height, 1)
        return min(
            (
                cls(n_rows, n_tasks // n_rows)
                for n_rows in range(height, min_height - 1, -1)
            ),
            key=lambda grid: (
                -grid.tiles,
                left.blocks / grid.height + right.blocks / grid.width,
            ),
        )

    @property
    def tiles(self) -> int:
        """The number of tiles."""
        return self.height * self.width

    def row_start(self, left_id: str) -> Column:
        """Return the first of the consecutive tiles that a left id is assigned to."""
        return hash_block(left_id, self.height) * self.width + self.origin

    def tile_of(self, left_id: str, right_id: str) -> Column:
        """Return the single tile that contains both ids."""
        return self.row_start(left_id) + hash_block(right_id, self.width)

    def part_of_left(self, left: Vectors, pairs: int, left_id: str = "id") -> Column:
        """Hash each tile's left ids into parts with a few MB of vectors and of listed ``pairs``.

        A task processes its parts sequentially, so smaller parts add no replication.
        """
        block_bytes = get_block_bytes(left.spark)
        n_blocks = max(
            left.blocks, count_blocks(pairs * _BYTES_PER_PAIR / self.width, block_bytes)
        )
        n_parts = count_blocks(
            n_blocks * count_blocks(block_bytes, _PART_BYTES), self.height
        )
        return hash_block(left_id, self.height * n_parts)

    def tiles_of_left(self, left_id: str = "id") -> Column:
        """Explode to one row for each tile that a left id is assigned to."""
        first_tile = self.row_start(left_id)
        return F.explode(F.sequence(first_tile, first_tile + (self.width - 1)))

    def tiles_of_right(self, right_id: str = "id") -> Column:
        """Explode to one row for each tile that a right id is assigned to."""
        first_tile = hash_block(right_id, self.width) + self.origin
        stride = F.lit(self.width).cast("long")
        return F.explode(
            F.sequence(first_tile, first_tile + stride * (self.height - 1), stride)
        )


def _repartition_by_tile(df: DataFrame, tiles: int) -> DataFrame:
    n_tasks = min(tiles, _MAX_TASKS)
    return df.selectExpr("*", f"int(pmod(tile, {n_tasks})) AS task").repartitionById(
        n_tasks, "task"
    )


def group_by_tile(df: DataFrame, tiles: int) -> GroupedData:
    """Group by ``tile``, assigning tiles to tasks round-robin. This adds a ``task`` column.

    Tiles are cheap to shuffle but expensive to compute. Hash partitioning would give some tasks
    several tiles and leave others idle, and adaptive execution would coalesce the small partitions.
    """
    return _repartition_by_tile(df, tiles).groupBy("task", "tile")


def _union_sides(sides: Sequence[DataFrame]) -> DataFrame:
    """Union the sides, padding missing columns and tagging each row with its ``_side`` index."""
    column_types = {
        field.name: field.dataType for side in sides for field in side.schema
    }

    def build_column_expr(side: DataFrame, name: str) -> str:
        # Pad with empty arrays, as Spark converts a run of null arrays to Arrow in quadratic time.
        fill_value = "array()" if isinstance(column_types[name], ArrayType) else "NULL"
        return name if name in side.columns else f"{fill_value} AS {name}"

    padded = [
        side.selectExpr(
            *(build_column_expr(side, name) for name in column_types),
            f"{index} AS _side",
        )
        for index, side in enumerate(sides)
    ]
    return reduce(DataFrame.union, padded)


def _split_sides(
    batches: Iterable[pa.RecordBatch], side_columns: Mapping[str, list[str]]
) -> dict[str, pa.Table]:
    """Invert :func:`_union_sides` batch by batch, so rows are only briefly duplicated in memory."""
    side_batches = {name: [] for name in side_columns}
    for batch in batches:
        for index, (name, columns) in enumerate(side_columns.items()):
            side_batches[name].append(
                batch.select(columns).filter(pc.equal(batch["_side"], index))
            )
    return {
        name: pa.Table.from_batches(chunks) for name, chunks in side_batches.items()
    }


def apply_per_tile(
    kernel: Kernel, schema: str | StructType, tiles: int, /, **sides: DataFrame
) -> DataFrame:
    """Call ``kernel`` once per ``tile``, passing each side's rows as a keyword argument.

    This is a cogroup of any number of tables whose results are streamed back batch by batch.
    """
    side_columns = {
        name: [c for c in side.columns if c != "tile"] for name, side in sides.items()
    }

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from kernel(**_split_sides(batches, side_columns))

    return group_by_tile(_union_sides(list(sides.values())), tiles).applyInArrow(
        process_tile, schema
    )


def _iter_tile_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted batches at tile and part boundaries, yielding ``(tile, part, batch)`` tuples."""
    for batch in batches:
        tiles = values(batch, "tile")
        parts = values(batch, "part")
        starts = np.union1d(runs(tiles)[0], runs(parts)[0])
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield tiles[start], parts[start], batch[start:stop]


def stream_per_tile(
    prepare: Callable[[pa.Table], Kernel],
    schema: str | StructType,
    tiles: int,
    held: DataFrame,
    /,
    conclude: Callable[[Kernel], Iterator[pa.RecordBatch]] | None = None,
    **passing: DataFrame,
) -> DataFrame:
    """Like :func:`apply_per_tile`, but load only a tile's ``held`` rows fully into memory.

    ``prepare`` builds the kernel from those rows. The ``passing`` sides are streamed: the kernel is
    called once per ``part`` (numbered from 0) with that part's rows. After the last part,
    ``conclude`` flushes any rows the kernel has buffered. A tile with no ``held`` rows produces no
    output.
    """
    sides = {"_held": held.withColumn("part", F.lit(-1)), **passing}
    side_columns = {
        name: side.drop("tile", "part").columns for name, side in sides.items()
    }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_chunks in groupby(
            _iter_tile_parts(batches), lambda chunk: chunk[0]
        ):
            kernel = None
            for part, part_chunks in groupby(tile_chunks, lambda chunk: chunk[1]):
                tables = _split_sides((chunk[2] for chunk in part_chunks), side_columns)
                if part < 0:
                    kernel = prepare(tables.pop("_held"))
                    pa.default_memory_pool().release_unused()
                elif kernel is not None:
                    del tables["_held"]
                    yield from kernel(**tables)
                del tables
            if conclude and kernel is not None:
                yield from conclude(kernel)

    partitioned_df = _repartition_by_tile(_union_sides(list(sides.values())), tiles)
    return partitioned_df.sortWithinPartitions("tile", "part").mapInArrow(
        process_partition, schema
    )
