"""Latent factor model and scoring of user-item pairs."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tastemill.schemas import ITEM, USER_ITEM_KEY, USER
from tastemill.scratch import materialise
from tastemill.session import map_concurrently
from tastemill.vectors.arrays import find_indices, pair_dot_products, to_matrix
from tastemill.vectors.tiles import Grid, Vectors, apply_per_tile

_BLOCKS_PER_TILE = (3, 3)


@dataclass(frozen=True)
class FactorModel:
    """User and item vectors whose dot product is a predicted rating."""

    users: Vectors
    items: Vectors

    def __post_init__(self):
        if self.users.rows and self.items.rows and self.users.width != self.items.width:
            raise ValueError(
                f"users have {self.users.width} features, items {self.items.width}"
            )

    @classmethod
    def of(cls, user_vectors: DataFrame, item_vectors: DataFrame) -> "FactorModel":
        """Build a model from stored user and item vector tables."""
        spark = user_vectors.sparkSession
        tables = [(user_vectors, USER), (item_vectors, ITEM)]
        return cls(*map_concurrently(spark, lambda table: Vectors.of(*table), tables))

    def side(self, side: str) -> Vectors:
        """Return the user vectors for ``user_id`` or the item vectors for ``item_id``."""
        return self.users if side == USER else self.items

    def active_in(self, ratings: DataFrame) -> "FactorModel":
        """Filter the model to the users and items that appear in ``ratings``."""
        return FactorModel(
            self.users.among(ratings, USER), self.items.among(ratings, ITEM)
        )


def _predict_tile(
    parts: Mapping[str, slice], pairs: pa.Table, users: pa.Table, items: pa.Table
) -> Iterator[pa.RecordBatch]:
    user_rows = find_indices(pairs[USER], users["id"])
    item_rows = find_indices(pairs[ITEM], items["id"])
    matched = (user_rows >= 0) & (item_rows >= 0)
    user_rows = user_rows[matched]
    item_rows = item_rows[matched]
    scores = np.zeros((len(parts), len(pairs)))
    if matched.any():
        left = to_matrix(users["features"])
        right = to_matrix(items["features"])
        for row, span in zip(scores, parts.values()):
            row[matched] = pair_dot_products(
                left[:, span], user_rows, right[:, span], item_rows
            )
    for name, row in zip(parts, scores):
        pairs = pairs.append_column(name, pa.array(row, mask=~matched))
    yield from pairs.to_batches()


def predict(
    model: FactorModel, pairs: DataFrame, parts: Mapping[str, slice] | None = None
) -> DataFrame:
    """Add ``score`` to each ``user_id``, ``item_id`` pair; null if either vector is missing.

    The narrow pair rows are shuffled to the vectors' tiles to avoid shuffling two vectors per
    pair. Aggregate the input to one or two rows per pair first, so that a hot user or item adds
    no more rows to a tile than its block has vectors. If ``parts`` is given, ``score`` is replaced
    by one column per entry, holding the dot product over that feature slice.
    """
    parts = parts or {"score": slice(None)}
    input_fields = [StructField(field.name, field.dataType) for field in pairs.schema]
    schema = StructType(
        input_fields + [StructField(name, DoubleType()) for name in parts]
    )

    pairs = materialise(pairs)
    grid = Grid.over(model.users, model.items, pairs.count(), _BLOCKS_PER_TILE)
    pairs = pairs.withColumn("tile", grid.tile_of(*USER_ITEM_KEY))
    # Prune unused vectors: in a large grid, most tiles need few of their blocks' vectors.
    users = model.users.needed_by(pairs, USER)
    items = model.items.needed_by(pairs, ITEM)
    kernel = partial(_predict_tile, parts)
    return apply_per_tile(
        kernel, schema, grid.tiles, pairs=pairs, users=users, items=items
    )
