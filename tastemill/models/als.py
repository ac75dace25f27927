"""Matrix factorisation using alternating least squares (ALS).

Follows Zhou et al. (2008) for explicit ratings and Hu, Koren and Volinsky (2008) for implicit
feedback. The ``pyspark.ml`` estimator isn't used because it lacks features these jobs need:
64-bit ids, warm starts from stored vectors, fitting only one side, and skew handling for an item
that accounts for a third of all ratings.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.models.blocks import RatingBlocks
from tastemill.models.factors import FactorModel
from tastemill.models.ridge import Ridge
from tastemill.operators.skew import skew_join
from tastemill.operators.statistics import get_seen_pairs
from tastemill.schemas import ITEM, OTHER_SIDE, USER_ITEM_KEY, USER
from tastemill.scratch import iterate
from tastemill.vectors.arrays import hashed_normals, unpack, values
from tastemill.vectors.tiles import Vectors


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Each vector's L2 penalty is ``reg * n_ratings * squared norm``."""

    factors: int = 200
    iterations: int = 5
    reg: float = 0.01
    seed: int = 42

    def __post_init__(self):
        if self.factors < 1 or self.iterations < 1 or self.reg <= 0:
            raise ValueError(f"factors, iterations and reg must be positive: {self}")


def aggregate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings per user-item pair into a count (``weight``) and a mean (``target``).

    Least squares on the weighted pairs has the same solution as on the individual ratings.
    """
    return (
        ratings.filter("rating IS NOT NULL")
        .groupBy(*USER_ITEM_KEY)
        .agg(F.count("*").alias("weight"), F.avg("rating").alias("target"))
    )


def feature_slices(configs: Sequence[AlsSettings]) -> list[slice]:
    """Return each model's slice of the concatenated vectors from :func:`train_multiple`."""
    offsets = accumulate((config.factors for config in configs), initial=0)
    return [slice(start, stop) for start, stop in pairwise(offsets)]


def _ridge(configs: Sequence[AlsSettings]) -> Ridge:
    return Ridge(
        [(span, config.reg) for span, config in zip(feature_slices(configs), configs)]
    )


def _init_item_factors(
    blocks: RatingBlocks, configs: Sequence[AlsSettings]
) -> DataFrame:
    """Initialise item vectors with roughly unit norm, determined only by item id and seed."""

    def random_factors(ids: np.ndarray) -> np.ndarray:
        parts = (
            hashed_normals(ids, c.factors, c.seed) / math.sqrt(c.factors)
            for c in configs
        )
        return np.hstack(list(parts))

    return blocks.drawn(ITEM, random_factors)


def _run_als_iterations(
    blocks: RatingBlocks, items: DataFrame, ridge: Ridge, iterations: int
) -> FactorModel:
    """Alternately fit users and items. Each iteration's vectors are deleted after the next one."""

    def run_iteration(factors: dict[str, DataFrame]) -> dict[str, DataFrame]:
        users = blocks.solve(USER, factors[ITEM], ridge)
        return {USER: users, ITEM: blocks.solve(ITEM, users, ridge)}

    factors = iterate(items.sparkSession, run_iteration, {ITEM: items}, iterations)
    return FactorModel(
        *(blocks.unpacked(side, factors[side]) for side in USER_ITEM_KEY)
    )


def train(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train a model on all non-null ratings. User and item vectors include ``n_ratings``."""
    return train_multiple(ratings, [settings])


def train_multiple(ratings: DataFrame, configs: Sequence[AlsSettings]) -> FactorModel:
    """Train several independent models using shared shuffles and concatenate their factors."""
    if len({config.iterations for config in configs}) != 1:
        raise ValueError(
            "models that are trained together need the same number of iterations"
        )
    ridge = _ridge(configs)
    blocks = RatingBlocks(aggregate_rating_pairs(ratings), ridge.width, np.float32)
    return _run_als_iterations(
        blocks, _init_item_factors(blocks, configs), ridge, configs[0].iterations
    )


def retrain(
    ratings: DataFrame,
    items: Vectors,
    iterations: int = AlsSettings.iterations,
    reg: float = AlsSettings.reg,
) -> FactorModel:
    """Warm-start from stored item vectors, ignoring ratings of items without a vector."""
    settings = AlsSettings(max(items.width, 1), iterations, reg)
    blocks = RatingBlocks(
        skew_join(aggregate_rating_pairs(ratings), items.ids(ITEM), ITEM), items.width
    )
    return _run_als_iterations(
        blocks, blocks.given(ITEM, items.frame), _ridge([settings]), iterations
    )


def fit_side(
    side: str, fixed: Vectors, ratings: DataFrame, reg: float = AlsSettings.reg
) -> Vectors:
    """Fit vectors for one side's ids in ``ratings``, given the other side's ``fixed`` vectors.

    Ratings without a matching fixed vector are ignored. Ids with no ratings left get no vector.
    """
    other_side = OTHER_SIDE[side]
    pairs = skew_join(
        aggregate_rating_pairs(ratings), fixed.ids(other_side), other_side
    )
    blocks = RatingBlocks(pairs, fixed.width)
    ridge = Ridge([(slice(0, fixed.width), reg)])
    return blocks.unpacked(
        side, blocks.solve(side, blocks.given(other_side, fixed.frame), ridge)
    )


def fold_in_new_ids(
    model: FactorModel, side: str, ratings: DataFrame, reg: float = AlsSettings.reg
) -> Vectors:
    """Run :func:`fit_side` for ids that are not yet in the model."""
    new_id_ratings = skew_join(
        ratings, model.side(side).ids(side), side, how="left_anti"
    )
    return fit_side(side, model.side(OTHER_SIDE[side]), new_id_ratings, reg)


def _gram_matrix(factors: DataFrame, width: int, dtype: type) -> np.ndarray:
    """Sum the outer products of one side's vectors into a ``width`` by ``width`` Gram matrix."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            matrix = unpack(batch["packed"], dtype).astype(np.float64)
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partials = factors.select("packed").mapInArrow(
        partial_sums, "cell long, value double"
    )
    cells = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    flat = np.bincount(values(cells, "cell"), values(cells, "value"), width * width)
    return flat.reshape(width, width)


def train_implicit(
    views: DataFrame, settings: AlsSettings, confidence: float
) -> FactorModel:
    """Train an implicit-feedback model on viewing history.

    Observed pairs have preference 1 and weight ``1 + confidence``; all others have preference 0
    and weight 1. Unobserved pairs are never materialised: the fixed side's Gram matrix covers them.
    """
    target = (1 + confidence) / confidence
    pairs = get_seen_pairs(views).selectExpr(
        *USER_ITEM_KEY, "1L AS weight", f"{target}D AS target"
    )
    blocks = RatingBlocks(pairs, settings.factors, np.float32)
    ridge = replace(_ridge([settings]), confidence=confidence)

    factors = {ITEM: _init_item_factors(blocks, [settings])}
    for step, side in enumerate(USER_ITEM_KEY * settings.iterations):
        fixed = factors[OTHER_SIDE[side]]
        if step == 0:
            # Random unit vectors are isotropic, so their Gram matrix is roughly a scaled identity.
            gram = np.eye(blocks.width) * blocks.count(ITEM) / blocks.width
        else:
            gram = _gram_matrix(fixed, blocks.width, blocks.dtype)
        factors[side] = blocks.solve(side, fixed, replace(ridge, background=gram))
    return FactorModel(
        *(blocks.unpacked(side, factors[side]) for side in USER_ITEM_KEY)
    )
