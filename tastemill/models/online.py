"""Incremental updates to a factor model between full training runs."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from tastemill.models.als import aggregate_rating_pairs
from tastemill.models.blocks import RatingBlocks
from tastemill.models.factors import FactorModel
from tastemill.models.ridge import Ridge
from tastemill.schemas import ITEM, OTHER_SIDE, USER_ITEM_KEY
from tastemill.session import map_concurrently
from tastemill.vectors.tiles import Vectors

DEFAULT_INERTIA = 2.0


@dataclass(frozen=True)
class Typical:
    """One side's ``mean`` vector, used to initialise new ids, and its mean ``squared_length``."""

    mean: np.ndarray
    squared_length: float

    @classmethod
    def of(cls, vectors: Vectors) -> "Typical":
        """Compute summary statistics for one side of a trained model."""
        if not vectors.rows:
            raise ValueError("a model without vectors has to be trained, not nudged")
        metrics = Summarizer.metrics("mean", "normL2", "count")
        summary = vectors.frame.select(
            metrics.summary(array_to_vector("features"))
        ).first()[0]
        return cls(
            summary["mean"].toArray(), summary["normL2"].norm(2) ** 2 / summary["count"]
        )


@dataclass(frozen=True)
class OnlineLearner:
    """Updates the vectors of the users and items in a batch without reading historical ratings.

    Users are fitted to the batch's prediction errors first, then items to the remaining residuals.
    Each step is a ridge regression that regularises a vector towards its previous value, with a
    strength equivalent to ``inertia`` ratings in every direction.
    """

    typical: dict[str, Typical]
    inertia: float = DEFAULT_INERTIA

    @classmethod
    def for_model(
        cls, model: FactorModel, inertia: float = DEFAULT_INERTIA
    ) -> "OnlineLearner":
        """Create a learner whose updates are scaled to a trained model's vectors."""
        stats = map_concurrently(
            model.users.spark, Typical.of, [model.users, model.items]
        )
        return cls(dict(zip(USER_ITEM_KEY, stats)), inertia)

    def learn(
        self, user_vectors: DataFrame, item_vectors: DataFrame, ratings: DataFrame
    ) -> FactorModel:
        """Return updated vectors for only the users and items in ``ratings``."""
        blocks = RatingBlocks(
            aggregate_rating_pairs(ratings), len(self.typical[ITEM].mean)
        )
        vectors = {}
        for side, stored in zip(USER_ITEM_KEY, (user_vectors, item_vectors)):
            existing = stored.selectExpr(f"{side} AS id", "features")
            vectors[side] = blocks.given(
                side, existing, default=self.typical[side].mean
            )
        for side, other_side in OTHER_SIDE.items():
            damping = self.inertia * (self.typical[other_side].squared_length or 1.0)
            ridge = Ridge([(slice(0, blocks.width), 0.0)], damping=damping)
            vectors[side] = blocks.solve(
                side, vectors[other_side], ridge, vectors[side]
            )
        return FactorModel(
            *(blocks.unpacked(side, vectors[side]) for side in USER_ITEM_KEY)
        )
