"""Baseline model that separates item bias from user bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.ratings import is_score
from tastemill.models.als import aggregate_rating_pairs
from tastemill.operators.skew import skew_join
from tastemill.schemas import ITEM, OTHER_SIDE, USER
from tastemill.scratch import materialise

_CHECKPOINT_EVERY = 3


@dataclass(frozen=True)
class Biases:
    """The global ``mean`` score, with ``n_scores`` and ``bias`` for each user and item."""

    mean: float
    users: DataFrame
    items: DataFrame

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add ``baseline`` (mean plus both biases), dropping pairs with an unknown user or item."""
        pairs = skew_join(pairs, self.users.selectExpr(USER, "bias AS user_bias"), USER)
        pairs = skew_join(pairs, self.items.selectExpr(ITEM, "bias AS item_bias"), ITEM)
        baseline = F.expr("user_bias + item_bias") + self.mean
        return pairs.withColumn("baseline", baseline).drop("user_bias", "item_bias")


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> Biases:
    """Fit ``score = mean + user bias + item bias`` to explicit scores, alternating items and users.

    Each bias is the mean residual after subtracting the other two terms, shrunk towards zero by a
    pseudo-count of ``damping``. All biases are initialised to 0.
    """
    pairs = materialise(aggregate_rating_pairs(ratings.filter(is_score())))
    mean = (
        pairs.selectExpr("try_divide(sum(weight * target), sum(weight))").first()[0]
        or 0.0
    )
    agg_exprs = [
        F.expr("sum(weight) AS n_scores"),
        F.expr(
            f"sum(weight * (target - {mean}D - bias)) / (sum(weight) + {damping}D) AS bias"
        ),
    ]

    def fit(side: str, fixed_biases: DataFrame | None) -> DataFrame:
        if fixed_biases is None:
            pairs_with_bias = pairs.withColumn("bias", F.lit(0.0))
        else:
            pairs_with_bias = skew_join(
                pairs, fixed_biases.drop("n_scores"), OTHER_SIDE[side]
            )
        return pairs_with_bias.groupBy(side).agg(*agg_exprs)

    user_biases = None
    for iteration in range(1, iterations):
        user_biases = fit(USER, fit(ITEM, user_biases))
        if iteration % _CHECKPOINT_EVERY == 0:
            user_biases = materialise(user_biases)
    item_biases = materialise(fit(ITEM, user_biases))
    return Biases(mean, materialise(fit(USER, item_biases)), item_biases)
