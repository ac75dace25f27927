"""Factor model recommendations with columns ``user_id``, ``rank``, ``item_id`` and ``score``.

The score is the dot product of the user and item vectors. Ties are broken by ascending id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.models import als
from tastemill.models.factors import FactorModel
from tastemill.operators.skew import skew_join
from tastemill.operators.statistics import rank_by_popularity
from tastemill.recommenders.lists import LIST_LENGTH, get_top_k_unseen
from tastemill.schemas import ITEM, USER_ITEM_KEY, USER
from tastemill.scratch import materialise
from tastemill.session import map_concurrently
from tastemill.vectors.cells import indexed_top_matches
from tastemill.vectors.search import ScoringConfig, find_top_matches

POSITIVE_SCORING = ScoringConfig(positive_only=True)
WATCH_HISTORY_ALS_SETTINGS = als.AlsSettings(factors=16, iterations=4, reg=0.3)
WATCH_CONFIDENCE = 4.0

# Round scores so floating-point error in fitted vectors can't break ties or make a zero positive.
POSITIVE_ROUNDED_SCORING = ScoringConfig(positive_only=True, rounded=True)


def matches_to_recs(matches: DataFrame) -> DataFrame:
    """Rename vector search result columns to the recommendation schema, with users as queries."""
    return matches.toDF(USER, "rank", ITEM, "score")


def recommend(
    model: FactorModel,
    k: int = LIST_LENGTH,
    seen: DataFrame | None = None,
    scoring: ScoringConfig = POSITIVE_SCORING,
) -> DataFrame:
    """Return each user's top ``k`` items not in ``seen``, with positive scores only by default."""
    excluded_pairs = None if seen is None else seen.select(USER, ITEM)
    return matches_to_recs(
        find_top_matches(model.users, model.items, k, scoring, excluded_pairs)
    )


def recommend_approximately(model: FactorModel, k: int = LIST_LENGTH) -> DataFrame:
    """Approximate :func:`recommend` by scoring only candidates that rank well for similar users."""
    return matches_to_recs(indexed_top_matches(model.users, model.items, k))


def recommend_unseen(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's top ``k`` unseen items, limited to the users and items in ``ratings``."""
    return recommend(model.active_in(ratings), k, seen=ratings)


def recommend_users_for_items(
    model: FactorModel,
    seen: DataFrame,
    k: int = LIST_LENGTH,
    scoring: ScoringConfig = POSITIVE_SCORING,
) -> DataFrame:
    """Return each item's top ``k`` users who haven't seen it (positive scores only by default)."""
    matches = find_top_matches(
        model.items, model.users, k, scoring, seen.select(ITEM, USER)
    )
    return matches.toDF(ITEM, "rank", USER, "score")


def recommend_to_new_users(
    model: FactorModel,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    reg: float = als.AlsSettings.reg,
) -> DataFrame:
    """Recommend items to cold-start users by folding in vectors fitted to their ratings."""
    user_vectors = als.fold_in_new_ids(model, USER, ratings, reg)
    return recommend(
        FactorModel(user_vectors, model.items), k, scoring=POSITIVE_ROUNDED_SCORING
    )


def recommend_users_for_new_items(
    model: FactorModel,
    ratings: DataFrame,
    k: int = LIST_LENGTH,
    reg: float = als.AlsSettings.reg,
) -> DataFrame:
    """Recommend users for cold-start items by folding in vectors fitted to their first ratings."""
    item_vectors = als.fold_in_new_ids(model, ITEM, ratings, reg)
    return recommend_users_for_items(
        FactorModel(model.users, item_vectors), ratings, k, POSITIVE_ROUNDED_SCORING
    )


def recommend_from_watch_history(
    watch_history: DataFrame,
    k: int = LIST_LENGTH,
    settings: als.AlsSettings = WATCH_HISTORY_ALS_SETTINGS,
    confidence: float = WATCH_CONFIDENCE,
) -> DataFrame:
    """Recommend unwatched items with implicit-feedback ALS, ignoring the rating values."""
    model = als.train_implicit(watch_history, settings, confidence)
    return recommend(model, k, seen=watch_history, scoring=ScoringConfig())


def recommend_with_fallback(
    model: FactorModel, ratings: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend ``k`` unseen items per user, padding the model's results with the most rated items.

    The fallback runs only for users with fewer than ``k`` model recommendations. The ``source``
    column records where each recommendation came from.
    """
    model_recs, popular_items = map_concurrently(
        ratings.sparkSession,
        lambda task: task(),
        [
            lambda: materialise(recommend_unseen(model, ratings, k)),
            lambda: rank_by_popularity(ratings),
        ],
    )
    users_with_k_recs = model_recs.filter(f"rank = {k}").select(USER)
    excluded_pairs = ratings.selectExpr(*USER_ITEM_KEY, "0 AS rank").union(
        model_recs.select(*USER_ITEM_KEY, "rank")
    )
    excluded_pairs = materialise(
        skew_join(excluded_pairs, users_with_k_recs, USER, how="left_anti").distinct()
    )
    fallback_requests = excluded_pairs.groupBy(USER).agg(
        F.max("rank").alias("n_model"), (F.count("*") + k).alias("depth")
    )
    fallback_recs = get_top_k_unseen(
        fallback_requests, popular_items, excluded_pairs, k=k
    ).selectExpr(
        USER,
        "rank + n_model AS rank",
        ITEM,
        "double(NULL) AS score",
        "'popular' AS source",
    )
    return model_recs.withColumn("source", F.lit("model")).union(
        fallback_recs.filter(f"rank <= {k}")
    )
