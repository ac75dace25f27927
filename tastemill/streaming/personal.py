"""Streaming jobs that update per-user lists. Each starts and returns a ``StreamingQuery``.

Each micro-batch is aggregated first and then joined to the stored rows of its users. This avoids
the skew of state keyed by user, which would send a very active user to a single task. The state
tables are bucketed, and a batch reads and writes only the buckets of the affected ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.ratings import is_liked
from tastemill.models.factors import FactorModel
from tastemill.models.online import DEFAULT_INERTIA, OnlineLearner
from tastemill.operators.ranking import (
    order_by_score_desc,
    deduplicate_by_key,
    collect_recs,
    top_k_per_group,
    explode_recs,
)
from tastemill.operators.skew import skew_join
from tastemill.operators.statistics import get_seen_pairs
from tastemill.recommenders.by_model import recommend
from tastemill.recommenders.lists import LIST_LENGTH, get_top_k_unseen
from tastemill.schemas import ITEM, USER_ITEM_KEY, USER
from tastemill.scratch import materialise
from tastemill.session import map_concurrently
from tastemill.sources.store import TableChange, Replace, Store, Upsert
from tastemill.streaming.runner import start, union_with_stored
from tastemill.vectors.similarity import NeighbourGraph
from tastemill.vectors.tiles import Vectors

LIVE_RECENT_ITEMS = "live_recent_items"
LIVE_LIKED_RECS = "live_liked_recs"
LIVE_USER_VECTORS = "live_user_vectors"
LIVE_ITEM_VECTORS = "live_item_vectors"
LIVE_MODEL_RECS = "live_model_recs"

_SEEN = "live_liked_recs_seen"
_LAST_LIKES = "live_liked_recs_likes"
_RECS_BY_ITEM_TABLE = "live_model_recs_by_item"


def _build_recs_upsert(users: DataFrame, recs: DataFrame) -> Upsert:
    """Build an upsert of ``recs`` for ``users`` that deletes users with no recommendations."""
    return Upsert(users.join(recs, USER, "left"), [USER], remove_if=F.isnull("recs"))


def keep_recent_items(
    ratings: DataFrame, store: Store, every: str | None = None, k: int = LIST_LENGTH
) -> StreamingQuery:
    """Maintain each user's ``k`` most recently rated items in ``live_recent_items``.

    An evicted item can re-enter a list only through a newer rating, so the stored lists are the
    only state required. Lists never shrink, so no rows need to be deleted.
    """

    def compute_changes(batch: DataFrame) -> dict[str, TableChange]:
        timestamped = batch.filter("ts IS NOT NULL").selectExpr(
            *USER_ITEM_KEY, "ts AS last_ts"
        )
        combined = union_with_stored(
            store, LIVE_RECENT_ITEMS, timestamped, timestamped.select(USER).distinct()
        )
        latest = combined.groupBy(*USER_ITEM_KEY).agg(F.max("last_ts").alias("last_ts"))
        recent_items = top_k_per_group(
            latest, [USER], order_by_score_desc("last_ts", ITEM), k
        )
        recent_items = recent_items.select(USER, "rank", ITEM, "last_ts")
        return {LIVE_RECENT_ITEMS: Upsert(recent_items, [USER, "rank"])}

    return start(LIVE_RECENT_ITEMS, ratings, store, compute_changes, every)


def keep_liked_recs(
    ratings: DataFrame,
    graph: NeighbourGraph,
    store: Store,
    every: str | None = None,
    k: int = LIST_LENGTH,
) -> StreamingQuery:
    """Maintain the unseen neighbours of each user's last liked item in ``live_liked_recs``.

    Two state tables hold each user's seen items and their latest like among the items in the
    static ``graph``. A user's stored recommendations are deleted when no candidates remain.
    """
    neighbour_lists = graph.ranked_lists
    list_lengths = neighbour_lists.filter("position = 1").select("family", "length")
    eligible_items = skew_join(
        graph.members.select(ITEM, "family"), list_lengths, "family"
    )

    def compute_changes(batch: DataFrame) -> dict[str, TableChange]:
        liked_at = F.max(F.when(is_liked(), F.col("ts"))).alias("ts")
        pairs = materialise(batch.groupBy(*USER_ITEM_KEY).agg(liked_at))
        users = pairs.select(USER).distinct()
        seen = get_seen_pairs(
            union_with_stored(store, _SEEN, pairs.select(*USER_ITEM_KEY), users)
        )
        likes = skew_join(pairs.filter("ts IS NOT NULL"), eligible_items, ITEM)
        likes = union_with_stored(
            store, _LAST_LIKES, likes.withColumnRenamed(ITEM, "liked_id"), users
        )
        last_likes = materialise(
            deduplicate_by_key(likes, [USER], order_by_score_desc("ts", "liked_id"))
        )

        requests = last_likes.join(seen.groupBy(USER).count(), USER).selectExpr(
            USER, "liked_id", "family", f"least(length, count + {k}) AS depth"
        )
        top_unseen = get_top_k_unseen(requests, neighbour_lists, seen, "family", k=k)
        return {
            _SEEN: Upsert(pairs.select(*USER_ITEM_KEY), USER_ITEM_KEY),
            _LAST_LIKES: Upsert(last_likes, [USER]),
            LIVE_LIKED_RECS: _build_recs_upsert(
                users, collect_recs(top_unseen, [USER, "liked_id"])
            ),
        }

    return start(LIVE_LIKED_RECS, ratings, store, compute_changes, every)


def _get_vector_tables(model: FactorModel) -> list[DataFrame]:
    return [
        model.side(side).named(side).select(side, "features") for side in USER_ITEM_KEY
    ]


def _merge_updated_vectors(
    stored: DataFrame, updated: DataFrame, id_col: str, width: int
) -> Vectors:
    """Merge the ``updated`` vectors into ``stored``, replacing rows that match on ``id_col``."""
    merged = stored.join(updated, id_col, "left_anti").union(updated)
    return Vectors(merged.toDF("id", "features"), merged.count(), width)


def _build_inverted_index_upsert(
    store: Store, users: DataFrame, recs: DataFrame
) -> Upsert:
    """Build the upsert that syncs the item-to-user index with the new ``recs`` for ``users``.

    The old and new arrays are diffed before exploding, so only added or removed items become rows.
    """
    table_exists = LIVE_MODEL_RECS in store.tables()
    stored = store.read(LIVE_MODEL_RECS, users) if table_exists else recs.limit(0)
    diff_expr = (
        f"explode(concat(array_except(new, old), array_except(old, new))) AS {ITEM}"
    )
    pairs = (
        recs.selectExpr(USER, f"recs.{ITEM} AS new")
        .join(stored.selectExpr(USER, f"recs.{ITEM} AS old"), USER, "full")
        .selectExpr(
            USER, "coalesce(new, array()) AS new", "coalesce(old, array()) AS old"
        )
        .selectExpr(USER, "new", diff_expr)
        .selectExpr(ITEM, USER, f"array_contains(new, {ITEM}) AS listed")
    )
    return Upsert(pairs, [ITEM, USER], remove_if=~F.col("listed"))


def keep_model(
    ratings: DataFrame,
    trained: FactorModel,
    store: Store,
    every: str | None = None,
    k: int = LIST_LENGTH,
    inertia: float = DEFAULT_INERTIA,
) -> StreamingQuery:
    """Update a ``trained`` model incrementally from streamed ratings between full training runs.

    Each batch updates the vectors of its users and items in ``live_user_vectors`` and
    ``live_item_vectors``; as in training, watched-only ratings are included. The top ``k`` items in
    ``live_model_recs`` are recomputed for these users and for any user whose list contains an
    updated item, so published scores stay consistent with the stored vectors. An item whose score
    has increased enters other users' lists only when those are next recomputed.
    """
    learner = OnlineLearner.for_model(trained, inertia)
    if LIVE_USER_VECTORS not in store.tables():
        users, items = _get_vector_tables(trained)
        store.commit(
            {LIVE_USER_VECTORS: Replace(users), LIVE_ITEM_VECTORS: Replace(items)}
        )

    def compute_changes(batch: DataFrame) -> dict[str, TableChange]:
        rated = batch.filter("rating IS NOT NULL")
        batch_users = store.read(
            LIVE_USER_VECTORS, matching=rated.select(USER).distinct()
        )
        batch_items = store.read(
            LIVE_ITEM_VECTORS, matching=rated.select(ITEM).distinct()
        )
        updated_model = learner.learn(batch_users, batch_items, rated)
        updated_users, updated_items = map_concurrently(
            store.spark, materialise, _get_vector_tables(updated_model)
        )

        affected = union_with_stored(
            store,
            _RECS_BY_ITEM_TABLE,
            updated_users.select(USER),
            updated_items.select(ITEM),
        )
        affected = materialise(affected.select(USER).distinct())
        width = updated_model.items.width
        users = _merge_updated_vectors(
            store.read(LIVE_USER_VECTORS, affected), updated_users, USER, width
        )
        candidates = _merge_updated_vectors(
            store.read(LIVE_ITEM_VECTORS), updated_items, ITEM, width
        )
        recs = materialise(
            collect_recs(recommend(FactorModel(users, candidates), k), [USER])
        )
        return {
            LIVE_USER_VECTORS: Upsert(updated_users, [USER]),
            LIVE_ITEM_VECTORS: Upsert(updated_items, [ITEM]),
            LIVE_MODEL_RECS: _build_recs_upsert(affected, recs),
            _RECS_BY_ITEM_TABLE: _build_inverted_index_upsert(store, affected, recs),
        }

    return start(LIVE_MODEL_RECS, ratings, store, compute_changes, every)
