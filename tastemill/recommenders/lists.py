"""Per-user recommendations from shared ranked lists, excluding items the user has already seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.operators.ranking import top_k_per_group
from tastemill.operators.skew import skew_join
from tastemill.operators.statistics import get_seen_pairs
from tastemill.schemas import USER_ITEM_KEY
from tastemill.session import get_shuffle_partitions

LIST_LENGTH = 20

_POSITIONS_PER_PAGE = 4096


def get_unseen_entries(
    requests: DataFrame, ranked_lists: DataFrame, seen: DataFrame, *key_cols: str
) -> DataFrame:
    """Return the entries of shared ranked lists that each requesting user hasn't seen.

    ``ranked_lists`` has ``key_cols`` (identifying the list), ``position`` and ``item_id``.
    ``requests`` has ``user_id``, ``key_cols`` and ``depth``, the number of positions to scan. A user
    who has seen ``n`` of a list's items has ``k`` unseen ones within depth ``k + n``, so the cost
    scales with the number of ratings rather than users times items. Deep requests are split into
    pages and distributed across tasks.
    """
    pages_expr = f"explode(sequence(1L, depth, {_POSITIONS_PER_PAGE}L)) AS page"
    positions_expr = (
        f"explode(sequence(page, least(depth, page + {_POSITIONS_PER_PAGE - 1})))"
    )
    # Pages are small until exploded, so set the partition count to stop AQE from coalescing them.
    requested_positions = (
        requests.selectExpr("*", pages_expr)
        .repartition(
            get_shuffle_partitions(requests.sparkSession), "user_id", *key_cols, "page"
        )
        .selectExpr("* EXCEPT (page, depth)", f"{positions_expr} AS position")
    )
    entries = skew_join(requested_positions, ranked_lists, *key_cols, "position")
    return entries.join(get_seen_pairs(seen), list(USER_ITEM_KEY), "left_anti")


def get_top_k_unseen(
    requests: DataFrame,
    ranked_lists: DataFrame,
    seen: DataFrame,
    *key_cols: str,
    k: int,
) -> DataFrame:
    """Return each user's top ``k`` rows from :func:`get_unseen_entries`, with a ``rank`` column.

    Expects one request per user.
    """
    return top_k_per_group(
        get_unseen_entries(requests, ranked_lists, seen, *key_cols),
        ["user_id"],
        [F.asc("position")],
        k,
    )
