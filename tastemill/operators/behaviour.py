"""User behaviour metrics over time. Rows with a null timestamp are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.ranking import (
    order_by_score_desc,
    add_global_position,
    top_k_per_group,
)
from tastemill.operators.statistics import CHART_LENGTH, with_month
from tastemill.schemas import ITEM, USER_ITEM_KEY, USER

BURST_SECONDS = 60
BURST_ITEMS = 10


def _filter_timestamped(ratings: DataFrame) -> DataFrame:
    return ratings.filter("ts IS NOT NULL")


def find_rating_bursts(
    ratings: DataFrame,
    window_seconds: int = BURST_SECONDS,
    min_items: int = BURST_ITEMS,
) -> DataFrame:
    """Find tumbling windows of ``window_seconds`` where a user rated at least ``min_items`` items.

    Bursts are too fast for real viewing, so they indicate a bulk import or a script. A burst with
    a low ``spread`` (standard deviation of its ratings) may be an attempt to manipulate the charts.
    """
    window_start = F.expr(f"bigint(ts) - pmod(ts, {window_seconds}) AS start_ts")
    user_windows = _filter_timestamped(ratings).groupBy(USER, window_start)
    return user_windows.agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct(ITEM).alias("n_items"),
        F.avg("rating").alias("avg"),
        F.stddev_pop("rating").alias("spread"),
    ).filter(f"n_items >= {min_items}")


def monthly_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention by ``cohort``, the month of each user's first rating.

    Both windows have one row per month, and 32-bit timestamps span fewer than 1,700 months.
    """
    user_months = (
        with_month(_filter_timestamped(ratings)).select(USER, "yearmonth").distinct()
    )
    months_later = "int((yearmonth DIV 100 - cohort DIV 100) * 12 + yearmonth % 100 - cohort % 100)"
    counts = (
        user_months.withColumn(
            "cohort", F.min("yearmonth").over(Window.partitionBy(USER))
        )
        .groupBy("cohort", F.expr(months_later).alias("months_later"))
        .agg(F.count("*").alias("n_users"))
    )
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("n_users") / cohort_size)


def top_next_items(ratings: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return the ``k`` items most often viewed immediately after each item.

    Each user's items are ordered by first rating time, then by id. ``share`` is the fraction of
    all transitions from the item. To avoid skew, all histories are numbered in one
    range-partitioned sort and self-joined on position, so a very active user spans many tasks.
    """
    first_views = (
        _filter_timestamped(ratings)
        .groupBy(*USER_ITEM_KEY)
        .agg(F.min("ts").alias("ts"))
    )
    views = add_global_position(first_views, [F.asc(USER), F.asc("ts"), F.asc(ITEM)])
    next_views = views.selectExpr(
        USER, "position - 1 AS position", "item_id AS next_id"
    )
    transitions = (
        views.join(next_views, [USER, "position"]).groupBy(ITEM, "next_id").count()
    )
    transition_totals = transitions.groupBy(ITEM).agg(F.sum("count").alias("n_went_on"))
    return (
        top_k_per_group(transitions, [ITEM], order_by_score_desc("count", "next_id"), k)
        .join(transition_totals, ITEM)
        .selectExpr(
            ITEM, "rank", "next_id", "count AS n_users", "count / n_went_on AS share"
        )
    )
