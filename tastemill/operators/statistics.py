"""Counts and means over the ratings.

Every function partially aggregates before the shuffle, so a hot item or user contributes one row
per input partition. Window functions run only on aggregated rows, such as an item's monthly totals.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.functions.dates import (
    epoch_seconds,
    previous_month,
    subtract_months,
    year_month,
)
from tastemill.functions.ratings import (
    MAX_SCORE,
    MIN_SCORE,
    is_score,
    is_unscored,
    score_or_null,
)
from tastemill.operators.ranking import (
    order_by_score_desc,
    add_global_position,
    top_k_per_group,
)
from tastemill.scratch import materialise

CHART_LENGTH = 10

_TOTAL_COLUMNS = ("count", "n_rated", "rating_sum")


def with_month(ratings: DataFrame) -> DataFrame:
    """Add ``yearmonth``, the UTC month of ``ts``, or null if the timestamp is unknown."""
    return ratings.withColumn("yearmonth", year_month(F.col("ts")))


def get_seen_pairs(ratings: DataFrame) -> DataFrame:
    """Return distinct (``user_id``, ``item_id``) pairs, regardless of rating value.

    Each downstream join would infer its own null filter; filtering here lets them reuse a shuffle.
    """
    pairs = ratings.select("user_id", "item_id")
    return pairs.filter("user_id IS NOT NULL AND item_id IS NOT NULL").distinct()


def compute_totals(ratings: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's row ``count``, plus ``n_rated`` and ``rating_sum`` of non-null ratings.

    Unlike means, totals can be summed across groups or batches with :func:`merge_totals`.
    """
    return ratings.groupBy(*group_cols).agg(
        F.count("*").alias("count"),
        F.count("rating").alias("n_rated"),
        F.sum("rating").alias("rating_sum"),
    )


def merge_totals(
    totals: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Sum :func:`compute_totals` rows per group and compute any ``extra_aggs``."""
    return totals.groupBy(*group_cols).agg(
        *(F.sum(column).alias(column) for column in _TOTAL_COLUMNS), *extra_aggs
    )


def mean_from_totals() -> Column:
    """Return the mean rating of a :func:`compute_totals` row, or null if it has no ratings."""
    return F.try_divide("rating_sum", "n_rated")


def compute_popularity(ratings: DataFrame) -> DataFrame:
    """Compute the row ``count`` per item."""
    return ratings.groupBy("item_id").count()


def rank_by_popularity(ratings: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` to :func:`compute_popularity`, breaking ties by lowest id."""
    return add_global_position(
        compute_popularity(ratings), order_by_score_desc("count", "item_id")
    )


def compute_monthly_popularity(ratings: DataFrame) -> DataFrame:
    """Compute the row ``count`` per item and ``yearmonth``."""
    counts = with_month(ratings).groupBy("item_id", "yearmonth").count()
    return counts.select("item_id", "count", "yearmonth")


def compute_mean_rating(ratings: DataFrame) -> DataFrame:
    """Compute each item's mean rating (``avg``), counting the watched-only sentinel as -1."""
    return ratings.groupBy("item_id").agg(F.avg("rating").alias("avg"))


def compute_mean_score(ratings: DataFrame) -> DataFrame:
    """Compute ``n_scores`` and ``avg`` over each item's valid scores, omitting items with none."""
    by_item = ratings.filter(is_score()).groupBy("item_id")
    return by_item.agg(F.count("*").alias("n_scores"), F.avg("rating").alias("avg"))


def compute_damped_mean_score(ratings: DataFrame, prior_weight: float) -> DataFrame:
    """Compute each item's Bayesian average, adding ``prior_weight`` scores at the global mean."""
    item_totals = compute_totals(ratings.filter(is_score()), ["item_id"])
    global_mean = merge_totals(item_totals, []).select(mean_from_totals()).scalar()
    score = (F.col("rating_sum") + prior_weight * global_mean) / (
        F.col("n_rated") + prior_weight
    )
    return item_totals.select(
        "item_id", F.col("n_rated").alias("n_scores"), score.alias("score")
    )


def _with_cumulative_counts(value_counts: DataFrame) -> DataFrame:
    """Add each item's cumulative score count (``up_to_here``) and half its total count (``half``).

    An item can have any number of distinct values, so they are range-partitioned and each
    partition's running sum is offset by the total of the preceding partitions.
    """
    item_window = Window.partitionBy("item_id")
    n_scores = F.sum("n_scores")
    half_total = n_scores.over(item_window) / 2
    partitioned = value_counts.repartitionByRange("item_id", "rating")
    partitioned = materialise(partitioned.withColumn("part", F.spark_partition_id()))
    partition_stats = partitioned.groupBy("item_id", "part").agg(
        n_scores.alias("n_scores")
    )
    offset = n_scores.over(item_window.orderBy("part")) - F.col("n_scores")
    partition_stats = partition_stats.select(
        "item_id", "part", offset.alias("before"), half_total.alias("half")
    )
    running_sum = n_scores.over(Window.partitionBy("item_id", "part").orderBy("rating"))
    return partitioned.join(partition_stats, ["item_id", "part"]).withColumn(
        "up_to_here", F.col("before") + running_sum
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Compute each item's unscored view count, score count, score histogram and exact median.

    The median is derived from counts per distinct value to avoid collecting an item's ratings.
    """
    value_counts = ratings.groupBy("item_id", "rating").agg(
        F.count_if(is_unscored()).alias("n_unscored"),
        F.count_if(is_score()).alias("n_scores"),
    )
    median_filter = "n_scores > 0 AND half BETWEEN up_to_here - n_scores AND up_to_here"
    bins = ", ".join(
        f"sum(if(rating >= {bin_start} AND rating < {bin_start + 1}, n_scores, 0))"
        for bin_start in range(MIN_SCORE, MAX_SCORE + 1)
    )
    return (
        _with_cumulative_counts(materialise(value_counts))
        .groupBy("item_id")
        .agg(
            F.expr("sum(n_unscored) AS n_unscored"),
            F.expr("sum(n_scores) AS n_scores"),
            F.expr(f"array({bins}) AS histogram"),
            F.expr(f"avg(rating) FILTER (WHERE {median_filter}) AS median"),
        )
    )


def recent_popularity(
    ratings: DataFrame, reporting_date: date, months: int = 3
) -> DataFrame:
    """Rank items by row count in the ``months`` before ``reporting_date``."""
    start, end = map(
        epoch_seconds, (subtract_months(reporting_date, months), reporting_date)
    )
    counts = (
        ratings.filter((F.col("ts") >= start) & (F.col("ts") < end))
        .groupBy("item_id")
        .agg(F.count("*").alias("count"), F.count_distinct("user_id").alias("n_users"))
    )
    return add_global_position(
        counts, order_by_score_desc("count", "item_id")
    ).withColumnRenamed("position", "rank")


def build_monthly_charts(ratings: DataFrame, k: int = CHART_LENGTH) -> DataFrame:
    """Return the ``k`` most rated items per month, with their ``share`` of the month's rows."""
    counts = compute_monthly_popularity(ratings).filter(F.col("yearmonth").isNotNull())
    monthly_totals = counts.groupBy("yearmonth").agg(F.sum("count").alias("month_size"))
    share = F.col("count") / F.col("month_size")
    return (
        top_k_per_group(
            counts, ["yearmonth"], order_by_score_desc("count", "item_id"), k
        )
        .join(monthly_totals, "yearmonth")
        .select("yearmonth", "rank", "item_id", "count", share.alias("share"))
    )


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each item's monthly count, month-over-month change, and cumulative count and mean."""
    monthly_totals = compute_totals(
        with_month(ratings.filter(F.col("ts").isNotNull())), ["item_id", "yearmonth"]
    )
    item_window = Window.partitionBy("item_id").orderBy("yearmonth")
    is_consecutive = F.lag("yearmonth").over(item_window) == previous_month(
        F.col("yearmonth")
    )
    previous_count = F.when(is_consecutive, F.lag("count").over(item_window)).otherwise(
        0
    )
    running_totals = {
        column: F.sum(column).over(item_window) for column in _TOTAL_COLUMNS
    }
    return monthly_totals.select(
        "item_id",
        "yearmonth",
        "count",
        (F.col("count") - previous_count).alias("change"),
        running_totals["count"].alias("count_to_date"),
        F.try_divide(running_totals["rating_sum"], running_totals["n_rated"]).alias(
            "avg_to_date"
        ),
    )


def compute_user_activity(ratings: DataFrame) -> DataFrame:
    """Summarise each user's rating history and count the rated items they have not yet seen."""
    total_items = ratings.agg(F.count_distinct("item_id")).scalar()
    user_stats = ratings.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_if(is_unscored()).alias("n_unscored"),
        F.avg(score_or_null()).alias("avg"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return user_stats.withColumn("n_unseen", total_items - F.col("n_items")).select(
        "user_id",
        "n_ratings",
        "n_items",
        "n_unseen",
        "n_unscored",
        "avg",
        "first_ts",
        "last_ts",
    )
