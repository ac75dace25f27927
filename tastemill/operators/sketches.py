"""Approximate statistics using mergeable sketches whose size is independent of the row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.dates import year_month

ALL_TIME = "all"
PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^13 registers give a standard error of about 1.1%; low cardinalities are counted exactly.
_HLL_REGISTER_BITS = 13
_QUANTILE_ACCURACY = 10_000
_SKETCHES_PER_MERGE = 256


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimate ``n_users`` per item and ``period`` (``yyyyMM`` or ``all``) with HyperLogLog."""
    periods = F.array(year_month(F.col("ts")).cast("string"), F.lit(ALL_TIME))
    n_users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _HLL_REGISTER_BITS))
    return (
        ratings.withColumn("period", F.explode(periods))
        .filter(F.col("period").isNotNull())
        .groupBy("item_id", "period")
        .agg(n_users.alias("n_users"))
    )


def find_frequent_items(ratings: DataFrame, support: float = 0.001) -> DataFrame:
    """Return all items whose share of rows exceeds ``support``, and none below half of it.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all rows. It
    is sized for an error of ``support / 4``, and results are filtered at ``0.75 * support``.
    """
    num_counters = math.ceil(4 * 3.5 / support)
    merge_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    return (
        ratings.select("item_id", merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item_id, {num_counters})").alias("sketch"),
            F.count("*").alias("n_rows"),
        )
        # Without a grouping key, Spark would also combine sketches from empty partitions and fail.
        .groupBy(F.lit(ALL_TIME))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select(
            "n_rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {num_counters})"))
        )
        .filter(F.col("count") >= 0.75 * support * F.col("n_rows"))
        .select(F.col("item").alias("item_id"), "count")
    )


def estimate_activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the number of rows per user and per item."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("count", fractions, _QUANTILE_ACCURACY)
    return (
        ratings.select(F.col("user_id").alias("user"), F.col("item_id").alias("item"))
        .unpivot([], ["user", "item"], "side", "id")
        .groupBy("side", "id")
        .count()
        .groupBy("side")
        .agg(F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"))
        .select("side", F.explode("quantiles").alias("percent", "n_ratings"))
    )
