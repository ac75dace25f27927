"""Rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.operators.skew import skew_join
from tastemill.scratch import materialise

TIE_DECIMALS = 9

# monotonically_increasing_id() stores the row index within a partition in these low bits, and
# the partition id in the upper bits.
_ROW_BITS = 33


def order_by_score_desc(
    score_col: str, tiebreaker_col: str, rounded: bool = False
) -> list[Column]:
    """Return sort expressions for ``score_col`` descending, then ``tiebreaker_col`` ascending.

    With ``rounded``, scores are compared to ``TIE_DECIMALS`` places so floating-point noise doesn't
    break ties. They are scaled to whole numbers because ``round`` allocates a decimal per row.
    """
    sort_key = F.rint(F.col(score_col) * 10**TIE_DECIMALS) if rounded else score_col
    return [F.desc(sort_key), F.asc(tiebreaker_col)]


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each input partition shuffles at most ``k``
    rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key by ``order_by``; limit pushdown as in :func:`top_k_per_group`."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_global_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based global ``position`` using the total ordering defined by ``order_by``.

    The sort is range-partitioned and materialised once; only the partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialise(
        sorted_df.withColumn("_row_id", F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(_row_id >> {_ROW_BITS})")
    local_position = F.expr(f"(_row_id & {(1 << _ROW_BITS) - 1}) + 1")

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.get(F.lit(np.fromiter(offsets, np.int64)), partition_id)
    return sorted_df.withColumn("position", partition_offset + local_position).drop(
        "_row_id"
    )


def add_group_position(
    df: DataFrame, group_col: str, order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the group size as ``length``.

    Unlike a window function, this lets a large group span multiple partitions.
    """
    numbered = add_global_position(df, [F.col(group_col), *order_by])
    group_stats = numbered.groupBy(group_col).agg(
        F.min("position").alias("_first"), F.count("*").alias("length")
    )
    position = F.expr("position - _first + 1")
    return (
        skew_join(numbered, group_stats, group_col)
        .withColumn("position", position)
        .drop("_first")
    )


def collect_recs(
    ranked: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str | Column] = ("item_id", "score"),
) -> DataFrame:
    """Collect each group's ``fields`` into a ``recs`` array of structs, ordered by ``rank``."""
    entries = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*fields).alias("entry")))
    )
    return ranked.groupBy(*group_cols).agg(entries["entry"].alias("recs"))


def explode_recs(df: DataFrame) -> DataFrame:
    """Explode ``recs`` into one row per entry with its ``rank``; reverses :func:`collect_recs`."""
    group_cols = [column for column in df.columns if column != "recs"]
    exploded = df.select(*group_cols, F.posexplode("recs").alias("index", "entry"))
    return exploded.selectExpr(*group_cols, "index + 1 AS rank", "entry.*")
