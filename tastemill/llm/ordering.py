"""Compute running totals over a globally ordered table without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemill.session import get_shuffle_partitions


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.lit(np.array(values, np.int64))


def running_total(
    df: DataFrame, order_by: Sequence[Column], weight: Column
) -> DataFrame:
    """Range-partition and sort ``df``, and add ``before``, the total ``weight`` of preceding rows.

    ``order_by`` must list non-null integer columns. A first pass over only these and the weight
    collects the lower bound and total weight of each range. The full rows are then shuffled once,
    by range. ``df`` is read twice, so it should be backed by a table.
    """
    sort_key = F.array(*(column.cast("long") for column in order_by))
    key_weights = df.select(sort_key.alias("key"), weight.alias("weight"))
    partitioned = key_weights.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "key"
    )
    partition_stats = (
        partitioned.groupBy(F.spark_partition_id())
        .agg(F.min("key"), F.sum("weight"))
        .collect()
    )
    ranges = sorted((min_key, total) for _, min_key, total in partition_stats) or [
        ([0] * len(order_by), 0)
    ]
    bounds_by_column = [
        _long_array_literal(bounds)
        for bounds in zip(*(min_key for min_key, _ in ranges))
    ]
    range_offsets = _long_array_literal(
        list(accumulate((total for _, total in ranges), initial=0))
    )

    def advance_binary_search(index: Column, step: Column) -> Column:
        lower_bound = F.array(
            *(F.get(bounds, index + step) for bounds in bounds_by_column)
        )
        return F.when(
            (index + step < len(ranges)) & (lower_bound <= sort_key), index + step
        ).otherwise(index)

    steps = [1 << power for power in reversed(range(len(ranges).bit_length()))]
    with_range = df.withColumn(
        "_range", F.aggregate(F.lit(steps), F.lit(0), advance_binary_search)
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_total = (
        F.get(range_offsets, F.col("_range"))
        + F.sum(weight).over(running_window)
        - weight
    )
    return (
        with_range.repartitionById(len(ranges), "_range")
        .withColumn("before", preceding_total)
        .drop("_range")
    )
