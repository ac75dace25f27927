"""Helpers for joining and grouping on skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def skew_join(
    df: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Run an equi-join in which adaptive query execution can always split the hot keys of ``df``.

    Spark splits a skewed partition only if the join has its own shuffles. It skips the optimisation
    when an input or the next operator shares the join's partitioning, such as a ``groupBy`` on the
    same key. Adding the key's hash to the join keys prevents that reuse. A ``lookup`` that Spark
    measures as small enough is still broadcast.
    """
    key_hash = F.xxhash64(*join_keys)
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def hash_block(key_col: str, num_blocks: int | Column) -> Column:
    """Hash ``key_col`` to a block id from 0 to ``num_blocks - 1``."""
    return F.pmod(F.xxhash64(key_col), F.lit(num_blocks))


def salted_block(
    key_col: str, num_blocks: int, salt_col: str, num_salts: Column
) -> Column:
    """Return a block id salted by ``salt_col``, spreading a key over up to ``num_salts`` blocks."""
    return (
        hash_block(key_col, num_blocks)
        + hash_block(salt_col, F.least(num_salts, F.lit(num_blocks)))
    ) % num_blocks
