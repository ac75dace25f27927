"""Join wide rows to a lookup table that matches few of them, without shuffling the rest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.scratch import materialise

# Maximum number of 64-bit words in the Bloom filter, which bounds the broadcast size.
FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely isn't.

    Uses a Bloom filter with one hash function and broadcasts only its non-zero words. False
    positives increase as the filter fills up, but there are no false negatives.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS)).alias("_word")
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    may_match = F.coalesce(F.bit_get("_bits", bit_index) == 1, F.lit(False))
    return probed.filter(may_match).drop("_word", "_bits"), probed.filter(
        ~may_match
    ).drop("_word", "_bits")


def null_safe_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` with null-safe equality; Spark can still split skewed keys in ``df``."""
    renamed = lookup.withColumnsRenamed({name: f"_other_{name}" for name in key})
    conditions = [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in key]
    return df.join(renamed, conditions, how).drop(*(f"_other_{name}" for name in key))


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a null-safe left join that scans ``df`` twice and shuffles only rows that may match."""
    lookup = materialise(lookup)
    candidates, unmatched = split_by_bloom_filter(df, lookup, key)
    joined = null_safe_join(candidates, lookup.hint("merge"), key, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)
