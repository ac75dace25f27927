"""Assign word ids by frequency and encode documents as blocks of ids.

The vocabulary is a table of unbounded size. A fixed number of the most common words are broadcast
and looked up map-side. The remaining rare words contain no hot keys, so they are batched into
arrays and shuffled to the vocabulary partition that covers their hash range.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import CHUNK_SIZE, chunk_slices, text_blocks
from tastemill.llm.corpus import texts
from tastemill.llm.ngrams import varints
from tastemill.llm.shipping import broadcast_with_class
from tastemill.llm.words import word_hashes
from tastemill.operators.ranking import add_global_position
from tastemill.operators.skew import hash_block
from tastemill.scratch import (
    materialise,
    new_scratch_path,
    scratch_scope,
    shuffles_removed,
)
from tastemill.session import get_shuffle_partitions
from tastemill.vectors.arrays import (
    slice_by_budget,
    list_lengths,
    find_indices,
    lengths_to_offsets,
    runs,
    to_list_array,
)

UNKNOWN_ID = 0
MAX_COMMON_WORDS = 1 << 20
PSEUDOCOUNT = 0.1
# Words are identified by a 64-bit hash. This value represents the end-of-document token.
END_HASH = 0

_BLOCK_BYTES = 4 << 20
_WORDS_PER_PART = 1 << 17
_PARTS_PER_TASK = 16
_HASH_CHUNK_SIZE = 1 << 18
_LISTED_COUNTS = 1 << 17
_PER_TEXT_FIELDS = "doc_ids array<long>, n_tokens array<long>"
_BLOCK_SCHEMA = f"block long, {_PER_TEXT_FIELDS}, n_known array<long>, unigram_scores array<double>, ids binary"


@dataclass(frozen=True)
class Unigrams:
    """Exact counts for every word id. Ids start at 1, in descending order of count.

    Counts are run-length encoded: the run of ids starting at ``firsts[i]`` has count ``counts[i]``.
    There are fewer than ``sqrt(2 * total)`` distinct counts: under ten million for a 100 TB corpus.
    """

    firsts: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int
    end: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "Unigrams":
        """Build unigram statistics from the output of :func:`count_words`."""
        end_id = F.max(
            F.when(F.col("word") == END_HASH, F.col("id")).otherwise(UNKNOWN_ID)
        )
        count_groups = vocabulary.groupBy("count").agg(
            F.min("id").alias("first"), F.count("*"), end_id
        )
        table = count_groups.toArrow().sort_by("first")
        counts, first_ids, sizes, end_ids = (
            column.to_numpy() for column in table.columns
        )
        stats = (
            int(counts @ sizes),
            int(sizes.sum()),
            int(end_ids.max(initial=UNKNOWN_ID)),
        )
        return cls(np.append(UNKNOWN_ID, first_ids), np.append(0, counts), *stats)

    @cached_property
    def _listed(self) -> np.ndarray:
        """Count lookup table for the lowest ids, which avoids a binary search for most tokens."""
        return self._searched(np.arange(_LISTED_COUNTS))

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.firsts, ids, "right") - 1]

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of times each id occurred in training."""
        counts = self._listed.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _LISTED_COUNTS)
        counts[rare_indices] = self._searched(ids[rare_indices])
        return counts

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed probabilities for ``counts``, including the unknown word."""
        return (counts + PSEUDOCOUNT) / (self.total + PSEUDOCOUNT * (self.distinct + 1))


def _token_hashes(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes (words plus an end token) and the token count of each document."""
    hashes, lengths = [], []
    for chunk in text_blocks([block], _HASH_CHUNK_SIZE):
        words, offsets = word_hashes(chunk["text"])
        hashes.append(np.insert(words, offsets[1:], END_HASH))
        lengths.append(np.diff(offsets) + 1)
    return np.concatenate(hashes), np.concatenate(lengths)


def _count_batches(
    batches: Iterator[pa.RecordBatch], shift: int
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct ``words`` and their ``counts`` per block and hash range (``part``)."""
    for block in text_blocks(batches, 8 * _BLOCK_BYTES):
        words = _token_hashes(block)[0]
        words.sort()
        starts, counts = runs(words)
        words = words[starts]
        starts, lengths = runs(words >> shift)
        columns = [
            words[starts] >> shift,
            to_list_array(words, lengths),
            to_list_array(counts, lengths),
        ]
        yield pa.record_batch(columns, ["part", "words", "counts"])


def count_words(docs: DataFrame) -> DataFrame:
    """Build the vocabulary of ``docs``, with columns ``word`` (a hash), ``count`` and ``id``.

    Counts are pre-aggregated per block, so they are shuffled as arrays and exploded afterwards.
    """
    n_parts = _PARTS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    count_per_block = partial(_count_batches, shift=64 - n_parts.bit_length())
    partial_counts = texts(docs).mapInArrow(
        count_per_block, "part long, words array<long>, counts array<long>"
    )
    exploded = partial_counts.repartition("part").selectExpr(
        "*", "posexplode(words) AS (at, word)"
    )
    aggregated = exploded.groupBy("part", "word").agg(
        F.expr("sum(counts[at]) AS count")
    )
    word_counts = materialise(aggregated.drop("part"))
    ranked = add_global_position(word_counts, [F.desc("count"), F.asc("word")])
    return ranked.selectExpr("word", "count", "position AS id")


def _encode_common_batches(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode common words. Higher ids are placeholders that index into the block's ``rare`` list."""
    for block in text_blocks(batches, _BLOCK_BYTES):
        hashes, lengths = _token_hashes(block)
        ids = np.empty(len(hashes), np.uint32)
        for chunk in chunk_slices(len(ids)):
            ids[chunk] = common.value.get_indexer(hashes[chunk]) + 1
        missing = np.flatnonzero(ids == UNKNOWN_ID)
        rare_hashes, inverse = np.unique(hashes[missing], return_inverse=True)
        ids[missing] = len(common.value) + 1 + inverse
        list_columns = (
            to_list_array(values, [len(values)])
            for values in (block["doc_id"], lengths, rare_hashes)
        )
        packed = varints.pack(ids, np.array([0, len(ids)]))
        yield pa.record_batch(
            [*list_columns, packed], ["doc_ids", "n_tokens", "rare", "ids"]
        )


def _lookup_request_batches(
    batches: Iterator[pa.RecordBatch], shift: int
) -> Iterator[pa.RecordBatch]:
    """Split each block's sorted ``rare`` words into one list per vocabulary partition (``part``)."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        words = row["rare"].flatten().to_numpy()
        starts, lengths = runs(words >> shift)
        block_ids = np.full(len(starts), row["block"][0].as_py())
        columns = [words[starts] >> shift, block_ids, to_list_array(words, lengths)]
        yield pa.record_batch(columns, ["part", "block", "words"])


def _lookup_word_ids(asked: pa.Table, known: pa.Table) -> pa.Table:
    indices = find_indices(pc.list_flatten(asked["words"]), known["word"])
    ids = np.append(known["id"].to_numpy(), UNKNOWN_ID)[indices]
    id_lists = to_list_array(ids, list_lengths(asked["words"]))
    return asked.select(["part", "block"]).append_column("ids", id_lists)


def _lookup_rare_ids(
    partial_blocks: DataFrame, rare_vocabulary: DataFrame, n_rare: int
) -> DataFrame:
    """Return one row per ``block`` with rare words, with their ids in matching order in ``found``."""
    shift = 63 - (n_rare // _WORDS_PER_PART).bit_length()
    build_requests = partial(_lookup_request_batches, shift=shift)
    requests = partial_blocks.select("block", "rare")
    requests = requests.mapInArrow(
        build_requests, "part long, block long, words array<long>"
    )
    # Salt the requests to bound the lookups per group, however many words are out of vocabulary.
    n_lookups = partial_blocks.agg(F.sum(F.size("rare"))).first()[0] or 0
    n_slices = (n_lookups >> 64 - shift) // (8 * _WORDS_PER_PART) + 1
    requests = requests.withColumn("slice", hash_block("block", n_slices))
    slice_ids = F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1).cast("long"))).alias(
        "slice"
    )
    replicated = rare_vocabulary.select(
        F.shiftright("word", shift).alias("part"), slice_ids, "word", "id"
    )
    cogrouped = requests.groupBy("part", "slice").cogroup(
        replicated.groupBy("part", "slice")
    )
    results = cogrouped.applyInArrow(
        _lookup_word_ids, "part long, block long, ids array<long>"
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "ids")))
    return results.groupBy("block").agg(F.flatten(sorted_parts["ids"]).alias("found"))


def _finalise_batches(
    batches: Iterator[pa.RecordBatch], n_common: int, unigrams: Broadcast
) -> Iterator[pa.RecordBatch]:
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        ids, block_offsets = varints.unpack(row["ids"], np.uint32)
        rare_indices = np.flatnonzero(ids > n_common)
        ids[rare_indices] = (
            row["found"].flatten().to_numpy()[ids[rare_indices] - n_common - 1]
        )

        lengths = row["n_tokens"].flatten().to_numpy()
        n_known = np.empty_like(lengths)
        scores = np.empty(len(lengths))
        offsets = lengths_to_offsets(lengths)
        for chunk in slice_by_budget(lengths, CHUNK_SIZE):
            counts = unigrams.value.count(
                ids[offsets[chunk.start] : offsets[chunk.stop]]
            )
            doc_starts = offsets[chunk] - offsets[chunk.start]
            n_known[chunk] = np.add.reduceat(counts > 0, doc_starts, dtype=np.int64)
            scores[chunk] = np.add.reduceat(
                np.log10(unigrams.value.probability(counts)), doc_starts
            )
        columns = {name: row[name] for name in ("block", "doc_ids", "n_tokens")} | {
            "n_known": to_list_array(n_known, [len(n_known)]),
            "unigram_scores": to_list_array(scores, [len(scores)]),
            "ids": varints.pack(ids, block_offsets),
        }
        yield pa.record_batch(columns)


def encode(
    docs: DataFrame,
    vocabulary: DataFrame,
    unigrams: Unigrams,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Encode ``docs`` as blocks of a few megabytes. Each row has a ``block`` id, packed ``ids``, and
    each document's id, ``n_tokens``, ``n_known`` and log10 probability under ``unigrams``.
    """
    spark = docs.sparkSession
    path = new_scratch_path(docs.sparkSession, "blocks")
    common_table = (
        vocabulary.where(F.col("id") <= common_words).select("id", "word").toArrow()
    )
    common_index = pd.Index(common_table.sort_by("id")["word"].to_numpy())
    encode_common = partial(
        _encode_common_batches, common=spark.sparkContext.broadcast(common_index)
    )
    finalise = partial(
        _finalise_batches,
        n_common=len(common_index),
        unigrams=broadcast_with_class(spark, unigrams),
    )

    with shuffles_removed(spark), scratch_scope(spark):
        partial_blocks = texts(docs).mapInArrow(
            encode_common, f"{_PER_TEXT_FIELDS}, rare array<long>, ids binary"
        )
        partial_blocks = materialise(
            partial_blocks.withColumn("block", F.monotonically_increasing_id())
        )
        rare_vocabulary = vocabulary.where(F.col("id") > common_words)
        rare_ids = materialise(
            _lookup_rare_ids(
                partial_blocks, rare_vocabulary, unigrams.distinct - len(common_index)
            )
        )
        joined = partial_blocks.drop("rare").join(
            rare_ids.hint("merge"), "block", "left"
        )
        joined.mapInArrow(finalise, _BLOCK_SCHEMA).write.parquet(path)
    return spark.read.schema(_BLOCK_SCHEMA).parquet(path)
