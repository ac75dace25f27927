"""Train a sharded trigram model on a full corpus and score documents against it.

No n-grams are pruned, so the model grows with the corpus and does not fit on one machine. It is
sharded by the last two words of each n-gram. Training shuffles counts by shard and writes one trie
file per shard. Scoring shuffles tokens by shard, looks them up in the memory-mapped trie, and
aggregates the scores per document. The model itself is never broadcast or shuffled.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import storage
from tastemill.llm.batches import chunk_slices, run_starts
from tastemill.llm.ngrams import trie, varints
from tastemill.llm.ngrams.smoothing import UNITS, Smoothing
from tastemill.llm.ngrams.vocabulary import (
    MAX_COMMON_WORDS,
    UNKNOWN_ID,
    Unigrams,
    count_words,
    encode,
)
from tastemill.llm.shipping import broadcast_with_class
from tastemill.scratch import materialise, scratch_scope, shuffles_removed
from tastemill.session import get_shuffle_partitions
from tastemill.sources.files import Folder
from tastemill.vectors.arrays import slice_by_budget, hash_integers, lengths_to_offsets

# Bound the data that is collected and broadcast: a file name per shard and a count per hot bigram.
MAX_SHARDS = 1 << 20
_HOT_PER_SHARD = 8
_QUERY_BYTES = 1 << 21


@dataclass(frozen=True)
class Settings:
    """Model settings. ``strength`` and ``growth`` control smoothing. The rest do not affect scores:
    the training tokens per shard, the number of words to broadcast, and the number of waves
    (sequential groups of shards). Only one wave's shuffle data is on disk at a time."""

    strength: float = 8.0
    growth: float = 0.7
    shard_tokens: int = 1 << 20
    common_words: int = MAX_COMMON_WORDS
    waves: int = 2


@dataclass(frozen=True)
class Sharding:
    """Assigns n-grams to shards.

    ``hot`` holds sorted (w, v, count) rows for bigrams with more than ``limit`` occurrences. To
    reduce skew, their trigrams are salted by first word across several consecutive shards.
    """

    shards: int
    limit: int
    hot: np.ndarray

    def _home(self, w: np.ndarray, v: np.ndarray) -> np.ndarray:
        return (hash_integers(w << 32 ^ v) >> np.uint64(32)).view(
            np.int64
        ) * self.shards >> 32

    def _slices(self) -> np.ndarray:
        return np.minimum(-(-self.hot[:, 2] // self.limit), self.shards)

    def shard_of(self, w: np.ndarray, v: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram."""
        shard_ids = self._home(w, v)
        candidates = np.flatnonzero(np.maximum(w, v) <= self.hot[:, :2].max(initial=-1))
        hot_keys = self.hot[:, 0] << 32 | self.hot[:, 1]
        query_keys = w[candidates] << 32 | v[candidates]
        hot_indices = np.minimum(
            np.searchsorted(hot_keys, query_keys), len(hot_keys) - 1
        )
        n_slices = np.where(
            hot_keys[hot_indices] == query_keys, self._slices()[hot_indices], 1
        )
        shard_ids[candidates] = (
            shard_ids[candidates] + u[candidates] % n_slices
        ) % self.shards
        return shard_ids

    def shared_by(self, shard: int) -> np.ndarray:
        """Return the rows of ``hot`` that have a slice in ``shard``."""
        shard_offsets = (
            shard - self._home(self.hot[:, 0], self.hot[:, 1])
        ) % self.shards
        return self.hot[shard_offsets < self._slices()]

    def waves(self, count: int) -> list[range]:
        """Split the shard ids into at most ``count`` contiguous ranges."""
        boundaries = sorted({self.shards * wave // count for wave in range(count + 1)})
        return [range(start, stop) for start, stop in pairwise(boundaries)]


def _trigrams(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[tuple]:
    """Yield (block id, trigrams, tokens per document) for each block. Each trigram row holds a
    token's id w and the two preceding ids v and u.

    A document's first token has the end token as v and the unknown id as u.
    """
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        ids = varints.unpack(row["ids"], np.uint32)[0]
        lengths = row["n_tokens"].flatten().to_numpy()
        grams = np.empty((len(ids), 3), np.uint32)
        grams[:, 0], grams[1:, 1], grams[2:, 2], grams[:2, 2] = (
            ids,
            ids[:-1],
            ids[:-2],
            end,
        )
        grams[lengths_to_offsets(lengths)[:-1], 1:] = end, UNKNOWN_ID
        yield row["block"][0].as_py(), grams, lengths


def _order_by_shard(
    grams: np.ndarray, sharding: Sharding, wave: range, grouped: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids and row indices of the ``grams`` in ``wave``, sorted by (shard, index).

    If ``grouped``, rows within a shard are sorted by hash first, to group identical trigrams.
    """
    sort_keys = []
    index_bits = len(grams).bit_length()
    shard_shift = 63 - sharding.shards.bit_length()
    for chunk in chunk_slices(len(grams)):
        w, v, u = np.ascontiguousarray(grams[chunk].T, np.int64)
        shard_ids = sharding.shard_of(w, v, u)
        indices = np.flatnonzero((wave.start <= shard_ids) & (shard_ids < wave.stop))
        sort_keys.append(shard_ids[indices] << shard_shift | indices + chunk.start)
        if grouped:
            hashes = hash_integers((w << 42 ^ v << 21 ^ u)[indices]).view(np.int64)
            sort_keys[-1] |= hashes & (1 << shard_shift) - (1 << index_bits)
    sort_keys = np.concatenate(sort_keys)
    sort_keys.sort()
    shard_ids = (sort_keys >> shard_shift).astype(np.int32)
    sort_keys &= (1 << index_bits) - 1
    return shard_ids, sort_keys


def _bigram_count_batches(
    batches: Iterator[pa.RecordBatch], end: int, last: int
) -> Iterator[pa.RecordBatch]:
    for _, grams, _ in _trigrams(batches, end):
        w, v, _ = grams.compress(np.maximum(grams[:, 0], grams[:, 1]) <= last, axis=0).T
        keys, counts = np.unique(w.astype(np.int64) << 32 | v, return_counts=True)
        yield pa.record_batch(
            {"w": keys >> 32, "v": keys & 0xFFFFFFFF, "count": counts}
        )


def _count_batches(
    batches: Iterator[pa.RecordBatch], end: int, sharding: Broadcast, wave: range
) -> Iterator[pa.RecordBatch]:
    for _, grams, _ in _trigrams(batches, end):
        # Hash collisions can split a trigram across rows; these are summed when the shard is built.
        shard_ids, indices = _order_by_shard(grams, sharding.value, wave, grouped=True)
        grams = grams.take(indices, axis=0)
        gram_starts = run_starts(*grams.T)
        gram_counts = np.empty((len(gram_starts), 4), np.uint32)
        for column in range(3):
            gram_counts[:, column] = grams[:, column][gram_starts]
        gram_counts[:, 3] = np.diff(gram_starts, append=len(indices))
        shard_starts = run_starts(shard_ids := shard_ids[gram_starts])
        packed = varints.pack(
            gram_counts.ravel(), 4 * np.append(shard_starts, len(gram_starts))
        )
        yield pa.record_batch({"shard": shard_ids[shard_starts], "grams": packed})


def _build_shard(
    counts: pa.Table, smoothing: Broadcast, sharding: Broadcast, folder: str
) -> pa.Table:
    shard = counts["shard"][0].as_py()
    grams = varints.unpack(counts["grams"].combine_chunks(), np.uint32)[0].reshape(
        -1, 4
    )
    path, stream = storage.create(folder, f"{shard:07d}", ".trie")
    with stream:
        stream.write(smoothing.value.build(grams, sharding.value.shared_by(shard)))
    return pa.table({"shard": [shard], "file": [path.rpartition("/")[2]]})


def _query_batches(
    batches: Iterator[pa.RecordBatch], end: int, sharding: Broadcast, wave: range
) -> Iterator[pa.RecordBatch]:
    """Yield trigrams per block and shard, with ``runs`` of (document index, trigram count)."""
    for block_id, grams, lengths in _trigrams(batches, end):
        shard_ids, indices = _order_by_shard(grams, sharding.value, wave)
        doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[
            indices
        ]
        shard_offsets = np.append(run_starts(shard_ids), len(indices))
        doc_starts = run_starts(shard_ids, doc_indices)
        runs = np.column_stack(
            [doc_indices[doc_starts], np.diff(doc_starts, append=len(indices))]
        )
        yield pa.record_batch(
            {
                "shard": shard_ids[shard_offsets[:-1]].astype(np.int64),
                "block": np.full(len(shard_offsets) - 1, block_id),
                "grams": varints.pack(
                    grams.take(indices, axis=0).ravel(), 3 * shard_offsets
                ),
                "runs": varints.pack(
                    runs.ravel(), 2 * np.searchsorted(doc_starts, shard_offsets)
                ),
            }
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    smoothing: Broadcast,
    files: Broadcast,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    """Yield (document index, score in ``UNITS``) pairs per block and shard, with the sign in bit 0."""
    current_shard, levels = None, []
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise([*run_starts(shard_ids), len(batch)]):
            if current_shard != shard_ids[start]:
                current_shard = shard_ids[start]
                file = files.value.get(shard_ids[start])
                levels = (
                    trie.open_levels(storage.map_or_read_file(f"{folder}/{file}"))
                    if file
                    else []
                )
            shard_batch = batch[start:stop]
            for chunk in slice_by_budget(
                pc.binary_length(shard_batch["grams"]).to_numpy(), _QUERY_BYTES
            ):
                grams = varints.unpack(shard_batch["grams"][chunk], np.uint32)[
                    0
                ].reshape(-1, 3)
                runs, offsets = varints.unpack(shard_batch["runs"][chunk])
                units = smoothing.value.score(levels, grams)
                sums = np.add.reduceat(units, lengths_to_offsets(runs[1::2])[:-1])
                runs[1::2] = np.abs(sums) << 1 | (sums < 0)
                yield pa.record_batch(
                    {
                        "block": shard_batch["block"][chunk],
                        "sums": varints.pack(runs, offsets),
                    }
                )


def _sum_shard_scores(answers: pa.Table) -> pa.Table:
    doc_indices, sums = (
        varints.unpack(answers["sums"].combine_chunks())[0].reshape(-1, 2).T
    )
    units = np.zeros(doc_indices.max() + 1, np.int64)
    np.add.at(units, doc_indices, np.where(sums & 1, -(sums >> 1), sums >> 1))
    return pa.table({"block": answers["block"][:1], "units": [units]})


class NgramModel:
    """A trigram model loaded from a ``folder`` written by :func:`train`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)
        metadata = json.loads(self._folder.read_text("model.json"))
        self.settings = Settings(**metadata["settings"])
        self.vocabulary = spark.read.parquet(self._folder.path_of("vocabulary"))
        self.unigrams = Unigrams.of(self.vocabulary)
        hot_bigrams = _read_hot_bigrams(spark, self._folder)
        self.sharding = Sharding(metadata["shards"], metadata["limit"], hot_bigrams)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
        training), and the log10 probabilities ``unigram_score`` and ``score`` (trigram model).

        Tokens are the words, with A-Z lowercased, plus an end token. Null or empty text therefore
        has only the end token, and long text is never truncated. Duplicate rows and null ids are
        scored like any other row, extra columns are ignored, and empty input returns no rows.
        """
        spark, settings = docs.sparkSession, self.settings
        blocks = encode(docs, self.vocabulary, self.unigrams, settings.common_words)
        shard_files = spark.read.parquet(self._folder.path_of("files")).select(
            "shard", "file"
        )
        sharding = broadcast_with_class(spark, self.sharding)
        score_queries = partial(
            _score_batches,
            smoothing=broadcast_with_class(
                spark, Smoothing(self.unigrams, settings.strength, settings.growth)
            ),
            files=spark.sparkContext.broadcast(dict(shard_files.collect())),
            folder=self._folder.path_of("tries"),
        )
        wave_scores = []
        for wave in self.sharding.waves(settings.waves):
            build_queries = partial(
                _query_batches, end=self.unigrams.end, sharding=sharding, wave=wave
            )
            queries = _select_token_columns(blocks).mapInArrow(
                build_queries, "shard long, block long, grams binary, runs binary"
            )
            # Any task can memory-map any shard, so Spark is free to split skewed partitions.
            rebalanced = queries.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            shard_scores = rebalanced.mapInArrow(
                score_queries, "block long, sums binary"
            ).groupBy("block")
            with shuffles_removed(spark):
                wave_scores.append(
                    materialise(
                        shard_scores.applyInArrow(
                            _sum_shard_scores, "block long, units array<long>"
                        )
                    )
                )

        partial_scores = reduce(DataFrame.union, wave_scores).select(
            "block", F.posexplode("units").alias("at", "units")
        )
        scores = partial_scores.groupBy("block", "at").agg(
            (F.sum("units") / UNITS).alias("score")
        )
        exploded_docs = F.posexplode(
            F.arrays_zip("doc_ids", "n_tokens", "n_known", "unigram_scores")
        )
        scored = blocks.select("block", exploded_docs.alias("at", "text")).join(
            scores, ["block", "at"]
        )
        output_columns = ["doc_id", "n_tokens", "n_known", "unigram_score", "score"]
        return scored.select("text.*", "score").toDF(*output_columns)


def _select_token_columns(blocks: DataFrame) -> DataFrame:
    return blocks.select("block", "n_tokens", "ids")


def _read_hot_bigrams(spark: SparkSession, folder: Folder) -> np.ndarray:
    table = spark.read.parquet(folder.path_of("hot")).toArrow()
    sorted_table = table.sort_by([("w", "ascending"), ("v", "ascending")])
    return np.column_stack([column.to_numpy() for column in sorted_table.columns])


def _plan_shards(
    blocks: DataFrame,
    vocabulary: DataFrame,
    unigrams: Unigrams,
    folder: Folder,
    shard_tokens: int,
) -> Sharding:
    """Choose the shard count, and count bigrams of frequent words to find the hot keys to salt."""
    n_shards = min(max(-(-unigrams.total // shard_tokens), 1), MAX_SHARDS)
    hot_threshold = unigrams.total // (n_shards * _HOT_PER_SHARD) + 1
    n_frequent = vocabulary.filter(F.col("count") > hot_threshold).count()
    count_bigrams = partial(_bigram_count_batches, end=unigrams.end, last=n_frequent)
    bigrams = (
        _select_token_columns(blocks)
        .mapInArrow(count_bigrams, "w long, v long, count long")
        .groupBy("w", "v")
    )
    hot_bigrams = bigrams.agg(F.sum("count").alias("count")).filter(
        F.col("count") > hot_threshold
    )
    hot_bigrams.write.parquet(folder.path_of("hot"))
    return Sharding(
        n_shards, hot_threshold, _read_hot_bigrams(blocks.sparkSession, folder)
    )


def train(docs: DataFrame, folder: str, settings: Settings = Settings()) -> NgramModel:
    """Train a model on every token in ``docs`` and save it to a new ``folder``.

    Null text is treated as empty, and rows are not deduplicated. Word ids break frequency ties by
    hash. Empty input produces a model with an empty vocabulary, which gives every document a
    score of 0.
    """
    spark = docs.sparkSession
    output_folder = Folder(docs.sparkSession, folder)
    with shuffles_removed(spark), scratch_scope(spark):
        with scratch_scope(spark):
            count_words(docs).write.parquet(output_folder.path_of("vocabulary"))
        vocabulary = spark.read.parquet(output_folder.path_of("vocabulary"))
        unigrams = Unigrams.of(vocabulary)
        blocks = encode(docs, vocabulary, unigrams, settings.common_words)
        plan = _plan_shards(
            blocks, vocabulary, unigrams, output_folder, settings.shard_tokens
        )

        sharding = broadcast_with_class(spark, plan)
        tries_path = output_folder.path_of("tries")
        smoothing = broadcast_with_class(
            spark, Smoothing(unigrams, settings.strength, settings.growth)
        )
        for wave in plan.waves(settings.waves):
            count_trigrams = partial(
                _count_batches, end=unigrams.end, sharding=sharding, wave=wave
            )
            counts = _select_token_columns(blocks).mapInArrow(
                count_trigrams, "shard int, grams binary"
            )
            partitioned = counts.repartitionById(
                min(len(wave), get_shuffle_partitions(spark)), "shard"
            )
            shard_files = partitioned.groupBy("shard").applyInArrow(
                lambda group: _build_shard(group, smoothing, sharding, tries_path),
                "shard long, file string",
            )
            shard_files.write.parquet(
                output_folder.path_of(f"files/first={wave.start}")
            )
    metadata = {
        "settings": asdict(settings),
        "shards": plan.shards,
        "limit": plan.limit,
    }
    output_folder.create_text("model.json", json.dumps(metadata))
    return NgramModel(spark, folder)
