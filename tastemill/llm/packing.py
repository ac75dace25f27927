"""Pack tokenized documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a count vector, which is reduced to a few dimensions
by random projection. Documents are range-sorted by the Hilbert key of that point, concatenated in
that order and split at every multiple of the sequence length. Only the last sequence needs
padding, and the result doesn't depend on the partitioning.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.batches import binary_array, text_blocks
from tastemill.llm.corpus import DOCUMENT_KEY, keyed_texts
from tastemill.llm.hilbert import hilbert_keys
from tastemill.llm.ordering import running_total
from tastemill.llm.shipping import broadcast_with_class
from tastemill.llm.tokenizing import Encoder
from tastemill.scratch import materialise
from tastemill.vectors.arrays import slice_by_budget, hash_integers, lengths_to_run_ids

_TEXT_BYTES = 8 << 20
_CELLS_PER_CHUNK = 1 << 18
_TOKENIZED_SCHEMA = (
    "doc_id long, text_hash long, curve_key long, doc_tokens long, tokens binary"
)


@dataclass(frozen=True)
class CurveSettings:
    """Settings for projecting ``features`` hashed counts to ``dimensions`` axes of ``bits`` bits."""

    features: int = 1024
    dimensions: int = 4
    bits: int = 15
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError("a key must have 1 to 63 bits")

    def keys(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each document in ``token_ids``, delimited by ``offsets``."""
        token_to_feature = (
            hash_integers(np.arange(int(token_ids.max(initial=0)) + 1)) % self.features
        ).astype(np.int64)
        projection = np.random.default_rng(self.seed).normal(
            size=(self.dimensions, self.features)
        )
        lengths = np.diff(offsets)
        points = np.zeros((len(lengths), self.dimensions))
        for chunk in slice_by_budget(lengths + self.features, _CELLS_PER_CHUNK):
            feature_ids = token_to_feature[
                token_ids[offsets[chunk.start] : offsets[chunk.stop]]
            ]
            flat_indices = (
                lengths_to_run_ids(lengths[chunk]) * self.features + feature_ids
            )
            counts = np.bincount(
                flat_indices, minlength=len(lengths[chunk]) * self.features
            )
            # Square roots of relative frequencies have unit norm, so each projection is standard normal.
            frequencies = (
                counts.reshape(-1, self.features)
                / np.maximum(lengths[chunk], 1)[:, None]
            )
            points[chunk] = np.einsum("nf,df->nd", np.sqrt(frequencies), projection)
        uniform = (1 + np.tanh(0.85 * points)) / 2
        return hilbert_keys(
            np.minimum(uniform * 2**self.bits, 2**self.bits - 1), self.bits
        )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    curve: CurveSettings,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for block in text_blocks(batches, _TEXT_BYTES):
        token_ids, offsets = encoder.value.encode(block["text"])
        ids_with_eos = np.insert(token_ids, offsets[1:], end_id)
        columns = {name: block[name] for name in DOCUMENT_KEY} | {
            "curve_key": curve.keys(token_ids, offsets),
            "doc_tokens": np.diff(offsets) + 1,
            "tokens": binary_array(ids_with_eos, offsets + np.arange(len(offsets))),
        }
        yield pa.record_batch(columns)
        pa.default_memory_pool().release_unused()


def pack_documents(
    docs: DataFrame,
    vocab_path: str,
    length: int = 2048,
    end_id: int = 1,
    curve: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, with one row per document piece.

    Each document is tokenized with the vocabulary at ``vocab_path`` and terminated with ``end_id``,
    giving ``doc_tokens`` tokens in total. A piece contains ``length`` of those tokens from
    ``start``, and is placed at ``offset`` in sequence ``sequence_id``. ``tokens`` stores its ids as
    little-endian unsigned integers: two bytes each if the vocabulary allows, otherwise four.

    Null or empty text produces only the end id, and long text spans as many sequences as needed.
    Documents with the same Hilbert key, such as duplicates, are ordered by ``doc_id`` (null counts
    as 0) and may span many range partitions. Duplicate rows are packed once per occurrence. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    encoder = Encoder(vocab_path)
    if length < 1 or not 0 <= end_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(
            "the length must be positive, and the end id must fit the token type"
        )
    broadcast_encoder = broadcast_with_class(docs.sparkSession, encoder)
    tokenize = partial(
        _tokenize_batches, encoder=broadcast_encoder, curve=curve, end_id=end_id
    )
    utf8_docs = keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    tokenized = materialise(utf8_docs.mapInArrow(tokenize, _TOKENIZED_SCHEMA))

    sort_keys = [F.col("curve_key"), F.coalesce("doc_id", F.lit(0)), F.col("text_hash")]
    with_offsets = running_total(tokenized, sort_keys, F.col("doc_tokens"))
    sequence_ids = (
        f"sequence(before div {length}, (before + doc_tokens - 1) div {length})"
    )
    pieces = with_offsets.selectExpr(
        "*", f"explode({sequence_ids}) AS sequence_id"
    ).selectExpr(
        "*",
        f"greatest(sequence_id * {length} - before, 0) AS start",
        f"least((sequence_id + 1) * {length} - before, doc_tokens) AS stop",
    )
    token_bytes = encoder.dtype.itemsize
    return pieces.selectExpr(
        "doc_id",
        "start",
        "stop - start AS length",
        "doc_tokens",
        "sequence_id",
        f"(before + start) % {length} AS offset",
        "curve_key",
        f"substring(tokens, int(start * {token_bytes} + 1), int((stop - start) * {token_bytes})) AS tokens",
    )


def _id_checksums(tokens: pa.Array, lengths: pa.Array) -> pa.Array:
    checksums = (
        zlib.crc32(np.frombuffer(piece, f"<u{len(piece) // length}").astype("<u4"))
        for piece, length in zip(tokens.tolist(), lengths.tolist())
    )
    return pa.array(checksums, pa.int64())


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add ``ids_crc32``, the CRC-32 of a piece's ids as 32-bit integers, for a loader to verify."""
    return pieces.withColumn(
        "ids_crc32", F.arrow_udf(_id_checksums, "long")("tokens", "length")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per training sequence, with
    unpadded ``tokens`` and ordered ``pieces``, whose offsets mark where attention should reset.
    """
    piece = F.struct("offset", "doc_id", "start", "length").alias("piece")
    sorted_pieces = F.sort_array(F.collect_list(F.struct(piece, "tokens")))
    tokens = F.aggregate(
        sorted_pieces["tokens"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return pieces.groupBy("sequence_id").agg(
        tokens.alias("tokens"), sorted_pieces["piece"].alias("pieces")
    )
