"""Smoothed trigram probabilities for one trie shard, quantised to one byte each.

A context's counts are interpolated with the next lower-order distribution, which acts as a
Dirichlet prior (MacKay and Peto, 1995):

    P(w | u v) = (c(u v w) + m(u v) * P(w | v)) / (c(u v) + m(u v))

P(w | v) is likewise interpolated with the unigrams. As in Witten-Bell smoothing, the prior weight m
grows with the number of distinct words expected after the context, estimated here by Heaps' law.

The formula factors into a back-off weight m / (c(u v) + m), which depends only on the bigram
``u v``, and c(u v w) / m + P(w | v). The trie is therefore stored in reverse order (w, v, u), and
each token's score includes the back-off weight of the context it completes. A single traversal of
one shard then gives the token's full contribution to its document's log probability.
"""

from dataclasses import dataclass

import numpy as np

from tastemill.llm.batches import CHUNK_SIZE, chunk_slices, stable_argsort
from tastemill.llm.ngrams import trie
from tastemill.llm.ngrams.vocabulary import UNKNOWN_ID, Unigrams

# Codes map to fixed-point log10 values scaled by UNITS, so sums are exact in any order.
# The codebook is finest near 0, where most back-off weights lie, and spans -14.1 to +3.5.
UNITS = 2048
_ZERO_CODE = 170
_ROOTS = np.arange(256) - _ZERO_CODE
CODEBOOK = _ROOTS * np.abs(_ROOTS)


def quantise(factors: np.ndarray) -> np.ndarray:
    """Quantise the log10 of each positive factor to a one-byte code."""
    units = np.log10(factors) * UNITS
    roots = np.rint(np.copysign(np.sqrt(np.abs(units)), units))
    return np.clip(roots + _ZERO_CODE, 0, 255).astype(np.uint8)


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing with prior weight ``strength * n ** growth``, where n is the context's
    expected count if words were independent."""

    unigrams: Unigrams
    strength: float
    growth: float

    def _prior(self, *counts: np.ndarray) -> np.ndarray:
        total = max(self.unigrams.total, 1)
        expected = np.prod(counts, axis=0, dtype=float) / total ** (len(counts) - 1)
        return self.strength * np.maximum(expected, 1) ** self.growth

    def _bigram(
        self,
        bigram_counts: np.ndarray | int,
        v_counts: np.ndarray,
        w_counts: np.ndarray,
    ) -> np.ndarray:
        prior = self._prior(v_counts)
        return (bigram_counts + prior * self.unigrams.probability(w_counts)) / (
            v_counts + prior
        )

    def build(self, grams: np.ndarray, hot_bigrams: np.ndarray) -> bytes:
        """Build a serialised trie from (w, v, u, count) rows, summing duplicate trigrams.

        A document's first token has an unknown u. ``hot_bigrams`` lists (w, v, count) for bigrams
        that are split across shards. The trie is built in chunks, a few words w at a time.
        """
        order = stable_argsort(grams[:, 0])
        boundaries = np.unique(grams[order[::CHUNK_SIZE], 0])[1:]
        chunks = np.split(order, grams[:, 0].searchsorted(boundaries, sorter=order))
        bigram_writer = trie.LevelWriter()
        trigram_writer = trie.LevelWriter()
        w_ids = np.concatenate(
            [
                self._grow(
                    grams.take(indices, axis=0),
                    hot_chunk,
                    bigram_writer,
                    trigram_writer,
                )
                for indices, hot_chunk in zip(
                    chunks,
                    np.split(hot_bigrams, hot_bigrams[:, 0].searchsorted(boundaries)),
                )
            ]
        )
        del order, chunks
        unigram_parts = trie.encode_level(
            np.zeros_like(w_ids), w_ids, np.zeros(0, np.uint8)
        )
        return trie.serialise(
            unigram_parts + bigram_writer.parts() + trigram_writer.parts()
        )

    def _grow(
        self,
        grams: np.ndarray,
        hot_bigrams: np.ndarray,
        bigram_writer: trie.LevelWriter,
        trigram_writer: trie.LevelWriter,
    ) -> np.ndarray:
        """Append complete subtrees to the bigram and trigram levels and return their root words w."""
        column_sets = [grams.T, np.insert(hot_bigrams, 2, UNKNOWN_ID, axis=1).T]
        w, v, u, counts = (
            np.concatenate(column, dtype=np.int64) for column in zip(*column_sets)
        )
        _, w_ids, nodes = trie.build_level(np.zeros_like(w), w)

        parents, v_ids, nodes = trie.build_level(nodes, v)
        bigram_counts = np.bincount(nodes, counts)
        bigram_counts[nodes[len(grams) :]] = hot_bigrams[:, 2]
        w_counts = self.unigrams.count(w_ids)[parents]
        v_counts = self.unigrams.count(v_ids)
        bigram_probs = self._bigram(bigram_counts, v_counts, w_counts)
        prior = self._prior(v_counts, w_counts)
        back_off = np.where(
            w_ids[parents] == self.unigrams.end, 1, prior / (bigram_counts + prior)
        )
        bigram_writer.add(
            parents, v_ids, quantise(np.column_stack([bigram_probs, back_off]))
        )

        parents, u_ids, nodes = trie.build_level(nodes, u)
        trigram_counts = np.where(u_ids == UNKNOWN_ID, 0, np.bincount(nodes, counts))
        prior = self._prior(self.unigrams.count(u_ids), v_counts[parents])
        trigram_writer.add(
            parents, u_ids, quantise(trigram_counts / prior + bigram_probs[parents])
        )
        return w_ids

    def score(self, levels: list[trie.Level], grams: np.ndarray) -> np.ndarray:
        """Return each (w, v, u) row's contribution to its document's log probability, in ``UNITS``.

        ``levels`` is empty for a shard that received no training data.
        """
        w, v, _ = grams.T
        order = stable_argsort(w * np.int64(int(v.max(initial=0)) + 1) + v)
        units = np.zeros(len(w), np.int64)
        for indices in (order[chunk] for chunk in chunk_slices(len(order))):
            units[indices] = self._descend(levels, grams.take(indices, axis=0))
        return units

    def _descend(self, levels: list[trie.Level], grams: np.ndarray) -> np.ndarray:
        w, v, u = np.ascontiguousarray(grams.T, np.int64)
        units = np.zeros(len(grams), np.int64)
        unseen = np.ones(len(grams), bool)
        if levels:
            active_rows, nodes = levels[0].children(np.zeros_like(w), w)
            matches, nodes = levels[1].children(nodes, v[active_rows])
            active_rows, (codes, back_offs) = (
                active_rows[matches],
                levels[1].codes.take(nodes, axis=0).T,
            )
            matches, nodes = levels[2].children(nodes, u[active_rows])
            codes[matches] = levels[2].codes.take(nodes)
            units[active_rows], unseen[active_rows] = (
                CODEBOOK.take(codes) + CODEBOOK.take(back_offs),
                False,
            )
        unseen = np.flatnonzero(unseen)
        v_counts = self.unigrams.count(v[unseen])
        w_counts = self.unigrams.count(w[unseen])
        units[unseen] = CODEBOOK[quantise(self._bigram(0, v_counts, w_counts))]
        return units
