"""A trie of word ids with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Each level stores the children of the previous level's nodes, grouped by parent. ``pointers`` holds
the offset of each parent's first child. ``words`` holds each child's word id, offset past the
previous parent's last value, so the whole level is one sorted sequence. Looking up a child is
then a successor search for its word id plus its parent's base offset.
"""

from collections.abc import Sequence

import numpy as np

from tastemill.llm.batches import label_runs, stable_argsort
from tastemill.llm.ngrams import elias_fano
from tastemill.llm.ngrams.elias_fano import EliasFano
from tastemill.vectors.arrays import lengths_to_offsets


def build_level(
    parents: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parents and words of the sorted distinct pairs, and each input pair's node index."""
    universe = int(words.max(initial=0)) + 1
    keys = parents * universe + words
    order = stable_argsort(keys)
    nodes = np.empty(len(keys), np.int64)
    starts, nodes[order] = label_runs(keys[order])
    unique_indices = order[starts]
    return parents[unique_indices], words[unique_indices], nodes


class LevelWriter:
    """Builds a trie level incrementally, from the children of a few parents at a time."""

    def __init__(self):
        self._pointers = [np.zeros(1, np.int64)]
        self._words = []
        self._codes = []
        self._nodes = self._base = 0

    def add(self, parents: np.ndarray, words: np.ndarray, codes: np.ndarray) -> None:
        """Append nodes in :func:`encode_level` format. Parent indices restart at 0 on each call."""
        stops = np.cumsum(np.bincount(parents))
        bases = self._base + lengths_to_offsets(words[stops - 1] + 1)
        self._pointers.append(self._nodes + stops)
        self._words.append(bases[parents] + words)
        self._codes.append(codes.ravel())
        self._nodes, self._base = self._nodes + len(words), bases[-1]

    def parts(self) -> list[np.ndarray]:
        """Return the encoded pointers, the encoded words and the codes."""
        sequences = map(np.concatenate, (self._pointers, self._words))
        return [*map(elias_fano.encode, sequences), np.concatenate(self._codes)]


def encode_level(
    parents: np.ndarray, words: np.ndarray, codes: np.ndarray
) -> list[np.ndarray]:
    """Encode a level from :func:`build_level`, with one row of one-byte ``codes`` per node.

    Every node in the parent level must have at least one child.
    """
    writer = LevelWriter()
    writer.add(parents, words, codes)
    return writer.parts()


def serialise(parts: Sequence[np.ndarray]) -> bytes:
    """Serialise the parts of all levels, each 8-byte aligned, after a header of their sizes."""
    header = np.array([len(parts), *map(len, parts)], "<i8").tobytes()
    return header + b"".join(part.tobytes() + bytes(-len(part) % 8) for part in parts)


class Level:
    """A zero-copy view of one trie level."""

    def __init__(self, pointers: np.ndarray, words: np.ndarray, codes: np.ndarray):
        self._pointers = EliasFano(pointers)
        self._words = EliasFano(words)
        self.codes = codes.reshape(len(self._words), -1)

    def children(
        self, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up (parent, word) pairs and return the matching query indices and their child nodes.

        Queries should be sorted: consecutive queries with the same parent read its context once,
        and consecutive duplicates share one search.
        """
        query_starts, query_labels = label_runs(parents, words)
        contexts, context_labels = label_runs(parents := parents[query_starts])
        contexts = parents[contexts]
        first_child = self._pointers[contexts]
        last_child = self._pointers[contexts + 1] - 1
        bases = (self._words[np.maximum(first_child - 1, 0)] + 1) * (first_child > 0)
        targets = words[query_starts] + bases[context_labels]
        nodes = last_child[context_labels]
        multi_child = np.flatnonzero((first_child < last_child)[context_labels])
        nodes[multi_child] = np.minimum(
            self._words.successor(targets[multi_child]), nodes[multi_child]
        )
        matches = np.flatnonzero((self._words[nodes] == targets)[query_labels])
        return matches, nodes[query_labels[matches]]


def open_levels(buffer) -> list[Level]:
    """Open the levels of a serialised trie from a buffer, such as a memory-mapped file."""
    data = np.frombuffer(buffer, np.uint8)
    n_parts = int(data[:8].view("<i8")[0])
    sizes = data[8 : 8 + 8 * n_parts].view("<i8")
    starts = 8 + 8 * n_parts + lengths_to_offsets(sizes + -sizes % 8)
    parts = [data[start : start + size] for start, size in zip(starts, sizes)]
    return [Level(*parts[i : i + 3]) for i in range(0, n_parts, 3)]
