"""Vectorised word splitting and hashing, with words stored as spans of a single byte array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tastemill.llm.batches import flat_bytes, find_true_runs, unaligned_words

# The primes of XXH64, and the seed that Spark's xxhash64 uses.
_PRIME_1, _PRIME_2, _PRIME_3, _PRIME_4, _PRIME_5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
SEED = 42
_STRIPE_BYTES = 32


def _non_whitespace_mask(raw: np.ndarray) -> np.ndarray:
    return (raw != ord(" ")) & (raw - np.uint8(ord("\t")) > ord("\r") - ord("\t"))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ``hashes`` and ``offsets`` as :class:`Words` without collapsing whitespace."""
    raw, text_starts = flat_bytes(pc.ascii_lower(texts))
    starts, lengths = find_true_runs(_non_whitespace_mask(raw), text_starts)
    return xxh64(raw, starts, lengths), np.searchsorted(starts, text_starts)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, split on ASCII whitespace and ASCII-lowercased.

    In ``content``, the words of a text are separated by a single space. Consecutive ``offsets``
    delimit each text's entries in ``starts`` and ``lengths``.
    """

    content: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words."""
        raw, text_starts = flat_bytes(pc.ascii_lower(texts))
        in_word = _non_whitespace_mask(raw)
        starts, lengths = find_true_runs(in_word, text_starts)
        extra_space_idx = np.flatnonzero(~(in_word[1:] | in_word[:-1])) + 1
        content = np.delete(np.where(in_word, raw, np.uint8(ord(" "))), extra_space_idx)
        adjusted_starts = starts - np.searchsorted(extra_space_idx, starts)
        return cls(
            content, adjusted_starts, lengths, np.searchsorted(starts, text_starts)
        )

    def hashes(self) -> np.ndarray:
        """Return the :func:`xxh64` hash of each word."""
        return xxh64(self.content, self.starts, self.lengths)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def xxh64(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each span of ``content``, signed to match Spark's ``xxhash64``.

    Hashing is vectorised for spans shorter than one stripe, as nearly all words and shingles are.
    """
    lanes = unaligned_words(np.concatenate([content, np.zeros(8, np.uint8)]))
    hashes = lengths.astype(np.uint64) + (_PRIME_5 + np.uint64(SEED))
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        idx = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[idx] + offset] * _PRIME_2, 31) * _PRIME_1
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 27) * _PRIME_1 + _PRIME_4

    tails = lanes[starts + (lengths & ~7)]
    idx = np.flatnonzero(lengths & 4 != 0)
    lane = (tails[idx] & np.uint64(0xFFFFFFFF)) * _PRIME_1
    hashes[idx] = _rotate_left(hashes[idx] ^ lane, 23) * _PRIME_2 + _PRIME_3
    tails[idx] >>= np.uint64(32)
    for offset in range(3):
        idx = np.flatnonzero(lengths & 3 > offset)
        lane = (tails[idx] >> np.uint64(8 * offset) & np.uint64(0xFF)) * _PRIME_5
        hashes[idx] = _rotate_left(hashes[idx] ^ lane, 11) * _PRIME_1

    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= prime
    hashes ^= hashes >> np.uint64(32)

    idx = np.flatnonzero(lengths >= _STRIPE_BYTES)
    spans = zip(starts[idx].tolist(), (starts[idx] + lengths[idx]).tolist())
    hashes[idx] = [
        xxhash.xxh64_intdigest(content.data[start:end], SEED) for start, end in spans
    ]
    return hashes.view(np.int64)
