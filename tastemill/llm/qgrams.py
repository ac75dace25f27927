"""Approximate passage matching in long text, using q-gram filtering and banded alignment.

If a passage of ``m`` characters occurs with at most ``k`` edits, then ``m - q + 1 - k * q`` of its
q-grams occur unchanged (the q-gram lemma; Jokinen and Ukkonen, 1991), all on ``k + 1`` adjacent
diagonals of the alignment matrix. Counting shared q-grams in overlapping bands of diagonals
therefore has no false negatives, and only bands that reach the bound are aligned.

The passages of a short item all overlap, so one changed word can prevent all of them from matching.
These near-duplicates are found by the item's unchanged prefix or suffix instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastemill.llm.batches import run_starts
from tastemill.llm.letters import SPACE
from tastemill.vectors.arrays import (
    slice_by_budget,
    lengths_to_offsets,
    lengths_to_run_ids,
    spread,
)

_SLOT_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 12
_OUTSIDE = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class MatchTolerance:
    """Match criteria: ``passage`` characters with up to ``edits`` edits.

    A passage starts every ``stride`` characters of an item, so any copied span of
    ``passage + stride`` characters contains one. A shorter item is a single passage, with the
    largest edit budget that still guarantees :attr:`shared_qgrams` shared q-grams. Items too short
    to reach that count even with an exact match are ignored.

    A whole item also matches if one word of any length is substituted, deleted or inserted,
    provided that the item has at least ``intact`` characters outside that word.
    """

    passage: int = 64
    edits: int = 5
    q: int = 9
    stride: int = 16
    intact: int = 40

    def __post_init__(self):
        if self.shared_qgrams < 1 or self.edits < 0 or min(self.q, self.stride) < 1:
            raise ValueError("the edits must leave a passage at least one q-gram")
        if self.intact < 2:
            raise ValueError("a changed word must leave at least two characters intact")

    @property
    def shared_qgrams(self) -> int:
        """The minimum number of shared q-grams in a match, by the q-gram lemma."""
        return self.passage - self.q + 1 - self.edits * self.q

    @property
    def band_step(self) -> int:
        """The number of diagonals between band starts. Each band is twice this wide."""
        return self.edits + 1

    def edits_for(self, lengths: np.ndarray) -> np.ndarray:
        """Return the edit budget for each passage length; negative if the passage is too short."""
        return (lengths - self.q + 1 - self.shared_qgrams) // self.q


def _slots(points: np.ndarray, q: int) -> np.ndarray:
    """Return the hash slot of the q-gram at each position. Collisions only add candidates."""
    n_qgrams = max(len(points) - q + 1, 0)
    hashes = np.zeros(n_qgrams, np.uint32)
    for i in range(q):
        hashes += points[i : i + n_qgrams]
        hashes *= _MULTIPLIER
    return hashes >> np.uint32(32 - _SLOT_BITS)


def banded_distances(
    patterns: np.ndarray, lengths: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end offset of each pattern's best substring match in its window.

    Each column of ``patterns`` and ``windows`` is an independent alignment. The band width is the
    window length minus the longest pattern length, plus one.
    """
    band_width = len(windows) - len(patterns) + 1
    gap_costs = np.arange(band_width, dtype=np.int16)[:, None]
    costs = np.zeros((band_width, len(lengths)), np.int16)
    for row, chars in enumerate(patterns):
        next_costs = costs + (windows[row : row + band_width] != chars)
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        next_costs = np.minimum.accumulate(next_costs - gap_costs, axis=0) + gap_costs
        costs = np.where(row < lengths, next_costs, costs)
    return costs.min(axis=0), lengths + costs.argmin(axis=0)


class PassageIndex:
    """Splits items into passages and builds an inverted index from hash slot to q-gram positions."""

    def __init__(
        self, points: np.ndarray, offsets: np.ndarray, tolerance: MatchTolerance
    ):
        self.points, self.tolerance = points, tolerance
        lengths = np.diff(offsets)
        max_shifts = np.maximum(lengths - tolerance.passage, 0)
        counts = np.where(
            tolerance.edits_for(lengths) < 0, 0, -(-max_shifts // tolerance.stride) + 1
        )
        self.items = lengths_to_run_ids(counts)
        shifts = spread(np.zeros_like(counts), counts) * tolerance.stride
        self.starts = offsets[self.items] + np.minimum(shifts, max_shifts[self.items])
        self.lengths = np.minimum(lengths[self.items], tolerance.passage)

        slots = _slots(points, tolerance.q)
        self._places = np.argsort(slots, kind="stable")
        sizes = np.bincount(slots, minlength=1 << _SLOT_BITS)
        self._used = sizes > 0
        self._slot_starts = lengths_to_offsets(sizes).astype(np.int32)

    def _dense_bands(self, text_pos: np.ndarray, item_pos: np.ndarray) -> np.ndarray:
        """Return ``band * n_passages + passage`` for each passage with enough hits in one band."""
        min_hits = self.tolerance.shared_qgrams
        q = self.tolerance.q
        bands = (text_pos - item_pos + len(self.points)) // self.tolerance.band_step
        hits = bands << 32 | item_pos
        hits = np.sort(np.concatenate([hits, hits + (1 << 32)]))
        last_hits = hits[min_hits - 1 :]
        dense = np.flatnonzero(
            last_hits - hits[: len(last_hits)] <= self.tolerance.passage - q
        )
        span_start = hits[dense] & 0xFFFFFFFF
        span_end = (last_hits[dense] & 0xFFFFFFFF) + q
        first_passage = np.searchsorted(self.starts + self.lengths, span_end)
        counts = np.maximum(
            np.searchsorted(self.starts, span_start, "right") - first_passage, 0
        )
        return np.unique(
            spread((hits[dense] >> 32) * len(self.starts) + first_passage, counts)
        )

    def candidates(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return passages that pass the q-gram filter and their band's earliest start in ``text``."""
        slots = _slots(text, self.tolerance.q)
        text_pos = np.flatnonzero(self._used[slots])
        slots = slots[text_pos]
        slot_starts = self._slot_starts[slots]
        counts = self._slot_starts[slots + 1] - slot_starts
        band_keys = [np.zeros(0, np.int64)]
        for chunk in slice_by_budget(counts, _HITS_AT_ONCE):
            overlap_end = (
                text_pos[chunk.stop - 1] + self.tolerance.passage + self.tolerance.edits
            )
            chunk = slice(chunk.start, np.searchsorted(text_pos, overlap_end))
            item_pos = self._places[spread(slot_starts[chunk], counts[chunk])]
            band_keys.append(
                self._dense_bands(np.repeat(text_pos[chunk], counts[chunk]), item_pos)
            )
        bands, passages = np.divmod(
            np.unique(np.concatenate(band_keys)), max(len(self.starts), 1)
        )
        diagonals = (bands - 1) * self.tolerance.band_step - len(self.points)
        return passages, self.starts[passages] + diagonals

    def search(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return verified passage matches as rows of (document, item, edits, start, end).

        ``text`` holds the concatenated documents, delimited by ``offsets``; matches never cross a
        document boundary. ``end`` is exact, and ``start`` is one passage length before it.
        """
        passages, window_starts = self.candidates(text)
        char_offsets = np.arange(
            self.tolerance.passage + 2 * self.tolerance.band_step - 1
        )[:, None]
        non_empty = np.flatnonzero(np.diff(offsets))
        first_doc = np.searchsorted(offsets[non_empty + 1], window_starts, "right")
        n_docs = np.maximum(
            np.searchsorted(offsets[non_empty], window_starts + len(char_offsets))
            - first_doc,
            0,
        )
        documents = non_empty[spread(first_doc, n_docs)]
        passages = np.repeat(passages, n_docs)
        window_starts = np.repeat(window_starts, n_docs)

        matches = [np.zeros((0, 5), np.int64)]
        for start in range(0, len(passages), _ALIGNMENTS_AT_ONCE):
            chunk = slice(start, start + _ALIGNMENTS_AT_ONCE)
            passage = passages[chunk]
            document = documents[chunk]
            pos = window_starts[chunk] + char_offsets
            doc_start = offsets[document]
            doc_end = offsets[document + 1]
            lengths = self.lengths[passage]
            windows = np.where(
                (doc_start <= pos) & (pos < doc_end),
                text.take(pos, mode="clip"),
                _OUTSIDE,
            )
            item_pos = self.starts[passage] + char_offsets[: self.tolerance.passage]
            edits, ends = banded_distances(
                self.points.take(item_pos, mode="clip"), lengths, windows
            )
            ends = np.minimum(pos[0] + ends, doc_end)
            columns = [
                document,
                self.items[passage],
                edits,
                np.maximum(ends - lengths, doc_start),
                ends,
            ]
            matches.append(
                np.column_stack(columns)[edits <= self.tolerance.edits_for(lengths)]
            )
        return np.concatenate(matches)


def _spaces(points: np.ndarray) -> np.ndarray:
    """Return the positions of all spaces, plus sentinels before the start and past the end."""
    return np.concatenate([[-1], np.flatnonzero(points == SPACE), [len(points) + 1]])


def _reverse_texts(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return points[::-1].copy(), len(points) - offsets[::-1]


class _PrefixIndex:
    """Indexes items by prefix to find near-duplicates that differ in one later word."""

    def __init__(
        self, points: np.ndarray, offsets: np.ndarray, tolerance: MatchTolerance
    ):
        self.points = points
        self.offsets = offsets
        self.tolerance = tolerance
        self._spaces = _spaces(points)
        self._anchor = tolerance.intact // 2
        items = np.flatnonzero(np.diff(offsets) >= tolerance.intact)
        slots = _slots(points, self._anchor)[offsets[items]]
        self._items = items[np.argsort(slots)]
        self._slots = np.sort(slots)
        self._used = np.zeros(1 << _SLOT_BITS, bool)
        self._used[slots] = True

    def _verified(
        self, text: np.ndarray, offsets: np.ndarray, item: np.ndarray, start: np.ndarray
    ) -> Iterator[np.ndarray]:
        document = np.searchsorted(offsets, start, "right") - 1
        item_start = self.offsets[item]
        item_end = self.offsets[item + 1]
        doc_end = offsets[document + 1]
        char_offsets = np.arange(self.tolerance.passage)[:, None]

        def common_prefix_len(item_pos: np.ndarray, text_pos: np.ndarray) -> np.ndarray:
            chars = np.where(
                text_pos + char_offsets < doc_end,
                text.take(text_pos + char_offsets, mode="clip"),
                SPACE,
            )
            equal = (
                chars == self.points.take(item_pos + char_offsets, mode="clip")
            ) & (item_pos + char_offsets < item_end)
            return np.logical_and.accumulate(equal).sum(axis=0)

        old_start = (
            self._spaces[
                np.searchsorted(
                    self._spaces, item_start + common_prefix_len(item_start, start)
                )
                - 1
            ]
            + 1
        )
        prefix_len = np.maximum(old_start - item_start, 0)
        new_start = start + prefix_len
        spaces = _spaces(text)
        old_end = np.minimum(
            self._spaces[np.searchsorted(self._spaces, old_start)], item_end
        )
        new_end = np.minimum(spaces[np.searchsorted(spaces, new_start)], doc_end)
        substitution = (old_end, new_end)
        deletion = (old_end, new_start - 1)
        insertion = (old_start - 1, new_end)
        for item_pos, text_pos in (substitution, deletion, insertion):
            suffix_len = item_end - item_pos
            edits = np.maximum(item_pos - old_start, text_pos - new_start)
            long_enough = (prefix_len > 0) & (
                prefix_len + suffix_len >= self.tolerance.intact
            )
            rows = np.column_stack(
                [document, item, edits, start, text_pos + suffix_len]
            )
            yield rows[
                long_enough & (common_prefix_len(item_pos, text_pos) == suffix_len)
            ]

    def search(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        slots = _slots(text, self._anchor)
        text_pos = np.flatnonzero(self._used[slots])
        slot_starts = np.searchsorted(self._slots, slots[text_pos])
        counts = np.searchsorted(self._slots, slots[text_pos], "right") - slot_starts
        matches = [np.zeros((0, 5), np.int64)]
        for chunk in slice_by_budget(counts, _ALIGNMENTS_AT_ONCE):
            items = self._items[spread(slot_starts[chunk], counts[chunk])]
            matches += self._verified(
                text, offsets, items, np.repeat(text_pos[chunk], counts[chunk])
            )
        return np.concatenate(matches)


class ItemIndex:
    """Matches items by passage, falling back to whole-item matches with one word changed.

    In a whole-item match, either the prefix or the suffix holds at least half of the unchanged
    characters. At most one passage length has to be compared on each side of the changed word,
    since a longer span is already a passage match.
    """

    def __init__(
        self, points: np.ndarray, offsets: np.ndarray, tolerance: MatchTolerance
    ):
        self._count = len(offsets) - 1
        self._passages = PassageIndex(points, offsets, tolerance)
        self._beginnings = _PrefixIndex(points, offsets, tolerance)
        self._endings = _PrefixIndex(*_reverse_texts(points, offsets), tolerance)

    def search(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return matches in the same format as :meth:`PassageIndex.search`.

        A changed word costs one edit per character of the longer of its two versions.
        """
        passage_matches = self._passages.search(text, offsets)
        document, item, edits, start, end = self._endings.search(
            *_reverse_texts(text, offsets)
        ).T
        document = len(offsets) - 2 - document
        item = self._count - 1 - item
        suffix_matches = np.column_stack(
            [document, item, edits, len(text) - end, len(text) - start]
        )
        item_matches = np.concatenate(
            [self._beginnings.search(text, offsets), suffix_matches]
        )
        is_duplicate = np.isin(
            *(
                rows[:, 0] * self._count + rows[:, 1]
                for rows in (item_matches, passage_matches)
            )
        )
        return np.concatenate([passage_matches, item_matches[~is_duplicate]])


def summarise(matches: np.ndarray) -> np.ndarray:
    """Aggregate matches to one row per (document, item), with the minimum edits and overall span."""
    sorted_matches = matches[np.lexsort(matches[:, 1::-1].T)]
    group_starts = run_starts(sorted_matches[:, 0], sorted_matches[:, 1])
    group_mins = np.minimum.reduceat(sorted_matches[:, :4], group_starts)
    return np.column_stack(
        [group_mins, np.maximum.reduceat(sorted_matches[:, 4], group_starts)]
    )
