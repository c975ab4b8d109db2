"""A bidirectional FM-index over word ids (Lam et al., 2009), for phrases up to a fixed length.

The rotations of a text that start with a phrase form a contiguous interval in sorted order, as do
the rotations of the reversed text that start with the reversed phrase. The Burrows-Wheeler transform
(BWT) of the text gives the words preceding the phrase, and the BWT of the reversed text gives the
words following it. Extending a phrase on one side remaps one interval and narrows the other.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from modelwatch.llm.arrays import places, run_start_mask

# Sentinel that terminates a text segment. It never appears in a phrase.
BOUNDARY = 0
BWT_DTYPE = np.dtype([("forward", np.int32), ("backward", np.int32)])


class Intervals(NamedTuple):
    """Forward and backward interval starts and occurrence counts for phrases of equal length."""

    forward: np.ndarray
    backward: np.ndarray
    count: np.ndarray


class Extensions(NamedTuple):
    """One-word phrase extensions: the parent phrase's index, the added word and the new intervals."""

    parent: np.ndarray
    word: np.ndarray
    intervals: Intervals


def build_bwt_pair(symbols: np.ndarray, max_length: int) -> np.ndarray:
    """Build both BWTs of a ``BOUNDARY``-terminated text, valid for phrases of up to ``max_length`` words."""
    transforms = np.empty(len(symbols), BWT_DTYPE)
    for direction, text in (("forward", symbols), ("backward", symbols[::-1])):
        transforms[direction] = text[_sort_rotations(text, max_length) - 1]
    return transforms


class BidirectionalIndex:
    """Vectorised phrase counting, extension and decoding using only the two BWTs."""

    def __init__(self, transforms: np.ndarray) -> None:
        self._forward = _BurrowsWheelerTransform(transforms["forward"])
        self._backward = _BurrowsWheelerTransform(transforms["backward"])

    def words(self) -> Extensions:
        """Return all unigrams as extensions of the empty phrase."""
        return self.extend_right(
            Intervals(*np.array([[0], [0], [len(self._forward.first)]]))
        )

    def extend_left(self, phrases: Intervals) -> Extensions:
        parent, word, new_forward, new_backward, count = self._forward.extend(*phrases)
        return Extensions(parent, word, Intervals(new_forward, new_backward, count))

    def extend_right(self, phrases: Intervals) -> Extensions:
        forward, backward, count = phrases
        parent, word, new_backward, new_forward, count = self._backward.extend(
            backward, forward, count
        )
        return Extensions(parent, word, Intervals(new_forward, new_backward, count))

    def spell(self, forward: np.ndarray, length: int) -> list[np.ndarray]:
        """Decode the phrases whose intervals start at ``forward`` into one word id array per position."""
        words = []
        for _ in range(length):
            words.append(self._forward.first[forward])
            forward = self._forward.following[forward]
        return words

    def intervals(
        self, forward: np.ndarray, count: np.ndarray, length: int
    ) -> Intervals:
        """Reconstruct the bidirectional intervals of phrases from their forward intervals."""
        return Intervals(
            forward, self._backward.search(self.spell(forward, length)), count
        )


class _BurrowsWheelerTransform:
    """The ``first`` column of the BWT matrix, the LF mapping (``preceding``) and its inverse (``following``)."""

    def __init__(self, last_column: np.ndarray) -> None:
        rows = np.arange(len(last_column), dtype=np.int32)
        self.first, self.following = _sort_pairs(last_column, rows)
        self.preceding = np.empty_like(rows)
        self.preceding[self.following] = rows

    def extend(
        self, starts: np.ndarray, reverse_starts: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step for every symbol that precedes each interval.

        In the opposite direction's index, an interval is split among its extensions in symbol order.
        """
        offsets = places(count)
        preceding_rows = self.preceding[np.repeat(starts, count) + offsets]
        parents, rows = _sort_pairs(
            np.repeat(np.arange(len(count), dtype=np.int32), count), preceding_rows
        )
        symbols = self.first[rows]
        run_starts = np.flatnonzero(run_start_mask(parents) | run_start_mask(symbols))
        is_word = symbols[run_starts] != BOUNDARY
        run_starts, sizes = (
            run_starts[is_word],
            np.diff(run_starts, append=len(rows))[is_word],
        )
        return (
            parents[run_starts],
            symbols[run_starts],
            rows[run_starts],
            reverse_starts[parents[run_starts]] + offsets[run_starts],
            sizes,
        )

    def search(self, words: list[np.ndarray]) -> np.ndarray:
        """Run a backward search, prepending ``words`` in order, and return the start of each interval."""
        pairs = _pack_pairs(self.first, self.following)
        rows = np.zeros_like(words[0])
        for word in words:
            rows = np.searchsorted(pairs, _pack_pairs(word, rows))
        return rows


def _pack_pairs(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    return major.astype(np.int64) << 32 | minor


def _sort_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = _pack_pairs(major, minor)
    pairs.sort()
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort rotations by prefix doubling, stopping at ``depth`` symbols, which suffices for phrases that long."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        pairs = ranks << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(pairs)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(pairs[order]))
