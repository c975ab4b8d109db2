"""Sparse suffix arrays maintained in levels using the logarithmic method (Bentley and Saxe, 1980).

A *window* is a byte range of the minimum length that counts as a duplicate. Its *anchor* is the
position of its minimizer, the n-gram with the smallest hash, so identical windows have anchors at
the same offset. A *segment* is the union of consecutive windows that share an anchor. Finding
duplicates only requires sorting the suffixes that start at anchors and extending matches backwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8, so padding cannot match the content of a longer suffix.
_PADDING = b"\xff"
_WINDOWS_PER_CHUNK = 2**16


def gram_length(window: int) -> int:
    """Return the anchor n-gram size in bytes: the largest power of two up to a quarter of the window."""
    return 1 << max(window // 4, 1).bit_length() - 1


def iter_segments(text: bytes, window: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, anchor, end)`` for each segment. Every window belongs to exactly one segment."""
    gram_size = gram_length(window)
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = text[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
        hashes = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        for shift in _doubling_shifts(gram_size):
            mixed = hashes * np.uint32(0x9E3779B1)
            hashes = (mixed ^ (mixed >> 15))[:-shift] + hashes[shift:]
        minimizers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        for shift in _doubling_shifts(window - gram_size + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        anchors = (minimizers[starts] & 2**31 - 1).tolist()
        for start, anchor, next_start in zip(
            starts, anchors, [*starts[1:], len(minimizers)], strict=True
        ):
            yield offset + start, offset + anchor, offset + next_start - 1 + window


class Level(NamedTuple):
    """A suffix array of segment ids and its longest common prefix (LCP) array, measured in bytes."""

    suffixes: np.ndarray
    shared: np.ndarray


class SuffixLevels:
    """Incremental suffix array index that tracks duplicates across the batches of one shard.

    Level *n* is either empty or holds 2**n batches, as in a binary counter. Segment ids follow arrival
    order. ``back`` and ``ahead`` hold each segment's longest known match before and after its anchor.
    """

    def __init__(self, window: int, gram_size: int) -> None:
        self._window, self._gram = window, gram_size
        self._suffixes = _Strings(window)
        self._lead_ins = _Strings(window - gram_size)
        self.levels: dict[int, Level] = {}
        self.back, self.ahead = np.zeros((2, 0), np.int64)

    def add(self, segments: Sequence[bytes], anchors: Sequence[int]) -> None:
        """Index a batch and record matches within it and against every existing level."""
        batch = self._sorted(self._store(segments, anchors))
        self._scan(batch, np.ones(len(segments), bool))
        for level in self.levels.values():
            self._scan(*self._merge(level, batch))
        for level_index in count():
            if level_index not in self.levels:
                self.levels[level_index] = batch
                return
            batch, _ = self._merge(self.levels.pop(level_index), batch)

    def _store(self, segments: Sequence[bytes], anchors: Sequence[int]) -> np.ndarray:
        pairs = list(zip(segments, anchors, strict=True))
        segment_ids = len(self.back) + np.arange(len(pairs))
        self._suffixes.extend([segment[anchor:] for segment, anchor in pairs])
        self._lead_ins.extend([segment[:anchor][::-1] for segment, anchor in pairs])
        self.back, self.ahead = np.pad(
            [self.back, self.ahead], ((0, 0), (0, len(pairs)))
        )
        return segment_ids

    def _sorted(self, segment_ids: np.ndarray) -> Level:
        suffixes = segment_ids[np.argsort(self._suffixes.keys[segment_ids])]
        lcp = np.zeros(len(suffixes), np.int64)
        lcp[1:] = self._suffixes.common(suffixes[:-1], suffixes[1:])
        return Level(suffixes, lcp)

    def _merge(self, left: Level, right: Level) -> tuple[Level, np.ndarray]:
        """Return the merged level and a boundary mask of suffixes preceded by one from the other level.

        LCP values are recomputed only at boundaries, since all other pairs were already adjacent.
        """
        keys = self._suffixes.keys
        positions = np.searchsorted(keys[left.suffixes], keys[right.suffixes])
        suffixes, lcp = (
            np.insert(target, positions, values)
            for target, values in zip(left, right, strict=True)
        )
        is_right = np.insert(np.zeros(len(left.suffixes), bool), positions, True)
        is_boundary = np.diff(is_right, prepend=is_right[:1])
        boundaries = np.flatnonzero(is_boundary)
        lcp[boundaries] = self._suffixes.common(
            suffixes[boundaries - 1], suffixes[boundaries]
        )
        return Level(suffixes, lcp), is_boundary

    def _scan(self, level: Level, is_boundary: np.ndarray) -> None:
        """Record matches within each group of suffixes that shares an n-gram and spans a merge boundary.

        Suffixes with a common prefix form an LCP interval of the array. Within an interval, each
        suffix's best match is a neighbour when sorted by the reversed bytes before the anchor.
        Each pass processes all intervals, then splits each one at its minimum LCP.
        """
        is_start = level.shared < self._gram
        gram_ids = np.cumsum(is_start)
        is_affected = np.isin(gram_ids, gram_ids[is_boundary & ~is_start])
        suffixes = level.suffixes[is_affected]
        lcp = level.shared[is_affected]
        is_start = is_start[is_affected]
        prefix_rank = np.argsort(np.argsort(self._lead_ins.keys[suffixes]))

        while len(suffixes):
            interval_ids = np.cumsum(is_start) - 1
            inner_indices = np.flatnonzero(~is_start)
            min_lcp = np.minimum.reduceat(
                np.where(is_start, self._window, lcp), np.flatnonzero(is_start)
            )
            forward_lengths = min_lcp[interval_ids]
            sorted_ids = suffixes[np.lexsort((prefix_rank, interval_ids))]
            self._record(
                sorted_ids[inner_indices - 1],
                sorted_ids[inner_indices],
                forward_lengths[inner_indices],
            )

            is_start |= lcp == forward_lengths
            is_active = ~(is_start & np.append(is_start[1:], True))
            suffixes = suffixes[is_active]
            lcp = lcp[is_active]
            is_start = is_start[is_active]
            prefix_rank = prefix_rank[is_active]

    def _record(
        self, left_ids: np.ndarray, right_ids: np.ndarray, forward_lengths: np.ndarray
    ) -> None:
        backward_lengths = self._lead_ins.common(left_ids, right_ids)
        is_duplicate = backward_lengths + forward_lengths >= self._window
        for segment_ids in (left_ids[is_duplicate], right_ids[is_duplicate]):
            self.back[segment_ids] = np.maximum(
                self.back[segment_ids], backward_lengths[is_duplicate]
            )
            self.ahead[segment_ids] = np.maximum(
                self.ahead[segment_ids], forward_lengths[is_duplicate]
            )


class _Strings:
    """Byte strings padded into one fixed-width array so that NumPy can sort and compare them."""

    def __init__(self, longest: int) -> None:
        self.keys = np.empty(0, f"S{longest + 1}")
        self._lengths = np.empty(0, np.int64)

    def extend(self, strings: Sequence[bytes]) -> None:
        padded = b"".join(
            string.ljust(self.keys.itemsize, _PADDING) for string in strings
        )
        self.keys = np.concatenate([self.keys, np.frombuffer(padded, self.keys.dtype)])
        self._lengths = np.concatenate(
            [self._lengths, np.fromiter(map(len, strings), np.int64)]
        )

    def common(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length for each pair of strings."""
        byte_matrix = self.keys.view(np.uint8).reshape(-1, self.keys.itemsize)
        mismatches = byte_matrix[left_ids] != byte_matrix[right_ids]
        mismatches[:, -1] = True
        return np.minimum(mismatches.argmax(axis=1), self._lengths[left_ids])


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts that build a rolling aggregate over ``length`` entries by repeated doubling."""
    covered = 1
    while covered < length:
        yield min(covered, length - covered)
        covered *= 2
