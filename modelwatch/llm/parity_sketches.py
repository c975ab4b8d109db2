"""Parity sketches of shingle sets and the similarity bounds derived from them.

Shingles are hashed into cells and combined with XOR, so shingles shared by two sets cancel out.
A shingle present in only one set changes one cell. The Hamming distance between two sketches is
therefore a lower bound on the size of the sets' symmetric difference.

Candidate generation uses 64-bit cells to avoid accidental collisions between unrelated cells.
Candidate filtering uses 1-bit cells, which are compared 64 at a time.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelwatch.llm.arrays import places, run_start_mask, mix64, hash_words


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles.

    A non-empty text with fewer than ``shingle_size`` words produces a single shingle.
    """
    word_hashes, counts = hash_words(pc.ascii_lower(texts))
    words_remaining = np.repeat(counts, counts) - places(counts) - 1
    shingles = word_hashes
    for offset in range(1, shingle_size):
        shingles = mix64(shingles) + np.where(
            words_remaining >= offset, np.roll(word_hashes, -offset), 0
        )
    shingle_sets = []
    for start, count in zip(
        (np.cumsum(counts) - counts).tolist(), counts.tolist(), strict=True
    ):
        sorted_shingles = np.sort(
            shingles[start : start + max(count - shingle_size + 1, min(count, 1))]
        )
        shingle_sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
    return shingle_sets


class SizeBands:
    """Ranges of set sizes used for blocking. A pair is matched in the band of its smaller set."""

    def __init__(self, threshold: Fraction) -> None:
        self._threshold = threshold
        growth_factor = max(1 / threshold, Fraction(5, 4))
        self._tops = [1]
        while self._tops[-1] < 2**31:
            self._tops.append(math.ceil(self._tops[-1] * growth_factor))
        self._distances = [
            math.floor(max_size * (1 - threshold) / threshold)
            for max_size in self._tops
        ]

    def cell_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(band, spare, keys)`` for each of the one or two bands in which a set may have matches.

        The band's distance is the maximum number of cells in which similar sets can differ. By the
        pigeonhole principle, if both sets sort their cells the same way and keep distance + 1 of
        them, they share at least one cell (prefix filtering). ``spare`` is the number of keys that
        can safely be dropped. Empty cells, which any set may have, sort last and are included only
        when there are too few non-empty cells.
        """
        min_match_size = -(
            -len(shingles) * self._threshold.numerator // self._threshold.denominator
        )
        for band in range(
            bisect_left(self._tops, min_match_size),
            bisect_left(self._tops, len(shingles)) + 1,
        ):
            prefix_length = self._distances[band] + 1
            cells = np.zeros(prefix_length * 13 // 10 + 6, np.uint64)
            np.bitwise_xor.at(cells, (shingles % len(cells)).view(np.int64), shingles)
            keys = cells + np.arange(
                band << 32, (band << 32) + len(cells), dtype=np.uint64
            )
            selected_keys = keys[cells != 0]
            if len(selected_keys) < prefix_length:
                selected_keys = np.concatenate(
                    [
                        selected_keys,
                        keys[cells == 0][: prefix_length - len(selected_keys)],
                    ]
                )
            yield band, len(selected_keys) - prefix_length, selected_keys


class SetComparator:
    """Compares candidate sets within one task, first by bit sketch and then by exact Jaccard similarity."""

    def __init__(self, shingle_sets: list[np.ndarray], threshold: Fraction) -> None:
        self._sets = shingle_sets
        self._least, self._whole = threshold.as_integer_ratio()
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        n_bits = 64 * math.ceil(self._sizes.mean() / 16)
        parities = (
            np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits) & 1
            for shingles in shingle_sets
        )
        self._sketches = np.array([np.packbits(parity) for parity in parities]).view(
            np.uint64
        )

    def sift(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Hamming distance from ``query`` does not rule out a match."""
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[query]
        ).sum(axis=1, dtype=np.int64)
        pair_sizes = self._sizes[query] + self._sizes[candidates]
        return candidates[
            distances * (self._whole + self._least)
            <= pair_sizes * (self._whole - self._least)
        ]

    def link(self, left: int, right: int) -> float | None:
        """Return the exact Jaccard similarity of two sets, or None if it is below the threshold."""
        merged = np.sort(
            np.concatenate([self._sets[left], self._sets[right]]), kind="stable"
        )
        overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
        union_size = len(merged) - overlap
        return (
            overlap / union_size
            if overlap * self._whole >= union_size * self._least > 0
            else None
        )
