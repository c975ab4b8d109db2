"""An inverted index of unit vectors with product-quantised residuals (IVF-PQ).

Follows Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011). Each
vector is assigned to the inverted list of its nearest centre. The residual from that centre is
split into subvectors, and each subvector is stored as the index of its nearest codeword.

The sample size limits how many centres can be trained. To keep lists short beyond that limit, each
cluster is subdivided by a second-level quantiser of *offsets* shared by all centres, so the number
of lists is the number of centres times the number of offsets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SUBSPACE_WIDTH = 4
CODEWORDS = 256
CODEBOOK_ROWS = 16 * CODEWORDS

_K_MEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 1024


class IndexShape(NamedTuple):
    """An inverted list count, given as the number of ``centres`` and the number of ``offsets`` per centre."""

    centres: int
    offsets: int = 1


@dataclass(frozen=True)
class Quantizer:
    """A two-level coarse quantiser with product quantisation codebooks.

    ``centres`` and ``offsets`` have shape (count, dimension), and ``codebooks`` has shape
    (subspace, codeword, dimension). List ids are ordered by centre, then by offset.
    """

    centres: np.ndarray
    offsets: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, index_shape: IndexShape, rng: np.random.Generator
    ) -> Quantizer:
        """Fit on a shuffled sample of vectors whose dimension is a multiple of ``SUBSPACE_WIDTH``.

        Codebooks are trained on the first ``CODEBOOK_ROWS`` vectors. Inaccurate codes slow down the
        search but never cause a missed match.
        """
        centres = _fit_k_means(sample, index_shape.centres, rng)
        residuals = sample - centres[_find_nearest_centres(sample, centres)]
        offsets = _fit_k_means(residuals, index_shape.offsets, rng)
        codebook_sample = residuals[:CODEBOOK_ROWS]
        subspaces = _split_subspaces(
            codebook_sample - offsets[_find_nearest_centres(codebook_sample, offsets)]
        )
        return cls(
            centres,
            offsets,
            np.stack(
                [_fit_k_means(subvectors, CODEWORDS, rng) for subvectors in subspaces]
            ),
        )

    def nearest_lists(self, vectors: np.ndarray, probes: IndexShape) -> np.ndarray:
        """Return list ids for the nearest offsets of each vector's nearest centres, assigned list first."""
        return np.hstack(
            [
                len(self.offsets) * centre_ids[:, None]
                + self._by_offset(vectors, centre_ids)[:, : probes.offsets]
                for centre_ids in _rank_centres_by_distance(vectors, self.centres)[
                    :, : probes.centres
                ].T
            ]
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes within its list, and its Euclidean reconstruction error."""
        subspaces = _split_subspaces(vectors - self._origins(list_ids))
        codes = np.stack(
            [
                _find_nearest_centres(subvectors, codebook)
                for subvectors, codebook in zip(subspaces, self.codebooks, strict=True)
            ]
        )
        errors = subspaces - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact queries to one list's encoded vectors using lookup tables.

        The result has one row per encoded vector and one column per query.
        """
        squared_distances = np.zeros((len(codes), len(queries)), np.float32)
        subspaces = _split_subspaces(queries - self._origins(list_id))
        for subvectors, codebook, subspace_codes in zip(
            subspaces, self.codebooks, codes.T, strict=True
        ):
            squared_distances += _squared_distances(codebook, subvectors)[
                subspace_codes
            ]
        return np.sqrt(np.maximum(squared_distances, 0))

    def sufficient_probes(
        self,
        sample: np.ndarray,
        min_cosine: float,
        recall: float,
        rng: np.random.Generator,
    ) -> IndexShape:
        """Estimate how many lists to probe to reach ``recall`` for pairs at the similarity threshold.

        Synthetic pairs are built by rotating sampled vectors towards other sampled vectors by exactly
        the threshold angle. ``sample`` should be held out from fitting, because training vectors lie
        unusually close to their centres. A recall of 1 probes every list.
        """
        if recall >= 1:
            return IndexShape(len(self.centres), len(self.offsets))
        queries = sample[rng.integers(len(sample), size=2 * _ROW_BATCH_SIZE)]
        directions = sample[rng.integers(len(sample), size=len(queries))] + rng.normal(
            0, 1e-3, queries.shape
        )
        directions -= queries * (directions * queries).sum(axis=1, keepdims=True)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        neighbours = min_cosine * queries + math.sqrt(1 - min_cosine**2) * directions
        centre_ranks, offset_ranks = np.stack(
            [self._ranks(queries, neighbours), self._ranks(neighbours, queries)], axis=1
        )

        candidates = []
        unreachable_rank = len(self.offsets)
        for max_centre_rank in np.unique(centre_ranks):
            ranks = np.where(
                centre_ranks <= max_centre_rank, offset_ranks, unreachable_rank
            ).min(axis=0)
            if (
                max_offset_rank := np.quantile(ranks, recall, method="higher")
            ) < unreachable_rank:
                candidates.append(
                    IndexShape(int(max_centre_rank) + 1, int(max_offset_rank) + 1)
                )
        return min(candidates, key=math.prod)

    def _ranks(
        self, queries: np.ndarray, neighbours: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based ranks of each neighbour's centre and offset in its query's probe order."""
        centre_ids, offset_ids = np.divmod(
            self.nearest_lists(neighbours, IndexShape(1)), len(self.offsets)
        )
        return (
            (_rank_centres_by_distance(queries, self.centres) == centre_ids).argmax(
                axis=1
            ),
            (self._by_offset(queries, centre_ids[:, 0]) == offset_ids).argmax(axis=1),
        )

    def _by_offset(self, vectors: np.ndarray, centre_ids: np.ndarray) -> np.ndarray:
        return _rank_centres_by_distance(
            vectors - self.centres[centre_ids], self.offsets
        )

    def _origins(self, list_ids: np.ndarray | int) -> np.ndarray:
        centre_ids, offset_ids = divmod(list_ids, len(self.offsets))
        return self.centres[centre_ids] + self.offsets[offset_ids]


def _rank_centres_by_distance(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argsort(_squared_distances(points, centres), axis=1)


def _fit_k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = _find_nearest_centres(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.stack(
            [np.bincount(labels, column, len(centres)) for column in points.T], axis=1
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [_squared_distances(batch, centres).argmin(axis=1) for batch in batches]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    distances = (-2 * left) @ right.T
    distances += (left**2).sum(axis=1)[:, None]
    distances += (right**2).sum(axis=1)
    return distances


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into subvectors, returning an array of shape (subspace, vector, dimension)."""
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).swapaxes(0, 1)
    )
