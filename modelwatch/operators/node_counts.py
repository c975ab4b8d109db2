"""Executor-side array operations for ``grouped_forests``: binning rows and building per-node histograms.

Split selection happens elsewhere. Bootstrap weights and candidate features are derived from hashes of
a row's random draw and a node's key, so they are deterministic across tasks and task retries.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Metadata columns on both rows and cuts: the fit ID and how that fit's work is partitioned.
FIT = ("fit_id", "blocks", "lanes")

# Poisson(1) CDF in units of 2**-16, which determines how many times a tree samples a row.
_POISSON = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(8)])
_TIMES_DRAWN = np.searchsorted(_POISSON, np.arange(2**16)).astype(np.uint8)

_BYTES_AT_ONCE = 32 * 1024**2


@dataclass(frozen=True)
class NodeCounter:
    """Histogram builder for forests of ``trees`` trees, with at most ``max_bins`` bins per feature."""

    trees: int
    max_bins: int
    seed: int

    def pack(self, rows: pa.Table, cuts: pa.Table) -> pa.Table:
        """Bin a single-block model's rows and serialize them into the ``packed`` column of one row."""
        metadata = rows.select(FIT).slice(0, 1)
        edges = cuts.sort_by("feature_no")["cuts"].to_pylist()
        packed = [self._binned(rows, edges).tobytes()] if len(rows) else []
        widths = pa.array([len(edges)] * len(metadata), pa.int64())
        return metadata.append_column("width", widths).append_column(
            "packed", pa.array(packed, pa.binary())
        )

    def pack_parts(
        self,
        batches: Iterable[pa.RecordBatch],
        cuts: Mapping[int, Sequence[Sequence[float]]],
    ) -> Iterator[pa.RecordBatch]:
        """Bin the batches using each model's ``cuts`` and yield serialized parts for each ``block``.

        Batches are buffered before partitioning, because a single batch would yield only a few rows per block.
        """
        buffered_rows = defaultdict(list)
        buffered_bytes = 0
        for batch in batches:
            fit_ids = batch["fit_id"].to_numpy()
            for fit_id in np.unique(fit_ids).tolist():
                rows = pa.Table.from_batches([batch.filter(fit_ids == fit_id)])
                binned = self._binned(rows, cuts[fit_id])
                buffered_rows[fit_id, rows["blocks"][0].as_py()].append(binned)
                buffered_bytes += binned.nbytes
            if buffered_bytes >= _BYTES_AT_ONCE:
                yield from _partition_into_blocks(buffered_rows)
                buffered_rows = defaultdict(list)
                buffered_bytes = 0
        yield from _partition_into_blocks(buffered_rows)

    def bootstrap(
        self, draws: np.ndarray, trees: np.ndarray, whole: bool
    ) -> np.ndarray:
        """Return bootstrap weights per tree and row.

        If the rows are the ``whole`` dataset, a tree with an empty sample uses every row once.
        """
        weights = take_unchecked(
            _TIMES_DRAWN, self._hashed(trees, draws).view(np.uint16)[:, ::4]
        )
        if whole:
            weights[~weights.any(axis=1)] = 1
        return weights

    def candidates(self, keys: np.ndarray, width: int) -> np.ndarray:
        """Sample ``ceil(sqrt(width))`` candidate split features for each node."""
        return np.argsort(self._hashed(~keys, np.arange(width)))[
            :, : math.ceil(math.sqrt(width))
        ]

    def row_type(self, width: int) -> np.dtype:
        bin_type = np.min_scalar_type(self.max_bins - 1)
        return np.dtype(
            [("draw", np.int64), ("label", np.uint8), ("bins", bin_type, (width,))]
        )

    def histograms(
        self,
        candidates: np.ndarray,
        block: Mapping[str, np.ndarray],
        node_indices: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute weighted counts of ``rows`` by node, candidate feature, class and bin.

        ``node_indices`` gives each row's node as an index into ``candidates``.
        """
        bins = block["bins"]
        shape = (len(candidates), 2, self.max_bins)
        offsets = (
            2 * node_indices + take_unchecked(block["label"], rows)
        ) * self.max_bins
        row_starts = rows * bins.shape[1]
        counts = np.empty((*candidates.shape, *shape[1:]), np.int32)
        weights = weights.astype(np.float64)
        for candidate_index, feature in enumerate(candidates.T):
            cell_indices = offsets + take_unchecked(
                bins, row_starts + take_unchecked(feature, node_indices)
            )
            counts[:, candidate_index] = np.bincount(
                cell_indices, weights, math.prod(shape)
            ).reshape(shape)
        return counts

    def _binned(self, rows: pa.Table, cuts: Sequence[Sequence[float]]) -> np.ndarray:
        """Map feature values to bin indices. Cut ``b`` is the inclusive upper edge of bin ``b``."""
        values = (
            rows["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), len(cuts))
        )
        binned = np.empty(len(rows), self.row_type(len(cuts)))
        binned["draw"], binned["label"] = (
            rows["draw"].to_numpy(),
            rows["label"].to_numpy(),
        )
        for feature_index, edges in enumerate(cuts):
            binned["bins"][:, feature_index] = np.searchsorted(
                edges, values[:, feature_index]
            )
        return binned

    def _hashed(self, row_keys: np.ndarray, column_keys: np.ndarray) -> np.ndarray:
        """Return a matrix of 64-bit hashes, each determined only by the seed, row key and column key."""
        row_seeds = _splitmix64(
            _splitmix64(row_keys.astype(np.uint64)) + np.uint64(self.seed % 2**64)
        )
        return _splitmix64(row_seeds[:, None] + column_keys.astype(np.uint64))


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the flattened ``values`` at ``indices``, which must be valid as the costly bounds check is skipped."""
    return values.take(indices, mode="clip")


def _partition_into_blocks(
    held: Mapping[tuple[int, int], Sequence[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Partition the binned rows in ``held``, keyed by fit ID and block count, into one part per block."""
    for (fit_id, num_blocks), chunks in held.items():
        binned = np.concatenate(chunks)
        block_ids = binned["draw"] % num_blocks
        blocks, sizes = np.unique(block_ids, return_counts=True)
        offsets = (np.append(0, np.cumsum(sizes)) * binned.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(binned.take(block_ids.argsort()).tobytes()),
        ]
        yield pa.record_batch(
            {
                "fit_id": np.full(len(blocks), fit_id),
                "width": np.full(len(blocks), binned["bins"].shape[1]),
                "block": blocks,
                "packed": pa.Array.from_buffers(pa.binary(), len(blocks), buffers),
            }
        )


def _splitmix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function (Steele et al., 2014)."""
    numbers = (numbers ^ numbers >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ numbers >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ numbers >> np.uint64(31)
