"""Executor-side training steps for ``grouped_forests``, each over a bounded number of rows or nodes.

A *key* packs a tree number and a node number into one integer. A *visit* is a row from a tree's
bootstrap sample, paired with the node it has reached.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pandas as pd
import pyarrow as pa

from modelwatch.operators.node_counts import NodeCounter, take_unchecked
from modelwatch.scaling.packing import pack, unpack

COUNTS = ("n_samples", "n_fraud", "left_samples", "left_fraud")

ColumnArrays = Mapping[str, np.ndarray]

_VISITS_AT_ONCE = 100_000
_BLOCKS_AT_ONCE = 8
_NODES_PER_ROW = 256
_GAIN_STEPS = 2**40
_NODE_BITS = 0xFFFFFFFF


@dataclass(frozen=True)
class TreeGrowthSteps:
    """Steps to grow trees up to ``max_depth``. A subtree of at most ``small_node`` samples is built in one task."""

    counter: NodeCounter
    max_depth: int
    small_node: int

    def count(
        self, batches: Iterable[pa.RecordBatch], depth: int
    ) -> Iterator[pa.RecordBatch]:
        """Compute histograms for the large nodes at ``depth``. Each block includes its model's ``splits``."""
        for fit, splits, blocks in self._by_model(batches):
            keys, sizes = self._open_children(splits)
            keys = keys[(sizes > self.small_node) & (keys & _NODE_BITS >= 2**depth - 1)]
            frontier = _Frontier(
                splits, np.sort(keys) if depth else np.arange(self.counter.trees) << 32
            )
            for block_group in batched(blocks, _BLOCKS_AT_ONCE):
                for tree, key_slice in frontier.trees():
                    candidates, counts = (
                        self.counter.candidates(frontier.keys[key_slice], fit["width"]),
                        0,
                    )
                    for block in block_group:
                        nodes, *samples = self._visits(frontier, block, tree)
                        counts += self.counter.histograms(
                            candidates, block, nodes - key_slice.start, *samples
                        )
                    chunks = [
                        slice(i, i + _NODES_PER_ROW)
                        for i in range(0, len(counts), _NODES_PER_ROW)
                    ]
                    yield _build_packed_batch(
                        fit,
                        keys=[frontier.keys[key_slice][chunk] for chunk in chunks],
                        packed=[pack(counts[chunk]) for chunk in chunks],
                    )

    def choose(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the partial histograms from all blocks and select the best split for each node."""
        counts = np.int64(0)
        for batch in batches:
            (metadata,) = batch.drop_columns("packed").slice(0, 1).to_pylist()
            for packed in batch["packed"]:
                counts = counts + unpack(packed.as_py(), np.int32)
        keys = np.array(metadata["keys"])
        candidates = self.counter.candidates(keys, metadata["width"])
        counts = counts.reshape(*candidates.shape, 2, self.counter.max_bins)
        yield _build_splits_batch(
            metadata["fit_id"], self._best_splits(keys, candidates, counts)
        )

    def hand_over(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Group visits to small nodes by ``bundle``: nodes of one tree totaling under ``2 * small_node`` rows."""
        for fit, splits, blocks in self._by_model(batches):
            keys, sizes = self._open_children(splits)
            is_small = (sizes > 0) & (sizes <= self.small_node)
            order = np.argsort(keys[is_small])
            frontier = _Frontier(splits, keys[is_small][order])
            sizes = sizes[is_small][order]
            for block in blocks:
                for tree, key_slice in frontier.trees():
                    bundle_ids = (
                        np.cumsum(sizes[key_slice]) - sizes[key_slice]
                    ) // self.small_node
                    starts = (
                        key_slice.start + np.unique(bundle_ids, return_index=True)[1]
                    )
                    nodes, rows, weights = self._visits(frontier, block, tree)
                    # Downcast because NumPy uses radix sort for narrow integers, which is much faster.
                    sort_keys = (nodes - key_slice.start).astype(
                        np.min_scalar_type(len(bundle_ids))
                    )
                    order = sort_keys.argsort(kind="stable")
                    nodes, rows = nodes[order], rows[order]
                    visits = np.empty(len(rows), self._visit_type(fit["width"]))
                    visits["node_no"], visits["weight"] = (
                        frontier.keys[nodes] & _NODE_BITS,
                        weights[order],
                    )
                    visits["label"], visits["bins"] = block["label"][rows], block[
                        "bins"
                    ].take(rows, axis=0)
                    parts = np.split(visits, np.searchsorted(nodes, starts[1:]))
                    yield _build_packed_batch(
                        fit,
                        bundle=frontier.keys[starts],
                        packed=[pack(part) for part in parts],
                    )

    def finish_bundle(self, parts: pa.Table) -> pa.Table:
        """Build the subtrees rooted at the nodes of one bundle and return their splits."""
        fit_id, width, bundle_key = (
            parts[name][0].as_py() for name in ("fit_id", "width", "bundle")
        )
        dtype = self._visit_type(width)
        visits = _columns(
            np.concatenate([unpack(part.as_py(), dtype) for part in parts["packed"]])
        )
        nodes, node_numbers = pd.factorize(visits["node_no"].astype(np.int64))
        keys = bundle_key >> 32 << 32 | node_numbers
        rows = np.arange(len(nodes))
        return pa.Table.from_batches(
            self._finish(fit_id, keys, visits, nodes, rows, visits["weight"])
        )

    def finish_lanes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield all splits of the trees assigned to a ``lane``, for each model whose data fits in one block."""
        for row in _iter_single_row_batches(batches):
            (lane,) = row.to_pylist()
            block = self._block(row)
            trees = np.arange(lane["lane"], self.counter.trees, lane["lanes"])
            for tree_group in map(
                np.array, batched(trees, max(1, _VISITS_AT_ONCE // len(block["draw"])))
            ):
                weights = self.counter.bootstrap(block["draw"], tree_group, whole=True)
                nodes, rows = np.nonzero(weights)
                yield from self._finish(
                    lane["fit_id"],
                    tree_group << 32,
                    block,
                    nodes,
                    rows,
                    weights[nodes, rows],
                )

    def _finish(
        self,
        fit_id: int,
        keys: np.ndarray,
        block: ColumnArrays,
        nodes: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Grow subtrees breadth-first from nodes whose visits are all local to this task."""
        bins = block["bins"]
        width = block["bins"].shape[1]
        while len(keys):
            candidates = self.counter.candidates(keys, width)
            counts = self.counter.histograms(candidates, block, nodes, rows, weights)
            splits = self._best_splits(keys, candidates, counts)
            yield _build_splits_batch(fit_id, splits)
            child_keys, sizes = map(np.ravel, self._open_children(splits))
            keys = child_keys[sizes > 0]
            child_indices = np.where(sizes > 0, np.cumsum(sizes > 0) - 1, -1)
            goes_right = (
                take_unchecked(bins, rows * width + splits["feature_no"][nodes])
                > splits["cut_no"][nodes]
            )
            nodes = child_indices[2 * nodes + goes_right]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            rows = rows[active]
            weights = weights[active]

    def _best_splits(
        self, keys: np.ndarray, candidates: np.ndarray, counts: np.ndarray
    ) -> ColumnArrays:
        """Return each node's highest-gain split, with ``feature_no`` set to -1 if no gain is positive.

        When several thresholds split a node's rows identically, the middle one is used. Ties between
        features go to the last candidate, which breaks them randomly.
        """
        cum_frauds = counts[:, :, 1].cumsum(-1, np.float64)
        cum_samples = counts[:, :, 0].cumsum(-1, np.float64) + cum_frauds
        samples = cum_samples[:, :1, -1:]
        frauds = cum_frauds[:, :1, -1:]
        # Gain is the relative decrease in the node's Gini impurity.
        gain = np.square(cum_frauds * samples - cum_samples * frauds)
        gain /= np.maximum(
            1, cum_samples * (samples - cum_samples) * frauds * (samples - frauds)
        )
        quantized_gain = np.ceil(gain * _GAIN_STEPS).reshape(len(keys), -1)
        nodes = np.arange(len(keys))
        best_idx = quantized_gain.shape[1] - 1 - quantized_gain[:, ::-1].argmax(axis=1)
        candidate, last_bin = np.divmod(best_idx, self.counter.max_bins)
        left_samples = cum_samples[nodes, candidate, last_bin]
        left_fraud = cum_frauds[nodes, candidate, last_bin]
        first_bin = (cum_samples[nodes, candidate] < left_samples[:, None]).sum(axis=1)
        should_split = (quantized_gain[nodes, best_idx] > 0) & (self.max_depth > 0)
        stats = samples.ravel(), frauds.ravel(), left_samples, left_fraud
        return {
            "tree_no": keys >> 32,
            "node_no": keys & _NODE_BITS,
            "feature_no": np.where(
                should_split, candidates[nodes, candidate], -1
            ).astype(np.int32),
            "cut_no": ((first_bin + last_bin) // 2).astype(np.int32),
            **{name: stat.astype(np.int64) for name, stat in zip(COUNTS, stats)},
        }

    def _open_children(self, splits: ColumnArrays) -> tuple[np.ndarray, np.ndarray]:
        """Return both children's keys and sample counts. The count is 0 if a child is pure or at max depth."""
        samples, frauds, left_samples, left_fraud = (splits[name] for name in COUNTS)
        child_numbers = 2 * splits["node_no"][:, None] + [1, 2]
        sizes = np.column_stack([left_samples, samples - left_samples])
        frauds = np.column_stack([left_fraud, frauds - left_fraud])
        is_splittable = (
            (frauds > 0) & (frauds < sizes) & (child_numbers < 2**self.max_depth - 1)
        )
        is_splittable &= splits["feature_no"][:, None] >= 0
        return splits["tree_no"][:, None] << 32 | child_numbers, sizes * is_splittable

    def _by_model(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[dict, ColumnArrays, Iterator[ColumnArrays]]]:
        """Group consecutive blocks by model, yielding its ID and width, its current splits, and the blocks."""
        for _, group in groupby(
            _iter_single_row_batches(batches), lambda row: row["fit_id"][0].as_py()
        ):
            first_row = next(group)
            structs = first_row["splits"].flatten()
            splits = {
                field.name: column.to_numpy()
                for field, column in zip(structs.type, structs.flatten())
            }
            blocks = (self._block(row) for rows in ([first_row], group) for row in rows)
            yield first_row.select(["fit_id", "width"]).to_pylist()[0], splits, blocks

    def _block(self, row: pa.RecordBatch) -> ColumnArrays:
        dtype = self.counter.row_type(row["width"][0].as_py())
        return _columns(np.frombuffer(row["packed"][0].as_buffer(), dtype))

    def _visits(
        self, frontier: _Frontier, block: ColumnArrays, tree: int
    ) -> tuple[np.ndarray, ...]:
        """Return the node index, row index and weight of each sampled row that reaches this tree's frontier."""
        (weights,) = self.counter.bootstrap(
            block["draw"], np.array([tree]), whole=False
        )
        nodes, rows = frontier.reach(block["bins"], tree, np.flatnonzero(weights > 0))
        return nodes, rows, weights[rows]

    def _visit_type(self, width: int) -> np.dtype:
        bins_dtype = self.counter.row_type(width)["bins"]
        return np.dtype(
            [
                ("node_no", np.int32),
                ("weight", np.uint8),
                ("label", np.uint8),
                ("bins", bins_dtype),
            ]
        )


class _Frontier:
    """Routes rows from the tree roots to the nodes given by ``keys``, which must be sorted ascending.

    The ancestor splits, the frontier nodes, and one sentinel for all other paths share a single index space.
    """

    def __init__(self, splits: ColumnArrays, keys: np.ndarray) -> None:
        ancestors, level_keys = [keys[:0]], keys
        while len(level_keys := level_keys[level_keys & _NODE_BITS > 0]):
            level_keys = np.unique(
                level_keys >> 32 << 32 | ((level_keys & _NODE_BITS) - 1) // 2
            )
            ancestors.append(level_keys)
        split_keys = splits["tree_no"] << 32 | splits["node_no"]
        ancestor_idx = np.flatnonzero(np.isin(split_keys, np.concatenate(ancestors)))
        self.keys, self._splits = keys, len(ancestor_idx)
        self._index = pd.Index(np.concatenate([split_keys[ancestor_idx], keys]))
        children = self._index.get_indexer(
            ((split_keys + splits["node_no"])[ancestor_idx, None] + [1, 2]).ravel()
        )
        terminals = np.arange(len(ancestor_idx), len(self._index) + 1)
        self._children = np.concatenate(
            [np.where(children < 0, terminals[-1], children), terminals.repeat(2)]
        )
        self._feature = np.concatenate(
            [splits["feature_no"][ancestor_idx], 0 * terminals]
        )
        self._cut = np.pad(splits["cut_no"][ancestor_idx], (0, len(terminals)))

    def trees(self) -> Iterator[tuple[int, slice]]:
        """Return each tree that has frontier nodes, paired with its slice of ``keys``."""
        trees, starts = np.unique(self.keys >> 32, return_index=True)
        return zip(trees.tolist(), map(slice, starts, [*starts[1:], len(self.keys)]))

    def reach(
        self, bins: np.ndarray, tree: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``keys`` and the row index for each row that reaches this tree's frontier."""
        nodes = np.full(len(rows), self._index.get_loc(tree << 32))
        offsets = rows * bins.shape[1]
        results = []
        while active_count := np.count_nonzero(nodes < self._splits):
            if 3 * active_count < 2 * len(nodes):
                done = np.flatnonzero(nodes >= self._splits)
                active = np.flatnonzero(nodes < self._splits)
                results.append((nodes[done], rows[done]))
                nodes = nodes[active]
                rows = rows[active]
                offsets = offsets[active]
            goes_right = take_unchecked(
                bins, offsets + take_unchecked(self._feature, nodes)
            ) > take_unchecked(self._cut, nodes)
            nodes = take_unchecked(self._children, 2 * nodes + goes_right)
        nodes, rows = map(np.concatenate, zip(*results, (nodes, rows)))
        reached = np.flatnonzero(nodes < len(self._index))
        return nodes[reached] - self._splits, rows[reached]


def _iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(offset, 1) for batch in batches for offset in range(len(batch)))


def _columns(records: np.ndarray) -> ColumnArrays:
    return {name: np.ascontiguousarray(records[name]) for name in records.dtype.names}


def _build_packed_batch(
    fit: dict, *, packed: list[bytes], **extra_cols: Iterable
) -> pa.RecordBatch:
    constant_cols = {name: np.full(len(packed), value) for name, value in fit.items()}
    return pa.record_batch({**constant_cols, **extra_cols, "packed": packed})


def _build_splits_batch(fit_id: int, splits: ColumnArrays) -> pa.RecordBatch:
    feature = pa.array(splits["feature_no"], mask=splits["feature_no"] < 0)
    return pa.record_batch(
        {"fit_id": np.full(len(feature), fit_id), **splits, "feature_no": feature}
    )
