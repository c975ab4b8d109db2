"""Executor-side tree traversal for scoring a batch of rows against their forests.

A node without a feature is a leaf. At an internal node, a row goes left if its value is at most the
threshold, and right otherwise. In a corrupt node table, the child may be missing or the feature unknown;
the row then reaches no leaf, and that tree is excluded from its score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from modelwatch.scaling.packing import pack, unpack

Forest = dict[str, np.ndarray]

# Small batches traverse several trees at once, using arrays that still fit in the CPU cache.
_WALKS_AT_ONCE = 16_384
_PACKED_NODE = np.dtype(
    [
        ("is_root", "?"),
        ("children", "2i4"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("fraud_share", "f8"),
    ]
)


def index_forests(nodes: pa.Table) -> dict[str, Forest]:
    """Index nodes by ``_forest``. ``place`` is the index of a node's feature within a row, or -1 if absent."""
    return {
        key: _index_forest(group) for key, group in nodes.to_pandas().groupby("_forest")
    }


def leaf_sums(
    forests: dict[str, Forest], keys: pa.Array, values: pa.Array
) -> pa.StructArray:
    """Return each row's sum of leaf fraud rates (``total``) and number of leaves reached (``votes``)."""
    encoded_keys = keys.dictionary_encode()
    codes = encoded_keys.indices.fill_null(-1).to_numpy()
    total, votes = np.zeros((2, len(keys)))
    for code, key in enumerate(encoded_keys.dictionary.to_pylist()):
        if key in forests:
            rows = np.flatnonzero(codes == code)
            total[rows], votes[rows] = _traverse_forest(forests[key], values.take(rows))
    return pa.StructArray.from_arrays([total, votes], ["total", "votes"])


def pack_trees(nodes: pa.Table) -> bytes:
    """Index complete trees from one forest and serialize them to compressed bytes."""
    forest = _index_forest(nodes.to_pandas())
    packed = np.zeros(len(nodes) + 1, _PACKED_NODE)
    packed["is_root"][forest.pop("roots")] = True
    for name, column in forest.items():
        packed[name] = column.reshape(packed[name].shape)
    return pack(packed)


def unpack_trees(packed: bytes) -> Forest:
    nodes = unpack(packed, _PACKED_NODE)
    return {
        "roots": np.flatnonzero(nodes["is_root"]),
        **{
            name: nodes[name].astype(np.int64).ravel()
            for name in ("children", "feature")
        },
        **{name: nodes[name].copy() for name in ("threshold", "fraud_share")},
    }


def _index_forest(nodes: pd.DataFrame) -> Forest:
    """Convert one forest's nodes to flat arrays in which each leaf is its own child.

    The arrays end with a sentinel leaf whose fraud rate is NaN, so index -1 represents a missing child.
    """
    nodes = nodes.sort_values(["tree_no", "node_no"])
    index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
    feature = nodes["place"].fillna(0).to_numpy("int64")

    def get_child_indices(child_col: str) -> np.ndarray:
        child_numbers = (
            nodes[child_col]
            .fillna(-1)
            .astype("int64")
            .mask(nodes["place"].isna(), nodes["node_no"])
        )
        child_numbers = child_numbers.mask(feature < 0, -1)
        return np.append(
            index.get_indexer(
                pd.MultiIndex.from_arrays([nodes["tree_no"], child_numbers])
            ),
            -1,
        )

    return {
        "roots": np.flatnonzero(nodes["node_no"] == 0),
        "children": np.column_stack(
            [get_child_indices("right_node"), get_child_indices("left_node")]
        ).ravel(),
        "feature": np.append(feature.clip(0), 0),
        "threshold": np.append(nodes["threshold"].to_numpy(dtype="float64"), np.nan),
        "fraud_share": np.append(nodes["n_fraud"] / nodes["n_samples"], np.nan),
    }


def _traverse_forest(forest: Forest, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    roots, children, feature, threshold = (
        forest[n] for n in ("roots", "children", "feature", "threshold")
    )
    # Leaves also read a row's first value, so pad the array to stay in bounds when rows have no values.
    flat_values = np.append(values.flatten().to_numpy(zero_copy_only=False), np.nan)
    row_offsets = np.arange(len(values)) * ((len(flat_values) - 1) // len(values))
    trees_per_batch = max(1, _WALKS_AT_ONCE // len(values))
    total, votes = np.zeros((2, len(values)))
    for start in range(0, len(roots), trees_per_batch):
        nodes = np.repeat(
            roots[start : start + trees_per_batch, None], len(values), axis=1
        )
        for _ in range(len(feature)):
            next_nodes = children[
                2 * nodes
                + (flat_values[row_offsets + feature[nodes]] <= threshold[nodes])
            ]
            if np.array_equal(next_nodes, nodes):
                break
            nodes = next_nodes
        fraud_rates = forest["fraud_share"][nodes]
        reached_leaf = ~np.isnan(fraud_rates)
        total += np.where(reached_leaf, fraud_rates, 0).sum(axis=0)
        votes += reached_leaf.sum(axis=0)
    return total, votes
