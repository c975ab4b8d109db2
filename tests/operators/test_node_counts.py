"""Tests for the shuffle size of training rows for large models."""

import numpy as np
import pyarrow as pa

from modelwatch.operators.node_counts import NodeCounter


def test_rows_are_binned_before_shuffle_into_blocks():
    counter = NodeCounter(trees=1, max_bins=32, seed=0)
    bin_edges = {7: [[0.5, 2.5]], 8: [[], [1.5]]}
    rows = [
        {
            "fit_id": fit_id,
            "blocks": 2,
            "draw": -i,
            "label": 1,
            "values": [float(i)] * len(edges),
        }
        for i in range(4)
        for fit_id, edges in bin_edges.items()
    ]
    parts = counter.pack_parts([pa.RecordBatch.from_pylist(rows)], bin_edges)
    actual_bins = {7: {}, 8: {}}
    for part in pa.Table.from_batches(parts).to_pylist():
        assert len(part["packed"]) == 2 * (9 + part["width"])
        binned = np.frombuffer(part["packed"], counter.row_type(part["width"]))
        actual_bins[part["fit_id"]][part["block"]] = sorted(binned["bins"].tolist())
    assert actual_bins == {
        7: {0: [[0], [1]], 1: [[1], [2]]},
        8: {0: [[0, 0], [0, 1]], 1: [[0, 0], [0, 1]]},
    }


def test_pack_parts_merges_batches_into_one_part_per_block():
    counter = NodeCounter(trees=1, max_bins=32, seed=0)
    draws = np.arange(2000)
    constant_cols = {
        "fit_id": [7] * 2000,
        "blocks": [50] * 2000,
        "values": [[1.0]] * 2000,
    }
    table = pa.table({**constant_cols, "draw": draws, "label": draws % 2})
    parts = pa.Table.from_batches(
        counter.pack_parts(table.to_batches(100), {7: [[0.5]]})
    ).to_pylist()
    assert [part["block"] for part in parts] == list(range(50))
    for part in parts:
        binned = np.frombuffer(part["packed"], counter.row_type(1))
        assert sorted(binned["draw"]) == list(range(part["block"], 2000, 50))
