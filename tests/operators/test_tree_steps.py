"""Tests for the shuffle size of histograms for large models."""

import numpy as np
import pyarrow as pa

from modelwatch.operators.node_counts import NodeCounter
from modelwatch.operators.tree_steps import COUNTS, TreeGrowthSteps


def test_block_histograms_are_aggregated_per_task_before_shuffle():
    steps = TreeGrowthSteps(NodeCounter(trees=3, max_bins=32, seed=0), 1, 0)
    rng = np.random.default_rng(0)
    rows = np.zeros(800, steps.counter.row_type(4))
    rows["draw"], rows["bins"] = np.arange(800), rng.integers(0, 32, (800, 4))
    rows["label"] = rows["bins"].sum(axis=1) > 62
    split_type = pa.struct(
        dict.fromkeys(
            ["tree_no", "node_no", "feature_no", "cut_no", *COUNTS], pa.int64()
        )
    )
    packed = [block.tobytes() for block in np.split(rows, 8)]
    null_splits = pa.nulls(8, pa.list_(split_type))
    blocks = pa.record_batch(
        {"fit_id": [0] * 8, "width": [4] * 8, "packed": packed, "splits": null_splits}
    )
    histograms = list(steps.count([blocks], depth=0))
    assert sum(map(len, histograms)) == 3

    single_block = {
        "fit_id": 0,
        "width": 4,
        "lane": 0,
        "lanes": 1,
        "packed": rows.tobytes(),
    }
    (expected,) = steps.finish_lanes([pa.RecordBatch.from_pylist([single_block])])
    assert [
        next(steps.choose([counts])).to_pylist()[0] for counts in histograms
    ] == expected.to_pylist()
