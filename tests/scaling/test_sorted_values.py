"""Check that each task merges a bounded number of values at once."""

import pyarrow as pa

from modelwatch.scaling.sorted_values import SlicedRuns, build_packed_runs
from modelwatch.session import MIN_SLICE_ROWS, block_rows
from tests.conftest import session_settings


def test_long_series_is_merged_in_bounded_slices(spark):
    def count_slice_values(run_slice):
        return run_slice.keys.slice(0, 1).append_column(
            "held", pa.array([int(run_slice.inside.sum())])
        )

    df = spark.range(14_000, numPartitions=2).selectExpr(
        "0 AS model", "double(id) AS value"
    )
    with session_settings(spark, {MIN_SLICE_ROWS: 100}):
        sliced_runs = SlicedRuns(build_packed_runs(df, ["model"], ["value"]), ["model"])
        sizes = [
            row.held
            for row in sliced_runs.measure(
                count_slice_values, {"held": "bigint"}
            ).collect()
        ]
        assert sum(sizes) == 14_000 and max(sizes) <= 4 * block_rows(spark)
