"""Exact order statistics for many features and groups, using one shuffle of bounded-size chunks.

Unpivoting the features and sorting them with a window gives the same results, but costs a hash
probe, a shuffled row and a row comparison per value. Instead:

1. Each scan task sorts its columns and emits *runs*: arrays of distinct values with counts.
   Duplicate values are pre-aggregated into one entry before the shuffle.
2. A *series* (one feature of one group) too large for a task is range-partitioned into slices.
   Each sample is sent only to the slices where it has values, along with its counts below and
   above each slice, so the cost stays linear regardless of the number of samples.
3. Slices are shuffled into bounded-size bundles, which tasks merge and aggregate one at a time.
   Many small series, such as per-merchant ones, share a bundle; each slice of a large one gets its own.

The caller then combines the per-slice partial results with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    lead,
    lit,
    pmod,
    rand,
    sequence,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from modelwatch.functions.values import as_ddl, prevent_filter_pushdown
from modelwatch.scaling import run_arrays
from modelwatch.scaling.features import FEATURE_NO, feature_array
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.ordered import (
    SAMPLES_PER_SLICE,
    count_below,
    compute_slice_boundaries,
)
from modelwatch.scaling.run_arrays import Slices, pack
from modelwatch.scaling.scratch import materialize
from modelwatch.session import block_rows, task_count

# Pickle run_arrays by value so it ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(run_arrays)

MOMENTS = {"weight": "bigint", "mean": "double", "squares": "double"}

_INFINITY = float("inf")


def build_packed_runs(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    points: int | None = None,
) -> DataFrame:
    """Build and materialize the sorted runs for each key and feature.

    If ``points`` is set, runs are downsampled to that length, which underestimates the CDF by
    less than ``1 / points``.
    """
    run_types = {
        FEATURE_NO: "int",
        "values": "array<double>",
        "counts": "array<bigint>",
    }
    schema = as_ddl({**dict(rows.select(*keys).dtypes), **run_types})
    pack_batches = partial(
        pack, buffer_rows=block_rows(rows.sparkSession), points=points
    )
    runs = rows.select(*keys, feature_array(features).alias("cells")).mapInArrow(
        pack_batches, schema
    )
    return materialize(runs.withColumn("length", size("values")), long_rows=True)


class SlicedRuns:
    """Runs range-partitioned into task-sized ``pieces``. ``cuts`` is None if no series needed splitting.

    The ``samples`` columns identify the samples that are processed together within a group.
    """

    def __init__(
        self, runs: DataFrame, by: Sequence[str], samples: Sequence[str] = ()
    ) -> None:
        self.series = [*by, FEATURE_NO]
        self.samples = list(samples)
        slice_size = 2 * block_rows(runs.sparkSession)
        lengths = runs.groupBy(*self.series).agg(F.sum("length").alias("length"))
        total_length, max_length = (
            n or 0 for n in lengths.agg(F.sum("length"), F.max("length")).first()
        )
        self._bundles = 1 + total_length // (slice_size // 4)
        if max_length > 2 * slice_size:
            self.cuts = _sample_slice_boundaries(runs, self.series, slice_size)
            self.most_cuts = self.cuts.rows.agg(F.max(size("_cuts"))).first()[0] or 0
            self.pieces = materialize(self._cut(runs), long_rows=True)
        else:
            self.cuts = None
            self.pieces = runs.withColumns(
                {"lo": lit(-_INFINITY), "hi": lit(_INFINITY)}
            )

    @cached_property
    def occupied(self) -> DataFrame:
        """Return one row per sample and non-empty slice, for the series that were split.

        Of a sample's ``total`` values, ``below`` counts those in earlier slices and ``upto`` also
        includes this slice. ``mass`` sums the latter values, relative to the series' first boundary.
        """
        keys = [*self.series, *self.samples]
        sample_window = Window.partitionBy(*keys)
        ordered_window = sample_window.orderBy("slice")
        window_cols = {
            "upto": F.sum("held").over(ordered_window),
            "mass": F.sum("mass").over(ordered_window),
            "total": F.sum("held").over(sample_window),
            "next_slice": lead("slice").over(ordered_window),
        }
        grouped = self.pieces.filter(col("mass").isNotNull()).groupBy(*keys, "slice")
        totals = grouped.agg(
            F.sum("held").alias("held"), F.sum("mass").alias("mass")
        ).withColumns(window_cols)
        return materialize(totals.withColumn("below", col("upto") - col("held")))

    def measure(
        self,
        func: Callable[[Slices], pa.Table],
        result_types: Mapping[str, str],
        extra_slices: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to every slice, returning the series keys and the columns in ``result_types``.

        ``extra_slices`` has the same schema as ``occupied`` and assigns samples to additional slices.
        """
        series = self.series
        samples = self.samples
        runs = self.pieces
        if self.cuts is not None:
            visited = (
                self.occupied
                if extra_slices is None
                else self.occupied.unionByName(extra_slices)
            )
            sentinel_runs = _stand_ins(
                self.cuts.attach(visited, series), [*series, *samples]
            )
            runs = _merge_boundary_runs(runs.drop("held", "mass")).unionByName(
                sentinel_runs
            )

        def aggregate_bundle(table: pa.Table) -> pa.Table:
            return func(Slices(table, series, samples))

        slice_hash = xxhash64(*series, "hi")
        is_unsplit = (col("lo") == -_INFINITY) & (col("hi") == _INFINITY)
        bundle = (
            when(is_unsplit, pmod(slice_hash, lit(self._bundles)))
            .otherwise(slice_hash)
            .alias("bundle")
        )
        return (
            runs.select(bundle, *series, *samples, "lo", "hi", "values", "counts")
            .repartition(
                min(self._bundles, 2 * task_count(runs.sparkSession)), "bundle"
            )
            .groupBy("bundle")
            .applyInArrow(
                aggregate_bundle,
                as_ddl({**dict(runs.select(*series).dtypes), **result_types}),
            )
        )

    def _cut(self, runs: DataFrame) -> DataFrame:
        """Split runs at slice boundaries, so each output run belongs to a single ``slice``."""
        values, start = col("values"), col("start")
        max_run_length = runs.agg(F.max("length")).first()[0]

        last_idx = when(col("_cuts").isNull(), 0).otherwise(col("length") - 1)
        entries = self.cuts.attach(runs, self.series, "left").withColumn(
            "start", explode(sequence(lit(0), last_idx))
        )
        with_slice = count_below(
            entries, "_cuts", values[start], "slice", self.most_cuts
        ).withColumns(_slice_bounds())
        is_run_start = (start == 0) | (get(values, start - 1) <= col("lo"))
        run_starts = with_slice.withColumn(
            "opens_run", prevent_filter_pushdown(is_run_start)
        ).filter("opens_run")
        spans = count_below(
            run_starts, "values", col("hi"), "end", max_run_length, or_equal=True
        )
        arrays = {
            name: F.slice(name, start + 1, col("end") - start)
            for name in ("values", "counts")
        }
        split_runs = spans.withColumns({**arrays, "origin": get("_cuts", 0)})
        count_sql = "aggregate(counts, 0L, (a, b) -> a + b) AS held"
        sum_sql = "aggregate(zip_with(values, counts, (x, n) -> (x - origin) * n), 0D, (a, b) -> a + b) AS mass"
        return split_runs.select(
            *self.series,
            *self.samples,
            "slice",
            "lo",
            "hi",
            *arrays,
            expr(count_sql),
            expr(sum_sql),
        )


def with_pooled_moments(slice_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each slice's ``mean`` with the pooled mean for its keys and recenter ``squares`` on it."""
    window = Window.partitionBy(*keys)
    weight = col("weight")
    mean = col("mean")
    pooled_mean = try_divide(
        F.sum(weight * mean).over(window), F.sum(weight).over(window)
    )
    sum_squares = col("squares") + weight * F.pow(mean - pooled_mean, 2)
    return slice_stats.withColumns({"mean": pooled_mean, "squares": sum_squares})


def _sample_slice_boundaries(
    runs: DataFrame, series: Sequence[str], slice_size: int
) -> LookupTable:
    """Compute ascending boundaries ``_cuts`` for large series by sampling their runs at a fixed stride."""
    values = col("values")
    length = col("length")
    offset = col("first")
    stride = max(1, slice_size // SAMPLES_PER_SLICE)
    with_offset = runs.withColumn("first", (rand(seed=0) * stride).cast("int")).filter(
        offset < length
    )
    # Adding 0.0 normalizes -0.0 to 0.0. Grouping does the same, so a -0.0 boundary would split a slice.
    sampled_values = transform(
        sequence(offset, length - 1, lit(stride)), lambda idx: values[idx] + 0.0
    )
    sample_df = with_offset.select(*series, explode(sampled_values).alias("value"))
    boundaries = compute_slice_boundaries(
        sample_df, series, ["value"], slice_size // stride
    )
    return LookupTable(boundaries.withColumn("_cuts", array_distinct("_cuts.value")))


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge runs that contain only their slice's upper bound by summing their counts.

    A value that occurs in every run cannot be split across slices, but it does become a boundary.
    """
    is_boundary = col("values")[0] == col("hi")
    merged = (
        runs.filter(is_boundary)
        .groupBy(*runs.drop("values", "counts").columns)
        .agg(
            array("hi").alias("values"), array(F.sum(col("counts")[0])).alias("counts")
        )
    )
    return runs.filter(~is_boundary).unionByName(merged)


def _stand_ins(visited: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build sentinel runs that count each sample's values below and above each of its slices."""
    sentinel_counts = create_map(
        "lo", "below", lit(_INFINITY), col("total") - col("upto")
    )
    return (
        visited.withColumns(_slice_bounds())
        .select(
            *keys,
            "slice",
            "lo",
            "hi",
            explode(sentinel_counts).alias("values", "counts"),
        )
        .filter(col("counts") > 0)
        .withColumns({name: array(name) for name in ("values", "counts")})
    )


def _slice_bounds() -> dict[str, Column]:
    return {
        "lo": coalesce(get("_cuts", col("slice") - 1), lit(-_INFINITY)),
        "hi": coalesce(get("_cuts", col("slice")), lit(_INFINITY)),
    }
