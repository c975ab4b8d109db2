"""Distributed, level-wise training of many random forests at once.

MLlib fits one model per sequence of jobs and holds its trees on one machine. Here all trees of all
models are trained together, as in PLANET (Panda et al., 2009), so the job count depends only on depth:

1. Each model's features are discretized into quantile bins, and its rows are packed into blocks of bounded size.
2. At each level, the existing splits are sent to the blocks, which stay in their partitions. Tasks build
   class histograms per open node, candidate feature and bin.
3. The histograms are shuffled by node and summed to find each node's best split by the decrease in
   Gini impurity. The splits are appended to a table.
4. Deep trees have too many small nodes to build histograms for in every block. The rows of nodes no larger
   than a block are therefore shuffled once, and their subtrees are trained locally within a task.

Single-block models start at the last step, with their trees partitioned into groups (*lanes*) to use
every core. These optimizations do not affect the results, and each model's forest is independent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    broadcast,
    ceil,
    col,
    collect_list,
    element_at,
    expr,
    get,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from modelwatch.columns import DRAW, LABEL, MODEL, VERSION
from modelwatch.functions.maps import struct_of
from modelwatch.functions.values import as_ddl
from modelwatch.operators import node_counts, tree_steps
from modelwatch.operators.node_counts import FIT, NodeCounter
from modelwatch.operators.tree_steps import COUNTS, TreeGrowthSteps
from modelwatch.scaling import packing
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.scratch import ScratchTable, frees_scratch, materialize
from modelwatch.session import block_rows, max_broadcast_bytes, task_count
from modelwatch.settings import ModelSettings
from modelwatch.sources.models import feature_manifest_column
from modelwatch.sources.schemas import FORESTS
from modelwatch.sources.tables import empty_table

# Pickle these modules by value so that they do not need to be installed on the executors.
for _module in (node_counts, tree_steps, packing):
    cloudpickle.register_pickle_by_value(_module)

# Approximate size of the deterministic per-model sample, used only to compute bin edges.
BINNING_ROWS = 10_000

_MIN_BLOCK_ROWS = 64
# Up to this depth, a block's histograms for all nodes of a tree are smaller than its row data.
_SHALLOW_DEPTH = 12
_BLOCKS_PER_TASK = 8
_BYTES_PER_SPLIT = 88
_BLOCK = {"fit_id": "bigint", "width": "bigint"}
_SPLIT = {
    "tree_no": "bigint",
    "node_no": "bigint",
    "feature_no": "int",
    "cut_no": "int",
}
_SPLIT |= dict.fromkeys(COUNTS, "bigint")
_SPLITS = {"fit_id": "bigint", **_SPLIT}


@frees_scratch
def grow_forests(
    examples: DataFrame, manifests: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Train one forest per manifest that has examples, and return them as rows of the forest table.

    ``manifests`` has a unique ``fit_id``, the model and version to store the forest under, and at least
    one name in ``features``. ``examples`` has the ``fit_id``, the ``values`` of those features (none
    missing), a label of 0 or 1, and a random draw. It is scanned up to four times. The same values, labels
    and draws produce the same forest on any cluster.
    """
    settings.require_forest()
    spark = examples.sparkSession
    counter = NodeCounter(settings.trees, settings.max_bins, settings.seed)
    sizes = examples.groupBy("fit_id").agg(F.count("*").alias("size"))
    fits = LookupTable(
        manifests.select("fit_id", MODEL, VERSION, "features").join(sizes, "fit_id")
    )
    if fits.count == 0:
        return empty_table(spark, FORESTS.columns)

    block_size = max(_MIN_BLOCK_ROWS, block_rows(spark))
    size = col("size")
    if settings.sample_rows:
        size = least(size, lit(settings.sample_rows))
    num_blocks = ceil(size / block_size)
    small_model_rows, large_model_blocks = fits.rows.agg(
        F.sum(when(num_blocks == 1, size)), F.sum(when(num_blocks > 1, num_blocks))
    ).first()
    target_lanes = ceil(
        size / (small_model_rows or 1) * 2 * spark.sparkContext.defaultParallelism
    )
    rows = fits.attach(examples.select("fit_id", "values", LABEL, DRAW), ["fit_id"])
    rows = rows.withColumns(
        {"blocks": num_blocks, "lanes": least(target_lanes, lit(settings.trees))}
    )
    cuts = materialize(_cuts(rows.filter(_is_sampled(BINNING_ROWS)), settings.max_bins))
    train_df = (
        rows.filter(_is_sampled(settings.sample_rows)) if settings.sample_rows else rows
    ).select(*FIT, col(DRAW).alias("draw"), col(LABEL).alias("label"), "values")

    steps = TreeGrowthSteps(
        counter,
        settings.max_depth,
        block_size if settings.max_depth > _SHALLOW_DEPTH else 0,
    )
    splits = empty_table(spark, _SPLITS)
    if small_model_rows:
        splits = _grow_single_block_models(
            train_df.filter("blocks = 1"), cuts.filter("blocks = 1"), steps
        )
    if large_model_blocks:
        blocks = _blocks(
            train_df.filter("blocks > 1"),
            cuts.filter("blocks > 1"),
            counter,
            large_model_blocks,
        )
        splits = splits.union(_grow_by_levels(blocks, steps))
    return _splits_to_nodes(splits, cuts, fits)


def _is_sampled(sample_size: int) -> Column:
    """Check whether a row is in its model's deterministic sample of about ``sample_size`` rows."""
    return pmod(xxhash64(DRAW), "size") < sample_size


def _cuts(sample: DataFrame, max_bins: int) -> DataFrame:
    """Compute each feature's ascending bin edges (``cuts``) as midpoints between adjacent distinct values.

    Edges are placed at quantiles when a feature has more than ``max_bins`` distinct values.
    """
    rows = col("rows")
    sorted_values = col("ordered")
    distinct_values = col("levels")
    ranks = sequence(lit(1), lit(max_bins - 1))
    quantiles = transform(
        ranks,
        lambda rank: sorted_values[
            (rank * F.size(sorted_values) / max_bins).cast("int")
        ],
    )
    candidates = when(F.size(distinct_values) <= max_bins, distinct_values).otherwise(
        quantiles
    )
    # The maximum has no successor, so clamp candidates to the second-largest value.
    lower_bounds = array_distinct(
        transform(candidates, lambda x: least(x, element_at(distinct_values, -2)))
    )

    def sort_feature_values(_: Column, feature_index: Column) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0.
        return sort_array(transform(rows, lambda values: values[feature_index] + 0.0))

    def get_midpoint(value: Column) -> Column:
        next_value = distinct_values[array_position(distinct_values, value)]
        midpoint = value / 2 + next_value / 2
        return when(
            midpoint.between(value, next_value) & (midpoint != next_value), midpoint
        ).otherwise(value)

    cuts = when(
        F.size(distinct_values) > 1, transform(lower_bounds, get_midpoint)
    ).otherwise(array())
    return (
        sample.groupBy(*FIT)
        .agg(collect_list("values").alias("rows"))
        .select(
            *FIT,
            posexplode(transform(rows[0], sort_feature_values)).alias(
                "feature_no", "ordered"
            ),
        )
        .withColumn("levels", array_distinct(sorted_values))
        .select(*FIT, "feature_no", cuts.alias("cuts"))
    )


def _grow_single_block_models(
    rows: DataFrame, cuts: DataFrame, steps: TreeGrowthSteps
) -> DataFrame:
    """Train the models that fit in a single block and return their splits."""
    num_tasks = task_count(rows.sparkSession)
    counter = steps.counter
    grouped_rows, grouped_cuts = (
        df.repartition(num_tasks, "fit_id").groupBy("fit_id") for df in (rows, cuts)
    )
    schema = as_ddl({**dict.fromkeys(FIT, "bigint"), **_BLOCK, "packed": "binary"})
    return materialize(
        grouped_rows.cogroup(grouped_cuts)
        .applyInArrow(
            lambda model_rows, model_cuts: counter.pack(model_rows, model_cuts), schema
        )
        .withColumn("lane", expr("explode(sequence(0, lanes - 1))"))
        .repartitionById(
            num_tasks, expr(f"int(pmod(hash(fit_id) + lane, {num_tasks}))")
        )
        .mapInArrow(steps.finish_lanes, as_ddl(_SPLITS))
    )


def _blocks(
    rows: DataFrame, cuts: DataFrame, counter: NodeCounter, count: int
) -> DataFrame:
    """Pack the large models' rows into ``count`` blocks, binning first to shuffle only one byte per value.

    The bin edges are broadcast, as they take only a few kilobytes per multi-block model.
    A model's blocks are co-located because each task shuffles one set of histograms per level and model.
    """
    spark = rows.sparkSession
    edges = {}
    block_counts = {}
    for feature in cuts.toArrow().sort_by("feature_no").to_pylist():
        edges.setdefault(feature["fit_id"], []).append(feature["cuts"])
        block_counts[feature["fit_id"]] = feature["blocks"]
    broadcast_edges = spark.sparkContext.broadcast(edges)
    offsets = pa.table(
        {
            "fit_id": list(block_counts),
            "start": list(accumulate(block_counts.values(), initial=0))[:-1],
        }
    )

    def concat_parts(parts: pa.Table) -> pa.Table:
        metadata = parts.select(["fit_id", "width", "block"]).slice(0, 1)
        return metadata.append_column(
            "packed", pa.array([b"".join(parts["packed"].to_pylist())])
        )

    num_tasks = max(task_count(spark), count // _BLOCKS_PER_TASK)
    schema = as_ddl({**_BLOCK, "block": "bigint", "packed": "binary"})
    blocks = (
        rows.mapInArrow(
            lambda batches: counter.pack_parts(batches, broadcast_edges.value), schema
        )
        .join(broadcast(spark.createDataFrame(offsets)), "fit_id")
        .withColumn("task", expr(f"int((start + block) * {num_tasks} DIV {count})"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "fit_id", "block")
        .applyInArrow(concat_parts, schema)
    )
    return materialize(blocks, long_rows=True)


def _grow_by_levels(blocks: DataFrame, steps: TreeGrowthSteps) -> DataFrame:
    """Train the multi-block models level by level and return their splits."""

    def choose_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from steps.choose(batches)

    spark = blocks.sparkSession
    schema = as_ddl(_SPLITS)
    splits = ScratchTable(empty_table(spark, _SPLITS))
    num_splits = 0
    deferred_rows = 0
    for depth in range(max(1, steps.max_depth)):
        histograms = _with_splits(blocks, splits.read(), num_splits).mapInArrow(
            partial(steps.count, depth=depth),
            as_ddl({**_BLOCK, "keys": "array<bigint>", "packed": "binary"}),
        )
        node_groups = histograms.withColumn("first_key", col("keys")[0]).groupBy(
            "fit_id", "first_key"
        )
        stats = Observation()
        splits.add(
            node_groups.applyInArrow(choose_splits, schema).observe(
                stats, *_level_aggregates(steps.small_node)
            )
        )
        num_splits = num_splits + stats.get["splits"]
        deferred_rows = deferred_rows + (stats.get["small"] or 0)
        if not stats.get["large"]:
            break
    if deferred_rows:
        num_tasks = max(
            task_count(spark), deferred_rows // (_BLOCKS_PER_TASK * steps.small_node)
        )
        splits.add(
            _with_splits(blocks, splits.read(), num_splits)
            .mapInArrow(
                steps.hand_over,
                as_ddl({**_BLOCK, "bundle": "bigint", "packed": "binary"}),
            )
            .repartition(num_tasks, "fit_id", "bundle")
            .groupBy("fit_id", "bundle")
            .applyInArrow(lambda parts: steps.finish_bundle(parts), schema)
        )
    return splits.read()


def _level_aggregates(small_node_limit: int) -> list[Column]:
    """Return aggregates counting a level's ``splits`` and the rows in its ``small`` and ``large`` open children."""
    samples, frauds, left_samples, left_fraud = map(col, COUNTS)
    children = (left_samples, left_fraud), (samples - left_samples, frauds - left_fraud)
    is_split = col("feature_no").isNotNull()
    sizes = [
        when(is_split & fraud.between(1, size - 1), size) for size, fraud in children
    ]
    return [
        F.count("feature_no").alias("splits"),
        F.sum(
            sum(when(size <= small_node_limit, size).otherwise(0) for size in sizes)
        ).alias("small"),
        F.sum(
            sum(when(size > small_node_limit, size).otherwise(0) for size in sizes)
        ).alias("large"),
    ]


def _with_splits(blocks: DataFrame, splits: DataFrame, count: int) -> DataFrame:
    """Join each block to its model's ``splits``, shuffling blocks only if ``count`` splits cannot be broadcast."""
    valid_splits = splits.filter("feature_no IS NOT NULL")
    model_splits = valid_splits.groupBy("fit_id").agg(
        collect_list(struct(*_SPLIT)).alias("splits")
    )
    if count * _BYTES_PER_SPLIT <= max_broadcast_bytes(blocks.sparkSession):
        return blocks.join(broadcast(model_splits), "fit_id", "left")
    return blocks.join(
        blocks.select("fit_id", "block").join(model_splits, "fit_id"),
        ["fit_id", "block"],
        "left",
    )


def _splits_to_nodes(
    splits: DataFrame, cuts: DataFrame, fits: LookupTable
) -> DataFrame:
    """Return a row for every evaluated node and child of a split. Node i has children 2i + 1 and 2i + 2."""
    node = col("node_no")
    is_split = col("feature_no").isNotNull()
    samples, frauds, left_samples, left_fraud = map(col, COUNTS)
    node_fields = ["n_samples", "n_fraud", "feature_no", "threshold"]
    parent_and_children = [
        (node, samples, frauds, col("feature_no"), get("cuts", "cut_no")),
        (2 * node + 1, left_samples, left_fraud, None, None),
        (2 * node + 2, samples - left_samples, frauds - left_fraud, None, None),
    ]
    node_structs = array(
        *(
            struct_of(dict(zip(["node_no", *node_fields], values)))
            for values in parent_and_children
        )
    )
    nodes = (
        lookup_join(
            splits,
            cuts.select("fit_id", "feature_no", "cuts"),
            ["fit_id", "feature_no"],
            "left",
        )
        .select(
            "fit_id",
            "tree_no",
            inline(F.slice(node_structs, 1, when(is_split, 3).otherwise(1))),
        )
        .groupBy("fit_id", "tree_no", "node_no")
        .agg(*(F.max(name).alias(name) for name in node_fields))
    )
    derived_columns = {
        "feature": get("features", "feature_no"),
        "left_node": when(is_split, 2 * node + 1),
        "right_node": when(is_split, 2 * node + 2),
        "features": feature_manifest_column(col("features")),
    }
    return (
        fits.attach(nodes, ["fit_id"])
        .withColumns(derived_columns)
        .select(*FORESTS.columns)
    )
