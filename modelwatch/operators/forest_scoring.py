"""Distributed scoring strategies for any number and size of forests.

- If all trees fit in one broadcast, they are sent to every executor and rows are scored during the scan.
- Otherwise the trees are split into batches (*waves*) that each fit. Each batch is broadcast, used to
  score its forests' rows in place, and destroyed. If a forest spans several batches, its rows
  accumulate partial leaf sums across them. No rows are shuffled.
- Each batch is collected to the Spark driver and requires a scan of the rows. Beyond a few batches, tasks
  instead compress the trees into bounded chunks (*groves*), which are cogrouped with blocks of their
  forest's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from modelwatch.functions.maps import struct_of
from modelwatch.functions.scores import settled
from modelwatch.functions.values import all_of, quoted
from modelwatch.operators import tree_walk
from modelwatch.operators.tree_walk import (
    index_forests,
    leaf_sums,
    pack_trees,
    unpack_trees,
)
from modelwatch.scaling import packing
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.scratch import materialize
from modelwatch.session import block_rows, max_broadcast_bytes, task_count

# Pickle these modules by value with the task closure, so executors do not need them installed.
for _module in (tree_walk, packing):
    cloudpickle.register_pickle_by_value(_module)

BYTES_PER_NODE = 128

_NODE = [
    "tree_no",
    "node_no",
    "threshold",
    "left_node",
    "right_node",
    "n_samples",
    "n_fraud",
]
_SUMS = ("total", "votes")
# Limit on the total nodes collected to the Spark driver, as a multiple of the broadcast capacity.
_MAX_BROADCASTS = 4
_GROVE_NODES = 250_000
_GROVES_AT_ONCE = 32


@dataclass
class _TreeBatch:
    """An inclusive range of trees from ``first`` to ``last``, each a (forest key, tree number) pair."""

    first: tuple[str, int]
    last: tuple[str, int]
    nodes: int = 0

    def holds_node(self) -> Column:
        first, last = (
            struct(lit(key), lit(tree_no).cast("long"))
            for key, tree_no in (self.first, self.last)
        )
        return struct("_forest", "tree_no").between(first, last)


class ForestScorer:
    """Scores rows using forests stored as a table of nodes.

    ``forest`` and ``features`` are expressions on that table. ``forest`` is a non-empty string key that
    identifies each forest, and ``features`` lists its feature names in the order of the input values.
    """

    def __init__(self, nodes: DataFrame, forest: Column, features: Column) -> None:
        feature_index = array_position(features, col("feature")) - 1
        self._nodes = nodes.select(
            forest.alias("_forest"), feature_index.alias("place"), *_NODE
        )
        self._spark = nodes.sparkSession
        self._capacity = max_broadcast_bytes(self._spark) // BYTES_PER_NODE

    def score(
        self,
        rows: DataFrame,
        forest: Column,
        values: Column,
        output: str,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns (default: all) and the probability for ``values`` as ``output``.

        The probability is null where ``forest`` is null or unknown. ``rows`` may be scanned several times.
        """
        columns = [quoted(name) for name in keep or rows.drop(output).columns]
        keyed = rows.select(
            *columns,
            coalesce(forest, lit("")).alias("_forest"),
            values.alias("_values"),
        )
        if self._size <= self._capacity:
            with_sums = keyed.withColumn("_sums", _leaf_sums_column(self._all_trees))
        elif self._waves:
            with_sums = self._sum_in_waves(keyed)
        else:
            with_sums = self._sum_in_blocks(keyed)
        return with_sums.select(
            *columns, settled(try_divide("_sums.total", "_sums.votes")).alias(output)
        )

    @cached_property
    def _size(self) -> int:
        return self._nodes.count()

    @cached_property
    def _all_trees(self) -> Broadcast:
        return self._broadcast(self._nodes)

    def _broadcast(self, nodes: DataFrame) -> Broadcast:
        return self._spark.sparkContext.broadcast(index_forests(nodes.toArrow()))

    @cached_property
    def _waves(self) -> list[_TreeBatch]:
        """Ordered, broadcast-sized tree batches. Empty if a single tree or the total size is too large."""
        if self._size > _MAX_BROADCASTS * self._capacity:
            return []
        tree_sizes = materialize(self._nodes.groupBy("_forest", "tree_no").count())
        if tree_sizes.agg(F.max("count")).first()[0] > self._capacity:
            return []
        batches: list[_TreeBatch] = []
        for key, tree_no, node_count in tree_sizes.orderBy(
            "_forest", "tree_no"
        ).toLocalIterator():
            if not batches or batches[-1].nodes + node_count > self._capacity:
                batches.append(_TreeBatch((key, tree_no), (key, tree_no)))
            batches[-1].last = key, tree_no
            batches[-1].nodes += node_count
        return batches

    def _sum_in_waves(self, rows: DataFrame) -> DataFrame:
        """Accumulate each row's leaf sums over the broadcast batches that contain its forest's trees."""
        forest = col("_forest")
        values = col("_values")
        pending = rows.withColumn("_sums", struct_of(dict.fromkeys(_SUMS, 0.0)))
        updated_sums = struct_of(
            {name: col("_sums")[name] + col("_more")[name] for name in _SUMS}
        )
        completed = []
        in_progress = pending.limit(0)
        previous_key = None
        for batch, next_batch in zip(self._waves, [*self._waves[1:], None]):
            end_key, active = batch.last[0], in_progress
            if end_key != previous_key:
                bounds = [forest > previous_key] if previous_key else []
                bounds += (
                    [forest <= end_key] if end_key != self._waves[-1].last[0] else []
                )
                active = in_progress.union(pending.filter(all_of(bounds)))
                previous_key = end_key
            has_more_trees = (forest == end_key) & (
                next_batch is not None and next_batch.first[0] == end_key
            )
            trees = self._broadcast(self._nodes.filter(batch.holds_node()))
            with_sums = materialize(
                active.withColumn("_more", _leaf_sums_column(trees))
                .withColumns(
                    {"_sums": updated_sums, "_values": when(has_more_trees, values)}
                )
                .drop("_more")
            )
            trees.destroy()
            completed.append(with_sums.filter(values.isNull()))
            in_progress = with_sums.filter(values.isNotNull())
        return reduce(DataFrame.union, completed)

    def _sum_in_blocks(self, rows: DataFrame) -> DataFrame:
        """Compute leaf sums by cogrouping tree chunks with bounded blocks of rows.

        Very large forests require several passes over each block.
        """
        rows = materialize(
            rows.withColumn("_block", xxhash64(monotonically_increasing_id()))
        )
        target_blocks = ceil(count("*") / block_rows(self._spark))
        # The forest is replicated to each of its blocks, so use larger blocks once every core has one.
        max_blocks = greatest(
            ceil(target_blocks / 3), lit(self._spark.sparkContext.defaultParallelism)
        )
        block_counts = rows.groupBy("_forest").agg(
            least(target_blocks, max_blocks).alias("_blocks")
        )
        chunk_counts = self._nodes.groupBy("_forest").agg(
            ceil(count("*") / _GROVE_NODES).alias("_groves")
        )
        sizes = LookupTable(block_counts.join(chunk_counts, "_forest", "left"))
        max_chunks = sizes.rows.agg(F.max("_groves")).first()[0] or 0
        nodes = sizes.attach(self._nodes, ["_forest"]).withColumn(
            "_grove", pmod("tree_no", "_groves")
        )

        def pack_chunk(chunk: pa.Table) -> pa.Table:
            return (
                chunk.select(["_forest", "_blocks"])
                .slice(0, 1)
                .append_column("trees", [[pack_trees(chunk)]])
            )

        def sum_block(block: pa.Table, chunks: pa.Table) -> pa.Table:
            keys, values, sums = (
                block[name].combine_chunks() for name in ("_forest", "_values", "_sums")
            )
            for key, trees in zip(chunks["_forest"], chunks["trees"]):
                delta = leaf_sums(
                    {key.as_py(): unpack_trees(trees.as_py())}, keys, values
                )
                sums = pa.StructArray.from_arrays(
                    list(map(pc.add, sums.flatten(), delta.flatten())), _SUMS
                )
            return block.drop_columns("_sums").append_column("_sums", sums)

        num_partitions = task_count(self._spark)
        block_keys = ["_forest", "_block"]
        zero_sums = struct_of(dict.fromkeys(_SUMS, 0.0)).cast(
            "struct<total: double, votes: double>"
        )
        block_columns = {"_block": pmod("_block", "_blocks"), "_sums": zero_sums}
        rows = (
            sizes.attach(rows, ["_forest"])
            .withColumns(block_columns)
            .drop("_blocks", "_groves")
        )
        for first_chunk in range(0, max_chunks, _GROVES_AT_ONCE):
            replicas = (
                nodes.filter(
                    col("_grove").between(
                        first_chunk, first_chunk + _GROVES_AT_ONCE - 1
                    )
                )
                .groupBy("_forest", "_grove")
                .applyInArrow(
                    pack_chunk, "_forest string, _blocks bigint, trees binary"
                )
                .withColumn("_block", explode(sequence(lit(0), col("_blocks") - 1)))
            )
            left, right = (
                df.repartition(num_partitions, *block_keys).groupBy(*block_keys)
                for df in (rows, replicas)
            )
            rows = left.cogroup(right).applyInArrow(sum_block, rows.schema)
        return rows


def _leaf_sums_column(trees: Broadcast) -> Column:
    @arrow_udf("struct<total: double, votes: double>")
    def forest_sums(keys: pa.Array, values: pa.Array) -> pa.Array:
        return leaf_sums(trees.value, keys, values)

    return forest_sums("_forest", "_values")
