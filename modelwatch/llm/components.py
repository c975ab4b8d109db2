"""Distributed connected components for graphs whose edges do not fit on a single machine.

Each iteration reduces bounded blocks of edges to star graphs within tasks, then points every node
at its grandparent (pointer jumping). These are the two steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), with the first one strengthened. The edges of a
high-degree node stay distributed across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, greatest, least

from modelwatch.llm.corpus import materialize_with_cleanup
from modelwatch.scaling.joins import salted_join
from modelwatch.session import block_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Nodes that are their own root are omitted. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = edges.toDF("one", "other").filter("one != other")
    edges = materialize_with_cleanup(
        valid_edges.select(
            greatest("one", "other").alias("node"), least("one", "other").alias("root")
        )
    )
    block_size = block_rows(edges.sparkSession)
    num_partitions = max(1, math.ceil(edges.count() / block_size))

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= 2 * block_size:
                yield _build_star_edges(pa.Table.from_batches(block))
                block = []
        if block:
            yield _build_star_edges(pa.Table.from_batches(block))

    # Related edges tend to be written together, so skip the shuffle in the first iteration.
    partitioned_edges = edges.coalesce(num_partitions)
    while True:
        stars = materialize_with_cleanup(
            partitioned_edges.mapInArrow(build_stars, "node long, root long")
        )
        parents = stars.groupBy("node").agg(F.min("root").alias("root"))
        if _are_disjoint(stars):
            return parents
        with_grandparents = salted_join(
            stars, parents.toDF("root", "above"), ["root"], "left"
        )
        edges = with_grandparents.select(
            "node", coalesce("above", "root").alias("root")
        )
        partitioned_edges = edges.repartition(
            num_partitions, "node"
        ).sortWithinPartitions("node")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each of nodes 0 to ``num_nodes`` - 1 of an in-memory graph."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = ids[find_component_roots(len(ids), *endpoints.reshape(2, -1))]
    return pa.record_batch({"node": ids[ids != roots], "root": roots[ids != roots]})


def _are_disjoint(stars: DataFrame) -> bool:
    """Check that no id, as a node or as a root, belongs to more than one star."""
    members = stars.select(explode(array("node", "root")).alias("member"), "root")
    overlaps = (
        members.groupBy("member")
        .agg((F.min("root") != F.max("root")).alias("shared"))
        .filter("shared")
    )
    return overlaps.count() == 0
