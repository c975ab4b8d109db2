"""Linked-list traversal by pointer jumping, in O(log n) iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from modelwatch.scaling.joins import null_safe_join, salted_join
from modelwatch.scaling.scratch import materialize


def traverse_chains(
    start_nodes_df: DataFrame, edges_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return every ``node`` from each group's single start node to the end of its chain, inclusive.

    ``edges_df`` must be acyclic and map each ``node`` to at most one ``next``. Multiple edges may point to
    the same node. Each iteration self-joins the edges, doubling the traversed length of each chain.
    """
    node_keys = [*by, "node"]
    visited_df = start_nodes_df.select(*node_keys)
    jumps_df = edges_df.select(*node_keys, "next")
    while True:
        frontier_df = materialize(
            null_safe_join(jumps_df, visited_df, node_keys, "left_semi")
            .select(*by, "next")
            .toDF(*node_keys)
        )
        if frontier_df.isEmpty():
            return visited_df
        visited_df = visited_df.union(frontier_df)
        two_hop_df = salted_join(
            jumps_df, jumps_df.toDF(*by, "next", "beyond"), [*by, "next"]
        )
        jumps_df = materialize(
            two_hop_df.select(*node_keys, col("beyond").alias("next"))
        )
