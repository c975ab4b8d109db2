"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each cell of a set's parity sketch is a join key within its size band. Nearly all keys are
   unique, and are discarded while they are still packed in arrays.
3. Each set keeps only its rarest keys, as many as the pigeonhole principle requires (prefix
   filtering). Cells that contain only boilerplate are frequent, so they are dropped first.
4. Keys with the same minimum document id, the pivot, form one neighbourhood. Similar sets share
   many keys but few neighbourhoods, so a text is shuffled a few times rather than once per key.
5. Neighbourhoods are split into tiles of bounded size, in which candidate pairs are filtered and
   verified. Connected members are not compared again, so many near-duplicates take linear work.
6. If many members remain unconnected, as with pages sharing a template, all pairs of tiles must be
   compared. Members with too many unique shingles to match any other are pruned first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from modelwatch.llm.arrays import to_list_array, run_start_mask, mix64, split_batches
from modelwatch.llm.components import connected_components
from modelwatch.llm.corpus import materialize_with_cleanup, select_texts, with_text_hash
from modelwatch.llm.id_filters import with_ids, without_ids
from modelwatch.llm.parity_sketches import SetComparator, SizeBands, build_shingle_sets
from modelwatch.scaling.joins import salted_join
from modelwatch.scaling.scratch import frees_scratch
from modelwatch.session import block_rows, task_count

# Minimum tile capacity, in shingles, that a member uses regardless of its set size.
_LEAST_LOAD = 1000
# A shard stores only keys, so it can cover several tiles.
_TILES_PER_SHARD = 3
# Replicating a text to this many tiles costs about as much as counting its shingles.
_FEW_TILES = 2


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words forms a single shingle, and a text without words never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


@frees_scratch
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for every row.

    ``component_id`` is the minimum id in the connected component of matches, and ``representative_id``
    is the minimum id with an identical shingle set. The threshold is inclusive. Rows that share an id
    are treated as one document, which can match on any of its texts. A row with a null id never
    matches, and its component and representative ids are null.
    """
    texts = select_texts(documents)
    profiles = _build_profiles(texts, similarity.width)
    members, member_texts = _build_neighbourhoods(texts, profiles, similarity)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, similarity)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _group_texts_by_tile(tiles, member_texts).applyInArrow(
            find_tile_edges, "node long, root long"
        )

    duplicate_edges = profiles.select("doc_id", "representative_id")
    roots = connected_components(
        find_edges(_assign_pivot_tiles(members)).union(duplicate_edges)
    )
    unresolved = _prune_candidates(
        _find_unresolved_members(members, roots), member_texts, similarity
    )
    if not unresolved.isEmpty():
        cross_tile_edges = materialize_with_cleanup(find_edges(_tile_pairs(unresolved)))
        if not cross_tile_edges.isEmpty():
            roots = connected_components(cross_tile_edges.union(roots))
    return profiles.join(roots.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        "representative_id",
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the full row with the minimum id in each group from ``near_duplicate_groups``.

    If several rows have that id, the one with the longest text is kept, with ties broken by row hash.
    All rows with a null id are kept. Very little retained text is shuffled; see ``without_ids``.
    """
    duplicate_ids = materialize_with_cleanup(
        groups.where("doc_id IS NOT NULL")
        .groupBy("doc_id", expr("doc_id = component_id").alias("stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    rows = select_texts(documents, struct("*").alias("row"))
    deduplicated = without_ids(rows, duplicate_ids).select("row")
    repeated_root_ids = duplicate_ids.where("stays").select("doc_id")
    if not repeated_root_ids.isEmpty():
        longest_row = max_by(
            "row", struct(length("text"), xxhash64(to_json("row")))
        ).alias("row")
        deduplicated = deduplicated.union(
            with_ids(rows, repeated_root_ids)
            .groupBy("doc_id")
            .agg(longest_row)
            .select("row")
        )
    return deduplicated.select("row.*")


@frees_scratch
def similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return every matching pair of representatives as ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Intended for inspecting matches. The number of pairs is quadratic in the number of distinct
    near-duplicates; ``near_duplicate_groups`` avoids enumerating them.
    """
    texts = select_texts(documents)
    members, member_texts = _build_neighbourhoods(
        texts, _build_profiles(texts, similarity.width), similarity
    )
    singletons = members.withColumns(
        {"group": col("doc_id"), "loose": lit(True), "loose_tiles": col("tiles")}
    )

    def verify_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["group"].to_numpy()
        comparator = _build_comparator(tile, similarity)
        pairs = [
            (ids[i], ids[j], jaccard)
            for i in range(len(ids))
            for j in comparator.sift(i, np.flatnonzero(ids > ids[i]))
            if (jaccard := comparator.link(i, j))
        ]
        records = np.array(
            pairs, [("doc_id", np.int64), ("other_id", np.int64), ("jaccard", float)]
        )
        return pa.table({name: records[name] for name in records.dtype.names})

    tiles = _group_texts_by_tile(
        _tile_pairs(singletons).where("loose_tile <= tile"), member_texts
    )
    return tiles.applyInArrow(
        verify_pairs, "doc_id long, other_id long, jaccard double"
    ).distinct()


def _build_profiles(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``representative_id`` for every row."""

    def hash_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], width)
            sizes = list(map(len, sets))
            digests = list(map(xxhash.xxh3_128_digest, sets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
            )

    set_digests = materialize_with_cleanup(
        texts.mapInArrow(
            hash_shingle_sets, "doc_id long, n_shingles long, digest binary"
        )
    )
    can_match = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    min_ids = set_digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    representative = (
        when(can_match, col("first_id"))
        .otherwise(col("doc_id"))
        .alias("representative_id")
    )
    return materialize_with_cleanup(
        salted_join(set_digests, min_ids, ["digest"]).select(
            "doc_id", "n_shingles", representative
        )
    )


def _build_neighbourhoods(
    texts: DataFrame, profiles: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return the members (``pivot``, ``doc_id``, ``load`` and the neighbourhood's ``tiles``) and their texts.

    Any two matching representatives share at least one neighbourhood.
    """
    is_representative = expr("doc_id = representative_id AND n_shingles > 0")
    representatives = profiles.where(is_representative)
    non_representatives = (
        profiles.groupBy("doc_id")
        .agg(count_if(is_representative).alias("sets"))
        .where("sets = 0")
    )
    total_shingles = representatives.agg(F.sum("n_shingles")).first()[0] or 0
    shared_keys = _find_shared_keys(
        without_ids(texts, non_representatives), total_shingles, similarity
    )

    key_stats = shared_keys.groupBy("key").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("pivot")
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("holders"), "key"
    )
    loads = representatives.groupBy("doc_id").agg(
        greatest(F.max("n_shingles"), lit(_LEAST_LOAD)).alias("load")
    )
    candidates = materialize_with_cleanup(
        salted_join(shared_keys, key_stats, ["key"])
        .withColumn("rank", dense_rank().over(frequency_window))
        .where("rank > spare")
        .select("pivot", "doc_id")
        .distinct()
        .join(loads, "doc_id")
    )
    sizes = candidates.groupBy("pivot").agg(
        F.count("*").alias("members"), _tile_count(texts).alias("tiles")
    )
    members = materialize_with_cleanup(
        salted_join(candidates, sizes.where("members > 1").drop("members"), ["pivot"])
    )
    required_ids = members.select(
        explode(array("pivot", "doc_id")).alias("doc_id")
    ).distinct()
    return members, materialize_with_cleanup(
        with_ids(texts, required_ids).distinct(), long_rows=True
    )


def _find_shared_keys(
    texts: DataFrame, total_shingles: int, similarity: SimilaritySettings
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``band`` and ``spare`` for each sketch cell with a non-unique key.

    A key that repeats within a batch is already known to be shared. Its first occurrence is
    partitioned by key, to match against other batches, and the rest by document, to avoid skew.
    Rows are sorted first so that the partitioning is deterministic across task retries.
    """
    num_shards = max(
        task_count(texts.sparkSession),
        math.ceil(total_shingles / _tile_capacity(texts) / _TILES_PER_SHARD),
    )
    bands = SizeBands(similarity.ratio)
    columns = {"key": "long", "doc_id": "long", "band": "short", "spare": "int"}

    def pack_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            cells = _compute_sketch_cells(batch, bands, similarity.width)
            is_duplicate = cells["key"].duplicated().to_numpy()
            cells["known"] = cells["key"].isin(cells["key"][is_duplicate])
            shard_ids = (
                mix64(
                    np.where(is_duplicate, cells["doc_id"], cells["key"]).view(
                        np.uint64
                    )
                )
                % num_shards
            )
            order = np.argsort(
                shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
            )
            unique_shards, counts = np.unique(shard_ids, return_counts=True)
            packed = {
                name: to_list_array(cells[name].to_numpy()[order], counts)
                for name in (*columns, "known")
            }
            yield pa.record_batch({"shard": unique_shards.astype(np.int32), **packed})

    def filter_shared_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = [
            pa.table({name: batch[name].flatten() for name in (*columns, "known")})
            for batch in batches
        ]
        if tables:
            cells = pa.concat_tables(tables)
            keys = np.sort(cells["key"].to_numpy())
            is_shared = pc.or_(
                cells["known"],
                pc.is_in(cells["key"], pa.array(keys[~run_start_mask(keys)])),
            )
            yield from cells.drop_columns("known").filter(is_shared).to_batches()

    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in columns.items()
    )
    return materialize_with_cleanup(
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(pack_by_shard, f"shard int, {array_fields}, known array<boolean>")
        .repartitionById(num_shards, "shard")
        .mapInArrow(
            filter_shared_keys,
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
        )
    )


def _compute_sketch_cells(
    batch: pa.RecordBatch, bands: SizeBands, width: int
) -> pd.DataFrame:
    keys, sketches = [np.empty(0, np.uint64)], []
    for doc_id, shingles in zip(
        batch["doc_id"].to_pylist(),
        build_shingle_sets(batch["text"], width),
        strict=True,
    ):
        for band, spare, band_keys in (
            bands.cell_keys(shingles) if len(shingles) else ()
        ):
            keys.append(band_keys)
            sketches.append((doc_id, band, spare, len(band_keys)))
    metadata = np.array(
        sketches,
        [("doc_id", np.int64), ("band", np.int16), ("spare", np.int32), ("keys", int)],
    )
    cell_metadata = {
        name: metadata[name].repeat(metadata["keys"])
        for name in ("doc_id", "band", "spare")
    }
    return pd.DataFrame({"key": np.concatenate(keys).view(np.int64), **cell_metadata})


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one tile of its neighbourhood, replicating the pivot to connect all tiles."""
    return (
        members.select(
            "pivot",
            _tile("tiles").alias("tile"),
            explode(array("doc_id", "pivot")).alias("doc_id"),
        )
        .distinct()
        .withColumns({"loose_tile": lit(0), "group": col("doc_id")})
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods where cross-tile edges could still merge two groups."""
    with_roots = members.where("tiles > 1").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    return _flag_minority_members(
        with_roots.withColumn("group", coalesce("root", "doc_id"))
    )


def _flag_minority_members(members: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods with multiple groups, adding ``tiles`` and ``loose_tiles``.

    ``loose`` flags members outside their neighbourhood's largest ``group``. Any new edge involves one.
    """
    grouped = materialize_with_cleanup(
        members.select("pivot", "doc_id", "load", "group")
    )
    neighbourhood_stats = (
        grouped.groupBy("pivot", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(struct("load", "group"))["group"].alias("largest"),
            _tile_count(members).alias("tiles"),
            _tile_count(members, less=F.max("load")).alias("loose_tiles"),
        )
        .where("loose_tiles > 0")
    )
    return materialize_with_cleanup(
        salted_join(grouped, neighbourhood_stats, ["pivot"]).withColumn(
            "loose", expr("group != largest")
        )
    )


def _prune_candidates(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop members of large neighbourhoods whose size bounds rule out any match in that neighbourhood."""
    needs_pruning = col("loose_tiles") > _FEW_TILES
    candidates = unresolved.where(needs_pruning)
    if candidates.isEmpty():
        return unresolved
    with_limits = materialize_with_cleanup(
        candidates.join(
            _compute_match_size_limits(with_ids(texts, candidates), similarity),
            "doc_id",
        )
    )
    bounds = with_limits.groupBy("pivot").agg(
        F.min("size").alias("smallest"), F.max("limit").alias("widest")
    )
    within_bounds = salted_join(with_limits, bounds, ["pivot"]).where(
        "smallest <= limit AND size <= widest"
    )
    return unresolved.where(~needs_pruning).unionByName(
        _flag_minority_members(within_bounds)
    )


def _compute_match_size_limits(
    texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each document's set ``size`` and an upper ``limit`` on the set size of any match in ``texts``.

    Two sets with c common shingles match only if their sizes sum to at most c + c / threshold.
    Shingles unique to one text never count towards c.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = build_shingle_sets(batch["text"], similarity.width)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64), np.array(list(map(len, sets)))
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    sets = with_text_hash(texts).mapInArrow(
        extract_shingles, "doc_id long, text_hash long, shingles array<long>"
    )
    sets, key_cols = materialize_with_cleanup(sets, long_rows=True), [
        "doc_id",
        "text_hash",
    ]
    unique_counts = (
        sets.select(*key_cols, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in key_cols),
        )
        .where("holders = 1")
        .groupBy(*key_cols)
        .agg(F.count("*").alias("own"))
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    limit = expr(
        f"(size - coalesce(own, 0)) * {numerator + denominator} DIV {numerator} - size"
    )
    set_sizes = sets.select(*key_cols, size("shingles").alias("size")).join(
        unique_counts, key_cols, "left"
    )
    by_document = set_sizes.where("size > 0").groupBy("doc_id")
    return by_document.agg(F.min("size").alias("size"), F.max(limit).alias("limit"))


def _tile_pairs(members: DataFrame) -> DataFrame:
    """Pair each tile of a neighbourhood's minority (``loose``) members with each tile of all its members."""

    def explode_tile_ids(count: str) -> Column:
        return explode(sequence(lit(0), col(count) - 1))

    member_cols = ["pivot", "doc_id", "group"]
    minority_members = members.where("loose").select(
        *member_cols, _tile("loose_tiles"), explode_tile_ids("tiles")
    )
    all_members = members.select(
        *member_cols, explode_tile_ids("loose_tiles"), _tile("tiles")
    )
    return (
        minority_members.union(all_members)
        .toDF(*member_cols, "loose_tile", "tile")
        .distinct()
    )


def _group_texts_by_tile(tiles: DataFrame, texts: DataFrame) -> GroupedData:
    return (
        tiles.join(texts, "doc_id")
        .drop("doc_id")
        .groupBy("pivot", "loose_tile", "tile")
    )


def _find_spanning_edges(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Return a spanning forest of the matches between a tile's groups."""
    groups = tile["group"].to_numpy().copy()
    comparator = _build_comparator(tile, similarity)
    edges = []
    for i in range(len(groups) - 1):
        candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        for j in comparator.sift(i, candidates) if len(candidates) else ():
            if groups[j] != groups[i] and comparator.link(i, j):
                edges.append((groups[j], groups[i]))
                groups[groups == groups[j]] = groups[i]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["node", "root"]
    )


def _build_comparator(tile: pa.Table, similarity: SimilaritySettings) -> SetComparator:
    batches = split_batches(tile.to_batches())
    sets = [
        shingles
        for batch in batches
        for shingles in build_shingle_sets(batch["text"], similarity.width)
    ]
    return SetComparator(sets, similarity.ratio)


def _tile_capacity(rows: DataFrame) -> int:
    """Return the capacity of one tile, in shingles."""
    return max(10 * block_rows(rows.sparkSession), 4 * _LEAST_LOAD)


def _tile_count(rows: DataFrame, less: Column | int = 0) -> Column:
    return ceil((F.sum("load") - less) / _tile_capacity(rows))


def _tile(count: str) -> Column:
    return pmod(xxhash64("pivot", "doc_id"), col(count))
