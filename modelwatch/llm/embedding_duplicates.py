"""Find near-duplicate embeddings with a product-quantised index and verify them by exact cosine similarity.

Every distinct vector is a member of one inverted list and probes its few nearest lists as a query.
Each member stores its quantisation error, so by the triangle inequality the distance table lookups
never prune a true match. A match is missed only if neither vector probes the other's list.

Large lists are partitioned into tiles of members and queries. Each tile emits match counts and a
spanning forest of its matches, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from modelwatch.llm.arrays import to_list_array, places
from modelwatch.llm.components import connected_components, find_component_roots
from modelwatch.llm.corpus import materialize_with_cleanup
from modelwatch.llm.product_codes import SUBSPACE_WIDTH, IndexShape, Quantizer
from modelwatch.scaling.joins import lookup_join, salted_join
from modelwatch.scaling.scratch import frees_scratch
from modelwatch.session import min_slice_rows, task_count

_QUERY_BATCH_SIZE = 512
# Allows for rounding error in the single-precision distance tables.
_ROUNDING_TOLERANCE = 2e-3
_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("vector_no", "links", "first_id", "root")]
)


@frees_scratch
def embedding_groups(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.99,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for every row of ``vec_id`` and ``embedding``.

    Vectors match if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component of matches, and that row is marked
    ``kept``. Enough lists are probed to find about ``recall`` of the pairs exactly at the threshold,
    and more of the closer ones. A recall of 1 probes every list, which is exact and takes quadratic time.

    The index is trained on at most ``sample_rows`` vectors and then populated with all of them. The
    number of centroids is the square root of the vector count, capped at an eighth of the sample size.
    If lists would still exceed a tile, each is split into sublists, subject to the same cap, which
    scales to billions of vectors.

    Identical vectors, including duplicate rows, always match. Vectors of different dimensions never do.
    Nor does a vector that is null or zero, has a null or non-finite element, or has a null id.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    input_df = embeddings.select(col("vec_id").cast("long"), "embedding")
    vectors = materialize_with_cleanup(
        input_df.filter(_is_valid_embedding())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns(
            {"digest": _embedding_digest(), "vector_no": monotonically_increasing_id()}
        )
    )
    matches = materialize_with_cleanup(
        _find_similar_vectors(vectors, threshold, recall, sample_rows, seed)
    )
    roots = connected_components(matches.select("first_id", "root")).toDF(
        "first_id", "root"
    )
    assignments = (
        vectors.join(
            matches.groupBy("vector_no").agg(F.sum("links").alias("links")),
            "vector_no",
            "left",
        )
        .join(roots, "first_id", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS links",
            "coalesce(root, first_id) AS root",
        )
    )
    component_id = coalesce("root", "vec_id")
    row_digests = materialize_with_cleanup(
        input_df.select(
            "vec_id", when(_is_valid_embedding(), _embedding_digest()).alias("digest")
        )
    )
    return salted_join(row_digests, assignments, ["digest"], "left").select(
        "vec_id",
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def choose_index_shape(
    num_vectors: int, sample_size: int, tile_members: int
) -> IndexShape:
    """Choose enough lists for an average one to fill at most half a tile, as far as the sample size allows."""
    max_centroids = max(1, sample_size // 8)
    num_centroids = min(math.isqrt(num_vectors), max_centroids)
    return IndexShape(
        num_centroids,
        min(math.ceil(2 * num_vectors / num_centroids / tile_members), max_centroids),
    )


def _max_tile_members(spark: SparkSession) -> int:
    return max(min_slice_rows(spark) // 5, 16)


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _embedding_digest() -> Column:
    return struct(
        *(xxhash64(lit(field), "embedding").alias(field) for field in ("high", "low"))
    )


def _find_similar_vectors(
    vectors: DataFrame, threshold: float, recall: float, sample_rows: int, seed: int
) -> DataFrame:
    """Return rows that each hold a vector's partial match count (``links``) and a connected ``root``."""
    spark = vectors.sparkSession
    num_vectors = vectors.count()
    schema = ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names)
    if num_vectors == 0:
        return spark.createDataFrame([], schema)
    sample = _sample_unit_vectors(vectors, num_vectors, sample_rows)
    rng = np.random.default_rng(seed)
    holdout_size = len(sample) // 5
    shape = choose_index_shape(num_vectors, len(sample), _max_tile_members(spark))
    quantizer = Quantizer.fit(sample[holdout_size:], shape, rng)
    probes = quantizer.sufficient_probes(
        sample[: holdout_size or None], threshold, recall, rng
    )
    index = materialize_with_cleanup(_with_index_columns(vectors, quantizer, probes))

    def search(tile: pa.Table) -> pa.Table:
        is_member = tile["codes"].is_valid().to_numpy()
        members = tile.filter(is_member)
        queries = tile.filter(~is_member)
        batches = (
            _search_tile(members, queries, quantizer, threshold) if len(members) else []
        )
        return pa.Table.from_batches(batches, _MATCH_SCHEMA)

    tile_keys = ["list", "member_tile", "query_tile"]
    return (
        _tiles(index)
        .repartition(task_count(spark), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search, schema)
    )


def _sample_unit_vectors(
    vectors: DataFrame, num_vectors: int, max_rows: int
) -> np.ndarray:
    """Sample up to ``max_rows`` unit vectors by hash.

    They are resized to the most common dimension, rounded up to a multiple of ``SUBSPACE_WIDTH``.
    """
    candidates = vectors.filter(
        pmod(col("digest.low"), lit(num_vectors)) < 2 * max_rows
    )
    sample = (
        candidates.orderBy("digest")
        .limit(max_rows)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    modal_dim = np.bincount(sample.value_lengths().to_numpy()).argmax()
    return _normalise_vectors(
        sample, SUBSPACE_WIDTH * math.ceil(modal_dim / SUBSPACE_WIDTH)
    ).astype(np.float32)


def _with_index_columns(
    vectors: DataFrame, quantizer: Quantizer, probes: IndexShape
) -> DataFrame:
    """Add each vector's ``lists`` to probe, its ``codes`` in the first list, and its quantisation ``error``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.table(batch).to_batches(_QUERY_BATCH_SIZE):
                unit_vectors = _normalise_vectors(
                    block["embedding"], quantizer.centres.shape[1]
                ).astype(np.float32)
                lists = quantizer.nearest_lists(unit_vectors, probes)
                codes, errors = quantizer.encode(unit_vectors, lists[:, 0])
                yield (
                    block.append_column(
                        "lists",
                        to_list_array(
                            lists.astype(np.int32).ravel(),
                            np.full(len(block), lists.shape[1]),
                        ),
                    )
                    .append_column("codes", pa.array([row.tobytes() for row in codes]))
                    .append_column("error", pa.array(errors))
                )

    input_df = vectors.drop("digest")
    return input_df.mapInArrow(
        encode,
        f"{input_df.schema.toDDL()}, lists array<int>, codes binary, error float",
    )


def _tiles(index: DataFrame) -> DataFrame:
    """Tile each list so that every member-query pair shares exactly one tile. Queries have null ``codes``."""
    queries_per_tile = min_slice_rows(index.sparkSession)
    probes = index.select("*", posexplode("lists").alias("rank", "list"))
    tile_counts = probes.groupBy("list").agg(
        ceil(count_if(col("rank") == 0) / _max_tile_members(index.sparkSession)).alias(
            "member_tiles"
        ),
        ceil(count("*") / max(queries_per_tile, 64)).alias("query_tiles"),
    )
    probes = lookup_join(probes, tile_counts.filter("member_tiles > 0"), ["list"])

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        df = df.withColumn(
            f"{side}_tile", pmod(xxhash64("vector_no"), col(f"{side}_tiles"))
        )
        return df.withColumn(
            f"{other_side}_tile",
            explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)),
        )

    members = assign_tiles(probes.filter("rank = 0"), "member", "query")
    queries = assign_tiles(
        probes.drop("codes", "error").withColumn("lists", F.slice("lists", 1, 1)),
        "query",
        "member",
    )
    return members.unionByName(queries, allowMissingColumns=True).drop(
        "rank", "member_tiles", "query_tiles"
    )


def _search_tile(
    members: pa.Table, queries: pa.Table, quantizer: Quantizer, threshold: float
) -> Iterator[pa.RecordBatch]:
    codes = np.frombuffer(b"".join(members["codes"].to_pylist()), np.uint8).reshape(
        len(members), -1
    )
    max_distances = (
        math.sqrt(2 - 2 * threshold) + members["error"].to_numpy() + _ROUNDING_TOLERANCE
    )
    probed_lists = np.stack(members["lists"].to_numpy())

    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        unit_vectors = _normalise_vectors(
            batch["embedding"], quantizer.centres.shape[1]
        ).astype(np.float32)
        is_candidate = (
            quantizer.distances(unit_vectors, members["list"][0].as_py(), codes)
            <= max_distances[:, None]
        )
        # Deduplicate pairs that probe each other's list: keep the one whose query has the lower vector_no.
        is_mutual = _rows_contain(probed_lists, batch["lists"].flatten().to_numpy())
        is_candidate &= ~is_mutual | (
            batch["vector_no"].to_numpy() < members["vector_no"].to_numpy()[:, None]
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if len(rows):
            left = members.take(rows)
            right = pa.table(batch.take(columns))
            similarities = _cosine_similarities(
                left["embedding"].combine_chunks(), right["embedding"].combine_chunks()
            )
            yield _summarise_matches(
                left,
                right,
                is_candidate[np.ix_(rows, columns)] & (similarities >= threshold),
            )


def _rows_contain(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating whether each row contains each value."""
    distinct, inverse = np.unique(values, return_inverse=True)
    contains = np.zeros((len(rows), len(distinct)), bool)
    is_present = np.isin(rows, distinct)
    contains[np.nonzero(is_present)[0], np.searchsorted(distinct, rows[is_present])] = (
        True
    )
    return contains[:, inverse]


def _summarise_matches(
    left: pa.Table, right: pa.Table, is_match: np.ndarray
) -> pa.RecordBatch:
    match_counts = np.concatenate(
        [is_match @ right["copies"].to_numpy(), left["copies"].to_numpy() @ is_match]
    )
    vector_nos, ids = (
        np.concatenate([left[name], right[name]]) for name in ("vector_no", "first_id")
    )
    rows, columns = np.nonzero(is_match)
    roots = ids[find_component_roots(len(ids), rows, len(left) + columns)]
    return pa.record_batch(
        [vector_nos, match_counts, ids, roots], schema=_MATCH_SCHEMA
    ).filter(match_counts > 0)


def _cosine_similarities(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return pairwise cosine similarities, with 0 where the dimensions differ."""
    left_dims = left.value_lengths().to_numpy()
    right_dims = right.value_lengths().to_numpy()
    dim = min(left_dims.max(), right_dims.max())
    return (
        _normalise_vectors(left, dim)
        @ _normalise_vectors(right, dim).T
        * (left_dims[:, None] == right_dims)
    )


def _normalise_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad to ``dim``. Resizing never increases a distance."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(float)
    starts = np.cumsum(lengths) - lengths
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    values = np.ldexp(
        values,
        -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1].repeat(lengths),
    )
    values /= np.sqrt(np.add.reduceat(values**2, starts)).repeat(lengths)
    unit_vectors = np.zeros((len(vectors), dim))
    unit_vectors[np.arange(dim) < lengths[:, None]] = values[places(lengths) < dim]
    return unit_vectors
