import numpy as np

from modelwatch.llm.embedding_duplicates import embedding_groups, choose_index_shape
from modelwatch.llm.product_codes import IndexShape, Quantizer
from modelwatch.llm.queries import vector_duplicates
from modelwatch.session import MIN_SLICE_ROWS
from tests.building import INF, NAN, write_parquet_file
from tests.comparing import assert_rows
from tests.conftest import session_settings
from tests.llm.corpora import documents, reference_connected_components

SCHEMA = "vec_id long, embedding array<float>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosines(vectors, cosines, rng):
    """For each unit vector, return a random vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def brute_force_adjacency(vectors):
    normalized = normalize_vectors(vectors.astype(float))
    return (normalized @ normalized.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            3
            * rotate_to_cosines(
                base_vectors, rng.uniform(0.945, 0.955, len(base_vectors)), rng
            ),
        ]
    ).astype("f4")
    expected_degrees = brute_force_adjacency(vectors).sum(axis=1)
    result = embedding_groups(
        documents(spark, enumerate(vectors.tolist()), SCHEMA)
    ).orderBy("vec_id")
    actual_degrees = np.array([row.n_links for row in result.collect()])
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() / expected_degrees.sum() >= 0.97


def test_skewed_group_has_exact_link_counts_across_tiles(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.normal(size=(400, 30)))
    dense_cluster = rotate_to_cosines(
        base_vectors[[0] * 200], rng.uniform(0.96, 1, 200), rng
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, dense_cluster, base_vectors[[0, 0, 1, 1, 1]]])
    ).astype("f4")
    adjacency = brute_force_adjacency(vectors)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    with session_settings(spark, {MIN_SLICE_ROWS: 64}):
        result = embedding_groups(
            documents(spark, enumerate(vectors.tolist()), SCHEMA),
            recall=1.0,
            sample_rows=64,
        )
    assert_rows(
        result,
        [
            (node, adjacency[node].sum(), root, node == root)
            for node, root in roots.items()
        ],
    )


def test_vector_duplicates_query_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.normal(size=(100, 32)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_to_cosines(base_vectors, np.tile([0.9, 0.999], 50), rng),
            base_vectors[:3],
        ]
    ).astype("f4")
    write_parquet_file(
        tmp_path / "embeddings.parquet",
        {"vec_id": range(len(vectors)), "embedding": list(vectors)},
    )
    adjacency = brute_force_adjacency(vectors)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (node, adjacency[node].sum(), root, node == root)
        for node, root in roots.items()
    ]
    assert_rows(vector_duplicates(spark, str(tmp_path)), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [3e38, 3e38]),
        (22, [1e-40, 1e-40]),
    ]
    rows += [
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (25, [1.0] * 9),
        (26, [2.0] * 9),
        (None, [1.0, 1.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 23, 24, None)
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)]
    expected += [(25, 1, 25, True), (26, 1, 25, False)]
    assert_rows(embedding_groups(documents(spark, rows, SCHEMA)), expected)
    assert embedding_groups(documents(spark, [], SCHEMA)).count() == 0


def test_approximate_distance_error_is_bounded_by_quantization_error():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(3000, 32))).astype("f4")
    quantizer = Quantizer.fit(vectors[:1000], IndexShape(8), rng)
    members = vectors[quantizer.nearest_lists(vectors, IndexShape(1))[:, 0] == 3]
    codes, errors = quantizer.encode(members, np.full(len(members), 3))
    exact_distances = np.linalg.norm(members[:, None] - vectors[None, :200], axis=2)
    assert (
        np.abs(quantizer.distances(vectors[:200], 3, codes) - exact_distances)
        <= errors[:, None] + 1e-3
    ).all()
    assert errors.mean() < 0.45


def test_inverted_lists_stay_short_and_recall_high_with_fixed_sample_size():
    rng = np.random.default_rng(3)
    for n_vectors in (4_000, 16_000, 64_000):
        vectors = normalize_vectors(rng.normal(size=(n_vectors, 32))).astype("f4")
        sample = vectors[:800]
        shape = choose_index_shape(n_vectors, 800, tile_members=50)
        quantizer = Quantizer.fit(sample[160:], shape, rng)
        list_ids = quantizer.nearest_lists(vectors, IndexShape(1))[:, 0]
        assert np.bincount(list_ids)[list_ids].mean() < 50

        probes = quantizer.sufficient_probes(sample[:160], 0.95, 0.99, rng)
        pairs = vectors[-1000:], rotate_to_cosines(
            vectors[-1000:], np.full(1000, 0.95), rng
        )
        left_lists, right_lists = (
            quantizer.nearest_lists(side, probes) for side in pairs
        )
        assert (
            (left_lists == right_lists[:, :1]) | (right_lists == left_lists[:, :1])
        ).any(axis=1).mean() >= 0.97
        assert quantizer.sufficient_probes(sample, 0.95, 1.0, rng) == shape


def test_cosine_threshold_is_inclusive(spark):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [1.0, 1.0, 1.0, 1.0]),
        (3, [0.99, -1.0, -1.0, -1.0]),
    ]
    result = embedding_groups(documents(spark, rows, SCHEMA), threshold=0.5, recall=1.0)
    assert_rows(result, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])
