import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelwatch.llm import jaccard_join
from modelwatch.llm.components import connected_components
from modelwatch.llm.jaccard_join import (
    SimilaritySettings,
    near_duplicate_groups,
    similar_pairs,
)
from modelwatch.llm.parity_sketches import SetComparator, SizeBands
from modelwatch.session import MIN_SLICE_ROWS
from tests.building import make_df
from tests.comparing import assert_rows
from tests.conftest import cluster_sized, session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    prose,
    reference_connected_components,
    with_words_replaced,
)


def make_corpus() -> list[tuple]:
    """Build rows with near-threshold groups, a transitive chain, boilerplate-heavy texts and exact ties."""
    texts = [
        with_words_replaced(prose(seed % 3, 150), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    chain_words = prose(7, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 9)]
    texts += [prose(8, 80) + " " + prose(100 + seed, 4 + seed) for seed in range(16)]
    texts += [
        prose(9, 104),
        prose(9, 84),
        prose(10, 104),
        prose(10, 83),
        prose(11, 30_000),
        prose(11, 29_000),
    ]
    texts += ["Two  WORDS", "two\nwords", "two words more", *[prose(12, 40)] * 30]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def shingles(text, width=5):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def links(shingle_sets, percent=80):
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            yield min(left_id, right_id), max(
                left_id, right_id
            ), intersection_size / union_size


@pytest.mark.usefixtures("either_plan")
def test_near_duplicate_groups_match_brute_force(spark):
    rows = make_corpus()
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    roots = reference_connected_components(
        dict(shingle_sets), [edge[:2] for edge in links(shingle_sets)]
    )
    expected = [
        (doc_id, len(shingles(text)), roots.get(doc_id)) for doc_id, text in rows
    ]
    assert_rows(
        near_duplicate_groups(documents(spark, rows)).drop("representative_id"),
        expected,
    )


def test_most_documents_sharing_a_template_skip_tiled_comparison(spark, monkeypatch):
    rows = [
        (doc_id, f"{prose(0, 170)} {prose(doc_id, 30)}") for doc_id in range(1, 400)
    ]
    rows += [(1000 + doc_id, f"{text} more") for doc_id, text in rows[:5]]
    tiled_ids = set()
    original_tile_pairs = jaccard_join._tile_pairs

    def spy_tile_pairs(members):
        tiled_ids.update(row.doc_id for row in members.collect())
        return original_tile_pairs(members)

    monkeypatch.setattr(jaccard_join, "_tile_pairs", spy_tile_pairs)
    with session_settings(spark, {MIN_SLICE_ROWS: 100}):
        groups = near_duplicate_groups(documents(spark, rows))
    assert_rows(
        groups.select("doc_id", "component_id"),
        [(doc_id, doc_id % 1000) for doc_id, _ in rows],
    )
    assert len(tiled_ids) < len(rows) / 5


def test_finds_all_similar_representative_pairs_with_custom_settings(spark):
    rows = make_corpus()[: -len(EDGE_CASE_ROWS)]
    representatives = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    expected = list(
        links(
            [(doc_id, shingle_set) for shingle_set, doc_id in representatives.items()],
            percent=70,
        )
    )
    with cluster_sized(spark):
        assert_rows(
            similar_pairs(
                documents(spark, rows), SimilaritySettings(width=3, threshold=0.7)
            ),
            expected,
        )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from(["1/2", "4/5", "19/20", "1"]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_cell_key_under_worst_case_ordering(
    n_shared, skew, ratio, seed
):
    threshold = Fraction(ratio)
    n_differing = int(n_shared * (1 - threshold) / threshold)
    hashes = np.random.default_rng(seed).integers(
        0, 2**64, n_shared + n_differing, np.uint64
    )
    n_left_only = int(skew * n_differing)
    sets = [np.sort(hashes[: n_shared + n_left_only]), np.sort(hashes[n_left_only:])]
    bands = SizeBands(threshold)
    left, right = (
        {band: (slack, set(keys)) for band, slack, keys in bands.cell_keys(side)}
        for side in sets
    )
    assert any(
        len(left[band][1] & right[band][1]) > max(left[band][0], right[band][0])
        for band in left.keys() & right
    )
    comparator = SetComparator(sets, threshold)
    assert comparator.sift(0, np.array([1])).tolist() == [1]
    assert comparator.link(0, 1) == n_shared / (n_shared + n_differing)


def test_connected_components_of_path_and_star_graphs_across_blocks(spark):
    path = random.Random(1).sample(range(-50, 100), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 400)),
        (7, 7),
        (None, 3),
        (600, 601),
    ]
    expected = [(node, min(path)) for node in path if node != min(path)] + [
        (601, 600),
        (500, 300),
    ]
    with cluster_sized(spark):
        roots = connected_components(make_df(spark, "a long, b long", edges))
        assert_rows(roots, expected + [(leaf, 300) for leaf in range(301, 400)])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
