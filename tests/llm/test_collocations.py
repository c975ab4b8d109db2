"""Test collocation mining against a brute-force reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from modelwatch.llm import queries, queries_sql
from modelwatch.llm.collocations import mine_collocations, score_phrases
from modelwatch.llm.fm_index import BidirectionalIndex, build_bwt_pair
from modelwatch.llm.phrase_counts import find_frequent_phrases, build_shard_indexes
from modelwatch.session import task_count
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, documents, shuffles_of_writes

SCHEMA_WITH_LANGUAGE = "doc_id long, text string, lang string"


def reference_collocations(rows, max_length, min_count, absorbed_percent, top_k):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            ngrams = (
                words[i : i + n]
                for n in range(1, max_length + 1)
                for i in range(len(words) - n + 1)
            )
            counts["und" if lang is None else lang].update(ngrams)
    result = []
    for lang, freq in counts.items():
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates, scored = [
            p for p, count in freq.items() if len(p) > 1 and count >= min_count
        ], []
        for p in candidates:
            superphrases = (
                q
                for q in candidates
                if q != p and any(q[i : i + len(p)] == p for i in range(len(q)))
            )
            if all(100 * freq[q] < absorbed_percent * freq[p] for q in superphrases):
                score, k = min(
                    (1000 * freq[p] * n_words // (freq[p[:k]] * freq[p[k:]]), k)
                    for k in range(1, len(p))
                )
                scored.append(
                    (-score, -freq[p], b" ".join(p), freq[p[:k]], freq[p[k:]])
                )
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[:top_k], start=1
        ):
            result.append(
                (lang, rank, phrase.decode(), -count, left, right, n_words, -score)
            )
    return result


@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 6))
def test_index_enumerates_all_phrases_in_both_directions(symbols, max_length):
    text = [*symbols, 0]
    index = BidirectionalIndex(build_bwt_pair(np.array(text), max_length))
    phrases = index.words().intervals
    for length in range(1, max_length + 1):
        ngrams = (tuple(text[start : start + length]) for start in range(len(text)))
        decoded = zip(
            *(words.tolist() for words in index.spell(phrases.forward, length))
        )
        assert dict(zip(decoded, phrases.count)) == Counter(
            ngram for ngram in ngrams if 0 not in ngram
        )
        assert np.array_equal(
            index.intervals(phrases.forward, phrases.count, length), phrases
        )
        if length < max_length:
            left_extended, phrases = (
                index.extend_left(phrases).intervals,
                index.extend_right(phrases).intervals,
            )
            assert sorted(zip(*left_extended)) == sorted(zip(*phrases))


@pytest.mark.parametrize(
    ("longest", "min_count", "percent", "top"), [(5, 2, 100, None), (3, 6, 60, 15)]
)
def test_collocations_match_reference(
    spark, either_plan, longest, min_count, percent, top
):
    fragments = [
        "New York",
        "new",
        "of the",
        "É",
        "é",
        "z",
        "🙂",
        "ﬁ",
        "ha ha ha",
        "a\x00b",
        ",",
        ".\n",
        "\t",
        "x\vy",
    ]
    rng = random.Random(longest)
    rows = [
        (
            doc_id,
            " ".join(rng.choices(fragments, k=25)),
            rng.choice(["en", "en", "und", None, ""]),
        )
        for doc_id in range(60)
    ]
    rows += [(doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS]
    options = {
        "longest": longest,
        "min_count": min_count,
        "absorbed_percent": percent,
        "top": top,
    }
    result = mine_collocations(
        documents(spark, rows, SCHEMA_WITH_LANGUAGE), shard_bytes=300, **options
    )
    assert_rows(
        result.drop("left_extensions", "right_extensions"),
        reference_collocations(rows, *options.values()),
    )


def test_min_count_applies_to_total_across_shards(spark):
    rows = [(doc_id, f"w{doc_id} rare pair v{doc_id}", "en") for doc_id in range(12)]
    shards = build_shard_indexes(
        documents(spark, rows, SCHEMA_WITH_LANGUAGE), longest=5, shard_bytes=1
    )
    assert shards.count() == 12
    phrases_df = find_frequent_phrases(shards, min_count=12)
    assert collect_sorted(phrases_df, "phrase", "count") == [
        ("pair", 12),
        ("rare", 12),
        ("rare pair", 12),
    ]


@pytest.mark.parametrize("words_per_task", [1000, 4])
def test_index_is_not_shuffled_regardless_of_task_count(
    spark, monkeypatch, words_per_task
):
    monkeypatch.setattr("modelwatch.llm.phrase_counts._WORDS_PER_TASK", words_per_task)
    n_copies = 4 * task_count(spark)
    initial_tables = spark.catalog.listTables()
    rows = [
        (1, "a b c", None),
        (None, "A b", "und"),
        (2, None, "en"),
        (3, "", None),
    ] * n_copies
    with shuffles_of_writes() as shuffles:
        shards = build_shard_indexes(
            documents(spark, rows, SCHEMA_WITH_LANGUAGE), longest=3, shard_bytes=8
        )
        phrases_df = find_frequent_phrases(shards, min_count=n_copies + 1)
    assert_rows(
        phrases_df.drop("length"),
        [("und", phrase, 2 * n_copies) for phrase in ("a", "b", "a b")],
    )
    assert shuffles and not any("transforms" in columns for columns in shuffles)
    assert spark.catalog.listTables() == initial_tables


def test_counts_overlapping_occurrences_in_long_document(spark):
    result = mine_collocations(
        documents(spark, [(1, "la " * 1_000_000, "en")], SCHEMA_WITH_LANGUAGE),
        longest=3,
    )
    assert collect_sorted(
        result, "phrase", "count", "left_extensions", "right_extensions"
    ) == [
        ("la la", 999_999, 1, 1),
        ("la la la", 999_998, 0, 0),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**12 + 1
    left_count = 3 * 10**12 + 7
    right_count = 10**13 - 1
    n_words = 9 * 10**14 + 11
    rows = [
        ("en", "a b", 2, count),
        ("en", "a", 1, left_count),
        ("en", "b", 1, right_count),
    ]
    phrases_df = make_df(
        spark, "lang string, phrase string, length int, count long", rows
    )
    scored_df = score_phrases(
        phrases_df, make_df(spark, "lang string, n_words long", [("en", n_words)])
    )
    assert collect_sorted(scored_df, "score") == [
        (1000 * count * n_words // (left_count * right_count),)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " . ", "en")], [(1, "too few words", "en")]]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    result = mine_collocations(documents(spark, rows, SCHEMA_WITH_LANGUAGE))
    assert result.columns[:3] == ["lang", "rank", "phrase"] and result.count() == 0


def test_phrase_collocations_query_matches_sql(spark, medium_data):
    result = queries.phrase_collocations(spark, medium_data)
    assert result.count() > 0 and {
        dtype for _, dtype in result.drop("lang", "phrase").dtypes
    } == {"bigint"}
    assert_matches_sql(result, queries_sql.PHRASE_COLLOCATIONS, medium_data)
