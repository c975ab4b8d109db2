"""Test importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from modelwatch.llm import queries, queries_sql
from modelwatch.llm.importance import HashedNgrams, compute_importance_weights, resample
from modelwatch.llm.quickselect import kth_smallest
from tests.building import make_df
from tests.comparing import assert_matches_sql, assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    VOCABULARY,
    documents,
    get_physical_plan,
    prose,
)

WEIGHT_SCHEMA = "doc_id long, n_words long, weight long"


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def noise(seed, doc_id):
    digest = hashlib.sha256(
        f"{seed}:{doc_id}".removesuffix(":None").encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def reference_resample(rows, target_texts, features, percent, min_words, seed):
    def hash_ngrams(text):
        words = tokenize_words(text)
        ngrams = (
            words[i : i + n]
            for n in range(1, features.longest + 1)
            for i in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % features.buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    scale = (corpus_counts.total() + features.buckets) / (
        target_counts.total() + features.buckets
    )
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(
                1000 * math.log((target_counts[b] + 1) / (corpus_counts[b] + 1) * scale)
            )
            for b in hash_ngrams(text)
        ]
        scored.append(
            [
                doc_id,
                len(tokenize_words(text)),
                len(log_ratios),
                sum(log_ratios),
                sum(log_ratios) + noise(seed, doc_id),
                None,
            ]
        )
    eligible = sorted(
        (row for row in scored if row[1] >= min_words),
        key=lambda r: (-r[4], r[0] is None, r[0] or 0),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[-1] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize(("longest", "percent", "min_words"), [(1, 29, 5), (3, 100, 0)])
def test_weights_scores_and_ranks_match_reference(
    spark, either_plan, longest, percent, min_words
):
    rows = [(doc_id, prose(doc_id, doc_id % 30).title()) for doc_id in range(120)]
    rows += [*EDGE_CASE_ROWS, (500, "It's 9:30; a_b `Ä` ÿ"), (501, prose(7, 100_000))]
    target_texts = [" ".join(VOCABULARY[:200]), None, ""]
    features = HashedNgrams(longest, buckets=97)
    weights = compute_importance_weights(
        documents(spark, rows), documents(spark, enumerate(target_texts)), features
    )
    assert "Exchange" not in get_physical_plan(weights)
    result = resample(weights, share=percent / 100, min_words=min_words, seed=3)
    assert_rows(
        result, reference_resample(rows, target_texts, features, percent, min_words, 3)
    )


def test_ties_break_by_smallest_id_and_cutoff_can_split_duplicates(spark):
    ids = [None, 9, 7, 7, 7, -2, 8, 5]
    weights = make_df(
        spark, WEIGHT_SCHEMA, [(doc_id, 1, -noise(0, doc_id)) for doc_id in ids]
    )
    result = resample(weights, share=0.5)
    assert {score for (score,) in collect_sorted(result, "score")} == {
        0
    } and result.count() == len(ids)
    assert collect_sorted(result.filter("rank IS NOT NULL"), "rank", "doc_id") == [
        (1, -2),
        (2, 5),
        (3, 7),
        (4, 7),
    ]


def test_selects_documents_similar_to_target(spark):
    rng = random.Random(0)
    in_domain_texts = [" ".join(rng.choices(VOCABULARY[:40], k=60)) for _ in range(30)]
    rows = enumerate([*in_domain_texts[:10], *(prose(seed, 60) for seed in range(90))])
    weights = compute_importance_weights(
        documents(spark, rows), documents(spark, enumerate(in_domain_texts[10:]))
    )
    assert collect_sorted(
        resample(weights, share=0.1).filter("rank > 0"), "doc_id"
    ) == [(n,) for n in range(10)]


def test_handles_empty_inputs_and_samples(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a word")])
    assert (
        resample(compute_importance_weights(empty_df, single_doc_df), share=0.5).count()
        == 0
    )
    assert collect_sorted(
        resample(compute_importance_weights(single_doc_df, empty_df), share=0.5),
        "n_features",
        "rank",
    ) == [(3, None)]


@pytest.mark.parametrize("k", [1, 700, 1999, 2000])
def test_quickselect_finds_kth_key_with_many_duplicates(spark, k):
    rng = random.Random(k)
    keys = [(0, 0)] * 700 + [
        (rng.randint(-5, 5), rng.randint(0, 999)) for _ in range(1300)
    ]
    df = make_df(spark, "major long, minor long", keys)
    assert (
        df.select(kth_smallest(df, ["major", "minor"], k, pivots=4)).first()[0]
        == sorted(keys)[k - 1]
    )


def test_quickselect_rejects_out_of_range_k(spark):
    with pytest.raises(ValueError, match="between 1 and the number of rows"):
        kth_smallest(spark.range(3), ["id"], 4)


def test_benchmark_resample_query_matches_sql(spark, medium_data):
    result = queries.benchmark_resample(spark, medium_data)
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}
    assert_matches_sql(result, queries_sql.BENCHMARK_RESAMPLE, medium_data)
