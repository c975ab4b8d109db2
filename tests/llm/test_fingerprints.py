import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from modelwatch.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    prose,
    with_words_replaced,
    split_words,
)

PAIRS = [
    ("a b", "a b c d"),
    ("a " * 10, "a " * 30),
    ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
    (prose(1, 300), with_words_replaced(prose(1, 300), 40, seed=1)),
    (prose(2, 20_000), prose(3, 5_000)),
    ("nothing", "shared"),
]


def generalised_jaccard(left, right):
    left = Counter(split_words(left))
    right = Counter(split_words(right))
    return (left & right).total() / (left | right).total()


def weighted_minhash_draw(word, weight, sample_index):
    """Return a word's weighted MinHash key for one sample and the hex digest used if that key is the minimum."""

    def chain_hash(*fields, state=42):
        for value, n_bytes in fields:
            state = xxh64_intdigest(value.to_bytes(n_bytes, "little"), state)
        return state

    term_hash = xxh64_intdigest(word.encode(), 42)
    sample_hash = chain_hash((term_hash, 8), (sample_index, 4))
    random_bits = [
        sample_hash,
        sample_hash >> 16,
        sample_hash >> 32,
        sample_hash >> 48,
        chain_hash((sample_hash, 8)),
    ]
    a, b, c, d, offset = (((bits & 0xFFFF) + 0.5) / 2**16 for bits in random_bits)
    bin_width = -math.log(a * b)
    bin_index = math.floor(math.log(weight) / bin_width + offset)
    key = -math.log(c * d) * math.exp(-bin_width * (bin_index - offset + 1))
    return (
        key,
        f"{chain_hash((term_hash, 8), (bin_index, 8), (sample_index, 4)) >> 32:08x}",
    )


def test_fingerprints_match_reference_even_when_minimum_key_is_large(spark):
    # Synthetic words, chosen because they all have a large MinHash key in the first sample.
    large_key_words = [
        word
        for word in map("w{}".format, range(1000))
        if weighted_minhash_draw(word, 1, 0)[0] > 1
    ]
    texts = [
        " ".join(large_key_words),
        "alone",
        *(text for pair in PAIRS for text in pair),
    ]
    expected = {
        doc_id: "".join(
            min(weighted_minhash_draw(*term, i) for term in weights.items())[1]
            for i in range(64)
        )
        for doc_id, weights in enumerate(Counter(split_words(text)) for text in texts)
    }
    assert (
        dict(compute_fingerprints(documents(spark, list(enumerate(texts)))).collect())
        == expected
    )


def test_fingerprint_similarity_approximates_generalised_jaccard(spark):
    rows = [
        (pair_id, side, text)
        for pair_id, pair in enumerate(PAIRS)
        for side, text in enumerate(pair)
    ]
    docs = documents(spark, rows, "pair int, sample int, text string")
    fingerprints = compute_fingerprints(docs, by=["pair", "sample"], samples=4000)
    similarities = dict(
        fingerprints.groupBy("pair")
        .agg(fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")))
        .collect()
    )
    # The tolerance is four standard deviations of a proportion estimated from 4,000 samples.
    assert similarities == {
        pair_id: pytest.approx(generalised_jaccard(*pair), abs=0.032)
        for pair_id, pair in enumerate(PAIRS)
    }
    assert similarities[len(PAIRS) - 1] == 0


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "twice row\nsame the"),
        (2, "first text of one id Second TEXT that"),
    ]
    fingerprints = dict(compute_fingerprints(documents(spark, rows)).collect())
    assert fingerprints.keys() == {doc_id for doc_id, _ in rows}
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {512}
    assert (
        fingerprints[901] == fingerprints[902] == fingerprints[903] != fingerprints[904]
    )
    assert (fingerprints[906], fingerprints[907]) == (fingerprints[1], fingerprints[2])
    assert compute_fingerprints(documents(spark, [])).count() == 0


def test_prepartitioned_input_needs_no_extra_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        compute_fingerprints(documents(spark, EDGE_CASE_ROWS).repartition(4, "doc_id"))
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "InArrow" not in plan
