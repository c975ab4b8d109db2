import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from modelwatch.llm.language_model import ppm_scores, unigram_scores
from modelwatch.llm.queries import language_model_scores
from modelwatch.session import MAX_BROADCAST_BYTES
from tests.comparing import assert_rows
from tests.conftest import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus,
    documents,
    split_lowercase_words,
    prose,
)

ROWS = [(doc_id, prose(doc_id, 10 * doc_id)) for doc_id in range(20)] + EDGE_CASE_ROWS
HOLDOUT_FILTER = "doc_id % 5 = 0"
TRAINING_TEXTS = [text for doc_id, text in ROWS if doc_id is None or doc_id % 5]


@pytest.fixture
def few_keys_broadcast(spark):
    with session_settings(spark, {MAX_BROADCAST_BYTES: 30_000}):
        yield


def reference_ppm(training_texts, order):
    """Fit a PPM model and return a function that computes a text's log10 probability symbol by symbol."""

    def get_context_symbol_pairs(text):
        data = ("\n" * order + " ".join(split_lowercase_words(text)) + "\n").encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        pair for text in training_texts for pair in get_context_symbol_pairs(text)
    ):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                byte: count
                for byte, count in counts_by_context[context[backoff:]].items()
                if byte not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator if counts else 1
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    assert sum(
        probability(b" kalo"[:order], byte) for byte in range(256)
    ) == pytest.approx(1)
    return lambda text: sum(
        math.log10(probability(*pair)) for pair in get_context_symbol_pairs(text)
    )


@pytest.mark.parametrize("order", [0, 5])
def test_ppm_scores_match_reference(spark, few_keys_broadcast, order):
    score_text = reference_ppm(TRAINING_TEXTS, order)
    result = ppm_scores(documents(spark, ROWS), expr(HOLDOUT_FILTER), order=order)
    assert_rows(
        result.select("doc_id", "score"),
        [(doc_id, score_text(text)) for doc_id, text in ROWS],
    )


def test_unigram_scores_match_reference(spark, few_keys_broadcast):
    counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*split_lowercase_words(text), None]
    )
    expected = []
    for doc_id, text in ROWS:
        token_counts = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                score,
            )
        )
    result = unigram_scores(documents(spark, ROWS), expr(HOLDOUT_FILTER))
    assert_rows(
        result.select("doc_id", "n_tokens", "n_known", "train_tokens", "score"),
        expected,
    )


def test_language_model_query_scores_all_rows_without_truncation(spark, tmp_path):
    rows = [*ROWS, (77, prose(77, 20_000))]
    ids, texts = zip(*rows)
    holdout_mask = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in ids
    ]
    score_text = reference_ppm(
        [text for text, is_holdout in zip(texts, holdout_mask) if not is_holdout], 5
    )
    expected = list(
        zip(
            ids,
            holdout_mask,
            (len(split_lowercase_words(text)) + 1 for text in texts),
            map(score_text, texts),
        )
    )
    result = language_model_scores(spark, write_corpus(tmp_path, rows))
    assert_rows(result.select("doc_id", "held_out", "n_tokens", "score"), expected)
    assert any(holdout_mask)


def test_untrained_model_uses_eight_bits_per_symbol(spark):
    result = ppm_scores(
        documents(spark, [(1, "some text"), (2, None)]), lit(True), order=1
    )
    assert_rows(result.select("n_symbols", "bits_per_symbol"), [(10, 8.0), (1, 8.0)])


def test_empty_table(spark):
    assert ppm_scores(documents(spark, []), order=1).count() == 0
    assert unigram_scores(documents(spark, [])).count() == 0
