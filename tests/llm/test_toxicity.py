"""Test the per-class n-gram models against a dictionary-based reference implementation."""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from modelwatch.llm.toxicity import VOCABULARY_SIZE, Smoothing, fit_toxicity
from tests.building import make_df
from tests.llm.corpora import documents, insulting, prose

PLAIN = Smoothing(2.0, 3.0, 20)
BLIND = Smoothing(2.0, 1e9, 20)
# The insults are synthetic test data.
TEXTS = [(1, f"{insulting(seed, 60)} you clod") for seed in range(40)]
TEXTS += [(0, f"{prose(seed, 60)} you too") for seed in range(40, 140)]


def triples(text):
    words = [None, None, *re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower())]
    return list(zip(words, words[1:], words[2:]))


def build_ngram_distributions(counts, discount, contrast):
    """Return the word probabilities and backoff weight for each class and context."""
    words_by_context = defaultdict(set)
    for _, context, word in counts:
        words_by_context[context].add(word)
    models = defaultdict(lambda: ({}, 1.0))
    for context, words in words_by_context.items():
        totals = [
            sum(counts[label, context, word] for word in words) for label in (0, 1)
        ]
        discounted = [{}, {}]
        for label in (0, 1):
            for word in words:
                expected = (
                    (counts[1 - label, context, word] + 1)
                    / max(totals[1 - label], 1)
                    * totals[label]
                )
                discounted[label][word] = max(
                    counts[label, context, word] - discount - contrast * expected, 0
                )
        residuals = {
            word: sum(counts[c, context, word] - discounted[c][word] for c in (0, 1))
            for word in words
        }
        residual_total = sum(residuals.values())
        shared_probs = {
            word: max(count - discount, 0) / residual_total
            for word, count in residuals.items()
        }
        for label, total in enumerate(totals):
            residual_mass = 1 - sum(discounted[label].values()) / max(total, 1)
            probs = {
                word: discounted[label][word] / max(total, 1)
                + residual_mass * shared_probs[word]
                for word in words
            }
            models[label, context] = probs, residual_mass * (
                1 - sum(shared_probs.values())
            )
    return models


def compute_reference_scores(texts, discount, contrast, neutral_words):
    distinct_trigrams = {
        (label, *trigram) for label, text in TEXTS for trigram in triples(text)
    }
    bigrams = Counter(
        (label, context, word) for label, _, context, word in distinct_trigrams
    )
    unigrams = Counter((label, None, word) for label, _, word in bigrams)
    unigram_model, bigram_model = (
        build_ngram_distributions(counts, discount, contrast)
        for counts in (unigrams, bigrams)
    )

    def get_probability(label, context, word):
        (unigram_probs, uniform_weight), (bigram_probs, backoff) = (
            unigram_model[label, None],
            bigram_model[label, context],
        )
        return bigram_probs.get(word, 0) + backoff * (
            unigram_probs.get(word, 0) + uniform_weight / VOCABULARY_SIZE
        )

    for trigrams in map(triples, texts):
        log_ratios = [
            math.log(
                get_probability(1, *trigram[1:]) / get_probability(0, *trigram[1:])
            )
            for trigram in trigrams
        ]
        yield sum(log_ratios) / (len(log_ratios) + neutral_words)


@pytest.fixture(scope="module")
def classes(spark):
    docs = documents(spark, [(doc_id, text) for doc_id, (_, text) in enumerate(TEXTS)])
    labels = make_df(
        spark,
        "doc_id long, label int",
        [(doc_id, row[0]) for doc_id, row in enumerate(TEXTS)],
    )
    return fit_toxicity(
        docs, labels, smoothings=[BLIND._replace(discount=1.0), PLAIN, BLIND]
    ).classes


def test_fit_selects_smoothing_that_separates_training_classes(classes):
    assert classes.smoothing == PLAIN


def test_evidence_matches_reference_including_multi_megabyte_text(classes):
    texts = [
        "",
        "You clod!",
        "you too",
        "unheard of",
        prose(500, 80),
        insulting(501, 400_000),
    ]
    assert classes.evidence(pa.array(texts)) == pytest.approx(
        list(compute_reference_scores(texts, *PLAIN))
    )
