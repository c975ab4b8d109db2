"""Toxicity classification with two Kneser-Ney bigram models, one for toxic and one for non-toxic text.

Independently smoothed models differ on every word due to sampling noise, which overwhelms the few
informative words. Each class therefore retains only the part of a count that clearly exceeds the
count expected from the other class. The remainder is pooled into shared counts. The backoff order is
class bigrams, shared bigrams, class unigrams, shared unigrams, then a uniform distribution.

All counts are continuation counts: the number of distinct words that directly precede an n-gram.
Duplicate texts and boilerplate therefore count once, however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod

from modelwatch.llm.arrays import (
    ALPHANUMERIC_MASK,
    group_sums,
    places,
    mix64,
    split_batches,
    hash_words,
)
from modelwatch.llm.corpus import materialize_with_cleanup
from modelwatch.llm.labelled import classify, logistic, score_text, sample_training_data
from modelwatch.scaling.scratch import scratch_scope

# Assumed vocabulary size for the uniform distribution that unseen words back off to.
VOCABULARY_SIZE = 1_000_000

_START = 0


class Smoothing(NamedTuple):
    """Smoothing hyperparameters.

    ``discount`` is subtracted from every count. Each class retains the excess over ``contrast`` times
    the other class's rate. ``neutral_words`` is added to the text length so that a single word cannot
    dominate the score of a very short text.
    """

    discount: float
    contrast: float
    neutral_words: int


SMOOTHINGS = tuple(
    starmap(Smoothing, product((2.0, 4.0), (1.0, 2.0, 4.0, 8.0), (4, 16, 64)))
)


@dataclass(frozen=True)
class Order:
    """Probabilities for one n-gram order. Arrays have one column per class and a final row for unseen keys."""

    entries: pd.Index
    probabilities: np.ndarray
    contexts: pd.Index
    backoffs: np.ndarray

    def interpolate(
        self, contexts: np.ndarray, words: np.ndarray, lower_probs: np.ndarray | float
    ) -> np.ndarray:
        ngram_probs = self.probabilities.take(
            self.entries.get_indexer(_entry_keys(contexts, words)), axis=0
        )
        return (
            ngram_probs
            + self.backoffs.take(self.contexts.get_indexer(contexts), axis=0)
            * lower_probs
        )


@dataclass(frozen=True)
class ClassModels:
    """Language models for the non-toxic and toxic classes."""

    words: Order
    pairs: Order
    smoothing: Smoothing

    def word_probabilities(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        unigram_probs = self.words.interpolate(
            np.full_like(words, _START), words, 1 / VOCABULARY_SIZE
        )
        return self.pairs.interpolate(contexts, words, unigram_probs)

    def log_ratios(self, words: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return each text's toxic to non-toxic log-likelihood ratio, given flattened words and per-text counts."""
        non_toxic_probs, toxic_probs = self.word_probabilities(
            _previous_words(words, word_counts), words
        ).T
        return group_sums(np.log(toxic_probs / non_toxic_probs), word_counts)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's length-normalised log-likelihood ratio."""
        words, word_counts = _hash_words(texts)
        return self.log_ratios(words, word_counts) / (
            word_counts + self.smoothing.neutral_words
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Class language models and the linear calibration that maps their raw scores to log odds."""

    classes: ClassModels
    slope: float
    intercept: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return logistic(self.slope * self.classes.evidence(texts) + self.intercept)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 32 * 1024**2,
    smoothings: Sequence[Smoothing] = SMOOTHINGS,
) -> ToxicityModel:
    """Fit a toxicity model on a bounded sample drawn by ``sample_training_data``.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for toxic). ``max_bytes`` also bounds the model
    size, as only n-grams with counts above the discount are stored. A third of the sample is held out
    from the candidate models to select among ``smoothings`` and calibrate the probabilities. With only
    one class or no labels, every text gets the same score.
    """
    min_discount = min(smoothing.discount for smoothing in smoothings)
    with scratch_scope(documents.sparkSession):
        sample = sample_training_data(documents, labels, max_rows, max_bytes)
        is_holdout = pmod("text_hash", lit(3)) == 0
        holdout = (
            sample.where(is_holdout)
            .toArrow()
            .sort_by([("text_hash", "ascending"), ("label", "ascending")])
        )
        _, smoothing, coefs = min(
            _evaluate_smoothings(
                _count_ngrams(sample.where(~is_holdout), min_discount),
                holdout,
                smoothings,
            )
        )
        return ToxicityModel(
            _build_class_models(_count_ngrams(sample, min_discount), smoothing), *coefs
        )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``cutoff``).

    Scores depend only on the text. Duplicate rows and rows with a null id are preserved.
    """
    return classify(documents, model.probabilities, cutoff)


def filter_toxic_documents(
    documents: DataFrame, model: ToxicityModel, *, cutoff: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``cutoff``, with all their columns, without a shuffle."""
    return documents.where(score_text(model.probabilities) < cutoff)


def _evaluate_smoothings(
    counts: Sequence[pd.DataFrame], holdout: pa.Table, smoothings: Sequence[Smoothing]
) -> Iterator[tuple[float, Smoothing, tuple[float, float]]]:
    """Yield ``(log_loss, smoothing, (slope, intercept))`` for each candidate, evaluated on ``holdout``."""
    batches = [
        _hash_words(batch["text"]) for batch in split_batches(holdout.to_batches())
    ]
    lengths = np.concatenate([[], *(word_counts for _, word_counts in batches)])
    labels = holdout["label"].to_numpy()
    weights = holdout["weight"].to_numpy()
    log_ratio_cache = {}
    for smoothing in smoothings:
        cache_key = smoothing.discount, smoothing.contrast
        if cache_key not in log_ratio_cache:
            models = _build_class_models(counts, smoothing)
            log_ratio_cache[cache_key] = np.concatenate(
                [[], *starmap(models.log_ratios, batches)]
            )
        raw_scores = log_ratio_cache[cache_key] / (lengths + smoothing.neutral_words)
        slope, intercept = _calibrate(raw_scores, labels, weights)
        losses = np.logaddexp(0, (1 - 2 * labels) * (slope * raw_scores + intercept))
        yield float(weights @ losses), smoothing, (slope, intercept)


def _count_ngrams(sample: DataFrame, discount: float) -> list[pd.DataFrame]:
    """Compute unigram and bigram continuation counts for each class."""
    trigrams = sample.select("label", "text").mapInArrow(
        _extract_labeled_bigrams, "label int, before long, context long, word long"
    )
    label = col("label")
    bigrams = materialize_with_cleanup(
        trigrams.distinct()
        .groupBy("context", "word")
        .agg(
            count_if(label == 0).alias("ordinary"), count_if(label == 1).alias("toxic")
        )
    )
    unigrams = bigrams.groupBy(lit(_START).cast("long").alias("context"), "word").agg(
        *(count_if(col(name) > 0).alias(name) for name in ("ordinary", "toxic"))
    )
    # Materialise the unigrams so that their constant context key gets a hash join, not a nested loop join.
    return [
        _prune_counts(materialize_with_cleanup(unigrams), discount),
        _prune_counts(bigrams, discount),
    ]


def _prune_counts(counts: DataFrame, discount: float) -> pd.DataFrame:
    """Collect n-gram counts with their context totals, first dropping those that the discount would zero out."""
    context_totals = counts.groupBy("context").agg(
        F.sum("ordinary").alias("all_ordinary"), F.sum("toxic").alias("all_toxic")
    )
    pruned_df = counts.where(col("ordinary") + col("toxic") > discount).join(
        context_totals, "context"
    )
    return pruned_df.toArrow().to_pandas().sort_values(["context", "word"])


def _build_class_models(
    counts: Sequence[pd.DataFrame], smoothing: Smoothing
) -> ClassModels:
    unigrams, bigrams = (
        _estimate_probabilities(ngrams, smoothing.discount, smoothing.contrast)
        for ngrams in counts
    )
    return ClassModels(unigrams, bigrams, smoothing)


def _estimate_probabilities(
    ngrams: pd.DataFrame, discount: float, contrast: float
) -> Order:
    """Estimate discounted probabilities and backoff weights for one n-gram order."""
    ngrams = ngrams[ngrams["ordinary"] + ngrams["toxic"] > discount]
    observed = ngrams[["ordinary", "toxic"]].to_numpy(float)
    totals = ngrams[["all_ordinary", "all_toxic"]].to_numpy(float)
    context_codes, contexts = pd.factorize(ngrams["context"])

    def sum_by_context(values: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.bincount(context_codes, column, len(contexts)) for column in values.T],
            axis=1,
        )

    # Apply add-one smoothing to the other class's count, since a small class misses most n-grams by chance.
    expected = ((observed + 1) / np.maximum(totals, 1))[:, ::-1] * totals
    excess = np.maximum(observed - discount - contrast * expected, 0)
    class_probs = excess / np.maximum(totals, 1)
    class_backoffs = 1 - sum_by_context(class_probs)

    shared_totals = (totals - sum_by_context(excess)[context_codes]).sum(
        axis=1, keepdims=True
    )
    shared_probs = (
        np.maximum((observed - excess).sum(axis=1, keepdims=True) - discount, 0)
        / shared_totals
    )
    return Order(
        entries=pd.Index(
            _entry_keys(ngrams["context"].to_numpy(), ngrams["word"].to_numpy())
        ),
        probabilities=np.vstack(
            [class_probs + class_backoffs[context_codes] * shared_probs, [0, 0]]
        ),
        contexts=contexts,
        backoffs=np.vstack(
            [class_backoffs * (1 - sum_by_context(shared_probs)), [1, 1]]
        ),
    )


def _calibrate(
    raw_scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression slope and intercept. A small L2 penalty keeps them finite on separable data."""
    if len(set(labels)) < 2 or raw_scores.std() == 0:
        return 0.0, float(
            np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 1))
        )
    features = np.stack(
        [raw_scores / raw_scores.std(), np.ones_like(raw_scores)], axis=1
    )
    weights = weights / weights.mean()
    coefs, l2_penalty = np.zeros(2), 0.01
    for _ in range(100):
        predicted = logistic(features @ coefs)
        gradient = features.T @ (weights * (predicted - labels)) + l2_penalty * coefs
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(1, np.abs(step).max())
    return float(coefs[0] / raw_scores.std()), float(coefs[1])


def _extract_labeled_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, word_counts = _hash_words(batch["text"])
        contexts = _previous_words(words, word_counts)
        labels = np.repeat(batch["label"].to_numpy(), word_counts)
        yield pa.record_batch(
            {
                "label": labels,
                "before": _previous_words(contexts, word_counts),
                "context": contexts,
                "word": words,
            }
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = hash_words(pc.utf8_lower(texts), ALPHANUMERIC_MASK)
    return hashes.view(np.int64), word_counts


def _previous_words(words: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.where(places(word_counts) == 0, _START, np.roll(words, 1))


def _entry_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(contexts.view(np.uint64)).view(np.int64) + words
