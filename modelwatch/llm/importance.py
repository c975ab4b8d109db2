"""Select documents that resemble a target corpus by importance resampling (Xie et al., 2023).

Both corpora are summarised as hashed word n-gram counts. The log ratios of the two distributions form
a fixed-size lookup array, and a document's weight is the sum of the entries for its n-grams. Adding
Gumbel noise and taking the top scores samples without replacement in proportion to the ratios.
Weights and noise are fixed-point integers (thousandths), so results do not depend on summation order.
"""

from __future__ import annotations

import json
import math
import string
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    explode,
    floor,
    from_json,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    struct,
    substring,
    transform,
    translate,
)

from modelwatch.llm.corpus import materialize_with_cleanup, sanitized_text
from modelwatch.llm.quickselect import kth_smallest
from modelwatch.scaling.ordered import numbered
from modelwatch.scaling.scratch import frees_scratch

# Matches runs of digits, lowercase letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-grams of 1 to ``longest`` words, hashed into buckets with CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.longest, self.buckets) < 1:
            raise ValueError("longest and buckets must be at least 1")

    def of(self, words: Column) -> Column:
        def build_ngrams(length: int) -> Column:
            start_words = F.slice(words, 1, greatest(size(words) - length + 1, lit(0)))
            return transform(
                start_words, lambda _, i: array_join(F.slice(words, i + 1, length), " ")
            )

        return concat(words, *map(build_ngrams, range(2, self.longest + 1)))

    def bucket(self, ngram: Column) -> Column:
        return (crc32(ngram.cast("binary")) % self.buckets).cast("int")

    def counts(self, texts: DataFrame) -> list[int]:
        """Count the n-grams in each bucket across all texts."""
        ngrams = texts.select(_extract_words()).select(
            explode(self.of(col("words"))).alias("ngram")
        )
        bucket_counts = dict(
            ngrams.groupBy(self.bucket(col("ngram"))).count().collect()
        )
        return [bucket_counts.get(bucket, 0) for bucket in range(self.buckets)]


def compute_importance_weights(
    documents: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight`` for every row, including duplicates.

    ``weight`` is a text's log-likelihood ratio, in thousandths, under the ``text`` column of ``target``
    versus ``documents``, with add-one smoothing on both. A text without words has weight 0, and an
    empty target is treated as a uniform distribution. No text is shuffled.
    """
    source_counts = features.counts(documents)
    target_counts = features.counts(target)
    source_total, target_total = (
        float(sum(counts) + features.buckets)
        for counts in (source_counts, target_counts)
    )
    ratios = (
        (target_count + 1) * source_total / ((source_count + 1) * target_total)
        for source_count, target_count in zip(source_counts, target_counts)
    )
    log_ratios = [math.floor(_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]
    lookup = from_json(lit(json.dumps(log_ratios)), "array<bigint>")
    weight = aggregate(
        "ngrams",
        lit(0).cast("long"),
        lambda acc, ngram: acc + lookup[features.bucket(ngram)],
    )
    return (
        documents.select(col("doc_id").cast("long"), _extract_words())
        .withColumn("ngrams", features.of(col("words")))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            size("ngrams").cast("long").alias("n_features"),
            weight.alias("weight"),
        )
    )


@frees_scratch
def resample(
    weights: DataFrame, *, share: float, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add ``score`` and ``rank`` to the output of ``compute_importance_weights``.

    Samples the fraction ``share``, rounded down, of the rows with at least ``min_words`` words.
    Unsampled rows get a null rank. Ties are broken by ascending id, nulls last. The noise depends
    only on the seed and id, so duplicate rows get the same score; they count separately, and the
    cutoff may fall between them. Only the sampled rows are sorted.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    sort_keys = {
        "shortfall": -col("score"),
        "unnamed": col("doc_id").isNull(),
        "id": coalesce("doc_id", lit(0)),
        "copy": monotonically_increasing_id(),
    }
    scored = materialize_with_cleanup(
        weights.withColumn("score", col("weight") + _gumbel_noise(seed)).withColumns(
            sort_keys
        )
    )
    sort_cols = list(sort_keys)
    is_eligible = col("n_words") >= min_words
    sample_size = math.floor(Fraction(str(share)) * scored.filter(is_eligible).count())
    is_sampled = lit(False)
    if sample_size:
        is_sampled = is_eligible & (
            struct(*sort_cols)
            <= kth_smallest(
                scored.filter(is_eligible), sort_cols, sample_size, seed=seed
            )
        )
    ranked = numbered(scored.filter(is_sampled), [], sort_cols, "rank")
    return ranked.unionByName(
        scored.filter(~is_sampled), allowMissingColumns=True
    ).drop(*sort_cols)


def _extract_words() -> Column:
    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_WEIGHT_SCALE * log(-log(uniform)))
