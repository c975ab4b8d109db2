"""Weighted MinHash fingerprints, computed with built-in Spark expressions only.

Implements Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). For each
sample, two gamma variates and one uniform variate are derived from each term's hash. Together with
the term's weight they determine a quantised step and an arrival time, and the (term, step) pair with
the minimum arrival time is selected. The probability that two texts match on a sample equals their
generalised Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.

The arrival time of the highest-weight term is an upper bound on the minimum. Terms guaranteed to
exceed it are pruned before their logarithms are evaluated, which does not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    get,
    length,
    lit,
    log,
    lower,
    lpad,
    min_by,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from modelwatch.functions.values import prevent_filter_pushdown
from modelwatch.llm.corpus import WORD_PATTERN, sanitized_text

SAMPLE_DIGITS = 8


def compute_fingerprints(
    documents: DataFrame, *, by: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return the ``by`` columns and ``fingerprint``, a string with eight hex digits per sample.

    Terms are unnormalised words, weighted by term frequency. All texts without words get the same
    fingerprint. Returns one row per key, including null keys. Rows that share a key are treated as
    one text with each term's maximum weight, so duplicate rows do not affect the result.

    Terms are never shuffled. Only samples are, and that shuffle is also avoided if the input is
    already partitioned by a subset of the ``by`` columns.
    """
    keys = [f"key_{i}" for i in range(len(by))]
    term_weights = _compute_term_weights(
        documents.select(*by, sanitized_text()).toDF(*keys, "text"), keys
    )
    width_draw, time_draw, phase = _draw_random_variates(col("term"))
    term_index, width, scale = map(col, ("place", "width", "scale"))
    # Without a default, Spark pushes an inferred null check below the word count and recomputes it per word.
    inverse_weight = coalesce(get("per_weights", term_index), lit(0.0))

    def within_time_bound(min_scale: Column) -> Column:
        """Test the lower bound -ln(x) > 2 (1 - x) / (1 + x), whose margin here far exceeds rounding error."""
        return 2 * (1 - time_draw) * min_scale <= col("latest") * (1 + time_draw)

    arrivals = (
        term_weights.withColumn("sample", explode(lit(list(range(samples)))))
        .withColumn(
            "latest",
            prevent_filter_pushdown(
                _arrival_time(col("heaviest"), col("heaviest_log_weight"))
            ),
        )
        .select("*", posexplode_outer("terms").alias("place", "term"))
        .filter(within_time_bound(width_draw * inverse_weight))
        .withColumns({"width": -log(width_draw), "phase": phase})
        .withColumn("step", _step(get("log_weights", term_index), width, col("phase")))
        .withColumn(
            "scale", prevent_filter_pushdown(_scale(col("step"), width, col("phase")))
        )
        .filter(within_time_bound(scale))
        .withColumn("time", -log(time_draw) * scale)
    )
    sample_hash = min_by(xxhash64("term", "step", "sample"), "time")
    digits = lpad(
        F.hex(shiftrightunsigned(sample_hash, 64 - 4 * SAMPLE_DIGITS)),
        SAMPLE_DIGITS,
        "0",
    )
    sorted_samples = sort_array(collect_list(struct("sample", "digits")))
    return (
        arrivals.groupBy(*keys, "sample")
        .agg(digits.alias("digits"))
        .groupBy(*keys)
        .agg(lower(array_join(sorted_samples["digits"], "")))
        .toDF(*by, "fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    left, right = left.cast("binary"), right.cast("binary")
    starts = sequence(lit(1), length(left), lit(SAMPLE_DIGITS))
    width = lit(SAMPLE_DIGITS)
    matches = F.filter(
        starts,
        lambda start: substring(left, start, width) == substring(right, start, width),
    )
    return size(matches) / size(starts)


def _compute_term_weights(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each text's distinct terms, their weights and the top term, using sort-based counting."""
    matches = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    words = when(col("text").rlike(WORD_PATTERN), matches).otherwise(array(lit("")))
    hashes, ends = col("hashes"), col("ends")
    run_ends = F.filter(
        sequence(lit(1), size(hashes)),
        lambda end: ~get(hashes, end - 1).eqNullSafe(get(hashes, end)),
    )
    terms, weights = col("terms"), col("weights")
    run_lengths = transform(
        ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
    )
    return (
        texts.select(
            *keys,
            sort_array(transform(words, lambda word: xxhash64(word))).alias("hashes"),
        )
        .withColumn("ends", run_ends)
        .withColumns(
            {
                "terms": transform(ends, lambda end: get(hashes, end - 1)),
                "weights": run_lengths,
            }
        )
        .select(
            *keys,
            terms,
            transform(weights, lambda weight: 1 / weight).alias("per_weights"),
            transform(weights, lambda weight: log(weight)).alias("log_weights"),
            get(
                terms, array_position(weights, array_max(weights)).cast("int") - 1
            ).alias("heaviest"),
            log(array_max(weights)).alias("heaviest_log_weight"),
        )
    )


def _draw_random_variates(term: Column) -> tuple[Column, Column, Column]:
    """Return a term's width draw, time draw and uniform phase for the row's ``sample``.

    Each draw is a product of two uniform variates, so its negative logarithm follows Gamma(2, 1).
    """
    seed = xxhash64(term, "sample")
    width_draw = _hash_to_uniform(seed, 0) * _hash_to_uniform(seed, 1)
    time_draw = _hash_to_uniform(seed, 2) * _hash_to_uniform(seed, 3)
    return width_draw, time_draw, _hash_to_uniform(xxhash64(seed), 0)


def _arrival_time(term: Column, log_weight: Column) -> Column:
    width_draw, time_draw, phase = _draw_random_variates(term)
    width = -log(width_draw)
    return -log(time_draw) * _scale(_step(log_weight, width, phase), width, phase)


def _step(log_weight: Column, width: Column, phase: Column) -> Column:
    return floor(log_weight / width + phase)


def _scale(step: Column, width: Column, phase: Column) -> Column:
    return exp(-width * (step - phase + 1))


def _hash_to_uniform(hash_value: Column, chunk_index: int) -> Column:
    """Map one of the four 16-bit chunks of a hash to a uniform value in (0, 1)."""
    return (
        shiftright(hash_value, 16 * chunk_index).bitwiseAND(0xFFFF).cast("double") + 0.5
    ) * 2.0**-16
