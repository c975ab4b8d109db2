"""Collocation mining: find phrases that occur more often than the frequencies of their parts predict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    when,
    zeroifnull,
)

from modelwatch.llm.phrase_counts import (
    SHARD_BYTES,
    find_frequent_phrases,
    build_shard_indexes,
)
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.ordered import numbered
from modelwatch.scaling.scratch import frees_scratch

_PHRASE_KEY = ["lang", "phrase"]


@frees_scratch
def mine_collocations(
    documents: DataFrame,
    *,
    longest: int = 5,
    min_count: int = 100,
    absorbed_percent: int = 100,
    top: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Rank each ``lang``'s phrases of 2 to ``longest`` words that occur at least ``min_count`` times.

    Returns ``lang``, a 1-based ``rank``, and the columns of ``score_phrases``. Phrases are ranked by
    descending score, then descending count, then byte order; ``top`` limits the rows per language.
    Texts are split into words and pieces as in ``build_shard_indexes``. Ids are ignored, so duplicate
    rows are each counted. Null or empty texts contribute nothing, and a language without frequent
    phrases has no rows.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("longest must be at least 2, and min_count at least 1")
    shards = build_shard_indexes(documents, longest, shard_bytes)
    word_totals = shards.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
    scored = score_phrases(
        find_frequent_phrases(shards, min_count), word_totals, absorbed_percent
    )
    sort_keys = {"weakness": -col("score"), "rarity": -col("count")}
    ranked = numbered(
        scored.withColumns(sort_keys), ["lang"], [*sort_keys, "phrase"], "rank"
    )
    top_phrases = ranked if top is None else ranked.filter(col("rank") <= top)
    return top_phrases.select("lang", "rank", *scored.drop("lang").columns)


def score_phrases(
    phrases: DataFrame, word_totals: DataFrame, absorbed_percent: int = 100
) -> DataFrame:
    """Score the multi-word phrases from ``find_frequent_phrases``, given each language's ``n_words``.

    Each two-way split of a phrase gives a ``left_count``, a ``right_count`` and a ``score``: the lift
    ``count * n_words / (left_count * right_count)``, computed exactly, scaled by 1000 and truncated.
    The lowest-scoring split is used, with ties going to the earliest. ``left_extensions`` and
    ``right_extensions`` count the frequent phrases that add one word on that side. A phrase is
    dropped if one such extension accounts for at least ``absorbed_percent`` of its occurrences;
    no longer extension could account for more.
    """
    words = split("phrase", " ")
    length = col("length")
    split_pos = col("cut")
    candidates = phrases.filter(length > 1)

    def slice_phrase(start: Column | int, size: Column) -> Column:
        return array_join(F.slice(words, start, size), " ")

    subphrases = candidates.withColumn(
        "cut", explode(sequence(lit(1), length - 1))
    ).select(
        "*",
        posexplode(
            array(
                slice_phrase(1, split_pos),
                slice_phrase(split_pos + 1, length - split_pos),
            )
        ).alias("side", "half"),
    )
    counts = phrases.select(
        "lang", col("phrase").alias("half"), col("count").alias("half_count")
    )
    sides = {"left_count": 0, "right_count": 1}
    splits = (
        lookup_join(subphrases, counts, ["lang", "half"])
        .groupBy(*_PHRASE_KEY, "count", "cut")
        .agg(
            *(
                F.max(when(col("side") == side, col("half_count"))).alias(name)
                for name, side in sides.items()
            )
        )
    )
    score = expr(
        "(1000 * CAST(count AS DECIMAL(19)) * n_words) DIV (CAST(left_count AS DECIMAL(19)) * right_count)"
    )
    min_score_splits = (
        lookup_join(splits, word_totals, ["lang"])
        .groupBy(*_PHRASE_KEY, "count", "n_words")
        .agg(F.min(struct(score.alias("score"), split_pos, *sides)).alias("weakest"))
    )

    base_phrases = posexplode(
        array(slice_phrase(2, length - 1), slice_phrase(1, length - 1))
    ).alias("side", "phrase")
    extension_stats = (
        candidates.filter(length > 2)
        .select("lang", "count", base_phrases)
        .groupBy(*_PHRASE_KEY)
        .agg(
            count_if(col("side") == 0).alias("left_extensions"),
            count_if(col("side") == 1).alias("right_extensions"),
            F.max("count").alias("commonest_extension"),
        )
    )
    return (
        min_score_splits.join(extension_stats, _PHRASE_KEY, "left")
        .filter(
            coalesce(
                100 * col("commonest_extension") < absorbed_percent * col("count"),
                lit(True),
            )
        )
        .select(
            *_PHRASE_KEY,
            "count",
            *(f"weakest.{name}" for name in sides),
            "n_words",
            "weakest.score",
            *(
                zeroifnull(name).alias(name)
                for name in ("left_extensions", "right_extensions")
            ),
        )
    )
