"""Score texts with prediction by partial matching (PPM) or a unigram baseline.

Both models treat a text as a sequence of ASCII-lowercased words followed by an end-of-text marker.
PPM predicts each byte from the longest context in which it occurred during training, with an escape
penalty for every longer context. Escapes follow method C with full exclusion (Moffat, 1990).

The context trie is stored as a DataFrame, so it does not have to fit on one machine. Each row's key
packs a context (a trie node) and the next byte into one integer, with the next byte least
significant. Dropping the most significant byte, the oldest in the context, gives the key of the
parent node's row for the same next byte.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log10,
    shiftright,
    struct,
    try_divide,
    when,
)

from modelwatch.llm.arrays import byte_view, uint64_windows, hash_words
from modelwatch.llm.corpus import materialize_with_cleanup, select_texts, with_text_hash
from modelwatch.llm.key_totals import count_keys, sum_over_keys
from modelwatch.scaling.scratch import frees_scratch

MAX_CONTEXT_BYTES = 6

_END_OF_TEXT = 0


@frees_scratch
def ppm_scores(
    documents: DataFrame, held_out: Column | None = None, *, order: int = 5
) -> DataFrame:
    """Score every row with a PPM model trained on the rows where ``held_out`` is not true.

    Returns ``doc_id``, ``text_hash``, ``held_out``, ``n_symbols``, ``score`` (the log10 probability)
    and ``bits_per_symbol``. Symbols are the bytes of the words, one space between words, and the
    end-of-text marker, so an empty text has one symbol. ``order`` is the maximum context length in bytes.

    Duplicate rows and rows with a null id are kept in both training and the output. With no
    training rows, all 256 byte values are equally likely.
    """
    if not 0 <= order <= MAX_CONTEXT_BYTES:
        raise ValueError(f"order must be between 0 and {MAX_CONTEXT_BYTES}")
    texts = _flag_held_out_texts(documents, held_out)
    extract_keys = partial(_extract_byte_ngrams, order=order)
    log_probs = materialize_with_cleanup(
        _compute_log_probabilities(count_keys(texts, extract_keys), order)
    )
    scored = sum_over_keys(texts, extract_keys, log_probs, ["score"]).withColumnRenamed(
        "n_keys", "n_symbols"
    )
    return scored.withColumn(
        "bits_per_symbol", -col("score") / log10(lit(2)) / col("n_symbols")
    )


@frees_scratch
def unigram_scores(documents: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Score every row with an add-one smoothed unigram model. Rows are handled as in ``ppm_scores``.

    Returns ``doc_id``, ``text_hash``, ``held_out``, ``n_tokens`` (words plus the end-of-text marker),
    ``n_known`` (tokens seen in training), ``train_tokens`` and ``score`` (the log10 probability).
    """
    texts = _flag_held_out_texts(documents, held_out)
    counts = count_keys(texts, _extract_word_keys)
    count = col("count")
    train_tokens, vocab_size = (
        total or 0 for total in counts.agg(F.sum(count), count_if(count > 0)).first()
    )
    log_probs = counts.withColumns(
        {
            "n_known": (count > 0).cast("double"),
            "score": log10((count + 1) / (train_tokens + vocab_size + 1)),
        }
    )
    return (
        sum_over_keys(texts, _extract_word_keys, log_probs, ["n_known", "score"])
        .withColumnRenamed("n_keys", "n_tokens")
        .withColumn("n_known", col("n_known").cast("long"))
        .withColumn("train_tokens", lit(train_tokens).cast("long"))
    )


def _flag_held_out_texts(documents: DataFrame, held_out: Column | None) -> DataFrame:
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    return with_text_hash(select_texts(documents, is_held_out.alias("held_out")))


def _extract_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
    return (
        np.insert(word_hashes.view(np.int64), np.cumsum(word_counts), _END_OF_TEXT),
        word_counts + 1,
    )


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each symbol and its ``order`` preceding bytes into a key, and count the keys per text.

    Texts are padded and terminated with line feeds, which never occur inside a word.
    """
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    padded = pc.binary_join_element_wise(
        "\n" * order, pc.binary_join(words, " "), "\n", ""
    )
    data, offsets = byte_view(padded)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, order + 1)] = False
    keys = uint64_windows(data) >> (56 - 8 * order)
    return keys.view(np.int64)[within_text], np.diff(offsets) - order


def _compute_log_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Compute ``score`` for every row at the trie's maximum depth, level by level from the root.

    ``total`` and ``kinds`` are the total and distinct counts of bytes observed after a node.
    ``after_escape`` is the log probability of a byte not observed at the node, after escaping to
    the parent and excluding the node's bytes. No window partition or join key has more than 256 rows.
    """
    count = col("count")
    total = col("total")
    n_distinct = col("kinds")
    node_window = Window.partitionBy("node")
    parent = col("parent")

    def aggregate_level(depth: int) -> DataFrame:
        return (
            counts.groupBy(_key_suffix(depth + 1).alias("key"))
            .agg(F.sum("uses").alias("uses"), F.sum(count).alias("count"))
            .withColumns(
                {"node": shiftright("key", 8), "parent_key": _key_suffix(depth)}
            )
        )

    node_stats = {
        "total": F.sum(count).over(node_window),
        "kinds": count_if(count > 0).over(node_window),
    }
    level = (
        aggregate_level(0)
        .withColumns(node_stats)
        .withColumn("after_escape", -log10(256 - n_distinct))
    )
    for depth in range(1, order + 1):
        parents = level.select(
            col("key").alias("parent_key"),
            struct(count, total, n_distinct, "after_escape").alias("parent"),
        )
        excluded_count = F.sum(when(count > 0, parent["count"]).otherwise(0)).over(
            node_window
        )
        parent_score = _ppm_score(
            parent["count"],
            parent["total"] - col("excluded"),
            parent["kinds"] - n_distinct,
            parent["after_escape"],
        )
        level = (
            aggregate_level(depth)
            .join(parents, "parent_key")
            .withColumns({**node_stats, "excluded": excluded_count})
            .withColumn("after_escape", when(count == 0, parent_score))
        )
    return level.select(
        "key",
        "uses",
        _ppm_score(count, total, n_distinct, col("after_escape")).alias("score"),
    )


def _ppm_score(
    count: Column, total: Column, n_distinct: Column, backoff_score: Column
) -> Column:
    """Return the log10 probability under PPM method C.

    The escape count is the number of distinct bytes. An empty node has no escape penalty.
    """
    return (
        when(count > 0, log10(try_divide(count, total + n_distinct)))
        .when(
            n_distinct > 0,
            log10(try_divide(n_distinct, total + n_distinct)) + backoff_score,
        )
        .otherwise(backoff_score)
    )


def _key_suffix(n_bytes: int) -> Column:
    return col("key").bitwiseAND(256**n_bytes - 1)
