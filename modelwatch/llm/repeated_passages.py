"""Find repeated substrings that meet a minimum length in either bytes or words.

``repeated_spans`` finds those that meet the byte threshold. Any other repeat that meets the word
threshold contains a short *core*: the range from the last byte of one word to the first byte of the
word that reaches the threshold. Identical cores are grouped by hash and extended into their boundary
words for as long as the bytes match. Only text made of short words has such cores, so this shuffles
far less data than a smaller byte window would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    length,
    lit,
    sequence,
    substring,
    when,
)
from xxhash import xxh3_128_digest

from modelwatch.llm.arrays import NON_SPACE_MASK, byte_view, split_batches
from modelwatch.llm.corpus import materialize_with_cleanup, select_texts
from modelwatch.llm.repeated_spans import encode_texts, merge_spans, repeated_spans
from modelwatch.scaling.joins import LookupTable, salted_join
from modelwatch.scaling.ordered import SAMPLES_PER_SLICE, numbered
from modelwatch.scaling.scratch import frees_scratch
from modelwatch.session import min_slice_rows

_TEXT_KEY = ["doc_id", "text_hash"]
# A context is a core's hash plus the bytes on each side, read outwards up to the next word.
_SIDES = ["before", "after"]
_CONTEXT_KEY = ["core", *_SIDES]
_CORE_BATCH_SIZE = 2**14


@frees_scratch
def repeated_passage_spans(
    documents: DataFrame, *, min_bytes: int, min_words: int
) -> DataFrame:
    """Find repeats of at least ``min_bytes`` or ``min_words``, in the format of ``repeated_spans``.

    Words are counted within the repeated substring, so a partial word at either end counts as one.
    A passage is therefore detected regardless of adjacent quotes or brackets.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    long_spans = repeated_spans(documents, min_bytes=min_bytes)
    cores = materialize_with_cleanup(
        _extract_short_cores(
            encode_texts(select_texts(documents)), min_bytes, min_words
        )
    )
    short_spans = salted_join(
        cores, materialize_with_cleanup(_find_repeated_contexts(cores)), _CONTEXT_KEY
    ).select(
        *_TEXT_KEY,
        expr("start - shared_before").alias("start"),
        expr("end + shared_after").alias("end"),
    )
    return merge_spans(long_spans.unionByName(short_spans))


def _extract_short_cores(texts: DataFrame, min_bytes: int, min_words: int) -> DataFrame:
    """Return the offsets and context of each core shorter than ``min_bytes``."""

    def extract_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = byte_view(batch["text"])
            content, bounds = data.tobytes(), _compute_core_bounds(
                data, offsets, min_bytes, min_words
            )
            for chunk_start in range(0, len(bounds), _CORE_BATCH_SIZE):
                chunk = bounds[chunk_start : chunk_start + _CORE_BATCH_SIZE]
                contexts = [
                    (
                        xxh3_128_digest(content[start:end]),
                        content[left:start][::-1],
                        content[end:right],
                    )
                    for _, left, start, end, right in chunk.tolist()
                ]
                rows, _, starts, ends, _ = chunk.T
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in _TEXT_KEY}
                    | dict(
                        zip(
                            _CONTEXT_KEY,
                            map(list, zip(*contexts, strict=True)),
                            strict=True,
                        )
                    )
                    | {
                        "start": np.int32(starts - offsets[rows]),
                        "end": np.int32(ends - offsets[rows]),
                    }
                )

    schema = "doc_id long, text_hash long, core binary, before binary, after binary, start int, end int"
    return texts.mapInArrow(extract_cores, schema)


def _compute_core_bounds(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, min_words: int
) -> np.ndarray:
    """Return one row per short core: text index, context start, core start, core end and context end.

    Each side of the context is truncated where it would extend the core to ``min_bytes``, since
    ``repeated_spans`` already finds repeats of that length.
    """
    in_word = NON_SPACE_MASK[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    ends = word_starts[min_words - 1 :] + 1
    starts = word_ends[: len(ends)] - 1
    short_indices = np.flatnonzero(ends - starts < min_bytes)
    starts = starts[short_indices]
    ends = ends[short_indices]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    prev_ends = np.append(0, word_ends)[short_indices]
    next_starts = np.append(word_starts, len(data))[short_indices + min_words]
    context_starts = np.maximum.reduce([prev_ends, offsets[rows], ends - min_bytes])
    context_ends = np.minimum.reduce(
        [next_starts, offsets[rows + 1], starts + min_bytes]
    )
    return np.column_stack([rows, context_starts, starts, ends, context_ends])[
        ends <= offsets[rows + 1]
    ]


def _find_repeated_contexts(cores: DataFrame) -> DataFrame:
    """Return each distinct context of a repeated core, with its match length on each side.

    When contexts are sorted by one side's bytes, the longest match on that side is an adjacent row.
    The contexts of skewed cores are sorted in blocks. Skew is estimated from a sample, which affects
    only load balancing, not the result.
    """
    slice_rows = min_slice_rows(cores.sparkSession)
    samples_per_slice = min(slice_rows, SAMPLES_PER_SLICE)
    sample_counts = (
        cores.sample(samples_per_slice / slice_rows, seed=0)
        .select(*_CONTEXT_KEY)
        .distinct()
        .groupBy("core")
        .count()
    )
    skewed_cores = LookupTable(
        sample_counts.filter(col("count") > samples_per_slice).select("core")
    )
    contexts = cores.groupBy(*_CONTEXT_KEY).agg(count("*").alias("copies"))
    if skewed_cores.count == 0:
        return _compare_by_core(contexts)
    contexts = materialize_with_cleanup(contexts)
    regular_contexts, skewed_contexts = (
        skewed_cores.attach(contexts, ["core"], how)
        for how in ("left_anti", "left_semi")
    )
    return _compare_by_core(regular_contexts).union(
        _compare_in_blocks(skewed_contexts, slice_rows)
    )


def _compare_by_core(contexts: DataFrame) -> DataFrame:
    contexts = contexts.withColumn(
        "uses", F.sum("copies").over(Window.partitionBy("core"))
    ).filter("uses > 1")
    for side in _SIDES:
        contexts = _with_shared_length(
            contexts, side, Window.partitionBy("core").orderBy(side)
        )
    return contexts.select(*_CONTEXT_KEY, "shared_before", "shared_after")


def _compare_in_blocks(contexts: DataFrame, block_size: int) -> DataFrame:
    """Compare sorted contexts in blocks of ``block_size``, padded with one row from each adjacent block."""
    prev_row_block, own_block, next_row_block = (
        floor((col("place") + shift) / block_size) for shift in (-1, 0, 1)
    )
    blocks = explode(array_distinct(array(prev_row_block, own_block, next_row_block)))
    for side in _SIDES:
        with_blocks = numbered(contexts, ["core"], [side], "place").withColumn(
            "block", blocks
        )
        compared = _with_shared_length(
            with_blocks, side, Window.partitionBy("core", "block").orderBy("place")
        )
        contexts = compared.filter(col("block") == own_block).drop("place", "block")
    return contexts.select(*_CONTEXT_KEY, "shared_before", "shared_after")


def _with_shared_length(
    contexts: DataFrame, side: str, window_spec: WindowSpec
) -> DataFrame:
    side_bytes = col(side)
    neighbours = {
        "lower": lag(side_bytes).over(window_spec),
        "higher": lead(side_bytes).over(window_spec),
    }
    longest_match = greatest(
        *(_common_prefix_length(side_bytes, col(name)) for name in neighbours)
    )
    shared_length = when(col("copies") > 1, length(side_bytes)).otherwise(longest_match)
    return (
        contexts.withColumns(neighbours)
        .withColumn(f"shared_{side}", shared_length)
        .drop(*neighbours)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix, or null if either input is null."""
    sizes = sequence(lit(0), length(left))
    return array_max(
        F.filter(
            sizes, lambda size: substring(left, 1, size) == substring(right, 1, size)
        )
    )
