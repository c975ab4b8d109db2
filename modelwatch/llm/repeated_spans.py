"""Exact substring deduplication: find and remove repeated passages of a minimum length.

Texts are split into segments around anchors (see ``suffix_levels``), and the suffix array is
sharded by the anchor's n-gram, so all copies of a window land in the same shard. Only hashes are
shuffled at first. Bytes are then fetched for segments whose anchor occurs more than once; identical
segments are represented by their first and last occurrence. Each shard processes documents in
batches: it builds a suffix array for the batch, scans it against the levels from earlier batches,
and merges it into them. A segment is reported only where that scan confirms its bytes are repeated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from modelwatch.functions.values import quoted
from modelwatch.llm.arrays import run_start_mask, split_batches
from modelwatch.llm.corpus import (
    materialize_with_cleanup,
    materialize_bucketed_with_cleanup,
    select_texts,
    with_text_hash,
)
from modelwatch.llm.suffix_levels import SuffixLevels, gram_length, iter_segments
from modelwatch.scaling.joins import null_safe_join, salted_join
from modelwatch.scaling.scratch import frees_scratch
from modelwatch.session import min_slice_rows, task_count

_TEXT_KEY = ["doc_id", "text_hash"]
# ``key`` hashes the anchor's n-gram; ``digest`` hashes the whole segment and the anchor's offset in it.
_SEGMENT_KEY = ["key", "digest"]
_SPLIT_FANOUT = 4
BATCHES = 8
# Struct column holding both parts of the text key. Null ids compare as equal inside a struct.
TEXT_ID = "_text_id"


def bucket_by_text(documents: DataFrame) -> DataFrame:
    """Materialize the documents, bucketed by a new ``TEXT_ID`` column, for reuse across several passes.

    This shuffles the documents once, so finding and removing spans never shuffles full texts. Drop
    the column if an id or text changes. Rows with the same id and text go to the same task.
    """
    n_buckets = task_count(documents.sparkSession)
    texts = with_text_hash(select_texts(documents, struct("*").alias("original")))
    keyed = texts.select("original.*", struct(*_TEXT_KEY).alias(TEXT_ID))
    return materialize_bucketed_with_cleanup(
        keyed.repartition(n_buckets, TEXT_ID), TEXT_ID, n_buckets
    )


@frees_scratch
def repeated_spans(
    documents: DataFrame, *, min_bytes: int = 400, batches: int = BATCHES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start`` and ``end`` for each maximal span of repeated UTF-8 bytes.

    A byte is repeated if it is in a substring of ``min_bytes`` that also occurs at another position,
    in the same text or another, overlapping or not. All occurrences are reported, including the first,
    and substrings never cross text boundaries. Offsets are 0-based, and ``end`` is exclusive.
    A duplicate row counts as another occurrence of its text. Null ids are treated like any other id.
    ``batches`` sets the number of indexing batches and does not affect the result.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    bucket_key = [col(TEXT_ID)] if _is_bucketed(documents) else []
    texts = encode_texts(select_texts(documents, *bucket_key))
    locations = materialize_with_cleanup(
        locate_segments(texts.drop(TEXT_ID), min_bytes)
    )
    return find_repeated_spans_at(locations, locations, texts, min_bytes, batches)


def find_repeated_spans_at(
    locations: DataFrame,
    indexed: DataFrame,
    texts: DataFrame,
    window: int,
    batches: int = BATCHES,
) -> DataFrame:
    """Return the spans at ``locations`` that repeat among the ``indexed`` segments of ``texts``.

    ``indexed`` must include the segments at ``locations``.
    """
    matches = _find_segment_matches(
        _select_candidate_segments(texts, indexed, batches), window, gram_length(window)
    )
    spans = salted_join(locations, matches, _SEGMENT_KEY).select(
        *_TEXT_KEY,
        expr("start + match_start").alias("start"),
        expr("last_start + match_end").alias("end"),
    )
    return merge_spans(spans)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy(*_TEXT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*_TEXT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("span")
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans found by ``repeated_spans`` from the texts.

    Returns, for every row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_bytes``,
    ``kept_text``, and the input row as the struct ``original``. ``kept_bytes`` holds the exact
    remaining bytes. ``kept_text`` also drops partial characters left at span boundaries.
    Rows from ``bucket_by_text`` keep their ``TEXT_ID`` alongside ``original``.
    """
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    if _is_bucketed(documents):
        # Join before building ``original``, so the join's sort does not hold two copies of each text.
        with_spans = _join_texts(documents, spans_by_text, "left")
        passthrough_cols = ["original", TEXT_ID]
        row = struct(
            *(documents[quoted(name)] for name in documents.columns if name != TEXT_ID)
        )
        texts = encode_texts(
            select_texts(
                with_spans, row.alias("original"), col(TEXT_ID), spans_by_text["spans"]
            )
        )
    else:
        encoded = encode_texts(select_texts(documents, struct("*").alias("original")))
        passthrough_cols = ["original"]
        texts = _join_texts(encoded, spans_by_text, "left")
    text = col("text")
    removed_spans = coalesce("spans", array())
    gaps = zip_with(
        array_prepend(removed_spans["end"], 0),
        array_append(removed_spans["start"], length(text)),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    char_aligned_gaps = transform(
        gaps,
        lambda gap: struct(
            _nearest_char_boundary(gap.start, 1).alias("start"),
            _nearest_char_boundary(gap.end, -1).alias("end"),
        ),
    )

    def concat_ranges(ranges: Column) -> Column:
        substrings = transform(
            ranges, lambda span: _slice_bytes(text, span.start, span.end).cast("string")
        )
        return array_join(substrings, "")

    n_removed = aggregate(
        removed_spans, lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return texts.select(
        "doc_id",
        length(text).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size(removed_spans).cast("long").alias("n_spans"),
        concat_ranges(gaps).cast("binary").alias("kept_bytes"),
        concat_ranges(char_aligned_gaps).alias("kept_text"),
        *passthrough_cols,
    )


def encode_texts(texts: DataFrame) -> DataFrame:
    """Add ``text_hash`` and cast ``text`` to UTF-8 bytes."""
    return with_text_hash(texts).withColumn("text", col("text").cast("binary"))


def _is_bucketed(texts: DataFrame) -> bool:
    return TEXT_ID in texts.columns


def _join_texts(texts: DataFrame, per_text: DataFrame, how: str) -> DataFrame:
    """Null-safe join on the text key, using ``TEXT_ID`` if ``texts`` is bucketed.

    Spark avoids shuffling a bucketed table only if the bucket key is the entire join key.
    """
    if _is_bucketed(texts):
        return texts.join(
            per_text.withColumn(TEXT_ID, struct(*_TEXT_KEY)).drop(*_TEXT_KEY),
            TEXT_ID,
            how,
        )
    return null_safe_join(texts, per_text, _TEXT_KEY, how)


def _slice_bytes(content: Column, start: Column, end: Column) -> Column:
    return substring(content, start + 1, end - start)


def _nearest_char_boundary(offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary in ``text``, searching from ``offset`` in ``direction``."""

    def is_continuation_byte(pos: Column) -> Column:
        return _slice_bytes(col("text"), pos, pos + 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )

    candidates = [offset + direction * step for step in range(4)]
    return coalesce(*(when(~is_continuation_byte(pos), pos) for pos in candidates))


def locate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return each segment's location. Consecutive identical segments, as in periodic text, share one row."""
    if window < 1:
        raise ValueError("min_bytes must be at least 1")
    fields = [("row", int), ("key", np.uint64), ("digest", np.uint64)]
    fields += [(name, np.int32) for name in ("start", "anchor", "length")]
    gram_size = gram_length(window)

    def hash_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, text in enumerate(batch["text"].to_pylist()):
            for start, anchor, end in iter_segments(text, window):
                key = xxh3_64_intdigest(text[anchor : anchor + gram_size])
                digest = xxh3_64_intdigest(text[start:end], seed=anchor - start)
                yield row, key, digest, start, anchor - start, end - start

    def locate_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            segments = np.fromiter(hash_segments(batch), fields)
            run_starts = np.flatnonzero(
                run_start_mask(segments["row"]) | run_start_mask(segments["digest"])
            )
            run_lengths = np.diff(run_starts, append=len(segments))
            yield pa.record_batch(
                {
                    name: batch[name].take(segments["row"][run_starts])
                    for name in _TEXT_KEY
                }
                | {
                    name: segments[name][run_starts].view(np.int64)
                    for name in _SEGMENT_KEY
                }
                | {
                    name: segments[name][run_starts]
                    for name in ("start", "anchor", "length")
                }
                | {
                    "last_start": segments["start"][run_starts + run_lengths - 1],
                    "copies": run_lengths,
                }
            )

    key_schema = "doc_id long, text_hash long, key long, digest long"
    return texts.mapInArrow(
        locate_in_partition,
        f"{key_schema}, start int, anchor int, length int, last_start int, copies long",
    )


def deduplicate_segments(locations: DataFrame) -> DataFrame:
    """Return the first location of each distinct segment, with its total count in ``copies``."""
    return (
        locations.groupBy(*_SEGMENT_KEY, "anchor", "length")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct(*_TEXT_KEY, "start")).alias("first"),
        )
        .select(*_SEGMENT_KEY, "anchor", "length", "copies", "first.*")
    )


def _first_and_last_occurrences(locations: DataFrame) -> DataFrame:
    """Return the first location of each distinct segment, plus the last if it occurs more than once."""
    first, last = (
        struct(*_TEXT_KEY, col(start_col).alias("start"))
        for start_col in ("start", "last_start")
    )
    first_and_last = F.slice(
        array(F.min(first), F.max(last)), 1, _cap_at_two(F.sum("copies"))
    )
    return (
        locations.groupBy(*_SEGMENT_KEY, "anchor", "length")
        .agg(first_and_last.alias("outer"))
        .select(*_SEGMENT_KEY, "anchor", "length", inline("outer"))
    )


def _cap_at_two(copies: Column) -> Column:
    return least(copies, lit(2)).cast("int")


def _select_candidate_segments(
    texts: DataFrame, locations: DataFrame, batches: int
) -> DataFrame:
    """Return ``key``, ``digest``, ``anchor``, ``content`` and ``batch`` for segments that could match."""
    repeated_keys = (
        locations.groupBy("key")
        .agg(F.sum("copies").alias("uses"))
        .filter("uses > 1")
        .select("key")
    )
    candidates = materialize_with_cleanup(
        _first_and_last_occurrences(salted_join(locations, repeated_keys, ["key"]))
        .groupBy(*_TEXT_KEY)
        .agg(
            collect_list(struct(*_SEGMENT_KEY, "anchor", "start", "length")).alias(
                "wanted"
            )
        )
    )
    content = substring("text", col("start") + 1, col("length"))
    batch_id = pmod(xxhash64(*_TEXT_KEY), lit(batches)).cast("int")
    return materialize_with_cleanup(
        _join_texts(texts, candidates, "inner")
        .dropDuplicates([TEXT_ID] if _is_bucketed(texts) else _TEXT_KEY)
        .select("text", batch_id.alias("batch"), inline("wanted"))
        .select(*_SEGMENT_KEY, "anchor", content.alias("content"), "batch")
    )


def _find_segment_matches(
    segments: DataFrame, window: int, gram_size: int
) -> DataFrame:
    """Return ``match_start`` and ``match_end`` for each distinct segment that contains a repeated range.

    A skewed anchor, with too many segments for one shard, is recursively split into several longer
    anchors. The recursion is bounded because an anchor that covers a whole window has only one segment.
    """
    spark = segments.sparkSession
    shard_capacity = 2 * min_slice_rows(spark)
    key_counts = segments.groupBy("key").count()
    total_count, max_count = (
        count or 0 for count in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    n_shards = max(task_count(spark), math.ceil(total_count / shard_capacity))
    if max_count <= shard_capacity or gram_size == window:
        return materialize_with_cleanup(
            _index_in_shards(segments, n_shards, window, gram_size)
        )

    with_counts = salted_join(segments, key_counts, ["key"])
    strip_width = math.ceil((window - gram_size + 1) / _SPLIT_FANOUT)
    subsegments = materialize_with_cleanup(
        _split_into_strips(
            with_counts.filter(col("count") > shard_capacity), window, strip_width
        )
    )
    first_and_last_batches = F.slice(
        array(F.min("batch"), F.max("batch")), 1, _cap_at_two(F.count("*"))
    )
    representatives = (
        subsegments.groupBy(*_SEGMENT_KEY, "anchor", "content")
        .agg(first_and_last_batches.alias("batch"))
        .withColumn("batch", explode("batch"))
    )
    skewed_matches = (
        salted_join(
            subsegments,
            _find_segment_matches(
                materialize_with_cleanup(representatives),
                window,
                window - strip_width + 1,
            ),
            _SEGMENT_KEY,
        )
        .groupBy(*(col("whole")[name].alias(name) for name in _SEGMENT_KEY))
        .agg(
            expr("min(shift + match_start) AS match_start"),
            expr("max(shift + match_end) AS match_end"),
        )
    )
    return materialize_with_cleanup(
        _index_in_shards(
            with_counts.filter(col("count") <= shard_capacity),
            n_shards,
            window,
            gram_size,
        ).union(skewed_matches)
    )


def _split_into_strips(segments: DataFrame, window: int, strip_width: int) -> DataFrame:
    """Group each segment's windows into strips by the distance from their start to the anchor.

    The bytes covered by every window in a strip become the anchor of that subsegment. Identical
    windows fall in the same strip, so they still land in the same shard.
    """
    content = col("content")
    anchor = col("anchor")
    last_window_start = length(content) - window
    strips = sequence(
        floor((anchor - last_window_start) / strip_width), floor(anchor / strip_width)
    )
    strip_anchor = (anchor - col("strip") * strip_width).cast("int")
    shift = col("shift")
    subsegment = _slice_bytes(
        content, shift, least(strip_anchor, last_window_start) + window
    )
    return (
        segments.withColumn("strip", explode(strips))
        .withColumn("shift", greatest(strip_anchor - strip_width + 1, lit(0)))
        .select(
            xxhash64(
                _slice_bytes(
                    content, strip_anchor, strip_anchor + window - strip_width + 1
                )
            ).alias("key"),
            xxhash64(subsegment, strip_anchor - shift).alias("digest"),
            (strip_anchor - shift).alias("anchor"),
            subsegment.alias("content"),
            "batch",
            "shift",
            struct(*_SEGMENT_KEY).alias("whole"),
        )
    )


def _index_in_shards(
    segments: DataFrame, n_shards: int, window: int, gram_size: int
) -> DataFrame:
    def index_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        levels = SuffixLevels(window, gram_size)
        indexed = []
        for batch in _group_by_batch(record_batches):
            levels.add(batch["content"].to_pylist(), batch["anchor"].to_pylist())
            # Copy the columns, since a view would also keep the batch's content in memory.
            indexed.append(
                pa.table(
                    {
                        name: batch[name].to_numpy().copy()
                        for name in (*_SEGMENT_KEY, "anchor")
                    }
                )
            )
        if not indexed:
            return
        shard = pa.concat_tables(indexed)
        anchors = shard["anchor"].to_numpy()
        starts = (anchors - levels.back).astype(np.int32)
        ends = (anchors + levels.ahead).astype(np.int32)
        matches = pa.table(
            {name: shard[name] for name in _SEGMENT_KEY}
            | {"match_start": starts, "match_end": ends}
        ).filter(ends > starts)
        yield from matches.group_by(matches.column_names, use_threads=False).aggregate(
            []
        ).to_batches()

    schema = "key long, digest long, match_start int, match_end int"
    return (
        segments.repartition(n_shards, "key")
        .sortWithinPartitions("batch")
        .mapInArrow(index_partition, schema)
    )


def _group_by_batch(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per ``batch`` value. The input must be sorted by ``batch``."""
    chunks = (
        rows[start:end]
        for rows in record_batches
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(rows["batch"].to_numpy())), len(rows)]
        )
    )
    for _, batch_chunks in groupby(chunks, lambda chunk: chunk["batch"][0].as_py()):
        yield pa.Table.from_batches(batch_chunks)
