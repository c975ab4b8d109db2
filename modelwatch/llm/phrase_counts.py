"""Compute exact counts of all frequent phrases in a corpus, using one FM-index per shard.

Phrases grow by one word per iteration. Each shard emits its candidate phrases of the current length
with their local counts, the counts are summed by phrase hash, and each shard receives the index
intervals of the globally frequent ones. The next candidates are limited to phrases whose prefix and
suffix are both frequent, since no others can be frequent (Apriori pruning).

No vocabulary or phrase list is broadcast. A phrase takes one entry per shard regardless of its
frequency, and entries are shuffled in compressed messages (``parcels``) instead of one row each.
The indexes are as large as the corpus, so they are bucketed by shard and only the messages are
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
)
from xxhash import xxh3_64_intdigest

from modelwatch.llm.arrays import (
    byte_view,
    pack,
    run_start_mask,
    mix64,
    split_batches,
    unpack,
    hash_words,
)
from modelwatch.llm.corpus import (
    materialize_with_cleanup,
    materialize_bucketed_with_cleanup,
    sanitized_text,
)
from modelwatch.llm.fm_index import (
    BWT_DTYPE,
    BidirectionalIndex,
    Intervals,
    build_bwt_pair,
)
from modelwatch.session import task_count

UNKNOWN_LANGUAGE = "und"
SHARD_BYTES = 6 * 1024**2

_DELIMITER_MASK = np.array([byte in b".,;:!?\n\v\f\r" for byte in range(256)])
_WORD_BYTE_MASK = ~_DELIMITER_MASK & np.array(
    [byte not in b" \t" for byte in range(256)]
)

# A candidate phrase in a shard, keyed by the ids of its frequent prefix (``head``, all but the last word)
# and suffix (``tail``, all but the first word). Unlike hashes, these ids are small and compress well.
# A unigram is keyed by the hashes of its language and the word itself.
_CANDIDATE_DTYPE = np.dtype(
    [
        ("head", np.uint64),
        ("tail", np.uint64),
        ("forward", np.int32),
        ("count", np.int32),
    ]
)
# ``number`` is a frequent phrase's global id. Only one shard receives its ``total`` and decodes its text.
_FREQUENT_DTYPE = np.dtype(
    [
        ("number", np.uint64),
        ("total", np.int64),
        ("forward", np.int32),
        ("count", np.int32),
    ]
)
_MESSAGE_SCHEMA = (
    "shard long, bucket long, occurrences long, has_totals boolean, entries binary"
)
_OCCURRENCES_PER_BUCKET = 2_000_000
_WORDS_PER_TASK = 8_000_000


def build_shard_indexes(
    documents: DataFrame, longest: int, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build an FM-index for each shard of the corpus.

    Returns one row per ``shard`` with ``lang``, ``n_words``, ``vocabulary``, ``transforms`` and ``longest``.

    A shard holds about ``shard_bytes`` of whole texts in one language from a single scan task, so no
    text is shuffled. Texts are ASCII-lowercased, split into segments on punctuation and line breaks,
    and tokenized into words on spaces and tabs. A null ``lang`` becomes ``UNKNOWN_LANGUAGE``.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in split_batches(_split_by_language(batches), shard_bytes):
            vocabulary, word_ids = _encode_word_ids(texts["text"])
            if vocabulary:
                shard = {
                    "lang": texts["lang"][0].as_py(),
                    "n_words": np.count_nonzero(word_ids),
                    "vocabulary": pack(np.frombuffer(b" ".join(vocabulary), np.uint8)),
                    "transforms": pack(build_bwt_pair(word_ids, longest)),
                }
                yield pa.RecordBatch.from_pylist([shard])

    lang = make_valid_utf8(coalesce(col("lang"), lit(UNKNOWN_LANGUAGE))).alias("lang")
    schema = "lang string, n_words long, vocabulary binary, transforms binary"
    shards = documents.select(lang, sanitized_text()).mapInArrow(
        index_partition, schema
    )
    shards_with_ids = shards.withColumns(
        {"shard": monotonically_increasing_id(), "longest": lit(longest)}
    )
    return materialize_bucketed_with_cleanup(
        shards_with_ids, "shard", task_count(documents.sparkSession)
    )


def find_frequent_phrases(shards: DataFrame, min_count: int) -> DataFrame:
    """Find the words and phrases that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``length`` and ``count``. Occurrences may overlap but never cross a
    segment boundary. The words of a phrase are joined with single spaces.
    """
    spark = shards.sparkSession
    occurrences, longest = (
        value or 0 for value in shards.agg(F.sum("n_words"), F.max("longest")).first()
    )
    n_tasks = max(task_count(spark), math.ceil(occurrences / _WORDS_PER_TASK))
    if n_tasks > task_count(spark):
        # Shards were bucketed before the word count was known. Rebucket to avoid too many per task.
        shards = materialize_bucketed_with_cleanup(shards, "shard", n_tasks)

    def apply_per_shard(
        parcels: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = shards.groupBy("shard").cogroup(parcels.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda shard, messages: func(shard, messages), schema
        )

    levels: list[DataFrame] = []
    while not levels or occurrences and len(levels) < longest:
        buckets = max(
            task_count(spark), math.ceil(occurrences / _OCCURRENCES_PER_BUCKET)
        )
        if levels:
            candidates = apply_per_shard(
                levels[-1], partial(_extend_phrases, buckets=buckets), _MESSAGE_SCHEMA
            )
        else:
            candidates = shards.mapInArrow(
                partial(_emit_unigram_candidates, buckets=buckets), _MESSAGE_SCHEMA
            )
        grouped = candidates.repartition(n_tasks, "bucket").groupBy("bucket")
        frequent = grouped.applyInArrow(
            lambda parcels: _filter_frequent_candidates(parcels, min_count, buckets),
            _MESSAGE_SCHEMA,
        )
        levels.append(
            materialize_with_cleanup(
                frequent.withColumn("length", lit(len(levels) + 1)), long_rows=True
            )
        )
        occurrences = levels[-1].agg(F.sum("occurrences")).first()[0] or 0
    messages_with_totals = reduce(DataFrame.union, levels).where("has_totals")
    return materialize_with_cleanup(
        apply_per_shard(
            messages_with_totals,
            _decode_phrases,
            "lang string, phrase string, length int, count long",
        )
    )


def _split_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
        yield from (batch.take(indices) for _, indices in _group_row_indices(lang_ids))


def _group_row_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value paired with its row indices in ascending order."""
    sort_order = np.argsort(values, kind="stable")
    group_starts = np.flatnonzero(run_start_mask(values[sort_order]))
    return zip(
        values[sort_order[group_starts]].tolist(),
        np.split(sort_order, group_starts[1:]),
    )


def _encode_word_ids(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the vocabulary and the texts encoded as 1-based word ids, with a 0 after each segment.

    Ids are assigned by descending frequency because small integers compress best.
    """
    data, offsets = byte_view(pc.ascii_lower(texts))
    in_word = _WORD_BYTE_MASK[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[
        np.searchsorted(
            starts, np.append(np.flatnonzero(_DELIMITER_MASK[data]), offsets)
        )
    ] = True
    dictionary_ids = words.indices.to_numpy()
    frequency_order = np.argsort(-np.bincount(dictionary_ids), kind="stable")
    word_ids = np.argsort(frequency_order).astype(np.int32) + 1
    vocabulary = words.dictionary.take(frequency_order).to_pylist()
    return vocabulary, np.insert(
        word_ids[dictionary_ids], np.flatnonzero(is_boundary), 0
    )


class _Shard:
    """A deserialized row of ``build_shard_indexes`` output."""

    def __init__(self, row: pa.Table | pa.RecordBatch) -> None:
        self.number = row["shard"][0].as_py()
        self.lang = row["lang"][0].as_py()
        self.index = BidirectionalIndex(unpack(row["transforms"][0].as_py(), BWT_DTYPE))
        self.vocabulary = pa.array(
            [unpack(row["vocabulary"][0].as_py(), np.uint8).tobytes()], pa.string()
        )

    def parcels(self, entries: np.ndarray, buckets: int) -> pa.Table:
        bucket_ids = (_keys(entries) % buckets).astype(np.min_scalar_type(buckets))
        return _build_message_table(
            [
                (self.number, bucket, entries[indices])
                for bucket, indices in _group_row_indices(bucket_ids)
            ]
        )


def _build_candidates(
    prefix_ids: np.ndarray | int, suffix_ids: np.ndarray, intervals: Intervals
) -> np.ndarray:
    entries = np.empty(len(suffix_ids), _CANDIDATE_DTYPE)
    entries["head"], entries["tail"] = prefix_ids, suffix_ids
    entries["forward"], entries["count"] = intervals.forward, intervals.count
    return entries


def _keys(entries: np.ndarray) -> np.ndarray:
    return mix64(entries["head"]) + entries["tail"]


def _emit_unigram_candidates(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in (_Shard(batch.slice(row, 1)) for row in range(len(batch))):
            words = shard.index.words()
            hashes = hash_words(shard.vocabulary)[0]
            entries = _build_candidates(
                xxh3_64_intdigest(shard.lang.encode()),
                hashes[words.word - 1],
                words.intervals,
            )
            yield from shard.parcels(entries, buckets).to_batches()


def _extend_phrases(row: pa.Table, parcels: pa.Table, buckets: int) -> pa.Table:
    if len(parcels) == 0:
        return _build_message_table([])
    shard, (frequent, _) = _Shard(row), _deserialize_entries(parcels, _FREQUENT_DTYPE)
    frequent = frequent[np.argsort(frequent["forward"])]
    intervals = shard.index.intervals(
        frequent["forward"], frequent["count"], parcels["length"][0].as_py()
    )
    left_extensions = shard.index.extend_left(intervals)
    right_extensions = shard.index.extend_right(intervals)
    left_indices = pd.Index(left_extensions.intervals.forward).get_indexer(
        right_extensions.intervals.forward
    )
    matched = np.flatnonzero(left_indices >= 0)
    prefixes = right_extensions.parent[matched]
    suffixes = left_extensions.parent[left_indices[matched]]
    extended = Intervals(*(values[matched] for values in right_extensions.intervals))
    return shard.parcels(
        _build_candidates(
            frequent["number"][prefixes], frequent["number"][suffixes], extended
        ),
        buckets,
    )


def _filter_frequent_candidates(
    parcels: pa.Table, min_count: int, buckets: int
) -> pa.Table:
    """Sum one bucket's counts across shards and return, per shard, entries whose total meets ``min_count``."""
    candidates, entry_counts = _deserialize_entries(parcels, _CANDIDATE_DTYPE)
    phrase_codes, _ = pd.factorize(_keys(candidates))
    totals = np.bincount(phrase_codes, candidates["count"]).astype(np.int64)
    frequent_indices = np.flatnonzero(totals[phrase_codes] >= min_count)
    unique_codes, first_indices, local_ids = np.unique(
        phrase_codes[frequent_indices], return_index=True, return_inverse=True
    )
    bucket = parcels["bucket"][0].as_py()
    shard_ids = np.repeat(parcels["shard"].to_numpy(), entry_counts)[frequent_indices]
    entries = np.zeros(len(frequent_indices), _FREQUENT_DTYPE)
    entries["number"] = local_ids * buckets + bucket
    entries["total"][first_indices] = totals[unique_codes]
    entries["forward"], entries["count"] = (
        candidates["forward"][frequent_indices],
        candidates["count"][frequent_indices],
    )
    return _build_message_table(
        [
            (shard, bucket, entries[indices])
            for shard, indices in _group_row_indices(shard_ids)
        ]
    )


def _decode_phrases(row: pa.Table, parcels: pa.Table) -> pa.Table:
    """Decode the phrases whose global totals were sent to this shard."""
    schema = pa.schema(
        {
            "lang": pa.string(),
            "phrase": pa.string(),
            "length": pa.int32(),
            "count": pa.int64(),
        }
    )
    (entries, entry_counts), tables = _deserialize_entries(parcels, _FREQUENT_DTYPE), [
        schema.empty_table()
    ]
    assigned_indices = np.flatnonzero(entries["total"])
    if len(assigned_indices):
        shard, entries = _Shard(row), entries[assigned_indices]
        words = pc.split_pattern(shard.vocabulary, " ").flatten()
        for length, indices in _group_row_indices(
            np.repeat(parcels["length"].to_numpy(), entry_counts)[assigned_indices]
        ):
            decoded_words = (
                words.take(ids - 1)
                for ids in shard.index.spell(entries["forward"][indices], length)
            )
            phrases = pc.binary_join_element_wise(*decoded_words, " ")
            columns = [
                [shard.lang] * len(indices),
                phrases,
                [length] * len(indices),
                entries["total"][indices],
            ]
            tables.append(pa.table(columns, schema=schema))
    return pa.concat_tables(tables)


def _build_message_table(messages: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    field_types = dict.fromkeys(("shard", "bucket", "occurrences"), pa.int64())
    field_types |= {"has_totals": pa.bool_(), "entries": pa.binary()}
    rows = [
        (shard, bucket, *_serialize_entries(entries))
        for shard, bucket, entries in messages
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(field_types)))


def _serialize_entries(entries: np.ndarray) -> tuple[int, bool, bytes]:
    """Return a message's ``occurrences``, ``has_totals`` and ``entries`` values.

    ``forward`` is in ascending order, so it is delta-encoded.
    """
    encoded = entries.copy()
    encoded["forward"] = np.diff(entries["forward"], prepend=0)
    return (
        entries["count"].sum(),
        entries.dtype == _FREQUENT_DTYPE and bool(entries["total"].any()),
        pack(encoded),
    )


def _deserialize_entries(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all messages and the entry count of each message."""
    chunks = [
        unpack(payload, dtype).copy() for payload in parcels["entries"].to_pylist()
    ]
    for chunk in chunks:
        chunk["forward"] = np.cumsum(chunk["forward"])
    return np.concatenate([np.empty(0, dtype), *chunks]), np.array(
        [len(chunk) for chunk in chunks], int
    )
