import hashlib
import random
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelwatch.llm import queries
from modelwatch.llm.repeated_spans import (
    BATCHES,
    TEXT_ID,
    bucket_by_text,
    remove_spans,
    repeated_spans,
)
from modelwatch.llm.suffix_levels import SuffixLevels, gram_length, iter_segments
from modelwatch.session import MIN_SLICE_ROWS
from tests.comparing import assert_rows, collect_sorted
from tests.conftest import session_settings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus,
    documents,
    prose,
    shuffles_of_writes,
    with_words_replaced,
)


def reference_duplicate_mask(texts: list[bytes], window: int) -> list[list[bool]]:
    """Return a mask per text of the bytes covered by a duplicate window, by counting all windows."""
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    masks = [[False] * len(text) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                mask[i : i + window] = [True] * window
    return masks


def make_corpus(window: int) -> list[tuple]:
    letters = "".join(random.Random(0).choices("abcdefgh ", k=3 * window))
    at_threshold = letters[:window]
    below_threshold = letters[window : 2 * window - 1]
    texts = [
        f"{prose(seed, 30)}{seed}{at_threshold}{seed}{prose(50 + seed, 30)}"
        for seed in range(10)
    ]
    texts += [
        f"{prose(100 + seed, 60)}{seed}{below_threshold}{seed}{prose(150 + seed, 60)}"
        for seed in range(10)
    ]
    texts += [with_words_replaced(prose(200, 300), 3, seed) for seed in range(12)]
    texts += [
        "é" + prose(201, 90) + "ä",
        "ũ" + prose(201, 90) + "ö",
        prose(202, 90) + "|" + prose(202, 90),
    ]
    texts += [
        "x" * window,
        "y" * (window + 1),
        "abc" * window,
        "\x00" * (2 * window),
        prose(203, 12_000),
    ]
    texts += [
        prose(203, 12_000)[61_000:64_000],
        prose(204, 90)[: window // 2],
        prose(204, 90)[window // 2 :],
    ]
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, prose(204, 90)),
        *[(800, prose(205, 90))] * 2,
    ]


def assert_matches_brute_force(spark, window, batches):
    rows = make_corpus(window)
    texts = [(text or "").encode() for _, text in rows]
    expected = []
    for (doc_id, _), text, mask in zip(
        rows, texts, reference_duplicate_mask(texts, window)
    ):
        runs = [
            (is_duplicate, bytes(byte for _, byte in run))
            for is_duplicate, run in groupby(zip(mask, text), itemgetter(0))
        ]
        retained_runs = [run for is_duplicate, run in runs if not is_duplicate]
        cleaned_text = "".join(run.decode(errors="ignore") for run in retained_runs)
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                len(runs) - len(retained_runs),
                b"".join(retained_runs),
                cleaned_text,
            )
        )
    docs = documents(spark, rows)
    spans = repeated_spans(docs, min_bytes=window, batches=batches)
    assert_rows(remove_spans(docs, spans).drop("original"), expected)


@pytest.mark.parametrize("batches", [1, 13])
def test_span_removal_matches_brute_force(spark, batches):
    assert_matches_brute_force(spark, 400, batches)


def test_corpus_query_finds_duplicates_across_merged_levels(
    spark, small_data, monkeypatch
):
    full_merge_count, late_match_count = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    class SuffixLevelsSpy(SuffixLevels):
        def add(self, segments, anchors):
            previous_ahead = self.ahead.copy()
            super().add(segments, anchors)
            late_match_count.add(
                int((self.ahead[: len(previous_ahead)] > previous_ahead).sum())
            )
            full_merge_count.add(
                int([2**height for height in self.levels] == [BATCHES])
            )

    monkeypatch.setattr("modelwatch.llm.repeated_spans.SuffixLevels", SuffixLevelsSpy)
    docs = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    texts = [(text or "").encode() for text in docs["text"]]
    expected = []
    for doc_id, text, mask in zip(
        docs["doc_id"], texts, reference_duplicate_mask(texts, 400)
    ):
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        expected.append((doc_id, sum(mask), hashlib.sha256(retained_bytes).hexdigest()))
    result = queries.repeated_passages(spark, small_data)
    assert_rows(result.select("doc_id", "n_removed", "kept_sha256"), expected)
    assert full_merge_count.value > 0 and late_match_count.value > 0


def test_corpus_query_shuffles_text_once(spark, tmp_path):
    duplicate_rows = [(None, prose(1, 90)), (1, prose(1, 90)), *[(2, prose(2, 90))] * 2]
    data_dir = write_corpus(
        tmp_path, [*duplicate_rows, (2, "alone"), (None, None), (3, "")]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with shuffles_of_writes() as shuffles:
            queries.repeated_passages(spark, data_dir).write.parquet(
                f"{data_dir}/result"
            )
    result = spark.read.parquet(f"{data_dir}/result")
    expected = [(doc_id, len(text.encode()), "") for doc_id, text in duplicate_rows]
    expected += [(2, 0, "alone"), (None, 0, ""), (3, 0, "")]
    assert_rows(result.select("doc_id", "n_removed", "cleaned_text"), expected)
    assert TEXT_ID not in result.columns
    assert (
        sum(bool(columns & {"text", "original", "first"}) for columns in shuffles) == 1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_bucketing_does_not_change_span_removal(spark, rows):
    docs = documents(spark, rows).withColumnsRenamed({"score": "spans", "key": "a.b"})
    bucketed_df = bucket_by_text(docs)
    cleaned_df = remove_spans(bucketed_df, repeated_spans(bucketed_df, min_bytes=8))
    assert_rows(
        cleaned_df.drop(TEXT_ID),
        collect_sorted(remove_spans(docs, repeated_spans(docs, min_bytes=8))),
    )


def test_skewed_anchors_are_split_without_losing_matches(spark):
    with session_settings(spark, {MIN_SLICE_ROWS: 4}):
        assert_matches_brute_force(spark, 64, BATCHES)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=70), min_size=1, max_size=6),
    st.integers(1, 12),
    st.integers(1, 9),
)
def test_suffix_levels_find_all_duplicates_for_any_batch_size(
    strings, window, batch_size
):
    texts = [string.encode() for string in strings]
    segments = [
        (text_idx, *segment)
        for text_idx, text in enumerate(texts)
        for segment in iter_segments(text, window)
    ]
    contents = [texts[text_idx][start:end] for text_idx, start, _, end in segments]
    anchors = [anchor - start for _, start, anchor, _ in segments]
    levels = SuffixLevels(window, gram_length(window))
    batch_offsets = range(0, len(segments), batch_size)
    for offset in batch_offsets:
        levels.add(
            contents[offset : offset + batch_size],
            anchors[offset : offset + batch_size],
        )

    masks = [[False] * len(text) for text in texts]
    for (text_idx, _, anchor, _), back, ahead in zip(
        segments, levels.back, levels.ahead
    ):
        masks[text_idx][anchor - back : anchor + ahead] = [True] * (back + ahead)
    assert masks == reference_duplicate_mask(texts, window)
    assert sum(2**height for height in levels.levels) == len(batch_offsets)


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    docs = documents(spark, [])
    assert remove_spans(docs, repeated_spans(docs)).count() == 0
    for setting in ("min_bytes", "batches"):
        with pytest.raises(ValueError, match=f"{setting} must be at least 1"):
            repeated_spans(docs, **{setting: 0})
