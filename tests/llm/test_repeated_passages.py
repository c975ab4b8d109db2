import random
from collections import Counter

import pytest

from modelwatch.llm.repeated_passages import repeated_passage_spans
from modelwatch.llm.repeated_spans import remove_spans
from modelwatch.session import MIN_SLICE_ROWS
from tests.comparing import assert_rows
from tests.conftest import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def kept_bytes(texts: list[bytes], min_bytes: int, min_words: int) -> list[bytes]:
    """Remove repeats that meet the byte or word threshold by counting all substrings up to ``min_bytes``."""

    def iter_candidate_substrings(text):
        for start in range(len(text)):
            for end in range(start + 1, min(start + min_bytes, len(text)) + 1):
                if (
                    end - start == min_bytes
                    or len(text[start:end].split()) >= min_words
                ):
                    yield text[start:end], range(start, end)

    counts = Counter(
        substring for text in texts for substring, _ in iter_candidate_substrings(text)
    )
    cleaned_texts = []
    for text in texts:
        duplicate_offsets = {
            i
            for substring, span in iter_candidate_substrings(text)
            if counts[substring] > 1
            for i in span
        }
        cleaned_texts.append(
            bytes(byte for i, byte in enumerate(text) if i not in duplicate_offsets)
        )
    return cleaned_texts


def test_passage_removal_matches_brute_force(spark):
    # A small synthetic vocabulary produces random repeats of every length.
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "ba\n", "é ", "ũ", " ", "a", "abababab", "c" * 13]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(200)]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, "p q r s"),
        (None, "p q r s"),
        (800, "z z z z z"),
    ]
    expected = kept_bytes([(text or "").encode() for _, text in rows], 20, 4)
    docs = documents(spark, rows)
    cleaned_df = remove_spans(
        docs, repeated_passage_spans(docs, min_bytes=20, min_words=4)
    )
    assert_rows(
        cleaned_df.select("doc_id", "kept_bytes"),
        [(row[0], cleaned) for row, cleaned in zip(rows, expected)],
    )


def test_passage_with_many_contexts_is_compared_in_blocks(spark):
    rng = random.Random(1)
    contexts = [
        ["".join(rng.choices("xyz", k=5)) for _ in range(2)] for _ in range(150)
    ]
    texts = [f"{prefix}a b c d{suffix}" for prefix, suffix in contexts] + [
        "p q r s",
        "(p q r s)",
    ]
    docs = documents(spark, enumerate(texts))
    with session_settings(spark, {MIN_SLICE_ROWS: 8}):
        cleaned_df = remove_spans(
            docs, repeated_passage_spans(docs, min_bytes=40, min_words=4)
        )
    expected = kept_bytes([text.encode() for text in texts], 40, 4)
    assert_rows(cleaned_df.select("doc_id", "kept_bytes"), list(enumerate(expected)))


def test_rejects_min_words_below_two(spark):
    with pytest.raises(ValueError, match="at least 2"):
        repeated_passage_spans(documents(spark, []), min_bytes=20, min_words=1)
