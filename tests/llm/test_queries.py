"""Test the corpus queries with their production settings."""

import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from modelwatch.llm import queries, queries_sql
from modelwatch.llm.corpus import get_tokenizer_path
from tests.building import write_parquet_file
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import prose


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pandas()


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_passages_reports_by_byte_threshold_and_cleans_by_both_thresholds(
    spark, tmp_path
):
    long_passage = prose(1, 90)
    short_passage = " ".join(f"w{i}" for i in range(51))
    unique_text = prose(2, 90)
    texts = [
        f"({long_passage})",
        f"[{long_passage}]",
        f"({short_passage})",
        f"[{short_passage}]",
        unique_text,
        None,
    ]
    write_parquet_file(
        tmp_path / "documents.parquet", {"doc_id": list(range(6)), "text": texts}
    )
    long_size = len(long_passage.encode())
    short_size = len(short_passage)
    expected = [
        (0, long_size + 2, long_size, 1, digest("()"), long_size, "()"),
        (1, long_size + 2, long_size, 1, digest("[]"), long_size, "[]"),
        (2, short_size + 2, 0, 0, digest(texts[2]), short_size, "()"),
        (3, short_size + 2, 0, 0, digest(texts[3]), short_size, "[]"),
        (4, len(unique_text.encode()), 0, 0, digest(unique_text), 0, unique_text),
        (5, 0, 0, 0, digest(""), 0, ""),
    ]
    assert_rows(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_shingle_duplicates_match_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.shingle_duplicates(spark, medium_data),
        queries_sql.SHINGLE_DUPLICATES,
        medium_data,
    )


def test_round_trip_digests_match_sentencepiece(spark, medium_data):
    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    docs = table(medium_data, "documents")
    expected = [
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(processor.decode(ids)),
        )
        for doc_id, ids in zip(
            docs.doc_id, processor.encode(list(docs.text), add_eos=True)
        )
    ]
    assert_rows(queries.piece_round_trip(spark, medium_data), expected)


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 2, 4),
    ],
)
def test_classifiers_beat_majority_baseline_on_held_out_labels(
    spark, medium_data, query, label, fold, folds
):
    scored = (
        query(spark, medium_data)
        .toArrow()
        .to_pandas()
        .merge(table(medium_data, "labels"))
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (held_out.predicted != held_out[label]).sum() <= held_out[
        label
    ].value_counts().min() / 2
