import string

import pytest
from pyspark.sql.functions import length, lit, nullif, pmod

import corpus_pipeline
from modelwatch.scaling.scratch import materialize
from tests.building import make_df
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    prose,
    with_words_replaced,
)

PASSAGE = prose(999, 80)
CLEAN = {doc_id: prose(doc_id, 120) for doc_id in range(200) if doc_id % 5}
TOXIC = {doc_id: insulting(doc_id, 120) for doc_id in range(0, 200, 5)}
DUPLICATES = {300: CLEAN[1], 301: with_words_replaced(CLEAN[2], 1, seed=0)}
SHARED_PASSAGE_DOCS = {
    400: f"{prose(400, 90)}<{PASSAGE}>",
    401: f"[{PASSAGE}]{prose(401, 90)}",
    402: PASSAGE,
}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(160)]
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def make_corpus(spark, rows):
    source = nullif(pmod("doc_id", lit(4)), lit(3)).cast("string")
    return documents(spark, rows).withColumns(
        {"source": source, "n_chars": length("text").cast("long")}
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = make_corpus(
        spark,
        [*(CLEAN | TOXIC | DUPLICATES | SHARED_PASSAGE_DOCS).items(), *EDGE_CASE_ROWS],
    )
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        results.append(docs.collect())
    non_toxic, deduplicated, cleaned, mixed, encoded = results

    assert {row.doc_id for row in non_toxic} == {
        *CLEAN,
        *DUPLICATES,
        *SHARED_PASSAGE_DOCS,
        *dict(EDGE_CASE_ROWS),
    }
    assert (
        len(deduplicated)
        == len({*CLEAN, *SHARED_PASSAGE_DOCS, *dict(EDGE_CASE_ROWS)}) + 1
    )
    texts = {row.doc_id: row.text for row in cleaned}
    assert texts.items() >= CLEAN.items() and texts.keys().isdisjoint(
        [*DUPLICATES, 402]
    )
    assert (texts[400], texts[401], texts[901]) == (
        f"{prose(400, 90)}<>",
        f"[]{prose(401, 90)}",
        None,
    )
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text)
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in rows) for rows in (cleaned, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=4 * 60)
    assert sorted(str(row.doc_id) for row in encoded) == sorted(
        str(row.doc_id) for row in mixed
    )
    assert all(row.n_tokens == len(row.ids) > 1 for row in encoded)
    assert sorted(row.sequence_no for row in encoded) == list(range(len(mixed)))


@pytest.mark.parametrize("stored", [True, False])
def test_encode_preserves_mixed_corpus_order(spark, folder, stored):
    # Later files are larger, so a scan reads them first.
    rows = [(doc_id, prose(doc_id, 40 * doc_id)) for doc_id in range(24)]
    mixed_df = make_corpus(spark, rows).withColumns(
        {"sequence_no": lit("extra"), "_metadata": lit("extra")}
    )
    mixed_df = mixed_df.repartitionByRange(5, "doc_id").sortWithinPartitions("doc_id")
    encoded_df = corpus_pipeline.encode(
        spark, materialize(mixed_df) if stored else mixed_df, folder
    )
    assert collect_sorted(encoded_df, "doc_id", "sequence_no") == [
        (doc_id, doc_id) for doc_id in range(24)
    ]


def test_deduplication_keeps_longest_text_per_doc_id(spark, folder):
    rows = [
        (1, "short"),
        (1, CLEAN[1]),
        (2, CLEAN[1]),
        *[(3, CLEAN[3]), (None, "a")] * 2,
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, make_corpus(spark, rows), folder
    )
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, CLEAN[1]), (3, CLEAN[3]), (None, "a"), (None, "a")],
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, folder
):
    fifty_one_words = " ".join(string.ascii_letters[:51])
    fifty_words = " ".join(map(str, range(100, 150)))
    unchanged_rows = [(4, f"<{fifty_words}>"), (5, f"[{fifty_words}]")]
    rows = [
        (1, f"{CLEAN[1]}<{fifty_one_words}>"),
        (2, f"[{fifty_one_words}]{CLEAN[2]}"),
        (3, fifty_one_words),
        *unchanged_rows,
    ]
    cleaned_df = corpus_pipeline.cut_repeated_passages(
        spark, make_corpus(spark, rows), folder
    )
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(1, f"{CLEAN[1]}<>"), (2, f"[]{CLEAN[2]}"), *unchanged_rows],
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
