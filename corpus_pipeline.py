"""Corpus pipeline that converts raw documents to token IDs in training order.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
Every stage except the last preserves its input columns, including any extra ones. Null text is
treated as an empty string, and every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from modelwatch.llm.corpus import (
    read_corpus_table,
    materialize_with_cleanup,
    limit_arrow_batch_size,
    get_tokenizer_path,
)
from modelwatch.llm.jaccard_join import near_duplicate_groups, deduplicate_by_group
from modelwatch.llm.mixing import apply_mixing_plan, with_sequence_numbers
from modelwatch.llm.piece_model import read_piece_model
from modelwatch.llm.queries import (
    PASSAGE_BYTES,
    PASSAGE_WORDS,
    PIECE_MODEL,
    curriculum,
    read_labels,
)
from modelwatch.llm.repeated_passages import repeated_passage_spans
from modelwatch.llm.repeated_spans import remove_spans
from modelwatch.llm.sentence_pieces import encode_pieces
from modelwatch.llm.toxicity import fit_toxicity, filter_toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it flags as toxic.

    Predictions depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    with limit_arrow_batch_size(spark):
        model = fit_toxicity(docs, read_labels(spark, sf_dir, "toxic"))
        return materialize_with_cleanup(
            filter_toxic_documents(docs, model), long_rows=True
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group. Rows with a null ID are kept."""
    with limit_arrow_batch_size(spark):
        groups = near_duplicate_groups(docs)
    return deduplicate_by_group(docs, groups)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop the rows that become empty as a result.

    A duplicate row counts as another occurrence of its text.
    """
    with limit_arrow_batch_size(spark):
        spans = repeated_passage_spans(
            docs, min_bytes=PASSAGE_BYTES, min_words=PASSAGE_WORDS
        )
    cleaned_df = remove_spans(docs, spans)
    is_unchanged = col("n_removed") == 0
    remaining_text = col("kept_text")
    updated_row = col("original").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length(remaining_text).cast(docs.schema["n_chars"].dataType)
        )
    row = when(is_unchanged, col("original")).otherwise(updated_row)
    return (
        cleaned_df.filter(is_unchanged | (remaining_text != ""))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and order rows according to the curriculum. Each row appears zero, one or two times.

    Duplicate rows are treated as separate documents, and a null source forms its own group.
    """
    return apply_mixing_plan(docs, curriculum(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``sequence_no``, EOS-terminated ``ids`` and ``n_tokens``.

    Duplicate rows are encoded separately, each with its own ``sequence_no`` in the training order.
    """
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL))
    encoded_df = encode_pieces(with_sequence_numbers(docs), model, keep=["sequence_no"])
    with limit_arrow_batch_size(spark):
        return materialize_with_cleanup(
            encoded_df.withColumn("n_tokens", size("ids").cast("long")), long_rows=True
        )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage(spark, docs, sf_dir), long_rows=True)
    return docs
