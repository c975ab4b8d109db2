"""Queries that run each operator with its production settings on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
)

from modelwatch.llm.collocations import mine_collocations
from modelwatch.llm.corpus import read_corpus_table, get_tokenizer_path
from modelwatch.llm.embedding_duplicates import embedding_groups
from modelwatch.llm.importance import HashedNgrams, compute_importance_weights, resample
from modelwatch.llm.jaccard_join import near_duplicate_groups
from modelwatch.llm.language_model import ppm_scores, unigram_scores
from modelwatch.llm.mixing import compute_document_sizes, plan_mix
from modelwatch.llm.piece_model import read_piece_model
from modelwatch.llm.quality import fit_quality, score_quality
from modelwatch.llm.repeated_passages import repeated_passage_spans
from modelwatch.llm.repeated_spans import (
    TEXT_ID,
    bucket_by_text,
    remove_spans,
    repeated_spans,
)
from modelwatch.llm.secret_scan import RULES, Scanner, find_secrets
from modelwatch.llm.sentence_pieces import encode_pieces
from modelwatch.llm.token_counts import PieceAutomaton, count_tokens
from modelwatch.llm.toxicity import fit_toxicity, score_toxicity
from modelwatch.scaling.joins import null_safe_join
from modelwatch.scaling.ordered import numbered
from modelwatch.scaling.scratch import frees_scratch

PIECE_MODEL = "piece_bpe_32k.model"

# A repeat counts as a passage if it meets either threshold. 51 words can be as short as 101 bytes.
PASSAGE_BYTES = 256
PASSAGE_WORDS = 51

# Weights at the start, middle and end of training, assigned to sources round-robin. Their means are
# 5, 2 and 1: high-weight sources dominate early, and low-weight sources gain share over time.
SCHEDULES = ([6.0, 5.0, 4.0], [2.0, 2.0, 2.0], [0.5, 1.0, 1.5])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and unigram models, holding out one of 7 folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, of=7)
    join_keys = ["doc_id", "text_hash"]
    unigram_df = unigram_scores(documents, held_out).withColumnRenamed(
        "score", "base_score"
    )
    ppm_df = ppm_scores(documents, held_out).drop("held_out").dropDuplicates(join_keys)
    return null_safe_join(unigram_df, ppm_df, join_keys, "inner").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_symbol",
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out one of 5 folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(0, of=5)
    model = fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out one of 4 folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_in_fold(2, of=4)
    network = fit_quality(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(documents, network).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy longest-match on the production vocabulary."""
    automaton = PieceAutomaton.from_sentencepiece_file(get_tokenizer_path(PIECE_MODEL))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), automaton)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text they decode to."""
    model = read_piece_model(get_tokenizer_path(PIECE_MODEL))
    return encode_pieces(
        read_corpus_table(spark, data_dir, "documents"), model, decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining bytes.

    Many passages of over fifty words fall below that threshold. ``n_passage_bytes`` and ``cleaned_text``
    give the removed byte count and the remaining text when repeats of at least ``PASSAGE_BYTES`` or
    ``PASSAGE_WORDS`` are also removed.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    documents = bucket_by_text(documents)
    passages = repeated_passage_spans(
        documents, min_bytes=PASSAGE_BYTES, min_words=PASSAGE_WORDS
    )
    metric_cols = [
        "n_bytes",
        "n_removed",
        "n_spans",
        sha2("kept_bytes", 256).alias("kept_sha256"),
    ]
    without_long_spans = remove_spans(
        documents, repeated_spans(documents, min_bytes=400)
    )
    without_passages = remove_spans(
        without_long_spans.select("original.*", *metric_cols, TEXT_ID), passages
    )
    passage_exprs = ["n_removed AS n_passage_bytes", "kept_text AS cleaned_text"]
    return without_passages.selectExpr("original.*", *passage_exprs).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum takes from each document, and its first position."""
    plan = curriculum(read_corpus_table(spark, data_dir, "documents"))
    first_position = get("positions", 0).alias("first_position")
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", first_position
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group at a cosine similarity threshold of 0.95."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's secrets, with counts and a digest of the plaintext ones."""
    secrets = col("secrets")
    plaintext_secrets = F.filter(secrets, lambda secret: size(secret.encodings) == 0)

    def count_secrets(kind: str) -> Column:
        return size(
            F.filter(plaintext_secrets, lambda secret: secret.kind == kind)
        ).cast("long")

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return find_secrets(
        read_corpus_table(spark, data_dir, "documents"), Scanner(whole_matches=True)
    ).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
    )


def benchmark_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample 10% of the documents with at least 20 words, weighted by unigram similarity to the benchmark."""
    documents, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    weights = compute_importance_weights(
        documents, target, HashedNgrams(longest=1, buckets=10_000)
    )
    return resample(weights, share=0.1, min_words=20, seed=2024).drop("n_words")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words that occur at least 100 times."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mine_collocations(
        documents, longest=5, min_count=100, absorbed_percent=100, top=2000
    ).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


@frees_scratch
def curriculum(documents: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus size.

    ``SCHEDULES`` are assigned round-robin to sources in code-point order, nulls last.
    """
    sizes = compute_document_sizes(documents)
    sources = (
        sizes.select("source").distinct().withColumn("unnamed", col("source").isNull())
    )
    schedule_index = ((col("place") - 1) % len(SCHEDULES)).cast("int")
    weights = array(*map(lit, SCHEDULES))[schedule_index]
    schedules = numbered(sources, [], ["unnamed", "source"], "place").withColumn(
        "weights", weights
    )
    return plan_mix(sizes, schedules, budget=1.5, max_epochs=2)


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and ``column``, aliased to ``label``, from the labels table."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def is_in_fold(fold: int, *, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
