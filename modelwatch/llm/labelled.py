"""Shared text classifier utilities: bounded sampling of training data and batch scoring."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length

from modelwatch.llm.arrays import split_batches
from modelwatch.llm.corpus import (
    materialize_with_cleanup,
    select_texts,
    sanitized_text,
    with_text_hash,
)

CLASSES = (0, 1)

ProbabilityFn = Callable[[pa.Array], np.ndarray]

_SAMPLE_TYPE = pa.struct(
    {"text_hash": pa.int64(), "label": pa.int32(), "weight": pa.float64()}
)


def sample_training_data(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return a stratified sample (``text_hash``, ``label``, ``weight``, full ``text``) within both limits.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored. Each class gets half of the budget, filled in text hash order, so a rare class is fully
    retained and the sample is deterministic. Texts larger than 1/16 of their class's byte budget are
    excluded so that they cannot dominate it, and a text that exceeds the remaining budget is skipped
    in favour of later ones. ``weight`` is the number of texts that each sampled text represents.
    Texts are deduplicated within each label.
    """
    texts = with_text_hash(select_texts(documents))
    valid_labels = labels.filter(col("label").isin(*CLASSES)).select(
        "doc_id", col("label").cast("int")
    )
    sizes = texts.select("doc_id", "text_hash", octet_length("text").alias("bytes"))
    candidates = materialize_with_cleanup(
        sizes.join(valid_labels, "doc_id").drop("doc_id").distinct()
    )
    bytes_per_class = max_bytes // len(CLASSES)

    sampled_rows = []
    for label, class_count in candidates.groupBy("label").count().collect():
        is_eligible, selected_hashes, remaining_bytes = (
            (col("label") == label) & (col("bytes") <= bytes_per_class // 16),
            [],
            bytes_per_class,
        )
        for row in (
            candidates.filter(is_eligible)
            .orderBy("text_hash")
            .take(max_rows // len(CLASSES))
        ):
            if row.bytes <= remaining_bytes:
                selected_hashes.append(row.text_hash)
                remaining_bytes -= row.bytes
        sampled_rows += [
            (text_hash, label, class_count / len(selected_hashes))
            for text_hash in selected_hashes
        ]
    # Build from Arrow, because a Python list would need an extra worker pool on every executor.
    sample_keys = documents.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(sampled_rows, _SAMPLE_TYPE))
    )
    sample = texts.join(broadcast(sample_keys), "text_hash").select(
        *sample_keys.columns, "text"
    )
    return materialize_with_cleanup(sample.distinct(), long_rows=True)


def score_text(predict_proba: ProbabilityFn) -> Column:
    """Return the predicted probability for each row's ``text``, computed in batches of bounded size."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch_scores = [
            predict_proba(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([[], *batch_scores]))

    return score(sanitized_text())


def classify(
    documents: DataFrame, predict_proba: ProbabilityFn, cutoff: float
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= cutoff``) per row, without a shuffle."""
    scored = documents.select("doc_id", score_text(predict_proba).alias("score"))
    return scored.withColumn("predicted", (col("score") >= cutoff).cast("int"))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
