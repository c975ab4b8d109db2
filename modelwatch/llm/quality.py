"""Text quality classification with a byte-level convolutional network."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from modelwatch.llm.byte_network import ByteNetwork, train_network
from modelwatch.llm.labelled import classify, sample_training_data
from modelwatch.scaling.scratch import scratch_scope


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 8_000,
    max_bytes: int = 24 * 1024**2,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a quality classifier on a bounded sample from ``sample_training_data``.

    ``labels`` has the columns ``doc_id`` and ``label`` (1 for high quality). The network has a fixed
    size of about 130 KB. Training is deterministic for the same rows and seed, regardless of
    partitioning. Without labels, every text scores 0.5.
    """
    with scratch_scope(documents.sparkSession):
        sample = sample_training_data(documents, labels, max_rows, max_bytes).toArrow()
    sample = sample.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    texts = sample["text"].cast(pa.large_binary()).to_pylist()
    return train_network(
        texts, sample["label"].to_numpy(), sample["weight"].to_numpy(), steps, seed
    )


def score_quality(
    documents: DataFrame, network: ByteNetwork, *, cutoff: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= cutoff``).

    Each score depends only on the text, which is not truncated. An empty text is scored as one chunk
    of padding. All rows are returned, including duplicates and rows with a null id.
    """
    return classify(documents, network.probabilities, cutoff)
