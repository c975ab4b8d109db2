import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from modelwatch.llm import byte_network
from modelwatch.llm.arrays import hash_words
from modelwatch.llm.labelled import classify, sample_training_data
from modelwatch.llm.quality import fit_quality, score_quality
from modelwatch.llm.toxicity import (
    VOCABULARY_SIZE,
    fit_toxicity,
    score_toxicity,
    filter_toxic_documents,
)
from tests.building import make_df
from tests.comparing import collect_sorted
from tests.llm.corpora import EDGE_CASE_ROWS, VOCABULARY, documents, insulting, prose

LABEL_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [
    (901, 0),
    (902, None),
    (904, 7),
    (906, 0),
    (906, 0),
    (None, 1),
    (123456, 1),
]


def labelled(spark, make_positive, make_negative):
    """Build 400 documents plus edge cases, and labels. Every fifth is positive; IDs 300-399 are unlabelled."""
    rows = [
        (
            doc_id,
            (make_negative if doc_id % 5 else make_positive)(doc_id, 40 + doc_id % 200),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    return documents(spark, rows + EDGE_CASE_ROWS), make_df(
        spark, LABEL_SCHEMA, labels + EDGE_CASE_LABELS
    )


def junk(seed, words):
    return prose(seed, words).replace(" ", " | ")


def assert_holdout_predictions_correct(scored_df):
    rows = scored_df.collect()
    assert len(rows) == 400 + len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    holdout_rows = [row for row in rows if row.doc_id in range(300, 400)]
    assert [
        row.doc_id for row in holdout_rows if row.predicted != (row.doc_id % 5 == 0)
    ] == []


@pytest.fixture(scope="module")
def toxicity(spark):
    docs, labels = labelled(spark, insulting, prose)
    return docs, fit_toxicity(docs, labels)


def test_detects_and_filters_toxic_holdout_documents(toxicity):
    docs, model = toxicity
    assert_holdout_predictions_correct(score_toxicity(docs, model))
    filtered_df = filter_toxic_documents(docs, model)
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        320 + len(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("previous", ["kalo", "oaf", "unseen"])
def test_word_probabilities_sum_to_one_per_class(toxicity, previous):
    known_words = [*VOCABULARY, "nitwit", "dolt", "clod", "oaf"]
    *word_hashes, context = hash_words(pa.array([*known_words, "unknown", previous]))[
        0
    ].view(np.int64)
    probs = toxicity[1].classes.word_probabilities(
        np.full(len(word_hashes), context), np.array(word_hashes)
    )
    assert probs[:-1].sum(axis=0) + (VOCABULARY_SIZE - len(known_words)) * probs[
        -1
    ] == pytest.approx([1, 1])


def test_quality_model_classifies_holdout_and_is_independent_of_partitioning(spark):
    docs, labels = labelled(spark, prose, junk)
    network = fit_quality(docs, labels, steps=80)
    assert_holdout_predictions_correct(score_quality(docs, network))
    assert np.array_equal(
        fit_quality(docs.repartition(5), labels, steps=80).filters, network.filters
    )


@pytest.mark.parametrize(
    "fit, score", [(fit_toxicity, score_toxicity), (fit_quality, score_quality)]
)
def test_scores_are_constant_without_training_labels(spark, fit, score):
    model = fit(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert (
        score(documents(spark, EDGE_CASE_ROWS), model)
        .select("score", "predicted")
        .distinct()
        .count()
        == 1
    )
    assert score(documents(spark, []), model).count() == 0


def test_training_sample_respects_limits_and_preserves_weighted_class_counts(spark):
    docs, labels = labelled(spark, insulting, prose)
    sample = sample_training_data(
        docs.filter("doc_id < 900"), labels, max_rows=100, max_bytes=60_000
    )
    totals = sample.groupBy("label").agg(
        count("*"), F.sum(octet_length("text")), F.round(F.sum("weight"))
    )
    assert [
        (n_rows <= 50, n_bytes <= 30_000, weight)
        for _, n_rows, n_bytes, weight in collect_sorted(totals)
    ] == [
        (True, True, 240),
        (True, True, 60),
    ]


def test_oversized_documents_do_not_displace_other_sample_rows(spark):
    rows = [(i, prose(i, 20)) for i in range(100)]
    rows += [(100 + i, prose(i, 4_000)) for i in range(8)]
    labels = make_df(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id, _ in rows])
    sample = sample_training_data(
        documents(spark, rows), labels, max_rows=1000, max_bytes=80_000
    )
    assert collect_sorted(sample, "text") == sorted((text,) for _, text in rows[:100])


def test_score_at_cutoff_is_classified_as_positive(spark):
    scored_df = classify(
        documents(spark, [(1, "text")]),
        lambda texts: np.full(len(texts), 0.7),
        cutoff=0.7,
    )
    assert collect_sorted(scored_df) == [(1, 0.7, 1)]


@pytest.mark.parametrize("words", [0, 3, 500, 300_000])
def test_network_matches_unchunked_reference_convolution(words):
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in byte_network.init_network(rng)]
    network = byte_network.ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    text = prose(1, words)
    stride = byte_network.CHUNK_STRIDE

    data = np.frombuffer(
        text.encode().ljust(byte_network.CHUNK_BYTES, b"\xff"), np.uint8
    )
    n_positions = len(data) - byte_network.FILTER_WIDTH + 1
    starts = [*range(0, n_positions - stride, stride), n_positions - stride]
    chunk_maxima = []
    for kernel in network.filters.transpose(2, 0, 1):
        activations = sum(
            weights[data[offset : offset + n_positions]]
            for offset, weights in enumerate(kernel)
        )
        chunk_maxima.append(
            [activations[start : start + stride].max() for start in starts]
        )
    pooled = np.concatenate(
        [np.mean(chunk_maxima, axis=1), np.max(chunk_maxima, axis=1)]
    )
    log_odds = (
        np.tanh(pooled @ network.hidden + network.hidden_bias) @ network.output
        + network.output_bias
    )
    assert network.probabilities(pa.array([text])) == pytest.approx(
        1 / (1 + np.exp(-log_odds))
    )


@pytest.mark.parametrize("length", [0, 191, 192, 193, 380, 381, 5000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).bytes(length)
    width = byte_network.FILTER_WIDTH
    chunks = [chunk.tobytes() for chunk in byte_network.chunks_of(text)]
    windows = {
        chunk[i : i + width]
        for chunk in chunks
        for i in range(byte_network.CHUNK_STRIDE)
    }
    assert windows >= {text[i : i + width] for i in range(length - width + 1)}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in byte_network.init_network(rng)]
    network = byte_network.ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = [prose(1, 90).encode(), junk(2, 70).encode(), b"ab" * 400, b""]
    labels = np.array([1, 0, 0, 1])
    gradients = byte_network.compute_gradients(
        network, list(map(byte_network.chunks_of, texts)), labels, np.ones(4)
    )

    def loss(name, delta):
        probs = network._replace(
            **{name: getattr(network, name) + delta}
        ).probabilities(pa.array(texts))
        return -np.log(np.where(labels, probs, 1 - probs)).sum()

    for name, gradient in gradients._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )
