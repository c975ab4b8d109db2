"""Tests for classification metrics using worked examples and brute-force reference calculations."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rand

from modelwatch.operators import metrics
from tests.building import INF, NAN, make_df
from tests.comparing import assert_rows, collect_sorted

PREDICTIONS_SCHEMA = (
    "key string, is_fraud int, prediction int, fraud_probability double"
)
INVALID_ROWS = [
    ("a", None, 1, 0.9),
    ("a", -1, 1, 0.9),
    ("a", 1, None, NAN),
    ("a", 0, 2, INF),
]


@pytest.fixture
def example(spark):
    scores = {1: [0.9, 0.8, 0.5, 0.3], 0: [0.7, 0.5, 0.3, 0.2, 0.1, 0.1]}
    rows = [
        ("a", label, int(p > 0.5), p)
        for label, values in scores.items()
        for p in values
    ]
    return make_df(spark, PREDICTIONS_SCHEMA, rows + INVALID_ROWS)


def test_metrics_match_worked_example(example):
    row = metrics.all_metrics(example).first()
    assert (row.tp, row.fp, row.fn, row.tn, row.row_count) == (2, 1, 2, 5, 10)
    actual = (row.accuracy, row.precision, row.recall, row.f1_score, row.roc_auc)
    assert actual == pytest.approx((0.7, 2 / 3, 0.5, 4 / 7, 5 / 6))
    f1_scores = dict(
        collect_sorted(metrics.classification_report(example), "entry_name", "f1_score")
    )
    expected = {"0": 10 / 13, "1": 4 / 7, "accuracy": 0.7}
    assert f1_scores == pytest.approx(
        {**expected, "macro avg": 0.670330, "weighted avg": 0.690110}
    )


def test_metrics_for_single_class_group(spark):
    predictions_df = make_df(
        spark, PREDICTIONS_SCHEMA, [("a", 0, 0, 0.1), ("a", 0, 0, 0.2)]
    )
    row = metrics.all_metrics(predictions_df).first()
    assert (row.accuracy, row.precision, row.recall, row.f1_score, row.roc_auc) == (
        1,
        0,
        0,
        0,
        None,
    )
    assert collect_sorted(metrics.confusion_matrix(predictions_df)) == [(0, 0, 2)]
    assert collect_sorted(metrics.approximate_roc_auc(predictions_df)) == [(0, 2, None)]
    report = collect_sorted(
        metrics.classification_report(predictions_df), "entry_name", "recall"
    )
    assert report == [
        ("0", 1.0),
        ("accuracy", 1.0),
        ("macro avg", 1.0),
        ("weighted avg", 1.0),
    ]


def test_confusion_matrix_includes_class_seen_only_in_predictions(spark):
    matrix_df = metrics.confusion_matrix(
        make_df(spark, PREDICTIONS_SCHEMA, [("a", 0, 1, 0.9)])
    )
    assert collect_sorted(matrix_df) == [(0, 0, 0), (0, 1, 1), (1, 0, 0), (1, 1, 0)]


@pytest.mark.usefixtures("either_plan")
def test_roc_auc_matches_pairwise_concordance(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice("aaaab"),
            rng.randint(0, 1),
            0,
            rng.choice([0.0, round(rng.random(), 2)]),
        )
        for _ in range(400)
    ]
    expected = []
    for key in "ab":
        positives, negatives = (
            [p for k, y, _, p in rows if (k, y) == (key, label)] for label in (1, 0)
        )
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        expected.append(
            (
                key,
                len(positives),
                len(negatives),
                u_statistic / len(positives) / len(negatives),
            )
        )
    predictions_df = make_df(spark, PREDICTIONS_SCHEMA, rows + INVALID_ROWS)
    assert_rows(metrics.roc_auc(predictions_df, ["key"]), expected)
    assert_rows(
        metrics.approximate_roc_auc(predictions_df, ["key"]),
        expected,
        {"roc_auc": 0.002},
    )


def test_approximate_roc_auc_is_accurate_when_input_exceeds_sketch_size(spark):
    label = (col("id") % 20 == 0).cast("int")
    score = greatest(F.pow(rand(1), 8 - 6 * label) - 0.01, lit(0.0))
    predictions_df = spark.range(200_000).select(
        label.alias("is_fraud"), score.alias("fraud_probability")
    )
    assert_rows(
        metrics.approximate_roc_auc(predictions_df),
        collect_sorted(metrics.roc_auc(predictions_df)),
        {"roc_auc": 0.002},
    )


def test_probability_equal_to_cutoff_is_classified_negative(spark):
    scores = [
        pct / 100 + offset for pct in range(101) for offset in (-1e-16, 0, 1e-16)
    ] + [-3.0, 1e30]
    sweep_df = metrics.cutoff_sweep(
        make_df(spark, PREDICTIONS_SCHEMA, [("a", 1, 0, p) for p in scores])
    )
    expected = [(pct, sum(p > pct / 100 for p in scores)) for pct in range(101)]
    assert collect_sorted(sweep_df, "cutoff_pct", "tp") == expected
