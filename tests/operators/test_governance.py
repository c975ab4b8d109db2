"""Tests for promotion gates, challenger voting, champion selection and degradation detection."""

import random

import pytest
from pyspark.sql.functions import col

from modelwatch.operators import gates, history, registry
from modelwatch.operators.succession import resolve_champions
from modelwatch.operators.votes import Plurality
from modelwatch.session import MIN_SLICE_ROWS
from modelwatch.settings import GatePolicy
from modelwatch.sources.schemas import HISTORY, POLICIES, REGISTRY, RUNS
from tests.building import (
    INF,
    NAN,
    make_df,
    metrics,
    make_metric_record,
    run,
    make_model_version,
)
from tests.comparing import assert_rows, collect_sorted
from tests.conftest import session_settings


@pytest.mark.usefixtures("either_plan")
def test_missing_metrics_fail_and_missing_thresholds_default_to_zero(spark):
    policies = [
        {
            "policy_name": "p",
            "minimums": {"recall": 0.6, "precision": None, "accuracy": NAN},
        },
        {"policy_name": "empty", "minimums": {}},
        {"policy_name": "null"},
    ]
    policies_df = make_df(spark, POLICIES, policies)
    scores = [metrics(0.0, 0.0, 0.6, 0.0), metrics(NAN, None, INF, 1.0), None]
    runs_df = make_df(
        spark, RUNS, [run(run_id, "cards", s) for run_id, s in enumerate(scores)]
    )

    assert collect_sorted(
        gates.threshold_check(runs_df, policies_df),
        "run_id",
        "metric",
        "passed",
        "all_passed",
    ) == [
        *[
            (0, "accuracy", True, True),
            (0, "precision", True, True),
            (0, "recall", True, True),
        ],
        *[
            (1, "accuracy", False, False),
            (1, "precision", False, False),
            (1, "recall", True, False),
        ],
        *[
            (2, "accuracy", False, False),
            (2, "precision", False, False),
            (2, "recall", False, False),
        ],
    ]
    results_df = gates.promotion_gates(runs_df.filter("run_id = 2"), policies_df)
    assert collect_sorted(
        results_df, "policy_name", "status", "promotion_eligible", "auto_promotable"
    ) == [
        ("empty", "passed", True, False),
        ("null", "passed", True, False),
        ("p", "failed", True, False),
    ]
    assert gates.promotion_gates(runs_df, policies_df.limit(0)).count() == 0


def test_plan_size_is_independent_of_policy_count(spark):
    runs_df = make_df(spark, RUNS, [run(1, "cards", metrics(0.5))])
    plan_sizes = set()
    for count in (2, 2000):
        policies = [
            {"policy_name": str(n), "minimums": {"recall": (n + 1) / count}}
            for n in range(count)
        ]
        results_df = gates.promotion_gates(runs_df, make_df(spark, POLICIES, policies))
        plan = results_df._jdf.queryExecution().optimizedPlan().toString()
        plan_sizes.add((plan.count("\n"), plan.count("lambdafunction")))
        assert collect_sorted(results_df.groupBy("status").count()) == [
            ("failed", count / 2),
            ("passed", count / 2),
        ]
    assert len(plan_sizes) == 1


def test_strict_mode_raises_on_failed_check(spark):
    runs_df = make_df(
        spark,
        RUNS,
        [run(1, "cards", metrics(0.9)), run(2, "cards", metrics(1, 1, 0.5, 1))],
    )
    policies_df = make_df(
        spark,
        POLICIES,
        [{"policy_name": "standard", "minimums": GatePolicy().minimums}],
    )
    assert (
        gates.threshold_check(
            runs_df.filter("run_id = 1"), policies_df, strict=True
        ).count()
        == 4
    )
    with pytest.raises(gates.GateFailure, match="run 2 .* recall is 0.5"):
        gates.threshold_check(runs_df, policies_df, strict=True)


def test_top_features_rank_null_and_nan_importances_last(spark):
    weights = {"a": NAN, "b": 0.1, "c": None, "d": 0.3, "e": 0.1, "f": -1.0}
    importances = [
        {"feature": name, "importance": weight} for name, weight in weights.items()
    ]
    runs_df = make_df(
        spark,
        RUNS,
        [
            run(1, "m", None, importances=importances),
            run(2, "m", None, importances=None),
        ],
    )
    explainability_cols = gates.explainability(col("importances"))
    assert collect_sorted(
        runs_df.withColumns(explainability_cols), *explainability_cols
    ) == [(0, False, ""), (6, False, "d,b,e,f,a")]


def test_plurality_and_majority_differ_on_ties_and_missing_metrics(spark):
    champions = {
        "three_wins": metrics(0.85, 0.75, 0.65, 0.80),
        "one_win": metrics(0.85, "8.0e-01", " 0.7", 0.75),
        "even": metrics(0.85, 0.75, 0.80, 0.80),
        "unknown": metrics(0.85, 0.75, 0.80, "nan"),
    }
    versions = [
        make_model_version(model, 1, **tags) for model, tags in champions.items()
    ] + [
        make_model_version(
            model, 2, "challenger", "staging", **metrics(0.9, 0.8, 0.7, 0.75)
        )
        for model in champions
    ]
    votes_df = registry.vote_on_challengers(make_df(spark, REGISTRY, versions))
    assert collect_sorted(
        votes_df,
        "model_name",
        "wins",
        "losses",
        "plurality_promotes",
        "majority_promotes",
    ) == [
        ("even", 2, 2, False, False),
        ("one_win", 1, 0, True, False),
        ("three_wins", 3, 1, True, True),
        ("unknown", 3, 1, True, False),
    ]


def test_list_versions_filters_by_exact_tag_match(spark):
    untagged = {**make_model_version("m", 4), "tags": None}
    rows = [
        make_model_version("m", 1),
        make_model_version("m", 2, status="staging"),
        make_model_version("m", 3, "Champion"),
        untagged,
    ]
    versions_df = make_df(spark, REGISTRY, rows)
    assert registry.list_versions(versions_df).count() == 4
    assert collect_sorted(
        registry.list_versions(versions_df, role="champion"), "version_no"
    ) == [(1,), (2,)]
    assert collect_sorted(registry.champion_overview(versions_df)) == [
        ("m", 4, 1, 1, 2)
    ]


@pytest.mark.parametrize("block_size", [1000, 20])
def test_parallel_champion_selection_matches_sequential(spark, block_size):
    rng = random.Random(5)
    cyclic_metrics = [metrics(1, 2, 3, 0), metrics(2, 3, 1, 0), metrics(3, 1, 2, 0)]
    candidates_by_model = {
        "random": [metrics(*(rng.randint(1, 4) for _ in range(4))) for _ in range(150)],
        "cyclic": [rng.choice(cyclic_metrics) for _ in range(100)],
        "unbeaten": [metrics(1)] * 50,
    }
    initial_champions = {"cyclic": (2, cyclic_metrics[0]), "unbeaten": (1, metrics(9))}

    expected = []
    for model, candidates in candidates_by_model.items():
        champion = initial_champions.get(model)
        for version_no, scores in enumerate(candidates, start=3):
            expected.append((model, version_no, champion and champion[0]))
            margins = [scores[m] - champion[1][m] for m in scores] if champion else [1]
            if sum(m > 0 for m in margins) > sum(m < 0 for m in margins):
                champion = (version_no, scores)

    ddl = "model_name string, version_no long, metrics map<string,double>"
    rows = [
        (m, n, s)
        for m, scores in candidates_by_model.items()
        for n, s in enumerate(scores, start=3)
    ]
    champions_df = make_df(
        spark,
        ddl,
        [(model, *champion) for model, champion in initial_champions.items()],
    )
    with session_settings(spark, {MIN_SLICE_ROWS: 10 * block_size}):
        resolved_df = resolve_champions(
            make_df(spark, ddl, rows), champions_df, Plurality().promotes
        )
    assert_rows(resolved_df.drop("champion_metrics"), expected)


def test_detects_degradation_by_primary_metric_or_mean_change(spark):
    latest_metrics = {
        "primary": {"f1_score": 0.74, "accuracy": 0.90},
        "mean": {"f1_score": 0.79, "accuracy": 0.80},
        "stable": {"f1_score": 0.78, "accuracy": 0.89},
        "no_primary": {"f1_score": NAN, "accuracy": 0.45, "novel": 0.5},
        "blank": {},
    }
    baseline = {"f1_score": 0.80, "accuracy": 0.90}
    series = [
        (model, scores)
        for model, latest in latest_metrics.items()
        for scores in [*[baseline] * 5, latest]
    ]
    records = [make_metric_record(i, *entry) for i, entry in enumerate(series)]
    degradation_df = history.detect_degradation(make_df(spark, HISTORY, records))
    assert (
        degradation_df.filter(
            "reason = 'insufficient_history' AND status = 'not_needed'"
        ).count()
        == 25
    )
    columns = [
        "model_name",
        "reason",
        "primary_change",
        "mean_change",
        "max_degradation",
    ]
    assert_rows(
        degradation_df.filter("changes IS NOT NULL").select(*columns),
        [
            ("primary", "primary_metric", -7.5, -3.75, -7.5),
            ("mean", "mean_change", -1.25, -6.18, -11.11),
            ("stable", "stable", -2.5, -1.81, -2.5),
            ("no_primary", "mean_change", None, -25.0, -50.0),
            ("blank", "stable", None, None, 0.0),
        ],
        dict.fromkeys(columns, 0.01),
    )
