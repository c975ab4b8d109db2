"""Check physical plans for performance regressions that would only show up on large inputs."""

import re

import pytest

from modelwatch.operators import metrics
from modelwatch.operators.forests import StoredForests, score_with_every_forest
from modelwatch.plans import drift, governance, performance, quality, scoring
from modelwatch.scaling import sorted_values
from modelwatch.sources.schemas import FORESTS, HOLDOUT
from modelwatch.sources.tables import load


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_metrics_read_four_columns_and_shuffle_only_counts(plan_of):
    plan = plan_of(performance.binary_metrics)
    assert (
        "struct<model_name:string,is_fraud:int,model_version:string,prediction:int>"
        in plan
    )
    assert "In(is_fraud, [0,1])" in plan and count_shuffles(plan) == 1


def test_scoring_evaluates_udf_once_without_shuffle(plan_of):
    plan = plan_of(scoring.batch_score)
    assert count_shuffles(plan) == 0
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_version_filter_has_no_join_or_shuffle(plan_of):
    plan = plan_of(governance.version_filter)
    assert "Join" not in plan and count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "query", [governance.threshold_check, governance.promotion_gates]
)
def test_policies_use_one_broadcast_hash_join_without_shuffle(plan_of, query):
    plan = plan_of(query)
    assert re.findall(r"^\(\d+\) (\w*Join)", plan, re.MULTILINE) == [
        "BroadcastHashJoin"
    ]
    assert count_shuffles(plan) == 0


def test_metrics_do_not_recompute_scores(spark, small_data, capsys, monkeypatch):
    def fake_running_totals(counts_df, *_):
        counts_df.explain("formatted")
        return counts_df.withColumn("negatives_upto", counts_df.negatives)

    monkeypatch.setattr(metrics, "running_totals", fake_running_totals)
    forests = StoredForests(load(spark, small_data, FORESTS))
    metrics.all_metrics(
        score_with_every_forest(load(spark, small_data, HOLDOUT), forests)
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython", capsys.readouterr().out, re.MULTILINE
            )
        )
        == 1
    )


def test_missing_value_check_scans_each_table_once(plan_of):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Scan parquet", plan_of(quality.data_quality), re.MULTILINE
            )
        )
        == 4
    )


@pytest.mark.parametrize(
    "query",
    [
        drift.drift_jensen_shannon,
        drift.drift_chi_square,
        drift.drift_z_test,
        drift.drift_wasserstein_approx,
    ],
)
def test_count_based_drift_uses_no_python_udfs(plan_of, query, monkeypatch):
    monkeypatch.delattr(sorted_values, "pack")
    assert not re.search("Python|InArrow", plan_of(query))
