"""Tests for stored forest scoring and MLlib model training."""

import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql.functions import count, lit

from modelwatch.operators import forest_scoring, training
from modelwatch.operators.forests import (
    StoredForests,
    find_corrupt_forests,
    score_with_champions,
    top_importances,
)
from modelwatch.operators.metrics import all_metrics
from modelwatch.operators.splits import split_rows
from modelwatch.scaling.scratch import materialize
from modelwatch.session import MAX_BROADCAST_BYTES
from modelwatch.settings import ModelSettings
from modelwatch.sources.models import load_model, save_model, load_forest_nodes
from modelwatch.sources.schemas import BATCHES, FORESTS, REGISTRY, SCORED
from tests.building import (
    INF,
    NAN,
    append_parquet_file,
    make_df,
    make_separable_txns,
    make_stump,
    make_txn,
    make_model_version,
)
from tests.comparing import assert_rows, collect_sorted
from tests.conftest import session_settings

SMALL_FOREST_SETTINGS = ModelSettings(trees=12, max_depth=4)


@pytest.mark.usefixtures("either_plan")
def test_scores_with_champion_or_falls_back_to_local_forest(spark):
    nodes = [
        *make_stump("cards", "9", 0, 0),
        *make_stump("cards", "10", 2, 10),
        *make_stump("cards", "10", 8, 4, tree=1),
        *make_stump("cards", "local", 0, 0),
        *make_stump("lost", "local", 1, 9),
    ]
    registry = [
        *(make_model_version("cards", version_no) for version_no in (9, 10)),
        make_model_version("cards", 11, status="staging"),
        make_model_version("cards", 12, role="Champion"),
        make_model_version("lost", 3),
    ]
    rows = [
        *[make_txn(txn_id=1, v1=0.0)] * 45,
        make_txn(txn_id=2, v1=1e-300),
        *(make_txn(txn_id=3, v9=value) for value in (None, NAN, INF)),
        make_txn(txn_id=4, model_name="lost", v1=1.0),
        make_txn(txn_id=5, model_name="Cards"),
    ]
    forests = StoredForests(make_df(spark, FORESTS, nodes))
    scored_df = score_with_champions(
        make_df(spark, BATCHES, rows), make_df(spark, REGISTRY, registry), forests
    )
    assert scored_df.columns == [
        *BATCHES.columns,
        "model_version",
        "prediction",
        "fraud_probability",
    ]
    assert collect_sorted(
        scored_df, "txn_id", "model_version", "prediction", "fraud_probability"
    ) == [
        *[(1, "10", 0, 0.5)] * 45,
        (2, "10", 1, 0.7),
        *[(3, "10", None, None)] * 3,
        (4, "local", 1, 0.9),
        (5, None, None, None),
    ]


def test_scoring_skips_tree_when_path_reaches_missing_node(spark):
    truncated_tree = make_stump("cards", "1", 0, 0, tree=1)[:2]
    forests = StoredForests(
        make_df(spark, FORESTS, make_stump("cards", "1", 4, 8) + truncated_tree)
    )
    txns_df = make_df(spark, BATCHES, [make_txn(v1=-1.0), make_txn(v1=1.0)]).withColumn(
        "model_version", lit("1")
    )
    assert collect_sorted(forests.score(txns_df), "v1", "fraud_probability") == [
        (-1.0, 0.2),
        (1.0, 0.8),
    ]


def replace_with_unknown_feature(nodes):
    return [{**node, "feature": node.get("feature") and "colour"} for node in nodes]


@pytest.mark.usefixtures("either_plan")
def test_unknown_feature_does_not_affect_other_forests(spark):
    nodes = make_stump("cards", "local") + replace_with_unknown_feature(
        make_stump("cards", "1") + make_stump("other", "local")
    )
    txns_df = make_df(spark, BATCHES, [make_txn(v1=1.0), make_txn(model_name="other")])
    scored_df = score_with_champions(
        txns_df,
        make_df(spark, REGISTRY, []),
        StoredForests(make_df(spark, FORESTS, nodes)),
    )
    assert collect_sorted(scored_df, "model_name", "fraud_probability") == [
        ("cards", 1.0),
        ("other", None),
    ]


def test_archived_forests_over_broadcast_limit_do_not_cause_shuffle(spark, tmp_path):
    nodes = [
        node
        for version_no in range(300)
        for node in make_stump("cards", str(version_no))
    ]
    txns_df = spark.read.parquet(
        append_parquet_file(tmp_path / "batches", BATCHES, [make_txn(v1=1.0)])
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: 2000}):
        forests = StoredForests(make_df(spark, FORESTS, nodes))
        scored_df = score_with_champions(
            txns_df, make_df(spark, REGISTRY, [make_model_version("cards", 7)]), forests
        )
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
    assert set(txns_df.inputFiles()) <= set(scored_df.inputFiles())
    assert collect_sorted(scored_df, "model_version", "prediction") == [("7", 1)]


def test_forests_over_broadcast_limit_are_scored_in_passes_without_shuffle(
    spark, tmp_path, monkeypatch
):
    tree_counts = {"1": 1, "2": 7, "3": 2, "4": 1}
    nodes = [
        node
        for version, num_trees in tree_counts.items()
        for tree_no in range(num_trees)
        for node in make_stump("cards", version, tree_no, 10 - int(version), tree_no)
    ]
    batch = [
        make_txn(model_version=version, v1=v1)
        for version in ("0", *tree_counts, "9")
        for v1 in (-1.0, 1.0, NAN)
    ]
    txns_df = spark.read.parquet(append_parquet_file(tmp_path / "rows", SCORED, batch))
    expected = collect_sorted(
        StoredForests(make_df(spark, FORESTS, nodes)).score(
            txns_df, keep=["model_version"]
        )
    )

    plans = []
    broadcast_node_counts = []
    index_forests = forest_scoring.index_forests

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(forest_scoring, "materialize", materialize_spy)
    monkeypatch.setattr(
        forest_scoring,
        "index_forests",
        lambda n: broadcast_node_counts.append(len(n)) or index_forests(n),
    )
    with session_settings(
        spark, {MAX_BROADCAST_BYTES: 10 * forest_scoring.BYTES_PER_NODE}
    ):
        scored_df = StoredForests(make_df(spark, FORESTS, nodes)).score(
            txns_df, keep=["model_version"]
        )
    assert collect_sorted(scored_df) == expected and ("2", 0.3) in expected
    assert broadcast_node_counts == [9, 9, 9, 6]
    scoring_plans = [plan for plan in plans if "ArrowEvalPython" in plan]
    assert not any("Exchange" in plan for plan in scoring_plans)
    assert ["v28" in plan for plan in scoring_plans] == [True, False, True, True]


def test_forests_over_broadcast_pass_limit_are_not_collected_to_driver(
    spark, monkeypatch
):
    nodes = [
        node
        for tree_no in range(15)
        for node in make_stump("cards", "1", tree_no % 7, 9, tree_no)
    ]
    nodes += make_stump("cards", "2") + make_stump("cards", "2", 0, 0, tree=1)[:2]
    txns_df = make_df(
        spark,
        SCORED,
        [
            make_txn(model_version=version, v1=v1)
            for version in "012"
            for v1 in (-1.0, 1.0, NAN)
        ],
    )
    expected = collect_sorted(
        StoredForests(make_df(spark, FORESTS, nodes)).score(
            txns_df, keep=["model_version"]
        )
    )

    monkeypatch.delattr(forest_scoring.ForestScorer, "_broadcast")
    monkeypatch.setattr(forest_scoring, "_GROVE_NODES", 12)
    monkeypatch.setattr(forest_scoring, "_GROVES_AT_ONCE", 2)
    with session_settings(
        spark, {MAX_BROADCAST_BYTES: 10 * forest_scoring.BYTES_PER_NODE}
    ):
        scored_df = StoredForests(make_df(spark, FORESTS, nodes)).score(
            txns_df, keep=["model_version"]
        )
    assert collect_sorted(scored_df) == expected and ("1", 0.9) in expected


def test_reports_corruption_per_forest(spark):
    nodes = (
        make_stump("cards", "1")
        + make_stump("cards", "2")
        + make_stump("cards", "2", tree=1)[:2]
    )
    nodes += (
        replace_with_unknown_feature(make_stump("cards", "3"))
        + make_stump("cards", "3", tree=1)[1:]
    )
    assert collect_sorted(find_corrupt_forests(make_df(spark, FORESTS, nodes))) == [
        ("cards", "2", 1, ["missing_nodes"]),
        ("cards", "3", 2, ["missing_nodes", "unknown_feature"]),
    ]


def test_zero_gain_trees_do_not_affect_feature_importances(spark):
    zero_gain_nodes = make_stump("cards", "1", 3, 3, tree=1) + make_stump(
        "cards", "2", 3, 3
    )
    amount_stump = [
        {**node, "feature": node.get("feature") and "amount"}
        for node in make_stump("cards", "1")
    ]
    importances = dict(
        collect_sorted(
            top_importances(
                make_df(spark, FORESTS, zero_gain_nodes + amount_stump), 2
            ).drop("model_name")
        )
    )
    assert [tuple(entry) for entry in importances["1"]] == [
        ("amount", 1.0),
        ("v1", 0.0),
    ]
    assert [tuple(entry) for entry in importances["2"]] == [("v1", 0.0), ("v2", 0.0)]


@pytest.fixture(scope="module")
def examples(spark):
    invalid_rows = [
        make_txn(is_fraud=None),
        make_txn(is_fraud=-1),
        make_txn(is_fraud=1, v3=NAN),
        make_txn(is_fraud=0, v3=INF),
    ]
    return make_df(spark, BATCHES, make_separable_txns(400) + invalid_rows)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_df(
        spark,
        BATCHES,
        [*make_separable_txns(200, seed=1), make_txn(txn_id=-1, amount=None)],
    )


@pytest.fixture(scope="module")
def forest(examples):
    return training.fit(examples, SMALL_FOREST_SETTINGS)


def probabilities(scored_df):
    return collect_sorted(scored_df, "txn_id", "fraud_probability")


def test_fit_is_independent_of_partitioning_and_row_order(examples, unseen, forest):
    shuffled_df = examples.repartition(5, "v7").sortWithinPartitions("v2")
    refit_forest = training.fit(shuffled_df, SMALL_FOREST_SETTINGS)
    assert probabilities(training.score(unseen, refit_forest)) == probabilities(
        training.score(unseen, forest)
    )


@pytest.mark.parametrize("kind", ["forest", "boosted", "any_classifier"])
def test_models_reach_high_auc_and_keep_unscorable_rows(examples, unseen, kind):
    classifiers = {
        "forest": SMALL_FOREST_SETTINGS,
        "boosted": ModelSettings("boosted", trees=2, max_depth=2),
        "any_classifier": LogisticRegression(maxIter=5),
    }
    scored_df = training.score(unseen, training.fit(examples, classifiers[kind]))
    assert scored_df.columns == [*unseen.columns, "fraud_probability", "prediction"]
    assert collect_sorted(scored_df.filter("prediction IS NULL"), "txn_id") == [(-1,)]
    assert all_metrics(scored_df).first().roc_auc > 0.95


def test_newly_fitted_model_scores_after_session_uses_observation(
    spark, unseen, forest
):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert (
        training.score(unseen, forest).filter("prediction IS NOT NULL").count() == 200
    )


def test_fit_with_existing_random_draw_samples_with_one_shuffle(examples, monkeypatch):
    fit_inputs = []
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda _, df: fit_inputs.append(df)
    )
    split_df = materialize(split_rows(examples, keep_draw=True))
    training.fit(split_df, ModelSettings(sample_rows=100))
    assert (
        fit_inputs[0]
        .select("*")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    assert 70 < fit_inputs[0].count() < 130


def test_fit_without_fraud_predicts_zero_and_without_usable_rows_raises(
    examples, unseen
):
    model = training.fit(examples.filter("is_fraud = 0"), SMALL_FOREST_SETTINGS)
    assert {p for _, p in probabilities(training.score(unseen, model))} == {None, 0.0}
    with pytest.raises(ValueError, match="no usable rows"):
        training.fit(examples.filter("is_fraud = -1"), SMALL_FOREST_SETTINGS)


def test_saved_forest_scores_match_when_loaded_as_model_or_node_table(
    spark, output, unseen, forest
):
    path = save_model(forest, output)
    expected = probabilities(training.score(unseen, forest))
    loaded_model, loaded_path = load_model(spark, f"{output}/absent", output, path)
    assert loaded_path == path
    assert probabilities(training.score(unseen, loaded_model)) == expected

    nodes_df = load_forest_nodes(spark, path, "cards", "7")
    scored_df = StoredForests(nodes_df).score(
        unseen.withColumn("model_version", lit("7"))
    )
    assert_rows(
        scored_df.select("txn_id", "fraud_probability"),
        expected,
        {"fraud_probability": 2e-9},
    )
    importances = dict(top_importances(nodes_df).first().importances)
    assert importances == pytest.approx(training.leading_importances(forest))


def test_full_depth_forest_is_trained_saved_and_scored_as_node_table(
    spark, output, examples, unseen, monkeypatch
):
    monkeypatch.delattr(training, "classifier_for")
    model = training.fit(
        examples, ModelSettings(trees=6, max_depth=30), ["v1", "v2", "amount"]
    )
    loaded_model, path = load_model(spark, save_model(model, output))
    assert training.model_features(loaded_model) == ["v1", "v2", "amount"]
    assert list(training.leading_importances(loaded_model))[-1] == "v2"
    assert (
        load_forest_nodes(spark, path, "cards", "7")
        .filter("model_version = '7'")
        .count()
        >= 18
    )

    broadcast_limit = 2 * model.nodes.count() * forest_scoring.BYTES_PER_NODE // 3
    with session_settings(spark, {MAX_BROADCAST_BYTES: broadcast_limit}):
        multi_pass_df = training.score(unseen, loaded_model)
    assert probabilities(multi_pass_df) == probabilities(training.score(unseen, model))
    assert all_metrics(multi_pass_df).first().roc_auc > 0.95


def test_load_error_lists_all_attempted_paths(spark, output):
    with pytest.raises(FileNotFoundError, match="primary.*fallback"):
        load_model(spark, f"{output}/primary", f"{output}/fallback")
