"""Train, save and evaluate one model per dataset, where each dataset may have its own features.

All random forests are trained in one sequence of Spark jobs, so a thousand small datasets need about
as many jobs as one. Boosted trees depend on each other, so MLlib trains them a few datasets at a time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, concat, lit, when

from modelwatch.columns import (
    ALL_METRICS,
    CORE_METRICS,
    LABEL,
    MODEL,
    PREDICTION,
    PROBABILITY,
    VERSION,
)
from modelwatch.filesystem import join_path
from modelwatch.functions.maps import columns_as_map
from modelwatch.functions.values import stable_id
from modelwatch.operators import grouped_forests, training
from modelwatch.operators.forests import top_importances
from modelwatch.operators.manifests import ManifestForests
from modelwatch.operators.metrics import all_metrics
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.scratch import ScratchTable
from modelwatch.session import run_concurrently
from modelwatch.settings import ModelSettings
from modelwatch.sources.models import save_model
from modelwatch.sources.schemas import FORESTS, RUNS
from modelwatch.sources.sinks import write_parquet
from modelwatch.sources.tables import JOB_ERRORS, empty_table, first_line, literal_rows

log = logging.getLogger(__name__)

_FOREST_KEY = [MODEL, VERSION]
_SCORE_SCHEMA = {
    "model": "string",
    LABEL: "int",
    PREDICTION: "int",
    PROBABILITY: "double",
}
_OUTCOME_SCHEMA = {
    "model": "string",
    "error": "string",
    "importances": RUNS.columns["importances"],
}


@dataclass(frozen=True)
class FitResults:
    """Training ``results`` per ``model``, and the ``nodes`` of the saved forests.

    Each result has either ``model_path``, ``importances``, ``test_size`` and ``metrics``, or an ``error``.
    If the test set is empty, AUC is null and the other metrics are 0.
    """

    results: DataFrame
    nodes: DataFrame


def fit_models(
    examples: DataFrame, data_sets: LookupTable, output: str, settings: ModelSettings
) -> FitResults:
    """Fit a model on each train split, save it to ``<output>/models``, and evaluate it on the test split.

    ``data_sets`` contains ``model``, a unique path-safe name; the model name and version to store the
    forest under; and its ``features``. ``examples`` should be a plain scan with ``model``, ``split``,
    the feature ``values``, a label and a random draw. Together the saved forests form a forest table,
    and each partition directory can be loaded with ``load_model``.
    """
    fit_fn = (
        _fit_forests_jointly
        if settings.algorithm == "forest"
        else _fit_boosted_sequentially
    )
    outcomes, scores, nodes = fit_fn(examples, data_sets, output, settings)
    metrics_df = outcomes.join(all_metrics(scores, ["model"]), "model", "left")
    result_exprs = {
        "model_path": concat(lit(join_path(output, "models", "model=")), "model"),
        "test_size": col("row_count"),
        "metrics": columns_as_map(ALL_METRICS),
    }
    result_cols = (
        when(col("error").isNull(), expr).alias(name)
        for name, expr in result_exprs.items()
    )
    return FitResults(
        metrics_df.fillna(0, ["row_count", *CORE_METRICS]).select(
            *_OUTCOME_SCHEMA, *result_cols
        ),
        nodes,
    )


def _fit_forests_jointly(
    examples: DataFrame, data_sets: LookupTable, output: str, settings: ModelSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    train_df, manifests = (
        df.withColumn("fit_id", stable_id("model"))
        for df in (examples.filter(col("split") == "train"), data_sets.rows)
    )
    nodes = grouped_forests.grow_forests(train_df, manifests, settings)
    model_nodes = data_sets.attach(
        nodes.withColumnRenamed("features", "_manifest"), _FOREST_KEY
    )
    model_nodes = model_nodes.withColumn("features", col("_manifest")).select(
        *FORESTS.columns, "model"
    )
    write_parquet(model_nodes.hint("rebalance", "model"), output, "models", ["model"])

    test_df = examples.filter(col("split") == "test").select("model", "values", LABEL)
    scores = ManifestForests(nodes, data_sets).score(
        data_sets.attach(test_df, ["model"]), ["model", LABEL]
    )
    importances = top_importances(nodes, features=manifests).join(
        manifests, _FOREST_KEY
    )
    return (
        importances.withColumn("error", lit(None).cast("string")).select(
            *_OUTCOME_SCHEMA
        ),
        scores,
        nodes,
    )


def _fit_boosted_sequentially(
    examples: DataFrame, data_sets: LookupTable, output: str, settings: ModelSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    spark = examples.sparkSession
    scores, outcomes = (
        ScratchTable(empty_table(spark, schema))
        for schema in (_SCORE_SCHEMA, _OUTCOME_SCHEMA)
    )

    def fit_data_set(data_set: Row) -> None:
        # Name columns by index: user-supplied names may collide with other columns or differ only in case.
        feature_cols = {
            f"input_{index}": col("values")[index]
            for index in range(len(data_set.features))
        }
        model_df = examples.filter(col("model") == data_set.model).withColumns(
            feature_cols
        )
        try:
            model = training.fit(
                model_df.filter(col("split") == "train"), settings, list(feature_cols)
            )
            named_model = training.with_feature_names(model, data_set.features)
            save_model(
                named_model, join_path(output, "models"), f"model={data_set.model}"
            )
            scores.add(training.score(model_df.filter(col("split") == "test"), model))
            importances = training.leading_importances(named_model).items()
            outcome = {
                "importances": [
                    {"feature": name, "importance": value}
                    for name, value in importances
                ]
            }
        except JOB_ERRORS as error:
            log.exception("Fitting %s failed", data_set.model)
            outcome = {"error": first_line(error)}
        outcomes.add(
            literal_rows(spark, [{"model": data_set.model, **outcome}], _OUTCOME_SCHEMA)
        )

    run_concurrently(
        spark,
        fit_data_set,
        data_sets.rows.select("model", "features").toLocalIterator(),
    )
    return outcomes.read(), scores.read(), empty_table(spark, FORESTS.columns)
