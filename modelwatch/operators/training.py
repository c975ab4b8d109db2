"""Train a single tree ensemble and score rows with the fitted model.

MLlib holds a model's trees on one machine. A forest that could exceed that limit, such as one with
unlimited depth, is instead trained as a node table by ``grouped_forests`` and scored in multiple passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit, pmod, when

from modelwatch.columns import (
    DEFAULT_MODEL,
    DRAW,
    FEATURES,
    LABEL,
    LOCAL_VERSION,
    MODEL,
    PREDICTION,
    PROBABILITY,
    VERSION,
)
from modelwatch.functions.maps import struct_of
from modelwatch.functions.scores import predicted_class, settled
from modelwatch.functions.values import all_finite
from modelwatch.operators import grouped_forests
from modelwatch.operators.forest_scoring import ForestScorer
from modelwatch.operators.forests import top_importances
from modelwatch.operators.quality import usable_rows
from modelwatch.operators.splits import with_random_draw
from modelwatch.scaling.features import feature_array
from modelwatch.scaling.scratch import materialize
from modelwatch.settings import ModelSettings
from modelwatch.sources.models import Model, TableBackedForest

_MAX_NODES_ON_ONE_MACHINE = 4_000_000
_PARTITION_ROWS = 125_000
_VECTOR = "_features"
_CLASS_SHARES = "_class_shares"

# Declare both classes so the model outputs two probabilities even if the training data has no fraud.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def classifier_for(settings: ModelSettings) -> ProbabilisticClassifier:
    # Cache each row's node ID to avoid sending the partial trees to the tasks at every level.
    common_params = {
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
        "cacheNodeIds": True,
    }
    if settings.algorithm == "boosted":
        return GBTClassifier(maxIter=settings.trees, **common_params)
    return RandomForestClassifier(
        numTrees=settings.trees, featureSubsetStrategy="sqrt", **common_params
    )


def fit(
    rows: DataFrame,
    classifier: ModelSettings | ProbabilisticClassifier = ModelSettings(),
    features: Sequence[str] = FEATURES,
) -> Model:
    """Fit on all rows with a valid label and finite features. The model stores its feature list.

    MLlib samples per partition, so a seed alone does not make training deterministic. Rows are
    therefore partitioned and sorted by content, and the partition count depends only on the row
    count, so the same rows produce the same model on any cluster. This takes one shuffle if the rows
    still have the random draw column from their split, plus another to generate it if they do not.
    """
    draw_cols = [DRAW] if DRAW in rows.columns else []
    train_df = usable_rows(rows, features).select(
        feature_array(features).alias(_VECTOR), LABEL, *draw_cols
    )
    row_count = train_df.count()
    if row_count == 0:
        raise ValueError("there are no usable rows to learn from")
    if not draw_cols:
        train_df = with_random_draw(train_df, seed=0)
    sample_rows = 0
    if isinstance(classifier, ModelSettings):
        if _may_exceed_single_machine(classifier):
            return _grow_as_table(
                train_df if draw_cols else materialize(train_df), classifier, features
            )
        classifier, sample_rows = classifier_for(classifier), classifier.sample_rows
    if 0 < sample_rows < row_count:
        train_df = train_df.filter(pmod(DRAW, lit(row_count)) < sample_rows)
        row_count = sample_rows

    assembler = VectorAssembler(inputCols=list(features), outputCol=_VECTOR)
    label = col(LABEL).cast("double").alias(LABEL, metadata=_TWO_CLASSES)
    partitioned_df = (
        train_df.repartition(_partitions_for(row_count), DRAW)
        .sortWithinPartitions(DRAW, _VECTOR, LABEL)
        .select(array_to_vector(col(_VECTOR)).alias(_VECTOR), label)
        .persist()
    )
    classifier = (
        classifier.copy()
        .setFeaturesCol(_VECTOR)
        .setLabelCol(LABEL)
        .setProbabilityCol(_CLASS_SHARES)
        .setRawPredictionCol("_votes")
        .setPredictionCol("_class")
    )
    try:
        fitted_model = classifier.fit(partitioned_df)
    finally:
        partitioned_df.unpersist()
    if getattr(fitted_model, "hasSummary", False):
        # The summary references the session, which Spark 4.1 cannot serialize once it has observed metrics.
        fitted_model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([assembler, fitted_model])


def model_features(model: Model) -> list[str]:
    return (
        list(model.columns)
        if isinstance(model, TableBackedForest)
        else model.stages[0].getInputCols()
    )


def with_feature_names(model: Model, names: Sequence[str]) -> Model:
    """Return a copy of the model that reads its features from the given columns."""
    if isinstance(model, TableBackedForest):
        return replace(model, columns=tuple(names))
    return PipelineModel(
        [VectorAssembler(inputCols=list(names), outputCol=_VECTOR), model.stages[-1]]
    )


def with_probability(
    rows: DataFrame, model: Model, output: str = PROBABILITY
) -> DataFrame:
    """Add the fraud probability column. Rows with a non-finite feature are kept and get null."""
    features = model_features(model)
    is_scorable = all_finite(features)
    if isinstance(model, TableBackedForest):
        scorer = ForestScorer(model.nodes, lit("forest"), lit(list(model.features)))
        return scorer.score(
            rows, when(is_scorable, "forest"), feature_array(features), output
        )
    values = when(is_scorable, feature_array(features)).otherwise(
        array_repeat(lit(0.0), len(features))
    )
    transformed_df = model.stages[-1].transform(
        rows.withColumn(_VECTOR, array_to_vector(values))
    )
    probability = when(is_scorable, settled(vector_to_array(col(_CLASS_SHARES))[1]))
    return transformed_df.withColumn(output, probability).drop(
        _VECTOR, _CLASS_SHARES, "_votes", "_class"
    )


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Add ``prediction`` and ``fraud_probability``, overwriting those columns if they exist."""
    scored_df = with_probability(rows, model)
    return scored_df.withColumn(PREDICTION, predicted_class(col(PROBABILITY)))


def leading_importances(model: Model, count: int = 10) -> dict[str, float]:
    """Return the top feature importances in descending order, breaking ties by column order."""
    if isinstance(model, TableBackedForest):
        return dict(
            top_importances(model.nodes, count, model.features).first().importances
        )
    importances = zip(
        model_features(model), model.stages[-1].featureImportances.toArray().tolist()
    )
    return dict(sorted(importances, key=lambda entry: -round(entry[1], 9))[:count])


def importances_column(model: Model) -> Column:
    """Return ``leading_importances`` as the array of (feature, importance) structs stored for a training run."""
    entries = leading_importances(model).items()
    return array(
        *(
            struct_of({"feature": name, "importance": importance})
            for name, importance in entries
        )
    )


def _may_exceed_single_machine(settings: ModelSettings) -> bool:
    max_nodes = settings.trees * 2 ** (settings.max_depth + 1)
    return settings.algorithm == "forest" and max_nodes > _MAX_NODES_ON_ONE_MACHINE


def _grow_as_table(
    train_df: DataFrame, settings: ModelSettings, features: Sequence[str]
) -> TableBackedForest:
    metadata = {
        MODEL: DEFAULT_MODEL,
        VERSION: LOCAL_VERSION,
        "features": list(features),
    }
    manifest_df = train_df.sparkSession.range(1, numPartitions=1).select(
        col("id").alias("fit_id"),
        *(lit(value).alias(name) for name, value in metadata.items()),
    )
    rows = train_df.withColumns({"fit_id": lit(0).cast("long"), "values": col(_VECTOR)})
    return TableBackedForest(
        grouped_forests.grow_forests(rows, manifest_df, settings),
        *[tuple(features)] * 2,
    )


def _partitions_for(count: int) -> int:
    """Return the number of training partitions for ``count`` rows.

    Each partition adds one histogram per tree node to the shuffle, so partitions should not be too small.
    MLlib caches a weight and a node ID per row and tree, and a task reads its partition's entire cache at
    each level, so they should not be too large either.
    """
    return max(min(8, math.ceil(count / 1500)), math.ceil(count / _PARTITION_ROWS))
