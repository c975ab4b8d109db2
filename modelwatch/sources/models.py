"""Save and load fitted models, and convert saved forests to node tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from modelwatch.columns import FEATURES, LOCAL_VERSION, MODEL, VERSION
from modelwatch.filesystem import join_path, exists, matches, require_path
from modelwatch.sources.schemas import FORESTS
from modelwatch.sources.sinks import write_parquet
from modelwatch.sources.tables import JOB_ERRORS, first_line, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableBackedForest:
    """A random forest stored as rows of the forest table and never fully loaded on a single machine.

    ``features`` holds the feature names used by the nodes, which map by position to the input ``columns``.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    columns: tuple[str, ...]


Model = PipelineModel | TableBackedForest


def feature_manifest_column(features: Column) -> Column:
    """Build the node table's ``features`` column, which is only populated for the root of tree 0."""
    return when(_is_first_node(), features)


def save_model(model: Model, folder: str, name: str = "model") -> str:
    """Save a model with its feature list, overwriting any existing model, and return its path."""
    path = join_path(folder, name)
    if isinstance(model, TableBackedForest):
        write_parquet(model.nodes, folder, name)
    else:
        model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, *paths: str) -> tuple[Model, str]:
    """Load the first readable model in ``paths`` and return it with its path."""
    errors = []
    for path in paths:
        try:
            require_path(spark, path)
            return (
                _load_table_backed_forest(spark, path) or PipelineModel.load(path),
                path,
            )
        except JOB_ERRORS as error:
            errors.append(f"{path}: {first_line(error)}")
            log.warning("Cannot load a model from %s", errors[-1])
    raise FileNotFoundError("no model could be loaded: " + "; ".join(errors))


def load_forest_nodes(
    spark: SparkSession, path: str, model_name: str, version: str = LOCAL_VERSION
) -> DataFrame:
    """Load a saved random forest as rows of the forest table.

    The result scores identically to the model and can be served alongside other stored forests.
    """
    if forest := _load_table_backed_forest(spark, path):
        return forest.nodes.withColumns({MODEL: lit(model_name), VERSION: lit(version)})
    tree_paths = matches(
        spark, join_path(path, "stages", "*_RandomForestClassifier_*", "data")
    )
    if not tree_paths:
        raise ValueError(f"{path} holds no random forest")
    assembler_paths = matches(spark, join_path(path, "stages", "0_*", "metadata"))
    metadata_df = spark.read.schema("paramMap struct<inputCols: array<string>>").json(
        assembler_paths
    )
    feature_names = lit(metadata_df.first().paramMap.inputCols)

    node = col("nodeData")
    is_split = node["leftChild"] >= 0
    class_counts = node["impurityStats"]
    nodes_df = spark.read.parquet(*tree_paths).select(
        lit(model_name).alias(MODEL),
        lit(version).alias(VERSION),
        col("treeID").cast("long").alias("tree_no"),
        node["id"].cast("long").alias("node_no"),
        get(feature_names, node["split"]["featureIndex"]).alias("feature"),
        get(node["split"]["leftCategoriesOrThreshold"], 0).alias("threshold"),
        when(is_split, node["leftChild"].cast("long")).alias("left_node"),
        when(is_split, node["rightChild"].cast("long")).alias("right_node"),
        (class_counts[0] + class_counts[1]).cast("long").alias("n_samples"),
        class_counts[1].cast("long").alias("n_fraud"),
    )
    return nodes_df.withColumn("features", feature_manifest_column(feature_names))


def _load_table_backed_forest(
    spark: SparkSession, path: str
) -> TableBackedForest | None:
    if not exists(spark, join_path(path, "*.parquet")):
        return None
    nodes_df = read_table(spark, path, FORESTS).select(*FORESTS.columns)
    manifests = nodes_df.filter(_is_first_node()).select("features").take(2)
    if len(manifests) != 1:
        raise ValueError(f"{path} does not hold exactly one forest")
    features = tuple(manifests[0].features or FEATURES)
    return TableBackedForest(nodes_df, features, features)


def _is_first_node() -> Column:
    return (col("tree_no") == 0) & (col("node_no") == 0)
