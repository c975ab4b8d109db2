"""Serving random forests that are stored as a table of nodes.

MLlib cannot load trees from a table, and joining rows to nodes level by level would shuffle every
row once per tree and level. Instead, Spark selects each row's forest and distributes the rows, and NumPy
traverses the trees for one Arrow batch at a time. See ``forest_scoring`` for the distribution strategies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    length,
    lit,
    min_by,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from modelwatch.columns import (
    FEATURES,
    LOCAL_VERSION,
    MODEL,
    PREDICTION,
    PROBABILITY,
    VERSION,
)
from modelwatch.functions.scores import predicted_class
from modelwatch.functions.values import all_finite, quoted
from modelwatch.operators.forest_scoring import ForestScorer
from modelwatch.operators.registry import CHALLENGER, CHAMPION, has_tags
from modelwatch.scaling.features import feature_array
from modelwatch.scaling.joins import LookupTable, lookup_join

_FOREST_KEY_COLUMNS = [MODEL, VERSION]


class StoredForests:
    """A table of forests that share the same feature columns.

    Filter the table with ``only`` before scoring to avoid loading retired forests.
    """

    def __init__(self, nodes: DataFrame, features: Sequence[str] = FEATURES) -> None:
        self.nodes = nodes
        self.features = tuple(features)
        self._subsets: dict[LookupTable, StoredForests] = {}

    @property
    def catalog(self) -> DataFrame:
        """The model and version of each forest."""
        return self.nodes.select(*_FOREST_KEY_COLUMNS).distinct()

    def only(self, versions: LookupTable) -> StoredForests:
        """Filter to the forests listed in ``versions``. The result is cached per lookup table."""
        if versions not in self._subsets:
            matching_nodes = versions.attach(
                self.nodes, _FOREST_KEY_COLUMNS, "left_semi"
            )
            self._subsets[versions] = StoredForests(matching_nodes, self.features)
        return self._subsets[versions]

    def score(
        self,
        rows: DataFrame,
        version_column: str = VERSION,
        output_column: str = PROBABILITY,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add the probability from the forest identified by each row's model and ``version_column``.

        It is null if there is no such forest, or if any feature is non-finite, even an unused one.
        Pass ``keep`` if only a few columns are needed, since scoring many forests may materialize them.
        """
        key = when(all_finite(self.features), forest_key(version_column))
        return self._scorer.score(
            rows, key, feature_array(self.features), output_column, keep
        )

    @cached_property
    def _scorer(self) -> ForestScorer:
        return ForestScorer(self.nodes, forest_key(), lit(list(self.features)))


def forest_key(version_column: str = VERSION) -> Column:
    """Build a key from model and version. The length prefix stops ("a1", "2") and ("a", "12") colliding."""
    return concat(
        length(MODEL).cast("string"),
        lit(":"),
        MODEL,
        col(version_column).cast("string"),
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Derive ``prediction`` from the probability and place it just before the probability column."""
    other_columns = map(quoted, scored.drop(PREDICTION, PROBABILITY).columns)
    prediction = predicted_class(col(PROBABILITY)).alias(PREDICTION)
    return scored.select(*other_columns, prediction, PROBABILITY)


def stored_versions(
    registry: DataFrame,
    forests: StoredForests,
    stage_tags: Mapping[str, str] = CHAMPION,
) -> DataFrame:
    """Return each model's highest version in a stage, as ``model_version``, if its forest is stored."""
    latest_versions = (
        registry.filter(has_tags(stage_tags))
        .groupBy(MODEL)
        .agg(F.max("version_no").cast("string").alias(VERSION))
    )
    return latest_versions.join(forests.catalog, _FOREST_KEY_COLUMNS, "left_semi")


def serving_versions(registry: DataFrame, forests: StoredForests) -> DataFrame:
    """Return each model's serving version: its champion, falling back to its local version."""
    champions = stored_versions(registry, forests)
    local_versions = forests.catalog.filter(col(VERSION) == LOCAL_VERSION)
    return (
        champions.unionByName(local_versions)
        .groupBy(MODEL)
        .agg(preferred_serving_version())
    )


def preferred_serving_version() -> Column:
    """Return an aggregate that selects the local version only if no other is available."""
    return min_by(VERSION, col(VERSION) == LOCAL_VERSION).alias(VERSION)


def score_with_serving_versions(
    rows: DataFrame,
    versions: LookupTable,
    forests: StoredForests,
    join_keys: Sequence[str] = (MODEL,),
) -> DataFrame:
    """Append the ``model_version`` looked up in ``versions``, with its prediction and probability.

    No rows are dropped. Rows with no matching forest or with non-finite features get null scores.
    """
    unscored = rows.drop(VERSION, PREDICTION, PROBABILITY)
    return with_prediction(
        forests.only(versions).score(versions.attach(unscored, join_keys, "left"))
    )


def score_with_champions(
    rows: DataFrame, registry: DataFrame, forests: StoredForests
) -> DataFrame:
    """Run ``score_with_serving_versions`` with each model's champion or local fallback."""
    return score_with_serving_versions(
        rows, LookupTable(serving_versions(registry, forests)), forests
    )


def score_with_every_forest(
    rows: DataFrame, forests: StoredForests, keep: Sequence[str] | None = None
) -> DataFrame:
    """Score each row that has finite features once with each stored forest of its model."""
    valid_rows = rows.filter(all_finite(forests.features))
    return with_prediction(
        forests.score(lookup_join(valid_rows, forests.catalog, [MODEL]), keep=keep)
    )


def score_with_shadow(
    rows: DataFrame, registry: DataFrame, forests: StoredForests
) -> DataFrame:
    """Score rows with the champion and the latest challenger, for models that have both."""

    def get_versions(role: str, stage_tags: Mapping[str, str]) -> DataFrame:
        version = col(VERSION).cast("long").alias(f"{role}_version")
        return stored_versions(registry, forests, stage_tags).select(MODEL, version)

    pairs = LookupTable(
        get_versions("champion", CHAMPION).join(
            get_versions("challenger", CHALLENGER), MODEL
        )
    )
    exploded_versions = explode(
        array("champion_version", "challenger_version").cast("array<string>")
    )
    active_forests = forests.only(
        LookupTable(pairs.rows.select(MODEL, exploded_versions.alias(VERSION)))
    )
    scored = pairs.attach(rows.filter(all_finite(forests.features)), [MODEL])
    for role in ("champion", "challenger"):
        scored = active_forests.score(scored, f"{role}_version", f"{role}_probability")
    served = predicted_class(col("champion_probability"))
    shadow = predicted_class(col("challenger_probability"))
    return scored.withColumns(
        {
            "served_prediction": served,
            "challenger_prediction": shadow,
            "agree": served == shadow,
        }
    )


def find_corrupt_forests(
    nodes: DataFrame, features: Sequence[str] | None = FEATURES
) -> DataFrame:
    """Return forests where traversal may not reach a leaf, with their ``damaged_trees`` and ``damage``.

    If ``features`` is None or empty, split feature names are not validated.
    """
    is_split = col("feature").isNotNull()
    # In a valid tree every non-root node is the child of exactly one split, so its hashes cancel under XOR.
    node_hash, left_hash, right_hash = (
        xxhash64(name) for name in ("node_no", "left_node", "right_node")
    )
    checksum = when(
        is_split, node_hash.bitwiseXOR(left_hash).bitwiseXOR(right_hash)
    ).otherwise(node_hash)
    is_binary_tree = count("*") == 2 * count("feature") + 1
    checks = {
        "unknown_feature": (
            bool_or(~col("feature").isin(*features)) if features else lit(False)
        ),
        "missing_threshold": bool_or(is_split & col("threshold").isNull()),
        "missing_nodes": ~is_binary_tree
        | (bit_xor(checksum) != xxhash64(lit(0).cast("long"))),
    }
    errors = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    corrupt_trees = (
        nodes.groupBy(*_FOREST_KEY_COLUMNS, "tree_no")
        .agg(errors.alias("faults"))
        .filter(size("faults") > 0)
    )
    error_types = sort_array(array_distinct(flatten(collect_set("faults"))))
    return corrupt_trees.groupBy(*_FOREST_KEY_COLUMNS).agg(
        count("*").alias("damaged_trees"), error_types.alias("damage")
    )


def top_importances(
    nodes: DataFrame, top_n: int = 10, features: Sequence[str] | DataFrame = FEATURES
) -> DataFrame:
    """Return each forest's ``top_n`` features by mean decrease in Gini impurity, as ``importances``.

    Trees with positive gain are weighted equally. Unused features are ranked with importance 0. Ties at
    nine decimals keep the order of ``features``: one list for all forests, or a DataFrame of manifests.
    """
    if not isinstance(features, DataFrame):
        features = (
            nodes.select(*_FOREST_KEY_COLUMNS)
            .distinct()
            .withColumn("features", lit(list(features)))
        )
    tree_keys = [*_FOREST_KEY_COLUMNS, "tree_no"]
    splits = nodes.filter(col("feature").isNotNull())
    for side in ("left", "right"):
        children = nodes.select(
            *tree_keys,
            col("node_no").alias(f"{side}_node"),
            col("n_samples").alias(f"{side}_size"),
            try_divide("n_fraud", "n_samples").alias(f"{side}_share"),
        )
        splits = splits.join(children, [*tree_keys, f"{side}_node"])
    # Equals the parent's weighted impurity minus its children's, but is exactly 0 for an uninformative split.
    weight = try_divide(2.0 * col("left_size") * col("right_size"), "n_samples")
    gain = weight * F.pow(col("left_share") - col("right_share"), 2)
    tree_importances = (
        splits.groupBy(*tree_keys, "feature")
        .agg(F.sum(gain).alias("gain"))
        .filter(col("gain") > 0)
        .withColumn(
            "share", col("gain") / F.sum("gain").over(Window.partitionBy(*tree_keys))
        )
        .select(*_FOREST_KEY_COLUMNS, "feature", "share")
    )
    feature_positions = features.select(
        *_FOREST_KEY_COLUMNS, posexplode("features").alias("place", "feature")
    )
    feature_totals = (
        tree_importances.unionByName(feature_positions, allowMissingColumns=True)
        .groupBy(*_FOREST_KEY_COLUMNS, "feature")
        .agg(F.sum("share").alias("sum"), F.max("place").alias("place"))
    )
    # Each tree's importances sum to 1, so the total is the number of trees with positive gain.
    tree_count = rint(F.sum("sum").over(Window.partitionBy(*_FOREST_KEY_COLUMNS)))
    entry = struct(
        -F.round("importance", 9),
        "place",
        struct("feature", "importance").alias("entry"),
    )
    return (
        feature_totals.withColumn(
            "importance", coalesce(try_divide("sum", tree_count), lit(0.0))
        )
        .groupBy(*_FOREST_KEY_COLUMNS)
        .agg(
            F.slice(sort_array(collect_list(entry))["entry"], 1, top_n).alias(
                "importances"
            )
        )
    )
