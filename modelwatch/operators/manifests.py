"""Scoring of forests with different feature sets in a single query plan.

A *manifest* lists a forest's ``features`` in the order of its input values. It is stored in the
forest's first node, so it is copied along with the forest, and is joined to the input rows.
Feature names are never used as column names, so they can be arbitrary strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, when

from modelwatch.columns import FEATURES, MODEL, PROBABILITY, VERSION
from modelwatch.operators.forest_scoring import ForestScorer
from modelwatch.operators.forests import forest_key, with_prediction
from modelwatch.scaling.joins import LookupTable

_FOREST_KEY_COLUMNS = [MODEL, VERSION]


class ManifestForests:
    """Scorer for the forests listed in ``manifests``, a table of model, version and ``features``."""

    def __init__(self, nodes: DataFrame, manifests: LookupTable) -> None:
        nodes_with_features = manifests.attach(
            nodes.drop("features"), _FOREST_KEY_COLUMNS
        )
        self._scorer = ForestScorer(nodes_with_features, forest_key(), col("features"))

    def score(
        self, df: DataFrame, keep: Sequence[str], scorable: Column | None = None
    ) -> DataFrame:
        """Score rows that have a model, version and feature ``values``, retaining the ``keep`` columns.

        Scores are null if no forest matches or the row is not ``scorable``.
        """
        key = forest_key() if scorable is None else when(scorable, forest_key())
        return with_prediction(
            self._scorer.score(df, key, col("values"), PROBABILITY, keep)
        )


def declared_features(nodes: DataFrame, default: Sequence[str] = FEATURES) -> DataFrame:
    """Return each forest's stored manifest of training features, falling back to ``default``."""
    stored_manifests = nodes.filter(col("features").isNotNull()).select(
        *_FOREST_KEY_COLUMNS, "features"
    )
    manifests = (
        nodes.select(*_FOREST_KEY_COLUMNS)
        .distinct()
        .join(stored_manifests, _FOREST_KEY_COLUMNS, "left")
    )
    return manifests.withColumn("features", coalesce("features", lit(list(default))))


def split_features(nodes: DataFrame) -> DataFrame:
    """Return each forest's minimal manifest: the sorted names of the features it splits on."""
    return nodes.groupBy(*_FOREST_KEY_COLUMNS).agg(
        sort_array(collect_set("feature")).alias("features")
    )
