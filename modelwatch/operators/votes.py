"""Champion/challenger metric comparison and the two voting rules for promotion.

Each model's metrics are a map from name to value, in which a missing metric is null or absent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from modelwatch.columns import CORE_METRICS, LABEL, PREDICTION
from modelwatch.functions.maps import map_of, struct_of
from modelwatch.functions.scores import core_metrics, confusion_counts, confusion_total
from modelwatch.functions.values import sum_columns, is_binary
from modelwatch.operators.gates import meets_minimums
from modelwatch.settings import GatePolicy


@dataclass(frozen=True)
class Plurality:
    """Promote the challenger if it wins more metrics than it loses. Missing metrics count as 0."""

    metrics: Sequence[str] = CORE_METRICS

    def wins(self, left: Column, right: Column) -> Column:
        return _count_true(
            _or_zero(left[name]) > _or_zero(right[name]) for name in self.metrics
        )

    def promotes(self, challenger: Column, champion: Column) -> Column:
        return self.wins(challenger, champion) > self.wins(champion, challenger)


@dataclass(frozen=True)
class Majority:
    """Promote the challenger if it wins over half the metrics. Neither side wins a missing metric."""

    metrics: Sequence[str] = CORE_METRICS

    def wins(self, left: Column, right: Column) -> Column:
        return _count_true(left[name] > right[name] for name in self.metrics)

    def promotes(self, challenger: Column, champion: Column) -> Column:
        return 2 * self.wins(challenger, champion) > len(self.metrics)


Vote = Plurality | Majority


def comparison(
    challenger: Column, champion: Column, metrics: Sequence[str] = CORE_METRICS
) -> Column:
    """Build a map from each metric to both values, their difference and the better model.

    'MODEL1' is the challenger and 'MODEL2' the champion. Missing metrics count as 0.
    """

    def compare(challenger_value: Column, champion_value: Column) -> Column:
        winner = (
            when(challenger_value > champion_value, "MODEL1")
            .when(challenger_value < champion_value, "MODEL2")
            .otherwise("TIE")
        )
        return struct_of(
            {
                "challenger_value": challenger_value,
                "champion_value": champion_value,
                "delta": challenger_value - champion_value,
                "better": winner,
            }
        )

    return map_of(
        {m: compare(_or_zero(challenger[m]), _or_zero(champion[m])) for m in metrics}
    )


def shadow_comparison(
    scored: DataFrame, by: Sequence[str], policy: GatePolicy = GatePolicy()
) -> DataFrame:
    """Vote on each ``shadow_version`` against the serving version, over the same labelled rows."""
    shadow_scored = scored.filter(
        col("shadow_version").isNotNull()
        & is_binary(LABEL, PREDICTION, "shadow_prediction")
    )
    counts = shadow_scored.groupBy(*by, "shadow_version").agg(
        *confusion_counts(),
        *confusion_counts("shadow_prediction", "shadow_"),
        count_if(col(PREDICTION) != col("shadow_prediction")).alias("disagreements"),
    )
    metrics_df = counts.withColumns(
        {"served": map_of(core_metrics()), "shadow": map_of(core_metrics("shadow_"))}
    )
    served = col("served")
    shadow = col("shadow")
    vote = Plurality()
    should_promote = vote.promotes(shadow, served) & meets_minimums(shadow, policy)
    return metrics_df.select(
        *by,
        "shadow_version",
        confusion_total().alias("row_count"),
        "disagreements",
        served["f1_score"].alias("champion_f1"),
        shadow["f1_score"].alias("shadow_f1"),
        vote.wins(shadow, served).alias("wins"),
        vote.wins(served, shadow).alias("losses"),
        when(should_promote, "PROMOTE").otherwise("REJECT").alias("recommendation"),
    )


def _or_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))


def _count_true(conditions) -> Column:
    return sum_columns(
        when(condition, 1).otherwise(0) for condition in conditions
    ).cast("long")
