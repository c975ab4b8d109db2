"""Point-in-time lookup of a model's serving version as approvals change its champion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_or, col, lit, when

from modelwatch.columns import LOCAL_VERSION, MODEL, VERSION
from modelwatch.operators.approvals import transitions
from modelwatch.operators.forests import StoredForests, preferred_serving_version
from modelwatch.operators.registry import CHAMPION, has_tags
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.ordered import running_totals, with_previous_values


def serving_versions_at(
    timestamps: DataFrame,
    time_col: str,
    registry: DataFrame,
    outcomes: DataFrame,
    forests: StoredForests,
) -> DataFrame:
    """Return the serving ``model_version`` for each model and ``time_col`` value in ``timestamps``.

    ``registry`` is the state before any of the decision ``outcomes``, which take effect at their
    ``decided_at``. A stored forest is served while its version is the highest champion version.
    This is tracked with running totals over time, which avoids joining timestamps to decisions.
    """
    forest_lookup = LookupTable(forests.catalog)
    initial_champions = registry.filter(has_tags(CHAMPION)).select(MODEL, "version_no")
    events = transitions(outcomes).unionByName(
        initial_champions.withColumn("promoted", lit(True)), allowMissingColumns=True
    )
    lagged_events = with_previous_values(
        forest_lookup.attach(events, [MODEL], "left_semi"),
        by=[MODEL, "version_no"],
        order=["decided_at", "decision_id", "promoted"],
        value="promoted",
        count=1,
    )
    champion_delta = col("promoted").cast("int") - array_contains(
        "previous", True
    ).cast("int")
    forest_version = col(VERSION).try_cast("long")
    changes = forest_lookup.attach(lagged_events, [MODEL]).select(
        MODEL,
        VERSION,
        col("decided_at").alias(time_col),
        when(col("version_no") == forest_version, champion_delta)
        .otherwise(0)
        .alias("own"),
        when(col("version_no") > forest_version, champion_delta)
        .otherwise(0)
        .alias("higher"),
        lit(False).alias("asked"),
    )
    query_points = forest_lookup.attach(
        timestamps.select(MODEL, time_col).distinct(), [MODEL]
    ).select(MODEL, VERSION, time_col, lit(0), lit(0), lit(True))
    timeline = (
        changes.union(query_points)
        .groupBy(MODEL, VERSION, time_col)
        .agg(
            F.sum("own").alias("own"),
            F.sum("higher").alias("higher"),
            bool_or("asked").alias("asked"),
        )
    )
    is_champion = (col("own_upto") == 1) & (col("higher_upto") == 0)
    return (
        running_totals(timeline, [MODEL, VERSION], [time_col], ["own", "higher"])
        .filter(col("asked") & (is_champion | (col(VERSION) == LOCAL_VERSION)))
        .groupBy(MODEL, time_col)
        .agg(preferred_serving_version())
    )
