"""Metric history and the degradation checks that trigger retraining.

A record's ``metrics`` are compared with ``previous``, the metrics of the immediately preceding records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    least,
    lit,
    map_filter,
    map_values,
    map_zip_with,
    row_number,
    struct,
    transform_values,
    try_divide,
    when,
)

from modelwatch.columns import ALL_METRICS, CORE_METRICS, MODEL, VERSION
from modelwatch.functions.maps import columns_as_map, struct_of
from modelwatch.functions.values import sum_columns, prevent_filter_pushdown, is_finite
from modelwatch.operators.metrics import all_metrics, binary_metrics
from modelwatch.operators.registry import tagged_metrics
from modelwatch.scaling.ordered import numbered, with_previous_values
from modelwatch.settings import DegradationRules


def percentage_change(value: Column, baseline: Column) -> Column:
    """Return the percentage change from ``baseline``, or 0 if the baseline is not positive."""
    return when(baseline > 0, (value - baseline) / baseline * 100).when(
        baseline <= 0, 0.0
    )


def has_dropped(change: Column, rules: DegradationRules) -> Column:
    if rules.decimals is not None:
        change = F.round(change, rules.decimals)
    return coalesce(change < -rules.drop_percent, lit(False))


def with_degradation_verdict(
    records: DataFrame, rules: DegradationRules = DegradationRules()
) -> DataFrame:
    """Compare each row's ``metrics`` with its ``previous`` array. Both must contain only finite values.

    Adds ``changes`` (a map with one entry per metric), summary statistics, ``reason`` and ``status``
    ('triggered' or 'not_needed'). Missing values count as 0 in the historical average. With fewer
    than ``lookback`` earlier records, the changes and summary statistics are null.
    """

    def compute_change(_: Column, value: Column, baseline: Column) -> Column:
        pct_change = percentage_change(value, baseline)
        return struct_of(
            {
                "current_value": value,
                "historical_average": baseline,
                "percentage_change": pct_change,
                "degraded": has_dropped(pct_change, rules),
            }
        )

    def compute_baseline(metric: Column, _: Column) -> Column:
        values = (col("previous")[i][metric] for i in range(rules.lookback))
        return (
            sum_columns(coalesce(value, lit(0.0)) for value in values) / rules.lookback
        )

    has_enough_history = array_size("previous") >= rules.lookback
    changes = map_zip_with(
        "metrics", transform_values("metrics", compute_baseline), compute_change
    )
    changes_df = records.withColumn(
        "changes", prevent_filter_pushdown(when(has_enough_history, changes))
    )

    is_evaluated = col("changes").isNotNull()
    pct_changes = map_values("changes")["percentage_change"]
    total = aggregate(pct_changes, lit(0.0), lambda acc, x: acc + x)
    summary_stats = {
        "primary_change": col("changes")[rules.primary_metric]["percentage_change"],
        "mean_change": try_divide(total, array_size(pct_changes)),
        "max_degradation": when(is_evaluated, least(array_min(pct_changes), lit(0.0))),
    }
    primary_dropped, mean_dropped = (
        has_dropped(col(name), rules) for name in ("primary_change", "mean_change")
    )
    verdict = {
        "reason": when(~is_evaluated, "insufficient_history")
        .when(primary_dropped, "primary_metric")
        .when(mean_dropped, "mean_change")
        .otherwise("stable"),
        "status": when(primary_dropped | mean_dropped, "triggered").otherwise(
            "not_needed"
        ),
    }
    return changes_df.withColumns(summary_stats).withColumns(verdict).drop("previous")


def detect_degradation(
    records: DataFrame,
    rules: DegradationRules = DegradationRules(),
    by: Sequence[str] = (MODEL,),
    order: Sequence[str] = ("record_id",),
) -> DataFrame:
    """Apply ``with_degradation_verdict`` to every record, against the preceding records in its group."""
    finite_df = records.withColumn("metrics", _finite_metrics())
    return with_degradation_verdict(
        with_previous_values(finite_df, by, order, "metrics", rules.lookback), rules
    )


def latest_records(history: DataFrame, count: int) -> DataFrame:
    """Return each model's latest ``count`` records. Spark also applies the top-k filter before the shuffle."""
    recency_rank = row_number().over(
        Window.partitionBy(MODEL).orderBy(desc("record_id"))
    )
    return (
        history.withColumn("_age", recency_rank)
        .filter(col("_age") <= count)
        .drop("_age")
    )


def detect_live_degradation(
    scored: DataFrame, history: DataFrame, rules: DegradationRules = DegradationRules()
) -> DataFrame:
    """Apply ``with_degradation_verdict`` to each model's labelled rows, against its latest history records."""
    live_metrics = binary_metrics(scored, [MODEL]).select(
        MODEL, columns_as_map(CORE_METRICS).alias("metrics")
    )
    oldest_first = array_sort(
        collect_list(struct("record_id", _finite_metrics().alias("metrics"))),
        lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1),
    )
    recent_by_model = latest_records(history, rules.lookback).groupBy(MODEL)
    previous_metrics = recent_by_model.agg(oldest_first["metrics"].alias("previous"))
    return with_degradation_verdict(
        live_metrics.join(previous_metrics, MODEL, "left"), rules
    )


def compare_registered_to_live(
    scored: DataFrame,
    registry: DataFrame,
    rules: DegradationRules = DegradationRules(decimals=9),
) -> DataFrame:
    """Compare live and registered values for each served version and metric."""
    live_metrics = binary_metrics(scored, [MODEL, VERSION])
    registered_metrics = registry.select(
        MODEL,
        col("version_no").cast("string").alias(VERSION),
        tagged_metrics().alias("promised"),
    )
    registered_value = col("promised")[col("metric")]
    change = percentage_change(col("live_value"), registered_value)
    return (
        live_metrics.join(registered_metrics, [MODEL, VERSION], "left")
        .select(
            "*", explode(columns_as_map(CORE_METRICS)).alias("metric", "live_value")
        )
        .select(
            MODEL,
            VERSION,
            "metric",
            "live_value",
            registered_value.alias("registered_value"),
            change.alias("percentage_change"),
            has_dropped(change, rules).alias("degraded"),
        )
    )


def daily_records(scored: DataFrame) -> DataFrame:
    """Build one production record per served version and scoring date, without a ``record_id``."""
    dated_df = scored.withColumn("day", col("scored_at").cast("date"))
    return all_metrics(dated_df, [MODEL, VERSION, "day"], latest=["scored_at"]).select(
        col("scored_at").alias("recorded_at"),
        MODEL,
        VERSION,
        lit("production").alias("environment"),
        columns_as_map(ALL_METRICS).alias("metrics"),
        concat_ws("/", lit("daily"), "day", VERSION).alias("record_key"),
    )


def with_record_ids(records: DataFrame, history: DataFrame) -> DataFrame:
    """Assign new records sequential IDs after the history's maximum, ordered by time and then version.

    A record whose model and ``record_key`` are already in the history keeps its ID, so that
    recomputed records are upserted instead of duplicated.
    """
    join_keys = [MODEL, "record_key"]
    existing_ids = history.filter(col("record_key").isNotNull()).select(
        *join_keys, "record_id"
    )
    joined_df = records.join(existing_ids, join_keys, "left").withColumn(
        "_is_new", col("record_id").isNull()
    )
    last_id = history.agg(F.max("record_id")).first()[0] or 0
    numbered_df = numbered(
        joined_df, ["_is_new"], ["recorded_at", VERSION, *join_keys], "_place"
    )
    record_id = coalesce("record_id", col("_place") + last_id)
    return numbered_df.withColumn("record_id", record_id).drop("_is_new", "_place")


def _finite_metrics() -> Column:
    return map_filter("metrics", lambda _, value: is_finite(value))
