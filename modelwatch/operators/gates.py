"""Promotion gates: minimum metrics, explainability and manual approval.

``metrics`` is a map column, or a dict of columns, keyed by metric name. A job's own policy is embedded
in the query plan as literals. Policy tables are joined, so the plan does not grow with the policy count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    explode,
    forall,
    inline,
    lit,
    map_entries,
    pmod,
    sort_array,
    transform,
    transform_values,
    when,
)

from modelwatch.columns import CORE_METRICS
from modelwatch.functions.maps import columns_as_map, map_of, map_or_empty, struct_of
from modelwatch.functions.values import nan_to_null
from modelwatch.scaling.joins import lookup_join
from modelwatch.settings import GatePolicy
from modelwatch.sources.schemas import METRICS_TYPE

Metrics = Column | Mapping[str, Column]
# A policy, or a map column with the minimums of each row's policy.
Minimums = GatePolicy | Column

_UNSPECIFIED_FLAGS = {
    "require_metrics": False,
    "require_explainability": False,
    "require_approval": True,
}
_POLICY_BLOCKS = 8


class GateFailure(ValueError):
    """Raised in strict mode when a candidate fails a metric threshold."""


def cross_join_policies(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Pair every row with every policy, adding the policy's name, ``minimums`` and flags.

    Minimums default to 0, and only the approval flag defaults to true. Policies are joined on a
    hash bucket key and broadcast when the table is small.
    """
    minimums = transform_values(
        map_or_empty(col("minimums")), lambda _, x: coalesce(nan_to_null(x), lit(0.0))
    )
    block = pmod(F.hash("policy_name"), lit(_POLICY_BLOCKS))
    filled_policies = policies.fillna(_UNSPECIFIED_FLAGS).withColumns(
        {"minimums": minimums, "_block": block}
    )
    replicated_df = df.withColumn("_block", explode(lit(list(range(_POLICY_BLOCKS)))))
    return lookup_join(replicated_df, filled_policies, ["_block"]).drop("_block")


def metric_checks(metrics: Metrics, minimums: Minimums) -> Column:
    """Return an array with the value, threshold, delta and pass flag of each metric that has a minimum."""
    if isinstance(minimums, GatePolicy):
        minimums = map_of(minimums.minimums).cast(METRICS_TYPE)
    values = metrics if isinstance(metrics, Column) else map_of(metrics)
    return transform(
        map_entries(minimums),
        lambda entry: struct_of(
            {"metric": entry.key, **_check_threshold(values[entry.key], entry.value)}
        ),
    )


def failed_metrics(metrics: Metrics, minimums: Minimums) -> Column:
    """Return the names of the metrics that fail their threshold, in policy order."""
    return F.filter(metric_checks(metrics, minimums), lambda check: ~check.passed)[
        "metric"
    ]


def meets_minimums(metrics: Metrics, minimums: Minimums) -> Column:
    return forall(metric_checks(metrics, minimums), lambda check: check.passed)


def passes_gate(policy: GatePolicy = GatePolicy()) -> Column:
    """Check whether a row's core metric columns meet the policy's minimums."""
    return meets_minimums(columns_as_map(CORE_METRICS), policy)


def top_features(importances: Column, count: int) -> Column:
    """Return the top feature names by importance, with null or NaN values last and ties in input order."""

    def sort_key(entry: Column, position: Column) -> Column:
        weight = nan_to_null(entry.importance)
        return struct_of(
            {
                "unknown": weight.isNull(),
                "weight": -weight,
                "position": position,
                "feature": entry.feature,
            }
        )

    ranked = sort_array(transform(importances, sort_key))
    return coalesce(F.slice(ranked["feature"], 1, count), array())


def explainability(
    importances: Column, policy: GatePolicy = GatePolicy()
) -> dict[str, Column]:
    """Check that enough importances are tracked, regardless of value, and list the top five features."""
    tracked_count = coalesce(array_size(importances), lit(0)).cast("long")
    return {
        "features_tracked": tracked_count,
        "passed": tracked_count >= policy.min_tracked_features,
        "top_features": array_join(top_features(importances, 5), ","),
    }


def gate_verdicts(
    metrics: Metrics, importances: Column, policy: GatePolicy
) -> dict[str, Column]:
    """Evaluate every gate. ``status`` always reflects both checks; the gates honour the policy's flags."""
    flags = {name: lit(getattr(policy, name)) for name in _UNSPECIFIED_FLAGS}
    is_explainable = explainability(importances, policy)["passed"]
    return _verdicts(
        {
            "accurate": meets_minimums(metrics, policy),
            "explained": is_explainable,
            **flags,
        }
    )


def threshold_check(
    runs: DataFrame, policies: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return one row per run, policy and metric. With ``strict``, any failure raises ``GateFailure``."""
    checks_df = (
        cross_join_policies(runs.select("run_id", "metrics"), policies)
        .withColumn("checks", metric_checks(col("metrics"), col("minimums")))
        .withColumn("all_passed", ~array_contains("checks.passed", False))
        .select("run_id", "policy_name", inline("checks"), "all_passed")
    )
    failure = checks_df.filter(~col("passed")).first() if strict else None
    if failure:
        raise GateFailure(
            f"run {failure.run_id} fails policy {failure.policy_name}: "
            f"{failure.metric} is {failure.metric_value}, needs {failure.threshold}"
        )
    return checks_df


def promotion_gates(runs: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the ``gate_verdicts`` of every run under every policy."""
    is_explainable = explainability(col("importances"))["passed"].alias("explained")
    run_policies = cross_join_policies(
        runs.select("run_id", "metrics", is_explainable), policies
    )
    checks_df = run_policies.withColumn(
        "accurate", meets_minimums(col("metrics"), col("minimums"))
    )
    verdicts = _verdicts({name: col(name) for name in checks_df.columns})
    return checks_df.withColumns(verdicts).select("run_id", "policy_name", *verdicts)


def _verdicts(inputs: Mapping[str, Column]) -> dict[str, Column]:
    metrics_gate = inputs["accurate"] | ~inputs["require_metrics"]
    explainability_gate = inputs["explained"] | ~inputs["require_explainability"]
    eligible = metrics_gate & explainability_gate
    return {
        "status": when(inputs["accurate"] & inputs["explained"], "passed").otherwise(
            "failed"
        ),
        "metrics_gate": metrics_gate,
        "explainability_gate": explainability_gate,
        "manual_approval": inputs["require_approval"],
        "promotion_eligible": eligible,
        "auto_promotable": eligible & ~inputs["require_approval"],
    }


def _check_threshold(value: Column, threshold: Column) -> dict[str, Column]:
    """Compare a metric with its threshold. Missing, null and NaN values fail."""
    value = nan_to_null(value)
    return {
        "metric_value": value,
        "threshold": threshold,
        "delta": value - threshold,
        "passed": coalesce(value >= threshold, lit(False)),
    }
