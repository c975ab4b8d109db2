"""Champion selection: apply quality gates, assign versions, and compare candidates with the champion."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    sha2,
    transform_values,
    when,
)

from modelwatch.columns import MODEL
from modelwatch.functions.maps import map_of, merge_maps
from modelwatch.functions.values import nan_to_null
from modelwatch.operators import registry as versions
from modelwatch.operators.gates import (
    gate_verdicts,
    meets_minimums,
    cross_join_policies,
)
from modelwatch.operators.succession import resolve_champions, resolve_static_champions
from modelwatch.operators.votes import Plurality, Vote, comparison
from modelwatch.scaling.scratch import materialize
from modelwatch.settings import GatePolicy

# Maps each selection action to the candidate's resulting status.
STATUS_OF_ACTION = {
    "gate_failed": "gate_failed",
    "initial_champion": "promoted",
    "auto_promotion": "promoted",
    "awaiting_human_review": "pending_approval",
    "no_promotion": "rejected",
}


@dataclass(frozen=True)
class SelectionRules:
    """The gate policy, the voting rule, and the tags that identify the current champion."""

    policy: GatePolicy = field(default_factory=GatePolicy)
    vote: Vote = Plurality()
    champion_tags: Mapping[str, str] = field(default_factory=lambda: versions.CHAMPION)


def decide(
    runs: DataFrame, registry: DataFrame, rules: SelectionRules = SelectionRules()
) -> DataFrame:
    """Return one promotion decision per run, evaluating each model's runs in completion order.

    A model's first champion needs no vote or approval. After that, a candidate that wins the vote
    is promoted immediately, unless the policy requires approval, in which case it is left pending.
    """
    metrics = col("metrics")
    champion_metrics = col("champion_metrics")
    vote = rules.vote
    gate_results = gate_verdicts(metrics, col("importances"), rules.policy)
    gated_runs = runs.select(
        "run_id",
        MODEL,
        "finished_at",
        transform_values(metrics, lambda _, value: nan_to_null(value)).alias("metrics"),
        gate_results["promotion_eligible"].alias("eligible"),
    )
    candidates = materialize(
        versions.with_next_versions(gated_runs.filter("eligible"), registry)
    )
    incumbents = versions.highest_versions(registry, rules.champion_tags).withColumn(
        "metrics", versions.tagged_metrics(vote.metrics)
    )
    if rules.policy.require_approval:
        resolved_champions = resolve_static_champions(candidates, incumbents)
    else:
        resolved_champions = resolve_champions(candidates, incumbents, vote.promotes)

    has_champion = col("champion_version").isNotNull()
    action = _action(
        col("eligible"),
        vote.promotes(metrics, champion_metrics),
        lit(rules.policy.require_approval),
    )
    approval_id = sha2(concat_ws("/", "run_id", "version_no", MODEL), 256).substr(1, 32)
    return (
        candidates.join(resolved_champions, [MODEL, "version_no"])
        .unionByName(gated_runs.filter("NOT eligible"), allowMissingColumns=True)
        .withColumn("action", action)
        .select(
            "run_id",
            MODEL,
            map_of(STATUS_OF_ACTION)[col("action")].alias("status"),
            "action",
            "version_no",
            "champion_version",
            when(has_champion, vote.wins(metrics, champion_metrics)).alias("wins"),
            when(has_champion, vote.wins(champion_metrics, metrics)).alias("losses"),
            when(col("action") == "awaiting_human_review", approval_id).alias(
                "approval_id"
            ),
            when(
                has_champion, comparison(metrics, champion_metrics, vote.metrics)
            ).alias("comparison"),
            metrics,
            "finished_at",
        )
    )


def preview_promotions(
    registry: DataFrame, policies: DataFrame, vote: Vote = Plurality()
) -> DataFrame:
    """Dry-run each policy on each staged challenger, as if it were the only candidate.

    The registry does not store feature importances, so only the minimum metrics gate applies.
    """
    challenger = col("challenger")
    champion = col("champion")
    pairs = versions.pair_challengers_with_champions(registry, None, "left")
    vote_results = pairs.withColumn("wins_vote", vote.promotes(challenger, champion))
    eligible = meets_minimums(challenger, col("minimums")) | ~col("require_metrics")
    action = _action(eligible, col("wins_vote"), col("require_approval"))
    status = map_of(STATUS_OF_ACTION)[col("action")].alias("status")
    decisions = cross_join_policies(vote_results, policies).withColumn("action", action)
    return decisions.select(
        MODEL, "challenger_version", "champion_version", "policy_name", status, "action"
    )


def registry_changes(decisions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registry rows to upsert for the decisions: new versions and archived former champions."""
    join_keys = [MODEL, "version_no"]
    is_promoted = col("status") == "promoted"
    stage_tags = when(is_promoted, map_of(versions.CHAMPION)).otherwise(
        map_of({"approval_id": col("approval_id")})
    )
    new_versions = versions.as_versions(
        decisions.filter(col("version_no").isNotNull()),
        merge_maps(versions.initial_tags(col("metrics")), stage_tags),
    )
    replaced_champions = decisions.filter(col("action") == "auto_promotion").select(
        MODEL, col("champion_version").alias("version_no")
    )
    archived = (
        registry.select(*new_versions.columns)
        .union(new_versions)
        .join(replaced_champions, join_keys, "left_semi")
        .withColumn("tags", merge_maps(col("tags"), map_of(versions.ARCHIVED)))
    )
    return new_versions.join(replaced_champions, join_keys, "left_anti").unionByName(
        archived
    )


def approval_requests(
    decisions: DataFrame, requester_email: str | None = None
) -> DataFrame:
    """Build a pending request, including the metric comparison, for each candidate awaiting approval."""
    return decisions.filter(col("status") == "pending_approval").select(
        "approval_id",
        MODEL,
        col("version_no").alias("challenger_version"),
        "champion_version",
        lit("pending").alias("status"),
        lit(requester_email).cast("string").alias("requester_email"),
        format_string("Won %d metrics and lost %d", "wins", "losses").alias(
            "comment_text"
        ),
        col("finished_at").alias("created_at"),
        "comparison",
    )


def _action(eligible: Column, wins_vote: Column, needs_approval: Column) -> Column:
    return (
        when(~eligible, "gate_failed")
        .when(col("champion_version").isNull(), "initial_champion")
        .when(~wins_vote, "no_promotion")
        .when(needs_approval, "awaiting_human_review")
        .otherwise("auto_promotion")
    )
