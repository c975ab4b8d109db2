"""Select champion models from trained candidates.

Decisions and approval requests are written first. The registry is updated last, in a single revision
that acts as the commit point. If a job fails before the commit, a rerun makes the same decisions for
the same candidates; if it fails afterwards, a rerun has no candidates left to evaluate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelwatch.columns import MODEL, VERSION
from modelwatch.filesystem import join_path
from modelwatch.jobs.registration import open_output_forests, open_output_registry
from modelwatch.operators import selection
from modelwatch.operators.registry import (
    CHAMPION_ROLE,
    highest_versions,
    unregistered_runs,
)
from modelwatch.operators.selection import SelectionRules
from modelwatch.operators.votes import Majority
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import GatePolicy
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import REQUESTS, RUNS, TRAINED_FORESTS
from modelwatch.sources.sinks import write_json
from modelwatch.sources.tables import read_table


def select_champions(
    runs: DataFrame,
    registry_table: KeyedTable,
    output: str,
    rules: SelectionRules,
    *,
    requester: str | None = None,
    before_commit: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Evaluate unregistered runs and return the decisions for all given runs.

    ``before_commit`` is called with the new decisions before the registry is updated. Use it to
    persist any artifacts a new champion needs for serving.
    """
    registry = registry_table.read()
    decisions = materialize(
        selection.decide(unregistered_runs(runs, registry), registry, rules)
    )
    selections_table = KeyedTable(
        join_path(output, "selections"), ["run_id"], decisions.limit(0)
    )
    selections_table.upsert(decisions)
    if rules.policy.require_approval:
        requests = selection.approval_requests(decisions, requester)
        requests_table = KeyedTable(
            join_path(output, "approval_requests"), REQUESTS.key, requests.limit(0)
        )
        requests_table.upsert(requests)
    if before_commit:
        before_commit(decisions)
    registry_table.upsert(selection.registry_changes(decisions, registry))

    results = selections_table.read().join(runs.select("run_id"), "run_id", "left_semi")
    write_json(results, output, "selection_results")
    return results


@frees_scratch
def run_selection(
    spark: SparkSession,
    candidates: str,
    output: str,
    registry: str | None = None,
    policy: GatePolicy = GatePolicy(),
    requester: str | None = None,
    trained: str | None = None,
    forests: str | None = None,
) -> DataFrame:
    """Gate and register each candidate, and select it if it wins on more metrics than the champion.

    If the policy requires approval, a winner stays a challenger and gets a pending request.
    Otherwise it replaces the champion, which is archived, and later candidates must beat it.

    Writes the ``registry``, ``selections`` and ``approval_requests`` tables, and the decisions
    with their metric comparisons as JSON in ``selection_results``. If ``trained`` provides the
    candidates' forests by ``run_id``, each is upserted under its new version into the output
    ``forests`` table, which is initialized from the input one. Returns one decision per run.
    """
    runs = read_table(spark, candidates, RUNS)
    registry_table = open_output_registry(spark, registry, output)
    nodes = read_table(spark, trained, TRAINED_FORESTS) if trained else None

    def upsert_forests(decisions: DataFrame) -> None:
        versions = decisions.select(
            "run_id", col("version_no").cast("string").alias(VERSION)
        ).dropna()
        open_output_forests(spark, forests, output).upsert(
            nodes.drop(VERSION).join(versions, "run_id")
        )

    hook = upsert_forests if trained else None
    rules = SelectionRules(policy)
    return select_champions(
        runs, registry_table, output, rules, requester=requester, before_commit=hook
    )


@frees_scratch
def run_majority_selection(
    spark: SparkSession,
    candidates: str,
    output: str,
    export: str,
    registry: str | None = None,
    policy: GatePolicy = GatePolicy(
        require_explainability=False, require_approval=False
    ),
) -> DataFrame:
    """Register candidates that meet the thresholds, and auto-promote those that win three of four metrics.

    The champion is the highest version with that role, regardless of status. In addition to the
    ``selection`` outputs, writes ``<export>/champions``: the registry records of candidates that end
    up as champions, which the scoring jobs accept as a registry. Returns one row per run.
    """
    runs = read_table(spark, candidates, RUNS)
    registry_table = open_output_registry(spark, registry, output)
    rules = SelectionRules(
        replace(policy, require_approval=False), Majority(), CHAMPION_ROLE
    )
    results = select_champions(runs, registry_table, output, rules)

    champions = highest_versions(registry_table.read(), CHAMPION_ROLE)
    write_json(
        champions.join(runs.select("run_id"), "run_id", "left_semi"),
        export,
        "champions",
    )
    return results.replace("gate_failed", "aborted", "status").select(
        "run_id", MODEL, "status", "version_no", "champion_version", "wins"
    )
