"""Register training runs as new model versions.

Like all jobs that update the registry, these never modify the input registry. They maintain a copy
in ``<output>/registry`` that is initialized from the input and persists across job runs. Each
version records its source run, so no run is registered twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get

from modelwatch.columns import MODEL
from modelwatch.functions.maps import merge_maps
from modelwatch.operators import registry as versions
from modelwatch.operators.gates import failed_metrics
from modelwatch.scaling.scratch import frees_scratch
from modelwatch.settings import GatePolicy
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import FORESTS, REGISTRY, RUNS
from modelwatch.sources.tables import read_or_empty, read_table, open_keyed_table


def open_output_registry(
    spark: SparkSession, registry: str | None, output: str
) -> KeyedTable:
    """Open the registry table in ``output``, initialized from ``registry`` or empty if none is given."""
    return open_keyed_table(
        output, "registry", REGISTRY, read_or_empty(spark, registry, REGISTRY)
    )


def open_output_forests(
    spark: SparkSession, forests: str | None, output: str
) -> KeyedTable:
    """Open the forests table for the versions in ``open_output_registry``, in the same output folder."""
    return open_keyed_table(
        output, "forests", FORESTS, read_or_empty(spark, forests, FORESTS)
    )


@frees_scratch
def run_version_assignment(
    spark: SparkSession, candidates: str, output: str, registry: str | None = None
) -> DataFrame:
    """Register every run as its model's next version, without applying quality gates.

    Tag precedence, from lowest to highest: defaults, the run's metrics as strings, its custom tags.
    Returns the registry rows for the given runs.
    """
    runs = read_table(spark, candidates, RUNS)
    registry_table = open_output_registry(spark, registry, output)
    _register_runs(
        runs,
        registry_table,
        merge_maps(versions.initial_tags(col("metrics")), col("custom_tags")),
    )
    return registry_table.read().join(runs, "run_id", "left_semi")


@frees_scratch
def run_registration(
    spark: SparkSession,
    candidates: str,
    output: str,
    registry: str | None = None,
    policy: GatePolicy = GatePolicy(),
) -> DataFrame:
    """Register the runs that meet the policy's metric thresholds as challengers in staging.

    Returns one row per run, with its version or the first metric it failed.
    """
    failures = failed_metrics(col("metrics"), policy)
    runs = read_table(spark, candidates, RUNS).withColumn(
        "failed_metric", get(failures, 0)
    )
    passed = col("failed_metric").isNull()
    registry_table = open_output_registry(spark, registry, output)
    _register_runs(
        runs.filter(passed), registry_table, versions.initial_tags(col("metrics"))
    )

    run_versions = registry_table.read().select("run_id", "version_no")
    return runs.join(run_versions, "run_id", "left").select(
        "run_id", MODEL, passed.alias("registered"), "failed_metric", "version_no"
    )


def _register_runs(runs: DataFrame, registry_table: KeyedTable, tags: Column) -> None:
    registry = registry_table.read()
    tagged_runs = runs.select("run_id", MODEL, "finished_at", tags.alias("tags"))
    versioned_runs = versions.with_next_versions(
        versions.unregistered_runs(tagged_runs, registry), registry
    )
    registry_table.upsert(versions.as_versions(versioned_runs, col("tags")))
