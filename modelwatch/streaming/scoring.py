"""Streaming jobs that score each transaction exactly once as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwatch.columns import MODEL, PREDICTION, PROBABILITY, VERSION
from modelwatch.filesystem import join_path
from modelwatch.operators.approvals import decision_outcomes
from modelwatch.operators.forests import (
    StoredForests,
    score_with_serving_versions,
    serving_versions,
)
from modelwatch.operators.timeline import serving_versions_at
from modelwatch.scaling.joins import LookupTable
from modelwatch.sources.schemas import BATCHES, DECISIONS, FORESTS, REGISTRY, REQUESTS
from modelwatch.sources.tables import read_table
from modelwatch.streaming.landing import LandingFileSource
from modelwatch.streaming.runtime import MicroBatchLog


def scored_log(spark: SparkSession, output: str) -> MicroBatchLog:
    """Return a scoring stream's sink, which stores all input columns, the model version and the scores."""
    columns = {
        **BATCHES.columns,
        VERSION: "string",
        PREDICTION: "int",
        PROBABILITY: "double",
    }
    return MicroBatchLog(spark, join_path(output, "scored"), columns)


def run_scoring_stream(
    spark: SparkSession,
    batches: str,
    registry: str,
    forests: str,
    output: str,
    max_files: int | None = None,
) -> DataFrame:
    """Score new files with each model's champion, falling back to its local forest.

    The registry and forests are read once per run. Appends to ``scored`` and returns the full table.
    """
    stored_forests = StoredForests(read_table(spark, forests, FORESTS))
    version_lookup = LookupTable(
        serving_versions(read_table(spark, registry, REGISTRY), stored_forests)
    )
    scored_sink = scored_log(spark, output)

    def score_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        scored_sink.append(
            score_with_serving_versions(batch_df, version_lookup, stored_forests),
            micro_batch_id,
        )

    LandingFileSource(spark, [(batches, BATCHES)], max_files).drain(
        score_batch, output, "scoring"
    )
    return scored_sink.read()


def run_champion_swap_stream(
    spark: SparkSession,
    batches: str,
    registry: str,
    forests: str,
    requests: str,
    decisions: str,
    output: str,
    max_files: int | None = None,
) -> DataFrame:
    """Score new files, picking up approved champion changes without a restart.

    Approvals and forests are reloaded for every micro-batch. Each row is scored by the version active
    as of its ``received_at``, so a swap takes effect at its decision time, even partway through a
    backlog. If the champion's forest is not stored, scoring falls back to the local forest. Rows are
    never rescored: a late-arriving decision affects only rows processed after it arrives.

    Appends to ``scored``, recording the version that scored each row, and returns the full table.
    """
    scored_sink = scored_log(spark, output)

    def score_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        stored_forests = StoredForests(read_table(spark, forests, FORESTS))
        registry_df = read_table(spark, registry, REGISTRY)
        outcomes_df = decision_outcomes(
            read_table(spark, decisions, DECISIONS),
            read_table(spark, requests, REQUESTS),
            registry_df,
        )
        version_lookup = LookupTable(
            serving_versions_at(
                batch_df, "received_at", registry_df, outcomes_df, stored_forests
            )
        )
        scored_sink.append(
            score_with_serving_versions(
                batch_df, version_lookup, stored_forests, [MODEL, "received_at"]
            ),
            micro_batch_id,
        )

    LandingFileSource(spark, [(batches, BATCHES)], max_files).drain(
        score_batch, output, "champion_swap"
    )
    return scored_sink.read()
