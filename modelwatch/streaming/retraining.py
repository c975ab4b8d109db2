"""Closed-loop retraining: score, monitor, retrain degraded models, then gate and promote the new versions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lit,
    pmod,
    unix_date,
    when,
)

from modelwatch.columns import CORE_METRICS, FEATURES, LABEL, MODEL, PREDICTION, VERSION
from modelwatch.filesystem import join_path
from modelwatch.functions.maps import columns_as_map, merge_maps
from modelwatch.jobs.refitting import (
    RefitResults,
    refit_on_cumulative_data,
    build_staging_records,
)
from modelwatch.operators import drift, selection
from modelwatch.operators.distributions import compare_features
from modelwatch.operators.forests import (
    StoredForests,
    score_with_serving_versions,
    serving_versions,
)
from modelwatch.operators.history import detect_live_degradation, with_record_ids
from modelwatch.operators.metrics import binary_metrics
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.scratch import materialize
from modelwatch.settings import (
    MONITORING_DEGRADATION,
    DegradationRules,
    DriftRules,
    GatePolicy,
    ModelSettings,
    SplitSettings,
)
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import (
    BATCHES,
    FORESTS,
    HISTORY,
    HOLDOUT,
    REGISTRY,
    SCORED,
    TAGS_TYPE,
)
from modelwatch.sources.tables import empty_table, read_table, open_keyed_table
from modelwatch.streaming.landing import LandingFileSource
from modelwatch.streaming.runtime import MicroBatchLog
from modelwatch.streaming.scoring import scored_log

_JOURNAL_SCHEMA = {
    "step": "bigint",
    "delivery": "bigint",
    "period_start": "date",
    MODEL: "string",
    VERSION: "string",
    "row_count": "bigint",
    "scored_rows": "bigint",
    "drifted_features": "bigint",
    "live_f1_score": "double",
    "reason": "string",
    "action": "string",
    "new_version": "bigint",
    "new_f1_score": "double",
}


def run_retraining_stream(
    spark: SparkSession,
    batches: str,
    recent: str,
    baseline: str,
    registry: str,
    forests: str,
    history: str,
    output: str,
    period_days: int = 3,
    cooldown_days: int = 7,
    degradation: DegradationRules = MONITORING_DEGRADATION,
    drift_rules: DriftRules = DriftRules(),
    policy: GatePolicy = GatePolicy(require_approval=False),
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    max_files: int | None = None,
) -> DataFrame:
    """Score incoming batches and replace degraded champions with refitted models.

    Each micro-batch is processed in steps of ``period_days`` by ``received_at``, so a new champion
    can start serving partway through a backlog. A step scores its rows, computes drift and metrics,
    and refits each degraded model that was not refitted in the last ``cooldown_days``, using the
    ``recent`` log plus all rows streamed so far. The challenger must pass the gates and win the
    metric vote against the serving forest on the same holdout. That holdout then becomes the
    model's drift baseline. Each row is assigned to a split once and stored in ``sets``, so training
    rows never leak into a later holdout.

    The ``registry``, ``forests``, ``history`` and ``baseline`` tables are seeded from the inputs.
    Rows are appended to ``scored``. Returns the ``journal``, with one row per step and model.
    """
    model.require_forest()
    if policy.require_approval:
        raise ValueError(
            "the closed loop promotes by itself; its policy cannot require approval"
        )
    loop = _RetrainingLoop(
        output=output,
        earlier=read_table(spark, recent, SCORED.requiring(LABEL)),
        scored=scored_log(spark, output),
        journal=KeyedTable(
            join_path(output, "journal"), ["step"], empty_table(spark, _JOURNAL_SCHEMA)
        ),
        registry=open_keyed_table(
            output, "registry", REGISTRY, read_table(spark, registry, REGISTRY)
        ),
        forests=open_keyed_table(
            output, "forests", FORESTS, read_table(spark, forests, FORESTS)
        ),
        history=open_keyed_table(
            output, "history", HISTORY, read_table(spark, history, HISTORY)
        ),
        baseline=open_keyed_table(
            output, "baseline", HOLDOUT, read_table(spark, baseline, HOLDOUT)
        ),
        cooldown=timedelta(days=cooldown_days),
        degradation=degradation,
        drift_rules=drift_rules,
        policy=policy,
        model=model,
        split=split,
    )
    received_date = col("received_at").cast("date")
    period_start = date_sub(
        received_date, pmod(unix_date(received_date), lit(period_days))
    )
    source = LandingFileSource(
        spark,
        [(batches, BATCHES)],
        max_files,
        lambda df: df.withColumn("period_start", period_start),
    )
    source.drain(loop.work_off, output, "retraining")
    return loop.journal.read().drop("delivery")


@dataclass(frozen=True)
class _RetrainingLoop:
    """State tables and configuration for the retraining loop.

    Step N reads each table's snapshot from before revision N and writes revision N. The journal is
    written last, so an interrupted step is retried from the same state.
    """

    output: str
    earlier: DataFrame
    scored: MicroBatchLog
    journal: KeyedTable
    registry: KeyedTable
    forests: KeyedTable
    history: KeyedTable
    baseline: KeyedTable
    cooldown: timedelta
    degradation: DegradationRules
    drift_rules: DriftRules
    policy: GatePolicy
    model: ModelSettings
    split: SplitSettings

    def work_off(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        completed_periods_df = (
            self.journal.read()
            .filter(col("delivery") == batch_id)
            .select("period_start")
        )
        for (period_start,) in sorted(
            batch_df.select("period_start").subtract(completed_periods_df).collect()
        ):
            step = len(self.journal.revisions())
            entries_df = self._step(
                batch_df.filter(col("period_start") == period_start), step, period_start
            )
            step_metadata = {
                "step": step,
                "delivery": batch_id,
                "period_start": period_start,
            }
            self.journal.upsert(
                entries_df.withColumns({k: lit(v) for k, v in step_metadata.items()}),
                step,
            )

    def _step(self, period_df: DataFrame, step: int, period_start: date) -> DataFrame:
        stored_forests = StoredForests(self.forests.read(before=step))
        serving_lookup = LookupTable(
            serving_versions(self.registry.read(before=step), stored_forests)
        )
        scored_df = self.scored.append(
            score_with_serving_versions(period_df, serving_lookup, stored_forests), step
        )
        monitoring_df = materialize(self._monitor(scored_df, step, period_start))

        records_df = monitoring_df.filter(col("metrics").isNotNull()).select(
            "recorded_at",
            MODEL,
            VERSION,
            lit("production").alias("environment"),
            "metrics",
            lit(f"step/{period_start}/{step}").alias("record_key"),
        )
        actions_df = self.journal.initial.select(
            MODEL, "action", "new_version", "new_f1_score"
        )
        due_models_df = monitoring_df.filter("due").select(MODEL)
        if not due_models_df.isEmpty():
            refits = self._refit(due_models_df, step)
            champion_scored_df = materialize(
                score_with_serving_versions(
                    refits.holdout, serving_lookup, stored_forests
                ).drop(*FEATURES)
            )
            actions_df = self._promote(
                refits, binary_metrics(champion_scored_df, [MODEL]), step
            )
            records_df = records_df.unionByName(build_staging_records(refits.attempts))
        self.history.upsert(
            with_record_ids(records_df, self.history.read(before=step)), step
        )

        default_action = (
            when(col("due"), "refit_failed")
            .when(col("status") == "triggered", "cooling_down")
            .otherwise("none")
        )
        return monitoring_df.join(actions_df, MODEL, "left").withColumns(
            {
                "live_f1_score": col("metrics.f1_score"),
                "action": coalesce("action", default_action),
            }
        )

    def _monitor(
        self, scored_df: DataFrame, step: int, period_start: date
    ) -> DataFrame:
        """Compute each model's row counts, drift and degradation, and flag whether a refit is ``due``."""
        counts_df = scored_df.groupBy(MODEL, VERSION).agg(
            count("*").alias("row_count"),
            count(PREDICTION).alias("scored_rows"),
            F.max("received_at").alias("recorded_at"),
        )
        comparison_df = compare_features(
            self.baseline.read(before=step), scored_df, [MODEL]
        )
        drift_df = drift.dataset_drift(
            drift.detect_feature_drift(comparison_df, self.drift_rules), [MODEL]
        )
        degradation_df = detect_live_degradation(
            scored_df, self.history.read(before=step), self.degradation
        )
        cooldown_df = (
            self.journal.read(before=step)
            .filter(~col("action").isin("none", "cooling_down"))
            .groupBy(MODEL)
            .agg(
                (F.max("period_start") > period_start - self.cooldown).alias("resting")
            )
        )
        return (
            counts_df.join(drift_df, MODEL, "left")
            .join(degradation_df, MODEL, "left")
            .join(cooldown_df, MODEL, "left")
            .fillna(
                {"reason": "no_labelled_rows", "status": "unchecked", "resting": False}
            )
            .withColumn("due", (col("status") == "triggered") & ~col("resting"))
        )

    def _refit(self, models_df: DataFrame, step: int) -> RefitResults:
        streamed_df = self.scored.with_deliveries().select(
            *HOLDOUT.columns, col("delivery").alias("step")
        )
        cumulative_df = streamed_df.union(self.earlier.select(*HOLDOUT.columns, lit(0)))
        return refit_on_cumulative_data(
            cumulative_df, models_df, step, self.output, self.model, self.split
        )

    def _promote(
        self, refits: RefitResults, champion_metrics_df: DataFrame, step: int
    ) -> DataFrame:
        """Decide and apply promotions using the champions' current metrics, not their registered ones."""
        registry_df = self.registry.read(before=step)
        current_metrics_df = champion_metrics_df.select(
            MODEL, columns_as_map(CORE_METRICS).alias("present")
        )
        refreshed_registry_df = lookup_join(
            registry_df, current_metrics_df, [MODEL], "left"
        ).withColumn("tags", merge_maps(col("tags"), col("present").cast(TAGS_TYPE)))
        rules = selection.SelectionRules(self.policy)
        decisions_df = materialize(
            selection.decide(refits.candidates(), refreshed_registry_df, rules)
        )

        promoted_df = decisions_df.filter(col("status") == "promoted").select(MODEL)
        self.forests.upsert(refits.forests(decisions_df), step)
        self.baseline.upsert(
            lookup_join(refits.holdout, promoted_df, [MODEL], "left_semi"), step
        )
        self.registry.upsert(
            selection.registry_changes(decisions_df, registry_df), step
        )
        return decisions_df.select(
            MODEL,
            "action",
            col("version_no").alias("new_version"),
            col("metrics.f1_score").alias("new_f1_score"),
        )
