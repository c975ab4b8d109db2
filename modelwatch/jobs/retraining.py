"""Retrain served models on their recent labelled traffic or on uploaded files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nvl2, struct, when

from modelwatch.columns import (
    ALL_METRICS,
    CORE_METRICS,
    DEFAULT_MODEL,
    FEATURES,
    LABEL,
    MODEL,
    header_to_column_name,
)
from modelwatch.functions.maps import entries_as_columns
from modelwatch.jobs.refitting import (
    RefitResults,
    refit_each_model,
    build_staging_records,
)
from modelwatch.jobs.registration import open_output_forests, open_output_registry
from modelwatch.jobs.selection import select_champions
from modelwatch.operators import history as records
from modelwatch.operators import uploads as files
from modelwatch.operators.quality import training_row_error
from modelwatch.operators.registry import champion_overview
from modelwatch.operators.selection import SelectionRules
from modelwatch.scaling.joins import LookupTable
from modelwatch.scaling.scratch import frees_scratch, materialize
from modelwatch.settings import (
    DegradationRules,
    GatePolicy,
    ModelSettings,
    SplitSettings,
)
from modelwatch.sources.keyed import KeyedTable
from modelwatch.sources.schemas import HISTORY, SCORED
from modelwatch.sources.sinks import write_json, write_parquet
from modelwatch.sources.tables import read_table, open_keyed_table
from modelwatch.sources.uploads import read_uploads

WITHOUT_APPROVAL = GatePolicy(require_approval=False)


@frees_scratch
def run_retraining(
    spark: SparkSession,
    recent: str,
    history: str,
    output: str,
    degradation: DegradationRules = DegradationRules(),
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    features: tuple[str, ...] = FEATURES,
    auto_promote: bool = False,
    registry: str | None = None,
    forests: str | None = None,
    policy: GatePolicy = WITHOUT_APPROVAL,
) -> DataFrame:
    """Refit only the models whose live metrics have degraded relative to their history.

    Writes ``sets`` and ``models`` for the degraded models, one 'retrained' record in 'staging'
    per successful refit to the ``history`` table, and ``results``. With ``auto_promote``, refits are
    then gated and compared with the champion as in ``refit-promotion``. Returns each model's status:
    'no_action', 'success' or 'failed'.
    """
    promotion = None
    if auto_promote:
        promotion = _Promotion.starting_from(
            spark, registry, forests, output, policy, model
        )
    scored = read_table(spark, recent, SCORED.with_features(features).requiring(LABEL))
    health = _ModelHealth(scored, read_table(spark, history, HISTORY), degradation)
    refits = refit_each_model(
        health.of_degraded_models(scored), output, model, split, features
    )
    return health.conclude(refits, promotion, output).select(
        MODEL,
        "status",
        "train_size",
        "test_size",
        col("metrics")["f1_score"].alias("new_f1_score"),
        col("metrics")["roc_auc"].alias("new_roc_auc"),
        *["promotion"] * auto_promote,
    )


@frees_scratch
def run_upload_retraining(
    spark: SparkSession,
    uploads: str,
    recent: str,
    history: str,
    output: str,
    target: str = files.LABEL_HEADER,
    features: tuple[str, ...] = files.FEATURE_HEADERS,
    auto_promote: bool = False,
    registry: str | None = None,
    forests: str | None = None,
    degradation: DegradationRules = DegradationRules(),
    policy: GatePolicy = WITHOUT_APPROVAL,
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
    model_name: str = DEFAULT_MODEL,
    lines_table: bool = False,
) -> DataFrame:
    """Refit degraded models as in ``retrain``, using uploaded CSV files instead of recent traffic.

    ``recent`` is used only to detect degraded models. ``target`` and ``features`` are header
    names and may appear in any order in each file. In addition to the ``retrain`` outputs, writes
    those models' invalid training lines to ``quarantine``. Returns one row per model.
    """
    promotion = None
    if auto_promote:
        promotion = _Promotion.starting_from(
            spark, registry, forests, output, policy, model
        )
    scored = read_table(spark, recent, SCORED.relaxed(*FEATURES).requiring(LABEL))
    lines = read_uploads(spark, uploads, model_name, lines_table=lines_table)
    health = _ModelHealth(scored, read_table(spark, history, HISTORY), degradation)

    feature_cols = [header_to_column_name(header) for header in features]
    parsed_df = files.Uploads(health.of_degraded_models(lines)).body.select(
        struct(*files.LINE_COLUMNS, "is_broken").alias("_line"),
        MODEL,
        *files.transaction_columns(["txn_id"]),
        *(
            files.numeric_cell(header).alias(name)
            for header, name in zip(features, feature_cols)
        ),
        files.label_cell(target).alias(LABEL),
    )
    row_error = when(col("_line.is_broken"), "broken_line").otherwise(
        training_row_error(feature_cols)
    )
    validated_df = materialize(parsed_df.withColumn("_problem", row_error))
    rejected_df = validated_df.filter("_problem IS NOT NULL").select(
        "_line.*", MODEL, col("_problem").alias("reason")
    )
    write_parquet(rejected_df.drop("is_broken"), output, "quarantine")

    refits = refit_each_model(
        validated_df.filter("_problem IS NULL"), output, model, split, feature_cols
    )
    metrics = entries_as_columns("metrics", CORE_METRICS)
    results = health.conclude(refits, promotion, output)
    return results.select(
        MODEL, "status", "train_size", "test_size", *metrics, "promotion"
    )


@frees_scratch
def run_refit_promotion(
    spark: SparkSession,
    recent: str,
    output: str,
    registry: str | None = None,
    forests: str | None = None,
    policy: GatePolicy = WITHOUT_APPROVAL,
    model: ModelSettings = ModelSettings(),
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Refit every served model, and promote it if it passes the gates and beats the champion.

    The output ``registry`` and ``forests`` tables are initialized from the inputs; point ``inference``
    at these output tables. New forests are written before the registry references them and none are
    deleted, so an interrupted job never leaves a champion without its forest. Also writes ``sets``,
    ``models`` and ``results``. Returns one row per refitted model.
    """
    promotion = _Promotion.starting_from(
        spark, registry, forests, output, policy, model
    )
    scored = read_table(spark, recent, SCORED.requiring(LABEL))
    champions = champion_overview(promotion.registry.read())
    current_champions = champions.select(
        MODEL, col("champion_version").alias("reigning")
    )

    refits = refit_each_model(scored, output, model, split)
    decisions = promotion.decide(refits)
    results = (
        refits.attempts.join(decisions.drop(MODEL, "metrics"), "run_id", "left")
        .join(current_champions, MODEL, "left")
        .withColumn(
            "champion_version", nvl2("version_no", "champion_version", "reigning")
        )
        .fillna({"status": "failed"})
        .drop("reigning")
    )
    metrics = entries_as_columns("metrics", ALL_METRICS)
    return write_json(results, output, "results").select(
        MODEL, "train_size", "test_size", "champion_version", *metrics, "status"
    )


@dataclass(frozen=True)
class _Promotion:
    """A job's output registry and forests tables, and the gate policy for promoting refits."""

    registry: KeyedTable
    forests: KeyedTable
    output: str
    policy: GatePolicy

    @classmethod
    def starting_from(
        cls,
        spark: SparkSession,
        registry: str | None,
        forests: str | None,
        output: str,
        policy: GatePolicy,
        model: ModelSettings,
    ) -> _Promotion:
        model.require_forest()
        return cls(
            open_output_registry(spark, registry, output),
            open_output_forests(spark, forests, output),
            output,
            policy,
        )

    def decide(self, refits: RefitResults) -> DataFrame:
        return select_champions(
            refits.candidates(),
            self.registry,
            self.output,
            SelectionRules(self.policy),
            before_commit=lambda decisions: self.forests.upsert(
                refits.forests(decisions)
            ),
        )


class _ModelHealth:
    """Detects which served models have degraded and records their refit results."""

    def __init__(
        self, scored: DataFrame, history: DataFrame, rules: DegradationRules
    ) -> None:
        degradation_df = records.detect_live_degradation(scored, history, rules).select(
            MODEL, "reason", "changes", (col("status") == "triggered").alias("degraded")
        )
        served_models = (
            scored.select(MODEL).distinct().join(degradation_df, MODEL, "left")
        )
        self._verdicts = materialize(
            served_models.fillna({"degraded": False, "reason": "no_labelled_rows"})
        )
        self._degraded = LookupTable(self._verdicts.filter("degraded").select(MODEL))
        self._history = history

    def of_degraded_models(self, df: DataFrame) -> DataFrame:
        return self._degraded.attach(df, [MODEL], "left_semi")

    def conclude(
        self, refits: RefitResults, promotion: _Promotion | None, output: str
    ) -> DataFrame:
        """Upsert the refits into the history table, run promotion if enabled, and write ``results``."""
        history_table = open_keyed_table(output, "history", HISTORY, self._history)
        history_table.upsert(
            records.with_record_ids(
                build_staging_records(refits.attempts), history_table.read()
            )
        )
        attempts = refits.attempts.withColumn("promotion", lit(None).cast("string"))
        if promotion:
            decisions = promotion.decide(refits).select(
                "run_id", col("status").alias("promotion")
            )
            attempts = refits.attempts.join(decisions, "run_id", "left")

        status = (
            when(~col("degraded"), "no_action")
            .when(col("metrics").isNull(), "failed")
            .otherwise("success")
        )
        insufficient_data_error = when(
            status == "failed", "fewer than two usable rows of a class"
        )
        results = self._verdicts.join(attempts, MODEL, "left")
        return write_json(
            results.withColumns(
                {"status": status, "error": coalesce("error", insufficient_data_error)}
            ),
            output,
            "results",
        )
