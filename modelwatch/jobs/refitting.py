"""Refit models on labelled traffic: one per served model, or one per week of a backtest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    sha2,
    when,
)

from modelwatch.columns import (
    DRAW,
    FEATURES,
    LABEL,
    LOCAL_VERSION,
    MODEL,
    PREDICTION,
    VERSION,
)
from modelwatch.filesystem import join_path
from modelwatch.functions.periods import utc_now, week_start
from modelwatch.functions.values import is_binary, quoted, stable_id
from modelwatch.jobs.fitting import fit_models
from modelwatch.operators.metrics import binary_metrics
from modelwatch.operators.quality import usable_rows
from modelwatch.operators.splits import split_rows, with_random_draw
from modelwatch.scaling.features import feature_array
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.ordered import running_totals
from modelwatch.scaling.scratch import frees_scratch, materialize, scratch_path
from modelwatch.settings import ModelSettings, SplitSettings
from modelwatch.sources.prepared import IncrementalSplits, save_splits
from modelwatch.sources.schemas import HOLDOUT


@dataclass(frozen=True)
class RefitResults:
    """Refit outcomes, with the ``holdout`` rows used for evaluation and the fitted forest ``nodes``.

    ``attempts`` has one row per model: a ``run_id`` that identifies its data and settings, plus
    either the split sizes, ``metrics``, ``importances`` and ``model_path``, or an ``error``.
    """

    attempts: DataFrame
    holdout: DataFrame
    nodes: DataFrame

    def candidates(self) -> DataFrame:
        """Return successful refits as training runs, with ``finished_at`` set to the current time."""
        return self.attempts.filter(col("metrics").isNotNull()).withColumn(
            "finished_at", utc_now()
        )

    def forests(self, decisions: DataFrame) -> DataFrame:
        """Return the nodes of each forest assigned a version in ``decisions``, tagged with that version."""
        versions = decisions.select(
            "run_id", col("version_no").cast("string").alias(VERSION)
        ).dropna()
        model_versions = self.attempts.join(versions, "run_id").select(MODEL, VERSION)
        return lookup_join(self.nodes.drop(VERSION), model_versions, [MODEL])


def build_staging_records(attempts: DataFrame) -> DataFrame:
    """Build a staging history record, without ``record_id``, for each attempt that has ``metrics``."""
    return attempts.filter(col("metrics").isNotNull()).select(
        utc_now().alias("recorded_at"),
        MODEL,
        lit("retrained").alias(VERSION),
        lit("staging").alias("environment"),
        "metrics",
        concat_ws("/", lit("refit"), "run_id").alias("record_key"),
    )


def content_digest(*columns: str) -> Column:
    """Return an aggregate checksum of the given columns that is independent of row order."""
    return F.sum(F.hash(*columns).cast("decimal(20)")).alias("content")


def refit_each_model(
    recent: DataFrame,
    output: str,
    settings: ModelSettings,
    split: SplitSettings,
    features: Sequence[str] = FEATURES,
) -> RefitResults:
    """Refit every model that has at least two valid rows of each class in ``recent``.

    Writes each model's train/test splits to ``<output>/sets`` and the model to ``<output>/models``.
    One model's failure does not stop the others.
    """
    valid_df = usable_rows(recent, features).select(*_holdout_columns(features))
    models = _find_trainable_models(valid_df, settings, split, features)
    splits = save_splits(
        _split_train_test(valid_df, models, split, features),
        join_path(output, "sets"),
        within=["model"],
    )
    return _fit_on_splits(splits, models, output, settings, features)


def refit_on_cumulative_data(
    cumulative_df: DataFrame,
    target_models: DataFrame,
    step: int,
    output: str,
    settings: ModelSettings,
    split: SplitSettings,
) -> RefitResults:
    """Refit ``target_models`` as in ``refit_each_model``, for one step of a recurring job.

    ``cumulative_df`` holds all rows so far, each with its zero-based arrival ``step``. Only rows that arrived
    since a model's splits were last updated are split and appended to ``<output>/sets``. Split assignments are
    therefore stable, and no earlier refit was trained on the current holdout. If a class has only one new row,
    all new rows go to the train split. Models are written to ``<output>/refits/step=<step>``. Steps can be rerun.
    """
    schema = {**HOLDOUT.columns, DRAW: "bigint", "model": "string", "split": "string"}
    splits = IncrementalSplits(
        cumulative_df.sparkSession, join_path(output, "sets"), schema, within=["model"]
    )
    stored = splits.read(before=step)
    watermarks = stored.groupBy(MODEL).agg((F.max("step") + 1).alias("first_new"))
    pending_models = LookupTable(
        target_models.select(MODEL)
        .join(watermarks, MODEL, "left")
        .fillna({"first_new": 0})
    )
    # Use a literal lower bound so the scan can prune older steps.
    recent = cumulative_df.filter(
        col("step") >= (pending_models.rows.agg(F.min("first_new")).first()[0] or 0)
    )

    new_rows = usable_rows(
        pending_models.attach(recent, [MODEL]).filter("step >= first_new")
    ).select(*HOLDOUT.columns)
    existing_rows = pending_models.attach(stored, [MODEL], "left_semi").drop("step")
    models = _find_trainable_models(
        new_rows.union(existing_rows.select(*HOLDOUT.columns)),
        settings,
        split,
        FEATURES,
    )
    new_splits = _split_train_test(new_rows, models, split, FEATURES).fillna(
        {"split": "train"}
    )
    all_splits = splits.add(new_splits, step).unionByName(existing_rows)
    return _fit_on_splits(
        all_splits,
        models,
        join_path(output, "refits", f"step={step}"),
        settings,
        FEATURES,
    )


def _holdout_columns(features: Sequence[str]) -> list[str]:
    return [quoted(name) for name in HOLDOUT.with_features(features).columns]


def _find_trainable_models(
    valid_df: DataFrame,
    settings: ModelSettings,
    split: SplitSettings,
    features: Sequence[str],
) -> LookupTable:
    minority_count = least(count_if(col(LABEL) == 0), count_if(col(LABEL) == 1))
    digest = content_digest(*_holdout_columns(features))
    return LookupTable(
        valid_df.groupBy(MODEL)
        .agg(minority_count.alias("smaller_class"), digest, count("*").alias("_rows"))
        .filter(col("smaller_class") >= 2)
        .select(
            MODEL,
            stable_id(MODEL, "content", lit(f"{settings}{split}")).alias("run_id"),
            _safe_folder_name().alias("model"),
            lit(LOCAL_VERSION).alias(VERSION),
            lit(list(features)).alias("features"),
            "_rows",
        )
    )


def _split_train_test(
    valid_df: DataFrame,
    models: LookupTable,
    split: SplitSettings,
    features: Sequence[str],
) -> DataFrame:
    rows = models.attach(valid_df, [MODEL]).select(*_holdout_columns(features), "model")
    return split_rows(rows, split, by=["model"], stratify=LABEL, keep_draw=True)


def _fit_on_splits(
    splits: DataFrame,
    models: LookupTable,
    output: str,
    settings: ModelSettings,
    features: Sequence[str],
) -> RefitResults:
    examples = splits.select(
        "model", MODEL, "split", feature_array(features).alias("values"), LABEL, DRAW
    )
    fitted = fit_models(examples, models, output, settings)

    attempts = models.rows.join(fitted.results, "model").withColumn(
        "train_size", expr("_rows - test_size")
    )
    holdout = splits.filter(col("split") == "test").select(*_holdout_columns(features))
    return RefitResults(
        materialize(attempts.drop("model", VERSION, "features", "_rows")),
        holdout,
        fitted.nodes,
    )


@frees_scratch
def backtest_weekly_refits(
    scored: DataFrame, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compare each week's served predictions with those of a model trained on all earlier weeks.

    Weeks are based on ``scored_at``, so late-arriving rows are used for training only once available.
    """
    week = col("week_start")
    test_week = col("tested_week")
    valid_df = usable_rows(scored).filter(is_binary(PREDICTION))
    weekly = valid_df.select(
        *FEATURES, LABEL, PREDICTION, week_start("scored_at").alias("week_start")
    )
    rows = materialize(with_random_draw(weekly, settings.seed))
    served_metrics = binary_metrics(rows, ["week_start"], count("*").alias("rows"))
    weeks = LookupTable(
        running_totals(served_metrics, [], ["week_start"], ["rows"])
        .filter("rows_upto > rows")
        .select(
            week,
            expr("rows_upto - rows AS train_size"),
            col("f1_score").alias("served_f1"),
            *(week.cast("string").alias(name) for name in ("model", MODEL, VERSION)),
            lit(list(FEATURES)).alias("features"),
        )
    )
    last_week = lit(weeks.rows.agg(F.max(week)).first()[0]).cast("date")
    remaining_weeks = sequence(week, last_week, expr("INTERVAL 7 DAYS"))
    examples = rows.withColumn("tested_week", explode(remaining_weeks)).select(
        test_week.cast("string").alias("model"),
        when(week < test_week, "train").otherwise("test").alias("split"),
        feature_array(FEATURES).alias("values"),
        LABEL,
        DRAW,
    )
    fitted = fit_models(
        examples, weeks, scratch_path(scored.sparkSession, "backtest"), settings
    )
    return weeks.rows.join(fitted.results, "model").select(
        week,
        "train_size",
        "test_size",
        "served_f1",
        col("metrics.f1_score").alias("refit_f1"),
        col("metrics.roc_auc").alias("refit_roc_auc"),
    )


def _safe_folder_name() -> Column:
    """Build a folder name that is safe on any file system, even for model names that differ only in case."""
    slug = regexp_replace(lower(MODEL), "[^a-z0-9]+", "-").substr(1, 40)
    return concat(slug, lit("-"), sha2(MODEL, 256).substr(1, 12))
