"""Write/read round trips that show each output format preserves its data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from modelwatch.columns import FEATURES, LABEL, MODEL, PREDICTION, PROBABILITY
from modelwatch.filesystem import join_path
from modelwatch.functions.values import all_finite, finite_or_null, missing_cells
from modelwatch.operators import quality, training
from modelwatch.scaling.scratch import scratch_path
from modelwatch.sources import prepared, reports
from modelwatch.sources.models import load_model, save_model
from modelwatch.sources.schemas import HOLDOUT, RUNS, SCORED, TRAIN
from modelwatch.sources.sinks import publish_csv, read_csv_output
from modelwatch.sources.tables import load


def split_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save train and test sets as Parquet and CSV, and return the checksums of each copy."""
    output_dir = scratch_path(spark, "sets")
    train_df, test_df = (
        load(spark, data_dir, table).select(
            "txn_id", *FEATURES, LABEL, lit(name).alias("split")
        )
        for name, table in (("train", TRAIN), ("test", HOLDOUT))
    )
    prepared.save_splits(train_df.union(test_df), output_dir)
    checksum_dfs = (
        quality.checksums(
            prepared.load_split(spark, output_dir, split, copies=[copy_kind])
        ).select(lit(split).alias("split"), lit(copy_kind).alias("copy_kind"), "*")
        for split in ("train", "test")
        for copy_kind in prepared.COPY_FORMATS
    )
    return reduce(DataFrame.union, checksum_dfs)


def predictions_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scored rows as CSV per batch, republish the last batch, and summarize the output."""
    output_dir = scratch_path(spark, "predictions")
    scored_df = load(spark, data_dir, SCORED)
    path = publish_csv(scored_df, output_dir, "predictions", "batch_id")
    last_batch_id = scored_df.agg(F.max("batch_id")).first()[0]
    publish_csv(
        scored_df.filter(col("batch_id") == last_batch_id),
        output_dir,
        "predictions",
        "batch_id",
    )
    return (
        read_csv_output(spark, path, SCORED.ddl)
        .groupBy("batch_id", MODEL)
        .agg(
            count("*").alias("row_count"),
            count_if(col(PREDICTION) == 1).alias("fraud_predictions"),
            coalesce(F.sum(finite_or_null(col(PROBABILITY))), lit(0.0)).alias(
                "probability_sum"
            ),
            F.sum(missing_cells(FEATURES)).alias("missing_cells"),
            F.max("txn_ts").alias("last_txn_ts"),
        )
    )


def report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a nested JSON report per training run, and read the reports back in long format."""
    path = reports.write_run_reports(
        load(spark, data_dir, RUNS), scratch_path(spark, "reports")
    )
    return reports.read_run_reports(spark, path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test sets with a fitted forest before and after reloading it from a fallback path."""
    model_dir = scratch_path(spark, "models")
    fitted_model = training.fit(load(spark, data_dir, TRAIN))
    save_model(fitted_model, model_dir, "fallback")
    loaded_model, path = load_model(
        spark, join_path(model_dir, "primary"), join_path(model_dir, "fallback")
    )

    holdout_df = load(spark, data_dir, HOLDOUT, spread=True).filter(
        all_finite(FEATURES)
    )
    holdout_df = training.with_probability(
        holdout_df, fitted_model, "probability_before"
    )
    holdout_df = training.with_probability(
        holdout_df, loaded_model, "probability_after"
    )
    loaded_from = lit(path.rpartition("/")[2]).alias("loaded_from")
    return holdout_df.select(
        "txn_id", LABEL, "probability_before", "probability_after", loaded_from
    )
