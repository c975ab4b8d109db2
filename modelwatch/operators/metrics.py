"""Exact binary classification metrics, per group.

MLlib's evaluators handle one group at a time, weight F1 over both classes and bin the ROC curve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_filter,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from modelwatch.columns import LABEL, PREDICTION, PROBABILITY
from modelwatch.functions.maps import map_of, struct_of
from modelwatch.functions.scores import (
    CONFUSION_CELLS,
    class_metrics,
    class_support,
    core_metrics,
    confusion_counts,
    confusion_total,
)
from modelwatch.functions.values import is_binary, is_finite
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.ordered import count_below, running_totals
from modelwatch.scaling.sketches import quantile_grid, sketch_features

_AUC_GRID_SIZE = 511


def binary_metrics(
    scored: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and any ``extra_aggs``.

    Rows without a valid label and prediction are excluded. Also supports streaming DataFrames.
    """
    valid_df = scored.filter(is_binary(LABEL, PREDICTION))
    return (
        valid_df.groupBy(*by)
        .agg(*confusion_counts(), *extra_aggs)
        .withColumns(core_metrics())
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC as the fraction of (fraud, non-fraud) pairs ranked correctly by probability.

    Ties count as half, and the result is null if only one class is present. Pairs are never materialized:
    row counts per distinct probability are combined with the running total of lower-scoring negatives.
    """
    counts = (
        _filter_valid_scores(scored).groupBy(*by, PROBABILITY).agg(*_class_counts())
    )
    cumulative_counts = running_totals(counts, by, [PROBABILITY], ["negatives"])
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return cumulative_counts.groupBy(*by).agg(*totals, _area_under_curve())


def all_metrics(
    scored: DataFrame, by: Sequence[str] = (), latest: Sequence[str] = ()
) -> DataFrame:
    """Compute ``binary_metrics``, ``roc_auc`` and ``row_count`` in one scan of the fully scored rows.

    The columns named in ``latest`` are aggregated to their maximum per group.
    """
    max_aggs = [F.max(name).alias(name) for name in latest]
    # Drop unscored rows after aggregating: filtering on lazily computed scores would run the model twice.
    is_scored = is_finite(PROBABILITY) & is_binary(PREDICTION)
    counts = (
        scored.withColumn(LABEL, when(is_scored & is_binary(LABEL), col(LABEL)))
        .withColumns({name: when(is_binary(LABEL), col(name)) for name in latest})
        .groupBy(*by, PROBABILITY)
        .agg(*confusion_counts(), *_class_counts(), *max_aggs)
        .filter(confusion_total() > 0)
    )
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in CONFUSION_CELLS]
    return (
        running_totals(counts, by, [PROBABILITY], ["negatives"])
        .groupBy(*by)
        .agg(*totals, _area_under_curve(), *max_aggs)
        .withColumns({"row_count": confusion_total(), **core_metrics()})
    )


def approximate_roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.002 in two scans, without sorting or shuffling the rows.

    AUC is the mean fraction of negatives ranked below each positive. That fraction is estimated
    from a quantile grid of the negatives' probabilities.
    """
    valid_df = _filter_valid_scores(scored)
    sketches = sketch_features(valid_df.filter(col(LABEL) == 0), by, [PROBABILITY])
    grid = quantile_grid(col("summaries")[0], _AUC_GRID_SIZE).alias("_grid")
    ranked_df = lookup_join(valid_df, sketches.select(*by, grid), by, "left")
    fraud_score = when(col(LABEL) == 1, col(PROBABILITY))
    ranked_df = count_below(ranked_df, "_grid", fraud_score, "_below", _AUC_GRID_SIZE)
    ranked_df = count_below(
        ranked_df, "_grid", fraud_score, "_upto", _AUC_GRID_SIZE, or_equal=True
    )
    fraction_below = when(
        col(LABEL) == 1, (col("_below") + col("_upto")) / (2 * _AUC_GRID_SIZE)
    )
    return (
        ranked_df.groupBy(*by)
        .agg(*_class_counts(), avg(fraction_below).alias("roc_auc"))
        .withColumn("roc_auc", when(col("negatives") > 0, col("roc_auc")))
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per pair of classes present in the labels or predictions, including zero counts."""
    cells = [
        when(
            _is_class_present(actual) & _is_class_present(predicted),
            struct_of(
                {"actual": actual, "predicted": predicted, "row_count": col(name)}
            ),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return binary_metrics(scored, by).select(*by, inline(array_compact(array(*cells))))


def classification_report_entries() -> Column:
    """Build a report map from confusion counts: each class present, accuracy, and macro and weighted averages."""
    scores = {label: class_metrics(label) for label in (0, 1)}
    total = confusion_total()

    def average_scores(weights: dict[int, Column]) -> dict[str, Column]:
        weighted_sums = {
            name: sum(scores[c][name] * weights[c] for c in scores)
            for name in scores[1]
        }
        return {
            name: try_divide(value, weights[0] + weights[1])
            for name, value in weighted_sums.items()
        }

    entries = {
        str(c): when(
            _is_class_present(c), struct_of({**scores[c], "support": class_support(c)})
        )
        for c in scores
    }
    summaries = {
        "accuracy": dict.fromkeys(scores[1], core_metrics()["accuracy"]),
        "macro avg": average_scores(
            {c: _is_class_present(c).cast("int") for c in scores}
        ),
        "weighted avg": average_scores({c: class_support(c) for c in scores}),
    }
    entries |= {
        name: struct_of({**values, "support": total})
        for name, values in summaries.items()
    }
    return when(
        total > 0, map_filter(map_of(entries), lambda _, entry: entry.isNotNull())
    )


def classification_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F1 and support per ``entry_name`` in ``classification_report_entries``."""
    entries = explode(classification_report_entries()).alias("entry_name", "entry")
    return (
        binary_metrics(scored, by)
        .select(*by, entries)
        .select(*by, "entry_name", "entry.*")
    )


def prediction_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count predictions per class and rank the classes, with ``place`` 1 for the most frequent."""
    frequency_window = Window.partitionBy(*by).orderBy(desc("row_count"), PREDICTION)
    return (
        scored.filter(col(PREDICTION).isNotNull())
        .groupBy(*by, PREDICTION)
        .agg(count("*").alias("row_count"))
        .withColumn("place", row_number().over(frequency_window).cast("long"))
    )


def cutoff_sweep(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute metrics for each cutoff from 0 to 100, predicting positive above ``cutoff_pct / 100``.

    Rows are bucketed by the number of cutoffs they exceed, to avoid counting each row once per cutoff.
    """
    probability = col(PROBABILITY)
    nearest_cutoff = rint(100 * least(greatest(probability, lit(0.0)), lit(1.0)))
    cutoffs_exceeded = nearest_cutoff.cast("int") + (
        probability > nearest_cutoff / 100
    ).cast("int")
    histograms = (
        _filter_valid_scores(scored)
        .groupBy(*by, cutoffs_exceeded.alias("exceeded"))
        .agg(*_class_counts())
        .groupBy(*by)
        .agg(collect_list(struct("exceeded", "positives", "negatives")).alias("steps"))
        .withColumn("cutoff_pct", explode(sequence(lit(0).cast("long"), lit(100))))
    )

    def count_cell(actual: int, predicted: int) -> Column:
        count_field = "positives" if actual else "negatives"
        buckets = F.filter(
            "steps",
            lambda bucket: (bucket.exceeded > col("cutoff_pct")) == bool(predicted),
        )
        return aggregate(
            buckets, lit(0).cast("long"), lambda acc, bucket: acc + bucket[count_field]
        )

    cell_counts = [
        count_cell(*classes).alias(name) for name, classes in CONFUSION_CELLS.items()
    ]
    confusion_df = histograms.select(*by, "cutoff_pct", *cell_counts)
    return confusion_df.withColumns(core_metrics())


def _filter_valid_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(is_binary(LABEL) & is_finite(PROBABILITY))


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 1).alias("positives"),
        count_if(col(LABEL) == 0).alias("negatives"),
    ]


def _area_under_curve() -> Column:
    negatives_below = col("negatives_upto") - col("negatives") / 2
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("positives") * negatives_below), num_pairs).alias(
        "roc_auc"
    )


def _is_class_present(label: int) -> Column:
    """Check whether a class appears in the labels or predictions.

    It does unless every row is a correct prediction of the other class.
    """
    return confusion_total() > col("tn" if label == 1 else "tp")
