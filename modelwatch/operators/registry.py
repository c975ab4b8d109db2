"""The model registry: numbered versions whose tags hold their role, status and metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    row_number,
    transform_values,
    when,
)

from modelwatch.columns import CORE_METRICS, MODEL
from modelwatch.functions.maps import map_of, merge_maps
from modelwatch.functions.values import all_of, as_number
from modelwatch.operators.votes import Majority, Plurality, comparison
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.ordered import numbered

# Tags for each lifecycle stage of a version. Values must match exactly.
CHALLENGER = {"role": "challenger", "status": "staging"}
CHAMPION = {"role": "champion", "status": "production"}
ARCHIVED = {"role": "archived", "status": "archived"}
# Matches on role only, so it includes champions that are still in staging.
CHAMPION_ROLE = {"role": "champion"}

FRAMEWORK = "spark-mllib"


def has_tags(required_tags: Mapping[str, str]) -> Column:
    """Return whether a version has all the required tags. The result is never null."""
    return all_of(
        col("tags")[name].eqNullSafe(value) for name, value in required_tags.items()
    )


def list_versions(
    registry: DataFrame, role: str | None = None, status: str | None = None
) -> DataFrame:
    """Filter versions by role and status, skipping any filter that is None."""
    tag_filters = {"role": role, "status": status}
    return registry.filter(
        has_tags({k: v for k, v in tag_filters.items() if v is not None})
    )


def tagged_metrics(metrics: Sequence[str] | None = CORE_METRICS) -> Column:
    """Parse the ``metrics`` tags (all tags if None) into a numeric map. Non-numeric values become null."""
    if metrics is None:
        return transform_values("tags", lambda _, value: as_number(value))
    return map_of({name: as_number(col("tags")[name]) for name in metrics})


def highest_versions(
    registry: DataFrame, stage_tags: Mapping[str, str] = CHAMPION
) -> DataFrame:
    """Return each model's highest version in a stage (its champion by default).

    Spark also applies the top-1 filter before the shuffle, so a long history does not cause skew.
    """
    rank = row_number().over(Window.partitionBy(MODEL).orderBy(desc("version_no")))
    stage_versions = registry.filter(has_tags(stage_tags))
    return (
        stage_versions.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
    )


def champion_overview(registry: DataFrame) -> DataFrame:
    """Return each model's version and champion counts, and its champion version under both tag definitions."""
    version = col("version_no")
    return registry.groupBy(MODEL).agg(
        count("*").alias("version_count"),
        count_if(has_tags(CHAMPION)).alias("champion_count"),
        F.max(when(has_tags(CHAMPION), version)).alias("champion_version"),
        F.max(when(has_tags(CHAMPION_ROLE), version)).alias("role_only_version"),
    )


def pair_challengers_with_champions(
    registry: DataFrame, metrics: Sequence[str] | None, how: str = "inner"
) -> DataFrame:
    """Join each staged challenger to its champion, returning both versions and their metric maps.

    A ``left`` join also keeps the challengers of models that have no champion.
    """

    def select_version_metrics(versions: DataFrame, role: str) -> DataFrame:
        version_col = col("version_no").alias(f"{role}_version")
        return versions.select(MODEL, version_col, tagged_metrics(metrics).alias(role))

    challengers = select_version_metrics(
        registry.filter(has_tags(CHALLENGER)), "challenger"
    )
    return lookup_join(
        challengers,
        select_version_metrics(highest_versions(registry), "champion"),
        [MODEL],
        how,
    )


def compare_challengers(
    registry: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Compare staged challengers with their champion, returning one row per challenger and metric."""
    metric_comparison = comparison(col("challenger"), col("champion"), metrics)
    return (
        pair_challengers_with_champions(registry, metrics)
        .select("*", explode(metric_comparison).alias("metric", "result"))
        .select(MODEL, "challenger_version", "metric", "champion_version", "result.*")
    )


def compare_versions(
    pairs: DataFrame, registry: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Add ``comparison`` and ``recommendation`` columns to arbitrary pairs of a model's versions.

    Each pair has a ``challenger_version`` and a ``champion_version``, regardless of their role tags.
    If either is unregistered, the recommendation is 'UNKNOWN_VERSION' and every comparison entry is null.
    """
    model_versions = registry.join(pairs.select(MODEL).distinct(), MODEL, "left_semi")
    for role in ("challenger", "champion"):
        versions = model_versions.select(
            MODEL,
            col("version_no").alias(f"{role}_version"),
            tagged_metrics(metrics).alias(role),
        )
        pairs = lookup_join(pairs, versions, [MODEL, f"{role}_version"], "left")
    challenger = col("challenger")
    champion = col("champion")
    both_registered = challenger.isNotNull() & champion.isNotNull()
    metric_comparison = transform_values(
        comparison(challenger, champion, metrics),
        lambda _, entry: when(both_registered, entry),
    )
    recommendation = (
        when(~both_registered, "UNKNOWN_VERSION")
        .when(Plurality(metrics).promotes(challenger, champion), "PROMOTE")
        .otherwise("REJECT")
    )
    result_cols = {"comparison": metric_comparison, "recommendation": recommendation}
    return pairs.withColumns(result_cols).drop(challenger, champion)


def vote_on_challengers(
    registry: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Evaluate each staged challenger under both the plurality and majority voting rules."""
    challenger = col("challenger")
    champion = col("champion")
    plurality = Plurality(metrics)
    majority = Majority(metrics)
    vote_results = pair_challengers_with_champions(registry, metrics).select(
        MODEL,
        "challenger_version",
        "champion_version",
        plurality.wins(challenger, champion).alias("wins"),
        plurality.wins(champion, challenger).alias("losses"),
        majority.wins(challenger, champion).alias("known_wins"),
        plurality.promotes(challenger, champion).alias("plurality_promotes"),
        majority.promotes(challenger, champion).alias("majority_promotes"),
    )
    rules_agree = col("plurality_promotes") == col("majority_promotes")
    return vote_results.withColumn("rules_agree", rules_agree)


def unregistered_runs(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the runs that have no registered version yet."""
    return runs.join(registry.filter(col("run_id").isNotNull()), "run_id", "left_anti")


def with_next_versions(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Assign ``version_no`` in run completion order, starting after each model's highest version."""
    max_versions = registry.groupBy(MODEL).agg(F.max("version_no").alias("_highest"))
    ranked_runs = numbered(runs, [MODEL], ["finished_at", "run_id"], "_place")
    next_version = coalesce("_highest", lit(0)) + col("_place")
    versioned_runs = lookup_join(ranked_runs, max_versions, [MODEL], "left").withColumn(
        "version_no", next_version
    )
    return versioned_runs.drop("_highest", "_place")


def initial_tags(metrics: Column) -> Column:
    """Build the tags for a new version: a challenger in staging, with its metrics as strings."""
    metric_tags = transform_values(
        metrics, lambda _, v: coalesce(v.cast("string"), lit("null"))
    )
    return merge_maps(map_of({**CHALLENGER, "framework": FRAMEWORK}), metric_tags)


def as_versions(versioned_runs: DataFrame, tags: Column) -> DataFrame:
    """Convert runs with an assigned ``version_no`` to the registry schema."""
    return versioned_runs.select(
        MODEL,
        "version_no",
        col("finished_at").alias("registered_at"),
        tags.alias("tags"),
        format_string("Registered from training run %d", "run_id").alias("description"),
        "run_id",
        lit(None).cast("long").alias("last_decision_id"),
    )
