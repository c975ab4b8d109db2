"""Resolve the champion each candidate is compared with when promotions apply sequentially.

Votes are not transitive: A can beat B, B beat C and C beat A. The champion therefore depends on
every earlier comparison and cannot be computed as a running maximum. To avoid processing a model
with many candidates in a single task, its candidates are split into blocks that are evaluated in
parallel, each from an estimated starting champion. The estimates are then corrected from the
preceding blocks, and blocks with a wrong estimate are re-evaluated.

A block's winner rarely depends on its starting champion, so this usually converges in a few
iterations. Cyclic votes, however, would resolve only one block per iteration. A model that has not
converged after ``_GUESSES`` iterations falls back to doubling, which takes a logarithmic number of
iterations. Either way, the result is identical to sequential evaluation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
)

from modelwatch.columns import MODEL
from modelwatch.scaling.chains import traverse_chains
from modelwatch.scaling.joins import LookupTable, lookup_join
from modelwatch.scaling.scratch import materialize
from modelwatch.session import min_slice_rows

_BLOCK = [MODEL, "block"]
_GUESSES = 5

PromotionRule = Callable[[Column, Column], Column]


def resolve_champions(
    candidates: DataFrame, incumbents: DataFrame, takes_over: PromotionRule
) -> DataFrame:
    """Find the champion each candidate is compared with, in ``version_no`` order per model.

    Both inputs have the model, ``version_no`` and a ``metrics`` map; there is at most one
    incumbent per model, and its version precedes the candidates'. A candidate becomes champion
    if there is none, or if ``takes_over(candidate_metrics, champion_metrics)`` is true.

    Returns each candidate's ``version_no`` with ``champion_version`` and ``champion_metrics``.
    """
    block_size = max(1, min_slice_rows(candidates.sparkSession) // 10)
    version_struct = struct("version_no", "metrics")
    sorted_entries = array_sort(
        collect_list(version_struct),
        lambda a, b: (a.version_no - b.version_no).cast("int"),
    )
    grouped = candidates.groupBy(
        MODEL, floor(col("version_no") / block_size).alias("block")
    ).agg(sorted_entries.alias("entries"))
    current_champions = incumbents.select(MODEL, version_struct.alias("incumbent"))
    blocks = materialize(
        lookup_join(grouped, current_champions, [MODEL], "left"), long_rows=True
    )

    candidate_version = col("entry")
    earlier_winners = F.filter(
        "winners", lambda winner: winner.version_no < candidate_version
    )
    champion = coalesce(try_element_at(earlier_winners, lit(-1)), "inherited")
    return (
        _with_starting_champion(blocks, takes_over)
        .withColumn("winners", _winners(takes_over))
        .withColumn("entry", explode("entries.version_no"))
        .select(
            MODEL, candidate_version.alias("version_no"), champion.alias("champion")
        )
        .select(
            MODEL,
            "version_no",
            col("champion.version_no").alias("champion_version"),
            col("champion.metrics").alias("champion_metrics"),
        )
    )


def resolve_static_champions(candidates: DataFrame, incumbents: DataFrame) -> DataFrame:
    """Like ``resolve_champions``, but with a fixed champion: the incumbent, or else the first candidate."""
    columns = [MODEL, "version_no", "metrics"]
    rank = row_number().over(Window.partitionBy(MODEL).orderBy("version_no"))
    ranked = (
        incumbents.select(*columns)
        .union(candidates.select(*columns))
        .withColumn("rank", rank)
    )
    first_versions = ranked.filter("rank = 1").select(
        MODEL, struct("version_no", "metrics").alias("first")
    )
    champion = when(col("first.version_no") < col("version_no"), col("first"))
    return lookup_join(
        candidates.select(MODEL, "version_no"), first_versions, [MODEL]
    ).select(
        MODEL,
        "version_no",
        champion.version_no.alias("champion_version"),
        champion.metrics.alias("champion_metrics"),
    )


def _winners(takes_over: PromotionRule) -> Column:
    """Return the ``entries`` of a block that are promoted, starting from the ``inherited`` champion."""

    def append_if_promoted(winners: Column, entry: Column) -> Column:
        champion = coalesce(try_element_at(winners, lit(-1)), "inherited")
        is_promoted = champion.isNull() | takes_over(entry.metrics, champion.metrics)
        return when(is_promoted, array_append(winners, entry)).otherwise(winners)

    return aggregate("entries", F.slice("entries", 1, 0), append_if_promoted)


def _with_starting_champion(blocks: DataFrame, takes_over: PromotionRule) -> DataFrame:
    """Add ``inherited``, the actual champion at the start of each block."""
    if blocks.groupBy(MODEL).count().filter(col("count") > 1).isEmpty():
        return blocks.withColumn("inherited", col("incumbent"))

    is_stale = col("stale")
    assumed_version = col("inherited.version_no")
    previous_winner = _previous_winner()
    entries = blocks.select(*_BLOCK, "entries")
    estimates = blocks.select(*_BLOCK, "incumbent").withColumns(
        {"inherited": col("incumbent"), "last_winner": lit(None), "stale": lit(True)}
    )
    for _ in range(_GUESSES):
        reevaluated = _played(estimates.filter(is_stale), entries, takes_over)
        corrected = reevaluated.unionByName(estimates.filter(~is_stale)).withColumns(
            {
                "inherited": previous_winner,
                "stale": ~previous_winner.version_no.eqNullSafe(assumed_version),
            }
        )
        estimates = materialize(corrected)
        if estimates.filter(is_stale).isEmpty():
            break
    else:
        estimates = _resolve_by_doubling(estimates, entries, takes_over)
    return blocks.join(estimates.select(*_BLOCK, "inherited"), _BLOCK)


def _played(
    inheritances: DataFrame, entries: DataFrame, takes_over: PromotionRule
) -> DataFrame:
    """Compute ``last_winner`` for each block and ``inherited`` champion, or null if no entry is promoted."""
    evaluated = inheritances.join(entries, _BLOCK).withColumn(
        "last_winner", _last_winner(takes_over)
    )
    return evaluated.drop("entries")


def _last_winner(takes_over: PromotionRule) -> Column:
    return try_element_at(_winners(takes_over), lit(-1))


def _previous_winner() -> Column:
    """Return the latest ``last_winner`` before a block, or else the incumbent. The window has one row per block."""
    preceding_blocks = (
        Window.partitionBy(MODEL)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(
        last("last_winner", ignorenulls=True).over(preceding_blocks), "incumbent"
    )


def _resolve_by_doubling(
    estimates: DataFrame, entries: DataFrame, takes_over: PromotionRule
) -> DataFrame:
    """Resolve ``inherited`` for every block. It is already correct up to a model's first stale block."""
    frontiers = LookupTable(
        estimates.filter("stale")
        .groupBy(MODEL)
        .agg(
            min_by("inherited", "block").alias("holder"),
            (F.min("block") - 1).alias("through"),
        )
    )
    resolved = frontiers.attach(estimates, [MODEL], "left").filter(
        "through IS NULL OR block <= through"
    )
    winners = resolved.select(*_BLOCK, "last_winner").union(
        _champion_transitions(frontiers.rows, entries, takes_over)
    )
    blocks = estimates.select(*_BLOCK, "incumbent")
    return blocks.join(winners, _BLOCK, "left").withColumn(
        "inherited", _previous_winner()
    )


def _champion_transitions(
    frontiers: DataFrame, entries: DataFrame, takes_over: PromotionRule
) -> DataFrame:
    """Return the actual ``last_winner`` of each block past the ``frontiers`` in which the champion changes.

    A *tenure* tracks a possible champion (``holder``) independently of its predecessors. It has been
    evaluated ``through`` some block; if it was replaced there, ``heir`` is the champion at the end of
    that block. A model's *frontier* is its latest confirmed tenure.

    Each iteration doubles the lookahead, which is both the number of entries per block tried as
    champions and the number of blocks an open tenure is extended by, then follows the ``heir`` links
    from the frontier. All possible tenures are complete once the lookahead covers both the block size
    and the block count, which bounds the number of iterations.
    """
    tenures, transitions, lookahead = frontiers, [], 1
    node = col("holder.version_no").alias("node")
    successor = col("heir")
    while True:
        progress = LookupTable(frontiers.select(MODEL, col("through").alias("settled")))
        pending = (
            progress.attach(entries, [MODEL]).filter("block > settled").drop("settled")
        )
        if pending.isEmpty():
            break
        viable_tenures = (
            progress.attach(tenures, [MODEL])
            .filter("through >= settled")
            .drop("settled")
        )
        tenures = materialize(
            _deduplicate_tenures(
                viable_tenures, _speculative_tenures(pending, lookahead, takes_over)
            )
        )
        extended = materialize(
            _extend_tenures(
                tenures.filter(successor.isNull()), pending, lookahead, takes_over
            )
        )
        successors = extended.filter(successor.isNotNull()).select(
            MODEL, successor.alias("holder"), "through"
        )
        tenures = materialize(_deduplicate_tenures(tenures, extended, successors))

        edges = tenures.filter(successor.isNotNull()).select(
            MODEL, node, successor.version_no.alias("next")
        )
        reachable_nodes = traverse_chains(frontiers.select(MODEL, node), edges, [MODEL])
        confirmed = materialize(
            tenures.select("*", node).join(
                reachable_nodes, [MODEL, "node"], "left_semi"
            )
        )
        transitions.append(
            confirmed.filter(successor.isNotNull()).select(MODEL, "through", successor)
        )
        frontiers = confirmed.filter(successor.isNull())
        lookahead = 2 * lookahead
    return reduce(DataFrame.union, transitions).toDF(*_BLOCK, "last_winner")


def _speculative_tenures(
    entries: DataFrame, lookahead: int, takes_over: PromotionRule
) -> DataFrame:
    """Compute each block's final champion assuming one of its first ``lookahead`` entries is promoted.

    Skips the first half of those entries, which earlier iterations already evaluated.
    """
    trial_entries = F.slice("entries", lookahead // 2 + 1, lookahead - lookahead // 2)
    later_entries = F.filter(
        "entries", lambda entry: entry.version_no > col("inherited.version_no")
    )
    trials = entries.withColumn("inherited", explode(trial_entries)).withColumn(
        "entries", later_entries
    )
    return trials.select(
        MODEL,
        coalesce(_last_winner(takes_over), "inherited").alias("holder"),
        col("block").alias("through"),
        lit(None).cast(trials.schema["inherited"].dataType).alias("heir"),
    )


def _extend_tenures(
    tenures: DataFrame, entries: DataFrame, lookahead: int, takes_over: PromotionRule
) -> DataFrame:
    """Extend tenures up to their first replacement in the next ``lookahead`` blocks, evaluated in parallel."""
    last_block = col("through")
    champion = col("holder")
    next_blocks = explode(sequence(last_block + 1, last_block + lookahead)).alias(
        "block"
    )
    replacement_block = when(col("last_winner").isNotNull(), col("block"))
    return (
        _played(
            tenures.select(MODEL, champion.alias("inherited"), next_blocks),
            entries,
            takes_over,
        )
        .groupBy(MODEL, "inherited.version_no")
        .agg(
            any_value("inherited").alias("holder"),
            coalesce(F.min(replacement_block), F.max("block")).alias("through"),
            min_by("last_winner", replacement_block).alias("heir"),
        )
        .drop("version_no")
    )


def _deduplicate_tenures(*tenures: DataFrame) -> DataFrame:
    """Deduplicate tenures by model and ``holder``, keeping the one evaluated through the latest block."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tenures
    )
    latest_tenure = max_by(struct("holder", "through", "heir"), "through").alias(
        "reign"
    )
    return (
        combined.groupBy(MODEL, "holder.version_no")
        .agg(latest_tenure)
        .select(MODEL, "reign.*")
    )
