"""Mixing sources along a curriculum, in built-in expressions only.

Training runs from position 0 to position 1, and each source has a schedule of weights over that
span. The integral of a schedule decides how many words its source contributes, and its running
integral how many of them are due by each position. A source's documents are laid end to end in a
seeded order, once per epoch, and each goes to the position at which its middle word falls due.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from modelwatch.functions.values import quoted
from modelwatch.llm.corpus import WORD_PATTERN, materialize_with_cleanup, sanitized_text
from modelwatch.scaling.joins import null_safe_join, lookup_join
from modelwatch.scaling.ordered import running_totals
from modelwatch.scaling.scratch import frees_scratch

_ROW_KEY = ("doc_id", "source", "text_hash", "rest_hash")


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, two hashes and ``size`` in words: all that planning needs of a row."""
    size = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
    return materialize_with_cleanup(
        documents.select(*_row_key_columns(documents), size.alias("size"))
    )


@frees_scratch
def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``positions`` and ``taken`` to the rows of ``document_sizes``.

    ``schedules`` has one row per ``source``, whose ``weights`` hold at evenly spaced positions from
    0 to 1, with straight lines between. A single weight is constant. Weights that are null, negative
    or not finite are 0, and so is that of a source without a schedule. Null is a source like any other.

    The sources share ``budget`` times the words of the corpus by their mean weights. A target stops
    at ``max_epochs`` times its source's size, and the excess is shared among the other sources.
    Documents are taken whole, so a source misses its target by half a document at most.
    ``positions`` has an entry for each time a document is taken, and ``taken`` counts those words.

    Every row is returned. One without words is never taken, and rows that repeat or have no id are
    documents of their own. The result depends on the rows and the seed, not on their partitioning.
    """
    targets = _compute_source_targets(sizes, schedules, budget, max_epochs)
    draw = {
        "draw": xxhash64(lit(seed), "doc_id", "text_hash"),
        "tie": monotonically_increasing_id(),
    }
    order = ["draw", "doc_id", "rest_hash", "tie"]
    laid_out = running_totals(sizes.withColumns(draw), ["source"], order, ["size"])

    size, target = col("size"), col("target")
    middles = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("size_upto") - size / 2,
    )
    due = F.filter(middles, lambda middle: (size > 0) & (middle <= target))
    return (
        lookup_join(laid_out, targets, ["source"])
        .withColumn(
            "positions",
            transform(due, lambda middle: _position_at_share(middle / target)),
        )
        .select(
            *sizes.columns,
            "source_size",
            "target",
            "positions",
            (size * F.size("positions")).alias("taken"),
        )
    )


def apply_mixing_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of ``documents``, each as often as ``plan`` takes it, range-sorted by position.

    A row keeps all its own columns, also beside one with the same id, source and text. Copies of a
    row are taken as often as the plan takes them all together, and nulls are values like any other.
    """
    # As one struct, in which nulls match, the identity lets the window and the join share a shuffle.
    identity = struct(*_ROW_KEY).alias("identity")
    rows = documents.select(
        *_row_key_columns(documents), struct("*").alias("row")
    ).select(identity, "row")
    placed = plan.select(identity, explode("positions").alias("position"))
    rows = rows.withColumn("identity", col("identity").cast(placed.dtypes[0][1]))
    copy = row_number().over(Window.partitionBy("identity").orderBy(lit(0)))
    distinct = rows.withColumn("copy", copy).filter("copy = 1")
    return (
        distinct.join(placed, "identity")
        .orderBy("position", "identity")
        .select("row.*")
    )


def with_sequence_numbers(arranged: DataFrame) -> DataFrame:
    """Set ``sequence_no``, each row's place from 0 in a result of ``arrange`` that was read from Parquet.

    A scan deals files to tasks by size, which loses the order they were written in. File names and
    the places of rows in their files restore it. Rows that do not come straight from Parquet are
    first written in the order they have. Every row is returned, and repeated rows differ in number.
    """
    try:
        rows = _with_file_position(arranged)
    except AnalysisException:
        rows = _with_file_position(materialize_with_cleanup(arranged, long_rows=True))
    files = rows.groupBy("file").agg((F.max("index") + 1).alias("rows"))
    # Part numbers outgrow their five digits, so a longer name comes later.
    totals = running_totals(
        files.withColumn("length", length("file")), [], ["length", "file"], ["rows"]
    )
    offsets = totals.selectExpr("file", "rows_upto - rows AS offset")
    numbered = col("row").withField("sequence_no", col("offset") + col("index"))
    return (
        lookup_join(rows, offsets, ["file"])
        .select(numbered.alias("row"))
        .select("row.*")
    )


def _with_file_position(scanned: DataFrame) -> DataFrame:
    origin = scanned.metadataColumn("_metadata")
    return scanned.select(
        origin["file_path"].alias("file"),
        origin["row_index"].alias("index"),
        struct("*").alias("row"),
    )


def _row_key_columns(documents: DataFrame) -> list[Column]:
    """What tells a row from all but its copies. The rest goes through JSON, since maps have no hash."""
    rest = to_json(struct(*map(quoted, documents.drop("text").columns)))
    hashes = xxhash64(sanitized_text()).alias("text_hash"), xxhash64(rest).alias(
        "rest_hash"
    )
    return [col("doc_id"), col("source"), *hashes]


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Each source with its integrated schedule and its target.

    Sources reach their limits in the order of limit per weight. Supposing that those before some
    source are full gives a number of words per weight for the others, and the true one is the largest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize_with_cleanup(
        null_safe_join(totals, _integrate_schedules(schedules), ["source"], "left")
        .fillna({"weight": 0.0})
        .withColumn("limit", col("source_size") * max_epochs)
    )
    weight, limit = col("weight"), col("limit")
    words, all_limits = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, limit))
    ).first()
    last_to_fill_first = sources.filter(weight > 0).withColumn("order", -limit / weight)
    unfilled = running_totals(
        last_to_fill_first, [], ["order", "source"], ["limit", "weight"]
    )
    left_over = budget * (words or 0) - ((all_limits or 0) - col("limit_upto"))
    per_weight = unfilled.agg(F.max(left_over / col("weight_upto"))).first()[0] or 0.0
    return sources.withColumn(
        "target", least(limit.cast("double"), weight * per_weight)
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``demand``, the integral of a schedule up to each of its points, and ``weight``, the whole."""
    given = col("weights").cast("array<double>")
    usable = transform(
        given,
        lambda value: when((value > 0) & (value < float("inf")), value).otherwise(0.0),
    )
    weights = col("weights")
    steps = F.size(weights) - 1
    demand = aggregate(
        sequence(lit(1), steps),
        array(lit(0.0)),
        lambda sums, point: array_append(
            sums, sums[point - 1] + (weights[point - 1] + weights[point]) / 2 / steps
        ),
    )
    return (
        schedules.filter(F.size(given) > 0)
        .groupBy("source")
        .agg(F.max(usable).alias("weights"))
        .withColumn(
            "weights", when(steps == 0, concat(weights, weights)).otherwise(weights)
        )
        .withColumn("demand", demand)
        .withColumn("weight", element_at("demand", -1))
    )


def _position_at_share(share: Column) -> Column:
    """The position by which a source has given ``share`` of its words, for a share above 0.

    Between two points of a schedule the demand is quadratic. Its root is written in the form that
    also holds where the weight is constant.
    """
    weights = col("weights")
    demand = col("demand")
    steps = F.size(weights) - 1
    goal = share * col("weight")
    point = F.size(F.filter(demand, lambda reached: reached < goal)) - 1
    rest = (goal - demand[point]) * steps
    start = weights[point]
    slope = weights[point + 1] - weights[point]
    end = sqrt(greatest(start * start + 2 * slope * rest, lit(0.0)))
    return (point + least(2 * rest / (start + end), lit(1.0))) / steps
