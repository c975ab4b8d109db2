"""Counting the keys that texts consist of, and summing a value per key over each text.

Keys are words or byte sequences, as 64-bit numbers. Their table grows with the corpus, so only its
most used rows, up to a fixed number, are broadcast. All other keys are looked up by a join, which
is both small and balanced, because every hot key is among the broadcast ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from modelwatch.llm.arrays import (
    KeyIndex,
    to_list_array,
    group_sums,
    run_start_mask,
    split_batches,
)
from modelwatch.llm.corpus import materialize_with_cleanup
from modelwatch.session import max_broadcast_bytes

# From texts to all their keys in order, and the number of keys of each text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# What a broadcast key takes in a task: its values, its slot in the hash index, and copies in transit.
_BYTES_PER_KEY = 96
_MAX_BUFFERED_KEYS = 1_000_000


def count_keys(texts: DataFrame, keys_of: KeyExtractor) -> DataFrame:
    """Per ``key``, its ``uses`` in all texts and its ``count`` in those that are not ``held_out``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in split_batches(batches):
            for held_out in (False, True):
                chosen = batch["text"].filter(pc.equal(batch["held_out"], held_out))
                keys, uses = np.unique(keys_of(chosen)[0], return_counts=True)
                waiting.append(np.stack([keys, uses, uses * (not held_out)]))
            if sum(part.shape[1] for part in waiting) > _MAX_BUFFERED_KEYS:
                yield from _merge_counts(waiting)
                waiting = []
        if waiting:
            yield from _merge_counts(waiting)

    tallies = texts.select("text", "held_out").mapInArrow(
        tally, "key long, uses long, count long"
    )
    return materialize_with_cleanup(
        tallies.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )
    )


def sum_over_keys(
    texts: DataFrame, keys_of: KeyExtractor, table: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Replace each row's ``text`` by ``n_keys`` and the sums of ``values`` over its keys.

    ``table`` has ``key``, ``uses`` and the values as doubles. A key that it lacks adds nothing.
    """
    is_common = _hot_key_condition(table)
    common = (
        table.filter(is_common)
        .select("uses", "key", *values)
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    shipped = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in common.columns[1:]]
    )

    def sum_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(shipped.value[0])
        # A key that is not found has the place -1, and so reads the added zero.
        columns = [np.append(column, 0.0) for column in shipped.value[1:]]
        for batch in split_batches(batches):
            keys, counts = keys_of(batch["text"])
            found = index.find(keys)
            sums = batch.drop_columns("text").append_column("n_keys", pa.array(counts))
            for name, column in zip(values, columns, strict=True):
                sums = sums.append_column(
                    name, pa.array(group_sums(column[found], counts))
                )
            rare = np.flatnonzero(found < 0)
            rare_counts = np.diff(np.searchsorted(rare, np.cumsum(counts)), prepend=0)
            yield sums.append_column("rare", to_list_array(keys[rare], rare_counts))

    carried = texts.drop("text").schema.toDDL()
    schema = f"{carried}, n_keys long, {', '.join(f'{name} double' for name in values)}, rare array<long>"
    numbered = texts.mapInArrow(sum_common, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    partial = materialize_with_cleanup(numbered, long_rows=True)
    shipped.destroy()

    rest = (
        partial.select("row", explode("rare").alias("key"))
        .join(table.filter(~is_common), "key")
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in values)).alias("rest"))
    )
    totals = {
        name: col(name) + coalesce(col("rest")[name], lit(0.0)) for name in values
    }
    return (
        partial.drop("rare")
        .join(rest, "row", "left")
        .withColumns(totals)
        .drop("row", "rest")
    )


def _merge_counts(tallies: list[np.ndarray]) -> list[pa.RecordBatch]:
    """Merge sorted tallies, which costs far less here than a row each would in an aggregation."""
    keys, *amounts = np.concatenate(tallies, axis=1)
    order = np.argsort(keys, kind="stable")
    firsts = np.flatnonzero(run_start_mask(keys[order]))
    sums = [np.add.reduceat(amount[order], firsts) for amount in amounts]
    return pa.table(
        [keys[order[firsts]], *sums], names=["key", "uses", "count"]
    ).to_batches(2**16)


def _hot_key_condition(table: DataFrame) -> Column:
    """Selects as many of the most used keys as fit a broadcast, going by a histogram of their uses."""
    grade = floor(8 * log2("uses"))
    room = max_broadcast_bytes(table.sparkSession) // _BYTES_PER_KEY
    for highest_left, keys in sorted(
        table.groupBy(grade).count().collect(), reverse=True
    ):
        room -= keys
        if room < 0:
            return grade > highest_left
    return lit(True)
