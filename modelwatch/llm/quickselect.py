"""Distributed quickselect: find the k-th smallest key without sorting or shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, count_if, lit, struct, xxhash64

from modelwatch.scaling.scratch import materialize, scratch_scope


def kth_smallest(
    df: DataFrame, key_cols: Sequence[str], k: int, *, pivots: int = 32, seed: int = 0
) -> Column:
    """Return the ``k``-th smallest (1-based) struct of ``key_cols`` as a literal column.

    Each iteration samples random pivots and counts the rows less than and equal to each. If rank ``k``
    falls on a pivot, that pivot is returned. Otherwise only the rows between the two enclosing pivots
    are kept, about ``2 / pivots`` of them. Duplicate keys are counted separately.
    """
    row_key, remaining = struct(*key_cols), df.select(*key_cols)

    def to_literal(row: Row) -> Column:
        return struct(*map(lit, row)).cast(
            f"struct<{', '.join(map(':'.join, remaining.dtypes))}>"
        )

    with scratch_scope(df.sparkSession):
        for iteration in count():
            pivot_rows = remaining.orderBy(
                xxhash64(lit(seed), lit(iteration), row_key)
            ).take(pivots)
            if not pivot_rows:
                raise ValueError("k must lie between 1 and the number of rows")
            pivot_keys = [to_literal(row) for row in pivot_rows]
            count_exprs = [
                array(count_if(row_key < pivot), count_if(row_key == pivot))
                for pivot in pivot_keys
            ]
            pivot_counts = sorted(
                zip(remaining.agg(array(*count_exprs)).first()[0], pivot_keys),
                key=lambda pair: pair[0],
            )

            n_skipped, in_range = 0, lit(True)
            for (n_below, n_equal), pivot in pivot_counts:
                if k <= n_below:
                    in_range &= row_key < pivot
                    break
                if k <= n_below + n_equal:
                    return pivot
                n_skipped, in_range = n_below + n_equal, row_key > pivot
            remaining, k = materialize(remaining.filter(in_range)), k - n_skipped
