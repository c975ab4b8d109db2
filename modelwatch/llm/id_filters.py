"""Semi-joins and anti-joins of wide rows against an id list, with minimal shuffling.

An id list within the broadcast limit needs no shuffle. For a larger list, a Bloom filter is broadcast
instead, and only the rows that pass it are shuffled for the join with the full list. The result is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from modelwatch.llm.corpus import materialize_with_cleanup
from modelwatch.scaling.joins import LookupTable
from modelwatch.session import max_broadcast_bytes

# Size of the bitmaps produced by Spark's bitmap_construct_agg.
_PAGE_BYTES = 4096
_BITS_PER_ID = 32


def with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, using null-safe equality."""
    id_lookup = LookupTable(ids.select("doc_id"))
    candidates = (
        rows if id_lookup.fits_broadcast else split_by_id_filter(rows, id_lookup)[0]
    )
    return id_lookup.attach(candidates, ["doc_id"], "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, the complement of ``with_ids``."""
    id_lookup = LookupTable(ids.select("doc_id"))
    if id_lookup.fits_broadcast:
        return id_lookup.attach(rows, ["doc_id"], "left_anti")
    candidates, unmatched = split_by_id_filter(rows, id_lookup)
    return unmatched.union(id_lookup.attach(candidates, ["doc_id"], "left_anti"))


def split_by_id_filter(
    rows: DataFrame, id_lookup: LookupTable
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a Bloom filter, without shuffling them.

    The false positive rate is about 1 / ``_BITS_PER_ID``. The filter size is capped at half the
    broadcast limit (with a minimum of one page), so the rate rises for lists that exceed the cap.
    """
    page_bits = 8 * _PAGE_BYTES
    max_pages = max_broadcast_bytes(rows.sparkSession) // (2 * _PAGE_BYTES)
    num_pages = max(
        1, min(math.ceil(id_lookup.count * _BITS_PER_ID / page_bits), max_pages)
    )
    page = pmod(shiftright(xxhash64("doc_id"), 32), lit(num_pages))
    bit = pmod(xxhash64("doc_id"), lit(page_bits))
    bitmaps = materialize_with_cleanup(
        id_lookup.rows.groupBy(page.alias("_page")).agg(
            bitmap_construct_agg(bit).alias("_bits")
        )
    )

    byte = conv(
        F.hex(substring("_bits", (bit / 8).cast("int") + 1, lit(1))), 16, 10
    ).cast("int")
    is_set = getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    joined = rows.join(broadcast(bitmaps), page == col("_page"), "left")
    return joined.filter(is_set).drop(*bitmaps.columns), joined.filter(~is_set).drop(
        *bitmaps.columns
    )
