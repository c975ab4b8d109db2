"""Check lookup table size estimates from Parquet footers against sizes measured from the rows."""

import duckdb
from pyspark.sql.functions import array_repeat, lit, repeat, struct

from modelwatch.filesystem import read_parquet_stats
from modelwatch.scaling import joins
from modelwatch.scaling.joins import LookupTable
from modelwatch.session import MAX_BROADCAST_BYTES
from tests.conftest import session_settings


def test_small_lookup_table_triggers_only_write_job(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small_lookups")
    try:
        tables = [LookupTable(spark.range(count)) for count in (0, 5)]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [(table.count, table.fits_broadcast) for table in tables] == [
        (0, True),
        (5, True),
    ]
    assert len(sc.statusTracker().getJobIdsForGroup("small_lookups")) <= len(tables)


def test_footer_estimate_never_allows_oversized_broadcast(spark):
    compressible = repeat(lit("\x01"), 1000)
    nested = array_repeat(struct(lit(-1 / 3e300).alias("long_name" * 20)), 50)
    for column in (compressible, nested):
        df = spark.range(200, numPartitions=2).select(column.alias("value"))
        count, size = joins._measure_size(df)
        for limit in (size - 1, size):
            with session_settings(spark, {MAX_BROADCAST_BYTES: limit}):
                table = LookupTable(df)
            assert (table.count, table.fits_broadcast) == (count, limit == size)


def test_read_parquet_stats_returns_decoded_sizes_or_none(spark, tmp_path):
    df = spark.range(10, numPartitions=1).selectExpr(
        "id", "array('é', NULL, 'abc') AS texts"
    )
    stats_path = str(tmp_path / "with sizes")
    no_stats_path = str(tmp_path / "without.parquet")
    df.write.parquet(stats_path)
    duckdb.sql("SELECT 'abc' AS text").write_parquet(no_stats_path)
    for path, expected in ((stats_path, (10, 40, 50)), (no_stats_path, None)):
        assert [
            read_parquet_stats(spark, file)
            for file in spark.read.parquet(path).inputFiles()
        ] == [expected]
