import pyarrow as pa

from modelwatch.llm.arrays import BATCH_BYTES
from modelwatch.llm.corpus import limit_arrow_batch_size


def test_arrow_batch_size_is_limited_only_within_context(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    def collect_batch_sizes():
        texts = spark.range(2000, numPartitions=1).selectExpr(
            "concat(id, repeat('x', 10000)) AS text"
        )
        row_counts, byte_sizes = zip(
            *texts.mapInArrow(measure_batches, "rows long, bytes long").collect()
        )
        assert sum(row_counts) == 2000
        return byte_sizes

    with limit_arrow_batch_size(spark):
        assert max(collect_batch_sizes()) < 2.1 * BATCH_BYTES
    assert max(collect_batch_sizes()) > 4 * BATCH_BYTES
