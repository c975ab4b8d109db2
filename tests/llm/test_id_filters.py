from modelwatch.llm.id_filters import split_by_id_filter, with_ids, without_ids
from modelwatch.scaling.joins import LookupTable
from tests.comparing import assert_rows
from tests.conftest import cluster_sized
from tests.llm.corpora import EDGE_CASE_ROWS, documents


def test_id_filters_are_exact_above_broadcast_limit(spark):
    filter_ids = [906, 906, None, -5, 12345]
    docs = documents(spark, EDGE_CASE_ROWS)
    ids_df = documents(spark, [(doc_id, "") for doc_id in filter_ids])
    with cluster_sized(spark):
        for filter_fn, keep_matches in ((with_ids, True), (without_ids, False)):
            expected = [
                row for row in EDGE_CASE_ROWS if (row[0] in filter_ids) == keep_matches
            ]
            assert_rows(filter_fn(docs, ids_df).select("doc_id", "text"), expected)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).toDF("doc_id")
    candidates_df, unmatched_df = split_by_id_filter(
        df, LookupTable(df.filter("doc_id < 10000"))
    )
    assert candidates_df.filter("doc_id < 10000").count() == 10_000
    assert unmatched_df.count() == 100_000 - candidates_df.count() > 86_000
