from collections import Counter, defaultdict

import numpy as np
import pytest

from modelwatch.llm.mixing import apply_mixing_plan, compute_document_sizes, plan_mix
from modelwatch.llm.queries import curriculum, source_mix
from tests.building import INF, NAN, make_df
from tests.comparing import collect_sorted
from tests.conftest import cluster_sized
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus,
    documents,
    prose,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot", "hot", "hot", "hot", "Zed", "alpha", "beta", "é", "𝒳", "ﬁ", None]
ROWS = [
    (doc_id, prose(doc_id, 5 + doc_id % 13), SOURCES[doc_id % len(SOURCES)])
    for doc_id in range(1100)
]
ROWS += [(*row, "alpha") for row in EDGE_CASE_ROWS]


def make_schedules(spark, weights):
    return make_df(spark, "source string, weights array<double>", weights.items())


def test_source_targets_match_iterative_capped_allocation(spark):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    weights = dict(zip([*sorted(filter(None, sizes)), None], [5, 2, 1] * 3))
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (1.5 * sizes.total() - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if uncapped[source] * words_per_weight > 2 * sizes[source]
        }
        if not newly_capped:
            break
        capped |= newly_capped

    plan = curriculum(documents(spark, ROWS, SCHEMA)).collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (i, len(split_words(t))) for i, t, _ in ROWS
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(
            capped.get(row.source, weights[row.source] * words_per_weight)
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[row.source] - row.target) <= 17 / 2 for row in plan)


def test_source_mix_query_returns_all_rows_in_training_order(spark, tmp_path):
    mix = source_mix(spark, write_corpus(tmp_path, ROWS, "source")).collect()
    sizes = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in ROWS)
    assert Counter((row.doc_id, row.size) for row in mix) == sizes
    assert sum(row.taken for row in mix) == pytest.approx(
        1.5 * sum(row.size for row in mix), rel=0.01
    )
    positions = [
        INF if row.first_position is None else row.first_position for row in mix
    ]
    assert positions == sorted(positions)


def test_cumulative_word_counts_follow_schedules_under_both_execution_plans(spark):
    schedules = {
        "hot": [0.0, 6.0],
        "alpha": [2.0, 0.0, 0.0, 1.0],
        None: [1.0],
        "beta": [NAN, -1.0, None, INF],
        "é": [],
    }
    docs = documents(spark, ROWS, SCHEMA)
    plan = plan_mix(
        compute_document_sizes(docs),
        make_schedules(spark, schedules),
        budget=0.5,
        max_epochs=3,
    )
    samples_by_source = defaultdict(list)
    for row in plan.collect():
        samples_by_source[row.source] += [
            (position, row.size) for position in row.positions
        ]
    assert {source for source, samples in samples_by_source.items() if samples} == {
        "hot",
        "alpha",
        None,
    }

    grid = np.linspace(0, 1, 3001)
    rates = {
        name: np.interp(grid, np.linspace(0, 1, len(schedules[name])), schedules[name])
        for name in ("hot", "alpha", None)
    }
    words_per_rate = (
        0.5
        * sum(len(split_words(text)) for _, text, _ in ROWS)
        / sum(map(sum, rates.values()))
    )
    for source, rate in rates.items():
        for cutoff in (0.1, 0.3, 0.5, 0.8, 1.0):
            cumulative_words = sum(
                size
                for position, size in samples_by_source[source]
                if position <= cutoff
            )
            assert cumulative_words == pytest.approx(
                words_per_rate * rate[grid <= cutoff].sum(), abs=12
            )

    with cluster_sized(spark):
        cluster_plan = plan_mix(
            compute_document_sizes(docs.repartition(7)),
            make_schedules(spark, schedules),
            budget=0.5,
            max_epochs=3,
        )
    assert collect_sorted(cluster_plan) == collect_sorted(plan)


def test_apply_mixing_plan_orders_by_position_and_preserves_columns(spark):
    docs = documents(spark, ROWS, SCHEMA)
    plan = curriculum(docs)
    positions_by_id = defaultdict(list)
    for row in plan.collect():
        positions_by_id[row.doc_id] = sorted(
            positions_by_id[row.doc_id] + row.positions
        )
    ordered_df = apply_mixing_plan(docs, plan)
    assert ordered_df.columns == docs.columns
    positions = [positions_by_id[row.doc_id].pop(0) for row in ordered_df.collect()]
    assert positions == sorted(positions) and not any(positions_by_id.values())


def test_preserves_extra_column_values_of_otherwise_identical_rows(spark):
    rows = [(1, prose(0, 200_000), "web", lang) for lang in ("en", "de")]
    docs = documents(spark, rows, f"{SCHEMA}, lang string")
    sampled_langs = [
        lang
        for (lang,) in collect_sorted(apply_mixing_plan(docs, curriculum(docs)), "lang")
    ]
    assert len(sampled_langs) == 3 and set(sampled_langs) == {"en", "de"}


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_has_zero_allocation(spark, rows):
    assert collect_sorted(
        curriculum(documents(spark, rows, SCHEMA)), "target", "taken"
    ) == [(0.0, 0)] * len(rows)
