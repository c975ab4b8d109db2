"""Compare champion selection with a sequential reference when speculative passes do not converge."""

import math
import random

import pytest

from modelwatch.operators import succession
from modelwatch.operators.votes import Plurality
from modelwatch.scaling.chains import traverse_chains
from modelwatch.session import MIN_SLICE_ROWS
from tests.building import make_df, metrics
from tests.comparing import assert_rows
from tests.conftest import session_settings

VERSIONS_SCHEMA = "model_name string, version_no long, metrics map<string,double>"
# A voting cycle: each entry beats the previous one, and the first beats the last.
CYCLIC_METRICS = [metrics(1, 2, 3, 0), metrics(2, 3, 1, 0), metrics(3, 1, 2, 0)]


def select_champions_sequentially(candidates_by_model, initial_champions):
    for model, candidates in candidates_by_model.items():
        champion = initial_champions.get(model)
        for version_no, scores in enumerate(candidates, start=3):
            yield model, version_no, champion and champion[0]
            margins = (
                [scores[name] - champion[1][name] for name in scores]
                if champion
                else [1]
            )
            if sum(margin > 0 for margin in margins) > sum(
                margin < 0 for margin in margins
            ):
                champion = (version_no, scores)


def assert_matches_sequential(
    spark, candidates_by_model, initial_champions, block_size
):
    rows = [
        (m, n, s)
        for m, scores in candidates_by_model.items()
        for n, s in enumerate(scores, start=3)
    ]
    champions_df = make_df(
        spark,
        VERSIONS_SCHEMA,
        [(model, *champion) for model, champion in initial_champions.items()],
    )
    with session_settings(spark, {MIN_SLICE_ROWS: 10 * block_size}):
        resolved_df = succession.resolve_champions(
            make_df(spark, VERSIONS_SCHEMA, rows), champions_df, Plurality().promotes
        )
    assert_rows(
        resolved_df.drop("champion_metrics"),
        list(select_champions_sequentially(candidates_by_model, initial_champions)),
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the arguments of each block evaluation pass."""
    calls, evaluate_blocks = [], succession._played
    monkeypatch.setattr(
        succession,
        "_played",
        lambda *args: calls.append(args) or evaluate_blocks(*args),
    )
    return calls


def test_cyclic_votes_resolve_in_logarithmic_passes(spark, passes):
    # In reverse cycle order every second candidate wins, giving two champion chains that never merge.
    num_blocks, block_size = 256, 3
    candidates_by_model = {
        "circle": [CYCLIC_METRICS[-i % 3] for i in range(num_blocks * block_size)]
    }
    assert_matches_sequential(spark, candidates_by_model, {}, block_size)
    assert (
        succession._GUESSES
        < len(passes)
        <= succession._GUESSES + math.log2(num_blocks) + 1
    )


def test_doubling_matches_sequential_for_varied_histories(spark, monkeypatch):
    monkeypatch.setattr(succession, "_GUESSES", 1)
    rng = random.Random(3)
    candidates_by_model = {
        "random": [metrics(*(rng.randint(1, 4) for _ in range(4))) for _ in range(50)],
        "circle": [rng.choice(CYCLIC_METRICS) for _ in range(50)],
        "rising": [metrics(i) for i in range(30)],
        "falling": [metrics(-i) for i in range(50)],
        "teeth": [metrics(100 * (i // 17) - i % 17) for i in range(50)],
        "unbeaten": [metrics(1)] * 20,
        "single": [metrics(1)],
    }
    assert_matches_sequential(
        spark,
        candidates_by_model,
        {"circle": (2, CYCLIC_METRICS[0]), "unbeaten": (1, metrics(9))},
        block_size=7,
    )


def test_chain_traversal_ignores_incoming_branches(spark):
    edges = [("a", node, node + 2) for node in range(20)] + [
        ("a", -node, 8) for node in range(1, 30)
    ]
    start_nodes_df = make_df(
        spark, "name string, node long", [("a", 4), ("b", 0), (None, 0)]
    )
    reachable_df = traverse_chains(
        start_nodes_df,
        make_df(spark, "name string, node long, next long", [*edges, (None, 0, 7)]),
        ["name"],
    )
    assert_rows(
        reachable_df,
        [*(("a", node) for node in range(4, 21, 2)), ("b", 0), (None, 0), (None, 7)],
    )
