from itertools import groupby

import pytest

from modelwatch.llm.passage_index import PassageIndex
from tests.comparing import assert_rows
from tests.conftest import SimulatedCrash
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.llm.test_repeated_spans import reference_duplicate_mask

LENGTH = 100
FIRST, SECOND, THIRD = (prose(seed, 40) for seed in range(3))
BATCHES = [
    [(1, f"{prose(10, 30)}<{FIRST}>"), (2, prose(11, 50)), *EDGE_CASE_ROWS],
    [(3, f"[{FIRST}]{prose(12, 30)}"), (4, f"{SECOND}|{prose(13, 30)}")],
    [(5, f"{THIRD}?"), (None, prose(11, 50))],
    [
        (6, f"({SECOND}){prose(14, 30)}{THIRD[50:250]}"),
        (7, prose(10, 30)[: LENGTH // 2]),
    ],
]


def reference_last_batch_spans(batches: list[list[tuple]]) -> list[tuple]:
    """Return the last batch's duplicate spans by counting every byte window across all batches."""
    rows = [row for batch in batches for row in batch]
    masks = reference_duplicate_mask(
        [(text or "").encode() for _, text in rows], LENGTH
    )
    spans = []
    for (doc_id, _), mask in list(zip(rows, masks))[-len(batches[-1]) :]:
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(mask)), mask.__getitem__)
            if is_duplicate
        )
        spans += [(doc_id, run[0], run[-1] + 1) for run in runs]
    return spans


def test_detects_duplicates_across_batches_during_level_compaction(spark, output):
    level_counts = []
    for batch_no, batch in enumerate(BATCHES):
        index = PassageIndex(spark, output, LENGTH)
        expected = reference_last_batch_spans(BATCHES[: batch_no + 1])
        assert expected
        assert_rows(index.add(documents(spark, batch)).drop("text_hash"), expected)
        level_counts.append(len(index.levels()))
    assert level_counts == [1, 1, 2, 1]


def test_add_is_idempotent_after_crash_or_replay(spark, output, monkeypatch):
    index = PassageIndex(spark, output, LENGTH)
    docs = documents(spark, [(1, FIRST)])
    original_write = PassageIndex._write

    def crash_on_spans_write(self, rows, table, folder):
        if table == "spans":
            raise SimulatedCrash
        return original_write(self, rows, table, folder)

    assert index.add(documents(spark, [])).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PassageIndex, "_write", crash_on_spans_write)
        index.add(docs, batch_no=1)
    assert (
        index.add(docs, batch_no=1).isEmpty() and index.add(docs, batch_no=1).isEmpty()
    )
    with pytest.raises(ValueError, match="is 2, not 3"):
        index.add(docs, batch_no=3)
    with pytest.raises(ValueError, match="min_bytes=100"):
        PassageIndex(spark, output).add(docs)
