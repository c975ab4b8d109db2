"""Test that tasks release their memory in the Python worker."""

import gc
import weakref

import pyarrow as pa

from modelwatch.llm.piece_model import SPACE_MARK, PieceModel
from modelwatch.llm.sentence_pieces import PieceEncoder


def test_encoder_is_freed_without_cyclic_gc():
    ids = {SPACE_MARK: 0, "a": 1}
    encoder = PieceEncoder(
        PieceModel(ids, dict.fromkeys(ids, 0.0), {}, [b" ", b"a"], 0, 0, True)
    )
    assert encoder.ids(pa.array(["aa"]))[0].tolist() == [0, 1, 1]
    encoder_ref = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert encoder_ref() is None
    finally:
        gc.enable()
