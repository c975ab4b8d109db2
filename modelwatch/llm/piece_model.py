"""Load the vocabulary of a SentencePiece model. The library is used only to read the model file."""

from __future__ import annotations

from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Every common normalizer changes at least one of these: upper case, a double space, a tab, a full-width letter.
_NORMALIZATION_PROBE = "A  b\t\N{FULLWIDTH LATIN SMALL LETTER C} "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary.

    ``ids`` and ``scores`` exclude byte, control and unknown pieces. ``surfaces`` holds the decoded
    bytes for every id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    keeps_text_verbatim: bool


def read_piece_model(path: str) -> PieceModel:
    processor = SentencePieceProcessor(model_file=path)
    ids, scores, byte_ids, surfaces = {}, {}, {}, []
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            byte = int(piece.strip("<>"), 16)
            byte_ids[byte] = piece_id
            surfaces.append(bytes([byte]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
            surfaces.append(piece.replace(SPACE_MARK, " ").encode())
    preserves_text = processor.normalize(
        _NORMALIZATION_PROBE
    ) == f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
    return PieceModel(
        ids,
        scores,
        byte_ids,
        surfaces,
        processor.bos_id(),
        processor.eos_id(),
        preserves_text,
    )
