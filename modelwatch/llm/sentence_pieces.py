"""SentencePiece BPE encoding and decoding without running the merge loop on the input text.

A piece sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
that BPE on their concatenation yields the same two pieces. Dropping the last piece of a prefix's
encoding therefore gives the encoding of a shorter prefix, and that last piece is unique. The encoder
finds it among the automaton's matches ending at each position, then backtracks to recover the ids.
"""

from __future__ import annotations

import math
import re
import sys
import weakref
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from modelwatch.llm.arrays import to_list_array, byte_view, group_sums, split_batches
from modelwatch.llm.corpus import select_texts
from modelwatch.llm.piece_model import SPACE_MARK, PieceModel

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")
_NO_MERGE = -math.inf
_CACHE_ENTRIES = 400_000
_CHARACTERS = sys.maxunicode + 1
_LONG_WORD = 200
# Larger batches benefit more from word deduplication.
_BATCH_BYTES = 6 * 1024**2


class _MergeState(NamedTuple):
    """One step in a piece's BPE merge sequence: its first and last symbols and the next merge score."""

    first: str
    last: str
    next_score: float


class _BoundedCache(dict):
    """Memoization cache for an integer function, cleared when it reaches its size limit."""

    def __init__(self, compute: Callable[[int], int]) -> None:
        self._compute = compute

    def __missing__(self, key: int) -> int:
        if len(self) >= _CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._compute(key)
        return result

    def of_each(self, keys: np.ndarray) -> np.ndarray:
        codes, unique_keys = pd.factorize(keys)
        return np.fromiter(
            map(self.__getitem__, unique_keys.tolist()), np.int64, len(unique_keys)
        )[codes]


class PieceEncoder:
    """Encodes batches of texts, processing each distinct word once per batch.

    Pieces are matched by an Aho-Corasick automaton with lazily computed transitions.
    Its state is the longest suffix of the input so far that is also a prefix of a piece.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        # A sentinel id just past the vocabulary marks the start of a word or an unknown character.
        self._none = len(model.surfaces)
        id_to_piece = {piece_id: piece for piece, piece_id in model.ids.items()}
        pieces = [id_to_piece.get(piece_id, "") for piece_id in range(self._none + 1)]
        self._lengths = np.array([len(piece) or 1 for piece in pieces])
        self._next_shorter = np.array(
            [self._longest_match(piece[1:]) for piece in pieces]
        )

        self._states = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        # Avoid a reference cycle through the caches, which would keep each task's encoder in its Python worker.
        proxy = weakref.proxy(self)
        self._transitions = _BoundedCache(partial(PieceEncoder._advance, proxy))
        self._longest = _BoundedCache(
            lambda state: proxy._longest_match(proxy._states[state])
        )
        self._stages = cache(partial(PieceEncoder._merge_alone, proxy))
        self._compatible = _BoundedCache(
            lambda pair_key: proxy._stay_apart(
                pieces[pair_key // proxy._none], pieces[pair_key % proxy._none]
            )
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per text."""
        words, words_per_text = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._encode_words(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        counts = group_sums(ids_per_word.value_lengths().to_numpy(), words_per_text)
        return ids_per_word.flatten().to_numpy(), counts

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids. Working arrays have one slot per word prefix, empty prefix first."""
        slot_counts = np.fromiter(map(len, words), np.int64) + 1
        starts = np.cumsum(slot_counts) - slot_counts
        ends = np.cumsum(slot_counts)
        code_points = np.frombuffer(
            " ".join(["", *words]).encode("utf-32-le"), np.uint32
        )
        last_pieces = np.full(len(code_points), self._none, np.int32)
        is_long = slot_counts > _LONG_WORD
        self._fill_in_step(last_pieces, code_points, starts[~is_long], ends[~is_long])
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            last_pieces[start:end] = self._table_alone(
                code_points[start + 1 : end].tolist()
            )

        is_token_end = np.zeros(len(last_pieces), bool)
        start, positions = starts, ends - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_pieces[positions]]
            start, positions = start[positions > start], positions[positions > start]

        unknown_positions = np.flatnonzero(is_token_end & (last_pieces == self._none))
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in code_points[unknown_positions].tolist()
        ]
        token_counts = is_token_end.astype(np.int32)
        token_counts[unknown_positions] = [
            len(char_bytes) for char_bytes in fallback_bytes
        ]
        ids = last_pieces.repeat(token_counts)
        ids[ids == self._none] = [
            self._model.byte_ids[byte] for byte in b"".join(fallback_bytes)
        ]
        return to_list_array(ids, group_sums(token_counts, slot_counts))

    def _fill_in_step(
        self,
        last_pieces: np.ndarray,
        code_points: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Fill in the last piece of every prefix, one character at a time, vectorised across words."""
        positions = starts + 1
        states = np.zeros_like(starts)
        while len(positions):
            states = self._transitions.of_each(
                states * _CHARACTERS + code_points[positions]
            )
            pending = positions
            candidates = self._longest.of_each(states)
            while (matched := candidates != self._none).any():
                pending = pending[matched]
                candidates = candidates[matched]
                prev_pieces = last_pieces[pending - self._lengths[candidates]].astype(
                    np.int64
                )
                is_compatible = (
                    self._compatible.of_each(prev_pieces * self._none + candidates) > 0
                )
                last_pieces[pending[is_compatible]] = candidates[is_compatible]
                pending = pending[~is_compatible]
                candidates = self._next_shorter[candidates[~is_compatible]]
            has_next = positions + 1 < ends
            positions = positions[has_next] + 1
            states = states[has_next]
            ends = ends[has_next]

    def _table_alone(self, code_points: list[int]) -> list[int]:
        """Build the last-piece table for one long word, where vectorising would be mostly overhead."""
        last_pieces, state = [self._none], 0
        for code_point in code_points:
            state = self._transitions[state * _CHARACTERS + code_point]
            candidate = self._longest[state]
            while candidate != self._none:
                if self._compatible[
                    last_pieces[-self._lengths[candidate]] * self._none + candidate
                ]:
                    break
                candidate = int(self._next_shorter[candidate])
            last_pieces.append(candidate)
        return last_pieces

    def _advance(self, transition_key: int) -> int:
        suffix = self._states[transition_key // _CHARACTERS] + chr(
            transition_key % _CHARACTERS
        )
        while self._states[state := bisect_right(self._states, suffix) - 1] != suffix:
            suffix = suffix[1:]
        return state

    def _longest_match(self, suffix: str) -> int:
        while suffix and suffix not in self._model.ids:
            suffix = suffix[1:]
        return self._model.ids.get(suffix, self._none)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check that no merge crosses the piece boundary, replaying by highest score (leftmost on ties)."""
        right_states = self._stages(right)
        if right_states[-1].first != right:
            return False
        if not left:
            return True
        left_iter = iter(self._stages(left))
        right_iter = iter(right_states)
        left_state = next(left_iter)
        right_state = next(right_iter)
        while True:
            boundary_score = self._model.scores.get(
                left_state.last + right_state.first, _NO_MERGE
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == _NO_MERGE:
                return True
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_iter)
            else:
                right_state = next(right_iter)

    def _merge_alone(self, piece: str) -> list[_MergeState]:
        symbols, states = list(piece), []
        while True:
            scores = [
                self._model.scores.get(left + right, _NO_MERGE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE:
                return states
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


class PieceDecoder:
    """Decodes lists of token ids into texts."""

    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in model.surfaces])
        self._word_starts = {
            piece_id
            for piece, piece_id in model.ids.items()
            if piece.startswith(SPACE_MARK)
        }

    def texts(self, rows: pa.ListArray) -> pa.Array:
        return pa.array(
            [
                self._text(row.values.drop_null()) if row.is_valid else ""
                for row in rows
            ],
            pa.string(),
        )

    def _text(self, row: pa.Array) -> str:
        ids = row.to_numpy()
        is_control = self._is_silent[ids]
        # Split at control ids so that bytes on either side never decode as one character.
        text = "".join(map(self._characters, np.split(ids, np.flatnonzero(is_control))))
        # Strip the leading space added during encoding.
        return (
            text[1:] if text and ids[is_control.argmin()] in self._word_starts else text
        )

    def _characters(self, ids: np.ndarray) -> str:
        data = byte_view(self._surfaces.take(ids))[0].tobytes()
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub(
                "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
            )


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    *,
    begin: bool = False,
    end: bool = True,
    decoded: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Encode each row to ``doc_id`` and ``ids`` without a shuffle, matching the SentencePiece library.

    ``begin`` and ``end`` add the BOS and EOS ids; an empty text has no other ids. ``decoded`` adds a
    column of that name with the round-tripped text, and ``keep`` lists extra columns to pass through.
    Duplicate rows and rows with a null id are preserved.

    The model must not normalise text, must support byte fallback, and must have no piece that spans words.
    """
    spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.ids)
    if spans_words or not model.keeps_text_verbatim or len(model.byte_ids) < 256:
        raise ValueError(
            "the model normalises text, lacks byte fallback or has pieces that span words"
        )
    bos_ids = np.full(int(begin), model.begin_id, np.int32)
    eos_ids = np.full(int(end), model.end_id, np.int32)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)
        for batch in split_batches(batches, _BATCH_BYTES):
            flat_ids, counts = encoder.ids(batch["text"])
            id_chunks = (
                chunk
                for row in np.split(flat_ids, np.cumsum(counts)[:-1])
                for chunk in (bos_ids, row, eos_ids)
            )
            ids = to_list_array(np.concatenate(list(id_chunks)), counts + begin + end)
            encoded = batch.drop_columns("text").append_column("ids", ids)
            yield (
                encoded.append_column("decoded", decoder.texts(ids))
                if decoded
                else encoded
            )

    texts = select_texts(documents, *(documents[name] for name in keep))
    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        encode_batches,
        f"{passthrough_ddl}, ids array<int>" + ", decoded string" * decoded,
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` to ``doc_id`` and ``text`` without a shuffle.

    Null lists, null ids and control ids produce no text. Invalid UTF-8 bytes decode to U+FFFD.
    An out-of-vocabulary id raises an error.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": decoder.texts(batch["ids"])}
            )

    typed_df = encoded.selectExpr("CAST(doc_id AS long)", "CAST(ids AS array<int>)")
    return typed_df.mapInArrow(decode_batches, "doc_id long, text string")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words, including their leading space marks, and the word count per text.

    No piece extends into the next word's leading space marks, so words can be encoded independently.
    """
    prefixed_texts = pc.if_else(
        pc.equal(texts, ""),
        "",
        pc.binary_join_element_wise("", texts.cast(pa.string()), " "),
    )
    data, offsets = byte_view(pc.replace_substring(prefixed_texts, " ", SPACE_MARK))
    first_byte, second_byte, third_byte = SPACE_MARK.encode()
    mark_offsets = np.flatnonzero(data == first_byte)
    mark_offsets = mark_offsets[
        (data[mark_offsets + 1] == second_byte) & (data[mark_offsets + 2] == third_byte)
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[mark_offsets] = True
    is_boundary[mark_offsets + 3] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.diff(np.searchsorted(boundaries, offsets))
