"""Linear-time WordPiece token counting without materialising the tokens.

Naive greedy longest-match tokenisation rescans a word after every piece. The automaton from Song et
al., "Fast WordPiece Tokenization" (2021), reads each character once: when the vocabulary trie has
no matching edge, it pops the completed pieces and follows a failure link to the node for the
remaining suffix. Only the number of popped pieces is stored.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from modelwatch.llm.arrays import split_batches
from modelwatch.llm.corpus import WORD_PATTERN, select_texts
from modelwatch.llm.piece_model import SPACE_MARK, read_piece_model

_WORD_START, _MID_WORD = 0, 1
_CACHED_WORDS = 2**18
_COUNTS = ("n_words", "n_tokens", "n_unknown")


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_MID_WORD, piece) for piece in continuation_pieces if piece
        }
        nodes = range(len(self._children))
        self._failure: list[int | None] = [
            _MID_WORD if node in terminal_nodes else None for node in nodes
        ]
        self._popped = [int(node in terminal_nodes) for node in nodes]

        queue = deque([_MID_WORD, _WORD_START])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node not in terminal_nodes:
                    self._link(parent, character, node)
                queue.append(node)

    @classmethod
    def from_word_piece_file(
        cls, path: str, subword_prefix: str = "##"
    ) -> PieceAutomaton:
        """Load a vocabulary with one piece per line, where ``subword_prefix`` marks continuation pieces."""
        pieces = [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
        continuations = [
            piece.removeprefix(subword_prefix)
            for piece in pieces
            if piece.startswith(subword_prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(subword_prefix)],
            continuations,
        )

    @classmethod
    def from_sentencepiece_file(cls, path: str) -> PieceAutomaton:
        """Load a model whose word-initial pieces start with a space mark. A bare mark is an empty initial piece."""
        pieces = read_piece_model(path).scores
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(SPACE_MARK)]
        return cls(
            initial_pieces,
            [piece for piece in pieces if not piece.startswith(SPACE_MARK)],
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenise it."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = failure_links[node]
                if node is None:
                    return 0
            node = children[node][character]
        while node != _MID_WORD:
            n_pieces = n_pieces + pop_counts[node]
            node = failure_links[node]
            if node is None:
                return 0
        return n_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, parent: int, character: str, node: int) -> None:
        """Set a node's failure link and pop count by following its parent's links until ``character`` matches."""
        pop_count = self._popped[parent]
        fallback = self._failure[parent]
        while fallback is not None and character not in self._children[fallback]:
            pop_count = pop_count + self._popped[fallback]
            fallback = self._failure[fallback]
        if fallback is not None:
            self._popped[node], self._failure[node] = (
                pop_count,
                self._children[fallback][character],
            )


def count_tokens(
    documents: DataFrame, automaton: PieceAutomaton, *, word_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row without a shuffle.

    Words are matches of ``word_pattern``, with no length limit. A word that cannot be tokenised counts
    as one unknown token. Texts without words get zero counts. Duplicate rows and rows with a null id
    are preserved.
    """
    find_words = re.compile(word_pattern).findall

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_pieces = lru_cache(_CACHED_WORDS)(automaton.count)

        def compute_counts(text: str) -> tuple[int, int, int]:
            histogram = Counter(map(count_pieces, find_words(text)))
            return (
                histogram.total(),
                sum(max(n, 1) * freq for n, freq in histogram.items()),
                histogram[0],
            )

        for batch in split_batches(batches):
            columns = zip(*map(compute_counts, batch["text"].to_pylist()), strict=True)
            yield pa.record_batch(
                [batch["doc_id"], *map(pa.array, columns)], names=["doc_id", *_COUNTS]
            )

    return select_texts(documents).mapInArrow(
        process_batches, ", ".join(f"{name} long" for name in ("doc_id", *_COUNTS))
    )
