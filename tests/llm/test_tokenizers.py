import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import WordPiece

from modelwatch.llm.arrays import to_list_array
from modelwatch.llm.corpus import get_tokenizer_path
from modelwatch.llm.piece_model import SPACE_MARK, read_piece_model
from modelwatch.llm.queries import PIECE_MODEL, word_piece_counts
from modelwatch.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from modelwatch.llm.token_counts import PieceAutomaton, count_tokens
from tests.building import make_df, write_text_file
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus,
    documents,
    prose,
    split_words,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (1, prose(1, 20_000)),
    (2, "  <s> two  spaces ▁ </s> <0x41> "),
    (3, "=" * 3000 + " " * 77),
]


@pytest.fixture(scope="module")
def model():
    return read_piece_model(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def encode(model):
    encoder = PieceEncoder(model)
    return lambda texts: to_list_array(*encoder.ids(pa.array(texts))).to_pylist()


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.text() | st.text(" ▁aeint.\r\n-=*🙂\x00", max_size=80),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_sentencepiece_on_arbitrary_text(encode, library, texts):
    assert encode(texts) == [library.encode(text) for text in texts]


def test_encoder_matches_sentencepiece_on_full_vocabulary_and_repeated_spaces(
    encode, library, model
):
    pieces = random.Random(0).sample(list(model.ids), len(model.ids))
    texts = ["".join(pieces[i : i + 4]) for i in range(0, len(pieces), 4)]
    texts += [
        " " * count + suffix
        for count in range(70)
        for suffix in ("", "the", "🙂", "\n")
    ]
    assert encode(texts) == library.encode(texts)


def test_decoder_matches_sentencepiece_on_random_ids(library, model):
    rng = random.Random(0)
    rows = [
        [rng.randrange(rng.choice([3, 262, 262, 32_000])) for _ in range(n % 9)]
        for n in range(5000)
    ]
    assert PieceDecoder(model).texts(pa.array(rows)).to_pylist() == [
        library.decode(row) for row in rows
    ]


def test_encodes_and_decodes_edge_case_rows(spark, library, model):
    expected_ids = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in ROWS
    ]
    encoded_df = encode_pieces(documents(spark, ROWS), model, begin=True, decoded=True)
    assert_rows(
        encoded_df, [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected_ids]
    )
    assert_rows(
        decode_pieces(encoded_df, model),
        [(doc_id, library.decode(ids)) for doc_id, ids in expected_ids],
    )
    missing_ids_df = make_df(
        spark,
        "doc_id long, ids array<int>",
        [(1, None), (2, []), (3, [None, *library.encode("a")])],
    )
    assert_rows(decode_pieces(missing_ids_df, model), [(1, ""), (2, ""), (3, "a")])
    assert encode_pieces(documents(spark, []), model).count() == 0


SHORT_TOKEN_SETS = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


@settings(max_examples=1000, deadline=None)
@given(
    SHORT_TOKEN_SETS,
    SHORT_TOKEN_SETS,
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=8),
)
def test_token_counts_match_wordpiece_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    pieces = [
        "[UNK]",
        *initial_pieces,
        *(f"##{piece}" for piece in continuation_pieces),
    ]
    tokenizer = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.count(word) == sum(
            token.id != 0 for token in tokenizer.tokenize(word)
        )


def test_token_counts_match_greedy_reference_on_edge_case_rows(spark, model, tmp_path):
    def count_pieces(word):
        remaining, count = SPACE_MARK + word, 0
        while remaining:
            length = max(
                (size for size in range(1, 17) if remaining[:size] in model.ids),
                default=0,
            )
            if not length or (count and remaining.startswith(SPACE_MARK)):
                return 0
            remaining, count = remaining[length:], count + 1
        return count

    doc_counts = [
        (doc_id, [count_pieces(word) for word in split_words(text)])
        for doc_id, text in ROWS
    ]
    expected = [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in doc_counts
    ]
    automaton = PieceAutomaton.from_sentencepiece_file(get_tokenizer_path(PIECE_MODEL))
    assert_rows(count_tokens(documents(spark, ROWS), automaton), expected)
    assert count_tokens(documents(spark, []), automaton).count() == 0
    assert_rows(word_piece_counts(spark, write_corpus(tmp_path, ROWS)), expected)


def test_loads_vocabulary_file_with_one_piece_per_line(tmp_path):
    automaton = PieceAutomaton.from_word_piece_file(
        write_text_file(tmp_path / "pieces.txt", "un", "##do", "##ne", "done")
    )
    assert [automaton.count(word) for word in ("undone", "done", "do")] == [3, 1, 0]
