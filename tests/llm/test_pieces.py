from __future__ import annotations

import itertools
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from duebook.llm.queries import (
    PIECE_MODEL,
    read_corpus_table,
    sentence_pieces,
    get_tokenizer_path,
)
from duebook.llm.tokens.piece_model import PieceModel
from duebook.llm.tokens.piece_search import PieceSegmenter
from duebook.llm.tokens.pieces import (
    decode_ids,
    decode_pieces,
    encode_and_verify,
    encode_pieces,
    encode_texts,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def search():
    return PieceSegmenter(
        PieceModel(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    )


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """A model file made up for the test: an unknown piece, then ``scores``. It has no byte fallback."""

    def sized(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    def piece(text: str, score: float, kind: int) -> bytes:
        return sized(
            0x0A,
            sized(0x0A, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    return piece("<unk>", 0, 2) + b"".join(
        piece(text, score, 1) for text, score in scores.items()
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("aeinrst=-.  \n\r▁é中😀", max_size=60) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_the_search_finds_the_pieces_of_the_merges(search, library, texts):
    ids = encode_texts(search, pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decode_ids(search, ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_runs_of_one_character_break_ties_like_the_library(search, library):
    texts = [
        f"a{character * length}b" for character in " =-a" for length in range(1, 70)
    ]
    assert encode_texts(search, pa.array(texts)).to_pylist() == library.encode(texts)


def test_the_search_finds_the_most_probable_pieces_of_a_unigram_model():
    chance = random.Random(0)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in itertools.product("abc", repeat=size)
    ]
    pieces = ["▁", *stems, *[f"▁{stem}" for stem in stems[::2]]]
    # Multiples of 1/64 add up exactly, in the library's single precision as well.
    content = make_unigram_model(
        {piece: -chance.randint(64, 640) / 64 for piece in pieces}
    )
    texts = ["".join(chance.choices("aabbcc  x\n", k=40)) for _ in range(200)]
    found = encode_texts(PieceSegmenter(PieceModel(content)), pa.array(texts))
    assert found.to_pylist() == SentencePieceProcessor(model_proto=content).encode(
        texts
    )


def test_a_piece_may_span_words():
    search = PieceSegmenter(
        PieceModel(make_unigram_model({"a": -1.0, "▁": -1.0, "a▁a": -1.0}))
    )
    assert encode_texts(search, pa.array(["a a"])).to_pylist() == [[2, 3]]


def test_a_model_of_another_kind_is_refused():
    as_word_model = b"\x12\x02\x18\x03"
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(make_unigram_model({"a": -1.0}) + as_word_model)


def test_each_node_of_the_trie_is_scored_once(search):
    fresh, scored = PieceSegmenter(search.model), []
    fresh._advance = lambda *node: scored.append(node) or search._advance(*node)
    words = ["walking", "walk", "talk", "walked", "walking", "walker"]
    for _ in range(2):
        encode_texts(fresh, pa.array([" ".join(words)] * 3))
    assert len(scored) == len(
        {f" {word}"[:end] for word in words for end in range(1, len(word) + 2)}
    )


def test_decoding_odd_ids(search):
    lists = pa.array(
        [None, [], [1, 2], [0], [-1], [10**6], [None], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert decode_ids(search, lists).to_pylist() == ["", "", "", *["⁇ "] * 4, "�"]


def test_odd_rows_make_the_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 20_000), "twice", "twice"]
    model = get_tokenizer_path(PIECE_MODEL)
    table = (
        make_documents(spark, texts)
        .withColumns({"ids": F.lit("taken"), "decoded": F.lit(1)})
        .coalesce(2)
    )
    rows = collect_by_id(decode_pieces(encode_pieces(table, model), model))
    assert [(rows[at].ids, rows[at].decoded) for at in range(len(texts))] == [
        (library.encode(text or ""), text or "") for text in texts
    ]


def test_verifying_finds_the_one_character_that_does_not_come_back(spark):
    rows = encode_and_verify(
        make_documents(spark, [None, "a b", "a\u2581b"]).coalesce(1),
        get_tokenizer_path(PIECE_MODEL),
    )
    assert [row.round_trip for row in rows.collect()] == [True, True, False]


def test_the_query_equals_the_library_and_encodes_once(spark, library, small_dir):
    result = sentence_pieces(spark, small_dir)
    texts = collect_by_id(read_corpus_table(spark, small_dir, "documents"))
    assert (
        get_executed_plan(result).count("_there_and_back(")
        == get_executed_plan(result).count("EvalPython")
        == 1
    )
    assert {row.doc_id: (row.ids, row.round_trip) for row in result.collect()} == {
        doc_id: (library.encode(row.text), True) for doc_id, row in texts.items()
    }
