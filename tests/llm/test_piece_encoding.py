import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from garrigue.llm.piece_encoding import Codec, SuffixArray, decode_pieces, encode_pieces
from garrigue.llm.piece_model import (
    DEFAULT_MODEL,
    FOLDER_VARIABLE,
    load_model,
    parse_model,
)
from garrigue.llm.queries import sentencepiece_ids
from tests.llm.corpus import (
    documents,
    load_input_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_tuples

MODEL_FILE = Path(os.environ[FOLDER_VARIABLE]) / DEFAULT_MODEL


@pytest.fixture(scope="module")
def model():
    return parse_model(MODEL_FILE.read_bytes())


@pytest.fixture(scope="module")
def codec(model):
    return Codec(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


def build_unigram_model_file(piece_scores):
    """Return the protobuf bytes of a small unigram model with synthetic piece scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece, score, piece_type):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    special_pieces = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries = [
        *special_pieces,
        *((piece, score, 1) for piece, score in piece_scores.items()),
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    return (
        b"".join(encode_piece(*entry) for entry in entries)
        + byte_fallback
        + keep_spaces
    )


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, data_dir, library
):
    expected = [
        (doc_id, ids := library.encode(text), len(ids), True)
        for doc_id, text in sorted(
            load_input_rows(data_dir, "documents", "doc_id", "text")
        )
    ]
    assert collect_tuples(sentencepiece_ids(spark, data_dir)) == expected


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\nthe-=.in日本", max_size=80), max_size=20))
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = {
        *"ab▁",
        *("".join(rng.choices("abc▁", k=rng.randint(2, 5))) for _ in range(90)),
    }
    scores = {
        piece: -rng.randrange(1 << 10, 1 << 14) / 1024 for piece in sorted(pieces)
    }
    model_bytes = build_unigram_model_file(scores)
    unigram_codec = Codec(parse_model(model_bytes))
    reference = SentencePieceProcessor(model_proto=model_bytes)
    texts = ["".join(rng.choices("aabb é", k=rng.randint(0, 30))) for _ in range(300)]
    ids = unigram_codec.encode(pa.array(texts))
    assert unigram_codec.decode(ids).to_pylist() == texts
    for actual, expected in zip(ids.to_pylist(), reference.encode(texts)):
        assert sum(map(reference.get_score, actual)) == sum(
            map(reference.get_score, expected)
        )


def test_rejects_lossy_model():
    with pytest.raises(ValueError, match="leave the text"):
        parse_model(build_unigram_model_file({"a": -1})[:-1] + b"\x01")


def test_suffix_array_finds_all_occurrences_within_words():
    symbols = np.random.default_rng(0).choice([1, 2, 300], 500)
    index = SuffixArray(symbols, np.arange(500) // 50 * 50 + 50, depth=3)
    patterns = np.array([[1, 0, 0], [300, 2, 0], [2, 2, 2], [1, 7, 0]])
    for pattern, offset, count in zip(patterns, *index.find(patterns)):
        unpadded = pattern[pattern > 0].tolist()
        starts = (i for i in range(500) if i % 50 + len(unpadded) <= 50)
        expected = [
            i for i in starts if symbols[i : i + len(unpadded)].tolist() == unpadded
        ]
        assert sorted(index.positions[offset : offset + count]) == expected


def test_handles_edge_case_rows_and_column_name_collisions(spark, library):
    long_texts = [
        generate_text(300_000, 1),
        "a" * 40_000,
        " " * 9_000,
        "日本語" * 30_000,
    ]
    texts = [None, "", " ", "<s> </s> <unk> <0x41>", "🔥\x00𝒳 ﬁ", *long_texts]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    input_df = with_clashing_columns(documents(spark, rows), "token_ids", "round_trips")
    model = load_model(spark, str(MODEL_FILE))
    encoded_df = encode_pieces(input_df, model)
    decoded_df = decode_pieces(encoded_df, model)
    assert collect_tuples(decoded_df.drop("token_ids")) == collect_tuples(
        input_df.drop("token_ids")
    )
    for row in encoded_df.collect():
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
    assert encode_pieces(documents(spark, []), model).isEmpty()


def test_decodes_special_and_invalid_token_ids_without_error(codec, library):
    hello_ids = library.encode("hello")
    ids = pa.array(
        [
            [1, *hello_ids, 2],
            [None, -5, *hello_ids, 10**6],
            [0],
            [library["<0xE2>"]],
            [],
            None,
        ]
    )
    assert codec.decode(ids).to_pylist() == ["hello", "hello", "⁇ ", "�", "", None]
