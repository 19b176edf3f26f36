"""Tests for tokenization with offsets, checked against the sentencepiece library on full texts."""

from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_records,
    get_physical_plan,
)
from tests.support import sort_rows, rows
from wireloom.llm import dataset
from wireloom.llm import sentence_pieces as pieces

# Whitespace variants, ligatures, Hangul jamo, and full-width, combining, control and rare characters.
TEXT_FRAGMENTS = [
    *" \t\n　▁ab1.éﬁＡ①㍿´ｶﾞ́각\0\1�🙂𒀀",
    "  ",
    "e",
    " the",
    "<s>",
    "ﬁ①",
]


def field(number: int, value: int | bytes) -> bytes:
    return (
        bytes([number << 3, value])
        if isinstance(value, int)
        else bytes([number << 3 | 2, len(value)]) + value
    )


def encode_user_defined_piece(text: str) -> bytes:
    return field(
        pieces.PIECES,
        field(pieces.PIECE_TEXT, text.encode())
        + field(pieces.PIECE_TYPE, pieces.USER_DEFINED),
    )


def encode_normalizer_spec(
    rule_name: str, add_dummy_prefix: bool, remove_extra_whitespaces: bool
) -> bytes:
    model_proto = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True
    ).serialized_model_proto()
    whitespace_fields = field(pieces.ADD_SPACE, add_dummy_prefix) + field(
        pieces.SQUEEZE_SPACES, remove_extra_whitespaces
    )
    return model_proto + field(pieces.NORMALIZER, whitespace_fields)


# Each variant is appended to the serialized public model, whose own character map is empty.
MODEL_VARIANTS = {
    "as published": lambda: b"",
    "rewriting and squeezing": lambda: encode_normalizer_spec("nmt_nfkc", True, True),
    "case folding": lambda: encode_normalizer_spec("nfkc_cf", False, False),
    "pieces of the user": lambda: encode_normalizer_spec("nmt_nfkc", True, False)
    + encode_user_defined_piece("ﬁ①")
    + encode_user_defined_piece("a▁b"),
}


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def both(request):
    model_proto = (
        Path(dataset.get_piece_model_path()).read_bytes()
        + MODEL_VARIANTS[request.param]()
    )
    return pieces.SentencePieceCodec(model_proto), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_and_offsets_match_sentencepiece(both, texts):
    codec, processor = both
    for text, (ids, offsets) in zip(
        texts, codec.encode([text.encode() for text in texts]), strict=True
    ):
        assert ids.tolist() == processor.encode(text)
        assert (
            list(zip(offsets, offsets[1:]))
            == processor.encode_as_offset_mapping(text.encode())["offsets"]
        )


def test_normalized_token_offsets_map_to_source_text():
    codec = pieces.SentencePieceCodec(
        Path(dataset.get_piece_model_path()).read_bytes()
        + encode_normalizer_spec("nmt_nfkc", True, True)
    )
    source = "  ｔｈｅ \t ﬁrst ".encode()
    ((ids, offsets),) = codec.encode([source])
    assert codec.decode(ids.tolist()) == "the first"
    assert [source[begin:end].decode() for begin, end in zip(offsets, offsets[1:])] == [
        "ｔｈｅ",
        " \t ﬁrst",
    ]


def test_edge_case_rows_round_trip_exactly(spark):
    model_path = dataset.get_piece_model_path()
    tokens_df = pieces.tokenize(
        make_documents_df(spark, make_edge_case_records()), model_path
    )
    assert get_physical_plan(tokens_df).count("ArrowEvalPython") == 1
    result = tokens_df.withColumn(
        "again", pieces.detokenize("ids", model_path)
    ).toArrow()
    expected = [
        (
            doc_id,
            text.decode(errors="replace") if isinstance(text, bytes) else text or "",
        )
        for doc_id, text in make_edge_case_records()
    ]
    assert (
        rows(result, "doc_id", "decoded")
        == rows(result, "doc_id", "again")
        == sort_rows(expected)
    )
    processor = SentencePieceProcessor(model_file=model_path)
    for text, ids, offsets in rows(result, "decoded", "ids", "offsets"):
        assert ids == processor.encode(text)
        assert (len(offsets), offsets[0], offsets[-1]) == (
            len(ids) + 1,
            0,
            len(text.encode()),
        )
        assert (np.diff(offsets) >= 0).all()


def test_null_ids_decode_to_empty_string_and_empty_input_returns_no_rows(spark):
    ids_df = spark.sql("select * from values (null), (array(null::int)) as lists(ids)")
    assert rows(
        ids_df.select(pieces.detokenize("ids", dataset.get_piece_model_path()))
    ) == [("",), ("",)]
    assert (
        rows(
            pieces.tokenize(
                make_documents_df(spark, []), dataset.get_piece_model_path()
            )
        )
        == []
    )
