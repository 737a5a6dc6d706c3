"""Tests that PieceCodec encoding and decoding exactly match the sentencepiece library."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan, df_from_tuples, collect_values
from tracklytics.llm.sentence_pieces import (
    EncodingMismatch,
    PieceCodec,
    decode_pieces,
    encode_pieces,
    sentence_piece_digests,
)
from tracklytics.llm.tables import read_documents, tokenizer_file
from tracklytics.llm.word_cache import WordCache, pack_ids


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def codec(model) -> PieceCodec:
    return PieceCodec(Path(model).read_bytes())


def round_trip(processor, text: str | None) -> tuple[bytes, str]:
    ids = processor.encode(text or "", add_bos=True, add_eos=True)
    return np.array(ids, "<u4").tobytes(), processor.decode(ids)


@given(st.lists(st.text() | st.text(" ▁\n\rathein=.é😀"), min_size=1, max_size=5))
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(pa.array(texts), False, False) == pack_ids(
        library.encode(texts)
    )


@given(
    st.lists(st.lists(st.integers(0, 300) | st.sampled_from([1, 2, 28705])), min_size=1)
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    assert codec.decode(pack_ids(id_lists)).to_pylist() == list(
        map(library.decode, id_lists)
    )


def build_small_model() -> bytes:
    """Build a serialized test model with a few BPE merges (two tied) and no byte fallback."""

    def encode_field(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    def encode_piece(text: str, score: float = 0, piece_type: int = 1) -> bytes:
        text_and_score = (
            encode_field(0x0A, text.encode())
            + b"\x15"
            + np.array(score, "<f4").tobytes()
        )
        return encode_field(0x0A, text_and_score + bytes([0x18, piece_type]))

    scores = {
        "ab": -1,
        "ba": -1,
        "▁a": -2,
        "aba": -3,
        "ax": -4,
        **dict.fromkeys("▁abc", -5),
    }
    special_pieces = (
        encode_piece("<unk>", piece_type=2)
        + encode_piece("<s>", piece_type=3)
        + encode_piece("</s>", piece_type=3)
    )
    bpe_trainer_spec = encode_field(0x12, b"\x18\x02")
    return (
        special_pieces
        + b"".join(map(encode_piece, scores, scores.values()))
        + bpe_trainer_spec
    )


@given(st.lists(st.text("aabbc xy😀"), min_size=1, max_size=5))
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_round_trip_matches_sentencepiece_without_byte_fallback(texts):
    model = build_small_model()
    processor = SentencePieceProcessor(model_proto=model)
    actual = PieceCodec(model).round_trip(pa.array(texts), True, True).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        round_trip(processor, text) for text in texts
    ]


def test_encodes_edge_case_and_duplicate_texts_without_shuffle(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, "<s> <unk></s>", " " * 70, "again", "again"]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, texts), "ids", "decoded"), model
    )
    expected = [
        (doc_id, *round_trip(library, text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_values(encoded_df, "doc_id", "ids", "decoded") == expected
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encode_pieces(documents(spark, []), model).collect() == []


def test_decodes_stored_ids(spark, model, library):
    stored_df = df_from_tuples(
        spark, [(round_trip(library, " naïve 🚲")[0],), (None,)], "ids binary"
    )
    assert collect_values(decode_pieces(stored_df, model), "text") == ["", " naïve 🚲"]


def test_digests_match_sentencepiece_output(spark, sample_dir, library):
    expected = []
    for doc_id, text in collect_values(
        read_documents(spark, sample_dir), "doc_id", "text"
    ):
        ids, decoded = round_trip(library, text)
        digests = (sha256(raw).hexdigest() for raw in (ids, decoded.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    result_df = sentence_piece_digests(spark, sample_dir)
    assert (
        collect_values(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_detects_encoding_mismatch_anywhere_in_batch(model):
    codec = PieceCodec(Path(model).read_bytes())
    del codec._costs["▁the"]
    with pytest.raises(EncodingMismatch):
        codec.round_trip(pa.array(["fine", "but not the second"]), True, True)


def test_full_cache_stays_bounded_and_encodes_correctly():
    cache = WordCache(lambda words: [[int(word)] for word in words], capacity=10)
    for start in range(0, 100, 4):
        numbers = [0, *range(start, start + 8)]
        encoded = cache.encode_texts(pa.array(map(str, numbers)), np.array([0, 9]))
        assert encoded == pack_ids([numbers])
        assert len(cache._known) < 20
