"""Test that batch encoding of letter runs gives the same token IDs as the reference tokenizer.

All texts, including the malformed ones, and the modified tokenizer definitions are synthetic.
"""

from __future__ import annotations

import json
import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from tests.llm.support import random_words
from tracklytics.llm.packing import DocumentEncoder
from tracklytics.llm.tables import tokenizer_file

FRAGMENTS = [
    *"aeszAEZéÉßİıǅΣςжЖ\u05d0\u0627中한😀09²½.,'’<=>|-_ \t\n\x00\x1c\x7f\x85\xa0",
    *"\u0301\u0327\u0338\u0374\u0653\u1100\u1161\u2003\u212b",
    *["the", "ing", "'s", "'LL", "'re", "</w>", "<|endoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder(definition) -> DocumentEncoder:
    return DocumentEncoder(definition)


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


def assert_same_ids(
    encoder: DocumentEncoder, reference_tokenizer: Tokenizer, texts: pa.Array
) -> None:
    chunks = encoder.pieces(texts, capacity=1 << 20, end_id=0).flatten()
    for text, ids in zip(
        texts.to_pylist(), chunks.field("ids").to_pylist(), strict=True
    ):
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == [*expected, 0], ascii(text)


def test_new_words_are_batch_encoded_and_not_cached_per_suffix(definition, library):
    words = random_words(random.Random(0), 1000, "abcdeABéñßжЖλ")
    suffixes = ["", ".", ",", "?!", "'s"]
    texts = pa.array([" ".join(word + suffix for word in words) for suffix in suffixes])
    encoder = DocumentEncoder(definition)
    with mock.patch.object(encoder, "_encode", wraps=encoder._encode) as encode_spy:
        assert_same_ids(encoder, library, texts)
    assert sum(len(call.args[0]) for call in encode_spy.call_args_list) <= len(suffixes)
    assert len(encoder._word_cache._known) <= len(words) + len(suffixes)


def test_any_character_in_or_adjacent_to_letter_run_matches_reference(encoder, library):
    chars = map(chr, range(0x2200))
    texts = [
        f"{c} {c}{c} {c}e e{c} Te{c}st e{c}. e.{c} e'{c} {c}'s {c}\u0301" for c in chars
    ]
    assert_same_ids(encoder, library, pa.array(texts))


@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_mixed_fragments_match_reference(encoder, library, texts):
    assert_same_ids(encoder, library, pa.array(texts))


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "texts", [[""], [" ", ""], ["Only letters"], ["12 ?"], ["a.", "", "b, c"]]
)
def test_sliced_arrow_arrays_match_reference(encoder, library, texts, kind):
    assert_same_ids(encoder, library, pa.array(["left out.", *texts], kind)[1:])


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["ail."]),
        lambda tokenizer: tokenizer.add_tokens([AddedToken("<b>", single_word=True)]),
        lambda tokenizer: tokenizer.add_tokens(
            [AddedToken("<b>", lstrip=True, rstrip=True)]
        ),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFD()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: setattr(tokenizer.model, "ignore_merges", True),
    ],
)
def test_modified_tokenizer_definition_matches_reference(definition, change):
    modified_tokenizer = Tokenizer.from_str(definition)
    change(modified_tokenizer)
    texts = pa.array(["The café's mail. is in<b> the <B> box, again"])
    assert_same_ids(
        DocumentEncoder(modified_tokenizer.to_str()), modified_tokenizer, texts
    )


def test_vocabulary_missing_end_of_word_tokens_matches_reference(definition):
    config = json.loads(definition) | {"added_tokens": []}
    config["model"] |= {"vocab": {"a": 0, "b": 1, "a</w>": 2}, "merges": []}
    config_json = json.dumps(config)
    assert_same_ids(
        DocumentEncoder(config_json),
        Tokenizer.from_str(config_json),
        pa.array(["ab ba", "c a"]),
    )
