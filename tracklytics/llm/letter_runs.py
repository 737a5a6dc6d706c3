"""A word cache for CLIP-style tokenizers, which encode each run of letters independently.

In ``tokenizers``, the cost of an uncached word is mostly encoding setup, normalization and
pre-tokenization rather than BPE merges. A letter run needs only lowercasing and merges, and its
last token has an end-of-word suffix. Many runs can therefore be batched into one encoding and
their token ids split apart afterwards.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tracklytics.llm.batches import sizes_to_offsets
from tracklytics.llm.word_cache import (
    WordCache,
    to_binary_array,
    concat_slices,
    pack_ids,
    unpack_ids,
)

_WORD_END = "</w>"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek, Cyrillic, Hebrew, Arabic and others. NFC never composes two letters in this range.
_ALPHABET_CODE_POINTS = range(0x800)
_RUNS_PER_ENCODING = 128


def supports_letter_run_cache(config: dict) -> bool:
    """Check whether `LetterRunCache` reproduces the exact ids of a parsed ``tokenizers`` config."""
    model = config["model"]
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and model.get("end_of_word_suffix") == _WORD_END
        and not any(
            map(model.get, ["dropout", "ignore_merges", "continuing_subword_prefix"])
        )
        and all(
            {byte, byte + _WORD_END} <= model["vocab"].keys()
            for byte in ByteLevel.alphabet()
        )
        # An added token must not start inside a letter run or depend on the preceding run.
        and all(
            token["content"][:1] in string.punctuation and not token["single_word"]
            for token in config.get("added_tokens", [])
        )
    )


class LetterRunCache(WordCache):
    """Batch-encodes uncached letter runs and falls back to ``encode`` for other cache misses."""

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[list], list[list[int]]]):
        super().__init__(encode)
        self._letters = _find_safe_letters(tokenizer)
        self._merger = Tokenizer(tokenizer.model)
        self._merger.normalizer = Lowercase()
        self._merger.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self._merger.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True

    def encode_texts(self, words: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
        """Split words after their leading letters, then encode them.

        This lets "end", "end." and "end's" share the cache entry for "end".
        """
        concatenated = concat_slices(words.cast(pa.binary()), np.array([0, len(words)]))
        data = np.frombuffer(concatenated[0].as_py(), np.uint8)
        word_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        prefix_ends = word_offsets[1:] - self._bytes_after_letters(words)
        split_indices = np.flatnonzero(
            (word_offsets[:-1] < prefix_ends) & (prefix_ends < word_offsets[1:])
        )
        # Only split before ASCII: any other character could be a letter or a combining mark.
        split_indices = split_indices[data[prefix_ends[split_indices]] < 0x80]
        parts = to_binary_array(
            data, np.insert(word_offsets, split_indices + 1, prefix_ends[split_indices])
        ).view(pa.string())
        return super().encode_texts(
            parts, offsets + split_indices.searchsorted(offsets)
        )

    def _encode_new(self, words: list[str]) -> pa.BinaryArray:
        arrow_words = pa.array(words, pa.string())
        is_run = (self._bytes_after_letters(arrow_words) == 0) & (
            pc.binary_length(arrow_words).to_numpy() > 0
        )
        numpy_words = np.array(words, object)
        encoded_runs = self._encode_runs(numpy_words[is_run].tolist())
        encoded_others = super()._encode_new(numpy_words[~is_run].tolist())
        indices = (
            np.where(is_run, is_run.cumsum(), len(encoded_runs) + (~is_run).cumsum())
            - 1
        )
        return pa.concat_arrays([encoded_runs, encoded_others]).take(indices)

    def _encode_runs(self, runs: list[str]) -> pa.BinaryArray:
        batch_starts = range(0, len(runs), _RUNS_PER_ENCODING)
        lines = [
            " ".join(runs[start : start + _RUNS_PER_ENCODING]) for start in batch_starts
        ]
        encodings = self._merger.encode_batch_fast(lines, add_special_tokens=False)
        ids, _ = unpack_ids(pack_ids([encoding.ids for encoding in encodings]))
        return to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _bytes_after_letters(self, words: pa.Array) -> np.ndarray:
        return pc.binary_length(pc.utf8_ltrim(words, self._letters)).to_numpy()


def _find_safe_letters(tokenizer: Tokenizer) -> str:
    """Return the letters that the tokenizer only lowercases and never splits on."""
    lowercase = Lowercase().normalize_str

    def is_safe(letter: str) -> bool:
        word = f"a{letter}a"
        normalized = tokenizer.normalizer.normalize_str(word)
        return (
            normalized == lowercase(word)
            and len(tokenizer.pre_tokenizer.pre_tokenize_str(normalized)) == 1
        )

    return "".join(
        filter(is_safe, filter(str.isalpha, map(chr, _ALPHABET_CODE_POINTS)))
    )
