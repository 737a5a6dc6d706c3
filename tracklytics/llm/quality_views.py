"""Feature extraction for the quality classifiers' two disjoint views: content and metadata."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tracklytics.llm.batches import flatten_with_offsets
from tracklytics.llm.hashing import code_points, map_characters, hash_words

_WORD_BUCKETS = 48
_VALUE_BUCKETS = 48
# Character classes: lowercase or caseless, uppercase, digit, whitespace, prose punctuation, other.
_LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _CLASSES = range(6)
_PROSE_PUNCTUATION = ".,;:!?'\"()-’“”«»。、，"

NUM_CONTENT_FEATURES = len(_CLASSES) + 5 + _WORD_BUCKETS
NUM_METADATA_FEATURES = 7 + _VALUE_BUCKETS


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _CAPITAL if character.isupper() else _LETTER
    if character.isspace():
        return _SPACE
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in _PROSE_PUNCTUATION else _SYMBOL


def _relative_frequencies(
    doc_indices: np.ndarray, categories: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    counts = np.bincount(
        doc_indices * shape[1] + categories, minlength=np.prod(shape)
    ).reshape(shape)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Extract character-class, repetition and word-length ratios, and a hashed bag of words."""
    num_docs, rows = len(texts), np.arange(len(texts))
    char_classes = map_characters(
        code_points("".join(texts.to_pylist())), _classify_character
    )
    doc_indices = np.repeat(rows, pc.utf8_length(texts).to_numpy())
    char_class_freqs = _relative_frequencies(
        doc_indices, char_classes, (num_docs, len(_CLASSES))
    )

    tokens, offsets = flatten_with_offsets(pc.utf8_split_whitespace(texts))
    encoded = tokens.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    doc_indices = np.repeat(rows, np.diff(offsets))
    doc_word_keys = doc_indices << 32 | word_ids
    unique_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
    word_lengths = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    words_per_doc = np.maximum(np.diff(offsets), 1)
    word_stats = [
        np.bincount(unique_keys >> 32, term_counts - 1, num_docs),
        np.bincount(unique_keys >> 32, term_counts * (term_counts - 1), num_docs)
        / words_per_doc,
        np.bincount(doc_indices[1:], doc_word_keys[1:] == doc_word_keys[:-1], num_docs),
        np.bincount(doc_indices, word_lengths <= 1, num_docs),
        np.bincount(doc_indices, word_lengths > 20, num_docs),
    ]
    buckets = (
        hash_words(encoded.dictionary.to_numpy(zero_copy_only=False)) % _WORD_BUCKETS
    )
    bag_of_words = _relative_frequencies(
        doc_indices, buckets.astype(np.int64)[word_ids], (num_docs, _WORD_BUCKETS)
    )
    # Scale up the summary features so that the model favours them over individual word buckets.
    summary_features = np.column_stack(
        [char_class_freqs, np.transpose(word_stats) / words_per_doc[:, None]]
    )
    return np.column_stack([5 * np.sqrt(summary_features), np.sqrt(bag_of_words)])


def extract_metadata_features(texts: pa.Array, tags: pa.ListArray) -> np.ndarray:
    """Extract size, line-count, compression-ratio and hashed tag features."""
    compress = zstandard.ZstdCompressor(level=1).compress
    log_compressed_size = np.log(
        [len(compress(raw)) for raw in texts.cast(pa.binary()).to_pylist()]
    )
    log_size = np.log1p(pc.binary_length(texts).to_numpy())
    log_lines = np.log1p(pc.count_substring(texts, "\n").to_numpy())
    log_ratio = log_compressed_size - log_size
    tag_values, offsets = flatten_with_offsets(tags)
    hashed_tags = np.zeros((len(texts), _VALUE_BUCKETS))
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    hashed_tags[doc_indices, hash_words(tag_values.to_pylist()) % _VALUE_BUCKETS] = 0.5
    hinge_features = [
        np.maximum(5 - log_size, 0),
        np.maximum(log_size - 8, 0),
        3 * np.maximum(-1 - log_ratio, 0),
    ]
    return np.column_stack(
        [
            log_size - 7,
            log_lines,
            3 * log_ratio,
            log_lines == 0,
            *hinge_features,
            hashed_tags,
        ]
    )
