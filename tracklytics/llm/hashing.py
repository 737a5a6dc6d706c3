"""Word, shingle and character hashing that is deterministic across processes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# An odd constant with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def combine_hashes(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine unsigned integer ``columns`` into one hash per row. Column order matters."""
    hashes = np.full(num_rows, HASH_MULTIPLIER)
    for column in columns:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the ``width``-word shingles in ``text``.

    Text is lowercased and split on whitespace. Text with fewer than ``width`` words produces one
    shingle, and text with no words produces none.
    """
    word_hashes = hash_words(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = np.sort(
        combine_hashes(
            [word_hashes[i : i + num_shingles] for i in range(width)], num_shingles
        )
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_characters(char_codes: np.ndarray, map_fn: Callable[[str], int]) -> np.ndarray:
    """Map every character through ``map_fn``, calling it once per distinct character."""
    distinct_codes = np.flatnonzero(np.bincount(char_codes))
    lookup = np.zeros(distinct_codes.max(initial=0) + 1, np.uint32)
    lookup[distinct_codes] = [map_fn(chr(code)) for code in distinct_codes]
    return lookup[char_codes]
