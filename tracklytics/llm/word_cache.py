"""Word-level tokenization cache, so that a frequent word is encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tracklytics.llm.batches import sizes_to_offsets

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array of ``values`` sliced at ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_ids(id_lists: list[list[int]]) -> pa.BinaryArray:
    """Serialize each list of token ids to bytes."""
    offsets = sizes_to_offsets(list(map(len, id_lists)))
    return to_binary_array(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_DTYPE, offsets[-1]), offsets
    )


def unpack_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``packed`` into a flat array of token ids and its row offsets."""
    ids = np.frombuffer(b"".join(packed.to_pylist()), TOKEN_DTYPE)
    return ids, sizes_to_offsets(
        pc.binary_length(packed).to_numpy() // TOKEN_DTYPE.itemsize
    )


def concat_slices(parts: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Slice ``parts`` at ``offsets`` and concatenate each slice into one binary value."""
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), parts), b""
    )


class WordCache:
    """Cache of token ids for about ``capacity`` words. ``encode`` tokenizes a list of misses."""

    def __init__(
        self, encode: Callable[[list], list[list[int]]], capacity: int = 500_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str | bytes, bytes] = {}

    def encode_texts(self, words: pa.Array, offsets: np.ndarray) -> pa.BinaryArray:
        """Return packed token ids per text, where ``offsets`` delimits the texts in ``words``."""
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > self._capacity:
            # Evict the newest entries: frequent words appear early, so these are least likely to recur.
            self._known = dict(islice(self._known.items(), self._capacity * 2 // 3))
        ids = pa.array(list(map(self._known.get, unique_words)), pa.binary())
        if ids.null_count:
            misses = list(
                compress(
                    unique_words, ids.is_null().to_numpy(zero_copy_only=False).tolist()
                )
            )
            packed = self._encode_new(misses)
            self._known.update(
                zip(misses, packed.to_numpy(zero_copy_only=False), strict=True)
            )
            ids = pc.replace_with_mask(ids, ids.is_null(), packed)
        return concat_slices(ids.take(dict_encoded.indices), offsets)

    def _encode_new(self, words: list) -> pa.BinaryArray:
        return pack_ids(self._encode(words))
