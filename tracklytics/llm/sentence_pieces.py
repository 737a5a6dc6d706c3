"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as single characters. A priority queue holds every adjacent symbol pair that forms a
piece, ordered by the piece's score and then by position; the best pair is merged until none is
left. No merge can span two characters that are never adjacent in a piece, so texts are split at
those boundaries into *words*, and each distinct word is encoded once. Out-of-vocabulary characters
are encoded as bytes or, in a vocabulary without byte fallback, as one unknown id per run.

Every Arrow batch is validated against the sentencepiece library. The job is map-only (no shuffle).
"""

from __future__ import annotations

from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracklytics.llm.batches import (
    sizes_to_offsets,
    apply_text_udf,
    prepare_executors,
    make_struct_array,
    with_struct_fields,
)
from tracklytics.llm.tables import read_documents, tokenizer_file
from tracklytics.llm.word_cache import (
    TOKEN_DTYPE,
    WordCache,
    to_binary_array,
    concat_slices,
    pack_ids,
    unpack_ids,
)

SPACE = "▁"
# Appending this protobuf field to a model file disables its normaliser: no character map, no
# leading space and no whitespace removal.
_WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class EncodingMismatch(RuntimeError):
    """Raised when output differs from the sentencepiece library's, e.g. for a non-BPE model."""


class PieceCodec:
    """BPE encoder and decoder. Only model bytes are pickled; each worker builds its own lookups."""

    def __init__(self, model: bytes):
        self._model = model

    def __reduce__(self):
        return type(self), (self._model,)

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _library_for_words(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _WITHOUT_NORMALISER)

    @cached_property
    def _ids(self) -> dict[str, int]:
        processor = self._library
        return {
            processor.id_to_piece(i): i
            for i in range(processor.get_piece_size())
            if not (
                processor.is_byte(i)
                or processor.is_control(i)
                or processor.is_unknown(i)
            )
        }

    @cached_property
    def _costs(self) -> dict[str, float]:
        return {
            piece: -self._library.get_score(token_id)
            for piece, token_id in self._ids.items()
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        ids = [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(self._library.is_byte, ids)) else []

    @cached_property
    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """A dense index per code point, and a matrix of which pairs can be adjacent in a token."""
        pairs = np.array(
            [pair for piece in self._ids for pair in pairwise(map(ord, piece))]
        )
        alphabet = np.unique(pairs)
        char_indices = np.zeros(0x110000, np.int32)
        char_indices[alphabet] = np.arange(1, len(alphabet) + 1)
        adjacency = np.zeros((len(alphabet) + 1,) * 2, bool)
        adjacency[char_indices[pairs[:, 0]], char_indices[pairs[:, 1]]] = True
        if not self._byte_ids:
            unknown = [
                0,
                *(
                    char_indices[code]
                    for code in alphabet
                    if chr(code) not in self._ids
                ),
            ]
            adjacency[np.ix_(unknown, unknown)] = True
        return char_indices, adjacency

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """The UTF-8 bytes that each token id decodes to."""
        surfaces = [b""] * self._library.get_piece_size()
        surfaces[self._library.unk_id()] = self._library.decode(
            [self._library.unk_id()]
        ).encode()
        for piece, token_id in self._ids.items():
            surfaces[token_id] = piece.replace(SPACE, " ").encode()
        for byte, token_id in enumerate(self._byte_ids):
            surfaces[token_id] = bytes([byte])
        return pa.array(surfaces, pa.binary())

    @cached_property
    def _opening_surfaces(self) -> pa.BinaryArray:
        """`_surfaces` for the first token of a text, without the leading space added on encoding."""
        surfaces = self._surfaces.to_pylist()
        if self._library.normalize("a").startswith(SPACE):
            for token_id in self._ids.values():
                surfaces[token_id] = surfaces[token_id].removeprefix(b" ")
        return pa.array(surfaces, pa.binary())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def merge(self, word: str) -> list[int]:
        """Encode normalised text as token ids by repeatedly merging the top-scoring adjacent pair."""
        get_cost, length = self._costs.get, len(word)
        # A symbol is a span of the word. Spans absorbed by a merge are marked with an end of -1.
        span_ends = list(range(1, length + 2))
        span_starts = list(range(-1, length))
        heap = [
            (cost, start, start + 1, start + 2)
            for start in range(length - 1)
            if (cost := get_cost(word[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if span_ends[start] != middle or span_ends[middle] != end:
                continue
            span_ends[start], span_starts[end], span_ends[middle] = end, start, -1
            if start and (cost := get_cost(word[span_starts[start] : end])) is not None:
                heappush(heap, (cost, span_starts[start], start, end))
            if (
                end < length
                and (cost := get_cost(word[start : span_ends[end]])) is not None
            ):
                heappush(heap, (cost, start, end, span_ends[end]))

        ids, get_id, start = [], self._ids.get, 0
        while start < length:
            symbol, start = word[start : span_ends[start]], span_ends[start]
            if (token_id := get_id(symbol)) is not None:
                ids.append(token_id)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
            elif ids[-1:] != [self._library.unk_id()]:
                ids.append(self._library.unk_id())
        return ids

    def _encode_words(self, raw_words: list[bytes]) -> list[list[int]]:
        words = [str(word, "utf-32-le") for word in raw_words]
        ids = list(map(self.merge, words))
        if ids != self._library_for_words.encode(words, num_threads=1):
            raise EncodingMismatch(
                "A word's pieces differ from the sentencepiece library's."
            )
        return ids

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.BinaryArray:
        """Encode each text as token ids, packed as little-endian unsigned 32-bit integers."""
        normalised = [self._library.normalize(text) for text in texts.to_pylist()]
        text_offsets = sizes_to_offsets(list(map(len, normalised)))
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        char_indices, adjacency = self._neighbours
        char_indices = char_indices[code_points]
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~adjacency[char_indices[:-1], char_indices[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._cache.encode_texts(
            to_binary_array(code_points, boundaries),
            boundaries.searchsorted(text_offsets),
        )
        bos, eos = pack_ids(
            [[self._library.bos_id()] * add_bos, [self._library.eos_id()] * add_eos]
        )
        return pc.binary_join_element_wise(bos, ids, eos, b"")

    def decode(self, packed_ids: pa.BinaryArray) -> pa.StringArray:
        """Decode each row of token ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, offsets = unpack_ids(packed_ids)
        vocab_size = len(self._surfaces)
        if ids.max(initial=0) >= vocab_size:
            raise ValueError(f"The id {ids.max()} is not in the vocabulary.")
        is_control = (pc.binary_length(self._surfaces).to_numpy() == 0)[ids]
        non_control = np.flatnonzero(~is_control)
        first_indices = non_control.searchsorted(offsets[:-1])
        surface_indices = ids.astype(np.int32)
        surface_indices[
            non_control[first_indices[first_indices < len(non_control)]]
        ] += vocab_size
        surfaces = pa.concat_arrays([self._surfaces, self._opening_surfaces]).take(
            surface_indices
        )
        # Split at control tokens, since a multi-byte character never spans one.
        boundaries = np.union1d(offsets, np.flatnonzero(is_control))
        segments = pa.array(
            map(_decode_utf8, concat_slices(surfaces, boundaries).to_pylist()),
            pa.binary(),
        )
        return concat_slices(segments, boundaries.searchsorted(offsets)).cast(
            pa.string()
        )

    def round_trip(
        self, texts: pa.Array, add_bos: bool, add_eos: bool
    ) -> pa.StructArray:
        """Encode and decode a batch.

        Encoding validates every word against the sentencepiece library. The batch's first text is
        also validated end to end, which covers word splitting and decoding.
        """
        ids = self.encode(texts, add_bos, add_eos)
        decoded = self.decode(ids)
        expected = self._library.encode(
            texts[0].as_py(), add_bos=add_bos, add_eos=add_eos
        )
        if ids[:1] != pack_ids([expected]) or decoded[
            0
        ].as_py() != self._library.decode(expected):
            raise EncodingMismatch(
                "A text's round trip differs from the sentencepiece library's."
            )
        return make_struct_array(ids=ids, decoded=decoded)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_codec(df: DataFrame, model_path: str):
    return df.sparkSession.sparkContext.broadcast(
        PieceCodec(Path(model_path).read_bytes())
    )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    add_bos: bool = True,
    add_eos: bool = True,
) -> DataFrame:
    """Add token ``ids`` (little-endian unsigned 32-bit integers) and their ``decoded`` text.

    Each row is encoded independently, without truncation or deduplication. Null text is treated as
    empty and yields only the BOS and EOS ids. Existing columns with the same names are replaced.
    Any mismatch with the sentencepiece library fails the job with `EncodingMismatch`.
    """
    codec = _broadcast_codec(docs, model_path)
    encoded = apply_text_udf(
        lambda texts: codec.value.round_trip(texts, add_bos, add_eos),
        "ids binary, decoded string",
        text_col,
    )
    return with_struct_fields(docs, encoded)


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the decoded ``ids_col``. Null ids yield an empty string."""
    prepare_executors(df.sparkSession)
    codec = _broadcast_codec(df, model_path)
    decode_udf = F.arrow_udf(
        lambda ids: codec.value.decode(ids.fill_null(b"")), "string"
    )
    return df.withColumn(text_col, decode_udf(ids_col))


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    model_path = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return encode_pieces(read_documents(spark, data_dir), model_path).select(
        "doc_id",
        (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
