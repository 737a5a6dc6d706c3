"""Pack tokenised documents into training sequences, splitting only those longer than a sequence.

Chunks are hash-partitioned into groups of bounded size, so each group follows the length
distribution of the whole corpus, regardless of sources and duplicates. Each group is bin-packed by
`bin_search`. Chunks from the least-filled sequences are then regrouped and packed in a second pass.
"""

from __future__ import annotations

import json
import math
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracklytics.llm.batches import (
    flatten_with_offsets,
    sizes_to_offsets,
    apply_text_udf,
    prepare_executors,
    ragged_range,
    make_struct_array,
    unique_column_name,
    with_struct_fields,
)
from tracklytics.llm.bin_search import pack_bins
from tracklytics.llm.letter_runs import LetterRunCache, supports_letter_run_cache
from tracklytics.llm.tables import read_documents, tokenizer_file
from tracklytics.llm.word_cache import WordCache, to_binary_array, pack_ids, unpack_ids
from tracklytics.session import materialize_with_metrics

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"
_PROBE_TEXT = "It's  two\twords, 10 more\nand an end. "
# Fraction of each group's sequences, least filled first, to repack in the second pass.
_REPACK_FRACTION = 0.02


class DocumentEncoder:
    """Tokenizer wrapper that pickles only its JSON definition; each worker loads and caches it."""

    def __init__(self, definition: str):
        self._definition = definition

    def __reduce__(self):
        return type(self), (self._definition,)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> WordCache | None:
        """Return a cache if the tokenizer encodes letter runs or words independently, else None."""
        if supports_letter_run_cache(json.loads(self._definition)):
            return LetterRunCache(self._tokenizer, self._encode)
        text_ids, *word_ids = self._encode([_PROBE_TEXT, *_PROBE_TEXT.split()])
        return WordCache(self._encode) if text_ids == sum(word_ids, []) else None

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def pieces(self, texts: pa.Array, capacity: int, end_id: int) -> pa.ListArray:
        """Tokenise each text, append ``end_id`` and split into chunks of up to ``capacity`` ids."""
        if self._word_cache:
            packed_ids = self._word_cache.encode_texts(
                *flatten_with_offsets(pc.ascii_split_whitespace(texts))
            )
        else:
            packed_ids = pack_ids(self._encode(texts.to_pylist()))
        ids, offsets = unpack_ids(
            pc.binary_join_element_wise(packed_ids, pack_ids([[end_id]])[0], b"")
        )
        chunk_counts = -(-np.diff(offsets) // capacity)
        chunk_indices = ragged_range(np.zeros_like(chunk_counts), chunk_counts)
        chunk_offsets = np.append(
            np.repeat(offsets[:-1], chunk_counts) + chunk_indices * capacity, len(ids)
        )
        chunks = make_struct_array(
            piece=chunk_indices.astype(np.int32),
            start=chunk_indices * capacity,
            length=np.diff(chunk_offsets),
            ids=to_binary_array(ids, chunk_offsets),
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(chunk_counts).astype(np.int32), chunks
        )


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int = 0,
    text_col: str = "text",
) -> DataFrame:
    """Return one row per chunk, replacing the text with ``piece, start, length`` and ``ids``.

    ``end_id`` is appended to each document, so a null or empty text is one token long. Only
    documents longer than ``capacity`` tokens are split. Token ids are little-endian unsigned 32-bit
    integers. Rows with null or duplicate document ids are kept, and existing columns with the
    output names are overwritten.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(DocumentEncoder(definition))
    chunks_expr = apply_text_udf(
        lambda texts: encoder.value.pieces(texts, capacity, end_id),
        _CHUNKS_SCHEMA,
        text_col,
    )
    return with_struct_fields(
        docs.withColumn(text_col, chunks_expr), F.explode(text_col)
    ).drop(text_col)


def pack_chunks(
    chunks: DataFrame, capacity: int, group_size: int = 20_000, max_rounds: int = 300
) -> DataFrame:
    """Bin-pack chunks by ``length``, adding or overwriting ``sequence_id`` and ``offset``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Each task packs about
    ``group_size`` chunks at a time, using only their lengths, in up to ``max_rounds`` search
    rounds. Every row is assigned, including duplicates, and ties are broken by input order. Raises
    ValueError if a length is null or not between 1 and ``capacity``.
    """
    row_id_col = unique_column_name(chunks)
    length = F.col("length").cast("long")
    chunks, counts = materialize_with_metrics(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        total=F.count("*"),
        valid=F.count_if(length.between(1, capacity)),
    )
    if counts["valid"] < counts["total"]:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    def pack_in_groups(items: DataFrame, num_items: int, seed: int) -> DataFrame:
        num_groups = max(1, math.ceil(num_items / group_size))
        bucketed = items.withColumn(
            "group", F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(num_groups))
        )
        return bucketed.groupBy("group").applyInArrow(
            lambda group: _pack_group(group, capacity, max_rounds),
            "item long, length long, sequence_id long, offset long, loose boolean",
        )

    prepare_executors(chunks.sparkSession)
    items = chunks.select(F.col(row_id_col).alias("item"), length.alias("length"))
    first_pass, repack_counts = materialize_with_metrics(
        pack_in_groups(items, counts["total"], 1), n=F.count_if("loose")
    )
    second_pass = pack_in_groups(
        first_pass.filter("loose").select("item", "length"), repack_counts["n"], 2
    )
    assignments = first_pass.filter("NOT loose").unionByName(second_pass)
    assignments = assignments.select(
        F.col("item").alias(row_id_col), "sequence_id", "offset"
    )
    return chunks.join(assignments, row_id_col).drop(row_id_col)


def _pack_group(group: pa.Table, capacity: int, max_rounds: int) -> pa.Table:
    # Sort so that task retries are deterministic. Each sequence takes the id of its first item.
    group = group.sort_by("item")
    item_ids = group["item"].to_numpy()
    lengths = group["length"].to_numpy()
    bins = pack_bins(lengths, capacity, max_rounds)
    order = np.argsort(bins, kind="stable")
    item_ids = item_ids[order]
    lengths = lengths[order]
    bins = bins[order]
    first_in_bin = bins.searchsorted(bins)
    starts = sizes_to_offsets(lengths)[:-1]
    bin_loads = np.bincount(bins, lengths)
    emptiest_bins = np.argsort(bin_loads, kind="stable")[
        : math.ceil(_REPACK_FRACTION * len(bin_loads))
    ]
    return pa.table(
        {
            "item": item_ids,
            "length": lengths,
            "sequence_id": item_ids[first_in_bin],
            "offset": starts - starts[first_in_bin],
            "loose": np.isin(bins, emptiest_bins) & (bin_loads[bins] < capacity),
        }
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one training row per sequence, with its concatenated ``ids`` and chunk ``lengths``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select("sequence_id", ids.alias("ids"), F.col("parts.length").alias("lengths"))
    )


def build_packing_plan(
    docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's sequence and offset, with a CRC-32 checksum in place of its token ids."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    chunks = tokenize_into_chunks(
        docs.select("doc_id", "text"), tokenizer_path, capacity
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan for packing all documents into 2,048-token sequences."""
    return build_packing_plan(read_documents(spark, data_dir))
