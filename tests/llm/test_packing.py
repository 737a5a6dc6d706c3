"""Tests that packing preserves token order and local search improves on best-fit decreasing."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import df_from_tuples, collect_values
from tracklytics.llm.bin_search import best_fit_decreasing, improve_packing, pack_bins
from tracklytics.llm.packing import (
    assemble_sequences,
    pack_chunks,
    packed_documents,
    build_packing_plan,
    tokenize_into_chunks,
)
from tracklytics.llm.tables import read_documents, tokenizer_file


def expected_pieces(docs, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text in collect_values(docs, "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_ids = ids[start : start + capacity]
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_ids), chunk_ids.tobytes())
            )
    return chunks


def count_gapless_sequences(packed_df, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunk_ids_match_reference_tokenizer(spark, name):
    exact_fit = "word " * 511
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, exact_fit, exact_fit * 2, "It's <|endoftext|>over\x85now"],
    )
    chunks_df = tokenize_into_chunks(
        with_conflicting_columns(docs, "piece", "ids"), tokenizer_file(name), 512
    )
    actual = collect_values(chunks_df, "doc_id", "piece", "start", "length", "ids")
    assert actual == expected_pieces(docs, name, 512)


def test_packed_documents_fits_all_chunks_in_minimum_sequences(spark, sample_dir):
    packed_df = packed_documents(spark, sample_dir)
    chunks = expected_pieces(
        read_documents(spark, sample_dir), "word_bpe_49k.json", 2048
    )
    actual = collect_values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert actual == [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks]
    total_tokens = sum(chunk[3] for chunk in chunks)
    assert count_gapless_sequences(packed_df, 2048) <= math.ceil(total_tokens / 2048)


def test_grouped_packing_with_duplicate_rows_is_near_optimal(spark):
    rows = [(None, 1 + n * n % 60) for n in range(3000)]
    chunks_df = with_conflicting_columns(
        df_from_tuples(spark, rows, "doc_id long, length long"), "offset", "item"
    )
    packed_df = pack_chunks(chunks_df, 100, group_size=200)
    assert collect_values(packed_df, "doc_id", "length") == sorted(
        rows, key=lambda row: row[1]
    )
    assert (
        count_gapless_sequences(packed_df, 100)
        <= sum(length for _, length in rows) / 100 + 3
    )


def test_sequences_are_assembled_in_offset_order(spark):
    docs = documents(spark, ["one two", "three", "four five six seven eight"])
    packed_df = pack_chunks(
        tokenize_into_chunks(docs, tokenizer_file("word_bpe_49k.json"), 4), 4
    )
    expected = defaultdict(bytes)
    for sequence_id, _, ids in collect_values(
        packed_df, "sequence_id", "offset", "ids"
    ):
        expected[sequence_id] += ids
    assert (
        dict(collect_values(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected
    )
    assert len(expected) == 3


def test_empty_input_returns_empty_plan(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_chunks(df_from_tuples(spark, [(length,)], "length long"), 10)


def test_swap_saves_one_bin_over_best_fit():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    assert len(set(best_fit_decreasing(sizes, 10))) == 3
    assert len(set(pack_bins(sizes, 10, rounds=100))) == 2


def test_local_search_outperforms_best_fit_on_triplets():
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 500)
    second = rng.integers(250, (1000 - first) // 2)
    sizes = np.concatenate([first, second, 1000 - first - second])
    assert len(set(best_fit_decreasing(sizes, 1000))) > 560
    assert len(set(pack_bins(sizes, 1000, rounds=300))) < 515


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
@settings(deadline=None, database=None, derandomize=True)
def test_local_search_never_exceeds_capacity_or_worsens_packing(lengths):
    sizes = np.array(lengths)
    bin_loads = np.bincount(
        improve_packing(sizes, np.arange(len(sizes)), 20, rounds=30), sizes
    )
    assert bin_loads.max() <= 20
    assert bin_loads @ bin_loads >= sizes @ sizes
    assert bin_loads.sum() == sizes.sum()
