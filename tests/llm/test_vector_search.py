"""Tests that vector search exactly matches brute force while reading few full-precision vectors."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, df_from_tuples, collect_values
from tracklytics.catalog import get_reference_sql
from tracklytics.llm import vector_search
from tracklytics.llm.vector_search import (
    METRICS,
    build_index,
    search,
    top_inner_products,
)

COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(vectors: list, queries: list, k: int, metric: str) -> list[tuple]:
    def distance(a, b):
        return sum(
            (x - y) ** 2 if metric == "euclidean" else -x * y for x, y in zip(a, b)
        )

    results = []
    for query_id, query in queries:
        top_k = sorted(
            (distance(query, v), vec_id)
            for vec_id, v in vectors
            if len(v) == len(query)
        )[:k]
        results += [
            (query_id, rank, vec_id, -dist)
            for rank, (dist, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("metric", METRICS)
def test_sharded_search_handles_ties_duplicates_and_mixed_dimensions(spark, metric):
    rng = random.Random(1)
    random_vectors = [
        [rng.randint(-3, 3) for _ in range(rng.choice([6] * 30 + [2]))]
        for _ in range(400)
    ]
    outliers = [[10**8 + n] * 6 for n in range(3)]
    vectors = list(enumerate(random_vectors + [[3] * 6] * 200 + outliers + [[0] * 6]))
    queries = vectors[::30] + vectors[-2:]
    schema = "vec_id long, embedding array<long>"
    vectors_df = df_from_tuples(spark, vectors, schema)
    queries_df = df_from_tuples(spark, queries, schema)
    index = build_index(
        with_conflicting_columns(vectors_df, "score", "rank"),
        bits=2,
        shard_components=500,
    )
    result_df = search(index, queries_df, 7, metric, block_components=50)
    assert collect_values(result_df, *COLUMNS) == brute_force_top_k(
        vectors, queries, 7, metric
    )


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e200, 1e200],
    ]
    rows = [
        (1, [1.0, 0.5]),
        (1, [1.0, 0.5]),
        (2, [2.0, 0.0]),
        (2, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = df_from_tuples(
        spark,
        [*rows, *enumerate(invalid_vectors, 10)],
        "vec_id long, embedding array<double>",
    )
    result_df = search(build_index(vectors_df), vectors_df, 5, exclude_own_id=True)
    assert collect_values(result_df, *COLUMNS) == [(1, 1, 2, 2.0), (2, 1, 1, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1])]], ids=["no vector", "only itself"])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = df_from_tuples(spark, rows, "vec_id long, embedding array<int>")
    assert (
        search(build_index(vectors_df), vectors_df, 3, exclude_own_id=True).collect()
        == []
    )


def test_quantization_bounds_prune_most_candidates(monkeypatch):
    vectors = np.random.default_rng(0).standard_normal((4000, 32))
    arrays = (np.arange(4000), vectors, *vector_search._quantize_vectors(vectors, 6))
    names = (
        "ids",
        "vectors",
        "cells",
        "lows",
        "highs",
        "norms",
        "query_ids",
        "queries",
    )
    tile = dict(
        zip(names, map(np.ndarray.tobytes, (*arrays, np.arange(9), vectors[:9]))),
        dims=32,
    )
    original_refine = vector_search._refine
    candidate_counts = []

    def refine_spy(query, exact_vectors, candidates, *args):
        candidate_counts.append(len(candidates))
        return original_refine(query, exact_vectors, candidates, *args)

    monkeypatch.setattr(vector_search, "_refine", refine_spy)
    assert (
        sum(map(len, vector_search._search_tile(tile, np.float64, 10, False, True)))
        == 90
    )
    assert max(candidate_counts) < 200


def test_top_inner_products_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        rows = connection.execute(get_reference_sql(top_inner_products)).fetchall()
    assert_same_rows(
        top_inner_products(spark, sample_dir), [dict(zip(COLUMNS, r)) for r in rows]
    )


def test_top_inner_products_rounds_down_and_skips_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
    ]
    rows = [
        (20, [1.0, -0.01]),
        (1, [0.51, 1.0]),
        (2, [0.0, 0.0]),
        *enumerate(invalid_vectors, 40),
    ]
    vectors_df = df_from_tuples(spark, rows, "vec_id long, embedding array<float>")
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = collect_values(top_inner_products(spark, str(tmp_path)), *COLUMNS)
    assert actual == [(20, 1, 1, 64 * 32 - 64), (20, 2, 2, 0)]
