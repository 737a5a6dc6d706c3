"""Test that embedding LSH finds the same pairs as brute force, with no false positives."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    brute_force_components,
    with_conflicting_columns,
)
from tests.support import counting_rows, df_from_tuples, collect_values
from tracklytics.llm.embedding_dedup import link_embeddings, near_duplicate_embeddings
from tracklytics.llm.stable_hashing import HashTables, shared_buckets

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly this cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_buckets(tables: HashTables, vectors: np.ndarray) -> np.ndarray:
    """Return each vector's bucket key in every hash table."""
    codes = tables.codes(vectors)
    regions = enumerate(tables.regions(codes, np.zeros(len(codes), np.uint64)))
    return np.array(
        [
            keys
            for n, region_keys in regions
            for keys in tables.buckets(codes, region_keys, n)
        ]
    ).T


def test_matches_brute_force_on_skewed_data_with_small_blocks(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((40, 16)))
    cluster = make_vectors_at_cosine(np.repeat(base_vectors[:1], 90, axis=0), 0.99, rng)
    chain = [
        np.cos(angle) * np.eye(16)[0] + np.sin(angle) * np.eye(16)[1]
        for angle in np.r_[:3:0.2]
    ]
    near_threshold = [
        make_vectors_at_cosine(base_vectors[1:20], cosine, rng)
        for cosine in (0.929, 0.96)
    ]
    vectors = np.concatenate(
        [base_vectors, cluster, chain, *near_threshold, [3 * base_vectors[5]] * 60]
    )
    items = {
        n: (vector, int(n % 7 == 0))
        for n, vector in enumerate(rng.permutation(vectors))
    }
    df = df_from_tuples(
        spark,
        [(n, v.tolist(), label) for n, (v, label) in items.items()],
        EMBEDDING_SCHEMA,
    )

    rows = collect_by_id(
        link_embeddings(with_conflicting_columns(df, "kept"), 0.93, "label", 0.999, 16),
        "vec_id",
    )

    def is_near_duplicate(a, b) -> bool:
        return a[1] == b[1] and a[0] @ b[0] >= 0.93 * np.linalg.norm(
            a[0]
        ) * np.linalg.norm(b[0])

    actual = {n: (row["n_links"], row["component_id"]) for n, row in rows.items()}
    assert actual == brute_force_components(items, is_near_duplicate)
    assert all(row["kept"] == (n == row["component_id"]) for n, row in rows.items())


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)]
    rows += [(1, [1.0, 1.0], 1)] * 2 + [(2, [1e200, 1.1e200], 1), (None, [1.0, 1.0], 1)]
    rows += [(3, [1.0, 1.0], None), (4, [1.0, 1.0], None), (5, [1.0, 1.0, 0.0], 1)]
    linked_df = link_embeddings(
        df_from_tuples(spark, rows, EMBEDDING_SCHEMA), group_col="label"
    )
    singletons = [(n, 0, n) for n in (3, 4, 5, *range(10, 22))]
    assert collect_values(linked_df, "vec_id", "n_links", "component_id") == [
        (1, 1, 1),
        (2, 1, 1),
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    df_from_tuples(spark, [], EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert near_duplicate_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("vector_count", [10, 10**4, 10**7])
def test_recall_at_threshold_holds_across_dataset_sizes(vector_count):
    tables = HashTables.for_recall(0.93, 0.99, vector_count)
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.standard_normal((1000, 64)))
    keys = compute_buckets(tables, vectors)
    near_collisions, far_collisions = (
        compute_buckets(tables, make_vectors_at_cosine(vectors, c, rng)) == keys
        for c in (0.93, 0)
    )
    assert near_collisions.any(axis=1).mean() >= 0.975
    assert far_collisions.mean() * vector_count < 0.1


@pytest.mark.parametrize("region_rows", [5, 10_000])
def test_shared_buckets_finds_all_collisions_with_or_without_region_splits(
    spark, region_rows
):
    tables = HashTables.for_recall(0.93, 0.99, 80)
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((40, 16)))
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(base_vectors, 0.85, rng)]
    )
    rows = [
        (n, [0, *code.tolist()])
        for n, code in enumerate(tables.codes(vectors).view(np.int64))
    ]
    codes_df = df_from_tuples(spark, rows, "id long, keys array<long>")
    keys_by_id = defaultdict(set)
    for n, key in shared_buckets(codes_df, tables, region_rows).collect():
        keys_by_id[n].add(key)

    buckets = compute_buckets(tables, vectors)
    candidate_pairs = np.argwhere(np.triu((buckets[:, None] == buckets).any(axis=2), 1))
    assert len(candidate_pairs) > 20
    assert all(keys_by_id[a] & keys_by_id[b] for a, b in candidate_pairs)


def test_links_float32_vectors_without_shuffling_buckets(spark):
    rng = np.random.default_rng(4)
    base_vectors = l2_normalize(rng.standard_normal((3000, 64)))
    vectors = np.concatenate(
        [base_vectors, make_vectors_at_cosine(base_vectors[:20], 0.98, rng)]
    )
    df = df_from_tuples(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>"
    )
    with counting_rows(spark) as counts:
        duplicates = collect_values(
            link_embeddings(df).filter("NOT kept"), "vec_id", "component_id"
        )
    assert duplicates == [(3000 + n, n) for n in range(20)]
    assert counts["shuffled"] < 25 * len(vectors)
