"""Test that the Jaccard similarity join finds the same pairs and clusters as brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    brute_force_components,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import STRESS_SPARK_CONF, counting_rows, collect_values
from tracklytics.llm.hashing import hash_shingles
from tracklytics.llm.jaccard_join import (
    LshBanding,
    drop_near_duplicates,
    intersection_sizes,
    jaccard_join,
    near_duplicate_documents,
)
from tracklytics.llm.tables import read_documents
from tracklytics.session import using_settings


def brute_force_jaccard(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    def is_near_duplicate(a: set, b: set) -> bool:
        return 0 < 4 * max(len(a), len(b)) <= 5 * len(a & b) >= 4 * len(a | b)

    shingles_by_id = {
        n: build_shingles((text or "").lower().split()) for n, text in texts.items()
    }
    return brute_force_components(
        {n: set(map(hash, shingles)) for n, shingles in shingles_by_id.items()},
        is_near_duplicate,
    )


def collect_components(df) -> dict[int, tuple[int, int]]:
    rows = collect_by_id(df)
    assert all(
        row["kept"] == (doc_id == row["class_id"]) for doc_id, row in rows.items()
    )
    return {doc_id: (row["n_links"], row["class_id"]) for doc_id, row in rows.items()}


@pytest.mark.parametrize("count_links", [True, False])
def test_matches_brute_force_on_skewed_data_with_small_blocks(spark, count_links):
    rng = random.Random(1)
    base_words, shared_prefix, chain_words, boundary_words = (
        random_words(rng, n) for n in (100, 70, 400, 14)
    )
    cluster = [[*base_words[:n], f"w{n}", *base_words[n + 1 :]] for n in range(100)]
    prefixed_docs = [
        shared_prefix + random_words(rng, rng.randint(4, 14)) for _ in range(60)
    ]
    chain = [chain_words[n : n + 100] for n in range(0, 300, 10)]
    texts = [
        " ".join(words)
        for words in [
            *cluster,
            *prefixed_docs,
            *chain,
            boundary_words,
            boundary_words[:12],
            boundary_words[:11],
        ]
    ]
    texts += (
        [texts[50].upper()] * 100
        + ["Two words", "two\nwords", "words two"]
        + EDGE_CASE_TEXTS * 2
    )
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, texts), "class_id", "keys", "fingerprint"
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}
    with using_settings(spark, STRESS_SPARK_CONF | small_batch_conf):
        actual = collect_components(
            jaccard_join(docs, block_rows=8, count_links=count_links)
        )
    expected = brute_force_jaccard(dict(enumerate(texts))).items()
    assert actual == {
        n: (n_links if count_links else None, class_id)
        for n, (n_links, class_id) in expected
    }


def test_shuffle_volume_is_linear_in_cluster_size(spark):
    base_text = " ".join(random_words(random.Random(1), 60))
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", f"concat('{base_text} ', id) AS text"
    )
    with counting_rows(spark) as counts:
        clusters_df = jaccard_join(docs, max_hashes=32, block_rows=4, count_links=False)
        assert collect_values(clusters_df, "class_id") == [0] * 2000
    # Replicating each document to every block would shuffle a million rows.
    assert counts["shuffled"] < 200_000


def test_near_duplicate_documents_matches_brute_force(spark, sample_dir):
    texts = dict(collect_values(read_documents(spark, sample_dir), "doc_id", "text"))
    assert collect_components(
        near_duplicate_documents(spark, sample_dir)
    ) == brute_force_jaccard(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(5, "same text"), (5, "same text"), (7, "Same text"), (None, "same text")]
    rows += [(8, None), (9, None), (10, "one version"), (10, "another version")]
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": n, "text": t} for n, t in rows]), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_values(deduplicated_df, "doc_id") == [None, 5, 8, 9, 10, 10]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_lsh_banding_achieves_expected_recall_at_threshold():
    banding = LshBanding.for_recall(0.8, 0.95, 64)
    rng = random.Random(2)
    word_lists = [random_words(rng, 104) for _ in range(1000)]
    full_keys, prefix_keys = (
        banding.signatures(
            [hash_shingles(" ".join(words[:n]), 5) for words in word_lists]
        ).field("keys")
        for n in (104, 84)
    )
    collisions = [
        not set(a).isdisjoint(b)
        for a, b in zip(full_keys.to_pylist(), prefix_keys.to_pylist())
    ]
    assert banding.bands * banding.rows <= 64
    assert np.mean(collisions) == pytest.approx(banding.recall(0.8), abs=0.02)
    with pytest.raises(ValueError, match="too few"):
        LshBanding.for_recall(0.1, 0.999, 8)


@given(*[st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=8)] * 2)
@settings(deadline=None, database=None, derandomize=True)
def test_intersection_sizes(left_sets, right_sets):
    arrays = (
        [np.array(sorted(values), np.uint64) for values in side]
        for side in (left_sets, right_sets)
    )
    assert intersection_sizes(*arrays).tolist() == [
        [len(a & b) for b in right_sets] for a in left_sets
    ]
