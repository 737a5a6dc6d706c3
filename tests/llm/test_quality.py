"""Tests for quality co-training: held-out accuracy and pseudo-labeling across feature views."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import df_from_dicts, collect_values
from tracklytics.llm.learning import LogisticModel, sigmoid
from tracklytics.llm.quality import (
    co_train,
    extract_document_features,
    document_quality,
    score_quality,
)
from tracklytics.llm.tables import read_labels


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    rows = collect_by_id(document_quality(spark, sample_dir))
    labels = collect_values(read_labels(spark, sample_dir), "doc_id", "quality")
    held_out = [
        (rows[doc_id]["score"], label)
        for doc_id, label in labels
        if rows[doc_id]["held_out"]
    ]
    scores, y_true = np.transpose(held_out)
    assert np.mean((scores >= 0.5) == y_true) > 0.97
    assert np.mean((scores - y_true) ** 2) < 0.02


def test_content_view_learns_unlabeled_spam_from_metadata_pseudo_labels(spark):
    rng = random.Random(1)

    def make_docs(count: int, source: str, transform=str) -> list[dict]:
        texts = (
            " ".join(map(transform, random_words(rng, rng.randint(40, 80))))
            for _ in range(count)
        )
        return [{"text": text, "source": source} for text in texts]

    labeled = make_docs(80, "library") + make_docs(80, "farm", "{}###".format)
    unlabeled = make_docs(300, "library") + make_docs(300, "farm", str.upper)
    features_df = extract_document_features(documents(spark, labeled + unlabeled))
    labels_df = df_from_dicts(
        spark, [{"doc_id": n, "quality": int(n < 80)} for n in range(160)], LABEL_SCHEMA
    )
    uppercase_df = extract_document_features(
        documents(spark, make_docs(20, "elsewhere", str.upper))
    )

    baseline, co_trained = (
        co_train(features_df, labels_df, rounds, min_confidence=0.7)
        for rounds in (0, 2)
    )

    assert min(co_trained.taught.values()) > 0
    assert (
        min(collect_values(score_quality(uppercase_df, baseline), "content_score"))
        > 0.1
    )
    assert (
        max(collect_values(score_quality(uppercase_df, co_trained), "content_score"))
        < 0.1
    )


def test_scores_all_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        {"doc_id": None, "text": "no id"},
        *[{"doc_id": 3, "text": "twice"}] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "content", "views", "score")
    features_df = extract_document_features(docs)
    labels = [
        {"doc_id": doc_id, "quality": label}
        for doc_id, label in [(0, 0), (3, 0), (3, 1), (4, None)]
    ]
    model = co_train(features_df, df_from_dicts(spark, labels, LABEL_SCHEMA), rounds=1)
    scores = collect_values(score_quality(features_df, model), "score")
    assert len(scores) == len(rows)
    assert all(0 < score < 1 for score in scores)


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = extract_document_features(documents(spark, []))
    model = co_train(empty_df, df_from_dicts(spark, [], LABEL_SCHEMA))
    assert score_quality(empty_df, model).collect() == []
    scored_df = score_quality(extract_document_features(documents(spark, ["a"])), model)
    assert collect_values(scored_df, "score") == [0.5]


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((500, 2))
    model = LogisticModel.fit(
        features, sigmoid(features @ [2, -1] + 0.5), np.ones(500), 1e-6
    )
    assert [*model.slopes, model.intercept] == pytest.approx([2, -1, 0.5], abs=1e-2)
