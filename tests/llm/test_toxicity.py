"""Tests that the toxicity classifier generalizes to held-out documents and unseen misspellings."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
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
from tracklytics.llm.learning import sample_labels
from tracklytics.llm.tables import read_labels
from tracklytics.llm.toxicity import (
    SubwordBags,
    document_toxicity,
    fit_toxicity_model,
    score_toxicity,
)


def test_held_out_false_positive_rate_and_recall(spark, large_dir):
    rows = collect_by_id(document_toxicity(spark, large_dir))
    labels = collect_values(read_labels(spark, large_dir), "doc_id", "toxic")
    held_out = [
        (rows[doc_id]["predicted"], label)
        for doc_id, label in labels
        if rows[doc_id]["held_out"]
    ]
    y_pred, y_true = np.transpose(held_out)
    assert y_pred[y_true == 0].mean() < 0.01
    assert y_pred[y_true == 1].mean() > 0.9
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows.values())


def test_handles_unseen_misspellings_and_edge_case_rows(spark):
    rng = random.Random(1)
    # The toxic term is synthetic test data.
    texts = [
        " ".join(random_words(rng, 30) + ["snorkwuzzler"] * (n % 8 == 0))
        for n in range(400)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 8 == 0)} for n in range(400)] * 2
    labels += [{"doc_id": n, "toxic": 0} for n in (None, 400, 401, 406, 999)] + [
        {"doc_id": 1}
    ]
    train_df = with_conflicting_columns(
        documents(spark, texts + EDGE_CASE_TEXTS), "label", "family", "toxic"
    )
    model = fit_toxicity_model(
        train_df,
        with_conflicting_columns(df_from_dicts(spark, labels, LABEL_SCHEMA), "text"),
    )

    clean_text = " ".join(random_words(rng, 20))
    toxic_texts = [
        f"{clean_text} {word}"
        for word in ("SNORKWUZZLER!", "snorkwuzler", "sn0rkwuzzlers")
    ]
    test_df = with_conflicting_columns(
        documents(spark, [*toxic_texts, clean_text, *EDGE_CASE_TEXTS]),
        "score",
        "predicted",
    )
    predictions = collect_values(
        score_toxicity(test_df, model), "doc_id", "predicted", "score"
    )
    assert [predicted for _, predicted, _ in predictions] == [1] * 3 + [0] * 8
    assert all(0 <= score <= 1 for _, _, score in predictions)


def test_distributed_training_matches_driver_training(spark):
    rng = random.Random(2)
    # Both toxic terms are synthetic test data; the second is less frequent.
    toxic_terms = ["snorkwuzzler"] * 60 + ["vurtzyquux"] * 15 + [""] * 325
    train_df = documents(
        spark, [" ".join([*random_words(rng, 30), word]) for word in toxic_terms]
    )
    labels = [
        {"doc_id": n, "toxic": int(bool(word))} for n, word in enumerate(toxic_terms)
    ]
    driver_model, distributed_model = (
        fit_toxicity_model(
            train_df,
            df_from_dicts(spark, labels, LABEL_SCHEMA),
            max_entries=max_entries,
            steps=20,
        )
        for max_entries in (2_000_000, 1_000)
    )
    assert distributed_model.buckets.tolist() == driver_model.buckets.tolist()
    assert distributed_model.vectors == pytest.approx(driver_model.vectors, abs=1e-6)
    assert distributed_model.biases == pytest.approx(driver_model.biases)
    clean_text = " ".join(random_words(rng, 20))
    clean_score, toxic_score = distributed_model.predict(
        pa.array([clean_text, f"{clean_text} vurtzyquux"])
    )
    assert clean_score < 0.3 < toxic_score


def test_predicts_non_toxic_without_labels(spark):
    model = fit_toxicity_model(
        documents(spark, []), df_from_dicts(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert collect_values(
        score_toxicity(documents(spark, ["a", None]), model), "predicted"
    ) == [0, 0]


def test_subword_bags_contain_words_and_character_ngrams():
    bags = SubwordBags.of(pa.array(["Abc, abc a", "", "..."]))
    text_indices, _, counts = bags.counts()
    # "<abc>" yields the word plus 3 + 2 + 1 n-grams; "<a>" yields the word plus one n-gram.
    assert (text_indices.tolist(), sorted(counts)) == ([0] * 9, [1] * 2 + [2] * 7)
    assert bags.sizes.tolist() == [16, 1, 1]


def test_label_sample_is_capped_per_class_and_reweighted(spark):
    labels_df = spark.range(2000).selectExpr(
        "id AS doc_id", "int(id % 100 = 0) AS toxic"
    )
    sample_df = sample_labels(
        labels_df.filter("doc_id < 1000"), labels_df, "toxic", per_class=99
    )
    assert (
        collect_values(sample_df, "label", "weight")
        == [(0, 10.0)] * 99 + [(1, 1.0)] * 10
    )
