"""Test Kneser-Ney smoothing, held-out language identification and unknown-language rejection."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, df_from_tuples, collect_values
from tracklytics.llm.kneser_ney import (
    UNSEEN_PROBABILITY,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
)
from tracklytics.llm.language_id import (
    document_languages,
    fit_language_identifier,
    identify_languages,
)
from tracklytics.llm.tables import read_documents


def trigrams(text: str) -> list[str]:
    padded = f"  {text} "
    return [padded[n : n + 3] for n in range(len(padded) - 2)]


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    counts = {
        3: Counter(
            ngram for train_text in train_texts for ngram in trigrams(train_text)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return UNSEEN_PROBABILITY
        ngram_counts = counts[len(ngram)]
        n1, n2 = (list(ngram_counts.values()).count(n) for n in (1, 2))
        discount = np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.1, 0.9)
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * compute_probability(ngram[1:])
        return (max(ngram_counts[ngram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    return -np.mean(np.log2(list(map(compute_probability, trigrams(text)))))


def test_models_match_reference_interpolated_kneser_ney(spark):
    train_texts = [
        "the cat sat on the mat",
        "a cat and a hat",
        "that is that",
        "that is that",
    ]
    counts_df = count_ngrams(
        df_from_tuples(spark, [(0, t) for t in train_texts], "part int, text string"), 3
    )
    counts_df = counts_df.withColumnRenamed("part", "model")
    (full_model,), (pruned_model,) = (
        estimate_models(counts_df, 3, 1, limit) for limit in (1000, 30)
    )
    cross_entropies, _ = compute_cross_entropies(
        [full_model, pruned_model], ["The hat, 2 cats!", "", "zoë sat"], 3
    )
    expected_first, expected_last = (
        reference_cross_entropy(train_texts, text)
        for text in ("the hat cats", "zoë sat")
    )
    assert cross_entropies[:, 0] == pytest.approx([expected_first, 0, expected_last])
    assert 10 < len(pruned_model.grams.keys) <= 30
    assert np.isfinite(cross_entropies).all()


def test_held_out_documents_are_identified_and_accepted(spark, sample_dir):
    true_labels = dict(
        collect_values(read_documents(spark, sample_dir), "doc_id", "lang")
    )
    rows = collect_by_id(document_languages(spark, sample_dir))
    held_out = [row for row in rows.values() if row["held_out"]]
    assert rows.keys() == true_labels.keys()
    assert 0.15 < len(held_out) / len(rows) < 0.25
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.99
    )
    assert not any(row["rejected"] for row in held_out)


def test_handles_edge_case_texts_and_rejects_unknown_languages(spark):
    rng = random.Random(1)
    # Three synthetic languages; the last has no labelled training data.
    vocabularies = [
        random_words(rng, 60, alphabet)
        for alphabet in ("aeklmst", "aiuprst", "aeiulmp")
    ]

    def make_text(lang_index: int) -> str:
        return " ".join(rng.choices(vocabularies[lang_index], k=rng.randint(10, 60)))

    rows = [{"text": make_text(n % 2), "lang": "xy"[n % 2]} for n in range(600)]
    rows += [
        {"text": make_text(2)},
        {"text": None, "lang": "none"},
        {"text": "42", "lang": "digits"},
    ]
    identifier = fit_language_identifier(
        with_conflicting_columns(documents(spark, rows), "language", "aside")
    )
    assert identifier.languages == ["x", "y"]

    mixed_language_text = f"{make_text(0)} " + f"{make_text(1)} " * 3000
    texts = [
        *EDGE_CASE_TEXTS,
        make_text(2),
        "Совсем другой язык",
        make_text(0),
        mixed_language_text,
    ]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, texts), "score"), identifier
    )
    predictions = [
        row[1:]
        for row in collect_values(result_df, "doc_id", "lang_pred", "score", "rejected")
    ]
    assert predictions[:4] == [("und", 0, True)] * 4
    assert all(lang in "xy" and rejected for lang, _, rejected in predictions[4:-2])
    assert [(lang, score > 0.9) for lang, score, _ in predictions[-2:]] == [
        ("x", True),
        ("y", True),
    ]
    assert (
        get_physical_plan(result_df.filter("NOT rejected")).count("ArrowEvalPython")
        == 1
    )


def test_predicts_undetermined_without_training_data(spark):
    identifier = fit_language_identifier(documents(spark, []))
    assert identify_languages(documents(spark, []), identifier).collect() == []
    result_df = identify_languages(documents(spark, ["a", "1"]), identifier)
    assert collect_values(result_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [{"text": "the same", "lang": lang} for lang in "ba"])
    result_df = identify_languages(docs, fit_language_identifier(docs))
    assert collect_values(result_df, "lang_pred", "rejected") == [("a", False)] * 2


@pytest.mark.parametrize("rare_texts", [1, 3, 40])
def test_rare_language_does_not_inherit_baseline_cross_entropy(spark, rare_texts):
    rng = random.Random(2)
    # Synthetic languages: two with small vocabularies and a rare one with far higher cross-entropy.
    vocabularies = [
        random_words(rng, 60, alphabet) for alphabet in ("aeklmst", "aiuprst")
    ]
    cjk_chars = [chr(0x4E00 + n) for n in range(200)]
    common_samples = [
        " ".join(rng.choices(vocabularies[n % 2], k=30)) for n in range(4000)
    ]
    rare_samples = [
        "".join(rng.choices(cjk_chars, k=300)) for _ in range(rare_texts + 10)
    ]
    rows = [
        {"text": text, "lang": "xy"[n % 2]} for n, text in enumerate(common_samples)
    ]
    rows += [{"text": text, "lang": "z"} for text in rare_samples[10:]]
    identifier = fit_language_identifier(documents(spark, rows), calibration_rows=30)

    result_df = identify_languages(
        documents(spark, [*rare_samples[:10], "Совсем другой язык"]), identifier
    )
    predictions = [
        row[1:] for row in collect_values(result_df, "doc_id", "lang_pred", "rejected")
    ]
    assert predictions[:10] == [("z", False)] * 10
    assert predictions[10][1]
    assert (
        identifier.usual_bits[2] > 7
        if rare_texts > 1
        else np.isnan(identifier.usual_bits[2])
    )


def test_baseline_cross_entropy_is_independent_of_calibration_sample(spark):
    rng = random.Random(3)
    texts = [
        " ".join(random_words(rng, 20, "abcd" if n % 2 else "efghijkl"))
        for n in range(400)
    ]
    docs = documents(
        spark, [{"text": text, "lang": "xy"[n % 2]} for n, text in enumerate(texts)]
    )
    sampled_model, full_model = (
        fit_language_identifier(docs, calibration_rows=num_rows)
        for num_rows in (4, 2000)
    )
    assert sampled_model.usual_bits.tolist() == full_model.usual_bits.tolist()
