"""Interpolated Kneser-Ney character models, estimated with Spark and stored in sorted hash arrays.

Tasks count the highest-order n-grams across all texts. Spark then derives the lower-order
continuation counts and the total for each context. Each model is pruned to its most frequent
n-grams, and the pruned probability mass goes to the back-off weights of their contexts.
"""

from __future__ import annotations

import pickle
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklytics.llm.batches import (
    sizes_to_offsets,
    prepare_executors,
    ragged_range,
    segment_sums,
    iter_text_slices,
)
from tracklytics.llm.hashing import combine_hashes, code_points, map_characters
from tracklytics.session import materialize

_SPACE = ord(" ")
# Base probability of a character before any counts are applied. All models share it so that their
# cross-entropies are comparable.
UNSEEN_PROBABILITY = 2.0**-14


@dataclass(frozen=True)
class HashArray:
    """A lookup table backed by sorted 64-bit keys and a parallel array of values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray, dtype: type) -> HashArray:
        """Build a lookup table by summing ``values`` per distinct key."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return cls(
            unique_keys, np.bincount(inverse, values, len(unique_keys)).astype(dtype)
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """``P(c | context) = grams[context + c] + (1 - contexts[context]) * P(c | context[1:])``."""

    grams: HashArray
    contexts: HashArray


def _normalize_character(character: str) -> int:
    is_part_of_word = unicodedata.category(character)[0] in "LM"
    return ord(character.lower()[0]) if is_part_of_word else _SPACE


def extract_ngrams(
    texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams, the index of the one ending at each character, and text offsets.

    Texts are normalized to lowercase words, each followed by one space. Anything other than a
    letter or mark separates words. Each text is left-padded with spaces for initial context.
    """
    symbols = map_characters(code_points(" ".join([*texts, ""])), _normalize_character)
    in_word = symbols != _SPACE
    retained_indices = np.flatnonzero(in_word | np.roll(in_word, 1))
    offsets = retained_indices.searchsorted(
        sizes_to_offsets([len(text) + 1 for text in texts])
    )
    padded = np.insert(symbols[retained_indices], np.repeat(offsets, order), _SPACE)
    windows = sliding_window_view(padded, order)
    starts = ragged_range(
        offsets[:-1] + np.arange(len(texts)) * order + 1, np.diff(offsets)
    )
    ngram_ids, unique_hashes = pd.factorize(
        combine_hashes(windows.T, len(windows))[starts], size_hint=1 << 16
    )
    window_indices = np.empty(len(unique_hashes), np.int64)
    window_indices[ngram_ids] = starts
    return windows[window_indices], ngram_ids, offsets


def iter_ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last character given its context."""
    hashes_by_order = [
        [
            np.unique(
                combine_hashes(ngrams.T[start:end], len(ngrams)), return_inverse=True
            )
            for end in (None, -1)
        ]
        for start in reversed(range(ngrams.shape[1]))
    ]
    for model in models:
        probs = np.full(len(ngrams), UNSEEN_PROBABILITY)
        for (suffixes, suffix_indices), (contexts, context_indices) in hashes_by_order:
            probs *= (1 - model.contexts.get(contexts))[context_indices]
            probs += model.grams.get(suffixes)[suffix_indices]
        yield probs


def compute_cross_entropies(
    models: Sequence[CharacterModel], texts: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-model matrix of bits per character, and the normalized text lengths."""
    ngrams, ngram_ids, offsets = extract_ngrams(texts, order)
    bits = np.zeros((len(texts), len(models)))
    for model_id, probs in enumerate(iter_ngram_probabilities(models, ngrams)):
        bits[:, model_id] = segment_sums(np.log2(1 / probs)[ngram_ids], offsets)
    lengths = np.diff(offsets)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in ``text`` for each integer ``part``, returning ``part, gram, count``."""
    prepare_executors(texts_df.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch["part"].unique():
                part_texts = batch["text"].filter(pc.equal(batch["part"], part))
                for text_slice in iter_text_slices(part_texts):
                    ngrams, ngram_ids, _ = extract_ngrams(
                        part_texts[text_slice].to_pylist(), order
                    )
                    yield pa.record_batch(
                        {
                            "part": pa.repeat(part, len(ngrams)),
                            "gram": pa.array(
                                ngrams.view(f"<U{order}").ravel(), pa.string()
                            ),
                            "count": np.bincount(ngram_ids),
                        }
                    )

    counts_df = texts_df.select("part", "text").mapInArrow(
        count_partition, "part int, gram string, count long"
    )
    return counts_df.groupBy("part", "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts_df: DataFrame, order: int, model_count: int, max_grams: int
) -> list[CharacterModel]:
    """Estimate models 0, 1, ... from ``model, gram, count`` rows, pruning each to ``max_grams``."""
    prepare_executors(counts_df.sparkSession)
    suffix_expr = "k -> struct(right(gram, k) AS gram, right(gram, k + 1) AS longer)"
    ngram_stats_df = materialize(
        counts_df.selectExpr(
            "model", "count", f"inline(transform(sequence(1, {order}), {suffix_expr}))"
        )
        .groupBy("model", "gram")
        .agg(
            F.sum("count").alias("frequency"),
            F.count_distinct("longer").alias("continuations"),
        )
        .selectExpr(
            "model",
            "gram",
            "length(gram) AS size",
            f"IF(length(gram) = {order}, frequency, continuations) AS count",
            "int(8 * log2(frequency)) AS level",
        )
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY model, left(gram, size - 1)) AS total"
        )
    )
    # Safe to collect: at most a few hundred rows per model and n-gram size.
    summary = (
        ngram_stats_df.groupBy("model", "size", "level")
        .agg(
            F.count("*").alias("grams"),
            F.count_if(F.col("count") == 1).alias("once"),
            F.count_if(F.col("count") == 2).alias("twice"),
        )
        .toArrow()
        .to_pandas()
    )
    summaries = [
        summary[summary["model"] == model_id] for model_id in range(model_count)
    ]
    pruning_thresholds = F.lit(
        [_find_pruning_threshold(stats, max_grams) for stats in summaries]
    )

    def build_serialized_model(ngrams):
        model_id = ngrams["model"][0].as_py()
        serialized = pickle.dumps(_build_model(ngrams, summaries[model_id]))
        return pa.table({"model": [model_id], "packed": [serialized]})

    # Build the models on the executors, since each is far smaller than its input rows.
    frequent_df = ngram_stats_df.where(
        F.col("level") > F.get(pruning_thresholds, "model")
    )
    serialized_models = dict(
        frequent_df.groupBy("model")
        .applyInArrow(build_serialized_model, "model long, packed binary")
        .collect()
    )
    empty = HashArray(np.zeros(0, np.uint64), np.zeros(0))
    return [
        (
            pickle.loads(serialized_models.pop(model_id))
            if model_id in serialized_models
            else CharacterModel(empty, empty)
        )
        for model_id in range(model_count)
    ]


def _find_pruning_threshold(summary: pd.DataFrame, max_grams: int) -> int:
    cumulative_counts = (
        summary.groupby("level")["grams"].sum().sort_index(ascending=False).cumsum()
    )
    return int(max(cumulative_counts.index[cumulative_counts > max_grams], default=-1))


def _build_model(ngrams: pa.Table, summary: pd.DataFrame) -> CharacterModel:
    ngram_hashes = []
    context_hashes = []
    discounted_probs = []
    for size, stats in summary.groupby("size"):
        singletons = stats["once"].sum()
        doubletons = stats["twice"].sum()
        discount = np.clip(
            (singletons + 1) / (singletons + 2 * doubletons + 2), 0.1, 0.9
        )
        group = ngrams.filter(pc.equal(ngrams["size"], size)).sort_by("gram")
        symbols = code_points("".join(group["gram"].to_pylist())).reshape(-1, size)
        ngram_hashes.append(combine_hashes(symbols.T, len(group)))
        context_hashes.append(combine_hashes(symbols.T[:-1], len(group)))
        discounted_probs.append(
            (group["count"].to_numpy() - discount) / group["total"].to_numpy()
        )
    discounted_probs = np.concatenate(discounted_probs)
    return CharacterModel(
        HashArray.of_sums(np.concatenate(ngram_hashes), discounted_probs, np.float32),
        # Use float64 because the back-off weight (1 - sum) can be tiny.
        HashArray.of_sums(np.concatenate(context_hashes), discounted_probs, np.float64),
    )
