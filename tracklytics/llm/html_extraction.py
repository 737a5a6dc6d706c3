"""Main text extraction from HTML by neural sequence labelling (based on Leonhardt et al., 2020).

A page is a sequence of leaf blocks. Each block is encoded as its hashed tag path, hashed words and
a few numeric features, and a bidirectional LSTM classifies it using the whole page as context.

Training is weakly supervised and needs no annotated pages. Labels for a bounded sample are derived
from semantic markup such as ``nav`` and ``article``. That markup is masked in some training
examples, so the model also learns to identify articles from their words, links and context.
"""

from __future__ import annotations

from collections import defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.llm.batches import (
    flatten_with_offsets,
    sizes_to_offsets,
    apply_text_udf,
    ragged_range,
    iter_text_slices,
    sanitize_text,
)
from tracklytics.llm.hashing import hash_words
from tracklytics.llm.html_blocks import Block, leaf_blocks
from tracklytics.llm.learning import Adam, collect_text_sample
from tracklytics.llm.lstm import BiLstm
from tracklytics.llm.tables import read_pages

_PATH_BUCKETS, _WORD_BUCKETS = 48, 32
# Feature vector layout. Columns up to and including the path features are derived from markup.
_FURNITURE, _IN_ARTICLE, _BESIDE_ARTICLE = range(3)
_PATH_FEATURES = slice(3, 3 + _PATH_BUCKETS)
_WORD_FEATURES = slice(_PATH_FEATURES.stop, _PATH_FEATURES.stop + _WORD_BUCKETS)
_LINK_SHARE, _LENGTH, _PROSE_SHARE, _VECTOR_SIZE = range(
    _WORD_FEATURES.stop, _WORD_FEATURES.stop + 4
)
_FLAG_WEIGHT = 2.0
# Maximum training sequence length in blocks (longer pages are split), and sequences per batch.
_RUN_LENGTH, _RUNS_PER_STEP = 48, 32


class _TrainingExamples(NamedTuple):
    vectors: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray


@lru_cache(maxsize=1 << 14)
def _vectorize_path(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(_PATH_BUCKETS, np.float32)
    vector[hash_words([*path, ">".join(path[-2:])]) % _PATH_BUCKETS] = 0.3
    return vector


def _compute_page_features(blocks: list[Block]) -> list[tuple]:
    """Return three markup flags, link density, length and ancestor prose share for each block."""
    prose_lengths: dict[int, float] = defaultdict(float)
    for text, element, link_density in blocks:
        if not element.furniture:
            prose_lengths[element.containers[-1]] += len(text) * (1 - link_density)
    max_prose_length = max([1, *prose_lengths.values()])
    has_article = any(
        block.element.article and not block.element.furniture for block in blocks
    )
    return [
        (
            element.furniture,
            element.article,
            has_article and not element.article,
            link_density,
            len(text),
            max(map(prose_lengths.__getitem__, element.containers)) / max_prose_length,
        )
        for text, element, link_density in blocks
    ]


def vectorize_blocks(pages: list[list[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages."""
    blocks = [block for page in pages for block in page]
    vectors = np.zeros((len(blocks), _VECTOR_SIZE), np.float32)
    if not blocks:
        return vectors
    features = np.array(
        [row for page in pages for row in _compute_page_features(page)], np.float32
    )
    vectors[:, : _PATH_FEATURES.start], vectors[:, _WORD_FEATURES.stop :] = (
        _FLAG_WEIGHT * features[:, :3],
        features[:, 3:],
    )
    vectors[:, _LENGTH] = np.log(vectors[:, _LENGTH] / 64) / 2
    vectors[:, _PATH_FEATURES] = [
        _vectorize_path(block.element.path) for block in blocks
    ]

    words, offsets = flatten_with_offsets(
        pc.split_pattern(pa.array([block.text for block in blocks]), " ")
    )
    words = words.dictionary_encode()
    words_per_block = np.diff(offsets)
    vocabulary = pc.utf8_lower(words.dictionary).to_numpy(zero_copy_only=False)
    buckets = (hash_words(vocabulary) % _WORD_BUCKETS).astype(np.int64)[
        words.indices.to_numpy()
    ]
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, words_per_block) + buckets
    )
    counts = np.bincount(flat_indices, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    vectors[:, _WORD_FEATURES] = counts / (words_per_block[:, None] + 2)
    return vectors


def derive_markup_labels(blocks: list[Block]) -> list[float]:
    """Derive weak labels from markup: 1 for main text, 0 for other text and NaN if ambiguous."""

    def label_block(
        boilerplate_idx, in_article, outside_article, link_density, length, prose_share
    ) -> float:
        if boilerplate_idx or outside_article:
            return 0.0
        if link_density > 0.5:
            return np.nan if in_article and prose_share > 0.5 else 0.0
        if in_article or prose_share > 0.5:
            return 1.0
        return 0.0 if length < 200 and prose_share < 0.2 else np.nan

    return [label_block(*features) for features in _compute_page_features(blocks)]


def fit_block_labeller(
    pages_df: DataFrame,
    max_pages: int = 1_000,
    max_bytes: int = 32 << 20,
    max_blocks: int = 100_000,
    hidden_size: int = 16,
    steps: int = 300,
    html_col: str = "html",
) -> BiLstm:
    """Train the block labeller on a sample of at most ``max_pages`` distinct pages.

    ``max_bytes`` and ``max_blocks`` cap the total sample size. Synthetic pages are always included,
    so even an empty DataFrame produces a usable model.
    """
    sample = collect_text_sample(
        pages_df.select(sanitize_text(html_col).alias("text")), max_pages, max_bytes
    )
    vectors, labels, lengths = [], [], []
    for markup in [*_generate_synthetic_pages(), *sample["text"].to_pylist()]:
        blocks = leaf_blocks(markup)
        if len(labels) + len(blocks) <= max_blocks:
            vectors.append(vectorize_blocks([blocks]))
            labels += derive_markup_labels(blocks)
            lengths += np.diff(
                [*range(0, len(blocks), _RUN_LENGTH), len(blocks)]
            ).tolist()
    examples = _TrainingExamples(
        np.concatenate(vectors), sizes_to_offsets(lengths), np.array(labels)
    )

    rng = np.random.default_rng(0)
    model = BiLstm.initial(_VECTOR_SIZE, hidden_size, rng)
    optimiser = Adam(model.parameters)
    for step in range(steps):
        vectors, offsets, labels = _sample_augmented_batch(examples, rng)
        weights = np.isfinite(labels) / len(labels)
        gradients = model.gradients(vectors, offsets, np.nan_to_num(labels), weights)
        optimiser.step(gradients, 0.03 * (1 - step / steps))
    return model


def _generate_synthetic_pages() -> list[str]:
    """Generate small pages of varying size, with and without semantic markup."""
    pages = []
    for count in range(1, 25):
        links = "".join(f"<li><a href=/>link {n}</a>" for n in range(count % 7))
        sentences = [f"This is sentence {n} of the text." for n in range(count)]
        body = "".join(
            f"<p>{' '.join(sentences[n :: n + 1])}" for n in range(1 + count % 6)
        )
        comments = "".join(
            f"<div class=comment>Reader<p>{s}</div>" for s in sentences[: count % 4]
        )
        pages += [
            f"<nav><ul>{links}</ul></nav><article><h1>Title</h1>{body}</article>{comments}<p>Imprint",
            f"<ul>{links}</ul><div><h2>Title {count}</h2>{body}</div>{comments}<div><p>Imprint</div>",
        ]
    return pages


def _sample_augmented_batch(
    examples: _TrainingExamples, rng: np.random.Generator
) -> _TrainingExamples:
    """Sample block sequences and augment them to cover markup the training data may lack."""
    sequence_ids = rng.integers(len(examples.offsets) - 1, size=_RUNS_PER_STEP)
    lengths = np.diff(examples.offsets)[sequence_ids]
    rows = ragged_range(examples.offsets[sequence_ids], lengths)
    vectors = examples.vectors[rows]
    labels = examples.labels[rows]
    augmentation_draw = np.repeat(rng.random(len(sequence_ids)), lengths)

    # For some sequences, randomise the tag paths, perturb the link density and prose share of
    # article blocks, and relabel random blocks as boilerplate.
    is_augmented = augmentation_draw < 0.4
    vectors[is_augmented, _PATH_FEATURES] = 0.3 * (
        rng.random((is_augmented.sum(), _PATH_BUCKETS)) < 0.15
    )
    is_perturbed = (
        is_augmented
        & (vectors[:, _IN_ARTICLE] * labels > 0)
        & (rng.random(len(rows)) < 0.3)
    )
    vectors[is_perturbed, _LINK_SHARE] = rng.random(is_perturbed.sum()) ** 3 / 2
    vectors[is_perturbed, _PROSE_SHARE] = rng.random(is_perturbed.sum()) ** 3
    is_relabelled = is_augmented & (rng.random(len(rows)) < 0.2)
    vectors[is_relabelled, _FURNITURE], labels[is_relabelled] = _FLAG_WEIGHT, 0
    # For some of the remaining sequences, mask all markup features.
    is_masked = augmentation_draw > 0.8
    vectors[is_masked, : _PATH_FEATURES.start], vectors[is_masked, _PATH_FEATURES] = (
        0,
        _vectorize_path(("html", "body", "div")),
    )
    return _TrainingExamples(vectors, sizes_to_offsets(lengths), labels)


def predict_main_texts(html_pages: pa.Array, labeller: BiLstm) -> pa.Array:
    """Return the predicted main text of each page, one block per line."""
    texts = []
    for batch_slice in iter_text_slices(html_pages, 1 << 19):
        pages = list(map(leaf_blocks, html_pages[batch_slice].to_pylist()))
        logits = labeller.logits(
            vectorize_blocks(pages), sizes_to_offsets(list(map(len, pages)))
        )
        is_main = iter((logits > 0).tolist())
        texts += [
            "\n".join(block.text for block in page if next(is_main)) for page in pages
        ]
    return pa.array(texts, pa.string())


def extract_main_text(
    pages_df: DataFrame, labeller: BiLstm, html_col: str = "html"
) -> DataFrame:
    """Add or replace the ``text`` (main text of the whole page) and ``n_chars`` (length) columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Null, empty and boilerplate-only pages produce an empty string.
    Every row, including duplicates, is processed independently without a shuffle.
    """
    text = apply_text_udf(
        lambda html_pages: predict_main_texts(html_pages, labeller), "string", html_col
    )
    return pages_df.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and footers."""
    pages_df = read_pages(spark, data_dir)
    extracted_df = extract_main_text(pages_df, fit_block_labeller(pages_df))
    return extracted_df.select("page_id", "url", "text", "n_chars")
