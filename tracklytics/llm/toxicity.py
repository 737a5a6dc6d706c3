"""A fastText-style toxicity classifier: mean-pooled subword embeddings and a linear softmax layer.

Each word and its character n-grams are hashed into buckets, so an unseen misspelling shares most
embeddings with the original word (Bojanowski et al. and Joulin et al., 2017).

Toxic terms are a few words among hundreds, and a naive model would overfit to the rest. Spark
therefore first computes each subword's document frequency per class for feature selection. Subwords
that are significantly more frequent in toxic examples get an embedding, with a prior that widens
with the frequency ratio; all others keep the zero vector. The embeddings and the softmax layer are
then trained jointly in NumPy. If the training set is too large to collect to the driver, the same
gradients are aggregated across Spark tasks.
"""

from __future__ import annotations

import math
import pickle
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.llm.batches import (
    flatten_with_offsets,
    sizes_to_offsets,
    apply_text_udf,
    ragged_range,
    segment_sums,
    make_struct_array,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from tracklytics.llm.hashing import (
    combine_hashes,
    code_points,
    hash_shingles,
    hash_words,
)
from tracklytics.llm.learning import Adam, sample_labels
from tracklytics.llm.tables import in_fold, read_documents, read_labels
from tracklytics.session import materialize_with_metrics

_BUCKET_BITS = 21
_NGRAM_SIZES = (3, 4, 5, 6)
# A subword gets an embedding if it is more than twice as frequent in toxic examples and its
# likelihood-ratio statistic is significant at p = 0.01.
_MIN_LOG_RATIO, _MIN_EVIDENCE = math.log(2), 6.6
# An embedding's prior scale per unit of log ratio above the minimum. It is large because mean
# pooling greatly dilutes each embedding.
_PRIOR_SCALE = 300.0
# Materialising every subword of a text takes far more memory than averaging them.
_COUNT_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class SubwordBags:
    """Ragged arrays mapping texts to dictionary-encoded words, and words to subword buckets."""

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        """Build bags by splitting on whitespace, lowercasing and trimming surrounding punctuation."""
        tokens, text_offsets = flatten_with_offsets(pc.utf8_split_whitespace(texts))
        tokens = tokens.dictionary_encode()
        normalised = pc.utf8_trim(pc.utf8_lower(tokens.dictionary), string.punctuation)
        normalised = normalised.dictionary_encode()
        padded_words = [
            f"<{word}>" for word in normalised.dictionary.to_numpy(zero_copy_only=False)
        ]
        char_offsets = sizes_to_offsets(list(map(len, padded_words)))
        n_chars = char_offsets[-1]
        remaining_chars = np.repeat(
            char_offsets[1:], np.diff(char_offsets)
        ) - np.arange(n_chars)
        char_codes = code_points("".join(padded_words) + " " * max(_NGRAM_SIZES))

        # One row per character: the buckets of the word (if any) and n-grams that start there.
        buckets = np.zeros((n_chars, 1 + len(_NGRAM_SIZES)), np.int32)
        is_valid = np.zeros(buckets.shape, bool)
        buckets[char_offsets[:-1], 0] = hash_words(padded_words) >> (64 - _BUCKET_BITS)
        is_valid[char_offsets[:-1], 0] = np.diff(char_offsets) > len("<>")
        for column, ngram_size in enumerate(_NGRAM_SIZES, 1):
            hashes = combine_hashes(
                [char_codes[i : i + n_chars] for i in range(ngram_size)], n_chars
            )
            buckets[:, column], is_valid[:, column] = (
                hashes >> (64 - _BUCKET_BITS),
                remaining_chars >= ngram_size,
            )
        valid_indices = np.flatnonzero(is_valid)
        word_offsets = valid_indices.searchsorted(char_offsets * buckets.shape[1])
        word_ids = normalised.indices.to_numpy()[tokens.indices.to_numpy()]
        return cls(word_ids, text_offsets, buckets.ravel()[valid_indices], word_offsets)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of subwords in each text, with a minimum of 1."""
        return np.maximum(
            segment_sums(np.diff(self.word_offsets)[self.words], self.text_offsets), 1
        )

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean-pool the rows of ``table`` over each text's subword buckets."""
        word_sums = segment_sums(table.take(self.buckets, axis=0), self.word_offsets)
        return (
            segment_sums(word_sums.take(self.words, axis=0), self.text_offsets)
            / self.sizes[:, None]
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, bucket and count of each distinct (text, bucket) pair, sorted."""
        word_sizes = np.diff(self.word_offsets)[self.words]
        text_indices = np.repeat(np.arange(len(self.sizes)), np.diff(self.text_offsets))
        pairs = np.repeat(text_indices << _BUCKET_BITS, word_sizes)
        pairs += self.buckets[ragged_range(self.word_offsets[self.words], word_sizes)]
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> _BUCKET_BITS, pairs % (1 << _BUCKET_BITS), counts


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for the selected ``buckets``, and softmax ``weights`` and ``biases``."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @cached_property
    def _bucket_logits(self) -> np.ndarray:
        """Per-bucket logits, precomputed because the linear layer commutes with mean pooling."""
        logits = np.zeros((1 << _BUCKET_BITS, len(self.biases)), np.float32)
        logits[self.buckets] = self.vectors @ self.weights
        return logits

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _softmax(SubwordBags.of(texts).means(self._bucket_logits) + self.biases)[
            :, 1
        ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    per_class: int = 10_000,
    max_entries: int = 2_000_000,
    embedding_dim: int = 8,
    steps: int = 150,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train on the full text of at most ``per_class`` documents for each label, 0 and 1.

    Every informative subword gets an embedding. The sparse features are collected to the driver if
    they have at most ``max_entries`` non-zero entries; otherwise training is distributed, which
    produces the same model. Raw text is never collected. Exact duplicates and most near-duplicates
    count once. Without labels the model scores every text 0.
    """
    sampled_labels = F.broadcast(
        sample_labels(docs, labels, label_col, per_class, id_col)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    examples, class_counts = materialize_with_metrics(
        texts.join(sampled_labels, "id")
        .withColumn("family", apply_text_udf(_compute_minhashes, "long", "text"))
        .groupBy("family", "label", "weight")
        .agg(F.min("text").alias("text")),
        clean=F.count_if(F.col("label") == 0),
        toxic=F.count_if(F.col("label") == 1),
    )
    selected_subwords = _select_informative_subwords(
        examples, class_counts["clean"], class_counts["toxic"]
    )
    buckets = selected_subwords["bucket"].to_numpy()
    term_frequencies = apply_text_udf(
        lambda batch: _compute_term_frequencies(batch, buckets),
        "rows array<int>, shares array<float>",
        "text",
    )
    features = with_struct_fields(examples, term_frequencies).drop("text")
    prior_scales = _PRIOR_SCALE * (
        selected_subwords["log_ratio"].to_numpy() - _MIN_LOG_RATIO
    )
    n_partitions = math.ceil(
        selected_subwords["examples"].to_numpy().sum() / max_entries
    )
    if n_partitions > 1:
        return ToxicityModel(
            buckets,
            *_train_distributed(
                features, n_partitions, prior_scales, embedding_dim, steps
            ),
        )
    features = features.toArrow().sort_by(
        [("family", "ascending"), ("label", "ascending")]
    )
    block = _ExampleBlock.of(features, prior_scales)
    return ToxicityModel(
        buckets, *_train(lambda fn: fn(block), prior_scales, embedding_dim, steps)
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text; near-duplicates are likely to share the same value."""
    minhashes = [hash_shingles(text, 5)[:1].sum() for text in texts.to_pylist()]
    return pa.array(np.array(minhashes, np.uint64).view(np.int64))


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency per class within a partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], _COUNT_BATCH_BYTES):
            text_indices, buckets, _ = SubwordBags.of(batch["text"][chunk]).counts()
            labels = batch["label"][chunk].to_numpy()[text_indices]
            np.add.at(counts.ravel(), (labels << _BUCKET_BITS) + buckets, np.int32(1))
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_informative_subwords(
    examples: DataFrame, total_clean: int, total_toxic: int
) -> pa.Table:
    """Select subwords that are significantly more frequent in toxic examples, using a G-test.

    Returns ``bucket, examples, log_ratio``, sorted by bucket.
    """

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        terms = (
            F.when(n > 0, n * F.log(n / (count_a + count_b)))
            for n in (count_a, count_b)
        )
        return sum(term.otherwise(0) for term in terms)

    clean, toxic = F.col("clean"), F.col("toxic")
    alt_log_likelihood = log_likelihood(clean, toxic) + log_likelihood(
        total_clean - clean, total_toxic - toxic
    )
    g_statistic = 2 * (
        alt_log_likelihood - log_likelihood(F.lit(total_clean), F.lit(total_toxic))
    )
    # Smooth the ratios of rare subwords with two pseudocounts, split in proportion to class size.
    smoothing = 2 / max(total_clean + total_toxic, 1)
    ratio = (toxic / max(total_toxic, 1) + smoothing) / (
        clean / max(total_clean, 1) + smoothing
    )
    return (
        examples.select("text", "label")
        .mapInArrow(_count_document_frequencies, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(F.sum(clean).alias("clean"), F.sum(toxic).alias("toxic"))
        .withColumns(
            {
                "examples": clean + toxic,
                "log_ratio": F.log(ratio),
                "evidence": g_statistic,
            }
        )
        .filter(
            (F.col("evidence") >= _MIN_EVIDENCE) & (F.col("log_ratio") > _MIN_LOG_RATIO)
        )
        .select("bucket", "examples", "log_ratio")
        .toArrow()
        .sort_by("bucket")
    )


def _compute_term_frequencies(texts: pa.Array, buckets: np.ndarray) -> pa.StructArray:
    """Return each text's indices into the sorted ``buckets`` and their relative frequencies."""
    bucket_to_row = np.full(1 << _BUCKET_BITS, -1, np.int32)
    bucket_to_row[buckets] = np.arange(len(buckets))
    results = []
    for chunk in iter_text_slices(texts, _COUNT_BATCH_BYTES):
        bags = SubwordBags.of(texts[chunk])
        text_indices, bucket_ids, counts = bags.counts()
        is_selected = bucket_to_row[bucket_ids] >= 0
        offsets = (
            text_indices[is_selected]
            .searchsorted(np.arange(len(bags.sizes) + 1))
            .astype(np.int32)
        )
        frequencies = (
            counts[is_selected] / bags.sizes[text_indices[is_selected]]
        ).astype(np.float32)
        rows = pa.ListArray.from_arrays(offsets, bucket_to_row[bucket_ids[is_selected]])
        results.append(
            make_struct_array(
                rows=rows, shares=pa.ListArray.from_arrays(offsets, frequencies)
            )
        )
    return pa.concat_arrays(results)


@dataclass(frozen=True)
class _ExampleBlock:
    """Training examples in CSR layout, with one-hot ``targets`` and ``importance`` weights.

    ``rows`` holds embedding indices and ``shares`` holds their prior-scaled term frequencies.
    """

    rows: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray
    targets: np.ndarray
    importance: np.ndarray

    @classmethod
    def of(
        cls, features: pa.Table | pa.RecordBatch, prior_scales: np.ndarray
    ) -> _ExampleBlock:
        rows, offsets = flatten_with_offsets(features["rows"])
        rows = rows.to_numpy().astype(np.intp)
        # Embeddings are trained in units of their prior scale.
        scaled_frequencies = (
            flatten_with_offsets(features["shares"])[0].to_numpy() * prior_scales[rows]
        )
        targets = np.eye(2)[features["label"].to_numpy()]
        return cls(
            rows,
            scaled_frequencies,
            offsets,
            targets,
            features["weight"].to_numpy()[:, None],
        )

    def class_weights(self) -> np.ndarray:
        """Return the total sample weight of each class."""
        return (self.targets * self.importance).sum(axis=0)

    def pulls(self, per_class: np.ndarray, biases: np.ndarray) -> np.ndarray:
        """Return cross-entropy gradients for each embedding's logits, then a row for the biases."""
        logits = [
            segment_sums(class_logits[self.rows] * self.shares, self.offsets)
            for class_logits in per_class
        ]
        errors = (
            _softmax(np.column_stack(logits) + biases) - self.targets
        ) * self.importance
        # The two classes' errors are negatives of each other, so only one gradient is computed.
        entry_grads = np.repeat(errors[:, 1], np.diff(self.offsets)) * self.shares
        logit_grads = np.bincount(self.rows, entry_grads, per_class.shape[1])
        return np.vstack(
            [np.column_stack([-logit_grads, logit_grads]), errors.sum(axis=0)]
        )


def _train_distributed(
    features: DataFrame,
    n_partitions: int,
    prior_scales: np.ndarray,
    embedding_dim: int,
    steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `_train` on examples cached on the executors, at the cost of one Spark job per step."""

    def serialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"packed": [pickle.dumps(_ExampleBlock.of(batch, prior_scales))]}
            )

    partitioned = features.repartition(n_partitions, "family").sortWithinPartitions(
        "family", "label"
    )
    blocks = partitioned.mapInArrow(serialise_blocks, "packed binary").rdd.map(
        lambda row: pickle.loads(row.packed)
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _train(
            lambda fn: blocks.map(fn).treeReduce(np.add),
            prior_scales,
            embedding_dim,
            steps,
        )
    finally:
        blocks.unpersist()


def _train(
    sum_over_blocks: Callable[[Callable[[_ExampleBlock], np.ndarray]], np.ndarray],
    prior_scales: np.ndarray,
    embedding_dim: int,
    steps: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit embeddings, weights and biases by minimising cross-entropy under Gaussian priors.

    ``sum_over_blocks(fn)`` returns the sum of ``fn(block)`` over all blocks of examples.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(prior_scales), embedding_dim))
    weights = rng.normal(0, 0.3, (embedding_dim, 2))
    biases = np.log(sum_over_blocks(_ExampleBlock.class_weights) + [1, 1e-9])
    optimiser = Adam([embeddings, weights, biases])
    for step in range(steps):
        grad_sums = sum_over_blocks(
            partial(
                _ExampleBlock.pulls, per_class=(embeddings @ weights).T, biases=biases
            )
        )
        logit_grads = grad_sums[:-1]
        bias_grads = grad_sums[-1]
        gradients = [
            logit_grads @ weights.T + embeddings,
            embeddings.T @ logit_grads + weights,
            bias_grads,
        ]
        optimiser.step(gradients, 0.1 * (1 - step / steps))
    return embeddings * prior_scales[:, None], weights, biases


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Each row is scored independently on its full text, without a shuffle. Null text or text with no
    words is treated as an empty bag and scores the same as text with no informative subwords.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = apply_text_udf(
        lambda texts: pa.array(broadcast_model.value.predict(texts)), "double", text_col
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~is_held_out))
    docs_with_split = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    return score_toxicity(docs_with_split, model).drop("text")
