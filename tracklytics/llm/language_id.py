"""Language identification by the lowest cross-entropy under Kneser-Ney character models.

Two probabilities are calibrated: that the prediction is correct, and that the text is in a known
language. They differ for mixed-language text. For calibration, a second set of models is trained
with 10% of the texts held out. The full holdout set gives each language's baseline bits per
character. A bounded sample of it, stratified by language, is scored three ways: unchanged, with
its true language's model excluded, and reversed. The last two simulate languages that were not
seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.llm.batches import (
    apply_text_udf,
    make_struct_array,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from tracklytics.llm.kneser_ney import (
    UNSEEN_PROBABILITY,
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
)
from tracklytics.llm.learning import LogisticModel, sigmoid
from tracklytics.llm.tables import in_fold, read_documents
from tracklytics.session import materialize

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
# Cap on the margin over the runner-up, in bits per character. Larger margins add no confidence.
_CONFIDENT_MARGIN = 4.0
_UNTRAINED_BITS = -np.log2(UNSEEN_PROBABILITY)
_UNCALIBRATED = LogisticModel(np.zeros(4), 0.0)
_MIN_CALIBRATION_SAMPLES = 10


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, their baseline bits per character on holdout text, and two calibrators.

    A language with only one distinct text has no holdout data, so its ``usual_bits`` is NaN.
    """

    languages: list[str]
    models: list[CharacterModel]
    order: int
    usual_bits: np.ndarray
    is_right: LogisticModel = _UNCALIBRATED
    is_known: LogisticModel = _UNCALIBRATED

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred, score, known_score, bits_per_char`` for each text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        probs = np.zeros((2, len(texts)))
        bits, lengths = compute_cross_entropies(
            self.models, texts.to_pylist(), self.order
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(self.languages)
        if is_scorable.any():
            predictions[is_scorable] = np.array(self.languages, object)[
                bits[is_scorable].argmin(axis=1)
            ]
            features = _calibration_features(
                bits[is_scorable], lengths[is_scorable], self.usual_bits
            )
            probs[:, is_scorable] = [
                sigmoid(calibrator.logits(features))
                for calibrator in (self.is_right, self.is_known)
            ]
        best_bits = bits.min(axis=1, initial=np.inf)
        if self.is_known.slopes.any():
            # Zero out unknown scripts: they barely exceed the baseline of a large-alphabet language.
            probs[:, best_bits >= _UNTRAINED_BITS] = 0
        return make_struct_array(
            lang_pred=pa.array(predictions, pa.string()),
            score=probs[0],
            known_score=probs[1],
            bits_per_char=pa.array(best_bits, mask=~is_scorable),
        )


def _calibration_features(
    bits: np.ndarray, lengths: np.ndarray, baseline_bits: np.ndarray
) -> np.ndarray:
    """Build length-scaled features from the best model's excess over baseline and its margin."""
    best_bits = bits.min(axis=1)
    runner_up_bits = np.sort(
        np.column_stack([bits, best_bits + _CONFIDENT_MARGIN]), axis=1
    )[:, 1]
    baseline = baseline_bits[bits.argmin(axis=1)]
    # If a language has no baseline, use zero excess rather than another language's baseline.
    excess = np.log(
        (1 + best_bits) / (1 + np.where(np.isnan(baseline), best_bits, baseline))
    )
    noise = 1 / np.sqrt(1 + lengths / 16)
    return np.column_stack(
        [excess, excess * noise, noise, np.log1p((runner_up_bits - best_bits) / noise)]
    )


def fit_language_identifier(
    docs_df: DataFrame,
    order: int = 5,
    max_grams: int = 1_000_000,
    max_languages: int = 1_000,
    calibration_rows: int = 2_000,
    calibration_bytes: int = 4 << 20,
    unknown_fraction: float = 0.02,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Fit a model per language on all labeled rows that contain a letter, including duplicates.

    The ``max_grams`` budget is split equally across models to bound collect and broadcast sizes.
    More than ``max_languages`` languages raises ValueError. Each language's baseline uses all of
    its own holdout texts and no others. Calibration uses at most ``calibration_rows`` texts and
    ``calibration_bytes`` in total, and assumes ``unknown_fraction`` of a corpus is in an unknown
    language. With fewer than ten calibration texts, both probabilities are 0.5.
    """
    labeled_df = docs_df.select(
        F.col(lang_col).cast("string"), sanitize_text(text_col)
    ).toDF("lang", "text")
    labeled_df = labeled_df.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    # Split on the text hash so that duplicates are held out together.
    split_hash = F.xxhash64("text", F.lit("aside"))
    in_holdout_fold = F.pmod(split_hash, F.lit(10)) == 0
    splits = labeled_df.groupBy("lang").agg(
        (F.min(in_holdout_fold) != F.max(in_holdout_fold)).alias("is_split"),
        F.min(split_hash).alias("least"),
        F.max(split_hash).alias("greatest"),
    )
    splits = sorted(splits.take(max_languages + 1))
    languages = [split.lang for split in splits]
    if len(languages) > max_languages:
        raise ValueError(f"{lang_col} has more than {max_languages} values.")
    num_languages = len(languages)
    if not num_languages:
        return LanguageIdentifier([], [], order, np.zeros(0))

    # If the holdout fold contains none or all of a language's texts, hold out one text instead.
    is_fallback_holdout = (split_hash == _lookup_by_language(splits, "least")) & (
        split_hash < _lookup_by_language(splits, "greatest")
    )
    labeled_df = labeled_df.select(
        "text",
        (F.array_position(F.lit(languages), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
    ).withColumn(
        "aside",
        F.when(_lookup_by_language(splits, "is_split"), in_holdout_fold).otherwise(
            is_fallback_holdout
        ),
    )
    # The final models come first and use every text. The calibration models exclude the holdout.
    parts_df = labeled_df.selectExpr(
        "text", f"IF(aside, language, language + {num_languages}) AS part"
    )
    counts_df = count_ngrams(parts_df, order).selectExpr(
        f"explode(array_distinct(array(part, part % {num_languages}))) AS model",
        "gram",
        "count",
    )
    models = estimate_models(
        counts_df, order, 2 * num_languages, max_grams // num_languages
    )
    holdout_df = labeled_df.filter("aside")
    baseline_bits, distinct_counts = _compute_language_stats(
        holdout_df, models[num_languages:], order
    )
    sample = _sample_by_language(
        holdout_df, distinct_counts, calibration_rows, calibration_bytes
    )
    calibrators = _calibrate(
        models[num_languages:], order, baseline_bits, sample, unknown_fraction
    )
    return LanguageIdentifier(
        languages, models[:num_languages], order, baseline_bits, *calibrators
    )


def _lookup_by_language(language_rows: list[Row], field: str) -> Column:
    return F.get(F.lit([row[field] for row in language_rows]), "language")


def _compute_language_stats(
    df: DataFrame, models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's median bits under its own model and approximate distinct count."""
    broadcast_models = df.sparkSession.sparkContext.broadcast(models)

    def score_true_language(texts: pa.Array, languages: pa.Array) -> pa.Array:
        bits = np.zeros(len(texts))
        languages = languages.to_numpy()
        for language in np.unique(languages):
            mask = languages == language
            model = broadcast_models.value[language]
            bits[mask] = compute_cross_entropies(
                [model], texts.filter(mask).to_pylist(), order
            )[0][:, 0]
        # An exact median holds every distinct value in memory, so round to limit cardinality.
        return pa.array(bits.round(3))

    language_stats = (
        df.withColumn(
            "bits",
            apply_text_udf(score_true_language, "double", "text", F.col("language")),
        )
        .groupBy("language")
        .agg(F.median("bits"), F.approx_count_distinct("text"))
        .collect()
    )
    broadcast_models.destroy()
    baseline_bits = np.full(len(models), np.nan)
    distinct_counts = np.zeros(len(models))
    for language, median, distinct_count in language_stats:
        baseline_bits[language], distinct_counts[language] = median, distinct_count
    return baseline_bits, distinct_counts


def _sample_by_language(
    df: DataFrame, distinct_counts: np.ndarray, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample distinct texts round-robin by language, up to ``max_rows`` and ``max_bytes``.

    Texts larger than 10% of ``max_bytes`` are excluded.
    """
    # Reallocate the unused quota of small languages to the larger ones.
    sufficient_quotas = (
        n for n in range(max_rows) if np.minimum(distinct_counts, n).sum() >= max_rows
    )
    sampling_rates = (
        2 * next(sufficient_quotas, max_rows) / np.maximum(distinct_counts, 1)
    )
    text_bytes = F.octet_length("text")
    sample_key = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    rank_in_language = F.row_number().over(
        Window.partitionBy("language").orderBy(sample_key)
    )
    candidates_df = df.filter(
        (text_bytes <= max_bytes // 10)
        & (sample_key <= F.get(F.lit(sampling_rates), "language"))
    )
    position = rank_in_language * len(sampling_rates) + F.col("language")
    sample_df = materialize(candidates_df.distinct().withColumn("place", position))
    sizes = (
        sample_df.select("place", text_bytes.alias("size"))
        .orderBy("place")
        .limit(max_rows)
        .toArrow()
    )
    selected_positions = sizes["place"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    return (
        sample_df.filter(F.col("place") <= int(selected_positions.max(initial=-1)))
        .toArrow()
        .sort_by("place")
    )


def _calibrate(
    models: list[CharacterModel],
    order: int,
    baseline_bits: np.ndarray,
    sample: pa.Table,
    unknown_fraction: float,
) -> tuple[LogisticModel, LogisticModel]:
    if len(sample) < _MIN_CALIBRATION_SAMPLES:
        return _UNCALIBRATED, _UNCALIBRATED

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = [
            texts[text_slice].to_pylist()
            for text_slice in iter_text_slices(texts, 1 << 18)
        ]
        return tuple(
            map(
                np.concatenate,
                zip(
                    *(
                        compute_cross_entropies(models, batch, order)
                        for batch in batches
                    )
                ),
            )
        )

    texts = sample["text"].combine_chunks()
    labels = sample["language"].to_numpy()
    bits, lengths = score_texts(texts)
    is_true_language = labels[:, None] == np.arange(len(models))
    unknown_bits = [score_texts(pc.utf8_reverse(texts))[0]]
    if len(models) > 1:
        unknown_bits.append(np.where(is_true_language, np.inf, bits))
    features = np.concatenate(
        [
            _calibration_features(variant_bits, lengths, baseline_bits)
            for variant_bits in (bits, *unknown_bits)
        ]
    )
    is_known = np.arange(len(features)) < len(labels)
    is_correct = is_known & np.resize(bits.argmin(axis=1) == labels, len(features))
    weights = np.where(
        is_known, 1 - unknown_fraction, unknown_fraction / len(unknown_bits)
    )
    return tuple(
        LogisticModel.fit(features, target, weights, 0.01)
        for target in (is_correct, is_known)
    )


def identify_languages(
    docs_df: DataFrame,
    identifier: LanguageIdentifier,
    min_known_score: float = 0.2,
    min_score: float = 0.0,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``lang_pred, score, known_score, bits_per_char`` and ``rejected``.

    ``score`` is the probability that the prediction is correct, and ``known_score`` that the text
    is in a known language. A text is ``rejected`` if either is below its threshold (``min_score``
    and ``min_known_score``). With a calibrated identifier, both are 0 when no model fits the text
    better than an untrained model.

    Null texts and texts without letters get ``und`` and both scores 0. If the identifier has no
    languages, every text gets ``und``, but only null or letterless texts are rejected. Ties go to
    the language that sorts first. Rows are scored independently, without truncation or a shuffle.
    """
    broadcast_identifier = docs_df.sparkSession.sparkContext.broadcast(identifier)
    prediction = apply_text_udf(
        lambda texts: broadcast_identifier.value.predict(texts),
        "lang_pred string, score double, known_score double, bits_per_char double",
        text_col,
    )
    is_low_confidence = (F.col("known_score") < min_known_score) | (
        F.col("score") < min_score
    )
    is_rejected = (
        is_low_confidence
        if identifier.languages
        else ~sanitize_text(text_col).rlike(_LETTER_PATTERN)
    )
    return with_struct_fields(docs_df, prediction).withColumn("rejected", is_rejected)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% from training for evaluation."""
    docs_df = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    docs_df = docs_df.withColumn("held_out", in_fold(0, 5))
    predictions_df = identify_languages(
        docs_df, fit_language_identifier(docs_df.filter("NOT held_out"))
    )
    return predictions_df.drop("text", "lang")
