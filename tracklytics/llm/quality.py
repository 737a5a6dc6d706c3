"""Document quality classification with co-training (Blum and Mitchell, 1998).

One classifier uses content features and another uses metadata features (see `quality_views`). In
each round both score every unlabelled document, and each one's most confident predictions become
pseudo-labels for the other. Confidence is calibrated on out-of-fold ground-truth labels, so a weak
view contributes few pseudo-labels. A final model combines the two calibrated views.

The texts are read once. Each round scans a feature table of about 250 bytes per document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.llm.batches import (
    apply_text_udf,
    prepare_executors,
    make_struct_array,
    with_struct_fields,
)
from tracklytics.llm.learning import LogisticModel, sample_labels, sigmoid
from tracklytics.llm.quality_views import (
    NUM_CONTENT_FEATURES,
    NUM_METADATA_FEATURES,
    extract_content_features,
    extract_metadata_features,
)
from tracklytics.llm.tables import in_fold, read_documents, read_labels
from tracklytics.operators.joins import lookup_join
from tracklytics.session import materialize

VIEW_DIMENSIONS = {"content": NUM_CONTENT_FEATURES, "metadata": NUM_METADATA_FEATURES}
_NUM_FOLDS = 4
_PSEUDO_LABEL_WEIGHT = 0.5


@dataclass(frozen=True)
class QualityModel:
    """A calibrated classifier and pseudo-label count per view, and a model combining the views."""

    views: dict[str, LogisticModel]
    combination: LogisticModel
    taught: dict[str, int]

    def predict(self, content: pa.Array, metadata: pa.Array) -> pa.Array:
        """Return the combined and per-view probabilities of good quality."""
        logits = [
            self.views[view].logits(_deserialize_features(serialized, view))
            for view, serialized in zip(VIEW_DIMENSIONS, (content, metadata))
        ]
        return make_struct_array(
            score=sigmoid(self.combination.logits(np.column_stack(logits))),
            content_score=sigmoid(logits[0]),
            metadata_score=sigmoid(logits[1]),
        )


def _serialize_features(features: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in features.astype("<f2")], pa.binary())


def _deserialize_features(
    serialized: pa.Array | pa.ChunkedArray, view: str
) -> np.ndarray:
    values = np.frombuffer(b"".join(serialized.to_pylist()), "<f2")
    return values.reshape(-1, VIEW_DIMENSIONS[view]).astype(np.float64)


def extract_document_features(
    docs: DataFrame,
    tag_cols: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialise a ``doc_id, content, metadata`` feature table from each row's full text and tags.

    A null text is treated as empty, and a null tag as its own category. Other columns are ignored.
    """

    def extract_features(texts: pa.Array, tags: pa.Array) -> pa.Array:
        return make_struct_array(
            content=_serialize_features(extract_content_features(texts)),
            metadata=_serialize_features(extract_metadata_features(texts, tags)),
        )

    tags = F.array(*(F.concat_ws("=", F.lit(name), F.col(name)) for name in tag_cols))
    schema = "content binary, metadata binary"
    views_expr = apply_text_udf(
        extract_features, schema, text_col, tags.cast("array<string>")
    )
    doc_features = docs.select(F.col(id_col).alias("doc_id"), views_expr.alias("views"))
    return materialize(doc_features.select("doc_id", "views.*"))


def co_train(
    doc_features: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    per_round: int = 300,
    min_confidence: float = 0.95,
    per_class: int = 5_000,
    label_col: str = "quality",
) -> QualityModel:
    """Co-train on up to ``per_class`` documents per label (0 and 1) and all unlabelled documents.

    Pseudo-labels are reselected each round. Each view's quota grows by ``per_round`` and follows
    the class distribution of the ground-truth labels. Candidates are deduplicated, and ties are
    broken by hash. With no labels, the model scores every document 0.5.
    """
    sampled_labels = sample_labels(doc_features, labels, label_col, per_class)
    train_data = (
        doc_features.join(
            F.broadcast(sampled_labels.withColumnRenamed("id", "doc_id")), "doc_id"
        )
        .groupBy("doc_id", "label", "weight")
        .agg(F.min(F.struct(*VIEW_DIMENSIONS)).alias("views"))
        .selectExpr(
            "*", "views.*", f"pmod(xxhash64(views.content), {_NUM_FOLDS}) AS fold"
        )
        .drop("views")
        .toArrow()
        .sort_by("doc_id")
    )
    model = _fit_quality_model(
        train_data, {view: train_data[:0] for view in VIEW_DIMENSIONS}
    )
    if not len(train_data) or not rounds:
        return model

    labelled = labels.filter(F.col(label_col).cast("long").isin(0, 1))
    labelled = labelled.select(
        F.col("doc_id").cast(doc_features.schema["doc_id"].dataType)
    ).distinct()
    unlabelled = (
        lookup_join(doc_features, labelled, ["doc_id"], "left_anti")
        .select(*VIEW_DIMENSIONS)
        .distinct()
    )
    unlabelled = materialize(unlabelled)
    positive_rate = np.average(
        train_data["label"].to_numpy(), weights=train_data["weight"].to_numpy()
    )
    for round_num in range(1, rounds + 1):
        quotas = [
            math.ceil(round_num * per_round * prior)
            for prior in (1 - positive_rate, positive_rate)
        ]
        model = _fit_quality_model(
            train_data, _select_pseudo_labels(unlabelled, model, quotas, min_confidence)
        )
    return model


def _select_pseudo_labels(
    unlabelled: DataFrame, model: QualityModel, quotas: list[int], min_confidence: float
) -> dict[str, pa.Table]:
    """For each view, select the other view's most confident predictions per class."""
    predictions = (
        with_struct_fields(unlabelled, _predict_scores(model))
        .selectExpr(
            *VIEW_DIMENSIONS,
            "stack(2, 'metadata', content_score, 'content', metadata_score) AS (pupil, p)",
        )
        .selectExpr(
            *VIEW_DIMENSIONS,
            "pupil",
            "int(p >= 0.5) AS label",
            "greatest(p, 1 - p) AS confidence",
        )
        .filter(F.col("confidence") >= min_confidence)
        .withColumn("tie", F.xxhash64(*VIEW_DIMENSIONS))
    )
    # Take the top k in stages to limit skew: per task, within 64 salt buckets, then globally.
    for num_salts in (64, 1):
        window = Window.partitionBy("pupil", "label", F.pmod("tie", F.lit(num_salts)))
        rank = F.row_number().over(window.orderBy(F.desc("confidence"), "tie"))
        predictions = predictions.withColumn("rank", rank).filter(
            F.col("rank") <= max(quotas)
        )
    top_k = (
        predictions.filter(F.col("rank") <= F.get(F.lit(quotas), "label"))
        .toArrow()
        .sort_by("tie")
    )
    return {
        view: top_k.filter(top_k["pupil"].to_numpy() == view)
        for view in VIEW_DIMENSIONS
    }


def _fit_quality_model(
    train_data: pa.Table, pseudo_labels_by_view: dict[str, pa.Table]
) -> QualityModel:
    """Fit each view once per fold and calibrate the averaged model on out-of-fold predictions."""
    labels, weights, folds = (
        train_data[name].to_numpy() for name in ("label", "weight", "fold")
    )
    view_models, calibrated_logits = {}, []
    for view, pseudo_labels in pseudo_labels_by_view.items():
        features = np.concatenate(
            [
                _deserialize_features(train_data[view], view),
                _deserialize_features(pseudo_labels[view], view),
            ]
        )
        targets = np.concatenate([labels, pseudo_labels["label"].to_numpy()])
        pseudo_weights = np.full(len(pseudo_labels), _PSEUDO_LABEL_WEIGHT)
        fold_models = [
            LogisticModel.fit(
                features,
                targets,
                np.append(weights * (folds != fold), pseudo_weights),
                1.0,
            )
            for fold in range(_NUM_FOLDS)
        ]
        oof_logits = np.choose(
            folds, [model.logits(features[: len(train_data)]) for model in fold_models]
        )[:, None]
        calibrator = _fit_platt_scaling(oof_logits, labels, weights)
        view_models[view] = LogisticModel(
            calibrator.slopes[0]
            * np.mean([model.slopes for model in fold_models], axis=0),
            calibrator.slopes[0] * np.mean([model.intercept for model in fold_models])
            + calibrator.intercept,
        )
        calibrated_logits.append(calibrator.logits(oof_logits))
    combined_model = _fit_platt_scaling(
        np.column_stack(calibrated_logits), labels, weights
    )
    return QualityModel(
        view_models,
        combined_model,
        {view: len(rows) for view, rows in pseudo_labels_by_view.items()},
    )


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> LogisticModel:
    """Fit Platt scaling with smoothed targets to avoid overconfidence on small, separable data."""
    num_pos = np.count_nonzero(labels)
    num_neg = np.count_nonzero(labels == 0)
    return LogisticModel.fit(
        logits, np.where(labels, 1 - 1 / (num_pos + 2), 1 / (num_neg + 2)), weights, 0.1
    )


def _predict_scores(model: QualityModel) -> Column:
    prepare_executors(SparkSession.active())
    schema = "score double, content_score double, metadata_score double"
    return F.arrow_udf(
        lambda content, metadata: model.predict(content, metadata), schema
    )(*VIEW_DIMENSIONS)


def score_quality(
    doc_features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id, score, content_score, metadata_score, predicted`` for every feature row.

    Scores are probabilities of good quality, and ``predicted`` is 1 when ``score`` is at least
    ``threshold``. Rows with null or duplicate ids are also scored.
    """
    scored = with_struct_fields(doc_features, _predict_scores(model)).drop(
        *VIEW_DIMENSIONS
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels for evaluation."""
    doc_features = extract_document_features(read_documents(spark, data_dir))
    is_held_out = in_fold(2, 4)
    model = co_train(doc_features, read_labels(spark, data_dir).filter(~is_held_out))
    return score_quality(doc_features, model).withColumn("held_out", is_held_out)
