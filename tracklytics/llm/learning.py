"""Shared utilities for the corpus classifiers: bounded sampling, logistic regression and Adam."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklytics.session import materialize, materialize_with_metrics


def sample_distinct(
    df: DataFrame, limit: int, row_count: int | None = None
) -> DataFrame:
    """Sample up to ``limit`` distinct rows by row hash, which is added as the ``draw`` column.

    The sample is deterministic regardless of row order or partitioning. ``row_count`` is used to
    prefilter during the scan, so that only about twice the limit is shuffled.
    """
    row_count = df.count() if row_count is None else row_count
    hashed_df = df.withColumn("draw", F.xxhash64(*df.columns) / 2.0**64 + 0.5)
    candidates_df = hashed_df.filter(F.col("draw") <= 2 * limit / max(row_count, 1))
    return candidates_df.distinct().orderBy("draw").limit(limit)


def collect_text_sample(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect a sample of up to ``max_rows`` rows and ``max_bytes`` of ``text``.

    Null texts and texts larger than 10% of ``max_bytes`` are excluded.
    """
    text_bytes = F.octet_length("text")
    sample_df = materialize(
        sample_distinct(df.filter(text_bytes <= max_bytes // 10), max_rows)
    )
    sizes = sample_df.select("draw", text_bytes.alias("size")).toArrow().sort_by("draw")
    selected_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    return (
        sample_df.filter(F.col("draw") <= float(selected_keys.max(initial=-1)))
        .toArrow()
        .sort_by("draw")
    )


def sample_labels(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    per_class: int,
    id_col: str = "doc_id",
) -> DataFrame:
    """Sample up to ``per_class`` documents from each of classes 0 and 1 as ``id, label, weight``.

    Other labels are ignored, and conflicting labels resolve to 1. The weights restore the class
    proportions of all labeled documents. The result is small enough to broadcast.
    """
    labeled_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label")
    )
    labeled_df, metrics = materialize_with_metrics(
        labeled_df.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(docs_df.select(F.col(id_col).alias("id")).distinct(), "id", "left_semi"),
        zeros=F.count_if(F.col("label") == 0),
        ones=F.count_if(F.col("label") == 1),
    )
    class_counts = [metrics["zeros"], metrics["ones"]]
    downsample_factors = [max(1.0, count / per_class) for count in class_counts]
    negatives_df, positives_df = (
        sample_distinct(
            labeled_df.filter(F.col("label") == label), per_class, class_counts[label]
        ).select(
            "id",
            "label",
            F.lit(downsample_factors[label] / min(downsample_factors)).alias("weight"),
        )
        for label in (0, 1)
    )
    return negatives_df.union(positives_df)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LogisticModel:
    """A binary logistic regression model."""

    slopes: np.ndarray
    intercept: float

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1 for each row of ``features``."""
        return (features * self.slopes).sum(axis=1) + self.intercept

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        penalty: float,
    ) -> LogisticModel:
        """Minimize the weighted log loss plus an L2 ``penalty`` using damped Newton steps.

        The intercept is lightly regularized too, so single-class or empty input gives a finite fit.
        """
        design = np.column_stack([features, np.ones(len(features))])
        penalties = np.append(np.full(features.shape[1], penalty), 1e-3)

        def compute_loss(params: np.ndarray) -> float:
            logits = design @ params
            return (
                weights @ (np.logaddexp(0, logits) - labels * logits)
                + penalties @ params**2 / 2
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(50):
            probs = sigmoid(design @ coefs)
            gradient = design.T @ (weights * (probs - labels)) + penalties * coefs
            hessian = (design.T * (weights * probs * (1 - probs))) @ design
            step = np.linalg.solve(hessian + np.diag(penalties), gradient)
            if step @ gradient < 1e-6:
                break
            current_loss = compute_loss(coefs)
            while compute_loss(coefs - step) > current_loss:
                step /= 2
            coefs -= step
        return cls(coefs[:-1], float(coefs[-1]))


class Adam:
    """The Adam optimizer (Kingma and Ba). Updates ``parameters`` in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one update. ``gradients`` must be in the same order as the parameters."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        param_states = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for param, gradient, first_moment, second_moment in param_states:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
