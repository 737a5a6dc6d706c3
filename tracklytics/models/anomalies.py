"""Unsupervised anomaly scoring of visitors to detect click bots.

The model is the empirical distribution of a few signals over all visitors. A signal's *surprisal*
is the negative log of the fraction of visitors with a value at least as high, and a visitor's
score is the sum of their surprisals (based on Li et al., "ECOD", 2022). Each visitor counts once,
so a bot can't make its own behaviour look normal by sending more events.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    click_spend,
    click_and_conversion_counts,
    has_visitor,
    is_event_type,
)
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import MINUTE, time_bucket
from tracklytics.session import materialize
from tracklytics.sources.dataset import read_events

# All signals are non-negative, and higher for bots than for humans.
SIGNALS = (
    "clicks",
    "peak_minute_clicks",
    "clicks_per_job",
    "clicks_per_application",
    "hours_of_day",
)

_BINS_PER_DOUBLING = 8
_BINS = 32 * _BINS_PER_DOUBLING


def compute_visitor_signals(events: DataFrame) -> DataFrame:
    """Compute the `SIGNALS`, ``conversions`` and ``spend`` for each visitor."""
    visitor_events = events.filter(has_visitor())
    hour_bit = F.expr(
        "IF(clicks > 0, shiftleft(1, CAST(pmod(minute, 1440) DIV 60 AS int)), 0)"
    )
    activity = (
        visitor_events.groupBy("uid", time_bucket("ts", MINUTE).alias("minute"))
        .agg(*click_and_conversion_counts(), click_spend().alias("spend"))
        .groupBy("uid")
        .agg(
            *sum_columns("clicks", "conversions", "spend"),
            F.max("clicks").alias("peak_minute_clicks"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours_of_day"),
        )
    )
    clicks = visitor_events.filter(is_event_type("click"))
    job_counts = clicks.groupBy("uid").agg(F.count_distinct("job_id").alias("jobs"))
    ratios = {
        "clicks_per_job": F.expr("nvl(clicks / jobs, 0)"),
        "clicks_per_application": F.expr("clicks / (conversions + 1)"),
    }
    signals = activity.join(job_counts, "uid", "left").withColumns(ratios)
    return signals.select("uid", *SIGNALS, "conversions", "spend")


def _log_bin(signal: str) -> Column:
    """Return the signal's log-scale bin index. The last bin is open-ended."""
    bin_idx = F.floor(F.log2(F.col(signal) + 1) * _BINS_PER_DOUBLING).cast("int")
    return F.least(bin_idx, F.lit(_BINS - 1))


def fit_surprisals(signals: DataFrame) -> dict[str, np.ndarray]:
    """Compute the per-bin surprisal of each signal."""
    binned = signals.select(
        F.posexplode(F.array(*map(_log_bin, SIGNALS))).alias("signal", "bin")
    )
    histograms = np.zeros((len(SIGNALS), _BINS))
    for signal_idx, bin_idx, count in binned.groupBy("signal", "bin").count().collect():
        histograms[signal_idx, bin_idx] = count
    tail_counts = histograms[:, ::-1].cumsum(axis=1)[:, ::-1]
    return dict(
        zip(SIGNALS, np.log((tail_counts[:, :1] + 1) / (tail_counts + 1)), strict=True)
    )


def score_visitors(signals: DataFrame, surprisals: dict[str, np.ndarray]) -> DataFrame:
    """Add ``anomaly_score`` and its top contributor, ``main_signal`` (null if the score is 0)."""
    contributions = {
        name: F.get(F.lit(by_bin), _log_bin(name))
        for name, by_bin in surprisals.items()
    }
    score = sum(contributions.values())
    contribution_structs = [
        F.struct(value.alias("part"), F.lit(name).alias("name"))
        for name, value in contributions.items()
    ]
    main_signal = F.when(score > 0, F.greatest(*contribution_structs)["name"])
    return signals.withColumns({"anomaly_score": score, "main_signal": main_signal})


def visitor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the signal distributions over all visitors and compute each visitor's anomaly score."""
    signals = materialize(compute_visitor_signals(read_events(spark, data_dir)))
    return score_visitors(signals, fit_surprisals(signals))
