"""Significance tests on the conversion rates of each marketing campaign's creatives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import has_visitor, is_event_type
from tracklytics.functions.times import HOUR, time_bucket, is_within_seconds
from tracklytics.functions.web import normalize_utm_tag
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.keyed import deduplicate_by_key
from tracklytics.schema import VISITOR_EVENT_ORDER
from tracklytics.session import materialize
from tracklytics.sources.dataset import read_events

_TAGS = ("utm_campaign", "utm_content")


def creative_outcomes(events: DataFrame, window_hours: int = 168) -> DataFrame:
    """Count ``visitors`` and ``applicants`` per campaign and creative.

    Each visitor counts once per campaign and is assigned to the creative of their first click.
    They count as an applicant if they applied to the clicked job within ``window_hours``.
    """
    visitor_events = events.filter(has_visitor())
    window_seconds = window_hours * HOUR
    tags = [normalize_utm_tag(F.col(name)).alias(name) for name in _TAGS]
    clicks = visitor_events.filter(is_event_type("click")).select(
        "uid", *VISITOR_EVENT_ORDER, *tags
    )
    # A click's conversion window spans the end of its period and the start of the next, so only
    # the first and last application per period are needed, however many a bot submits.
    period = time_bucket("ts", window_seconds)
    stack_expr = (
        "stack(2, period, ts, NULL, period - 1, NULL, ts) AS (period, own, next)"
    )
    applications = (
        visitor_events.filter(is_event_type("conversion"))
        .withColumn("period", period)
        .selectExpr("uid", "job_id", stack_expr)
        .groupBy("uid", "job_id", "period")
        .agg(F.max("own").alias("last_own"), F.min("next").alias("first_next"))
    )
    first_clicks = deduplicate_by_key(
        clicks, ["uid", "utm_campaign"], VISITOR_EVENT_ORDER
    ).withColumn("period", period)
    has_applied = (F.col("last_own") >= F.col("ts")) | is_within_seconds(
        "ts", "first_next", window_seconds
    )
    return (
        lookup_join(first_clicks, applications, ["uid", "job_id", "period"], "left")
        .groupBy(*_TAGS)
        .agg(
            F.count("*").alias("visitors"), F.count_if(has_applied).alias("applicants")
        )
    )


def compare_creatives(outcomes: DataFrame, z: float = 1.96) -> DataFrame:
    """Add the conversion rate, Wilson interval and ``z_score`` against the rest of the campaign."""
    outcomes = materialize(outcomes)
    n, k, total_n, total_k = map(F.col, ("visitors", "applicants", "all_n", "all_k"))
    totals = outcomes.groupBy("utm_campaign").agg(
        F.sum(n).alias("all_n"), F.sum(k).alias("all_k")
    )
    centre = k + z**2 / 2
    margin = z * F.sqrt(k / n * (n - k) + z**2 / 4)
    pooled_rate = total_k / total_n
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / (total_n - n)))
    is_comparable = (total_n > n) & (total_k > 0) & (total_k < total_n)
    return lookup_join(outcomes, totals, ["utm_campaign"]).select(
        *outcomes.columns,
        (k / n).alias("rate"),
        F.when(k > 0, (centre - margin) / (n + z**2)).otherwise(0.0).alias("rate_low"),
        ((centre + margin) / (n + z**2)).alias("rate_high"),
        F.when(
            is_comparable, (k / n - (total_k - k) / (total_n - n)) / std_error
        ).alias("z_score"),
    )


def creative_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each campaign's creatives for significant differences in conversion rate."""
    return compare_creatives(creative_outcomes(read_events(spark, data_dir)))
