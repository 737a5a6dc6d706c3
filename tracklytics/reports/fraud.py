"""Detect automated and coordinated click fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import click_spend, has_visitor, is_event_type
from tracklytics.functions.times import MINUTE
from tracklytics.operators.graph import two_core
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.ordered import with_rolling_sum
from tracklytics.sources.dataset import read_events


def detect_click_bursts(
    events: DataFrame, min_clicks: int = 10, window_seconds: int = MINUTE
) -> DataFrame:
    """Find visitors with at least ``min_clicks`` clicks in any ``window_seconds`` window."""
    clicks = events.filter(is_event_type("click") & has_visitor())
    clicks_by_ts = clicks.groupBy("uid", "ts").agg(F.count("*").alias("clicks"))
    peaks = (
        with_rolling_sum(clicks_by_ts, ["uid"], window_seconds, F.col("clicks"))
        .filter(F.col("recent") >= min_clicks)
        .groupBy("uid")
        .agg(
            F.max("recent").alias("peak_clicks"),
            F.min(F.struct(-F.col("recent"), "ts"))["ts"].alias("peak_at"),
            F.sum("clicks").alias("burst_clicks"),
        )
    )
    totals = clicks.groupBy("uid").agg(
        F.count("*").alias("clicks"),
        F.count_distinct("job_id").alias("jobs"),
        click_spend().alias("spend"),
    )
    return peaks.join(totals.filter(F.col("clicks") >= min_clicks), "uid")


def detect_click_rings(events: DataFrame, min_clicks: int = 4) -> DataFrame:
    """Return the 2-core of the graph of visitor-job pairs with at least ``min_clicks`` clicks.

    Every remaining visitor and job has at least two edges. This prunes incidental overlaps and
    leaves only cycles of visitors and jobs, and the paths between them.
    """
    edges = (
        events.filter(is_event_type("click") & has_visitor())
        .groupBy("uid", "job_id")
        .agg(F.count("*").alias("clicks"))
        .filter(F.col("clicks") >= min_clicks)
    )
    core = two_core(edges, "uid", "job_id")
    visitor_degrees = core.groupBy("uid").agg(F.count("*").alias("visitor_jobs"))
    job_degrees = core.groupBy("job_id").agg(F.count("*").alias("job_visitors"))
    with_degrees = lookup_join(
        lookup_join(core, visitor_degrees, ["uid"]), job_degrees, ["job_id"]
    )
    return with_degrees.select(
        "uid", "job_id", "clicks", "visitor_jobs", "job_visitors"
    )


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitors with bot-like click rates and the spend they generate."""
    return detect_click_bursts(read_events(spark, data_dir))


def click_ring_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspected click rings: visitors who repeatedly click the same set of jobs."""
    return detect_click_rings(read_events(spark, data_dir))
