"""Approximate aggregates using mergeable sketches with a fixed size per group."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    bid_amount,
    has_visitor,
    id_or_unknown,
    is_event_type,
)
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import utc_date, utc_week
from tracklytics.operators.companies import get_job_company_pairs
from tracklytics.operators.joins import lookup_join
from tracklytics.schema import BINARY, DATE, LONG, TEXT, build_schema
from tracklytics.session import new_scratch_path
from tracklytics.sources.dataset import read_events, read_jobs
from tracklytics.sources.table import Table

# 2^13 HyperLogLog registers: at most 8 KB per sketch, and a standard error of 1.15%.
_HLL_LG_CONFIG_K = 13
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# With this many counters, a frequent item's count error is below 0.1% of the total.
_MAX_TRACKED_JOBS = 3_000

_DAILY_REACH_SCHEMA = build_schema(
    company_id=TEXT, dates=DATE, clicks=LONG, visitors=BINARY
)


def _visitor_sketch() -> Column:
    """Build an HLL sketch of non-null ``uid`` values, hashed so empty strings aren't skipped."""
    return F.hll_sketch_agg(F.when(has_visitor(), F.xxhash64("uid")), _HLL_LG_CONFIG_K)


def weekly_reach(events: DataFrame) -> DataFrame:
    """Compute exact clicks and approximate distinct visitors per campaign and week."""
    visitors = F.hll_sketch_estimate(_visitor_sketch())
    return (
        events.filter(is_event_type("click"))
        .groupBy(id_or_unknown("campaign_id"), utc_week("ts").alias("week_start"))
        .agg(F.count("*").alias("clicks"), visitors.alias("visitors"))
    )


def _merge_reach_sketches(summaries: DataFrame) -> DataFrame:
    merged = F.hll_union_agg("visitors").alias("visitors")
    return summaries.groupBy("company_id", "dates").agg(*sum_columns("clicks"), merged)


class ReachSketchTable:
    """A table at ``path`` with one click count and one visitor sketch per company and date."""

    def __init__(self, spark: SparkSession, path: str):
        key = ("company_id", "dates")
        self.table = Table(
            spark,
            path,
            _DAILY_REACH_SCHEMA,
            "dates",
            merge=_merge_reach_sketches,
            key=key,
        )

    def add(self, events: DataFrame, job_dim: DataFrame) -> None:
        """Append summaries of ``events``, which must be new but may fall on existing dates."""
        job_sketches = (
            events.filter(is_event_type("click") & has_visitor())
            .groupBy("job_id", utc_date("ts").alias("dates"))
            .agg(F.count("*").alias("clicks"), _visitor_sketch().alias("visitors"))
        )
        self.table.append(
            lookup_join(job_sketches, get_job_company_pairs(job_dim), ["job_id"])
        )

    def trailing_week(self) -> DataFrame:
        """Compute trailing seven-day clicks and approximate visitors from the stored summaries."""
        week_window = (
            Window.partitionBy("company_id")
            .orderBy(F.unix_date("dates"))
            .rangeBetween(-6, 0)
        )
        return self.table.read().select(
            "company_id",
            "dates",
            F.sum("clicks").over(week_window).alias("clicks_7d"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors").over(week_window)).alias(
                "visitors_7d"
            ),
        )


def bid_quantiles(events: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles of valid click bids per publisher and week."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        events.filter(is_event_type("click"))
        .withColumn("amount", bid_amount())
        .groupBy(id_or_unknown("publisher_id"), utc_week("ts").alias("week_start"))
        .agg(
            F.count("amount").alias("bids"),
            F.min("amount").alias("min_bid"),
            F.max("amount").alias("max_bid"),
            *[
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
        .filter("bids > 0")
    )


def find_heavy_hitter_jobs(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find jobs with at least ``min_share`` of a day's clicks; some just below may be included.

    Only one frequent-items sketch per task and date is shuffled, regardless of job cardinality.
    The threshold is lowered by the sketch's error bound to avoid false negatives.
    """
    error_bound = min_share / 10
    threshold = min_share - error_bound
    max_items_tracked = ceil(_MAX_TRACKED_JOBS * 0.001 / error_bound)
    top_k = F.expr(
        f"approx_top_k(job_id, {ceil(1 / (threshold - error_bound))}, {max_items_tracked})"
    )
    return (
        events.filter(is_event_type("click"))
        .groupBy(utc_date("ts").alias("dates"))
        .agg(F.count("*").alias("day_clicks"), top_k.alias("frequent"))
        .selectExpr(
            "dates", "inline(frequent) AS (job_id, estimated_clicks)", "day_clicks"
        )
        .filter(F.col("estimated_clicks") >= F.col("day_clicks") * threshold)
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's distinct visitors per week."""
    return weekly_reach(read_events(spark, data_dir))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily visitor sketches per company and merge them into rolling seven-day reach."""
    sketch_table = ReachSketchTable(spark, new_scratch_path(spark, "reach"))
    sketch_table.add(read_events(spark, data_dir), read_jobs(spark, data_dir))
    return sketch_table.trailing_week()


def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 click bids per publisher and week."""
    return bid_quantiles(read_events(spark, data_dir))


def approx_heavy_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that account for roughly 1% or more of a day's clicks."""
    return find_heavy_hitter_jobs(read_events(spark, data_dir))
