"""Hourly metrics computed over the full event store, independently of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import is_event_type
from tracklytics.operators.companies import (
    with_listing_counts,
    with_placement_companies,
)
from tracklytics.operators.hourly import (
    bid_aggregates,
    combine_metrics,
    select_metric_events,
    hourly_metrics,
    aggregate_metrics_for_kind,
    fill_missing_measures,
)
from tracklytics.schema import COUNT_COLUMN_BY_KIND, HOURLY_KEY
from tracklytics.sources.dataset import read_events, read_jobs


def click_spend_by_hour(events: DataFrame) -> DataFrame:
    """Aggregate clicks, mean bid, spend, and null and malformed bid counts by hourly key.

    A null bid counts as 0 in the mean. A malformed bid counts as a click but has no amount.
    """
    has_bid = F.col("bid").isNotNull()
    return (
        select_metric_events(events.filter(is_event_type("click")), "bid")
        .groupBy(*HOURLY_KEY)
        .agg(
            F.count("*").alias("clicks"),
            *bid_aggregates(),
            F.count_if(~has_bid).alias("null_bids"),
            F.count_if(has_bid & F.col("amount").isNull()).alias("bad_bids"),
        )
    )


def hourly_click_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billable clicks, spend and invalid bid counts per job placement and hour."""
    return click_spend_by_hour(read_events(spark, data_dir))


def hourly_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per job placement and hour."""
    return aggregate_metrics_for_kind(read_events(spark, data_dir), "conversion")


def hourly_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count qualified applications per job placement and hour."""
    return aggregate_metrics_for_kind(read_events(spark, data_dir), "qualified")


def hourly_unqualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unqualified applications per job placement and hour."""
    return aggregate_metrics_for_kind(read_events(spark, data_dir), "unqualified")


def hourly_metrics_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four hourly tables separately and combine them; missing measures are null."""
    events = read_events(spark, data_dir)
    return combine_metrics(
        *[aggregate_metrics_for_kind(events, kind) for kind in COUNT_COLUMN_BY_KIND]
    )


def hourly_metrics_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures per job placement and hour in one pass; missing measures are 0."""
    return fill_missing_measures(hourly_metrics(read_events(spark, data_dir)))


def hourly_company_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly metrics to companies, requiring a match on job, campaign and group."""
    metrics = hourly_metrics(read_events(spark, data_dir))
    return with_placement_companies(metrics, read_jobs(spark, data_dir))


def hourly_listing_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics per company, with each row's fan-out in a naive dimension join."""
    return with_listing_counts(
        hourly_metrics(read_events(spark, data_dir)), read_jobs(spark, data_dir)
    )
