"""Traffic breakdowns by UTM tag, referrer and device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    click_spend,
    click_and_conversion_counts,
    is_event_type,
)
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.web import (
    browser_name,
    normalize_utm_tag,
    mobile_flag,
    referrer_host,
    screen_class,
)
from tracklytics.sources.dataset import read_events

_CUBE_TAGS = ("utm_source", "utm_medium", "utm_campaign")


def _filter_traffic_events(events: DataFrame) -> DataFrame:
    return events.filter(is_event_type("click", "conversion"))


def build_utm_cube(events: DataFrame) -> DataFrame:
    """Build a traffic cube over UTM source, medium and campaign; rolled-up tags are null.

    Events are pre-aggregated by visitor and tags because the cube expands each row eightfold.
    """
    return (
        _filter_traffic_events(events)
        .groupBy(
            *[normalize_utm_tag(F.col(tag)).alias(tag) for tag in _CUBE_TAGS], "uid"
        )
        .agg(*click_and_conversion_counts(), click_spend().alias("spend"))
        .cube(*_CUBE_TAGS)
        .agg(
            *sum_columns("clicks", "conversions"),
            F.count_distinct("uid").alias("visitors"),
            *sum_columns("spend"),
        )
    )


def traffic_by_referrer(events: DataFrame) -> DataFrame:
    """Aggregate clicks, applications, visitors, jobs and spend by referrer host."""
    return (
        _filter_traffic_events(events)
        .groupBy(referrer_host(F.col("rl")).alias("host"), "uid", "job_id")
        .agg(*click_and_conversion_counts(), click_spend().alias("spend"))
        .groupBy("host")
        .agg(
            *sum_columns("clicks", "conversions"),
            F.count_distinct("uid").alias("visitors"),
            F.count_distinct("job_id").alias("jobs"),
            *sum_columns("spend"),
        )
    )


def traffic_by_device(events: DataFrame) -> DataFrame:
    """Compute the conversion rate by browser, mobile flag and screen size.

    Events are pre-aggregated by the raw strings, so parsing runs once per group, not per event.
    """
    return (
        _filter_traffic_events(events)
        .groupBy("bn", "md", "sr")
        .agg(*click_and_conversion_counts())
        .groupBy(
            browser_name(F.col("bn")).alias("browser"),
            mobile_flag(F.col("md")).alias("mobile"),
            screen_class(F.col("sr")).alias("screen"),
        )
        .agg(*sum_columns("clicks", "conversions"))
        .withColumn("conversion_rate", F.try_divide("conversions", "clicks"))
    )


def utm_channel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic and spend for every combination of UTM tags."""
    return build_utm_cube(read_events(spark, data_dir))


def referrer_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks, applications and spend by referrer host."""
    return traffic_by_referrer(read_events(spark, data_dir))


def device_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion rates by browser, mobile flag and screen size."""
    return traffic_by_device(read_events(spark, data_dir))
