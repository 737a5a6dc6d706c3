"""Audits of event time, ingest latency and the data lost by watermark-based loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    bid_amount,
    id_or_unknown,
    is_counted_event,
    is_event_type,
)
from tracklytics.functions.numbers import floor_div, sum_or_zero
from tracklytics.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    utc_date,
    uuid_seconds,
)
from tracklytics.operators.hourly import select_metric_events
from tracklytics.operators.quantiles import exact_quantiles
from tracklytics.schema import HOURLY_KEY
from tracklytics.sources.dataset import read_events

LOAD_INTERVAL_SECONDS = 5 * MINUTE


def _previous_load_index(ts_col: str, interval_seconds: int) -> Column:
    """Return the index of the last load strictly before ``ts_col``, counted from the epoch."""
    return floor_div(F.unix_micros(ts_col) - 1, interval_seconds * MICROS_PER_SECOND)


def compute_watermark_losses(
    events: DataFrame, interval_seconds: int = LOAD_INTERVAL_SECONDS
) -> DataFrame:
    """Aggregate the late events that a watermark load misses, per date and publisher.

    The load runs every ``interval_seconds``. An event is lost if the last load before it was
    written had already advanced the watermark past its ``ts``.
    """
    is_lost = _previous_load_index("ts", interval_seconds) < _previous_load_index(
        "written_at", interval_seconds
    )
    is_lost_click = is_lost & is_event_type("click")
    return (
        events.filter(is_counted_event())
        .groupBy(utc_date("ts").alias("dates"), id_or_unknown("publisher_id"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_lost).alias("lost_events"),
            F.count_if(is_lost_click).alias("lost_clicks"),
            sum_or_zero(F.when(is_lost_click, bid_amount())).alias("lost_spend"),
            F.max(seconds_between("ts", "written_at")).alias("max_delay_seconds"),
        )
    )


def compute_overwrite_losses(
    events: DataFrame, interval_seconds: int = LOAD_INTERVAL_SECONDS
) -> DataFrame:
    """Aggregate the events a watermark load counts but later overwrites, per date and publisher.

    Each run replaces an hourly group's row with the totals of its own interval, so only the events
    from the last run that updates the group remain counted.
    """
    load_index = _previous_load_index("ts", interval_seconds)
    load_totals = (
        select_metric_events(
            events.filter(
                load_index >= _previous_load_index("written_at", interval_seconds)
            ),
            "ts",
        )
        .groupBy(*HOURLY_KEY, load_index.alias("load_no"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type("click")).alias("clicks"),
            F.sum("amount").alias("spend"),
        )
    )
    is_overwritten = F.col("load_no") < F.max("load_no").over(
        Window.partitionBy(*HOURLY_KEY)
    )
    loss_aggs = [
        sum_or_zero(F.when(F.col("is_overwritten"), F.col(metric))).alias(
            f"overwritten_{metric}"
        )
        for metric in ("events", "clicks", "spend")
    ]
    return (
        load_totals.withColumn("is_overwritten", is_overwritten)
        .groupBy("dates", "publisher_id")
        .agg(F.sum("events").alias("loaded_events"), *loss_aggs)
    )


def compute_ingest_latency(events: DataFrame) -> DataFrame:
    """Compute exact quantiles of the seconds from ``ts`` to ``written_at``, per publisher."""
    delays = events.select(
        id_or_unknown("publisher_id"),
        seconds_between("ts", "written_at").alias("delay"),
    )
    percentiles = {f"p{percentile}_seconds": percentile for percentile in (50, 90, 99)}
    max_delay = F.max("delay").alias("max_seconds")
    quantiles = exact_quantiles(
        delays, ["publisher_id"], "delay", percentiles, max_delay
    )
    return quantiles.selectExpr(
        "publisher_id", "row_count AS event_count", *percentiles, "max_seconds"
    )


def compute_clock_skew_by_timezone(
    events: DataFrame, tolerance: int = MINUTE
) -> DataFrame:
    """Summarise the skew in seconds between ``ts`` and the event's UUID timestamp, per ``tz``."""
    uuid_time = uuid_seconds(F.col("create_time"))
    skews = events.select("tz", (F.unix_seconds("ts") - uuid_time).alias("skew"))
    skew, weight = F.col("skew"), F.col("weight")
    return exact_quantiles(
        skews,
        ["tz"],
        "skew",
        {"median_skew": 50},
        sum_or_zero(F.when(skew.isNotNull(), weight)).alias("checked"),
        sum_or_zero(F.when(skew > tolerance, weight)).alias("ahead"),
        sum_or_zero(F.when(skew < -tolerance, weight)).alias("behind"),
        F.min(skew).alias("min_skew"),
        F.max(skew).alias("max_skew"),
    ).selectExpr(
        "tz",
        "row_count AS event_count",
        "checked",
        "ahead",
        "behind",
        "min_skew",
        "median_skew",
        "max_skew",
    )


def late_event_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving events and spend that a five-minute watermark load misses."""
    return compute_watermark_losses(read_events(spark, data_dir))


def event_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time zones whose senders report incorrect event times."""
    return compute_clock_skew_by_timezone(read_events(spark, data_dir))


def split_hour_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the events and spend that a five-minute watermark load counts and then overwrites."""
    return compute_overwrite_losses(read_events(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingest latency per publisher, to help choose the allowed lateness."""
    return compute_ingest_latency(read_events(spark, data_dir))
