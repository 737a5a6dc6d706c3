"""Reports that compare publishers, the sites on which ads are shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    click_spend,
    click_and_conversion_counts,
    has_visitor,
    id_or_unknown,
    is_counted_event,
    is_event_type,
)
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import (
    HOUR,
    seconds_between,
    sender_offset_seconds,
    time_bucket,
    utc_date,
    utc_hour,
    utc_week,
    is_within_seconds,
)
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.overlap import compute_pairwise_overlaps
from tracklytics.sources.dataset import read_events


def weekly_scorecard(events: DataFrame) -> DataFrame:
    """Aggregate reach, cost and applicant quality metrics per publisher and week."""
    publisher_window = Window.partitionBy("publisher_id").orderBy(
        F.unix_date("week_start")
    )
    prev_week_window = publisher_window.rangeBetween(-7, -7)
    total_weekly_clicks = F.sum("clicks").over(Window.partitionBy("week_start"))
    return (
        events.filter(is_counted_event())
        .groupBy(id_or_unknown("publisher_id"), utc_week("ts").alias("week_start"))
        .agg(
            *click_and_conversion_counts(),
            F.count_if(is_event_type("qualified")).alias("qualified"),
            F.count_if(is_event_type("unqualified")).alias("unqualified"),
            F.count_distinct(F.when(is_event_type("click"), F.col("uid"))).alias(
                "visitors"
            ),
            click_spend().alias("spend"),
        )
        .withColumns(
            {
                "conversion_rate": F.try_divide("conversions", "clicks"),
                "cost_per_qualified": F.try_divide("spend", "qualified"),
                "click_share": F.try_divide("clicks", total_weekly_clicks),
                "previous_clicks": F.coalesce(
                    F.sum("clicks").over(prev_week_window), F.lit(0)
                ),
            }
        )
    )


def detect_click_spikes(
    events: DataFrame, factor: int = 3, min_clicks: int = 5, min_days: int = 3
) -> DataFrame:
    """Return the hours in which a publisher's clicks exceed ``factor`` times its baseline.

    The baseline is the mean for the same hour of day over the previous seven days, excluding days
    on which the publisher had no clicks.
    """

    def lookback_window(*keys: str):
        return (
            Window.partitionBy(*keys).orderBy(F.unix_date("dates")).rangeBetween(-7, -1)
        )

    clicks = F.col("clicks")
    days = F.col("baseline_days")
    baseline = F.col("baseline_clicks")
    active_days = F.collect_set("dates").over(lookback_window("publisher_id"))
    same_hour_clicks = F.sum(clicks).over(lookback_window("publisher_id", "hours"))
    return (
        events.filter(is_event_type("click"))
        .groupBy(
            id_or_unknown("publisher_id"),
            utc_date("ts").alias("dates"),
            utc_hour("ts").alias("hours"),
        )
        .agg(F.count("*").alias("clicks"))
        .withColumn("baseline_days", F.size(active_days))
        .withColumn("baseline_clicks", F.coalesce(same_hour_clicks, F.lit(0)))
        .filter(
            (clicks >= min_clicks)
            & (days >= min_days)
            & (clicks * days > factor * baseline)
        )
        .withColumn("expected_clicks", F.try_divide(baseline, days))
    )


def detect_ingestion_gaps(
    events: DataFrame, threshold_seconds: int = 3 * HOUR
) -> DataFrame:
    """Return each publisher's ingestion gaps longer than ``threshold_seconds``.

    A gap that extends to the store's latest write is ``ongoing``. No such gap fits inside a time
    bucket of the threshold's length, so only each bucket's first and last arrival are needed.
    """
    last_write = F.lit(events.agg(F.max(F.unix_micros("written_at"))).first()[0]).cast(
        "long"
    )
    next_arrival = F.lead("first_at").over(
        Window.partitionBy("publisher_id").orderBy("first_at")
    )
    gap_end = F.coalesce(next_arrival, F.timestamp_micros(last_write))
    gap_cols = ["silent_from", "silent_until"]
    return (
        events.groupBy(
            id_or_unknown("publisher_id"), time_bucket("written_at", threshold_seconds)
        )
        .agg(
            F.min("written_at").alias("first_at"),
            F.max("written_at").alias("silent_from"),
        )
        .withColumns({"silent_until": gap_end, "ongoing": next_arrival.isNull()})
        .filter(~is_within_seconds(*gap_cols, threshold_seconds))
        .select(
            "publisher_id",
            *gap_cols,
            seconds_between(*gap_cols).alias("seconds"),
            "ongoing",
        )
    )


def conversion_lift(events: DataFrame) -> DataFrame:
    """Compute each publisher's ratio of actual to expected conversions.

    A raw conversion rate mostly reflects a publisher's job mix. To control for that, each click is
    expected to convert at its job's rate across all other publishers. Jobs with no clicks on other
    publishers have no baseline and are excluded.
    """
    job_publisher_counts = (
        events.filter(is_event_type("click", "conversion"))
        .groupBy("job_id", id_or_unknown("publisher_id"))
        .agg(*click_and_conversion_counts())
    )
    job_totals = job_publisher_counts.groupBy("job_id").agg(
        F.sum("clicks").alias("job_clicks"),
        F.sum("conversions").alias("job_conversions"),
    )
    baseline_rate = F.expr(
        "try_divide(job_conversions - conversions, job_clicks - clicks)"
    )
    expected = F.sum(F.col("clicks") * baseline_rate).alias("expected_conversions")
    return (
        lookup_join(job_publisher_counts, job_totals, ["job_id"])
        .filter("job_clicks > clicks")
        .groupBy("publisher_id")
        .agg(
            F.count("*").alias("jobs"), *sum_columns("clicks", "conversions"), expected
        )
        .withColumn("lift", F.try_divide("conversions", "expected_conversions"))
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Compute the audience overlap for each pair of publishers that share a clicking visitor."""
    clicks = events.filter(is_event_type("click") & has_visitor())
    audiences = clicks.select(id_or_unknown("publisher_id"), "uid")
    return compute_pairwise_overlaps(audiences.toDF("item", "member")).selectExpr(
        "a AS publisher_a",
        "b AS publisher_b",
        "size_a AS visitors_a",
        "size_b AS visitors_b",
        "shared AS shared_visitors",
        "jaccard",
    )


def local_time_activity(events: DataFrame) -> DataFrame:
    """Count clicks and conversions per publisher by the visitor's local weekday and hour.

    The weekday and hour are null when the time zone is unknown.
    """
    local_ts = F.timestamp_seconds(
        F.unix_seconds("ts") + sender_offset_seconds(F.col("tz"))
    )
    return (
        events.filter(is_event_type("click", "conversion"))
        .withColumn("local", local_ts)
        .groupBy(
            id_or_unknown("publisher_id"),
            (F.weekday(utc_date("local")) + 1).alias("local_weekday"),
            utc_hour("local").alias("local_hour"),
        )
        .agg(*click_and_conversion_counts())
    )


def publisher_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare publishers week by week."""
    return weekly_scorecard(read_events(spark, data_dir))


def publisher_click_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours in which a publisher's clicks spiked above its baseline."""
    return detect_click_spikes(read_events(spark, data_dir))


def publisher_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report publisher ingestion gaps of over three hours, which may indicate broken tracking."""
    return detect_ingestion_gaps(read_events(spark, data_dir))


def publisher_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's conversion lift relative to other publishers on the same jobs."""
    return conversion_lift(read_events(spark, data_dir))


def publisher_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audience overlap between pairs of publishers."""
    return audience_overlap(read_events(spark, data_dir))


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each publisher's activity by visitor local time, for scheduling bids."""
    return local_time_activity(read_events(spark, data_dir))
