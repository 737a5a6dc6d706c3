"""Visitor reports: sessions, application funnel, time to conversion and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    click_and_conversion_counts,
    has_visitor,
    id_or_unknown,
    is_event_type,
)
from tracklytics.functions.numbers import floor_div, sum_columns
from tracklytics.functions.times import HOUR, seconds_between, utc_week
from tracklytics.operators.ordered import find_first_and_next_events
from tracklytics.operators.sessions import SESSION_GAP, sessionize
from tracklytics.schema import VISITOR_EVENT_ORDER
from tracklytics.sources.dataset import read_events


def summarize_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Return one row per session. A session ends after more than ``gap_seconds`` of inactivity."""
    session_job_stats = (
        sessionize(events.filter(has_visitor()), gap_seconds)
        .groupBy("uid", "session_no", "job_id")
        .agg(
            F.min(F.struct(*VISITOR_EVENT_ORDER, "publisher_id")).alias("first"),
            F.max("ts").alias("ts"),
            F.count("*").alias("event_count"),
            *click_and_conversion_counts(),
        )
    )
    first_event = F.min("first")
    last_event = F.max(F.struct("ts", "job_id"))
    return session_job_stats.groupBy("uid", "session_no").agg(
        first_event["ts"].alias("started_at"),
        last_event["ts"].alias("ended_at"),
        *sum_columns("event_count", "clicks", "conversions"),
        F.count("*").alias("jobs"),
        first_event["job_id"].alias("entry_job_id"),
        first_event["publisher_id"].alias("entry_publisher_id"),
        last_event["job_id"].alias("exit_job_id"),
    )


def funnel_by_job(events: DataFrame) -> DataFrame:
    """Count visitors per job at each funnel stage: click, conversion, then qualification.

    Only a visitor's latest qualification decision counts.
    """
    is_decision = is_event_type("qualified", "unqualified")
    journeys = find_first_and_next_events(
        events.filter(
            has_visitor() & (is_event_type("click", "conversion") | is_decision)
        ),
        ["uid", "job_id"],
        first=is_event_type("click"),
        then=is_event_type("conversion"),
        judged_at=F.when(is_decision, F.col("ts")),
        qualified_at=F.when(is_event_type("qualified"), F.col("ts")),
    )
    has_decision = F.col("judged_at") >= F.col("next_at")
    is_qualified = F.col("qualified_at").eqNullSafe(F.col("judged_at"))
    return journeys.groupBy("job_id").agg(
        F.count("*").alias("clicked"),
        F.count("next_at").alias("converted"),
        F.count_if(has_decision & is_qualified).alias("qualified"),
        F.count_if(has_decision & ~is_qualified).alias("unqualified"),
        (F.count("next_at") / F.count("*")).alias("conversion_rate"),
    )


def application_delays(events: DataFrame) -> DataFrame:
    """Estimate each publisher's cumulative conversion rate by hours since a job's first click.

    Uses the Kaplan-Meier estimator over visitor and job pairs. Visitors who haven't converted are
    right-censored at the store's latest write, so they count as ``waiting`` only for the observed
    hours. The curve ends at the longest conversion delay and omits hours with no conversions.
    """
    observed_until = events.agg(F.max(F.unix_micros("written_at"))).first()[0]
    negated_ts = (-F.unix_micros("ts")).alias("earliness")
    journeys = find_first_and_next_events(
        events.filter(has_visitor() & is_event_type("click", "conversion")),
        ["uid", "job_id"],
        first=is_event_type("click"),
        then=is_event_type("conversion"),
        entry=F.when(
            is_event_type("click"), F.struct(negated_ts, id_or_unknown("publisher_id"))
        ),
    )
    end_ts = F.coalesce(
        "next_at", F.timestamp_micros(F.lit(observed_until).cast("long"))
    )
    elapsed_hours = floor_div(seconds_between("first_at", end_ts), HOUR)
    window = Window.partitionBy("publisher_id")
    survival = F.product(1 - F.col("applied") / F.col("waiting")).over(
        window.orderBy("hours_later")
    )
    return (
        journeys.groupBy("entry.publisher_id", elapsed_hours.alias("hours_later"))
        .agg(F.count("*").alias("leaving"), F.count("next_at").alias("applied"))
        .withColumn(
            "waiting", F.sum("leaving").over(window.orderBy(F.desc("hours_later")))
        )
        .filter("applied > 0")
        .withColumn("applied_share", 1 - survival)
        .select("publisher_id", "hours_later", "waiting", "applied", "applied_share")
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly click retention for cohorts defined by first-click week and publisher."""
    first_click = F.struct(*VISITOR_EVENT_ORDER, id_or_unknown("publisher_id"))
    cohort_week = utc_week("first.ts")
    # Every member is active in the first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_visitors").over(
        Window.partitionBy("cohort_week", "publisher_id")
    )
    return (
        events.filter(is_event_type("click") & has_visitor())
        .groupBy("uid", utc_week("ts").alias("week"))
        .agg(F.min(first_click).alias("first"))
        .withColumn("first", F.min("first").over(Window.partitionBy("uid")))
        .groupBy(
            cohort_week.alias("cohort_week"),
            F.col("first.publisher_id").alias("publisher_id"),
            (F.datediff("week", cohort_week) / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size"))
    )


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events and summarize each session."""
    return summarize_sessions(read_events(spark, data_dir))


def application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's visitor funnel from click to conversion to qualification decision."""
    return funnel_by_job(read_events(spark, data_dir))


def application_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time to conversion per publisher, for choosing an attribution window."""
    return application_delays(read_events(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitor retention by cohort week and acquiring publisher."""
    return retention_cohorts(read_events(spark, data_dir))
