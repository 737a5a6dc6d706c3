"""Event store audits: column profiles, unlisted jobs, duplicates and missing funnel steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import (
    bid_amount,
    has_visitor,
    id_or_unknown,
    is_event_type,
)
from tracklytics.functions.numbers import sum_or_zero, sum_columns
from tracklytics.functions.times import utc_week
from tracklytics.operators.joins import lookup_join
from tracklytics.schema import EVENT_KEY, JOB_DIMENSION_SCHEMA, TEXT_FIELDS
from tracklytics.sources.dataset import read_events, read_jobs


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile nulls, padding, length and the most frequent value of each text column in one scan."""
    value = F.col("value")
    frequency = F.col("frequency")
    frequencies = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("frequency"))
    )
    # Ensure every column has an output row even when the input is empty.
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name")
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("negated"), value))
    )
    return (
        frequencies.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(F.when(value.isNull(), frequency)).alias("null_count"),
            sum_or_zero(F.when(value == "", frequency)).alias("empty_count"),
            sum_or_zero(F.when(F.trim(value) != value, frequency)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["negated"], F.lit(0)).alias("top_count"),
        )
    )


def audit_listings(dimension: DataFrame, events: DataFrame) -> DataFrame:
    """Count each job's listings, companies, events, and events that match no listed placement."""
    dimension = dimension.filter("job_id IS NOT NULL")
    placement_key = ["job_id", id_or_unknown("campaign_id"), id_or_unknown("group_id")]
    traffic = (
        events.select(
            *placement_key, F.lit(1).alias("event_count"), F.lit(0).alias("listings")
        )
        .union(dimension.select(*placement_key, F.lit(0), F.lit(1)))
        .groupBy("job_id", "campaign_id", "group_id")
        .agg(*sum_columns("event_count", "listings"))
        .withColumn(
            "unplaced_events", F.when(F.col("listings") == 0, F.col("event_count"))
        )
        .groupBy("job_id")
        .agg(*sum_columns("listings", "event_count", "unplaced_events"))
    )
    listing_counts = (
        dimension.select(*JOB_DIMENSION_SCHEMA.names)
        .distinct()
        .groupBy("job_id")
        .agg(
            F.count("*").alias("distinct_listings"),
            F.count_distinct("company_id").alias("companies"),
        )
    )
    return (
        traffic.join(listing_counts, "job_id", "left")
        .fillna(0)
        .selectExpr(
            "job_id",
            "listings",
            "distinct_listings",
            "companies",
            "event_count",
            "unplaced_events",
            """CASE WHEN listings = 0 THEN 'unlisted'
                    WHEN companies = 0 THEN 'no_company'
                    WHEN companies > 1 THEN 'shared'
                    WHEN event_count = 0 THEN 'idle'
                    ELSE 'ok' END AS status""",
        )
    )


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Return lowercased event ids stored under multiple keys, with their excess clicks and spend.

    A correction that changes ``ts`` or ``job_id`` doesn't overwrite the original. The most
    recently written copy is treated as authoritative.
    """
    events_with_id = events.withColumn("event_id", F.lower("create_time")).filter(
        "event_id != ''"
    )
    duplicate_ids = (
        events_with_id.groupBy("event_id")
        .count()
        .filter("count > 1")
        .select("event_id")
    )
    duplicate_events = lookup_join(
        events_with_id, duplicate_ids, ["event_id"], "left_semi"
    ).withColumns(
        {
            "clicks": F.when(is_event_type("click"), 1).otherwise(0),
            "spend": F.coalesce(
                F.when(is_event_type("click"), bid_amount()), F.lit(0.0)
            ),
        }
    )
    latest = F.max(F.struct("written_at", *EVENT_KEY, "clicks", "spend"))
    return duplicate_events.groupBy("event_id").agg(
        F.count("*").alias("copies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        (F.sum("clicks") - latest["clicks"]).alias("extra_clicks"),
        (F.sum("spend") - latest["spend"]).alias("extra_spend"),
    )


def count_missing_funnel_steps(events: DataFrame) -> DataFrame:
    """Count applications with no click and verdicts with no application, per publisher and week.

    The preceding step must have the same visitor and job, and an equal or earlier timestamp.
    Events without a visitor id can't be matched, so they count as missing that step.
    """
    join_keys, ts = ["uid", "job_id"], F.col("ts")
    is_application = is_event_type("conversion")
    is_verdict = is_event_type("qualified", "unqualified")
    first_step_times = (
        events.filter(has_visitor() & is_event_type("click", "conversion"))
        .groupBy(*join_keys)
        .agg(
            F.min(F.when(is_event_type("click"), ts)).alias("clicked_at"),
            F.min(F.when(is_application, ts)).alias("applied_at"),
        )
    )
    lacks_click = F.expr("clicked_at IS NULL OR clicked_at > ts")
    lacks_application = F.expr("applied_at IS NULL OR applied_at > ts")
    return (
        lookup_join(
            events.filter(is_application | is_verdict),
            first_step_times,
            join_keys,
            "left",
        )
        .groupBy(id_or_unknown("publisher_id"), utc_week(ts).alias("week_start"))
        .agg(
            F.count_if(is_application).alias("applications"),
            F.count_if(is_application & lacks_click).alias("without_click"),
            F.count_if(is_verdict).alias("verdicts"),
            F.count_if(is_verdict & lacks_application).alias("without_application"),
        )
    )


def store_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the event store."""
    return profile_text_columns(read_events(spark, data_dir), TEXT_FIELDS)


def job_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that are unlisted, have no events, or map to zero or multiple companies."""
    return audit_listings(read_jobs(spark, data_dir), read_events(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate events in the event store, which are billed more than once."""
    return find_duplicate_event_ids(read_events(spark, data_dir))


def journey_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publishers whose applications or verdicts are missing the preceding funnel step."""
    return count_missing_funnel_steps(read_events(spark, data_dir))
