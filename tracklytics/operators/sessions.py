"""Sessionization of visitor events based on an inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklytics.functions.times import MINUTE, time_bucket, is_within_seconds

SESSION_GAP = 30 * MINUTE


def aggregate_activity_spans(
    events: DataFrame, gap_seconds: int, *measures: Column
) -> DataFrame:
    """Aggregate events into one activity span per ``uid`` and ``slot`` of ``gap_seconds``.

    A visitor's events in one slot always belong to the same session, so sessions can be derived
    from the spans. The number of spans per visitor is bounded by the time range, regardless of how
    many events a bot sends.
    """
    return events.groupBy("uid", time_bucket("ts", gap_seconds).alias("slot")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *measures
    )


def with_session_no(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no`` to each visitor's spans, which may overlap.

    A new session starts after more than ``gap_seconds`` of inactivity.
    """
    visitor_window = Window.partitionBy("uid").orderBy("started_at")
    last_active_at = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.when(
        is_within_seconds(last_active_at, "started_at", gap_seconds), 0
    ).otherwise(1)
    flagged = spans.withColumn("_opens", is_new_session)
    return flagged.withColumn("session_no", F.sum("_opens").over(visitor_window)).drop(
        "_opens"
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Add ``session_no``, starting at 1 for each visitor and null for events without a ``uid``."""
    session_numbers = with_session_no(
        aggregate_activity_spans(events, gap_seconds), gap_seconds
    ).select("uid", "slot", "session_no")
    slotted = events.withColumn("slot", time_bucket("ts", gap_seconds))
    return slotted.join(session_numbers, ["uid", "slot"], "left").drop("slot")
