"""Attribute applications to preceding clicks without a pairwise join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import has_visitor, id_or_unknown, is_event_type
from tracklytics.functions.numbers import floor_div
from tracklytics.functions.times import HOUR, MICROS_PER_SECOND, time_bucket, utc_date
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.markov import compute_removal_effects
from tracklytics.operators.ordered import as_of_join, with_lag
from tracklytics.schema import EVENT_KEY, VISITOR_EVENT_ORDER
from tracklytics.session import materialize
from tracklytics.sources.dataset import read_events

LOOK_BACK_HOURS = 168


def attribute_last_click(
    events: DataFrame, lookback_hours: int = LOOK_BACK_HOURS
) -> DataFrame:
    """Join each application to the visitor's latest click on that job in the lookback window."""
    join_keys = ["uid", "job_id"]
    placement_columns = ["publisher_id", "campaign_id"]
    applications = materialize(
        events.filter(is_event_type("conversion")).select(*EVENT_KEY, "uid")
    )
    clicks = events.filter(is_event_type("click")).select(
        *EVENT_KEY, "uid", *map(id_or_unknown, placement_columns)
    )
    # Few clicks convert, so the semi join keeps this repeatedly scanned DataFrame small.
    clicks = materialize(
        lookup_join(
            clicks, applications.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    )
    click_struct = F.struct("ts", "event_date", *placement_columns)
    return as_of_join(
        applications, clicks, join_keys, lookback_hours * HOUR, latest=click_struct
    ).selectExpr(
        *applications.columns,
        "candidates AS candidate_clicks",
        "latest.ts AS click_ts",
        "latest.publisher_id AS click_publisher_id",
        "latest.campaign_id AS click_campaign_id",
    )


def attribute_multi_touch(
    events: DataFrame, lookback_hours: int = LOOK_BACK_HOURS
) -> DataFrame:
    """Compute daily credit per publisher, splitting each application equally across its touches.

    A visitor's *touches* are their clicks in the preceding ``lookback_hours``. Each visitor-hour
    with an application is processed independently, starting from an initial touch count per
    publisher that changes as clicks enter and leave the lookback window. Each delta affects all
    later applications in that hour, so it is weighted by the sum of their per-touch shares.
    Applications with no touches are credited to a null publisher.
    """
    journey_events = materialize(
        events.filter(
            is_event_type("conversion") | is_event_type("click") & has_visitor()
        ).select(
            "uid",
            time_bucket("ts", HOUR).alias("hour"),
            F.unix_micros("ts").alias("at"),
            F.when(is_event_type("click"), id_or_unknown("publisher_id")).alias(
                "publisher_id"
            ),
        )
    )
    applications = journey_events.filter("publisher_id IS NULL").drop("publisher_id")
    clicks = journey_events.filter("publisher_id IS NOT NULL")
    application_hours = materialize(applications.select("uid", "hour").distinct())
    touch_deltas = _compute_touch_deltas(clicks, application_hours, lookback_hours)
    application_markers = applications.withColumns(
        {"change": F.lit(0), "applied": F.lit(1)}
    )
    running_counts = _with_running_counts(
        touch_deltas.unionByName(application_markers, allowMissingColumns=True)
    )

    delta = F.col("change")
    publisher_touches = F.col("own_touches")
    unattributed = F.when(F.col("touches") == 0, F.col("applied"))
    assist_delta = (publisher_touches > 0).cast("int") - (
        publisher_touches - delta > 0
    ).cast("int")
    credit = F.coalesce(unattributed, delta * F.col("later_shares"))
    assisted = F.coalesce(unattributed, assist_delta * F.col("later_applications"))
    day = utc_date(F.timestamp_seconds(F.col("hour") * HOUR))
    return (
        running_counts.groupBy(day.alias("dates"), "publisher_id")
        .agg(
            F.sum(credit).alias("credit"), F.sum(assisted).alias("assisted_conversions")
        )
        .filter("assisted_conversions > 0")
    )


def _with_running_counts(timeline: DataFrame) -> DataFrame:
    """Add running touch counts and remaining application totals within each visitor-hour."""
    forward_window = Window.partitionBy("uid", "hour").orderBy("at")
    backward_window = Window.partitionBy("uid", "hour").orderBy(F.desc("at"))
    publisher_window = (
        Window.partitionBy("uid", "hour", "publisher_id")
        .orderBy("at", F.desc("change"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return timeline.withColumn(
        "touches", F.sum("change").over(forward_window)
    ).withColumns(
        {
            "later_shares": F.sum(F.try_divide("applied", "touches")).over(
                backward_window
            ),
            "later_applications": F.sum("applied").over(backward_window),
            "own_touches": F.sum("change").over(publisher_window),
        }
    )


def _compute_touch_deltas(
    clicks: DataFrame, application_hours: DataFrame, lookback_hours: int
) -> DataFrame:
    """Return each ``change`` in a publisher's touch count within the given visitor-hours.

    Initial counts have a null ``at``, so they sort first. They are running sums of hourly totals,
    so there is at most one per visitor, publisher and hour.
    """
    keys = ["uid", "publisher_id"]
    lookback_micros = lookback_hours * HOUR * MICROS_PER_SECOND
    deltas = clicks.selectExpr(
        *keys,
        f"stack(2, hour, at, 1L, hour + {lookback_hours}, at + {lookback_micros} + 1, -1L) AS (hour, at, change)",
    )
    hourly_deltas = deltas.groupBy(*keys, "hour").agg(F.sum("change").alias("net"))
    # Probe each hour only for publishers clicked in the same or the previous lookback period.
    period = floor_div(F.col("hour"), lookback_hours)
    candidates = clicks.select(
        *keys, F.explode(F.array(period, period + 1)).alias("period")
    )
    probes = lookup_join(
        candidates.distinct(),
        application_hours.withColumn("period", period),
        ["uid", "period"],
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    initial_counts = (
        hourly_deltas.unionByName(probes.drop("period"), allowMissingColumns=True)
        .withColumn("change", F.sum("net").over(preceding_window))
        .filter("net IS NULL AND change > 0")
        .drop("net")
    )
    matched_deltas = lookup_join(
        deltas, application_hours, ["uid", "hour"], "left_semi"
    )
    return matched_deltas.unionByName(initial_counts, allowMissingColumns=True)


def count_path_transitions(events: DataFrame) -> DataFrame:
    """Count publisher-to-publisher transitions, up to each visitor's first application if any.

    ``source`` is null for a path's first click; ``succeeds`` indicates whether the path ends in an
    application.
    """
    visitor_events = events.filter(has_visitor())
    applications = visitor_events.filter(is_event_type("conversion"))
    first_applications = applications.groupBy("uid").agg(
        F.min("ts").alias("applied_at")
    )
    has_applied = F.col("applied_at").isNotNull()
    clicks = (
        lookup_join(
            visitor_events.filter(is_event_type("click")),
            first_applications,
            ["uid"],
            "left",
        )
        .filter(~has_applied | (F.col("ts") <= F.col("applied_at")))
        .select(
            "uid",
            *EVENT_KEY,
            id_or_unknown("publisher_id"),
            has_applied.alias("succeeds"),
        )
    )
    hour_bucket = time_bucket("ts", HOUR)
    lagged = with_lag(
        clicks, ["uid"], hour_bucket, VISITOR_EVENT_ORDER, F.col("publisher_id")
    )
    transitions = lagged.selectExpr(
        "previous AS source", "publisher_id AS target", "succeeds"
    )
    return transitions.groupBy(*transitions.columns).agg(F.count("*").alias("steps"))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each application to the visitor's latest click on that job in the preceding week."""
    return attribute_last_click(read_events(spark, data_dir))


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each application's credit equally among the visitor's clicks in the preceding week."""
    return attribute_multi_touch(read_events(spark, data_dir))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's Markov removal effect: the share of applications lost without it."""
    effects = compute_removal_effects(
        count_path_transitions(read_events(spark, data_dir))
    )
    return effects.withColumnsRenamed({"state": "publisher_id", "visits": "touches"})
