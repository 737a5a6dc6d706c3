"""Join applications to their preceding clicks, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import has_visitor, id_or_unknown, is_event_type
from tracklytics.functions.times import (
    HOUR,
    seconds_between,
    time_bucket,
    utc_date,
    is_within_seconds,
)
from tracklytics.operators.decode import decode_valid_events
from tracklytics.operators.joins import lookup_join
from tracklytics.schema import DATE, LONG, TEXT, TIMESTAMP, build_schema
from tracklytics.session import cached
from tracklytics.sources.table import Progress, Table
from tracklytics.streaming.job import MaterializedTableJob, read_rows_in_time_range
from tracklytics.streaming.replay import run_backfill

_FUNNEL_EVENT_SCHEMA = build_schema(
    uid=TEXT, job_id=TEXT, ts=TIMESTAMP, custom_track=TEXT, publisher_id=TEXT, day=DATE
)
_MATCH_KEY_SCHEMA = build_schema(
    uid=TEXT,
    job_id=TEXT,
    click_ts=TIMESTAMP,
    conversion_ts=TIMESTAMP,
    publisher_id=TEXT,
)
_MATCH_SCHEMA = build_schema(_MATCH_KEY_SCHEMA, wait_seconds=LONG, day=DATE)


def join_clicks_to_applications(
    click_source: DataFrame, application_source: DataFrame, seconds: int
) -> DataFrame:
    """Join each click to applications for the same visitor and job up to ``seconds`` later.

    Including the time bucket in the join key reduces skew from very active visitors, and compares
    each application only with clicks in the same or the previous bucket.
    """
    bucket = time_bucket("ts", seconds)
    clicks = click_source.filter(is_event_type("click")).select(
        "uid",
        "job_id",
        bucket.alias("slot"),
        F.col("ts").alias("click_ts"),
        "publisher_id",
        "day",
    )
    applications = application_source.filter(is_event_type("conversion")).select(
        "uid",
        "job_id",
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
        F.col("ts").alias("conversion_ts"),
    )
    is_within_window = F.expr("conversion_ts >= click_ts") & is_within_seconds(
        "click_ts", "conversion_ts", seconds
    )
    matches = (
        clicks.join(applications, ["uid", "job_id", "slot"])
        .filter(is_within_window)
        .drop("slot")
    )
    return matches.withColumn(
        "wait_seconds", seconds_between("click_ts", "conversion_ts")
    )


class ClickApplicationMatches(MaterializedTableJob):
    """Maintains distinct matches between clicks and applications at most ``seconds`` later."""

    def __init__(self, spark: SparkSession, path: str, seconds: int = HOUR):
        self._seconds = seconds
        self._steps = Table(
            spark, f"{path}/steps", _FUNNEL_EVENT_SCHEMA, "day", sort_by=["ts"]
        )
        self.memory = [self._steps]
        self.table = Table(
            spark,
            f"{path}/matches",
            _MATCH_SCHEMA,
            "day",
            merge=DataFrame.distinct,
            key=_MATCH_KEY_SCHEMA.names,
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        """Select the clicks and applications that have a visitor ID."""
        events = decode_valid_events(records, ["uid", "custom_track", "publisher_id"])
        click_publisher = F.when(is_event_type("click"), id_or_unknown("publisher_id"))
        return (
            events.filter(has_visitor() & is_event_type("click", "conversion"))
            .withColumns({"publisher_id": click_publisher, "day": utc_date("ts")})
            .select(*_FUNNEL_EVENT_SCHEMA.names)
        )

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Write matches within the batch and against stored events in the join window."""
        if self._steps.has_reached(progress):
            return
        with cached(batch.distinct()) as new_events:
            candidate_events = read_rows_in_time_range(
                self._steps, new_events, "ts", self._seconds
            )
            join_keys = new_events.select("uid", "job_id").distinct()
            with cached(
                lookup_join(candidate_events, join_keys, join_keys.columns, "left_semi")
            ) as existing_events:
                new_click_matches = join_clicks_to_applications(
                    new_events, new_events.unionByName(existing_events), self._seconds
                )
                existing_click_matches = join_clicks_to_applications(
                    existing_events, new_events, self._seconds
                )
                self.table.append(
                    new_click_matches.union(existing_click_matches), progress
                )
                self._steps.append(
                    new_events.subtract(existing_events.select(*new_events.columns)),
                    progress,
                )

    def read(self) -> DataFrame:
        """Return the current matches."""
        return self.table.read().drop("day")


def stream_click_conversion_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and join each application to clicks from the preceding hour."""
    return run_backfill(ClickApplicationMatches, spark, data_dir)
