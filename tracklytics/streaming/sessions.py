"""Streaming sessionization. Late events can extend or merge visitor sessions at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import click_and_conversion_counts, has_visitor
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import DAY, utc_date, is_within_seconds
from tracklytics.operators.decode import decode_valid_events
from tracklytics.operators.ranges import TimeRanges
from tracklytics.operators.sessions import (
    SESSION_GAP,
    aggregate_activity_spans,
    with_session_no,
)
from tracklytics.schema import DATE, LONG, TEXT, TIMESTAMP, build_schema
from tracklytics.session import cached
from tracklytics.sources.manifest import NULL_PARTITION
from tracklytics.sources.table import Progress, Table
from tracklytics.streaming.job import MaterializedTableJob
from tracklytics.streaming.replay import run_backfill

_KEY = ("uid", "started_at", "ended_at")
_COUNT_COLUMNS = ("event_count", "clicks", "conversions")
_SESSION_SCHEMA = build_schema(
    uid=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    day=DATE,
)


def _merge(rows: DataFrame) -> DataFrame:
    """Sum the counts per session, dropping sessions retracted by a row with negated counts."""
    sessions = (
        rows.groupBy(*_KEY)
        .agg(*sum_columns(*_COUNT_COLUMNS))
        .filter("event_count != 0")
    )
    is_short = is_within_seconds("started_at", "ended_at", DAY)
    return sessions.withColumn("day", F.when(is_short, utc_date("started_at")))


class LiveSessions(MaterializedTableJob):
    """Maintains one row per session, including open sessions.

    A session ends after more than ``gap_seconds`` of inactivity. Sessions are partitioned by start
    date, except for the rare ones longer than a day, which go in the null partition. A batch
    therefore reads only the time ranges around its events, plus the null partition.
    """

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP):
        self._gap = gap_seconds
        self.table = Table(
            spark,
            path,
            _SESSION_SCHEMA,
            "day",
            sort_by=_KEY[1:],
            key=_KEY,
            merge=_merge,
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        """Select events of any type that have a visitor ID."""
        events = decode_valid_events(records, ["uid", "custom_track"]).filter(
            has_visitor()
        )
        return events.select("uid", "ts", "custom_track")

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Retract the sessions affected by the batch and write the new and updated sessions."""
        if self.table.has_reached(progress):
            return
        count_exprs = [
            F.count("*").alias("event_count"),
            *click_and_conversion_counts(),
        ]
        with cached(
            aggregate_activity_spans(batch, self._gap, *count_exprs).drop("slot")
        ) as spans:
            existing_sessions = self._sessions_near(spans)
            updated_sessions = (
                with_session_no(existing_sessions.unionByName(spans), self._gap)
                .groupBy("uid", "session_no")
                .agg(
                    F.min("started_at").alias("started_at"),
                    F.max("ended_at").alias("ended_at"),
                    *sum_columns(*_COUNT_COLUMNS),
                )
                .drop("session_no")
            )
            retractions = existing_sessions.withColumns(
                {name: -F.col(name) for name in _COUNT_COLUMNS}
            )
            self.table.append(updated_sessions.unionByName(retractions), progress)

    def _sessions_near(self, spans: DataFrame) -> DataFrame:
        """Return the stored sessions that a span extends or falls within. All need updating."""
        # A span is shorter than the session gap, so its start bounds the time range it can affect.
        ranges = TimeRanges.around(spans, "started_at", self._gap, 2 * self._gap)
        parts = [
            part
            for part in self.table.manifest().parts
            if part.partition == NULL_PARTITION or ranges.touch_days(part.day_no, 2)
        ]
        candidate_sessions = self.table.read(parts).filter(
            ranges.overlap("started_at", "ended_at")
        )
        span_bounds = spans.selectExpr(
            "uid AS visitor", "started_at AS first", "ended_at AS last"
        )
        is_within_gap = is_within_seconds(
            "ended_at", "first", self._gap
        ) & is_within_seconds("last", "started_at", self._gap)
        is_same_visitor = F.col("uid") == F.col("visitor")
        return candidate_sessions.join(
            span_bounds, is_same_visitor & is_within_gap, "left_semi"
        ).drop("day")

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self.table.read().drop("day")


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the topic's visitor events and return the sessions."""
    return run_backfill(LiveSessions, spark, data_dir)
