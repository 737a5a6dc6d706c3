"""Streaming alerts on high visitor click rates, raised within a minute rather than the next day."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklytics.functions.events import has_visitor, is_event_type
from tracklytics.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket, utc_date
from tracklytics.operators.decode import decode_valid_events
from tracklytics.operators.joins import lookup_join
from tracklytics.operators.keyed import keep_last
from tracklytics.schema import BINARY, DATE, LONG, TEXT, TIMESTAMP, build_schema
from tracklytics.session import cached
from tracklytics.sources.table import Progress, Table
from tracklytics.streaming.job import MaterializedTableJob, read_rows_in_time_range
from tracklytics.streaming.replay import run_backfill

_KEY = ("uid", "minute_start")
_ALERT_SCHEMA = build_schema(uid=TEXT, minute_start=TIMESTAMP, clicks=LONG, day=DATE)
_CLICK_SCHEMA = build_schema(uid=TEXT, appended_at=TIMESTAMP, digest=BINARY, day=DATE)
_WINDOW_MICROS = MINUTE * MICROS_PER_SECOND


def _explode_to_minute_buckets(clicks: DataFrame) -> DataFrame:
    """Assign each click to its ``minute`` and the next one, which its 60-second window overlaps."""
    minute = time_bucket("appended_at", MINUTE)
    return clicks.withColumn("minute", F.explode(F.array(minute, minute + 1)))


def _compute_peak_click_counts(clicks: DataFrame) -> DataFrame:
    """Compute peak distinct ``clicks`` per visitor and minute, over the 60 seconds up to a click.

    Each click increments a running count unless a duplicate is still in the window, and decrements
    it 60 seconds later unless another duplicate has arrived.
    """
    arrival_micros = F.unix_micros("appended_at")
    dedup_window = Window.partitionBy("uid", "minute").orderBy("digest", arrival_micros)

    def count_unless_duplicate(offset_fn: Callable[..., Column]) -> Column:
        is_duplicate = offset_fn("digest").over(dedup_window) == F.col("digest")
        return F.when(
            is_duplicate
            & (
                F.abs(offset_fn(arrival_micros).over(dedup_window) - arrival_micros)
                < _WINDOW_MICROS
            ),
            0,
        ).otherwise(1)

    is_arrival_minute = time_bucket("appended_at", MINUTE) == F.col("minute")
    delta_columns = {
        "at": arrival_micros,
        "up": count_unless_duplicate(F.lag),
        "down": -count_unless_duplicate(F.lead),
        "is_own": is_arrival_minute,
    }
    stack_expr = f"stack(2, at, up, is_own, at + {_WINDOW_MICROS}, down, false) AS (moved_at, move, is_click)"
    running_count = F.sum("move").over(
        Window.partitionBy("uid", "minute").orderBy("moved_at")
    )
    return (
        clicks.withColumns(delta_columns)
        .selectExpr("uid", "minute", stack_expr)
        .withColumn("load", running_count)
        .filter("is_click")
        .groupBy("uid", "minute")
        .agg(F.max("load").alias("clicks"))
    )


class ClickAlerts(MaterializedTableJob):
    """Flag the minutes in which a visitor reached ``min_clicks`` in a sliding 60-second window.

    Broker timestamps are used, so a bot can't evade detection with a spoofed clock. Redelivered
    messages are deduplicated, and a record counts no matter how far its partition lags the others.
    """

    def __init__(self, spark: SparkSession, path: str, min_clicks: int = 5):
        self._min_clicks = min_clicks
        self._clicks = Table(
            spark, f"{path}/clicks", _CLICK_SCHEMA, "day", sort_by=["appended_at"]
        )
        keep_max_clicks = partial(keep_last, keys=_KEY, order=["clicks"])
        self.table = Table(
            spark,
            f"{path}/alerts",
            _ALERT_SCHEMA,
            "day",
            key=_KEY,
            merge=keep_max_clicks,
        )
        self.memory = [self._clicks]

    def prepare(self, records: DataFrame) -> DataFrame:
        """Select visitor clicks, adding a payload digest for deduplication."""
        events = decode_valid_events(records, ["uid", "custom_track"])
        return events.filter(is_event_type("click") & has_visitor()).select(
            "uid",
            "appended_at",
            F.unhex(F.sha2("payload", 256)).alias("digest"),
            utc_date("appended_at").alias("day"),
        )

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Recompute alerts for the affected visitors and minutes. The clicks are committed last."""
        if self._clicks.has_reached(progress):
            return
        with cached(batch) as new_clicks:
            clicks_with_history = new_clicks.unionByName(
                read_rows_in_time_range(
                    self._clicks, new_clicks, "appended_at", 2 * MINUTE
                )
            )
            affected_keys = (
                _explode_to_minute_buckets(new_clicks)
                .select("uid", "minute")
                .distinct()
            )
            clicks = lookup_join(
                _explode_to_minute_buckets(clicks_with_history),
                affected_keys,
                ["uid", "minute"],
                "left_semi",
            )
            minute_start = F.timestamp_seconds(F.col("minute") * MINUTE)
            peaks = _compute_peak_click_counts(clicks).withColumns(
                {"minute_start": minute_start, "day": utc_date(minute_start)}
            )
            self.table.append(
                peaks.filter(F.col("clicks") >= self._min_clicks), progress
            )
            self._clicks.append(new_clicks, progress)

    def read(self) -> DataFrame:
        """Read all alerts raised so far."""
        return self.table.read().drop("day")


def stream_click_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and flag visitors who reach five clicks within 60 seconds."""
    return run_backfill(ClickAlerts, spark, data_dir)
