"""Final hourly metrics: each hour is written once, after the allowed lateness has elapsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.times import (
    HOUR,
    MINUTE,
    time_bucket,
    utc_date,
    is_within_seconds,
)
from tracklytics.operators.decode import decode_valid_events
from tracklytics.operators.hourly import (
    METRIC_FIELDS,
    bid_aggregates,
    select_metric_events,
    event_count_aggregates,
)
from tracklytics.schema import (
    ARRIVAL_ORDER,
    DATE,
    HOURLY_KEY,
    HOURLY_METRICS_SCHEMA,
    LONG,
    RECORD_KEY,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from tracklytics.session import cached
from tracklytics.sources.table import Progress, Table
from tracklytics.streaming.job import MaterializedTableJob
from tracklytics.streaming.replay import run_backfill

LATE, CLOCK_AHEAD = "late", "clock_ahead"

_REJECTED_SCHEMA = build_schema(
    **dict.fromkeys(RECORD_KEY, LONG),
    appended_at=TIMESTAMP,
    reason=TEXT,
    ts=TIMESTAMP,
    **dict.fromkeys(("job_id", *METRIC_FIELDS), TEXT),
    appended_on=DATE,
)


def _hour_end_seconds() -> Column:
    return (time_bucket("ts", HOUR) + 1) * HOUR


class WatermarkedHourlyAggregation(MaterializedTableJob):
    """A watermarked hourly aggregation that keeps state only for open windows.

    An event counts if the broker received it within ``allowance`` seconds after its hour ended.
    Later events are rejected to ``set_aside``, as are events more than ``max_clock_skew`` seconds
    ahead of the broker's clock, which would advance the watermark and close windows early. Every
    metric event thus ends up in exactly one place: a closed window, an open one, or ``set_aside``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowance: int = 2 * HOUR,
        max_clock_skew: int = 5 * MINUTE,
    ):
        self._allowance = allowance
        self._tolerance = max_clock_skew
        self._delay = allowance + max_clock_skew
        self.table = Table(
            spark, f"{path}/hours", HOURLY_METRICS_SCHEMA, "dates", key=HOURLY_KEY
        )
        self.set_aside = Table(
            spark, f"{path}/set_aside", _REJECTED_SCHEMA, "appended_on", key=RECORD_KEY
        )
        self.memory = [self.set_aside]

    def prepare(self, records: DataFrame) -> DataFrame:
        """Union each batch's finalized hourly metrics with its events. Only events have a ``ts``."""
        reason = F.when(
            ~is_within_seconds("appended_at", "ts", self._tolerance), CLOCK_AHEAD
        ).when(
            F.unix_seconds("appended_at") >= _hour_end_seconds() + self._allowance, LATE
        )
        valid_events = decode_valid_events(records, METRIC_FIELDS)
        events = select_metric_events(
            valid_events, "ts", "bid", *ARRIVAL_ORDER
        ).withColumn("reason", reason)
        hourly_metrics = (
            events.filter("reason IS NULL")
            .withWatermark("ts", f"{self._delay} seconds")
            .groupBy(F.window("ts", "1 hour"), *HOURLY_KEY)
            .agg(*bid_aggregates(), *event_count_aggregates())
            .drop("window")
        )
        return hourly_metrics.unionByName(events, allowMissingColumns=True)

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Append the finalized hourly metrics and write rejected events to ``set_aside``.

        These include on-time events read after their window closed, e.g. from a lagging partition.
        Spark drops those silently, so the table tracks the watermark to detect them.
        """
        with cached(batch) as df:
            on_time_ts = F.when(F.isnull("reason"), F.unix_seconds("ts"))
            max_event_ts = df.agg(F.max(on_time_ts)).first()[0] or 0
            if self.table.has_reached(progress):
                return
            previous_progress = {
                "newest_ts": 0,
                "closed_until": 0,
                **self.table.manifest().progress,
            }
            reason = F.coalesce(
                "reason",
                F.when(_hour_end_seconds() <= previous_progress["closed_until"], LATE),
            )
            classified_df = df.withColumns(
                {"reason": reason, "appended_on": utc_date("appended_at")}
            )
            self.set_aside.append(classified_df.filter("reason IS NOT NULL"), progress)
            candidate_progress = {
                "newest_ts": max_event_ts,
                "closed_until": previous_progress["newest_ts"] - self._delay,
            }
            progress_updates = {
                name: ts
                for name, ts in candidate_progress.items()
                if ts > previous_progress[name]
            }
            self.table.append(df.filter("ts IS NULL"), {**progress, **progress_updates})


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final metrics for every hourly window that has closed by the end of the topic."""
    # Archive files are unordered, so reading them in several batches would close windows too early.
    return run_backfill(WatermarkedHourlyAggregation, spark, data_dir, paced=False)
