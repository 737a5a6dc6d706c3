"""Streaming summary tables that need no auxiliary state.

Each record is mapped to the target table's schema, and rows are then reduced by key. The cost of
a micro-batch is therefore roughly proportional to its size, however late its events are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import bid_amount, id_or_unknown, is_event_type
from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import MINUTE, time_bucket, utc_date, is_within_seconds
from tracklytics.operators.decode import (
    REJECT_REASONS,
    decode_records,
    decode_valid_events,
)
from tracklytics.operators.hourly import METRIC_FIELDS, select_metric_events
from tracklytics.operators.keyed import deduplicate_by_key
from tracklytics.operators.ranges import hash_bucket, build_bucket_filter
from tracklytics.schema import (
    ARRIVAL_ORDER,
    COUNT_COLUMN_BY_KIND,
    COUNT_COLUMNS,
    DATE,
    DOUBLE,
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


class LiveHourlyMetrics(MaterializedTableJob):
    """Aggregates the six metrics per job placement and hour, without deduplicating events."""

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(HOURLY_METRICS_SCHEMA, priced_clicks=LONG)
        self.table = Table(
            spark, path, schema, "dates", merge=self._merge, key=HOURLY_KEY
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        """Map each metric event to its contribution to the hourly metrics."""
        count_columns = {
            column: F.when(is_event_type(event_type), 1)
            for event_type, column in COUNT_COLUMN_BY_KIND.items()
        }
        bid_columns = {
            "spend_hour": F.col("amount"),
            "priced_clicks": F.isnotnull("amount").cast("int"),
        }
        events = select_metric_events(decode_valid_events(records, METRIC_FIELDS))
        return events.withColumns({**count_columns, **bid_columns})

    def read(self) -> DataFrame:
        """Return the current hourly metrics."""
        return self.table.read().drop("priced_clicks")

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("spend_hour", "priced_clicks", *COUNT_COLUMNS)
        ]
        merged = rows.groupBy(*HOURLY_KEY).agg(*sum_exprs)
        return merged.withColumn("bid_set", F.try_divide("spend_hour", "priced_clicks"))


class SlidingWindowClicks(MaterializedTableJob):
    """Sums clicks and spend per campaign in windows of ``length`` sliding by ``slide_duration``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        schema = build_schema(
            campaign_id=TEXT,
            window_start=TIMESTAMP,
            window_end=TIMESTAMP,
            clicks=LONG,
            spend=DOUBLE,
            day=DATE,
        )
        self._length, self._step = length, slide_duration
        self.table = Table(
            spark, path, schema, "day", merge=self._merge, key=schema.names[:2]
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        """Expand each click into one row per window that contains it."""
        events = decode_valid_events(records, ["custom_track", "campaign_id", "bid"])
        clicks = events.filter(is_event_type("click"))
        clicks_with_spend = clicks.select(
            id_or_unknown("campaign_id"), "ts", bid_amount().alias("spend")
        )
        return clicks_with_spend.withColumn(
            "period", F.window("ts", self._length, self._step)
        ).selectExpr(
            "campaign_id",
            "period.start AS window_start",
            "period.end AS window_end",
            "1 AS clicks",
            "spend",
        )

    def read(self) -> DataFrame:
        """Return the current totals per campaign and window."""
        return self.table.read().drop("day")

    @staticmethod
    def _merge(rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("campaign_id", "window_start", "window_end")
        merged = grouped.agg(*sum_columns("clicks", "spend"))
        return merged.withColumn("day", utc_date("window_start"))


class IngestHealth(MaterializedTableJob):
    """Tracks volume, rejects and late events per topic partition and arrival-time window."""

    _KEY = ("partition_no", "window_start")
    _COUNTERS = (
        "record_count",
        "payload_bytes",
        *REJECT_REASONS,
        "valid_count",
        "late_count",
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_seconds: int = 5 * MINUTE,
        late_threshold_seconds: int = 5 * MINUTE,
    ):
        counter_fields = dict.fromkeys(self._COUNTERS, LONG)
        schema = build_schema(
            partition_no=LONG, window_start=TIMESTAMP, **counter_fields, day=DATE
        )
        self._period = window_seconds
        self._late_after = late_threshold_seconds
        self.table = Table(spark, path, schema, "day", merge=self._merge, key=self._KEY)

    def prepare(self, records: DataFrame) -> DataFrame:
        """Map each record to a row of counter increments."""
        is_valid = F.col("reason").isNull()
        flags = {
            **{reason: F.col("reason") == reason for reason in REJECT_REASONS},
            "valid_count": is_valid,
            "late_count": is_valid
            & ~is_within_seconds("ts", "appended_at", self._late_after),
        }
        window_start = F.timestamp_seconds(
            time_bucket("appended_at", self._period) * self._period
        )
        return decode_records(records, fields=()).select(
            "partition_no",
            window_start.alias("window_start"),
            F.lit(1).alias("record_count"),
            F.length("payload").alias("payload_bytes"),
            *[flag.cast("int").alias(name) for name, flag in flags.items()],
        )

    def read(self) -> DataFrame:
        """Return the current counters."""
        return self.table.read().drop("day")

    def _merge(self, rows: DataFrame) -> DataFrame:
        merged = rows.groupBy(*self._KEY).agg(*sum_columns(*self._COUNTERS))
        return merged.withColumn("day", utc_date("window_start"))


class DeduplicatedEvents(MaterializedTableJob):
    """Deduplicates events by their ID, ``create_time``, keeping the earliest arrival.

    Events without an ID are all kept. A redelivered event may have any timestamp, so the table is
    sorted by a hash of the ID rather than partitioned by date. Duplicates are dropped on write, so
    reading is a plain scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._fields = ("job_id", "custom_track", "bid", "publisher_id", "uid")
        schema = build_schema(
            **dict.fromkeys(RECORD_KEY, LONG),
            create_time=TEXT,
            ts=TIMESTAMP,
            **dict.fromkeys(self._fields, TEXT),
            appended_at=TIMESTAMP,
            bucket=LONG,
        )
        self.table = Table(
            spark, path, schema, sort_by=["bucket", *RECORD_KEY], key=["create_time"]
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        """Decode valid records and project them to the table schema."""
        events = decode_valid_events(records, ["create_time", *self._fields])
        return events.select("*", hash_bucket("create_time")).select(
            *self.table.schema.names
        )

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Upsert events that are new or that reached the topic before their stored duplicate.

        The latter come from a lagging topic partition; the table parts containing the superseded
        rows are rewritten.
        """
        manifest = self.table.manifest()
        if manifest.has_reached(progress):
            return
        dedup_key = [
            "create_time",
            F.when(F.isnull("create_time"), F.struct(*RECORD_KEY)),
        ]
        arrival_order = F.struct(*ARRIVAL_ORDER)
        with cached(deduplicate_by_key(batch, dedup_key, ARRIVAL_ORDER)) as new_events:
            candidate_events = self.table.scan(manifest.parts, "write").filter(
                build_bucket_filter(new_events)
            )
            existing_arrivals = candidate_events.select(
                "create_time", "write", arrival_order.alias("rival")
            )
            # Semi-join to the batch first so that a small batch doesn't shuffle the table.
            existing_duplicates = existing_arrivals.join(
                new_events, "create_time", "left_semi"
            )
            is_new_or_earlier = F.isnull("rival") | (arrival_order < F.col("rival"))
            with cached(
                new_events.join(existing_duplicates, "create_time", "left").filter(
                    is_new_or_earlier
                )
            ) as upserts:
                (affected_writes,) = upserts.agg(F.collect_set("write")).first()
                parts_to_rewrite = [
                    part for part in manifest.parts if part.write in affected_writes
                ]
                unchanged_events = self.table.scan(parts_to_rewrite).join(
                    upserts, "create_time", "left_anti"
                )
                staged = self.table.stage(
                    upserts.drop("write", "rival").unionByName(unchanged_events)
                )
        self.table.commit(manifest, staged.parts, parts_to_rewrite, progress)

    def read(self) -> DataFrame:
        """Return the deduplicated events."""
        return self.table.read().drop("appended_at", "bucket")


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly job metrics from the topic, bypassing the event store and periodic load."""
    return run_backfill(LiveHourlyMetrics, spark, data_dir)


def stream_sliding_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clicks and spend per campaign in one-hour windows sliding every 15 minutes."""
    return run_backfill(SlidingWindowClicks, spark, data_dir)


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, rejects and late events per topic partition in five-minute windows."""
    return run_backfill(IngestHealth, spark, data_dir)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's events, keeping distinct events that share a job and second."""
    return run_backfill(DeduplicatedEvents, spark, data_dir)
