"""The event store: one row per ``(event_date, ts, job_id)``, with last-write-wins semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from functools import partial
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.times import (
    DAY,
    as_utc,
    from_micros,
    is_in_dates,
    to_micros,
    unix_day,
    utc_date,
)
from tracklytics.operators.keyed import assert_unique, keep_last
from tracklytics.schema import (
    ARRIVAL_ORDER,
    EVENT_SCHEMA,
    EVENT_KEY,
    RECORD_POSITION_SCHEMA,
    STORED_EVENT_SCHEMA,
    build_schema,
)
from tracklytics.sources.files import HadoopFileSystem
from tracklytics.sources.manifest import PartitionSegment, read_manifest
from tracklytics.sources.table import Progress, StagedWrite, Table

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
# This key prevents distinct events with the same job and timestamp from overwriting each other.
EVENT_KEY_WITH_ID = (*EVENT_KEY, "create_time")

# Each event is stored with the topic position of its source record (null for imported events).
_ROW_SCHEMA = build_schema(STORED_EVENT_SCHEMA, RECORD_POSITION_SCHEMA)
_MAX_PUSHDOWN_GAPS = 16


def _ts_in_slots(buckets: Collection[int], bucket_seconds: int) -> Column:
    """Build a filter for ``ts`` in the given time buckets, using ranges for predicate pushdown."""
    if not buckets:
        return F.lit(False)

    def start_sql(bucket: int) -> str:
        return f"timestamp_seconds({bucket * bucket_seconds})"

    gaps = [
        (prev + 1, curr) for prev, curr in pairwise(sorted(buckets)) if curr > prev + 1
    ]
    largest_gaps = nlargest(_MAX_PUSHDOWN_GAPS, gaps, key=lambda gap: gap[1] - gap[0])
    conditions = [
        f"ts >= {start_sql(min(buckets))} AND ts < {start_sql(max(buckets) + 1)}"
    ]
    conditions += [
        f"(ts < {start_sql(lo)} OR ts >= {start_sql(hi)})" for lo, hi in largest_gaps
    ]
    if len(largest_gaps) < len(gaps):
        conditions.append(
            f"floor(unix_seconds(ts) / {bucket_seconds}) IN ({', '.join(map(str, buckets))})"
        )
    return F.expr(" AND ".join(conditions))


class EventSource(ABC):
    """Base class for reading stored events, with the time filters used by load jobs."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all events."""

    def after(self, cutoff: datetime) -> DataFrame:
        """Return events whose event time (the sender's clock) is strictly after ``cutoff``."""
        return self.read().filter(F.col("ts") > as_utc(cutoff))

    def in_slots(self, buckets: Collection[int], bucket_seconds: int) -> DataFrame:
        """Return events whose `time_bucket` is in ``buckets``.

        ``bucket_seconds`` must divide a day evenly.
        """
        return self.read().filter(_ts_in_slots(buckets, bucket_seconds))

    def on_dates(self, dates: Collection[date]) -> DataFrame:
        """Return events that occurred on the given UTC dates."""
        return self.in_slots([unix_day(day) for day in dates], DAY)

    def times_written_after(self, cutoff: datetime | None) -> DataFrame:
        """Return ``ts`` and ``written_at`` of events written strictly after ``cutoff``, if set."""
        timestamps = self.read().select("ts", "written_at")
        return (
            timestamps
            if cutoff is None
            else timestamps.filter(F.col("written_at") > as_utc(cutoff))
        )

    def as_of(self, cutoff: datetime) -> EventSource:
        """Return a source limited to events written at or before ``cutoff``."""
        return DataFrameEventSource(
            self.read().filter(F.col("written_at") <= as_utc(cutoff))
        )


class DataFrameEventSource(EventSource):
    """An event source backed by a DataFrame."""

    def __init__(self, events: DataFrame):
        self._events = events

    def read(self) -> DataFrame:
        """Return all events."""
        return self._events


class EventStore(EventSource):
    """A keyed Parquet event store, partitioned by ``event_date`` and sorted by time and job.

    ``key`` defaults to the existing store's key, or to `EVENT_KEY` for a new store. Each segment's
    summary holds ``last_written``, its latest write time, and ``days_off``, an upper bound on the
    difference in days between ``event_date`` and the UTC date of its events.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str] | None = None
    ):
        key = key or read_manifest(HadoopFileSystem(spark, path)).key or EVENT_KEY
        if not set(EVENT_KEY) <= set(key):
            raise ValueError(f"The store's key must include {EVENT_KEY}.")
        self._latest = partial(
            keep_last, keys=key, order=(*ARRIVAL_ORDER, "written_at")
        )
        self.table = Table(
            spark,
            path,
            _ROW_SCHEMA,
            "event_date",
            sort_by=("ts", "job_id"),
            key=key,
            merge=self._latest,
        )

    def read(self) -> DataFrame:
        """Return all events, each with the topic position of its source record."""
        return self.table.read()

    def after(self, cutoff: datetime) -> DataFrame:
        """Apply `EventSource.after` with partition pruning."""
        first_day = unix_day(as_utc(cutoff).date())
        segments = self.table.manifest().parts
        segments = [
            seg for seg in segments if seg.day_no + seg.summary["days_off"] >= first_day
        ]
        return DataFrameEventSource(self.table.read(segments)).after(cutoff)

    def in_slots(self, buckets: Collection[int], bucket_seconds: int) -> DataFrame:
        """Apply `EventSource.in_slots` with partition pruning."""
        days = sorted({bucket * bucket_seconds // DAY for bucket in buckets})

        def overlaps(seg: PartitionSegment) -> bool:
            offset = seg.summary["days_off"]
            return bisect_left(days, seg.day_no - offset) < bisect_right(
                days, seg.day_no + offset
            )

        segments = [seg for seg in self.table.manifest().parts if overlaps(seg)]
        return DataFrameEventSource(self.table.read(segments)).in_slots(
            buckets, bucket_seconds
        )

    def times_written_after(self, cutoff: datetime | None) -> DataFrame:
        """Apply `EventSource.times_written_after` to newer files only, without deduplicating."""
        segments = self.table.manifest().parts
        if cutoff is not None:
            segments = [
                seg
                for seg in segments
                if seg.summary["last_written"] > to_micros(cutoff)
            ]
        return DataFrameEventSource(self.table.scan(segments)).times_written_after(
            cutoff
        )

    def import_events(self, events: DataFrame) -> int:
        """Overwrite the store with ``events`` and return the row count.

        ``events`` must have one row per key. A null ``written_at`` defaults to the current time.
        """
        manifest = self.table.manifest()
        written_at = F.coalesce("written_at", F.current_timestamp())
        staged = self.table.stage(
            events.to(STORED_EVENT_SCHEMA).withColumn("written_at", written_at)
        )
        self.table.commit(manifest, self._summarised(staged), manifest.parts)
        return staged.row_count

    def upsert(self, events: DataFrame, progress: Progress | None = None) -> None:
        """Upsert decoded records. The latest record for each key replaces the entire row.

        Conflicts are resolved by topic position, so upserts are idempotent and order-independent.
        ``progress`` identifies a micro-batch, which is written at most once.
        """
        manifest = self.table.manifest()
        if manifest.has_reached(progress):
            return
        # Incremental loads rely on written_at, so it must increase strictly across writes.
        write_times = [seg.summary["last_written"] for seg in manifest.parts]
        last_written = max([manifest.progress.get("written_at", 0), *write_times])
        now = max(to_micros(datetime.now(timezone.utc)), last_written + 1)
        updates = events.withColumn("written_at", F.lit(from_micros(now)))
        # A sender's time zone shifts the date by at most one day.
        summary = {"last_written": now, "days_off": 1}
        segments = [
            replace(seg, summary=summary)
            for seg in self.table.stage(self._latest(updates)).parts
        ]
        self.table.commit(
            manifest, segments, progress={**(progress or {}), "written_at": now}
        )

    def compact(
        self, dates: Collection[date] | None = None, source: DataFrame | None = None
    ) -> None:
        """Compact the store, or the given ``event_date`` partitions, into large key-sorted files.

        If ``source`` is given, rows are read from it instead, which migrates a store from another
        layout.
        """
        if source is not None and dates is not None:
            source = source.filter(is_in_dates("event_date", dates))
        self.rewrite(dates, lambda df: df if source is None else source)

    def rewrite(
        self,
        dates: Collection[date] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform`` to the partitions for ``dates`` (all if None) and overwrite them.

        Raises without committing if the result has duplicate keys.
        """
        manifest = self.table.manifest()
        old_segments = manifest.parts_on(dates)
        staged = self.table.stage(transform(self.table.read(old_segments)))
        assert_unique(self.table.scan(staged.parts), self.table.key)
        self.table.commit(manifest, self._summarised(staged), old_segments)

    def _summarised(self, staged: StagedWrite) -> list[PartitionSegment]:
        by_date = self.table.scan(staged.parts).groupBy("event_date")
        summary = F.struct(
            F.max(F.unix_micros("written_at")).alias("last_written"),
            F.max(F.abs(F.datediff("event_date", utc_date("ts")))).alias("days_off"),
        )
        summaries = {
            day.isoformat(): row.asDict() for day, row in by_date.agg(summary).collect()
        }
        return [replace(seg, summary=summaries[seg.partition]) for seg in staged.parts]


class ConnectorEventStore(EventSource):
    """An event store backed by a Spark connector that upserts on append, such as Cassandra's."""

    def __init__(
        self, spark: SparkSession, data_format: str = CASSANDRA_FORMAT, **options: str
    ):
        self._spark = spark
        self._format = data_format
        self._options = options

    def read(self) -> DataFrame:
        """Return all events."""
        return self._spark.read.format(self._format).options(**self._options).load()

    def times_written_after(self, cutoff: datetime | None) -> DataFrame:
        """Raise ``ValueError``, because connector tables don't record ``written_at``."""
        raise ValueError(
            "This store has no written_at. Use the watermark load or a backfill."
        )

    def upsert(self, events: DataFrame, progress: Progress | None = None) -> None:
        """Upsert the latest record per key. Writes are idempotent, so ``progress`` is ignored."""
        latest = keep_last(events, EVENT_KEY, ARRIVAL_ORDER).to(EVENT_SCHEMA)
        latest.write.format(self._format).options(**self._options).mode("append").save()


def open_store(spark: SparkSession, path: str) -> EventSource:
    """Open ``path`` as an `EventStore`, falling back to plain Parquet with the store's schema."""
    if Table.is_at(spark, path):
        return EventStore(spark, path)
    return DataFrameEventSource(spark.read.schema(STORED_EVENT_SCHEMA).parquet(path))
