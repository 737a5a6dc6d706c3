"""Ingest topic records into the event store and load them into the hourly fact table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.numbers import sum_columns
from tracklytics.functions.times import utc_date
from tracklytics.operators.decode import (
    filter_accepted_records,
    decode_records,
    rejected,
)
from tracklytics.plans.loads import (
    DATASET_RUN_TIME,
    LoadReport,
    recompute_touched_hours,
    working_facts,
)
from tracklytics.schema import (
    EVENT_SCHEMA,
    EVENT_KEY,
    FALLBACK_WATERMARK,
    LONG,
    PLACEMENT_COLUMNS,
    build_schema,
)
from tracklytics.session import cached, new_scratch_path
from tracklytics.sources.dataset import read_events, read_jobs, read_records
from tracklytics.sources.event_store import ConnectorEventStore, EventStore
from tracklytics.sources.fact_table import FactSink
from tracklytics.sources.quarantine import Quarantine
from tracklytics.sources.table import Progress, Table
from tracklytics.sources.topic import EARLIEST, LATEST, FolderTopic, Topic
from tracklytics.streaming.job import TopicJob
from tracklytics.streaming.replay import (
    open_archived_topic,
    simulate_topic_arrivals,
    replay,
    split_by_arrival,
)

_PARTITION_STATS_SCHEMA = build_schema(
    partition_no=LONG,
    consumed=LONG,
    valid_count=LONG,
    first_offset=LONG,
    last_offset=LONG,
)


class IngestJob(TopicJob):
    """Upserts valid records into ``store`` and writes rejected records to ``quarantine``.

    ``event_date`` is the date sent by the producer, or the UTC date of ``ts`` if ``utc_dates``
    is set.
    """

    def __init__(
        self,
        store: EventStore | ConnectorEventStore,
        quarantine: Quarantine,
        utc_dates: bool = False,
    ):
        self.store = store
        self.quarantine = quarantine
        self._utc_dates = utc_dates

    def prepare(self, records: DataFrame) -> DataFrame:
        """Decode each record once, retaining the raw payload only for rejected records."""
        decoded = decode_records(records)
        if self._utc_dates:
            decoded = decoded.withColumn("event_date", utc_date("ts"))
        return decoded.withColumn(
            "payload", F.expr("IF(reason IS NULL, NULL, payload)")
        )

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Route each record to either the event store or the quarantine table."""
        with cached(batch) as decoded:
            self._distribute(decoded, progress)

    def _distribute(self, decoded: DataFrame, progress: Progress) -> None:
        self.store.upsert(filter_accepted_records(decoded), progress)
        self.quarantine.add(rejected(decoded), progress)


def _merge_partition_stats(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partition_no").agg(
        *sum_columns("consumed", "valid_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    )


class IngestJobWithStats(IngestJob):
    """An `IngestJob` that also writes per-partition counts and offsets to ``tally_path``."""

    def __init__(
        self,
        store: EventStore | ConnectorEventStore,
        quarantine: Quarantine,
        tally_path: str,
    ):
        super().__init__(store, quarantine)
        spark = quarantine.table.spark
        self.tally = Table(
            spark,
            tally_path,
            _PARTITION_STATS_SCHEMA,
            merge=_merge_partition_stats,
            key=["partition_no"],
        )

    def _distribute(self, decoded: DataFrame, progress: Progress) -> None:
        super()._distribute(decoded, progress)
        record_stats = decoded.selectExpr(
            "partition_no",
            "1 AS consumed",
            "IF(reason IS NULL, 1, 0) AS valid_count",
            "record_offset AS first_offset",
            "record_offset AS last_offset",
        )
        self.tally.append(record_stats, progress)


def ingest_and_load(
    topic: Topic,
    ingest_job: IngestJob,
    checkpoint: str,
    dimension: DataFrame,
    facts: FactSink,
    run_time: datetime | None = None,
) -> LoadReport:
    """Ingest all available topic records, then update the hourly facts.

    Rerunning without new records is a no-op. Events timestamped before the fallback watermark
    come from clocks that were never set; they are stored but excluded from the facts.
    """
    ingest_job.catch_up(topic, checkpoint, EARLIEST)
    return recompute_touched_hours(
        ingest_job.store, dimension, facts, run_time, events_after=FALLBACK_WATERMARK
    )


class _IngestAndLoadJob(TopicJob):
    def __init__(self, ingest_job: IngestJob, load_facts: Callable[[], LoadReport]):
        self._ingest, self._load = ingest_job, load_facts

    def prepare(self, records: DataFrame) -> DataFrame:
        return self._ingest.prepare(records)

    def write(self, batch: DataFrame, progress: Progress) -> None:
        self._ingest.write(batch, progress)
        self._load()


def run_incremental_fact_load(
    topic: Topic,
    ingest_job: IngestJob,
    checkpoint: str,
    dimension: DataFrame,
    facts: FactSink,
    trigger_interval: str | None = None,
    run_time: datetime | None = None,
) -> None:
    """Load facts from the event store, then ingest the topic, updating them after each micro-batch.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query runs indefinitely; otherwise it
    stops at the end of the topic. Each stage commits its progress together with its rows, so both
    can resume after an interruption at any point.
    """
    load_facts = partial(
        recompute_touched_hours, ingest_job.store, dimension, facts, run_time
    )
    load_facts()
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    _IngestAndLoadJob(ingest_job, load_facts).start(
        topic, checkpoint, EARLIEST, **trigger
    ).awaitTermination()


def _create_ingest_tables(spark: SparkSession) -> tuple[EventStore, Quarantine]:
    base_path = new_scratch_path(spark, "ingest")
    return EventStore(spark, f"{base_path}/events"), Quarantine(
        spark, f"{base_path}/quarantine"
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topic records into a new event store and return its contents."""
    ingest_job = IngestJob(*_create_ingest_tables(spark))
    ingest_job.catch_up(
        open_archived_topic(spark, data_dir),
        new_scratch_path(spark, "checkpoint"),
        EARLIEST,
    )
    return ingest_job.store.read().selectExpr(*EVENT_SCHEMA.names)


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a prepopulated event store, restarting partway through.

    ``origin`` indicates whether an event's current version came from the ``topic`` or was already
    in the ``store``.
    """
    store, quarantine = _create_ingest_tables(spark)
    store.import_events(read_events(spark, data_dir))
    replay(IngestJob(store, quarantine), read_records(spark, data_dir))
    return store.read().selectExpr(
        *EVENT_KEY,
        "create_time",
        "custom_track",
        "bid",
        *PLACEMENT_COLUMNS,
        "uid",
        "IF(record_offset IS NULL, 'store', 'topic') AS origin",
    )


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    start_at: str = LATEST,
    start_time: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
    run_duration: timedelta = timedelta(days=2),
) -> DataFrame:
    """Count skipped and consumed records per partition for a consumer started at ``start_time``.

    The consumer stops after ``run_duration`` and later restarts with the same settings. Its
    checkpoint then overrides ``start_at``, so records appended during the downtime are not skipped.
    """
    base_path = new_scratch_path(spark, "consumer")
    topic = FolderTopic(spark, f"{base_path}/topic")
    checkpoint = f"{base_path}/checkpoint"
    ingest_job = IngestJobWithStats(
        *_create_ingest_tables(spark), tally_path=f"{base_path}/tally"
    )
    for records in split_by_arrival(
        read_records(spark, data_dir), [start_time, start_time + run_duration]
    ):
        topic.append(records)
        ingest_job.catch_up(topic, checkpoint, start_at)
    partition_counts = topic.read().groupBy("partition_no").count()
    return partition_counts.join(
        ingest_job.tally.read(), "partition_no", "left"
    ).selectExpr(
        "partition_no",
        "count - nvl(consumed, 0) AS skipped",
        "nvl(consumed, 0) AS consumed",
        "nvl(valid_count, 0) AS valid_count",
        "first_offset",
        "last_offset",
    )


def build_facts_from_topic(
    spark: SparkSession, data_dir: str, run_time: datetime = DATASET_RUN_TIME
) -> DataFrame:
    """Run the end-to-end pipeline from scratch on raw messages and return the hourly facts."""
    facts = working_facts(spark)
    ingest_and_load(
        open_archived_topic(spark, data_dir),
        IngestJob(*_create_ingest_tables(spark)),
        new_scratch_path(spark, "checkpoint"),
        read_jobs(spark, data_dir),
        facts,
        run_time,
    )
    return facts.read()


def update_facts_from_topic(
    spark: SparkSession, data_dir: str, run_time: datetime = DATASET_RUN_TIME
) -> DataFrame:
    """Build facts from the existing events, then apply the topic's late and corrected messages."""
    ingest_job = IngestJob(*_create_ingest_tables(spark))
    facts = working_facts(spark)
    ingest_job.store.import_events(read_events(spark, data_dir))
    checkpoint = new_scratch_path(spark, "checkpoint")
    dimension = read_jobs(spark, data_dir)
    for topic in simulate_topic_arrivals(read_records(spark, data_dir)):
        run_incremental_fact_load(
            topic, ingest_job, checkpoint, dimension, facts, run_time=run_time
        )
    return facts.read()
