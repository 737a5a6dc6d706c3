"""Streaming jobs produce the same results across restarts and redelivered records."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    counting_rows,
    crashing,
    df_from_dicts,
    message,
    get_physical_plan,
    make_record,
    run_sql,
    utc,
    collect_values,
)
from tracklytics.catalog import discover_queries, get_reference_sql
from tracklytics.schema import JOB_DIMENSION_SCHEMA, TOPIC_RECORD_SCHEMA
from tracklytics.session import new_scratch_path
from tracklytics.sources.dataset import read_jobs, read_records
from tracklytics.sources.event_store import EventStore
from tracklytics.sources.fact_table import FactTable
from tracklytics.sources.quarantine import Quarantine
from tracklytics.sources.topic import EARLIEST, FolderTopic
from tracklytics.streaming import job as job_module
from tracklytics.streaming.alerts import ClickAlerts
from tracklytics.streaming.closed_hours import (
    CLOCK_AHEAD,
    LATE,
    WatermarkedHourlyAggregation,
)
from tracklytics.streaming.company_spend import CompanySpend
from tracklytics.streaming.ingest import IngestJob, run_incremental_fact_load
from tracklytics.streaming.job_state import JobState
from tracklytics.streaming.matches import ClickApplicationMatches
from tracklytics.streaming.replay import replay, split_by_arrival
from tracklytics.streaming.sessions import LiveSessions
from tracklytics.streaming.summaries import (
    IngestHealth,
    LiveHourlyMetrics,
    SlidingWindowClicks,
    DeduplicatedEvents,
)

LIVE_TABLES = {
    "stream_hourly_metrics": LiveHourlyMetrics,
    "stream_sliding_clicks": SlidingWindowClicks,
    "stream_ingest_health": IngestHealth,
    "stream_dedup_events": DeduplicatedEvents,
    "stream_company_spend": CompanySpend,
    "stream_click_conversion_join": ClickApplicationMatches,
    "stream_visitor_sessions": LiveSessions,
    "stream_job_state": JobState,
    "stream_click_alerts": ClickAlerts,
}


class TopicFixture:
    """A topic and a consumer checkpoint in a new scratch directory."""

    def __init__(self, spark):
        base_dir = new_scratch_path(spark, "feed")
        self.topic = FolderTopic(spark, f"{base_dir}/topic")
        self.checkpoint = f"{base_dir}/checkpoint"
        self._spark, self._sent = spark, 0

    def send(self, *payloads, at: str = "2025-04-01") -> None:
        records = [
            make_record(self._sent + n, payload, at)
            for n, payload in enumerate(payloads)
        ]
        self._sent += len(records)
        self.topic.append(
            df_from_dicts(self._spark, records, TOPIC_RECORD_SCHEMA).coalesce(1)
        )

    def run(self, job) -> None:
        job.catch_up(self.topic, self.checkpoint, EARLIEST)

    def run_with_crashes(self, job, table, batches) -> None:
        """Consume three batches, crashing and restarting the job once per batch.

        The crashes occur before ``table`` commits, after it commits, and after the batch write.
        """
        crash_points = [
            (table, "commit", False),
            (table, "commit", True),
            (job, "write", True),
        ]
        for batch_df, crash_point in zip(batches, crash_points, strict=True):
            self.topic.append(batch_df)
            with crashing(*crash_point):
                self.run(job)
            self.run(job)


def split_out_of_order(records):
    """Split records into three batches by offset hash, so that most arrive out of order."""
    return [records.filter(f"pmod(hash(record_offset), 3) = {n}") for n in range(3)]


def create_live_table(spark, name: str, data_dir: str):
    inputs = [read_jobs(spark, data_dir)] if LIVE_TABLES[name] is CompanySpend else []
    return LIVE_TABLES[name](spark, new_scratch_path(spark, "live"), *inputs)


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, get_reference_sql(discover_queries()[name]))


@pytest.fixture
def feed(spark) -> TopicFixture:
    return TopicFixture(spark)


@pytest.fixture
def ingest(spark, tmp_path) -> IngestJob:
    return IngestJob(
        EventStore(spark, f"{tmp_path}/events"),
        Quarantine(spark, f"{tmp_path}/rejects"),
    )


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_small_batch_does_not_scan_full_history(spark, feed, awkward_dir, name):
    fields = """'ts', string(at), 'job_id', string(id % 60000), 'uid', string(id),
        'create_time', string(id), 'custom_track', 'click'"""
    timestamp_expr = "TIMESTAMP '2025-04-01' + make_dt_interval(0, 0, 0, 2 * id) AS at"
    history = spark.range(100_000).selectExpr("id", timestamp_expr)
    payload = f"binary(to_json(map({fields})))"
    feed.topic.append(
        history.selectExpr("at", "1L", "id", payload).toDF(*TOPIC_RECORD_SCHEMA.names)
    )
    job = create_live_table(spark, name, awkward_dir)
    feed.run(job)

    ts = "2025-04-03 06:00:00"
    batch = [
        message(ts, "7", uid="V", create_time=str(n % 2), bid=str(n)) for n in range(9)
    ]
    feed.send(*batch, message(ts, "7", "conversion", uid="V", create_time="1"), at=ts)
    with counting_rows(spark) as counts:
        feed.run(job)
    assert 10 <= counts["scanned"] < 20_000


def test_redeliveries_across_batches_are_deduplicated_on_write(spark, tmp_path, feed):
    job = DeduplicatedEvents(spark, str(tmp_path))
    for arrived_at, bid in [
        ("2025-04-02", "second"),
        ("2025-04-03", "third"),
        ("2025-04-01", "first"),
    ]:
        feed.send(
            message("2025-04-01", create_time="one event", bid=bid), at=arrived_at
        )
        feed.run(job)
    assert collect_values(job.table.scan(job.table.manifest().parts), "bid") == [
        "first"
    ]
    assert "Exchange" not in get_physical_plan(job.read())


def test_small_batches_are_compacted(spark, tmp_path, feed, monkeypatch):
    monkeypatch.setattr(job_module, "WRITES_PER_COMPACTION", 2)
    job = JobState(spark, str(tmp_path))
    for _ in range(2):
        feed.send(message("2025-04-01"))
        feed.run(job)
    assert [len(table.manifest().parts) for table in (job.table, *job.memory)] == [1, 1]
    assert collect_values(job.read(), "clicks_since_conversion") == [2]


def test_flags_burst_across_minute_boundary_from_lagging_partition(
    spark, tmp_path, feed
):
    alerts = ClickAlerts(spark, str(tmp_path))
    feed.send(message("2025-04-02", uid="other"), at="2025-04-02")
    feed.run(alerts)
    for job_ids, arrived_at in [
        ("ABCD", "2025-04-01 10:01:00"),
        ("EFGHE", "2025-04-01 10:00:59"),
    ]:
        feed.send(
            *[message("2025-04-01", job_id, uid="V1") for job_id in job_ids],
            at=arrived_at,
        )
        feed.run(alerts)
    actual = collect_values(alerts.read(), "uid", "minute_start", "clicks")
    assert actual == [("V1", utc("2025-04-01 10:01"), 8)]


def test_incremental_fact_load_resumes_after_crash_between_stages(
    spark, tmp_path, feed, ingest
):
    facts = FactTable(spark, f"{tmp_path}/facts")
    dimension = df_from_dicts(spark, [], JOB_DIMENSION_SCHEMA)

    def run_load() -> None:
        run_incremental_fact_load(feed.topic, ingest, feed.checkpoint, dimension, facts)

    feed.send(message("2025-04-01 10:00:00"), message("2025-04-01 11:00:00"))
    run_load()
    feed.send(
        message("2025-04-01 10:00:00", kind="view"), message("2025-04-01 11:30:00")
    )
    with crashing(facts, "replace"):
        run_load()
    assert collect_values(facts.read(), "hours", "clicks") == [(10, 1), (11, 1)]
    run_load()
    assert collect_values(facts.read(), "hours", "clicks") == [(11, 2)]


def test_new_consumer_skips_backlog_only_on_first_run(feed, ingest):
    for job_id in ("backlog", "while running", "while stopped"):
        feed.send(message("2025-04-01", job_id))
        ingest.catch_up(feed.topic, feed.checkpoint)
    assert collect_values(ingest.store.read(), "job_id") == [
        "while running",
        "while stopped",
    ]


def test_running_ingest_consumes_new_records(feed, ingest):
    feed.send(message("2025-04-01", "backlog"))
    utc_ingest = IngestJob(ingest.store, ingest.quarantine, utc_dates=True)
    query = utc_ingest.start(feed.topic, feed.checkpoint)
    try:
        feed.send(message("2025-04-02T01:00:00+08:00"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(ingest.store.read(), "job_id", "event_date") == [
        ("J1", date(2025, 4, 1))
    ]


def test_late_event_merges_multi_day_session_with_next_session(spark, tmp_path, feed):
    sessions = LiveSessions(spark, str(tmp_path))
    half_hours = [
        f"{hour:02}:{minute}:00" for hour in range(24) for minute in ("00", "30")
    ]
    timestamps = [
        f"2025-04-0{day} {time}" for day in range(1, 6) for time in half_hours
    ]
    feed.send(*[message(ts, uid="V1") for ts in [*timestamps, "2025-04-06 00:30:00"]])
    feed.run(sessions)
    assert collect_values(sessions.read(), "event_count") == [1, 240]
    feed.send(message("2025-04-06 00:00:00", uid="V1"))
    feed.run(sessions)
    merged_session = (utc("2025-04-01"), utc("2025-04-06 00:30"), 242)
    assert collect_values(sessions.read(), "started_at", "ended_at", "event_count") == [
        merged_session
    ]


def test_hourly_aggregation_recovers_from_crashes(spark, tmp_path, feed, awkward_dir):
    job = WatermarkedHourlyAggregation(spark, str(tmp_path))
    cutoffs = [utc("2025-03-10 10:00:02"), utc("2025-03-24 01:00")]
    feed.run_with_crashes(
        job, job.table, split_by_arrival(read_records(spark, awkward_dir), cutoffs)
    )
    assert_same_rows(job.read(), run_reference_sql(awkward_dir, "stream_closed_hours"))


def test_stateful_job_can_start_from_latest_offset(spark, tmp_path, feed):
    alerts = ClickAlerts(spark, str(tmp_path), min_clicks=2)
    for job_ids in ("AB", "CDD", "DE"):
        feed.send(*[message("2025-04-01", job_id, uid="V1") for job_id in job_ids])
        alerts.catch_up(feed.topic, feed.checkpoint)
    assert collect_values(alerts.read(), "uid", "clicks") == [("V1", 3)]


def test_hourly_aggregation_can_start_from_latest_offset(spark, tmp_path, feed):
    job = WatermarkedHourlyAggregation(spark, str(tmp_path))
    for ts in ("2025-04-01 09:00:00", "2025-04-01 10:00:00", "2025-04-01 20:00:00"):
        feed.send(message(ts), at=ts)
        job.catch_up(feed.topic, feed.checkpoint)
    assert collect_values(job.read(), "hours") == [10]


def test_multi_batch_replay_preserves_arrival_order(spark, tmp_path, awkward_dir):
    job = WatermarkedHourlyAggregation(spark, str(tmp_path))
    replay(job, read_records(spark, awkward_dir), portions=3)
    assert_same_rows(job.read(), run_reference_sql(awkward_dir, "stream_closed_hours"))


def test_late_and_future_dated_events_are_quarantined(spark, tmp_path, feed):
    job = WatermarkedHourlyAggregation(spark, str(tmp_path), allowance=3600)
    feed.send(
        message("2025-04-01 10:10:00"),
        message("2030-01-01", "ahead"),
        at="2025-04-01 10:10",
    )
    feed.send(message("2025-04-01 10:20:00"), at="2025-04-01 11:59:59")
    feed.send(message("2025-04-01 10:30:00", "sent late"), at="2025-04-01 12:00")
    feed.send(message("2025-04-01 13:00:00"), at="2025-04-01 13:00")
    feed.run(job)
    feed.send(message("2025-04-01 10:40:00", "read late"), at="2025-04-01 10:40")
    query = job.start(feed.topic, feed.checkpoint, availableNow=True)
    query.awaitTermination()

    assert collect_values(job.read(), "job_id", "hours", "clicks") == [("J1", 10, 2)]
    reasons_by_job = dict(collect_values(job.set_aside.read(), "job_id", "reason"))
    assert reasons_by_job == {
        "ahead": CLOCK_AHEAD,
        "sent late": LATE,
        "read late": LATE,
    }
    assert (
        query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1
    ), "only 13:00 is still open"
