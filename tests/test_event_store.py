"""Tests for the event store's last-write-wins upserts and storage layout."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    crashing,
    event,
    df_from_dicts,
    message,
    get_physical_plan,
    make_record,
    run_sql,
    utc,
    collect_values,
)
from tracklytics.functions.times import HOUR
from tracklytics.operators.decode import decode_valid_events
from tracklytics.plans.compaction import describe_partitions, store_compaction
from tracklytics.plans.retention import expire_visitor_details, store_retention
from tracklytics.schema import EVENT_SCHEMA, STORED_EVENT_SCHEMA, TOPIC_RECORD_SCHEMA
from tracklytics.sources.dataset import read_events
from tracklytics.sources.event_store import (
    EVENT_KEY_WITH_ID,
    ConnectorEventStore,
    EventStore,
    open_store,
)
from tracklytics.sources.table import ConcurrentWriteError

NOON = "2025-04-01 12:00:00"
EARLIER_RECORD = make_record(
    9, message(NOON, bid="1", create_time="first"), at="2025-04-01 12:00:01"
)
LATER_RECORD = make_record(
    1, message(NOON, bid=None, create_time="second"), at="2025-04-01 12:00:02"
)


@pytest.fixture
def store(spark, tmp_path) -> EventStore:
    return EventStore(spark, f"{tmp_path}/events")


@pytest.fixture
def sent(spark):
    return lambda *records: decode_valid_events(
        df_from_dicts(spark, records, TOPIC_RECORD_SCHEMA)
    )


def get_scanned_partitions(df) -> set[str]:
    return {
        Path(file).parent.name.removeprefix("event_date=") for file in df.inputFiles()
    }


def test_latest_record_replaces_entire_row_regardless_of_write_order(
    spark, store, sent
):
    imported_event = event(NOON, bid="7", uid="V1", written_at=utc("2100-01-01"))
    store.import_events(df_from_dicts(spark, [imported_event], STORED_EVENT_SCHEMA))
    for record in (LATER_RECORD, EARLIER_RECORD, LATER_RECORD):
        store.upsert(sent(record))
        assert collect_values(store.read(), "create_time", "bid", "uid") == [
            ("second", None, None)
        ]


def test_conflicting_write_fails_and_retry_gets_later_write_time(
    spark, store, sent, monkeypatch
):
    def commit_after_concurrent_write(*args, **kwargs):
        monkeypatch.undo()
        EventStore(spark, store.table.path).upsert(
            sent(make_record(5, message("2025-04-02", "rival")))
        )
        store.table.commit(*args, **kwargs)

    monkeypatch.setattr(store.table, "commit", commit_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        store.upsert(sent(EARLIER_RECORD))
    store.upsert(sent(EARLIER_RECORD))
    (watermark,) = collect_values(store.read().filter("job_id = 'rival'"), "written_at")
    assert collect_values(store.times_written_after(watermark), "ts") == [utc(NOON)]


def test_key_with_event_id_preserves_both_events(spark, tmp_path, sent):
    EventStore(spark, str(tmp_path), EVENT_KEY_WITH_ID).upsert(
        sent(EARLIER_RECORD, LATER_RECORD)
    )
    reopened_store = open_store(spark, str(tmp_path))
    reopened_store.upsert(sent(EARLIER_RECORD))
    assert collect_values(reopened_store.read(), "create_time") == ["first", "second"]


def test_time_filters_prune_partitions(spark, store):
    events = [event(f"2025-03-{day:02} 12:00") for day in (3, 10, 20)]
    east_of_utc_event = event("2025-03-10 23:00", event_date=date(2025, 3, 11))
    store.import_events(
        df_from_dicts(spark, [*events, east_of_utc_event], STORED_EVENT_SCHEMA)
    )

    single_day_df = store.on_dates([date(2025, 3, 10)])
    assert collect_values(single_day_df, "ts") == [
        utc("2025-03-10 12:00"),
        utc("2025-03-10 23:00"),
    ]
    assert get_scanned_partitions(single_day_df) == {"2025-03-10", "2025-03-11"}

    recent_df = store.after(utc("2025-03-10 12:00"))
    assert collect_values(recent_df, "ts") == [
        utc("2025-03-10 23:00"),
        utc("2025-03-20 12:00"),
    ]
    assert "2025-03-03" not in get_scanned_partitions(recent_df)
    assert get_scanned_partitions(
        store.times_written_after(utc("2025-03-20 11:00"))
    ) == {"2025-03-20"}
    assert store.times_written_after(utc("2025-03-20 12:00")).inputFiles() == []


def test_date_filter_is_exact_for_many_noncontiguous_dates(spark, store):
    days = ["2000-01-01", "2000-01-02", "2029-01-01", "2027-06-01"]
    store.import_events(df_from_dicts(spark, map(event, days), STORED_EVENT_SCHEMA))
    new_years_df = store.on_dates([date(year, 1, 1) for year in range(1970, 2030)])
    assert collect_values(new_years_df, "ts") == [utc("2000-01-01"), utc("2029-01-01")]


def test_hour_filter_is_pushed_down_through_merge(store, sent):
    store.upsert(sent(EARLIER_RECORD))
    store.upsert(sent(LATER_RECORD))
    noon_df = store.in_slots([int(utc(NOON).timestamp()) // HOUR], HOUR)
    assert "GreaterThanOrEqual(ts" in get_physical_plan(noon_df)
    assert collect_values(noon_df, "create_time") == ["second"]


def test_compaction_preserves_rows_and_sorts_each_file(spark, store, awkward_dir):
    events_df = read_events(spark, awkward_dir)
    store.compact(source=events_df)
    store.compact()
    assert_same_rows(store.read().select(*events_df.columns), events_df)
    files = [Path(urlparse(file).path) for file in store.read().inputFiles()]
    for file in files:
        keys = pq.ParquetFile(file).read(["ts", "job_id"])
        assert keys == keys.sort_by([("ts", "ascending"), ("job_id", "ascending")])
    file_counts = collect_values(describe_partitions(store), "event_date", "file_count")
    assert {f"event_date={day}": n for day, n in file_counts} == Counter(
        f.parent.name for f in files
    )


def test_compaction_rewrites_only_requested_partition(spark, store):
    store.import_events(
        df_from_dicts(
            spark, [event("2025-03-03"), event("2025-03-04")], STORED_EVENT_SCHEMA
        )
    )
    files_before = set(store.read().inputFiles())
    store.compact([date(2025, 3, 4)])
    (unchanged_file,) = files_before.intersection(store.read().inputFiles())
    assert "event_date=2025-03-03" in unchanged_file
    assert store.read().count() == 2


def test_compaction_rejects_duplicate_keys(spark, store):
    duplicates_df = df_from_dicts(
        spark, [event(NOON, bid="1"), event(NOON, bid="2")], STORED_EVENT_SCHEMA
    )
    with pytest.raises(ValueError, match="not unique"):
        store.compact(source=duplicates_df)
    assert store.read().isEmpty()


def test_compaction_reports_partition_statistics(spark, awkward_dir):
    expected_sql = """
        SELECT event_date, count(*) AS row_count, count(DISTINCT job_id) AS jobs,
               min(ts) AS first_ts, max(ts) AS last_ts,
               count(*) FILTER (CAST(ts AS DATE) <> event_date) AS other_day_rows
        FROM tracking_store GROUP BY event_date"""
    stats_df = store_compaction(spark, awkward_dir)
    assert_same_rows(stats_df.drop("file_count"), run_sql(awkward_dir, expected_sql))


def test_connector_upsert_deduplicates_and_writes_schema_columns(spark, tmp_path, sent):
    store = ConnectorEventStore(spark, "parquet", path=str(tmp_path))
    store.upsert(sent(LATER_RECORD, EARLIER_RECORD))
    assert store.read().columns == EVENT_SCHEMA.names
    assert collect_values(store.after(utc("2025-04-01")), "create_time") == ["second"]
    with pytest.raises(ValueError, match="no written_at"):
        store.times_written_after(None)


def test_retention_expires_by_write_time_and_rewrites_only_affected_partitions(
    spark, store
):
    late_event = event(
        "2025-03-03 11:00", uid="late", bid="2", written_at=utc("2025-03-05")
    )
    events = [
        event("2025-03-03", uid="old", bid="1"),
        late_event,
        event("2025-03-06", uid="new"),
    ]
    store.import_events(df_from_dicts(spark, events, STORED_EVENT_SCHEMA))
    files_before = set(store.read().inputFiles())

    def run_retention():
        return expire_visitor_details(store, timedelta(days=2), utc("2025-03-07"))

    with crashing(store.table, "commit"):
        run_retention()
    first_result = run_retention()
    second_result = run_retention()

    assert (first_result.rows_expired, second_result.rows_expired) == (1, 0)
    assert collect_values(store.read(), "uid", "bid") == [
        (None, "1"),
        ("late", "2"),
        ("new", None),
    ]
    (unchanged_file,) = files_before.intersection(store.read().inputFiles())
    (superseded_file,) = files_before - {unchanged_file}
    assert "event_date=2025-03-06" in unchanged_file
    assert (
        str(Path(urlparse(superseded_file).path).parent)
        in second_result.paths_to_delete
    )


def test_retention_query_purges_expired_values_from_all_files(spark, awkward_dir):
    table_dir = Path(
        urlparse(store_retention(spark, awkward_dir).inputFiles()[0]).path
    ).parents[2]
    all_files_df = spark.read.parquet(str(table_dir))
    assert all_files_df.count() == read_events(spark, awkward_dir).count()
    assert all_files_df.filter(
        "written_at < '2025-03-17' AND uid IS NOT NULL"
    ).isEmpty()
