"""Batch jobs over topic records: decoding an archive, handling rejects, and publishing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.times import utc_date, uuid_seconds
from tracklytics.operators.decode import BAD_TS, decode_records, encode_events, rejected
from tracklytics.schema import MESSAGE_SCHEMA, RECORD_KEY, TEXT_FIELDS
from tracklytics.session import materialize, new_scratch_path
from tracklytics.sources.dataset import read_events, read_records
from tracklytics.sources.event_store import EventStore
from tracklytics.sources.quarantine import Quarantine
from tracklytics.sources.topic import FolderTopic, Topic


def replay_bad_timestamps(records: DataFrame, store: EventStore) -> DataFrame:
    """Upsert records rejected only for a bad ``ts`` into ``store``, deriving it from the event id.

    ``records`` may come from a topic or its quarantine. Returns each such record with a
    ``recovered`` flag. Recovery requires a version 1 UUID in ``create_time``.
    """
    decoded = decode_records(records.select(*RECORD_KEY, "appended_at", "payload"))
    bad_ts_records = decoded.filter(
        (F.col("reason") == BAD_TS) & F.col("job_id").isNotNull()
    )
    with_uuid_ts = bad_ts_records.withColumn(
        "ts", F.timestamp_seconds(uuid_seconds(F.col("create_time")))
    )
    recovery_columns = {
        "event_date": utc_date("ts"),
        "recovered": F.col("ts").isNotNull(),
    }
    replayed = materialize(
        with_uuid_ts.withColumns(recovery_columns).drop(
            "payload", "is_object", "reason"
        )
    )
    store.upsert(replayed.filter("recovered"))
    return replayed


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish one JSON message per event, in the format that the ingest job reads."""
    topic.publish(encode_events(events))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all archived records into typed columns, keeping malformed records with nulls."""
    decoded = decode_records(read_records(spark, data_dir))
    return decoded.selectExpr(
        *RECORD_KEY, "is_object", "event_date", "ts", "ts_text", *TEXT_FIELDS
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the archived records that fail validation for the event store."""
    quarantine = Quarantine(spark, new_scratch_path(spark, "quarantine"))
    quarantine.add(rejected(decode_records(read_records(spark, data_dir), fields=())))
    return quarantine.read()


def reject_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived records with a bad timestamp into a new store and return their status."""
    store = EventStore(spark, new_scratch_path(spark, "recovered-events"))
    return replay_bad_timestamps(read_records(spark, data_dir), store).select(
        *RECORD_KEY,
        "recovered",
        "event_date",
        "ts",
        "ts_text",
        "job_id",
        "create_time",
        "custom_track",
    )


def event_publish(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish all stored events, by default to a new folder, and return the topic's messages."""
    topic = topic or FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish_events(read_events(spark, data_dir), topic)
    messages = topic.read().select(F.col("payload").cast("string").alias("message"))
    return messages.withColumn("fields", F.from_json("message", MESSAGE_SCHEMA)).select(
        "fields.*",
        F.size(F.json_object_keys("message")).alias("field_count"),
        "message",
    )
