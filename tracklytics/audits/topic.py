"""Audits of the topic: offset gaps, schema drift, key collisions and the ingest backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.events import is_event_type
from tracklytics.functions.numbers import floor_div, sum_columns
from tracklytics.functions.times import is_in_dates, utc_date
from tracklytics.operators.decode import (
    payload_text,
    decode_valid_events,
    with_json_object,
)
from tracklytics.operators.ordered import with_lag
from tracklytics.schema import ARRIVAL_ORDER, EVENT_FIELDS, EVENT_KEY, PLACEMENT_COLUMNS
from tracklytics.session import materialize
from tracklytics.sources.dataset import read_events, read_records

_OFFSETS_PER_BUCKET = 2**14
_COMPARED_FIELDS = ("create_time", "custom_track", "bid", *PLACEMENT_COLUMNS)


def find_offset_gaps(
    records: DataFrame, offsets_per_bucket: int = _OFFSETS_PER_BUCKET
) -> DataFrame:
    """Find the missing offset ranges between consecutive records in each partition."""
    lagged_offsets = with_lag(
        records.select(*ARRIVAL_ORDER),
        ["partition_no"],
        slot=floor_div(F.col("record_offset"), offsets_per_bucket),
        order=["record_offset"],
        value=F.struct("record_offset", "appended_at"),
    )
    return lagged_offsets.filter(
        "record_offset - 1 > previous.record_offset"
    ).selectExpr(
        "partition_no",
        "previous.record_offset + 1 AS first_missing",
        "record_offset - 1 AS last_missing",
        "record_offset - 1 - previous.record_offset AS missing_count",
        "previous.appended_at AS before_at",
        "appended_at AS after_at",
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Count messages per day, top-level field and JSON type, including undeclared fields.

    Parsing an object as a map of strings would lose the difference between ``1`` and ``"1"``, so a
    space is first inserted after every quote. A value's first character then identifies its type.
    Messages with the same shape are pre-aggregated before their fields are exploded.
    """
    marked_payload = F.replace(payload_text(), F.lit('"'), F.lit('" '))
    shape_counts = (
        with_json_object(records, "message", marked_payload, "map<string, string>")
        .filter("message IS NOT NULL")
        .groupBy(
            utc_date("appended_at").alias("dates"),
            F.json_object_keys(F.col("payload").cast("string")).alias("names"),
            F.expr("transform(map_values(message), value -> left(value, 1))").alias(
                "initials"
            ),
        )
        .agg(F.count("*").alias("record_count"))
    )
    declared_fields = F.lit(list(EVENT_FIELDS))
    return (
        shape_counts.withColumn(
            "field_name", F.explode(F.array_union("names", declared_fields))
        )
        .withColumn(
            "from_end",
            F.expr("CAST(array_position(reverse(names), field_name) AS int)"),
        )
        .withColumn(
            "json_type",
            F.expr(
                """IF(from_end = 0, 'missing', CASE nvl(element_at(initials, -from_end), 'n')
                       WHEN ' ' THEN 'string' WHEN 'n' THEN 'null'
                       WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
                       WHEN '{' THEN 'object' WHEN '[' THEN 'array'
                       ELSE 'number' END)"""
            ),
        )
        .withColumn("declared", F.array_contains(declared_fields, F.col("field_name")))
        .groupBy("dates", "field_name", "json_type", "declared")
        .agg(*sum_columns("record_count"))
    )


def find_key_collisions(records: DataFrame) -> DataFrame:
    """Find store keys shared by distinct events, with the retained event and lost click count."""
    events = (
        decode_valid_events(records, ["create_time", "custom_track"])
        .groupBy(*EVENT_KEY, "create_time")
        .agg(
            F.count("*").alias("record_count"),
            (F.count_if(is_event_type("click")) > 0).cast("long").alias("clicked"),
            F.max(F.struct(*ARRIVAL_ORDER, "custom_track")).alias("last"),
        )
    )
    latest_event = F.max(F.struct("last", "create_time", "clicked"))
    return (
        events.groupBy(*EVENT_KEY)
        .agg(
            *sum_columns("record_count"),
            F.count("*").alias("distinct_events"),
            latest_event["create_time"].alias("kept_create_time"),
            latest_event["last"]["custom_track"].alias("kept_track"),
            (F.sum("clicked") - latest_event["clicked"]).alias("lost_clicks"),
        )
        .filter("distinct_events > 1")
    )


def compute_ingest_backlog(records: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count topic keys that are missing, identical or different in the store, per ``event_date``.

    The store scan is pruned to the date partitions for which the topic has events.
    """
    compared_fields = F.struct(*_COMPARED_FIELDS)
    latest_per_key = materialize(
        decode_valid_events(records, _COMPARED_FIELDS)
        .groupBy(*EVENT_KEY)
        .agg(
            F.count("*").alias("record_count"),
            F.max_by(compared_fields, F.struct(*ARRIVAL_ORDER)).alias("sent"),
        )
    )
    event_dates = [
        row.event_date
        for row in latest_per_key.select("event_date").distinct().collect()
    ]
    stored_on_dates = stored_events.filter(is_in_dates("event_date", event_dates))
    return (
        latest_per_key.join(
            stored_on_dates.select(*EVENT_KEY, compared_fields.alias("kept")),
            list(EVENT_KEY),
            "left",
        )
        .groupBy("event_date")
        .agg(
            *sum_columns("record_count"),
            F.count("*").alias("key_count"),
            F.count_if(F.col("kept").isNull()).alias("missing_keys"),
            F.count_if(F.col("kept") == F.col("sent")).alias("same_keys"),
            F.count_if(F.col("kept") != F.col("sent")).alias("changed_keys"),
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets missing from the captured topic, a sign of skipped or lost messages."""
    return find_offset_gaps(read_records(spark, data_dir))


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in payloads, including those the fixed schema drops."""
    return profile_json_fields(read_records(spark, data_dir))


def key_collision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distinct events that overwrite each other because they share an event store key."""
    return find_key_collisions(read_records(spark, data_dir))


def topic_store_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the event store, counting missing, matching and changed events."""
    return compute_ingest_backlog(
        read_records(spark, data_dir), read_events(spark, data_dir)
    )
