"""Tests for decoding topic records and for the publish/decode round trip."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    event,
    df_from_dicts,
    message,
    get_physical_plan,
    make_record,
    collect_rows,
    df_from_tuples,
    utc,
    collect_values,
)
from tracklytics.operators.decode import decode_records, decode_valid_events
from tracklytics.operators.keyed import assert_unique
from tracklytics.plans.records import event_publish, publish_events
from tracklytics.schema import (
    EVENT_FIELDS,
    RECORD_KEY,
    STORED_EVENT_SCHEMA,
    TOPIC_RECORD_SCHEMA,
)
from tracklytics.sources.dataset import read_events, read_records
from tracklytics.sources.topic import (
    LATEST,
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
)

VALID_PAYLOAD = json.dumps(message("2025-04-01")).encode()


def decode(spark, *payloads) -> list[dict]:
    records = [make_record(offset, payload) for offset, payload in enumerate(payloads)]
    return collect_rows(
        decode_records(df_from_dicts(spark, records, TOPIC_RECORD_SCHEMA)).orderBy(
            "record_offset"
        )
    )


def test_rejects_payloads_that_are_not_a_single_json_object(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    non_objects = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"[" + VALID_PAYLOAD + b"]",
    ]
    malformed = [
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b"J", b"\xff"),
        b'{"bid": NaN}',
    ]
    trailing_data = [
        VALID_PAYLOAD + suffix
        for suffix in (
            VALID_PAYLOAD,
            b"," + VALID_PAYLOAD,
            b",",
            b" x",
            b"]}",
            b'],"checksum":0}',
        )
    ]
    injections = [
        VALID_PAYLOAD + b'],"x":[',
        b'],"items":[' + VALID_PAYLOAD,
        VALID_PAYLOAD + b',{"payload_checksum":"0"}]',
    ]
    numeric_overflows = [
        b"{1e999: 1}",
        b'{"bid": 01e999}',
        b'{"bid": 1e999 2}',
        b"1e999",
    ]
    for row in decode(
        spark, *non_objects, *malformed, *trailing_data, *injections, *numeric_overflows
    ):
        assert (row["reason"], row["is_object"], row["job_id"]) == (
            "bad_json",
            False,
            None,
        ), row


def test_reports_first_matching_rejection_reason(spark):
    payloads = [
        {},
        message("soon", None),
        message("2025-04-01", None),
        message("2025-04-01", ""),
    ]
    reasons = [
        row["reason"]
        for row in decode(spark, *payloads, b" \n" + VALID_PAYLOAD + b"\r\n")
    ]
    assert reasons == ["bad_ts", "bad_ts", "null_job_id", None, None]


def test_non_string_values_decode_to_compact_json(spark):
    (row,) = decode(
        spark, {"bid": 1.25, "md": True, "dt": {"a": [1, None]}, "v": 3, "UID": "x"}
    )
    actual = [row[name] for name in ("bid", "md", "dt", "v", "uid")]
    assert actual == ["1.25", "true", '{"a":[1,null]}', "3", None]


def test_numbers_beyond_double_range_or_precision_are_preserved(spark):
    long_decimal = "0.12345678901234567890123"
    fields = f'"bid": 1e999, "v":-{long_decimal},"dt":[1.5, 2E-400], "dl": "\\":1e999,", "cd": {"9" * 30}'
    (row,) = decode(spark, f'{{"ua": "{"x" * 100_000}", {fields}}}'.encode())
    actual = [row[name] for name in ("bid", "v", "dt", "dl", "cd")]
    assert actual == ["1e999", f"-{long_decimal}", "[1.5,2E-400]", '":1e999,', "9" * 30]


def test_event_date_uses_local_date_from_timestamp_string(spark):
    (row,) = decode(spark, message("2025-04-02T01:00:00+08:00", tz="-0500"))
    assert (row["event_date"], row["ts"]) == (date(2025, 4, 2), utc("2025-04-01 17:00"))


def test_payload_is_parsed_once_regardless_of_filters(spark, awkward_dir):
    events_df = decode_valid_events(
        read_records(spark, awkward_dir), ["custom_track", "uid"]
    )
    plan = get_physical_plan(
        events_df.filter("custom_track = 'click' AND uid IS NOT NULL")
    )
    assert plan.count("from_json(") == 1


def published_form(stored: dict) -> dict:
    formatted_ts = stored["ts"].replace(tzinfo=None).isoformat(" ", "milliseconds")
    return {name: stored[name] for name in EVENT_FIELDS} | {
        "ts": formatted_ts.removesuffix(".000")
    }


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_published_messages_match_stored_events(spark, request, data):
    data_dir = request.getfixturevalue(data)
    published_rows = collect_rows(event_publish(spark, data_dir))
    for row in published_rows:
        assert row.pop("field_count") == len(EVENT_FIELDS)
        assert json.loads(row.pop("message")) == row
    assert_same_rows(
        published_rows,
        list(map(published_form, collect_rows(read_events(spark, data_dir)))),
    )


def test_republishing_appends_at_new_offsets(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    events_df = df_from_dicts(
        spark,
        [event("2025-03-03", "J1"), event("2025-03-03", "J2")],
        STORED_EVENT_SCHEMA,
    )
    publish_events(events_df, topic)
    publish_events(events_df, topic)
    assert_unique(topic.read(), RECORD_KEY)
    assert collect_values(decode_valid_events(topic.read()), "job_id") == [
        "J1",
        "J1",
        "J2",
        "J2",
    ]


def test_kafka_messages_convert_to_topic_records(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = df_from_tuples(
        spark, [(None, VALID_PAYLOAD, 2, 7, utc("2025-04-01"))], kafka_schema
    )
    records_df = from_kafka_columns(messages_df)
    assert dict(records_df.dtypes) == {
        f.name: f.dataType.simpleString() for f in TOPIC_RECORD_SCHEMA
    }
    assert collect_rows(records_df) == [make_record(7, VALID_PAYLOAD, partition=2)]


def test_kafka_options_can_be_overridden(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "tracking", minPartitions="64")
    assert topic.source_options(LATEST) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "tracking",
        "startingOffsets": "latest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": str(250_000 * spark.sparkContext.defaultParallelism),
    }
