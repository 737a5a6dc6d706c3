"""Edge-case tests for column expressions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import STRESS_SPARK_CONF, df_from_tuples, utc, collect_values
from tracklytics.functions import numbers, times, web
from tracklytics.session import using_settings


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of ``cases`` to its value in a non-UTC session."""

    def assert_cases(expression, cases: dict, input_type: str = "string"):
        input_df = df_from_tuples(
            spark, [(value,) for value in cases], f"value {input_type}"
        )
        result_df = input_df.withColumn("result", expression(F.col("value")))
        assert dict(collect_values(result_df, "value", "result")) == cases

    with using_settings(spark, STRESS_SPARK_CONF):
        yield assert_cases


def test_finite_number_accepts_only_finite_decimals(check):
    valid_cases = {"1.5": 1.5, " 2 ": 2.0, "-.5": -0.5, "3.": 3.0, "+1E2": 100.0}
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1,75",
        "$1",
        "1d",
        "0x10",
        "\t1",
        "1 2",
        ".",
        None,
    ]
    check(numbers.finite_number, {**valid_cases, **dict.fromkeys(invalid_inputs)})


def test_floor_div_rounds_down_without_precision_loss(check):
    cases = {19: 1, -1: -1, -10: -1, 2**62 + 9: (2**62 + 9) // 10, None: None}
    check(lambda value: numbers.floor_div(value, 10), cases, "bigint")


def test_parse_iso_instant_applies_offset_or_defaults_to_utc(check):
    check(
        times.parse_iso_instant,
        {
            "2025-03-09": utc("2025-03-09"),
            "2025-03-09 02:30:00": utc("2025-03-09 02:30"),
            "2025-03-09T02:30:00.25Z": utc("2025-03-09 02:30:00.25"),
            "2025-03-09T02:30:00+05:30": utc("2025-03-08 21:00"),
            "9999-12-31 10:00:00-05:00": utc("9999-12-31 15:00"),
            "1969-12-31 23:59:59.1234567": utc("1969-12-31 23:59:59.123456"),
        },
    )


def test_parse_iso_instant_returns_null_for_lenient_formats_and_invalid_input(check):
    lenient_formats = [
        "10:11:12",
        "2025",
        "2025-3-9",
        "2025-03-09 10:11",
        "2025-03-09 10:11:12 UTC",
        "now",
    ]
    invalid_inputs = [
        "2025-02-29",
        "2025-03-09 24:00:00",
        "2025-03-09 10:11:12+25:00",
        "",
        None,
    ]
    out_of_range = [
        "0000-01-01",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31 23:00:00-05:00",
    ]
    check(
        times.parse_iso_instant,
        dict.fromkeys(lenient_formats + invalid_inputs + out_of_range),
    )


def test_format_utc_includes_milliseconds_only_when_nonzero(check):
    timestamps = [
        "2025-03-09 02:30:00",
        "2025-03-09 02:30:00.050",
        "1969-12-31 23:59:59.999",
    ]
    check(times.format_utc, {utc(text): text for text in timestamps}, "timestamp")


def test_calendar_fields_use_utc(check):
    monday = utc("2025-03-10 00:00")
    before_epoch = utc("1969-12-31 23:59:59.5")
    date_cases = {monday: date(2025, 3, 10), before_epoch: date(1969, 12, 31)}
    check(times.utc_date, date_cases, "timestamp")
    check(times.utc_week, {**date_cases, before_epoch: date(1969, 12, 29)}, "timestamp")
    check(times.utc_hour, {monday: 0, before_epoch: 23}, "timestamp")


def test_uuid_seconds_accepts_only_version_1_uuids(check):
    # The version 1 example from RFC 9562, plus invalid variants.
    uuid_v1 = "c232ab00-9414-11ec-b3c8-9f6bdeced846"
    seconds = int(utc("2022-02-22 19:22:22").timestamp())
    invalid_inputs = [
        uuid_v1[:-1],
        uuid_v1.replace("-11ec", "-41ec"),
        f"{uuid_v1} ",
        None,
    ]
    check(
        times.uuid_seconds,
        {uuid_v1: seconds, uuid_v1.upper(): seconds, **dict.fromkeys(invalid_inputs)},
    )


def test_utc_offset_sign_applies_to_minutes(check):
    invalid_cases = dict.fromkeys(["+1500", "+0060", "0530", "+05:30", None])
    check(
        times.sender_offset_seconds,
        {"+0530": 19_800, "-0330": -12_600, **invalid_cases},
    )


def test_referrer_host(check):
    check(
        web.referrer_host,
        {
            " HTTPS://someone@WWW.Site.example:8080/a?b@c ": "site.example",
            "http://www.www.site.example#top": "www.site.example",
            "ftp://site.example": "(invalid)",
            "http://www./": "(invalid)",
            " ": "(direct)",
            None: "(direct)",
        },
    )


def test_device_fields(check):
    check(
        web.browser_name,
        {" Tern Way  4.2 ": "tern way", "Lark4": "lark4", "": "(unknown)"},
    )
    check(web.mobile_flag, {" TRUE ": True, "False": False, "1": None})
    screen_cases = {
        "767x1": "small",
        "768 X 1": "medium",
        "1440x900": "large",
        "800x0": "(unknown)",
    }
    check(web.screen_class, screen_cases)
