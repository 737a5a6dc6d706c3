"""UTC date and time arithmetic, and parsing and formatting of event timestamps."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklytics.functions.numbers import floor_div

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_DATE_LENGTH = len("yyyy-MM-dd")
_OFFSET_LENGTH = len("+HH:MM")
_TIME_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-1\p{XDigit}{3}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
_UUID_TICKS_PER_SECOND = 10_000_000
_UUID_EPOCH = datetime(1582, 10, 15, tzinfo=timezone.utc)
_UTC_OFFSET_PATTERN = r"\A[+-](?:0\d|1[0-4])[0-5]\d\z"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, timezone.utc)


def unix_day(day: date) -> int:
    """Return the number of days from the Unix epoch to ``day``."""
    return (day - EPOCH.date()).days


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def to_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return (as_utc(dt) - EPOCH) // timedelta(microseconds=1)


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-long bucket containing ``ts``, counted from the epoch."""
    return F.floor(F.unix_seconds(ts) / seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return F.pmod(time_bucket(ts, HOUR), 24).cast("int")


def utc_week(ts: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_date(ts), "week")


def is_in_dates(date_col: str, days: Collection[date]) -> Column:
    """Check whether ``date_col`` is in ``days``, with a predicate that allows partition pruning."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"`{date_col}` IN ({date_literals})" if days else "false")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def is_within_seconds(start: Column | str, end: Column | str, seconds: int) -> Column:
    """Check whether ``end`` is at most ``seconds`` after ``start``."""
    return micros_between(start, end) <= seconds * MICROS_PER_SECOND


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO date or date-time string as a timestamp, returning null if it is invalid.

    A string without an offset is treated as UTC, and a date-only string as midnight. The pattern
    rejects input that a plain cast would leniently accept, such as a time alone, a year alone or a
    zone name.
    """
    has_zone = text.endswith("Z") | F.substring(text, -_OFFSET_LENGTH, 1).isin("+", "-")
    suffix = F.when(F.octet_length(text) == _DATE_LENGTH, "T00:00:00Z").when(
        has_zone, ""
    )
    parsed_ts = F.concat(text, suffix.otherwise("Z")).try_cast("timestamp")
    # An offset can only push a timestamp outside the datetime range in years 0001 and 9999.
    is_boundary_year = text.startswith("0001") | text.startswith("9999")
    is_in_range = F.unix_micros(parsed_ts).between(
        to_micros(datetime.min), to_micros(datetime.max)
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN) & (~is_boundary_year | is_in_range),
        parsed_ts,
    )


def parse_local_date(text: Column) -> Column:
    """Parse the date part of an ISO string, without applying any offset."""
    return F.substring(text, 1, _DATE_LENGTH).try_cast("date")


def format_utc(ts: Column | str) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC, with ``.SSS`` for non-zero milliseconds."""
    # date_format would use the session time zone, where this time may fall in a DST gap.
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    wall_clock = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")
    millis = F.pmod(F.unix_millis(ts), 1000)
    return F.concat_ws(
        ".", wall_clock, F.when(millis > 0, F.lpad(millis.cast("string"), 3, "0"))
    )


def uuid_seconds(text: Column) -> Column:
    """Extract the Unix time in whole seconds from a version 1 UUID; null for any other string."""
    time_hi = F.substring(text, 16, 3)
    time_mid = F.substring(text, 10, 4)
    time_low = F.substring(text, 1, 8)
    hex_ticks = F.when(
        text.rlike(_TIME_UUID_PATTERN), F.concat(time_hi, time_mid, time_low)
    )
    ticks = F.conv(hex_ticks, 16, 10).cast("long")
    seconds = F.call_function("div", ticks, F.lit(_UUID_TICKS_PER_SECOND))
    return seconds + int(_UUID_EPOCH.timestamp())


def sender_offset_seconds(tz: Column) -> Column:
    """Convert an offset such as ``+0530`` to seconds east of UTC; null if it is invalid."""
    sign = F.when(tz.startswith("-"), -1).otherwise(1)
    hours = F.substring(tz, 2, 2).try_cast("int")
    minutes = F.substring(tz, 4, 2).try_cast("int")
    return F.when(
        tz.rlike(_UTC_OFFSET_PATTERN), sign * (hours * HOUR + minutes * MINUTE)
    )
