"""Convert between topic records with binary JSON payloads and typed event columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklytics.functions.times import parse_local_date, format_utc, parse_iso_instant
from tracklytics.schema import EVENT_FIELDS, RECORD_KEY, TEXT_FIELDS

BAD_JSON = "bad_json"
BAD_TS = "bad_ts"
NULL_JOB_ID = "null_job_id"
REJECT_REASONS = (BAD_JSON, BAD_TS, NULL_JOB_ID)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CHECKSUM_FIELD = "payload_checksum"

# Spark parses a fractional number as a double before converting it to a string, which is lossy for
# many digits or a large exponent. Such numbers are quoted and wrapped in Unicode noncharacters.
_NUMBER_SENTINEL = "﷐"
_OVERSIZED_PREFIX_PATTERN = r"-?+(?:[\d.]{17}|[\d.]++[eE][+-]?\d{3})"
_NESTED_OR_OVERSIZED_VALUE_PATTERN = (
    rf':(?<=["\s]:)\s*(?:[\[{{]|{_OVERSIZED_PREFIX_PATTERN})'
)
_OVERSIZED_NUMBER_PATTERN = rf"(?={_OVERSIZED_PREFIX_PATTERN})-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}}])"
_OTHER_TOKEN_PATTERN = (
    rf'[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_OVERSIZED_NUMBER_PATTERN})[-+.\deE]++'
)
_NEXT_OVERSIZED_NUMBER_PATTERN = (
    rf"\G((?:{_OTHER_TOKEN_PATTERN})*+)({_OVERSIZED_NUMBER_PATTERN})"
)
_MARKED_NUMBER_PATTERN = f'"?{_NUMBER_SENTINEL}([-+.0-9eE]+){_NUMBER_SENTINEL}"?'


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it. It can't
    inline generator output, so the expression is wrapped in a single-row explode.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def payload_text() -> Column:
    """Return the record's payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def with_json_object(
    df: DataFrame, name: str, text: Column, object_type: str
) -> DataFrame:
    """Add ``text`` parsed as ``object_type``, or null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is parsed
    as the first element of an array. The second element holds the text's checksum, and is only
    reached if there is no trailing content.
    """
    checksum = F.col("_checksum")
    with_checksum = df.withColumn("_text", text).withColumn(
        "_checksum", F.hex(F.xxhash64("_text"))
    )
    json_array = F.concat(
        F.lit("["), "_text", F.lit(f',{{"{_CHECKSUM_FIELD}":"'), checksum, F.lit('"}]')
    )
    items = F.from_json(json_array, f"array<{object_type}>", _STRICT_JSON_OPTIONS)
    parsed = with_column_evaluated_once(with_checksum, "_parsed", items)
    is_single_object = (F.size("_parsed") == 2) & (
        F.get("_parsed", 1)[_CHECKSUM_FIELD] == checksum
    )
    value = F.when(is_single_object, F.get("_parsed", 0))
    return with_column_evaluated_once(parsed, name, value).drop(
        "_text", "_checksum", "_parsed"
    )


def _quote_oversized_numbers(text: Column) -> Column:
    """Replace JSON numbers that don't fit in a double with sentinel-delimited strings."""
    return F.regexp_replace(
        text,
        _NEXT_OVERSIZED_NUMBER_PATTERN,
        f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"',
    )


def decode_records(
    records: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Decode batch or streaming topic records, preserving the input columns.

    Adds ``job_id`` and the other requested ``fields`` as strings, ``is_object``, the producer's raw
    ``ts_text`` with its parsed timestamp ``ts`` and local date ``event_date``, and ``reason``: the
    first of `REJECT_REASONS` that excludes the record from the event store, or null if it is valid.
    """
    text_fields = list(dict.fromkeys([*fields, "job_id"]))
    message_schema = ", ".join(
        f"`{name}`: string" for name in [*text_fields, "ts", _CHECKSUM_FIELD]
    )
    text = payload_text()
    may_need_quoting = (
        F.col("payload").cast("string").rlike(_NESTED_OR_OVERSIZED_VALUE_PATTERN)
    )
    flagged = with_column_evaluated_once(records, "_has_wide", may_need_quoting)
    text = F.when(F.col("_has_wide"), _quote_oversized_numbers(text)).otherwise(text)
    messages = with_json_object(flagged, "_message", text, f"struct<{message_schema}>")

    def build_field_expr(name: str) -> str:
        value = f"_message.`{name}`"
        return f"IF(_has_wide, regexp_replace({value}, '{_MARKED_NUMBER_PATTERN}', '$1'), {value})"

    flattened = messages.selectExpr(
        *records.columns,
        "_message IS NOT NULL AS is_object",
        f"{build_field_expr('ts')} AS ts_text",
        *[f"{build_field_expr(name)} AS `{name}`" for name in text_fields],
    )
    ts_text, ts = F.col("ts_text"), F.col("ts")
    reason = (
        F.when(~F.col("is_object"), BAD_JSON)
        .when(ts.isNull(), BAD_TS)
        .when(F.col("job_id").isNull(), NULL_JOB_ID)
    )
    return with_column_evaluated_once(
        flattened, "ts", parse_iso_instant(ts_text)
    ).withColumns(
        {
            "event_date": F.when(ts.isNotNull(), parse_local_date(ts_text)),
            "reason": reason,
        }
    )


def filter_accepted_records(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that are valid for the event store."""
    return decoded.filter("reason IS NULL").drop("is_object", "ts_text", "reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected records, each with its reject reason and original payload."""
    rejects = decoded.filter("reason IS NOT NULL")
    return rejects.select(*RECORD_KEY, "appended_at", "reason", "payload")


def decode_valid_events(
    records: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Decode ``fields`` and keep only the records that are valid for the event store."""
    return filter_accepted_records(decode_records(records, fields))


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a UTF-8 JSON ``payload`` with every message field, including nulls."""
    message = F.to_json(F.struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})
    return events.withColumn("ts", format_utc("ts")).select(
        message.cast("binary").alias("payload")
    )
