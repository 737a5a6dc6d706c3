"""Test helpers for building small inputs and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklytics.catalog import with_shared_views
from tracklytics.functions.times import as_utc
from tracklytics.schema import PLACEMENT_COLUMNS, STORE_FEED, UNKNOWN_ID
from tracklytics.session import new_scratch_path
from tracklytics.sources.dataset import TABLE_SCHEMAS, table_path

# Worst-case settings: force shuffle joins and use a non-UTC session time zone.
STRESS_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def utc(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def event(
    ts: str | datetime, job_id: str = "J1", kind: str | None = "click", **fields
) -> dict:
    """Build a stored event with no ingestion delay and its UTC date as ``event_date``."""
    event_time = utc(ts) if isinstance(ts, str) else ts
    time_fields = {
        "event_date": event_time.date(),
        "ts": event_time,
        "written_at": event_time,
    }
    return {**time_fields, "job_id": job_id, "custom_track": kind, **fields}


def make_record(
    offset: int,
    payload: dict | bytes | None,
    at: str = "2025-04-01",
    partition: int = 0,
):
    """Build a topic record, serializing a dict payload as JSON."""
    body = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    metadata = {
        "partition_no": partition,
        "record_offset": offset,
        "appended_at": utc(at),
    }
    return {**metadata, "payload": body}


def message(ts: str, job_id: str | None = "J1", kind: str = "click", **fields) -> dict:
    """Build the payload of a topic message."""
    return {"ts": ts, "job_id": job_id, "custom_track": kind, **fields}


def fact(day: str | None = "2025-03-10", hours: int = 10, **overrides) -> dict:
    """Build a fact row, defaulting to job J1, company C1, unknown placement and no measures."""
    key = {"job_id": "J1", "dates": day and date.fromisoformat(day), "hours": hours}
    dimensions = {
        **dict.fromkeys(PLACEMENT_COLUMNS, UNKNOWN_ID),
        "company_id": "C1",
        "sources": STORE_FEED,
    }
    return {**key, **dimensions, **overrides}


def df_from_dicts(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def df_from_tuples(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return df_from_dicts(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_dataset(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a dataset as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(data_dir), name))
    return str(data_dir)


def _normalize_value(value):
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    rows = df.toArrow().to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return rows if len(columns) > 1 else [value for (value,) in rows]


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against a dataset and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.execute(statement)
        names = [column[0] for column in result.description]
        return [
            dict(zip(names, map(_normalize_value, row))) for row in result.fetchall()
        ]


def run_sql_with_views(data_dir: str, statement: str) -> list[dict]:
    """Call `run_sql` with the views shared by the reference SQL queries in scope."""
    return run_sql(data_dir, with_shared_views(statement))


def _sort_key(values: Iterable) -> tuple:
    """Return a null-safe sort key, rounding floats to ignore precision differences."""
    return tuple(
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in values
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def _sorted_rows(rows: DataFrame | list[dict]) -> list[dict]:
    row_dicts = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(row_dicts, key=lambda row: _sort_key(row.values()))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns match in order and rows match in any order, including duplicates."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert list(left) == list(right), f"{list(left)} != {list(right)}"
        assert all(
            _values_equal(left[name], right[name]) for name in left
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive (AQE) plan once ``df`` has run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield counts of Parquet rows ``scanned`` and rows ``shuffled``, read from Spark's event log on exit."""
    jvm = spark._jvm
    context = spark._jsc.sc()
    log_dir = Path(new_scratch_path(spark, "event-log"))
    log_dir.mkdir()
    conf = context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    counts = Counter()
    try:
        yield counts
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    def get_scan_accumulator_ids(node: dict) -> set[int]:
        row_count_ids = [
            m["accumulatorId"]
            for m in node["metrics"]
            if m["name"] == "number of output rows"
        ]
        node_scan_ids = (
            set(row_count_ids) if node["nodeName"].startswith("Scan parquet") else set()
        )
        return node_scan_ids.union(*map(get_scan_accumulator_ids, node["children"]))

    events = list(map(json.loads, (log_dir / "log").read_text().splitlines()))
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    scan_ids = set().union(*map(get_scan_accumulator_ids, plans))
    for task in (event for event in events if "Task Metrics" in event):
        updates = task["Task Info"]["Accumulables"]
        counts["scanned"] += sum(
            int(update["Update"]) for update in updates if update["ID"] in scan_ids
        )
        shuffle_metrics = task["Task Metrics"]["Shuffle Write Metrics"]
        counts["shuffled"] += shuffle_metrics["Shuffle Records Written"]


class SimulatedFailure(Exception):
    """Raised to inject a failure in tests."""


@contextmanager
def crashing(owner: object, method: str, after: bool = False) -> Iterator[None]:
    """Patch ``owner.method`` to fail before (or ``after``) it runs, and assert the block raises."""
    original = getattr(owner, method)

    def fail(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure("made-up crash")

    with (
        mock.patch.object(owner, method, fail),
        pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="made-up crash"
        ),
    ):
        yield
