"""Erase visitor details from stored events after the retention period expires."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.times import as_utc
from tracklytics.operators.hourly import METRIC_FIELDS
from tracklytics.schema import STORED_EVENT_SCHEMA, TEXT_FIELDS
from tracklytics.session import new_scratch_path
from tracklytics.sources.dataset import read_events
from tracklytics.sources.event_store import EventStore
from tracklytics.sources.files import HadoopFileSystem
from tracklytics.sources.manifest import unused_paths

log = logging.getLogger(__name__)

# All fields that the hourly load doesn't read.
VISITOR_DETAIL_COLUMNS = tuple(
    name
    for name in TEXT_FIELDS
    if name not in ("create_time", "job_id", *METRIC_FIELDS)
)


@dataclass(frozen=True)
class RetentionReport:
    """A run's expired row count and the superseded files, which may still hold visitor details."""

    rows_expired: int
    paths_to_delete: list[str]


def expire_visitor_details(
    store: EventStore, retention: timedelta, run_time: datetime | None = None
) -> RetentionReport:
    """Null out `VISITOR_DETAIL_COLUMNS` in rows written before ``run_time - retention``.

    Only date partitions with expired details are rewritten, in a single commit, so the operation
    is idempotent and safe to retry. Facts can still be rebuilt from the remaining columns. The
    library never deletes files from a caller-provided store: erasure is complete only once the
    reported paths are deleted, and every run reports those that remain.
    """
    cutoff = as_utc(run_time or datetime.now(timezone.utc)) - retention
    # Both predicates are pushed down, so the scan skips recent and already erased files.
    has_details = F.expr(
        " OR ".join(f"`{name}` IS NOT NULL" for name in VISITOR_DETAIL_COLUMNS)
    )
    is_expired = (F.col("written_at") < cutoff) & has_details
    # Include superseded row versions, since they are still present in the files.
    all_versions = store.table.scan(store.table.manifest().parts)
    expired_by_date = dict(
        all_versions.filter(is_expired).groupBy("event_date").count().collect()
    )
    if expired_by_date:
        redacted_columns = {
            name: F.when(~is_expired, F.col(name)) for name in VISITOR_DETAIL_COLUMNS
        }
        store.rewrite(expired_by_date, lambda df: df.withColumns(redacted_columns))
    log.info("Details were erased from %d rows", sum(expired_by_date.values()))
    unreferenced_paths = unused_paths(
        HadoopFileSystem(store.table.spark, store.table.path)
    )
    return RetentionReport(sum(expired_by_date.values()), unreferenced_paths)


def store_retention(
    spark: SparkSession,
    data_dir: str,
    retention: timedelta = timedelta(days=14),
    run_time: datetime = datetime(2025, 3, 31, tzinfo=timezone.utc),
) -> DataFrame:
    """Return a copy of the event store with expired visitor details erased."""
    store_path = new_scratch_path(spark, "events")
    store = EventStore(spark, store_path)
    fs = HadoopFileSystem(spark, store_path)
    store.import_events(read_events(spark, data_dir))
    # This run created the store and all its files, so it can safely delete the superseded ones.
    for path in expire_visitor_details(store, retention, run_time).paths_to_delete:
        fs.remove(path.removeprefix(f"{store_path}/"))
    return store.read().select(*STORED_EVENT_SCHEMA.names)
