"""Event store compaction and partition statistics."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.functions.times import utc_date
from tracklytics.session import new_scratch_path
from tracklytics.sources.dataset import read_events
from tracklytics.sources.event_store import EventStore


def describe_partitions(
    store: EventStore, days: Collection[date] | None = None
) -> DataFrame:
    """Return row and file statistics for each ``event_date`` partition.

    Overwritten rows are included until compaction removes them.
    """
    stored_rows = store.table.scan(store.table.manifest().parts_on(days))
    return (
        stored_rows.select(
            "event_date", "ts", "job_id", F.input_file_name().alias("file")
        )
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("job_id").alias("jobs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(utc_date("ts") != F.col("event_date")).alias("other_day_rows"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact stored events into date partitions sorted by key and return partition statistics."""
    store = EventStore(spark, new_scratch_path(spark, "events"))
    store.compact(source=read_events(spark, data_dir))
    return describe_partitions(store)
