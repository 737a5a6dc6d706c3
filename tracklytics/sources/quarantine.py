"""Dead-letter table for topic records rejected by the event store, with the rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklytics.functions.times import utc_date
from tracklytics.schema import DATE, RECORD_KEY, TEXT, TOPIC_RECORD_SCHEMA, build_schema
from tracklytics.sources.table import Progress, Table

_ROW_SCHEMA = build_schema(TOPIC_RECORD_SCHEMA, reason=TEXT, appended_on=DATE)


class Quarantine:
    """Rejected records at ``path``, partitioned by the date on which the broker received them."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, _ROW_SCHEMA, partition_by="appended_on", key=RECORD_KEY
        )

    def add(self, rejected_df: DataFrame, progress: Progress | None = None) -> int:
        """Append rejected records. The micro-batch in ``progress`` is written at most once."""
        dated_df = rejected_df.withColumn("appended_on", utc_date("appended_at"))
        return self.table.append(dated_df, progress)

    def read(self) -> DataFrame:
        """Read all rejected records with their raw payloads."""
        return self.table.read().select(*RECORD_KEY, "appended_at", "reason", "payload")
