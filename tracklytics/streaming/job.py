"""Base classes for streaming jobs that consume the topic.

Events can arrive days late and must not be dropped, so most results can't be finalized by a
watermark. To avoid unbounded state on the executors, these jobs persist their state in tables.
A table commits the micro-batch ID together with its rows, so a batch replayed after a failure is
never counted twice. State tables are sorted by time or by a hash of their key, so a batch reads
only the pages in the relevant ranges.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tracklytics.operators.ranges import TimeRanges
from tracklytics.session import using_settings
from tracklytics.sources.table import Progress, Table
from tracklytics.sources.topic import LATEST, Topic

# Jobs that use a watermark keep their state on executor disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Compact a table partition's small files once this many batches have written to it.
WRITES_PER_COMPACTION = 64


def read_rows_in_time_range(
    table: Table, batch: DataFrame, ts: str, seconds: int = 0
) -> DataFrame:
    """Read the rows within ``seconds`` of the batch's timestamps. May return extra rows.

    ``table`` must be partitioned by the UTC date of ``ts``.
    """
    ranges = TimeRanges.around(batch, ts, seconds, seconds)
    parts = [part for part in table.manifest().parts if ranges.touch_days(part.day_no)]
    return table.scan(parts).filter(ranges.overlap(ts, ts))


class TopicJob(ABC):
    """A streaming query over topic records."""

    @abstractmethod
    def prepare(self, records: DataFrame) -> DataFrame:
        """Transform the stream of topic records into the rows passed to `write`."""

    @abstractmethod
    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Write one micro-batch. Must be idempotent for the same ``progress``."""

    def start(
        self,
        topic: Topic,
        checkpoint: str,
        start_at: str = LATEST,
        **trigger: str | bool,
    ) -> StreamingQuery:
        """Start the streaming query. An existing ``checkpoint`` overrides ``start_at``.

        ``trigger`` is passed to ``DataStreamWriter.trigger``; by default batches run back to back.
        """
        with using_settings(topic.spark, _ROCKSDB_STATE_STORE_CONF):
            stream = topic.stream(self.prepare, checkpoint, start_at)
            writer = stream.writeStream.foreachBatch(self._apply)
            if trigger:
                writer = writer.trigger(**trigger)
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, topic: Topic, checkpoint: str, start_at: str = LATEST) -> None:
        """Consume the currently available records, then stop."""
        self.start(topic, checkpoint, start_at, availableNow=True).awaitTermination()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint resets batch IDs and gets a new query ID, so track progress per query.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.write(batch, {f"batch:{query_id}": batch_id})


class MaterializedTableJob(TopicJob):
    """Materializes its result in a keyed ``table``, with auxiliary state tables in ``memory``."""

    table: Table
    memory: Sequence[Table] = ()

    def write(self, batch: DataFrame, progress: Progress) -> None:
        """Merge the batch into the table."""
        self.table.append(batch, progress)

    def read(self) -> DataFrame:
        """Return the current result."""
        return self.table.read()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        super()._apply(batch, batch_id)
        for table in (self.table, *self.memory):
            table.compact(WRITES_PER_COMPACTION)
