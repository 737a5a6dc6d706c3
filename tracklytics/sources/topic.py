"""The tracking topic, backed by Kafka or by a directory of Parquet files with the same records."""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklytics.schema import TOPIC_RECORD_SCHEMA
from tracklytics.sources.files import HadoopFileSystem

Transform = Callable[[DataFrame], DataFrame]

EARLIEST, LATEST = "earliest", "latest"

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_BATCH_RECORDS_PER_CORE = 250_000
# Decoding is CPU-bound, so use small row groups to let topic files split across many tasks.
_ROW_GROUP_BYTES = 4 * 1024 * 1024
_TASK_ROW_INDEX_BITS = 33


class Topic(Protocol):
    """A partitioned log of records ``(partition_no, record_offset, appended_at, payload)``."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""

    def stream(
        self, transform: Transform, checkpoint: str, start_at: str = LATEST
    ) -> DataFrame:
        """Apply ``transform`` to the stream. ``start_at`` only affects a new ``checkpoint``."""

    def publish(self, messages: DataFrame) -> None:
        """Append the ``payload`` of every row, without a message key."""


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the topic record schema."""
    return messages.selectExpr(
        "CAST(partition AS bigint) AS partition_no",
        "offset AS record_offset",
        "timestamp AS appended_at",
        "value AS payload",
    )


class KafkaTopic:
    """A Kafka topic. ``options``, such as ``maxOffsetsPerTrigger``, go to Spark's connector."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, name: str, **options: str
    ):
        self.spark, self._name = spark, name
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def source_options(self, start_at: str) -> dict[str, str]:
        """Build the Kafka reader options.

        Topics have few partitions, so each is split across several tasks. A stream processes a
        backlog in micro-batches sized to the cluster.
        """
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {
            "subscribe": self._name,
            "startingOffsets": start_at,
            "minPartitions": str(cores),
            "maxOffsetsPerTrigger": str(cores * _BATCH_RECORDS_PER_CORE),
        }
        return {**defaults, **self._options}

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        reader = self.spark.read.format("kafka").options(
            **self.source_options(EARLIEST)
        )
        return from_kafka_columns(reader.load())

    def stream(
        self, transform: Transform, checkpoint: str, start_at: str = LATEST
    ) -> DataFrame:
        """Apply ``transform`` to the stream. ``start_at`` only affects a new ``checkpoint``."""
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(start_at)
        )
        return transform(from_kafka_columns(reader.load()))

    def publish(self, messages: DataFrame) -> None:
        """Append the ``payload`` of every row, without a message key."""
        writer = messages.selectExpr("payload AS value").write.format("kafka")
        writer.options(topic=self._name, **self._options).save()


class FolderTopic:
    """A topic backed by Parquet: an append-only directory or a single archive file.

    A backlog is read in micro-batches sized to the cluster; ``paced=False`` disables this rate
    limit. ``options`` go to Spark's file stream source and may set their own limit.
    """

    def __init__(
        self, spark: SparkSession, path: str, paced: bool = True, **options: str
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark, path)
        if paced and "maxFilesPerTrigger" not in options:
            cores = spark.sparkContext.defaultParallelism
            options.setdefault("maxBytesPerTrigger", str(cores * _BATCH_BYTES_PER_CORE))
        self._options = options

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return self.spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(self._files.root)

    def stream(
        self, transform: Transform, checkpoint: str, start_at: str = LATEST
    ) -> DataFrame:
        """Apply ``transform`` to the stream. ``start_at`` only affects a new ``checkpoint``."""
        if start_at not in (EARLIEST, LATEST):
            raise ValueError(
                f"start_at must be {EARLIEST!r} or {LATEST!r}, not {start_at!r}."
            )
        reader = self.spark.readStream.schema(TOPIC_RECORD_SCHEMA).options(
            **self._options
        )
        records = reader.parquet(self._watched_path())
        checkpoint_fs = HadoopFileSystem(self.spark, checkpoint)
        if not checkpoint_fs.exists("started_at"):
            if start_at == LATEST:
                _skip_backlog(records, transform, checkpoint)
            checkpoint_fs.create_text("started_at", start_at)
        return transform(records)

    def append(self, records: DataFrame) -> None:
        """Append records that already have a partition and offset, such as archived records."""
        writer = records.to(TOPIC_RECORD_SCHEMA).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.mode("append").parquet(self._files.root)

    def publish(self, messages: DataFrame) -> None:
        """Append the ``payload`` of every row. Each task writes one partition of the topic."""
        max_offset = (
            self.read().agg(F.max("record_offset")).first()[0]
            if self._files.exists()
            else None
        )
        task_row_index = F.monotonically_increasing_id().bitwiseAND(
            2**_TASK_ROW_INDEX_BITS - 1
        )
        metadata_columns = {
            "partition_no": F.spark_partition_id(),
            "record_offset": task_row_index
            + (0 if max_offset is None else max_offset + 1),
            "appended_at": F.current_timestamp(),
        }
        self.append(messages.withColumns(metadata_columns))

    def _watched_path(self) -> str:
        """Return the source path. File streams need a directory or glob, so a file uses a glob."""
        if self._files.is_file():
            parent_dir, _, name = self._files.root.rpartition("/")
            return f"{parent_dir or '.'}/{{{name}}}"
        return self._files.root


def write_to_noop_sink(batch: DataFrame) -> None:
    """Evaluate a micro-batch and discard its rows, so that its streaming state is committed."""
    batch.write.format("noop").mode("append").save()


def _skip_backlog(records: DataFrame, transform: Transform, checkpoint: str) -> None:
    """Advance a new checkpoint past the existing files, reading only their statistics.

    A checkpoint is tied to its query's state, so the same query runs with all records filtered out.
    """
    empty_stream = transform(records.filter("record_offset IS NULL"))
    writer = empty_stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: write_to_noop_sink(batch)
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint
    ).awaitTermination()
