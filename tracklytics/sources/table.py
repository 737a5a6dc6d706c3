"""Parquet tables with atomic commits.

Overwriting partitions in place would leave a partially updated table after a failure. Instead,
Spark writes to a new directory, and a manifest then records the current segments and progress::

    <table>/data/write=<id>/<partition column>=<date>/part-*.parquet
    <table>/_manifests/000000000042.json

Tables are single-writer. A concurrent writer fails with `ConcurrentWriteError` and is not retried.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklytics.schema import TEXT, build_schema
from tracklytics.session import using_settings, write_parquet
from tracklytics.sources.files import HadoopFileSystem
from tracklytics.sources.manifest import (
    Manifest,
    PartitionSegment,
    is_current,
    publish_manifest,
    read_manifest,
)

Progress = Mapping[str, int]

_COMPACTED_METADATA = {"compacted": 1}
_WRITE_SETTINGS = {
    # Opening a small file costs more than writing it, so parallelize small date partitions too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Filters on the sort columns skip whole pages, so small pages make selective lookups cheap.
    "parquet.page.row.count.limit": "2000",
}


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the table during this write. Rerun the job."""


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is not visible to readers until committed."""

    parts: tuple[PartitionSegment, ...]
    row_count: int

    @property
    def partitions(self) -> set[str]:
        """The partitions that received rows."""
        return {segment.partition for segment in self.parts}


class Table:
    """A Parquet table at ``path``, optionally partitioned by a date column.

    ``merge`` is the aggregation that reduces appended rows to one per ``key``. It must be
    commutative and associative, and a key must not span partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        *,
        sort_by: Sequence[str] = (),
        key: Sequence[str] = (),
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = tuple(key)
        self._files = HadoopFileSystem(spark, path)
        self._known = Manifest()
        self._partition_by = [partition_by] if partition_by else []
        self._file_order = [*self._partition_by, *sort_by]
        self._merge = merge

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` holds a table with a committed manifest."""
        fs = HadoopFileSystem(spark, path)
        return not fs.is_file() and read_manifest(fs).version > 0

    def manifest(self) -> Manifest:
        """Return the table's current manifest."""
        if not is_current(self._files, self._known.version):
            self._known = read_manifest(self._files)
        current = self._known
        if current.version == 0:
            if self._files.is_file() or self._files.last_name("{*.parquet,*=*}"):
                raise ValueError(
                    f"{self.path} holds plain files. Import them into a new folder."
                )
        elif (current.columns, current.key) != (self.schema.simpleString(), self.key):
            raise ValueError(f"{self.path} holds a table with another schema or key.")
        return current

    def has_reached(self, progress: Progress | None) -> bool:
        """Return whether this ``progress``, or a later position, has already been committed."""
        return self.manifest().has_reached(progress)

    def scan(
        self, segments: Sequence[PartitionSegment], *extra_columns: str
    ) -> DataFrame:
        """Read ``segments`` without merging. ``extra_columns`` may include the ``write`` ID."""
        schema = build_schema(self.schema, **dict.fromkeys(extra_columns, TEXT))
        if not segments:
            null_exprs = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self._folder, segments)).selectExpr(*schema.names)

    def read(self, segments: Sequence[PartitionSegment] | None = None) -> DataFrame:
        """Read the table or the given ``segments``, merging only multi-segment partitions."""
        segments = self.manifest().parts if segments is None else segments
        unmerged_segments = _filter_by_segment_count(segments) if self._merge else []
        passthrough_df = self.scan(list(set(segments).difference(unmerged_segments)))
        return (
            passthrough_df.unionByName(self._merge(self.scan(unmerged_segments)))
            if unmerged_segments
            else passthrough_df
        )

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write ``df``, which must have unique keys, to a new directory without committing it.

        Large partitions are split across tasks, and small ones get one file each. A sorted,
        unpartitioned table is written as files with non-overlapping sort key ranges.
        """
        observation = Observation()
        write_id = f"w{uuid.uuid4().hex}"
        if self._file_order and not self._partition_by:
            df = df.to(self.schema).repartitionByRange(*self._file_order)
        else:
            df = df.to(self.schema).hint("rebalance", *self._partition_by)
        df = df.observe(observation, F.count("*").alias("row_count"))
        if self._file_order:
            df = df.sortWithinPartitions(*self._file_order)
        with using_settings(df.sparkSession, _WRITE_SETTINGS):
            write_parquet(df, f"{self.path}/data/write={write_id}", self._partition_by)
        row_count = observation.get["row_count"]
        partition_dirs = (
            self._files.names(f"data/write={write_id}/*=*")
            if self._partition_by
            else [""]
        )
        segments = tuple(
            PartitionSegment(write_id, dir_name.partition("=")[2])
            for dir_name in partition_dirs
            if row_count
        )
        return StagedWrite(segments, row_count)

    def commit(
        self,
        base_manifest: Manifest,
        add: Sequence[PartitionSegment] = (),
        remove: Sequence[PartitionSegment] = (),
        progress: Progress | None = None,
    ) -> None:
        """Atomically commit segment changes and ``progress`` on top of ``base_manifest``."""
        removed = set(remove)
        next_manifest = Manifest(
            version=base_manifest.version + 1,
            columns=self.schema.simpleString(),
            key=self.key,
            parts=tuple(
                segment
                for segment in (*base_manifest.parts, *add)
                if segment not in removed
            ),
            progress={**base_manifest.progress, **(progress or {})},
        )
        try:
            publish_manifest(self._files, next_manifest)
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer."
            ) from exc
        self._known = next_manifest

    def append(self, df: DataFrame, progress: Progress | None = None) -> int:
        """Append ``df`` unless ``progress`` is already committed. Return the written row count."""
        manifest = self.manifest()
        if manifest.has_reached(progress):
            return 0
        staged = self.stage(self._merge(df) if self._merge else df)
        self.commit(manifest, staged.parts, progress=progress)
        return staged.row_count

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which must have unique keys. Return the row count."""
        manifest = self.manifest()
        staged = self.stage(df)
        self.commit(manifest, staged.parts, manifest.parts)
        return staged.row_count

    def compact(self, new_writes: int | None = None) -> None:
        """Compact each multi-segment partition into a single segment.

        With ``new_writes``, merge only uncompacted segments, in partitions with at least that many.
        """
        manifest = self.manifest()
        candidates = [
            segment
            for segment in manifest.parts
            if not (new_writes and segment.summary == _COMPACTED_METADATA)
        ]
        if to_compact := _filter_by_segment_count(candidates, new_writes or 2):
            compacted = self.stage(self.read(to_compact)).parts
            self.commit(
                manifest,
                [
                    replace(segment, summary=_COMPACTED_METADATA)
                    for segment in compacted
                ],
                to_compact,
            )

    def _folder(self, segment: PartitionSegment) -> str:
        partition_path = "".join(
            f"/{column}={segment.partition}" for column in self._partition_by
        )
        return f"{self.path}/data/write={segment.write}{partition_path}"


def _filter_by_segment_count(
    segments: Sequence[PartitionSegment], min_segments: int = 2
) -> list[PartitionSegment]:
    segment_counts = Counter(segment.partition for segment in segments)
    return [
        segment
        for segment in segments
        if segment_counts[segment.partition] >= min_segments
    ]
