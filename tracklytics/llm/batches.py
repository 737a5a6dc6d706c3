"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The NumPy code uses tens of bytes per character, so this limit bounds worker memory.
TEXT_BATCH_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_prepare_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Ship this library to the executors, which may not have it installed, and cap batch size.

    Unless the session sets its own limit, Arrow batches are capped below Spark's default, since
    both the JVM and Python hold several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * TEXT_BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _prepare_lock:
        if sc in _prepared_contexts or not package_dir.is_dir():
            return
        # Use Spark's staging directory, from which it serves added files to the executors.
        archive_path = Path(
            SparkFiles.getRootDirectory(), "library", f"{package_dir.name}-sources.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    str(file.relative_to(package_dir.parent)), file.read_bytes()
                )
        sc.addPyFile(str(archive_path))
        _prepared_contexts.add(sc)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_range(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis; empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(
            values, offsets[non_empty], axis=0, dtype=np.float64
        )
    return sums


def flatten_with_offsets(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array that has no null lists."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about ``target_bytes`` each.

    Individual texts are never split, so a slice's last text may take it over the target.
    """
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // target_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def apply_text_udf(
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    text_col: str,
    *extra_cols: Column,
) -> Column:
    """Apply ``batch_fn(texts, *extra_cols)`` as an Arrow UDF, on batches of about a megabyte."""
    prepare_executors(SparkSession.active())

    def evaluate(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_text_slices(columns[0]):
                yield batch_fn(*(column[row_slice] for column in columns))

    udf = F.arrow_udf(evaluate, return_type)
    # The UDF is deterministic; the flag stops the optimizer from duplicating it into filters.
    return udf.asNondeterministic()(sanitize_text(text_col), *extra_cols)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns of ``df``, replacing any with the same names."""
    temp_name = unique_column_name(df)
    struct_df = df.withColumn(temp_name, struct_col)
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )


def unique_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    batch_fn: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle by the integer ``keys``, and call ``batch_fn(batch, offsets)`` on complete groups.

    Unlike ``applyInArrow``, this passes many groups per call, which keeps the overhead low for
    millions of tiny groups. The caller must ensure that group sizes are bounded.
    """
    prepare_executors(df.sparkSession)

    def evaluate(batches):
        for batch in _rebatch_by_group(batches, keys):
            yield batch_fn(batch, _group_offsets(batch, keys))

    return (
        df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(evaluate, schema)
    )


def _group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on group boundaries so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = _group_offsets(batch, keys)[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = [batch[last_group_start:]]
    yield from pending
