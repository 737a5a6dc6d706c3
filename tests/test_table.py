"""Table commits are atomic and micro-batch writes are idempotent."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.support import crashing, get_physical_plan, df_from_tuples, collect_values
from tracklytics.functions.numbers import sum_columns
from tracklytics.schema import DATE, LONG, TEXT, build_schema
from tracklytics.sources.files import HadoopFileSystem
from tracklytics.sources.manifest import (
    Manifest,
    publish_manifest,
    read_manifest,
    unused_paths,
)
from tracklytics.sources.table import ConcurrentWriteError, Table

COUNTER_SCHEMA = build_schema(name=TEXT, day=DATE, total=LONG)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def open_counter_table(spark, path: Path) -> Table:
    def sum_by_key(df):
        return df.groupBy("name", "day").agg(*sum_columns("total"))

    return Table(
        spark, str(path), COUNTER_SCHEMA, "day", key=["name", "day"], merge=sum_by_key
    )


@pytest.fixture
def counters(spark, tmp_path) -> Table:
    return open_counter_table(spark, tmp_path)


@pytest.fixture
def ones(spark):
    """Return a factory for DataFrames with an ``("a", day, 1)`` row for each given day."""
    return lambda *days: df_from_tuples(
        spark, [("a", day, 1) for day in days], COUNTER_SCHEMA.toDDL()
    )


def totals(table: Table) -> dict:
    return dict(collect_values(table.read(), "day", "total"))


def test_unwritten_table_is_empty(spark, counters):
    assert counters.read().collect() == []
    assert counters.read().columns == COUNTER_SCHEMA.names
    assert not Table.is_at(spark, counters.path)


def test_appends_are_merged_on_read_until_compacted(counters, ones):
    counters.append(ones(MONDAY, MONDAY, None))
    counters.append(ones(MONDAY, TUESDAY, None))
    expected = {MONDAY: 3, TUESDAY: 1, None: 2}
    assert totals(counters) == expected
    counters.compact()
    assert totals(counters) == expected
    assert "Exchange" not in get_physical_plan(counters.read())


def test_batch_append_is_idempotent(spark, tmp_path, counters, ones):
    assert counters.append(ones(MONDAY), {"stream": 4}) == 1
    reopened_table = open_counter_table(spark, tmp_path)
    assert reopened_table.append(ones(MONDAY), {"stream": 4}) == 0
    assert reopened_table.append(ones(MONDAY), {"other stream": 0}) == 1
    assert totals(counters) == {MONDAY: 2}


def test_failed_write_is_not_visible_and_is_listed_as_unused(spark, counters, ones):
    counters.append(ones(MONDAY))
    with crashing(counters, "commit"):
        counters.overwrite(ones(TUESDAY))
    assert totals(counters) == {MONDAY: 1}
    (orphan_path,) = unused_paths(HadoopFileSystem(spark, counters.path))
    assert Path(orphan_path, f"day={TUESDAY}").is_dir()


def test_compaction_retains_replaced_files_for_existing_readers(spark, counters, ones):
    counters.append(ones(MONDAY, TUESDAY))
    snapshot_df = counters.read()
    counters.append(ones(MONDAY))
    counters.compact()
    assert collect_values(snapshot_df, "total") == [1, 1]
    unused_dirs = unused_paths(HadoopFileSystem(spark, counters.path))
    unused_files = [
        file for path in unused_dirs for file in Path(path).rglob("*.parquet")
    ]
    assert [file.parent.name for file in unused_files] == [f"day={MONDAY}"] * 2
    assert {file.as_uri() for file in unused_files}.isdisjoint(
        counters.read().inputFiles()
    )


def test_incremental_compaction_does_not_rewrite_history(counters, ones):
    for days in [[MONDAY, TUESDAY]] * 2 + [[MONDAY]] * 3:
        counters.append(ones(*days))
        counters.compact(new_writes=3)
    assert [len(counters.manifest().parts_on([day])) for day in (MONDAY, TUESDAY)] == [
        3,
        2,
    ]
    assert totals(counters) == {MONDAY: 5, TUESDAY: 2}


def test_compaction_fails_on_concurrent_append_without_data_loss(spark, counters, ones):
    counters.append(ones(MONDAY))
    base_manifest = counters.manifest()
    compacted = counters.stage(counters.read())
    open_counter_table(spark, Path(counters.path)).append(ones(MONDAY))
    with pytest.raises(ConcurrentWriteError):
        counters.commit(base_manifest, compacted.parts, base_manifest.parts)
    assert totals(counters) == {MONDAY: 2}


def test_manifest_version_can_be_published_only_once(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    publish_manifest(fs, Manifest(1, progress={"writer": 1}))
    with pytest.raises(FileExistsError):
        publish_manifest(fs, Manifest(1, progress={"writer": 2}))
    assert read_manifest(fs).progress == {"writer": 1}


def test_stale_writer_fails_even_after_old_manifests_expire(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    for version in (1, 2, 3):
        publish_manifest(fs, Manifest(version))
    for path in unused_paths(fs):
        Path(path).unlink()
    with pytest.raises(FileExistsError):
        publish_manifest(fs, Manifest(2))
    assert read_manifest(fs).version == 3


def test_read_rejects_schema_mismatch(spark, counters):
    counters.commit(counters.manifest())
    with pytest.raises(ValueError, match="another schema or key"):
        Table(spark, counters.path, build_schema(name=TEXT)).read()


def test_overwrite_rejects_path_with_plain_parquet_files(counters, ones):
    ones(MONDAY).write.mode("append").partitionBy("day").parquet(counters.path)
    with pytest.raises(ValueError, match="plain files"):
        counters.overwrite(ones(TUESDAY))
